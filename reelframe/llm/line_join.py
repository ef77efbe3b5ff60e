"""Removal of lines that nearly repeat an earlier line.

Two lines are near copies if few edits of single UTF-8 bytes turn one into the other: at most
``errors``, or a tenth of the bytes of the shorter line if that is more. From ``BY_WORDS`` bytes on whole
words are edited instead, at most a seventh of them. Lines first exchange only
hashes of parts that a near copy must share. Lines of like size that share some send their text once for
each group of lines that they meet, and are compared by their edit distance:

* Of two lines within ``k`` edits one has a segment, out of ``k + 1`` equal segments, that occurs
  unchanged in the other at nearly the same place. This finds every pair of lines under
  ``LONG`` bytes, and of longer lines every pair within ``errors`` edits.
* Lines that are compared by words have a segment of ``RUN + SPREAD - 1`` words in common if there are more
  segments than edits. Runs of words find every such pair.
* In between, runs of ``RUN`` words and the two ends of a line find every pair whose edits touch up to a
  tenth of the words. Edits that are spread over more of them may go unnoticed: the parts left
  between them are so short that most unrelated lines share some.

Exact copies of a line, however short, are recognised by its hash before that.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelframe.llm import shelves
from reelframe.llm.words import binary, doc_ids, mix, powers, string_slices, _BASE, _BYTE_VALUES, _SPACE

_VALUES = mix(_BYTE_VALUES + np.uint64(1)) | np.uint64(1)  # white space counts here
#: The same of two bytes in a row, read as one little-endian number.
_PAIR_VALUES = (_VALUES[:, None] * np.uint64(_BASE) + _VALUES).ravel()

#: From this length in bytes on, a tenth of a line is too many edits to look for equal segments.
LONG = 60
#: Words in a row that longer lines are compared by.
RUN = 5
#: From ``WIDE`` words on a line sends only the least hash of each ``SPREAD`` runs in a row. A tenth of its
#: words leaves a longer run unchanged, which has such a hash, and no segments are needed.
WIDE, SPREAD = 30, 3
#: From this length in bytes on, lines are compared by words.
BY_WORDS = 320
#: Lines with a common key that are compared in one task: those of two blocks of this many.
BLOCK_LINES = 10_000
#: Pairs of lines that are tested together, unless the next line of each group has more.
PAIRS = 50_000
#: Letters and digits; all bytes of other alphabets count as letters.
_LETTER = np.array([k >= 128 or chr(k).isalnum() for k in range(256)])


def edits_allowed(length, errors: int):
    """How many edits may part a line of ``length`` bytes from a near copy that is no shorter."""
    return np.maximum(errors, length // 10)


def word_edits_allowed(words):
    """How many words may be edited between a line of ``words`` words and a near copy that has no fewer: as many as it has segments."""
    return words // (RUN + SPREAD - 1)


def edit_distance_within(a: Sequence[int], b: Sequence[int], errors: int) -> bool:
    """Whether at most ``errors`` insertions, deletions and replacements turn ``a`` into ``b``.

    The steps from one cell to the next of a column of the distance table are kept as bits. Of a
    long column only the band of cells matters that ``errors`` edits can reach.
    """
    if abs(len(a) - len(b)) > errors:
        return False
    x, y = np.array(bytearray(a) if isinstance(a, bytes) else a), np.array(bytearray(b) if isinstance(b, bytes) else b)
    short = min(len(a), len(b))
    other = np.flatnonzero(x[:short] != y[:short])
    if len(other) + abs(len(a) - len(b)) <= errors:
        return True
    head = int(other[0]) if len(other) else short
    other = np.flatnonzero(x[len(a) - short + head:][::-1] != y[len(b) - short + head:][::-1])
    tail = int(other[0]) if len(other) else short - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or not b:
        return len(a) + len(b) <= errors
    places: dict[int, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    if len(a) > 2 * errors + 1:
        return _distance_in_band(places, len(a), b, errors) <= errors
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for k, c in enumerate(b, 1):
        same = places.get(c, 0)
        level = ((same & up) + up ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & last) - bool(fall & last)
        if distance - (len(b) - k) > errors:
            return False
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(level | rise) & full, rise & level
    return distance <= errors


def _distance_in_band(places: dict[int, int], rows: int, b: Sequence[int], errors: int) -> int:
    """The edit distance of ``b`` and ``rows`` items found at ``places``, or more than ``errors``.

    The lowest bit is the cell ``errors`` rows above the diagonal, the highest one as far below it.
    The distance is followed down along the lowest diagonal of the band, then along the last row.
    """
    width = 2 * errors + 1
    full, corner = (1 << width) - 1, 1 << width - 1
    up, down, distance = full ^ (1 << errors) - 1, 0, errors
    for k, c in enumerate(b):
        found = places.get(c, 0)
        same = (found >> k - errors if k >= errors else found << errors - k) & full
        level = (((same & up) + up ^ up) | same | down) & full
        rise, fall = down | ~(level | up) & full, up & level
        past = k + errors - rows + 1  # rows of the band below the last one
        if past <= 0:
            distance += not level & corner
        else:
            last = corner >> past
            distance += bool(rise & last) - bool(fall & last)
        # Each column to come can lower the distance by one, once the last row is reached.
        if distance - (min(len(b) - k - 1, errors + len(b) - rows) if past > 0 else errors + len(b) - rows) > errors:
            return errors + 1
        level >>= 1
        up, down = fall | ~(level | rise) & full, rise & level
    return distance


class Sums:
    """Sums of the hash values of all bytes before any place in ``data``.

    They are added up for every second place, which is all that the hashes of whole lines need.
    """

    def __init__(self, data: np.ndarray):
        self.data, (self.up, self.down) = data, powers(len(data) + 1)
        half = len(data) // 2
        self.even = np.zeros(half + 1, np.uint64)
        np.cumsum(_PAIR_VALUES[data[:2 * half].view("<u2")] * self.up[:2 * half:2], out=self.even[1:])

    def at(self, places: np.ndarray) -> np.ndarray:
        found = self.even[places >> 1]
        odd = np.flatnonzero(places & 1)
        last = places[odd] - 1
        found[odd] += _VALUES[self.data[last]] * self.up[last]
        return found

    @functools.cached_property
    def all(self) -> np.ndarray:
        """The sums at all places, the end included."""
        sums = np.empty(len(self.data) + 1, np.uint64)
        sums[::2] = self.even
        sums[1::2] = self.even[:(len(self.data) + 1) // 2] + _VALUES[self.data[::2]] * self.up[:len(self.data):2]
        return sums


def _filled(data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether each line has a character that is not white space."""
    filled = ~_SPACE[data[begin]]
    for k in np.flatnonzero(~filled & (stop > begin)).tolist():
        filled[k] = not data[begin[k]:stop[k]].tobytes().isspace()
    return filled


class Lines:
    """The lines of a shelf's texts: their bounds, documents, places and hashes."""

    def __init__(self, table: pa.Table, text_col: str, id_col: str):
        ids = doc_ids(table[id_col])
        self.parts, owners, starts, ends, hashes, where, filled = [], [], [], [], [], [], []
        for row, data, offsets in string_slices(table[text_col]):
            breaks = np.flatnonzero(data == 0x0A)
            begin = np.unique(np.r_[offsets[:-1], breaks + 1])
            begin = begin[begin < len(data)]
            owner = np.searchsorted(offsets, begin, "right") - 1
            stop = np.r_[begin[1:], len(data)]
            stop = np.where(data[stop - 1] == 0x0A, stop - 1, stop) if len(begin) else stop[:0]
            sums, part = Sums(data), len(self.parts)
            self.parts.append((data, sums))
            owners.append(owner + row)
            starts.append(begin)
            ends.append(stop)
            where.append(np.full(len(begin), part))
            hashes.append(mix((sums.at(stop) - sums.at(begin)) * sums.down[begin]))
            filled.append(_filled(data, begin, stop))
        none = np.empty(0, np.int64)
        self.owner, self.start, self.end, self.part = (np.concatenate([none, *x]) for x in (owners, starts, ends, where))
        self.hash, self.doc = np.concatenate([none.astype(np.uint64), *hashes]), ids[self.owner]
        self.filled = np.concatenate([none.astype(bool), *filled])
        first = np.searchsorted(self.owner, self.owner)
        self.place = np.arange(len(self.owner)) - first
        self._word_starts: dict[int, np.ndarray] = {}

    def substrings(self, lines: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hashes of the bytes ``start`` to ``start + length`` of each line."""
        out = np.empty(len(lines), np.uint64)
        for k, (_, sums) in enumerate(self.parts):
            mine = self.part[lines] == k
            low = self.start[lines[mine]] + start[mine]
            out[mine] = (sums.all[low + length[mine]] - sums.all[low]) * sums.down[low]
        return out

    def removable(self, least: int) -> np.ndarray:
        """Whether each line may go as an exact copy: blank ones of under ``least`` bytes stay."""
        return self.filled | (self.end - self.start >= least)

    def firsts(self, wanted: np.ndarray) -> np.ndarray:
        """The first occurrence on this shelf of each distinct line that is wanted."""
        found = np.flatnonzero(wanted)
        order = found[np.lexsort((self.place[found], self.doc[found], self.hash[found]))]
        return order[shelves.first_of_runs(self.hash[order])]

    def originals(self, least: int, copies: pa.ChunkedArray) -> np.ndarray:
        """The first occurrences of lines of at least ``least`` bytes that no earlier document elsewhere has."""
        firsts = self.firsts(self.end - self.start >= least)
        return firsts[~_member(self.hash[firsts], shelves.joined(copies, np.uint64)[0])]

    def words(self, lines: np.ndarray) -> np.ndarray:
        """The number of words of each line that is not empty, marks and blanks before the first counting as one."""
        out = np.empty(len(lines), np.int64)
        for k in np.unique(self.part[lines]).tolist():
            mine, starts = self.part[lines] == k, np.flatnonzero(self.word_starts(k))
            out[mine] = 1 + np.searchsorted(starts, self.end[lines[mine]]) - np.searchsorted(starts, self.start[lines[mine]] + 1)
        return out

    def word_starts(self, part: int) -> np.ndarray:
        """Whether a word starts at each byte of a part; lines start anew."""
        if part not in self._word_starts:
            self._word_starts[part] = word_starts(self.parts[part][0], self.start[self.part == part])
        return self._word_starts[part]

    def text(self, line: int) -> bytes:
        return self.parts[self.part[line]][0][self.start[line]:self.end[line]].tobytes()


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether a word starts at each byte of texts that start at ``texts``.

    A word is a run of letters and digits. A character of a script written without spaces is a word.
    """
    letter = _LETTER[data]
    begins = letter & (data >= 0xE3)
    begins[1:] |= letter[1:] & ~letter[:-1]
    begins[texts] = letter[texts]
    return begins


def segment_keys(lines: Lines, chosen: np.ndarray, errors: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the chosen lines' segments and of the places probed: key, line, and 1 for a segment."""
    length = lines.end[chosen] - lines.start[chosen]
    keys, owners, own = [], [], []
    most = max(errors, (LONG - 1) // 10)
    for edits, shorter in ((e, s) for e in range(errors, most + 1) for s in range(e + 1)):
        count = edits + 1
        indexed = length - shorter
        mine = np.where(indexed < LONG, edits_allowed(indexed, errors), errors) == edits
        line, size_of, indexed = chosen[mine], length[mine], indexed[mine]
        base, longer = indexed // count, indexed % count
        for k in range(count):
            size = base + (k >= count - longer)
            start = k * base + np.maximum(0, k - (count - longer))
            salt = mix((indexed * count + k).astype(np.uint64))
            # Places left out here are covered by another segment of the same pair of lines.
            low, high = max(-k, shorter - (edits - k)), min(k, shorter + edits - k)
            for shift in range(low, high + 1):
                at = start + shift
                fits = (at >= 0) & (at + size <= size_of)
                keys.append(mix(lines.substrings(line[fits], at[fits], size[fits]) ^ salt[fits]))
                owners.append(line[fits])
                own.append(np.full(int(fits.sum()), shorter == 0 and shift == 0))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(own)


def end_keys(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of both ends of the chosen lines, each two fifths of a line or a little less: key and line."""
    length = lines.end[chosen] - lines.start[chosen]
    own, shortest = (np.floor(np.log2(np.maximum(n, 1) / LONG)).astype(np.int64) for n in (length, length - length // 11))
    keys, owners = [np.empty(0, np.uint64)], [chosen[:0]]
    for step, mine in ((own, own >= 0), (shortest, (shortest >= 0) & (shortest < own))):
        line, size = chosen[mine], 2 * LONG // 5 << step[mine]
        for side, at in enumerate((np.zeros_like(size), length[mine] - size)):
            keys.append(mix(lines.substrings(line, at, size) ^ mix((2 * size + side).astype(np.uint64))))
            owners.append(line)
    return np.concatenate(keys), np.concatenate(owners)


def run_keys(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of runs of words in the chosen lines: key, line, and the lines of ``WIDE`` words or more.

    Two lines that share ``RUN + SPREAD - 1`` words in a row share the least key among them.
    """
    keys, owners, wide = [np.empty(0, np.uint64)], [chosen[:0]], [chosen[:0]]
    for k, (data, sums) in enumerate(lines.parts):
        mine = np.sort(chosen[lines.part[chosen] == k])
        if not len(mine):
            continue
        begins, letter = lines.word_starts(k), _LETTER[data]
        ends = letter.copy()
        ends[:-1] &= ~letter[1:] | begins[1:]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if len(begin) < RUN:
            continue
        begin, end = begin[:len(begin) - RUN + 1], end[RUN - 1:]
        at = np.searchsorted(lines.start[mine], begin, "right") - 1
        inside = (at >= 0) & (end <= lines.end[mine[at]])
        begin, end, line = begin[inside], end[inside], mine[at[inside]]
        key = mix((sums.all[end] - sums.all[begin]) * sums.down[begin])
        place = at[inside]
        many = np.bincount(place, minlength=len(mine)) + RUN - 1 >= WIDE
        wide.append(mine[many])
        sent = ~many[place]
        if len(key) >= SPREAD:
            whole = np.flatnonzero(line[SPREAD - 1:] == line[:len(line) - SPREAD + 1])
            least = whole
            for k in range(1, SPREAD):
                least = np.where(key[whole + k] < key[least], whole + k, least)
            sent[least] = True
        keys.append(key[sent])
        owners.append(line[sent])
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(wide)


def line_keys(lines: Lines, chosen: np.ndarray, errors: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys by which the chosen lines meet near copies: key, line, and 0 if it only probes. Some repeat."""
    # A near copy of a line under LONG bytes is found by its segments.
    long = chosen[lines.end[chosen] - lines.start[chosen] >= LONG]
    runs, run_owners, wide = run_keys(lines, long)
    ends, end_owners = end_keys(lines, long)
    keys, owners, own = segment_keys(lines, np.setdiff1d(chosen, wide), errors)
    keys, owners = np.concatenate([keys, ends, runs]), np.concatenate([owners, end_owners, run_owners])
    own = np.r_[own, np.ones(len(keys) - len(own), bool)]
    return keys, owners, own


def _packed(table: pa.Table, sent: dict[int, tuple[bytes, ...]], names: tuple[str, ...]) -> pa.Table:
    """One row for each bucket with what this shelf sends to it."""
    return pa.table({
        "bucket": pa.array(list(sent), pa.int64()),
        "from_shelf": pa.array([table["_shelf"][0].as_py()] * len(sent), pa.int32()) if sent else pa.array([], pa.int32()),
        **{name: pa.array([row[k] for row in sent.values()], pa.binary()) for k, name in enumerate(names)}})


def _send_hashes(count: int, least: int, names: tuple[str, str]):
    def send(table: pa.Table) -> pa.Table:
        lines = Lines(table, *names)
        firsts = lines.firsts(lines.removable(least))
        hashes, docs = lines.hash[firsts], lines.doc[firsts]
        return _packed(table, {b: (binary(hashes[i:j]), binary(docs[i:j])) for b, i, j in
                               shelves.cut_by_bucket(shelves.bucket_of(hashes, count))}, ("hashes", "docs"))
    return send


def _answer_hashes(table: pa.Table) -> pa.Table:
    """For each shelf, its lines that an earlier document elsewhere has."""
    hashes, row = shelves.joined(table["hashes"], np.uint64)
    docs, _ = shelves.joined(table["docs"], np.int64)
    distinct, index = np.unique(hashes, return_inverse=True)
    least = np.full(len(distinct), 2**63 - 1, np.int64)
    np.minimum.at(least, index, docs)
    earlier = least[index] < docs
    ends = np.searchsorted(row, np.arange(len(table) + 1))
    return pa.table({"_shelf": table["from_shelf"],
                     "copies": pa.array([binary(hashes[i:j][earlier[i:j]]) for i, j in zip(ends, ends[1:])], pa.binary())})


def _places(keys: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each key and, below it, the 32 bits that stand for the key there."""
    return (shelves.bucket_of(keys, count) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _steps(least: int, most: int) -> np.ndarray:
    """Where classes of sizes start, each some 5% wider than the one before."""
    return np.unique(np.floor(least * 1.05 ** np.arange(1 + int(np.log(most / least) / np.log(1.05)))).astype(np.int64))


#: Classes of lines by their bytes, and after them of lines that are compared by words, by their words.
_BYTES, _WORDS = _steps(1, 2 * BY_WORDS), _steps(1, 2**31)


def _reach(errors: int) -> np.ndarray:
    """For each class the last one that holds near copies of its lines."""
    widest = np.r_[_BYTES[1:], 2**31] - 1
    by_bytes = np.searchsorted(_BYTES, widest + edits_allowed(widest, errors), "right") - 1
    widest = np.r_[_WORDS[1:], 2**32] - 1
    return np.r_[by_bytes, len(_BYTES) + np.searchsorted(_WORDS, widest + word_edits_allowed(widest), "right") - 1]


def classed(lines: Lines, chosen: np.ndarray, errors: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lines in order of their class, and that class.

    Lines that can be near copies of both shorter lines, by bytes, and longer ones, by words, come twice.
    """
    size = lines.end[chosen] - lines.start[chosen]
    shorter, longer = size < BY_WORDS + edits_allowed(BY_WORDS, errors), size >= BY_WORDS
    line = np.r_[chosen[shorter], chosen[longer]]
    kind = np.r_[np.searchsorted(_BYTES, size[shorter], "right") - 1,
                 len(_BYTES) + np.searchsorted(_WORDS, lines.words(chosen[longer]), "right") - 1]
    order = np.argsort(kind, kind="stable")
    return line[order], kind[order]


def _send_keys(count: int, errors: int, least: int, names: tuple[str, str]):
    def send(table: pa.Table, known: pa.Table) -> pa.Table:
        if not len(table):
            return _packed(table, {}, ("segments", "probes", "lines", "classes"))
        lines = Lines(table, *names)
        chosen = lines.originals(least, known["copies"])
        keys, owners, own = line_keys(lines, chosen, errors)
        line, kind = classed(lines, chosen, errors)
        number = np.full((2, len(lines.hash)), -1)  # tells the lines of this shelf apart
        for row, part in enumerate((kind < len(_BYTES), kind >= len(_BYTES))):
            number[row, line[part]] = np.flatnonzero(part)
        sender = number[:, owners].ravel()
        sent = sender >= 0
        places, own, sender = np.tile(_places(keys, count), 2)[sent], np.tile(own, 2)[sent], sender[sent].astype(np.uint32)
        order = np.argsort(places)
        places, own, sender = places[order], own[order], sender[order]
        short = places.astype(np.uint32)
        classes = shelves.squeezed(np.searchsorted(kind, np.arange(len(_BYTES) + len(_WORDS))).astype(np.uint32), True)
        return _packed(table, {b: (shelves.squeezed(short[i:j][own[i:j]], True), shelves.squeezed(short[i:j][~own[i:j]], True),
                                   shelves.squeezed(np.r_[sender[i:j][own[i:j]], sender[i:j][~own[i:j]]]), classes)
                               for b, i, j in shelves.cut_by_bucket(places >> np.uint64(32))}, ("segments", "probes", "lines", "classes"))
    return send


def _answer_keys(errors: int):
    """For each shelf, its lines that meet others of like size, the group they meet in, and into how many blocks it is split.

    A group is named after one of its lines, the least by hash. Near copies share many keys, but few
    such lines, so they meet in few groups.
    """
    reach = _reach(errors)

    def answer(table: pa.Table) -> pa.Table:
        segments, probes = ([shelves.unsqueezed(x, np.uint32, True) for x in table[name].to_pylist()] for name in ("segments", "probes"))
        numbers = [shelves.unsqueezed(x, np.uint32) for x in table["lines"].to_pylist()]
        kind = np.concatenate([np.searchsorted(shelves.unsqueezed(x, np.uint32, True), n, "right") - 1
                               for x, n in zip(table["classes"].to_pylist(), numbers)]).astype(np.uint64)
        row = np.repeat(np.arange(len(numbers), dtype=np.int32), list(map(len, numbers)))
        own = np.concatenate([np.arange(len(n)) < len(x) for x, n in zip(segments, numbers)])
        places = np.concatenate([x for pair in zip(segments, probes) for x in pair]).astype(np.uint64) << np.uint64(16) | kind
        order = np.argsort(places)
        places, row, own, number = places[order], row[order], own[order], np.concatenate(numbers)[order]
        keys, kind = places >> np.uint64(16), (places & np.uint64(0xFFFF)).astype(np.int64)
        line = mix(number | table["from_shelf"].to_numpy().astype(np.uint64)[row] << np.uint64(32))
        # Lines of one key are in order of size: where the next is too long for a near copy, another group starts.
        runs = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (kind[1:] > reach[kind[:-1]])])
        sizes, leader = np.diff(np.r_[runs, len(keys)]), np.minimum.reduceat(line, runs)
        # A line may have sent a key twice.
        meets = np.logical_or.reduceat(own, runs) & (leader != np.maximum.reduceat(line, runs))
        blocks = 1 + (sizes - 1) // BLOCK_LINES
        met = np.flatnonzero(np.repeat(meets, sizes))
        at = np.repeat(np.arange(len(runs)), sizes)[met]
        group = mix(leader ^ blocks.astype(np.uint64))[at]  # mixed, as the least hashes are all small
        row, number, blocks = row[met], number[met], blocks[at].astype(np.uint32)
        order = np.lexsort((group, number, row))
        row, number, group, blocks = row[order], number[order], group[order], blocks[order]
        new = _changes(row, number, group)
        row, answers = row[new], {"lines": number[new], "groups": group[new], "blocks": blocks[new]}
        cuts = np.searchsorted(row, np.arange(len(table) + 1))
        return pa.table({"_shelf": table["from_shelf"], **{name: pa.array(
            [shelves.squeezed(x[i:j], name == "lines") for i, j in zip(cuts, cuts[1:])], pa.binary()) for name, x in answers.items()}})
    return answer


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where the first of each run of equal rows is in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(new)


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    of = np.sort(of)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values if len(of) else np.zeros(len(values), bool)


_SENT = {"keys": np.uint32, "which": np.int32, "hashes": np.uint64, "docs": np.int64, "places": np.int64, "sizes": np.int64}


def _send_texts(count: int, errors: int, least: int, names: tuple[str, str]):
    """One row for each bucket: groups, the line of each, and the lines' texts, compressed."""
    def send(table: pa.Table, met: pa.Table) -> pa.Table:
        copies, met = met.filter(pc.is_valid(met["copies"])), met.filter(pc.is_valid(met["lines"]))
        numbers = np.concatenate([np.empty(0, np.uint32), *(shelves.unsqueezed(x, np.uint32, True) for x in met["lines"].to_pylist())])
        if not len(table) or not len(numbers):
            return _packed(table, {}, (*_SENT, "texts"))
        groups, blocks = (np.concatenate([shelves.unsqueezed(x, kind) for x in met[c].to_pylist()]) for c, kind in (("groups", np.uint64), ("blocks", np.uint32)))
        lines = Lines(table, *names)
        owners = classed(lines, lines.originals(least, copies["copies"]), errors)[0][numbers]
        order = np.lexsort((groups, owners))
        order = order[_changes(owners[order], groups[order])]
        owners = owners[order]
        buckets, keys, owners = _block_pairs(groups[order], owners, blocks[order].astype(np.int64), lines.hash[owners], count)
        order = np.argsort(buckets, kind="stable")
        buckets, keys, owners = buckets[order], keys[order], owners[order]
        sent = {}
        for bucket, i, j in shelves.cut_by_bucket(buckets):
            own, which = np.unique(owners[i:j], return_inverse=True)
            values = (keys[i:j], which, lines.hash[own], lines.doc[own], lines.place[own], lines.end[own] - lines.start[own])
            text = b"".join(map(lines.text, own.tolist()))
            sent[bucket] = (*(shelves.squeezed(v.astype(kind)) for v, kind in zip(values, _SENT.values())), shelves.squeezed_text(text))
        return _packed(table, sent, (*_SENT, "texts"))
    return send


def _block_pairs(keys: np.ndarray, owners: np.ndarray, blocks: np.ndarray, hashes: np.ndarray,
                 count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, key and line of each row to send.

    The lines of a frequent key are dealt into blocks, and each pair of blocks has a key and a
    bucket of its own. A line goes to all pairs that its block is in, so it meets all others.
    """
    row = np.repeat(np.arange(len(keys)), blocks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    total = blocks[row]
    mine = (hashes[row] % total.astype(np.uint64)).astype(np.int64)
    pair = np.minimum(mine, other) * total + np.maximum(mine, other)
    split = total > 1
    keys = np.where(split, mix(keys[row] ^ mix((pair + 1).astype(np.uint64))), keys[row])
    buckets = np.where(split, np.uint64(count) + (keys >> np.uint64(34)), shelves.bucket_of(keys, count))
    return buckets.astype(np.int64), keys, owners[row]


def _counts(texts: list[bytes], kinds: int, kind_of) -> np.ndarray:
    """How often each of ``kinds`` kinds of bytes, or of pairs of bytes, occurs in each text; 255 at most."""
    out = np.zeros((len(texts), kinds), np.uint8)
    for low in range(0, len(texts), 1000):
        part = texts[low:low + 1000]
        data = np.frombuffer(b"".join(part), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(part)), list(map(len, part)))
        kind, owner = kind_of(data, owner)
        found = np.bincount(owner * kinds + kind, minlength=len(part) * kinds)
        out[low:low + 1000] = np.minimum(found, 255).reshape(len(part), kinds)
    return out


def _single(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data & 31, owner


def _neighbours(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = owner[1:] == owner[:-1]
    return ((data[:-1] * 37 + data[1:]) & 1023)[inside], owner[1:][inside]


def _apart(counts: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """By how much the counts of two texts differ in all, for many pairs of texts."""
    out = np.empty(len(one), np.int64)
    for low in range(0, len(one), 4096):
        a, b = counts[one[low:low + 4096]], counts[other[low:low + 4096]]
        out[low:low + 4096] = (np.maximum(a, b) - np.minimum(a, b)).sum(1, dtype=np.int64)
    return out


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each with the marks and blanks after it, and where each text's words start."""
    hashes, counts = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for low in range(0, len(texts), 1000):
        part = texts[low:low + 1000]
        data = np.frombuffer(b"".join(part), np.uint8)
        bounds = np.cumsum([0, *map(len, part)])
        begins = word_starts(data, bounds[:-1])
        begins[bounds[:-1]] = True
        starts = np.flatnonzero(begins)
        up, down = powers(len(data))
        hashes.append(mix(np.add.reduceat(_VALUES[data] * up, starts) * down[starts]).view(np.int64))
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


class Texts:
    """Lines to compare, with what rules most pairs of them out quickly."""

    def __init__(self, texts: list[bytes], errors: int):
        self.texts, self.errors = texts, errors
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        # Longer lines are compared by words only.
        shorter = [text if len(text) < BY_WORDS + edits_allowed(BY_WORDS, errors) else b"" for text in texts]
        self.bytes_of, self.pairs_of = _counts(shorter, 32, _single), _counts(shorter, 1024, _neighbours)
        self.words, self.bounds = _words(texts)
        self.numbers = np.diff(self.bounds)
        kinds = np.repeat(np.arange(len(texts)), self.numbers) * 256 + (self.words & 255)
        self.words_of = np.minimum(np.bincount(kinds, minlength=256 * len(texts)), 255).astype(np.uint8).reshape(-1, 256)
        self.edits = word_edits_allowed(self.numbers)

    def maybe_near(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that quick tests don't rule out."""
        by_words = np.minimum(self.sizes[one], self.sizes[other]) >= BY_WORDS
        a, b = one[by_words], other[by_words]
        close = np.abs(self.numbers[a] - self.numbers[b]) <= np.minimum(self.edits[a], self.edits[b])
        a, b = a[close], b[close]
        # One edit changes the count of at most two bytes or words by one, and of at most four pairs of neighbours.
        close = (_apart(self.words_of, a, b) + 1) // 2 <= np.minimum(self.edits[a], self.edits[b])
        long = a[close], b[close]
        a, b = one[~by_words], other[~by_words]
        for test in (lambda: np.abs(self.sizes[a] - self.sizes[b]), lambda: (_apart(self.bytes_of, a, b) + 1) // 2,
                     lambda: (_apart(self.pairs_of, a, b) + 3) // 4):
            close = test() <= edits_allowed(np.minimum(self.sizes[a], self.sizes[b]), self.errors)
            a, b = a[close], b[close]
        return np.r_[long[0], a], np.r_[long[1], b]

    def near(self, one: int, other: int) -> bool:
        short = int(min(self.sizes[one], self.sizes[other]))
        if short < BY_WORDS:
            return edit_distance_within(self.texts[one], self.texts[other], int(edits_allowed(short, self.errors)))
        a, b = (self.words[self.bounds[k]:self.bounds[k + 1]].tolist() for k in (one, other))
        return edit_distance_within(a, b, int(min(self.edits[one], self.edits[other])))


def near_copies(keys: np.ndarray, which: np.ndarray, rank: np.ndarray, texts: list[bytes], errors: int) -> np.ndarray:
    """Which texts nearly copy one of lower rank with a common key; ``which`` text has each of the ``keys``."""
    copy = np.zeros(len(texts), bool)
    order = np.lexsort((rank[which], keys))
    keys, which = keys[order], which[order]
    runs = np.r_[shelves.first_of_runs(keys), len(keys)].astype(np.int64)
    lines, parted = Texts(texts, errors), set()
    # The first text of every run is compared with all later ones, then the next few, and so on.
    # Texts known as copies are not asked again, so a large group of copies takes few steps.
    starts, ends, several = runs[:-1], runs[1:], 1
    while True:
        inside = ends - starts > 1
        starts, ends = starts[inside], ends[inside]
        if not len(starts):
            return copy
        waiting = np.flatnonzero(~copy[which])
        firsts = np.minimum(several, ends - starts - 1)
        first = np.repeat(starts - (np.cumsum(firsts) - firsts), firsts) + np.arange(firsts.sum())
        low, high = np.searchsorted(waiting, first, "right"), np.repeat(np.searchsorted(waiting, ends), firsts)
        number = high - low
        one = np.repeat(which[first], number)
        other = which[waiting[np.repeat(low - (np.cumsum(number) - number), number) + np.arange(number.sum())]]
        one, other = lines.maybe_near(one, other)
        for pair in zip(one.tolist(), other.tolist()):
            if not copy[pair[1]] and pair not in parted:
                copy[pair[1]] = lines.near(*pair)
                parted.add(pair)
        starts = starts + several
        left = np.maximum(np.searchsorted(waiting, ends) - np.searchsorted(waiting, starts), 0).sum()
        several = int(max(1, min(2 * several, PAIRS // max(left, 1))))


def _compare(errors: int):
    def compare(table: pa.Table) -> pa.Table:
        columns, texts = {name: [] for name in (*_SENT, "shelf")}, []
        for row in table.to_pylist():
            part = {name: shelves.unsqueezed(row[name], kind) for name, kind in _SENT.items()}
            ends = np.cumsum(part["sizes"])
            text = shelves.unsqueezed_text(row["texts"], int(ends[-1]))
            part["which"] = part["which"].astype(np.int64) + len(texts)
            part["shelf"] = np.full(len(ends), row["from_shelf"])
            texts += [text[i:j] for i, j in zip((ends - part["sizes"]).tolist(), ends.tolist())]
            for name, values in columns.items():
                values.append(part[name])
        sent = {name: np.concatenate(values) for name, values in columns.items()}
        rank = np.empty(len(texts), np.int64)
        rank[np.lexsort((sent["places"], sent["docs"]))] = np.arange(len(texts))
        copy = near_copies(sent["keys"], sent["which"], rank, texts, errors)
        found: dict[int, list] = {}
        for shelf, line in zip(sent["shelf"][copy].tolist(), sent["hashes"][copy]):
            found.setdefault(shelf, []).append(line)
        return pa.table({"_shelf": pa.array(list(found), pa.int32()), "copies": pa.array(
            [binary(np.array(x, np.uint64)) for x in found.values()], pa.binary())})
    return compare


def _remove(least: int, names: tuple[str, str], columns: list[str]):
    text_col, _ = names

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        lines = Lines(table, *names)
        removable = lines.removable(least)
        first = np.zeros(len(removable), bool)
        order = np.lexsort((lines.place, lines.doc, lines.hash))
        runs = shelves.first_of_runs(lines.hash[order])
        first[order[runs]] = True
        gone = removable & (~first | _member(lines.hash, shelves.joined(known["copies"], np.uint64)[0]))
        texts: list[str | None] = table[text_col].to_pylist()
        removed = np.bincount(lines.owner[gone], minlength=len(texts))
        bounds = np.searchsorted(lines.owner, np.arange(len(texts) + 1))
        for k in np.flatnonzero(removed).tolist():
            texts[k] = "\n".join(lines.text(j).decode() for j in range(bounds[k], bounds[k + 1]) if not gone[j])
        out = {c: table[c] for c in columns} | {text_col: pa.array(texts, pa.string())}
        return pa.table(out | {"n_lines": pa.array(np.diff(bounds), pa.int64()), "n_removed": pa.array(removed, pa.int64())})
    return remove


def remove_repeated_lines(docs: DataFrame, errors: int = 2, least: int = 24, id_col: str = "doc_id", text_col: str = "text",
                          shelf_bytes: int = shelves.SHELF_BYTES) -> DataFrame:
    """``docs`` without the lines that nearly repeat an earlier one, plus ``n_lines`` and ``n_removed``.

    Earlier means a smaller id (null first) or a place further up in the same text. Lines are near
    copies within ``errors`` edits of UTF-8 bytes or a tenth of their bytes, long ones within a seventh of their words
    (see above for which of those are sure to be found); lines shorter than ``least`` bytes go only as exact copies, and blank ones of them always stay. The first of several near copies stays. Null stays
    null, and texts that lose no line are unchanged. Columns of the names ``n_lines`` and
    ``n_removed`` are replaced, all others are kept.
    """
    docs = docs.drop("n_lines", "n_removed")
    columns, schema = docs.columns, StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count, names = max(1, -(-total // shelf_bytes)), (f"c{columns.index(text_col)}", f"c{columns.index(id_col)}")
    # Plain names, so that no column of the input can clash with those added here.
    docs = docs.toDF(*[f"c{k}" for k in range(len(columns))])
    shelved = docs.withColumn("_shelf", F.pmod(F.xxhash64(names[1], names[0]), F.lit(count)).cast("int"))
    by_shelf = shelved.groupBy("_shelf")
    exact = (by_shelf.applyInArrow(_send_hashes(count, least, names), "bucket long, from_shelf int, hashes binary, docs binary")
             .groupBy("bucket").applyInArrow(_answer_hashes, "_shelf int, copies binary"))
    met = (by_shelf.cogroup(exact.groupBy("_shelf"))
           .applyInArrow(_send_keys(count, errors, least, names), "bucket long, from_shelf int, segments binary, probes binary, lines binary, classes binary")
           .groupBy("bucket").applyInArrow(_answer_keys(errors), "_shelf int, lines binary, groups binary, blocks binary"))
    near = (by_shelf.cogroup(met.unionByName(exact, allowMissingColumns=True).groupBy("_shelf"))
            .applyInArrow(_send_texts(count, errors, least, names),
                          "bucket long, from_shelf int, " + ", ".join(f"{c} binary" for c in (*_SENT, "texts")))
            .groupBy("bucket").applyInArrow(_compare(errors), "_shelf int, copies binary"))
    copies = exact.union(near)
    internal = StructType([StructField(f"c{k}", f.dataType) for k, f in enumerate(schema.fields[:-2])] + schema.fields[-2:])
    return (by_shelf.cogroup(copies.groupBy("_shelf")).applyInArrow(_remove(least, names, docs.columns), internal)
            .toDF(*[f.name for f in schema.fields]))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier one nearly repeats?"""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
