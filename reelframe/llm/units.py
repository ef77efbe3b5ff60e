"""Token ids of whole texts by a byte-level BPE vocabulary, each distinct word merged once.

The UTF-8 bytes of many texts are cut where the tokenizer always starts a new piece: before the
space of a word, and between ASCII letters and other ASCII characters. Equal units are found by
Arrow's dictionary encoding, and their ids are gathered in bulk.
"""

from __future__ import annotations

import functools
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelframe.llm.byte_pairs import Vocabulary

#: Units that a task remembers before it starts anew.
_MEMORY = 1_000_000

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([k < 128 and chr(k).isalpha() for k in range(256)])
#: ASCII characters that are neither letters nor blank.
_MARK = (np.arange(256) < 128) & ~_BLANK & ~_LETTER
#: White space outside ASCII. Texts with any are left to the tokenizer.
_WIDE_BLANKS = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def unit_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where each unit starts in the bytes ``data`` of many texts, which start at ``texts``."""
    before, here = data[:-1], data[1:]
    word = _BLANK[before] & ~_BLANK[here]
    word[texts[(texts > 0) & (texts < len(data))] - 1] = False
    cut = np.zeros(len(data) + 1, bool)
    # The tokenizer looks for endings such as 's after an apostrophe, so a letter there starts no unit.
    cut[1:-1] = (word & (before != 0x20)) | (_LETTER[before] & _MARK[here]) | (_MARK[before] & (before != 0x27) & _LETTER[here])
    cut[:-2] |= word
    cut[texts] = True
    return np.flatnonzero(cut[:-1])


class UnitEncoder:
    """Encodes many texts at a time, remembering the ids of every unit."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        self.odd = "|".join([_WIDE_BLANKS, *map(re.escape, self.vocabulary.added)])
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and where each text ends in it. Null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, self.odd)
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        ids, ends = self._gather(pc.if_else(odd, "", texts) if len(rows) else texts)
        if not len(rows):
            return ids, ends
        found = [np.array(x.ids, np.int32) for x in self.vocabulary.tokenizer.encode_batch_fast(
            texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)]
        parts = [x for pair in zip(np.split(ids, ends[rows]), found) for x in pair]
        more = np.zeros(len(ends), np.int64)
        more[rows] = list(map(len, found))
        return np.concatenate([*parts, ids[ends[rows[-1]]:]]), ends + np.cumsum(more)

    def _gather(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        data, bounds = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
        starts = unit_starts(data, bounds)
        units = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        words = units.dictionary.to_pylist()
        if len(self.known) > _MEMORY:
            self.known.clear()
        self._learn([w for w in words if w not in self.known])
        found = [self.known[w] for w in words]
        widths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, at = np.frombuffer(b"".join(found), "<i4"), units.indices.to_numpy()
        counts = widths[at]
        stops = np.r_[0, np.cumsum(counts)]
        ids = flat[np.repeat((np.cumsum(widths) - widths)[at] - stops[:-1], counts) + np.arange(stops[-1])]
        return ids, stops[np.searchsorted(starts, bounds[1:])]

    def _learn(self, words: list[bytes]) -> None:
        """Merge new words; those of ASCII letters need no splitting first."""
        bare = [w.isalpha() and w.isascii() for w in words]
        self.known.update((w, self.vocabulary.merge_stem(w.decode())) for w in compress(words, bare))
        others = list(compress(words, [not x for x in bare]))
        self.known.update(zip(others, self.vocabulary.encode_words([w.decode() for w in others])))


@functools.lru_cache(maxsize=1)
def unit_encoder(definition: str) -> UnitEncoder:
    """The encoder of this worker process, which later tasks find with all the units it knows."""
    return UnitEncoder(definition)
