"""A compact lexicon: frequent words and their token ids in a minimal acyclic transducer.

Words share their beginnings and their endings as states of one automaton. Each transition holds
how many words it skips, so the sum along a word's path is the word's number, which finds its ids.
The automaton is a flat file that tasks map into memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def compile_lexicon(entries: Mapping[bytes, Sequence[int]], path: str) -> None:
    """Write the transducer of ``entries`` (UTF-8 words without a NUL byte, and their ids)."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...], int]] = []

    def settle(node: list) -> int:
        """The number of the state that ``node`` is, shared with any equal one."""
        final, edges = node
        key = (final, tuple(edges))
        if key not in register:
            register[key] = len(states)
            states.append((final, key[1], final + sum(states[t][2] for _, t in edges)))
        return register[key]

    # Open nodes along the last word; a node is settled once no later word can pass through it.
    path_nodes: list[list] = [[False, []]]
    last = b""
    for word in [*words, None]:
        common = 0
        if word is not None:
            while common < min(len(word), len(last)) and word[common] == last[common]:
                common += 1
        while len(path_nodes) > common + 1:
            done = settle(path_nodes.pop())
            path_nodes[-1][1].append((last[len(path_nodes) - 1], done))
        if word is not None:
            path_nodes += [[False, []] for _ in word[common:]]
            path_nodes[-1][0] = True
            last = word
    root = settle(path_nodes[0])

    keys, targets, skips = [], [], []
    for number, (final, edges, _) in enumerate(states):
        before = int(final)
        for label, target in edges:
            keys.append(number << 8 | label)
            targets.append(target)
            skips.append(before)
            before += states[target][2]
    finals = np.array([s[0] for s in states], np.int64)
    ids = [np.asarray(entries[w], np.int64) for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [np.asarray(x, np.int64) for x in (keys, targets, skips)] + [finals, ends, np.concatenate([[], *ids]).astype(np.int64)]
    header = np.array([root, max(map(len, words), default=0), *map(len, parts)], np.int64)
    with open(path, "wb") as out:
        for part in (header, *parts):
            out.write(part.astype("<i8").tobytes())


class Lexicon:
    """The compiled lexicon, read through a memory map."""

    def __init__(self, path: str):
        data = np.memmap(path, "<i8", "r")
        self.root, self.longest = int(data[0]), int(data[1])
        ends = 8 + np.cumsum(data[2:8])
        self.keys, self.targets, self.skips, self.finals, self.ends, self.ids = (
            data[low:high] for low, high in zip(np.r_[8, ends[:-1]], ends))

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """The number of each word, or -1 for words that the lexicon doesn't hold."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = np.full(len(words), -1, np.int64)
        live = np.flatnonzero((lengths <= self.longest) & (lengths > 0))
        if not len(live) or not len(self.keys):
            return found
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        for step in range(self.longest):
            key = state[live] << 8 | text[starts[live] + step]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            live, place = live[known], place[known]
            state[live] = self.targets[place]
            number[live] += self.skips[place]
            ended = lengths[live] == step + 1
            whole = live[ended & (self.finals[state[live]] == 1)]
            found[whole] = number[whole]
            live = live[~ended]
            if not len(live):
                break
        return found

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.ends[number]:self.ends[number + 1]]
