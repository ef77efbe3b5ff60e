"""Deduplication operators against brute-force versions on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelframe.llm import line_join, shelves
from reelframe.llm.exact_copies import exact_copies
from reelframe.llm.line_join import edit_distance_within, remove_repeated_lines
from reelframe.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, shelf string, n_removed string, root int"


def invented(seed: int) -> list[tuple]:
    """Made-up rows: near and exact copies, shared passages, repeated and null ids, odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    bases = [rng.choices(vocabulary, k=rng.randint(1, 90)) for _ in range(25)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 12])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words[3:3] = bases[0][:40]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\x0b"]) for w in words))
    texts += ["", None, " \n ", "One", "one", "a b c d", "A B C D", "word " * 3000, texts[0].upper()]
    rows = [(k, text, "x", "y", 1) for k, text in enumerate(texts)]
    return rows + [rows[5], (7, texts[9], "x", "y", 1), (None, texts[3], None, None, None), (None, None, None, None, None)]


def texts_of(rows):
    return [(row[0], row[1] or "") for row in rows]


def same(got, expected) -> None:
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, expected)))


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_all_windows(spark, seed):
    rows = texts_of(invented(seed))
    docs = [(-2**63 if doc_id is None else doc_id, WORD.findall(text)) for doc_id, text in rows]
    first: dict = {}
    for doc_id, words in docs:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = []
    for (doc_id, words), (own_id, _) in zip(docs, rows):
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < doc_id:
                gone[k:k + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected.append((own_id, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    docs = spark.createDataFrame(invented(seed), SCHEMA)
    same(remove_repeated_passages(docs, with_text=True, shelf_bytes=5000).collect(), expected)


def test_exact_copies_keep_the_longest_then_the_first(spark):
    rows = texts_of(invented(3))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id is None, doc_id))
    expected = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(m[2], members[0][2], len(members), k == 0, digest) for k, m in enumerate(members)]
    for cells in (2**25, 64):  # a full filter only sends more rows to the exact grouping
        same(exact_copies(spark.createDataFrame(invented(3), SCHEMA), cells=cells).collect(), expected)


def test_edit_distance_within_matches_the_full_table():
    rng = random.Random(4)
    for _ in range(3000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            after = [i + 1]
            for j, y in enumerate(b):
                after.append(min(row[j] + (x != y), row[j + 1] + 1, after[-1] + 1))
            row = after
        for errors in (1, 2, 3):
            assert edit_distance_within(a, b, errors) == (row[-1] <= errors)


@pytest.mark.parametrize("errors", [1, 2, 3])
def test_repeated_lines_match_all_pairs(spark, errors):
    rng = random.Random(errors)
    bases = ["".join(rng.choices("abcdé ", k=rng.randint(5, 50))) for _ in range(40)]
    rows = []
    for doc_id in range(120):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(bases))
            for _ in range(rng.randint(0, 4)):
                line[rng.randint(0, len(line)):][:1] = rng.choices("abcd", k=rng.randint(0, 2))
                k = rng.randint(0, len(line))
                line[k:k + rng.randint(0, 1)] = rng.choices("abcd", k=rng.randint(0, 1))
            lines.append("".join(line))
        rows.append((doc_id, None if doc_id % 40 == 7 else "\n".join(lines), "x", "y", 1))
    seen, short, expected = [], [], []
    for doc_id, text, *_ in rows:
        kept, removed = [], 0
        for line in (text or "").split("\n"):
            raw = line.encode()
            near = len(raw) >= 12 and any(
                edit_distance_within(raw, other, max(errors, min(len(raw), len(other)) // 10)) for other in seen)
            near |= bool(raw.strip()) and raw in short
            (seen if len(raw) >= 12 else short).append(raw)
            removed += near
            kept += [] if near else [line]
        expected.append((doc_id, "\n".join(kept) if removed else text, removed))
    left = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), errors, 12, shelf_bytes=800)
    assert left.columns == ["doc_id", "text", "shelf", "root", "n_lines", "n_removed"]
    same(left.select("doc_id", "text", "n_removed").collect(), expected)


def test_long_lines_with_replaced_words_are_removed(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    first = [rng.choices(vocabulary, k=size) for size in (11, 12, 19, 25, 40, 90, 300) for _ in range(6)]
    second = []
    for words in first:
        again = list(words)
        for k in rng.sample(range(len(words)), max(1, len(words) // 20)):
            again[k] = "".join(rng.choices("klmno", k=5))
        second.append(again)
    rows = [(k, " ".join(words)) for k, words in enumerate(first + second)]
    rows.append((len(rows), " ".join(first[0][:6] + second[9][:5])))  # half of it is new
    left = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), shelf_bytes=3000)
    assert sorted(r.doc_id for r in left.collect() if r.n_removed) == list(range(len(first), 2 * len(first)))


@pytest.mark.parametrize("spread", ["evenly", "at random"])
def test_edits_in_a_tenth_of_the_words_are_all_found(spark, spread):
    rng = random.Random(spread)
    first, second = [], []
    for size in range(60, 500, 8):
        words = []
        while len(" ".join(words)) < size or len(words) < 10:
            words.append("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))))
        edits = len(words) // 10
        at = rng.sample(range(len(words)), edits) if spread == "at random" else [(k + 1) * len(words) // (edits + 1) for k in range(edits)]
        again = list(words)
        for k in at:
            place = rng.randrange(len(again[k]))
            again[k] = again[k][:place] + rng.choice(["", "x", "xy"]) + again[k][place + 1:]
        first.append(" ".join(words))
        second.append(" ".join(again))
    docs = spark.createDataFrame([(k, line, k, "s", "c") for k, line in enumerate(first + second)],
                                 "doc_id long, text string, n_lines int, _shelf string, c0 string")
    left = remove_repeated_lines(docs, shelf_bytes=4000)
    assert left.columns == ["doc_id", "text", "_shelf", "c0", "n_lines", "n_removed"]
    assert sorted(r.doc_id for r in left.collect() if r.n_removed) == list(range(len(first), 2 * len(first)))


def test_short_lines_go_as_exact_copies_only(spark):
    rows = [(1, "All rights reserved.\n\n  \nOne"), (2, "Two\n\n  \nAll rights reserved."), (3, "All rights reserved!\nTwo\nTwo")]
    left = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in left] == [(rows[0][1], 0), ("Two\n\n  ", 1), ("All rights reserved!", 2)]


def test_lines_of_a_frequent_template_are_compared_in_blocks():
    keys, hashes = np.full(90, 7, np.uint64), np.arange(90, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    buckets, parts, owners = line_join._block_pairs(keys, np.arange(90), np.full(90, 9), hashes, 4)
    groups = defaultdict(set)
    for bucket, part, owner in zip(buckets.tolist(), parts.tolist(), owners.tolist()):
        groups[bucket, part].add(owner)
    assert max(map(len, groups.values())) < 45
    assert {(a, b) for g in groups.values() for a in g for b in g} == {(a, b) for a in range(90) for b in range(90)}


def test_a_large_group_of_lines_is_compared_in_few_rounds(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh", k=40)).encode() for _ in range(600)]  # invented
    texts += [text[:20] + b"x" + text[21:] for text in texts[300:500]]
    rounds, test = [], line_join.Texts.maybe_near
    monkeypatch.setattr(line_join.Texts, "maybe_near", lambda self, *pairs: rounds.append(len(pairs[0])) or test(self, *pairs))
    copy = line_join.near_copies(np.zeros(len(texts), np.uint64), np.arange(len(texts)), np.arange(len(texts)), texts, 2)
    assert np.flatnonzero(copy).tolist() == list(range(600, 800))
    assert len(rounds) < 40 and max(rounds) <= line_join.PAIRS


def test_only_lines_of_like_size_meet_and_near_copies_meet_in_few_groups():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    template = rng.choices(vocabulary, k=80)
    texts = []
    for _ in range(60):  # near copies, each with other words replaced
        words = list(template)
        for k in rng.sample(range(80), 5):
            words[k] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(template[:12] + rng.choices(vocabulary, k=size)) for size in (20, 200, 400, 800)]
    shelf = pa.table({"_shelf": pa.array([0] * len(texts), pa.int32()), "text": texts, "doc_id": list(range(len(texts)))})
    known = pa.table({"copies": pa.array([b""], pa.binary())})
    answer = line_join._answer_keys(2)(line_join._send_keys(1, 2, 24, ("text", "doc_id"))(shelf, known))
    met = np.concatenate([shelves.unsqueezed(x, np.uint32, True) for x in answer["lines"].to_pylist()])
    assert len(np.unique(met)) == 60
    assert len(met) < 60 * 12  # they share some 30 keys each
