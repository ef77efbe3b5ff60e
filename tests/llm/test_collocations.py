"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelframe.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, score string"


def by_counting(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least}
        ranked = []
        for phrase, a in often.items():
            if len(phrase) < 2 or any(100 * b >= 80 * a for q, b in often.items() if len(q) > len(phrase)
                                      and any(q[k:k + len(phrase)] == phrase for k in range(len(q)))):
                continue
            cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_texts() -> list[tuple]:
    """Invented texts with set phrases, odd separators and repeated rows."""
    rng = random.Random(4)
    words = ["a", "b", "Bee", "cé", "É", "d-d", "|", "new", "york", "city", "\x0b", "\x1c", "漢"]
    texts = []
    for _ in range(700):
        parts = [rng.choice(["New  York\tcity", "of the a b", rng.choice(words), rng.choice(words)]) for _ in range(rng.randint(0, 20))]
        texts.append("".join(p + rng.choice([" ", " ", " ", ", ", "\n", ". ", "  ", "?"]) for p in parts))
    rows = [(k, text, rng.choice(["en", "en", "fr", None, "und"]), "x") for k, text in enumerate(texts)]
    return rows + rows[:5] * 9 + [(9, None, "en", None), (9, "", "xx", None), (9, "again and again " * 30000, "long", None)]


@pytest.mark.parametrize("shards, cells, least", [(1, 2**16, 30), (2, 2**12, 8), (3, 64, 5)])
def test_collocations_equal_plain_counting(spark, shards, cells, least):
    rows = made_texts()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=least, top=50, shards=shards, cells=cells)
    assert sorted(map(tuple, got.collect())) == by_counting(rows, least, 50)


def test_tables_without_words_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None), (2, " \n.", "en", "")], SCHEMA)).count() == 0
