"""Batch searches against comparing every search with every text."""

from __future__ import annotations

import random

from reelframe.functions.text import fold_text
from reelframe.jobs.inputs import Build
from reelframe.operators.filters import squash_py
from reelframe.operators.text_search import containing, within_edits
from reelframe.plans.audience import search_titles, search_titles_typos


def made_words(seed: int, count: int) -> list[str | None]:
    """Invented short strings over few letters, so that many nearly agree."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aab%é漢", k=rng.randint(0, 12))) for _ in range(count)] + [None, "", "a" * 30]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_indexes_find_what_comparing_all_finds(spark):
    texts, searches = list(enumerate(made_words(1, 150))), made_words(2, 150)
    held = spark.createDataFrame(texts, "key int, text string")
    asked = spark.createDataFrame([(s,) for s in searches], "search string")
    pairs = [(s, k, t) for s in set(searches) for k, t in texts if s and t]
    assert sorted(map(tuple, containing(held, asked).collect())) == sorted((s, k) for s, k, t in pairs if s in t)
    for edits in (0, 1, 2, 3):
        got = sorted(map(tuple, within_edits(held, asked, edits).collect()))
        assert got == sorted((s, k, distance(s, t)) for s, k, t in pairs if distance(s, t) <= edits)


def test_typed_searches_on_the_catalog(spark, sf001):
    features = Build(spark, sf001).features.select("tmdb_id", "titre_id", "titre_str", "titre_clean")
    films = features.collect()
    extra = [(-1, "TT0"), (-2, " tt0"), (-3, "%"), (-4, "--"), (-5, None), (-6, "E"), (-7, films[0].titre_str.upper() + "x"), (-8, films[0].titre_id)]
    queries = spark.read.parquet(f"{sf001}/title_queries.parquet").select("query_id", "query").union(
        spark.createDataFrame(extra, "query_id bigint, query string"))
    held, typed = [], []
    for query_id, query in queries.collect():
        low = (query or "").lower()
        wanted = low if low.startswith("tt") else squash_py(fold_text(low))
        titles = {f.tmdb_id: squash_py(fold_text(f.titre_clean)) for f in films}
        found = [f for f in films if wanted and wanted in (f.titre_id if low.startswith("tt") else titles[f.tmdb_id])]
        held += [(query_id, f.tmdb_id, f.titre_id, f.titre_str) for f in found] or [(query_id, None, None, None)]
        if wanted and not low.startswith("tt"):
            typed += [(query_id, f.tmdb_id, f.titre_str, distance(wanted, titles[f.tmdb_id])) for f in films
                      if titles[f.tmdb_id] and abs(len(wanted) - len(titles[f.tmdb_id])) <= 2 and distance(wanted, titles[f.tmdb_id]) <= 2]
    assert sorted(map(tuple, search_titles(features, queries).collect()), key=str) == sorted(held, key=str)
    assert sorted(map(tuple, search_titles_typos(features, queries).collect())) == sorted(typed)
    assert len(typed) > 5
