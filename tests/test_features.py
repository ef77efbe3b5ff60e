"""Recommender features against a plain-Python restatement of the normalization rules."""

from __future__ import annotations

import re
import unicodedata

from comparing import duckdb_rows
from reelframe.jobs import recommender
from reelframe.jobs.recommender import BUILD_DISPLAY_CATALOG_SQL
from reelframe.operators import filters
from reelframe.plans.details import french_stop_words


def fold(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def squash(s: str) -> str:
    for ch in " -':":
        s = s.replace(ch, "")
    return s.lower()


def expected_features(display_rows, columns, lemmas, stop_words):
    out = {}
    for row in display_rows:
        r = dict(zip(columns, row))
        folded = {c: fold(r[c] if r[c] is not None else "None")
                  for c in ("titre_genres", "actors", "director", "keywords", "titre_clean", "overview")}
        words = re.findall(r"[a-z]+", folded["overview"].lower())
        words = [lemmas.get(w, w) for w in words if w not in stop_words]
        feats = {c: squash(folded[c]) for c in ("titre_genres", "actors", "director", "keywords")}
        feats["overview"] = squash(" ".join(words))
        feats["titre_clean"] = folded["titre_clean"]
        feats["one_for_all"] = " ".join([feats["keywords"], feats["actors"], feats["director"],
                                         feats["titre_genres"]])
        out[int(r["tmdb_id"])] = feats
    return out


def test_french_stop_words_include_accented_forms(spark):
    words = french_stop_words()
    assert {"de", "la", "été", "même"} <= set(words) and len(words) > 100


def test_features_match_a_plain_python_restatement(spark, sf001):
    cols, rows = duckdb_rows(BUILD_DISPLAY_CATALOG_SQL, sf001)
    lemmas = {r.word: r.lemma for r in spark.read.parquet(f"{sf001}/lemmas.parquet").collect()}
    want = expected_features(list(rows.elements()), cols, lemmas, set(french_stop_words()))
    got = {r.tmdb_id: {c: r[c] for c in ("titre_genres", "actors", "director", "keywords", "overview",
                                          "titre_clean", "one_for_all")}
           for r in recommender.features(spark, sf001).collect()}
    assert got == want


def test_search_title_on_the_catalog(spark, sf001):
    feats = recommender.features(spark, sf001)
    titles = {r.tmdb_id: (r.titre_id, r.titre_clean) for r in feats.collect()}
    query = "ÏMI  les"
    wanted = squash(fold(query.lower()))
    matches = sorted(i for i, (_, t) in titles.items() if t is not None and wanted in squash(fold(t)))
    got = [r.tmdb_id for r in filters.search_title(feats, query, 3).collect()]
    assert got == matches[:3]
    some_id = titles[matches[0]][0] if matches else "tt"
    by_id = [r.tmdb_id for r in filters.search_title(feats, some_id.upper(), 10).collect()]
    assert by_id == sorted(i for i, (tid, _) in titles.items() if some_id.lower() in tid)[:10]


def test_overviews_are_lemmatized_word_by_word(spark, sf001):
    import re

    from reelframe.functions.text import fold_text
    from reelframe.jobs.inputs import Build
    from reelframe.plans.details import clean_overviews, french_stop_words
    b = Build(spark, sf001)
    lemmas = {r.word: r.lemma for r in b.sources.lemmas().collect()}
    stop = set(french_stop_words())
    display = b.display.select("tmdb_id", "overview")
    expected = {}
    for r in display.collect():
        words = re.findall("[a-z]+", fold_text("None" if r.overview is None else r.overview).lower())
        expected[r.tmdb_id] = " ".join(lemmas.get(w, w) for w in words if w not in stop)
    assert {r.tmdb_id: r.overview for r in clean_overviews(display, b.sources.lemmas()).collect()} == expected
