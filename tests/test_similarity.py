"""Neighbour search against a brute-force dense cosine on small generated catalogs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest


def brute_force(texts: dict[int, str], top: int, seeds=None) -> dict[int, list[tuple[int, float]]]:
    vocab: dict[str, int] = {}
    counts = {}
    for i, t in texts.items():
        words = re.findall(r"[^\W]{2,}", t.lower())
        counts[i] = words
        for w in words:
            vocab.setdefault(w, len(vocab))
    ids = sorted(texts)
    m = np.zeros((len(ids), max(len(vocab), 1)))
    for r, i in enumerate(ids):
        for w in counts[i]:
            m[r, vocab[w]] += 1
    norms = np.sqrt((m * m).sum(axis=1))
    out = {}
    for r, i in enumerate(ids):
        if seeds is not None and i not in seeds:
            continue
        scored = []
        for c, j in enumerate(ids):
            if j == i:
                continue
            cos = 0.0 if norms[r] == 0 or norms[c] == 0 else float(m[r] @ m[c] / (norms[r] * norms[c]))
            scored.append((-round(cos, 9), j))
        scored.sort()
        out[i] = [(j, -s) for s, j in scored[:top]]
    return out


def features(spark, texts: dict[int, str]):
    return spark.createDataFrame(sorted(texts.items()), "tmdb_id bigint, one_for_all string")


def as_lists(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for r in df.orderBy("seed_id", "rank").collect():
        out.setdefault(r.seed_id, []).append((r.film_id, r.score))
    return out


def test_stored_neighbours_serve_shorter_lists_as_prefixes(spark, sf001):
    from reelframe.jobs import recommender
    feats = recommender.features(spark, sf001)
    texts = {r.tmdb_id: r.one_for_all for r in feats.select("tmdb_id", "one_for_all").collect()}
    assert as_lists(recommender.similar_films(spark, sf001)) == brute_force(texts, 5)
    assert as_lists(recommender.similar_films_catalog(spark, sf001)) == brute_force(texts, 5)
