"""Mixing, vector search, page extraction, the quality classifier and the pipeline."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelframe.llm.main_text import extract_main_text, main_text
from reelframe.llm.quality import held_out, score_texts
from reelframe.llm.source_mix import mix_sources
from reelframe.llm.vector_search import nearest_vectors


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (k * 7 % 90), f"s{k % 5}" if k % 6 else None) for k in range(3000)] + [(1, None, "empty"), (None, "a b", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    left, free, expected = 1.5 * sum(sizes.values()), set(names), {}
    while full := {n for n in free if left * weight[n] / sum(weight[f] for f in free) > 2 * sizes[n]}:
        expected |= {n: 2 * sizes[n] for n in full}
        left -= sum(2 * sizes[n] for n in full)
        free -= full
    expected |= {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
    for name in names:
        assert target[name] == pytest.approx(expected[name])
        assert abs(taken[name] - target[name]) <= 200
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_best_vectors_match_all_products(spark):
    rows = [(k, [math.sin(k * d) for d in range(1, 9)], "x") for k in range(300)] + [(k, [0.5] * 8, "x") for k in range(300, 340)]
    rows += [(400, None, "x"), (420, [1.0, None], "x"), (440, [float("nan")] * 8, "x"), (460, [], "x"), (480, [1.0, 2.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in vectors.collect() if r.vec_id < 400]
    expected = []
    for query_id, query in whole:
        if query_id % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != query_id)
            expected += [(query_id, k + 1, i, -s) for k, (s, i) in enumerate(scores[:20])]
    assert sorted(map(tuple, nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect())) == expected


# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies.</div><script>var t = "</p>";</script><article><h1>A &amp; B</h1><p>First <b>bold</b>
text, with  space.<p>Second; and&nbsp;last.<!-- <p>no --></p><p>x</p><div id="comments"><p>Great read, thanks a lot, friend!</p></div>
</article><aside>More</aside><form>Name</form><footer>Imprint, address, and a very long line of text.</footer>"""


def test_main_text_is_the_article_only(spark):
    assert main_text(PAGE) == "A & B\n\nFirst bold text, with space.\n\nSecond; and last.\n\nx"
    assert main_text("<p>Only text, no article.") == "Only text, no article."
    assert [main_text(p) for p in (None, "", "<nav>Menu</nav>", "<script>x", "<!-- a")] == [""] * 5
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old")], "page_id int, html string, text string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, len(main_text(PAGE))), (2, 0)]


@pytest.mark.parametrize("inner", ["blockquote", "ul", "section", "div"])
def test_main_text_keeps_what_surrounds_a_long_part(inner):
    a, b, c, d = (letter * size for letter, size in zip("abcd", (200, 300, 300, 200)))
    item = "li" if inner == "ul" else "p"
    page = f"<body><div><p>{a}</p><{inner}><{item}>{b}</{item}><{item}>{c}</{item}></{inner}><p>{d}</p></div></body>"
    assert main_text(page) == "\n\n".join([a, b, c, d])


@pytest.mark.parametrize("start", [
    "<body class='has-sidebar'><div>", "<body><div class='content no-comments'>", "<body><article class='post tag-social'>",
    "<body class='search'><div>", "<body><form><div>", "<body><div id='widget'>"])
def test_main_text_keeps_what_wraps_the_article(start):
    page = f"{start}<p>The first paragraph.<p>The second one.</p><div class='site-footer'>Imprint</div>"
    assert main_text(page) == "The first paragraph.\n\nThe second one."


def test_classifier_tells_unseen_texts_apart(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", F.lit("x").alias("score"))
    labels = spark.read.parquet(f"{tiny}/labels.parquet")
    odd = spark.createDataFrame([(None, None, None), (-1, "", None)], "doc_id long, text string, score string")
    scored = score_texts(docs.union(odd), labels, lambda i: ~held_out(i))
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count() + 2
    unseen = scored.join(labels, "doc_id").where(held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    right = unseen.agg(F.avg((F.col("score").cast("double") >= 0.5).cast("int").eqNullSafe(F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, tiny), "test-stage")
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tiny).count() == docs.count()


def test_stages_take_any_further_columns_and_odd_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["copies", "score", "_shelf", "_row", "_copy", "n_lines", "n_removed"]
    schema = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{name} string" for name in names)
    rows = [(k, f"text number {k} is its own " + chr(97 + k) * 9, None if k % 2 else "web", 30, *names) for k in range(12)]
    rows += [(None, None, None, None, *names), (3, "", "web", 0, *names), rows[0]]
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for number, (_, step) in enumerate(corpus_pipeline.STAGES[:-1]):
            docs = corpus_pipeline.stage(step(spark, docs, str(tmp_path)), "test-stage")
            assert docs.columns == schema.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
            assert all(list(r[4:]) == names for r in docs.collect())
            if number == 0:
                assert docs.count() == len(table)  # nothing was learned, so nothing is rejected
        assert (docs.count() > 0) == bool(table)
