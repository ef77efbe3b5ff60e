"""Many searches against many texts at once, through indexes of substrings instead of a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the substrings that searches meet texts by, longest first.
GRAM_SIZES = (8, 4, 2, 1)


def _grams(text: Column, size: int) -> Column:
    """The distinct substrings of ``size`` characters, none for a shorter text."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - (size - 1)))
    return F.array_distinct(F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda k: text.substr(k, F.lit(size))))


def containing(texts: DataFrame, searches: DataFrame, key: str = "key", text: str = "text", search: str = "search") -> DataFrame:
    """``(search, key)`` for every text that contains a search literally.

    A search takes its substrings of the greatest size that fits into it and looks up the one that
    fewest texts have; only those texts are compared. Searches are taken once each, and null or empty ones
    are in no text.
    """
    wanted = searches.select(F.col(search).alias("search")).where("search != ''").distinct()
    held = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text != ''")
    grams = held.select("key", "text", F.explode(F.flatten(F.array(*[_grams(F.col("text"), n) for n in GRAM_SIZES]))).alias("gram"))
    parts = F.coalesce(*[F.when(F.length("search") >= n, _grams(F.col("search"), n)) for n in GRAM_SIZES])
    asked = wanted.select("search", F.explode(parts).alias("gram"))
    # Count only substrings that are asked for.
    counts = grams.join(asked.select("gram").distinct(), "gram", "left_semi").groupBy("gram").agg(F.count(F.lit(1)).alias("times"))
    rarest = (asked.join(counts, "gram", "left").groupBy("search")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "gram")).alias("least"))
              .where("least.times > 0").select("search", F.col("least.gram").alias("gram")))
    return rarest.join(grams, "gram").where(F.contains("text", "search")).select("search", "key")


def within_edits(texts: DataFrame, searches: DataFrame, edits: int, key: str = "key", text: str = "text",
                 search: str = "search") -> DataFrame:
    """``(search, key, edits)`` for every text that at most ``edits`` changes of one character turn a search into.

    Texts are cut into ``edits + 1`` segments, one of which such a search holds unchanged and at
    most ``edits`` places away. Null or empty texts and searches match nothing.
    """
    parts = edits + 1

    def segments(length: str) -> Column:
        """Number, start and size of each segment of a text of ``length``; the last ones are the longer."""
        return F.expr(f"""transform(sequence(0, {edits}), k -> struct(k as number,
            int(k * ({length} div {parts}) + greatest(0, k - ({parts} - {length} % {parts})) + 1) as start,
            int({length} div {parts} + if(k >= {parts} - {length} % {parts}, 1, 0)) as size))""")

    held = texts.select(F.col(key).alias("key"), F.col(text).alias("text"), F.length(text).alias("length")).where("text != ''")
    held = held.withColumn("s", F.explode(segments("length"))).select(
        "key", "text", "length", "s.number", F.expr("substring(text, s.start, s.size)").alias("part"))
    asked = searches.select(F.col(search).alias("search")).where("search != ''").distinct()
    asked = (asked.withColumn("length", F.explode(F.expr(f"sequence(greatest(1, length(search) - {edits}), length(search) + {edits})")))
             .withColumn("s", F.explode(segments("length")))
             .withColumn("at", F.explode(F.expr(f"sequence(greatest(1, s.start - {edits}), s.start + {edits})")))
             .where("at + s.size - 1 <= length(search)")
             .select("search", "length", "s.number", F.expr("substring(search, at, s.size)").alias("part")).distinct())
    met = asked.join(held, ["length", "number", "part"]).select("search", "key", "text").distinct()
    return (met.withColumn("edits", F.levenshtein("search", "text", edits)).where("edits >= 0")
            .select("search", "key", "edits"))
