"""Distributions and summaries of the film catalog.

Every function takes catalog rows (the ``movies`` layout) and returns a small table. Quantiles
are exact linear-interpolation percentiles; one-decimal means are computed on integer tenths
and rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.numbers import mean_rating_1
from reelframe.operators.ranking import top_k
from reelframe.settings import CatalogThresholds


def _per_genre(catalog: DataFrame, *cols: str) -> DataFrame:
    exploded = catalog.select(F.explode("titre_genres").alias("genre"), *cols)
    return exploded.where(F.col("genre").isNotNull())


def _per_country(catalog: DataFrame, *cols: str) -> DataFrame:
    exploded = catalog.select(F.explode("production_countries").alias("country"), *cols)
    return exploded.where(F.col("country").isNotNull())


def rating_histogram(catalog: DataFrame, width: float = 0.1) -> DataFrame:
    """Film count per rating bin of ``width``, binned on integer tenths."""
    t = F.round(F.col("rating_avg") * 10)
    bin_start = F.round(F.floor(t / F.lit(width * 10)) * F.lit(width), 1)
    return (catalog.where(F.col("rating_avg").isNotNull())
            .groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("films")))


def rating_summary(catalog: DataFrame) -> DataFrame:
    """Median rating and the size of the largest group of films sharing one rating."""
    counts = (catalog.where(F.col("rating_avg").isNotNull())
              .groupBy("rating_avg").agg(F.count(F.lit(1)).alias("n")))
    return counts.agg(F.percentile("rating_avg", F.lit(0.5), F.col("n")).alias("median_rating"),
                      F.max("n").alias("modal_count"))


def _with_overall(per_label: DataFrame, **stats) -> DataFrame:
    """Add statistics over all rows of a small per-label table to each of its rows.

    All statistics come from one uncorrelated scalar subquery (a struct), computed once and
    then used as a constant; the per-label table is never joined to itself.
    """
    overall = per_label.select(F.struct(*[expr.alias(name) for name, expr in stats.items()])).scalar()
    return (per_label.withColumn("_overall", overall)
            .select(*per_label.columns, *[F.col(f"_overall.{name}").alias(name) for name in stats]))


def films_by_decade(catalog: DataFrame) -> DataFrame:
    """Film count per decade label, with the median of those counts on every row."""
    counts = (catalog.where(F.col("cuts").isNotNull())
              .groupBy("cuts").agg(F.count(F.lit(1)).alias("films")))
    return _with_overall(counts, median_films=F.percentile("films", F.lit(0.5)))


def votes_by_decade(catalog: DataFrame) -> DataFrame:
    """Mean votes per decade label, with the quartiles of those means on every row."""
    means = (catalog.where(F.col("cuts").isNotNull())
             .groupBy("cuts").agg(F.avg("rating_votes").alias("mean_votes")))
    return _with_overall(means, q1=F.percentile("mean_votes", F.lit(0.25)),
                         q2=F.percentile("mean_votes", F.lit(0.5)),
                         q3=F.percentile("mean_votes", F.lit(0.75)))


def rating_by_decade(catalog: DataFrame) -> DataFrame:
    """Mean rating per decade label, one decimal."""
    return (catalog.where(F.col("cuts").isNotNull())
            .groupBy("cuts").agg(mean_rating_1(F.col("rating_avg")).alias("mean_rating")))


def genre_counts(catalog: DataFrame) -> DataFrame:
    """Films per genre; a film counts once in each genre it lists."""
    return _per_genre(catalog).groupBy("genre").agg(F.count(F.lit(1)).alias("films"))


def films_by_genre(catalog: DataFrame) -> DataFrame:
    """Films per genre with a rank by count ascending, then name."""
    counts = genre_counts(catalog)
    return counts.withColumn("rank", F.row_number().over(Window.orderBy("films", "genre")))


def rating_by_genre(catalog: DataFrame) -> DataFrame:
    """Mean rating per genre, one decimal."""
    return (_per_genre(catalog, "rating_avg").groupBy("genre")
            .agg(mean_rating_1(F.col("rating_avg")).alias("mean_rating")))


def modal_genre(catalog: DataFrame) -> DataFrame:
    """The genre with most films; ties go to the smallest name. No row for an empty catalog."""
    return top_k(genre_counts(catalog), [F.col("films").desc(), F.col("genre")], 1).drop("rank")


def runtime_box(catalog: DataFrame) -> DataFrame:
    """Runtime quartiles, whiskers at the extreme values within 1.5 IQR, and the outliers."""
    runtimes = catalog.where(F.col("titre_duree").isNotNull()).select("titre_id", "titre_duree")
    d = F.col("titre_duree")
    quartiles = runtimes.select(
        F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).scalar()
    # The quartiles are one scalar subquery; every row carries them for the fence tests.
    fenced = runtimes.withColumn("_q", quartiles)
    q1, median, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = (d >= lo) & (d <= hi)
    # Outlier ids are the rows outside the fences: the only list this report returns.
    return fenced.agg(
        F.any_value(q1).alias("q1"), F.any_value(median).alias("median"), F.any_value(q3).alias("q3"),
        F.min(F.when(d >= lo, d)).alias("lower_whisker"),
        F.max(F.when(d <= hi, d)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
        F.sort_array(F.collect_list(F.when(~inside, F.col("titre_id")))).alias("outlier_ids"))


def runtime_box_by_decade(catalog: DataFrame) -> DataFrame:
    """Five-number runtime summary per decade label (no outlier handling)."""
    d = F.col("titre_duree")
    return (catalog.where(F.col("cuts").isNotNull() & d.isNotNull()).groupBy("cuts").agg(
        F.min(d).alias("min"), F.percentile(d, F.lit(0.25)).alias("q1"),
        F.percentile(d, F.lit(0.5)).alias("median"), F.percentile(d, F.lit(0.75)).alias("q3"),
        F.max(d).alias("max")))


def distinct_genre_combinations(catalog: DataFrame) -> DataFrame:
    """Each distinct genre array (order and repeats significant) with its film count."""
    return catalog.groupBy("titre_genres").agg(F.count(F.lit(1)).alias("films"))


def threshold_drift(cleaned: DataFrame, t: CatalogThresholds = CatalogThresholds()) -> DataFrame:
    """Whether the catalog's extremes differ from the thresholds (all true when empty)."""
    ext = cleaned.agg(F.min("titre_date_sortie").alias("y"), F.min("rating_avg").alias("r"),
                      F.min("rating_votes").alias("v"), F.min("titre_duree").alias("lo"),
                      F.max("titre_duree").alias("hi"))

    def differs(c: str, value) -> F.Column:
        return F.coalesce(F.col(c) != F.lit(value), F.lit(True))

    flags = ext.select(differs("y", t.min_year).alias("year_drift"),
                       differs("r", t.min_rating).alias("rating_drift"),
                       differs("v", t.min_votes).alias("votes_drift"),
                       differs("lo", t.min_runtime).alias("runtime_min_drift"),
                       differs("hi", t.max_runtime).alias("runtime_max_drift"))
    return flags.withColumn("drift", F.col("year_drift") | F.col("rating_drift") | F.col("votes_drift")
                            | F.col("runtime_min_drift") | F.col("runtime_max_drift"))


def decade_overview(catalog: DataFrame) -> DataFrame:
    """Per decade label: films, mean votes, mean rating and the runtime spread, in one pass."""
    d = F.col("titre_duree")
    return (catalog.where(F.col("cuts").isNotNull()).groupBy("cuts").agg(
        F.count(F.lit(1)).alias("films"), F.avg("rating_votes").alias("mean_votes"),
        mean_rating_1(F.col("rating_avg")).alias("mean_rating"),
        F.min(d).alias("runtime_min"), F.percentile(d, F.lit(0.5)).alias("runtime_median"),
        F.max(d).alias("runtime_max")))


def country_counts(catalog: DataFrame) -> DataFrame:
    """Films and mean rating per production country, from one aggregation."""
    return (_per_country(catalog, "rating_avg").groupBy("country")
            .agg(F.count(F.lit(1)).alias("films"),
                 mean_rating_1(F.col("rating_avg")).alias("mean_rating")))


def top_countries(catalog: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` production countries by film count (ties by code)."""
    ranked = top_k(country_counts(catalog), [F.col("films").desc(), F.col("country")], top)
    return ranked.select("rank", "country", "films")


def top_countries_rating(catalog: DataFrame, top: int = 10) -> DataFrame:
    """As :func:`top_countries`, with the countries' mean rating."""
    ranked = top_k(country_counts(catalog), [F.col("films").desc(), F.col("country")], top)
    return ranked.select("rank", "country", "films", "mean_rating")


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10000,
                     value_name: str = "value") -> DataFrame:
    """Approximate quantiles of a column, one row per ``q``.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the work is one pass
    with a partial aggregation; the rank error is at most ``1 / accuracy`` of the row count.
    """
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, accuracy).alias("_values"))
    return sketch.select(F.posexplode("_values").alias("_i", value_name)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col(value_name).cast("bigint").alias(value_name))


def approx_distinct_per_group(df: DataFrame, group: str, column: str, rsd: float = 0.005,
                              value_name: str = "distinct") -> DataFrame:
    """Approximate distinct count of ``column`` per group (HyperLogLog++ sketches).

    Sketches are merged map-side, so a hot value or a very large group costs no more than a
    small one; the relative standard error is ``rsd``.
    """
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.approx_count_distinct(column, rsd).alias(value_name)))


def catalog_totals(films: DataFrame) -> DataFrame:
    """Films, votes and mean rating by decade, genre and country, with every subtotal.

    ``all_cuts``, ``all_genres`` and ``all_countries`` mark a dimension that is totalled; a null
    value without the mark stands for films that lack one. A film becomes one row per combination of
    its own values and the totals, so it counts once per group without a distinct count.
    """
    def choices(values: Column) -> Column:
        """The distinct values, or null for none, and last the total."""
        own = F.array_distinct(F.when(F.size(values) > 0, values).otherwise(F.array(F.lit(None).cast("string"))))
        marked = F.transform(own, lambda v: F.struct(v.alias("value"), F.lit(False).alias("total")))
        return F.concat(marked, F.array(F.struct(F.lit(None).cast("string").alias("value"), F.lit(True).alias("total"))))

    rows = films.select("rating_votes", "rating_avg", "titre_genres", "production_countries", F.explode(choices(F.array("cuts"))).alias("c"))
    rows = rows.withColumn("g", F.explode(choices(F.col("titre_genres")))).withColumn("p", F.explode(choices(F.col("production_countries"))))
    return (rows.groupBy("c", "g", "p").agg(F.count(F.lit(1)).alias("films"), F.sum("rating_votes").alias("votes"), F.avg("rating_avg").alias("rating"))
            .select(F.col("c.value").alias("cuts"), F.col("g.value").alias("genre"), F.col("p.value").alias("country"),
                    F.col("c.total").alias("all_cuts"), F.col("g.total").alias("all_genres"), F.col("p.total").alias("all_countries"),
                    "films", "votes", "rating"))
