"""Ratings explained by who rates, what is rated, and what kind of film the user likes.

A rating is predicted as the mean of all ratings plus one effect each of the film, the user, and the
user's liking for the film's kind. An effect is the mean of what the others leave unexplained,
drawn towards 0 where it rests on few ratings. The effects are estimated in turn, a few times over;
every step is one aggregation, so a film that everybody rated is summed up before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.ranking import top_k_per_group
from reelframe.sources.sinks import stage

#: Key of each effect, and the number of ratings at which it counts half.
EFFECTS = {"film": (["film"], 3.0), "user": (["user"], 10.0), "kind": (["user", "kind"], 30.0)}
ROUNDS = 3


class Tastes:
    """Effects learned from ``rated(user, film, kind, rating)``; ``kind`` is never null."""

    def __init__(self, rated: DataFrame, rounds: int = ROUNDS):
        self.mean = rated.agg(F.avg("rating")).first()[0] or 0.0
        self.effects: dict[str, DataFrame] = {}
        rows = rated.select("user", "film", "kind", (F.col("rating") - self.mean).alias("rest"),
                            *[F.lit(0.0).alias(f"of_{name}") for name in EFFECTS])
        for _ in range(rounds):
            for name, (key, few) in EFFECTS.items():
                others = sum((F.col(f"of_{other}") for other in EFFECTS if other != name), F.lit(0.0))
                effect = stage(rows.groupBy(*key).agg((F.sum(F.col("rest") - others) / (F.count(F.lit(1)) + few)).alias(f"of_{name}")), f"effect-{name}")
                self.effects[name] = effect
                rows = rows.drop(f"of_{name}").join(effect, key)
            rows = stage(rows, "explained")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs(user, film, kind, ...)`` with ``predicted``; what was never rated has no effect."""
        for name, (key, _) in EFFECTS.items():
            pairs = pairs.join(self.effects[name], key, "left")
        names = [f"of_{name}" for name in EFFECTS]
        return pairs.withColumn("predicted", sum((F.coalesce(n, F.lit(0.0)) for n in names), F.lit(self.mean))).drop(*names)

    def best_films(self, films: DataFrame, users: DataFrame, seen: DataFrame, top: int) -> DataFrame:
        """``(user, rank, film, predicted)``: the ``top`` of ``films(film, kind)`` for each of ``users``, without those seen.

        Within a kind all users order the films alike. So a user who has seen ``n`` films of a kind
        needs to look at its first ``top + n`` only. Kinds are few, such as the main genre.
        """
        number = (seen.select("user", "film").distinct().join(films, "film").groupBy("user", "kind")
                  .agg((F.count(F.lit(1)) + top).cast("int").alias("looks")))
        number = stage(number, "looks")
        most = number.agg(F.max("looks")).first()[0] or top
        liked = films.join(self.effects["film"], "film", "left").withColumn("of_film", F.coalesce("of_film", F.lit(0.0)))
        shelves = stage(top_k_per_group(liked, ["kind"], [F.col("of_film").desc(), F.col("film")], most, "place").select("kind", "place", "film"), "shelves")
        kinds = shelves.agg(F.collect_set("kind").alias("kinds")).select("kinds").scalar()
        looks = (users.select("user").distinct().withColumn("kind", F.explode(kinds)).join(number, ["user", "kind"], "left")
                 .withColumn("place", F.explode(F.sequence(F.lit(1), F.coalesce("looks", F.lit(top))))))
        offered = looks.join(shelves, ["kind", "place"]).select("user", "film", "kind").join(seen, ["user", "film"], "left_anti")
        return top_k_per_group(self.predict(offered), ["user"], [F.col("predicted").desc(), F.col("film")], top).select(
            "user", "rank", "film", "predicted")
