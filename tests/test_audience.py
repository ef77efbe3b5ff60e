"""Recommendations and as-of joins against plain Python."""

from __future__ import annotations

import datetime as dt
import functools
import math
import random
from collections import Counter, defaultdict

import pytest

from reelframe.jobs.inputs import Build
from reelframe.operators.as_of import join_as_of
from reelframe.operators.places import place_of_target
from reelframe.operators.tastes import EFFECTS, ROUNDS, Tastes
from reelframe.plans.audience import counted_ratings, evaluate_recommendations, learn_user_tastes, recommend_for_users

NAN = float("nan")


def by_hand(films: dict[int, str], ratings: list[tuple], top: int) -> list[tuple]:
    terms = {f: Counter(text.split()) for f, text in films.items()}
    norm = {f: math.sqrt(sum(n * n for n in t.values())) for f, t in terms.items()}

    def cosine(a: int, b: int) -> float:
        return sum(n * terms[b][t] for t, n in terms[a].items()) / (norm[a] * norm[b]) if norm[a] and norm[b] else 0.0

    last, out = {}, []
    for seq, user, film, rating in sorted(ratings, key=lambda r: r[0]):
        last[user, film] = rating
    for user in {u for u, _ in last}:
        seen = {f for u, f in last if u == user}
        liked = [f for f in seen if f in films and last[user, f] is not None and last[user, f] >= 7]
        scores = [(-round(sum(cosine(a, f) for a in liked) / len(liked), 9), f) for f in films if f not in seen] if liked else []
        out += [(user, rank, f, -s) for rank, (s, f) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("hot_df", [1, 40, 10_000])
def test_recommendations_equal_the_mean_of_cosines(spark, hot_df):
    rng = random.Random(hot_df)
    films = {k: " ".join(rng.choices(["drama", "drama", "comedy", *(f"w{i}" for i in range(40))], k=rng.choice([0, 3, 6, 9]))) for k in range(400)}
    ratings = [(seq, rng.choice([1, 1, 1, *range(2, 12)]), rng.randrange(430), rng.choice([None, NAN, 3.0, 7.0, 9.5])) for seq in range(900)]
    rows = spark.createDataFrame(ratings + ratings[:50], "seq bigint, user_id bigint, film_id bigint, rating double")
    features = spark.createDataFrame(list(films.items()), "tmdb_id bigint, one_for_all string")
    got = sorted(map(tuple, recommend_for_users(features, rows, top=6, hot_df=hot_df).collect()))
    wanted = by_hand(films, ratings, 6)
    assert [r[:3] for r in got] == [r[:3] for r in wanted]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in wanted], abs=2e-9)


@pytest.mark.parametrize("film_block, profile_block", [(20_000, 2_000), (60, 3)])
def test_place_of_the_film_liked_last(spark, monkeypatch, film_block, profile_block):
    monkeypatch.setattr("reelframe.plans.audience.place_of_target", functools.partial(place_of_target, film_block=film_block, profile_block=profile_block))
    rng = random.Random(5)
    films = {k: " ".join(rng.choices(["drama", "drama", "comedy", *(f"w{i}" for i in range(40))], k=rng.choice([0, 3, 6, 9]))) for k in range(200)}
    ratings = [(seq, rng.choice([1, 1, 1, *range(2, 12)]), rng.randrange(230), rng.choice([None, NAN, 3.0, 7.0, 9.5])) for seq in range(400)]
    ratings += [(1000, 50, 3, 9.0), (1001, 51, 3, 9.0), (1002, 51, 4, 8.0)]
    rows = spark.createDataFrame(ratings + ratings[:50], "seq bigint, user_id bigint, film_id bigint, rating double")
    features = spark.createDataFrame(list(films.items()), "tmdb_id bigint, one_for_all string")
    last = {(user, film): (seq, rating) for seq, user, film, rating in sorted(ratings, key=lambda r: r[0])}
    wanted = []
    for user in {u for u, _ in last}:
        liked = sorted((seq, f) for (u, f), (seq, r) in last.items() if u == user and f in films and r is not None and r >= 7)
        if len(liked) > 1:
            hidden = liked[-1][1]
            found = by_hand(films, [r for r in ratings if r[1] == user and r[2] != hidden], len(films))
            wanted.append((user, hidden, next((rank for _, rank, film, _ in found if film == hidden), None), len(found)))
    assert sorted(map(tuple, evaluate_recommendations(features, rows).collect())) == sorted(wanted)


def test_tastes_equal_the_effects_computed_by_hand(spark):
    rng = random.Random(6)
    kinds = {f: rng.choice(["Drama", "Comedy", ""]) for f in range(30)}
    pairs = rng.sample([(u, f) for u in range(12) for f in range(30)], 150)
    rated = [(u, f, kinds[f], float(rng.randrange(1, 11))) for u, f in pairs]
    mean = sum(r[3] for r in rated) / len(rated)
    keys = {"film": lambda r: r[1], "user": lambda r: r[0], "kind": lambda r: (r[0], r[2])}
    effects = {name: defaultdict(float) for name in EFFECTS}
    for _ in range(ROUNDS):
        for name, (_, few) in EFFECTS.items():
            rest = defaultdict(list)
            for r in rated:
                rest[keys[name](r)].append(r[3] - mean - sum(effects[o][keys[o](r)] for o in EFFECTS if o != name))
            effects[name] = defaultdict(float, {k: sum(x) / (len(x) + few) for k, x in rest.items()})

    def predicted(user: int, film: int) -> float:
        return mean + sum(effects[n][keys[n]((user, film, kinds.get(film, "")))] for n in EFFECTS)

    tastes = Tastes(spark.createDataFrame(rated, "user bigint, film bigint, kind string, rating double"))
    films = spark.createDataFrame(list(kinds.items()), "film bigint, kind string")
    users = spark.createDataFrame([(u,) for u in [*range(12), 99]], "user bigint")
    seen = spark.createDataFrame(pairs, "user bigint, film bigint")
    got = {(r.user, r["rank"]): r for r in tastes.best_films(films, users, seen, 4).collect()}
    for user in [*range(12), 99]:
        wanted = sorted((predicted(user, f) for f in kinds if (user, f) not in pairs), reverse=True)[:4]
        assert [got[user, k].predicted for k in range(1, len(wanted) + 1)] == pytest.approx(wanted)
        assert all((user, got[user, k].film) not in pairs for k in range(1, len(wanted) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_hidden_ratings_are_predicted_better_than_by_the_mean(spark, sf001, scale):
    build = Build(spark, f"{sf001}/../{scale}")
    ratings = spark.read.parquet(f"{sf001}/../{scale}/user_ratings.parquet")
    tested, best = learn_user_tastes(build.flat, build.latest_details, ratings)
    rows = tested.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    hidden = {(r.user_id, r.film_id) for r in rows}
    learned = {(r.user_id, r.film_id): r.rating for r in counted_ratings(ratings).collect()
               if (r.user_id, r.film_id) not in hidden and r.rating is not None and not math.isnan(r.rating)}
    mean = sum(learned.values()) / len(learned)
    assert sum((r.predicted - r.rating) ** 2 for r in rows) <= 0.95 ** 2 * sum((mean - r.rating) ** 2 for r in rows)
    assert best.join(ratings, ["user_id", "film_id"]).isEmpty()
    assert best.groupBy("user_id").count().where("count > 6").isEmpty()


def test_as_of_join_takes_the_latest_record_known(spark):
    rng = random.Random(1)
    start = dt.datetime(2026, 3, 28, 22)

    def moment() -> dt.datetime:
        return start + dt.timedelta(hours=rng.randrange(0, 200, 5))

    records = [(rng.choice([1, 1, 1, 2, None]), moment(), k, rng.choice([None, 0.5, 1.5])) for k in range(120)]
    rows = [(k, rng.choice([1, 1, 2, 3, None]), rng.choice([moment(), moment(), None]), "x") for k in range(200)]
    got = join_as_of(spark.createDataFrame(rows, "row int, film int, at timestamp_ntz, extra string"),
                     spark.createDataFrame(records, "id int, known timestamp_ntz, seq int, value double"), "film", "at", "id", "known", "seq", ["seq", "value"])
    known = defaultdict(list)
    for film, when, seq, value in records:
        known[film].append((when, seq, value))
    wanted = []
    for row in rows:
        before = [r for r in known[row[1]] if row[1] is not None and row[2] is not None and r[0] <= row[2]]
        wanted.append((*row, *(max(before, key=lambda r: r[:2])[1:] if before else (None, None))))
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
