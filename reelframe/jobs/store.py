"""Named tables of a build, stored once and read back by every later job.

A table is written below a folder named after the input folder and a fingerprint of its
files, together with a marker of the build parameters. A job that needs the curated catalog,
the person tables or the recommender features reads the stored table when it exists with the
same inputs and parameters, and builds and stores it otherwise. A changed input file changes
the fingerprint, so a stale table is never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelframe.jobs.inputs import Build, RAW_TABLES
from reelframe.operators import similarity
from reelframe.plans import catalog, details, people
from reelframe.session import work_dir
from reelframe.sources.sinks import input_fingerprint, materialize

# Neighbours kept per film in the stored neighbour table: the six the catalog page shows. A
# shorter list is its prefix, since ranks follow one total order (score, then film id).
STORED_NEIGHBOURS = 6

# How each stored table is built from the raw tables (``b``) and earlier stored ones (``t``).
BUILDERS: dict[str, Callable[[Build, Callable[[str], DataFrame]], DataFrame]] = {
    "film_metadata": lambda b, t: b.metadata,
    "movies": lambda b, t: catalog.build_movies(*b.film_dumps, t("film_metadata"), b.movie_params),
    "movies_cleaned": lambda b, t: catalog.build_movies_cleaned(t("movies"), b.thresholds),
    "persons": lambda b, t: people.build_persons(b.sources.name_basics()),
    "characters": lambda b, t: people.build_credits(b.sources.title_principals()),
    "actors_movies": lambda b, t: people.build_actor_films(t("characters"), t("persons"), t("movies_cleaned")),
    "directors_movies": lambda b, t: people.build_director_films(t("characters"), t("persons"),
                                                                 t("movies_cleaned")),
    "machine_learning_rejects": lambda b, t: details.rejected_details(
        b.sources.film_details(), b.discovery, b.as_of_date),
    "machine_learning": lambda b, t: b.flat,
    "site_web": lambda b, t: details.build_display_catalog(t("machine_learning")),
    "machine_learning_final": lambda b, t: details.build_features(t("site_web"), b.sources.lemmas()),
    "similar_films": lambda b, t: similarity.similar_films_catalog(t("machine_learning_final"),
                                                                   top=STORED_NEIGHBOURS),
}


class TableStore:
    """Named tables of one build, materialized below ``out_dir`` on first use."""

    def __init__(self, build: Build, out_dir: str, force: bool = False):
        self.spark, self.out_dir, self.force = build.spark, out_dir.rstrip("/"), force
        self.build = build
        self.params = {"data_dir": build.sources.data_dir, "as_of_date": build.as_of_date.isoformat(),
                       "movie_params": repr(build.movie_params), "thresholds": repr(build.thresholds),
                       "discovery": repr(build.discovery)}
        self.stored: dict[str, DataFrame] = {}
        self.built: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        """The stored table ``name`` (case-insensitive); unknown names raise ``KeyError``."""
        key = name.lower()
        if key not in BUILDERS:
            raise KeyError(f"unknown table {name!r}; known tables: {', '.join(BUILDERS)}")
        if key not in self.stored:
            path = f"{self.out_dir}/{key}"
            table, built = materialize(self.spark, path, lambda: BUILDERS[key](self.build, self.table),
                                       {**self.params, "table": key}, self.force)
            self.stored[key], self.built[key] = table, built
        return self.stored[key]


def shared_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder of the shared work area holding the stored tables of ``data_dir``'s inputs."""
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in RAW_TABLES]
    tag = hashlib.sha1(f"{data_dir}|{input_fingerprint(spark, paths)}".encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/tables-{tag}"
