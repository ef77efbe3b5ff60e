"""The tables of one build, composed lazily from the raw inputs of a data folder."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import settings
from reelframe.operators.leaderboards import tag_roles
from reelframe.plans import catalog, details, metadata, people
from reelframe.sources import dumps
from reelframe.sources.tables import SourceTables


# The raw tables a build reads from its data folder.
RAW_TABLES = ("title_basics", "title_ratings", "title_akas", "title_principals", "name_basics",
              "film_details", "metadata_snapshot", "discovery_pages", "person_details",
              "country_codes", "lemmas")


class Build:
    """Every derived table of the catalog as a DataFrame.

    With ``stored`` (the default) the main tables (metadata, films, catalog, persons, credits,
    actor and director films, flat details, display catalog, features) are read from the
    shared store of this data folder (:mod:`reelframe.jobs.store`), built and written there on
    first use; later jobs read the written files. Without it, each property is a lazy plan
    over the raw tables, so a job that needs only the curated catalog never touches the
    principals dump, and Catalyst prunes the columns each job does not use.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of_date: _dt.date | None = None,
                 movie_params: catalog.MovieBuildParams = catalog.MovieBuildParams(),
                 thresholds: settings.CatalogThresholds = settings.CatalogThresholds(),
                 discovery: settings.DiscoveryFilter = settings.DiscoveryFilter(),
                 stored: bool = True):
        self.spark = spark
        self.sources = SourceTables(spark, data_dir)
        self.as_of_date = as_of_date or settings.today()
        self.movie_params = movie_params
        self.thresholds = thresholds
        self.discovery = discovery
        self._store = None
        if stored:
            from reelframe.jobs.store import TableStore, shared_folder
            lazy = Build(spark, data_dir, as_of_date, movie_params, thresholds, discovery, stored=False)
            self._store = TableStore(lazy, shared_folder(spark, data_dir))

    def _stored(self, name: str) -> DataFrame | None:
        return self._store.table(name) if self._store is not None else None

    # catalog lineage ---------------------------------------------------------------------------
    @cached_property
    def metadata(self) -> DataFrame:
        if self._store is not None:
            return self._stored("film_metadata")
        return metadata.refresh_metadata(self.sources.metadata_snapshot(), self.sources.film_details())

    @cached_property
    def film_dumps(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Parsed basics, ratings and akas for the film build, with the text filters applied
        to the raw cells first so that they reach the Parquet scans."""
        s, p = self.sources, self.movie_params
        basics = catalog.prefilter_text(s.dump_text("title_basics"), "titleType", "movie")
        akas = catalog.prefilter_text(s.dump_text("title_akas"), "region", p.region)
        return (dumps.parse_dump(basics, "title_basics"), s.title_ratings(),
                dumps.parse_dump(akas, "title_akas"))

    @cached_property
    def movies(self) -> DataFrame:
        if self._store is not None:
            return self._stored("movies")
        return catalog.build_movies(*self.film_dumps, self.metadata, self.movie_params)

    @cached_property
    def catalog(self) -> DataFrame:
        if self._store is not None:
            return self._stored("movies_cleaned")
        return catalog.build_movies_cleaned(self.movies, self.thresholds)

    def films(self, cleaned: bool = True) -> DataFrame:
        return self.catalog if cleaned else self.movies

    # people lineage ----------------------------------------------------------------------------
    @cached_property
    def persons(self) -> DataFrame:
        if self._store is not None:
            return self._stored("persons")
        return people.build_persons(self.sources.name_basics())

    @cached_property
    def credits(self) -> DataFrame:
        if self._store is not None:
            return self._stored("characters")
        return people.build_credits(self.sources.title_principals())

    def actor_films(self, cleaned: bool = True) -> DataFrame:
        if self._store is not None and cleaned:
            return self._stored("actors_movies")
        return people.build_actor_films(self.credits, self.persons, self.films(cleaned))

    def director_films(self, cleaned: bool = True, exact: bool = False) -> DataFrame:
        if self._store is not None and cleaned and not exact:
            return self._stored("directors_movies")
        return people.build_director_films(self.credits, self.persons, self.films(cleaned), exact)

    def roles(self, cleaned: bool = True) -> DataFrame:
        """Actor and director film rows in one table, tagged with ``role``."""
        return tag_roles(self.actor_films(cleaned), self.director_films(cleaned))

    # recommender lineage -----------------------------------------------------------------------
    @cached_property
    def latest_details(self) -> DataFrame:
        return details.latest_details(self.sources.film_details())

    @cached_property
    def flat(self) -> DataFrame:
        if self._store is not None:
            return self._stored("machine_learning")
        return details.flatten_details(self.sources.film_details(), self.discovery, self.as_of_date)

    @cached_property
    def display(self) -> DataFrame:
        if self._store is not None:
            return self._stored("site_web")
        return details.build_display_catalog(self.flat)

    @cached_property
    def features(self) -> DataFrame:
        if self._store is not None:
            return self._stored("machine_learning_final")
        return details.build_features(self.display, self.sources.lemmas())

    @cached_property
    def catalog_ids(self) -> DataFrame:
        """Ids of the recommender catalog as ``film_id``."""
        return self.flat.select(F.col("id").alias("film_id"))
