"""Parameters and fixed values shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CatalogThresholds:
    """Bounds of the curated catalog; every bound is inclusive."""

    min_year: int = 1960
    min_rating: float = 6.3
    min_votes: int = 5013
    min_runtime: int = 63
    max_runtime: int = 230
    excluded_genres: tuple[str, ...] = ("Documentary", "Reality-TV", "News")


@dataclass(frozen=True)
class DiscoveryFilter:
    """Which landed film details count as valid recommender films."""

    min_release: str = "1960-01-01"
    min_vote_average: float = 5.0
    min_vote_count: int = 420
    min_runtime: int = 63
    max_runtime: int = 230
    excluded_genre_id: int = 99  # Documentary
    max_keywords: int = 10
    max_billing: int = 2  # cast order 0..2, i.e. the first three billed actors


# Link prefixes of the film cards and the trailer shown when a film has no video.
IMDB_TITLE_URL = "https://www.imdb.com/title/"
POSTER_URL = "https://image.tmdb.org/t/p/w500"
WATCH_URL = "https://www.youtube.com/watch?v="

FALLBACK_TRAILER_KEY = "dQw4w9WgXcQ"

# Link prefix of a person's portrait on a film page, and the image shown without one.
PORTRAIT_URL = "https://image.tmdb.org/t/p/w300_and_h450_bestv2"
NO_PORTRAIT_URL = "https://images.assetsdelivery.com/compings_v2/2nix/2nix1408/2nix140800145.jpg"

# Fill values of the person and credit tables ("Unknow" is the catalog's spelling).
UNKNOWN_TEXT = "Unknow"
UNKNOWN_COUNTRY = "Inconnu"

# Genre ids that keep a cast credit out of an actor's filmography: documentary and music.
FILMOGRAPHY_EXCLUDED_GENRES = (99, 10402)


def current_year() -> int:
    return _dt.date.today().year


def today() -> _dt.date:
    return _dt.date.today()
