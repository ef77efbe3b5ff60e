"""Text normalization used by the catalog and the recommender."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Characters removed when squashing names and titles into search tokens.
SQUASHED_CHARS = " -':"

# Characters of list-like text removed before splitting at commas.
LIST_PUNCTUATION = "[]'\""

# A term of the feature text: two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

_LATIN1_ONLY = r"^[\x{0}-\x{FF}]*+\z"


def fold_text(text: str | None) -> str | None:
    """Python form of :func:`fold_accents`, for one value (a query parameter, say)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(T.StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def fold_accents(text: Column) -> Column:
    """Compatibility decomposition (NFKD) with combining marks removed.

    ``Amélie`` becomes ``Amelie`` and ``ﬁ`` becomes ``fi``, while ``œ`` and ``ø`` (letters, not
    letter plus mark) stay. Spark has no Unicode normalization function, so this is an
    Arrow-batched pandas UDF; cells of ASCII only, the vast majority, are sent to it as nulls.
    """
    ascii_only = text.rlike(r"^[\x{0}-\x{7F}]*+\z")
    return F.when(ascii_only, text).otherwise(_fold_udf(F.when(~ascii_only, text)))


def squash(text: Column) -> Column:
    """Remove spaces, hyphens, apostrophes and colons, then lower-case (commas, periods stay)."""
    return F.lower(F.translate(text, SQUASHED_CHARS, ""))


def is_latin1(text: Column) -> Column:
    """True when every character is at most U+00FF (so the text is Latin-1 encodable)."""
    return text.rlike(_LATIN1_ONLY)


def repair_mojibake(text: Column) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 (``AmÃ©lie`` becomes ``Amélie``).

    A cell is repaired only if all its characters fit in one byte and those bytes form valid
    UTF-8 that differs from the input; anything else, such as correct accented text or CJK,
    is returned unchanged.
    """
    as_bytes = F.encode(F.when(is_latin1(text), text), "ISO-8859-1")
    decoded = F.try_validate_utf8(as_bytes.cast("string"))
    return F.when(decoded.isNotNull() & (decoded != text), decoded).otherwise(text)


def strip_and_split(text: Column, keep_spaces: bool = False) -> Column:
    """Remove brackets and quotes (and spaces unless kept), then split at commas."""
    removed = LIST_PUNCTUATION if keep_spaces else LIST_PUNCTUATION + " "
    return F.split(F.translate(text, removed, ""), ",", -1)


def terms(text: Column) -> Column:
    """Lower-cased terms of a text: maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
