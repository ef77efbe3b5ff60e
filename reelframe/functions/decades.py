"""Decade labels of release years.

The catalog buckets years with edges 0, 1900, 1909, 1919, ..., s+9, where s is the last decade
start (1900 + 10k) strictly below the reference year. Two rules are in use:

* the default rule tests ``year < edge`` in turn, so a year is labelled by the interval that
  ends just *after* it: 1909 falls in ``1910-1919`` and 1999 in ``2000-2009``; years from s+9
  are ``"{s+9}+"``, negative years ``before 0``;
* the right-closed rule puts a year in the interval ``(lower, upper]``: 1909 is ``1900-1909``,
  1900 is ``<1900`` and years outside ``(0, s+9]`` get no label.

In both rules the last decade s is labelled ``>s`` instead of ``s-(s+9)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_decade_start(as_of_year: int) -> int:
    """Largest 1900 + 10k strictly below the reference year (at least 1900)."""
    return max(1900, 1900 + 10 * ((as_of_year - 1 - 1900) // 10))


def _decade_label(start: Column, last: int) -> Column:
    return F.when(start == F.lit(last), F.lit(f">{last}")).otherwise(
        F.concat(start.cast("string"), F.lit("-"), (start + 9).cast("string")))


def decade_label(year: Column, as_of_year: int) -> Column:
    """Label under the default rule (see module docstring)."""
    last = last_decade_start(as_of_year)
    start = F.floor((year + 1) / 10).cast("int") * 10
    return (F.when(year.isNull(), F.lit(None).cast("string"))
            .when(year < 0, F.lit("before 0"))
            .when(year < 1900, F.lit("<1900"))
            .when(year < 1909, F.lit("1900-1909"))
            .when(year >= last + 9, F.lit(f"{last + 9}+"))
            .otherwise(_decade_label(start, last)))


def decade_label_right_closed(year: Column, as_of_year: int) -> Column:
    """Label under the right-closed rule (see module docstring)."""
    last = last_decade_start(as_of_year)
    start = F.floor(year / 10).cast("int") * 10
    return (F.when((year > 0) & (year <= 1900), F.lit("<1900"))
            .when((year > 1900) & (year <= last + 9), _decade_label(start, last)))
