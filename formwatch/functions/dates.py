"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column | str) -> Column:
    """The calendar day of a timestamp or date."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def age_in_years(at: Column | str, born: Column | str) -> Column:
    """Completed years from ``born`` to ``at``; NULL when either is NULL.

    Someone born on 29 February turns a year older on 1 March in other years.
    """
    at_c = day_of(at)
    born_c = day_of(born)
    return F.timestamp_diff("YEAR", born_c, at_c).cast("long")


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01, for bucketing histories by time."""
    return F.datediff(day_of(ts), F.lit("1970-01-01").cast("date"))
