"""Review filter predicates and UTC date helpers."""

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_english() -> Column:
    return F.col("language") == "english"


def is_cluster_candidate() -> Column:
    """Return true for positive English reviews with an id, otherwise false or null. Supports predicate pushdown."""
    return is_english() & F.col("recommended") & F.col("review_id").isNotNull()


def is_not_cluster_candidate() -> Column:
    return ~F.coalesce(is_cluster_candidate(), F.lit(False))


def is_in_year_range(epoch_seconds: Column, start_year: int, end_year: int) -> Column:
    """Check whether a timestamp is in an inclusive range of UTC years. Dumps contain values that are not valid dates."""
    start = calendar.timegm((start_year, 1, 1, 0, 0, 0))
    end = calendar.timegm((end_year, 12, 31, 23, 59, 59))
    return epoch_seconds.between(start, end)


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY))
