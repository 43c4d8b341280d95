"""What a job hands back."""

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger("reviewscope")


@dataclass(frozen=True)
class JobResult:
    """The rows a job produced, and the figures it reports about the run."""

    rows: DataFrame
    report: dict[str, Any]


def finished(job: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the rows."""
    _log.info("%s finished: %s", job, report)
    return JobResult(rows, report)


def build_sum_aggregates(**amounts: str) -> list[Column]:
    """Aggregates for a report: the sum of each named SQL expression, 0 without rows."""
    return [
        F.expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in amounts.items()
    ]


def count_table_rows(**tables: DataFrame) -> dict[str, int]:
    """The number of rows in each named table, counted together, for a report."""
    names = reduce(
        DataFrame.union,
        [rows.select(F.lit(name).alias("name")) for name, rows in tables.items()],
    )
    return dict.fromkeys(tables, 0) | dict(names.groupBy("name").count().collect())
