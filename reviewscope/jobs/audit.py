"""Quarantine invalid export lines for inspection."""

from pyspark.sql import SparkSession

from reviewscope.operators.audit import find_invalid_export_lines
from reviewscope.result import JobResult, finished
from reviewscope.sources.lines import parse_export, read_lines
from reviewscope.sources.tables import write_table


def audit_export(spark: SparkSession, export_path: str, output_path: str) -> JobResult:
    """Write each invalid export line, unchanged and with its failure reason, to a new quarantine directory."""
    invalid_df = find_invalid_export_lines(parse_export(read_lines(spark, export_path)))
    quarantine_df = write_table(invalid_df.hint("rebalance"), output_path)
    return finished(
        "audit",
        quarantine_df,
        **dict(quarantine_df.groupBy("problem").count().collect())
    )
