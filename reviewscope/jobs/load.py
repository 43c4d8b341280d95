"""Jobs that ingest each raw CSV file exactly once into a typed review table and a quarantine table."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reviewscope.result import JobResult, finished, count_table_rows
from reviewscope.schemas import REVIEW
from reviewscope.sources.dump import read_records
from reviewscope.sources.loaded_dump import LoadedDump


def load_dump(spark: SparkSession, dump_path: str, output_path: str) -> JobResult:
    """Load the dump's new files into a typed table, quarantining invalid records.

    Returns one row per file loaded so far, summarising the outcome of its records.
    """
    loaded_dump = LoadedDump(spark, output_path)
    loaded_dump.add(read_records(spark, dump_path, skip_files=loaded_dump.files()))
    return finished(
        "load",
        loaded_dump.report(),
        **count_table_rows(
            reviews=loaded_dump.reviews(), quarantined=loaded_dump.quarantine()
        )
    )


def load_by_header(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    spellings: Mapping[str, str] | None = None,
) -> JobResult:
    """Load new CSV files with any column layout into a typed table, resolving columns by header name.

    Names must match exactly. The unnamed column maps to ``row_no``, ``author.x`` maps to ``author_x``, and
    ``spellings`` maps additional header aliases to columns. Unknown columns are ignored and missing columns are null;
    ``LoadedDump.report`` lists both per file. Records whose field count differs from the header's are quarantined.
    Nothing is loaded if a header has a duplicate column or is missing a required one.

    Returns all reviews loaded so far.
    """
    loaded_dump = LoadedDump(spark, output_path)
    loaded_dump.add(
        read_records(spark, dump_path, loaded_dump.files(), dict(spellings or {}))
    )
    file_report = loaded_dump.report()
    row_counts = count_table_rows(
        reviews=loaded_dump.reviews(),
        quarantined=loaded_dump.quarantine(),
        files_with_ignored_columns=file_report.filter("size(ignored_columns) > 0"),
        files_with_absent_columns=file_report.filter("size(absent_columns) > 0"),
    )
    return finished(
        "load-by-header", loaded_dump.reviews().select(REVIEW.names), **row_counts
    )
