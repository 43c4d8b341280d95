"""Parse CSV records into typed reviews with SQL expressions, so that Spark can prune unused columns.

Spark's CSV reader cannot parse whole files from a column, does not report a record's field count, and coerces
values that this module treats as unparseable.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.fields import (
    split_csv_fields,
    parse_as_type_sql,
    unquote_sql,
)
from reviewscope.schemas import REVIEW, TEXT, header_name

# Record kinds. A file that is empty or starts with a blank line gets one placeholder row of kind NO_RECORD.
HEADER = "header"
BROKEN = "broken"
FULL = "full"
NO_RECORD = "none"
REQUIRED_COLUMNS = ["review_id", "language", "review", "recommended"]

_DECLARED_COLUMNS = f"array{tuple(REVIEW.names)}"
_HEADER_ALIASES = {"": "row_no"} | {
    alias: name for name in REVIEW.names for alias in (name, header_name(name))
}

# Validation checks on a header's ``columns``. Each SQL expression returns an error message or null.
_MISPLACED_COLUMN_ERROR = f"""'has in another place: ' ||
    get(filter(columns, (name, i) -> name <> 'row_no' AND array_position({_DECLARED_COLUMNS}, name) NOT IN (0, i + 1)), 0)"""
_DUPLICATE_COLUMN_ERROR = "'names twice: ' || get(filter(columns, (name, i) -> array_position(columns, name) <= i), 0)"
_MISSING_COLUMN_ERROR = (
    f"'lacks: ' || get(array_except(array{tuple(REQUIRED_COLUMNS)}, columns), 0)"
)


def resolve_header_columns(
    files: DataFrame, header: Column, aliases: Mapping[str, str] | None
) -> DataFrame:
    """Add each file's ``header`` record and its resolved ``columns``. An invalid header fails the job.

    If ``aliases`` is None, columns follow the ``REVIEW`` order, and any that the header names must be in position.
    Otherwise any order is allowed, provided there are no duplicates and all required columns are present.
    """
    alias_map = F.from_json(
        F.lit(json.dumps(_HEADER_ALIASES | dict(aliases or {}))), "map<string, string>"
    )
    with_header = files.withColumn("header", _evaluate_once(header))
    with_header = with_header.withColumns(
        {
            "names": split_csv_fields(F.ltrim("header", F.lit("\ufeff"))),
            "meanings": alias_map,
        }
    )
    columns = F.expr(
        f"transform({_unquote_fields_sql('names')}, name -> coalesce(meanings[name], name))"
    )
    resolved = with_header.withColumn("columns", _evaluate_once(columns)).drop(
        "names", "meanings"
    )

    message_sql = (
        _MISPLACED_COLUMN_ERROR
        if aliases is None
        else f"coalesce({_DUPLICATE_COLUMN_ERROR}, {_MISSING_COLUMN_ERROR})"
    )
    raise_sql = f"raise_error(format_string('The header of file %s %s', coalesce(file_path, string(file_no)), {message_sql}))"
    return resolved.withColumn(
        "header",
        _evaluate_once(
            F.expr(
                f"IF(header <> '' AND isnotnull({message_sql}), {raise_sql}, header)"
            )
        ),
    )


def parse_records(records: DataFrame, by_header: bool) -> DataFrame:
    """Parse non-blank ``records``, which include their file's ``header`` and ``columns``, into ``RECORD`` rows.

    A full record has one field per column. It populates the review columns and counts parse failures in
    ``unreadable_values``. A malformed record keeps its raw text in ``record``, and a header row lists the file's
    unexpected and missing columns.
    """
    columns = "columns" if by_header else _DECLARED_COLUMNS
    with_fields = records.filter("record <> '' OR record_no = 0").withColumn(
        "raw", _evaluate_once(split_csv_fields(F.col("record")))
    )
    positions = [
        f"int(array_position(columns, '{name}')) - 1" if by_header else i
        for i, name in enumerate(REVIEW.names)
    ]
    field_exprs = [
        unquote_sql(f"get(raw, {position})") + f" AS {name}"
        for name, position in zip(REVIEW.names, positions)
    ]
    is_header = (
        "app_id = 'app_id' OR record = header" if by_header else "app_id = 'app_id'"
    )
    kind = f"""CASE WHEN record = '' THEN '{NO_RECORD}' WHEN {is_header} THEN '{HEADER}'
        WHEN size(raw) = size({columns}) THEN '{FULL}' ELSE '{BROKEN}' END"""
    classified = with_fields.selectExpr("*", *field_exprs).withColumn(
        "kind", F.expr(kind)
    )

    parse_exprs = {
        column.name: parse_as_type_sql(column.name, column.dataType)
        for column in REVIEW
    }
    non_text_columns = [column.name for column in REVIEW if column.dataType != TEXT]
    parse_error_count = " + ".join(
        f"IF({name} <> '' AND {parse_exprs[name]} IS NULL, 1L, 0L)"
        for name in non_text_columns
    )
    return classified.selectExpr(
        "file_no",
        "file_path",
        "bigint(record_no) AS record_no",
        "kind",
        f"IF(kind = '{BROKEN}', record, NULL) AS record",
        f"{_unquote_fields_sql('raw')} AS fields",
        *(
            f"IF(kind = '{FULL}', {expr}, NULL) AS {name}"
            for name, expr in parse_exprs.items()
        ),
        f"IF(kind = '{FULL}', {parse_error_count}, 0L) AS unreadable_values",
        f"IF(kind = '{HEADER}', array_except({columns}, {_DECLARED_COLUMNS}), NULL) AS ignored_columns",
        f"IF(kind = '{HEADER}', array_except({_DECLARED_COLUMNS}, {columns}), NULL) AS absent_columns",
    )


def _unquote_fields_sql(fields: str) -> str:
    return f"transform({fields}, field -> {unquote_sql('field')})"


def _evaluate_once(value: Column) -> Column:
    """Explode a one-element array so that Spark evaluates ``value`` once instead of in every downstream filter."""
    return F.explode(F.array(value))
