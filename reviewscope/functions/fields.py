"""Strict field parsing for delimited text.

Spark's built-in casts accept padding, ``+1``, ``nan`` and ``yes``. Here such values fail to parse and
become null, so malformed data in a dump is counted instead of silently coerced.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reviewscope.schemas import BIGINT, DOUBLE, FLAG, TEXT

_PATTERNS = {
    BIGINT: r"\A-?[0-9]+\z",
    DOUBLE: r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z",
    FLAG: r"\A(?:[tT][rR][uU][eE]|[fF][aA][lL][sS][eE])\z",
}
_QUOTED_PATTERN = r'\A(?:"[^"]*")++\z'

# Regexes for the contents of a quoted field and for one complete CSV field.
QUOTED_TEXT = '(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{QUOTED_TEXT}"?)?+[^,\n]*+'


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a field and unescape inner ones. Unquoted fields are unchanged."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(_QUOTED_PATTERN), unquoted
    ).otherwise(field)


def unquote_sql(field: str) -> str:
    """Return the SQL equivalent of ``unquote``."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"') AND {field} RLIKE r'{_QUOTED_PATTERN}', {unquoted}, {field})"""


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})"), 1
    )


def parse_as_type(text_expr: str, data_type: DataType) -> Column:
    """Parse the value of the SQL expression ``text_expr`` as ``data_type``. Empty or invalid values become null."""
    return F.expr(parse_as_type_sql(text_expr, data_type))


def parse_as_type_sql(text_expr: str, data_type: DataType) -> str:
    """Return the SQL equivalent of ``parse_as_type``, for use inside a larger expression."""
    if data_type == TEXT:
        return f"nullif({text_expr}, '')"
    cast_expr = f"try_cast({text_expr} AS {data_type.simpleString()})"
    is_valid = f"{text_expr} RLIKE r'{_PATTERNS[data_type]}'"
    if data_type == DOUBLE:
        is_valid += f" AND abs({cast_expr}) < double('inf')"
    return f"IF({is_valid}, {cast_expr}, NULL)"


def field(index: int) -> Column:
    """Return the element of the ``fields`` column at a zero-based index, or null if empty or out of bounds."""
    return parse_as_type(f"get(fields, {index})", TEXT)


def with_parsed_fields(
    df: DataFrame, raw_fields: Column, schema: StructType
) -> DataFrame:
    """Add the array ``raw_fields`` as ``fields``, its ``field_count``, and one typed column per schema field."""
    # Exploding a one-element array stops Spark from inlining the expensive split into every downstream filter.
    fields_df = df.select("*", F.explode(F.array(raw_fields)).alias("fields"))
    typed_cols = [
        parse_as_type(f"get(fields, {i})", column.dataType).alias(column.name)
        for i, column in enumerate(schema)
    ]
    return fields_df.select("*", F.size("fields").alias("field_count"), *typed_cols)


def _parse_error_conditions(
    schema: StructType, columns: Iterable[str]
) -> dict[str, str]:
    return {
        name: f"get(fields, {schema.names.index(name)}) <> '' AND {name} IS NULL"
        for name in columns
        if schema[name].dataType != TEXT
    }


def count_parse_errors(schema: StructType, columns: Iterable[str]) -> Column:
    """Count how many of the given ``with_parsed_fields`` columns failed to parse in each row."""
    return F.expr(
        " + ".join(
            f"IF({condition}, 1, 0)"
            for condition in _parse_error_conditions(schema, columns).values()
        )
    )


def first_parse_error(schema: StructType, columns: Iterable[str]) -> Column:
    """Return ``(column, value)`` for the first of ``columns`` that failed to parse, or null if none did."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN named_struct('column', '{name}', 'value', fields[{schema.names.index(name)}])"
        for name, condition in _parse_error_conditions(schema, columns).items()
    )
    return F.expr(f"CASE {when_clauses} END")
