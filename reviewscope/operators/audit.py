"""Data quality checks to run on dumps, exports and indexes before downstream processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.fields import field, first_parse_error, parse_as_type
from reviewscope.operators.joins import join_group_columns
from reviewscope.schemas import BIGINT, DOUBLE, EXPORT, FLAG, REVIEW, TEXT
from reviewscope.session import checkpoint
from reviewscope.sources.lines import is_full_export_record

_LEGACY_SCORING_MIN_FIELDS = 20


def infer_types(records: DataFrame) -> DataFrame:
    """Count values by type for each field of the complete ``records`` and infer the narrowest type that fits all."""
    type_checks = {"empty": F.col("value") == ""} | {
        name: parse_as_type("value", data_type).isNotNull()
        for name, data_type in (
            ("bigint", BIGINT),
            ("double", DOUBLE),
            ("flag", FLAG),
            ("text", TEXT),
        )
    }
    type_code = F.coalesce(
        *[
            F.when(condition, code)
            for code, condition in enumerate(type_checks.values())
        ]
    )
    values = records.select(F.posexplode("fields").alias("field_no", "value"))
    type_counts = values.groupBy("field_no", type_code.alias("kind")).count()
    per_field = (
        _pad_positions(type_counts, "field_no", len(REVIEW))
        .groupBy("field_no")
        .agg(
            *[
                _count_rows_where(F.col("kind") == code).alias(f"{name}_values")
                for code, name in enumerate(type_checks)
            ]
        )
    )
    inferred_type = F.expr("""CASE WHEN text_values > 0 THEN 'string'
                WHEN flag_values > 0 THEN IF(bigint_values + double_values = 0, 'boolean', 'string')
                WHEN double_values > 0 THEN 'double'
                WHEN bigint_values > 0 THEN 'bigint'
                ELSE 'string' END""")
    name = F.lit(REVIEW.names)[F.col("field_no")].alias("column_name")
    return per_field.select(
        "field_no", name, *per_field.columns[1:], inferred_type.alias("inferred_type")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and min/max (length for strings) in one pass."""
    cast_types = {BIGINT: "bigint", FLAG: "bigint", DOUBLE: "double", TEXT: "string"}

    def to_array(sql_type: str) -> Column:
        """Pack all columns into an array of ``sql_type``, with nulls for columns that map to another type."""
        values = [
            f"`{column.name}`" if cast_types[column.dataType] == sql_type else "NULL"
            for column in df.schema
        ]
        return F.expr(
            f"array({', '.join(f'CAST({value} AS {sql_type})' for value in values)})"
        )

    arrays = (
        to_array("bigint").alias("whole"),
        to_array("double").alias("real"),
        to_array("string").alias("text"),
    )
    cells = df.select(F.posexplode(F.arrays_zip(*arrays)).alias("position", "cell"))
    values = cells.groupBy("position", "cell.whole", "cell.real", "cell.text").count()
    measure = F.coalesce("real", "whole", F.length("text"))
    profile = (
        _pad_positions(values, "position", len(df.columns))
        .groupBy("position")
        .agg(
            _count_rows_where(F.lit(True)).alias("row_count"),
            _count_rows_where(measure.isNull()).alias("null_count"),
            F.count(measure).alias("distinct_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )
    )
    return profile.select(
        F.lit(df.columns)[F.col("position")].alias("column_name"), *profile.columns[1:]
    )


def _pad_positions(
    counts: DataFrame, position_col: str, num_positions: int
) -> DataFrame:
    """Add a row with a null count for each position, so all positions are reported even for empty input."""
    positions = counts.sparkSession.range(num_positions, numPartitions=1).selectExpr(
        f"int(id) AS {position_col}"
    )
    return counts.unionByName(positions, allowMissingColumns=True)


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def find_invalid_export_lines(export: DataFrame) -> DataFrame:
    """Return the parsed export lines that are not valid review records, each with its first validation error."""
    problem = (
        F.when(F.col("line") == "", "empty")
        .when(F.col("is_header"), "header")
        .when(F.col("field_count") < len(EXPORT), "too_few_fields")
        .when(F.col("field_count") > len(EXPORT), "too_many_fields")
        .when(F.isnotnull("bad"), "unreadable_value")
        .when(field(EXPORT.names.index("review_id")).isNull(), "no_review_id")
    )
    return (
        export.withColumn(
            "bad",
            F.when(is_full_export_record(), first_parse_error(EXPORT, REVIEW.names)),
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "line_no",
            "field_count",
            "problem",
            "bad.column AS bad_column",
            "bad.value AS bad_value",
            "line",
        )
    )


def compare_legacy_filters(export: DataFrame) -> DataFrame:
    """Return the parsed export lines that pass exactly one of the two legacy line filters.

    The legacy profile filter keeps full-width lines, except the first such line and its duplicates. The
    legacy scoring filter keeps lines with at least 20 fields that do not contain the string ``app_id``.
    """
    is_full_width = F.col("field_count") == len(EXPORT)
    presumed_header = (
        export.filter(is_full_width).orderBy("line_no").limit(1).select("line").scalar()
    )
    passes_profile = is_full_width & (F.col("line") != presumed_header)
    passes_scoring = (F.col("field_count") >= _LEGACY_SCORING_MIN_FIELDS) & ~F.col(
        "line"
    ).contains("app_id")
    kept_by = F.when(passes_scoring, "scoring").otherwise("profile").alias("kept_by")
    return export.filter(passes_profile != passes_scoring).select(
        "line_no", "field_count", kept_by, "review_id"
    )


def find_app_name_conflicts(reviews: DataFrame) -> DataFrame:
    """Return the ``(app_id, app_name)`` pairs where the id maps to multiple names or the name to multiple ids."""
    pairs = checkpoint(
        reviews.dropna(subset=["app_id", "app_name"])
        .groupBy("app_id", "app_name")
        .agg(
            F.count("*").alias("total_reviews"),
            F.min("timestamp_created").alias("first_created"),
            F.max("timestamp_created").alias("last_created"),
        )
    )
    joined = pairs
    for key, count_col in (("app_id", "names_of_id"), ("app_name", "ids_of_name")):
        ambiguous = (
            pairs.groupBy(key)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        joined = join_group_columns(
            joined, ambiguous, [key], weight=count_col, how="left"
        ).fillna({count_col: 1})
    return joined.filter("names_of_id > 1 OR ids_of_name > 1").select(
        "app_id", "app_name", "names_of_id", "ids_of_name", *pairs.columns[2:]
    )


def audit_stored_app_stats(documents: DataFrame) -> DataFrame:
    """Validate the app stats denormalised into each document and return failing apps with their first ``problem``.

    ``mixed_runs``: one of the three stats has multiple values, so at least ``scoring_runs`` runs are mixed.
    ``maximum_exceeded``: a document's score exceeds the stored maximum.
    ``maximum_not_held``: no document has the stored maximum score, so a lookup by that score returns nothing.
    ``missing_figures``: a document has a null stat, which does not count as a separate run.
    """
    stat_cols = ["app_avg_score", "app_max_score", "total_reviews"]
    stat_groups = documents.filter("app_id IS NOT NULL").groupBy("app_id", *stat_cols)
    stat_groups = stat_groups.agg(
        F.count("*").alias("docs"), F.max("review_score").alias("top")
    )
    is_missing = " OR ".join(f"{name} IS NULL" for name in stat_cols)
    apps = stat_groups.groupBy("app_id").agg(
        F.greatest(*map(F.count_distinct, stat_cols)).alias("scoring_runs"),
        F.sum("docs").alias("doc_count"),
        F.expr(f"sum(IF({is_missing}, docs, 0)) AS docs_missing_figures"),
        F.max("top").alias("top_score"),
        F.max("app_max_score").alias("stored_max_score"),
    )
    problem = """CASE WHEN scoring_runs > 1 THEN 'mixed_runs'
        WHEN top_score > stored_max_score THEN 'maximum_exceeded'
        WHEN stored_max_score IS NOT NULL AND top_score IS DISTINCT FROM stored_max_score THEN 'maximum_not_held'
        WHEN docs_missing_figures > 0 THEN 'missing_figures' END AS problem"""
    return apps.selectExpr("app_id", problem, *apps.columns[1:]).filter(
        "problem IS NOT NULL"
    )
