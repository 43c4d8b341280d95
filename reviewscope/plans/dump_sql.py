"""DuckDB SQL equivalents of the ``plans.dump`` queries."""

from reviewscope.plans.common_sql import (
    EXPORT_CTE,
    CAST_TEMPLATES,
    RECORDS_CTE,
    REVIEW_COLUMNS,
    unparseable_columns_sql,
)
from reviewscope.schemas import REVIEW, TEXT

CLEAN_DUMP_TO_TSV = rf"""
WITH {RECORDS_CTE}
SELECT * REPLACE (
    nullif(regexp_replace(review, '[\r\n\t]', '', 'g'), '') AS review,
    nullif(regexp_replace(app_name, '[\r\n\t]', '', 'g'), '') AS app_name)
FROM (SELECT row_no, {REVIEW_COLUMNS} FROM records WHERE is_full AND language = 'english')
"""

LOAD_CSV_DUMP = rf"""
WITH {RECORDS_CTE}
SELECT file_no, count(*) FILTER (is_header) AS headers,
    count(*) FILTER (NOT is_header AND NOT is_full) AS quarantined,
    count(*) FILTER (is_full) AS loaded,
    count(*) FILTER (is_full AND len({unparseable_columns_sql(1)}) > 0) AS with_unreadable,
    count(*) FILTER (is_full AND regexp_matches(review, '[\r\n]')) AS multi_line,
    coalesce(sum(length(review)) FILTER (is_full), 0)::BIGINT AS review_chars
FROM records GROUP BY file_no
"""

INFER_CSV_TYPES = f"""
WITH {RECORDS_CTE},
kinds AS (
    SELECT field_no,
        CASE WHEN v ISNULL THEN 'empty'
            WHEN {CAST_TEMPLATES["bigint"].format("v")} NOTNULL THEN 'bigint'
            WHEN {CAST_TEMPLATES["double"].format("v")} NOTNULL THEN 'double'
            WHEN {CAST_TEMPLATES["boolean"].format("v")} NOTNULL THEN 'flag'
            ELSE 'text' END AS kind
    FROM (SELECT unnest(f) AS v, unnest(range(23)) AS field_no FROM records WHERE is_full))
SELECT field_no::INT AS field_no, {REVIEW.names}[field_no + 1] AS column_name,
    count(*) FILTER (kind = 'empty') AS empty_values, count(*) FILTER (kind = 'bigint') AS bigint_values,
    count(*) FILTER (kind = 'double') AS double_values, count(*) FILTER (kind = 'flag') AS flag_values,
    count(*) FILTER (kind = 'text') AS text_values,
    CASE WHEN bool_and(kind = 'bigint') FILTER (kind <> 'empty') THEN 'bigint'
        WHEN bool_and(kind IN ('bigint', 'double')) FILTER (kind <> 'empty') THEN 'double'
        WHEN bool_and(kind = 'flag') FILTER (kind <> 'empty') THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM range(23) fields(field_no) LEFT JOIN kinds USING (field_no)
GROUP BY field_no
"""

TSV_LINE_AUDIT = f"""
WITH {EXPORT_CTE},
judged AS (
    SELECT line_no, field_count, f, {unparseable_columns_sql(2)}[1] AS unreadable,
        CASE WHEN line = '' THEN 'empty' WHEN is_header THEN 'header'
            WHEN field_count < 24 THEN 'too_few_fields' WHEN field_count > 24 THEN 'too_many_fields'
            WHEN unreadable NOTNULL THEN 'unreadable_value' WHEN f[5] ISNULL THEN 'no_review_id' END AS problem
    FROM export_lines)
SELECT line_no, field_count, problem, if(problem = 'unreadable_value', unreadable, NULL) AS bad_column,
    f[list_position({REVIEW.names}, bad_column) + 1] AS bad_value
FROM judged WHERE problem NOTNULL
"""

TSV_READER_DISAGREEMENT = f"""
WITH {EXPORT_CTE},
filtered AS (
    SELECT *, field_count >= 20 AND NOT contains(line, 'app_id') AS by_scoring,
        field_count = 24
            AND line <> (SELECT arg_min(line, line_no) FROM export_lines WHERE field_count = 24) AS by_profile
    FROM export_lines)
SELECT line_no, field_count, if(by_profile, 'profile', 'scoring') AS kept_by, review_id
FROM filtered WHERE by_profile <> by_scoring
"""

REVIEW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
        count(DISTINCT v) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value
    FROM (SELECT {column.name} AS v, {"length(v)" if column.dataType == TEXT else "v"}::DOUBLE AS measure FROM reviews)
    """ for column in REVIEW)

APP_IDENTITY_CONFLICTS = """
SELECT app_id, app_name, count(*) OVER (PARTITION BY app_id) AS names_of_id,
    count(*) OVER (PARTITION BY app_name) AS ids_of_name, count(*) AS total_reviews,
    min(timestamp_created) AS first_created, max(timestamp_created) AS last_created
FROM reviews WHERE app_id NOTNULL AND app_name NOTNULL
GROUP BY app_id, app_name
QUALIFY names_of_id > 1 OR ids_of_name > 1
"""

REVIEWS_CSV_ROUND_TRIP = """
SELECT * REPLACE (nullif(app_name, '') AS app_name, nullif(language, '') AS language, nullif(review, '') AS review)
FROM reviews
"""

LATEST_REVIEW_VERSIONS = """
SELECT *, count(*) OVER (PARTITION BY review_id) AS sightings
FROM reviews WHERE review_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY timestamp_updated DESC NULLS LAST, row_no DESC) = 1
"""

FIRST_ENGLISH_REVIEWS = """
SELECT row_no, row_number() OVER (ORDER BY row_no) AS place, review_id, app_id, review
FROM reviews WHERE language = 'english'
QUALIFY place <= 2000000
"""
