"""Shared DuckDB SQL fragments. Names ending in ``_CTE`` are meant for use in a ``WITH`` clause."""

from pyspark.sql.types import StructType

from reviewscope.schemas import CLUSTER_ID, REVIEW, SCORED

CAST_TEMPLATES = {
    "string": "{0}",
    "bigint": "CASE WHEN regexp_full_match({0}, '-?[0-9]+') THEN try_cast({0} AS BIGINT) END",
    "double": r"""CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END""",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}


def typed_columns(schema: StructType, first: int = 1) -> str:
    """Build a select list that casts the field list ``f`` to ``schema``, starting at 1-based index ``first``."""
    return ", ".join(
        CAST_TEMPLATES[column.dataType.simpleString()].format(f"f[{i}]")
        + f" AS {column.name}"
        for i, column in enumerate(schema, first)
    )


def unparseable_columns_sql(first: int) -> str:
    """Build an expression listing the review columns whose raw value is non-null but failed to parse."""
    exprs = [
        f"if(f[{i}] NOTNULL AND {name} ISNULL, '{name}', NULL)"
        for i, name in enumerate(REVIEW.names, first)
    ]
    return f"list_filter([{', '.join(exprs)}], lambda name: name NOTNULL)"


def terms_sql(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\pL\pM\pN_]+([''’][\pL\pM\pN_]+)*')"


def tokens_sql(text: str) -> str:
    return rf"""list_filter(
        regexp_extract_all(strip_accents(lower(coalesce({text}, ''))), '[\pL\p{{Nl}}\p{{No}}_]+'),
        lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_'))"""


def squared_distance(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"


def embedded_cte(source: str, key: str, text: str) -> str:
    """Build the ``embedded`` CTE, which adds token counts and ``vector`` to ``source``. ``key`` must be unique."""
    mean_exprs = ", ".join(f"avg(embedding[{i}]::DOUBLE)" for i in range(1, 26))
    return f"""
    tokenised AS (SELECT *, {tokens_sql(text)} AS tokens FROM {source}),
    means AS (
        SELECT {key}, count(*) AS known, [{mean_exprs}] AS mean
        FROM (SELECT {key}, unnest(tokens) AS token FROM tokenised) JOIN word_vectors USING (token)
        GROUP BY {key}),
    embedded AS (
        SELECT tokenised.*, len(tokens)::INT AS token_count, coalesce(known, 0)::INT AS known_count,
            coalesce(mean, repeat([0e0], 25)) AS vector
        FROM tokenised LEFT JOIN means USING ({key}))"""


def assigned_cte(source: str, key: str) -> str:
    """Build the ``assigned`` CTE, which maps each ``key`` in ``source`` to its review's nearest initial centre."""
    return f"""{embedded_cte(source, key, "review")},
    assigned AS (
        SELECT {key}, best.centre_id, best.squared_distance
        FROM (
            SELECT {key}, list_min(list_transform(centres, lambda c:
                {{'squared_distance': {squared_distance("vector", "c.centre")}, 'centre_id': c.centre_id}})) AS best
            FROM (SELECT *, (SELECT list(start_centres) FROM start_centres) AS centres FROM embedded)))"""


def signal_bounds_sql(source: str) -> str:
    return f"""
    SELECT app_name, count(*) AS total_reviews, max(author_num_games_owned) AS max_games_owned,
        max(author_num_reviews) AS max_author_reviews, max(comment_count) AS max_comments,
        min(timestamp_updated) AS min_updated, max(timestamp_updated) AS max_updated,
        min(author_playtime_at_review) AS min_playtime, max(author_playtime_at_review) AS max_playtime
    FROM {source} GROUP BY app_name"""


def relevancy_cte(source: str, bounds_source: str | None = None) -> str:
    """Build the ``rated`` CTE, which adds ratios, signals, author class, profile and relevancy to ``source``."""
    bucket_sql = "CASE WHEN {0} <= 0.25 THEN '1' WHEN {0} <= 0.5 THEN '2' WHEN {0} <= 0.75 THEN '3' ELSE '4' END"
    return f"""
    signals AS (
        SELECT r.*, b.total_reviews NOTNULL AS known_app,
            coalesce(author_num_games_owned / nullif(max_games_owned, 0), 0) AS owned_ratio,
            coalesce(author_num_reviews / nullif(max_author_reviews, 0), 0) AS reviewed_ratio,
            coalesce((timestamp_updated::HUGEINT - min_updated)
                / nullif(max_updated::HUGEINT - min_updated, 0), 0) AS time_signal,
            coalesce(comment_count / nullif(max_comments, 0), 0) AS comment_signal,
            coalesce((author_playtime_at_review - min_playtime)
                / nullif(max_playtime - min_playtime, 0), 0) AS playtime_signal
        FROM {source} r
        LEFT JOIN ({signal_bounds_sql(bounds_source or source)}) b ON r.app_name IS NOT DISTINCT FROM b.app_name),
    rated AS (
        SELECT *, {bucket_sql.format("owned_ratio")} || {bucket_sql.format("reviewed_ratio")} AS author_class,
            concat_ws('|', coalesce(language, ''), if(recommended, 'Positive', 'Negative'), author_class,
                if(store_purchase, 'Store', 'Not Store'), if(received_for_free, 'Free', 'Purchased')) AS profile,
            0.1e0 * time_signal + 0.3e0 * coalesce(weighted_vote_score, 0)
                + 0.3e0 * comment_signal + 0.3e0 * playtime_signal AS relevancy
        FROM signals)"""


SCORE = "if(recommended, 10e0 + 0.02e0 * coalesce(author_playtime_forever, 0) + coalesce(votes_helpful, 0), 0e0)"
IS_CANDIDATE = "language = 'english' AND recommended AND review_id NOTNULL"
REVIEW_COLUMNS = ", ".join(REVIEW.names[1:])

_UNQUOTE = """lambda x: nullif(
    if(regexp_full_match(x, '"([^"]|"")*"'), replace(substr(x, 2, length(x) - 2), '""', '"'), x), '')"""

SCORED_CTE = f"scored AS (SELECT *, {SCORE} AS review_score FROM reviews)"
CANDIDATES_CTE = f"candidates AS (SELECT * FROM reviews WHERE {IS_CANDIDATE})"

RECORDS_CTE = rf"""
    raw_records AS (
        SELECT file_no, unnest(regexp_extract_all(content, '((?:[^"\n]|"[^"]*")*)\n', 1)) AS record
        FROM csv_files),
    split_records AS (
        SELECT file_no,
            list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), {_UNQUOTE}) AS f
        FROM raw_records),
    records AS (
        SELECT *, f[2] IS NOT DISTINCT FROM 'app_id' AS is_header, NOT is_header AND len(f) = 23 AS is_full,
            {typed_columns(REVIEW)}
        FROM split_records)"""

EXPORT_CTE = f"""
    export_lines AS (
        SELECT *, len(f)::INT AS field_count, f[3] IS NOT DISTINCT FROM 'app_id' AS is_header,
            {typed_columns(REVIEW, first=2)}
        FROM (SELECT *, list_transform(string_split(line, chr(9)), {_UNQUOTE}) AS f FROM tsv_lines))"""

DOCUMENTS_CTE = f"""
    usable_scored AS (
        SELECT line_no, {typed_columns(SCORED)}
        FROM (SELECT *, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '')) AS f FROM scored_lines)
        WHERE len(f) = 7 AND review_id NOTNULL),
    usable_clusters AS (
        SELECT line_no, {typed_columns(CLUSTER_ID)}
        FROM (SELECT *, string_split(line, ',') AS f FROM cluster_lines)
        WHERE len(f) = 2 AND review_id NOTNULL AND cluster_id NOTNULL),
    new_documents AS (
        SELECT s.* EXCLUDE (line_no), cluster_id
        FROM (SELECT DISTINCT ON (review_id) * FROM usable_scored ORDER BY line_no DESC) s
        JOIN (SELECT DISTINCT ON (review_id) * FROM usable_clusters ORDER BY line_no DESC) c USING (review_id))"""
