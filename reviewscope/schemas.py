"""Explicit schemas for all inputs the library reads."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TEXT = StringType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One crawled snapshot of a review, in the field order of the raw dump. Timestamps are in epoch seconds and
# playtimes are in minutes.
REVIEW = _schema(
    row_no=BIGINT,
    app_id=BIGINT,
    app_name=TEXT,
    review_id=BIGINT,
    language=TEXT,
    review=TEXT,
    timestamp_created=BIGINT,
    timestamp_updated=BIGINT,
    recommended=FLAG,
    votes_helpful=BIGINT,
    votes_funny=BIGINT,
    weighted_vote_score=DOUBLE,
    comment_count=BIGINT,
    store_purchase=FLAG,
    received_for_free=FLAG,
    written_during_early_access=FLAG,
    author_id=BIGINT,
    author_num_games_owned=BIGINT,
    author_num_reviews=BIGINT,
    author_playtime_forever=DOUBLE,
    author_playtime_last_two_weeks=DOUBLE,
    author_playtime_at_review=DOUBLE,
    author_last_played=DOUBLE,
)

# The TSV export prepends an index column to the review fields.
EXPORT = StructType(_schema(index=BIGINT).fields + REVIEW.fields)

# One update delivered by a later crawl, containing the full state of a review.
UPDATE = StructType(
    _schema(update_id=BIGINT, fetched_at=TimestampType()).fields + REVIEW.fields[1:]
)

# A review's current version is its last record when sorted by these columns, nulls first. Dump rows have no
# update_id and crawl rows have no row_no, so a crawl takes precedence over the dump when timestamps tie.
VERSION_ORDER = ["timestamp_updated", "update_id", "row_no"]

SCORED = _schema(
    review_id=BIGINT,
    review_text=TEXT,
    app_id=BIGINT,
    review_score=DOUBLE,
    app_avg_score=DOUBLE,
    app_max_score=DOUBLE,
    total_reviews=BIGINT,
)
CLUSTER_ID = _schema(review_id=BIGINT, cluster_id=BIGINT)
DOCUMENT = StructType([*SCORED.fields, CLUSTER_ID["cluster_id"]])
# A search table is partitioned and sorted by the columns that lookups filter on.
DOCUMENT_ORDER = ["app_id", "review_score"]

# The raw dump with one row per file, and its parsed records with typed columns.
FILE_ARCHIVE = _schema(file_no=BIGINT, content=TEXT)
RECORD = StructType(
    _schema(
        file_no=BIGINT,
        file_path=TEXT,
        record_no=BIGINT,
        kind=TEXT,
        record=TEXT,
        fields=ArrayType(TEXT),
    ).fields
    + REVIEW.fields
    + _schema(
        unreadable_values=BIGINT,
        ignored_columns=ArrayType(TEXT),
        absent_columns=ArrayType(TEXT),
    ).fields
)

LINE = _schema(line_no=BIGINT, line=TEXT)
SEARCH_REQUEST = _schema(
    request_id=BIGINT,
    app_id=BIGINT,
    review_score=DOUBLE,
    term=TEXT,
    max_hits=IntegerType(),
)
WORD_VECTOR = _schema(token=TEXT, embedding=ArrayType(FloatType()))
CENTRE = _schema(centre_id=BIGINT, centre=ArrayType(DOUBLE))
ASSIGNMENT = _schema(
    update_id=BIGINT, review_id=BIGINT, centre_id=BIGINT, squared_distance=DOUBLE
)

TABLES = {
    "reviews": REVIEW,
    "review_updates": UPDATE,
    "csv_files": FILE_ARCHIVE,
    "tsv_lines": LINE,
    "scored_lines": LINE,
    "cluster_lines": LINE,
    "indexed_reviews": DOCUMENT,
    "search_requests": SEARCH_REQUEST,
    "word_vectors": WORD_VECTOR,
    "start_centres": CENTRE,
}


def header_name(column: str) -> str:
    """Map a column name to its raw file header, e.g. ``author_x`` to ``author.x``."""
    return column.replace("author_", "author.", 1)
