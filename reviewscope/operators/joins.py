"""Joins that handle skewed keys.

A side is always measured before it is broadcast, and each join falls back to a shuffle above the limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

from reviewscope.session import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.reviewscope.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 << 20

# A key is skewed if it has more than 1 / MAX_SKEWED_KEYS of all rows, which bounds the number of skewed keys.
MAX_SKEWED_KEYS = 50_000
_MIN_ROWS_PER_SALT = 10

_ELEMENT_BYTES = {FloatType(): 4, DoubleType(): 8}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_group_columns(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Add the per-group columns of ``groups`` to ``df`` with an ``inner`` or ``left`` join.

    ``weight`` names the column of ``groups`` that holds each group's row count in ``df``. If ``groups`` fits the
    broadcast limit, ``df`` is not shuffled. Otherwise it is read once and shuffled, and skewed keys
    are salted.
    """
    groups, metrics = checkpoint_with_metrics(
        groups, estimate_total_bytes(groups.schema), F.sum(weight).alias("weight")
    )
    if metrics["bytes"] <= get_broadcast_limit(df.sparkSession):
        return null_safe_join(df, F.broadcast(groups), keys, how)
    # Broadcast only a hash and a salt count per skewed key, which bounds the size regardless of key width.
    key_hash = F.xxhash64(
        *(F.col(key).cast(groups.schema[key].dataType) for key in keys)
    )
    required_salts = F.ceil(
        F.col(weight) / max(metrics["weight"] / MAX_SKEWED_KEYS, _MIN_ROWS_PER_SALT)
    )
    skewed_keys = (
        groups.filter(required_salts > 1)
        .groupBy(key_hash.alias("_hash"))
        .agg(F.max(required_salts).alias("_parts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hash", key_hash).join(
            F.broadcast(skewed_keys), "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_parts")

    # Unlike a random salt, this one is deterministic across task retries.
    salt_columns = [
        name
        for name, dtype in df.dtypes
        if name not in keys and dtype in ("bigint", "string")
    ][:1]
    num_salts = F.coalesce("_parts", F.lit(1))
    salted_rows = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *salt_columns), num_salts)
    )
    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return null_safe_join(salted_rows, replicated_groups, [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it fits the broadcast limit."""
    df, metrics = checkpoint_with_metrics(df, estimate_total_bytes(df.schema))
    if metrics["bytes"] == 0:
        # Spark prunes the other side of a join, including its scan, when it knows this side is empty.
        return df.limit(0)
    return (
        F.broadcast(df)
        if metrics["bytes"] <= get_broadcast_limit(df.sparkSession)
        else df
    )


def make_semi_join_filter(filter_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps rows matching a row of ``filter_keys`` on all of its columns."""
    lookup = broadcast_if_small(filter_keys)
    return lambda df: null_safe_join(df, lookup, filter_keys.columns, "left_semi")


def join_wide_columns(
    ranked: DataFrame, source: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Join wide ``columns`` back from ``source`` on its unique ``key``, after ranking without them."""
    return (
        broadcast_if_small(ranked)
        .join(source.select(key, *columns), key)
        .select(*ranked.columns, *columns)
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_ids: tuple[str, str],
    rows_per_part: int = 10_000,
) -> DataFrame:
    """Left join on a non-null ``key`` that may be skewed on either side.

    The rows of a skewed key are hashed into salt buckets by their ``row_ids``, and each pair of left and
    right buckets is joined in its own task.
    """
    tagged_keys = left.select(key, F.lit(0).alias("side")).union(
        right.select(key, F.lit(1))
    )
    salt_counts = [
        F.ceil(F.count_if(F.col("side") == i) / rows_per_part).alias(f"_parts{i}")
        for i in (0, 1)
    ]
    skewed_keys = broadcast_if_small(
        tagged_keys.groupBy(key).agg(*salt_counts).filter("_parts0 > 1 OR _parts1 > 1")
    )

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        num_salts, num_replicas = (
            F.greatest(f"_parts{i}", F.lit(1)) for i in (side, 1 - side)
        )
        return df.join(skewed_keys, key, "left").select(
            *df.columns,
            num_replicas.alias(f"_copies{side}"),
            F.pmod(F.xxhash64(row_ids[side]), num_salts).alias(f"_part{side}"),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(f"_part{1 - side}"),
        )

    joined = add_salt(left, 0).join(
        add_salt(right, 1), [key, "_part0", "_part1"], "left"
    )
    # A left row is replicated only if its key exists on the right, so unmatched replicas must be dropped.
    result = joined.filter("_copies0 = 1 OR _copies1 IS NOT NULL")
    return result.drop("_part0", "_part1", "_copies0", "_copies1")


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size of all rows with this schema."""
    row_bytes_sql = " + ".join(
        _value_bytes_sql(f"`{column.name}`", column.dataType) for column in schema
    )
    return F.expr(f"coalesce(sum(16L + {row_bytes_sql}), 0L) AS bytes")


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        if width := _ELEMENT_BYTES.get(data_type.elementType):
            return f"24 + {width}L * coalesce(array_size({value}), 0)"
        element_bytes_sql = _value_bytes_sql("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_bytes_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    return "8"
