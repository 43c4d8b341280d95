"""Tests for the skew-resistant join, ranking and sampling operators."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewscope.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_group_columns,
    salted_left_join,
)
from reviewscope.operators.ranking import with_running_total, top_rows
from reviewscope.operators.sampling import (
    prefilter_first_rows,
    take_first_rows,
    sample_per_app,
)
from tests.comparing import assert_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed on app_id: a third of the values are 0, about a tenth null, and the rest unique."""
    app_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS app_id"
    return spark.range(6_000, numPartitions=8).selectExpr(
        "id AS row_no", app_id_expr, "id * 7919 % 1000 AS value"
    )


@pytest.fixture
def uncoalesced(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), *df.columns).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_join_group_columns_avoids_shuffle_for_small_aggregates(skewed):
    joined_df = join_group_columns(
        skewed, skewed.groupBy("app_id").count(), ["app_id"], weight="count"
    )
    assert_rows(
        joined_df,
        skewed.withColumn("count", F.count("*").over(Window.partitionBy("app_id"))),
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "kilobyte",
    [
        "repeat('é', 500)",
        "array_repeat(1F, 250)",
        "array(repeat('x', 1000))",
        "struct(repeat('x', 1000))",
    ],
)
def test_broadcast_if_small_respects_size_limit(spark, configure, kilobyte):
    configure(
        {BROADCAST_LIMIT_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for num_rows, should_broadcast in ((9, True), (10, False)):
        lookup_df = broadcast_if_small(
            spark.range(num_rows).selectExpr("id", f"{kilobyte} AS value")
        )
        assert (
            "Broadcast" in get_executed_plan(spark.range(100).join(lookup_df, "id"))
        ) == should_broadcast


@pytest.mark.usefixtures("nothing_fits_broadcast", "uncoalesced")
def test_join_group_columns_avoids_skew_for_large_aggregates(skewed):
    counts_df = skewed.filter("app_id IS DISTINCT FROM 5").groupBy("app_id").count()
    joined_df = join_group_columns(
        skewed, counts_df, ["app_id"], weight="count", how="left"
    )
    expected_count = F.when(
        F.expr("app_id IS DISTINCT FROM 5"),
        F.count("*").over(Window.partitionBy("app_id")),
    )
    assert_rows(joined_df, skewed.withColumn("count", expected_count))
    assert largest_task_share(joined_df) < 0.15
    assert get_executed_plan(joined_df).split("Initial Plan")[0].count("Range (") == 1


@pytest.mark.usefixtures("nothing_fits_broadcast", "uncoalesced")
def test_salted_left_join_emits_each_many_to_many_match_once(spark):
    left_df = spark.range(90).selectExpr(
        "id AS left_id", "IF(id < 40, 0, IF(id < 60, -1, id)) AS k"
    )
    right_df = spark.range(80).selectExpr(
        "id AS right_id", "IF(id < 30, 0, IF(id < 50, 89, id)) AS k"
    )
    joined_df = salted_left_join(
        left_df, right_df, "k", ("left_id", "right_id"), rows_per_part=2
    )
    assert_rows(joined_df, left_df.join(right_df, "k", "left"))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("keys", [[], ["app_id"]])
def test_running_total_matches_window_sum(skewed, keys):
    order_by = [F.desc("value"), "row_no"]
    window = Window.partitionBy(*keys)
    preceding_sum = F.sum("value").over(window.orderBy(*order_by)) - F.col("value")
    totals_df = with_running_total(skewed, keys, order_by, F.col("value"))
    assert_rows(
        totals_df, skewed.select("*", preceding_sum, F.sum("value").over(window))
    )
    assert largest_task_share(totals_df) < 0.5


def test_top_rows_limits_before_shuffle_and_supports_large_n(skewed):
    order_by = [F.desc("value"), "row_no"]
    assert "Partial" in get_executed_plan(
        top_rows(skewed, ["app_id"], order_by, 3, "place")
    )
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("app_id").orderBy(*order_by))
    )
    assert_rows(
        top_rows(skewed, ["app_id"], order_by, 1_500, "place"),
        ranked_df.filter("place <= 1500"),
    )


@pytest.mark.parametrize("n", [1, 700, 5_000])
def test_take_first_rows_assigns_consecutive_row_numbers(spark, n):
    positions = [-(2**63), *range(-50_000, 150_000, 190), 2**63 - 1]
    df = spark.createDataFrame(
        [(position,) for position in reversed(positions)], "row_no bigint"
    )
    assert_rows(take_first_rows(df, "row_no", n), zip(positions[:n], range(1, n + 1)))


@pytest.mark.parametrize("positions", [[None, None], [7, 7, 2**40, None, None]])
def test_take_first_rows_sorts_nulls_last(spark, positions):
    df = spark.createDataFrame([(position,) for position in positions], "row_no bigint")
    assert_rows(
        take_first_rows(df, "row_no", len(positions) - 1),
        zip(positions[:-1], range(1, len(positions))),
    )


def test_prefilter_first_rows_pushes_predicate_down_to_parquet(spark, tmp_path):
    spark.range(0, 10**7, 1_000).toDF("row_no").write.parquet(str(tmp_path / "rows"))
    filtered_df = prefilter_first_rows(
        spark.read.parquet(str(tmp_path / "rows")), "row_no", 10
    )
    assert (
        "LessThanOrEqual(row_no," in get_executed_plan(filtered_df)
        and 10 <= filtered_df.count() <= 13
    )


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("position", ["id * 1000000007", "7L", "bigint(NULL)"])
def test_take_first_rows_avoids_skew_on_sparse_duplicate_or_null_positions(
    skewed, position
):
    df = skewed.withColumnRenamed("row_no", "id").withColumn("row_no", F.expr(position))
    first_rows_df = take_first_rows(df, "row_no", 5_000)
    assert sorted(row.place for row in first_rows_df.collect()) == list(range(1, 5_001))
    assert largest_task_share(first_rows_df) < 0.5


def test_sample_per_app_takes_exactly_ten_percent_regardless_of_partitioning(skewed):
    sample = sample_per_app(skewed).collect()
    app_sizes = Counter(row.app_id for row in skewed.collect())
    assert Counter(row.app_id for row in sample) == {
        app_id: math.ceil(size / 10) for app_id, size in app_sizes.items()
    }
    assert all(row.app_rows == app_sizes[row.app_id] for row in sample)
    assert len({row.row_no for row in sample}) == len(sample)
    assert 70 < sum(row.row_no < 3_000 for row in sample if row.app_id == 0) < 130

    assert_rows(sample_per_app(skewed.repartition(3, "value")), sample)
    assert set(sample_per_app(skewed, seed=2).collect()) != set(sample)
