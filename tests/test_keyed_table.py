"""Tests for KeyedTable, the versioned sink for upserts and streaming writes."""

import random

import pytest
from pyspark.sql import functions as F

from reviewscope.sources import keyed_table
from reviewscope.sources.keyed_table import KeyedTable
from tests.comparing import assert_rows, get_executed_plan


@pytest.fixture
def rows(spark):
    return lambda mapping: spark.createDataFrame(
        list(mapping.items()), "key bigint, value string"
    ).coalesce(1)


def test_each_version_matches_dict_model_after_upserts_and_deletes(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), ["key"], rows_per_file=2)
    rng = random.Random(0)
    snapshots = [{}]
    for version in range(6):
        changes = {
            key: rng.choice([None, "old", f"v{version}"])
            for key in rng.sample([None, *range(6)], 4)
        }
        table.upsert(rows(changes), delete_when=F.isnull("value"))
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )
        assert_rows(
            table.written_at(version),
            [change for change in changes.items() if change[1]],
        )

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    for version, snapshot in enumerate(snapshots[1:]):
        assert_rows(reopened.read(version), snapshot.items())
    superseded = reopened.superseded_folders()
    referenced = reopened.read(4).inputFiles() + reopened.read(5).inputFiles()
    assert superseded and not any(
        folder in file for folder in superseded for file in referenced
    )


def test_small_batch_reads_and_rewrites_only_affected_files(
    spark, tmp_path, rows, nothing_fits_broadcast
):
    table = KeyedTable(spark, str(tmp_path), ["key"], rows_per_file=100)
    table.replace(spark.range(2_000).selectExpr("id AS key", "'old' AS value"))
    original_files = set(table.read().inputFiles())
    batch_df = rows({150: "new", 1_720: "new", 5_000: "added"})
    assert (
        len(original_files) == 20
        and len(table.read(only=batch_df.select("key")).inputFiles()) == 2
    )

    table.upsert(batch_df)
    assert len(original_files - set(table.read().inputFiles())) == 2
    assert "Exchange" not in get_executed_plan(table.read())
    assert_rows(
        table.read().groupBy("value").count(),
        [("old", 1_998), ("new", 2), ("added", 1)],
    )


def test_upsert_compacts_small_files(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MAX_SMALL_FILES", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], rows_per_file=100)
    table.replace(spark.range(100).selectExpr("id AS key", "'old' AS value"))
    for key in range(100, 105):
        table.upsert(rows({key: "added"}))
    assert table.read().count() == 105 and len(table.read().inputFiles()) <= 4


def test_sort_by_clusters_equal_values_into_few_files(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], sort_by=["app"], rows_per_file=100
    )
    table.replace(spark.range(2_000).selectExpr("id AS key", "id % 50 AS app"))
    assert (
        table.read().filter("app = 7").select(F.input_file_name()).distinct().count()
        <= 2
    )


def test_filtered_read_excludes_superseded_rows(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(rows({1: "a", 2: "a", 3: "b"}))
    table.upsert(rows({1: "b", 3: "a"}))
    assert_rows(table.read(only=rows({0: "a"}).select("value")), [(2, "a"), (3, "a")])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows({1: "a"}))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr(
                "id AS key", "IF(id = 7, raise_error('stopped'), 'b') AS value"
            )
        )
    assert_rows(table.read(), [(1, "a")])
    table.replace(rows({2: "c"}))
    assert (table.version, table.read().collect()) == (1, [(2, "c")])
