"""A Parquet table with one row per key that can be replaced or upserted atomically."""

import json
import math
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    make_semi_join_filter,
)
from reviewscope.session import checkpoint_with_metrics
from reviewscope.sources.files import (
    list_child_names,
    exists,
    last_glob_match,
    read_text,
    write_text_if_absent,
)

_VERSIONS = "version-*.json"
# Files under a quarter of the target row count are compacted by the next upsert once there are more than this many.
_MAX_SMALL_FILES = 16


class _DataFile(NamedTuple):
    """A data file with min/max statistics for the first key column; ``low`` is None if that column has nulls."""

    name: str
    rows: int
    low: Any
    high: Any


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    return last_glob_match(spark, path, _VERSIONS) is not None


class KeyedTable:
    """A range-partitioned Parquet table with a manifest of active files per version. Supports one writer at a time.

    Rows are partitioned and sorted by ``sort_by`` and then ``keys``; the first key must be numeric or a string.
    Filters on the leading columns therefore match only a few files. An upsert rewrites only the files that
    contain its keys (copy-on-write), so reads are plain scans. Versions start at 0. A version is committed once
    its manifest is written, and writing it again leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        rows_per_file: int = 500_000,
    ):
        self.keys = list(keys)
        self._spark, self._path = spark, path.rstrip("/")
        self._order = [*sort_by, *keys]
        self._rows_per_file = rows_per_file

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first write."""
        latest_manifest = last_glob_match(self._spark, self._path, _VERSIONS)
        return (
            int(latest_manifest.removeprefix("version-").removesuffix(".json"))
            if latest_manifest
            else -1
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. Readers see the previous version until the write is committed."""
        version = self.version + 1 if version is None else version
        df, metrics = checkpoint_with_metrics(df, F.count("*").alias("rows"))
        self._commit(version, df.schema, self._write(df, metrics["rows"], version))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Insert or update the rows of ``df`` by key, deleting the keys of rows that match ``delete_when``."""
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        flagged = df.withColumn(
            "_deleted", F.lit(False) if delete_when is None else delete_when
        )
        if latest_version < 0:
            self.replace(flagged.filter("NOT _deleted").drop("_deleted"), version)
            return
        # A micro-batch must be consumed even when it is replayed, or the stream's state would fall behind.
        folder = self._new_folder(version, "changes")
        observation = Observation()
        flagged.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self._path}/{folder}"
        )
        if version <= latest_version:
            return
        changes = self._scan([folder], flagged.schema)
        changed_keys, (schema, files) = broadcast_if_small(
            changes.select(self.keys)
        ), self._contents(latest_version)
        files_to_rewrite = self._to_rewrite(files, schema, changed_keys)
        unchanged_rows = null_safe_join(
            self._scan(sorted(files_to_rewrite), schema),
            changed_keys,
            self.keys,
            "left_anti",
        )
        merged = unchanged_rows.unionByName(
            changes.filter("NOT _deleted").drop("_deleted")
        )
        max_rows = observation.get["rows"] + sum(
            file.rows for file in files if file.name in files_to_rewrite
        )
        unchanged_files = [file for file in files if file.name not in files_to_rewrite]
        self._commit(
            version,
            schema,
            unchanged_files + self._write(merged, max_rows, version),
            folder,
        )

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at ``version`` (the latest by default), optionally filtered to rows that match ``only``."""
        schema, files = self._contents(self.version if version is None else version)
        if only is None:
            return self._scan([file.name for file in files], schema)
        return make_semi_join_filter(only)(
            self._scan(self._in_range(files, only), schema)
        )

    def written_at(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by ``version``."""
        if not self.is_upsert(version):
            return self.read(version)
        schema = self._contents(version)[0].add("_deleted", "boolean")
        return (
            self._scan([self._listing(version)["changes"]], schema)
            .filter("NOT _deleted")
            .drop("_deleted")
        )

    def is_upsert(self, version: int) -> bool:
        """Return whether ``version`` was an upsert rather than a full overwrite."""
        return (
            exists(self._spark, self._listing_path(version))
            and self._listing(version)["changes"] is not None
        )

    def superseded_folders(self) -> list[str]:
        """List older directories that the last two versions do not reference, for a retention policy to expire."""
        names = list_child_names(self._spark, self._path)
        recent_manifests = [
            json.loads(read_text(self._spark, f"{self._path}/{name}"))
            for name in names[-2:]
            if name.endswith(".json")
        ]
        referenced_folders = {
            file[0].split("/")[0]
            for manifest in recent_manifests
            for file in manifest["files"]
        }
        older_folders = (
            name
            for name in names
            if name[0].isdigit() and name < f"{self.version - 1:012d}"
        )
        return [
            f"{self._path}/{name}"
            for name in older_folders
            if name not in referenced_folders
        ]

    def _in_range(self, files: list[_DataFile], lookup_keys: DataFrame) -> list[str]:
        """Prune ``files`` to those whose min/max range for the first key may match a row of ``lookup_keys``."""
        key = self.keys[0]
        files_with_stats = [file for file in files if file.low is not None]
        if key not in lookup_keys.columns or len(files_with_stats) < 2:
            return [file.name for file in files]
        bounds = np.array(
            sorted(
                {bound for file in files_with_stats for bound in (file.low, file.high)}
            )
        )

        def bucketize(values: np.ndarray) -> np.ndarray:
            return np.searchsorted(bounds, values, "left") + np.searchsorted(
                bounds, values, "right"
            )

        bucket_udf = F.arrow_udf(
            lambda values: pa.array(bucketize(values.to_numpy(zero_copy_only=False))),
            "bigint",
        )
        key_buckets = np.sort(
            lookup_keys.dropna(subset=key)
            .select(bucket_udf(key))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )

        def may_contain_key(file: _DataFile) -> bool:
            return np.searchsorted(
                key_buckets, bucketize(file.low), "left"
            ) < np.searchsorted(key_buckets, bucketize(file.high), "right")

        return [
            file.name for file in files if file.low is None or may_contain_key(file)
        ]

    def _to_rewrite(
        self, files: list[_DataFile], schema: StructType, keys: DataFrame
    ) -> set[str]:
        """Find the files containing any of ``keys`` by scanning key columns, plus small files due for compaction."""
        small_files = {
            file.name for file in files if 4 * file.rows < self._rows_per_file
        }
        if len(small_files) == len(files) <= 1:
            return small_files
        existing_keys = self._scan(self._in_range(files, keys), schema).select(
            *self.keys, _file_name()
        )
        matched_files = (
            null_safe_join(existing_keys, keys, self.keys, "left_semi")
            .select("_file")
            .distinct()
            .collect()
        )
        return {row[0] for row in matched_files} | (
            small_files if len(small_files) > _MAX_SMALL_FILES else set()
        )

    def _write(self, df: DataFrame, max_rows: int, version: int) -> list[_DataFile]:
        folder = self._new_folder(version, "rows")
        key = self.keys[0]
        partitioned = df.repartitionByRange(
            max(math.ceil(max_rows / self._rows_per_file), 1), *self._order
        )
        partitioned.sortWithinPartitions(self._order).write.parquet(
            f"{self._path}/{folder}"
        )
        min_key = F.when(F.count(key) == F.count("*"), F.min(key))
        file_stats = (
            self._scan([folder], df.schema)
            .groupBy(_file_name())
            .agg(F.count("*"), min_key, F.max(key))
        )
        return [_DataFile(*row) for row in file_stats.collect()]

    def _commit(
        self,
        version: int,
        schema: StructType,
        files: list[_DataFile],
        changes: str | None = None,
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "files": files, "changes": changes}
        write_text_if_absent(
            self._spark, self._listing_path(version), json.dumps(manifest)
        )

    def _contents(self, version: int) -> tuple[StructType, list[_DataFile]]:
        manifest = self._listing(version)
        return StructType.fromJson(manifest["schema"]), [
            _DataFile(*file) for file in manifest["files"]
        ]

    def _listing(self, version: int) -> dict:
        if not exists(self._spark, self._listing_path(version)):
            raise FileNotFoundError(
                f"Nothing has been written to {self._path} as version {max(version, 0)}"
            )
        return json.loads(read_text(self._spark, self._listing_path(version)))

    def _listing_path(self, version: int) -> str:
        return f"{self._path}/version-{version:012d}.json"

    def _new_folder(self, version: int, kind: str) -> str:
        return f"{version:012d}-{kind}.{uuid.uuid4().hex}"

    def _scan(self, names: Sequence[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{name}" for name in names)
        )


def _file_name() -> Column:
    return F.substring_index("_metadata.file_path", "/", -2).alias("_file")
