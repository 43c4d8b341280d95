"""Atomic commits for Parquet outputs."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewscope.sources.files import list_child_names, exists


class CommitStore:
    """A store of labelled Parquet outputs under one root folder.

    Each attempt writes to its own subfolder and is committed once Spark writes the ``_SUCCESS`` marker. An
    interrupted run therefore needs no repair or cleanup before a retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._finished: dict[str, str] = {}

    def finished(self) -> dict[str, str]:
        """Return a mapping of committed labels to their output paths, sorted by label."""
        for name in list_child_names(self.spark, self.path):
            label = name.rpartition(".")[0]
            if (
                label
                and label not in self._finished
                and exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            ):
                self._finished[label] = f"{self.path}/{name}"
        return dict(sorted(self._finished.items()))

    def write(
        self, label: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` under ``label`` and read it back. Retries for a label must write the same rows."""
        attempt_path = f"{self.path}/{label}.{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(attempt_path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(attempt_path)

    def reuse_or_write(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the committed output for ``label``, calling ``build`` and writing its result only if none exists."""
        committed_path = self.finished().get(label)
        return (
            self.spark.read.parquet(committed_path)
            if committed_path
            else self.write(label, build())
        )
