"""Path utilities for any file system that Spark supports. None of these functions delete files."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Matches the output of Spark's CSV writer: part files, success markers, checksums and staging directories.
_CSV_OUTPUT = re.compile(r"\.?(part-.*\.csv.*|_SUCCESS.*|_temporary|spark-staging-.*)")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, a file's own name, or an empty list if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def input_files(df: DataFrame) -> Sequence[str]:
    """Return the input file URIs of ``df``. They are fetched lazily from the JVM, so counting them is cheap."""
    return df._jdf.inputFiles()


def row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return each Parquet row group's compressed size in bytes. A row group is always read by a single task."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return [
        group.getCompressedSize()
        for group in reader.readFooter(file_system.getConf(), hadoop_path).getBlocks()
    ]


def has_glob_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether any entry in a directory matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path.suffix(f"/{pattern}")))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether an input is Parquet rather than plain text, based on the extension of the path or its files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.globStatus(hadoop_path):
        raise FileNotFoundError(f"Cannot read the input: {path} does not exist")
    return path.rstrip("/").endswith(".parquet") or has_glob_match(
        spark, path, "*.parquet"
    )


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"The output folder exists already: {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but previous CSV output, so that a mistyped path cannot cause data loss."""
    unexpected_names = [
        name
        for name in list_child_names(spark, path)
        if not _CSV_OUTPUT.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]}"
        )


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the output directory is or contains the input, since overwriting it would destroy the input."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (input_path, output_path))
    source, target = (
        f"{file_system.makeQualified(hadoop_path)}/"
        for file_system, hadoop_path in resolved
    )
    if source.startswith(target):
        raise ValueError(f"The output folder {output_path} holds the input")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the input files' paths, modification times and sizes."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, modificationTime, length)), 0))"
    ).first()[0]


def last_glob_match(spark: SparkSession, path: str, pattern: str) -> str | None:
    """Return the lexicographically last name in a directory that matches a glob pattern, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(hadoop_path.suffix(f"/{pattern}"))
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, unless it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        return
    temp_path = hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Cannot write {path}")
