"""Read pretrained word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.schemas import WORD_VECTOR
from reviewscope.sources.files import is_parquet

# Some vector files start with a header giving the vocabulary size and vector dimension.
_HEADER_PATTERN = r"\A[0-9]+ [0-9]+\z"


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token`` and ``embedding`` from a Parquet table, or from text with one word and its vector per line."""
    if is_parquet(spark, path):
        return spark.read.schema(WORD_VECTOR).parquet(path)
    line = F.rtrim("value")
    vector_lines = spark.read.text(path).filter(
        (line != "") & ~line.rlike(_HEADER_PATTERN)
    )
    return vector_lines.select(F.split(line, " ").alias("parts")).selectExpr(
        "parts[0] AS token",
        "CAST(slice(parts, 2, size(parts)) AS array<float>) AS embedding",
    )
