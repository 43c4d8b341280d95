"""Read and write CSV and TSV directories, with a header in every file and quoting that round-trips any text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewscope.schemas import header_name
from reviewscope.sources.files import require_absent, require_replaceable

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", overwrite: bool = False
) -> None:
    """Write ``df`` to a new directory, or replace a previous output if ``overwrite`` is set."""
    validate_path = require_replaceable if overwrite else require_absent
    validate_path(df.sparkSession, path)
    renamed = df.toDF(*map(header_name, df.columns))
    renamed.write.csv(
        path,
        mode="overwrite" if overwrite else "error",
        sep=sep,
        emptyValue="",
        **_DIALECT
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read the output of ``write_delimited``. Empty strings are read as null."""
    return spark.read.csv(path, schema=schema, sep=sep, multiLine=True, **_DIALECT)
