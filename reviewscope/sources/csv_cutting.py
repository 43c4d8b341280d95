"""Split CSV files into records with the same rule for all file sizes: a quote opens a field only at its start.

A record ends at the first LF outside a quoted field. Any CRs immediately before that LF are stripped.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewscope.functions.fields import CSV_FIELD, QUOTED_TEXT
from reviewscope.operators.joins import join_group_columns
from reviewscope.session import checkpoint

_RECORD = f"({CSV_FIELD}(?:,{CSV_FIELD})*+)"
_ENDS_IN_QUOTES = rf'\A(?:{CSV_FIELD},)*+"{QUOTED_TEXT}\z'


def extract_first_record(content_col: str) -> Column:
    """Return the first non-blank record in a file's content, or an empty string if there is none."""
    return _strip_line_endings(
        F.regexp_extract(content_col, rf"\A[\r\n]*+{_RECORD}", 1)
    )


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Split the whole-file ``content`` column into one row per ``record``, with a zero-based ``record_no``."""
    record_array = F.regexp_extract_all(
        "content", F.lit(rf"(?:\A|(?!\z)){_RECORD}\n?"), 1
    )
    records = files.select(
        "*", F.posexplode(record_array).alias("record_no", "record")
    ).drop("content")
    return records.withColumn("record", _strip_line_endings(F.col("record")))


def merge_lines_into_records(lines: DataFrame) -> DataFrame:
    """Merge lines, each a ``value`` and its ``split`` offset, into records with a zero-based ``record_no``.

    Whether a given line ends inside quotes depends only on whether it starts inside them. Each split evaluates
    both starting states for its own lines, and one summary row per split then determines which state applies.
    This avoids sending a whole file to a single task.
    """
    lines = lines.withColumns(
        {
            "line": F.monotonically_increasing_id(),
            "from_outside": F.col("value").rlike(_ENDS_IN_QUOTES),
            "from_inside": F.concat(F.lit('"'), "value").rlike(_ENDS_IN_QUOTES),
        }
    )
    split_window = Window.partitionBy("file_no", "split").orderBy("line")
    file_window = Window.partitionBy("file_no").orderBy("split")
    end_counts = {
        f"ends_{state}": F.count_if(~F.col(state)).over(split_window)
        for state in ("from_outside", "from_inside")
    }
    lines = checkpoint(
        _accumulate_quote_state(lines, split_window).withColumns(end_counts)
    )

    last_values = [
        F.max_by(name, "line").alias(name)
        for name in ("from_outside", "from_inside", *end_counts)
    ]
    splits = _accumulate_quote_state(
        lines.groupBy("file_no", "split").agg(
            F.count("*").alias("lines"), *last_values
        ),
        file_window,
    )
    splits = splits.withColumn(
        "began_inside", F.lag("from_outside", 1, False).over(file_window)
    )
    records_ended = F.expr("IF(began_inside, ends_from_inside, ends_from_outside)")
    splits = splits.select(
        "file_no",
        "split",
        "lines",
        "began_inside",
        (F.sum(records_ended).over(file_window) - records_ended).alias("before"),
    )

    record_no = (
        F.col("before")
        + records_ended
        - F.expr("int(NOT IF(began_inside, from_inside, from_outside))")
    )
    numbered_lines = join_group_columns(
        lines, splits, ["file_no", "split"], weight="lines"
    ).withColumn("record_no", record_no)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "line", "value")))["value"], "\n"
    )
    records = numbered_lines.groupBy("file_no", "file_path", "record_no").agg(
        record_text.alias("record")
    )
    return records.withColumn("record", _strip_line_endings(F.col("record")))


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``from_outside`` and ``from_inside`` from per-row quote states to cumulative ones over ``window``."""
    with_parity = df.withColumn(
        "flipped",
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(window) % 2 == 1,
    )
    # A row with the same end state for both starting states resets the state; after it, only flip parity matters.
    reset_state = F.last(
        F.expr("IF(from_outside = from_inside, from_outside <> flipped, NULL)"), True
    ).over(window)
    states = {
        "from_outside": "coalesce(fixed, false) <> flipped",
        "from_inside": "coalesce(fixed, true) <> flipped",
    }
    accumulated = with_parity.withColumn("fixed", reset_state).withColumns(
        {name: F.expr(state) for name, state in states.items()}
    )
    return accumulated.select(df.columns)


def _strip_line_endings(record: Column) -> Column:
    return F.when(
        record.endswith("\r") | record.endswith("\n"), F.rtrim(record, F.lit("\r\n"))
    ).otherwise(record)
