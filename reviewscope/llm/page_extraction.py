"""Extract the main text of web pages by removing template lines shared with neighbouring pages on the same host."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.llm.alignment import lcs_positions
from reviewscope.llm.batches import make_text_udf
from reviewscope.llm.page_lines import page_lines
from reviewscope.llm.tables import materialise
from reviewscope.operators.joins import join_group_columns
from reviewscope.operators.ranking import with_running_total

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?i:www\.)?([^/?#]*?)(?::\d*)?((?:[/?][^#]*)?)(?:#|$)"
_LINES_TYPE = pa.list_(pa.struct({"text": pa.string(), "vouched": pa.bool_()}))
# Pages per window partition when looking up neighbours, so a large host is spread across many tasks.
_PAGES_PER_RUN = 32


def extract_main_text(pages: DataFrame, trust_articles: bool = True) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, n_template_lines)`` for each row of ``pages (page_id, url, html)``.

    Each page is parsed with ``page_lines``. Within a host, pages are sorted by URL path, and each is paired with
    the neighbour that shares the longer path prefix. Their lines are aligned by longest common subsequence, the
    ``n_template_lines`` shared lines are removed, and the rest are joined with a single space.

    Articles can also share real content, so three safeguards apply. Pages with identical lines are deduplicated
    before pairing. If one neighbour matches most of a page's text, only lines that also match the other neighbour
    are removed, and a single neighbour never empties a page. With ``trust_articles``, prose inside an
    ``<article>`` is always retained.

    Null HTML yields empty text. A page with no host in its URL, or the only page on its host, has no neighbour and
    retains all its lines. Duplicate rows are preserved, and other columns are ignored.
    """
    lines = make_text_udf(
        _parse_page_lines, "array<struct<text string, vouched boolean>>"
    )(F.make_valid_utf8("html"))
    parsed_df = pages.select("page_id", "url", lines.alias("lines"))
    parsed_df = parsed_df.withColumns(
        {
            "host": F.nullif(
                F.lower(F.regexp_extract("url", _URL_PATTERN, 1)), F.lit("")
            ),
            "path": F.regexp_extract("url", _URL_PATTERN, 2),
            "hashes": F.transform("lines.text", lambda text: F.xxhash64(text)),
            "sizes": F.transform("lines.text", lambda text: F.octet_length(text)),
            "safe": F.transform(
                "lines.vouched",
                lambda is_article_prose: is_article_prose & trust_articles,
            ),
            "lines": F.col("lines.text"),
        }
    )
    parsed_df = materialise(
        parsed_df.withColumn("layout", F.xxhash64("host", "hashes", "safe")),
        "page-lines",
    )

    joined_df = join_group_columns(
        parsed_df, _find_template_lines(parsed_df), ["layout"], "pages", "left"
    )
    content_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), template), position -> lines[position])"
    )
    joined_df = joined_df.withColumn(
        "text",
        F.array_join(
            F.when(F.isnull("template"), F.col("lines")).otherwise(content_lines), " "
        ),
    )
    return joined_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        F.coalesce(F.array_size("template"), F.lit(0))
        .cast("long")
        .alias("n_template_lines"),
    )


def _parse_page_lines(pages: pa.Array) -> pa.Array:
    return pa.array([page_lines(html) for html in pages.to_pylist()], _LINES_TYPE)


def _find_template_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``(layout, pages, template)`` with the line positions to remove. Shuffles line hashes, not text."""
    layouts_df = parsed_df.filter("host IS NOT NULL AND size(hashes) > 0").groupBy(
        "layout", "host"
    )
    layouts_df = layouts_df.agg(
        F.min(F.struct("path", "hashes", "sizes", "safe")).alias("page"),
        F.count("*").alias("pages"),
    )
    ranked_df = with_running_total(
        layouts_df, [], ["host", "page.path", "layout"], F.lit(1)
    )

    # Replicate boundary pages into the adjacent window partition, where they serve only as neighbours.
    prev_run, current_run, next_run = (
        F.floor((F.col("weight_before") + offset) / _PAGES_PER_RUN)
        for offset in (-1, 0, 1)
    )
    runs_df = ranked_df.withColumn(
        "run", F.explode(F.array_distinct(F.array(prev_run, current_run, next_run)))
    )
    window = Window.partitionBy("run", "host").orderBy("weight_before")
    neighbours_df = runs_df.withColumns(
        {"before": F.lag("page").over(window), "after": F.lead("page").over(window)}
    )
    template = F.arrow_udf(_diff_with_neighbours, "array<int>").asNondeterministic()(
        "page", "before", "after"
    )
    templates_df = neighbours_df.filter(F.col("run") == current_run).select(
        "layout", "pages", template.alias("template")
    )
    return templates_df.filter("size(template) > 0")


def _diff_with_neighbours(
    pages: pa.Array, before: pa.Array, after: pa.Array
) -> pa.Array:
    template_positions = []
    for page, *neighbours in zip(pages, before, after):
        template_positions.append(
            _find_shared_lines(
                page.as_py(),
                [neighbour.as_py() for neighbour in neighbours if neighbour.is_valid],
            )
        )
    return pa.array(template_positions, pa.list_(pa.int32()))


def _find_shared_lines(page: dict, neighbours: list[dict]) -> list[int]:
    neighbours.sort(
        key=lambda neighbour: -len(commonprefix([page["path"], neighbour["path"]]))
    )
    line_sizes = np.array(page["sizes"])
    shared_positions = []
    candidates = {
        position
        for position, is_protected in enumerate(page["safe"])
        if not is_protected
    }
    for neighbour in neighbours:
        candidates &= set(lcs_positions(page["hashes"], neighbour["hashes"]))
        shared_positions = sorted(candidates)
        if 2 * line_sizes[shared_positions].sum() <= line_sizes.sum():
            break
    return (
        shared_positions
        if len(shared_positions) < len(line_sizes) or len(neighbours) > 1
        else []
    )
