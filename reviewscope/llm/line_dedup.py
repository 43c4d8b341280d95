"""Remove exact and near-duplicate lines across a corpus with MinHash LSH, using only DataFrame operations."""

import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.components import with_component
from reviewscope.llm.line_links import line_classes, build_parity_bitmaps
from reviewscope.llm.tables import (
    pack_and_join,
    hash_columns,
    materialise,
    unpack_row,
    deduplicate_documents,
)
from reviewscope.operators.joins import join_group_columns
from reviewscope.session import dropping_shuffles

WHITE_SPACE = " \t\n\x0b\x0c\r"

# MinHash function i shifts i bits out of a 64-bit hash, and enough bits must remain to distinguish shingles.
_MAX_ORDERINGS = 44
# Column names for the chunk of shingle hashes computed in each row.
_RUN = [f"h{offset}" for offset in range(32)]


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH parameters for detecting near-duplicate lines.

    Two lines match if their sets of character n-grams (n = ``shingle``) have a Jaccard similarity of at least
    ``threshold``. A line shorter than n is a single shingle. A pair with similarity s becomes a candidate with
    probability ``1 - (1 - s ** rows) ** bands``: by default 99.5% at 0.8, and 99.998% at 0.9.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle, self.bands, self.rows) < 1
            or self.bands * self.rows > _MAX_ORDERINGS
        ):
            raise ValueError(
                f"shingle, bands and rows must be positive, and bands * rows at most {_MAX_ORDERINGS}"
            )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` across ``docs``, and add ``n_lines`` and ``n_removed``.

    Lines are split on LF and clustered into connected components of verified matches. Each component keeps its
    first line by ``doc_id`` (nulls last) and position. Whitespace-only lines are always kept. A null text stays
    null and has no lines; a text whose lines are all removed becomes empty.

    Rows are deduplicated on ``doc_id`` and ``text``. Other columns pass through, except that existing ``n_lines``
    and ``n_removed`` columns are overwritten. Shingles, lines and documents are identified by 64-bit hashes.
    """
    with dropping_shuffles(docs.sparkSession):
        docs = deduplicate_documents(docs, "text")
    doc_key = hash_columns("doc_id", "text")
    lines = docs.select("doc_id", doc_key.alias("key"), "text")
    lines = lines.select(
        "doc_id",
        "key",
        F.posexplode(F.split("text", "\n")).alias("position", "content"),
    )
    lines = lines.filter(has_word(F.col("content"))).withColumn(
        "id", F.xxhash64("content")
    )

    with dropping_shuffles(docs.sparkSession):
        components = _find_line_components(lines.select("id", "content"), similarity)
        removals = _find_duplicate_line_positions(
            with_component(
                materialise(lines.drop("content"), "line-places"), components
            )
        )
        joined = pack_and_join(docs, doc_key, removals)

    joined = joined.withColumn("lines", F.split("row.text", "\n"))
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position])"
    )
    output_columns = {
        "text": F.when(F.isnull("removed"), F.col("row.text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    }
    return unpack_row(joined, output_columns)


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) != ""


def compute_band_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute parity bitmaps and LSH ``buckets`` (one hash per MinHash band) for distinct ``lines (id, content)``.

    Each shingle is hashed once for both outputs, and each MinHash function shifts and XORs that hash.
    Shingles are never shuffled. See ``build_parity_bitmaps`` for the bitmap columns.
    """
    rng = random.Random(similarity.seed)
    masks = [
        rng.getrandbits(64) - (1 << 63)
        for _ in range(similarity.bands * similarity.rows)
    ]
    hash_fns = [
        f"shiftleft({{}}, {shift}) ^ {mask}L".format for shift, mask in enumerate(masks)
    ]
    min_hashes = [F.col("minima")[i] for i in range(len(masks))]
    buckets = [
        F.xxhash64(*min_hashes[band :: similarity.bands])
        for band in range(similarity.bands)
    ]
    sketches = build_parity_bitmaps(build_shingle_sets(lines, similarity), hash_fns)
    return sketches.withColumn("buckets", F.array(*buckets)).drop("minima")


def build_shingle_sets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace each line's ``content`` with ``elements``, an array of its distinct shingle hashes."""
    keys = [name for name in lines.columns if name != "content"]
    chunks = _hash_shingle_chunks(lines, similarity.shingle)
    return chunks.groupBy(*keys).agg(
        F.array_distinct(F.flatten(F.collect_list("elements"))).alias("elements")
    )


def _find_line_components(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Cluster ``lines (id, content)`` into components. Signatures and bitmaps share one shuffle of the text."""
    sketches = compute_band_signatures(lines.dropDuplicates(["id"]), similarity)
    hash_shingles = partial(_hash_shingle_chunks, characters=similarity.shingle)
    return line_classes(sketches, lines, hash_shingles, similarity.threshold)


def _hash_shingle_chunks(lines: DataFrame, characters: int) -> DataFrame:
    """Hash each line's shingles into one chunk of ``elements`` per row, padding the last chunk with the last shingle.

    UTF-32 uses four bytes for every character, so a shingle can be extracted in constant time.
    """
    keys = [name for name in lines.columns if name != "content"]
    shingle_bytes = 4 * characters
    encoded = lines.repartition(keys[0]).withColumn(
        "content", F.encode("content", "UTF-32")
    )
    encoded = encoded.withColumn(
        "last", F.expr(f"greatest(length(content) - {shingle_bytes - 1}, 1)")
    )
    chunks = encoded.withColumn(
        "start", F.explode(F.expr(f"sequence(1, last, {4 * len(_RUN)})"))
    )
    starts = [
        f"if(start + {4 * offset} < last, start + {4 * offset}, last)"
        for offset in range(len(_RUN))
    ]
    hash_exprs = (
        f"xxhash64(substring(content, {start}, {shingle_bytes})) {name}"
        for start, name in zip(starts, _RUN)
    )
    return chunks.selectExpr("*", *hash_exprs).select(
        *keys, F.array(*_RUN).alias("elements")
    )


def _find_duplicate_line_positions(lines: DataFrame) -> DataFrame:
    """Return the ``removed`` line positions per document ``key``: all but the first line of each component."""
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "position"
    )
    component_stats = lines.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("lines")
    )
    duplicates = join_group_columns(
        lines, component_stats.filter("lines > 1"), ["component"], weight="lines"
    ).filter(sort_key != F.col("first"))
    return duplicates.groupBy("key").agg(F.collect_list("position").alias("removed"))
