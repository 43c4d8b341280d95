"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and repeated. This stream is truncated at the source's target and
split into blocks with a fixed word count. Slot i of the mix picks a source by mapping the i-th van der Corput point
through the cumulative source weights, and a source's k-th slot gets its k-th block. As a result, any contiguous
range of the mix approximates the target proportions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.tables import (
    pack_and_join,
    hash_columns,
    materialise,
    materialise_with_metrics,
    unpack_row,
    deduplicate_documents,
)
from reviewscope.operators.joins import (
    broadcast_if_small,
    join_group_columns,
    null_safe_join,
)
from reviewscope.operators.ranking import with_running_total

# Bin size, in cells of the unit interval, used to turn the point-to-source range join into an equi-join.
_CELLS_PER_RANGE = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the total word count, using each document at most ``max_epochs`` times.

    Without per-source weights, the ``cycle`` weights are assigned round-robin in code point order, nulls last.
    """

    cycle: tuple[float, ...] = (1, 2, 3)
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.cycle) < 0
            or self.share < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "Weights and share must not be negative; max_epochs and block_words must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents (row_id, key, doc_id, source, size)`` has one row per input row. ``sources`` has one row per source
    with its ``source_size`` and ``target``. ``spans (slot, offset, row_id, key, doc_id, epoch, size, first_word,
    n_words)`` maps word ranges of documents to offsets in each slot's block.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per input row; ``taken`` includes repeats."""
        sampled = self.spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        joined = join_group_columns(
            self.documents, self.sources, ["source"], weight="documents"
        ).join(sampled, "row_id", "left")
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), weights: DataFrame | None = None
) -> MixPlan:
    """Plan the mix of ``docs (doc_id, text, source)``; ``weights (source, weight)`` overrides ``config.cycle``.

    A document's size is its word count, split on ASCII whitespace. Null and blank texts have size 0 and are never
    sampled. Null counts as its own source, and sources missing from ``weights`` get weight 0. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source contributes its
    target rounded to whole words, so its last document may be truncated. Duplicate rows count as separate
    documents. The plan depends only on the rows and the config. Texts are read once and never shuffled.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        _document_key().alias("key"), "doc_id", "source", word_count.alias("size")
    )
    documents = materialise(
        doc_sizes.withColumn("row_id", F.monotonically_increasing_id()),
        "document-sizes",
    )
    sources = _with_targets(_compute_source_weights(documents, config, weights), config)
    spans = null_safe_join(
        _split_into_blocks(documents, sources, config),
        _schedule_blocks(sources, config),
        ["source", "block"],
    )
    columns = (
        "slot",
        "offset",
        "row_id",
        "key",
        "doc_id",
        "epoch",
        "size",
        "first_word",
        "n_words",
    )
    return MixPlan(documents, sources, spans.select(*columns))


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), weights: DataFrame | None = None
) -> DataFrame:
    """Return the full rows of ``docs``, repeated and ordered according to ``plan_mix``.

    Documents are positioned by their middle word, so a truncated one is included only if over half of it is sampled.
    """
    midpoint = F.expr("size div 2 - first_word")
    sampled = plan_mix(docs, config, weights).spans.filter(
        (midpoint >= 0) & (midpoint < F.col("n_words"))
    )
    mixed = pack_and_join(
        deduplicate_documents(docs, "source", "text"),
        _document_key(),
        sampled.select("key", "slot", "offset"),
        "inner",
    )
    return unpack_row(mixed.orderBy("slot", "offset"))


def _document_key() -> Column:
    return hash_columns("doc_id", "source", "text")


def _compute_source_weights(
    documents: DataFrame, config: MixConfig, weights: DataFrame | None
) -> DataFrame:
    sources = documents.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    if weights is None:
        ranked = with_running_total(sources, [], [F.asc_nulls_last("source")], F.lit(1))
        cycle_index = (F.col("weight_before") % len(config.cycle)).cast("int")
        weighted = ranked.select(
            *sources.columns,
            F.lit(list(map(float, config.cycle)))[cycle_index].alias("weight"),
        )
    else:
        overrides = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        weighted = null_safe_join(sources, overrides, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    return materialise(weighted, "source-weights")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and its rounded value ``quota``.

    Uses water-filling: raises the words per unit of weight until no further source reaches its cap.
    """
    max_words = config.max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (max_words <= level * F.col("weight"))
        remaining_words = config.share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(level * F.col("weight"), max_words.cast("double"))
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _schedule_blocks(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign blocks to slots, returning ``(slot, source, block)``.

    Each of the 2 ** n equal cells of the unit interval contains exactly one of the first 2 ** n van der Corput points.
    A source is allocated one cell, and so one slot, per block. Slots that map to unallocated cells stay empty.
    """
    num_blocks = F.expr(f"(quota + {config.block_words - 1}) div {config.block_words}")
    intervals = with_running_total(
        sources.filter("quota > 0"), [], [F.asc_nulls_last("source")], num_blocks
    )
    intervals = intervals.select(
        "source",
        F.col("weight_before").alias("low"),
        (F.col("weight_before") + num_blocks).alias("high"),
    )
    intervals, metrics = materialise_with_metrics(
        intervals, "source-cells", F.max("high").alias("cells")
    )
    range_ids = F.expr(
        f"sequence(low div {_CELLS_PER_RANGE}, (high - 1) div {_CELLS_PER_RANGE})"
    )

    num_bits = max((metrics["cells"] or 1) - 1, 1).bit_length()
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast(
        "long"
    )
    points = (
        sources.sparkSession.range(1 << num_bits)
        .toDF("slot")
        .withColumn("cell", bit_reversed)
    )
    points = points.withColumn("range", F.expr(f"cell div {_CELLS_PER_RANGE}"))
    slots = points.join(
        broadcast_if_small(intervals.withColumn("range", F.explode(range_ids))), "range"
    )
    slots = slots.filter("low <= cell AND cell < high").select("slot", "source")
    return with_running_total(slots, ["source"], ["slot"], F.lit(1)).selectExpr(
        "slot", "source", "weight_before AS block"
    )


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Split each source's shuffled stream, up to its quota, into blocks and return the document spans in each."""
    shuffled = documents.filter("size > 0").withColumn(
        "turn", F.xxhash64("key", F.lit(config.seed))
    )
    offsets = with_running_total(
        shuffled, ["source"], ["turn", "row_id"], F.col("size")
    )
    offsets = join_group_columns(
        offsets, sources, ["source"], weight="documents"
    ).filter("weight_before < quota")
    epochs = offsets.withColumn(
        "epoch",
        F.explode(F.expr("sequence(0, (quota - 1 - weight_before) div source_size)")),
    )
    epochs = epochs.withColumn("start", F.expr("epoch * source_size + weight_before"))
    epochs = epochs.withColumn("stop", F.expr("least(start + size, quota)"))

    block_size = config.block_words
    spans = epochs.withColumn(
        "block",
        F.explode(
            F.expr(f"sequence(start div {block_size}, (stop - 1) div {block_size})")
        ),
    )
    begin = F.greatest("start", F.col("block") * block_size)
    end = F.least("stop", (F.col("block") + 1) * block_size)
    return spans.withColumns(
        {
            "offset": begin % block_size,
            "first_word": begin - F.col("start"),
            "n_words": end - begin,
        }
    )
