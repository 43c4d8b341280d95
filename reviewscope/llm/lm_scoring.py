"""Score texts in bits per byte with a context-mixing model of the corpus, alongside an add-one unigram baseline.

Each text is normalised to its words, with A-Z lowercased, one space after each word and an extra space marking the
end. This byte stream is split into two kinds of unit. A *boundary* unit (joint) predicts the first two bytes of a
token from the end of the previous token, and a *token* unit predicts the rest. Contexts never extend beyond a unit,
so the bit-level work is done once per distinct unit and weighted by its count, while every occurrence in the corpus
is still counted and scored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.batches import (
    TokenisedTexts,
    chunk_bounds,
    from_bytes,
    offsets_and_bytes,
    sizes_to_offsets,
    normalise_string_array,
)
from reviewscope.llm.context_mixing import (
    CONTEXT_BYTES,
    MAX_SLOT_BITS,
    SPACE,
    ContextMixer,
    OnlineLearner,
    Predictors,
)
from reviewscope.llm.tables import hash_columns, materialise, materialise_with_metrics
from reviewscope.llm.word_contexts import build_sorted_blocks, with_forks

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 4 << 20
_SHARD_BYTES = 4 << 20
_MIN_SHARDS = 6
_MAX_SHARDS = 2000
_PAGE_VALUES = 1 << 16
_MAX_COMMON_UNIT_BYTES = 32
_PARTIAL_SCORE_SCHEMA = "key long, doc_id long, copies long, n_tokens long, n_bytes long, n_known long, logs double, bits double"


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted on ``train_tokens`` tokens, with a vocabulary size of ``distinct_tokens``.

    ``shared`` broadcasts the ``ContextMixer`` fields and the most frequent units with their counts and code lengths,
    both bounded in size. The full table ``units (unit, is_token, count)`` stays distributed and supplies the counts
    for whole-word contexts.
    """

    shared: Broadcast
    units: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    slot_bits: tuple[int, ...] = MAX_SLOT_BITS,
    max_common_units: int = 600_000,
) -> LanguageModel:
    """Fit a model on the ``text`` column of ``docs``. Nulls are treated as empty; empty input gives a uniform model.

    ``slot_bits`` limits the hash table sizes for contexts of 1 to 4 bytes; whole-word contexts are counted exactly.
    ``max_common_units`` limits the size of the broadcast lookup table and does not affect scores.
    """
    sc = docs.sparkSession.sparkContext
    partial_counts = docs.select("text").mapInArrow(
        _count_units, "unit binary, is_token boolean, count long"
    )
    units, metrics = materialise_with_metrics(
        partial_counts.groupBy("unit", "is_token").agg(F.sum("count").alias("count")),
        "text-units",
        F.expr("coalesce(sum(if(is_token, count, 0)), 0) AS tokens"),
        F.count_if("is_token").alias("distinct_tokens"),
        F.expr("coalesce(sum(length(unit)), 0) AS bytes"),
        F.expr("coalesce(avg(count), 1) AS mean_count"),
    )
    blocks = build_sorted_blocks(units.withColumn("wanted", F.lit(True)))
    predictors = Predictors.sized_for(metrics["bytes"], slot_bits)
    mixer = _train_mixer(
        units, blocks, metrics["bytes"], metrics["mean_count"], predictors
    )

    min_count = _find_count_threshold(units, max_common_units)

    def is_common(batch: pa.RecordBatch) -> pa.Array:
        is_short = pc.less_equal(
            pc.binary_length(batch["unit"]), _MAX_COMMON_UNIT_BYTES
        )
        return pc.and_(is_short, pc.greater_equal(batch["count"], min_count))

    mixer_broadcast = sc.broadcast(vars(mixer))
    common_units = (
        _compute_code_lengths(blocks, lambda: mixer_broadcast.value, is_common)
        .drop("is_token")
        .toArrow()
        .combine_chunks()
    )
    mixer_broadcast.destroy()
    return LanguageModel(
        sc.broadcast((vars(mixer), common_units)),
        units,
        metrics["tokens"],
        metrics["distinct_tokens"],
    )


def compute_unit_code_lengths(units: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(unit, is_token, count, bits)`` per distinct ``unit``. ``is_token`` is false if unseen in training."""
    model_broadcast = model.shared
    requested = units.selectExpr(
        "unit", "false AS is_token", "0L AS count", "true AS wanted"
    )
    merged = requested.unionByName(
        model.units.withColumn("wanted", F.lit(False))
    ).groupBy("unit")
    merged = merged.agg(
        F.sum("count").alias("count"),
        *(F.max(name).alias(name) for name in ("is_token", "wanted")),
    )
    return _compute_code_lengths(
        build_sorted_blocks(merged), lambda: model_broadcast.value[0]
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score, n_bytes, bits_per_byte)`` for each row.

    ``score`` is the log10 probability of the whole text under the mixer, and ``base_score`` under the add-one unigram
    model. The end-of-text marker counts as a token, so a null or blank text has one token and one byte. ``n_known``
    counts the tokens seen in training. Duplicate rows are preserved. Texts are never shuffled, only their rare units.
    """
    model_broadcast = model.shared

    def score_batches(batches: Batches) -> Batches:
        _, common_units = model_broadcast.value
        for batch in batches:
            for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES):
                yield _score_chunk(batch[start:end], common_units)

    texts = docs.select(
        hash_columns("doc_id", "text").alias("key"),
        F.col("doc_id").cast("long"),
        "text",
    )
    partial_scores = materialise(
        texts.mapInArrow(score_batches, f"{_PARTIAL_SCORE_SCHEMA}, rare array<binary>"),
        "common-scores",
    )
    rare_units = compute_unit_code_lengths(
        partial_scores.select(F.explode("rare").alias("unit")), model
    )
    rare_units = rare_units.selectExpr(
        "unit", "if(is_token, count, NULL) AS count", "bits"
    )
    # Carry each document's partial sums as an extra entry, under a join key that matches no unit and avoids skew.
    entries = F.array_prepend("rare", F.col("key").cast("string").cast("binary"))
    partial_sums = F.struct(
        *(name for name in partial_scores.columns if name not in ("key", "rare"))
    )
    exploded = partial_scores.select(
        "key", partial_sums.alias("own"), F.posexplode(entries).alias("place", "unit")
    )
    exploded = exploded.selectExpr(
        "key", "unit", "if(place = 0, own, NULL) AS own"
    ).join(rare_units, "unit", "left")
    totals = exploded.groupBy("key").agg(
        *(
            F.max(f"own.{name}").alias(name)
            for name in ("doc_id", "n_tokens", "n_bytes")
        ),
        F.sum("own.copies").alias("copies"),
        F.expr("max(own.n_known) + count(count) div sum(own.copies) AS n_known"),
        F.expr(
            "max(own.logs) + coalesce(sum(log10(count + 1)), 0) / sum(own.copies) AS logs"
        ),
        F.expr("max(own.bits) + coalesce(sum(bits), 0) / sum(own.copies) AS bits"),
    )
    log_denominator = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * log_denominator).alias("base_score"),
        (-math.log10(2) * F.col("bits")).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


class TextUnits:
    """Dictionary-encoded units for a batch of texts. The first ``token_kinds`` entries of ``distinct`` are tokens.

    Token ``i`` belongs to text ``owner[i]`` and has boundary unit ``joints[i]`` and token unit ``tokens[i]``.
    The empty token marks the end of a text.
    """

    def __init__(self, texts: pa.Array):
        words = TokenisedTexts(pc.ascii_lower(normalise_string_array(texts)))
        vocabulary = pa.concat_arrays([words.distinct, pa.array([""])])
        self.token_kinds = len(vocabulary)
        self.tokens = np.insert(
            words.ids, sizes_to_offsets(words.counts)[1:], len(words.distinct)
        )
        self.owner = np.repeat(np.arange(len(texts)), words.counts + 1)
        self.n_tokens = words.counts + 1
        self.n_bytes = (
            words.total(pc.binary_length(words.distinct).to_numpy()) + self.n_tokens
        )

        # A boundary unit packs six bytes into an integer: three from the previous token, the space and two from this one.
        offsets, data = offsets_and_bytes(
            pc.binary_join_element_wise("   ", vocabulary, "  ", "")
        )
        powers = 256 ** np.arange(CONTEXT_BYTES + 2)
        suffixes = (
            data[offsets[1:, None] + np.arange(-CONTEXT_BYTES - 1, -1)]
            @ powers[:CONTEXT_BYTES]
        )
        prefixes = data[offsets[:-1, None] + np.arange(3, 5)] @ powers[CONTEXT_BYTES:]
        boundaries = pc.dictionary_encode(
            pa.array(suffixes[np.roll(self.tokens, 1)] + prefixes[self.tokens])
        )
        self.joints = boundaries.indices.to_numpy() + self.token_kinds

        boundary_bytes = (boundaries.dictionary.to_numpy()[:, None] // powers).astype(
            np.uint8
        )
        sizes = CONTEXT_BYTES + 1 + (boundary_bytes[:, CONTEXT_BYTES] != SPACE)
        boundary_units = from_bytes(
            sizes_to_offsets(sizes),
            boundary_bytes[np.arange(CONTEXT_BYTES + 2) < sizes[:, None]],
        )
        token_units = pc.binary_join_element_wise("  ", vocabulary, " ", "").cast(
            pa.binary()
        )
        self.distinct = pa.concat_arrays([token_units, boundary_units])


def _count_units(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES):
            units = TextUnits(batch["text"][start:end])
            counts = sum(
                np.bincount(ids, minlength=len(units.distinct))
                for ids in (units.tokens, units.joints)
            )
            is_token = np.arange(len(counts)) < units.token_kinds
            yield pa.record_batch(
                {"unit": units.distinct, "is_token": is_token, "count": counts}
            )


def _score_chunk(docs: pa.RecordBatch, common_units: pa.Table) -> pa.RecordBatch:
    units = TextUnits(docs["text"])
    lookup_indices = pc.index_in(
        units.distinct, value_set=common_units["unit"].cast(pa.binary())
    )
    counts, bits = (
        pc.fill_null(common_units[name].take(lookup_indices), 0).to_numpy()
        for name in ("count", "bits")
    )
    unit_ids = np.column_stack([units.joints, units.tokens])
    is_rare = (counts == 0)[unit_ids]
    n_rare_boundaries, n_rare_tokens = (
        np.bincount(units.owner[mask], minlength=len(docs)) for mask in is_rare.T
    )
    columns = {
        "key": docs["key"],
        "doc_id": docs["doc_id"],
        "copies": np.ones(len(docs), np.int64),
        "n_tokens": units.n_tokens,
        "n_bytes": units.n_bytes,
        "n_known": units.n_tokens - n_rare_tokens,
        "logs": np.bincount(units.owner, np.log10(counts + 1)[units.tokens]),
        "bits": np.bincount(units.owner, bits[units.tokens] + bits[units.joints]),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare_boundaries + n_rare_tokens),
            units.distinct.take(unit_ids[is_rare]),
        ),
    }
    return pa.record_batch(columns)


def _compute_code_lengths(
    blocks: DataFrame,
    get_mixer_fields: Callable[[], dict],
    predicate: Callable[[pa.RecordBatch], pa.Array] | None = None,
) -> DataFrame:
    """Compute the code length in ``bits`` of each ``wanted`` unit in ``blocks``, optionally filtered by ``predicate``."""

    def score_units(batches: Batches) -> Batches:
        mixer = ContextMixer(**get_mixer_fields())
        for batch in with_forks(batches):
            units = batch.filter(predicate(batch)) if predicate else batch
            bits = mixer.code_lengths(units["unit"].cast(pa.binary()), units["forks"])
            yield units.select(["unit", "is_token", "count"]).append_column(
                "bits", pa.array(bits)
            )

    return blocks.mapInArrow(
        score_units, "unit binary, is_token boolean, count long, bits double"
    )


def _train_mixer(
    units: DataFrame,
    blocks: DataFrame,
    unit_bytes: int,
    mean_count: float,
    predictors: Predictors,
) -> ContextMixer:
    """Compute global bit counts, train one learner per shard of units in hash order, and merge the learners."""
    n_shards = min(max(unit_bytes // _SHARD_BYTES, _MIN_SHARDS), _MAX_SHARDS)
    n_slots = int(predictors.starts[-1])

    def count_bits(batches: Batches) -> np.ndarray:
        counts = np.zeros((n_slots, 2))
        for batch in batches:
            predictors.count(
                counts, batch["unit"].cast(pa.binary()), batch["count"].to_numpy()
            )
        return counts.reshape(-1)

    counts = _sum_over_partitions(
        units.repartition(n_shards, "unit"), count_bits, 2 * n_slots, np.float32
    ).reshape(n_slots, 2)
    counts_broadcast = units.sparkSession.sparkContext.broadcast(counts)

    def train_shard(batches: Batches) -> np.ndarray:
        learner = OnlineLearner(predictors, counts_broadcast.value)
        for batch in batches:
            learner.learn(
                batch["unit"].cast(pa.binary()),
                batch["forks"].cast(pa.binary()),
                batch["count"].to_numpy(),
            )
        return learner.state()

    units_with_forks = blocks.mapInArrow(
        with_forks, "unit binary, is_token boolean, count long, forks binary"
    )
    sharded_units = _shard_units(units_with_forks, n_shards, mean_count)
    summed_states = _sum_over_partitions(
        sharded_units, train_shard, sum(OnlineLearner.STATE_SIZES), np.float64
    )
    counts_broadcast.destroy()
    return OnlineLearner(predictors, counts).merged(summed_states)


def _shard_units(units: DataFrame, n_shards: int, mean_count: float) -> DataFrame:
    """Partition and sort ``units`` by a salted hash, splitting the count of each frequent unit across several rows.

    A learner that saw only the rare words of a context, and never its frequent one, would learn to underweight the
    counts. Each occurrence is still trained on once, and the row count at most doubles.
    """
    n_parts = F.least(F.ceil(F.col("count") / mean_count), F.lit(n_shards))
    salted = units.withColumn("parts", n_parts).withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    split_counts = salted.selectExpr(
        "unit",
        "forks",
        "(count + part) div parts AS count",
        "xxhash64(unit, part) AS turn",
    )
    return split_counts.repartition(n_shards, "turn").sortWithinPartitions("turn")


def _sum_over_partitions(
    df: DataFrame,
    compute_vector: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum ``compute_vector`` over all partitions. Vectors are reduced in pages on the executors and collected once."""

    def serialise_pages(pages: dict[int, np.ndarray]) -> Batches:
        for start, values in pages.items():
            yield pa.record_batch(
                {"start": [start], "values": [values.astype(dtype).tobytes()]}
            )

    def compute_pages(batches: Batches) -> Batches:
        values = compute_vector(batches)
        return serialise_pages(
            {
                start: values[start : start + _PAGE_VALUES]
                for start in range(0, size, _PAGE_VALUES)
            }
        )

    def sum_pages(batches: Batches) -> Batches:
        pages = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                pages[start] = pages.get(start, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                ).astype(np.float64)
        return serialise_pages(pages)

    schema = "start long, values binary"
    total = np.zeros(size, dtype)
    page_sums = (
        df.mapInArrow(compute_pages, schema)
        .repartition("start")
        .mapInArrow(sum_pages, schema)
    )
    for start, values in page_sums.toLocalIterator(prefetchPartitions=True):
        total[start : start + _PAGE_VALUES] = np.frombuffer(values, dtype)
    return total


def _find_count_threshold(units: DataFrame, max_units: int) -> int:
    """Use a log-scale histogram to find a low count threshold that at most ``max_units`` units reach."""
    histogram = units.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.max("count").alias("top"), F.count("*").alias("units")
    )
    cumulative_units = 0
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.top):
        cumulative_units += bucket.units
        if cumulative_units > max_units:
            return bucket.top + 1
    return 1
