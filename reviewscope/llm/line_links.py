"""Build verified clusters of similar lines from LSH buckets, using disk space proportional to the text size.

Short shingles come from a small vocabulary. In a large corpus, most lines therefore share a bucket with dissimilar
lines, and even a line's rarest shingles are too common for the prefix filter in ``similarity``. Instead:

1. Members of a large bucket are compared with its hub, which resolves near-duplicate groups of any size.
2. All other pairs in a bucket are filtered by their parity bitmaps (Sandes et al., 2020) inside the join that
   generates them. The filter has no false negatives, and a rejected pair costs some CPU but produces no row.
3. Only the lines in the remaining candidate pairs are reread and verified on their shingles.

Every similar pair that shares a bucket ends up in the same component. The work runs in passes of bounded size;
under ``dropping_shuffles`` only one pass is on disk at a time.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.components import connected_components, with_component
from reviewscope.llm.similarity import (
    THRESHOLD_TOLERANCE,
    ElementsFn,
    find_bucket_hubs,
    validate_threshold,
)
from reviewscope.llm.tables import materialise, materialise_with_metrics
from reviewscope.operators.joins import broadcast_if_small, get_broadcast_limit
from reviewscope.result import build_sum_aggregates

# Each row holds a chunk of this many elements, which amortises the cost of updating every aggregate.
# Keep it small: each element adds a term to every aggregate, and Spark copies, prints and retains a plan many times.
_RUN = [f"h{offset}" for offset in range(8)]
_WORDS = [f"word{i}" for i in range(16)]
# Buckets with more members than this are treated as large.
_FEW_MEMBERS = 32
# Large buckets are split into parts that are joined pairwise. Beyond _MAX_PARTS the parts grow, to bound replication.
_MEMBERS_PER_PART = 1024
_MAX_PARTS = 32
# Shuffle budget per pass, in bitmaps per line or as a fraction of the text. The minimums avoid splitting a small corpus.
_BITMAPS_PER_PASS = 2
_TEXT_SHARE_PER_PASS = 0.5
_MIN_PASS_BITMAPS = 1 << 20
_MIN_PASS_SHINGLES = 1 << 26
# With 8 bits per shared bucket, the Bloom filter has a false positive rate of about 12%.
_BUCKETS_PER_SIEVE_ROW = 8
_SIEVE_ROW_BYTES = 32


def build_parity_bitmaps(
    sets: DataFrame, hash_fns: Sequence[Callable[[str], str]] = ()
) -> DataFrame:
    """Build bitmaps ``(id, size, word0 ... word15, wide)`` for ``sets (id, elements)``; each element flips one bit.

    A large set would saturate the fixed-width bitmap, so it also gets the array ``wide``, with one to two bits per
    element. Its page count is a power of two, and XORing adjacent pages gives the bitmap of half the length.

    The same pass computes each set's MinHash values, ``minima``. Each of ``hash_fns`` maps an element's column name
    to a SQL expression for its hash.
    """
    bit_exprs = [
        [f"({element}_bit & {_word_mask_sql(element, word)})" for element in _RUN]
        for word in range(len(_WORDS))
    ]
    min_exprs = {
        f"min{i}": f"min(least({', '.join(map(hash_fn, _RUN))}))"
        for i, hash_fn in enumerate(hash_fns)
    }
    pages = (
        _with_bit_positions(_explode_chunks_by_page(sets))
        .groupBy("id", "depth", "page")
        .agg(
            F.max("size").alias("size"),
            *(
                F.expr(f"bit_xor({' ^ '.join(bits)}) AS {name}")
                for name, bits in zip(_WORDS, bit_exprs)
            ),
            *(F.expr(f"{min_expr} AS {name}") for name, min_expr in min_exprs.items()),
        )
    )
    words = F.array(*_WORDS).alias("words")
    min_hashes = F.array(*min_exprs).cast("array<long>").alias("minima")
    return _merge_bitmap_pages(
        pages.select(
            "id", "depth", "size", F.struct("page", words, min_hashes).alias("page")
        )
    )


def _merge_bitmap_pages(pages: DataFrame) -> DataFrame:
    """Merge bitmap pages into one row per set, zero-filling pages that have no elements.

    When an aggregation includes ``collect_list``, Spark reinitialises every aggregate for each group. Most sets have
    one page and nothing to merge, so the list is the only aggregate and is reduced afterwards.
    """

    def reduce_pages_sql(name: str, merge_expr: str) -> str:
        reducer = (
            f"(earlier, page) -> zip_with(earlier, page.{name}, (a, b) -> {merge_expr})"
        )
        return f"aggregate(slice(pages, 2, size(pages)), pages[0].{name}, {reducer}) AS {name}"

    missing_pages = "array_except(sequence(0L, shiftleft(1L, depth) - 1), pages.page)"
    zero_pages = f"transform({missing_pages}, page -> named_struct('page', page, 'words', array_repeat(0L, {len(_WORDS)})))"
    populated_pages = (
        "transform(pages, page -> named_struct('page', page.page, 'words', page.words))"
    )
    wide_expr = f"if(depth > 0, flatten(sort_array(concat({populated_pages}, {zero_pages})).words), NULL) AS wide"
    sets = pages.groupBy("id", "depth", "size").agg(
        F.collect_list("page").alias("pages")
    )
    sets = sets.selectExpr(
        "id",
        "size",
        reduce_pages_sql("words", "a ^ b"),
        wide_expr,
        reduce_pages_sql("minima", "least(a, b)"),
    )
    return sets.selectExpr(
        "id",
        "size",
        *(f"words[{i}] AS {name}" for i, name in enumerate(_WORDS)),
        "wide",
        "minima",
    )


def _explode_chunks_by_page(sets: DataFrame) -> DataFrame:
    """Explode sets into one row per chunk of elements and ``page`` that the chunk spans.

    ``rest`` counts the elements from the chunk's start to the end of the set; slots beyond it repeat the last element.
    Multi-page sets are sorted so that few chunks span more than one page.
    """
    sized_sets = sets.selectExpr(
        "id",
        "coalesce(size(elements), 0) AS size",
        "coalesce(int(ceil(log2(greatest(size(elements) / 1024, 1)))), 0) AS depth",
        "if(size(elements) > 1024, sort_array(elements), elements) AS elements",
    )
    chunk_starts = sized_sets.selectExpr(
        "*", f"explode(if(size > 0, sequence(0, size - 1, {len(_RUN)}), NULL)) AS start"
    )
    chunks = chunk_starts.selectExpr(
        "*", f"coalesce(elements[least(start + {len(_RUN)}, size) - 1], 0) AS last"
    )
    pages = chunks.selectExpr(
        "*",
        f"explode(sequence({_page_index_sql('elements[start]')}, {_page_index_sql('last')})) AS page",
    )
    element_exprs = (
        f"coalesce(get(elements, start + {offset}), last) AS {name}"
        for offset, name in enumerate(_RUN)
    )
    return pages.selectExpr(
        "id", "size", "depth", "page", "size - start AS rest", *element_exprs
    )


def _with_bit_positions(chunks: DataFrame) -> DataFrame:
    """Add the ``bit`` that each element flips on this page, if any, and a one-hot mask for its ``word``."""
    bit_exprs = (
        f"if({offset} < rest AND {_page_index_sql(name)} = page, shiftleft(1L, int({name} & 63)), 0L) AS {name}_bit"
        for offset, name in enumerate(_RUN)
    )
    word_exprs = (
        f"shiftleft(1L, int(shiftright({name}, 6) & 15)) AS {name}_word"
        for name in _RUN
    )
    return chunks.selectExpr("*", *bit_exprs, *word_exprs)


def _page_index_sql(element: str) -> str:
    """Return SQL for an element's page index: its top ``depth`` bits, offset to preserve signed sort order."""
    return f"shiftright(shiftright({element}, 1) + {1 << 62}L, 63 - depth)"


def _word_mask_sql(element: str, word: int) -> str:
    """Return SQL for a branchless mask: all ones if the element belongs to ``word``, otherwise zero."""
    return f"shiftright(shiftleft({element}_word, {63 - word}), 63)"


def line_classes(
    sketches: DataFrame, lines: DataFrame, elements: ElementsFn, threshold: float
) -> DataFrame:
    """Cluster lines linked by a Jaccard similarity of at least ``threshold``.

    Returns ``(id, component)`` in the same form as ``connected_components``.

    ``sketches`` holds the ``buckets`` and the ``build_parity_bitmaps`` columns for every distinct line.
    ``lines (id, content)`` may contain duplicates and is reread in each verification round to avoid storing a copy
    of the text. ``elements`` may return multiple rows per line and duplicate elements.
    """
    validate_threshold(threshold)
    linker = _LineLinker(sketches, lines, elements, threshold)
    empty_components = sketches.sparkSession.range(0).withColumn(
        "component", F.col("id")
    )
    components = linker.united(linker.pairs_with_hubs(), empty_components)
    return linker.united(
        linker.pairs_in_small_buckets().union(linker.pairs_of_strays(components)),
        components,
    )


def verified_links(
    pairs: DataFrame, lines: DataFrame, elements: ElementsFn, threshold: float
) -> DataFrame:
    """Filter distinct ``pairs`` to the edges ``(a, b)`` whose exact Jaccard similarity is at least ``threshold``.

    A pair's ``shingles`` is the sum of its two set sizes. Subtracting the union size gives the intersection size,
    so only the union has to be built.
    """
    keys = ["pair", "a", "b", "shingles"]
    pair_members = pairs.withColumn("pair", F.xxhash64("a", "b")).withColumn(
        "id", F.explode(F.array("a", "b"))
    )
    pair_elements = elements(pair_members.join(lines, "id").select(*keys, "content"))
    union_sizes = pair_elements.groupBy(*keys).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("elements")))).alias("either")
    )
    scored = materialise(
        union_sizes.selectExpr("a", "b", "(shingles - either) / either AS similarity"),
        "verified-pairs",
    )
    return scored.filter(F.col("similarity") >= threshold).select("a", "b")


class _LineLinker:
    """Generates bitmap-filtered candidates ``(a, b, shingles)`` from LSH buckets and clusters the verified pairs."""

    def __init__(
        self,
        sketches: DataFrame,
        lines: DataFrame,
        elements: ElementsFn,
        threshold: float,
    ):
        self._lines = lines
        self._elements = elements
        self._threshold = threshold
        self._sketches, self._total = materialise_with_metrics(
            sketches,
            "line-sketches",
            *build_sum_aggregates(lines="1", entries="size(buckets)", shingles="size"),
        )
        # Parquet makes every column nullable, which would add a null check for each word of each pair.
        non_null_columns = [
            F.coalesce(name, F.lit(0)).alias(name) for name in ("id", "size", *_WORDS)
        ]
        self._entries = self._sketches.select(
            F.explode("buckets").alias("bucket"), *non_null_columns, "wide"
        )
        shared_buckets, self._small = materialise_with_metrics(
            self._entries.groupBy("bucket").count().filter("count > 1"),
            "shared-buckets",
            *build_sum_aggregates(
                buckets=f"int(count <= {_FEW_MEMBERS})",
                members=f"if(count <= {_FEW_MEMBERS}, count, 0)",
            ),
        )
        self._small_buckets = shared_buckets.filter(F.col("count") <= _FEW_MEMBERS)
        self._crowded = broadcast_if_small(
            shared_buckets.filter(F.col("count") > _FEW_MEMBERS)
        )
        members = self._entries.select("bucket", "id").join(self._crowded, "bucket")
        self._members, self._crowds = materialise_with_metrics(
            members, "bucket-members", *build_sum_aggregates(members="1")
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Return candidate pairs between each large bucket's hub and its other members."""
        hubs = broadcast_if_small(
            find_bucket_hubs(self._members).selectExpr("bucket", "hub AS id")
        )
        hubs = broadcast_if_small(
            _side(self._sketches.drop("buckets").join(hubs, "id"), "a", "bucket")
        )

        def generate_pairs(entries: DataFrame) -> DataFrame:
            members = _side(
                entries.join(self._crowded, "bucket", "left_semi"), "b", "bucket"
            )
            return members.join(hubs, "bucket").filter("a_id != b_id")

        return self._in_passes(generate_pairs, self._crowds["members"])

    def pairs_in_small_buckets(self) -> DataFrame:
        """Return candidate pairs in small buckets. A Bloom filter drops most singleton buckets before the shuffle."""
        bloom_filter, false_positive_rate = _build_bucket_bloom_filter(
            self._small_buckets, self._small["buckets"]
        )
        n_singletons = (
            self._total["entries"] - self._crowds["members"] - self._small["members"]
        )

        def generate_pairs(entries: DataFrame) -> DataFrame:
            members = bloom_filter(entries).join(self._crowded, "bucket", "left_anti")
            return (
                _side(members, "a", "bucket")
                .join(_side(members, "b", "bucket"), "bucket")
                .filter("a_id < b_id")
            )

        return self._in_passes(
            generate_pairs,
            self._small["members"] + math.ceil(false_positive_rate * n_singletons),
        )

    def pairs_of_strays(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs from different components within large buckets.

        Members of a bucket's dominant (``big``) component are never joined with each other.
        """
        layout, metrics = materialise_with_metrics(
            _parts(with_component(self._members, components)),
            "bucket-parts",
            *build_sum_aggregates(
                copies="strays * (parts + 1) + settled * stray_parts"
            ),
        )
        layout, components = broadcast_if_small(
            layout.drop("strays", "settled")
        ), broadcast_if_small(components)
        part_expr = "if(component = big, stray_parts + pmod(id, parts - stray_parts), pmod(id, stray_parts))"
        join_keys = ["bucket", "low", "high"]

        def generate_pairs(entries: DataFrame) -> DataFrame:
            members = entries.join(layout, "bucket").join(components, "id", "left")
            members = members.withColumn(
                "component", F.coalesce("component", "id")
            ).withColumn("part", F.expr(part_expr))
            unresolved = members.filter("part < stray_parts")
            left = unresolved.selectExpr(
                "*", "part AS low", "explode(sequence(part, parts - 1)) AS high"
            )
            right = members.selectExpr(
                "*",
                "explode(sequence(0, least(part, stray_parts - 1))) AS low",
                "part AS high",
            )
            joined = _side(left, "a", *join_keys).join(
                _side(right, "b", *join_keys), join_keys
            )
            return joined.filter(
                "(a_part < b_part OR a_id < b_id) AND a_component != b_component"
            )

        return self._in_passes(generate_pairs, metrics["copies"])

    def united(self, pairs: DataFrame, components: DataFrame) -> DataFrame:
        """Verify ``pairs`` in rounds and merge the ``components`` they link, skipping pairs already connected."""
        shingle_budget = max(
            _TEXT_SHARE_PER_PASS * self._total["shingles"], _MIN_PASS_SHINGLES
        )
        for round_index in itertools.count():
            pairs, metrics = materialise_with_metrics(
                _filter_cross_component_pairs(pairs, components),
                "pairs",
                *build_sum_aggregates(shingles="shingles"),
            )
            remaining_rounds = math.ceil(metrics["shingles"] / shingle_budget)
            in_current_round = (
                F.pmod(
                    F.xxhash64("a", "b", F.lit(round_index)), F.lit(remaining_rounds)
                )
                == 0
            )
            if remaining_rounds:
                components = connected_components(
                    self._verified(pairs.filter(in_current_round)).union(components)
                )
            if remaining_rounds <= 1:
                return components
            pairs = pairs.filter(~in_current_round)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        candidate_ids = broadcast_if_small(
            pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        )
        candidate_lines = self._lines.join(
            candidate_ids, "id", "left_semi"
        ).dropDuplicates(["id"])
        return verified_links(pairs, candidate_lines, self._elements, self._threshold)

    def _in_passes(
        self, generate_pairs: Callable[[DataFrame], DataFrame], n_bitmaps: int
    ) -> DataFrame:
        """Generate and bitmap-filter pairs for one batch of buckets per pass. ``n_bitmaps`` sets the pass count."""
        n_passes = max(
            math.ceil(
                n_bitmaps
                / max(_BITMAPS_PER_PASS * self._total["lines"], _MIN_PASS_BITMAPS)
            ),
            1,
        )
        # Unlike a scalar, an array literal is not inlined by codegen, so all passes reuse the same generated code.
        batches = (
            self._entries.filter(
                f"array_contains(array({i}L), pmod(bucket, {n_passes}))"
            )
            for i in range(n_passes)
        )
        candidates = [
            materialise(
                _filter_by_bitmap_distance(generate_pairs(entries), self._threshold),
                "likely-pairs",
            )
            for entries in batches
        ]
        return reduce(DataFrame.union, candidates)


def _build_bucket_bloom_filter(
    buckets: DataFrame, count: int
) -> tuple[Callable[[DataFrame], DataFrame], float]:
    """Build a Bloom filter over ``count`` buckets, and return a row filter function and its false positive rate.

    Each bucket sets one bit in a broadcast table. The table is capped at the broadcast limit, beyond which the
    false positive rate rises.
    """
    n_slots = min(
        count // _BUCKETS_PER_SIEVE_ROW + 1,
        get_broadcast_limit(buckets.sparkSession) // _SIEVE_ROW_BYTES,
    )
    if n_slots < 1:
        return lambda rows: rows, 1.0
    slot = F.expr(f"pmod(shiftright(bucket, 6), {n_slots})")
    bit = F.expr("shiftleft(1L, int(bucket & 63))")
    bit_table = materialise(
        buckets.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")), "sieve"
    )
    is_set = (slot == F.col("slot")) & (F.col("bits").bitwiseAND(bit) != 0)
    return lambda rows: rows.join(
        F.broadcast(bit_table), is_set, "left_semi"
    ), 1 - math.exp(-count / (64 * n_slots))


def _side(rows: DataFrame, side: str, *keys: str) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"{side}_{name}" for name in rows.columns)
    )


def _filter_by_bitmap_distance(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs that could reach ``threshold``.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    max_distance = f"{(1 - threshold) / (1 + threshold)}D * (a_size + b_size) + {THRESHOLD_TOLERANCE}D"
    distance = " + ".join(f"double(bit_count(a_{word} ^ b_{word}))" for word in _WORDS)
    prefiltered = pairs.filter(
        f"abs(a_size - b_size) <= {max_distance} AND {distance} <= {max_distance}"
    )

    min_width = "least(size(a_wide), size(b_wide))"
    folded_xor = " ^ ".join(
        f"if(size({bitmap}) = {min_width}, {bitmap}[i], {bitmap}[i + (i & -16)] ^ {bitmap}[i + (i & -16) + 16])"
        for bitmap in ("a_wide", "b_wide")
    )
    wide_distance = f"aggregate(sequence(0, {min_width} - 1), 0, (bits, i) -> bits + bit_count({folded_xor}))"
    widths_compatible = f"array_size(a_wide) + array_size(b_wide) <= 3 * {min_width}"
    is_candidate = F.expr(
        f"if({widths_compatible}, {wide_distance} <= {max_distance}, true)"
    )
    pair = F.expr(
        "struct(least(a_id, b_id) AS a, greatest(a_id, b_id) AS b, a_size + b_size AS shingles)"
    )
    # A filter would be pushed into the join condition, where its lambda would disable codegen for the join.
    return prefiltered.select(F.inline(F.when(is_candidate, F.array(pair))))


def _parts(members: DataFrame) -> DataFrame:
    """Compute the number of ``parts`` for each bucket with unresolved members.

    The first ``stray_parts`` hold those members. The rest hold the dominant (``big``) component, if there is one.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    large_component_size = F.when(F.col("count") > _FEW_MEMBERS, F.col("count"))
    dominant_size = F.coalesce(F.max(large_component_size), F.lit(0))
    buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("component", large_component_size).alias("big"),
        dominant_size.alias("settled"),
        (F.sum("count") - dominant_size).alias("strays"),
    )
    unresolved_parts, dominant_parts = (
        F.least(F.ceil(F.col(name) / _MEMBERS_PER_PART), F.lit(_MAX_PARTS))
        for name in ("strays", "settled")
    )
    return buckets.filter("strays > 0").withColumns(
        {"stray_parts": unresolved_parts, "parts": unresolved_parts + dominant_parts}
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    labelled_pairs = pairs
    lookup = broadcast_if_small(components)
    for side in ("a", "b"):
        labelled_pairs = labelled_pairs.join(
            lookup.toDF(side, f"class_{side}"), side, "left"
        )
    return (
        labelled_pairs.filter("coalesce(class_a, a) != coalesce(class_b, b)")
        .select(pairs.columns)
        .distinct()
    )
