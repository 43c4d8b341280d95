"""Build verified clusters of similar items from hash buckets without enumerating all pairs in a bucket.

Every similar pair that shares a bucket ends up in the same connected component, at near-linear cost:

1. Compare each item with one hub per bucket. This resolves near-duplicate groups of any size.
2. If a bucket still spans several components, compare its minority members (those outside its largest component)
   with the other members.
3. If a bucket has many minority members, e.g. when dissimilar items share a long passage, first re-bucket its members
   by their rarest elements. This prefix filter (Xiao et al., 2008) has no false negatives.

Candidate pairs are pruned with parity bitmaps (Sandes et al., 2020), which reject most dissimilar pairs and never a
similar one. Only the remaining pairs are verified against their element sets. Everything runs as DataFrame
operations, except possibly the caller's ``elements_fn``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.llm.components import connected_components, with_component
from reviewscope.llm.tables import materialise, materialise_with_metrics
from reviewscope.operators.joins import join_group_columns

# Replaces the ``content`` column with ``elements``, an array of distinct 64-bit hashes. The other columns uniquely
# identify each row, and the first of them is evenly distributed.
ElementsFn = Callable[[DataFrame], DataFrame]

# Buckets with more minority members than this go through the prefix filter.
_MAX_MINORITY_MEMBERS = 512
# Large buckets are salted into parts of about this size to spread them across tasks.
_MEMBERS_PER_PART = 256
_BITMAP_WORDS = 16
# Prevents floating-point rounding from tightening a bound.
THRESHOLD_TOLERANCE = 1e-6


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``(id, bucket, count)`` for multi-item buckets in the materialised ``signatures (id, buckets)``."""
    return _filter_shared_buckets(
        signatures.select("id", F.explode("buckets").alias("bucket"))
    )


def find_similarity_components(
    members: DataFrame, items: DataFrame, elements_fn: ElementsFn, threshold: float
) -> DataFrame:
    """Return ``(id, component)`` from ``connected_components`` over pairs with Jaccard similarity >= ``threshold``.

    ``members`` comes from ``shared_buckets``. ``items (id, content)`` must be materialised, with one row per member id.
    """
    validate_threshold(threshold)
    linker = _Linker(items, elements_fn, threshold)
    components = connected_components(linker.links_to_hubs(members))
    members = members.select("id", "bucket", F.lit(None).cast("int").alias("reach"))
    unresolved, max_minority = _find_unresolved_members(members, components)
    if max_minority > _MAX_MINORITY_MEMBERS:
        is_oversized = F.col("strays") > _MAX_MINORITY_MEMBERS
        rebucketed = _filter_shared_buckets(
            linker.rare_elements(
                unresolved.filter(is_oversized).select("id").distinct()
            )
        )
        components = connected_components(
            linker.links_to_hubs(rebucketed).union(components)
        )
        members = (
            unresolved.filter(~is_oversized)
            .select(members.columns)
            .union(rebucketed.select(members.columns))
        )
        unresolved, max_minority = _find_unresolved_members(members, components)
    return (
        connected_components(linker.links_of_strays(unresolved).union(components))
        if max_minority
        else components
    )


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` unless the Jaccard threshold is in (0, 1]."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")


def find_bucket_hubs(members: DataFrame) -> DataFrame:
    """Return each bucket's ``members`` count and ``hub``, the member whose buckets have the largest total size."""
    popularity = members.groupBy("id").agg(F.sum("count").alias("popularity"))
    hub = F.max(F.struct("popularity", "id"))["id"].alias("hub")
    return (
        members.join(popularity, "id")
        .groupBy("bucket")
        .agg(hub, F.count("*").alias("members"))
    )


def verified_links(
    pairs: DataFrame, items: DataFrame, elements_fn: ElementsFn, threshold: float
) -> DataFrame:
    """Filter the distinct ``pairs (a, b)`` to those with exact Jaccard similarity >= ``threshold``."""
    exploded = pairs.select(
        F.xxhash64("a", "b").alias("pair"),
        "a",
        "b",
        F.explode(F.array("a", "b")).alias("id"),
    )
    element_sets = elements_fn(
        exploded.join(items, "id").select(*exploded.columns, "content")
    )
    paired_sets = element_sets.groupBy("pair", "a", "b").agg(
        F.collect_list("elements").alias("sets")
    )
    sizes = paired_sets.selectExpr(
        "a",
        "b",
        "size(array_intersect(sets[0], sets[1])) common",
        "size(sets[0]) + size(sets[1]) total",
    )
    scored = materialise(
        sizes.selectExpr("a", "b", "common / (total - common) AS similarity"),
        "verified-pairs",
    )
    return scored.filter(F.col("similarity") >= threshold).select("a", "b")


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    return materialise(
        join_group_columns(members, bucket_sizes, ["bucket"], weight="count"),
        "bucket-members",
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span several components, and the maximum minority count of any bucket.

    Each row includes its bucket's ``largest`` component and minority member count (``strays``).
    """
    labelled = with_component(members, components)
    buckets = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.max_by("component", "count").alias("largest"),
    )
    labelled = join_group_columns(
        labelled, buckets.filter("strays > 0"), ["bucket"], weight="members"
    )
    labelled, metrics = materialise_with_metrics(
        labelled, "unsettled", F.max("strays").alias("strays")
    )
    return labelled, metrics["strays"] or 0


class _Linker:
    """Generates and verifies candidate pairs of similar ``items``."""

    def __init__(self, items: DataFrame, elements_fn: ElementsFn, threshold: float):
        self._items = items
        self._elements = elements_fn
        self._threshold = threshold
        elements = elements_fn(items).select(
            "id", F.explode("elements").alias("element")
        )
        bit_masks = elements.selectExpr(
            "id",
            "shiftleft(1L, int(element & 63)) bit",
            f"shiftright(element, 6) & {_BITMAP_WORDS - 1} word",
        )
        words = [
            F.expr(f"bit_xor(if(word = {i}, bit, 0))") for i in range(_BITMAP_WORDS)
        ]
        self._bitmaps = materialise(
            bit_masks.groupBy("id").agg(
                F.count("*").alias("size"), F.array(*words).alias("bits")
            ),
            "bitmaps",
        )

    def links_to_hubs(self, members: DataFrame) -> DataFrame:
        """Return the verified pairs between each bucket's hub and its other members."""
        non_hubs = join_group_columns(
            members, find_bucket_hubs(members), ["bucket"], weight="members"
        ).filter("id != hub")
        pairs = non_hubs.selectExpr("hub AS a", "id AS b").distinct()
        for side in ("a", "b"):
            pairs = pairs.join(
                self._bitmaps.selectExpr(
                    f"id AS {side}", f"struct(size, bits) AS of_{side}"
                ),
                side,
            )
        return self._verified(pairs.filter(self._may_be_alike("of_a", "of_b")))

    def links_of_strays(self, unresolved: DataFrame) -> DataFrame:
        """Return the verified pairs between minority members and members of other components in the same bucket."""
        unresolved = unresolved.join(self._bitmaps, "id")
        num_parts = F.ceil(F.col("members") / _MEMBERS_PER_PART)
        members = unresolved.withColumn(
            "part", F.pmod(F.xxhash64("id"), num_parts)
        ).alias("member")
        minority = unresolved.filter("component != largest").withColumn(
            "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
        )
        is_canonical = F.expr(
            "member.component = member.largest OR stray.component < member.component"
        )
        max_overlap = F.least(
            "stray.reach", "member.reach", "stray.size", "member.size"
        )
        min_overlap = (
            self._threshold
            / (1 + self._threshold)
            * (F.col("stray.size") + F.col("member.size"))
        )
        joined = minority.alias("stray").join(members, ["bucket", "part"])
        joined = joined.filter(
            is_canonical
            & (max_overlap + THRESHOLD_TOLERANCE >= min_overlap)
            & self._may_be_alike("stray", "member")
        )
        pairs = joined.selectExpr(
            "least(stray.id, member.id) AS a", "greatest(stray.id, member.id) AS b"
        )
        return self._verified(pairs.distinct())

    def rare_elements(self, ids: DataFrame) -> DataFrame:
        """Return ``(id, bucket, reach)`` for enough of each item's rarest elements that any similar pair shares one.

        With an item's elements sorted by ascending frequency, ``reach`` is the suffix length from a given element.
        It is an upper bound on the overlap with another item if that is their first common element.
        """
        elements = self._elements(self._items.join(ids, "id")).select(
            "id", F.explode("elements").alias("bucket")
        )
        elements = materialise(elements, "elements")
        elements = join_group_columns(
            elements,
            elements.groupBy("bucket").count().filter("count > 1"),
            ["bucket"],
            "count",
            "left",
        )
        item_window = Window.partitionBy("id")
        suffix_length = F.row_number().over(
            item_window.orderBy(F.desc_nulls_last("count"), "bucket")
        )
        ranked = elements.withColumns(
            {"size": F.count("*").over(item_window), "reach": suffix_length}
        )
        in_prefix = (F.col("count") > 1) & (
            F.col("reach") + THRESHOLD_TOLERANCE >= self._threshold * F.col("size")
        )
        return materialise(
            ranked.filter(in_prefix).select("id", "bucket", "reach"), "prefixes"
        )

    def _may_be_alike(self, a: str, b: str) -> Column:
        """Check whether a pair passes the bitmap filter.

        Each element flips one bit, so the Hamming distance is at most the size of the sets' symmetric difference.
        """
        hamming_sql = " + ".join(
            f"bit_count({a}.bits[{i}] ^ {b}.bits[{i}])" for i in range(_BITMAP_WORDS)
        )
        max_distance = (
            (1 - self._threshold)
            / (1 + self._threshold)
            * F.expr(f"{a}.size + {b}.size")
        )
        return (
            F.expr(f"greatest({hamming_sql}, abs({a}.size - {b}.size))")
            <= max_distance + THRESHOLD_TOLERANCE
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return verified_links(pairs, self._items, self._elements, self._threshold)
