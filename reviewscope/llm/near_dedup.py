"""Find near-duplicate documents with BagMinHash: LSH banding, weighted Jaccard verification and clustering."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.bag_minhash import shingle_bags, compute_signatures
from reviewscope.llm.batches import (
    sizes_to_offsets,
    positions_in_runs,
    splitmix64,
    make_text_udf,
)
from reviewscope.llm.components import with_component
from reviewscope.llm.similarity import shared_buckets, find_similarity_components
from reviewscope.llm.tables import (
    pack_and_join,
    hash_columns,
    materialise,
    unpack_row,
    deduplicate_documents,
)
from reviewscope.operators.joins import broadcast_if_small, join_group_columns


@dataclass(frozen=True)
class BagSimilarity:
    """BagMinHash LSH parameters for detecting near-duplicate documents.

    Two texts match if their multisets of word n-grams (n = ``shingle``) have a weighted Jaccard similarity (the sum
    of minimum counts over the sum of maximum counts) of at least ``threshold``. A pair with similarity s becomes a
    candidate with probability ``1 - (1 - s ** rows) ** bands``: by default 99.93% at 0.8.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6
    seed: int = 1

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return the LSH buckets of each text, one hash per signature band."""
        signatures = compute_signatures(
            *shingle_bags(texts, self.shingle), self.bands * self.rows, self.seed
        )
        band_hashes = (
            splitmix64(signatures.view(np.uint64))
            .reshape(-1, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            self.bands * np.arange(len(texts) + 1), band_hashes
        )

    def occurrences(self, texts: pa.Array) -> pa.Array:
        """Encode each text's shingle multiset as a set, with a separate hash for each occurrence of a shingle."""
        bag_ids, elements, weights = shingle_bags(texts, self.shingle)
        occurrence_hashes = np.repeat(
            splitmix64(elements), weights
        ) + positions_in_runs(weights).astype(np.uint64)
        sizes = np.bincount(np.repeat(bag_ids, weights))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), occurrence_hashes.view(np.int64)
        )


def find_near_duplicates(
    docs: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every row of ``docs (doc_id, text)``.

    A duplicate class is a connected component of verified matches. Its first document by ``doc_id`` (nulls last,
    ties broken by a hash of the text) supplies the ``class_id`` and is marked ``kept``. Rows with the same id and
    text get the same result. Case and whitespace differences are ignored. Null and blank texts form one class.
    """
    return _assign_duplicate_classes(docs, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per class from ``find_near_duplicates``, preserving all columns."""
    duplicate_keys = (
        _assign_duplicate_classes(docs, similarity).filter("NOT kept").select("key")
    )
    return unpack_row(
        pack_and_join(
            deduplicate_documents(docs, "text"),
            hash_columns("doc_id", "text"),
            duplicate_keys,
            "left_anti",
        )
    )


def _assign_duplicate_classes(docs: DataFrame, similarity: BagSimilarity) -> DataFrame:
    clean_text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(
        "doc_id",
        hash_columns("doc_id", "text").alias("key"),
        clean_text.alias("content"),
    )
    texts = texts.withColumn("id", F.xxhash64("content"))
    buckets_udf = make_text_udf(similarity.buckets, "array<long>")
    signatures = materialise(
        texts.select("doc_id", "key", "id", buckets_udf("content").alias("buckets")),
        "text-signatures",
    )
    candidates = shared_buckets(
        signatures.select("id", "buckets").dropDuplicates(["id"])
    )
    candidate_texts = texts.select("id", "content").join(
        broadcast_if_small(candidates.select("id").distinct()), "id", "left_semi"
    )
    occurrences_udf = make_text_udf(
        similarity.occurrences, "array<long>"
    ).asNondeterministic()
    components = find_similarity_components(
        candidates,
        materialise(candidate_texts.dropDuplicates(["id"]), "candidates"),
        lambda df: df.withColumn("elements", occurrences_udf("content")).drop(
            "content"
        ),
        similarity.threshold,
    )
    members = with_component(signatures.drop("buckets"), components)
    component_stats = members.groupBy("component").agg(
        F.min(_place()).alias("first"), F.count("*").alias("size")
    )
    return join_group_columns(
        members, component_stats.filter("size > 1"), ["component"], "size", "left"
    ).select(
        "key",
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (F.isnull("first") | (_place() == F.col("first"))).alias("kept"),
    )


def _place() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
