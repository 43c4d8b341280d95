"""Search index tables maintained incrementally from streaming inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.incremental.index import IncrementalSearchIndex
from reviewscope.operators.centres import Centres
from reviewscope.operators.documents import (
    union_inputs,
    select_complete_documents,
    get_latest_inputs,
)
from reviewscope.operators.embedding import Vocabulary
from reviewscope.schemas import DOCUMENT_ORDER
from reviewscope.session import checkpoint
from reviewscope.sources.keyed_table import KeyedTable
from reviewscope.sources.lines import parse_cluster_ids, parse_scored
from reviewscope.streaming.live_table import LiveTable, apply_updates_to


def publish_when_paired(
    scored_lines: DataFrame, cluster_lines: DataFrame, path: str
) -> LiveTable:
    """Publish a document once its score and cluster lines have both arrived, in either order, and count invalid lines.

    The latest lines for each review are stored in a staging table, so the stream itself is stateless.
    """
    spark = scored_lines.sparkSession
    staging = KeyedTable(spark, f"{path}/lines", ["review_id"])
    index = KeyedTable(spark, f"{path}/table", ["review_id"], sort_by=DOCUMENT_ORDER)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = checkpoint(batch_df.filter("review_id IS NOT NULL"))
        if staging.version >= 0:
            candidates = candidates.unionByName(
                staging.read(only=candidates.select("review_id").distinct())
            )
        staging.upsert(
            get_latest_inputs(candidates).select(candidates.columns), batch_id
        )
        index.upsert(select_complete_documents(staging.written_at(batch_id)), batch_id)

    inputs = union_inputs(parse_scored(scored_lines), parse_cluster_ids(cluster_lines))
    observed = inputs.observe(
        "input", F.count_if(F.isnull("review_id")).alias("unusable_lines")
    )
    return LiveTable(
        spark, path, observed.writeStream.foreachBatch(publish_batch), index.read
    )


def publish_crawls(
    updates: DataFrame,
    dump: DataFrame,
    vocabulary: Vocabulary,
    centres: Centres,
    path: str,
) -> LiveTable:
    """Bootstrap the index from ``dump`` on the first run, then upsert and delete documents as crawl updates arrive."""
    index = IncrementalSearchIndex(
        updates.sparkSession, f"{path}/table", vocabulary, centres
    )
    if index.table.version < 0:
        index.apply(dump)
    return apply_updates_to(updates, path, index)
