"""Stateful deduplication that tracks each transaction id's top-ranked record (its leader) in Spark's state store.

There is no watermark, so state is never evicted. Each micro-batch looks up only its own ids to determine whether
they are new and which record ranks first. It reads a stored table only for the records that it supersedes, so its
cost does not grow with the history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyhall.plans.scratch import mark_materialized, stage
from tallyhall.sources.warehouse import Commit, Warehouse
from tallyhall.streaming.runner import start_committing

# Defaults, unless set on the session: keep state off-heap in RocksDB and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's id (``number``), materialized ``events`` and previously seen transaction ids (``known``).

    For each id, ``known`` holds the record count from earlier batches (``earlier_copies``), the top-ranked record so
    far (``leader``), and whether that record is from this batch and so supersedes another (``displaces``).
    """

    number: int
    events: DataFrame
    known: DataFrame


def start_dedup_stream(
    events: DataFrame,
    sort_key: Column,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Commit, MicroBatch], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run `start_committing` with dedup state. The lowest non-null ``sort_key`` per transaction id ranks first."""
    ranked = events.withColumn("leader", sort_key)
    leader = F.min("leader").alias("leader")
    state_df = (
        ranked.dropna(subset="leader")
        .groupBy("transaction_id")
        .agg(leader, count("*").alias("all_copies"))
    )
    is_event = isnull("all_copies")

    def process_combined_batch(
        commit: Commit, batch_df: DataFrame, batch_id: int
    ) -> None:
        batch_df = stage(batch_df)
        grouped_by_id = batch_df.dropna(subset="leader").groupBy("transaction_id")
        id_stats = grouped_by_id.agg(
            leader,
            (F.max("all_copies") - count_if(is_event)).alias("earlier_copies"),
            (F.min(when(is_event, col("leader"))) == F.min("leader")).alias(
                "displaces"
            ),
        )
        batch_events = mark_materialized(
            batch_df.filter(is_event).select(*events.columns)
        )
        process_batch(
            commit,
            MicroBatch(
                batch_id,
                batch_events,
                stage(id_stats.filter(col("earlier_copies") > 0)),
            ),
        )

    conf = events.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STATE_SETTINGS[key])
    try:
        combined_df = ranked.unionByName(state_df, allowMissingColumns=True)
        return start_committing(
            combined_df,
            warehouse,
            job,
            process_combined_batch,
            trigger_interval,
            "update",
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
