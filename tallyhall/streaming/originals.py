"""Streaming jobs that deduplicate by transaction id, treating the earliest arrival as the original.

Messages may be read out of order, for example when a partition lags or a file is backfilled. A message that arrived
before a stored original supersedes it, and any derived results are updated.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.money import sum_amount
from tallyhall.functions.rules import is_blocked, is_orphan
from tallyhall.functions.times import epoch_micros, truncate_to_hour
from tallyhall.plans.firsts import first_per_group
from tallyhall.plans.membership import KeySet
from tallyhall.plans.running import accumulate, running_min, running_sum
from tallyhall.sources.topic import ARRIVAL_ORDER, MESSAGE_ID
from tallyhall.sources.warehouse import DELETE, INSERT, UPDATE, Commit, Warehouse
from tallyhall.streaming.leaders import MicroBatch, start_dedup_stream
from tallyhall.streaming.runner import parse_messages
from tallyhall.vocabulary import BLOCKED_IDS, EVENT_FACTS

HOURLY_VOLUME = "hourly_volume"
HOURLY_ORIGINALS = "hourly_volume_originals"
REPLAY_ALERTS = "replay_alerts"
REPLAY_COPIES = "replay_alerts_copies"
REPLAY_WATERMARK_KEY = "replay_alerts_last_arrival"


def parse_message_events(
    messages: DataFrame, blocked_ids: Collection[str]
) -> DataFrame:
    """Parse all messages. Blocked and malformed messages get a null transaction id.

    Adds ``arrival``, the arrival time in epoch microseconds, which scans use for file skipping.
    """
    transaction_id = when(~is_blocked(blocked_ids), col("transaction_id"))
    columns = {
        "transaction_id": transaction_id,
        "arrival": epoch_micros(col("arrived_at")),
    }
    return parse_messages(messages).withColumns(columns)


def start_dedup_by_arrival(
    events: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Commit, MicroBatch], None],
    every: str | None,
    remembered: Sequence[str] = (),
) -> StreamingQuery:
    """Run `start_dedup_stream`, ranking by earliest arrival and keeping the ``remembered`` columns in state."""
    sort_key = when(
        col("transaction_id").isNotNull(), struct(*ARRIVAL_ORDER, *remembered)
    )
    return start_dedup_stream(events, sort_key, warehouse, job, process_batch, every)


def merge_originals(
    commit: Commit, table: str, batch: MicroBatch, predicate: Column
) -> DataFrame:
    """Merge originals matching ``predicate`` into a table. Return the inserts and deletes, labeled by ``change``."""
    deduplicated = first_per_group(
        batch.events.dropna(subset="transaction_id"), ["transaction_id"], ARRIVAL_ORDER
    )
    inserts = deduplicated.filter(predicate).join(
        batch.known.filter(~col("displaces")), "transaction_id", "left_anti"
    )
    changes = inserts.withColumn("change", lit(INSERT))
    superseding = batch.known.filter("displaces")
    min_arrival = superseding.agg(
        F.min(epoch_micros(col("leader.arrived_at")))
    ).first()[0]
    if min_arrival is not None:
        deletes = commit.read(
            table,
            KeySet(superseding, "transaction_id"),
            where=col("arrival") >= min_arrival,
        )
        changes = changes.unionByName(deletes.withColumn("change", lit(DELETE)))
    return commit.merge(table, changes, MESSAGE_ID, sorted_by=["arrival"])


def start_hourly_volume(
    messages: DataFrame,
    warehouse: Warehouse,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain count and value per event hour and type in ``hourly_volume``. Late events are never dropped."""
    hour_start = when((col("amount") > 0) & ~is_orphan(), truncate_to_hour()).alias(
        "hour_start"
    )
    events = parse_message_events(messages, blocked_ids).select(
        *ARRIVAL_ORDER,
        "arrival",
        "transaction_id",
        "transaction_type",
        "amount",
        hour_start,
    )
    return start_dedup_by_arrival(
        events, warehouse, HOURLY_VOLUME, _update_hourly_volume, every
    )


def start_replay_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    every: str | None = None,
) -> StreamingQuery:
    """Write messages with a duplicate transaction id to ``replay_alerts``, flagging conflicts with the original."""
    events = parse_message_events(messages, blocked_ids).dropna(subset="transaction_id")
    records = events.select(
        *ARRIVAL_ORDER, "arrival", "transaction_id", struct(*EVENT_FACTS).alias("facts")
    )
    return start_dedup_by_arrival(
        records, warehouse, REPLAY_ALERTS, _report_replays, every, remembered=["facts"]
    )


def _update_hourly_volume(commit: Commit, batch: MicroBatch) -> None:
    """Update the hourly aggregates, overwriting the table because it has only one row per hour and type.

    A maximum cannot be retracted, so any hour with a deleted event is recomputed from its remaining events.
    """
    group_keys = ("hour_start", "transaction_type")
    events = merge_originals(
        commit, HOURLY_ORIGINALS, batch, col("hour_start").isNotNull()
    )
    existing = commit.read(HOURLY_VOLUME) if commit.has(HOURLY_VOLUME) else None
    stale_hours = events.filter(col("change") == DELETE).select("hour_start")
    if not stale_hours.isEmpty():
        existing, events = (
            df.join(stale_hours.distinct(), "hour_start", "left_anti")
            for df in (existing, events)
        )
        events = events.drop("change").unionByName(
            commit.read(HOURLY_ORIGINALS, KeySet(stale_hours, "hour_start"))
        )
    partial_aggs = events.select(*group_keys, lit(1), "amount", "amount").toDF(
        *group_keys, "transaction_count", "total_value", "largest_amount"
    )
    grouped = (
        partial_aggs if existing is None else partial_aggs.unionByName(existing)
    ).groupBy(*group_keys)
    measures = (
        F.sum("transaction_count").alias("transaction_count"),
        sum_amount("total_value").alias("total_value"),
        F.max("largest_amount").alias("largest_amount"),
    )
    commit.replace(HOURLY_VOLUME, grouped.agg(*measures))


def _report_replays(commit: Commit, batch: MicroBatch) -> None:
    """Number the messages of each transaction id in arrival order and upsert an alert for each duplicate.

    For a previously seen id, a seed row holding its top-ranked record and prior count sorts before the new messages.
    Stored messages that may have arrived after a new message are subtracted from that count and renumbered.
    """
    seed_rows = batch.known.select(
        "transaction_id", "leader.*", col("earlier_copies").alias("copies")
    )
    dfs = [
        batch.events.withColumns({"copies": lit(1), "change": lit(INSERT)}),
        seed_rows,
    ]
    if (out_of_order := _find_out_of_order_copies(commit, batch)) is not None:
        dfs.append(out_of_order.withColumns({"copies": lit(1), "change": lit(UPDATE)}))
        dfs.append(out_of_order.withColumn("copies", lit(-1)))
    is_message = col("change").isNotNull()
    numbered = accumulate(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs),
        ["transaction_id"],
        [is_message, *ARRIVAL_ORDER],
        copy_number=running_sum("copies"),
        original=running_min(struct(*ARRIVAL_ORDER, "facts")),
    )
    alerts = numbered.filter(is_message & (col("copy_number") > 1)).select(
        *MESSAGE_ID,
        "transaction_id",
        "arrived_at",
        "copy_number",
        col("original.arrived_at").alias("first_arrived_at"),
        (col("facts") != col("original.facts")).alias("is_conflict"),
        "change",
    )
    commit.merge(REPLAY_ALERTS, alerts, MESSAGE_ID)
    commit.append(REPLAY_COPIES, batch.events.sortWithinPartitions("arrival"))
    if (max_arrival := batch.events.agg(F.max("arrival")).first()[0]) is not None:
        commit.marks[REPLAY_WATERMARK_KEY] = max(
            max_arrival, commit.marks.get(REPLAY_WATERMARK_KEY, max_arrival)
        )


def _find_out_of_order_copies(commit: Commit, batch: MicroBatch) -> DataFrame | None:
    """Return a superset of the stored messages that arrived after a new message with the same transaction id.

    Return None if the batch is in order.
    """
    if REPLAY_WATERMARK_KEY not in commit.marks:
        return None
    late_events = batch.events.filter(
        col("arrival") <= commit.marks[REPLAY_WATERMARK_KEY]
    )
    late_duplicates = KeySet(batch.known, "transaction_id").thin(late_events)
    min_arrival = late_duplicates.agg(F.min("arrival")).first()[0]
    if min_arrival is None:
        return None
    return commit.read(
        REPLAY_COPIES,
        KeySet(late_duplicates, "transaction_id"),
        where=col("arrival") >= min_arrival,
    )
