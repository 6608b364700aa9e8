"""Match the debit and credit legs of transfers as they arrive, handling out-of-order messages."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.rules import is_credit, is_debit, is_transfer_leg
from tallyhall.functions.times import MICROS_PER_HOUR
from tallyhall.jobs.incremental import store_difference
from tallyhall.plans.joins import tiled_skew_join
from tallyhall.plans.scratch import materialize
from tallyhall.sources.topic import ARRIVAL_ORDER
from tallyhall.sources.warehouse import Commit, Version, Warehouse
from tallyhall.streaming.leaders import MicroBatch
from tallyhall.streaming.originals import (
    parse_message_events,
    merge_originals,
    start_dedup_by_arrival,
)
from tallyhall.vocabulary import (
    BALANCED,
    BLOCKED_IDS,
    DISCREPANCY,
    MISSING_CREDIT_SIDE,
    MISSING_DEBIT_SIDE,
)

MATCHES = "transfer_matches"
LEGS = "transfer_matches_legs"
PENDING_LEGS = "transfer_matches_waiting"
WATERMARK_KEY_PREFIX = "transfer_matches_clock_of_partition_"

LEG_COLUMNS = ("transfer_id", "transaction_id", "direction", "amount")
MATCH_KEY = ("debit_transaction_id", "credit_transaction_id", "arrival")


def start_transfer_matching(
    messages: DataFrame,
    warehouse: Warehouse,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    every: str | None = None,
    patience_hours: float = 1,
    most_lag_hours: float = 24,
) -> StreamingQuery:
    """Write matched pairs of legs to ``transfer_matches`` immediately, and unmatched legs once they time out.

    Legs match if they share a transfer id and arrive within ``patience_hours`` of each other. The watermark is
    the latest arrival time on the slowest partition, but an idle partition delays it by at most
    ``most_lag_hours``. If a message arrives behind the watermark, the affected rows are updated.
    """
    is_leg = is_transfer_leg() & (col("amount") > 0) & col("transfer_id").isNotNull()
    events = parse_message_events(messages, blocked_ids)
    events = events.select(
        *ARRIVAL_ORDER, "arrival", *LEG_COLUMNS, is_leg.alias("is_leg")
    )
    timeout, max_lag = (
        round(hours * MICROS_PER_HOUR) for hours in (patience_hours, most_lag_hours)
    )
    return start_dedup_by_arrival(
        events, warehouse, MATCHES, partial(_match_batch, timeout, max_lag), every
    )


def read_current_matches(version: Version) -> DataFrame:
    """Return the union of the stored match results and the pending legs."""
    return (
        version.read(MATCHES)
        .drop("changed_in_batch")
        .unionByName(version.read(PENDING_LEGS))
        .drop("arrival")
    )


def _match_batch(
    patience: int, most_lag: int, commit: Commit, batch: MicroBatch
) -> None:
    """Recompute the rows that changed legs or the watermark can affect.

    A row's ``arrival`` comes from its debit leg, if it has one.
    """
    earliest_change = (
        merge_originals(commit, LEGS, batch, col("is_leg"))
        .agg(F.min("arrival"))
        .first()[0]
    )
    previous_watermark = _get_watermark(commit, most_lag)
    for partition, max_arrival in (
        batch.events.groupBy("topic_partition").agg(F.max("arrival")).collect()
    ):
        watermark_key = f"{WATERMARK_KEY_PREFIX}{partition}"
        commit.marks[watermark_key] = max(
            max_arrival, commit.marks.get(watermark_key, max_arrival)
        )
    watermark = _get_watermark(commit, most_lag) or 0
    recompute_from = (
        min(
            ts
            for ts in (earliest_change, previous_watermark, watermark)
            if ts is not None
        )
        - patience
    )

    arrival = col("arrival")
    legs = materialize(
        commit.read(LEGS, where=arrival >= recompute_from - patience),
        *LEG_COLUMNS,
        "arrival",
    )
    pairs = materialize(_join_legs_within_timeout(legs, patience))
    matched = pairs.select(
        explode(array("debit_transaction_id", "credit_transaction_id")).alias(
            "transaction_id"
        )
    )
    unmatched = materialize(
        _to_unmatched_rows(legs.join(matched.distinct(), "transaction_id", "left_anti"))
    )
    is_expired = arrival < watermark - patience
    existing = (
        commit.read(MATCHES, where=arrival >= recompute_from)
        if commit.has(MATCHES)
        else None
    )
    recomputed = pairs.unionByName(unmatched.filter(is_expired)).filter(
        arrival >= recompute_from
    )
    store_difference(
        commit,
        MATCHES,
        existing,
        recomputed,
        MATCH_KEY,
        batch.number,
        sorted_by=["arrival"],
    )
    commit.replace(PENDING_LEGS, unmatched.filter(~is_expired))


def _get_watermark(version: Version, most_lag: int) -> int | None:
    partition_watermarks = [
        ts for key, ts in version.marks.items() if key.startswith(WATERMARK_KEY_PREFIX)
    ]
    return (
        max(min(partition_watermarks), max(partition_watermarks) - most_lag)
        if partition_watermarks
        else None
    )


def _join_legs_within_timeout(legs: DataFrame, patience: int) -> DataFrame:
    """Join debits to credits on transfer id and time bucket, so a reused id joins only to legs close in time."""

    def get_time_bucket(offset: int) -> Column:
        ts = col("arrival") + offset
        return ts - pmod(ts, lit(2 * patience))

    def build_leg_struct(name: str) -> Column:
        return struct("transaction_id", "amount", "arrival").alias(name)

    debit_buckets = explode(
        array(get_time_bucket(-patience), get_time_bucket(patience))
    )
    debits = legs.filter(is_debit()).select(
        "transfer_id", debit_buckets.alias("slot"), build_leg_struct("debit")
    )
    credits = legs.filter(is_credit()).select(
        "transfer_id", get_time_bucket(0).alias("slot"), build_leg_struct("credit")
    )
    status = when(col("debit.amount") == col("credit.amount"), BALANCED).otherwise(
        DISCREPANCY
    )
    return (
        tiled_skew_join(debits, credits, ["transfer_id", "slot"])
        .filter(F.abs(col("debit.arrival") - col("credit.arrival")) <= patience)
        .select(
            "transfer_id",
            col("debit.transaction_id").alias("debit_transaction_id"),
            col("credit.transaction_id").alias("credit_transaction_id"),
            col("debit.amount").alias("debit_amount"),
            col("credit.amount").alias("credit_amount"),
            status.alias("match_status"),
            "debit.arrival",
        )
    )


def _to_unmatched_rows(legs: DataFrame) -> DataFrame:
    return legs.select(
        "transfer_id",
        when(is_debit(), col("transaction_id")).alias("debit_transaction_id"),
        when(is_credit(), col("transaction_id")).alias("credit_transaction_id"),
        when(is_debit(), col("amount")).alias("debit_amount"),
        when(is_credit(), col("amount")).alias("credit_amount"),
        when(is_debit(), MISSING_CREDIT_SIDE)
        .otherwise(MISSING_DEBIT_SIDE)
        .alias("match_status"),
        "arrival",
    )
