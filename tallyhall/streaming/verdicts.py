"""Maintain validation results and account balances from the topic, handling out-of-order messages.

A duplicate with an earlier event time can supersede a result of any age, so there is no watermark. The state store
tracks the top-ranked record (leader) of each id, and only superseded results are read back, pruned by event date.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.money import TOTAL_TYPE, balance_effect, sum_amount
from tallyhall.functions.rules import is_blocked
from tallyhall.functions.times import truncate_to_day
from tallyhall.jobs.incremental import merge_verdicts, stored_leaders
from tallyhall.plans.membership import KeySet
from tallyhall.plans.scratch import stage
from tallyhall.sources.topic import ARRIVAL_ORDER, MESSAGE_ID
from tallyhall.sources.warehouse import DELETE, INSERT, UPDATE, Commit, Warehouse
from tallyhall.streaming.leaders import MicroBatch, start_dedup_stream
from tallyhall.streaming.runner import parse_messages
from tallyhall.vocabulary import BLOCKED_IDS

VALIDATION_RESULTS = "message_verdicts"
BALANCES = "live_balances"
BALANCE_VALIDATION_RESULTS = "live_balances_verdicts"

# When an account's latest entry is retracted, search this many days back before scanning the full history.
LOOKBACK_DAYS = 31


def start_validation(
    messages: DataFrame,
    warehouse: Warehouse,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a validation result per message in ``message_verdicts``, updating those of superseded messages."""

    def process_batch(commit: Commit, batch: MicroBatch) -> None:
        _merge(commit, VALIDATION_RESULTS, batch, blocked_ids)

    return start_dedup_stream(
        parse_messages(messages),
        _dedup_sort_key(blocked_ids),
        warehouse,
        VALIDATION_RESULTS,
        process_batch,
        every,
    )


def start_live_balances(
    messages: DataFrame,
    warehouse: Warehouse,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's balance in the ``live_balances`` table, retracting superseded entries."""

    def process_batch(commit: Commit, batch: MicroBatch) -> None:
        _update_balances(
            commit, _merge(commit, BALANCE_VALIDATION_RESULTS, batch, blocked_ids)
        )

    events = parse_messages(messages).drop(
        "transaction_type", "reference_transaction_id", "transfer_id"
    )
    return start_dedup_stream(
        events, _dedup_sort_key(blocked_ids), warehouse, BALANCES, process_batch, every
    )


def _dedup_sort_key(blocked_ids: Collection[str]) -> Column:
    sort_key = struct(
        isnull("transaction_at").alias("is_untimed"), "transaction_at", *ARRIVAL_ORDER
    )
    return when(~col("is_malformed") & ~is_blocked(blocked_ids), sort_key)


def _merge(
    commit: Commit, table: str, batch: MicroBatch, blocked_ids: Collection[str]
) -> DataFrame:
    """Merge the batch's validation results into ``table`` and return the balance movements.

    Unchanged leaders need only their sort key. A superseded leader is never earlier than the record that
    replaces it, which bounds the event dates to scan.
    """
    leaders = batch.known.filter(~col("displaces")).select("transaction_id", "leader.*")
    superseding = batch.known.filter("displaces")
    superseded_count, min_date = superseding.agg(
        count("*"), F.min(truncate_to_day("leader.transaction_at"))
    ).first()
    if superseded_count:
        date_filter = (col("event_date") >= lit(min_date)) | isnull("event_date")
        leaders = leaders.unionByName(
            stored_leaders(commit, table, superseding, date_filter),
            allowMissingColumns=True,
        )
    return merge_verdicts(
        commit,
        table,
        batch.events,
        leaders,
        batch.number,
        blocked_ids,
        ARRIVAL_ORDER,
        MESSAGE_ID,
    )


def _update_balances(commit: Commit, movements: DataFrame) -> None:
    """Apply the movements to the stored balances and entry counts.

    A maximum cannot be retracted, so when an account's latest entry is removed, ``last_event_at`` is recomputed
    from its remaining entries.
    """
    weight = col("weight")
    partial_aggs = movements.select(
        "account_id",
        (balance_effect() * weight).cast(TOTAL_TYPE).alias("current_balance"),
        weight.alias("entry_count"),
        when(weight > 0, col("transaction_at")).alias("last_event_at"),
        lit(False).alias("is_stored"),
    )
    if commit.has(BALANCES):
        retractions = (
            movements.filter(weight < 0)
            .groupBy("account_id")
            .agg(F.max("transaction_at").alias("lost_at"))
        )
        existing = stage(
            commit.read(BALANCES, KeySet(movements, "account_id")).join(
                retractions, "account_id", "left"
            )
        )
        stale_accounts = existing.filter(col("lost_at") == col("last_event_at"))
        totals = existing.withColumns(
            {
                "last_event_at": nullif("last_event_at", "lost_at"),
                "is_stored": lit(True),
            }
        )
        min_date = stale_accounts.agg(F.min(truncate_to_day("lost_at"))).first()[0]
        for df in (
            totals,
            *(
                _get_latest_remaining_times(commit, stale_accounts, min_date)
                if min_date
                else ()
            ),
        ):
            partial_aggs = partial_aggs.unionByName(df, allowMissingColumns=True)
    change_type = (
        when(F.sum("entry_count") == 0, DELETE)
        .when(bool_or("is_stored"), UPDATE)
        .otherwise(INSERT)
    )
    balances = partial_aggs.groupBy("account_id").agg(
        sum_amount("current_balance").alias("current_balance"),
        F.sum("entry_count").alias("entry_count"),
        F.max("last_event_at").alias("last_event_at"),
        change_type.alias("change"),
    )
    commit.merge(BALANCES, balances, ["account_id"])


def _get_latest_remaining_times(
    commit: Commit, accounts: DataFrame, min_retracted_date: date
) -> list[DataFrame]:
    """Return the latest event time among each account's remaining valid entries."""

    def get_last_event_times(
        target_accounts: DataFrame, date_filter: Column
    ) -> DataFrame:
        entries = commit.read(
            BALANCE_VALIDATION_RESULTS,
            KeySet(target_accounts, "account_id"),
            where=date_filter,
        ).filter("is_valid")
        return stage(
            entries.groupBy("account_id").agg(
                F.max("transaction_at").alias("last_event_at")
            )
        )

    is_recent = col("event_date") >= date_sub(lit(min_retracted_date), LOOKBACK_DAYS)
    recent_times = get_last_event_times(accounts, is_recent)
    unmatched = accounts.join(recent_times, "account_id", "left_anti")
    return (
        [recent_times]
        if unmatched.isEmpty()
        else [recent_times, get_last_event_times(unmatched, ~is_recent)]
    )
