"""Streaming data quality monitors for errors that can be detected from a single message."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.rules import (
    first_match,
    is_blocked,
    is_non_positive,
    is_orphan,
)
from tallyhall.sources.topic import MESSAGE_ID
from tallyhall.sources.warehouse import Commit, Warehouse
from tallyhall.streaming.runner import parse_messages, start_committing
from tallyhall.vocabulary import BLOCKED_IDS

ORPHAN_ALERTS = "orphan_alerts"
ERROR_RATES = "error_rates"


def start_orphan_alerts(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append well-formed messages missing an account or customer to ``orphan_alerts`` in the batch that reads them."""
    no_account = col("account_id").isNull()
    no_customer = col("customer_id").isNull()
    missing_field = first_match(
        ("BOTH", no_account & no_customer),
        ("ACCOUNT", no_account),
        otherwise="CUSTOMER",
    )
    alerts = (
        parse_messages(messages)
        .filter(~col("is_malformed") & is_orphan())
        .select(
            *MESSAGE_ID,
            "arrived_at",
            "transaction_id",
            "amount",
            missing_field.alias("missing")
        )
        .withColumn("severity", lit("Critical"))
    )

    def process_batch(commit: Commit, batch_df: DataFrame, batch_id: int) -> None:
        commit.append(ORPHAN_ALERTS, batch_df)

    return start_committing(alerts, warehouse, ORPHAN_ALERTS, process_batch, every)


def start_error_rates(
    messages: DataFrame,
    warehouse: Warehouse,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    every: str | None = None,
    period: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the message error rate over a sliding arrival-time window in the ``error_rates`` table.

    The state is one row of counters per window, small enough to keep without a watermark, so late messages
    from a lagging topic partition are never dropped.
    """
    error_conditions = {
        "malformed_count": col("is_malformed"),
        "blocked_count": is_blocked(blocked_ids),
        "non_positive_count": is_non_positive(),
        "orphan_count": is_orphan(),
    }
    error_counts = [
        count_if(col("fault") == name).alias(name) for name in error_conditions
    ]
    error_rates = (
        parse_messages(messages)
        .select("arrived_at", first_match(*error_conditions.items()).alias("fault"))
        .groupBy(window("arrived_at", period, slide)["start"].alias("period_start"))
        .agg(
            count("*").alias("message_count"),
            *error_counts,
            (count("fault") / count("*")).alias("error_rate")
        )
    )

    def process_batch(commit: Commit, batch_df: DataFrame, batch_id: int) -> None:
        commit.replace(ERROR_RATES, batch_df)

    return start_committing(
        error_rates, warehouse, ERROR_RATES, process_batch, every, "complete"
    )
