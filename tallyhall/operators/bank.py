"""Reconciliation of ledger top-ups against partner bank statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tallyhall.functions.money import sum_amount
from tallyhall.functions.rules import first_match, is_blank, is_type
from tallyhall.functions.times import hours_interval
from tallyhall.plans.joins import lookup_join
from tallyhall.plans.running import accumulate, running_max, running_sum
from tallyhall.vocabulary import TOPUP


def reconcile_with_bank(valid_df: DataFrame, statement_lines: DataFrame) -> DataFrame:
    """Reconcile top-ups with bank statement lines by payment reference, summing both sides in one aggregation."""
    top_ups = valid_df.filter(is_type(TOPUP) & ~is_blank("transaction_id")).select(
        _normalize_reference("transaction_id"), "amount", lit(False).alias("at_bank")
    )
    bank_lines = (
        statement_lines.filter(~is_blank("transaction_ref"))
        .select(
            "line_id",
            _normalize_reference("transaction_ref"),
            "amount",
            lit(True).alias("at_bank"),
        )
        .distinct()
        .drop("line_id")
    )
    is_bank_line = col("at_bank")
    totals = (
        top_ups.unionByName(bank_lines)
        .groupBy("reference")
        .agg(
            count_if(~is_bank_line).alias("ledger_count"),
            count_if(is_bank_line).alias("bank_count"),
            sum_amount(where=~is_bank_line).alias("ledger_amount"),
            sum_amount(where=is_bank_line).alias("bank_amount"),
            count("amount").alias("known_amounts"),
        )
        .withColumn("difference", col("bank_amount") - col("ledger_amount"))
    )
    status = first_match(
        ("BANK_ONLY", col("ledger_count") == 0),
        ("LEDGER_ONLY", col("bank_count") == 0),
        ("MULTIPLE", greatest("ledger_count", "bank_count") > 1),
        ("MATCHED", (col("known_amounts") == 2) & (col("difference") == 0)),
        otherwise="AMOUNT_MISMATCH",
    )
    return totals.withColumn("match_status", status).drop("known_amounts")


def suggest_matches(
    valid_df: DataFrame, statement_lines: DataFrame, booking_hours: int = 96
) -> DataFrame:
    """For each bank line without a reference, suggest the latest unmatched top-up within the booking window.

    Within each account and amount, a top-up increments a running candidate count at its event time and decrements
    it after ``booking_hours``. Each line takes the count at its booking time, which avoids a range join.
    """
    bank_references = (
        statement_lines.filter(~is_blank("transaction_ref"))
        .select(_normalize_reference("transaction_ref"))
        .distinct()
    )
    top_ups = (
        valid_df.filter(is_type(TOPUP))
        .dropna(subset=["amount", "transaction_at"])
        .select(
            "id",
            "transaction_id",
            "account_id",
            "amount",
            "transaction_at",
            _normalize_reference("transaction_id"),
        )
    )
    delta = col("step")
    top_up_events = (
        lookup_join(top_ups, bank_references, ["reference"], "left_anti")
        .withColumn("step", explode(lit([1, -1])))
        .select(
            "account_id",
            "amount",
            (
                col("transaction_at")
                + when(delta > 0, hours_interval(0)).otherwise(
                    hours_interval(booking_hours)
                )
            ).alias("moment"),
            "step",
            "id",
            when(delta > 0, col("transaction_id")).alias("transaction_id"),
        )
    )
    bank_events = (
        statement_lines.filter(is_blank("transaction_ref"))
        .select(
            "account_id",
            "amount",
            col("booked_at").alias("moment"),
            lit(0).alias("step"),
            "line_id",
        )
        .withColumnRenamed("line_id", "id")
        .distinct()
    )
    timeline = accumulate(
        top_up_events.unionByName(bank_events, allowMissingColumns=True),
        ["account_id", "amount"],
        [asc_nulls_first("moment"), desc("step"), "id"],
        candidate_count=running_sum("step"),
        latest=running_max(
            when(
                delta > 0,
                struct("moment", (-col("id")).alias("negated_id"), "transaction_id"),
            )
        ),
    )
    suggestion = when(col("candidate_count") > 0, col("latest"))
    return timeline.filter(delta == 0).select(
        col("id").alias("line_id"),
        "candidate_count",
        (-suggestion["negated_id"]).alias("suggested_id"),
        suggestion["transaction_id"].alias("suggested_transaction_id"),
    )


def _normalize_reference(column: str) -> Column:
    return lower(trim(column)).alias("reference")
