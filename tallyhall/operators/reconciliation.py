"""Double-entry reconciliation of debits and credits, per transfer and per day."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tallyhall.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    signed_amount,
    sum_amount,
)
from tallyhall.functions.rules import (
    first_match,
    false_if_null,
    is_credit,
    is_debit,
    is_transfer_leg,
    is_type,
)
from tallyhall.functions.times import truncate_to_day, timestamp_literal
from tallyhall.operators.ledger import replay_loads
from tallyhall.plans.joins import lookup_join, tiled_skew_join, salted_lookup_join
from tallyhall.plans.running import accumulate, group_sum, running_max, running_sum
from tallyhall.plans.scratch import materialize
from tallyhall.plans.skew import detect_hot_keys
from tallyhall.vocabulary import (
    ADJUSTMENT,
    BALANCED,
    BLOCKED_IDS,
    CREDIT,
    DEBIT,
    DISCREPANCY,
    EXTRA_LEGS,
    MISSING_CREDIT_SIDE,
    MISSING_DEBIT_SIDE,
    ORPHANED_TXN,
    TRANSFER,
)

LEG_ID_COLUMNS = ("debit_id", "credit_id")
REVERSAL_PREFIX = "REV_"
REVERSAL_REASON = "Cancels a leg of a transfer whose sides do not offset each other"


def extract_transfer_legs(valid_df: DataFrame) -> DataFrame:
    """Select the debit and credit legs of transfers from the valid transactions."""
    return valid_df.filter(is_transfer_leg()).select(
        "id",
        "transfer_id",
        "direction",
        "account_id",
        "customer_id",
        "amount",
        "transaction_at",
    )


def match_legs(legs_df: DataFrame) -> DataFrame:
    """Left join debits to credits on transfer id, keeping the row ids of both.

    Unmatched debits are kept and unmatched credits are dropped; use
    `validate_transfers` to find the latter.
    """
    return _join_legs(
        materialize(legs_df),
        lambda debits_df, credits_df: tiled_skew_join(
            debits_df, credits_df, ["transfer_id"], "left"
        ),
    )


def reconcile_unmatched_debits(legs_df: DataFrame) -> DataFrame:
    """Build the `reconcile_transfers` output without a shuffle, for legs known to be unmatched."""
    return _join_legs(
        legs_df,
        lambda debits_df, credits_df: debits_df.join(
            credits_df.limit(0), "transfer_id", "left"
        ),
    ).drop(*LEG_ID_COLUMNS)


def _join_legs(
    legs_df: DataFrame, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    def alias_leg_columns(side: str, party: str) -> list[Column]:
        return [
            col("id").alias(f"{side}_id"),
            col("account_id").alias(f"{party}_account"),
            col("customer_id").alias(f"{party}_customer"),
            col("amount").alias(f"{side}_amount"),
        ]

    debits_df = legs_df.filter(is_debit()).select(
        "transfer_id", "transaction_at", *alias_leg_columns("debit", "sender")
    )
    credits_df = legs_df.filter(is_credit()).select(
        "transfer_id", *alias_leg_columns("credit", "receiver")
    )
    difference = col("debit_amount") - col("credit_amount")
    status = first_match(
        (MISSING_CREDIT_SIDE, col("credit_id").isNull()),
        (BALANCED, difference == 0),
        otherwise=DISCREPANCY,
    )
    return join_fn(debits_df, credits_df).select(
        *LEG_ID_COLUMNS,
        "transfer_id",
        "sender_account",
        "sender_customer",
        "receiver_account",
        "receiver_customer",
        "debit_amount",
        "credit_amount",
        difference.alias("balance_difference"),
        status.alias("audit_status"),
        col("transaction_at").alias("transfer_at"),
    )


def reconcile_transfers(legs_df: DataFrame) -> DataFrame:
    """Build the transfer reconciliation table: the `match_legs` output without the row ids."""
    return match_legs(legs_df).drop(*LEG_ID_COLUMNS)


def summarize_reconciliation(legs_df: DataFrame) -> DataFrame:
    """Compute the row counts, totals and differences of `reconcile_transfers` per day and status.

    A reused transfer id fans out to debits times credits rows, so the totals are derived without the join.
    Each debit only needs the counts and sums of the credits below, equal to and above its amount.
    """
    amount = col("amount")
    credit_count = col("credits")
    credit_total = col("credited")
    balanced_count = when(
        col("nearest.amount") == amount, col("nearest.count")
    ).otherwise(0)
    net_diff = col("priced") * amount - credit_total
    shortfall = col("priced_so_far") * amount - col("credited_so_far")
    zero = lit(0)

    def build_totals(
        status: str,
        row_count: Column,
        credit: Column,
        net_diff: Column = zero,
        abs_diff: Column = zero,
    ) -> Column:
        sums = {
            "debit": row_count * amount,
            "credit": credit,
            "net": net_diff,
            "absolute": abs_diff,
        }
        return struct(
            lit(status).alias("audit_status"),
            (row_count * col("count")).alias("rows"),
            *[
                (value * col("count")).cast(TOTAL_TYPE).alias(name)
                for name, value in sums.items()
            ],
        )

    status_totals = array(
        build_totals(MISSING_CREDIT_SIDE, (credit_count == 0).cast("bigint"), zero),
        build_totals(BALANCED, balanced_count, balanced_count * amount),
        build_totals(
            DISCREPANCY,
            credit_count - balanced_count,
            credit_total - zero_if_null(balanced_count * amount),
            net_diff,
            2 * shortfall - net_diff,
        ),
    )
    return (
        _rank_debits_among_credits(legs_df)
        .select("report_date", inline(status_totals))
        .filter(col("rows") > 0)
        .groupBy("report_date", "audit_status")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_amount("debit").alias("total_debit"),
            sum_amount("credit").alias("total_credit"),
            sum_amount("net").alias("net_difference"),
            sum_amount("absolute").alias("absolute_difference"),
        )
    )


def _rank_debits_among_credits(legs_df: DataFrame) -> DataFrame:
    """Count debits per transfer, amount and day, adding total and running credit aggregates ordered by amount.

    ``priced`` counts credits with a non-null amount, and ``nearest`` is the largest credit not exceeding the debit.
    """
    leg_counts_df = (
        legs_df.filter(is_debit() | col("transfer_id").isNotNull())
        .groupBy(
            "transfer_id",
            "direction",
            "amount",
            when(is_debit(), truncate_to_day()).alias("report_date"),
        )
        .count()
    )
    credit_count = when(is_credit(), col("count")).otherwise(0)
    non_null_credit_count = when(col("amount").isNotNull(), credit_count).otherwise(0)
    credit_total = zero_if_null(credit_count * col("amount"))
    ranked_df = accumulate(
        leg_counts_df,
        ["transfer_id"],
        ["amount", is_debit(), "report_date"],
        credits=group_sum(credit_count),
        priced=group_sum(non_null_credit_count),
        credited=group_sum(credit_total),
        priced_so_far=running_sum(non_null_credit_count),
        credited_so_far=running_sum(credit_total),
        nearest=running_max(when(is_credit(), struct("amount", "count"))),
    )
    return ranked_df.filter(is_debit())


def validate_transfers(valid_df: DataFrame) -> DataFrame:
    """Check whether each transfer id has exactly one debit and one credit of equal amount."""
    transfers_df = (
        valid_df.filter(is_type(TRANSFER) & col("transfer_id").isNotNull())
        .groupBy("transfer_id")
        .agg(
            count("*").alias("leg_count"),
            count_if(is_debit()).alias("debit_legs"),
            count_if(is_credit()).alias("credit_legs"),
            F.sum(when(is_debit(), col("amount")))
            .cast(TOTAL_TYPE)
            .alias("debit_total"),
            F.sum(when(is_credit(), col("amount")))
            .cast(TOTAL_TYPE)
            .alias("credit_total"),
        )
    )
    status = first_match(
        (MISSING_DEBIT_SIDE, col("debit_legs") == 0),
        (MISSING_CREDIT_SIDE, col("credit_legs") == 0),
        (EXTRA_LEGS, col("leg_count") > 2),
        (BALANCED, col("debit_total") == col("credit_total")),
        otherwise=DISCREPANCY,
    )
    return transfers_df.withColumn("integrity_status", status)


def find_break_causes(silver_df: DataFrame) -> DataFrame:
    """Return one-sided transfers with the error code of the first rejected leg on the missing side, if any."""
    is_valid = col("is_valid")

    def summarize_rejections(is_side: Column) -> Column:
        first_rejected = F.min(
            when(is_side & ~is_valid, struct("loaded_at", "id", "error_code"))
        )
        return struct(
            count_if(is_side & ~is_valid).alias("legs"),
            first_rejected["error_code"].alias("cause"),
        )

    transfers_df = (
        silver_df.filter(is_transfer_leg() & col("transfer_id").isNotNull())
        .groupBy("transfer_id")
        .agg(
            bool_or(is_valid & is_debit()).alias("has_debit"),
            bool_or(is_valid & is_credit()).alias("has_credit"),
            sum_amount(where=is_valid).alias("open_amount"),
            F.min(when(is_valid, col("transaction_at"))).alias("open_since"),
            summarize_rejections(is_debit()).alias("debits"),
            summarize_rejections(is_credit()).alias("credits"),
        )
    )
    missing_side_rejections = when(col("has_debit"), col("credits")).otherwise(
        col("debits")
    )
    return transfers_df.filter(col("has_debit") != col("has_credit")).select(
        "transfer_id",
        when(col("has_debit"), CREDIT).otherwise(DEBIT).alias("missing_side"),
        "open_amount",
        "open_since",
        missing_side_rejections["legs"].alias("rejected_legs"),
        coalesce(missing_side_rejections["cause"], lit("NEVER_ARRIVED")).alias("cause"),
    )


def compute_break_backlog(
    transactions_df: DataFrame, blocked_ids: Collection[str] = BLOCKED_IDS
) -> DataFrame:
    """Report opened, closed and outstanding one-sided transfers for each load date on which they changed.

    Each date reflects only the rows loaded by the end of that day, so later loads never restate it. The windows
    hold one row per day.
    """
    postings_df = replay_loads(
        transactions_df,
        ["transaction_type", "direction", "amount", "transfer_id"],
        blocked_ids,
    )
    sign = col("sign")
    transfer_window = Window.partitionBy("transfer_id").orderBy("load_date")

    def has_leg(is_side: Column) -> Column:
        return F.sum(F.sum(when(is_side, sign).otherwise(0))).over(transfer_window) > 0

    def compute_delta(name: str) -> Column:
        return (col(name) - lag(name, default=0).over(transfer_window)).alias(name)

    is_open = has_leg(is_debit()) != has_leg(is_credit())
    open_amount = zero_if_null(
        when(is_open, F.sum(sum_amount(sign * col("amount"))).over(transfer_window))
    )
    deltas_df = (
        postings_df.filter(is_transfer_leg() & col("transfer_id").isNotNull())
        .withColumn("load_date", truncate_to_day("posted_at"))
        .groupBy("transfer_id", "load_date")
        .agg(is_open.cast("int").alias("breaks"), open_amount.alias("amount"))
        .select("load_date", compute_delta("breaks"), compute_delta("amount"))
    )
    break_delta = col("breaks")
    date_window = Window.orderBy("load_date")
    return (
        deltas_df.filter((break_delta != 0) | (col("amount") != 0))
        .groupBy("load_date")
        .agg(
            count_if(break_delta > 0).alias("opened"),
            count_if(break_delta < 0).alias("closed"),
            F.sum(F.sum(break_delta)).over(date_window).alias("open_transfers"),
            F.sum(sum_amount()).over(date_window).alias("open_amount"),
        )
    )


def build_reversals(
    transactions_df: DataFrame,
    valid_df: DataFrame,
    loaded_before: datetime,
    booked_at: datetime,
    admin_id: str,
) -> DataFrame:
    """Build a reversing adjustment for each valid leg of a transfer whose debit and credit totals differ.

    A transfer is eligible only if all its legs were loaded before the ``loaded_before`` cutoff. Each reversal's id
    is derived from its leg's row id, and ids already in ``transactions_df`` are skipped.
    """
    legs_df = materialize(
        valid_df.filter(is_transfer_leg()).dropna(subset=["amount", "transfer_id"]),
        *(
            "id",
            "transaction_id",
            "account_id",
            "customer_id",
            "amount",
            "direction",
            "transfer_id",
            "loaded_at",
        ),
    )
    is_due = (F.sum(signed_amount()) != 0) & (
        F.max("loaded_at") < timestamp_literal(loaded_before)
    )
    unbalanced_df = (
        legs_df.groupBy("transfer_id").agg(is_due.alias("is_due")).filter("is_due")
    )
    reversals_df = salted_lookup_join(
        legs_df, unbalanced_df, detect_hot_keys(legs_df, "transfer_id"), "left_semi"
    ).select(
        col("id").alias("source_id"),
        concat(lit(REVERSAL_PREFIX), col("id").cast("string")).alias("transaction_id"),
        "account_id",
        "customer_id",
        lit(ADJUSTMENT).alias("transaction_type"),
        "amount",
        when(is_debit(), CREDIT).otherwise(DEBIT).alias("direction"),
        col("transaction_id").alias("reference_transaction_id"),
        "transfer_id",
        timestamp_literal(booked_at).alias("transaction_at"),
        lit(admin_id).alias("admin_id"),
        lit(REVERSAL_REASON).alias("audit_reason"),
    )
    existing_ids_df = (
        transactions_df.filter(col("transaction_id").startswith(REVERSAL_PREFIX))
        .select("transaction_id")
        .distinct()
    )
    return reversals_df.join(existing_ids_df, "transaction_id", "left_anti").select(
        *reversals_df.columns
    )


def build_daily_audit(silver_df: DataFrame, overdrawn_df: DataFrame) -> DataFrame:
    """Summarize debits and credits, quarantined rows and overdrawn snapshots for each event date in silver."""
    is_valid = col("is_valid")
    difference = sum_amount(signed_amount(), where=is_valid)
    daily_totals_df = silver_df.groupBy(truncate_to_day().alias("recon_date")).agg(
        sum_amount(where=is_valid & is_debit()).alias("total_debit"),
        sum_amount(where=is_valid & is_credit()).alias("total_credit"),
        difference.alias("unresolved_difference"),
        sum_amount(signed_amount(), where=is_valid & is_type(TRANSFER)).alias(
            "transfer_difference"
        ),
        count_if(~is_valid).alias("invalid_txns_count"),
        count_if(col("error_code") == ORPHANED_TXN).alias("alert_count"),
    )
    overdraft_totals_df = overdrawn_df.groupBy(
        col("snapshot_date").alias("recon_date"), "error_code"
    ).agg(count("*").alias("accounts"), F.sum("end_of_day_balance").alias("balances"))
    return lookup_join(
        daily_totals_df, overdraft_totals_df, ["recon_date"], match_nulls=True
    ).select(
        *daily_totals_df.columns,
        coalesce("accounts", lit(0)).alias("negative_accounts"),
        zero_if_null("balances").alias("negative_total"),
        when(col("unresolved_difference") == 0, "PASS")
        .otherwise("FAILED")
        .alias("recon_status"),
        "error_code",
    )


def compute_daily_control_totals(
    transactions_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Compute daily debit and credit totals and rejected row counts, for all transactions and for transfers only.

    Top-ups and purchases have only one leg inside the system, so only transfers are expected to balance.
    The rejected count is the row count of ``transactions_df`` minus that of ``valid_df``, which avoids ranking rows.
    """
    group_keys = truncate_to_day().alias("recon_date"), false_if_null(
        is_type(TRANSFER)
    ).alias("is_transfer")
    input_counts_df = transactions_df.groupBy(*group_keys).agg(
        count("*").alias("invalid")
    )
    valid_totals_df = valid_df.groupBy(*group_keys).agg(
        (-count("*")).alias("invalid"),
        sum_amount(where=is_debit()).alias("debit"),
        sum_amount(where=is_credit()).alias("credit"),
    )
    scopes = when(col("is_transfer"), lit(["all", "transfers"])).otherwise(lit(["all"]))
    difference = sum_amount("credit") - sum_amount("debit")
    return (
        valid_totals_df.unionByName(input_counts_df, allowMissingColumns=True)
        .withColumn("scope", explode(scopes))
        .groupBy("scope", "recon_date")
        .agg(
            sum_amount("debit").alias("total_debit"),
            sum_amount("credit").alias("total_credit"),
            difference.alias("unresolved_difference"),
            F.sum("invalid").alias("invalid_txns_count"),
            when(difference == 0, "PASS").otherwise("FAILED").alias("recon_status"),
        )
    )
