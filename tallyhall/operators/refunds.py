"""Check refunds and counter-entries against the transactions they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
)

from tallyhall.functions.money import TOTAL_TYPE
from tallyhall.functions.rules import first_match, false_if_null, is_type
from tallyhall.plans.joins import salted_lookup_join
from tallyhall.plans.running import accumulate, group_sum, running_max, running_sum
from tallyhall.plans.scratch import materialize, stage
from tallyhall.plans.skew import detect_hot_keys
from tallyhall.vocabulary import PURCHASE, REFUND

REFERENCE_COLUMN = "reference_transaction_id"


def validate_refund_references(valid_df: DataFrame) -> DataFrame:
    """Validate each refund individually: it must reference an earlier valid purchase and not exceed its amount."""
    transactions_df = materialize(
        valid_df,
        "id",
        "transaction_id",
        "transaction_type",
        "amount",
        "transaction_at",
        REFERENCE_COLUMN,
    )
    originals_df = transactions_df.select(
        col("transaction_id").alias(REFERENCE_COLUMN),
        false_if_null(is_type(PURCHASE)).alias("is_purchase"),
        col("amount").alias("original_amount"),
        col("transaction_at").alias("original_at"),
    )
    status = first_match(
        ("MISSING_REF", col(REFERENCE_COLUMN).isNull()),
        ("UNKNOWN_REF", col("is_purchase").isNull()),
        ("NOT_A_PURCHASE", ~col("is_purchase")),
        ("REF_IN_FUTURE", col("original_at") > col("transaction_at")),
        ("AMOUNT_UNKNOWN", col("amount").isNull() | col("original_amount").isNull()),
        ("EXCEEDS", col("amount") > col("original_amount")),
        otherwise="OK",
    )
    refunds_df = transactions_df.filter(is_type(REFUND))
    return salted_lookup_join(
        refunds_df, originals_df, detect_hot_keys(refunds_df, REFERENCE_COLUMN)
    ).select(
        "id",
        "transaction_id",
        REFERENCE_COLUMN,
        col("amount").alias("refund_amount"),
        "original_amount",
        status.alias("refund_status"),
    )


def find_refund_overruns(valid_df: DataFrame) -> DataFrame:
    """Find over-refunded purchases, with the first refund that takes the running total above the purchase amount.

    Each purchase is sorted ahead of its refunds and forward-filled onto them, which avoids a join.
    """
    is_refund = col("is_refund")
    transactions_df = (
        valid_df.filter(is_type(PURCHASE, REFUND))
        .withColumn("is_refund", is_type(REFUND))
        .withColumn(
            "transaction_id",
            when(is_refund, col(REFERENCE_COLUMN)).otherwise(col("transaction_id")),
        )
        .dropna(subset=["transaction_id", "amount"])
        .select(
            "transaction_id",
            "is_refund",
            "transaction_at",
            "id",
            "account_id",
            "amount",
        )
    )
    refund_amount = when(is_refund, col("amount"))
    running_totals_df = accumulate(
        transactions_df,
        ["transaction_id"],
        ["is_refund", asc_nulls_last("transaction_at"), "id"],
        purchase=running_max(when(~is_refund, struct("account_id", "amount"))),
        so_far=running_sum(refund_amount),
        refund_count=group_sum(is_refund.cast("int")),
        refunded_total=group_sum(refund_amount),
    )
    purchase_amount = col("purchase.amount")
    return running_totals_df.filter(
        (col("so_far") > purchase_amount)
        & (col("so_far") - col("amount") <= purchase_amount)
    ).select(
        "transaction_id",
        "purchase.account_id",
        purchase_amount.alias("purchase_amount"),
        "refund_count",
        col("refunded_total").cast(TOTAL_TYPE),
        (col("refunded_total") - purchase_amount).cast(TOTAL_TYPE).alias("excess"),
        col("id").alias("first_excess_id"),
    )


def resolve_chain_roots(valid_df: DataFrame) -> DataFrame:
    """Resolve each reference chain to its root transaction.

    Uses pointer jumping: each iteration replaces a row's target with that target's own target, doubling the
    distance covered. Every iteration resolves at least one row while any acyclic chain remains unresolved,
    so once an iteration makes no progress, the remaining rows lead into a cycle.
    """
    transactions_df = materialize(
        valid_df, "id", "transaction_id", "transaction_type", REFERENCE_COLUMN
    )
    parents_df = transactions_df.select(
        "transaction_id", isnull(REFERENCE_COLUMN), "transaction_type"
    ).toDF(REFERENCE_COLUMN, "is_root", "kind")
    initial_state = struct(
        col(REFERENCE_COLUMN).alias("target"),
        first_match(
            ("DANGLING", col("is_root").isNull()), ("ROOTED", col("is_root"))
        ).alias("chain_status"),
        "kind",
        lit(1).cast("bigint").alias("depth"),
    )
    current_state = struct("target", "chain_status", "kind", "depth")
    next_state = col("next").withField("depth", col("depth") + col("next.depth"))
    is_unresolved = col("chain_status").isNull()

    def stage_state(df: DataFrame, state: Column) -> DataFrame:
        return stage(df.withColumn("at", state).select("id", "transaction_id", "at.*"))

    children_df = transactions_df.filter(col(REFERENCE_COLUMN).isNotNull())
    chains_df = stage_state(
        salted_lookup_join(
            children_df, parents_df, detect_hot_keys(children_df, REFERENCE_COLUMN)
        ),
        initial_state,
    )
    previous_count = None
    while (unresolved_count := chains_df.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        next_hops_df = chains_df.select(
            col("transaction_id").alias("target"), current_state.alias("next")
        )
        unresolved_df = chains_df.filter(is_unresolved)
        advanced_df = salted_lookup_join(
            unresolved_df,
            next_hops_df,
            detect_hot_keys(unresolved_df, "target"),
            "inner",
        )
        combined_df = advanced_df.unionByName(
            chains_df.filter(~is_unresolved), allowMissingColumns=True
        )
        chains_df = stage_state(combined_df, coalesce(next_state, current_state))

    is_rooted = col("chain_status") == "ROOTED"
    return chains_df.select(
        "id",
        "transaction_id",
        coalesce("chain_status", lit("CYCLE")).alias("chain_status"),
        when(is_rooted, col("target")).alias("root_transaction_id"),
        when(is_rooted, col("kind")).alias("root_type"),
        when(is_rooted, col("depth")).cast("int").alias("depth"),
    )
