"""Payments, the edges of the transfer network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tallyhall.functions.money import sum_amount
from tallyhall.functions.rules import is_credit, is_debit, is_type
from tallyhall.vocabulary import TRANSFER


def extract_payments(valid_df: DataFrame) -> DataFrame:
    """Return the transfers that consist of one debit and one equal credit on another account.

    Columns: ``transfer_id``, ``sender``, ``receiver``, ``amount`` and ``paid_at`` (the debit's timestamp).
    The legs are paired by aggregation, which avoids a self-join fan-out when a transfer id is reused.
    """

    def get_leg_value(leg_filter: Column, column: str) -> Column:
        return F.max(when(leg_filter, col(column)))

    return (
        valid_df.filter(is_type(TRANSFER) & col("transfer_id").isNotNull())
        .groupBy("transfer_id")
        .agg(
            get_leg_value(is_debit(), "account_id").alias("sender"),
            get_leg_value(is_credit(), "account_id").alias("receiver"),
            get_leg_value(is_debit(), "amount").alias("amount"),
            get_leg_value(is_debit(), "transaction_at").alias("paid_at"),
            (
                (count("*") == 2)
                & (
                    get_leg_value(is_debit(), "amount")
                    == get_leg_value(is_credit(), "amount")
                )
            ).alias("is_complete"),
        )
        .filter(col("is_complete") & (col("sender") != col("receiver")))
        .drop("is_complete")
    )


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each edge in both directions, as ``node`` and ``neighbor``."""

    def build_edge(node_col: str, neighbor_col: str) -> Column:
        return struct(col(node_col).alias("node"), col(neighbor_col).alias("neighbor"))

    other_cols = [
        column for column in edges.columns if column not in (src_col, dst_col)
    ]
    return edges.select(
        inline(array(build_edge(src_col, dst_col), build_edge(dst_col, src_col))),
        *other_cols
    )


def compute_net_flows(payments: DataFrame) -> DataFrame:
    """Compute the gross flow in each direction and the net flow for each account pair with payments."""
    is_forward = col("sender") < col("receiver")
    pair_cols = least("sender", "receiver").alias("account_a"), greatest(
        "sender", "receiver"
    ).alias("account_b")
    return (
        payments.groupBy(*pair_cols)
        .agg(
            count("*").alias("payment_count"),
            sum_amount(where=is_forward).alias("amount_a_to_b"),
            sum_amount(where=~is_forward).alias("amount_b_to_a"),
        )
        .withColumn("net_amount", col("amount_a_to_b") - col("amount_b_to_a"))
    )
