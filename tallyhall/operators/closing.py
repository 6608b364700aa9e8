"""Month-end close reports: trial balance and prior-period restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tallyhall.functions.money import sum_amount
from tallyhall.functions.rules import false_if_null, is_credit, is_debit, is_type
from tallyhall.functions.times import truncate_to_month
from tallyhall.vocabulary import (
    ADJUSTMENT,
    PURCHASE,
    REFUND,
    TOPUP,
    TRANSACTION_TYPES,
    TRANSFER,
)

WALLETS = "CUSTOMER_WALLETS"
SUSPENSE = "SUSPENSE"

# General ledger accounts that offset wallet entries, mapped to their transaction types.
CONTRA_ACCOUNTS = {
    "BANK_CLEARING": (TOPUP,),
    "MERCHANT_SETTLEMENT": (PURCHASE, REFUND),
    "TRANSFERS_IN_TRANSIT": (TRANSFER,),
    "MANUAL_ADJUSTMENTS": (ADJUSTMENT,),
}


def trial_balance(valid_df: DataFrame) -> DataFrame:
    """Compute debits, credits and closing balance per general ledger account and active month. Credits are positive.

    Every wallet entry is offset in the contra account for its type, or in suspense if the type is unknown,
    so each month sums to zero. Entries without a timestamp are grouped into a null month that sorts last.
    """
    contra_conditions = {
        name: is_type(*types) for name, types in CONTRA_ACCOUNTS.items()
    }
    contra_conditions[SUSPENSE] = ~false_if_null(is_type(*TRANSACTION_TYPES))

    def build_totals(name: str, debit: Column, credit: Column) -> Column:
        return struct(
            lit(name).alias("book_account"),
            debit.alias("total_debit"),
            credit.alias("total_credit"),
        )

    account_totals = [build_totals(WALLETS, sum_amount("debit"), sum_amount("credit"))]
    account_totals += [
        build_totals(
            name,
            sum_amount("credit", where=condition),
            sum_amount("debit", where=condition),
        )
        for name, condition in contra_conditions.items()
    ]
    account_window = Window.partitionBy("book_account").orderBy(
        asc_nulls_last("book_month")
    )
    return (
        valid_df.groupBy(truncate_to_month().alias("book_month"), "transaction_type")
        .agg(
            sum_amount(where=is_debit()).alias("debit"),
            sum_amount(where=is_credit()).alias("credit"),
        )
        .groupBy("book_month")
        .agg(array(*account_totals).alias("books"))
        .select("book_month", inline("books"))
        .withColumn(
            "closing_balance",
            F.sum(col("total_credit") - col("total_debit")).over(account_window),
        )
    )


def restatements(journal: DataFrame) -> DataFrame:
    """Aggregate prior-period postings by restated month and posting month."""
    return (
        journal.filter(truncate_to_month("posted_at") > truncate_to_month("event_time"))
        .groupBy(
            truncate_to_month("event_time").alias("restated_month"),
            truncate_to_month("posted_at").alias("posted_month"),
        )
        .agg(
            count_if(col("entry_kind") == "POST").alias("late_entries"),
            count_if(col("entry_kind") == "REVERSAL").alias("reversed_entries"),
            count_distinct("account_id").alias("account_count"),
            sum_amount().alias("net_change"),
            sum_amount(F.abs("amount")).alias("gross_change"),
        )
    )
