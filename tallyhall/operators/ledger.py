"""Signed, accounting and append-only views of the ledger, and ledger integrity checks."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    inline,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from tallyhall.functions.money import AMOUNT, balance_effect, signed_amount, to_cents
from tallyhall.functions.rules import is_blocked
from tallyhall.functions.times import truncate_to_day, epoch_micros
from tallyhall.operators.validation import passes_row_checks, dedup_order
from tallyhall.plans.firsts import first_per_group
from tallyhall.plans.running import WindowGroups, preceding_min, per_group
from tallyhall.plans.scratch import materialize
from tallyhall.vocabulary import BLOCKED_IDS

FINGERPRINT_HEX_DIGITS = 15


def build_signed_entries(valid_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one entry per valid transaction, with credits positive and debits negative, plus ``extra_cols``."""
    return valid_df.select(
        col("transaction_id").alias("entry_id"),
        "transaction_id",
        "account_id",
        signed_amount().alias("amount"),
        "direction",
        "transfer_id",
        col("transaction_at").alias("event_time"),
        *extra_cols,
    )


def build_accounting_entries(valid_df: DataFrame) -> DataFrame:
    """Return one entry per valid transaction, with a positive ``amount`` and a derived ``signed_amount``."""
    return valid_df.select(
        col("id").alias("entry_id"),
        "transaction_id",
        "account_id",
        "amount",
        "direction",
        signed_amount().alias("signed_amount"),
        "transfer_id",
        col("transaction_at").alias("event_time"),
    )


def build_journal(
    transactions: DataFrame, blocked_ids: Collection[str] = BLOCKED_IDS
) -> DataFrame:
    """Post each row when it enters the ledger and reverse it when a later duplicate supersedes it."""
    return replay_loads(
        transactions, ["account_id", "amount", "direction"], blocked_ids
    ).select(
        col("id").alias("source_id"),
        when(col("sign") > 0, "POST").otherwise("REVERSAL").alias("entry_kind"),
        "transaction_id",
        "account_id",
        (balance_effect() * col("sign")).cast(AMOUNT).alias("amount"),
        col("transaction_at").alias("event_time"),
        "posted_at",
    )


def replay_loads(
    transactions: DataFrame,
    value_cols: Sequence[str],
    blocked_ids: Collection[str] = BLOCKED_IDS,
) -> DataFrame:
    """Emit a change record whenever a load makes a row valid (``sign`` 1) or supersedes a valid row (-1).

    Each record has the row's ids, event time and ``value_cols``, with the load time as ``posted_at``.
    Each load is deduplicated first, so a row superseded within its own load never appears.
    """
    rank_cols = (
        col("transaction_at").isNull().alias("is_untimed"),
        "transaction_at",
        "loaded_at",
        "id",
    )
    record = struct(*rank_cols, *value_cols, passes_row_checks().alias("is_sound"))

    def find_winner_changes(df: DataFrame, groups: WindowGroups) -> DataFrame:
        candidates = groups.gather(df.filter(~is_blocked(blocked_ids)))
        best_per_load = first_per_group(
            candidates, ["transaction_id", "loaded_at"], dedup_order(["id"])
        )
        with_previous = groups.accumulate(
            best_per_load, ["loaded_at"], leader=preceding_min(record)
        )
        return with_previous.withColumn("copy", record).filter(
            col("leader").isNull() | (col("copy") < col("leader"))
        )

    required_cols = dict.fromkeys(["account_id", "customer_id", "amount", *value_cols])
    records = materialize(
        transactions,
        "id",
        "transaction_id",
        "transaction_at",
        "loaded_at",
        *required_cols,
    )
    winner_changes = per_group(records, ["transaction_id"], find_winner_changes)

    def build_change(source_col: str, sign: int) -> Column:
        return struct(col(source_col).alias("source"), lit(sign).alias("sign"))

    post_and_reversal = inline(
        array(build_change("copy", 1), build_change("leader", -1))
    )
    changes = winner_changes.select(
        "transaction_id", col("loaded_at").alias("posted_at"), post_and_reversal
    ).filter("source.is_sound")
    source_fields = [f"source.{name}" for name in ("id", "transaction_at", *value_cols)]
    return changes.select("transaction_id", *source_fields, "sign", "posted_at")


def find_modified_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries of the ``old`` ledger version that were changed or removed in ``new``.

    A version may be the silver table, its valid rows, or the output of `build_accounting_entries` or
    `build_signed_entries`. The last has no row ids, and null amounts where the direction is unknown. Versions are
    matched with a union and group-by, which also matches null ids and preserves the partitioning from validation.
    """
    is_any_signed = _is_signed(old) or _is_signed(new)
    old = _as_valid_rows(old, is_any_signed)
    new = _as_valid_rows(new, is_any_signed)
    compare_cols = (
        "account_id",
        "amount",
        "direction",
        "transfer_id",
        "transaction_at",
    )
    entry = struct("id", struct(*compare_cols).alias("facts"))
    combined = old.select("transaction_id", entry.alias("old")).unionByName(
        new.select("transaction_id", entry.alias("new")), allowMissingColumns=True
    )
    paired = combined.groupBy("transaction_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )

    def get_output_columns(side: str) -> list[Column]:
        return [
            col(f"{side}.id").alias(f"{side}_id"),
            col(f"{side}.facts.account_id").alias(f"{side}_account_id"),
            col(f"{side}.facts.amount").alias(f"{side}_amount"),
            col(f"{side}.facts.transaction_at").alias(f"{side}_event_time"),
        ]

    return paired.filter(
        col("old").isNotNull() & ~col("old.facts").eqNullSafe(col("new.facts"))
    ).select(
        "transaction_id",
        when(col("new").isNull(), "REMOVED").otherwise("CHANGED").alias("change_kind"),
        *get_output_columns("old"),
        *get_output_columns("new"),
    )


def compute_daily_checksums(valid_df: DataFrame) -> DataFrame:
    """Sum the entries' SHA-256 fingerprints per day. The sum is order-independent, so entries need no sorting."""
    fields = (
        col("transaction_id"),
        col("account_id"),
        to_cents(col("amount")),
        col("direction"),
        col("transfer_id"),
        epoch_micros(col("transaction_at")),
    )
    serialized = concat_ws(
        "|", *[coalesce(field.cast("string"), lit("")) for field in fields]
    )
    fingerprint = conv(
        substring(sha2(serialized, 256), 1, FINGERPRINT_HEX_DIGITS), 16, 10
    ).cast("decimal(38,0)")
    daily_checksums = valid_df.groupBy(truncate_to_day().alias("ledger_date")).agg(
        count("*").alias("entry_count"), F.sum(fingerprint).alias("checksum")
    )
    date_window = Window.orderBy(asc_nulls_last("ledger_date"))
    return daily_checksums.withColumn(
        "running_checksum", F.sum("checksum").over(date_window)
    )


def _is_signed(ledger: DataFrame) -> bool:
    return "entry_id" in ledger.columns and "signed_amount" not in ledger.columns


def _as_valid_rows(ledger: DataFrame, only_directed_amounts: bool) -> DataFrame:
    df = ledger.withColumnRenamed("event_time", "transaction_at")
    if "is_valid" in df.columns:
        df = df.filter("is_valid")
    if "id" not in df.columns:
        df = df.withColumn(
            "id", lit(None).cast("bigint") if _is_signed(ledger) else col("entry_id")
        )
    return (
        df.withColumn("amount", F.abs(signed_amount())) if only_directed_amounts else df
    )
