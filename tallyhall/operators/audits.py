"""Non-blocking data quality checks: violations are reported without excluding transactions from the ledger."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from tallyhall.functions.rules import (
    first_match,
    false_if_null,
    is_blank,
    is_credit,
    is_debit,
    is_non_positive,
    is_orphan,
    is_type,
)
from tallyhall.functions.times import micros_between
from tallyhall.operators.reconciliation import validate_transfers
from tallyhall.operators.refunds import validate_refund_references
from tallyhall.operators.validation import deduplicate_transactions, normalize_status
from tallyhall.plans.joins import lookup_join, salted_lookup_join
from tallyhall.plans.scratch import mark_materialized, materialize
from tallyhall.plans.skew import detect_hot_keys
from tallyhall.vocabulary import (
    ADJUSTMENT,
    BALANCED,
    BLOCKED_IDS,
    DIRECTIONS,
    DUP_TXN,
    NEG_AMOUNT,
    ORPHANED_TXN,
    PURCHASE,
    REFUND,
    TOPUP,
    TRANSACTION_TYPES,
    TRANSFER,
)

REQUIRED_FIELDS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "amount",
    "direction",
    "transaction_at",
)

# Strict validation error codes, in output order.
VIOLATIONS = (
    DUP_TXN,
    NEG_AMOUNT,
    ORPHANED_TXN,
    "MISSING_FIELD",
    "TYPE_DIRECTION",
    "LOADED_EARLY",
    "ACCOUNT_REFERENCE",
    "ADJUSTMENT_AUDIT",
    "REFUND_LINK",
    "TRANSFER_INTEGRITY",
)


def has_missing_field() -> Column:
    """Return a predicate that is true when any required field is null."""
    return greatest(*[col(name).isNull() for name in REQUIRED_FIELDS])


def find_missing_fields(silver_df: DataFrame) -> DataFrame:
    """Return one row per null required field, with the source row's ``is_valid`` flag."""
    return (
        silver_df.filter(has_missing_field())
        .select(
            "id",
            "transaction_id",
            explode(_null_field_names()).alias("field_name"),
            "is_valid",
        )
        .filter(col("field_name").isNotNull())
    )


def find_type_direction_violations(transactions: DataFrame) -> DataFrame:
    """Return rows with an unknown type, an unknown direction, or a direction that is invalid for their type."""
    return transactions.select(
        "id",
        "transaction_id",
        "transaction_type",
        "direction",
        _type_direction_finding().alias("finding"),
    ).filter(col("finding").isNotNull())


def find_early_loads(transactions: DataFrame) -> DataFrame:
    """Return rows whose load time precedes their event time."""
    micros_ahead = micros_between(col("loaded_at"), col("transaction_at"))
    return transactions.filter(_is_loaded_early()).select(
        "id",
        "transaction_id",
        "transaction_at",
        "loaded_at",
        micros_ahead.alias("microseconds_ahead"),
    )


def find_undocumented_adjustments(transactions: DataFrame) -> DataFrame:
    """Return manual adjustments that are missing an admin ID or an audit reason."""
    return transactions.filter(_is_undocumented()).select(
        "id",
        "transaction_id",
        "account_id",
        "amount",
        is_blank("admin_id").alias("lacks_admin"),
        is_blank("audit_reason").alias("lacks_reason"),
    )


def find_referential_violations(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return rows that do not reference a registered, already opened account and its registered owner.

    Accounts are first enriched with their owner's registration status, so valid rows are ruled out
    in a single join. Only the remaining rows are joined to the customers table.
    """
    registered_customers = customers.select(
        "customer_id", lit(True).alias("is_registered")
    )
    account_lookup = lookup_join(
        accounts, registered_customers, ["customer_id"]
    ).select(
        "account_id",
        "opened_at",
        col("customer_id").alias("owner"),
        false_if_null(col("is_registered")).alias("owner_is_registered"),
    )
    is_before_opening = false_if_null(col("transaction_at") < col("opened_at"))
    is_valid = (
        false_if_null(col("owner_is_registered") & (col("owner") == col("customer_id")))
        & ~is_before_opening
    )
    references = transactions.select(
        "id", "transaction_id", "account_id", "customer_id", "transaction_at"
    )
    candidates = salted_lookup_join(
        references, account_lookup, detect_hot_keys(references, "account_id")
    ).filter(~is_valid)
    finding = first_match(
        ("MISSING_OWNER", is_orphan()),
        ("UNKNOWN_ACCOUNT", col("owner_is_registered").isNull()),
        ("UNKNOWN_CUSTOMER", col("is_registered").isNull()),
        ("WRONG_OWNER", col("owner") != col("customer_id")),
        ("BEFORE_OPENING", is_before_opening),
    )
    return (
        salted_lookup_join(
            candidates, registered_customers, detect_hot_keys(references, "customer_id")
        )
        .select(
            "id",
            "transaction_id",
            "account_id",
            "customer_id",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def find_multi_account_customers(valid_df: DataFrame) -> DataFrame:
    """Return customers whose transactions violate the one-account-per-customer rule."""
    return (
        valid_df.groupBy("customer_id", "account_id")
        .count()
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            F.min("account_id").alias("smallest_account_id"),
            F.max("account_id").alias("largest_account_id"),
            F.sum("count").alias("transaction_count"),
        )
        .filter(col("account_count") > 1)
    )


def find_all_violations(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    blocked_ids: Collection[str] = BLOCKED_IDS,
) -> DataFrame:
    """Return each row's rule violations as a comma-separated list of error codes.

    Failures do not cascade: refunds and transfers are validated against all rows eligible for the ledger.
    """
    link_columns = (
        "transaction_type",
        "direction",
        "amount",
        "transaction_at",
        "reference_transaction_id",
        "transfer_id",
    )
    deduped_df = materialize(
        deduplicate_transactions(transactions, blocked_ids),
        "id",
        "transaction_id",
        *link_columns,
        "is_sound"
    )
    valid_df = deduped_df.filter("is_sound")
    balanced_ids = (
        validate_transfers(valid_df)
        .filter(col("integrity_status") == BALANCED)
        .select("transfer_id")
    )
    legs = valid_df.filter(is_type(TRANSFER))
    unbalanced_legs = salted_lookup_join(
        legs, balanced_ids, detect_hot_keys(legs, "transfer_id"), "left_anti"
    )
    row_rules = {
        NEG_AMOUNT: is_non_positive(),
        ORPHANED_TXN: is_orphan(),
        "MISSING_FIELD": has_missing_field(),
        "TYPE_DIRECTION": _type_direction_finding().isNotNull(),
        "LOADED_EARLY": _is_loaded_early(),
        "ADJUSTMENT_AUDIT": _is_undocumented(),
    }
    rows_by_flag = {
        "is_first": deduped_df,
        "ACCOUNT_REFERENCE": find_referential_violations(
            transactions, accounts, customers
        ),
        "REFUND_LINK": validate_refund_references(mark_materialized(valid_df)).filter(
            col("refund_status") != "OK"
        ),
        "TRANSFER_INTEGRITY": unbalanced_legs,
    }

    # Project down to the IDs and flags before the joins, which all share one shuffle on id.
    flags = transactions.select(
        "id", "transaction_id", *[rule.alias(code) for code, rule in row_rules.items()]
    )
    for flag_name, flagged_df in rows_by_flag.items():
        flags = flags.join(
            flagged_df.select("id", lit(True).alias(flag_name)), "id", "left"
        )
    violations = concat_ws(",", *[when(col(code), code) for code in VIOLATIONS])
    return (
        flags.withColumn(DUP_TXN, isnull("is_first"))
        .select("id", "transaction_id", violations.alias("violations"))
        .withColumn("status", normalize_status(col("violations") == ""))
    )


def _null_field_names() -> Column:
    return array(*[when(col(name).isNull(), name) for name in REQUIRED_FIELDS])


def _type_direction_finding() -> Column:
    return first_match(
        ("UNKNOWN_TYPE", ~false_if_null(is_type(*TRANSACTION_TYPES))),
        ("UNKNOWN_DIRECTION", ~false_if_null(col("direction").isin(*DIRECTIONS))),
        (
            "WRONG_DIRECTION",
            (is_type(TOPUP, REFUND) & is_debit()) | (is_type(PURCHASE) & is_credit()),
        ),
    )


def _is_loaded_early() -> Column:
    return col("loaded_at") < col("transaction_at")


def _is_undocumented() -> Column:
    return is_type(ADJUSTMENT) & (is_blank("admin_id") | is_blank("audit_reason"))
