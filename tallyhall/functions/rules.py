"""Row-level predicates on typed transactions. String comparisons are case- and whitespace-sensitive."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, when

from tallyhall.vocabulary import CREDIT, DEBIT, DIRECTIONS, TRANSFER


def false_if_null(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def first_match(*cases: tuple[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first ``(label, condition)`` pair whose condition is true."""
    (label, condition), *remaining_cases = cases
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def is_type(*transaction_types: str) -> Column:
    """Check whether the transaction has one of the given types."""
    return col("transaction_type").isin(*transaction_types)


def is_credit() -> Column:
    """Check whether the transaction credits the account."""
    return col("direction") == CREDIT


def is_debit() -> Column:
    """Check whether the transaction debits the account."""
    return col("direction") == DEBIT


def is_transfer_leg() -> Column:
    """Check whether the row is the debit or credit leg of a transfer."""
    return is_type(TRANSFER) & col("direction").isin(*DIRECTIONS)


def is_blocked(blocked_ids: Collection[str]) -> Column:
    """Check whether the transaction id is on the blocklist. Never returns null."""
    transaction_id = col("transaction_id")
    return transaction_id.isNotNull() & transaction_id.isin(list(blocked_ids))


def is_non_positive() -> Column:
    """Check whether the amount is zero or negative. Returns false for a null amount."""
    return false_if_null(col("amount") <= 0)


def is_orphan() -> Column:
    """Check whether the account id or customer id is null. Empty strings do not count as missing."""
    return col("account_id").isNull() | col("customer_id").isNull()


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return ~false_if_null(trim(text) != "")
