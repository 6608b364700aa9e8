"""Validation and deduplication of transactions before they enter the ledger.

Among rows that share a transaction id, including null, the one with the earliest event time ranks
first and the others are duplicates. Ties are broken by ``arrival_order``: columns that sort rows by
arrival and together uniquely identify a row. Deduplication precedes the row-level checks, so an invalid
first occurrence still causes later, otherwise valid ones to be rejected.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lag, lit, when

from tallyhall.functions.rules import (
    first_match,
    false_if_null,
    is_blocked,
    is_non_positive,
    is_orphan,
)
from tallyhall.plans.firsts import first_per_group, flag_first_per_group
from tallyhall.plans.membership import KeySet
from tallyhall.plans.running import accumulate, group_sum, running_count
from tallyhall.plans.scratch import mark_materialized, stage
from tallyhall.plans.skew import detect_hot_keys
from tallyhall.vocabulary import (
    BLOCKED_IDS,
    CLEAN,
    DUP_TXN,
    EVENT_FACTS,
    MALFORMED,
    NEG_AMOUNT,
    ORPHANED_TXN,
)

LOAD_ORDER = ("loaded_at", "id")

# An arrival order that is independent of file boundaries and file names within a load.
PAYLOAD_ORDER = ("loaded_at", "raw_payload", "id")

SILVER_COLUMNS = (
    "id",
    "transaction_id",
    *EVENT_FACTS,
    "loaded_at",
    "is_valid",
    "error_code",
)


def dedup_order(arrival_order: Sequence[str] = LOAD_ORDER) -> list[Column | str]:
    """Return the sort order used to rank rows that share a transaction id."""
    return [asc_nulls_last("transaction_at"), *arrival_order]


def passes_row_checks() -> Column:
    """Return whether the row passes the row-level checks, which do not depend on other rows."""
    return ~is_non_positive() & ~is_orphan()


def normalize_status(is_valid: Column) -> Column:
    """Map a validity flag to the transaction status ``SUCCESS`` or ``FAILED``."""
    return when(is_valid, "SUCCESS").otherwise("FAILED")


def deduplicate_transactions(
    transactions: DataFrame,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    arrival_order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Drop malformed, blocked and duplicate rows, and add the result of `passes_row_checks` as ``is_sound``.

    The flag is computed before the shuffle, so columns needed only by the checks can be pruned from it.
    """
    candidates = transactions.filter(
        ~is_blocked(blocked_ids) & ~_is_malformed(transactions)
    )
    return first_per_group(
        candidates.withColumn("is_sound", passes_row_checks()),
        ["transaction_id"],
        dedup_order(arrival_order),
    )


def filter_valid(
    transactions: DataFrame,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    arrival_order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Return only the valid rows.

    Unlike `validate_transactions`, this needs no sampling and drops most duplicates before the shuffle.
    """
    return (
        deduplicate_transactions(transactions, blocked_ids, arrival_order)
        .filter("is_sound")
        .drop("is_sound")
    )


def validate_transactions(
    transactions: DataFrame,
    blocked_ids: Collection[str] = BLOCKED_IDS,
    arrival_order: Sequence[str] = LOAD_ORDER,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return every row with ``error_code`` (the first rule it fails) and ``is_valid`` added.

    The input is first sampled to detect hot ids. If it needs a ``parse`` step, only the sample is parsed twice.
    """

    def is_candidate(df: DataFrame) -> Column:
        return ~is_blocked(blocked_ids) & ~_is_malformed(df)

    def parse_candidates(sample: DataFrame) -> DataFrame:
        return (parsed_sample := parse(sample)).filter(is_candidate(parsed_sample))

    parsed = parse(transactions)
    hot_keys = detect_hot_keys(transactions, "transaction_id", derive=parse_candidates)
    flagged = flag_first_per_group(
        _with_row_error_code(parsed),
        hot_keys,
        dedup_order(arrival_order),
        arrival_order,
        is_candidate(parsed),
    )
    return _with_validation_result(flagged, blocked_ids)


def validate_subset(
    transactions: DataFrame,
    predicate: Column,
    blocked_ids: Collection[str] = BLOCKED_IDS,
) -> DataFrame:
    """Like `validate_transactions`, but return only the rows of a materialized table that match ``predicate``.

    For the other rows, only the columns needed for ranking are shuffled.
    """
    first_rows = deduplicate_transactions(
        transactions.withColumn("_wanted", predicate), blocked_ids
    ).filter("_wanted")
    flagged = transactions.filter(predicate).join(
        first_rows.select("id", col("_wanted").alias("is_first")), "id", "left"
    )
    return _with_validation_result(_with_row_error_code(flagged), blocked_ids)


def flag_each_rule(
    transactions: DataFrame, blocked_ids: Collection[str] = BLOCKED_IDS
) -> DataFrame:
    """Return the occurrence rank, occurrence count and one flag per rule for every row of a materialized table."""
    row_flags = transactions.select(
        *LOAD_ORDER,
        "transaction_id",
        "transaction_at",
        is_non_positive().alias("is_non_positive"),
        is_orphan().alias("is_orphan"),
    )
    ranked = accumulate(
        mark_materialized(row_flags),
        ["transaction_id"],
        dedup_order(),
        occurrence_rank=running_count(),
        occurrence_count=group_sum(lit(1)),
    )
    is_duplicate = (col("occurrence_rank") > 1) | is_blocked(blocked_ids)
    is_valid = ~(is_duplicate | col("is_non_positive") | col("is_orphan"))
    return ranked.select(
        "id",
        "transaction_id",
        "occurrence_rank",
        "occurrence_count",
        is_duplicate.alias("is_duplicate"),
        "is_non_positive",
        "is_orphan",
        is_valid.alias("is_valid"),
        normalize_status(is_valid).alias("status"),
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return transaction ids that occur more than once, with the number of distinct versions of each."""
    versions = (
        transactions.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id", *EVENT_FACTS)
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            when(count("*") == 1, "REPLAY").otherwise("CONFLICT").alias("kind"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .filter(col("copies") > 1)
    )


def find_shadowed_duplicates(
    transactions: DataFrame, blocked_ids: Collection[str] = BLOCKED_IDS
) -> DataFrame:
    """Return the first otherwise valid row of each id that an invalid first occurrence excludes from the ledger.

    ``transactions`` should be materialized. Few rows fail the row-level checks, so only rows with their ids are ranked.
    """
    candidates = transactions.filter(
        col("transaction_id").isNotNull() & ~is_blocked(blocked_ids)
    )
    occurrences = (
        KeySet(candidates.filter(~passes_row_checks()), "transaction_id")
        .thin(candidates)
        .withColumn("is_sound", passes_row_checks())
    )
    # At most two rows per id reach this window: the first that fails the row-level checks and the first that passes.
    window = Window.partitionBy("transaction_id").orderBy(*dedup_order())
    return (
        first_per_group(occurrences, ["transaction_id", "is_sound"], dedup_order())
        .withColumns(
            {
                "faulty_id": lag("id").over(window),
                "fault": lag(_row_error_code()).over(window),
            }
        )
        .filter(col("is_sound") & col("faulty_id").isNotNull())
        .select("id", "transaction_id", *EVENT_FACTS, "faulty_id", "fault")
    )


def build_quarantine(raw_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows rejected in silver, with their error code, severity and action.

    Payloads are joined after ranking and only for rejected rows, so ranking never shuffles them.
    """
    rejected = stage(
        silver_df.filter(~col("is_valid")).select("id", "transaction_id", "error_code")
    )
    payloads = KeySet(rejected, "id").thin(raw_df)
    action = when(col("error_code") == ORPHANED_TXN, "QUARANTINE_AND_ALERT").otherwise(
        "QUARANTINE"
    )
    return payloads.join(rejected, "id").withColumns(
        {"severity": lit("Critical"), "action": action}
    )


def _row_error_code() -> Column:
    return first_match((NEG_AMOUNT, is_non_positive()), (ORPHANED_TXN, is_orphan()))


def _with_row_error_code(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("error_code", _row_error_code())


def _with_validation_result(
    flagged: DataFrame, blocked_ids: Collection[str]
) -> DataFrame:
    """Combine the row-level error code and ``is_first`` into the final ``error_code`` and ``is_valid``."""
    is_duplicate = ~false_if_null(col("is_first")) | is_blocked(blocked_ids)
    priority_error = first_match(
        (MALFORMED, _is_malformed(flagged)), (DUP_TXN, is_duplicate)
    )
    validated = flagged.withColumn(
        "error_code", coalesce(priority_error, "error_code", lit(CLEAN))
    ).drop("is_first")
    return validated.withColumn("is_valid", col("error_code") == CLEAN)


def _is_malformed(transactions: DataFrame) -> Column:
    """Return the ``is_malformed`` flag. Already typed input has no such column and cannot be malformed."""
    return col("is_malformed") if "is_malformed" in transactions.columns else lit(False)
