"""Tests that incremental loads match a full refresh despite interruptions and reruns."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhall.functions.times import timestamp_literal
from tallyhall.jobs.journal import JOURNAL, append_to_journal
from tallyhall.queries.ledger import APPEND_ONLY_JOURNAL_SQL
from tallyhall.sources.tables import read_table
from tests.building import march_datetime, transaction
from tests.comparing import assert_matches_sql, collect_sorted_rows

BATCH_BOUNDARIES = [
    datetime(2024, 1, 1),
    march_datetime(2),
    march_datetime(10, 12),
    march_datetime(13),
    datetime(2025, 1, 1),
]


def make_transfer_leg(transaction_id, direction, **overrides):
    return transaction(
        transaction_id,
        transaction_type="TRANSFER",
        transfer_id="X",
        direction=direction,
        **overrides
    )


def test_journal_append_is_incremental_and_idempotent(spark, warehouse, awkward):
    history_df = read_table(spark, awkward, "wallet_transactions")
    for cutoff in BATCH_BOUNDARIES:
        append_to_journal(
            warehouse, history_df.filter(col("loaded_at") < timestamp_literal(cutoff))
        )
    version = warehouse.version().number
    append_to_journal(warehouse, history_df)
    assert warehouse.version().number == version
    assert_matches_sql(warehouse.read(JOURNAL), APPEND_ONLY_JOURNAL_SQL, awkward)
