"""Tests for the three validation functions against a plain Python reference implementation."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhall.operators.validation import (
    validate_transactions,
    validate_subset,
    filter_valid,
)
from tallyhall.queries.balances import balances_as_known
from tallyhall.sources.tables import table_path
from tests.building import make_dataframe, march_datetime, numbered, transaction
from tests.comparing import collect_sorted_rows

TRANSACTIONS = st.builds(
    transaction,
    st.sampled_from(["a", "b", "c", "A", "", None, "BLOCKED"]),
    amount=st.sampled_from([Decimal(5), Decimal(0), Decimal(-5), None]),
    account_id=st.sampled_from(["A", "", None]),
    transaction_at=st.sampled_from([march_datetime(1), march_datetime(2), None]),
    loaded_at=st.sampled_from([march_datetime(3), march_datetime(4)]),
)


def expected_validation_status(row, rows):
    same_id_rows = [
        other for other in rows if other["transaction_id"] == row["transaction_id"]
    ]
    earliest_row = min(
        same_id_rows,
        key=lambda candidate: (
            candidate["transaction_at"] or datetime.max,
            candidate["loaded_at"],
            candidate["id"],
        ),
    )
    if row is not earliest_row or row["transaction_id"] == "BLOCKED":
        return "DUP_TXN"
    if row["amount"] is not None and row["amount"] <= 0:
        return "NEG_AMOUNT"
    return (
        "ORPHANED_TXN" if None in (row["account_id"], row["customer_id"]) else "CLEAN"
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(TRANSACTIONS, min_size=5, max_size=25)
    .map(numbered)
    .flatmap(st.permutations)
)
def test_validators_match_reference_in_any_row_order(spark, rows):
    transactions_df = make_dataframe(spark, "wallet_transactions", rows)
    expected = sorted(
        (row["id"], expected_validation_status(row, rows)) for row in rows
    )
    assert (
        collect_sorted_rows(validate_transactions(transactions_df), "id", "error_code")
        == expected
    )
    assert (
        collect_sorted_rows(
            validate_subset(transactions_df, col("id") > 3), "id", "error_code"
        )
        == expected[3:]
    )
    assert collect_sorted_rows(filter_valid(transactions_df), "id") == [
        (row_id,) for row_id, error_code in expected if error_code == "CLEAN"
    ]


def test_blocked_ids_are_configurable(spark):
    transactions_df = make_dataframe(
        spark,
        "wallet_transactions",
        numbered(
            [
                transaction(transaction_id)
                for transaction_id in ("BLOCKED", "probe", None)
            ]
        ),
    )
    assert collect_sorted_rows(
        filter_valid(transactions_df, ["probe"]), "transaction_id"
    ) == [(None,), ("BLOCKED",)]
    assert validate_transactions(transactions_df, []).filter("is_valid").count() == 3


def test_balances_as_known_match_point_in_time_validation(spark, awkward):
    history = pq.read_table(table_path(awkward, "wallet_transactions")).to_pylist()
    actual_balances = collect_sorted_rows(
        balances_as_known(spark, awkward),
        "account_id",
        "as_of",
        "known_at",
        "known_balance",
    )
    for account_id, as_of, known_at, balance in actual_balances:
        loaded_rows = [
            row for row in history if known_at is None or row["loaded_at"] <= known_at
        ]
        valid_rows = [
            row
            for row in loaded_rows
            if row["account_id"] == account_id
            and expected_validation_status(row, loaded_rows) == "CLEAN"
        ]
        as_of_rows = [
            row
            for row in valid_rows
            if as_of and (row["transaction_at"] or datetime.max) <= as_of
        ]
        signs = {"CREDIT": 1, "DEBIT": -1}
        assert balance == sum(
            signs.get(row["direction"], 0) * (row["amount"] or 0) for row in as_of_rows
        )
