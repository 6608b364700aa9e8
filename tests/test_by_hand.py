"""Small query tests with hand-calculated results, independent of the implementation and its reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tallyhall.queries.catalog import QUERIES
from tests.building import march_datetime, numbered, transaction, write_tables
from tests.comparing import collect_sorted_rows

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on transactions (assigned row IDs from 1) and any additional tables."""

    def run_query(name, history=(), **tables):
        data_dir = write_tables(
            tmp_path_factory.mktemp("tables"),
            wallet_transactions=numbered(history),
            **tables,
        )
        return collect_sorted_rows(QUERIES[name](spark, data_dir))

    return run_query


def make_credit(transaction_id, amount, at=None, **overrides):
    return transaction(
        transaction_id,
        amount=Decimal(amount),
        transaction_at=at or march_datetime(1, 9),
        **overrides,
    )


def make_debit(transaction_id, amount, at=None, **overrides):
    return make_credit(
        transaction_id,
        amount,
        at,
        **{"direction": "DEBIT", "transaction_type": "PURCHASE"} | overrides,
    )


def make_transfer_legs(transfer_id, loaded_at, *legs):
    return [
        {
            **leg,
            "transaction_type": "TRANSFER",
            "transfer_id": transfer_id,
            "loaded_at": loaded_at,
        }
        for leg in legs
    ]


def make_bank_line(line_id, reference, amount, booked_at=None):
    line = {
        "line_id": line_id,
        "account_id": "A",
        "transaction_ref": reference,
        "booked_at": booked_at,
    }
    return {**line, "amount": Decimal(amount)}


def test_reconciliation_matches_bank_lines_to_top_ups_by_reference(run):
    history = [
        make_credit(name, 10) for name in ("Same", "fee", "twice", "unbooked")
    ] + [make_debit("spent", 3)]
    lines = [
        (1, " sAME ", 10),
        (1, " sAME ", 10),
        (2, "fee", 9),
        (3, "twice", 10),
        (4, "twice", 10),
        (5, "spent", 3),
    ]
    assert run(
        "bank_reconciliation",
        history,
        bank_statement_lines=[make_bank_line(*line) for line in lines],
    ) == [
        ("fee", 1, 1, 10, 9, -1, "AMOUNT_MISMATCH"),
        ("same", 1, 1, 10, 10, 0, "MATCHED"),
        ("spent", 0, 1, 0, 3, 3, "BANK_ONLY"),
        ("twice", 1, 2, 10, 20, 10, "MULTIPLE"),
        ("unbooked", 1, 0, 10, 0, -10, "LEDGER_ONLY"),
    ]


def test_suggests_latest_unmatched_top_up_within_four_days_for_line_without_reference(
    run,
):
    timestamps = {
        "edge": march_datetime(1),
        "latest": march_datetime(4),
        "tied": march_datetime(4),
        "taken": march_datetime(5),
        "after": march_datetime(5, 0, 1),
    }
    history = [
        make_credit(name, 10, timestamp) for name, timestamp in timestamps.items()
    ]
    lines = [
        make_bank_line(1, " ", 10, march_datetime(5)),
        make_bank_line(2, "TAKEN", 10),
        make_bank_line(3, None, 11, march_datetime(5)),
    ]
    suggestions = run("bank_match_suggestions", history, bank_statement_lines=lines)
    assert suggestions == [(1, 3, 2, "latest"), (3, 0, None, None)]


def test_statement_averages_daily_balance_over_full_month(run):
    history = [
        make_credit("a", 100, datetime(2024, 2, 20)),
        make_debit("b", 31, march_datetime(31, 23)),
    ]
    history += [make_credit("c", 5, datetime(2024, 4, 1))]
    # February: 10 of 29 days at a balance of 100. March: 30 days at 100 and one day at 69.
    assert run("monthly_account_statements", history) == [
        ("A", FEBRUARY, 0, 100, 0, 100, 1, Decimal("34.48")),
        ("A", MARCH, 100, 0, 31, 69, 1, 99),
    ]


def test_wallet_float_forward_fills_balances_on_inactive_days(run):
    history = [
        make_credit("a", 10),
        make_debit("b", 4, account_id="B"),
        make_debit("c", 10, march_datetime(3)),
    ]
    assert run("daily_wallet_float", history) == [
        (date(2024, 3, 1), 2, 1, 1, 10, -4, 6),
        (date(2024, 3, 2), 2, 1, 1, 10, -4, 6),
        (date(2024, 3, 3), 2, 0, 1, 0, -4, -4),
    ]


def test_debit_velocity_window_excludes_lower_bound(run):
    debits = [
        (1, march_datetime(1, 9)),
        (2, march_datetime(1, 10)),
        (4, march_datetime(1, 10)),
        (8, march_datetime(2, 9)),
        (3, march_datetime(2, 10)),
    ]
    history = [
        make_debit(f"d{amount}", amount, timestamp) for amount, timestamp in debits
    ]
    assert run("debit_velocity", history) == [
        ("A", 5, 2, march_datetime(1, 10), 14, march_datetime(2, 9))
    ]


def test_outliers_are_strictly_more_than_ten_mads_from_lower_median(run):
    # The lower median is 5. The absolute deviations are 0, 1, 1, 2, 2, 3, 3, 4, 20 and 21, so their median (MAD) is 2.
    history = [
        make_credit(f"c{amount}", amount) for amount in (1, 2, 3, 4, 5, 6, 7, 8, 25, 26)
    ]
    assert run("amount_outliers", history) == [(10, "A", "TOPUP", 26, 5, 2)]


def test_late_arriving_data_does_not_change_historical_backlog(run):
    history = [
        *make_transfer_legs("grows", march_datetime(2), make_debit("g1", 10)),
        *make_transfer_legs("grows", march_datetime(9), make_debit("g2", 90)),
        *make_transfer_legs("grows", march_datetime(20), make_credit("g3", 100)),
        *make_transfer_legs(
            "whole", march_datetime(2), make_debit("w1", 7), make_credit("w2", 7)
        ),
        *make_transfer_legs(
            "whole", march_datetime(12), make_credit("w2", 7, march_datetime(1, 8))
        ),
        *make_transfer_legs(
            "whole", march_datetime(15), make_credit("w2", -7, march_datetime(1, 7))
        ),
    ]
    actual = [
        (day.day, *metrics) for day, *metrics in run("transfer_break_backlog", history)
    ]
    assert actual == [
        (2, 1, 0, 1, 10),
        (9, 0, 0, 1, 100),
        (15, 1, 0, 2, 107),
        (20, 0, 1, 1, 7),
    ]


def test_reversals_offset_settled_breaks_and_are_idempotent(run):
    history = [
        *make_transfer_legs(
            "short",
            march_datetime(2),
            make_debit("s1", 10),
            make_credit("s2", 9, account_id="B"),
        ),
        *make_transfer_legs(
            "split",
            march_datetime(2),
            make_debit("p1", 10),
            make_credit("p2", 4),
            make_credit("p3", 6),
        ),
        *make_transfer_legs("waiting", datetime(2024, 4, 1), make_debit("w1", 10)),
    ]
    reversals = run("reverse_broken_transfers", history)
    assert [reversal[:9] for reversal in reversals] == [
        (1, "REV_1", "A", "CA", "ADJUSTMENT", 10, "CREDIT", "s1", "short"),
        (2, "REV_2", "B", "CA", "ADJUSTMENT", 9, "DEBIT", "s2", "short"),
    ]
    assert (
        run("reverse_broken_transfers", [*history, make_credit("REV_1", 10)])
        == reversals[1:]
    )


def test_valid_duplicate_of_invalid_transaction_is_recoverable(run):
    history = [
        make_credit("a", -5, march_datetime(1, 8)),
        make_credit("a", 6, march_datetime(1, 10)),
        make_credit("a", 5),
    ]
    history += [make_credit("b", 5), make_credit("b", -5)]
    assert [
        (row[0], *row[-2:]) for row in run("recoverable_transactions", history)
    ] == [(3, 1, "NEG_AMOUNT")]


def test_superseded_entry_restates_closed_month(run):
    history = [
        make_credit("a", 10, datetime(2024, 2, 20), loaded_at=datetime(2024, 2, 21)),
        make_credit("a", 4, datetime(2024, 2, 19), account_id="B"),
        make_credit("b", 99),
    ]
    assert run("closed_month_restatements", history) == [
        (FEBRUARY, MARCH, 1, 1, 2, -6, 14)
    ]


def test_trial_balance_reports_unmatched_transfer_leg_as_in_transit(run):
    history = [
        make_credit("a", 100),
        make_debit("b", 30),
        *make_transfer_legs("T", march_datetime(2), make_debit("c", 20)),
    ]
    assert {
        row[1]: row[2:] for row in run("monthly_trial_balance", history) if any(row[2:])
    } == {
        "CUSTOMER_WALLETS": (50, 100, 50),
        "BANK_CLEARING": (100, 0, -100),
        "MERCHANT_SETTLEMENT": (0, 30, 30),
        "TRANSFERS_IN_TRANSIT": (0, 20, 20),
    }


def test_partition_audit_reports_missing_offsets_and_invalid_keys(run):
    message = {
        "topic_partition": 0,
        "message_value": '{"event_id":"a"}',
        "arrived_at": march_datetime(1),
    }
    messages = [
        {**message, "message_offset": offset, "message_key": key}
        for offset, key in {5: "a", 6: None, 9: "b"}.items()
    ]
    assert run("topic_partition_audit", topic_messages=messages) == [
        (0, 3, 5, 9, 2, 1, 1, march_datetime(1))
    ]
