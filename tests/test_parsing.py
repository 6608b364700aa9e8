"""Tests for parsing JSON payloads into typed columns. The malformed payloads are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhall.operators.parsing import (
    PAYLOAD_KEYS,
    parse_payloads,
    profile_payload_keys,
)
from tallyhall.sources.tables import read_table
from tallyhall.vocabulary import EVENT_KEYS
from tests.building import (
    to_raw_rows,
    make_dataframe,
    march_datetime,
    numbered,
    transaction,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def make_raw_df(spark, payloads):
    rows = numbered(
        [
            {"raw_payload": payload, "loaded_at": march_datetime(1)}
            for payload in payloads
        ]
    )
    return make_dataframe(spark, "raw_transactions", rows).repartition(2)


def parse_and_collect(spark, payloads):
    return (
        parse_payloads(make_raw_df(spark, payloads)).toArrow().sort_by("id").to_pylist()
    )


def test_amounts_parse_without_precision_loss_or_double_rounding(spark):
    amounts = {
        "12": "12.00",
        "-0.5": "-0.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004": "0.00",
        "12345678.91": "12345678.91",
        "1234567890123456.78": "1234567890123456.78",
        "1.00499999999999999999": "1.00",
        "1.23456789012345678e15": "1234567890123456.78",
        "25E-1": "2.50",
        "25e-00001": "2.50",
        '"1e-00005"': "0.00",
        "1e-999999999999": "0.00",
        '"0e999999999"': "0.00",
        '"7.125"': "7.13",
        '"1e2"': "100.00",
        '"+.5"': "0.50",
        '"1234567890123456.78"': "1234567890123456.78",
    }
    rows = parse_and_collect(spark, [f'{{"amount": {text}}}' for text in amounts])
    assert [row["amount"] for row in rows] == [
        Decimal(text) for text in amounts.values()
    ]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    numbers = [
        "1234567890123456.78",
        "1234567890123456.79",
        "12345678.0",
        "1.10",
        "-1e5",
        "2E+999",
        "1" * 40,
    ]
    note = json.dumps('a "quoted" 1.5, \\' * 2000)
    rows = parse_and_collect(
        spark,
        [
            f'{{"note":{note},"x":[-1.0],"event_id":{text},"admin_id":"1.50"}}'
            for text in numbers
        ],
    )
    assert [(row["transaction_id"], row["admin_id"]) for row in rows] == [
        (text, "1.50") for text in numbers
    ]


def test_timezone_offsets_are_accepted_but_ignored(spark):
    timestamps = [
        f"2024-03-10{time}"
        for time in (
            "T02:30:00Z",
            "T02:30:00+07:00",
            " 02:30:00.000000",
            "T02:30:00-05",
        )
    ]
    timestamps += [
        "2024-03-10T02:30",
        "2024-03-10T02:30Z",
        "2024-03-10 02:30:00.0000009 +0530",
    ]
    rows = parse_and_collect(
        spark, [json.dumps({"event_time": text}) for text in timestamps]
    )
    assert {row["transaction_at"] for row in rows} == {datetime(2024, 3, 10, 2, 30)}


def test_malformed_payloads_are_flagged_with_all_fields_null(spark):
    invalid_amounts = [
        '"12,50"',
        '""',
        "true",
        "1e16",
        '"NaN"',
        "NaN",
        "[1]",
        '{"value":1}',
        "01",
        '"1d"',
        "1e400",
    ]
    invalid_timestamps = [
        '"unset"',
        '""',
        '"2024-02-30T00:00:00Z"',
        '"2024-03-01T25:00:00Z"',
        "false",
        "1709280000",
    ]
    invalid_timestamps += ["170928", '"170928"', '"2024-03"', '"10:00"']
    invalid_amounts += ["1e999999999", '"1e00000017"']
    invalid_json = [
        '{"event_id":"a"',
        "{'event_id':'a'}",
        '{"event_id":"a"} x',
        '{"event_id":"a"},{}',
        '{"event_id":"a",}',
    ]
    payloads = [
        *[f'{{"event_id":"a","amount":{text}}}' for text in invalid_amounts],
        *[f'{{"event_id":"a","event_time":{text}}}' for text in invalid_timestamps],
        *invalid_json,
        *[
            '{"event_id":"a"}{"event_id":"b"}',
            '{"event_id":"a"}]',
            '{"event_id":"a"},{}]',
            "words",
            "",
            " ",
            None,
        ],
    ]
    for row in parse_and_collect(spark, payloads):
        assert row["is_malformed"], row["raw_payload"]
        assert {row[column] for column in PAYLOAD_KEYS} == {None}


def test_json_without_expected_keys_is_well_formed_with_all_fields_null(spark):
    payloads = [
        "{}",
        "null",
        "7",
        '"text"',
        "true",
        "[]",
        '[{"event_id":"a"}]',
        '{"Event_Id":"a"}',
    ]
    for row in parse_and_collect(
        spark,
        [*payloads, '{"inner":{"event_id":"a"}}', '{"amount":null,"event_time":null}'],
    ):
        assert not row["is_malformed"], row["raw_payload"]
        assert {row[column] for column in PAYLOAD_KEYS} == {None}


def test_strings_are_truncated_by_code_point_without_trimming_whitespace(spark):
    event = {
        "event_id": "\U0001f600" * 60,
        "txn_type": " topup" * 5,
        "direction": "",
        "account_id": 1042,
    }
    [row] = parse_and_collect(
        spark,
        [json.dumps({**event, "admin_id": "x" * 80, "audit_reason": 'a "b"\n' * 3000})],
    )
    assert (row["transaction_id"], row["transaction_type"]) == (
        "\U0001f600" * 50,
        " topup topup topup t",
    )
    assert (row["direction"], row["account_id"]) == ("", "1042")
    assert (row["admin_id"], row["audit_reason"]) == ("x" * 80, 'a "b"\n' * 3000)


@pytest.mark.parametrize("column", EVENT_KEYS)
def test_each_parsed_column_can_be_filtered_and_selected_independently(
    spark, tmp_path, column
):
    event = transaction("a", reference_transaction_id="b", transfer_id="c")
    raw_df = read_table(
        spark,
        write_tables(tmp_path, raw_transactions=to_raw_rows([event])),
        "raw_transactions",
    )
    parsed_df = (
        parse_payloads(raw_df)
        .select("loaded_at", *EVENT_KEYS)
        .filter(f"{column} IS NOT NULL")
    )
    assert collect_sorted_rows(
        parsed_df.selectExpr("loaded_at", f"{column} AS field", "amount")
    ) == [(march_datetime(1, 23), event[column], 10)]


def test_strict_mode_raises_on_malformed_payload_even_if_no_field_is_read(spark):
    assert parse_payloads(make_raw_df(spark, ["{}", "[1]"]), strict=True).count() == 2
    with pytest.raises(SparkRuntimeException, match="Malformed payload"):
        parse_payloads(
            make_raw_df(spark, ["{}", '{"amount":"abc"}']), strict=True
        ).count()


def test_payload_keys_are_profiled_by_json_type(spark):
    payloads = [
        '{"amount":"5","x":{"inner":1}}',
        '{"amount":5,"x":[]}',
        '{"amount":1e999,"x":null}',
        '{"x":false',
    ]
    assert collect_sorted_rows(
        profile_payload_keys(make_raw_df(spark, payloads)),
        "json_key",
        "json_type",
        "row_count",
        "is_known_key",
    ) == [
        ("amount", "number", 2, True),
        ("amount", "string", 1, True),
        ("x", "array", 1, False),
        ("x", "null", 1, False),
        ("x", "object", 1, False),
    ]
