"""Small synthetic input tables with many edge cases.

Values are drawn from short lists, so ties, duplicate ids and boundary values are common. The data is skewed: one
transaction id and one account each cover about a third of the rows. Every nullable column is occasionally null.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.building import numbered, to_payload

ACCOUNTS = ["HUB"] * 6 + [
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "a",
    " A",
    "",
    "Å",
    "\U0001f600",
    "￮",
]
AMOUNTS = [
    Decimal(text)
    for text in ["5.00", "20.00", "20.01", "20.03"] * 4
    + ["0.01", "0", "-5.00", "12500.00"]
]
LARGEST_AMOUNT = Decimal("9999999999999999.99")

# Days around month ends, batch boundaries and the start of daylight saving time in New York.
DAYS = [
    datetime(2024, *day)
    for day in [
        (1, 31),
        (2, 29),
        (3, 1),
        (3, 9),
        (3, 10),
        (3, 10),
        (3, 11),
        (3, 12),
        (4, 1),
    ]
]
TIMES_OF_DAY = [
    timedelta(seconds=s)
    for s in (0, 60, 60.000001, 3_600, 9_000, 12_600, 43_200, 86_399, 86_399.999999)
]
DELAYS = [timedelta(hours=h) for h in (-1, 0, 0, 1, 1, 2, 24, 96, 97, 300)]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    '{"event_id":"cut off',
    "not json",
    "[1, 2]",
    "null",
    '"text"',
    "{}",
    '{"event_id":"t1"} trailing',
    '{"event_id":"t2","amount":"12,50"}',
    '{"event_id":"t3","amount":1e20}',
    '{"event_id":"t4","event_time":"2024-02-30T00:00:00Z"}',
    '{"Event_ID":"x","account_id":77,"customer_id":"C77","amount":"1.005e1","direction":"DEBIT","meta":{"amount":1}}',
    '{"event_id":"z","account_id":"A","customer_id":"","amount":2.005,"event_time":"2024-03-10 02:30:00+07:00"}',
    '{"event_id":"y","tags":[],"test":true}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables. The output is deterministic for a given seed."""
    rng = Random(seed)
    history = _generate_history(rng)
    payloads = [(to_payload(row), row["loaded_at"]) for row in history]
    payloads += [(text, _random_timestamp(rng)) for text in EDGE_CASE_PAYLOADS]
    rng.shuffle(payloads)
    account_ids = sorted(set(ACCOUNTS) - {"F"}) + ["IDLE"]
    return {
        "wallet_transactions": numbered(history),
        "topic_messages": _generate_messages(rng, payloads),
        **_generate_ingestion_tables(rng, payloads),
        "transfer_instructions": [
            _generate_instruction(rng, index) for index in range(10)
        ]
        * 2,
        "wallet_accounts": [
            {
                "account_id": account,
                **_inject_nulls(
                    rng, customer_id=f"C{account}", opened_at=rng.choice(DAYS[:3])
                ),
            }
            for account in account_ids
        ],
        "wallet_customers": [
            {
                "customer_id": f"C{account}",
                **_inject_nulls(
                    rng, home_region=rng.choice("NnØ"), tier=rng.choice("12")
                ),
            }
            for account in account_ids[:-3]
        ],
        "bank_statement_lines": _generate_bank_lines(rng, history),
        "balance_requests": numbered(
            [_random_request(rng) for _ in range(60)], "request_id"
        ),
        "audit_reviews": numbered([_random_review(rng) for _ in range(8)], "review_id"),
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(DAYS) + rng.choice(TIMES_OF_DAY)


def _inject_nulls(rng: Random, **values) -> dict:
    return {
        name: None if rng.random() < 0.04 else value for name, value in values.items()
    }


def _generate_history(rng: Random) -> list[dict]:
    rows = []

    def add_transaction(txn_type: str, direction: str, **overrides) -> None:
        account = rng.choice(ACCOUNTS)
        event_time = overrides.get("transaction_at") or _random_timestamp(rng)
        defaults = {
            "transaction_id": f"t{len(rows)}",
            "account_id": account,
            "customer_id": "C" + rng.choice([account] * 20 + ["A"]),
            "transaction_type": rng.choice(
                [txn_type] * 30 + [txn_type.lower(), f"{txn_type} "]
            ),
            "amount": rng.choice(AMOUNTS),
            "direction": rng.choice([direction] * 30 + ["debit", "DEBIT"]),
            "transaction_at": event_time,
        }
        rows.append(
            {
                **_inject_nulls(rng, **defaults | overrides),
                "loaded_at": event_time + rng.choice(DELAYS),
            }
        )

    for _ in range(90):
        add_transaction("PURCHASE", "DEBIT")
    for _ in range(50):
        add_transaction(
            "REFUND",
            "CREDIT",
            reference_transaction_id=f"t{rng.choice([1, rng.randrange(170)])}",
        )
    for _ in range(30):
        ref_id = f"t{len(rows) + rng.choice([-1, -1, -1, -1, 0, 1, -30])}"
        admin = rng.choice(["ADM1", "ADM2", " ", ""])
        reason = rng.choice(['said "ok"\nthen ☃', " ", "", "\t"])
        direction = rng.choice(["DEBIT", "CREDIT"])
        add_transaction(
            "ADJUSTMENT",
            direction,
            reference_transaction_id=ref_id,
            admin_id=admin,
            audit_reason=reason,
        )
    for _ in range(60):
        add_transaction("TOPUP", "CREDIT")
    for _ in range(4):
        add_transaction("TOPUP", "CREDIT", amount=LARGEST_AMOUNT, account_id="E")
    for index in range(170):
        shared_fields = {
            "amount": rng.choice(AMOUNTS),
            "transaction_at": _random_timestamp(rng),
        }
        transfer_id = "REUSED" if index % 12 == 0 else f"x{index}"
        for direction in ("DEBIT", "CREDIT"):
            add_transaction(
                "TRANSFER", direction, transfer_id=transfer_id, **shared_fields
            )

    originals = list(rows)
    for original in rng.sample(originals, 60):
        change = rng.choice(
            [
                {},
                {"account_id": "B"},
                {"transaction_at": DAYS[0]},
                {"amount": Decimal("-1.00")},
            ]
        )
        rows.append({**original, **change, "loaded_at": _random_timestamp(rng)})
    for duplicate_id in ["STORM"] * 300 + ["BLOCKED"] * 20:
        rows.append(
            {
                **rng.choice(originals),
                "transaction_id": duplicate_id,
                "loaded_at": _random_timestamp(rng),
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: Random, payloads: list[tuple[str, datetime]]) -> list[dict]:
    edge_cases = [
        (text, _random_timestamp(rng))
        for text in (None, "", " \r\n", '{"event_id":\r\n"split"}')
    ]
    messages = [
        {
            "topic_partition": rng.randrange(3),
            "message_key": rng.choice(["STORM", None]),
            "message_value": text,
            "arrived_at": arrived_at,
        }
        for text, arrived_at in payloads + edge_cases
    ]
    return numbered(messages, "message_offset")


def _generate_ingestion_tables(
    rng: Random, payloads: list[tuple[str, datetime]]
) -> dict[str, list[dict]]:
    raw_rows, log_rows, landed_files = [], [], []
    for index, start in enumerate(range(0, len(payloads) + 40, 20)):
        partition_dir = rng.choice(
            ["year=2024/month=03/day=09/", "year=2024/month=03/day=10/", ""]
        )
        topic = rng.choice(["wallet-transactions"] * 9 + ["other"])
        name = f"{partition_dir}{topic}+0+{index} (1){rng.choice(['.json'] * 8 + ['.JSON', '.json.tmp'])}"
        batch = payloads[start : start + 20]
        if index % 4:
            raw_rows += [
                {"file_name": name, "raw_payload": text, "loaded_at": loaded_at}
                for text, loaded_at in batch
            ]
        if index % 4 and index % 11:
            log_rows.append({"file_name": name, "processed_at": _random_timestamp(rng)})
        if index % 5:
            line_ending = rng.choice(["\n", "\r\n", "\n  \n"])
            content = line_ending.join(text for text, _ in batch) + rng.choice(
                ["", line_ending]
            )
            landed_files.append(
                {
                    "file_name": name,
                    "content": content,
                    "modified_at": _random_timestamp(rng),
                }
            )
    return {
        "raw_transactions": numbered(raw_rows),
        "ingestion_logs": log_rows,
        "landed_files": landed_files,
    }


def _generate_bank_lines(rng: Random, history: list[dict]) -> list[dict]:
    lines = []
    for row in history:
        if (
            row["transaction_type"] == "TOPUP"
            and row["transaction_id"]
            and row["transaction_at"]
        ):
            reference = rng.choice(
                [
                    row["transaction_id"],
                    f" {row['transaction_id'].upper()} ",
                    "",
                    " ",
                    "unknown",
                ]
            )
            line = {
                "account_id": row["account_id"],
                "amount": rng.choice([row["amount"]] * 5 + [AMOUNTS[0]]),
            }
            booked_at = row["transaction_at"] + rng.choice(DELAYS)
            lines.append(
                _inject_nulls(
                    rng, transaction_ref=reference, booked_at=booked_at, **line
                )
            )
    lines = numbered(lines, "line_id")
    return lines + lines[::5]


def _generate_instruction(rng: Random, index: int) -> dict:
    party_columns = (
        "sender_account",
        "sender_customer",
        "receiver_account",
        "receiver_customer",
    )
    parties = {column: rng.choice(ACCOUNTS) for column in party_columns}
    fields = {"amount": rng.choice(AMOUNTS), "event_time": _random_timestamp(rng)}
    return _inject_nulls(
        rng, event_id=f"e{index}", transfer_id=f"x{index}", **parties, **fields
    )


def _random_request(rng: Random) -> dict:
    account = rng.choice([*ACCOUNTS, "UNKNOWN"])
    return _inject_nulls(
        rng,
        account_id=account,
        as_of=_random_timestamp(rng),
        known_at=_random_timestamp(rng),
    )


def _random_review(rng: Random) -> dict:
    account = rng.choice("ABCD")
    day = rng.choice([10, 19, 20, 25])
    verdict = rng.choice(["ABUSE", "CLEARED"])
    return _inject_nulls(
        rng, account_id=account, reviewed_at=datetime(2024, 4, day), verdict=verdict
    )
