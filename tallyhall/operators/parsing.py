"""Parse schemaless JSON payloads into typed transactions."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    from_json,
    isnull,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhall.functions.money import AMOUNT
from tallyhall.functions.rules import first_match
from tallyhall.vocabulary import AUDIT_KEYS, EVENT_KEYS

PAYLOAD_KEYS = EVENT_KEYS | AUDIT_KEYS
PAYLOAD_SCHEMA = (
    f"struct<{', '.join(f'{key}: string' for key in PAYLOAD_KEYS.values())}>"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON readers ignore trailing content after the first value. To detect it, each payload is wrapped in an
# array, followed by an event with this unguessable id. The payload is a single complete value if that event is second.
END_SENTINEL = secrets.token_hex(8)

# String columns are truncated to these lengths, in code points.
MAX_FIELD_LENGTHS = {
    "transaction_id": 50,
    "account_id": 50,
    "customer_id": 50,
    "transaction_type": 20,
    "direction": 10,
    "reference_transaction_id": 50,
    "transfer_id": 50,
}

# Maps Spark variant types to JSON types. All other variant types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

PLAIN_AMOUNT_PATTERN = r"\A-?\d{1,13}(\.\d\d?)?\z"
NUMERIC_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Magnitudes below the lower bound round to zero cents; those at or above the upper bound overflow the amount type.
AMOUNT_MAGNITUDE_BOUNDS = 1e-3, 1e17

# Matches an ISO date and time (group 1) with an optional time zone suffix.
ISO_TIMESTAMP_PATTERN = r"\A\s*(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?) ?(?:Z|UTC|GMT)?(?:[+-]\d\d(?::?\d\d)?)?\s*\z"

# Matches Spark's output when it reads a JSON number with a fraction or an exponent as a string.
DOUBLE_PATTERN = r'\A(-?\d+\.\d+(E-?\d+)?|"?-?Infinity"?)\z'

# Matches the next number in a JSON document (group 2), skipping any preceding strings and other characters.
NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def parse_payloads(
    df: DataFrame, payload_col: str = "raw_payload", strict: bool = False
) -> DataFrame:
    """Parse a JSON payload column, adding the typed event columns, the audit columns and ``is_malformed``.

    A payload is malformed if it is null or invalid JSON, or if its amount or timestamp is present but
    cannot be parsed; all its fields are then null. Non-object JSON is well formed but has no fields.
    Numbers in string fields keep their original formatting. Timestamps must be an ISO date and time; a time
    zone suffix is accepted but ignored. With ``strict``, a malformed payload fails the job instead.
    """
    payload = col(payload_col)
    input_cols = [f"`{column}`" for column in df.columns]
    parsed_df = df.withColumn(
        "_values",
        from_json(
            _append_sentinel(payload), f"array<{PAYLOAD_SCHEMA}>", STRICT_JSON_OPTIONS
        ),
    )
    text_exprs = [
        f"get(_values, 0).{key} AS _{column}_text"
        for column, key in PAYLOAD_KEYS.items()
    ]
    parsed_df = parsed_df.selectExpr(
        *input_cols,
        *text_exprs,
        f"get(_values, 1).event_id <=> '{END_SENTINEL}' AS _is_object",
    )
    parsed_df = parsed_df.selectExpr(
        "*", f"{_quote_numbers_sql(payload_col)} AS _quoted"
    )
    parsed_df = parsed_df.selectExpr("*", f"{_exact_text_sql('amount')} AS _numeral")

    amount_text = col("_amount_text")
    time_text = col("_transaction_at_text")
    parsed_df = parsed_df.selectExpr(
        "*",
        f"{_parse_amount_sql('_numeral')} AS _amount",
        f"{_parse_timestamp_sql('_transaction_at_text')} AS _time",
    )
    # The OR short-circuits, so only payloads that are not JSON objects are parsed a second time.
    is_json = col("_is_object") | _ends_with_sentinel(_as_variant(payload))
    has_parse_error = (amount_text.isNotNull() & isnull("_amount")) | (
        time_text.isNotNull() & isnull("_time")
    )
    parsed_df = _with_column_computed_once(
        parsed_df, "is_malformed", ~is_json | has_parse_error
    )
    if strict:
        error_message = concat_ws(" ", lit("Malformed payload:"), payload)
        parsed_df = parsed_df.filter(
            assert_true(~col("is_malformed"), error_message).isNull()
        )

    typed_exprs = {column: _exact_text_sql(column) for column in PAYLOAD_KEYS}
    typed_exprs |= {
        column: f"left({typed_exprs[column]}, {max_length})"
        for column, max_length in MAX_FIELD_LENGTHS.items()
    }
    typed_exprs |= {"amount": "_amount", "transaction_at": "_time"}
    field_exprs = [
        f"if(is_malformed, NULL, {expr}) AS {column}"
        for column, expr in typed_exprs.items()
    ]
    return parsed_df.selectExpr(*input_cols, *field_exprs, "is_malformed")


def profile_payload_keys(raw_df: DataFrame) -> DataFrame:
    """Count the top-level keys of well-formed JSON objects by value type, with their first and last load times."""
    entries = when(
        _ends_with_sentinel("_values"),
        try_variant_get("_values", "$[0]", "map<string, variant>"),
    )
    type_prefix = coalesce(substring(schema_of_variant("value"), 1, 4), lit("VOID"))
    type_cases = [
        (json_type, col("kind") == spark_type[:4])
        for spark_type, json_type in JSON_TYPES.items()
    ]
    return (
        _with_column_computed_once(raw_df, "_values", _as_variant(col("raw_payload")))
        .select("loaded_at", explode(entries).alias("json_key", "value"))
        .withColumn("kind", type_prefix)
        .groupBy(
            "json_key", first_match(*type_cases, otherwise="number").alias("json_type")
        )
        .agg(
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("is_known_key", col("json_key").isin(*PAYLOAD_KEYS.values()))
    )


def _with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, since each filter would re-evaluate a plain projection.

    ``expr`` must not access struct fields, or Spark's nested column pruning drops the wrong columns.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def _append_sentinel(payload: Column) -> Column:
    return concat(lit("["), payload, lit(f',{{"event_id":"{END_SENTINEL}"}}]'))


def _as_variant(payload: Column) -> Column:
    return try_parse_json(_append_sentinel(payload))


def _ends_with_sentinel(variant: Column | str) -> Column:
    return try_variant_get(variant, "$[1].event_id", "string").eqNullSafe(END_SENTINEL)


def _quote_numbers_sql(payload_col: str) -> str:
    """Build SQL that quotes the payload's numbers, or yields null if no digits can have been lost (the common case).

    When reading a JSON number with a fraction or an exponent as a string, Spark first converts it to a double.
    """
    text_cols = ", ".join(
        f"_{column}_text"
        for column in PAYLOAD_KEYS
        if column not in ("amount", "transaction_at")
    )
    double_checks = [
        f"contains(concat_ws('', {text_cols}), '{marker}')"
        for marker in (".", "Infinity")
    ]
    needs_quoting = " OR ".join(
        [f"_amount_text NOT RLIKE r'{PLAIN_AMOUNT_PATTERN}'", *double_checks]
    )
    return f"""if({needs_quoting}, regexp_replace(`{payload_col}`, r'{NEXT_NUMBER_PATTERN}', '$1"$2"'), NULL)"""


def _exact_text_sql(column: str) -> str:
    is_rounded = f"_quoted IS NOT NULL AND _{column}_text RLIKE r'{DOUBLE_PATTERN}'"
    return f"if({is_rounded}, get_json_object(_quoted, '$.{PAYLOAD_KEYS[column]}'), _{column}_text)"


def _parse_amount_sql(column: str) -> str:
    """Build SQL that parses an amount.

    Unusual values are range-checked first, because rounding would expand a huge exponent into all its digits.
    """
    magnitude = f"abs(try_cast({column} AS double))"
    amount_expr = f"try_cast({column} AS {AMOUNT})"
    return f"""CASE
        WHEN _quoted IS NULL THEN {amount_expr}
        WHEN {column} NOT RLIKE r'{NUMERIC_PATTERN}' THEN NULL
        WHEN {magnitude} < {AMOUNT_MAGNITUDE_BOUNDS[0]}D THEN 0
        WHEN {magnitude} < {AMOUNT_MAGNITUDE_BOUNDS[1]}D THEN {amount_expr} END"""


def _parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO timestamp, ignoring its time zone.

    The common format (with seconds and a Z suffix) is detected from three characters and skips the regex.
    """
    is_common_format = f"substr({column}, 11, 1) = 'T' AND substr({column}, 17, 1) = ':' AND endswith({column}, 'Z')"
    without_zone = f"if({is_common_format}, left({column}, length({column}) - 1), regexp_extract({column}, r'{ISO_TIMESTAMP_PATTERN}'))"
    return f"try_cast({without_zone} AS timestamp_ntz)"
