"""Balances and spending at timestamp granularity.

Every query here is computed as a running sum over an account's timeline. Requests and entries are
unioned and sorted, never joined, so a busy account costs O(requests + entries) rows rather than their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tallyhall.functions.money import (
    AMOUNT,
    TOTAL_TYPE,
    balance_effect,
    zero_if_null,
    sum_amount,
)
from tallyhall.functions.rules import is_debit, is_type
from tallyhall.functions.times import MICROS_PER_SECOND, hours_interval, micros_between
from tallyhall.plans.running import (
    WindowGroups,
    accumulate,
    preceding_max,
    group_sum,
    per_group,
    running_count,
    running_max,
    running_sum,
)
from tallyhall.vocabulary import PURCHASE


def compute_running_balances(valid_df: DataFrame) -> DataFrame:
    """Return every entry with its sequence number within the account and the running balance after it."""
    balances = accumulate(
        valid_df.select(
            "id",
            "account_id",
            "transaction_id",
            "transaction_at",
            balance_effect().alias("signed_amount"),
        ),
        ["account_id"],
        [asc_nulls_last("transaction_at"), "id"],
        entry_number=running_count(),
        balance_after=running_sum("signed_amount"),
    )
    return balances.select(
        "id",
        "account_id",
        "entry_number",
        "transaction_id",
        "transaction_at",
        "signed_amount",
        col("balance_after").cast(TOTAL_TYPE),
    )


def find_overdraft_episodes(valid_df: DataFrame) -> DataFrame:
    """Return each account's continuous periods of negative balance. Entries with the same timestamp are netted."""
    event_time = col("transaction_at")
    is_overdrawn = col("balance") < 0
    was_overdrawn = col("balance") < col("net_change")

    def build_episodes(changes_df: DataFrame, accounts: WindowGroups) -> DataFrame:
        balances = accounts.accumulate(
            changes_df, [event_time], balance=running_sum("net_change")
        )
        # Keep only the timestamps that fall within an episode or end one.
        episode_rows = balances.filter(is_overdrawn | was_overdrawn)
        labelled = accounts.accumulate(
            episode_rows,
            [event_time],
            started_at=running_max(when(~was_overdrawn, event_time)),
        )
        return labelled.groupBy("account_id", "started_at").agg(
            F.max(when(~is_overdrawn, event_time)).alias("ended_at"),
            F.min("balance").alias("lowest_balance"),
            F.sum(when(is_overdrawn, col("entry_count"))).alias("entry_count"),
        )

    net_changes = (
        valid_df.filter(event_time.isNotNull())
        .groupBy("account_id", event_time)
        .agg(
            sum_amount(balance_effect()).alias("net_change"),
            count("*").alias("entry_count"),
        )
    )
    return per_group(net_changes, ["account_id"], build_episodes)


def get_point_in_time_balances(requests: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return the account balance at each request's ``as_of``. A null ``as_of`` sorts first, so it includes no entries."""
    entries = valid_df.filter(col("transaction_at").isNotNull()).select(
        "account_id",
        col("transaction_at").alias("as_of"),
        "id",
        balance_effect().alias("effect"),
    )
    timeline = entries.unionByName(
        requests.select("account_id", "as_of", "request_id"), allowMissingColumns=True
    )
    is_entry = col("request_id").isNull()
    balances = accumulate(
        timeline,
        ["account_id"],
        [asc_nulls_first("as_of"), asc_nulls_first("request_id"), "id"],
        balance=running_sum("effect"),
        entry_count=running_count(is_entry),
        last_entry_at=running_max(when(is_entry, col("as_of"))),
    )
    return balances.filter(~is_entry).select(
        "request_id",
        "account_id",
        "as_of",
        zero_if_null("balance").alias("balance"),
        "entry_count",
        "last_entry_at",
    )


def get_bitemporal_balances(requests: DataFrame, journal: DataFrame) -> DataFrame:
    """Return each request's balance from the postings made by its ``known_at``, and from all postings.

    A request has a cutoff on two time axes, so a single sort is not enough. An account's requests are ranked
    by ``known_at``, and that axis is split into the power-of-two ranges of a binary indexed tree (Fenwick,
    1994). Each posting contributes to, and each request reads, O(log n) ranges, and within a range
    the rows only need sorting by event time.
    """
    postings = journal.filter(
        col("event_time").isNotNull() & (col("amount") != 0)
    ).select(
        "account_id",
        col("event_time").alias("as_of"),
        col("posted_at").alias("known_at"),
        "source_id",
        "amount",
    )
    buckets = per_group(
        postings.unionByName(requests, allowMissingColumns=True),
        ["account_id"],
        _bucket_postings_by_request,
    )

    # Request k includes a posting made after j requests if j < k, i.e. their highest differing bit is set in k.
    is_request = col("request_id").isNotNull()
    has_bit = expr("(shiftright(known_rank, bit) & 1) = 1")
    exploded = (
        buckets.withColumn(
            "bit", explode(sequence(lit(0), length(F.bin("requests")) - 1))
        )
        .withColumn("span", expr("shiftleft(shiftright(known_rank, bit) | 1, bit)"))
        .filter((has_bit == is_request) & (col("span") <= col("requests")))
        .drop("bit", "requests")
    )
    order_by = ["as_of_rank", ~is_request, "known_rank"]
    return (
        accumulate(
            exploded, ["account_id", "span"], order_by, part=running_sum("amount")
        )
        .filter(is_request)
        .groupBy("request_id", "account_id", "as_of", "known_at")
        .agg(
            sum_amount("part").alias("known_balance"),
            zero_if_null(F.max("final_balance")).alias("final_balance"),
        )
        .withColumn("restatement", col("final_balance") - col("known_balance"))
    )


def _bucket_postings_by_request(
    timeline: DataFrame, accounts: WindowGroups
) -> DataFrame:
    """Rank rows by running request count on both time axes, and pre-aggregate postings that share both ranks."""
    is_request = col("request_id").isNotNull()
    postings_first = [asc_nulls_first("request_id"), "source_id"]
    ranked_by_event_time = accounts.accumulate(
        timeline,
        [asc_nulls_first("as_of"), *postings_first],
        as_of_rank=running_count(is_request),
        final_balance=running_sum("amount"),
        requests=group_sum(is_request.cast("int")),
    )
    relevant_rows = ranked_by_event_time.filter(
        is_request | (col("as_of_rank") < col("requests"))
    )
    ranked = accounts.accumulate(
        relevant_rows,
        [asc_nulls_last("known_at"), *postings_first],
        known_rank=running_count(is_request),
    )
    request_cols = [
        when(is_request, col(name)).alias(name)
        for name in ("as_of", "known_at", "final_balance")
    ]
    bucket_keys = [
        "account_id",
        "requests",
        "as_of_rank",
        "known_rank",
        "request_id",
        *request_cols,
    ]
    return ranked.groupBy(*bucket_keys).agg(F.sum("amount").alias("amount"))


def compute_peak_spending(valid_df: DataFrame) -> DataFrame:
    """Return each account's peak debit count in a trailing hour and peak debit total in a trailing 24 hours.

    A debit is added at its event time and subtracted when it leaves the window. This is linear, whereas
    a sliding window frame is re-aggregated in full for every row. At equal timestamps, subtractions
    precede additions, so no intermediate total exceeds the final total for that timestamp.
    """

    def make_delta(offset_hours: int, hour_step: int, day_sign: int) -> Column:
        return struct(
            (col("transaction_at") + hours_interval(offset_hours)).alias("moment"),
            lit(hour_step).alias("hour_step"),
            (col("amount") * day_sign).cast(AMOUNT).alias("day_step"),
        )

    def earliest_peak_time(total_col: str) -> Column:
        return F.min(struct(-col(total_col), "moment"))["moment"]

    def compute_peaks(debits_df: DataFrame, accounts: WindowGroups) -> DataFrame:
        deltas = inline(
            array(make_delta(0, 1, 1), make_delta(1, -1, 0), make_delta(24, 0, -1))
        )
        rolling_totals = accounts.accumulate(
            accounts.gather(debits_df).select("account_id", "id", deltas),
            ["moment", "hour_step", "id"],
            hour=running_sum("hour_step"),
            day=running_sum("day_step"),
        )
        return (
            rolling_totals.filter(col("hour_step") > 0)
            .groupBy("account_id")
            .agg(
                count("*").alias("debit_count"),
                F.max("hour").alias("peak_hour_count"),
                earliest_peak_time("hour").alias("peak_hour_end"),
                F.max("day").cast(TOTAL_TYPE).alias("peak_day_amount"),
                earliest_peak_time("day").alias("peak_day_end"),
            )
        )

    debits = (
        valid_df.filter(is_debit())
        .select("id", "account_id", "amount", "transaction_at")
        .dropna()
    )
    return per_group(debits, ["account_id"], compute_peaks)


def find_double_charges(valid_df: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return purchases made within ``within_seconds`` of the previous one with the same account and amount."""
    purchases = (
        valid_df.filter(is_type(PURCHASE))
        .dropna(subset=["amount", "transaction_at"])
        .select("id", "transaction_id", "account_id", "amount", "transaction_at")
    )
    order_by = ["transaction_at", "id"]
    with_previous = accumulate(
        purchases,
        ["account_id", "amount"],
        order_by,
        previous=preceding_max(struct(*order_by)),
    )
    gap = micros_between(col("previous.transaction_at"), col("transaction_at"))
    return with_previous.select(
        *purchases.columns,
        col("previous.id").alias("previous_id"),
        gap.alias("gap_microseconds")
    ).filter(col("gap_microseconds") <= within_seconds * MICROS_PER_SECOND)
