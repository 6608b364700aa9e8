"""Detect round trips: payments after which money returns to the sender, directly or through one intermediary.

Round trips are counted, never enumerated. Self-joining payments would pair every incoming payment of a hub
with every outgoing one. Instead, the network's triangles are found first, each from its lowest-degree
node, and the payments along them are swept in time order.

Time is bucketed into periods of the maximum trip duration, and each window of two consecutive periods is a separate
graph. Only cycles that could complete within the limit are therefore built, however long the history is. Payments to
or from a dead end (an account that only sends or only receives in its windows) are pruned first.

An edge is a sender-receiver pair, a hop is all its payments at one timestamp, and a route is a cycle of three edges.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from tallyhall.functions.times import MICROS_PER_HOUR, epoch_micros, hours_interval
from tallyhall.plans.joins import (
    lookup_join,
    tiled_skew_join,
    salted_lookup_join,
    get_tile_rows,
)
from tallyhall.plans.running import (
    accumulate,
    preceding_max,
    running_max,
    running_min,
    running_sum,
)
from tallyhall.plans.scratch import materialize, stage
from tallyhall.plans.skew import detect_hot_keys

PAIR = ["sender", "receiver"]
ROUTE = ["a", "b", "c"]

# Merging an edge's hops pays off once it has this many times the hops of the route's other two edges.
BUSY_LINK_RATIO = 4


def find_round_trips(payments: DataFrame, within_hours: int = 24) -> DataFrame:
    """Count the round trips completed within ``within_hours`` for each payment that starts at least one.

    Timestamps along a trip must strictly increase. Each return path applies to the initial payments in one time
    interval. A reverse sweep over each account pair's timeline adds the path at the end of that interval and
    subtracts it at the start.
    """
    max_duration = hours_interval(within_hours)
    timestamped = materialize(payments.filter(col("paid_at").isNotNull()))
    micros = epoch_micros(col("paid_at"))
    period_micros = max(1, within_hours) * MICROS_PER_HOUR
    period = ((micros - pmod(micros, lit(period_micros))) / period_micros).cast(
        "bigint"
    )
    period_keys = {endpoint: concat_ws(":", "period", endpoint) for endpoint in PAIR}
    candidates = materialize(_prune_dead_ends(timestamped.withColumn("period", period)))
    hops = materialize(
        _assign_overlapping_windows(candidates)
        .withColumns(period_keys)
        .groupBy(*PAIR, "paid_at")
        .count()
    )
    account_cols = [col(endpoint).alias(f"{endpoint}_account") for endpoint in PAIR]
    initial_payments = (
        candidates.select("*", *account_cols).withColumns(period_keys).drop("period")
    )
    deltas = (
        _count_direct_return_paths(hops, max_duration)
        .unionByName(
            _count_indirect_return_paths(hops, max_duration), allowMissingColumns=True
        )
        .groupBy(*PAIR, "moment")
        .agg(
            F.sum("direct").alias("direct"),
            F.sum("indirect").alias("indirect"),
            F.min("ends_at").alias("ends_at"),
        )
    )
    timeline = accumulate(
        initial_payments.withColumnRenamed("paid_at", "moment").unionByName(
            deltas, allowMissingColumns=True
        ),
        PAIR,
        [desc("moment"), asc_nulls_last("transfer_id")],
        direct_trips=running_sum(coalesce("direct", lit(0))),
        indirect_trips=running_sum(coalesce("indirect", lit(0))),
        first_return_at=running_min("ends_at"),
    )
    is_trip_start = col("transfer_id").isNotNull() & (
        col("direct_trips") + col("indirect_trips") > 0
    )
    return timeline.filter(is_trip_start).select(
        "transfer_id",
        "sender_account",
        "receiver_account",
        "amount",
        "direct_trips",
        "indirect_trips",
        "first_return_at",
    )


def _assign_overlapping_windows(df: DataFrame) -> DataFrame:
    """Assign each row to two windows: the one that starts with its ``period`` and the one that ends with it."""
    return df.withColumn("period", explode(array(col("period") - 1, "period")))


def _prune_dead_ends(payments: DataFrame) -> DataFrame:
    """Keep a payment if each of its accounts both sends and receives in one of its windows, as any trip requires."""

    def explode_endpoints(df: DataFrame) -> DataFrame:
        return df.select("period", posexplode(array(*PAIR)).alias("side", "account"))

    sends_and_receives = (F.min("side") != F.max("side")).alias("passes_on")
    accounts = (
        _assign_overlapping_windows(explode_endpoints(payments))
        .groupBy("account", "period")
        .agg(sends_and_receives)
    )
    periods = explode(array("period", col("period") + 1))
    eligible_accounts = materialize(accounts.filter("passes_on")).select(
        "account", periods
    )
    hot_keys = detect_hot_keys(payments, "account", "period", derive=explode_endpoints)
    for endpoint in PAIR:
        join_keys = [endpoint, "period"]
        endpoint_hot_keys = replace(hot_keys, columns=join_keys)
        payments = salted_lookup_join(
            payments,
            eligible_accounts.toDF(*join_keys),
            endpoint_hot_keys,
            "left_semi",
            match_nulls=True,
            row_id="transfer_id",
        )
    return payments


def _emit_window_boundaries(hops: DataFrame, max_duration: Column) -> DataFrame:
    """Emit two rows per hop, bounding the half-open interval in which a trip using that hop can start."""
    boundaries = hops.withColumn("is_leaving", explode(lit([False, True])))
    return boundaries.withColumns(
        {
            "moment": when(col("is_leaving"), col("paid_at")).otherwise(
                col("paid_at") - max_duration
            ),
            "step": when(col("is_leaving"), -col("count")).otherwise(col("count")),
        }
    )


def _count_direct_return_paths(hops: DataFrame, max_duration: Column) -> DataFrame:
    return _emit_window_boundaries(hops, max_duration).select(
        col("receiver").alias("sender"),
        col("sender").alias("receiver"),
        "moment",
        (-col("step")).alias("direct"),
        when(col("is_leaving"), col("paid_at")).alias("ends_at"),
    )


def _count_indirect_return_paths(hops: DataFrame, max_duration: Column) -> DataFrame:
    """Compute changes in the return path count with a sliding window over each route's second and third hops.

    A third hop entering the window adds one return path per second hop in the window, and a second
    hop leaving it removes one per third hop in the window.
    """
    is_third = col("is_third")
    is_leaving = col("is_leaving")
    delta = col("step")
    running_counts = accumulate(
        _emit_window_boundaries(_build_return_hops(hops, max_duration), max_duration),
        ROUTE,
        ["moment", desc("is_leaving"), desc("is_third")],
        seconds=running_sum(when(~is_third, delta)),
        thirds=running_sum(when(is_third, delta)),
        last_second=running_max(when(is_leaving & ~is_third, col("paid_at"))),
    )
    match_count = when(is_third & ~is_leaving, col("seconds")).when(
        ~is_third & is_leaving, col("thirds")
    )
    # A third hop can complete a trip for any initial payment made before the latest preceding second hop.
    is_return = is_third & is_leaving
    return running_counts.filter(
        (match_count > 0) | (is_return & col("last_second").isNotNull())
    ).select(
        col("a").alias("sender"),
        col("b").alias("receiver"),
        when(is_return, col("last_second")).otherwise(col("moment")).alias("moment"),
        (-delta * match_count).alias("indirect"),
        when(is_return, col("paid_at")).alias("ends_at"),
    )


def _build_return_hops(hops: DataFrame, max_duration: Column) -> DataFrame:
    """Return the second and third hops of each route, distinguished by ``is_third``.

    A hot edge (far more hops than the rest of its route) is not replicated per route, as it may be on very many.
    """
    is_third = col("is_third")
    hop_count = when(is_third, col("ca")).otherwise(col("bc"))
    is_hot = hop_count > get_tile_rows(hops.sparkSession) + BUSY_LINK_RATIO * (
        col("ab") + col("bc") + col("ca") - hop_count
    )
    return_legs = _routes(hops).withColumn("is_third", explode(lit([False, True])))
    legs = materialize(return_legs.select(*ROUTE, is_third, is_hot.alias("is_busy")))
    replicated = tiled_skew_join(
        legs.filter(~col("is_busy")).withColumns(_edge_endpoints(is_third)), hops, PAIR
    )
    return_hops = replicated.select(*ROUTE, is_third, "paid_at", "count")
    hot_legs = legs.filter("is_busy").drop("is_busy")
    return (
        return_hops
        if hot_legs.isEmpty()
        else return_hops.unionByName(_merge_hot_edge_hops(hot_legs, hops, max_duration))
    )


def _merge_hot_edge_hops(
    legs: DataFrame, hops: DataFrame, max_duration: Column
) -> DataFrame:
    """Merge the hops of each hot edge that are equivalent with respect to the route's other two edges.

    The hops on those edges split time into intervals. One pass over the hot edge counts its hops after every
    split point of every route, and each interval collapses into a single hop at its earliest hop's timestamp.
    """
    is_third = col("is_third")
    paid_at = col("paid_at")
    first_legs = legs.withColumns({"sender": col("a"), "receiver": col("b")})
    other_hops = tiled_skew_join(
        first_legs.union(legs.withColumns(_edge_endpoints(~is_third))), hops, PAIR
    )
    split_time = explode(
        array(paid_at - expr("INTERVAL 1 MICROSECOND"), paid_at, paid_at + max_duration)
    )
    split_points = other_hops.select(
        *ROUTE, is_third, split_time.alias("paid_at")
    ).withColumns(_edge_endpoints(is_third))
    hot_hops = lookup_join(
        hops,
        legs.withColumns(_edge_endpoints(is_third)).select(*PAIR).distinct(),
        PAIR,
        "left_semi",
    )
    running_counts = accumulate(
        split_points.unionByName(hot_hops, allowMissingColumns=True),
        PAIR,
        [desc(paid_at), asc_nulls_first("count"), *ROUTE],
        hops_after=running_sum("count"),
        first_after=running_min(when(col("count").isNotNull(), paid_at)),
    )
    interval_starts = (
        running_counts.select(
            *ROUTE, is_third, col("first_after").alias("paid_at"), "hops_after"
        )
        .dropna()
        .distinct()
    )
    intervals = accumulate(
        interval_starts, ROUTE, ["hops_after"], beyond=preceding_max("hops_after")
    )
    count_in_interval = col("hops_after") - coalesce("beyond", lit(0))
    return intervals.select(*ROUTE, is_third, paid_at, count_in_interval.alias("count"))


def _edge_endpoints(is_third: Column) -> dict[str, Column]:
    """Return the endpoints of a route's third edge if ``is_third``, otherwise those of its second."""
    endpoints = {"sender": ("c", "b"), "receiver": ("a", "c")}
    return {
        endpoint: when(is_third, col(third)).otherwise(col(second))
        for endpoint, (third, second) in endpoints.items()
    }


def _routes(hops: DataFrame) -> DataFrame:
    """Find every directed cycle ``a``, ``b``, ``c``, with the hop counts ``ab``, ``bc`` and ``ca``.

    Edges are joined only at their lower-degree endpoint, which bounds the edges per join key by the square
    root of the edge count and leaves none at the largest hub.
    """

    def build_rank_key(endpoint: str) -> Column:
        return struct(
            col(f"{endpoint}_links").alias("links"), col(endpoint).alias("account")
        )

    def rename_edge_columns(df: DataFrame, edge_name: str) -> DataFrame:
        return df.select(*PAIR, "count").toDF(*edge_name, edge_name)

    def rotate_cycle(x: str, y: str, z: str) -> Column:
        column_map = {"a": x, "b": y, "c": z, "ab": x + y, "bc": y + z, "ca": z + x}
        return struct(*[col(old).alias(new) for new, old in column_map.items()])

    def explode_endpoints(df: DataFrame) -> DataFrame:
        return df.select(explode(array(*PAIR)).alias("account"))

    edges = stage(hops.groupBy(*PAIR).count())
    degrees = explode_endpoints(edges).groupBy("account").count()
    hot_keys = detect_hot_keys(edges, "account", derive=explode_endpoints)
    for endpoint, other_endpoint in (PAIR, PAIR[::-1]):
        edges = salted_lookup_join(
            edges,
            degrees.toDF(endpoint, f"{endpoint}_links"),
            replace(hot_keys, columns=[endpoint]),
            row_id=other_endpoint,
        )
    oriented = stage(
        edges.select(
            *PAIR,
            "count",
            (build_rank_key("sender") < build_rank_key("receiver")).alias("leads_up"),
        )
    )
    wedges = tiled_skew_join(
        rename_edge_columns(oriented.filter(~col("leads_up")), "ab"),
        rename_edge_columns(oriented.filter("leads_up"), "bc"),
        ["b"],
    )
    triangles = lookup_join(
        wedges, rename_edge_columns(oriented, "ca"), ["c", "a"], "inner"
    )
    return triangles.select(
        inline(array(rotate_cycle(*"abc"), rotate_cycle(*"bca"), rotate_cycle(*"cab")))
    )
