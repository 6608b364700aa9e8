"""Temporal reachability: trace funds along time-ordered paths of payments.

An edge represents ``hops`` payments in time order, leaving its ``sender`` at ``starts_at`` and reaching its
``receiver`` at ``paid_at``. Initially each payment is an edge. Shortcutting extends edges without adding any.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct

from tallyhall.functions.rules import false_if_null
from tallyhall.functions.times import epoch_micros
from tallyhall.plans.joins import broadcast_if_small, salted_lookup_join
from tallyhall.plans.scratch import ScratchLog, materialize, stage
from tallyhall.plans.skew import HotKeys, detect_hot_keys

# Repeat shortcutting in the next iteration if more than this fraction of the edges was just extended.
MIN_SHORTCUT_FRACTION = 0.25


def find_reachable_accounts(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the accounts, excluding ``sources``, that are reachable from a source by a time-ordered payment path.

    Each iteration stores only the arrivals that are earlier or take fewer hops than each known one. The next expands
    only that frontier, until it is empty. After iterations 4, 8, 16 and so on, edges that can no longer improve an
    arrival are pruned, so later iterations read neither those edges nor the old arrivals. Accounts with one incoming
    edge are then shortcut (pointer jumping), which doubles the hops per iteration on chains and trees of any length.
    """
    sources = sources.select("account_id").distinct()
    timestamped = materialize(
        payments.filter(col("paid_at").isNotNull()),
        "transfer_id",
        "sender",
        "receiver",
        "paid_at",
    )
    hot_senders, hot_receivers = (
        detect_hot_keys(timestamped, endpoint) for endpoint in ("sender", "receiver")
    )

    # Drop payments into sources: a path through a source could start there instead.
    candidates = stage(
        _join_on_endpoint(timestamped, hot_receivers, sources, "left_anti")
    )
    edges = candidates.withColumns(
        {"starts_at": col("paid_at"), "hops": lit(1).cast("long")}
    )
    arrivals = _join_on_endpoint(edges, hot_senders, sources, "left_semi").select(
        "receiver", "paid_at", "hops"
    )
    arrival_log = ScratchLog(
        payments.sparkSession,
        "account_id string, first_reached_at timestamp_ntz, min_hops bigint",
    )
    max_hops = candidates.count()
    log_offset = 0
    is_doubling = False
    for iteration in count(1):
        frontier = arrival_log.append(
            _filter_improved_arrivals(arrivals, arrival_log.read(log_offset))
        )
        earliest_micros = F.min(epoch_micros(col("first_reached_at")))
        frontier_size, *lower_bounds = frontier.agg(
            F.count("*"), earliest_micros, F.min("min_hops")
        ).first()
        if not frontier_size:
            agg_exprs = F.min("first_reached_at").alias("first_reached_at"), F.min(
                "min_hops"
            ).cast("int").alias("min_hops")
            return arrival_log.read().groupBy("account_id").agg(*agg_exprs)
        frontier = broadcast_if_small(frontier, frontier_size)
        if is_doubling or (iteration >= 4 and iteration.bit_count() == 1):
            active_edges = stage(
                _prune_edges(edges, hot_receivers, arrival_log.read(), *lower_bounds)
            )
            edges = stage(
                _add_shortcut_edges(active_edges, hot_senders, frontier).filter(
                    col("hops") <= max_hops
                )
            )
            log_offset = iteration
            is_doubling = edges.agg(
                count_if("has_grown") > MIN_SHORTCUT_FRACTION * F.count("*")
            ).first()[0]
            hot_senders = detect_hot_keys(edges, "sender")
        traversed = _join_on_endpoint(edges, hot_senders, frontier, "inner").filter(
            col("starts_at") >= col("first_reached_at")
        )
        arrivals = traversed.select(
            "receiver", "paid_at", col("min_hops") + col("hops")
        )


def _join_on_endpoint(
    edges: DataFrame, hot_keys: HotKeys, accounts: DataFrame, how: str
) -> DataFrame:
    return salted_lookup_join(
        edges,
        accounts.withColumnRenamed("account_id", *hot_keys.columns),
        hot_keys,
        how,
        row_id="transfer_id",
    )


def _filter_improved_arrivals(
    arrivals: DataFrame, known_arrivals: DataFrame
) -> DataFrame:
    """Keep new arrivals that are earlier than every other at the same account with equal or fewer hops.

    Each window partition holds only one row per hop count.
    """
    all_arrivals = known_arrivals.withColumn("is_new", lit(False)).union(
        arrivals.withColumn("is_new", lit(True))
    )
    earliest_arrivals = all_arrivals.groupBy("account_id", "min_hops").agg(
        F.min(struct("first_reached_at", "is_new")).alias("first")
    )
    fewer_hops_window = (
        Window.partitionBy("account_id")
        .orderBy("min_hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached_at = col("first.first_reached_at")
    flagged = earliest_arrivals.withColumn(
        "is_beaten",
        false_if_null(F.min(reached_at).over(fewer_hops_window) <= reached_at),
    )
    return flagged.filter(col("first.is_new") & ~col("is_beaten")).select(
        "account_id", reached_at, "min_hops"
    )


def _prune_edges(
    edges: DataFrame,
    hot_receivers: HotKeys,
    known_arrivals: DataFrame,
    earliest_micros: int,
    min_hops: int,
) -> DataFrame:
    """Keep the edges that can still improve an arrival, given the frontier's ``earliest_micros`` and ``min_hops``."""
    earliest_arrivals = known_arrivals.groupBy("account_id").agg(
        F.min(struct("first_reached_at", "min_hops")).alias("first")
    )
    candidates = _join_on_endpoint(
        edges.filter(epoch_micros(col("starts_at")) >= earliest_micros),
        hot_receivers,
        earliest_arrivals,
        "left",
    )
    is_no_earlier = col("paid_at") >= col("first.first_reached_at")
    is_no_shorter = col("hops") + min_hops >= col("first.min_hops")
    return candidates.filter(~false_if_null(is_no_earlier & is_no_shorter)).drop(
        "first"
    )


def _add_shortcut_edges(
    edges: DataFrame, hot_senders: HotKeys, frontier: DataFrame
) -> DataFrame:
    """Prepend an account's only incoming edge to each of its outgoing edges, unless the account is on the frontier."""
    incoming_edge = F.max(struct("sender", "starts_at", "paid_at", "hops")).alias(
        "way_in"
    )
    in_degrees = edges.groupBy(col("receiver").alias("account_id")).agg(
        incoming_edge, F.count("*").alias("ways")
    )
    pass_through_accounts = in_degrees.filter(col("ways") == 1).join(
        frontier, "account_id", "left_anti"
    )
    feasible_edges = _join_on_endpoint(
        edges, hot_senders, pass_through_accounts, "left"
    ).filter(~false_if_null(col("starts_at") < col("way_in.paid_at")))
    return feasible_edges.select(
        "transfer_id",
        "receiver",
        "paid_at",
        *(
            coalesce(f"way_in.{name}", name).alias(name)
            for name in ("sender", "starts_at")
        ),
        (col("hops") + coalesce("way_in.hops", lit(0))).alias("hops"),
        isnotnull("way_in").alias("has_grown"),
    ).filter(col("sender") != col("receiver"))
