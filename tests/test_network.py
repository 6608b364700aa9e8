"""Tests for graph algorithms on difficult topologies: long chains, hubs and cycles."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, nullif

from tallyhall.operators.network import (
    communities,
    components,
    influence,
    round_trips,
    tracing,
)
from tallyhall.operators.refunds import resolve_chain_roots
from tallyhall.plans.scratch import ScratchLog
from tallyhall.queries._statements import HISTORY_CTES, PAYMENTS_CTES
from tallyhall.queries.network import transfer_communities, transfer_influence_rank
from tests.building import (
    make_dataframe,
    march_datetime,
    numbered,
    settings,
    transaction,
)
from tests.comparing import get_physical_plan, run_sql, collect_sorted_rows

UNIFORM_PAIRS = list(permutations("ABCD", 2)) * 15
SKEWED_PAIRS = [("X", "Y")] * 200 + [
    pair for other in "ABCDEFGHIJKL" for pair in ((other, "X"), ("Y", other))
] * 3


def make_payments_df(spark, edges):
    """Build a payments DataFrame from ``(sender, receiver, hour, amount)`` tuples; hour and amount are optional."""

    def make_payment(index, sender, receiver, hour=0, amount=1):
        id_fields = {"transfer_id": str(index), "sender": sender, "receiver": receiver}
        return {
            **id_fields,
            "amount": Decimal(amount),
            "paid_at": march_datetime(9) + timedelta(hours=hour),
        }

    schema = "transfer_id string, sender string, receiver string, amount decimal(18,2), paid_at timestamp_ntz"
    return make_dataframe(
        spark, schema, [make_payment(i, *edge) for i, edge in enumerate(edges)]
    )


def load_sample_edges(data_dir):
    table = run_sql(
        f"WITH {HISTORY_CTES}, {PAYMENTS_CTES} SELECT sender, receiver, 0 AS hour, amount FROM payments",
        data_dir,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def exact_pagerank(edges):
    account_index = {
        account_id: i
        for i, account_id in enumerate(
            sorted({account for edge in edges for account in edge[:2]})
        )
    }
    size = len(account_index)
    weights = np.zeros((size, size))
    for sender, receiver, _, amount in edges:
        weights[account_index[receiver], account_index[sender]] += float(amount)
    weights[:, weights.sum(axis=0) == 0] = 1
    return dict(
        zip(
            account_index,
            np.linalg.solve(
                np.eye(size) - 0.85 * weights / weights.sum(axis=0),
                [0.15 / size] * size,
            ),
        )
    )


@pytest.mark.parametrize("edges_per_task", [1_000, 40])
def test_connected_components_of_long_chain_star_and_pair(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 1)
    chain = [f"c{i:03d}" for i in Random(0).sample(range(200), 200)]
    star = [("hub", f"s{i}") for i in range(100)]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_task}
    ):
        result_df = components.find_account_components(
            make_payments_df(spark, [*pairwise(chain), *star, ("é", "z"), ("z", "é")])
        )
    sizes = Counter(collect_sorted_rows(result_df, "component_id", "component_size"))
    assert sizes == {("c000", 200): 200, ("hub", 101): 101, ("z", 2): 2}


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_is_within_one_percent_with_hub_rank_sink_and_long_chain(spark):
    chain = [(f"c{i}", f"c{i + 1}", 0, 5) for i in range(12)]
    spokes = [(f"s{i}", "hub", 0, i + 1) for i in range(60)]
    edges = [
        *chain,
        *spokes,
        ("hub", "c0", 0, 1),
        ("hub", "x", 0, 3),
        ("x", "y", 0, 1),
        ("y", "x", 0, 1),
    ]
    scores = dict(
        collect_sorted_rows(influence.compute_pagerank(make_payments_df(spark, edges)))
    )
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.01)


def test_pagerank_on_sample_is_within_one_percent_and_sums_to_one(spark, medium_sample):
    scores = dict(collect_sorted_rows(transfer_influence_rank(spark, medium_sample)))
    assert scores == pytest.approx(
        exact_pagerank(load_sample_edges(medium_sample)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_tracing_respects_time_order_and_tracks_earliest_and_shortest_paths_separately(
    spark,
):
    edges = [
        ("source", "a", 1),
        ("a", "b", 1),
        ("b", "c", 2),
        ("source", "c", 9),
        ("c", "d", 3),
        ("b", "early", 0),
    ]
    sources_df = make_dataframe(
        spark,
        "account_id string",
        [{"account_id": account_id} for account_id in ("source", "source", None)],
    )
    assert collect_sorted_rows(
        tracing.find_reachable_accounts(
            make_payments_df(spark, [*edges, ("d", "source", 4)]), sources_df
        )
    ) == [
        ("a", march_datetime(9, 1), 1),
        ("b", march_datetime(9, 1), 2),
        ("c", march_datetime(9, 2), 1),
        ("d", march_datetime(9, 3), 4),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "pairs", [UNIFORM_PAIRS, SKEWED_PAIRS], ids=["even", "one busy link"]
)
def test_round_trips_match_brute_force_enumeration(spark, pairs):
    rng = Random(3)
    edges = [(*pair, rng.randrange(60)) for pair in pairs]
    expected = []
    for i, (origin, counterparty, start) in enumerate(edges):
        window_edges = [edge for edge in edges if start < edge[2] <= start + 24]
        onward_edges, return_edges = [
            edge for edge in window_edges if edge[0] == counterparty
        ], [edge for edge in window_edges if edge[1] == origin]
        direct = [hour for _, receiver, hour in onward_edges if receiver == origin]
        indirect = [
            end
            for _, intermediary, hour in onward_edges
            for sender, _, end in return_edges
            if sender == intermediary and end > hour
        ]
        if direct or indirect:
            first_return = march_datetime(9) + timedelta(hours=min(direct + indirect))
            expected.append((str(i), len(direct), len(indirect), first_return))
    result_df = round_trips.find_round_trips(make_payments_df(spark, edges))
    assert collect_sorted_rows(
        result_df, "transfer_id", "direct_trips", "indirect_trips", "first_return_at"
    ) == sorted(expected)


def test_payments_outside_time_window_produce_no_candidate_cycles(spark, monkeypatch):
    route_dfs = []
    original_routes = round_trips._routes
    monkeypatch.setattr(
        round_trips,
        "_routes",
        lambda hops_df: route_dfs.append(original_routes(hops_df)) or route_dfs[-1],
    )
    edges = [
        (*pair, 25 * i) for i, pair in enumerate(permutations(map(str, range(20)), 2))
    ]
    assert (
        round_trips.find_round_trips(make_payments_df(spark, edges)).isEmpty()
        and route_dfs[0].isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_dead_end_edges_are_pruned_before_cycle_detection(spark, monkeypatch):
    input_dfs = []
    original_routes = round_trips._routes
    monkeypatch.setattr(
        round_trips,
        "_routes",
        lambda hops_df: input_dfs.append(hops_df) or original_routes(hops_df),
    )
    cycle = [("A", "B", 23), ("B", "C", 24), ("C", "A", 47)]
    dead_ends = [
        edge
        for i in range(40)
        for edge in (("A", f"shop{i}", 25), ("employer", "B", i))
    ]
    result_df = round_trips.find_round_trips(
        make_payments_df(spark, [*cycle, *dead_ends, ("shop0", "employer", 200)])
    )
    assert collect_sorted_rows(
        result_df, "transfer_id", "indirect_trips", "first_return_at"
    ) == [("0", 1, march_datetime(10, 23))]
    assert input_dfs[0].count() == 2 * len(
        cycle
    ) and "Exchange" not in get_physical_plan(input_dfs[0])


def test_round_trips_handle_null_fields_and_duplicate_ids(spark):
    edges = [
        (None, "A", 1),
        ("A", None, 2),
        ("A", "", 3),
        ("B", "C", 1),
        ("C", "B", 2),
        ("B", "C", 3),
        ("C", "B", 4),
    ]
    payments_df = make_payments_df(spark, edges).withColumns(
        {
            "transfer_id": nullif("transfer_id", lit("4")),
            "paid_at": expr("if(transfer_id = '6', null, paid_at)"),
        }
    )
    result_df = round_trips.find_round_trips(payments_df.union(payments_df))
    expected = [("0", None, 2, 0, march_datetime(9, 2))] * 2 + [
        ("3", "B", 2, 0, march_datetime(9, 2))
    ] * 2
    assert collect_sorted_rows(result_df.drop("receiver_account", "amount")) == expected


def test_tracing_fully_traverses_long_path_and_stores_each_arrival_once(
    spark, monkeypatch
):
    appended_dfs = []
    original_append = ScratchLog.append
    monkeypatch.setattr(
        ScratchLog,
        "append",
        lambda log, df: appended_dfs.append(original_append(log, df))
        or appended_dfs[-1],
    )
    chain = [(str(i), str(i + 1), i // 3) for i in range(10)]
    edges = [
        *chain,
        ("0", "side", 50),
        ("9", "side", 4),
        ("side", "beyond", 5),
        ("10", "9", 3),
    ]
    result_df = tracing.find_reachable_accounts(
        make_payments_df(spark, edges),
        make_dataframe(spark, "account_id string", [{"account_id": "0"}]),
    )
    expected_hops = {str(i): i for i in range(1, 11)} | {"side": 1, "beyond": 11}
    assert (
        dict(collect_sorted_rows(result_df, "account_id", "min_hops")) == expected_hops
    )
    assert sum(df.count() for df in appended_dfs) == len(expected_hops) + 1


def test_tracing_thousand_hop_chain_converges_in_few_iterations(spark, monkeypatch):
    appended_dfs = []
    original_append = ScratchLog.append
    monkeypatch.setattr(
        ScratchLog,
        "append",
        lambda log, df: appended_dfs.append(original_append(log, df))
        or appended_dfs[-1],
    )
    chain = [(str(i), str(i + 1), i // 3) for i in range(1000)]
    edges = [*chain, ("x", "y", 900), ("y", "z", 900), ("z", "x", 900)]
    result_df = tracing.find_reachable_accounts(
        make_payments_df(spark, edges),
        make_dataframe(spark, "account_id string", [{"account_id": "0"}]),
    )
    assert dict(collect_sorted_rows(result_df, "account_id", "min_hops")) == {
        str(i): i for i in range(1, 1001)
    }
    assert len(appended_dfs) <= 15


@pytest.mark.usefixtures("as_if_large")
def test_tracing_matches_bfs_with_alternate_paths_cycles_and_dead_ends(spark):
    rng, edges = Random(5), []
    for prefix in "abcdefghijkl":
        edges += [(f"{prefix}{i}", f"{prefix}{i + 1}", i // 5) for i in range(40)]
        for start in rng.choices(range(4, 40), k=12):
            end = start + rng.randint(-3, 9)
            edges.append(
                (f"{prefix}{start}", f"{prefix}{end}", start // 5 + rng.randint(0, 1))
            )
        edges += [
            (f"{prefix}20", f"{prefix} late", 30),
            (f"{prefix} late", f"{prefix} never", 29),
        ]
    sources = {f"{prefix}0" for prefix in "abcdefghijkl"}
    arrival_hours = dict.fromkeys(sources, 0)
    min_hops = {}
    for hop in range(1, 100):
        for _, receiver, hour in [
            edge for edge in edges if arrival_hours.get(edge[0], 99) <= edge[2]
        ]:
            arrival_hours[receiver] = min(hour, arrival_hours.get(receiver, hour))
            min_hops.setdefault(receiver, hop)
    sources_df = make_dataframe(
        spark,
        "account_id string",
        [{"account_id": account_id} for account_id in sources],
    )
    expected = [
        (
            account_id,
            march_datetime(9) + timedelta(hours=arrival_hours[account_id]),
            min_hops[account_id],
        )
        for account_id in min_hops.keys() - sources
    ]
    assert collect_sorted_rows(
        tracing.find_reachable_accounts(make_payments_df(spark, edges), sources_df)
    ) == sorted(expected)


def test_ring_graph_splits_into_contiguous_communities_with_near_optimal_modularity(
    spark,
):
    ring = [f"a{i}" for i in Random(0).sample(range(2500), 2500)]
    edges = list(pairwise([*ring, ring[0]]))
    community_by_account = dict(
        collect_sorted_rows(
            communities.detect_communities(make_payments_df(spark, edges)),
            "account_id",
            "community_id",
        )
    )
    cut_size = sum(
        community_by_account[src] != community_by_account[dst] for src, dst in edges
    )
    sizes = Counter(community_by_account.values()).values()
    assert cut_size == len(sizes)
    assert 1 - cut_size / 2500 - sum((size / 2500) ** 2 for size in sizes) > 0.95


@pytest.mark.usefixtures("as_if_large")
def test_cliques_are_detected_as_communities_despite_shared_hub(spark):
    cliques = [[f"{prefix}{i}" for i in range(8)] for prefix in "abcdef"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(account, "hub") for clique in cliques for account in clique]
    edges += [(clique[0], next_clique[1]) for clique, next_clique in pairwise(cliques)]
    community_by_account = dict(
        collect_sorted_rows(
            communities.detect_communities(make_payments_df(spark, edges)),
            "account_id",
            "community_id",
        )
    )
    assert [
        {community_by_account[account] for account in clique} for clique in cliques
    ] == [{clique[0]} for clique in cliques]


def test_sample_communities_have_high_modularity(spark, medium_sample):
    rows = transfer_communities(spark, medium_sample).collect()
    community_by_account = {row["account_id"]: row["community_id"] for row in rows}
    community_pairs = [
        (community_by_account[sender], community_by_account[receiver])
        for sender, receiver, *_ in load_sample_edges(medium_sample)
    ]
    internal_share = sum(src == dst for src, dst in community_pairs) / len(
        community_pairs
    )
    null_model_share = sum(
        (count / 2 / len(community_pairs)) ** 2
        for count in Counter(
            community for pair in community_pairs for community in pair
        ).values()
    )
    assert internal_share > 0.5 and internal_share - null_model_share > 0.45
    assert sum(
        row["payment_count"] * row["internal_share"] for row in rows
    ) == pytest.approx(2 * len(community_pairs) * internal_share)
    assert {row["community_id"]: row["community_size"] for row in rows} == Counter(
        community_by_account.values()
    )


def test_long_reference_chains_resolve_as_rooted_dangling_or_cyclic(spark):
    def make_chain(prefix, first_parent_id, length):
        ids = [f"{prefix}{i}" for i in range(length)]
        return [
            transaction(transaction_id, reference_transaction_id=parent_id)
            for parent_id, transaction_id in pairwise([first_parent_id, *ids])
        ]

    rows = (
        make_chain("r", None, 41)
        + make_chain("d", "absent", 9)
        + make_chain("loop", "loop3", 4)
        + make_chain("tail", "loop0", 6)
    )
    result_df = resolve_chain_roots(
        make_dataframe(spark, "wallet_transactions", numbered(rows))
    )
    rooted = Counter(("ROOTED", "r0", depth) for depth in range(1, 41))
    unrooted = Counter({("DANGLING", None, None): 9, ("CYCLE", None, None): 10})
    assert (
        Counter(
            collect_sorted_rows(
                result_df, "chain_status", "root_transaction_id", "depth"
            )
        )
        == rooted + unrooted
    )
