"""PageRank over the transfer network, weighted by the amounts paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tallyhall.plans.joins import broadcast_if_small, salted_lookup_join
from tallyhall.plans.scratch import materialize, stage
from tallyhall.plans.skew import detect_hot_keys

ITERATIONS_PER_BLOCK = 6


def compute_pagerank(
    payments: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each account's PageRank to within the relative ``tolerance`` of the exact value. Scores sum to 1.

    The update rule is ``weight = 1 + damping * inflow``. Dangling nodes (accounts with no outgoing payments) spread
    their score evenly, which scales all weights equally, so the final normalisation accounts for them.

    Convergence check: if a block of iterations changes no weight by more than a fraction of its value after the
    first block, all later blocks combined cannot change it by more than that fraction of its limit.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance above 0."
        )
    transitions = stage(_compute_transition_weights(payments))
    edges = broadcast_if_small(transitions, transitions.count())
    hot_keys = detect_hot_keys(transitions, "sender")
    next_weight = (1 + damping * F.sum(col("weight") * col("share"))).alias("weight")
    max_delta_expr = F.max((col("weight") - col("previous")) / col("first_block"))

    def run_iterations(weights: DataFrame, num_iterations: int) -> DataFrame:
        for _ in range(num_iterations):
            inflow = salted_lookup_join(
                edges,
                weights.toDF("sender", "weight"),
                hot_keys,
                "inner",
                row_id="account_id",
            )
            weights = inflow.groupBy("account_id").agg(next_weight)
        return weights

    initial_weights = transitions.filter(col("sender") == col("account_id")).select(
        "account_id", lit(1.0)
    )
    state = stage(
        run_iterations(initial_weights, ITERATIONS_PER_BLOCK - 1).withColumn(
            "first_block", col("weight")
        )
    )
    while True:
        weights = run_iterations(
            state.select("account_id", "weight"), ITERATIONS_PER_BLOCK
        )
        previous = state.select(
            "account_id", "first_block", col("weight").alias("previous")
        )
        state = stage(weights.join(previous, "account_id"))
        max_delta, total_weight = state.agg(max_delta_expr, F.sum("weight")).first()
        if max_delta is None or max_delta <= tolerance / (1 + tolerance):
            return state.select(
                "account_id", (col("weight") / lit(total_weight)).alias("score")
            )


def _compute_transition_weights(payments: DataFrame) -> DataFrame:
    """Compute the ``share`` of each ``sender``'s total outflow that went to ``account_id``.

    Every account also gets a zero-weight self-loop, which keeps it in the iteration if it has no incoming payments.
    """
    flows = materialize(
        payments.groupBy("sender", "receiver").agg(
            F.sum("amount").cast("double").alias("paid")
        )
    )
    sender_totals = flows.groupBy("sender").agg(F.sum("paid").alias("spent"))
    with_totals = salted_lookup_join(
        flows, sender_totals, detect_hot_keys(flows, "sender"), row_id="receiver"
    )
    shares = with_totals.select("sender", "receiver", col("paid") / col("spent"))
    accounts = flows.select(
        explode(array("sender", "receiver")).alias("account")
    ).distinct()
    return shares.toDF("sender", "account_id", "share").union(
        accounts.select("account", "account", lit(0.0))
    )
