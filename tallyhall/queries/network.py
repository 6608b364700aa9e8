"""Payment graph queries.

A payment is a transfer with exactly one valid debit and one equal credit on another account.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.operators.network import (
    communities,
    components,
    influence,
    payments,
    round_trips,
    tracing,
)
from tallyhall.queries._inputs import read_valid_history
from tallyhall.queries._statements import HISTORY_CTES, PAYMENTS_CTES
from tallyhall.sources.tables import read_table
from tallyhall.vocabulary import ABUSE


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.extract_payments(read_valid_history(spark, data_dir))


def counterparty_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow, and the gross flow in each direction, for every pair of counterparties."""
    return payments.compute_net_flows(_read_payments(spark, data_dir))


COUNTERPARTY_NET_FLOWS_SQL = f"""
WITH {HISTORY_CTES}, {PAYMENTS_CTES}
SELECT least(sender, receiver) AS account_a, greatest(sender, receiver) AS account_b, count(*) AS payment_count,
    sum(if(sender < receiver, amount, 0)) AS amount_a_to_b, sum(if(sender > receiver, amount, 0)) AS amount_b_to_a,
    amount_a_to_b - amount_b_to_a AS net_amount
FROM payments GROUP BY 1, 2
"""


def round_trip_transfers(
    spark: SparkSession, data_dir: str, *, within_hours: int = 24
) -> DataFrame:
    """Find payments where funds return to the sender within ``within_hours``, directly or via one intermediary."""
    return round_trips.find_round_trips(_read_payments(spark, data_dir), within_hours)


ROUND_TRIP_TRANSFERS_SQL = f"""
WITH {HISTORY_CTES}, {PAYMENTS_CTES},
two_hops AS (
    SELECT p.*, q.receiver AS reached, q.paid_at AS reached_at
    FROM payments p JOIN payments q ON q.sender = p.receiver AND q.paid_at > p.paid_at),
trips AS (
    SELECT *, true AS is_direct FROM two_hops
    UNION ALL
    SELECT t.* REPLACE (r.receiver AS reached, r.paid_at AS reached_at), false
    FROM two_hops t JOIN payments r ON r.sender = t.reached AND r.receiver = t.sender AND r.paid_at > t.reached_at)
SELECT transfer_id, sender AS sender_account, receiver AS receiver_account, amount,
    count(*) FILTER (is_direct) AS direct_trips, count(*) FILTER (NOT is_direct) AS indirect_trips,
    min(reached_at) AS first_return_at
FROM trips WHERE reached = sender AND reached_at <= paid_at + INTERVAL 24 HOURS GROUP BY ALL
"""


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph, to scope an investigation or a restatement."""
    return components.find_account_components(_read_payments(spark, data_dir))


TRANSFER_COMPONENTS_SQL = f"""
WITH RECURSIVE {HISTORY_CTES}, {PAYMENTS_CTES},
links AS (SELECT DISTINCT unnest([sender, receiver]) AS one, unnest([receiver, sender]) AS other FROM payments),
reach AS (
    SELECT one AS origin, one AS account_id FROM links
    UNION
    SELECT origin, other FROM reach JOIN links ON one = account_id WHERE other > origin)
SELECT account_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY account_id
"""


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, so that they can be audited together."""
    return communities.detect_communities(_read_payments(spark, data_dir))


def transfer_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank on the payment graph, reflecting both direct and indirect inflows."""
    return influence.compute_pagerank(_read_payments(spark, data_dir))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account reachable through time-ordered payments from accounts with an abuse verdict."""
    abusive_accounts = read_table(spark, data_dir, "audit_reviews").filter(
        col("verdict") == ABUSE
    )
    return tracing.find_reachable_accounts(
        _read_payments(spark, data_dir), abusive_accounts
    )


TRACE_FUNDS_SQL = f"""
WITH RECURSIVE {HISTORY_CTES}, {PAYMENTS_CTES},
sources AS (SELECT account_id FROM audit_reviews WHERE verdict = 'ABUSE' AND account_id IS NOT NULL),
trails (transfer_id, receiver, paid_at, hops) USING KEY (transfer_id) AS (
    SELECT transfer_id, receiver, paid_at, 1 FROM payments WHERE sender IN (FROM sources) AND paid_at IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.transfer_id, p.receiver, p.paid_at, hops + 1
    FROM trails t JOIN payments p ON p.sender = t.receiver AND p.paid_at >= t.paid_at
    WHERE p.transfer_id NOT IN (SELECT transfer_id FROM recurring.trails))
SELECT receiver AS account_id, min(paid_at) AS first_reached_at, min(hops) AS min_hops
FROM trails WHERE receiver NOT IN (FROM sources) GROUP BY ALL
"""
