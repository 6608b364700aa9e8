"""Machine learning queries that fit models to the typed transaction history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators.learning import abuse, anomalies, forecast, segments
from tallyhall.queries._inputs import read_valid_history
from tallyhall.sources.tables import read_table


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by wallet usage."""
    return segments.segment_accounts(read_valid_history(spark, data_dir))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = date(2024, 3, 18),
    horizon_days: int = 14
) -> DataFrame:
    """Forecast daily transaction counts per type starting at ``first_date``, alongside the actual counts."""
    return forecast.forecast_counts(
        read_valid_history(spark, data_dir), first_date, horizon_days
    )


def account_abuse_scores(
    spark: SparkSession, data_dir: str, *, test_from: datetime = datetime(2024, 4, 20)
) -> DataFrame:
    """Train an abuse classifier on ledger activity, with audit verdicts as labels, and score every account."""
    return abuse.score_accounts(
        read_valid_history(spark, data_dir),
        read_table(spark, data_dir, "audit_reviews"),
        test_from,
    )


def transaction_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries for audit by how anomalous their amount, timing and counterparty are for the account."""
    return anomalies.rank_anomalies(read_valid_history(spark, data_dir))
