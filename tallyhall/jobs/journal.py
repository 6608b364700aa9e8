"""Incremental updates to the append-only journal table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhall.functions.times import epoch_micros, from_epoch_micros
from tallyhall.operators.ledger import build_journal
from tallyhall.plans.membership import KeySet
from tallyhall.sources.warehouse import Warehouse
from tallyhall.vocabulary import BLOCKED_IDS

JOURNAL = "journal"
WATERMARK_TABLE = "journal_last_load"


def append_to_journal(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    blocked_ids: Collection[str] = BLOCKED_IDS,
) -> None:
    """Append postings for loads after the journal's watermark, replaying only the transaction ids in those loads.

    ``transactions_df`` must contain the full history, and every load in it must be complete.
    """
    with warehouse.commit() as commit:
        watermark_micros = commit.marks.get(WATERMARK_TABLE)
        watermark = from_epoch_micros(lit(watermark_micros))
        new_df = (
            transactions_df
            if watermark_micros is None
            else transactions_df.filter(col("loaded_at") > watermark)
        )
        new_watermark_micros = new_df.agg(epoch_micros(F.max("loaded_at"))).first()[0]
        if new_watermark_micros is None:
            commit.create(JOURNAL, build_journal(transactions_df).schema)
            return
        if watermark_micros is None:
            postings_df = build_journal(transactions_df, blocked_ids)
        else:
            affected_df = KeySet(new_df, "transaction_id").thin(transactions_df)
            postings_df = build_journal(affected_df, blocked_ids).filter(
                col("posted_at") > watermark
            )
        commit.append(JOURNAL, postings_df)
        commit.marks[WATERMARK_TABLE] = new_watermark_micros
