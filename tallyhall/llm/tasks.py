"""Helpers for running numpy code inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.llm.arrays import sizes_to_offsets, run_offsets
from tallyhall.plans.shipping import ship_package
from tallyhall.session import get_shuffle_partitions

# Target number of text bytes that a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 2 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_CONFIG_KEY = "parquet.hadoop.vectored.io.enabled"


def map_partitions(
    rows: DataFrame, work: Callable[..., Iterable[Sequence]], schema: str, *shared
) -> DataFrame:
    """Apply ``work(batches, *shared)`` to each partition. It yields zero or more column sequences matching ``schema``.

    ``shared`` is broadcast, so it must be of bounded size. Workers cache their copy across tasks.
    Pass an argument as a `Broadcast` to reuse it across calls without resending it; ``work`` receives its value.
    """
    spark = rows.sparkSession
    _prepare_session(spark)
    arrow_schema = spark_to_arrow_schema(schema)
    broadcasts = {i: arg for i, arg in enumerate(shared) if isinstance(arg, Broadcast)}
    other_args = spark.sparkContext.broadcast(
        [None if i in broadcasts else arg for i, arg in enumerate(shared)]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        values = [
            broadcasts[i].value if i in broadcasts else arg
            for i, arg in enumerate(other_args.value)
        ]
        for columns in work(batches, *values):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    documents: DataFrame,
    work: Callable[..., Sequence],
    schema: str,
    *shared,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns followed by the ``schema`` columns computed by ``work(texts, *shared)``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch], *args
    ) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            yield *(batch[name] for name in keep), *work(batch["text"], *args)

    keep_ddl = [f"`{name}` {dtype}" for name, dtype in documents.select(*keep).dtypes]
    return map_partitions(
        documents.select(*dict.fromkeys([*keep, "text"])),
        process_partition,
        ", ".join([*keep_ddl, schema]),
        *shared,
    )


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Sequence],
    schema: str,
    number: Column | None = None,
) -> DataFrame:
    """Apply ``work`` to each group, which must be of bounded size. It returns columns matching ``schema``.

    The partitioning is fixed because adaptive query execution would coalesce groups that are small in bytes but slow
    to compute. Groups with a sequential ``number`` are assigned round-robin, which balances better than hashing keys.
    """
    spark = rows.sparkSession
    _prepare_session(spark)
    arrow_schema = spark_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        _use_system_allocator()
        return pa.Table.from_arrays(list(work(group)), schema=arrow_schema)

    num_partitions = get_shuffle_partitions(spark)
    assigned_df = rows.withColumn(
        "_task",
        pmod(F.hash(*keys) if number is None else number, lit(num_partitions)).cast(
            "int"
        ),
    )
    return (
        assigned_df.repartitionById(num_partitions, "_task")
        .groupBy("_task", *keys)
        .applyInArrow(process_group, schema)
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of ``text`` each."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_memory_defaults(spark: SparkSession) -> None:
    """Apply defaults that limit off-heap memory growth, without overriding values already set on the session.

    Arrow batches are kept small because several copies of each are held in memory. Vectored Parquet reads are disabled:
    on a mounted file system, every thread that has served one retains a buffer as large as the column chunk.
    """
    for name, value in {
        BATCH_BYTES_CONFIG_KEY: 2 * SLICE_BYTES,
        VECTORED_READS_CONFIG_KEY: "false",
    }.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)
    _use_system_allocator()
    pa.system_memory_pool().release_unused()


def _use_system_allocator() -> None:
    """Switch Arrow to the system allocator.

    The default allocator retains freed memory even when asked to release it, and numpy cannot reuse that memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())


def _prepare_session(spark: SparkSession) -> None:
    ship_package(spark)
    apply_memory_defaults(spark)
