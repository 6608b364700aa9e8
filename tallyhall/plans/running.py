"""Running sums, minima and maxima over ordered groups of any size.

A window function sorts each group in one task, which adaptive query execution cannot split. `accumulate`
uses a plain window for regular groups. Hot groups are range-partitioned into consecutive slices;
each slice is aggregated independently and then merged with the carry-over from the preceding slices.
Which groups are treated as hot affects the query plan but never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from tallyhall.plans.joins import lookup_join
from tallyhall.plans.scratch import materialize
from tallyhall.plans.skew import detect_hot_keys, get_hot_key_threshold

Order = Sequence[Column | str]


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` from a group's first row to ``frame_end``; ``merge`` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int


def running_sum(value: Column | str) -> WindowAggregate:
    """Sum up to and including the current row. The result is null until the first non-null value."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.currentRow)


def running_count(condition: Column | None = None) -> WindowAggregate:
    """Count rows up to and including the current row, optionally only those matching ``condition``."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_min(value: Column | str) -> WindowAggregate:
    """Take the minimum up to and including the current row."""
    return WindowAggregate(value, F.min, least, Window.currentRow)


def running_max(value: Column | str) -> WindowAggregate:
    """Take the maximum up to and including the current row."""
    return WindowAggregate(value, F.max, greatest, Window.currentRow)


def preceding_min(value: Column | str) -> WindowAggregate:
    """Take the minimum over all preceding rows."""
    return WindowAggregate(value, F.min, least, -1)


def preceding_max(value: Column | str) -> WindowAggregate:
    """Take the maximum over all preceding rows. Equivalent to ``lag`` on a struct that starts with the sort columns."""
    return WindowAggregate(value, F.max, greatest, -1)


def group_sum(value: Column | str) -> WindowAggregate:
    """Sum over the current row's entire group."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowGroups:
    """Window operations for groups that each fit in one task. Any number of operations share a single shuffle."""

    keys: Sequence[str]

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys, so the shuffle happens before a step that explodes the rows."""
        return df.repartition(*self.keys)

    def accumulate(
        self, df: DataFrame, order_by: Order, **measures: WindowAggregate
    ) -> DataFrame:
        """Add one column per measure, computed over each group sorted by ``order_by``."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)

        def apply_window(measure: WindowAggregate) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, measure.frame_end)
            return measure.aggregate(measure.value).over(frame)

        return df.withColumns(
            {name: apply_window(measure) for name, measure in measures.items()}
        )

    def attach(self, df: DataFrame, output_col: str, aggregate: Column) -> DataFrame:
        """Add ``aggregate``, computed over each row's entire group, as ``output_col``."""
        return df.withColumn(output_col, aggregate.over(Window.partitionBy(*self.keys)))


class SkewedWindowGroups(WindowGroups):
    """Window operations for groups of any size.

    Expects no more groups than shuffle partitions, which bounds the broadcast size.
    """

    def gather(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, so hot groups stay distributed across partitions."""
        return df

    def accumulate(
        self, df: DataFrame, order_by: Order, **measures: WindowAggregate
    ) -> DataFrame:
        """See `WindowGroups.accumulate`. Rows that tie on ``order_by`` stay in the same slice."""
        slice_keys = ["_slice", *self.keys]
        # Range boundaries are resampled in every plan, so materialize the slices before reading them twice.
        range_partitioned = df.repartitionByRange(*self.keys, *order_by)
        sliced = materialize(
            range_partitioned.withColumn("_slice", spark_partition_id())
        )

        # Running measures need a carry-over from the preceding slices. Whole-group measures aggregate all slices.
        running_measures = {
            name: m for name, m in measures.items() if m.frame_end <= Window.currentRow
        }
        carry_measures = {
            f"_before_{name}": replace(m, value=name, frame_end=-1)
            for name, m in running_measures.items()
        }
        group_measures = {
            name: replace(m, value=name)
            for name, m in measures.items()
            if name not in running_measures
        }
        subtotals = sliced.groupBy(*slice_keys).agg(
            *[m.aggregate(m.value).alias(name) for name, m in measures.items()]
        )
        # Ranges do not overlap, so there are fewer subtotal rows than slices plus groups, regardless of input size.
        carry_overs = (
            WindowGroups(self.keys)
            .accumulate(
                subtotals.coalesce(1), ["_slice"], **carry_measures, **group_measures
            )
            .drop(*running_measures)
        )

        partitioned_by_slice = sliced.repartitionById(
            max(sliced.rdd.getNumPartitions(), 1), "_slice"
        )
        partials = WindowGroups(slice_keys).accumulate(
            partitioned_by_slice, order_by, **running_measures
        )
        merged_cols = {
            name: m.merge(col(name), col(f"_before_{name}"))
            for name, m in running_measures.items()
        }
        merged = lookup_join(
            partials.drop(*group_measures),
            broadcast(carry_overs),
            slice_keys,
            match_nulls=True,
        ).withColumns(merged_cols)
        return merged.drop("_slice", *carry_measures)

    def attach(self, df: DataFrame, output_col: str, aggregate: Column) -> DataFrame:
        """See `WindowGroups.attach`."""
        df = materialize(df)
        group_aggregates = df.groupBy(*self.keys).agg(aggregate.alias(output_col))
        return lookup_join(df, broadcast(group_aggregates), self.keys, match_nulls=True)


def accumulate(
    df: DataFrame, keys: Sequence[str], order_by: Order, **measures: WindowAggregate
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by``, which must have no ties."""
    return per_group(
        df, keys, lambda subset, groups: groups.accumulate(subset, order_by, **measures)
    )


def per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, WindowGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to the regular and hot groups of ``keys``, each with its own window strategy."""
    df = materialize(df)
    hot_keys = detect_hot_keys(df, *keys)
    if not hot_keys:
        return transform(df, WindowGroups(keys))
    is_hot = hot_keys.matches()
    return transform(df.filter(~is_hot), WindowGroups(keys)).unionByName(
        transform(df.filter(is_hot), SkewedWindowGroups(keys))
    )


def single_group(spark: SparkSession, row_count: int | None = None) -> WindowGroups:
    """Return a single global group, treated as hot unless ``row_count`` is given and below the hot key threshold."""
    return (
        WindowGroups([])
        if row_count is not None and row_count < get_hot_key_threshold(spark, row_count)
        else SkewedWindowGroups([])
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
