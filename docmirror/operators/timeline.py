"""Skew-tolerant running aggregates over the ordered rows of each key.

A regular window sorts all rows of a key in one task, which does not scale to hot keys. Rows
with hot keys are range partitioned into evenly sized slices instead. The window is evaluated
per slice, and a small summary table propagates the aggregates across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from docmirror.operators.skew import HotKeys, get_shuffle_partitions
from docmirror.operators.staging import stage

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A per-key aggregate of ``value`` over the rows strictly before, or after, each row."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    after: bool = False


def total(value: Column, after: bool = False) -> RunningAggregate:
    """Define a running sum of ``value``; 0 for an empty window frame."""
    return RunningAggregate(value, F.sum, _add_null_safe, after)


def greatest(value: Column, after: bool = False) -> RunningAggregate:
    """Define a running maximum of ``value``; null if the frame has no values."""
    return RunningAggregate(value, F.max, F.greatest, after)


def least(value: Column, after: bool = False) -> RunningAggregate:
    """Define a running minimum of ``value``; null if the frame has no values."""
    return RunningAggregate(value, F.min, F.least, after)


def nearest(value: Column, after: bool = False) -> RunningAggregate:
    """Define an aggregate that takes the nearest non-null ``value``; null if there is none."""
    return RunningAggregate(value, _last_non_null, coalesce, after)


@dataclass(frozen=True)
class Timeline:
    """Rows prepared for multiple running aggregates that share a key and sort order."""

    _key: str
    _order: tuple[str, ...]
    _ordinary: DataFrame
    _sliced: DataFrame | None
    _placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order_by: Sequence[str], distinct: bool = False
    ) -> "Timeline":
        """Build a timeline per ``key``, sorted by ``order_by``; ``distinct`` deduplicates rows."""
        sliced = None
        if hot_keys := HotKeys.find(df, key):
            hot_rows = df.filter(hot_keys.is_hot)
            df = df.filter(~hot_keys.is_hot)
            partitioned = (
                hot_rows.distinct() if distinct else hot_rows
            ).repartitionByRange(key, *order_by)
            # Range boundaries are sampled, so stage the slices to keep them stable across reads.
            sliced = stage(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))
        # Deduplication and the window functions share a single shuffle by key.
        regular_rows = df.repartition(key).distinct() if distinct else df
        return cls(key, tuple(order_by), regular_rows, sliced)

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._ordinary
        return self._ordinary.unionByName(self._sliced.drop(_SLICE_COLUMN))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns that depend only on the current row."""
        sliced = None if self._sliced is None else self._sliced.withColumns(columns)
        return replace(
            self, _ordinary=self._ordinary.withColumns(columns), _sliced=sliced
        )

    def scan(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column for each running aggregate."""
        regular_rows = self._run(
            self._ordinary, [self._key], aggregates, lambda _: lit(None)
        )
        sliced = None if self._sliced is None else self._run_sliced(aggregates)
        return replace(self, _ordinary=regular_rows, _sliced=sliced, _placed=True)

    def _run(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
        carried: Callable[[str], Column],
    ) -> DataFrame:
        columns = {}
        for name, agg in aggregates.items():
            local = agg.fold(agg.value).over(
                _window_frame(partition_by, self._order, agg.after)
            )
            columns[name] = agg.merge(local, carried(name))
        return df.withColumns(columns)

    def _run_sliced(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        partition_by = (self._key, _SLICE_COLUMN)
        summaries = self._sliced.groupBy(*partition_by).agg(
            *(self._summary(agg).alias(name) for name, agg in aggregates.items())
        )
        cross_slice_aggs = (
            agg.fold(col(name))
            .over(_window_frame([self._key], [_SLICE_COLUMN], agg.after))
            .alias(name)
            for name, agg in aggregates.items()
        )
        carried = summaries.select(
            struct(*partition_by), struct(*cross_slice_aggs)
        ).toDF("_group", "_carried")
        # The broadcast is bounded: neither hot keys nor slices outnumber the shuffle partitions.
        joined = self._sliced.join(
            broadcast(carried), struct(*partition_by) == col("_group")
        )
        if not self._placed:
            # Hash partitioning would put several slices in the same partition.
            joined = joined.repartitionById(
                get_shuffle_partitions(joined.sparkSession), _SLICE_COLUMN
            )
        aggregated = self._run(
            joined, partition_by, aggregates, lambda name: col("_carried")[name]
        )
        return aggregated.drop("_group", "_carried")

    def _summary(self, agg: RunningAggregate) -> Column:
        if agg.fold is not _last_non_null:
            return agg.fold(agg.value)
        sort_key = when(agg.value.isNotNull(), struct(*self._order))
        return (min_by if agg.after else max_by)(agg.value, sort_key)


def _window_frame(
    partition_by: Sequence[str], order_by: Sequence[str], after: bool
) -> WindowSpec:
    direction = desc if after else asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_null_safe(local: Column, carried: Column) -> Column:
    return coalesce(local, lit(0)) + coalesce(carried, lit(0))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
