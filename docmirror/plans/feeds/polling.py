"""Analyze changes missed or delayed by watermark polling, using the change feeds and run log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from docmirror.defaults import RUN_TIME, WATERMARK, SYNC_INTERVAL
from docmirror.functions.times import timestamp_literal, micros_between, duration_micros
from docmirror.functions.values import holds, or_zero
from docmirror.operators.keyed import union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.ticks import TimestampIndex
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS, read_feeds
from docmirror.sources.tables import read_table, read_tables

LOOKBACK_SECONDS = (0, 1, 10, 60, 300, 600, 1800, 3600, 6 * 3600, 24 * 3600)

CHANGE_TIMESTAMP_EXPR = "greatest(updated_at, deleted_at) AS stamp"
RUN_SUCCEEDED = "outcome <=> 'ok'"


class SuccessfulRuns:
    """Ordered index of successful runs. Each watermark (``mark``) is the previous run's start.

    A final row represents the next, pending run, which has a ``mark`` but a null ``started_at``.
    """

    def __init__(self, sync_runs: DataFrame, initial_watermark: datetime):
        run_starts = sync_runs.filter(RUN_SUCCEEDED).groupBy("started_at")
        run_starts = run_starts.agg(F.min("run_id").alias("run_id"))
        self._ticks = TimestampIndex(run_starts, "started_at")
        ranked_runs = self._ticks.rank(run_starts, "started_at", "_slot")
        initial_slot = sync_runs.sparkSession.range(1, numPartitions=1).select(
            "id", timestamp_literal(initial_watermark)
        )
        watermarks = ranked_runs.selectExpr(
            "_slot + 1 AS _slot", "started_at AS mark"
        ).union(initial_slot)
        self._slots = stage(watermarks.join(ranked_runs, "_slot", "left"))

    @property
    def runs(self) -> DataFrame:
        return self._slots.drop("_slot")

    def first_to_see(self, changes: DataFrame) -> DataFrame:
        """Join each change to the first run at or after its commit, possibly the pending run."""
        ranked_changes = self._ticks.rank(changes, "committed_at", "_slot")
        return skew_join(
            ranked_changes, self._slots, "_slot", spread="committed_at"
        ).drop("_slot")


def find_missed_changes(
    order_changes: DataFrame, successful_runs: SuccessfulRuns
) -> DataFrame:
    """Return changes not newer than the watermark of the first run that could read them."""
    changes = order_changes.selectExpr(
        "order_id", *COMMIT_ORDER_COLUMNS, CHANGE_TIMESTAMP_EXPR
    )
    is_captured = holds(expr("stamp > mark"))
    has_started = isnotnull("started_at")
    missed_changes = stage(
        successful_runs.first_to_see(changes)
        .filter(has_started & ~is_captured)
        .distinct()
    )
    commit_position = struct(*COMMIT_ORDER_COLUMNS)
    affected_orders = missed_changes.select("order_id").distinct()
    related_changes = skew_join(
        changes, affected_orders, "order_id", "left_semi", spread="change_id"
    )
    latest_captured = (
        successful_runs.first_to_see(related_changes)
        .filter(has_started & is_captured)
        .groupBy("order_id")
    )
    latest_captured = latest_captured.agg(F.max(commit_position).alias("last_caught"))
    return skew_join(
        missed_changes, latest_captured, "order_id", "left", spread="change_id"
    ).select(
        "change_id",
        "order_id",
        "run_id",
        "mark",
        micros_between(col("stamp"), col("mark")).alias("behind_micros"),
        holds(col("last_caught") > commit_position).alias("healed"),
    )


def late_commit_losses(
    spark: SparkSession, data_dir: str, *, mark: datetime = WATERMARK
) -> DataFrame:
    """Find the order changes that polling misses because they commit late.

    ``behind_micros`` is the lookback a run would have had to exceed to capture the change.
    ``healed`` is true if a later change to the same order was captured.
    """
    changes, sync_runs = read_tables(spark, data_dir, "order_changes", "sync_runs")
    return find_missed_changes(changes, SuccessfulRuns(sync_runs, mark))


def lookback_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = WATERMARK,
    seconds: Sequence[int] = LOOKBACK_SECONDS,
) -> DataFrame:
    """Count the late commits that each lookback window would capture and miss.

    Use this to choose the shortest lookback with acceptable data loss. ``still_lost_unhealed``
    excludes missed changes superseded by a later captured change to the same order.
    """

    def coverage_counts(lookback_seconds: int) -> Column:
        is_captured = holds(
            col("behind_micros") < duration_micros(timedelta(seconds=lookback_seconds))
        )
        return struct(
            lit(lookback_seconds).cast("bigint").alias("lookback_seconds"),
            count_if(is_captured).alias("caught"),
            count_if(~is_captured).alias("still_lost"),
            count_if(~is_captured & ~col("healed")).alias("still_lost_unhealed"),
        )

    missed_changes = late_commit_losses(spark, data_dir, mark=mark)
    return missed_changes.agg(
        array(*map(coverage_counts, seconds)).alias("outcomes")
    ).select(inline("outcomes"))


def sync_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = WATERMARK,
    feeds_from: datetime = RUN_TIME,
    longer_than: timedelta = 2.5 * SYNC_INTERVAL,
) -> DataFrame:
    """List long gaps between successful runs, with their failed run counts and backlog.

    Returns one row per gap exceeding ``longer_than``, with counts of waiting changes and stale
    documents. Both counts are null for a gap that began before ``feeds_from``. An ongoing gap
    is measured up to its latest run or change.
    """
    sync_runs = read_table(spark, data_dir, "sync_runs")
    successful_runs = SuccessfulRuns(sync_runs, mark)
    failed_runs = sync_runs.filter(f"NOT ({RUN_SUCCEEDED})").selectExpr(
        "started_at AS committed_at"
    )
    changes = read_feeds(spark, data_dir).select(
        "feed", *COMMIT_ORDER_COLUMNS, "customer_id"
    )
    by_gap = successful_runs.first_to_see(union_all([changes, failed_runs])).groupBy(
        _gap_key()
    )
    backlog = by_gap.agg(
        F.max("committed_at").alias("latest_at"),
        count_if(isnull("feed")).alias("bad_runs"),
        count_distinct("feed", "change_id").alias("waiting_changes"),
        count_distinct("customer_id").alias("stale_documents"),
    )

    gap_micros = micros_between(col("mark"), coalesce("started_at", "latest_at"))
    is_covered = col("mark") >= timestamp_literal(feeds_from)
    gaps = successful_runs.runs.select("*", _gap_key()).join(backlog, "gap", "left")
    return gaps.filter(gap_micros > duration_micros(longer_than)).select(
        col("run_id").alias("ending_run_id"),
        col("mark").alias("last_good_at"),
        col("started_at").alias("ended_at"),
        gap_micros.alias("gap_micros"),
        or_zero("bad_runs"),
        when(is_covered, or_zero("waiting_changes")).alias("waiting_changes"),
        when(is_covered, or_zero("stale_documents")).alias("stale_documents"),
    )


def _gap_key() -> Column:
    """Wrap ``started_at`` in a struct as a null-safe join key, since an ongoing gap has no end."""
    return struct("started_at").alias("gap")
