"""Detect anomalous sync intervals before their changes reach the target collection.

An interval spans two consecutive successful runs and holds the changes the later one would write.
Time after the last successful run is *pending*, and is split as if runs had continued on schedule.
The baseline change count for each hour of the day is a median across days, and the baseline
deletion and slow-commit rates are medians of the daily rates, so that an incident does not skew
them. Each count gets a z-score against its expected value. Bursty changes have higher variance
than independent ones, so the scale of the scores is also calibrated from the data.
"""

from datetime import datetime, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    median,
    percentile,
    sequence,
    sqrt,
)

from docmirror.defaults import RUN_TIME, SYNC_INTERVAL
from docmirror.functions.times import (
    epoch_micros,
    timestamp_literal,
    interval_literal,
    micros_between,
    duration_micros,
)
from docmirror.functions.values import all_matching_labels, or_zero
from docmirror.operators.staging import stage
from docmirror.plans.feeds.polling import RUN_SUCCEEDED, SuccessfulRuns
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS, commit_lag, read_feeds
from docmirror.sources.tables import read_table

_MICROS_PER_HOUR = duration_micros(timedelta(hours=1))
_COUNT_COLUMNS = ("changes", "deletions", "slow_commits")
# Normal day-to-day variation, as a fraction of the expected count.
_BASELINE_VARIATION = 0.25
# Fraction of intervals assumed not to be anomalous.
_BASELINE_QUANTILE = 0.95


def with_planned_runs(
    sync_runs: DataFrame, feeds: DataFrame, since: datetime
) -> DataFrame:
    """Append planned runs (null ``run_id``) around each commit after the last successful run."""
    (last_success_at,) = (
        sync_runs.filter(RUN_SUCCEEDED).select(F.max("started_at")).first()
    )
    origin = timestamp_literal(last_success_at or since)
    pending_changes = (
        feeds.filter(col("committed_at") > origin) if last_success_at else feeds
    )
    step = ceil(
        micros_between(origin, col("committed_at")) / duration_micros(SYNC_INTERVAL)
    )
    steps = pending_changes.select(
        explode(array(step - 1, step)).alias("step")
    ).distinct()
    planned_start = origin + interval_literal(SYNC_INTERVAL) * greatest("step", lit(1))
    planned_runs = steps.select(
        planned_start.alias("started_at"), lit("ok").alias("outcome")
    )
    return stage(sync_runs.unionByName(planned_runs, allowMissingColumns=True))


def score_intervals(
    feeds: DataFrame,
    successful_runs: SuccessfulRuns,
    lag_threshold: timedelta,
    score_threshold: float,
) -> DataFrame:
    """Return one row per interval with its counts, anomaly scores and any ``reasons`` to pause."""
    changes = feeds.select(
        "feed", *COMMIT_ORDER_COLUMNS, "deleted_at", commit_lag()
    ).distinct()
    hourly_counts = stage(
        successful_runs.first_to_see(changes)
        .groupBy("started_at", _hour_number("committed_at").alias("hour"))
        .agg(
            count("*").alias("changes"),
            count("deleted_at").alias("deletions"),
            count_if(col("lag_micros") > duration_micros(lag_threshold)).alias(
                "slow_commits"
            ),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    daily_counts = hourly_counts.groupBy(expr("floor(hour / 24)")).agg(*sum_exprs)
    deletion_rate, slow_commit_rate = daily_counts.selectExpr(
        "coalesce(median(deletions / changes), 0)",
        "coalesce(median(slow_commits / changes), 0)",
    ).first()

    runs = successful_runs.runs.filter("started_at IS NOT NULL")
    intervals = stage(
        runs.join(_expected_changes(runs, hourly_counts), "started_at", "left")
        .join(hourly_counts.groupBy("started_at").agg(*sum_exprs), "started_at", "left")
        .select(
            "run_id",
            isnull("run_id").alias("pending"),
            col("mark").alias("window_start"),
            col("started_at").alias("window_end"),
            *map(or_zero, _COUNT_COLUMNS),
            expr("round(coalesce(expected_changes, 0), 3) AS expected_changes"),
        )
    )
    scores = _calibrate_scores(
        intervals,
        volume=_z_score(col("changes"), col("expected_changes")),
        deletion=_z_score(col("deletions"), col("changes") * deletion_rate),
        lag=_z_score(col("slow_commits"), col("changes") * slow_commit_rate),
    )
    reasons = all_matching_labels(
        **{name: score > score_threshold for name, score in scores.items()}
    )
    return intervals.select(
        "*",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        (array_size(reasons) > 0).alias("unusual"),
        array_join(reasons, ",").alias("reasons"),
    )


def flag_unusual_sync_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RUN_TIME,
    slow: timedelta = timedelta(minutes=1),
    threshold: float = 4.0,
) -> DataFrame:
    """Flag sync intervals with unusually many changes, deletions or slow commits.

    A volume spike or mass deletion is often a mistake that should not be replicated. Returns every
    interval after ``since`` with three scores; it is ``unusual`` if any exceeds ``threshold``. A
    commit is slow if it lags its change timestamp by more than ``slow``. Intervals that are
    ``pending`` have not been written yet, so there is still time to pause the sync.
    """
    feeds = read_feeds(spark, data_dir)
    runs = with_planned_runs(read_table(spark, data_dir, "sync_runs"), feeds, since)
    return score_intervals(feeds, SuccessfulRuns(runs, since), slow, threshold)


def _hour_number(timestamp_col: str) -> Column:
    return floor(epoch_micros(col(timestamp_col)) / _MICROS_PER_HOUR)


def _expected_changes(runs: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    """Estimate each interval's change count by prorating the baselines of the hours it overlaps."""
    interval_hours = runs.filter("mark < started_at").select(
        "started_at",
        epoch_micros(col("mark")).alias("opens"),
        epoch_micros(col("started_at")).alias("closes"),
        explode(sequence(_hour_number("mark"), _hour_number("started_at"))).alias(
            "hour"
        ),
    )
    overlap_expr = f"least(closes, (hour + 1) * {_MICROS_PER_HOUR}) - greatest(opens, hour * {_MICROS_PER_HOUR})"
    overlaps = interval_hours.selectExpr(
        "started_at",
        "hour",
        "pmod(hour, 24) AS hour_of_day",
        f"({overlap_expr}) / {_MICROS_PER_HOUR} AS share",
    )
    by_hour = overlaps.join(hourly_counts, ["started_at", "hour"], "left").groupBy(
        "hour_of_day", "hour"
    )
    hourly_rates = by_hour.agg(
        expr("try_divide(coalesce(sum(changes), 0), sum(share)) AS rate")
    )
    baseline_rates = hourly_rates.groupBy("hour_of_day").agg(
        median("rate").alias("rate")
    )
    by_interval = overlaps.join(baseline_rates, "hour_of_day").groupBy("started_at")
    return by_interval.agg(expr("sum(share * rate) AS expected_changes"))


def _z_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of ``observed``, allowing for Poisson noise and day-to-day variation."""
    variance = 1 + expected + F.pow(expected * _BASELINE_VARIATION, 2)
    return (observed - expected) / sqrt(variance)


def _calibrate_scores(intervals: DataFrame, **scores: Column) -> dict[str, Column]:
    """Scale each score down so its baseline quantile does not exceed that of a standard normal."""
    normal_quantile = NormalDist().inv_cdf(_BASELINE_QUANTILE)
    observed_quantiles = (
        percentile(score, _BASELINE_QUANTILE) for score in scores.values()
    )
    scales = intervals.select(
        *(
            greatest(quantile / normal_quantile, lit(1))
            for quantile in observed_quantiles
        )
    )
    return {
        name: F.round(scores[name] / scale, 3)
        for name, scale in zip(scores, scales.first())
    }
