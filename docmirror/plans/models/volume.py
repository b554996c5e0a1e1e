"""Forecast the number of order changes per hour.

The forecast is an hour-of-day profile multiplied by a weekday or weekend level. Outliers are
clipped before fitting, and recent days are weighted more heavily so that the level tracks trends.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    hour,
    least,
    lit,
    median,
    when,
)

from docmirror.functions.times import (
    timestamp_literal,
    is_weekend,
    micros_between,
    duration_micros,
)
from docmirror.functions.values import or_zero
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS
from docmirror.sources.tables import read_table

FORECAST_FROM = datetime(2025, 7, 11)

_HALF_LIFE_HOURS = 96
# Pseudocount that smooths the level towards 1, as if this many changes matched the profile exactly.
_PRIOR_CHANGES = 20


def count_hourly_changes(
    order_changes: DataFrame, start: datetime, num_hours: int
) -> DataFrame:
    """Count distinct changes per hour, as ``actual``, for ``num_hours`` hours from ``start``."""
    committed_at = col("committed_at")
    in_range = (committed_at >= timestamp_literal(start)) & (
        committed_at < timestamp_literal(start + timedelta(hours=num_hours))
    )
    counts = (
        order_changes.filter(in_range)
        .select(*COMMIT_ORDER_COLUMNS)
        .distinct()
        .withColumn("elapsed", micros_between(timestamp_literal(start), committed_at))
        .groupBy(expr(f"elapsed div {duration_micros(timedelta(hours=1))} AS id"))
        .agg(count("*").alias("actual"))
    )
    calendar = order_changes.sparkSession.range(num_hours, numPartitions=1)
    hour_start = timestamp_literal(start) + expr("INTERVAL 1 HOUR") * col("id")
    return calendar.join(counts, "id", "left").select(
        col("id").alias("hour_no"), hour_start.alias("hour_start"), or_zero("actual")
    )


def forecast_hourly_changes(hourly_counts: DataFrame, training_hours: int) -> DataFrame:
    """Fit on the first ``training_hours`` rows of ``hourly_counts`` and forecast the rest."""
    hour_of_day_window = Window.partitionBy(hour("hour_start"))
    day_type_window = Window.partitionBy(is_weekend(col("hour_start")))
    is_training = col("hour_no") < training_hours
    training_actual = when(is_training, col("actual"))
    upper_bound = expr("2 * median + 4 * sqrt(median + 1)")
    decay_weight = when(
        is_training, F.pow(0.5, (training_hours - col("hour_no")) / _HALF_LIFE_HOURS)
    )

    def smoothed_weighted_sum(column: str) -> Column:
        weighted_sum = F.sum(decay_weight * col(column)).over(day_type_window)
        return coalesce(weighted_sum, lit(0)) + _PRIOR_CHANGES

    level = smoothed_weighted_sum("clipped") / smoothed_weighted_sum("profile")
    return (
        hourly_counts.withColumn(
            "baseline", avg(training_actual).over(hour_of_day_window)
        )
        .withColumn("median", median(training_actual).over(hour_of_day_window))
        .withColumn("clipped", when(is_training, least("actual", upper_bound)))
        .withColumn("profile", avg("clipped").over(hour_of_day_window))
        .withColumn("predicted", F.round(col("profile") * level, 6))
        .filter(~is_training)
        .select("hour_start", "actual", "baseline", "predicted")
    )


def forecast_change_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = FORECAST_FROM,
    training_days: int = 10,
    forecast_days: int = 3,
) -> DataFrame:
    """Forecast hourly order changes from ``start``, with actuals and an hourly mean baseline.

    Use it to size the sync and choose its interval. Returns one row per hour; ``predicted`` and
    ``baseline`` use only data from before ``start``.
    """
    hourly_counts = count_hourly_changes(
        read_table(spark, data_dir, "order_changes"),
        start - timedelta(days=training_days),
        24 * (training_days + forecast_days),
    )
    return forecast_hourly_changes(hourly_counts, 24 * training_days)
