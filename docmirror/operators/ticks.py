"""Rank the rows of a large table against the timestamps in a log, such as run start times."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from docmirror.functions.elements import length
from docmirror.functions.times import epoch_micros, duration_micros
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage

_HOUR_BUCKET_EXPR = f"_at div {duration_micros(timedelta(hours=1))}"


class TimestampIndex:
    """Index of a column's distinct timestamps, grouped into contiguous hourly buckets.

    A lookup joins each row to its hour bucket and scans only the timestamps in that bucket.
    """

    def __init__(self, log: DataFrame, timestamp_col: str):
        timestamps = log.select(epoch_micros(col(timestamp_col)).alias("_at")).dropna()
        buckets = timestamps.groupBy(expr(_HOUR_BUCKET_EXPR).alias("_hour")).agg(
            collect_set("_at").alias("_ticks")
        )
        self._first, self._last = (
            hour or 0 for hour in buckets.select(F.min("_hour"), F.max("_hour")).first()
        )
        hours = log.sparkSession.range(self._first, self._last + 1).toDF("_hour")
        # The unpartitioned window processes one row per hour, regardless of timestamp count.
        bucket_size = length(col("_ticks"))
        preceding_count = F.sum(bucket_size).over(Window.orderBy("_hour")) - bucket_size
        self._hours = stage(
            hours.join(buckets, "_hour", "left").withColumn("_earlier", preceding_count)
        )

    def rank(self, df: DataFrame, timestamp_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the number of indexed timestamps strictly before ``timestamp_col``.

        Rows with a null timestamp get 0.
        """
        hour = expr(
            f"least(greatest({_HOUR_BUCKET_EXPR}, {self._first}), {self._last})"
        )
        bucketed = df.withColumn("_at", epoch_micros(col(timestamp_col))).withColumn(
            "_hour", hour
        )
        rank = col("_earlier") + length(expr("filter(_ticks, tick -> tick < _at)"))
        joined = skew_join(bucketed, self._hours, "_hour", spread="_at")
        return joined.select(*df.columns, rank.alias(output_col))
