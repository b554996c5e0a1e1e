"""Compute the extraction volume of each logged run.

A row image can count towards any number of runs, so runs and images are never joined directly.
Instead, timestamps are mapped to two ranks: ``start`` among run start times and ``reach`` among
run watermarks. A run extracts images where image.start <= run.start and image.reach > run.reach.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from docmirror.functions.json_text import parse_object
from docmirror.functions.times import parse_iso
from docmirror.functions.values import or_zero
from docmirror.operators.keyed import union_all
from docmirror.operators.staging import stage
from docmirror.operators.ticks import TimestampIndex
from docmirror.plans.feeds.polling import CHANGE_TIMESTAMP_EXPR
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS
from docmirror.sources.state import WATERMARK_KEY
from docmirror.sources.tables import read_tables

_MEASURES = ("images", "orders", "customers")


def resolve_watermarks(sync_runs: DataFrame) -> DataFrame:
    """Parse each run's watermark from its state JSON, defaulting to midnight on its start date."""
    saved_watermark = parse_iso(parse_object(col("state_text"))[WATERMARK_KEY])
    return sync_runs.withColumn("saved", saved_watermark).selectExpr(
        "run_id",
        "started_at",
        "coalesce(saved, CAST(date(started_at) AS timestamp_ntz)) AS mark",
        "saved IS NULL AS used_default",
    )


def compute_extraction_volumes(
    sync_runs: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Count, per run, the row images committed by its start and timestamped after its watermark."""
    runs = stage(resolve_watermarks(sync_runs))
    start_index = TimestampIndex(runs, "started_at")
    watermark_index = TimestampIndex(runs, "mark")

    def with_ranks(df: DataFrame, start_col: str, reach_col: str) -> DataFrame:
        return watermark_index.rank(
            start_index.rank(df, start_col, "start"), reach_col, "reach"
        )

    images = order_changes.selectExpr(
        *COMMIT_ORDER_COLUMNS, "order_id", "customer_id", CHANGE_TIMESTAMP_EXPR
    ).distinct()
    images = stage(
        with_ranks(images, "committed_at", "stamp").drop(*COMMIT_ORDER_COLUMNS, "stamp")
    )
    weights = union_all(
        [
            images.selectExpr("start", "reach", "1 AS images"),
            _distinct_count_weights(images, "order_id", "orders"),
            _distinct_count_weights(images, "customer_id", "customers"),
        ]
    )
    volumes = _sum_weights(
        with_ranks(runs, "started_at", "mark"), weights, runs.count().bit_length()
    )
    return runs.join(volumes, "run_id", "left").select(
        "run_id", "mark", "used_default", *map(or_zero, _MEASURES)
    )


def run_extraction_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's watermark and count the row images, orders and customers it had to read.

    After a failure or a corrupt state file, a run reads much more than usual. ``used_default``
    flags the runs that fell back to midnight.
    """
    return compute_extraction_volumes(
        *read_tables(spark, data_dir, "sync_runs", "order_changes")
    )


def _distinct_count_weights(images: DataFrame, key_col: str, measure: str) -> DataFrame:
    """Return weighted points that sum to one per distinct key in each run that extracts it.

    An image contributes only if its ``reach`` exceeds the previous maximum for its key. It emits
    +1 at its own ``reach`` and -1 at that maximum. A key's window has at most one row per run.
    """
    max_ranks = images.filter(col(key_col).isNotNull()).groupBy(key_col, "start")
    max_ranks = max_ranks.agg(F.max("reach").alias("own"))
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_ranks = max_ranks.withColumn(
        "earlier", coalesce(F.max("own").over(preceding_window), lit(0))
    )
    return max_ranks.filter("own > earlier").selectExpr(
        "start", f"stack(2, own, 1, earlier, -1) AS (reach, {measure})"
    )


def _sum_weights(runs: DataFrame, weights: DataFrame, num_bits: int) -> DataFrame:
    """Sum, per run, the weights where start <= run.start and reach > run.reach.

    One ``reach`` exceeds another if, at exactly one bit, it has a 1 where the other has a 0
    and all higher bits match. Each such prefix is a ``node`` with a running sum by ``start``.
    Its window partition holds at most two rows per run, regardless of feed size.
    """

    def explode_bit_prefixes(df: DataFrame, bit_value: int) -> DataFrame:
        df = df.withColumn("bit", expr(f"explode(sequence(0, {num_bits}))"))
        df = df.filter(f"getbit(reach, bit) = {bit_value}")
        return df.withColumn("node", expr("shiftright(reach, bit + 1)"))

    sum_exprs = [F.sum(name).alias(name) for name in _MEASURES]
    points = explode_bit_prefixes(weights.groupBy("start", "reach").agg(*sum_exprs), 1)
    points = points.groupBy("bit", "node", "start").agg(*sum_exprs)
    points_and_runs = union_all(
        [points, explode_bit_prefixes(runs, 0).select("bit", "node", "start", "run_id")]
    )
    cumulative_window = Window.partitionBy("bit", "node").orderBy("start")
    totals = points_and_runs.select(
        "run_id",
        *(F.sum(name).over(cumulative_window).alias(name) for name in _MEASURES),
    )
    return totals.filter("run_id IS NOT NULL").groupBy("run_id").agg(*sum_exprs)
