"""Approximate feed statistics using bounded-size sketches, built per task and merged by Spark."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
)

from docmirror.defaults import WATERMARK
from docmirror.operators.bloom import KeyFilter
from docmirror.operators.changes import get_affected_customers
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import select_document_headers
from docmirror.sources.collection import read_documents
from docmirror.sources.feeds import commit_lag, read_feeds
from docmirror.sources.store import Store
from docmirror.sources.tables import read_tables

# 2**14 HyperLogLog registers: at most 16 KiB per day, with a standard error below 1%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 95, 99)


def approx_touched_documents(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct changed documents per day and trailing week from daily HLL sketches.

    This is how many documents a daily or weekly sync would write. The sketches are saved and can
    be merged for any other date range without rereading the feeds.
    """
    deliveries = read_feeds(spark, data_dir).filter("customer_id IS NOT NULL")
    sketches = deliveries.groupBy(expr("date(committed_at) AS day")).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"),
    )
    daily_sketches = Store(spark, target).save("daily_sketches", sketches)
    trailing_weeks = daily_sketches.selectExpr(
        "day", "sketch", "explode(sequence(0, 6)) AS ahead"
    )
    trailing_weeks = trailing_weeks.groupBy(date_add("day", "ahead").alias("day")).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("documents_7d")
    )
    return daily_sketches.join(trailing_weeks, "day").select(
        "day",
        "deliveries",
        hll_sketch_estimate("sketch").alias("documents"),
        "documents_7d",
    )


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag from change timestamp to commit, to size a lookback.

    Returns one row per feed and commit day with the exact change count and maximum lag.
    Each percentile is an observed lag with a relative rank error of at most 1 / 10,000.
    """
    timestamped_changes = read_feeds(spark, data_dir).filter("updated_at IS NOT NULL")
    lags = timestamped_changes.select(
        "feed", "change_id", expr("date(committed_at) AS day"), commit_lag()
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    daily_stats = (
        lags.distinct()
        .groupBy("feed", "day")
        .agg(
            count("*").alias("changes"),
            F.max("lag_micros").alias("max_micros"),
            percentile_approx("lag_micros", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{i}] AS p{percentile}_micros"
        for i, percentile in enumerate(_PERCENTILES)
    )
    return daily_stats.selectExpr(
        "feed", "day", "changes", "max_micros", *quantile_exprs
    )


def approx_hot_customers(
    spark: SparkSession, data_dir: str, *, share: float = 0.004
) -> DataFrame:
    """Find customers with at least ``share`` of all deliveries, without grouping by every customer.

    A frequent-items sketch with ``2 / share`` counters finds candidates with no false negatives.
    A second scan counts each candidate exactly and puts all other customers in one group.
    """
    deliveries = read_feeds(spark, data_dir).select("customer_id").dropna()
    (candidates,) = deliveries.stat.freqItems(["customer_id"], share / 2).first()
    candidate_id = when(col("customer_id").isin(candidates), col("customer_id"))
    counts = deliveries.groupBy(candidate_id.alias("customer_id")).count()
    summary = counts.selectExpr(
        "collect_list((customer_id, count AS deliveries)) AS counts",
        "sum(count) AS total",
    )
    return summary.selectExpr("inline(counts)", "total").filter(
        isnotnull("customer_id") & (col("deliveries") >= share * col("total"))
    )


def approx_changed_key_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    target: str | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Save a Bloom filter of a run's affected customers and select the documents it may rewrite.

    The filter takes under two bytes per customer, so it is cheap to share with other jobs. Returns
    all affected documents, plus false positives at a rate of about 0.5%.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    affected_ids = stage(get_affected_customers(customers, orders, mark).select("id"))
    store = Store(spark, target)
    KeyFilter.build(affected_ids, "id").save(store)

    bloom_filter = KeyFilter.load(store)
    documents = select_document_headers(read_documents(spark, data_dir, collection))
    return bloom_filter.admit(documents, "_id").selectExpr(
        "_id AS customer_id", "synced_at", f"{bloom_filter.size_bytes}L AS filter_bytes"
    )
