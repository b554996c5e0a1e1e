"""Jobs that split a large incremental load into independently retryable batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, greatest, least

from docmirror.defaults import BATCH_SIZE, RUN_TIME, WATERMARK
from docmirror.functions.times import timestamp_literal
from docmirror.functions.values import or_zero
from docmirror.operators.changes import get_affected_customers, filter_shop_by_customers
from docmirror.operators.keyed import union_all
from docmirror.operators.nesting import build_documents
from docmirror.operators.numbering import numbered
from docmirror.operators.unnesting import compute_document_sizes
from docmirror.schemas import TIME_COLUMNS
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop, read_tables


def build_batched_documents(
    shop: Shop, clock: datetime, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build documents from ``shop`` and assign consecutive ``batch_no`` values in id order."""
    ranks = numbered(shop.customers.selectExpr("id AS _id"), "rank", ["_id"], start=0)
    batches = ranks.selectExpr("_id", f"rank div {batch_size} + 1 AS batch_no")
    return build_documents(shop, clock, extra_fields=batches)


def batch_write_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split a run's documents into bulk requests with disjoint id ranges and summarize each.

    A writer can retry each request independently. Documents are saved to the ``requests``
    table with their ``batch_no``; only the last batch may be smaller than ``batch_size``.
    """
    shop = read_shop(spark, data_dir)
    shop_to_sync = filter_shop_by_customers(
        shop, get_affected_customers(shop.customers, shop.orders, mark)
    )
    requests = Store(spark, target).save(
        "requests", build_batched_documents(shop_to_sync, clock, batch_size)
    )
    sizes = compute_document_sizes(requests, "batch_no")
    return sizes.groupBy("batch_no").agg(
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
        count("*").alias("documents"),
        F.sum("order_count").alias("orders"),
        F.sum("line_count").alias("lines"),
        F.max("order_count").alias("largest_document"),
    )


def build_daily_windows(
    spark: SparkSession, mark: datetime, clock: datetime
) -> DataFrame:
    """Split the interval ``(mark, clock]`` at each midnight into end-inclusive windows."""
    last_day = (clock - timedelta(microseconds=1)).date()
    num_windows = (last_day - mark.date()).days + 1 if clock > mark else 0
    day = date_add(timestamp_literal(mark).cast("date"), col("id").cast("int"))
    return spark.range(num_windows, numPartitions=1).select(
        day.alias("window_day"),
        greatest(day.cast("timestamp_ntz"), timestamp_literal(mark)).alias(
            "window_start"
        ),
        least(date_add(day, 1).cast("timestamp_ntz"), timestamp_literal(clock)).alias(
            "window_end"
        ),
    )


def with_window_day(df: DataFrame, *time_columns: str) -> DataFrame:
    """Add ``changed_at`` (the latest of ``time_columns``) and the ``window_day`` it falls in."""
    with_changed_at = df.withColumn("changed_at", greatest(*time_columns))
    return with_changed_at.withColumn(
        "window_day", expr("date(changed_at - INTERVAL 1 MICROSECOND)")
    )


def backfill_daily_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill changed rows after an outage, writing one partition per day.

    A rerun overwrites only the rows in its own time range, even if that range starts or ends
    partway through a day. Returns the row counts for each window.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    windows = build_daily_windows(spark, mark, clock)
    days = windows.select("window_day")
    in_range = (col("changed_at") > timestamp_literal(mark)) & (
        col("changed_at") <= timestamp_literal(clock)
    )
    changes = {
        "customers": with_window_day(customers, *TIME_COLUMNS),
        "orders": with_window_day(orders, "updated_at", "deleted_at"),
    }
    with Store(spark, target).transaction() as tx:
        for table in filter(tx.has, changes):
            tx.replace(table, days, tx.read(table, near=days).filter(~in_range))
        for table, df in changes.items():
            tx.append(table, df.filter(in_range), key="window_day")

    written = {table: tx.read(table, near=days).filter(in_range) for table in changes}
    order_customers = (
        written["orders"].selectExpr("window_day", "customer_id AS id").distinct()
    )
    affected_customers = union_all(
        [written["customers"], order_customers.join(customers, "id", "left_semi")]
    )
    documents_by_day = (
        affected_customers.select("window_day", "id").distinct().groupBy("window_day")
    )
    report = windows.join(
        documents_by_day.agg(count("*").alias("documents")), "window_day", "left"
    )
    for table, df in written.items():
        count_exprs = [
            count("*").alias(table),
            count("deleted_at").alias(f"deleted_{table}"),
        ]
        report = report.join(
            df.groupBy("window_day").agg(*count_exprs), "window_day", "left"
        )
    count_columns = (
        "customers",
        "orders",
        "deleted_customers",
        "deleted_orders",
        "documents",
    )
    return report.select("window_start", "window_end", *map(or_zero, count_columns))
