"""Measure replication lag and find changes that an incremental sync would miss."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from docmirror.defaults import WATERMARK
from docmirror.functions.times import micros_between, parse_iso
from docmirror.functions.values import first_matching_label, or_zero
from docmirror.operators.changes import (
    flag_affected_customers,
    get_changed_product_lines,
    is_product_changed,
)
from docmirror.operators.skew import skew_join
from docmirror.operators.unnesting import select_document_headers
from docmirror.schemas import TIME_COLUMNS
from docmirror.sources.collection import read_documents
from docmirror.sources.tables import Shop, read_shop, read_tables


def compute_document_lag(
    customers: DataFrame, orders: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compare the latest change to each customer or its orders with its document's last sync."""
    order_changes = orders.groupBy(col("customer_id").alias("id")).agg(
        F.max(greatest(*TIME_COLUMNS)).alias("orders_changed_at")
    )
    sync_times = select_document_headers(documents).select(
        "_id", parse_iso(col("synced_at")).alias("synced_at")
    )
    joined = (
        customers.join(order_changes, "id", "left")
        .join(sync_times, col("id") == col("_id"), "left")
        .withColumn("changed_at", greatest(*TIME_COLUMNS, "orders_changed_at"))
    )
    lag = micros_between(col("synced_at"), col("changed_at"))
    state = first_matching_label(
        missing=isnull("_id"), unknown=lag.isNull(), stale=lag > 0, fresh=lit(True)
    )
    return joined.select(
        col("id").alias("customer_id"),
        "changed_at",
        "synced_at",
        state.alias("state"),
        when(lag <= 0, 0).otherwise(lag).alias("lag_micros"),
    )


def compute_product_fanout(shop: Shop, watermark: datetime) -> DataFrame:
    """Count each changed product's orders and documents, and the documents a sync would miss."""
    customers = flag_affected_customers(
        shop.customers, shop.orders, watermark
    ).withColumnRenamed("id", "customer_id")
    line_counts = (
        get_changed_product_lines(shop, watermark)
        .groupBy("product_id", "customer_id")
        .count()
    )
    fanout = (
        skew_join(
            line_counts,
            customers,
            "customer_id",
            spread="product_id",
            drawn_from=shop.orders,
        )
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("orders"),
            count("*").alias("documents"),
            count_if(~col("_affected")).alias("missed_documents"),
        )
    )
    changed = shop.products.filter(is_product_changed(watermark)).selectExpr(
        "id AS product_id", "deleted_at IS NOT NULL AS is_deleted"
    )
    counts = map(or_zero, ("orders", "documents", "missed_documents"))
    return changed.join(fanout, "product_id", "left").select(
        "product_id", "is_deleted", *counts
    )


def replica_staleness(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Report how far each customer's stored document lags behind the source.

    A document is ``stale`` if the customer or one of its orders changed after it was synced, and
    otherwise ``fresh``. It may also be ``missing``, or ``unknown`` if a timestamp is null or
    cannot be parsed.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return compute_document_lag(
        customers, orders, read_documents(spark, data_dir, collection)
    )


def product_change_fanout(
    spark: SparkSession, data_dir: str, *, watermark: datetime = WATERMARK
) -> DataFrame:
    """Count the orders and documents affected by each changed product.

    A regular sync does not detect product changes. ``missed_documents`` counts the documents
    that it would leave with a stale name or price.
    """
    return compute_product_fanout(read_shop(spark, data_dir), watermark)
