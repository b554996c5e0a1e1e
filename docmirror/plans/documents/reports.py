"""Business reports built from the documents alone. Orders are deduplicated per document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    trunc,
    when,
)

from docmirror.functions.elements import order_value
from docmirror.functions.times import parse_iso
from docmirror.functions.values import money_total, or_zero
from docmirror.operators.changes import NOT_DELETED
from docmirror.operators.unnesting import (
    select_document_headers,
    deduplicate_elements,
    explode_keyed_elements,
)
from docmirror.schemas import COMPLETED, OPEN_STATUSES
from docmirror.sources.collection import read_documents

_ORDER_FIELDS = ("status", "created_at", "deleted_at", "products")


def summarize_customers(documents: DataFrame) -> DataFrame:
    """Compute order counts, completed-order spend and last order time per non-deleted customer."""
    live_documents = documents.filter(NOT_DELETED)
    elements = explode_keyed_elements(live_documents, *_ORDER_FIELDS).withColumn(
        "value", order_value(col("products"))
    )
    orders = deduplicate_elements(elements.drop("products")).filter(NOT_DELETED)
    is_completed = col("status") == COMPLETED
    totals = orders.groupBy("_id").agg(
        count("*").alias("orders"),
        count_if(col("status").isin(*OPEN_STATUSES)).alias("open_orders"),
        count_if(is_completed).alias("completed_orders"),
        F.sum(when(is_completed, col("value"))).alias("spend"),
        F.max(parse_iso(col("created_at"))).alias("last_order_at"),
    )
    customers = select_document_headers(live_documents).join(totals, "_id", "left")
    return customers.select(
        col("_id").alias("customer_id"),
        "email",
        *map(or_zero, ("orders", "open_orders", "completed_orders")),
        money_total(col("spend")).alias("spend"),
        "last_order_at",
    )


def monthly_product_sales(documents: DataFrame) -> DataFrame:
    """Aggregate sales from completed, non-deleted orders by product and month."""
    # Null out the products of ineligible orders instead of filtering the rows, because they
    # must still take precedence over later duplicates.
    products = when((col("status") == COMPLETED) & expr(NOT_DELETED), col("products"))
    orders = deduplicate_elements(
        explode_keyed_elements(documents, *_ORDER_FIELDS).withColumn(
            "products", products
        )
    )
    orders = orders.withColumn(
        "month", trunc(parse_iso(col("created_at")).cast("date"), "month")
    )
    lines = orders.select("_id", "month", inline("products")).filter(
        "product_id IS NOT NULL"
    )
    return lines.groupBy("product_id", "month").agg(
        count("*").alias("lines"),
        count_distinct("_id").alias("customers"),
        expr("coalesce(sum(quantity), 0) AS units"),
        money_total(expr("sum(quantity * price_at_time)")).alias("revenue"),
        money_total(expr("sum(quantity * price)")).alias("list_revenue"),
    )


def customer_order_summary(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Report order counts, spend and last order time for each non-deleted customer.

    Reads only the collection, as downstream consumers do, and not the source tables. Deleted
    orders are excluded, and only completed orders count towards ``spend``.
    """
    return summarize_customers(read_documents(spark, data_dir, collection))


def product_revenue_by_month(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Report monthly sales per product, at the price paid and at the embedded list price.

    Includes only completed, non-deleted orders, attributed to the month they were placed.
    Orders with an unparseable timestamp are grouped under a null month.
    """
    return monthly_product_sales(read_documents(spark, data_dir, collection))
