"""Document views by order, by product, and by customer in chunks of bounded size."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from docmirror.defaults import RUN_TIME
from docmirror.functions.elements import (
    count_order_lines,
    length,
    order_value,
    sum_array,
)
from docmirror.functions.values import format_id_list, or_zero
from docmirror.operators.changes import NOT_DELETED, drop_deleted_orders
from docmirror.operators.nesting import (
    to_customer_fields,
    nest_orders,
    build_order_element,
    join_lines_to_products,
    stamped,
    with_products,
)
from docmirror.operators.timeline import Timeline, total
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop, read_tables

_LINKED_TABLES = ("shop_orders", "shop_order_products", "shop_products")
_PRODUCT_TOTAL_COLUMNS = ("order_count", "customer_count", "units")


def nest_orders_in_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, latest: int
) -> DataFrame:
    """Aggregate each product's non-deleted orders and nest up to ``latest`` of the most recent."""
    live_orders = orders.filter(NOT_DELETED).selectExpr(
        "id AS order_id", "customer_id", "created_at"
    )
    sales = lines.select("order_id", "product_id", "quantity").join(
        live_orders, "order_id"
    )
    totals = sales.groupBy("product_id").agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units"),
    )
    # Spark applies the row_number limit in each task before the shuffle, so even a hot product
    # sends only its latest few lines per task to the window.
    recency_window = Window.partitionBy("product_id").orderBy(
        desc_nulls_last("created_at"), desc("order_id")
    )
    ranked = sales.withColumn("rank", row_number().over(recency_window))
    order_struct = struct("rank", "order_id", "customer_id", "created_at", "quantity")
    latest_orders = (
        ranked.filter(col("rank") <= latest)
        .groupBy("product_id")
        .agg(sort_array(collect_list(order_struct)).alias("latest_orders"))
    )
    return (
        products.withColumnRenamed("id", "product_id")
        .join(totals.join(latest_orders, "product_id"), "product_id", "left")
        .withColumns({name: or_zero(name) for name in _PRODUCT_TOTAL_COLUMNS})
        .withColumn("latest_orders", coalesce("latest_orders", array()))
    )


def document_chunks(shop: Shop, clock: datetime, chunk_size: int) -> DataFrame:
    """Split each customer's orders, sorted by id, into documents of up to ``chunk_size`` orders.

    ``chunk_no`` is the 1-based chunk number and ``chunks`` is the customer's chunk count.
    """
    if chunk_size < 1:
        raise ValueError("a chunk must hold at least one order")
    customer_orders = shop.orders.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id AS _id", "*"
    )
    customers_with_counts = to_customer_fields(shop.customers).join(
        customer_orders.groupBy("_id").count(), "_id", "left"
    )
    headers = customers_with_counts.withColumn(
        "chunks", expr(f"greatest(count - 1, 0) div {chunk_size} + 1")
    )
    headers = headers.drop("count").withColumn(
        "chunk_no", expr("explode(sequence(1L, chunks))")
    )

    indexed_orders = (
        Timeline.of(customer_orders, "_id", ["id"]).scan(earlier=total(lit(1))).rows
    )
    chunked_orders = indexed_orders.withColumn(
        "chunk_no", expr(f"earlier div {chunk_size} + 1")
    )
    orders = with_products(
        chunked_orders, join_lines_to_products(shop.lines, shop.products)
    )
    chunks = nest_orders(
        headers,
        orders,
        ["id"],
        build_order_element(shop.orders),
        key=("_id", "chunk_no"),
    )
    return stamped(chunks, shop.customers.columns, clock)


def order_documents(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write one document per order with its products nested, and return per-order totals.

    This view serves lookups by order, so it includes deleted orders and orders without a
    customer. Order values are reported at both the prices paid and current prices.
    """
    orders, lines, products = read_tables(spark, data_dir, *_LINKED_TABLES)
    documents = with_products(orders, join_lines_to_products(lines, products))
    nested_products = col("products")
    written = Store(spark, target).save("order_documents", documents)
    return written.select(
        col("id").alias("order_id"),
        "customer_id",
        "status",
        length(nested_products).alias("line_count"),
        format_id_list(nested_products["product_id"]).alias("product_ids"),
        sum_array(nested_products, lambda product: product["quantity"]).alias("units"),
        order_value(nested_products).alias("value_at_time"),
        order_value(nested_products, "price").alias("value_now"),
    )


def product_documents(
    spark: SparkSession, data_dir: str, *, target: str | None = None, latest: int = 10
) -> DataFrame:
    """Write one document per product with its order totals and its latest orders.

    This inverts the order-to-product relationship. At most ``latest`` orders are nested, to
    keep documents for best sellers small; the totals cover all non-deleted orders.
    """
    documents = nest_orders_in_products(
        *read_tables(spark, data_dir, *_LINKED_TABLES), latest
    )
    written = Store(spark, target).save("product_documents", documents)
    latest_ids = format_id_list(col("latest_orders.order_id")).alias("latest_order_ids")
    return written.select(
        "product_id", "name", "price", *_PRODUCT_TOTAL_COLUMNS, latest_ids
    )


def split_large_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    clock: datetime = RUN_TIME,
    chunk_size: int = 25,
) -> DataFrame:
    """Write each customer's non-deleted orders in numbered chunks to limit document size.

    Use this for a target with a document size limit. Returns each chunk with its order id
    range and size; a customer without orders gets one empty chunk.
    """
    shop = drop_deleted_orders(read_shop(spark, data_dir))
    chunks = document_chunks(shop, clock, chunk_size)
    written = Store(spark, target).save("document_chunks", chunks)
    return written.select(
        col("_id").alias("customer_id"),
        "chunk_no",
        "chunks",
        array_min("orders.order_id").alias("first_order_id"),
        array_max("orders.order_id").alias("last_order_id"),
        length(col("orders")).alias("order_count"),
        count_order_lines(col("orders")).alias("line_count"),
    )
