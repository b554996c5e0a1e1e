"""Compute a content hash of each customer's full document that any client can reproduce.

The hash is the MD5 of the document serialized as portable JSON. Orders are serialized in
parallel and concatenated in the final step.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, split, struct

from docmirror.functions.json_text import (
    to_json_array,
    to_json_object,
    portable_price,
    portable_string,
    to_json_timestamp,
)
from docmirror.operators.changes import drop_deleted_orders
from docmirror.operators.nesting import (
    group_for_collect,
    nest_orders,
    join_lines_to_products,
)
from docmirror.schemas import TIME_COLUMNS
from docmirror.sources.tables import Shop, read_shop

# Portable JSON escapes all line breaks, so a raw newline is a safe placeholder for the orders.
_ORDERS_PLACEHOLDER = "\n"


def hash_documents(shop: Shop) -> DataFrame:
    """Compute ``content_hash`` and ``json_length`` per customer, using all orders in ``shop``."""
    header_json = to_json_object(
        id=col("id"),
        name=portable_string(col("name")),
        email=portable_string(col("email")),
        orders=lit(f"[{_ORDERS_PLACEHOLDER}]"),
        **_json_timestamp_fields(),
    )
    headers = shop.customers.select(
        col("id").alias("_id"), split(header_json, _ORDERS_PLACEHOLDER).alias("frame")
    )
    order_json = to_json_object(
        order_id=col("id"),
        status=portable_string(col("status")),
        products=to_json_array(col("products")),
        **_json_timestamp_fields(),
    )
    orders = shop.orders.join(_serialize_products(shop), "id", "left")
    documents = nest_orders(
        headers, orders.withColumnRenamed("customer_id", "_id"), ["id"], order_json
    )
    serialized = documents.selectExpr(
        "_id", "frame[0] || array_join(orders, ', ') || frame[1] AS text"
    )
    return serialized.selectExpr(
        "_id AS customer_id",
        "md5(text) AS content_hash",
        "bigint(octet_length(text)) AS json_length",
    )


def document_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic MD5 content hash of each customer's full document.

    A client can verify a document against the source by hashing its JSON with sorted keys.
    Each document contains the customer and all of its non-deleted orders, sorted by id.
    """
    return hash_documents(drop_deleted_orders(read_shop(spark, data_dir)))


def _json_timestamp_fields() -> dict[str, Column]:
    return {column: to_json_timestamp(col(column)) for column in TIME_COLUMNS}


def _serialize_products(shop: Shop) -> DataFrame:
    """Serialize each order's products to JSON, escaping names per product rather than per line."""
    formatted_products = shop.products.withColumns(
        {"name": portable_string(col("name")), "price": portable_price(col("price"))}
    )
    product_json = to_json_object(
        price_at_time=portable_price(col("price_at_time")),
        **{name: col(name) for name in ("product_id", "name", "price", "quantity")},
    )
    lines = join_lines_to_products(shop.lines, formatted_products).withColumnRenamed(
        "order_id", "id"
    )
    sorted_products = sort_array(
        collect_list(struct("product_id", product_json.alias("text")))
    )
    return group_for_collect(lines, ["id"]).agg(
        sorted_products["text"].alias("products")
    )
