"""Compare stored documents with the source using content checksums.

The checksum covers the name, the email, whether the customer is deleted, and the id, status and
products of each order. Array order does not matter, but duplicates do; null elements are
ignored. Each side is independently reduced to a 128-bit checksum per document, so the
comparison never has to build or shuffle a full document.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    transform,
)

from docmirror.functions.checksums import (
    sum_checksums,
    sum_checksum_array,
    coalesce_checksum,
    row_checksum,
)
from docmirror.functions.values import first_matching_label
from docmirror.operators.nesting import PRODUCT_FIELDS, join_lines_to_products
from docmirror.operators.unnesting import select_document_headers, order_elements
from docmirror.sources.tables import Shop


def compute_source_checksums(shop: Shop, narrow_lines: bool = True) -> DataFrame:
    """Return the ``_id`` and expected ``checksum`` of each customer's document, from the source."""
    priced_lines = join_lines_to_products(
        shop.lines, shop.products, shop.orders if narrow_lines else None
    )
    basket_checksums = priced_lines.groupBy("order_id").agg(
        sum_checksums(row_checksum(*PRODUCT_FIELDS)).alias("basket")
    )
    orders = shop.orders.selectExpr("customer_id AS _id", "id AS order_id", "status")
    orders = orders.join(basket_checksums, "order_id", "left")
    headers = shop.customers.withColumnRenamed("id", "_id")
    return _sum_checksums_by_document(
        headers, orders.withColumn("basket", coalesce_checksum(col("basket")))
    )


def compute_stored_checksums(documents: DataFrame) -> DataFrame:
    """Return the ``_id`` and ``checksum`` of each stored document."""
    product_checksums = transform(
        array_compact("element.products"),
        lambda product: row_checksum(*(product[field] for field in PRODUCT_FIELDS)),
    )
    elements = order_elements(documents).filter("element IS NOT NULL")
    orders = elements.select(
        "_id",
        "order_id",
        "element.status",
        sum_checksum_array(product_checksums).alias("basket"),
    )
    return _sum_checksums_by_document(select_document_headers(documents), orders)


def compare_checksums(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ``action`` that reconciles ``actual`` with ``expected`` for each ``_id`` in either.

    The action is ``insert``, ``remove``, ``keep`` or ``rewrite``.
    """
    joined = expected.toDF("_id", "wanted").join(
        actual.toDF("_id", "found"), "_id", "full"
    )
    action = first_matching_label(
        insert=isnull("found"),
        remove=isnull("wanted"),
        keep=expr("wanted = found"),
        rewrite=lit(True),
    )
    return joined.select("_id", action.alias("action"))


def _sum_checksums_by_document(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum the checksums of each header and its orders, dropping orders that have no header."""
    header_checksum = row_checksum("name", "email", isnotnull("deleted_at"))
    checksums = headers.select(
        "_id", lit(True).alias("has_head"), header_checksum.alias("checksum")
    ).union(
        orders.select("_id", lit(False), row_checksum("order_id", "status", "basket"))
    )
    sums = checksums.groupBy("_id").agg(
        bool_or("has_head").alias("has_head"),
        sum_checksums(col("checksum")).alias("checksum"),
    )
    return sums.filter("has_head").drop("has_head")
