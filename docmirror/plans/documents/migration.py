"""Jobs that migrate the collection to a canonical schema, relational tables or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    max_by,
    struct,
)

from docmirror.functions.elements import (
    count_order_lines,
    length,
    order_value,
    sum_array,
)
from docmirror.functions.times import epoch_micros, parse_iso
from docmirror.operators.keyed import first_per_key
from docmirror.operators.nesting import nest_orders
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import new_scratch_path, stage
from docmirror.operators.unnesting import (
    select_document_headers,
    order_elements,
    product_elements,
)
from docmirror.schemas import MONEY_TOTAL_TYPE, TIME_COLUMNS
from docmirror.sources.collection import read_documents
from docmirror.sources.json_lines import read_json_lines, write_json_lines
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop


def normalize_elements(documents: DataFrame) -> DataFrame:
    """Return the latest ``element`` per document and order, in the canonical schema.

    ``copies`` counts the order's occurrences. Ties on ``updated_at`` are broken by the
    earliest array position.
    """
    keyed_elements = order_elements(documents).filter("order_id IS NOT NULL")
    sort_key = struct(parse_iso(col("element.updated_at")), -col("order_pos"))
    latest_elements = keyed_elements.groupBy("_id", "order_id").agg(
        max_by("element", sort_key).alias("best"), count("*").alias("copies")
    )
    element = struct(
        "order_id",
        "best.status",
        *(parse_iso(col("best")[column]).alias(column) for column in TIME_COLUMNS),
        coalesce("best.products", array()).alias("products"),
    )
    return latest_elements.select("_id", "order_id", "copies", element.alias("element"))


def restore_shop(documents: DataFrame) -> Shop:
    """Rebuild the four shop tables from the data available in ``documents``.

    Duplicates are resolved by the document's sync time, latest first, then by document id and
    array position.
    """
    age = -epoch_micros(parse_iso(col("synced_at")))
    with_sort_keys = documents.withColumn("age", age).withColumn(
        "undated", col("age").isNull()
    )
    elements = order_elements(with_sort_keys, "undated", "age")
    order_by = ["undated", "age", "_id", "order_pos"]

    keyed_elements = elements.filter("order_id IS NOT NULL")
    latest_elements = stage(
        first_per_key(keyed_elements, ["order_id"], order_by).select(
            "order_id", "_id", "element"
        )
    )
    orders = latest_elements.select(
        col("order_id").alias("id"),
        col("_id").alias("customer_id"),
        "element.status",
        *(parse_iso(col("element")[column]).alias(column) for column in TIME_COLUMNS),
    )
    lines = _get_products_with_ids(latest_elements, "order_id").drop("name", "price")
    lines = first_per_key(lines, ["order_id", "product_id"], ["product_pos"])
    products = _get_products_with_ids(elements, *order_by).drop(
        "quantity", "price_at_time"
    )
    products = first_per_key(products, ["product_id"], [*order_by, "product_pos"])
    customers = select_document_headers(documents).select(
        col("_id").alias("id"),
        "name",
        "email",
        *(parse_iso(col(column)).alias(column) for column in TIME_COLUMNS),
    )
    return Shop(
        customers=customers,
        orders=orders,
        lines=lines.drop("product_pos"),
        products=products.selectExpr("product_id AS id", "name", "price"),
    )


def normalize_stored_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Rewrite the collection with sorted, deduplicated orders in the canonical schema.

    Each order gets a single key field and typed timestamps. Orders that had duplicates are
    recorded in ``repeated_orders``. Returns one row per retained element.
    """
    documents = read_documents(spark, data_dir, collection)
    deduplicated = stage(normalize_elements(documents))
    normalized = nest_orders(
        select_document_headers(documents), deduplicated, ["order_id"], col("element")
    )
    with Store(spark, target).transaction() as tx:
        tx.overwrite("normal_documents", normalized)
        tx.overwrite(
            "repeated_orders", deduplicated.filter("copies > 1").drop("element")
        )

    elements = tx.read("normal_documents").selectExpr(
        "_id", "posexplode(orders) AS (at, element)"
    )
    elements = elements.selectExpr("_id", "at + 1 AS order_pos", "element.*")
    return elements.join(
        tx.read("repeated_orders"), ["_id", "order_id"], "left"
    ).select(
        col("_id").alias("customer_id"),
        "order_id",
        "order_pos",
        "status",
        *TIME_COLUMNS,
        length(col("products")).alias("line_count"),
        expr("coalesce(copies, 1) AS copies"),
    )


def restore_tables_from_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Restore the four relational tables from the documents alone and return the order lines.

    This is a last resort for when the source is lost. Conflicting versions of an order or a
    product are resolved using the most recently synced document.
    """
    shop = restore_shop(read_documents(spark, data_dir, collection))
    with Store(spark, target).transaction() as tx:
        for name, df in shop.tables().items():
            tx.overwrite(name, df)
    products = tx.read("products").selectExpr(
        "id AS product_id", "name AS product_name", "price"
    )
    lines = skew_join(
        tx.read("order_products"), products, "product_id", spread="order_id"
    )
    orders = tx.read("orders").selectExpr("id AS order_id", "customer_id", "status")
    return orders.join(lines, "order_id", "left")


def export_documents_json(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Export the documents as JSON Lines to a new directory and summarize the output.

    Nulls, 64-bit ids and cent precision are preserved, and a malformed line fails the job.
    Returns each document's string fields, sizes and total value, read back from the export.
    """
    output_dir = target or new_scratch_path(spark, "export")
    documents = read_documents(spark, data_dir, collection)
    write_json_lines(documents, output_dir)

    orders = col("orders")
    orders_with_null_products = expr(
        "filter(orders, item -> item IS NOT NULL AND item.products IS NULL)"
    )
    total_value = sum_array(
        orders, lambda order: order_value(order["products"]), MONEY_TOTAL_TYPE
    )
    string_columns = ("name", "email", "deleted_at", "synced_at", "support_note")
    exported = read_json_lines(spark, output_dir, documents.schema)
    return exported.select(
        col("_id").alias("customer_id"),
        *string_columns,
        array_size(orders).cast("bigint").alias("order_elements"),
        length(orders_with_null_products).alias("null_product_arrays"),
        count_order_lines(orders).alias("product_elements"),
        total_value.alias("total_value"),
    )


def _get_products_with_ids(elements: DataFrame, *passthrough_columns: str) -> DataFrame:
    products = product_elements(elements).select(
        *passthrough_columns, "product_pos", "product.*"
    )
    return products.filter("product_id IS NOT NULL")
