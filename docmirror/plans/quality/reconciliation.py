"""Reconcile the replica with the source at each level: row counts, customers, orders and lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from docmirror.defaults import WATERMARK
from docmirror.functions.values import differs, first_matching_label, holds, or_zero
from docmirror.operators.changes import (
    NOT_DELETED,
    is_customer_changed,
    filter_orders_by_customers,
    touched,
)
from docmirror.operators.keyed import union_all
from docmirror.operators.nesting import join_lines_to_products
from docmirror.operators.unnesting import (
    select_document_headers,
    deduplicate_elements,
    held_orders,
    explode_keyed_elements,
    prune_element_fields,
    order_elements,
    product_elements,
)
from docmirror.sources.collection import read_documents
from docmirror.sources.tables import Shop, read_shop, read_table, read_tables

_DOCUMENT_ORDER_KEY = ["_id", "order_id"]


def compare_counts(shop: Shop, documents: DataFrame) -> DataFrame:
    """Return source, expected and stored row counts for customers, orders and lines."""
    expected_orders = filter_orders_by_customers(
        shop.customers, shop.orders.filter(NOT_DELETED)
    )
    expected_lines = join_lines_to_products(shop.lines, shop.products, expected_orders)
    stored_orders = order_elements(documents).filter("element IS NOT NULL")
    embedded = product_elements(
        order_elements(prune_element_fields(documents, "products"))
    )
    stored_lines = embedded.filter("product IS NOT NULL")
    entities = {
        "customers": (
            shop.customers,
            shop.customers,
            select_document_headers(documents),
            "_id",
        ),
        "orders": (shop.orders, expected_orders, stored_orders, "order_id"),
        "lines": (
            shop.lines,
            expected_lines,
            stored_lines,
            "order_id, product.product_id",
        ),
    }
    counts = union_all(
        count_df.withColumn("entity", lit(entity))
        for entity, (source, expected, stored, key) in entities.items()
        for count_df in (
            source.selectExpr("count(*) AS source_rows"),
            expected.selectExpr("count(*) AS expected_rows"),
            stored.selectExpr(
                "count(*) AS stored_rows", f"count(DISTINCT {key}) AS stored_distinct"
            ),
        )
    )
    metrics = ("source_rows", "expected_rows", "stored_rows", "stored_distinct")
    report = counts.groupBy("entity").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return report.selectExpr("*", "stored_rows - expected_rows AS difference")


def compare_customers(
    customers: DataFrame, documents: DataFrame, watermark: datetime
) -> DataFrame:
    """Return mismatched ids, flagged ``pending`` if the next run from ``watermark`` syncs them."""

    def select_profile(
        df: DataFrame, key: str, side: str, *extra_columns: Column
    ) -> DataFrame:
        fields = struct("name", "email", expr("deleted_at IS NOT NULL AS deletion"))
        return df.select(
            col(key).alias("customer_id"), fields.alias(side), *extra_columns
        )

    def flag_mismatch(field: str) -> Column:
        is_different = differs(col("source")[field], col("copy")[field])
        return when(col("verdict") == "differs", is_different).alias(f"{field}_differs")

    source = select_profile(
        customers, "id", "source", is_customer_changed(watermark).alias("pending")
    )
    joined = source.join(
        select_profile(select_document_headers(documents), "_id", "copy"),
        "customer_id",
        "full",
    )
    verdict = first_matching_label(
        missing=isnull("copy"), orphan=isnull("source"), differs=expr("source != copy")
    )
    mismatches = joined.withColumn("verdict", verdict).filter("verdict IS NOT NULL")
    flags = map(flag_mismatch, ("name", "email", "deletion"))
    return mismatches.select(
        "customer_id", "verdict", *flags, holds(col("pending")).alias("pending")
    )


def compare_orders(
    customers: DataFrame, orders: DataFrame, documents: DataFrame, watermark: datetime
) -> DataFrame:
    """Return mismatched orders per document, flagged ``pending`` if changed after ``watermark``."""
    orders = orders.withColumns({"order_id": col("id"), "pending": touched(watermark)})
    grouped = explode_keyed_elements(documents, "status").groupBy(*_DOCUMENT_ORDER_KEY)
    stored = grouped.agg(
        count("*").alias("copies"), F.max("status").alias("stored_status")
    )
    verdict = first_matching_label(
        unknown=isnull("known"),
        misplaced=differs(col("customer_id"), col("_id")),
        deleted=isnotnull("deleted_at"),
        duplicate=col("copies") > 1,
        stale=differs(col("status"), col("stored_status")),
    )
    joined = stored.join(orders.withColumn("known", lit(True)), "order_id", "left")
    expected = filter_orders_by_customers(
        customers, orders.filter(NOT_DELETED)
    ).withColumnRenamed("customer_id", "_id")
    mismatches = [
        joined.withColumn("verdict", verdict).filter("verdict IS NOT NULL"),
        expected.join(
            held_orders(documents), _DOCUMENT_ORDER_KEY, "left_anti"
        ).withColumn("verdict", lit("lost")),
    ]
    return union_all(mismatches).select(
        col("_id").alias("customer_id"),
        "order_id",
        "verdict",
        or_zero("copies"),
        holds(col("pending")).alias("pending"),
    )


def compare_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return mismatched lines, checking the first occurrence of each source order per document."""
    order_ids = orders.selectExpr("id AS order_id")
    stored_orders = deduplicate_elements(explode_keyed_elements(documents, "products"))
    stored_orders = stored_orders.join(order_ids, "order_id", "left_semi")
    stored_lines = stored_orders.select(
        *_DOCUMENT_ORDER_KEY, inline("products")
    ).filter("product_id IS NOT NULL")
    stored_keys = (
        held_orders(documents).distinct().join(order_ids, "order_id", "left_semi")
    )
    expected_lines = stored_keys.join(
        join_lines_to_products(lines, products), "order_id"
    )

    line = struct("quantity", "price_at_time")
    product = struct("name", "price")
    join_keys = [*_DOCUMENT_ORDER_KEY, "product_id"]
    joined = stored_lines.select(
        *join_keys, line.alias("line"), product.alias("product")
    ).join(
        expected_lines.select(
            *join_keys, line.alias("due_line"), product.alias("due_product")
        ),
        join_keys,
        "full",
    )
    compared = joined.groupBy(*join_keys).agg(
        expr("count(line) AS copies"),
        expr("max(due_line.quantity) AS source_quantity"),
        expr("bool_or(line != due_line) AS line_differs"),
        expr("bool_or(product != due_product) AS product_differs"),
    )
    verdict = first_matching_label(
        missing=col("copies") == 0,
        extra=isnull("source_quantity"),
        duplicate=col("copies") > 1,
        line_differs=col("line_differs"),
        product_differs=col("product_differs"),
    )
    mismatches = compared.withColumn("verdict", verdict).filter("verdict IS NOT NULL")
    return mismatches.selectExpr(
        "_id AS customer_id",
        "order_id",
        "product_id",
        "verdict",
        "copies",
        "source_quantity",
    )


def estimate_drift(
    customers: DataFrame, orders: DataFrame, documents: DataFrame, one_in: int
) -> DataFrame:
    """Return the fractions of sampled customers whose document is missing or mismatched.

    Sampling uses a hash of the id, so every table is filtered as it is scanned.
    """

    def sample_by_id(df: DataFrame) -> DataFrame:
        return df.filter(f"pmod(xxhash64(_id), {one_in}) = 0")

    expected = orders.filter(NOT_DELETED).selectExpr(
        "customer_id AS _id", "id AS order_id", "true AS due"
    )
    combined = sample_by_id(
        expected.union(held_orders(documents).selectExpr("*", "false"))
    )
    order_flags = combined.groupBy(*_DOCUMENT_ORDER_KEY).agg(
        expr("min(due) = max(due) AS one_sided")
    )
    drift_flags = order_flags.groupBy("_id").agg(bool_or("one_sided").alias("drifted"))
    stored_profiles = sample_by_id(select_document_headers(documents)).selectExpr(
        "_id", "(name, email) AS copy"
    )
    sample = (
        sample_by_id(customers.selectExpr("id AS _id", "(name, email) AS source"))
        .join(stored_profiles, "_id", "left")
        .join(drift_flags, "_id", "left")
    )
    counts = sample.selectExpr(
        "count(*) AS sampled",
        "count_if(copy IS NULL) AS missing",
        "count_if(copy != source) AS profile",
        "count_if(copy IS NOT NULL AND drifted) AS orders",
    )
    return counts.unpivot("sampled", None, "measure", "hits").selectExpr(
        "measure",
        f"{customers.count()}L AS population",
        "sampled",
        "try_divide(hits, sampled) AS rate",
    )


def reconcile_row_counts(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Compare source row counts with the expected and actual counts in the replica.

    This is the quickest check for drift. A complete replica contains all customers, their
    non-deleted orders, and those orders' lines whose product exists. Returns one row per entity.
    """
    return compare_counts(
        read_shop(spark, data_dir), read_documents(spark, data_dir, collection)
    )


def reconcile_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Find documents that are missing, stale or orphaned.

    Returns one row per mismatched id: ``missing``, ``orphan``, or ``differs`` in name, email
    or deletion status. Rows flagged ``pending`` will be fixed by the next run.
    """
    customers = read_table(spark, data_dir, "shop_customers")
    return compare_customers(
        customers, read_documents(spark, data_dir, collection), watermark
    )


def reconcile_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Compare the orders embedded in documents with the source orders.

    Returns one row per mismatched (document, order) pair with the first ``verdict`` that applies:
    ``lost``, ``unknown``, ``misplaced``, ``deleted``, ``duplicate`` or ``stale``. A row is
    ``pending`` if the order changed after the watermark.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return compare_orders(
        customers, orders, read_documents(spark, data_dir, collection), watermark
    )


def reconcile_lines(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Compare the products nested in stored orders with the source's lines and catalogue.

    Lines have no timestamps, so incremental syncs miss these differences. Returns one row per
    document, order and product that is ``missing``, ``extra``, a ``duplicate``, or differs in
    its line or product fields.
    """
    tables = read_tables(
        spark, data_dir, "shop_orders", "shop_order_products", "shop_products"
    )
    return compare_lines(*tables, read_documents(spark, data_dir, collection))


def approx_drift_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    one_in: int = 10,
) -> DataFrame:
    """Estimate the replica's drift rate from a deterministic sample of customers.

    Use this as a health check when a full reconciliation is too expensive. Returns one
    ``rate`` per measure: no document (``missing``), a different name or email (``profile``), or
    a different set of orders (``orders``).
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return estimate_drift(
        customers, orders, read_documents(spark, data_dir, collection), one_in
    )
