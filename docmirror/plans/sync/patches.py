"""Jobs that apply partial updates to stored documents."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, transform

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.functions.elements import length, order_key
from docmirror.functions.values import format_id_list
from docmirror.operators import editing
from docmirror.operators.changes import (
    NOT_DELETED,
    is_customer_changed,
    is_newly_deleted,
    filter_orders_by_customers,
    is_product_changed,
    touched,
)
from docmirror.operators.keyed import flag_matches
from docmirror.operators.nesting import (
    build_order_element,
    join_lines_to_products,
    with_products,
)
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import (
    select_headers_with_length,
    prune_element_fields,
    order_elements,
)
from docmirror.sources.collection import DOCUMENTS, open_collection
from docmirror.sources.store import Store
from docmirror.sources.tables import read_shop, read_table


def sync_customer_fields(
    customers: DataFrame, store: Store, mark: datetime = WATERMARK
) -> DataFrame:
    """Upsert all columns of changed customers, including columns new to the collection's schema.

    Returns each document's top-level fields, the length of its orders array and a ``sent`` flag.
    """
    version = store.version()
    edit = editing.upsert_fields(
        version.read(DOCUMENTS), customers.filter(is_customer_changed(mark))
    )
    return flag_matches(
        select_headers_with_length(edit.commit(version)), edit.ids, "sent"
    )


def mark_deleted_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Soft-delete the documents of newly deleted customers, without inserting or removing any.

    ``deleted_at`` is set to the run time, not the source's deletion time. Returns every document
    with a ``marked`` flag.
    """
    version = open_collection(spark, data_dir, target).version()
    deleted = read_table(spark, data_dir, "shop_customers").filter(
        is_newly_deleted(mark)
    )
    edit = editing.mark_deleted(
        version.read(DOCUMENTS), stage(deleted.select("id")), clock
    )
    return flag_matches(
        select_headers_with_length(edit.commit(version)), edit.ids, "marked"
    ).selectExpr(
        "_id AS customer_id", "deleted_at", "synced_at", "marked", "order_elements"
    )


def pull_deleted_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Remove newly deleted orders from their customers' documents.

    Returns one row per document with the number of removed elements and the remaining order keys.
    """
    version = open_collection(spark, data_dir, target).version()
    stored_docs = version.read(DOCUMENTS)
    deleted = read_table(spark, data_dir, "shop_orders").filter(is_newly_deleted(mark))
    updated_docs = editing.pull_orders(
        stored_docs, stage(deleted.select("id", "customer_id"))
    ).commit(version)

    remaining = prune_element_fields(updated_docs).select(
        "_id",
        array_size("orders").cast("bigint").alias("remaining"),
        format_id_list(transform("orders", order_key)).alias("remaining_keys"),
    )
    return remaining.join(select_headers_with_length(stored_docs), "_id").selectExpr(
        "_id AS customer_id",
        "coalesce(order_elements - remaining, 0) AS removed",
        "remaining",
        "remaining_keys",
    )


def sync_patch_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Merge changed orders into the stored arrays by id, without rereading unchanged orders.

    A reassigned order is removed from its previous customer's document. Returns every order
    element with its ``origin``.
    """
    shop = read_shop(spark, data_dir)
    version = open_collection(spark, data_dir, target).version()
    shop = replace(shop, orders=stage(shop.orders.filter(touched(mark))))
    changed_ids = shop.orders.selectExpr("id AS order_id")
    active_orders = filter_orders_by_customers(
        shop.customers, shop.orders.filter(NOT_DELETED)
    )
    new_elements = with_products(
        active_orders, join_lines_to_products(shop.lines, shop.products, shop.orders)
    ).select(
        col("customer_id").alias("_id"),
        col("id").alias("order_id"),
        build_order_element(shop.orders).alias("element"),
    )
    stored_docs = version.read(DOCUMENTS)
    edit = editing.patch_orders(
        stored_docs, changed_ids, stage(new_elements), shop.customers, clock
    )
    patched_docs = prune_element_fields(edit.commit(version), "status", "products")
    return flag_matches(order_elements(patched_docs), changed_ids, "fresh").select(
        col("_id").alias("customer_id"),
        "order_id",
        "element.status",
        length(col("element.products")).alias("line_count"),
        expr("if(fresh, 'source', 'stored') AS origin"),
    )


def sync_product_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Propagate changed product names and prices to every document that embeds them.

    Returns one row per updated product element, with its old and new values.
    """
    version = open_collection(spark, data_dir, target).version()
    stored_docs = version.read(DOCUMENTS)
    changed_products = read_table(spark, data_dir, "shop_products").filter(
        is_product_changed(mark)
    )
    outdated_products = stage(
        editing.find_outdated_products(stored_docs, changed_products)
    )
    editing.refresh_products(stored_docs, outdated_products).commit(version)
    return outdated_products.selectExpr(
        "_id AS customer_id",
        "int(order_pos) AS order_pos",
        "product_pos",
        "order_id",
        "product_id",
        "product.name AS old_name",
        "new_name",
        "product.price AS old_price",
        "new_price",
        "product.price_at_time",
    )
