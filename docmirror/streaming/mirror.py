"""Streaming jobs that maintain the latest state of orders, documents and derived totals.

Each job stores the latest image of every changed row, so late data never overwrites newer data.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from docmirror.defaults import RUN_TIME
from docmirror.functions.elements import length, order_value
from docmirror.functions.values import first_matching_label, money_total
from docmirror.operators.changes import (
    NOT_DELETED,
    filter_shop_by_customers,
    drop_deleted_orders,
)
from docmirror.operators.editing import upsert_documents, upsert_fields
from docmirror.operators.images import (
    images_to_rows,
    get_latest_images,
    get_newer_images,
    apply_latest_images,
)
from docmirror.operators.keyed import flag_matches, union_all
from docmirror.operators.nesting import (
    build_documents,
    join_lines_to_products,
    with_line_totals,
)
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import (
    select_headers_with_length,
    explode_non_null_orders,
)
from docmirror.schemas import COMPLETED, OPEN_STATUSES, TIME_COLUMNS
from docmirror.sources.collection import DOCUMENTS, open_collection
from docmirror.sources.feeds import (
    IS_CUSTOMER_FEED,
    IS_ORDER_FEED,
    COMMIT_ORDER_COLUMNS,
    stream_feeds,
)
from docmirror.sources.store import Store, Transaction, Version
from docmirror.sources.tables import Shop, read_shop, read_tables, stream_table
from docmirror.streaming.runner import Batch, ingest_and_merge

LATEST_ORDERS = "latest_orders"
LATEST_CUSTOMERS = "latest_customers"
CURRENT_ORDERS = "current_orders"
CURRENT_CUSTOMERS = "current_customers"
CUSTOMER_TOTALS = "customer_totals"

_CUSTOMER_FIELDS = ("name", "email", *TIME_COLUMNS)
_ORDER_FIELDS = ("customer_id", "status", *TIME_COLUMNS)


def upsert_newer_images(
    tx: Transaction, table: str, images: DataFrame, key: str
) -> DataFrame:
    """Upsert the images that are newer than the stored ones, and return them."""
    if not tx.has(table):
        tx.overwrite(table, get_latest_images(images, key), key)
        return tx.read(table)
    newer_images = stage(get_newer_images(images, tx.read(table, near=images), key))
    tx.replace(table, newer_images.select(key), newer_images)
    return newer_images


def merge_documents(shop: Shop, clock: datetime, batch: Batch, tx: Transaction) -> None:
    """Rebuild the documents affected by a batch, or run a full build on the first batch.

    The first batch also loads the source customers and orders as baseline images, older than any
    change, so later batches can look up each row's current state in a single table.
    """
    customers = batch.rows.filter(IS_CUSTOMER_FEED).select(
        "customer_id", *COMMIT_ORDER_COLUMNS, *_CUSTOMER_FIELDS
    )
    orders = batch.rows.filter(IS_ORDER_FEED).select(
        "order_id", *COMMIT_ORDER_COLUMNS, *_ORDER_FIELDS
    )
    if not tx.has(DOCUMENTS):
        for name, baseline, images, key in (
            (CURRENT_CUSTOMERS, shop.customers, customers, "customer_id"),
            (CURRENT_ORDERS, shop.orders, orders, "order_id"),
        ):
            all_images = union_all([images, baseline.withColumnRenamed("id", key)])
            tx.overwrite(name, get_latest_images(all_images, key), key)
        full_shop = drop_deleted_orders(_build_current_shop(shop, tx))
        tx.overwrite(
            DOCUMENTS, build_documents(full_shop, clock, narrow_lines=False), "_id"
        )
        return

    existing_orders = tx.read(CURRENT_ORDERS, near=orders)
    customers = upsert_newer_images(tx, CURRENT_CUSTOMERS, customers, "customer_id")
    orders = upsert_newer_images(tx, CURRENT_ORDERS, orders, "order_id")
    previous_orders = existing_orders.join(orders, "order_id", "left_semi")
    customer_ids = union_all(
        df.select("customer_id") for df in (customers, orders, previous_orders)
    )
    affected_ids = stage(
        customer_ids.distinct().selectExpr(
            "*", "customer_id AS id", "customer_id AS _id"
        )
    )
    current_shop = _build_current_shop(shop, tx, affected_ids)
    affected_shop = filter_shop_by_customers(
        current_shop, current_shop.customers.join(affected_ids, "id", "left_semi")
    )
    upsert_documents(tx.read(DOCUMENTS, near=affected_ids), affected_shop, clock).write(
        tx
    )


def follow_feeds(
    spark: SparkSession, data_dir: str, store: Store, clock: datetime
) -> Version:
    """Run the sync daemon once, applying available changes from both feeds to the collection."""
    merge_batch = partial(merge_documents, read_shop(spark, data_dir), clock)
    return ingest_and_merge(store, stream_feeds(spark, data_dir), merge_batch)


def merge_totals(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    batch: Batch,
    tx: Transaction,
) -> None:
    """Add each changed order's new state to the totals and retract its previous state."""
    existing_images = tx.read(LATEST_ORDERS, like=batch.rows, near=batch.rows)
    newer_images = upsert_newer_images(tx, LATEST_ORDERS, batch.rows, "order_id")
    if not tx.has(CUSTOMER_TOTALS):
        all_orders = apply_latest_images(orders, newer_images, "order_id").withColumn(
            "sign", lit(1)
        )
        totals = _sum_by_customer(
            _compute_order_deltas(all_orders, join_lines_to_products(lines, products))
        )
        tx.overwrite(CUSTOMER_TOTALS, totals, key="customer_id")
        return

    additions = images_to_rows(newer_images, "order_id", orders)
    retractions = apply_latest_images(
        orders, existing_images, "order_id", additions.select("id")
    )
    signed_orders = additions.withColumn("sign", lit(1)).unionByName(
        retractions.withColumn("sign", lit(-1))
    )
    deltas = stage(
        _sum_by_customer(
            _compute_order_deltas(
                signed_orders, join_lines_to_products(lines, products, additions)
            )
        )
    )
    customer_ids = deltas.select("customer_id")
    existing_totals = tx.read(CUSTOMER_TOTALS, near=customer_ids).join(
        customer_ids, "customer_id", "left_semi"
    )
    tx.replace(
        CUSTOMER_TOTALS,
        customer_ids,
        _sum_by_customer(existing_totals.unionByName(deltas)).filter("orders > 0"),
    )


def sync_daemon_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    clock: datetime = RUN_TIME
) -> DataFrame:
    """Run the sync daemon once to bring all documents up to date with both feeds.

    Returns the collection flattened to one row per document and order.
    """
    documents = follow_feeds(spark, data_dir, Store(spark, target), clock).read(
        DOCUMENTS
    )
    has_order = isnotnull("order_id")
    products = col("element.products")
    return explode_non_null_orders(documents, "name", "email", "deleted_at").select(
        col("_id").alias("customer_id"),
        "name",
        "email",
        isnotnull("deleted_at").alias("is_deleted"),
        "order_id",
        col("element.status").alias("order_status"),
        when(has_order, length(products)).alias("order_lines"),
        when(has_order, order_value(products)).alias("order_value"),
    )


def stream_latest_orders(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain a table with the latest image of every order in the feed.

    Late data never overwrites newer data. Soft-deleted orders are retained with ``deleted_at`` set.
    """

    def merge_batch(batch: Batch, tx: Transaction) -> None:
        upsert_newer_images(tx, LATEST_ORDERS, batch.rows, "order_id")

    feed = stream_table(spark, data_dir, "order_changes")
    return ingest_and_merge(Store(spark, target), feed, merge_batch).read(LATEST_ORDERS)


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert customer fields from the change feed into the documents, leaving orders unchanged.

    A customer without a document gets one with no orders. Returns every document with its
    ``action``: ``inserted``, ``updated`` or ``untouched``.
    """

    def merge_batch(batch: Batch, tx: Transaction) -> None:
        newer_images = upsert_newer_images(
            tx, LATEST_CUSTOMERS, batch.rows, "customer_id"
        )
        customers = newer_images.selectExpr("customer_id AS id", *_CUSTOMER_FIELDS)
        existing_documents = tx.read(
            DOCUMENTS, near=newer_images.selectExpr("customer_id AS _id")
        )
        upsert_fields(existing_documents, customers).write(tx)

    store = open_collection(spark, data_dir, target)
    version = ingest_and_merge(
        store, stream_table(spark, data_dir, "customer_changes"), merge_batch
    )
    changed_ids = version.read(LATEST_CUSTOMERS).selectExpr("customer_id AS _id")
    documents = flag_matches(
        select_headers_with_length(version.read(DOCUMENTS)), changed_ids, "in_feed"
    )
    documents = flag_matches(documents, store.seeds[DOCUMENTS].select("_id"), "old")
    action = first_matching_label(
        untouched=~col("in_feed"), updated=col("old"), inserted=lit(True)
    )
    return documents.select(
        col("_id").alias("customer_id"),
        "name",
        "email",
        "updated_at",
        "deleted_at",
        "support_note",
        "order_elements",
        action.alias("action"),
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain per-customer order totals, with retractions for updates, reassignments and deletes.

    Totals are initialized from the orders table. Returns one row per customer with at least one
    non-deleted order.
    """
    tables = read_tables(
        spark, data_dir, "shop_orders", "shop_order_products", "shop_products"
    )
    feed = stream_table(spark, data_dir, "order_changes")
    return ingest_and_merge(
        Store(spark, target), feed, partial(merge_totals, *tables)
    ).read(CUSTOMER_TOTALS)


def _build_current_shop(
    shop: Shop, version: Version, customer_ids: DataFrame | None = None
) -> Shop:
    """Return the shop tables with feed changes applied.

    ``customer_ids`` only prunes customer partitions, so other customers may also be included.
    """
    customers = version.read(CURRENT_CUSTOMERS, near=customer_ids)
    return replace(
        shop,
        customers=images_to_rows(customers, "customer_id", shop.customers),
        orders=images_to_rows(version.read(CURRENT_ORDERS), "order_id", shop.orders),
    )


def _compute_order_deltas(
    signed_orders: DataFrame, priced_lines: DataFrame
) -> DataFrame:
    """Compute each order's contribution to its customer's totals, multiplied by ``sign``."""
    order_totals = with_line_totals(
        signed_orders.filter(NOT_DELETED).filter("customer_id IS NOT NULL"),
        priced_lines,
    )
    status, sign = col("status"), col("sign")
    return order_totals.select(
        "customer_id",
        sign.alias("orders"),
        when(status.isin(*OPEN_STATUSES), sign).otherwise(0).alias("open_orders"),
        when(status == COMPLETED, sign).otherwise(0).alias("completed_orders"),
        when(status == COMPLETED, sign * col("order_value")).alias("completed_value"),
    )


def _sum_by_customer(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("customer_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("orders", "open_orders", "completed_orders")
        ),
        money_total(F.sum("completed_value")).alias("completed_value"),
    )
