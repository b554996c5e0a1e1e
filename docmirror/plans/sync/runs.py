"""Jobs that each run one incremental sync with a different strategy and report on the collection.

``target`` stores the collection and, unless ``state`` overrides its location, the state file.
A new target is initialised from the ``customer_docs`` dump and the watermark ``mark``; an
existing target resumes from its stored state.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.functions.elements import length
from docmirror.functions.values import first_matching_label, or_zero
from docmirror.operators.changes import flag_affected_customers
from docmirror.operators.keyed import flag_matches, union_all
from docmirror.operators.nesting import build_documents
from docmirror.operators.unnesting import (
    compute_document_sizes,
    order_elements,
    explode_non_null_orders,
)
from docmirror.plans.sync.engine import (
    SyncMode,
    SyncOptions,
    SyncRun,
    run_full_load,
    run_sync,
)
from docmirror.sources.collection import open_collection
from docmirror.sources.state import open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop


def full_load_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    state: str | None = None,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Denormalise the four shop tables into one document per customer and set the first watermark.

    Returns the written documents, one row per order and line, with their array positions.
    """
    store = Store(spark, target)
    documents = run_full_load(
        read_shop(spark, data_dir), store, open_state(store, state), clock
    )
    orders = order_elements(documents, "name", "email", "deleted_at", outer=True)
    lines = orders.select(
        "*", posexplode_outer("element.products").alias("index", "product")
    )
    return lines.selectExpr(
        "_id AS customer_id",
        "name",
        "email",
        "deleted_at",
        "int(order_pos) AS order_pos",
        "order_id",
        "element.status",
        "element.created_at AS order_created_at",
        "index + 1 AS product_pos",
        "product.product_id",
        "product.name AS product_name",
        "product.price",
        "product.quantity",
        "product.price_at_time",
    )


def sync_run(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    state: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Run one sync in replace mode, where each upserted document contains only changed orders.

    Logs the run's counts and returns the whole collection, one row per order element.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    options = SyncOptions(SyncMode.REPLACE, report=True)
    run = run_sync(shop, store, open_state(store, state, mark), clock, options)
    fields = ("name", "email", "deleted_at", "synced_at", "support_note")
    return explode_non_null_orders(run.after, *fields).select(
        col("_id").alias("customer_id"),
        *fields,
        "order_id",
        col("element.status").alias("order_status"),
        when(isnotnull("element"), length(col("element.products"))).alias(
            "order_lines"
        ),
    )


def sync_first_run(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    state: str | None = None,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Sync in replace mode with no documents or state, so the watermark defaults to last midnight.

    Returns the new collection, one row per order and line.
    """
    shop = read_shop(spark, data_dir)
    store = Store(spark, target)
    run = run_sync(
        shop, store, open_state(store, state), clock, SyncOptions(SyncMode.REPLACE)
    )
    return _flatten_order_lines(run.after, "email", "deleted_at").drop(
        "product_name", "price"
    )


def sync_run_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    state: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Run one sync in rebuild mode, upserting each document with all its customer's active orders.

    Returns the whole collection, one row per order element and product element.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    run = run_sync(shop, store, open_state(store, state, mark), clock)
    return _flatten_order_lines(
        run.after, "email", "deleted_at", "synced_at", "support_note"
    )


def sync_with_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Rebuild with a lookback window before the watermark to capture late-committed changes.

    Returns one row per rebuilt document, flagging those included only because of the lookback.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    run = run_sync(
        shop, store, open_state(store, mark=mark), clock, SyncOptions(lookback=lookback)
    )
    return _flag_extra_documents(shop, run, "only_by_lookback")


def sync_tracking_products(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild changed customers and customers who ordered a changed product in one run.

    Returns one row per rebuilt document, flagging those included only because a product changed.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    options = SyncOptions(track_products=True)
    run = run_sync(shop, store, open_state(store, mark=mark), clock, options)
    return _flag_extra_documents(shop, run, "only_by_products")


def sync_following_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild changed customers and the previous owners of reassigned orders in one run.

    Returns one row per rebuilt document, flagging those included only because of a reassignment.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    options = SyncOptions(follow_moves=True)
    run = run_sync(shop, store, open_state(store, mark=mark), clock, options)
    return _flag_extra_documents(shop, run, "only_by_moves")


def sync_skip_unchanged(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild documents, but write only those whose content differs from the stored version.

    Returns one row per affected customer with the action: ``insert``, ``update`` or ``skip``.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    options = SyncOptions(skip_unchanged=True)
    run = run_sync(shop, store, open_state(store, mark=mark), clock, options)
    order_counts = run.found.orders.groupBy(col("customer_id").alias("_id")).agg(
        count("*").alias("order_count")
    )
    affected = run.found.customers.selectExpr("id AS _id").join(
        order_counts, "_id", "left"
    )
    affected = flag_matches(affected, run.written_ids, "written")
    affected = flag_matches(affected, run.before.select("_id"), "stored")
    action = first_matching_label(
        skip=~col("written"), update=col("stored"), insert=lit(True)
    )
    return affected.select(
        col("_id").alias("customer_id"), action.alias("action"), or_zero("order_count")
    )


def sync_order_fields(
    shop: Shop, store: Store, mark: datetime = WATERMARK, clock: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild documents, evolving the order element schema to include new source columns.

    Returns every order element in the collection with all its fields and its ``line_count``.
    """
    run = run_sync(shop, store, open_state(store, mark=mark), clock)
    # A run with no writes leaves the stored schema unchanged, so add any new fields here.
    evolved_docs = union_all([run.after, build_documents(run.found, clock).limit(0)])
    element = col("element")
    elements = order_elements(evolved_docs).filter(element.isNotNull())
    order_details = elements.select(
        col("_id").alias("customer_id"),
        "order_id",
        element.dropFields("order_id", "id", "customer_id", "products").alias("fields"),
        length(element["products"]).alias("line_count"),
    )
    return order_details.select("customer_id", "order_id", "fields.*", "line_count")


def _flatten_order_lines(documents: DataFrame, *fields: str) -> DataFrame:
    lines = explode_non_null_orders(documents, *fields).withColumn(
        "product", expr("explode_outer(array_compact(element.products))")
    )
    return lines.selectExpr(
        "_id AS customer_id",
        *fields,
        "order_id",
        "element.status",
        "product.product_id",
        "product.name AS product_name",
        "product.price",
        "product.quantity",
        "product.price_at_time",
    )


def _flag_extra_documents(shop: Shop, run: SyncRun, flag_col: str) -> DataFrame:
    """Return a run's document sizes, with ``flag_col`` true for those a default sync would omit."""
    synced = flag_affected_customers(
        run.found.customers, shop.orders, run.mark
    ).withColumnRenamed("id", "_id")
    synced = flag_matches(synced, run.before.select("_id"), "stored")
    return synced.join(compute_document_sizes(run.after), "_id").selectExpr(
        "_id AS customer_id",
        f"NOT _affected AS {flag_col}",
        "NOT stored AS created",
        "order_count",
        "line_count",
    )
