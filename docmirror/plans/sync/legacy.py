"""Build documents in the legacy schema for consumers that have not been migrated yet.

The schema has two order element shapes, and its quirks are preserved intentionally. An order
extracted with its customer has ``order_id``, and null instead of an empty product list. An
order extracted on its own has ``id`` and ``customer_id``, and is not matched by removals. An
order extracted both ways appears twice.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, lit, when

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.functions.values import first_matching_label, holds
from docmirror.operators.changes import (
    get_affected_customers,
    get_attached_orders,
    lone_orders,
    is_newly_deleted,
    with_deletion_time,
)
from docmirror.operators.keyed import union_all
from docmirror.operators.nesting import (
    to_customer_fields,
    nest_orders,
    build_order_element,
    join_lines_to_products,
    stamped,
    with_products,
)
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import explode_non_null_orders
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop


def build_legacy_documents(shop: Shop, mark: datetime, clock: datetime) -> DataFrame:
    """Build legacy-schema documents for the customers affected by changes since ``mark``."""
    customers = stage(get_affected_customers(shop.customers, shop.orders, mark))
    attached_orders = get_attached_orders(customers, shop.orders, mark).filter(
        ~holds(is_newly_deleted(mark))
    )
    order_dfs = [
        attached_orders.withColumn("alone", lit(False)),
        lone_orders(customers, shop.orders, mark).withColumn("alone", lit(True)),
    ]
    orders = stage(union_all(order_dfs).filter("customer_id IS NOT NULL"))

    is_standalone = col("alone")
    element = build_order_element(
        shop.orders,
        order_id=when(~is_standalone, col("id")),
        id=when(is_standalone, col("id")),
        customer_id=when(is_standalone, col("customer_id")),
        products=when(is_standalone | (array_size("products") > 0), col("products")),
    )
    headers = to_customer_fields(with_deletion_time(customers, mark, clock))
    enriched_orders = with_products(
        orders, join_lines_to_products(shop.lines, shop.products, orders)
    )
    documents = nest_orders(
        headers,
        enriched_orders.withColumn("_id", col("customer_id")),
        ["alone", "id"],
        element,
    )
    return stamped(documents, customers.columns, clock)


def sync_run_legacy_shapes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Write a run's documents in the legacy schema and return each order element with its shape.

    Run this alongside the legacy writer during a migration to compare outputs. ``shape`` is
    the name of the field that contains the order id.
    """
    documents = build_legacy_documents(read_shop(spark, data_dir), mark, clock)
    shape = first_matching_label(
        order_id=col("element.order_id").isNotNull(), id=col("element.id").isNotNull()
    )
    return explode_non_null_orders(
        Store(spark, target).save(DOCUMENTS, documents)
    ).select(
        col("_id").alias("customer_id"),
        shape.alias("shape"),
        "order_id",
        "element.status",
        expr(
            "if(order_id IS NULL, NULL, element.deleted_at IS NOT NULL) AS is_deleted"
        ),
        expr("bigint(array_size(element.products)) AS line_count"),
    )
