"""Watermark-based change detection that selects the source rows for a run.

All watermark comparisons are strict, and a null timestamp is never after the watermark. The
predicates are plain disjunctions of column comparisons, so a database can use its indexes.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from docmirror.functions.times import timestamp_literal
from docmirror.operators.keyed import flag_matches, union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.sources.tables import Shop

NOT_DELETED = "deleted_at IS NULL"


def any_after(watermark: datetime, *columns: str) -> Column:
    """Return whether any of the timestamp ``columns`` is after ``watermark``."""
    bound = timestamp_literal(watermark)
    return reduce(or_, (col(column) > bound for column in columns))


def touched(watermark: datetime) -> Column:
    """Return whether a row was updated or deleted after ``watermark``."""
    return any_after(watermark, "updated_at", "deleted_at")


def is_newly_deleted(watermark: datetime) -> Column:
    """Return whether a row was deleted after ``watermark``."""
    return any_after(watermark, "deleted_at")


def is_customer_changed(watermark: datetime) -> Column:
    """Return whether a customer was created or updated after ``watermark``, or ever deleted."""
    return (
        any_after(watermark, "created_at", "updated_at") | col("deleted_at").isNotNull()
    )


def is_order_attached(watermark: datetime) -> Column:
    """Return whether an order was updated after ``watermark``, or ever deleted.

    Such orders are synced along with a changed customer.
    """
    return any_after(watermark, "updated_at") | col("deleted_at").isNotNull()


def is_product_changed(watermark: datetime) -> Column:
    """Return whether a product was created, updated or deleted after ``watermark``."""
    return any_after(watermark, "created_at", "updated_at", "deleted_at")


def with_deletion_time(
    customers: DataFrame, watermark: datetime, run_time: datetime
) -> DataFrame:
    """Set ``deleted_at`` to ``run_time`` for customers deleted after ``watermark``."""
    deleted_at = when(
        is_newly_deleted(watermark), timestamp_literal(run_time)
    ).otherwise(col("deleted_at"))
    return customers.withColumn("deleted_at", deleted_at)


def filter_orders_by_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``orders`` that belong to one of ``customers``."""
    customer_ids = customers.selectExpr("id AS customer_id")
    return skew_join(
        orders, customer_ids, "customer_id", "left_semi", spread="id"
    ).select(orders.columns)


def drop_deleted_orders(shop: Shop) -> Shop:
    """Return the shop without its soft-deleted orders, which is what a full copy contains."""
    return replace(shop, orders=shop.orders.filter(NOT_DELETED))


def filter_shop_by_customers(shop: Shop, customers: DataFrame) -> Shop:
    """Filter the shop to ``customers`` and all their non-deleted orders.

    Both are staged, so that the source is read once and every later step sees the same rows.
    """
    customers = stage(customers)
    orders = stage(
        filter_orders_by_customers(customers, shop.orders.filter(NOT_DELETED))
    )
    return replace(shop, customers=customers, orders=orders)


def get_attached_orders(
    customers: DataFrame, orders: DataFrame, watermark: datetime
) -> DataFrame:
    """Return changed customers' orders that were updated after ``watermark`` or ever deleted."""
    changed = customers.filter(is_customer_changed(watermark))
    return filter_orders_by_customers(
        changed, orders.filter(is_order_attached(watermark))
    )


def lone_orders(
    customers: DataFrame, orders: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the orders updated or deleted after ``watermark`` whose customer was not.

    Orders with an unknown or null customer are included.
    """
    customer_ids = customers.filter(touched(watermark)).selectExpr("id AS customer_id")
    return skew_join(
        orders.filter(touched(watermark)),
        customer_ids,
        "customer_id",
        "left_anti",
        spread="id",
    )


def get_orders_to_sync(
    customers: DataFrame, orders: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the orders of ``customers`` that ``get_attached_orders`` or ``lone_orders`` selects.

    Uses a single join and returns each order once.
    """
    customer_flags = customers.select("id", is_customer_changed(watermark)).toDF(
        "customer_id", "_owner_changed"
    )
    candidates = skew_join(
        orders.filter(is_order_attached(watermark)),
        customer_flags,
        "customer_id",
        spread="id",
    )
    return candidates.filter(col("_owner_changed") | touched(watermark)).select(
        orders.columns
    )


def flag_affected_customers(
    customers: DataFrame,
    orders: DataFrame,
    watermark: datetime,
    extra_ids: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add an ``_affected`` flag to each customer.

    A customer is affected if it changed, has an order updated or deleted after ``watermark``,
    or appears as a ``customer_id`` in ``extra_ids``.
    """
    id_sources = [orders.filter(touched(watermark)), *extra_ids]
    ids = union_all(df.selectExpr("customer_id AS id") for df in id_sources).distinct()
    flagged = flag_matches(customers, ids, "_affected")
    return flagged.withColumn(
        "_affected",
        when(is_customer_changed(watermark), True).otherwise(col("_affected")),
    )


def get_affected_customers(
    customers: DataFrame,
    orders: DataFrame,
    watermark: datetime,
    extra_ids: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the customers whose documents are synced by a run starting from ``watermark``."""
    return (
        flag_affected_customers(customers, orders, watermark, extra_ids)
        .filter("_affected")
        .drop("_affected")
    )


def get_changed_product_lines(shop: Shop, watermark: datetime) -> DataFrame:
    """Return the lines of non-deleted orders whose product changed after ``watermark``.

    The result has ``product_id``, ``order_id`` and ``customer_id``.
    """
    changed_ids = shop.products.filter(is_product_changed(watermark)).selectExpr(
        "id AS product_id"
    )
    lines = skew_join(
        shop.lines, changed_ids, "product_id", "left_semi", spread="order_id"
    )
    orders = shop.orders.filter(NOT_DELETED).selectExpr("id AS order_id", "customer_id")
    return lines.select("product_id", "order_id").join(orders, "order_id")
