"""Validate and load raw customer, product and order files.

Every input line gets an ``outcome``: ``loaded``, or the first validation rule it fails. Loaded
lines get consecutive ids in file order, starting after the highest stored id. New rows and
rejected lines are committed atomically, so a failed load leaves no partial writes.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from docmirror import schemas
from docmirror.defaults import RUN_TIME
from docmirror.functions.times import timestamp_literal
from docmirror.functions.values import (
    first_matching_label,
    is_decimal_number,
    parse_price,
    too_long,
)
from docmirror.operators.keyed import flag_matches, union_all
from docmirror.operators.numbering import numbered
from docmirror.operators.skew import skew_join
from docmirror.session import run_concurrently
from docmirror.sources.shop_copy import SHOP_TABLES, open_shop_copy, read_shop_version
from docmirror.sources.store import Version
from docmirror.sources.tables import Shop, read_table, read_tables

IS_LOADED = "outcome = 'loaded'"


@dataclass(frozen=True)
class PreparedLoad:
    """A validated file: all input lines with ``outcome`` and ``id``, and the new rows by table."""

    name: str
    lines: DataFrame
    new_rows: dict[str, DataFrame]

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter(f"NOT {IS_LOADED}").drop("id")


def prepare_customers(
    raw: DataFrame, customers: DataFrame, run_time: datetime
) -> PreparedLoad:
    """Validate customer records, accepting the first valid one for each email not yet stored."""
    error = first_matching_label(
        missing_value=expr("name IS NULL OR email IS NULL"),
        too_long=too_long(col("name"), schemas.CUSTOMER_NAME_LENGTH)
        | too_long(col("email"), schemas.EMAIL_LENGTH),
    )
    first_lines = (
        raw.filter(error.isNull())
        .groupBy("email")
        .agg(F.min("line_no").alias("line_no"))
    )
    accepted = first_lines.join(customers, "email", "left_anti").select("line_no")
    outcome = coalesce(error, expr("if(wins, 'loaded', 'duplicate_email')"))
    validated = (
        flag_matches(raw, accepted, "wins").withColumn("outcome", outcome).drop("wins")
    )

    lines = _with_new_ids(validated, customers)
    rows = lines.filter(IS_LOADED).select(
        "id", "name", "email", *_timestamp_columns(run_time, col("created_at"))
    )
    return PreparedLoad("customers", lines, {"customers": rows})


def prepare_products(
    raw: DataFrame, products: DataFrame, run_time: datetime
) -> PreparedLoad:
    """Validate product records and parse their prices."""
    price = parse_price(col("price"))
    outcome = first_matching_label(
        missing_value=expr("name IS NULL OR price IS NULL"),
        too_long=too_long(col("name"), schemas.PRODUCT_NAME_LENGTH),
        bad_price=~is_decimal_number(col("price")),
        overflow=price.isNull(),
        loaded=lit(True),
    )
    lines = _with_new_ids(raw.withColumn("outcome", outcome), products)
    rows = lines.filter(IS_LOADED).select(
        "id",
        "name",
        price.alias("price"),
        "description",
        *_timestamp_columns(run_time, lit(None)),
    )
    return PreparedLoad("products", lines, {"products": rows})


def prepare_orders(raw: DataFrame, shop: Shop, run_time: datetime) -> PreparedLoad:
    """Validate each order as a whole and record the current product price for each basket item."""
    prices = shop.products.selectExpr("id AS product_id", "price AS price_at_time")
    items = raw.selectExpr("line_no", "explode(basket.product_id) AS product_id")
    unmatched_items = skew_join(
        items, prices, "product_id", "left_anti", spread="line_no"
    )
    customer_ids = shop.customers.selectExpr("id AS customer_id")
    validated = flag_matches(raw, customer_ids, "known", spread="line_no")
    validated = flag_matches(
        validated, unmatched_items.select("line_no").distinct(), "unpriced"
    )
    outcome = first_matching_label(
        too_long=too_long(col("status"), schemas.STATUS_LENGTH),
        unknown_customer=expr("customer_id IS NOT NULL AND NOT known"),
        unknown_product=col("unpriced"),
        duplicate_product=expr(
            "size(array_distinct(basket.product_id)) < size(basket)"
        ),
        loaded=lit(True),
    )
    validated = validated.withColumn("outcome", outcome).drop("known", "unpriced")

    lines = _with_new_ids(validated, shop.orders)
    loaded = lines.filter(IS_LOADED)
    orders = loaded.select(
        "id",
        "customer_id",
        coalesce("status", lit(schemas.DEFAULT_STATUS)).alias("status"),
        *_timestamp_columns(run_time, col("created_at")),
    )
    loaded_items = loaded.selectExpr("id AS order_id", "inline(basket)")
    loaded_items = loaded_items.fillna({"quantity": schemas.DEFAULT_QUANTITY})
    order_products = skew_join(loaded_items, prices, "product_id", spread="order_id")
    return PreparedLoad(
        "orders", lines, {"orders": orders, "order_products": order_products}
    )


def commit_loads(version: Version, *loads: PreparedLoad) -> Version:
    """Append new rows to their tables and rejected lines to ``rejected_<name>`` in one commit."""
    with version.transaction() as tx:
        for load in loads:
            tx.append(f"rejected_{load.name}", load.rejected)
            for table, rows in load.new_rows.items():
                tx.append(table, rows)
    return tx


def load_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the customer file to a copy of the customer table; report each line's outcome.

    A line is rejected for a ``missing_value``, a name or email that is ``too_long``, or a
    ``duplicate_email`` already used by a stored customer or an earlier loaded line.
    """
    version = open_shop_copy(spark, data_dir, target, "customers")
    raw = read_table(spark, data_dir, "new_customers")
    load = prepare_customers(raw, version.read("customers"), run_time)
    stored = (
        commit_loads(version, load)
        .read("customers")
        .select("id", "created_at", "updated_at")
    )
    return _join_stored_rows(load, stored, "name", "email").select(
        "line_no", "outcome", "id", "name", "email", "created_at", "updated_at"
    )


def load_products(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the product file to a copy of the catalogue; report each line's outcome.

    Prices are rounded to cents. A line is rejected for a ``missing_value``, a name that is
    ``too_long``, a ``bad_price`` that is not a plain decimal number, or an ``overflow``.
    """
    version = open_shop_copy(spark, data_dir, target, "products")
    raw = read_table(spark, data_dir, "new_products")
    load = prepare_products(raw, version.read("products"), run_time)
    stored = (
        commit_loads(version, load).read("products").select("id", "price", "created_at")
    )
    return _join_stored_rows(load, stored, "name", "description").select(
        "line_no", "outcome", "id", "name", "price", "description", "created_at"
    )


def load_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the order file to copies of the order and line tables; report each basket item.

    An entire order is rejected for a status that is ``too_long``, an ``unknown_customer``, an
    ``unknown_product`` or a ``duplicate_product``, and is then reported as a single row. Items
    use the product's current price.
    """
    version = open_shop_copy(spark, data_dir, target, *SHOP_TABLES)
    load = prepare_orders(
        read_table(spark, data_dir, "new_orders"), read_shop_version(version), run_time
    )
    shop = read_shop_version(commit_loads(version, load))
    new_orders = shop.orders.join(load.lines, "id", "left_semi")
    new_lines = shop.lines.withColumnRenamed("order_id", "id").join(
        load.lines, "id", "left_semi"
    )
    return _join_stored_rows(load, new_orders.join(new_lines, "id", "left")).selectExpr(
        "line_no",
        "outcome",
        "id AS order_id",
        "customer_id",
        "status",
        "created_at",
        "product_id",
        "quantity",
        "price_at_time",
    )


def bulk_load_shop(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all three files in one commit and return row counts for the four tables.

    Orders may reference only customers and products that were stored before the load.
    """
    version_before = open_shop_copy(spark, data_dir, target, *SHOP_TABLES)
    shop = read_shop_version(version_before)
    customers, products, orders = read_tables(
        spark, data_dir, "new_customers", "new_products", "new_orders"
    )
    loads = run_concurrently(
        spark,
        lambda: prepare_customers(customers, shop.customers, run_time),
        lambda: prepare_products(products, shop.products, run_time),
        lambda: prepare_orders(orders, shop, run_time),
    )
    version_after = commit_loads(version_before, *loads)

    rejected = {load.name: load.rejected for load in loads}
    rejected["order_products"] = rejected["orders"].selectExpr("explode(basket)")
    metrics = {
        "rows_before": shop.tables(),
        "rows_rejected": rejected,
        "rows_after": read_shop_version(version_after).tables(),
    }
    counts = union_all(
        df.selectExpr(f"'{table}' AS table_name", f"count(*) AS {metric}")
        for metric, tables in metrics.items()
        for table, df in tables.items()
    )
    counts = counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_loaded",
        "rows_rejected",
        "rows_after",
    )


def _with_new_ids(validated: DataFrame, existing: DataFrame) -> DataFrame:
    max_id = existing.agg(F.max("id")).first()[0] or 0
    is_loaded = expr(IS_LOADED)
    loaded_first = numbered(validated, "id", [~is_loaded, "line_no"], start=max_id + 1)
    return loaded_first.withColumn("id", when(is_loaded, col("id")))


def _timestamp_columns(run_time: datetime, created_at: Column) -> list[Column]:
    return [
        coalesce(created_at, timestamp_literal(run_time)).alias("created_at"),
        timestamp_literal(run_time).alias("updated_at"),
        lit(None).cast("timestamp_ntz").alias("deleted_at"),
    ]


def _join_stored_rows(
    load: PreparedLoad, stored: DataFrame, *columns: str
) -> DataFrame:
    """Return all input lines with ``columns``, joining the loaded ones to their stored rows."""
    lines = load.lines.select("line_no", "outcome", "id", *columns)
    return union_all([lines.join(stored, "id"), lines.filter(f"NOT {IS_LOADED}")])
