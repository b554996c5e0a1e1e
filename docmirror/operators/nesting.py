"""Denormalize flat tables into nested documents.

Children are aggregated before they are joined to their parents: lines by order, then orders by
customer. Order elements are therefore built in parallel, however many a customer has, and only
the finished elements are collected into the single document row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
)

from docmirror.functions.times import iso_text
from docmirror.functions.values import or_zero
from docmirror.operators.sieve import split_by_keys
from docmirror.operators.skew import skew_join
from docmirror.schemas import TIME_COLUMNS
from docmirror.sources.partitioning import Partitioning
from docmirror.sources.tables import Shop

PRODUCT_FIELDS = ("product_id", "name", "price", "quantity", "price_at_time")


def group_for_collect(
    df: DataFrame, partition_by: Sequence[Column | str], *subkeys: str
) -> GroupedData:
    """Group ``df`` by ``partition_by`` and any ``subkeys``, in preparation for ``collect_list``.

    Partial aggregation does not shrink lists, so the rows are shuffled unaggregated. Once they
    are sorted, Spark can build each list in a single step.
    """
    return (
        df.repartition(*partition_by)
        .sortWithinPartitions(*partition_by, *subkeys)
        .groupBy(*partition_by, *subkeys)
    )


def join_lines_to_products(
    lines: DataFrame, products: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Inner join order lines to ``products``, adding the current product name and price.

    If ``orders`` is given, the lines are filtered to those orders before the shuffle by product.
    The catalogue grows with the shop: Spark broadcasts it while it is small, and beyond that
    the hot product keys are salted.
    """
    filtered_lines = lines
    if orders is not None:
        filtered_lines, _ = split_by_keys(lines, orders.selectExpr("id AS order_id"))
    catalogue = products.selectExpr("id AS product_id", "name", "price")
    priced_lines = skew_join(
        filtered_lines, catalogue, "product_id", spread="order_id", drawn_from=lines
    )
    return priced_lines.select("order_id", *PRODUCT_FIELDS)


def with_products(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Add ``products``, an array of each order's lines sorted by product id, empty if it has none."""
    by_order = group_for_collect(
        priced_lines.withColumnRenamed("order_id", "id"), ["id"]
    )
    nested = by_order.agg(
        sort_array(collect_list(struct(*PRODUCT_FIELDS))).alias("products")
    )
    return orders.join(nested, "id", "left").withColumn(
        "products", coalesce("products", array())
    )


def with_line_totals(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Add each order's ``line_count`` and ``order_value`` without nesting its lines."""
    totals = priced_lines.groupBy(col("order_id").alias("id")).agg(
        expr("count(*) AS line_count"),
        expr("sum(quantity * price_at_time) AS order_value"),
    )
    return orders.join(totals, "id", "left").withColumns(
        {
            "line_count": or_zero("line_count"),
            "order_value": expr("coalesce(order_value, 0)"),
        }
    )


def build_order_element(orders: DataFrame, **other_fields: Column) -> Column:
    """Build a document's order struct from the columns of ``orders`` plus ``products``.

    Non-standard columns come after ``products``, so schema evolution only appends fields to
    older elements.
    """
    null_id = expr("bigint(NULL)")
    source_fields = _to_document_fields(orders)
    fields = {
        "order_id": col("id"),
        "id": null_id,
        "customer_id": null_id,
        **{name: source_fields[name] for name in ("status", *TIME_COLUMNS)},
        "products": col("products"),
        **other_fields,
    }
    fields |= {
        name: value for name, value in source_fields.items() if name not in fields
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def to_customer_fields(customers: DataFrame) -> DataFrame:
    """Return top-level document fields: ``_id`` and every column, with timestamps as ISO strings."""
    fields = (
        value.alias(name) for name, value in _to_document_fields(customers).items()
    )
    return customers.select(col("id").alias("_id"), *fields)


def content_hash(fields: Sequence[str]) -> Column:
    """Return the MD5 of a document's source ``fields`` and orders, independent of session config."""
    content = struct(*sorted(fields), "orders")
    return md5(to_json(content, {"ignoreNullFields": "true"}))


def nest_orders(
    headers: DataFrame,
    orders: DataFrame,
    order_by: Sequence[str],
    element: Column,
    key: Sequence[str] = ("_id",),
) -> DataFrame:
    """Add an ``orders`` array to each header, sorted by ``order_by``.

    The array contains the ``element`` of each order that matches the header on ``key``.
    """
    fields = struct(*(column for column in headers.columns if column not in key))
    sortable_item = struct(*order_by, element.alias("item"))
    combined = headers.select(*key, fields.alias("head")).unionByName(
        orders.dropna(subset=list(key)).select(*key, sortable_item.alias("slot")),
        allowMissingColumns=True,
    )
    # Match the store's file partitioning so the finished documents need no further shuffle.
    partition_by = [Partitioning.of(headers, key[0]).file, *key[1:]]
    nested = group_for_collect(combined, partition_by, key[0]).agg(
        first("head", ignorenulls=True).alias("head"),
        expr("sort_array(collect_list(slot)).item AS orders"),
    )
    return nested.filter("head IS NOT NULL").select(*key, "head.*", "orders")


def stamped(
    documents: DataFrame, source_fields: Sequence[str], run_time: datetime
) -> DataFrame:
    """Add sync metadata: the content hash as ``_hash`` and ``run_time`` as ``synced_at``."""
    return documents.withColumns(
        {"_hash": content_hash(source_fields), "synced_at": lit(run_time.isoformat())}
    )


def build_documents(
    shop: Shop,
    run_time: datetime,
    extra_fields: DataFrame | None = None,
    *,
    narrow_lines: bool = True,
) -> DataFrame:
    """Build one document per customer, with all its orders in ``shop`` and sync metadata.

    ``extra_fields`` is joined on ``_id`` to add fields that the source lacks, such as those of
    the stored documents. Disable ``narrow_lines`` when the orders cover most of the table, as
    pre-filtering the lines then costs more than it saves.
    """
    headers = to_customer_fields(shop.customers)
    if extra_fields is not None:
        extra_fields = extra_fields.drop(*shop.customers.columns, "_hash", "synced_at")
        headers = headers.join(extra_fields, "_id", "left")
    priced_lines = join_lines_to_products(
        shop.lines, shop.products, shop.orders if narrow_lines else None
    )
    orders = with_products(shop.orders, priced_lines).withColumn(
        "_id", col("customer_id")
    )
    documents = nest_orders(headers, orders, ["id"], build_order_element(shop.orders))
    return stamped(documents, shop.customers.columns, run_time)


def _to_document_fields(df: DataFrame) -> dict[str, Column]:
    return {
        name: iso_text(col(name)) if dtype == "timestamp_ntz" else col(name)
        for name, dtype in df.dtypes
    }
