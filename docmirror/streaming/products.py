"""Stream changes to products and order lines: renames, prices, quantities and deleted lines.

For each product and line referenced by a statement, a state table stores the latest value of
every field along with its ordering key. Merging takes the maximum of two such entries, so
statements may arrive late, duplicated or out of order.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from docmirror.defaults import RUN_TIME
from docmirror.operators.changes import (
    NOT_DELETED,
    filter_shop_by_customers,
    drop_deleted_orders,
)
from docmirror.operators.editing import upsert_documents
from docmirror.operators.nesting import build_documents
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import prune_element_fields, order_elements
from docmirror.plans.shop.statements import (
    STATEMENT_ORDER_COLUMNS,
    validate_product_statements,
    parse_line_statements,
)
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.store import Store, Transaction, Version
from docmirror.sources.tables import Shop, read_shop, stream_table
from docmirror.streaming.runner import Batch, ingest_and_merge

PRODUCT_EDITS = "product_edits"
LINE_EDITS = "line_edits"

_LINE_KEY = ["order_id", "product_id"]


def product_edits(statements: DataFrame) -> DataFrame:
    """Return the product ``id`` and the new ``name`` and ``price`` from each valid update."""
    valid_updates = validate_product_statements(statements).filter(
        "verb = 'update' AND reason IS NULL"
    )
    return valid_updates.select("id", _placed("name"), _placed("price"))


def line_edits(statements: DataFrame) -> DataFrame:
    """Return each line statement's new ``quantity`` and its delete flag, ``removes``."""
    is_delete = (col("verb") == "delete").alias("removes")
    return parse_line_statements(statements).select(
        *_LINE_KEY, _placed("quantity"), is_delete
    )


def merge_edits(shop: Shop, clock: datetime, batch: Batch, tx: Transaction) -> None:
    """Rebuild the documents that embed an edited product or line. The first batch does a full build."""
    product_keys = _remember(tx, PRODUCT_EDITS, product_edits(batch.rows), ["id"])
    line_keys = _remember(tx, LINE_EDITS, line_edits(batch.rows), _LINE_KEY)
    if not tx.has(DOCUMENTS):
        full_shop = _apply_edits(drop_deleted_orders(shop), tx)
        tx.overwrite(
            DOCUMENTS, build_documents(full_shop, clock, narrow_lines=False), "_id"
        )
        return

    product_ids = product_keys.toDF("product_id")
    product_lines = skew_join(
        shop.lines, product_ids, "product_id", "left_semi", spread="order_id"
    )
    order_ids = (
        product_lines.select("order_id").union(line_keys.select("order_id")).toDF("id")
    )
    affected_orders = shop.orders.filter(NOT_DELETED).join(
        stage(order_ids), "id", "left_semi"
    )
    document_ids = stage(affected_orders.selectExpr("customer_id AS _id").distinct())
    shop_subset = filter_shop_by_customers(
        shop, shop.customers.join(document_ids.toDF("id"), "id", "left_semi")
    )
    subset_lines = shop.lines.join(
        shop_subset.orders.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    shop_subset = _apply_edits(replace(shop_subset, lines=stage(subset_lines)), tx)
    upsert_documents(tx.read(DOCUMENTS, near=document_ids), shop_subset, clock).write(
        tx
    )


def stream_product_and_line_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Propagate streamed product and line changes to every document that embeds them.

    These changes update no customer or order timestamp, so polling misses them. A deleted
    product remains in the orders that contain it. Returns one row per product element.
    """
    statements = stream_table(spark, data_dir, "shop_statements")
    relevant_statements = statements.filter(
        col("table_name").isin("products", "order_products")
    )
    merge = partial(merge_edits, read_shop(spark, data_dir), clock)
    documents = ingest_and_merge(Store(spark, target), relevant_statements, merge).read(
        DOCUMENTS
    )
    orders = order_elements(prune_element_fields(documents, "products"))
    products = orders.selectExpr(
        "_id AS customer_id", "order_id", "inline(element.products)"
    )
    return products.withColumnRenamed("name", "product_name")


def _placed(column: str) -> Column:
    """Wrap a non-null value in a struct led by the statement order, so ``max`` picks the latest."""
    versioned_value = struct(*STATEMENT_ORDER_COLUMNS, col(column).alias("value"))
    return when(isnotnull(column), versioned_value).alias(f"new_{column}")


def _remember(
    tx: Transaction, table: str, edits: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``edits`` into ``table`` and return their distinct keys."""
    edits = stage(edits.dropna(subset=list(key_columns)))
    keys = edits.select(*key_columns)
    stored_edits = tx.read(table, like=edits, near=keys).join(
        keys, list(key_columns), "left_semi"
    )
    latest_values = (
        F.max(name).alias(name) for name in edits.columns if name not in key_columns
    )
    tx.replace(
        table,
        keys,
        stored_edits.unionByName(edits).groupBy(*key_columns).agg(*latest_values),
    )
    return keys.distinct()


def _apply_edits(shop: Shop, version: Version) -> Shop:
    def with_edits(
        table: DataFrame, edits: DataFrame, join_keys: list[str], *columns: str
    ) -> DataFrame:
        updated_columns = {
            name: coalesce(f"new_{name}.value", name) for name in columns
        }
        return table.join(edits, join_keys, "left").withColumns(updated_columns)

    lines = with_edits(
        shop.lines, version.read(LINE_EDITS, near=shop.lines), _LINE_KEY, "quantity"
    )
    products = with_edits(
        shop.products, version.read(PRODUCT_EDITS), ["id"], "name", "price"
    )
    staged_products = stage(products.select("id", "name", "price"))
    return replace(
        shop, lines=lines.filter("removes IS NOT TRUE"), products=staged_products
    )
