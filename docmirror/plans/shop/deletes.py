"""Apply soft deletes and purge customers that were soft-deleted before a cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from docmirror.functions.times import timestamp_literal
from docmirror.functions.values import or_zero
from docmirror.operators.changes import NOT_DELETED, filter_orders_by_customers
from docmirror.operators.keyed import flag_matches
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import select_document_headers
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.shop_copy import open_shop_copy
from docmirror.sources.store import Transaction
from docmirror.sources.tables import read_table

PURGE_BEFORE = datetime(2025, 4, 1)

_KEY_COLUMNS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
}


def soft_delete(tx: Transaction, table: str, statements: DataFrame) -> DataFrame:
    """Soft-delete rows of ``table`` as of their latest delete statement, without cascading.

    Returns ``id`` and ``deletes``, the number of delete statements, for each affected row.
    """
    delete_statements = statements.filter(
        (col("table_name") == table) & (col("verb") == "delete")
    )
    deletes = delete_statements.groupBy(col(_KEY_COLUMNS[table]).alias("id")).agg(
        F.max("executed_at").alias("deleted_at"),
        count_distinct("statement_id").alias("deletes"),
    )
    rows = tx.read(table).drop("deleted_at").join(deletes, "id")
    rows = stage(rows.withColumn("updated_at", col("deleted_at")))
    tx.replace(table, rows.select("id"), rows.drop("deletes"))
    return rows.select("id", "deletes")


def purge(tx: Transaction, cutoff: datetime) -> DataFrame:
    """Purge and list customers deleted before ``cutoff``; cascade to orders, lines and documents."""
    customers = stage(
        tx.read("customers").filter(col("deleted_at") < timestamp_literal(cutoff))
    )
    orders = stage(filter_orders_by_customers(customers, tx.read("orders")))
    lines = tx.read("order_products").join(
        orders.selectExpr("id AS order_id", "customer_id"), "order_id"
    )
    document_ids = select_document_headers(tx.read(DOCUMENTS)).selectExpr(
        "_id AS customer_id"
    )

    tx.remove("customers", customers.select("id"))
    tx.remove("orders", orders.select("id"))
    tx.remove("order_products", lines.select("order_id", "product_id"))
    tx.remove(DOCUMENTS, customers.selectExpr("id AS _id"))

    order_counts = orders.groupBy("customer_id").agg(
        count("*").alias("orders_removed"),
        count_if(expr(NOT_DELETED)).alias("live_orders_removed"),
    )
    line_counts = lines.groupBy("customer_id").agg(count("*").alias("lines_removed"))
    counts = map(or_zero, ("orders_removed", "live_orders_removed", "lines_removed"))
    purged = (
        customers.selectExpr("id AS customer_id", "deleted_at")
        .join(order_counts, "customer_id", "left")
        .join(line_counts, "customer_id", "left")
        .select("customer_id", "deleted_at", *counts)
    )
    return flag_matches(purged, document_ids, "document_removed")


def soft_delete_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply queued customer deletes as soft deletes, without cascading to orders.

    The row is kept and gets the timestamp of its latest delete, even if it was already deleted.
    Returns every customer with its ``deletes`` and ``live_orders`` counts.
    """
    version = open_shop_copy(spark, data_dir, target, "customers", "orders")
    with version.transaction() as tx:
        deletes = soft_delete(
            tx, "customers", read_table(spark, data_dir, "shop_statements")
        )
    previous_state = version.read("customers").selectExpr(
        "id", "deleted_at IS NOT NULL AS was_deleted"
    )
    live_orders = (
        version.read("orders")
        .filter(NOT_DELETED)
        .groupBy(col("customer_id").alias("id"))
    )
    customers = (
        tx.read("customers")
        .join(previous_state, "id")
        .join(deletes, "id", "left")
        .join(live_orders.agg(count("*").alias("live_orders")), "id", "left")
    )
    return customers.select(
        "id",
        "updated_at",
        "deleted_at",
        or_zero("deletes"),
        "was_deleted",
        or_zero("live_orders"),
    )


def purge_deleted_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: datetime = PURGE_BEFORE,
) -> DataFrame:
    """Hard-delete customers soft-deleted before ``cutoff``, so syncs stop resending them.

    Their orders, lines and documents are removed in the same commit.
    Returns each purged customer with the counts of rows removed.
    """
    tables = ("customers", "orders", "order_products", DOCUMENTS)
    with open_shop_copy(spark, data_dir, target, *tables).transaction() as tx:
        return purge(tx, cutoff)
