"""Metrics for the changes extracted and written by a sync run."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from docmirror.defaults import WATERMARK
from docmirror.operators.changes import is_customer_changed, is_newly_deleted, touched
from docmirror.operators.keyed import union_all
from docmirror.operators.unnesting import held_orders
from docmirror.sources.collection import create_empty_collection, read_documents
from docmirror.sources.tables import read_tables

log = logging.getLogger(__name__)


def count_operations(
    customers: DataFrame,
    orders: DataFrame,
    headers: DataFrame,
    orphaned_docs: DataFrame,
    mark: datetime,
) -> DataFrame:
    """Return one row with a run's change set sizes and write operation counts.

    Upserts are applied first, then soft deletes, then order removals. An operation is *matched*
    if its document exists at that point, and also *modified* unless it has nothing to remove.
    ``headers`` must include every stored document targeted by an operation, and
    ``orphaned_docs`` must include those whose source customer no longer exists.
    """
    is_deleted = is_newly_deleted(mark)
    removals = orders.filter(is_deleted).selectExpr(
        "customer_id AS _id", "id AS order_id"
    )
    matched_removals = removals.join(
        held_orders(orphaned_docs), ["_id", "order_id"], "left_semi"
    )
    flags = [
        customers.select(
            col("id").alias("_id"),
            lit(True).alias("known"),
            is_customer_changed(mark).alias("changed"),
            touched(mark).alias("touched"),
            is_deleted.alias("marks"),
        ),
        orders.filter(touched(mark)).select(
            col("customer_id").alias("_id"),
            lit(True).alias("orders"),
            is_deleted.alias("pulls"),
        ),
        headers.selectExpr("_id", "true AS stored"),
        matched_removals.selectExpr("_id", "true AS held"),
    ]
    flags = union_all(flags)
    counts_by_document = flags.groupBy("_id").agg(
        *(count_if(flag).alias(flag) for flag in flags.columns if flag != "_id")
    )
    metric_exprs = {
        "changed_customers": "changed",
        "lone_orders": "if(touched = 1, 0, orders)",
        "deleted_customers": "marks",
        "deleted_orders": "pulls",
        "operations": "sent + marks + pulls",
        "upserted": "sent * (1 - stored)",
        "matched": "sent * stored + marks + if(known + stored > 0, pulls, 0)",
        "modified": "sent * stored + marks + if(known = 1, pulls, held)",
    }
    return counts_by_document.withColumn(
        "sent", F.expr("if(changed + orders > 0, known, 0)")
    ).selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def count_change_sets(
    customers: DataFrame, orders: DataFrame, mark: datetime
) -> dict[str, int]:
    """Return the run metrics that do not depend on the target's contents."""
    empty_collection = create_empty_collection(customers.sparkSession)
    counts = count_operations(
        customers, orders, empty_collection, empty_collection, mark
    )
    return counts.drop("upserted", "matched", "modified").first().asDict()


def count_duplicate_emails(stored: DataFrame, customers_to_sync: DataFrame) -> int:
    """Count the emails shared by multiple documents after upserting ``customers_to_sync``."""
    incoming_emails = customers_to_sync.selectExpr("id AS _id", "email")
    emails = (
        stored.select("_id", "email")
        .join(incoming_emails, "_id", "left_anti")
        .union(incoming_emails)
    )
    return (
        emails.filter("email IS NOT NULL")
        .groupBy("email")
        .count()
        .filter("count > 1")
        .count()
    )


def log_counts(counts: dict[str, int]) -> dict[str, int]:
    """Log a run's counts on one line and return them."""
    log.info(
        "Run report: %s", ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return counts


def sync_run_metrics(
    spark: SparkSession, data_dir: str, *, mark: datetime = WATERMARK
) -> DataFrame:
    """Compute the metrics for a sync as a dry run, without writing anything.

    Returns one row with the sizes of the four change sets and the operation counts that a
    document database would report as ``upserted``, ``matched`` and ``modified``.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    stored = read_documents(spark, data_dir)
    return count_operations(customers, orders, stored, stored, mark)
