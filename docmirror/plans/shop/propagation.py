"""Jobs that apply statements to the source and update the affected documents in the same commit."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.functions.values import or_zero
from docmirror.operators.changes import (
    NOT_DELETED,
    get_affected_customers,
    filter_shop_by_customers,
)
from docmirror.operators.editing import upsert_documents
from docmirror.operators.keyed import flag_matches
from docmirror.operators.skew import skew_join
from docmirror.operators.unnesting import (
    select_document_headers,
    compute_document_sizes,
    held_orders,
)
from docmirror.plans.shop.deletes import soft_delete
from docmirror.plans.shop.statements import replay_lines
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.shop_copy import SHOP_TABLES, open_shop_copy, read_shop_version
from docmirror.sources.tables import read_table


def delete_source_to_document(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    watermark: datetime = WATERMARK,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply queued customer and order deletes as soft deletes, then sync from the watermark.

    Returns each rebuilt document with its counts of current and dropped orders.
    """
    version = open_shop_copy(spark, data_dir, target, *SHOP_TABLES, DOCUMENTS)
    statements = read_table(spark, data_dir, "shop_statements")
    stored = version.read(DOCUMENTS)
    with version.transaction() as tx:
        for table in ("customers", "orders"):
            soft_delete(tx, table, statements)
        shop = read_shop_version(tx)
        affected = filter_shop_by_customers(
            shop, get_affected_customers(shop.customers, shop.orders, watermark)
        )
        edit = upsert_documents(stored, affected, run_time)
        edit.write(tx)

    orders_before, orders_after = (
        skew_join(
            held_orders(documents), edit.ids, "_id", "left_semi", spread="order_id"
        )
        for documents in (stored, tx.read(DOCUMENTS))
    )
    order_flags = orders_before.selectExpr("*", "false AS kept").union(
        orders_after.selectExpr("*", "true")
    )
    order_flags = order_flags.groupBy("_id", "order_id").agg(
        bool_or("kept").alias("kept")
    )
    counts = order_flags.groupBy("_id").agg(
        expr("count_if(kept) AS order_count"),
        expr("count_if(NOT kept) AS dropped_orders"),
    )
    rebuilt = affected.customers.selectExpr("id AS _id", "deleted_at").join(
        counts, "_id", "left"
    )
    return flag_matches(
        rebuilt, select_document_headers(stored).select("_id"), "stored"
    ).select(
        col("_id").alias("customer_id"),
        "deleted_at",
        (~col("stored")).alias("created"),
        or_zero("order_count"),
        or_zero("dropped_orders"),
    )


def resync_changed_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply queued line statements and rebuild affected documents, which incremental syncs miss.

    Returns each rebuilt document with its number of changed lines and its new size.
    """
    with open_shop_copy(
        spark, data_dir, target, *SHOP_TABLES, DOCUMENTS
    ).transaction() as tx:
        changed_lines = replay_lines(tx, read_table(spark, data_dir, "shop_statements"))
        shop = read_shop_version(tx)
        order_customers = shop.orders.filter(NOT_DELETED).selectExpr(
            "id AS order_id", "customer_id AS id"
        )
        change_counts = (
            changed_lines.join(order_customers, "order_id").groupBy("id").count()
        )
        affected = filter_shop_by_customers(
            shop, shop.customers.join(change_counts, "id", "left_semi")
        )
        upsert_documents(tx.read(DOCUMENTS), affected, run_time).write(tx)
    rebuilt = change_counts.join(affected.customers, "id", "left_semi").toDF(
        "_id", "altered_lines"
    )
    return rebuilt.join(compute_document_sizes(tx.read(DOCUMENTS)), "_id").selectExpr(
        "_id AS customer_id", "altered_lines", "order_count", "line_count"
    )
