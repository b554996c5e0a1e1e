"""Repair the entire replica by comparing content checksums, regardless of timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docmirror.defaults import RUN_TIME
from docmirror.operators.changes import filter_shop_by_customers, drop_deleted_orders
from docmirror.operators.content import (
    compare_checksums,
    compute_source_checksums,
    compute_stored_checksums,
)
from docmirror.operators.editing import Edit, upsert_documents
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import compute_document_sizes
from docmirror.sources.collection import DOCUMENTS, open_collection
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop


def repair_collection(shop: Shop, store: Store, run_time: datetime) -> DataFrame:
    """Update the collection to match ``shop``, building only missing or mismatched documents.

    Returns the ``action`` taken for every id, with its document's size after the repair.
    """
    version = store.version()
    stored = version.read(DOCUMENTS)
    source_checksums = compute_source_checksums(
        drop_deleted_orders(shop), narrow_lines=False
    )
    actions = stage(
        compare_checksums(source_checksums, compute_stored_checksums(stored))
    )
    mismatched_ids = actions.filter("action != 'keep'").select("_id")
    customers = shop.customers.join(mismatched_ids.toDF("id"), "id", "left_semi")
    rebuilt = upsert_documents(
        stored, filter_shop_by_customers(shop, customers), run_time
    ).documents
    repaired = Edit(mismatched_ids, rebuilt).commit(version)

    sizes = compute_document_sizes(repaired, "support_note", "synced_at")
    return actions.join(sizes, "_id", "left").selectExpr(
        "_id AS customer_id",
        "action",
        "order_count",
        "line_count",
        "support_note",
        "synced_at",
    )


def repair_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert missing documents, rewrite drifted ones and remove orphans.

    The watermark and correct documents, including their ``synced_at``, are left unchanged.
    Returns every id with its ``action``: ``insert``, ``rewrite``, ``remove`` or ``keep``.
    """
    return repair_collection(
        read_shop(spark, data_dir), open_collection(spark, data_dir, target), run_time
    )
