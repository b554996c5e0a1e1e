"""Streaming jobs that append each change exactly once, despite duplicate or late delivery."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from docmirror.functions.elements import length, order_value
from docmirror.functions.values import first_matching_label, format_id_list
from docmirror.operators.nesting import (
    build_order_element,
    join_lines_to_products,
    with_products,
)
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import new_scratch_path, stage
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS, stream_feeds
from docmirror.sources.store import Store, Transaction
from docmirror.sources.tables import read_tables, stream_table
from docmirror.streaming.runner import (
    Batch,
    ingest_and_merge,
    append_available_rows,
    with_commit_day,
)

ORDER_ELEMENTS = "order_elements"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_elements(
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    batch: Batch,
    tx: Transaction,
) -> None:
    """Append an order element for each change in the batch that has not been processed yet.

    Duplicates share the original's commit day, so deduplication scans only those partitions.
    """
    new_changes = with_commit_day(batch.rows.distinct())
    if tx.has(ORDER_ELEMENTS):
        existing = tx.read(ORDER_ELEMENTS, near=with_commit_day(batch.rows))
        new_changes = new_changes.join(existing, "change_id", "left_anti")
    new_changes = stage(new_changes.withColumnRenamed("order_id", "id"))

    order_ids = new_changes.select("id").distinct()
    order_products = with_products(
        order_ids, join_lines_to_products(lines, products, order_ids)
    )
    customer_ids = new_changes.selectExpr("customer_id AS id").distinct()
    emails = customers.join(customer_ids, "id", "left_semi").selectExpr(
        "id AS customer_id", "email"
    )
    with_email = skew_join(
        new_changes, emails, "customer_id", "left", spread="change_id"
    )
    enriched = skew_join(
        with_email, order_products, "id", spread="change_id", drawn_from=new_changes
    )
    element = build_order_element(
        new_changes.drop(*COMMIT_ORDER_COLUMNS, "commit_day")
    ).alias("element")
    elements = enriched.select(
        *COMMIT_ORDER_COLUMNS, "commit_day", "customer_id", "email", element
    )
    tx.append(ORDER_ELEMENTS, elements, key="commit_day")


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write both feeds to a single deduplicated change log, partitioned by commit day.

    Duplicates can arrive arbitrarily late, so deduplication state never expires and is kept on disk.
    """
    output_dir = target or new_scratch_path(spark, "change-log")
    change_type = first_matching_label(
        delete=isnotnull("deleted_at"),
        insert=expr("created_at = updated_at"),
        update=lit(True),
    )
    changes = with_commit_day(stream_feeds(spark, data_dir)).select(
        "feed",
        "change_id",
        "committed_at",
        "commit_day",
        "row_id",
        col("customer_id").alias("document_id"),
        change_type.alias("kind"),
    )
    deduplicated = changes.dropDuplicates(["feed", "change_id"])
    with _temporary_config_defaults(spark, _ROCKSDB_STATE_CONFIG):
        return append_available_rows(
            deduplicated,
            f"{output_dir}/log",
            f"{output_dir}/checkpoint",
            ["commit_day"],
        )


def stream_enrich_orders(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Enrich each order change with product and customer data to build an order element.

    Elements are appended to the ``order_elements`` table, so downstream document writers need
    no further lookups. Returns the totals for each element.
    """
    tables = read_tables(
        spark, data_dir, "shop_customers", "shop_order_products", "shop_products"
    )
    feed = stream_table(spark, data_dir, "order_changes")
    version = ingest_and_merge(
        Store(spark, target), feed, partial(append_elements, *tables)
    )
    products = col("element.products")
    return version.read(ORDER_ELEMENTS).select(
        "change_id",
        "element.order_id",
        "customer_id",
        "element.status",
        "email",
        length(products).alias("line_count"),
        format_id_list(products["product_id"]).alias("product_ids"),
        order_value(products).alias("order_value"),
    )


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
