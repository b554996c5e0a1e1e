"""Version history and point-in-time queries over the change feeds."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from docmirror.defaults import RUN_TIME
from docmirror.functions.times import timestamp_literal
from docmirror.functions.values import differs, first_matching_label
from docmirror.operators.changes import NOT_DELETED
from docmirror.operators.images import get_latest_images, apply_latest_images
from docmirror.operators.keyed import union_all
from docmirror.operators.nesting import build_documents
from docmirror.operators.staging import stage
from docmirror.operators.timeline import Timeline, nearest, total
from docmirror.operators.unnesting import compute_document_sizes
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop, read_table, read_tables

_IS_DELETED = "deleted_at IS NOT NULL AS is_deleted"


def order_versions(order_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's customer, status and deletion flag."""
    images = order_changes.selectExpr(
        "order_id", *COMMIT_ORDER_COLUMNS, "customer_id", "status", _IS_DELETED
    )
    state = struct("customer_id", "status", "is_deleted")
    is_new_version = col("opens")
    timeline = (
        Timeline.of(images, "order_id", COMMIT_ORDER_COLUMNS, distinct=True)
        .scan(previous=nearest(state), later_images=total(lit(1), after=True))
        .with_columns(opens=differs(state, col("previous")))
        .scan(
            earlier_versions=total(is_new_version.cast("int")),
            next=nearest(
                when(is_new_version, struct("committed_at", "later_images")), after=True
            ),
        )
    )
    return timeline.rows.filter(is_new_version).selectExpr(
        "order_id",
        "earlier_versions + 1 AS version",
        "change_id",
        "customer_id",
        "status",
        "is_deleted",
        "committed_at AS valid_from",
        "next.committed_at AS valid_to",
        "later_images - coalesce(next.later_images, -1) AS images",
    )


def with_customer_as_of(
    order_changes: DataFrame, customer_changes: DataFrame, customers: DataFrame
) -> DataFrame:
    """As-of join each order change to its customer image, falling back to the table row.

    Both feeds are unioned into one timeline per customer and the latest image is forward
    filled in commit order. This avoids joining each order change to all of its customer's images.
    """
    profile_fields = "name, email, deleted_at IS NOT NULL AS customer_deleted"
    order_events = order_changes.select(
        "change_id", "order_id", "customer_id", "committed_at"
    )
    events = union_all(
        [
            customers.selectExpr(
                "id AS customer_id",
                f"(bigint(NULL) AS customer_change_id, {profile_fields}) AS image",
            ),
            customer_changes.selectExpr(
                "customer_id",
                *COMMIT_ORDER_COLUMNS,
                f"(change_id AS customer_change_id, {profile_fields}) AS image",
            ),
            order_events.withColumn("is_order", lit(True)),
        ]
    )
    # Nulls sort first, so the table row precedes all images, and an image precedes order
    # changes with the same commit time.
    order_by = ["committed_at", "is_order", "change_id"]
    timeline = Timeline.of(events, "customer_id", order_by, distinct=True)
    enriched = timeline.scan(customer=nearest(col("image"))).rows.filter("is_order")
    origin = first_matching_label(
        none=isnull("customer"),
        table=isnull("customer.customer_change_id"),
        feed=lit(True),
    )
    return enriched.select(*order_events.columns, origin.alias("origin"), "customer.*")


def shop_as_of(
    shop: Shop, customer_changes: DataFrame, order_changes: DataFrame, moment: datetime
) -> Shop:
    """Return the shop tables after applying all changes committed at or before ``moment``."""

    def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
        committed_changes = changes.filter(
            col("committed_at") <= timestamp_literal(moment)
        )
        return apply_latest_images(
            snapshot, get_latest_images(committed_changes, key), key
        )

    return replace(
        shop,
        customers=apply_changes(shop.customers, customer_changes, "customer_id"),
        orders=apply_changes(shop.orders, order_changes, "order_id"),
    )


def order_version_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write each order's versions with validity periods, collapsing no-op updates.

    A new version starts when an order's customer, status or deletion flag changes. It is valid
    until the next version starts, and ``images`` counts the change records it covers.
    """
    versions = order_versions(read_table(spark, data_dir, "order_changes"))
    return Store(spark, target).save("order_versions", versions)


def order_changes_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order change with its customer's state at commit time.

    Joining to the current customer would leak later names and emails. ``origin`` indicates
    whether the customer came from the ``feed`` or the ``table``, or is ``none`` if unmatched.
    """
    tables = read_tables(
        spark, data_dir, "order_changes", "customer_changes", "shop_customers"
    )
    return with_customer_as_of(*tables)


def documents_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    moment: datetime = RUN_TIME + timedelta(days=7),
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the collection as of ``moment`` for point-in-time recovery from a bad write.

    The tables are a snapshot taken at ``clock`` and the feeds start there, so an earlier
    ``moment`` raises ``ValueError``. Returns one row per document with its size.
    """
    if moment < clock:
        raise ValueError(
            f"nothing tells how the shop stood before {clock}, when it was read"
        )
    feeds = read_tables(spark, data_dir, "customer_changes", "order_changes")
    shop = shop_as_of(read_shop(spark, data_dir), *feeds, moment)
    shop = replace(shop, orders=stage(shop.orders.filter(NOT_DELETED)))
    documents = build_documents(shop, moment, narrow_lines=False)
    written = Store(spark, target).save(DOCUMENTS, documents)
    return compute_document_sizes(written, "name", "email", "deleted_at").selectExpr(
        "_id AS customer_id", "name", "email", _IS_DELETED, "order_count", "line_count"
    )
