"""Dry-run impact analysis and audit trail for the document changes made by a sync run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.functions.times import timestamp_literal
from docmirror.functions.values import differs, holds
from docmirror.operators.changes import (
    get_affected_customers,
    is_customer_changed,
    touched,
)
from docmirror.operators.keyed import union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import (
    filter_documents_by_ids,
    select_headers_with_length,
    held_orders,
    order_elements,
    product_elements,
)
from docmirror.plans.sync.engine import SyncRun, run_sync
from docmirror.sources.collection import open_collection, read_documents
from docmirror.sources.state import open_state
from docmirror.sources.store import Transaction
from docmirror.sources.tables import read_shop, read_tables

AUDIT_TRAIL = "audit_trail"

# Keys, sync metadata and nested arrays are not compared as content.
_DIFF_EXCLUDED_FIELDS = set(
    "_id id customer_id order_id product_id _hash synced_at products".split()
)


def find_replace_mode_regressions(
    customers: DataFrame, orders: DataFrame, stored: DataFrame, mark: datetime
) -> DataFrame:
    """Count the live orders dropped and deleted orders restored by replace mode, per document."""
    affected_customers = get_affected_customers(customers, orders, mark).select(
        col("id").alias("customer_id"), is_customer_changed(mark).alias("owner_changed")
    )
    embedded_orders = (
        held_orders(stored)
        .distinct()
        .toDF("customer_id", "id")
        .withColumn("held", lit(True))
    )
    customer_orders = skew_join(orders, affected_customers, "customer_id", spread="id")
    joined = customer_orders.join(embedded_orders, ["customer_id", "id"], "left")
    is_lost = col("held") & isnull("deleted_at") & ~holds(touched(mark))
    is_already_deleted = col("deleted_at") <= timestamp_literal(mark)
    is_resurrected = (
        isnull("held") & is_already_deleted & (col("owner_changed") | touched(mark))
    )
    order_counts = joined.groupBy("customer_id").agg(
        count("held").alias("held_orders"),
        count_if(is_lost).alias("lost_orders"),
        count_if(is_resurrected).alias("resurrected_orders"),
    )
    return order_counts.filter("lost_orders + resurrected_orders > 0")


def diff_collections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per ``change`` between two collections, with old and new values as strings.

    Compares all document, order and product fields present in the schema, as well as array
    lengths. An added or removed order or product counts as a single change. If an array
    contains duplicate keys, the first occurrence is used.
    """
    snapshots = enumerate([before, after])
    combined = union_all(
        documents.withColumn("_side", lit(side)) for side, documents in snapshots
    )
    headers = select_headers_with_length(combined)
    document_diffs = _pair_changed_values(
        headers, ["_id"], struct(*headers.drop("_side").columns), lit(0)
    )

    order_struct = col("element").withField("lines", array_size("element.products"))
    orders = order_elements(combined, "_side")
    order_diffs = stage(
        _pair_changed_values(
            orders, ["_id", "order_id"], order_struct, col("order_pos")
        )
    )

    modified_orders = order_diffs.dropna(subset=["old", "new"]).selectExpr(
        "_id", "order_id", "posexplode(array(old, new)) AS (_side, element)"
    )
    products = product_elements(modified_orders).select("*", "product.product_id")
    key_columns = ["_id", "order_id", "product_id"]
    product_diffs = _pair_changed_values(
        products, key_columns, col("product"), col("product_pos")
    )

    changes = [
        _explode_field_changes(document_diffs, ""),
        _explode_field_changes(order_diffs, "order_", label="status"),
        _explode_field_changes(product_diffs, "product_", label="name"),
    ]
    return union_all(changes).selectExpr(
        "_id AS customer_id",
        "change",
        "order_id",
        "product_id",
        "old_value",
        "new_value",
    )


def replace_mode_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Preview how many live orders replace mode would drop and deleted orders it would restore.

    Nothing is written. Returns one row per document that would regress in the next run.
    """
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return find_replace_mode_regressions(
        customers, orders, read_documents(spark, data_dir, collection), mark
    )


def sync_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Sync once in rebuild mode and append each document's changes to an audit trail.

    Downstream consumers can use the trail to refresh their caches. It is committed atomically
    with the documents, so it has no gaps. Returns the entries for runs at this ``clock``.
    """

    def build_audit_entries(run: SyncRun) -> DataFrame:
        snapshots = (
            filter_documents_by_ids(snapshot, run.written_ids)
            for snapshot in (run.before, run.after)
        )
        return diff_collections(*snapshots).withColumn(
            "synced_at", timestamp_literal(clock)
        )

    def append_audit_entries(run: SyncRun, tx: Transaction) -> None:
        tx.append(AUDIT_TRAIL, build_audit_entries(run), key="synced_at")

    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    run = run_sync(
        shop, store, open_state(store, mark=mark), clock, record=append_audit_entries
    )
    audit_trail = (
        store.read(AUDIT_TRAIL)
        if store.version().has(AUDIT_TRAIL)
        else build_audit_entries(run)
    )
    return audit_trail.filter(col("synced_at") == timestamp_literal(clock))


def _pair_changed_values(
    df: DataFrame, key_columns: Sequence[str], value: Column, position: Column
) -> DataFrame:
    """Pair the first ``old`` and first ``new`` value per key, keeping only pairs that differ."""
    first_values = (
        min_by(value, when(col("_side") == side, position)).alias(name)
        for side, name in enumerate(["old", "new"])
    )
    paired = (
        df.dropna(subset=list(key_columns)).groupBy(*key_columns).agg(*first_values)
    )
    return paired.filter(differs(col("old"), col("new")))


def _explode_field_changes(
    paired: DataFrame, prefix: str, label: str | None = None
) -> DataFrame:
    """Explode old/new pairs into one row per changed field.

    If ``label`` is set, an added or removed element yields a single row with that field's value.
    """

    def build_change(name: str, field: str) -> Column:
        values = (
            expr(f"string({side}.`{field}`) AS {side}_value") for side in ("old", "new")
        )
        return struct(lit(prefix + name).alias("change"), *values)

    fields = [
        name
        for name in paired.schema["new"].dataType.names
        if name not in _DIFF_EXCLUDED_FIELDS
    ]
    comparisons = array(*(build_change(field, field) for field in fields))
    changes = F.filter(comparisons, lambda x: differs(x["old_value"], x["new_value"]))
    if label:
        when_added = when(isnull("old"), array(build_change("added", label)))
        changes = when_added.when(
            isnull("new"), array(build_change("removed", label))
        ).otherwise(changes)
    return paired.select("*", inline(changes)).drop("old", "new")
