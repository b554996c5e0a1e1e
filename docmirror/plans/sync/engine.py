"""Core logic for incremental syncs and the initial full load."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from docmirror.functions.values import holds
from docmirror.operators.changes import (
    get_affected_customers,
    get_orders_to_sync,
    get_changed_product_lines,
    filter_shop_by_customers,
    is_newly_deleted,
    is_order_attached,
    filter_orders_by_customers,
    touched,
    with_deletion_time,
    drop_deleted_orders,
)
from docmirror.operators.content import (
    compare_checksums,
    compute_source_checksums,
    compute_stored_checksums,
)
from docmirror.operators.editing import Edit, upsert_documents, drop_orders
from docmirror.operators.keyed import flag_matches
from docmirror.operators.nesting import build_documents
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import (
    select_document_headers,
    filter_documents_by_ids,
    held_orders,
)
from docmirror.plans.sync.metrics import (
    count_operations,
    count_duplicate_emails,
    log_counts,
)
from docmirror.session import run_concurrently
from docmirror.sources.collection import DOCUMENTS, create_empty_collection
from docmirror.sources.state import StateFile
from docmirror.sources.store import Store, Transaction
from docmirror.sources.tables import Shop

log = logging.getLogger(__name__)


class SyncMode(StrEnum):
    """Controls which orders are embedded in a synced document."""

    REBUILD = "rebuild"
    """All live orders of the customer. Nothing is lost, and a repeated run changes nothing."""

    REPLACE = "replace"
    """Only orders that changed. Cheaper, but unchanged orders vanish from the document."""


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync run.

    ``lookback`` rereads this interval before the watermark to catch late commits.
    ``track_products`` also syncs customers whose live orders contain a changed product.
    ``follow_moves`` also syncs customers whose document embeds a changed order, since it may
    have been reassigned to another customer.
    ``skip_unchanged`` skips documents whose content is already up to date.
    ``report`` logs counts of changes, write operations and duplicate emails.
    """

    mode: SyncMode = SyncMode.REBUILD
    lookback: timedelta = timedelta(0)
    track_products: bool = False
    follow_moves: bool = False
    skip_unchanged: bool = False
    report: bool = False

    def __post_init__(self):
        if self.lookback < timedelta(0):
            raise ValueError("a negative lookback would skip changes")
        if (self.track_products or self.follow_moves) and self.mode == SyncMode.REPLACE:
            raise ValueError(
                "sending unchanged customers in replace mode would empty their orders"
            )

    def needs_rows_since(self, mark: datetime) -> datetime | None:
        """Return the change-time cutoff for customers, or ``None`` if any may be needed."""
        return (
            None if self.track_products or self.follow_moves else mark - self.lookback
        )


@dataclass(frozen=True)
class ChangeSet:
    """The affected ``customers`` and changed ``orders`` after ``since``.

    ``shop`` is filtered to the rows needed to build their documents.
    """

    since: datetime
    customers: DataFrame
    orders: DataFrame
    shop: Shop

    @property
    def addressed(self) -> DataFrame:
        """The ``_id`` values of the documents targeted by upserts and order removals."""
        removal_customer_ids = (
            self.orders.filter(is_newly_deleted(self.since))
            .select("customer_id")
            .distinct()
        )
        return self.customers.select("id").union(removal_customer_ids).toDF("_id")


@dataclass(frozen=True)
class SyncRun:
    """Result of a sync: starting watermark, extracted rows, and before/after snapshots."""

    mark: datetime
    found: Shop
    written_ids: DataFrame
    before: DataFrame
    after: DataFrame


def run_sync(
    shop: Shop,
    store: Store,
    state: StateFile,
    clock: datetime,
    options: SyncOptions = SyncOptions(),
    record: Callable[[SyncRun, Transaction], None] | None = None,
) -> SyncRun:
    """Merge changes since the watermark into the collection, then advance it to ``clock``.

    Capture ``clock`` before reading the shop so the next run picks up rows changed in between.
    On failure the watermark is not advanced and the next run reprocesses the changes. Writes
    made by the ``record`` callback are committed atomically with the documents.
    """
    mark = state.load(clock)
    since = mark - options.lookback
    version = store.version()
    stored = version.read(DOCUMENTS, like=create_empty_collection(store.spark))

    extra_customer_dfs = (
        [_find_customers_embedding_orders(stored, shop.orders.filter(touched(since)))]
        if options.follow_moves
        else []
    )
    changes = extract(shop, since, clock, options, extra_customer_dfs)
    candidate_docs = version.read(DOCUMENTS, like=stored, near=changes.addressed)
    shop_to_sync = (
        _drop_unchanged_customers(changes.shop, candidate_docs)
        if options.skip_unchanged
        else changes.shop
    )
    if options.mode == SyncMode.REPLACE and version.has(DOCUMENTS):
        affected_docs, orphaned_docs = _read_affected_documents(candidate_docs, changes)
        # Orphaned documents have no customer to upsert, so remove their deleted orders separately.
        cleaned_orphans = drop_orders(
            orphaned_docs, changes.orders.filter(is_newly_deleted(since))
        )
        edit = upsert_documents(affected_docs, shop_to_sync, clock).plus(
            Edit(orphaned_docs.select("_id"), cleaned_orphans)
        )
    else:
        affected_docs = orphaned_docs = candidate_docs
        edit = upsert_documents(candidate_docs, shop_to_sync, clock)

    def commit_changes() -> SyncRun:
        if version.has(DOCUMENTS) and edit.ids.isEmpty():
            log.info("Nothing to send since %s", since)
            return SyncRun(mark, changes.shop, edit.ids, stored, stored)
        with version.transaction() as tx:
            edit.write(tx)
            run = SyncRun(mark, changes.shop, edit.ids, stored, tx.read(DOCUMENTS))
            if record:
                record(run, tx)
        return run

    def collect_metrics() -> dict[str, int]:
        counts = count_operations(
            changes.customers, changes.orders, affected_docs, orphaned_docs, since
        ).first()
        return {
            **counts.asDict(),
            "shared_emails": count_duplicate_emails(stored, shop_to_sync.customers),
        }

    run, counts = run_concurrently(
        store.spark, commit_changes, collect_metrics if options.report else dict
    )
    state.save(clock)
    log.info("Synced %s from %s to %s", store.path, since, clock)
    if counts:
        log_counts(counts)
    return run


def run_full_load(
    shop: Shop, store: Store, state: StateFile, clock: datetime
) -> DataFrame:
    """Overwrite the collection, keeping target-only fields, and set the watermark to ``clock``."""
    version = store.version()
    stored_headers = select_document_headers(
        version.read(DOCUMENTS, like=create_empty_collection(store.spark))
    )
    documents = build_documents(
        drop_deleted_orders(shop), clock, stored_headers, narrow_lines=False
    )
    with version.transaction() as tx:
        tx.overwrite(DOCUMENTS, documents, key="_id")
    state.save(clock)
    return tx.read(DOCUMENTS)


def extract(
    shop: Shop,
    since: datetime,
    clock: datetime,
    options: SyncOptions,
    extra_customer_dfs: Sequence[DataFrame] = (),
) -> ChangeSet:
    """Extract the customers and orders to sync, using staged reads.

    Every ``customer_id`` in ``extra_customer_dfs`` is included as well. In replace mode, soft
    deletes and order removals are applied up front so that each document is written once,
    regardless of how many operations target it.
    """
    if options.track_products:
        extra_customer_dfs = [
            *extra_customer_dfs,
            get_changed_product_lines(shop, since),
        ]
    if options.mode == SyncMode.REBUILD:
        shop_to_sync = filter_shop_by_customers(
            shop,
            get_affected_customers(
                shop.customers, shop.orders, since, extra_customer_dfs
            ),
        )
        return ChangeSet(
            since,
            shop_to_sync.customers,
            shop.orders.filter(touched(since)),
            shop_to_sync,
        )

    candidate_orders = stage(shop.orders.filter(is_order_attached(since)))
    customers = stage(
        get_affected_customers(
            shop.customers, candidate_orders, since, extra_customer_dfs
        )
    )
    orders = get_orders_to_sync(
        customers, candidate_orders.filter(~holds(is_newly_deleted(since))), since
    )
    shop_to_sync = replace(
        shop, customers=with_deletion_time(customers, since, clock), orders=orders
    )
    return ChangeSet(
        since, customers, candidate_orders.filter(touched(since)), shop_to_sync
    )


def _find_customers_embedding_orders(stored: DataFrame, orders: DataFrame) -> DataFrame:
    embedded_orders = held_orders(stored).join(
        orders.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    return embedded_orders.selectExpr("_id AS customer_id")


def _read_affected_documents(
    stored: DataFrame, changes: ChangeSet
) -> tuple[DataFrame, DataFrame]:
    """Return the affected documents, read once, and their orphaned subset.

    Only orphaned documents (those without a source customer) retain their ``orders``.
    """
    customer_ids = changes.customers.selectExpr("id AS _id")
    flagged = flag_matches(
        filter_documents_by_ids(stored, changes.addressed), customer_ids, "_known"
    )
    orphaned_orders = when(~col("_known"), col("orders"))
    affected_docs = stage(flagged.withColumn("orders", orphaned_orders).drop("_known"))
    return affected_docs, affected_docs.filter("orders IS NOT NULL")


def _drop_unchanged_customers(shop: Shop, stored: DataFrame) -> Shop:
    affected_docs = filter_documents_by_ids(
        stored, shop.customers.selectExpr("id AS _id")
    )
    actions = compare_checksums(
        compute_source_checksums(shop), compute_stored_checksums(affected_docs)
    )
    changed_ids = actions.filter("action != 'keep'").selectExpr("_id AS id")
    customers = stage(shop.customers.join(changed_ids, "id", "left_semi"))
    return replace(
        shop,
        customers=customers,
        orders=stage(filter_orders_by_customers(customers, shop.orders)),
    )
