"""Sync to a live document server instead of a table.

Bulk requests are first written to the ``outbox`` table, so they can be inspected and a retried
task sends exactly the same commands. Server responses are stored in the ``receipts`` table,
and rejected customers are recorded in a separate table for the next run to retry.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    size,
    when,
)

from docmirror.defaults import BATCH_SIZE, RUN_TIME, WATERMARK
from docmirror.operators.changes import (
    filter_shop_by_customers,
    is_newly_deleted,
    filter_orders_by_customers,
)
from docmirror.operators.keyed import union_all
from docmirror.operators.nesting import build_documents
from docmirror.plans.quality.emails import conflicting_upserts
from docmirror.plans.sync.engine import ChangeSet, SyncMode, SyncOptions, extract
from docmirror.plans.sync.metrics import count_change_sets, log_counts
from docmirror.plans.sync.refusals import REJECTED_CUSTOMERS, refused_customers
from docmirror.sources import document_server
from docmirror.sources.collection import read_documents
from docmirror.sources.state import StateFile, open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop

log = logging.getLogger(__name__)

OUTBOX = "outbox"
RECEIPTS = "receipts"

_OUTCOMES = ("matched", "modified", "upserted", "errors")


def write_outbox(
    shop: Shop,
    store: Store,
    mark: datetime,
    clock: datetime,
    options: SyncOptions,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write and return the bulk requests for one run, and log the sizes of its change sets.

    The upserts already reflect the run's deletions, so the server may apply all operations
    in any order.
    """
    if options.skip_unchanged or options.follow_moves:
        raise ValueError("these options need a collection that Spark can read")
    changes = extract(shop, mark - options.lookback, clock, options)
    log_counts(count_change_sets(changes.customers, changes.orders, changes.since))
    documents = build_documents(_add_retry_customers(changes, shop, store), clock)
    statements = [document_server.build_upsert_statements(documents)]
    if options.mode == SyncMode.REPLACE:
        is_deleted = is_newly_deleted(changes.since)
        statements.append(
            document_server.build_soft_delete_statements(
                changes.customers.filter(is_deleted), clock
            )
        )
        statements.append(
            document_server.build_pull_statements(changes.orders.filter(is_deleted))
        )
    return store.save(
        OUTBOX, document_server.build_bulk_requests(union_all(statements), batch_size)
    )


def send_outbox(
    store: Store,
    connect: document_server.ConnectionFactory,
    state: StateFile,
    clock: datetime,
) -> dict[str, int]:
    """Send the outbox, record rejected customers, advance the watermark and return outcome counts.

    A persistent rejection, such as two swapped emails, does not block other customers. If the
    server is unreachable, the job fails without advancing the watermark.
    """
    document_server.ensure_indexes(connect)
    with store.transaction() as tx:
        tx.overwrite(RECEIPTS, document_server.send(tx.read(OUTBOX), connect))
        errors = extract_write_errors(tx.read(RECEIPTS)).groupBy("customer_id")
        tx.overwrite(REJECTED_CUSTOMERS, errors.agg(F.min("message").alias("reason")))
    state.save(clock)
    counts = log_counts(tx.read(RECEIPTS).agg(*_outcome_sums()).first().asDict())
    if counts["errors"]:
        log.error(
            "The server refused %d operations; the next run resends them",
            counts["errors"],
        )
    return counts


def extract_write_errors(receipts: DataFrame) -> DataFrame:
    """Return one row per rejected operation, with the server's error code and message."""
    return receipts.select("op", inline("errors"))


def sync_to_document_server(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str | None = None,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Sync to the document server in replace mode, and return metrics per operation type.

    If no server is configured in the session or environment, this is a dry run: the outbox is
    written, ``sent`` is false, the outcomes are null and the watermark does not advance.
    ``email_conflicts`` counts the upserts that the server may reject, based on the last known
    state of its collection.
    """
    shop = read_shop(spark, data_dir)
    store = Store(spark, target)
    state = open_state(store, mark=mark)
    mark = state.load(clock)
    requests = write_outbox(
        shop, store, mark, clock, SyncOptions(SyncMode.REPLACE), batch_size
    )
    report = requests.groupBy("op").agg(
        F.count("*").alias("requests"),
        F.sum(array_size("customer_ids")).alias("operations"),
        F.sum(octet_length("command")).alias("bytes"),
    )

    snapshot = read_documents(spark, data_dir, collection)
    conflicting_ids = (
        conflicting_upserts(shop.customers, shop.orders, snapshot, mark)
        .select("id")
        .distinct()
    )
    conflict_count = (
        when(col("op") == "upsert", conflicting_ids.count()).otherwise(0).cast("bigint")
    )
    uri = document_server.get_server_uri(spark)
    report = report.withColumns(
        {"email_conflicts": conflict_count, "sent": lit(uri is not None)}
    )
    if uri is None:
        log.warning(
            "%s is not set, so nothing was sent", document_server.SERVER_URI_CONFIG_KEY
        )
        return report.withColumns(
            {name: lit(None).cast("bigint") for name in _OUTCOMES}
        )

    send_outbox(store, document_server.mongodb(uri), state, clock)
    return report.join(store.read(RECEIPTS).groupBy("op").agg(*_outcome_sums()), "op")


def _add_retry_customers(changes: ChangeSet, shop: Shop, store: Store) -> Shop:
    """Add rejected customers with all their active orders, as their changes predate the watermark."""
    version = store.version()
    if not version.has(REJECTED_CUSTOMERS):
        return changes.shop
    retry_ids = refused_customers(version).selectExpr("customer_id AS id")
    retry_shop = filter_shop_by_customers(
        shop, shop.customers.join(retry_ids, "id", "left_semi")
    )
    other_customers = changes.shop.customers.join(retry_ids, "id", "left_anti")
    orders = union_all(
        [
            retry_shop.orders,
            filter_orders_by_customers(other_customers, changes.shop.orders),
        ]
    )
    return replace(
        shop,
        customers=union_all([retry_shop.customers, other_customers]),
        orders=orders,
    )


def _outcome_sums() -> list[Column]:
    counts = {name: col(name) for name in _OUTCOMES} | {"errors": size("errors")}
    return [
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
    ]
