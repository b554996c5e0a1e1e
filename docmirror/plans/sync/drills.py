"""Idempotency and failure recovery checks that run the sync against real data."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from docmirror.defaults import RUN_TIME, WATERMARK, SYNC_INTERVAL
from docmirror.functions.elements import count_present
from docmirror.functions.times import timestamp_literal
from docmirror.operators.keyed import union_all
from docmirror.operators.unnesting import (
    select_document_headers,
    filter_documents_by_ids,
    held_orders,
)
from docmirror.plans.sync.engine import SyncMode, SyncOptions, run_sync
from docmirror.session import run_concurrently
from docmirror.sources.collection import DOCUMENTS, read_documents
from docmirror.sources.partitioning import Partitioning
from docmirror.sources.state import StateFile, open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a sync run."""


class FailingStore(Store):
    """A store that fails after writing about half of the documents to disk."""

    def write_folder(
        self,
        folder: str,
        rows: DataFrame,
        partitioning: Partitioning | None,
        placed: bool = False,
    ):
        super().write_folder(folder, rows.sample(0.5, seed=0), partitioning, placed)
        raise InjectedFailure(f"died while writing {folder}")


class FailingStateFile(StateFile):
    """A state file that fails just before saving the watermark."""

    def save(self, mark: datetime) -> None:
        raise InjectedFailure(f"died before saving {mark}")


def replay(
    shop: Shop, stored: DataFrame, mode: SyncMode, mark: datetime, clock: datetime
) -> DataFrame:
    """Sync twice against a temporary copy of ``stored`` and compare the resulting collections."""
    store = Store(stored.sparkSession, seeds={DOCUMENTS: stored})
    state = open_state(store, mark=mark)
    options = SyncOptions(mode)
    first_run = run_sync(shop, store, state, clock, options)
    second_run = run_sync(shop, store, state, clock + SYNC_INTERVAL, options)

    resent_ids = second_run.found.customers.selectExpr("id AS _id")
    embedded_orders = union_all(
        held_orders(filter_documents_by_ids(run.after, resent_ids)).withColumn(
            "run", lit(run_index)
        )
        for run_index, run in enumerate([first_run, second_run])
    )
    unmatched_orders = (
        embedded_orders.groupBy("_id", "order_id")
        .agg(expr("min(run) = max(run) AS once"))
        .filter("once")
    )
    metric_dfs = {
        "documents_first": select_document_headers(first_run.after),
        "documents_second": select_document_headers(second_run.after),
        "resent": resent_ids,
        "altered": unmatched_orders.select("_id").distinct(),
    }
    tagged = union_all(
        df.select(lit(name).alias("tag")) for name, df in metric_dfs.items()
    )
    counts = tagged.selectExpr(
        *(f"count_if(tag = '{name}') AS {name}" for name in metric_dfs)
    )
    return counts.selectExpr(
        f"'{mode}' AS mode",
        "documents_first",
        "documents_second",
        "documents_first = documents_second AS same_count",
        "resent",
        "altered",
    )


def sync_replay_check(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Check idempotency in each mode: a second sync should change neither counts nor orders.

    Replace mode only passes the count check: it resends deleted customers with fewer orders.
    """
    shop = read_shop(spark, data_dir)
    stored = read_documents(spark, data_dir)
    checks = (partial(replay, shop, stored, mode, mark, clock) for mode in SyncMode)
    return union_all(run_concurrently(spark, *checks))


def sync_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
) -> DataFrame:
    """Fail one run mid-write and another before it saves the watermark, then complete two runs.

    Returns one row per attempt with the watermark it used and the state visible to readers.
    """
    shop = read_shop(spark, data_dir)
    store = Store(spark, seeds={DOCUMENTS: read_documents(spark, data_dir)})
    state = open_state(store, mark=mark)
    attempts = [
        (FailingStore, FailingStateFile),
        (Store, FailingStateFile),
        (Store, StateFile),
        (Store, StateFile),
    ]
    results = []
    for index, (store_cls, state_cls) in enumerate(attempts):
        run_time = clock + index * SYNC_INTERVAL
        mark_used = state.load(run_time)
        try:
            reopened_store = store_cls(spark, store.path, store.seeds)
            run_sync(shop, reopened_store, state_cls(spark, state.path), run_time)
        except InjectedFailure as exc:
            log.info("Attempt %d %s", index + 1, exc)
        results.append(
            store.read(DOCUMENTS).select(
                lit(index + 1).alias("attempt"),
                timestamp_literal(mark_used).alias("mark_used"),
                timestamp_literal(state.load(run_time)).alias("mark_saved"),
                count("*").alias("documents"),
                count_if(col("synced_at") == run_time.isoformat()).alias("stamped"),
                coalesce(F.sum(count_present(col("orders"))), lit(0)).alias(
                    "order_elements"
                ),
            )
        )
    return union_all(results)
