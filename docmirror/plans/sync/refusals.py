"""Retry handling for writes rejected by the collection.

If rejections blocked the watermark, one persistent failure (such as two swapped emails) would
make every run resend a growing window. Instead, rejected customers are recorded in a table,
the watermark advances, and each run retries them until they are written.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from docmirror.defaults import RUN_TIME, WATERMARK, SYNC_INTERVAL
from docmirror.functions.times import timestamp_literal
from docmirror.functions.values import first_matching_label
from docmirror.operators.changes import get_affected_customers, filter_shop_by_customers
from docmirror.operators.editing import upsert_documents
from docmirror.operators.keyed import flag_matches, union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import (
    filter_documents_by_ids,
    select_headers_with_length,
)
from docmirror.plans.sync.metrics import log_counts
from docmirror.sources.collection import DOCUMENTS, open_collection
from docmirror.sources.state import StateFile, open_state
from docmirror.sources.store import Store, Version
from docmirror.sources.tables import Shop, read_shop

REJECTED_CUSTOMERS = "refused_customers"

_OUTCOMES = ("matched", "upserted", "refused")


def refused_customers(version: Version) -> DataFrame:
    """Return the ``customer_id`` and ``reason`` for each customer rejected in the last run."""
    schema_template = version.store.spark.sql("SELECT 0L AS customer_id, '' AS reason")
    return version.read(REJECTED_CUSTOMERS, like=schema_template)


def run_sync_with_unique_emails(
    shop: Shop, store: Store, state: StateFile, clock: datetime
) -> DataFrame:
    """Rebuild changed and previously rejected customers, unless another document has their email.

    Returns one row per attempted customer with its ``outcome`` and its document's resulting state.
    """
    watermark = state.load(clock)
    version = store.version()
    stored_docs = version.read(DOCUMENTS)
    pending_retries = refused_customers(version)
    candidates = stage(
        get_affected_customers(
            shop.customers, shop.orders, watermark, [pending_retries]
        )
    )

    email_matches = skew_join(
        stored_docs.select("_id", "email"),
        candidates,
        "email",
        "left_semi",
        spread="_id",
    )
    email_owners = email_matches.groupBy("email").agg(
        F.min("_id").alias("_low"), F.max("_id").alias("_high")
    )
    existing_ids = filter_documents_by_ids(
        stored_docs, candidates.selectExpr("id AS _id")
    ).selectExpr("_id AS id")
    classified = flag_matches(
        skew_join(candidates, email_owners, "email", "left", spread="id"),
        existing_ids,
        "_stored",
    )
    conflicting_id = expr("nullif(if(_low = id, _high, _low), id)")
    outcome = first_matching_label(
        refused=conflicting_id.isNotNull(), matched=col("_stored"), upserted=lit(True)
    )
    reason = concat(lit("email held by document "), conflicting_id.cast("string"))
    classified = stage(
        classified.select("id", outcome.alias("outcome"), reason.alias("reason"))
    )

    rejected = classified.filter("outcome = 'refused'")
    accepted = filter_shop_by_customers(
        shop, candidates.join(rejected, "id", "left_anti")
    )
    with version.transaction() as tx:
        tx.overwrite(
            REJECTED_CUSTOMERS, rejected.selectExpr("id AS customer_id", "reason")
        )
        upsert_documents(stored_docs, accepted, clock).write(tx)
    state.save(clock)

    counts = dict.fromkeys(_OUTCOMES, 0) | dict(
        classified.groupBy("outcome").count().collect()
    )
    log_counts({"sent": sum(counts.values()), **counts})
    updated_headers = select_headers_with_length(tx.read(DOCUMENTS)).selectExpr(
        "_id AS id", "email", "order_elements"
    )
    report = flag_matches(
        classified, pending_retries.selectExpr("customer_id AS id"), "retried"
    )
    return report.join(updated_headers, "id", "left").select(
        col("id").alias("customer_id"),
        timestamp_literal(watermark).alias("mark_used"),
        "retried",
        "outcome",
        col("email").alias("stored_email"),
        "order_elements",
    )


def sync_after_refused_writes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    mark: datetime = WATERMARK,
    clock: datetime = RUN_TIME,
    runs: int = 3,
) -> DataFrame:
    """Run several syncs that enforce unique emails, each retrying the previous run's rejections.

    An email freed in one run can be written in the next. Returns one row per run and attempted
    customer.
    """
    shop = read_shop(spark, data_dir)
    store = open_collection(spark, data_dir, target)
    state = open_state(store, mark=mark)
    run_times = (clock + run_index * SYNC_INTERVAL for run_index in range(runs))
    reports = (
        run_sync_with_unique_emails(shop, store, state, run_time)
        for run_time in run_times
    )
    return union_all(
        report.selectExpr(f"{run} AS run", "*") for run, report in enumerate(reports, 1)
    )
