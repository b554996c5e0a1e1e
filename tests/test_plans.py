"""Test the query plan properties that matter at scale: scans, shuffles and Python UDFs."""

import re
from itertools import pairwise

import pytest

from docmirror import catalog
from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.operators.unnesting import held_orders
from docmirror.plans.documents.views import nest_orders_in_products
from docmirror.plans.quality.reconciliation import reconcile_customers, reconcile_orders
from docmirror.plans.sync.engine import SyncMode, SyncOptions, run_full_load, run_sync
from docmirror.sources.collection import DOCUMENTS, open_collection, read_documents
from docmirror.sources.state import open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import read_shop
from tests.support.tables import plan_of, recorded_writes


def get_plan_details(df, label):
    return re.findall(rf"^{label}: (.*)$", plan_of(df), re.MULTILINE)


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that does not truncate schemas or filters in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    return session


def test_reconciliation_prunes_unused_nested_fields(verbose, sample_dir):
    assert "orders" not in "".join(
        get_plan_details(reconcile_customers(verbose, sample_dir), "ReadSchema")
    )
    assert "products" not in "".join(
        get_plan_details(reconcile_orders(verbose, sample_dir), "ReadSchema")
    )


def test_collection_read_uses_one_pruned_scan_after_repeated_updates(
    verbose, sample_dir
):
    store = Store(verbose)
    documents_df = read_documents(verbose, sample_dir)
    for key in range(5):
        with store.transaction() as tx:
            changed_df = documents_df.filter(f"_id >= {key}")
            tx.replace(DOCUMENTS, changed_df.select("_id"), changed_df)
    scans = get_plan_details(held_orders(store.read(DOCUMENTS)), "ReadSchema")
    assert len(scans) == 1
    assert "products" not in "".join(scans)


def test_full_load_shuffles_lines_twice_and_never_shuffles_assembled_documents(
    verbose, sample_dir
):
    store = Store(verbose)
    with recorded_writes() as written_dfs:
        run_full_load(
            read_shop(verbose, sample_dir), store, open_state(store), RUN_TIME
        )
    (documents_df,) = written_dfs
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\(.*?(\w+)#", plan_of(documents_df)
    )
    assert sorted(shuffle_keys) == ["_id", "id", "id"]
    assert "description" not in "".join(get_plan_details(documents_df, "ReadSchema"))


@pytest.mark.parametrize("mode", list(SyncMode))
def test_sync_scans_each_table_at_most_three_times(verbose, odd_dir, monkeypatch, mode):
    def spy_on(action):
        return lambda df: executed_dfs.append(df) or action(df)

    shop = read_shop(verbose, odd_dir)
    store = open_collection(verbose, odd_dir, None)
    for name in ("first", "count", "isEmpty"):
        monkeypatch.setattr(
            type(shop.orders), name, spy_on(getattr(type(shop.orders), name))
        )
    with recorded_writes() as executed_dfs:
        options = SyncOptions(mode, report=mode == SyncMode.REPLACE)
        run_sync(shop, store, open_state(store, mark=WATERMARK), RUN_TIME, options)
    scans = "".join(
        location for df in executed_dfs for location in get_plan_details(df, "Location")
    )
    assert scans.count("shop_customers") == scans.count("shop_order_products") == 1
    assert scans.count("shop_orders") == (1 if mode == SyncMode.REPLACE else 2)
    assert scans.count("customer_docs") <= 3


def test_per_product_limit_is_pushed_below_shuffle(spark, sample_dir):
    shop = read_shop(spark, sample_dir)
    documents_df = nest_orders_in_products(
        shop.orders, shop.lines, shop.products, latest=10
    )
    assert "row_number(), 10, Partial" in plan_of(documents_df)


@pytest.mark.parametrize(
    "name",
    [
        "sync_run",
        "bulk_load_shop",
        "backfill_daily_windows",
        "stream_overlapping_changes",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, odd_dir, name
):
    with recorded_writes() as written_dfs:
        report_df = catalog.jobs()[name](spark, odd_dir)
    plans = list(map(plan_of, [*written_dfs, report_df]))
    assert len(plans) > 1
    assert not re.search("Cartesian|NestedLoop|EvalPython", "".join(plans))
    # Only partial global aggregates (one row per task) may be shuffled to a single partition.
    nodes = "".join(plans).split("\n\n")
    assert all(
        "Keys: []" in child
        for child, node in pairwise(nodes)
        if "SinglePartition" in node
    )
