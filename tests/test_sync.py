"""Tests for the effects of sync runs on the collection, the watermark and subsequent runs."""

import json
import logging
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from docmirror.defaults import RUN_TIME, WATERMARK
from docmirror.plans.documents.migration import export_documents_json
from docmirror.plans.feeds.history import shop_as_of
from docmirror.plans.quality.repair import repair_documents
from docmirror.plans.sync import batching, effects, patches, refusals, runs
from docmirror.plans.sync.drills import FailingStore, InjectedFailure
from docmirror.plans.sync.engine import SyncMode, SyncOptions, run_full_load, run_sync
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.document_server import build_upsert_statements
from docmirror.sources.state import open_state
from docmirror.sources.store import Store, Transaction
from docmirror.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    frame,
    rows_of,
    make_shop,
    write_tables,
)

OLD = datetime(2025, 1, 1)
NEW = WATERMARK + timedelta(days=1)
LATER = RUN_TIME + timedelta(days=1)

# Ann's orders: one unchanged, one updated, one soft-deleted before the watermark and one after it.
CUSTOMERS = [
    {
        "id": 1,
        "name": "Ann",
        "email": "ann@shop.example",
        "created_at": OLD,
        "updated_at": OLD,
    },
    {
        "id": 2,
        "name": "Bo",
        "email": "bo@shop.example",
        "created_at": OLD,
        "updated_at": WATERMARK,
    },
]
ORDERS = [
    {"id": 10, "customer_id": 1, "status": "completed", "updated_at": OLD},
    {"id": 11, "customer_id": 1, "status": "pending", "updated_at": NEW},
    {
        "id": 12,
        "customer_id": 1,
        "status": "pending",
        "updated_at": OLD,
        "deleted_at": OLD,
    },
    {
        "id": 13,
        "customer_id": 1,
        "status": "pending",
        "updated_at": NEW,
        "deleted_at": NEW,
    },
    {"id": 20, "customer_id": 2, "status": "pending", "updated_at": WATERMARK},
]
LINES = [
    {"order_id": 11, "product_id": 5, "quantity": 2, "price_at_time": Decimal("9.50")}
]
PRODUCTS = [{"id": 5, "name": "Lamp", "price": Decimal("10.00")}]


@pytest.fixture
def shop(spark):
    return make_shop(spark, CUSTOMERS, ORDERS, LINES, PRODUCTS)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "copy"))


@pytest.fixture
def state(store):
    return open_state(store, mark=WATERMARK)


def order_ids(documents):
    return dict(documents.select("_id", "orders.order_id").collect())


def test_document_nests_orders_and_products_with_sync_metadata(shop, store, state):
    (document,) = rows_of(run_sync(shop, store, state, RUN_TIME).after)
    assert (document["_id"], document["created_at"]) == (1, "2025-01-01T00:00:00")
    assert (document["synced_at"], len(document["_hash"])) == (
        "2025-06-30T12:00:00",
        32,
    )
    assert [order["products"] for order in document["orders"]] == [
        [],
        [
            dict(
                product_id=5,
                name="Lamp",
                price=10,
                quantity=2,
                price_at_time=Decimal("9.5"),
            )
        ],
    ]
    assert state.load(LATER) == RUN_TIME


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (SyncOptions(SyncMode.REBUILD), {1: [10, 11]}),
        (SyncOptions(SyncMode.REPLACE), {1: [11]}),
        (SyncOptions(lookback=timedelta(microseconds=1)), {1: [10, 11], 2: [20]}),
    ],
)
def test_options_control_which_orders_are_synced(shop, store, state, options, expected):
    assert order_ids(run_sync(shop, store, state, RUN_TIME, options).after) == expected
    assert state.load(LATER) == RUN_TIME


@pytest.mark.parametrize(
    "options",
    [
        {"lookback": timedelta(seconds=-1)},
        {"mode": SyncMode.REPLACE, "track_products": True},
    ],
)
def test_rejects_options_that_would_lose_data(options):
    with pytest.raises(ValueError):
        SyncOptions(**options)


def test_run_without_changes_writes_nothing_but_advances_watermark(shop, store, state):
    run_sync(shop, store, state, RUN_TIME)
    run_sync(shop, store, state, LATER)
    assert (store.version().number, state.load(LATER)) == (1, LATER)


def test_failed_write_preserves_collection_and_watermark_for_retry(
    spark, shop, store, state
):
    with pytest.raises(InjectedFailure):
        run_sync(shop, FailingStore(spark, store.path), state, RUN_TIME)
    assert (store.version().number, state.load(LATER)) == (0, WATERMARK)
    assert order_ids(run_sync(shop, store, state, LATER).after) == {1: [10, 11]}


def test_incremental_syncs_match_full_load(spark, shop, store, state):
    def make_change(hours, **after_image):
        timestamp = RUN_TIME + timedelta(hours=hours)
        return {
            "change_id": hours,
            "committed_at": timestamp,
            "updated_at": timestamp,
            **after_image,
        }

    customer_changes = [
        make_change(1, customer_id=3, name="Cy", email="cy@shop.example"),
        make_change(
            3, customer_id=2, name="Bo", email="bo@shop.example", deleted_at=LATER
        ),
    ]
    order_changes = [
        make_change(
            1, order_id=11, customer_id=1, status="completed", deleted_at=RUN_TIME
        ),
        make_change(3, order_id=12, customer_id=1, status="processing"),
        make_change(4, order_id=30, customer_id=3, status="pending"),
    ]
    feeds = (
        frame(spark, "customer_changes", customer_changes),
        frame(spark, "order_changes", order_changes),
    )
    run_full_load(shop, store, state, RUN_TIME)
    for hours in (2, 5):
        run_time = RUN_TIME + timedelta(hours=hours)
        snapshot = shop_as_of(shop, *feeds, run_time)
        run_sync(snapshot, store, state, run_time)

    fresh_store = Store(spark)
    full_load_df = run_full_load(
        snapshot, fresh_store, open_state(fresh_store), run_time
    )
    assert order_ids(full_load_df) == {1: [10, 12], 2: [20], 3: [30]}
    assert_same_rows(rows_of(store.read(DOCUMENTS)), rows_of(full_load_df))


@pytest.mark.parametrize(
    ("follow_moves", "left_behind"), [(False, [10, 11]), (True, [10])]
)
def test_moved_order_is_removed_only_with_follow_moves(
    shop, store, state, follow_moves, left_behind
):
    run_full_load(shop, store, state, WATERMARK)
    orders = shop.orders.filter("id != 13").withColumn(
        "customer_id", expr("if(id < 11, 1, 2)")
    )
    options = SyncOptions(follow_moves=follow_moves)
    run = run_sync(replace(shop, orders=orders), store, state, RUN_TIME, options)
    assert order_ids(run.after) == {1: left_behind, 2: [11, 20]}


def test_skip_unchanged_does_not_affect_upserted_content(spark, store, state):
    shop = make_shop(spark, [{**CUSTOMERS[0], "updated_at": NEW}], ORDERS)
    options = SyncOptions(SyncMode.REPLACE, skip_unchanged=True)
    assert order_ids(run_sync(shop, store, state, RUN_TIME, options).after) == {
        1: [11, 12]
    }


def test_deleted_order_is_removed_when_customer_is_hard_deleted(spark, store, state):
    run_full_load(make_shop(spark, CUSTOMERS, ORDERS), store, state, WATERMARK)
    shop_without_customers = make_shop(spark, orders=[{**ORDERS[0], "deleted_at": NEW}])
    run = run_sync(
        shop_without_customers, store, state, RUN_TIME, SyncOptions(SyncMode.REPLACE)
    )
    assert order_ids(run.after) == {1: [11], 2: [20]}


def test_hash_depends_on_content_not_run_time(shop, store, state):
    def load_hashes(source, run_time):
        return dict(
            run_full_load(source, store, state, run_time)
            .select("_id", "_hash")
            .collect()
        )

    original = load_hashes(shop, RUN_TIME)
    modified = load_hashes(
        replace(shop, lines=shop.lines.withColumn("quantity", lit(3))), LATER
    )
    assert modified[1] != original[1]
    assert modified[2] == original[2]


def test_new_column_propagates_and_target_only_fields_are_preserved(shop, store, state):
    full_load_df = run_full_load(shop, store, state, WATERMARK)
    store.save(DOCUMENTS, full_load_df.withColumn("tag", lit("kept")))
    evolved_shop = replace(
        shop, customers=shop.customers.withColumn("tier", lit("gold"))
    )
    synced_df = run_sync(evolved_shop, store, state, RUN_TIME).after
    assert sorted(synced_df.select("_id", "tier", "tag").collect()) == [
        (1, "gold", "kept"),
        (2, None, "kept"),
    ]


def test_new_order_column_evolves_nested_schema(strained, tmp_path):
    store = Store(strained, str(tmp_path))
    shop = make_shop(strained, CUSTOMERS, ORDERS)
    target_only_docs = [
        {"_id": key + offset, "orders": orders}
        for key, orders in [(3, None), (4, [{"id": 9}, None, {"order_id": 8}])]
        for offset in (0, 100)
    ]
    with store.transaction() as tx:
        tx.overwrite(
            DOCUMENTS, frame(strained, "customer_docs", target_only_docs), key="_id"
        )
    orders = shop.orders.withColumn("placed_at", col("updated_at"))
    report = runs.sync_order_fields(replace(shop, orders=orders), store)

    placed_at = dict(
        report.filter("placed_at IS NOT NULL").select("order_id", "placed_at").collect()
    )
    assert placed_at == {10: OLD.isoformat(), 11: NEW.isoformat()}
    order_keys = expr(
        "transform(orders, it -> if(it IS NULL, -1, coalesce(it.order_id, it.id)))"
    )
    actual = dict(store.read(DOCUMENTS).select("_id", order_keys).collect())
    assert actual == {1: [10, 11], 3: None, 4: [9, -1, 8], 103: None, 104: [9, -1, 8]}


def test_customer_fields_are_merged_without_modifying_orders(spark, store):
    stored_docs = [
        {"_id": 1, "name": "Old", "support_note": "kept"},
        {"_id": 3, "orders": [None]},
    ]
    store.save(DOCUMENTS, frame(spark, "customer_docs", stored_docs))
    customers = frame(
        spark, "shop_customers", [dict(row, updated_at=NEW) for row in CUSTOMERS]
    )
    report = patches.sync_customer_fields(
        customers.withColumn("tier", lit("gold")), store
    )
    actual_df = report.select(
        "_id", "name", "tier", "support_note", "order_elements", "sent"
    )
    assert sorted(actual_df.collect()) == [
        (1, "Ann", "gold", "kept", None, True),
        (2, "Bo", "gold", None, 0, True),
        (3, None, None, None, 1, False),
    ]


def test_customer_with_many_orders_loads_and_exports_as_one_document(
    spark, store, state, tmp_path
):
    def load_document(last_status):
        orders = [{"id": key, "customer_id": 1} for key in range(12_000)]
        orders[-1]["status"] = last_status
        shop = make_shop(spark, CUSTOMERS[:1], orders)
        (document,) = rows_of(run_full_load(shop, store, state, RUN_TIME))
        return document

    first = load_document("pending")
    second = load_document("completed")
    assert [order["order_id"] for order in second["orders"]] == list(range(12_000))
    assert first["_hash"] != second["_hash"]

    export_documents_json(spark, "", collection=store.path, target=f"{tmp_path}/dump")
    ((line,),) = spark.read.text(f"{tmp_path}/dump").collect()
    assert json.loads(line).keys() == set(frame(spark, "customer_docs").columns)
    (upsert,) = build_upsert_statements(store.read(DOCUMENTS)).collect()
    assert (
        json.loads(upsert.statement)["u"]["$set"]["orders"]
        == json.loads(line)["orders"]
    )
    assert len(json.loads(line)["orders"]) == 12_000


def test_rebuild_from_same_watermark_is_idempotent(spark, odd_dir, store):
    runs.sync_run_rebuild(spark, odd_dir, target=store.path)
    first_run_df = store.read(DOCUMENTS)
    open_state(store).save(WATERMARK)
    runs.sync_run_rebuild(spark, odd_dir, target=store.path)
    assert store.version().number == 2
    assert_same_rows(rows_of(first_run_df), rows_of(store.read(DOCUMENTS)))


def test_patch_sets_sync_metadata_on_inserted_documents(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, {"shop_customers": CUSTOMERS, "shop_orders": ORDERS}
    )
    patches.sync_patch_orders(spark, data_dir, target=store.path)
    (document,) = rows_of(store.read(DOCUMENTS))
    assert (document["synced_at"], len(document["_hash"])) == (RUN_TIME.isoformat(), 32)


def test_audit_trail_records_all_changed_fields_in_same_commit(
    spark, store, tmp_path, monkeypatch
):
    line = dict(
        product_id=5, name="Lamp", price=8, quantity=2, price_at_time=Decimal("9.5")
    )
    stored_orders = [
        {"order_id": 11, "status": "pending", "products": [line]},
        {"id": 13, "status": "new"},
    ]
    document = {
        "_id": 1,
        **CUSTOMERS[0],
        "created_at": OLD.isoformat(),
        "updated_at": "2024",
    }
    tables = {
        "shop_customers": CUSTOMERS,
        "shop_orders": ORDERS,
        "shop_order_products": LINES,
    }
    tables |= {
        "shop_products": PRODUCTS,
        "customer_docs": [dict(document, orders=stored_orders)],
    }
    commits, original_commit = [], Transaction.commit
    monkeypatch.setattr(
        Transaction, "commit", lambda tx: commits.append(original_commit(tx))
    )

    audit_df = effects.sync_audit_trail(
        spark, write_tables(tmp_path, tables), target=store.path
    )
    assert sorted(audit_df.drop("customer_id", "synced_at").collect()) == [
        ("order_added", 10, None, None, "completed"),
        ("order_removed", 13, None, "new", None),
        ("order_updated_at", 11, None, None, NEW.isoformat()),
        ("product_price", 11, 5, "8.00", "10.00"),
        ("updated_at", None, None, "2024", OLD.isoformat()),
    ]
    assert len(commits) == 1


def test_released_email_is_written_on_retry_and_swap_stays_rejected(
    spark, store, tmp_path
):
    stored_docs = [{"_id": key, "email": email} for key, email in enumerate("abxy")]
    customers = [
        dict(id=key, name="", email=email, updated_at=NEW)
        for key, email in enumerate("bcyx")
    ]
    data_dir = write_tables(
        tmp_path, {"customer_docs": stored_docs, "shop_customers": customers}
    )
    report = refusals.sync_after_refused_writes(
        spark, data_dir, target=store.path, runs=2
    )
    written_df = report.filter("outcome != 'refused'").select(
        "run", "customer_id", "retried"
    )
    assert sorted(written_df.collect()) == [(1, 1, False), (2, 0, True)]
    assert dict(refusals.refused_customers(store.version()).collect()) == {
        2: "email held by document 3",
        3: "email held by document 2",
    }


@pytest.mark.parametrize(
    "job",
    [
        patches.mark_deleted_documents,
        patches.pull_deleted_orders,
        patches.sync_patch_orders,
        patches.sync_product_changes,
    ],
)
def test_patch_jobs_are_idempotent(spark, odd_dir, store, job):
    job(spark, odd_dir, target=store.path)
    first_run_df = store.read(DOCUMENTS)
    job(spark, odd_dir, target=store.path)
    assert_same_rows(rows_of(store.read(DOCUMENTS)), rows_of(first_run_df))

    preserved_df = read_table(spark, odd_dir, "customer_docs").drop(
        "orders", "deleted_at"
    )
    assert preserved_df.exceptAll(first_run_df.select(preserved_df.columns)).isEmpty()


def test_product_changes_update_only_names_and_prices(spark, odd_dir, store):
    report = rows_of(patches.sync_product_changes(spark, odd_dir, target=store.path))
    expected = {
        row["_id"]: row for row in rows_of(read_table(spark, odd_dir, "customer_docs"))
    }
    for change in report:
        order = expected[change["customer_id"]]["orders"][change["order_pos"] - 1]
        product = order["products"][change["product_pos"] - 1]
        product.update(name=change["new_name"], price=change["new_price"])
    assert report
    assert_same_rows(rows_of(store.read(DOCUMENTS)), list(expected.values()))


def test_skipped_documents_preserve_synced_at(spark, sample_dir, store):
    actions = runs.sync_skip_unchanged(spark, sample_dir, target=store.path)
    sync_times = store.read(DOCUMENTS).selectExpr("_id AS customer_id", "synced_at")
    synced_this_run = col("synced_at").eqNullSafe(RUN_TIME.isoformat())
    outcomes = (
        actions.join(sync_times, "customer_id")
        .select("action", synced_this_run)
        .distinct()
    )
    assert sorted(outcomes.collect()) == [
        ("insert", True),
        ("skip", False),
        ("update", True),
    ]


def test_repair_is_idempotent_and_preserves_watermark(spark, odd_dir, store, state):
    def run_repair():
        return {
            row.action
            for row in repair_documents(spark, odd_dir, target=store.path).collect()
        }

    assert run_repair() == {"insert", "remove", "keep", "rewrite"}
    assert run_repair() == {"keep"}
    assert state.load(RUN_TIME) == WATERMARK


def test_run_logs_counts(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "docmirror"):
        runs.sync_run(spark, odd_dir)
    assert all(
        f"{name}=" in caplog.text
        for name in ("lone_orders", "upserted", "shared_emails")
    )


def test_batches_are_full_with_ordered_disjoint_id_ranges(spark, odd_dir):
    batches = (
        batching.batch_write_requests(spark, odd_dir, batch_size=4)
        .sort("batch_no")
        .collect()
    )
    assert [batch.batch_no for batch in batches] == list(range(1, len(batches) + 1))
    assert {batch.documents for batch in batches[:-1]} == {4}
    assert all(prev.last_id < curr.first_id for prev, curr in zip(batches, batches[1:]))


def test_adjacent_or_overlapping_backfills_keep_each_row_once(spark, store, tmp_path):
    def backfill(hours_by_order, start, end):
        timestamps = {
            key: WATERMARK + timedelta(hours=hours)
            for key, hours in hours_by_order.items()
        }
        orders = [
            {"id": key, "updated_at": timestamp}
            for key, timestamp in timestamps.items()
        ]
        data_dir = write_tables(
            tmp_path / f"from-{start}-to-{end}", {"shop_orders": orders}
        )
        bounds = {
            "mark": WATERMARK + timedelta(hours=start),
            "clock": WATERMARK + timedelta(hours=end),
        }
        report = batching.backfill_daily_windows(
            spark, data_dir, target=store.path, **bounds
        )
        partition_dirs = store.version().folders("orders")
        ids = [
            sorted(row.id for row in spark.read.parquet(path).collect())
            for path in partition_dirs
        ]
        return [row.orders for row in report.sort("window_start").collect()], ids

    assert backfill({1: 6, 2: 12, 3: 18, 4: 30}, 0, 12) == ([2], [[1, 2]])
    assert backfill({1: 6, 2: 12, 3: 18, 4: 30}, 12, 48) == ([1, 1], [[1, 2], [3], [4]])
    assert backfill({1: 6, 2: 12, 3: 18, 4: 60}, 9, 48) == ([2, 0], [[1], [2, 3]])
