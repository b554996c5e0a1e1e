"""Connector tests using an embedded source database and a fake document server."""

import json
import logging
from contextlib import nullcontext
from dataclasses import replace
from uuid import uuid4

import pytest

from docmirror.defaults import RUN_TIME, WATERMARK, SYNC_INTERVAL
from docmirror.plans.sync import remote
from docmirror.plans.sync.engine import SyncMode, SyncOptions, run_sync
from docmirror.plans.sync.refusals import refused_customers
from docmirror.sources import document_server
from docmirror.sources.collection import open_collection
from docmirror.sources.database import CONFIG_PREFIX, Database
from docmirror.sources.state import open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import read_shop
from tests.support.tables import assert_same_rows, frame, rows_of, run_sql, make_shop


@pytest.fixture(scope="module")
def database(spark, odd_dir):
    """Load the edge-case shop into an in-memory Derby database in the Spark session's JVM."""
    derby = Database(f"jdbc:derby:memory:shop{uuid4().hex};create=true", connections=3)
    for name, df in read_shop(spark, odd_dir).tables().items():
        derby.append(name, df.toDF(*map(str.upper, df.columns)))
    return derby


def make_fake_server(handler):
    """Create a fake server that responds to each batch of updates with ``handler(updates)``."""

    def execute(command):
        return json.dumps(handler(json.loads(command).get("updates", [])))

    return lambda: nullcontext(execute)


def collect_json_by_id(documents):
    rows = documents.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect()
    return {
        document["_id"]: document for document in (json.loads(text) for (text,) in rows)
    }


def test_database_from_settings_requires_url_and_omits_password_from_repr():
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:postgresql://db.example/shop",
        "batchSize": "50",
        "password": "sesame",
    }
    db = Database.from_settings(
        {CONFIG_PREFIX + key: value for key, value in settings.items()}
    )
    assert db == Database(settings["url"], {"password": "sesame"}, batch_size=50)
    assert "sesame" not in repr(db)
    with pytest.raises(ValueError, match="url"):
        Database.from_settings({"spark.master": "local"})


def test_reads_credentials_from_environment(spark, monkeypatch):
    # The URLs and password are dummy values.
    monkeypatch.setenv("DOCMIRROR_DATABASE_URL", "jdbc:postgresql://db.example/shop")
    monkeypatch.setenv("DOCMIRROR_DATABASE_PASSWORD", "sesame")
    monkeypatch.setenv("DOCMIRROR_SERVER_URI", "mongodb://documents.example/shop")
    db = Database.from_settings({f"{CONFIG_PREFIX}user": "sync"})
    assert (db.url[-4:], db.options) == ("shop", {"user": "sync", "password": "sesame"})
    assert document_server.get_server_uri(spark) == "mongodb://documents.example/shop"


@pytest.mark.parametrize("connections", [1, 5])
def test_jdbc_read_preserves_schema_and_rows(spark, odd_dir, database, connections):
    jdbc_tables = replace(database, connections=connections).read_shop(spark).tables()
    for name, expected_df in read_shop(spark, odd_dir).tables().items():
        assert jdbc_tables[name].dtypes == expected_df.dtypes
        assert jdbc_tables[name].rdd.getNumPartitions() == connections
        assert_same_rows(rows_of(jdbc_tables[name]), rows_of(expected_df))


def test_incremental_read_includes_unchanged_customers_pending_retry(spark, database):
    def read_ids(**filters):
        return {
            row.id for row in database.read_shop(spark, **filters).customers.collect()
        }

    changed_ids = read_ids(since=RUN_TIME)
    retry_id = min(read_ids() - changed_ids)
    assert read_ids(since=RUN_TIME, also=[retry_id]) == changed_ids | {retry_id}


@pytest.mark.parametrize("mode", list(SyncMode))
def test_sync_from_incremental_read_matches_sync_from_full_read(
    spark, odd_dir, database, mode
):
    def sync_and_collect(shop):
        store = open_collection(spark, odd_dir, None)
        state = open_state(store, mark=RUN_TIME)
        return rows_of(run_sync(shop, store, state, RUN_TIME, SyncOptions(mode)).after)

    incremental = database.read_shop(spark, since=RUN_TIME)
    full = read_shop(spark, odd_dir)
    assert incremental.lines.count() < full.lines.count()
    assert_same_rows(sync_and_collect(incremental), sync_and_collect(full))


@pytest.mark.parametrize("direction", [1, -1])
def test_bulk_requests_match_table_sync_in_either_order(spark, odd_dir, direction):
    shop = read_shop(spark, odd_dir)
    store = open_collection(spark, odd_dir, None)
    options = SyncOptions(SyncMode.REPLACE)
    run = run_sync(shop, store, open_state(store, mark=WATERMARK), RUN_TIME, options)
    requests = remote.write_outbox(
        shop, Store(spark), WATERMARK, RUN_TIME, options, batch_size=5
    ).collect()

    def matches(element, conditions):
        return element and any(
            condition.items() <= element.items() for condition in conditions
        )

    documents = collect_json_by_id(run.before)
    for request in requests[::direction]:
        command = json.loads(request.command)
        assert command["ordered"] is False and len(command["updates"]) <= 5
        for update in command["updates"]:
            key, change = update["q"]["_id"], update["u"]
            if update["upsert"]:
                documents.setdefault(key, {"_id": key, "support_note": None})
            document = documents.get(key, {})
            document.update(change.get("$set", {}))
            if "$pull" in change and document.get("orders"):
                conditions = change["$pull"]["orders"]["$or"]
                document["orders"] = [
                    order
                    for order in document["orders"]
                    if not matches(order, conditions)
                ]
    assert documents == collect_json_by_id(run.after)


def test_bulk_requests_respect_byte_limit_without_dropping_statements(spark):
    customers = frame(spark, "shop_customers", [{"id": key} for key in range(100)])
    statements = document_server.build_soft_delete_statements(customers, RUN_TIME)
    requests = document_server.build_bulk_requests(statements, max_bytes=300).collect()
    assert sorted(key for request in requests for key in request.customer_ids) == list(
        range(100)
    )
    assert max(len(request.customer_ids) for request in requests) == 3


def test_oversized_document_is_reported_not_truncated(spark):
    documents = spark.createDataFrame([(7, "x" * 2000), (8, "x")], ["_id", "name"])
    requests = document_server.build_bulk_requests(
        document_server.build_upsert_statements(documents), 9, 500
    )
    server = make_fake_server(
        lambda updates: {"n": len(updates), "nModified": len(updates)}
    )
    results = document_server.send(requests, server, max_bytes=1000)
    outcomes = results.select("modified", "errors.customer_id", "errors.code")
    assert sorted(outcomes.collect()) == [
        (0, [7], [document_server.TOO_LARGE]),
        (1, [], []),
    ]


def test_ensure_indexes_continues_after_index_failure(caplog):
    indexed_fields = []

    def execute(command):
        (index,) = json.loads(command)["indexes"]
        if index["unique"]:
            raise RuntimeError("two documents share an email")
        indexed_fields.extend(index["key"])

    document_server.ensure_indexes(lambda: nullcontext(execute))
    assert indexed_fields == ["synced_at", "deleted_at", "_hash"]
    assert "index on email" in caplog.text


def test_failed_writes_retry_full_document_without_blocking_others(
    spark, tmp_path, caplog
):
    def reject_duplicate_keys(updates):
        conflicts = [
            index
            for index, update in enumerate(updates)
            if update["q"]["_id"] in (1, 2)
        ]
        errors = [
            {"index": index, "code": 11000, "errmsg": "taken"} for index in conflicts
        ]
        success_count = len(updates) - len(errors)
        return {"n": success_count, "nModified": success_count, "writeErrors": errors}

    def fail_write_concern(updates):
        return {
            "n": len(updates),
            "writeConcernError": {"code": 64, "errmsg": "unsure"},
        }

    def sync_once(run_index, handler):
        run_time = RUN_TIME + run_index * SYNC_INTERVAL
        options = SyncOptions(SyncMode.REPLACE)
        outbox = remote.write_outbox(
            shop, store, state.load(run_time), run_time, options
        )
        remote.send_outbox(store, make_fake_server(handler), state, run_time)
        assert state.load(run_time) == run_time
        updates = [
            op for row in outbox.collect() for op in json.loads(row.command)["updates"]
        ]
        order_counts = {
            op["q"]["_id"]: len(op["u"]["$set"]["orders"]) for op in updates
        }
        return order_counts, dict(refused_customers(store.version()).collect())

    customers = [{"id": key, "updated_at": RUN_TIME} for key in (1, 2, 3)]
    shop = make_shop(spark, customers, [{"id": 10, "customer_id": 1}])
    store = Store(spark, str(tmp_path))
    state = open_state(store, mark=WATERMARK)
    with caplog.at_level(logging.INFO, "docmirror"):
        assert sync_once(0, reject_duplicate_keys) == (
            {1: 0, 2: 0, 3: 0},
            {1: "taken", 2: "taken"},
        )
    assert "changed_customers=3" in caplog.text
    assert "matched=1, modified=1, upserted=0, errors=2" in caplog.text
    assert sync_once(1, fail_write_concern) == (
        {1: 1, 2: 0},
        {1: "unsure", 2: "unsure"},
    )
    assert sync_once(2, lambda updates: {"n": len(updates)}) == ({1: 1, 2: 0}, {})


def test_sync_is_dry_run_until_server_uri_is_configured(
    spark, odd_dir, tmp_path, monkeypatch
):
    def accept_all(updates):
        created = [
            {"index": index} for index, update in enumerate(updates) if update["upsert"]
        ]
        return {
            "n": len(updates),
            "nModified": len(updates) - len(created),
            "upserted": created,
        }

    def sync_and_get_upsert_stats():
        report = remote.sync_to_document_server(session, odd_dir, target=str(tmp_path))
        return report.filter("op = 'upsert'").first()

    session = spark.newSession()
    state = open_state(Store(session, str(tmp_path)))
    dry = sync_and_get_upsert_stats()
    assert (dry.sent, dry.upserted, state.load(RUN_TIME)) == (False, None, WATERMARK)
    assert (
        0
        < dry.email_conflicts
        <= dry.operations
        <= len(run_sql("FROM shop_customers", odd_dir))
    )

    monkeypatch.setattr(
        document_server, "mongodb", lambda uri: make_fake_server(accept_all)
    )
    session.conf.set(
        document_server.SERVER_URI_CONFIG_KEY, "mongodb://documents.example/shop"
    )
    live = sync_and_get_upsert_stats()
    assert (live.sent, live.upserted, live.matched, live.errors) == (
        True,
        dry.operations,
        0,
        0,
    )
    assert state.load(RUN_TIME) == RUN_TIME
