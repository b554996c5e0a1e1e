"""Test that streaming results are unaffected by batch boundaries, duplicates and restarts."""

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from threading import Event

import pytest

from docmirror import catalog
from docmirror.defaults import RUN_TIME
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.store import Store, Transaction
from docmirror.streaming import logs, mirror, monitors
from docmirror.streaming.periodic import repeat
from tests.support.odd_shop import make_edge_case_shop
from tests.support.tables import (
    add_file,
    assert_same_rows,
    rows_of,
    run_sql,
    write_tables,
)

FEEDS = ("customer_changes", "order_changes", "shop_statements")
STREAMING_JOBS = [
    job for job in catalog.jobs().values() if ".streaming." in job.__module__
]


def deliveries(folder, split_fractions):
    """Write the shop tables, then the out-of-order feeds in batches, yielding after each batch."""
    tables = make_edge_case_shop(seed=3)
    feeds = {name: tables.pop(name) for name in FEEDS}
    write_tables(folder, tables)
    for start, end in zip([0, *split_fractions], split_fractions):
        for name, rows in feeds.items():
            add_file(folder, name, rows[int(start * len(rows)) : int(end * len(rows))])
        yield str(folder)


def get_expected_rows(job, data_dir):
    return run_sql(catalog.read_result_sql(job), data_dir)


@pytest.fixture(scope="module")
def histories(strained, tmp_path_factory):
    """Map each streaming job to a future of its (actual, expected) rows after each batch."""

    def run_batches(job, folder):
        target = str(folder / "target")
        return [
            (
                rows_of(job(strained, data_dir, target=target)),
                get_expected_rows(job, data_dir),
            )
            for data_dir in deliveries(folder / "tables", [0, 0.3, 0.95, 1])
        ]

    pool = ThreadPoolExecutor(5)
    yield {
        job: pool.submit(run_batches, job, tmp_path_factory.mktemp("stream"))
        for job in STREAMING_JOBS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_result_is_correct_after_each_batch_with_late_and_duplicate_events(
    histories, job
):
    for actual, expected in histories[job].result():
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [mirror.stream_customer_totals, logs.stream_enrich_orders]
)
def test_crash_before_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    def fail_commit(_):
        raise OSError("lost the connection")

    target = str(tmp_path / "target")
    batches = deliveries(tmp_path / "tables", [0.3, 0.6, 1])
    data_dir = next(batches)
    job(spark, data_dir, target=target)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "commit", fail_commit)
        job(spark, next(batches), target=target)
    job(spark, next(batches), target=target)

    assert_same_rows(
        rows_of(job(spark, data_dir, target=target)), get_expected_rows(job, data_dir)
    )
    assert Store(spark, target).version().number == 2


def test_late_change_merges_two_bursts(spark, tmp_path):
    def run_batch(*minutes):
        timestamps = {
            minute: RUN_TIME + timedelta(minutes=minute) for minute in minutes
        }
        events = [
            dict(change_id=key, committed_at=ts, order_id=7)
            for key, ts in timestamps.items()
        ]
        add_file(
            tmp_path, "order_changes", [dict(event, customer_id=1) for event in events]
        )
        bursts_df = monitors.stream_coalesce_writes(
            spark, str(tmp_path), target=f"{tmp_path}/target"
        )
        return [burst.order_images for burst in bursts_df.sort("first_at").collect()]

    write_tables(tmp_path, {})
    assert run_batch(0, 10, 11, 30) == [1, 2, 1]
    assert run_batch(5) == [4, 1]


def test_extended_burst_counts_each_change_and_order_once(spark, tmp_path):
    def run_batch(*changes):
        events = [
            dict(
                change_id=minute,
                committed_at=RUN_TIME + timedelta(minutes=minute),
                order_id=order_id,
            )
            for minute, order_id in changes
        ]
        add_file(
            tmp_path, "order_changes", [dict(event, customer_id=1) for event in events]
        )
        bursts_df = monitors.stream_coalesce_writes(
            spark, str(tmp_path), target=f"{tmp_path}/target"
        )
        return bursts_df.sort("first_at").select("order_images", "orders").collect()

    write_tables(tmp_path, {})
    assert run_batch((0, 7), (2, 8), (4, 7), (14, 8), (15, 9)) == [(3, 2), (2, 2)]
    assert run_batch((2, 8), (3, 6), (9, 7), (40, 7)) == [(7, 4), (1, 1)]


@pytest.mark.parametrize(
    "job",
    [
        monitors.stream_status_transitions,
        monitors.stream_coalesce_writes,
        logs.stream_enrich_orders,
    ],
)
def test_small_batch_reads_only_affected_partitions(strained, tmp_path, job):
    def run_batch(steps):
        """Append events to one multi-day burst, with a separate order ID range per day, and run the job."""
        timestamps = {step: midnight + timedelta(minutes=4 * step) for step in steps}
        events = [
            dict(
                change_id=step,
                committed_at=ts,
                order_id=40 * ts.day,
                status=str(step % 2),
            )
            for step, ts in timestamps.items()
        ]
        add_file(
            tmp_path, "order_changes", [dict(event, customer_id=1) for event in events]
        )
        return job(strained, str(tmp_path), target=str(target))

    midnight = datetime(2025, 7, 1)
    target = tmp_path / "target"
    write_tables(tmp_path, {})
    run_batch(range(500))
    run_batch(range(500, 900))

    # Temporarily corrupt the first two days' files so the next batch fails if it reads them.
    unaffected_pattern = re.compile(r"=(2025-07-0[12]|[12])/[^/]+$")
    files = [
        path
        for path in target.rglob("*.parquet")
        if unaffected_pattern.search(str(path))
    ]
    original_contents = {path: path.read_bytes() for path in files}
    for path in files:
        path.write_bytes(b"unreadable")
    run_batch([899, 900, 901])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert files
    assert_same_rows(rows_of(run_batch([])), get_expected_rows(job, str(tmp_path)))


def test_daemon_rewrites_only_documents_affected_by_order_reassignment(spark, tmp_path):
    customers = [
        {"id": key, "name": "", "email": f"{key}@shop.example"} for key in (1, 2, 3)
    ]
    tables = {"shop_customers": customers, "shop_orders": [{"id": 7, "customer_id": 1}]}
    data_dir = write_tables(tmp_path, tables)
    store = Store(spark, f"{tmp_path}/target")
    mirror.follow_feeds(spark, data_dir, store, RUN_TIME)

    next_run_time = RUN_TIME + timedelta(hours=1)
    reassignment = {
        "change_id": 1,
        "committed_at": next_run_time,
        "order_id": 7,
        "customer_id": 2,
    }
    add_file(tmp_path, "order_changes", [reassignment])
    documents_df = mirror.follow_feeds(spark, data_dir, store, next_run_time).read(
        DOCUMENTS
    )
    assert sorted(
        documents_df.select("_id", "orders.order_id", "synced_at").collect()
    ) == [
        (1, [], next_run_time.isoformat()),
        (2, [7], next_run_time.isoformat()),
        (3, [], RUN_TIME.isoformat()),
    ]


def test_repeat_logs_failed_run_and_continues(caplog):
    stop_event, calls = Event(), []

    def run():
        calls.append(len(calls))
        if len(calls) == 1:
            raise OSError("lost the connection")
        stop_event.set()

    with caplog.at_level(logging.ERROR):
        repeat(run, timedelta(milliseconds=1), stop_event)
    assert calls == [0, 1]
    assert "lost the connection" in caplog.text


def test_repeat_starts_immediately_and_stop_interrupts_wait():
    stop_event, started_event = Event(), Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(repeat, started_event.set, timedelta(hours=1), stop_event)
        started = started_event.wait(10)
        stop_event.set()
        future.result(10)
    assert started
