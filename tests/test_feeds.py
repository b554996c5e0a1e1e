"""Tests for change feed jobs at the boundaries of the feeds' time range."""

from datetime import timedelta

import pytest

from docmirror.defaults import RUN_TIME, WATERMARK, SYNC_INTERVAL
from docmirror.plans.feeds.history import documents_as_of
from docmirror.plans.feeds.polling import sync_outages
from tests.support.tables import write_tables

MICROSECOND = timedelta(microseconds=1)


def test_outage_before_feeds_has_null_backlog_and_ongoing_outage_is_reported(
    spark, tmp_path
):
    starts = [RUN_TIME + index * SYNC_INTERVAL for index in range(101)]
    runs = [
        dict(run_id=key, started_at=ts, outcome="failed")
        for key, ts in enumerate(starts)
    ]
    runs[0]["outcome"] = "ok"
    changes = [
        dict(change_id=key, committed_at=starts[key], order_id=key, customer_id=key % 2)
        for key in (1, 2, 2, 3)
    ]
    data_dir = write_tables(tmp_path, {"sync_runs": runs, "order_changes": changes})
    assert sync_outages(spark, data_dir).sort("last_good_at").collect() == [
        (0, WATERMARK, RUN_TIME, (RUN_TIME - WATERMARK) // MICROSECOND, 0, None, None),
        (None, RUN_TIME, None, 100 * SYNC_INTERVAL // MICROSECOND, 100, 3, 2),
    ]


def test_documents_as_of_rejects_timestamp_before_snapshot(spark, empty_dir):
    with pytest.raises(ValueError, match="before"):
        documents_as_of(spark, empty_dir, moment=RUN_TIME - MICROSECOND)
