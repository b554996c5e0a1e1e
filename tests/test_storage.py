"""Test stores, the watermark state file, staging and JSON Lines dumps."""

import json
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error, upper

from docmirror.operators.staging import (
    CHECKPOINT_DIR_SETTING,
    new_scratch_path,
    stage,
    staging_scope,
)
from docmirror.schemas import TABLE_SCHEMAS
from docmirror.sources.json_lines import read_json_lines, write_json_lines
from docmirror.sources.state import StateFile, open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import read_table
from tests.support.tables import assert_same_rows, rows_of

NOON = datetime(2025, 6, 30, 12)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_labelled_range(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", lit(label))


def labels(df):
    return "".join(label for _, label in sorted(df.select("id", "label").collect()))


def test_superseded_folders_lists_only_folders_replaced_by_commits(strained, tmp_path):
    store = Store(strained, str(tmp_path))
    assert store.version().superseded_folders() == []
    with store.transaction() as first_tx:
        first_tx.overwrite(
            "ranged", make_labelled_range(strained, 0, 80, "a"), key="id"
        )
        first_tx.overwrite("plain", make_labelled_range(strained, 0, 2, "a"))
    changed_df = make_labelled_range(strained, 0, 2, "b")
    with store.transaction() as tx:
        tx.replace("ranged", changed_df.select("id"), changed_df)
        tx.overwrite("plain", changed_df)
        assert labels(tx.read("plain")) == "bb"
        assert store.version().superseded_folders() == []
    (tmp_path / "data" / "plain" / "notes").mkdir()

    replaced_folder, _ = first_tx.folders("ranged")
    assert store.version().superseded_folders() == [
        *first_tx.folders("plain"),
        replaced_folder,
    ]
    assert labels(first_tx.read("ranged")) == "a" * 80


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    store.save("first", make_labelled_range(spark, 0, 2, "a"))
    with pytest.raises(Exception, match="disk full"), store.transaction() as tx:
        tx.overwrite("first", make_labelled_range(spark, 0, 2, "b"))
        tx.overwrite(
            "second",
            make_labelled_range(spark, 0, 2, raise_error("disk full").cast("string")),
        )
    assert labels(store.read("first")) == "aa"
    assert not store.version().has("second")


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, store):
    before_df = store.save("table", make_labelled_range(spark, 0, 2, "a"))
    version = store.version()
    after_df = store.save("table", before_df.withColumn("label", upper("label")))
    assert (labels(before_df), labels(after_df)) == ("aa", "AA")
    assert labels(version.read("table")) == "aa"


def test_commit_from_stale_version_fails(spark, store):
    stale_version = store.version()
    store.save("table", make_labelled_range(spark, 0, 1, "a"))
    with pytest.raises(
        RuntimeError, match="another job"
    ), stale_version.transaction() as tx:
        tx.overwrite("table", make_labelled_range(spark, 0, 1, "b"))
    assert labels(store.read("table")) == "a"


def test_commits_and_watermarks_work_without_hard_links(spark, store, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError("links are not supported")

    monkeypatch.setattr(os, "link", raise_permission_error)
    assert open_state(store, mark=NOON).load(NOON) == NOON
    store.save("table", make_labelled_range(spark, 0, 1, "a"))
    assert labels(store.read("table")) == "a"


def test_stores_and_watermarks_work_on_another_hadoop_file_system(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    store = Store(session, "viewfs://cluster/shared/store")
    state = open_state(store, mark=datetime(2025, 1, 1))
    store.save("table", make_labelled_range(session, 0, 2, "a"))
    state.save(NOON)
    assert (labels(store.read("table")), state.load(NOON)) == ("aa", NOON)


def test_replace_rewrites_only_affected_key_ranges(strained, tmp_path):
    store = Store(strained, str(tmp_path))
    with store.transaction() as first_tx:
        first_tx.overwrite(
            "table", make_labelled_range(strained, 0, 120, "a"), key="id"
        )
    with store.transaction() as tx:
        tx.replace(
            "table", strained.range(41, 44), make_labelled_range(strained, 42, 44, "b")
        )
    assert labels(store.read("table")) == "a" * 41 + "bb" + "a" * 76
    folder_pairs = zip(first_tx.folders("table"), tx.folders("table"), strict=True)
    assert [old == new for old, new in folder_pairs] == [True, False, True]
    assert labels(tx.read("table", near=strained.range(50, 51))) == "abb" + "a" * 36


def test_plain_parquet_reader_sees_each_row_once_after_repeated_updates(spark, store):
    store.save("table", make_labelled_range(spark, -1, 5, "a"))
    with store.transaction() as tx:
        tx.remove("table", spark.range(-1, 0))
    steps = [(1, "b", "abbaa"), (2, "c", "abcca"), (3, "d", "abcdd"), (0, "e", "eecdd")]
    for start, label, expected in steps:
        with store.transaction() as tx:
            updates_df = make_labelled_range(spark, start, start + 2, label)
            tx.replace("table", updates_df.select("id"), updates_df)
        (folder,) = store.version().folders("table")
        assert (
            labels(store.read("table"))
            == labels(spark.read.parquet(folder))
            == expected
        )


def test_table_is_readable_after_deleting_all_rows(spark, store):
    store.save("table", make_labelled_range(spark, 0, 3, "a"))
    with store.transaction() as tx:
        tx.remove("table", spark.range(3))
    assert (store.read("table").columns, store.read("table").count()) == (
        ["id", "label"],
        0,
    )


def test_deleted_key_can_be_reinserted_with_new_column(spark, store):
    store.save("table", make_labelled_range(spark, 0, 3, "a"))
    with store.transaction() as tx:
        tx.remove("table", spark.range(1, 3))
        tx.append(
            "table", make_labelled_range(spark, 2, 3, "b").withColumn("extra", lit(7))
        )
    assert sorted(store.read("table").collect()) == [(0, "a", None), (2, "b", 7)]


def test_first_write_persists_seed_data(spark, tmp_path):
    seeded_store = Store(
        spark, str(tmp_path), {"table": make_labelled_range(spark, 0, 2, "a")}
    )
    with seeded_store.transaction() as tx:
        tx.append("table", make_labelled_range(spark, 2, 3, "b"))
    assert labels(Store(spark, str(tmp_path)).read("table")) == "aab"


def test_saving_watermark_keeps_microseconds_and_leaves_no_extra_files(spark, tmp_path):
    path = tmp_path / "state.json"
    watermark = datetime(2025, 3, 9, 2, 30, 0, 7)
    StateFile(spark, str(path)).save(watermark)
    assert StateFile(spark, str(path)).load(NOON) == watermark
    assert json.loads(path.read_text()) == {"last_sync": "2025-03-09T02:30:00.000007"}
    assert list(tmp_path.iterdir()) == [path]


# Synthetic examples of corrupt state files.
@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b'{"last_sync": "2025-',
        b'{"last_run": 1}',
        b'{"last_sync": 5}',
        b"[]",
        b"\xff",
    ],
)
def test_missing_or_corrupt_state_falls_back_to_stable_midnight_watermark(
    spark, tmp_path, content
):
    path = tmp_path / "state.json"
    if content is not None:
        path.write_bytes(content)
    state = StateFile(spark, str(path))
    assert (
        state.load(NOON) == state.load(datetime(2025, 7, 1, 8)) == datetime(2025, 6, 30)
    )


def test_staging_uses_shared_directory_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    stub_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: str(tmp_path)}, sparkContext=None
    )
    assert Path(new_scratch_path(stub_session, "stage")).is_relative_to(tmp_path)

    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    unscoped_paths = get_input_paths(stage(spark.range(3)))
    with staging_scope(spark):
        scoped_paths = get_input_paths(stage(spark.range(3)))
    shared_dir = Path(urlparse(new_scratch_path(spark, "stage")).path).parent
    assert all(
        path.is_relative_to(shared_dir) for path in unscoped_paths + scoped_paths
    )
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_staging_on_cluster_requires_checkpoint_directory():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=stub_context), "stage")


def test_json_lines_round_trip_is_lossless(spark, odd_dir, tmp_path):
    for table in ("customer_docs", "shop_products"):
        df, folder = read_table(spark, odd_dir, table), str(tmp_path / table)
        write_json_lines(df, folder)
        assert_same_rows(
            rows_of(read_json_lines(spark, folder, TABLE_SCHEMAS[table])), rows_of(df)
        )
        records = [json.loads(line) for (line,) in spark.read.text(folder).collect()]
        assert all(list(record) == df.columns for record in records)


def test_read_json_lines_fails_on_malformed_record(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "dump.json").write_text('{"_id": 1}\n{"_id": 2, "name": "An\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_json_lines(spark, str(tmp_path), TABLE_SCHEMAS["customer_docs"]).collect()
