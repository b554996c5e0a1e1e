"""Test that splitting rows by a large key set is exact and avoids a full shuffle."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

from docmirror.defaults import RUN_TIME
from docmirror.operators import sieve
from docmirror.operators.editing import upsert_documents
from docmirror.operators.nesting import join_lines_to_products
from docmirror.operators.staging import stage
from docmirror.sources import store as stores
from docmirror.sources.collection import DOCUMENTS, create_empty_collection
from docmirror.sources.store import Store
from tests.support.tables import (
    plan_of,
    recorded_writes,
    make_shop,
    measure_shuffle_bytes,
)

RANDOM_TEXT_SQL = (
    "concat_ws('', transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 256)))"
)


@pytest.mark.parametrize("limit", [None, "_MAX_FILTER_BYTES", "_MAX_STRANGERS"])
def test_split_is_exact_with_false_positives_nulls_and_duplicates(
    strained, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(sieve, limit, 0)
    df = strained.range(24_000).selectExpr(
        "id div 2 AS a", "nullif(id div 2 % 3, 0) AS b", "id"
    )
    keys_df = df.filter("a % 4 = 0").select("b", "a")
    non_null_keys = {(a, b) for b, a in keys_df.collect() if b is not None}
    matched, unmatched = (
        Counter(split_df.collect()) for split_df in sieve.split_by_keys(df, keys_df)
    )
    assert matched == Counter(row for row in df.collect() if row[:2] in non_null_keys)
    assert unmatched == Counter(
        row for row in df.collect() if row[:2] not in non_null_keys
    )


def test_split_matches_keys_of_narrower_type(strained):
    keys_df = strained.range(3).selectExpr("int(id) AS id")
    assert [
        split_df.count()
        for split_df in sieve.split_by_keys(strained.range(10), keys_df)
    ] == [3, 7]


def test_replace_does_not_shuffle_stored_rows(strained):
    store = Store(strained)
    changed_keys_df = strained.range(0, 800, 20)
    with store.transaction() as tx:
        tx.overwrite(
            "table",
            strained.range(800).selectExpr("id", f"{RANDOM_TEXT_SQL} AS body"),
            key="id",
        )

    def replace_rows():
        with store.transaction() as tx:
            tx.replace(
                "table", changed_keys_df, changed_keys_df.withColumn("body", lit("new"))
            )

    assert measure_shuffle_bytes(strained, replace_rows) < 800 * 1024 / 10
    length_counts_df = store.read("table").groupBy(length("body")).count()
    assert dict(length_counts_df.collect()) == {3: 40, 1024: 760}


def test_repeated_replacements_keep_file_count_bounded(strained, monkeypatch):
    monkeypatch.setattr(stores, "_MAX_FILES", 3)
    session = strained.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    store = Store(session)
    for key in range(7):
        with store.transaction() as tx:
            tx.replace(
                "table", session.range(key, key + 1), session.range(key, key + 1)
            )
        assert len(store.read("table").inputFiles()) <= 4
    assert store.read("table").count() == 7


def test_upsert_does_not_shuffle_assembled_documents(strained):
    shop = make_shop(strained, [dict(id=1, name="Ann")], [dict(id=1, customer_id=1)])
    store = Store(strained)
    upsert_documents(create_empty_collection(strained), shop, RUN_TIME).commit(
        store.version()
    )
    with recorded_writes() as written_dfs:
        upsert_documents(store.read(DOCUMENTS), shop, RUN_TIME).commit(store.version())
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(written_dfs[-1]))
    assert exchange_inputs and not any(
        "orders#" in columns for columns in exchange_inputs
    )


def test_lines_of_unselected_orders_are_not_shuffled(strained):
    lines_df = strained.range(100_000).selectExpr(
        "id div 4 AS order_id",
        "id % 7 AS product_id",
        "1 AS quantity",
        "id AS price_at_time",
    )
    products_df = strained.range(7).selectExpr("id", "'tea' AS name", "1 AS price")

    def run_join():
        assert (
            stage(
                join_lines_to_products(lines_df, products_df, strained.range(100))
            ).count()
            == 400
        )

    assert measure_shuffle_bytes(strained, run_join) < 100_000
