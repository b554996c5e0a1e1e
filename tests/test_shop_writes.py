"""Test the tables written by load, statement and migration jobs."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from docmirror.defaults import RUN_TIME
from docmirror.plans.documents.migration import normalize_stored_documents, restore_shop
from docmirror.plans.shop import deletes, email_claims, loads, statements
from docmirror.plans.sync.runs import full_load_documents
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.shop_copy import read_shop_version
from docmirror.sources.store import Store
from docmirror.sources.tables import read_shop, read_table
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    load_tables,
    rows_of,
    run_sql,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "copy"))


def collect_distinct_values(df, column):
    return {value for (value,) in df.select(column).collect()}


def test_bulk_load_preserves_existing_rows_and_appends_valid_rows(
    spark, odd_dir, store
):
    loads.bulk_load_shop(spark, odd_dir, target=store.path)
    before = read_shop(spark, odd_dir).tables()
    after = read_shop_version(store.version()).tables()
    inserted = {name: rows_of(after[name].exceptAll(before[name])) for name in before}
    for name in before:
        assert after[name].dtypes == before[name].dtypes
        assert before[name].exceptAll(after[name]).isEmpty()
    for name in ("customers", "products", "orders"):
        first_new_id = max(collect_distinct_values(before[name], "id")) + 1
        ids = sorted(row["id"] for row in inserted[name])
        assert ids == list(range(first_new_id, first_new_id + len(ids)))
        assert {(row["updated_at"], row["deleted_at"]) for row in inserted[name]} == {
            (RUN_TIME, None)
        }

    prices = dict(before["products"].select("id", "price").collect())
    for line in inserted["order_products"]:
        assert line["order_id"] in {order["id"] for order in inserted["orders"]}
        assert line["price_at_time"] == prices[line["product_id"]]
        assert line["quantity"] is not None
    reasons = {"missing_value", "too_long", "bad_price", "overflow"}
    assert (
        collect_distinct_values(store.read("rejected_products"), "outcome") == reasons
    )


def test_orders_are_not_committed_if_order_lines_write_fails(
    spark, odd_dir, store, monkeypatch
):
    write_folder = Store.write_folder

    def fail_on_order_lines(self, folder, *args):
        if "order_products" in folder:
            raise OSError("disk full")
        return write_folder(self, folder, *args)

    monkeypatch.setattr(Store, "write_folder", fail_on_order_lines)
    with pytest.raises(OSError):
        loads.load_orders(spark, odd_dir, target=store.path)
    assert not store.version().has("orders")


def test_reloading_same_customers_inserts_no_rows(spark, odd_dir, store):
    first_run_df = loads.load_customers(spark, odd_dir, target=store.path)
    second_run_df = loads.load_customers(spark, odd_dir, target=store.path)
    assert "loaded" in collect_distinct_values(
        first_run_df, "outcome"
    ) - collect_distinct_values(second_run_df, "outcome")


@pytest.mark.parametrize(
    ("job", "table", "reasons"),
    [
        (
            statements.apply_product_statements,
            "products",
            {"missing_value", "bad_price"},
        ),
        (
            statements.apply_customer_statements,
            "customers",
            {"missing_value", "duplicate_email"},
        ),
        (
            statements.apply_order_statements,
            "orders",
            {"unknown_customer", "duplicate_id"},
        ),
    ],
)
def test_statement_jobs_preserve_schema_and_quarantine_rejects(
    spark, odd_dir, store, job, table, reasons
):
    job(spark, odd_dir, target=store.path)
    assert (
        store.read(table).dtypes == read_table(spark, odd_dir, f"shop_{table}").dtypes
    )
    actual_reasons = collect_distinct_values(
        store.read(f"rejected_{table}_statements"), "reason"
    )
    assert actual_reasons >= reasons | {"unreadable_fields", "too_long"}


def replay_and_check_claims(session, folder, emails, claims):
    """Apply ``claims`` to synthetic customers with the given ``emails`` and check against brute force."""
    customers = [
        {"id": key, "name": "", "email": email} for key, email in emails.items()
    ]
    update_statements = [
        {
            "statement_id": 1000 - step,
            "executed_at": RUN_TIME + timedelta(seconds=step),
            "table_name": "customers",
            "verb": "update",
            "customer_id": key,
            "fields": json.dumps({"email": email}),
        }
        for step, (key, email) in enumerate(claims)
    ]
    data_dir = write_tables(
        folder, {"shop_customers": customers, "shop_statements": update_statements}
    )
    result = rows_of(statements.apply_customer_statements(session, data_dir))
    assert_same_rows(
        result, brute_force.apply_customer_statements(load_tables(data_dir))
    )
    return {row["id"]: row["email"] for row in result}


def test_resolves_long_chain_of_dependent_email_updates(spark, tmp_path):
    emails = {key: f"{key}@shop.example" for key in range(1, 61)}
    valid_claims = [(key, f"{key - 1}@shop.example") for key in emails]
    premature_claims = valid_claims[:0:-1]
    assert replay_and_check_claims(
        spark, tmp_path, emails, premature_claims + valid_claims
    ) == dict(valid_claims)


def test_many_small_email_conflicts_match_sequential_replay(any_session, tmp_path):
    rng, customer_ids = random.Random(0), range(900)

    def sample_group_email(key):
        return f"{key // 3}.{rng.randrange(5)}@shop.example"

    emails = {key: sample_group_email(key) for key in customer_ids}
    claims = [
        (key, sample_group_email(key)) for key in rng.choices(customer_ids, k=2500)
    ]
    assert replay_and_check_claims(any_session, tmp_path, emails, claims) != emails


def test_independent_email_conflicts_are_replayed_across_partitions(
    spark, tmp_path, monkeypatch
):
    partition_ids = set()
    original_replay = email_claims._replay

    def replay_spy(events_df):
        rejected_df = original_replay(events_df)
        partition_ids.update(collect_distinct_values(rejected_df, spark_partition_id()))
        return rejected_df

    def make_email(key):
        return f"{key}@shop.example"

    chains = [range(start + 1, start + 41) for start in range(0, 1200, 100)]
    chained_claims = [(key, make_email(key - 1)) for chain in chains for key in chain]
    late_claims = [(chain[0], make_email(chain[-2])) for chain in chains]
    monkeypatch.setattr(email_claims, "_replay", replay_spy)
    emails = {key: make_email(key) for key, _ in chained_claims}
    replay_and_check_claims(spark, tmp_path, emails, chained_claims + late_claims)
    assert len(partition_ids) >= 4


def test_rerun_skips_already_processed_statements(spark, odd_dir, store):
    def read_output_tables():
        return [
            rows_of(store.read(name))
            for name in ("orders", "rejected_orders_statements")
        ]

    statements.apply_order_statements(spark, odd_dir, target=store.path)
    first_run_tables = read_output_tables()
    rerun_df = statements.apply_order_statements(spark, odd_dir, target=store.path)
    assert collect_distinct_values(rerun_df, "applied") == {0}
    for before, after in zip(first_run_tables, read_output_tables()):
        assert_same_rows(after, before)


def test_purge_deletes_only_reported_customers_and_is_idempotent(spark, odd_dir, store):
    report_df = deletes.purge_deleted_customers(spark, odd_dir, target=store.path)
    purged_customer_ids = collect_distinct_values(report_df, "customer_id")
    tables = load_tables(odd_dir)
    purged_order_ids = {
        row["id"]
        for row in tables["shop_orders"]
        if row["customer_id"] in purged_customer_ids
    }
    for name, source, key, deleted_ids in [
        ("customers", "shop_customers", "id", purged_customer_ids),
        ("orders", "shop_orders", "id", purged_order_ids),
        ("order_products", "shop_order_products", "order_id", purged_order_ids),
        (DOCUMENTS, "customer_docs", "_id", purged_customer_ids),
    ]:
        written_rows = rows_of(store.read(name).select(*tables[source][0]))
        assert_same_rows(
            written_rows, [row for row in tables[source] if row[key] not in deleted_ids]
        )
    assert purged_customer_ids
    assert deletes.purge_deleted_customers(spark, odd_dir, target=store.path).isEmpty()


def test_tables_round_trip_through_documents(spark, odd_dir, store):
    full_load_documents(spark, odd_dir, target=store.path)
    restored = restore_shop(store.read(DOCUMENTS))
    orders_sql = "FROM shop_orders WHERE deleted_at IS NULL AND customer_id IN (SELECT id FROM c)"
    lines_sql = """FROM shop_order_products WHERE order_id IN (SELECT id FROM o)
               AND product_id IN (SELECT id FROM shop_products)"""
    ctes = f"WITH c AS (FROM shop_customers), o AS ({orders_sql}), l AS ({lines_sql})"
    sold_products_sql = "SELECT id, name, price FROM shop_products WHERE id IN (SELECT product_id FROM l)"
    for df, sql in zip(
        restored.tables().values(), ["FROM c", "FROM o", "FROM l", sold_products_sql]
    ):
        assert_same_rows(rows_of(df), run_sql(f"{ctes} {sql}", odd_dir))


def test_normalization_preserves_documents_and_leaves_no_null_arrays(
    spark, odd_dir, store
):
    normalize_stored_documents(spark, odd_dir, target=store.path)
    normalized_df = store.read("normal_documents")
    top_level_df = read_table(spark, odd_dir, "customer_docs")
    top_level_df = top_level_df.drop("orders")
    assert_same_rows(
        rows_of(normalized_df.select(top_level_df.columns)), rows_of(top_level_df)
    )
    has_null_array = expr(
        "orders IS NULL OR exists(orders, item -> item.products IS NULL)"
    )
    assert normalized_df.filter(has_null_array).isEmpty()
