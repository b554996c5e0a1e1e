"""Test that estimates stay within their stated error bounds and that checksums detect all drift."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from docmirror.plans.feeds import sketches
from docmirror.plans.quality.drilldown import checksum_drilldown
from docmirror.plans.quality.reconciliation import approx_drift_rate
from tests.support import brute_force
from tests.support.tables import assert_same_rows, load_tables, rows_of, run_sql

FEEDS_CTE = """WITH feeds AS (
    SELECT 'customers' AS feed, *, committed_at::date AS day FROM customer_changes
    UNION ALL BY NAME
    SELECT 'orders' AS feed, *, committed_at::date AS day FROM order_changes)"""


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def data_dir(request, samples):
    is_large = request.param == "large"
    return (
        str(samples / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def index_by(rows, *key_columns):
    return {tuple(row[column] for column in key_columns): row for row in rows}


def test_approx_touched_documents_is_within_five_percent(spark, data_dir):
    sql = f"""{FEEDS_CTE}
        SELECT day, count(*) AS deliveries, count(DISTINCT customer_id) AS documents,
               (SELECT count(DISTINCT customer_id) FROM feeds week
                WHERE week.day BETWEEN feeds.day - 6 AND feeds.day) AS documents_7d
        FROM feeds WHERE customer_id IS NOT NULL GROUP BY day"""
    exact = index_by(run_sql(sql, data_dir), "day")
    estimated = index_by(
        rows_of(sketches.approx_touched_documents(spark, data_dir)), "day"
    )
    assert estimated.keys() == exact.keys()
    for day, expected in exact.items():
        assert estimated[day]["deliveries"] == expected["deliveries"]
        for name in ("documents", "documents_7d"):
            assert estimated[day][name] == pytest.approx(
                expected[name], rel=0.05, abs=2
            )


def test_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""{FEEDS_CTE}
        SELECT feed, day, list_sort(list(epoch_us(committed_at) - epoch_us(updated_at))) AS lags
        FROM (SELECT DISTINCT * FROM feeds WHERE updated_at IS NOT NULL) GROUP BY ALL"""
    exact = index_by(run_sql(sql, data_dir), "feed", "day")
    estimated = index_by(
        rows_of(sketches.approx_commit_lag(spark, data_dir)), "feed", "day"
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        lags = exact[group]["lags"]
        assert (row["changes"], row["max_micros"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            lag, target_rank = row[f"p{percentile}_micros"], percentile / 100 * len(
                lags
            )
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert any(
                abs(rank - target_rank) <= 0.002 * len(lags) + 1 for rank in ranks
            )


def test_hot_customers_match_exact_heavy_hitters(spark, data_dir):
    sql = f"""{FEEDS_CTE}
        SELECT customer_id, count(*) AS deliveries, (sum(count(*)) OVER ())::bigint AS total
        FROM feeds WHERE customer_id IS NOT NULL
        GROUP BY customer_id QUALIFY deliveries >= 0.004 * total"""
    actual = rows_of(sketches.approx_hot_customers(spark, data_dir))
    assert_same_rows(actual, run_sql(sql, data_dir))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    sql = """SELECT id FROM shop_customers
             WHERE greatest(created_at, updated_at) > '2025-06-16' OR deleted_at IS NOT NULL
                OR id IN (SELECT customer_id FROM shop_orders
                          WHERE greatest(updated_at, deleted_at) > '2025-06-16')"""
    affected_ids = {row["id"] for row in run_sql(sql, data_dir)}
    stored_ids = {
        row["_id"] for row in run_sql("SELECT _id FROM customer_docs", data_dir)
    }
    rows = rows_of(sketches.approx_changed_key_filter(spark, data_dir))
    matched_ids = {row["customer_id"] for row in rows}
    assert len(matched_ids) == len(rows)
    assert affected_ids & stored_ids <= matched_ids <= stored_ids
    assert len(matched_ids - affected_ids) <= 0.02 * len(stored_ids - affected_ids) + 5
    assert all(row["filter_bytes"] <= 2 * len(affected_ids) + 1024 for row in rows)


def test_drift_rates_are_within_sampling_error_and_exact_without_sampling(
    spark, data_dir
):
    sql = """
        WITH due AS (SELECT customer_id AS id, list(shop_orders.id) AS ids FROM shop_orders
                     WHERE deleted_at IS NULL GROUP BY customer_id)
        SELECT count(*) AS population, avg((_id IS NULL)::int) AS missing,
               avg((_id IS NOT NULL AND (c.name IS DISTINCT FROM d.name
                                         OR c.email IS DISTINCT FROM d.email))::int) AS profile,
               avg((_id IS NOT NULL AND list_sort(coalesce(ids, [])) != list_sort(list_distinct(
                   [coalesce(e.order_id, e.id) FOR e IN coalesce(d.orders, [])])))::int) AS orders
        FROM shop_customers c LEFT JOIN due USING (id) LEFT JOIN customer_docs d ON _id = c.id"""
    (exact,) = run_sql(sql, data_dir)
    population = exact.pop("population")
    unsampled_df = approx_drift_rate(spark, data_dir, one_in=1).select(
        "measure", "rate"
    )
    assert dict(unsampled_df.collect()) == pytest.approx(exact)
    for row in approx_drift_rate(spark, data_dir).collect():
        assert row.population == population
        assert abs(row.sampled - population / 10) <= 1.5 * sqrt(population) + 1
        if row.sampled:
            assert abs(row.rate - exact[row.measure]) <= 2 / sqrt(row.sampled)
        else:
            assert row.rate is None


def test_checksum_drilldown_returns_exactly_the_mismatched_ranges(spark, data_dir):
    ranges = rows_of(checksum_drilldown(spark, data_dir))
    for row in ranges:
        assert len({row.pop("source_checksum"), row.pop("stored_checksum"), None}) == 3
    assert_same_rows(ranges, brute_force.find_mismatched_ranges(load_tables(data_dir)))
