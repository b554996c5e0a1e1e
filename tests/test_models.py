"""Evaluate the models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean

import pytest

from docmirror.defaults import RUN_TIME, SYNC_INTERVAL
from docmirror.plans.models import cancellation
from docmirror.plans.models.anomalies import flag_unusual_sync_windows
from docmirror.plans.models.volume import FORECAST_FROM, forecast_change_volume
from docmirror.sources.tables import read_shop
from tests.support.tables import (
    assert_same_rows,
    load_tables,
    rows_of,
    run_sql,
    write_tables,
)


def area_under_curve(rows, score_col):
    negatives = sorted(row[score_col] for row in rows if row["label"] == 0)
    positives = [row[score_col] for row in rows if row["label"] == 1]
    doubled_ranks = (
        bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives
    )
    return mean(doubled_ranks) / (2 * len(negatives))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_holdout_auc_is_near_or_above_line_count_baseline(
    spark, samples, scale
):
    scored = rows_of(
        cancellation.predict_order_cancellation(spark, str(samples / scale))
    )
    assert (
        area_under_curve(scored, "score")
        >= area_under_curve(scored, "line_count") - 0.02
    )


def test_every_holdout_order_is_scored(spark, any_dir):
    sql = """SELECT id AS order_id, CASE status WHEN 'cancelled' THEN 1 WHEN 'completed' THEN 0 END
                        AS label,
                    (SELECT count(*) FROM shop_order_products JOIN shop_products p
                     ON p.id = product_id WHERE order_id = o.id) AS line_count
             FROM shop_orders o WHERE created_at >= '2025-04-01'"""
    scored = rows_of(cancellation.predict_order_cancellation(spark, any_dir))
    assert all(0 <= row.pop("score") <= 1 for row in scored)
    assert_same_rows(scored, run_sql(sql, any_dir))


def test_scores_have_no_label_leakage_and_match_reloaded_model(
    spark, odd_dir, tmp_path
):
    def collect_scores(scored_df):
        return dict(scored_df.select("order_id", "score").collect())

    tables = load_tables(odd_dir)
    for order in tables["shop_orders"]:
        if order["created_at"] and order["created_at"] >= cancellation.SCORE_FROM:
            order.update(status="cancelled", updated_at=None, deleted_at=RUN_TIME)
    altered_dir = write_tables(tmp_path / "tables", tables)
    model_dir = str(tmp_path / "model")
    original = collect_scores(
        cancellation.predict_order_cancellation(spark, odd_dir, target=model_dir)
    )
    assert (
        collect_scores(cancellation.predict_order_cancellation(spark, altered_dir))
        == original
    )

    shop = read_shop(spark, odd_dir)
    orders = cancellation.build_labelled_orders(shop.orders, shop.lines, shop.products)
    reloaded = collect_scores(
        cancellation.CancellationModel.load(spark, model_dir).score(orders)
    )
    assert original.items() <= reloaded.items()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_mae_is_near_or_below_hourly_mean_baseline(spark, samples, scale):
    hourly_rows = rows_of(forecast_change_volume(spark, str(samples / scale)))
    mae, baseline_mae = (
        mean(abs(row[column] - row["actual"]) for row in hourly_rows)
        for column in ("predicted", "baseline")
    )
    assert mae <= 1.1 * baseline_mae + 0.5


def test_forecast_includes_actual_and_baseline_for_every_hour(spark, any_dir):
    sql = """
        WITH hours AS (
            SELECT hour_start, count(DISTINCT change_id) AS actual
            FROM range(TIMESTAMP '2025-07-01', '2025-07-14', INTERVAL 1 HOUR) calendar (hour_start)
            LEFT JOIN order_changes ON date_trunc('hour', committed_at) = hour_start GROUP BY ALL)
        SELECT *, avg(actual) FILTER (hour_start < '2025-07-11')
                  OVER (PARTITION BY hour(hour_start)) AS baseline
        FROM hours QUALIFY hour_start >= '2025-07-11'"""
    hourly_rows = rows_of(forecast_change_volume(spark, any_dir))
    assert all(row.pop("predicted") >= 0 for row in hourly_rows)
    assert_same_rows(hourly_rows, run_sql(sql, any_dir))


def test_forecast_has_no_lookahead_bias(spark, sample_dir, tmp_path):
    changes = load_tables(sample_dir)["order_changes"]
    history = [change for change in changes if change["committed_at"] < FORECAST_FROM]
    data_dirs = (sample_dir, write_tables(tmp_path, {"order_changes": history}))
    forecasts = (
        forecast_change_volume(spark, data_dir).drop("actual") for data_dir in data_dirs
    )
    assert_same_rows(*map(rows_of, forecasts))


@pytest.mark.parametrize("burst", [1, 5])
def test_flags_injected_anomalies_but_not_outages_or_normal_bursts(
    spark, tmp_path, burst
):
    volume_spike = 100
    mass_deletion = 400
    slow_commits = 700
    outage = range(500, 530)
    rng, runs, changes = random.Random(0), [], []
    for run_id in range(1, 3 * 288):
        start = RUN_TIME + run_id * SYNC_INTERVAL
        outcome = "failed" if run_id in outage else "ok"
        runs.append({"run_id": run_id, "started_at": start, "outcome": outcome})
        for _ in range(200 if run_id == volume_spike else rng.randint(15, 25)):
            ts = start - rng.random() * SYNC_INTERVAL
            deleted = rng.random() < (0.9 if run_id == mass_deletion else 0.03)
            updated_at = ts - timedelta(seconds=900 if run_id == slow_commits else 1)
            image = {
                "committed_at": ts,
                "updated_at": updated_at,
                "deleted_at": ts if deleted else None,
            }
            changes += [image] * burst
    changes = [
        dict(image, change_id=key, order_id=key) for key, image in enumerate(changes)
    ]
    data_dir = write_tables(tmp_path, {"sync_runs": runs, "order_changes": changes})
    flagged = flag_unusual_sync_windows(spark, data_dir).filter("unusual")
    expected = {volume_spike: "volume", mass_deletion: "deletion", slow_commits: "lag"}
    actual = dict(flagged.select("run_id", "reasons").collect())
    assert expected.items() <= actual.items()
    false_positives = actual.keys() - expected.keys()
    assert outage.stop not in false_positives
    assert len(false_positives) <= (0 if burst == 1 else len(runs) / 100)


def test_flags_mass_deletion_before_it_is_synced(spark, tmp_path):
    starts = [RUN_TIME + index * SYNC_INTERVAL for index in range(1, 3 * 288)]
    runs = [
        {"run_id": key, "started_at": ts, "outcome": "ok"}
        for key, ts in enumerate(starts)
    ]
    delete_ts = starts[-1] + timedelta(minutes=12)
    images = [{"committed_at": ts, "updated_at": ts} for ts in starts] * 5
    images += [
        {"committed_at": delete_ts, "updated_at": delete_ts, "deleted_at": delete_ts}
    ] * 5000
    changes = [
        dict(image, change_id=key, order_id=key) for key, image in enumerate(images)
    ]
    data_dir = write_tables(tmp_path, {"sync_runs": runs, "order_changes": changes})
    (flagged,) = flag_unusual_sync_windows(spark, data_dir).filter("unusual").collect()
    assert (flagged.pending, flagged.deletions, flagged.reasons) == (
        True,
        5000,
        "volume,deletion",
    )
    assert flagged.window_start == starts[-1] + 2 * SYNC_INTERVAL


def test_sync_windows_count_each_change_once(spark, any_dir):
    sql = """SELECT count(*) AS changes
             FROM (FROM customer_changes UNION BY NAME FROM order_changes)"""
    windows = rows_of(flag_unusual_sync_windows(spark, any_dir))
    assert [{"changes": sum(row["changes"] for row in windows)}] == run_sql(
        sql, any_dir
    )
    assert all(row["unusual"] is not None for row in windows)
