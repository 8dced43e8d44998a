"""Tests for model accuracy on holdout data and for the absence of data leakage."""

import json
import random
import shutil

import numpy as np
import pytest

from earnmark.models.anomalies import payout_anomaly_scores
from earnmark.models.forecast import rep_revenue_forecast
from earnmark.models.profit_estimate import partner_profit_estimate
from earnmark.models.refund_risk import refund_risk_model
from earnmark.models.sandbox import unlisted_sandbox_customers
from earnmark.models.segments import customer_segments
from earnmark.sources.schemas import TABLE_COLUMNS
from tests.helpers import to_multiset, connect_duckdb, plain, run_sql, write_tables


def copy_with_replaced_table(source, folder, table, query):
    """Copy the source tables to `folder`, replacing `table` with the result of `query`."""
    for name in TABLE_COLUMNS.keys() - {table}:
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    connect_duckdb(source).execute(f"COPY ({query}) TO '{folder}/{table}.parquet'")
    return str(folder)


def copy_with_payments_before(source, folder, cutoff_date):
    return copy_with_replaced_table(
        source, folder, "payments", f"FROM payments WHERE created_at < '{cutoff_date}'"
    )


def test_profit_estimate_beats_median_baseline_without_leakage(
    spark, supplied, tmp_path
):
    barcodes = run_sql(
        supplied,
        """SELECT barcode, min(order_id), any_value(profit),
                  arg_min_null(created_date, order_id) >= '2026-02-01'
           FROM order_header LEFT JOIN {cache} USING (barcode)
           WHERE lower(charge_method) = 'partner' AND barcode <> '' GROUP BY barcode""",
        cache="profit_cache_import",
    )
    rows = partner_profit_estimate(spark, supplied).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in barcodes if row[3]
    )
    median = np.median(
        [float(b[2]) for b in barcodes if b[3] is False and b[2] is not None]
    )
    actual, estimate = np.array(
        [row[2:] for row in rows if row[2] is not None], dtype=float
    ).T
    assert np.abs(actual - estimate).mean() <= 0.6 * np.abs(actual - median).mean()

    newer_payload = "{" + ", ".join(f'"{row.barcode}": 9999' for row in rows) + "}"
    query = f"FROM profit_payloads UNION ALL SELECT {2**62}, 'cache', NULL, NULL, '{newer_payload}'"
    rerun_df = partner_profit_estimate(
        spark, copy_with_replaced_table(supplied, tmp_path, "profit_payloads", query)
    )
    assert {r[0]: r[3] for r in rerun_df.collect()} == pytest.approx(
        {r[0]: r[3] for r in rows}
    )


def test_profit_estimate_is_robust_to_outlier_order(spark, tmp_path):
    # Item type 1 is worth $100 and type 2 $30. Orders with ID 100 and above are the holdout set.
    baskets = {n: [1] * (n % 3) + [2] * (n % 4) for n in range(1, 100)}
    profits = {
        f"B{n}": 100 * items.count(1) + 30 * items.count(2)
        for n, items in baskets.items()
    }
    baskets |= {0: [1, 2] * 5000, 100: [1, 1, 2], 101: [], 102: [2, 777, None]}
    source = write_tables(
        tmp_path,
        order_header=[
            (n, n, 1, 1, f"2026-0{1 + n // 100}-09", "partner", f"B{n}")
            for n in baskets
        ],
        order_items=[(n, item) for n, items in baskets.items() for item in items],
        profit_payloads=[(1, "cache", None, None, json.dumps({**profits, "B0": 250}))],
    )
    estimates = dict(
        plain(partner_profit_estimate(spark, source), "order_id", "estimated_profit")
    )
    assert estimates == pytest.approx({100: 230, 101: 0, 102: 30}, abs=10)


def test_profit_estimate_prices_rare_item_types_individually(spark, tmp_path):
    # Types 1 to 500 each sell three times for $10. The two rarest each sell twice in the
    # training set and once in the holdout set.
    prices = {item: 10 for item in range(1, 501)} | {501: 90, 502: 400}
    sold_items = [*list(prices) * 2, *range(1, 501)]
    orders = [
        *((item, "2026-01-09") for item in sold_items),
        (501, "2026-02-09"),
        (502, "2026-02-09"),
    ]
    profits = {f"B{n}": prices[item] for n, item in enumerate(sold_items)}
    source = write_tables(
        tmp_path,
        order_header=[
            (n, n, 1, 1, day, "partner", f"B{n}") for n, (_, day) in enumerate(orders)
        ],
        order_items=[(n, item) for n, (item, _) in enumerate(orders)],
        profit_payloads=[(1, "cache", None, None, json.dumps(profits))],
    )
    estimates = plain(
        partner_profit_estimate(spark, source), "order_id", "estimated_profit"
    )
    assert [estimate for _, estimate in estimates] == pytest.approx([90, 400], abs=2)


def test_refund_risk_meets_auc_and_calibration_without_leakage(
    spark, supplied, tmp_path
):
    expected_labels = run_sql(
        supplied,
        """SELECT h.order_id, count(p.payment_id) > 0
           FROM order_header h LEFT JOIN {payments} p
             ON p.order_id = h.order_id AND deleted_at IS NULL AND amount < 0
            AND created_at >= created_date AND created_at < created_date + INTERVAL 30 DAY
           WHERE lower(charge_method) <> 'partner'
             AND date_trunc('month', created_date) = '2026-02-01' GROUP BY 1""",
        payments="valued_payments",
    )
    rows = refund_risk_model(spark, supplied).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_labels)
    positive_scores = np.array([row.refund_probability for row in rows if row.refunded])
    negative_scores = np.array(
        [row.refund_probability for row in rows if not row.refunded]
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.6
    assert np.mean([row[2] for row in rows]) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.04
    )

    truncated_source = copy_with_payments_before(supplied, tmp_path, "2026-02-01")
    rerun_rows = refund_risk_model(spark, truncated_source).collect()
    assert {r[0]: r[2] for r in rerun_rows} == pytest.approx({r[0]: r[2] for r in rows})


def test_forecast_beats_naive_baseline_without_leakage(spark, supplied, tmp_path):
    weekly_totals = run_sql(
        supplied,
        """SELECT sales_user_id, date_trunc('week', created_at)::DATE::VARCHAR,
                  coalesce(sum(usd), 0)
           FROM {payments} JOIN order_header USING (order_id) JOIN {owners} USING (order_id)
           WHERE deleted_at IS NULL AND created_at IS NOT NULL
             AND lower(charge_method) <> 'partner' GROUP BY ALL""",
        payments="valued_payments",
        owners="sole_owners",
    )
    revenue = {(user, week): amount for user, week, amount in weekly_totals}
    rows = rep_revenue_forecast(spark, supplied).collect()
    assert to_multiset((row[0], str(row[1]), row[2]) for row in rows) == to_multiset(
        (user, week, revenue.get((user, week), 0))
        for user in {user for user, week in revenue if week < "2026-03-02"}
        for week in ("2026-03-02", "2026-03-09", "2026-03-16", "2026-03-23")
    )
    error = sum(abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows)
    assert error <= sum(
        abs(row[2] - revenue.get((row[0], "2026-02-23"), 0)) for row in rows
    )

    truncated_source = copy_with_payments_before(supplied, tmp_path, "2026-03-02")
    rerun_rows = rep_revenue_forecast(spark, truncated_source).collect()
    assert {r[:2]: r[3] for r in rerun_rows} == pytest.approx(
        {r[:2]: r[3] for r in rows}
    )


def test_forecast_uses_full_payment_history(spark, tmp_path):
    days = {1: "2025-10-13", 2: "1900-01-01"}
    source = write_tables(
        tmp_path,
        payments=[(n, n, 10_000, day, None, day) for n, day in days.items()],
        charges=[(n, n, "usd") for n in days],
        order_header=[(n, n, 1, 1, day, "card") for n, day in days.items()],
        order_owner=[(n, n) for n in days],
    )
    forecast_df = rep_revenue_forecast(spark, source, weeks=1)
    recent_row, oldest_row = plain(forecast_df, "sales_user_id", "forecast_revenue")
    assert 10 < recent_row[1] < 200 and oldest_row[1] == 0


def test_segments_have_exact_rfm_features_and_compact_clusters(spark, rough):
    expected_features = run_sql(
        rough,
        """SELECT customer_id, count(DISTINCT h.order_id),
                  DATE '2026-04-01' - max(created_date)::DATE, coalesce(sum(usd), 0)
           FROM order_header h LEFT JOIN {payments} p
             ON p.order_id = h.order_id AND deleted_at IS NULL AND amount > 0
            AND created_at < '2026-04-01'
           WHERE customer_id IS NOT NULL AND created_date < '2026-04-01' GROUP BY 1""",
        payments="valued_payments",
    )
    rows = customer_segments(spark, rough).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected_features)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_anomaly_scores_use_per_rep_baseline(spark, tmp_path):
    # Rep 1 averages about $100 per sale and rep 2 about $5,000, so order 200 would be normal
    # for rep 2. Their history is two years old but must still count toward the baseline.
    days = ["2024-01-05"] * 160 + ["2026-02-05"] * 40
    sales = [
        (n, 1 + n % 2, (100, 5000)[n % 2] + n % 7, day) for n, day in enumerate(days)
    ]
    sales += [(200, 1, 5000, "2026-02-05"), (201, 2, 5000, "2026-02-05")]
    payments = [(n, n, amount, day, None, day) for n, _, amount, day in sales]
    source = write_tables(
        tmp_path,
        payments=[*payments, (999, 201, -900, "2026-02-06", None, "2026-02-06")],
        charges=[(n, n, "usd") for n, *_ in sales],
        order_header=[(n, n, 1, 1, day, "card") for n, *_, day in sales],
        order_owner=[sale[:2] for sale in sales],
        samples=[sale[:1] for sale in sales],
        staff=[(1, "Rep A", "sales", 20), (2, "Rep B", "sales", 21)],
    )
    review_queue = plain(
        payout_anomaly_scores(spark, source), "review_rank", "order_id", "main_reason"
    )
    assert review_queue[:2] == [(1, 201, "refund"), (2, 200, "payment")]
    assert [row[0] for row in review_queue] == list(range(1, 43))


def test_detects_unlisted_sandbox_customers(spark, tmp_path):
    # Synthetic customers: every tenth is a test account, and the last ten of those are
    # omitted from the exclusion list.
    rng = random.Random(11)
    names = [
        prefix + suffix for prefix in "bcdfgh" for suffix in ("al", "en", "ir", "ov")
    ]
    test_accounts = range(0, 600, 10)
    customers = [
        (
            n,
            rng.choice(["Test", "QA", "demo"] if n in test_accounts else names),
            rng.choice(names),
        )
        for n in range(600)
    ]
    source = write_tables(
        tmp_path,
        customers=[*customers, (600, None, "")],
        order_header=[(n, n, n, n) for n in range(602)] + [(602,)],
        exclusion_lists=[("sandbox_customer", n) for n in test_accounts[:-10]],
    )
    scores = unlisted_sandbox_customers(spark, source).collect()
    assert len(scores) == 552
    flagged_rows = [row for row in scores if row.suspected]
    assert {row.customer_id for row in flagged_rows} == set(test_accounts[-10:])
    assert {row.strongest_clue for row in flagged_rows} <= {
        "name: test",
        "name: qa",
        "name: demo",
    }


@pytest.mark.parametrize(
    ("model", "row_count"),
    [
        (partner_profit_estimate, 6),
        (refund_risk_model, 12),
        (rep_revenue_forecast, 12),
        (customer_segments, 4),
    ],
)
def test_models_return_finite_predictions_with_minimal_history(
    spark, worked, model, row_count
):
    predictions = [row[-1] for row in model(spark, worked).collect()]
    assert len(predictions) == row_count and np.isfinite(predictions).all()
