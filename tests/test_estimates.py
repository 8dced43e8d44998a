"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from earnmark.analytics import sketches
from earnmark.analytics.reps import ledger_audit_sample
from tests.helpers import configured, run_sql


def test_patient_reach_is_within_five_percent(spark, rough):
    exact = run_sql(
        rough,
        """SELECT sales_user_id, date_trunc('month', created_date)::DATE AS period,
                  count(*), count(DISTINCT patient_id)
           FROM order_header JOIN {owners} USING (order_id)
           WHERE patient_id IS NOT NULL AND created_date IS NOT NULL
           GROUP BY sales_user_id, ROLLUP (period)""",
        owners="sole_owners",
    )
    approx = {
        row[:3]: row[3]
        for row in sketches.approx_rep_patient_reach(spark, rough).collect()
    }
    assert approx == {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact}


def test_revenue_percentiles_are_within_rank_error_bound(spark, rough):
    net_revenues = dict(
        run_sql(
            rough,
            "SELECT period_start, list(revenue_payment + revenue_refund) FROM {revenue} GROUP BY 1",
            revenue="monthly_order_revenue",
        )
    )
    rows = sketches.approx_order_revenue_quantiles(spark, rough).collect()
    assert sorted(row[:2] for row in rows) == [
        (month, percentile)
        for month in sorted(net_revenues)
        for percentile in (1, 25, 50, 75, 95, 99)
    ]
    for month, percentile, count, estimate in rows:
        assert count == len(net_revenues[month]) and estimate in net_revenues[month]
        assert (
            sum(net <= estimate for net in net_revenues[month])
            >= (percentile / 100 - 0.001) * count
        )
        assert (
            sum(net < estimate for net in net_revenues[month])
            <= (percentile / 100 + 0.001) * count
        )


def test_product_mix_includes_frequent_types_and_excludes_rare_types(spark, rough):
    exact = run_sql(
        rough,
        """SELECT sales_user_id, item_type_id,
                  sum(count(*)) OVER (PARTITION BY sales_user_id), count(*)
           FROM order_items JOIN {owners} USING (order_id)
           WHERE item_type_id IS NOT NULL GROUP BY 1, 2""",
        owners="sole_owners",
    )
    exact_counts = {row[:3]: row[3] for row in exact}
    approx = {
        row[:3]: row[3]
        for row in sketches.approx_rep_product_mix(spark, rough).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.05 * key[2]
    } <= approx.keys()
    for key, estimate in approx.items():
        assert (
            exact_counts[key] >= 0.04 * key[2]
            and abs(estimate - exact_counts[key]) <= 0.01 * key[2]
        )


def test_audit_sample_is_complete_deterministic_and_uniform(spark, rough):
    ledger = run_sql(
        rough,
        """SELECT sample_id, order_id, sales_user_id, commission_final, count(*) OVER rep AS n,
                  n / least(n, 10), (rank() OVER (rep ORDER BY sample_id) - 0.5) / n
           FROM {ledger} WINDOW rep AS (PARTITION BY sales_user_id)""",
        ledger="standard_ledger",
    )
    relative_rank_in_rep = {row[:-1]: row[-1] for row in ledger}
    sampled = set(ledger_audit_sample(spark, rough).collect())

    assert sampled <= relative_rank_in_rep.keys()
    assert Counter(row.sales_user_id for row in sampled) == {
        r[2]: min(r[4], 10) for r in ledger
    }
    sampled_ranks = [relative_rank_in_rep[row] for row in sampled if row.rep_rows > 20]
    assert sum(sampled_ranks) / len(sampled_ranks) == pytest.approx(0.5, abs=0.1)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert set(ledger_audit_sample(spark, rough).collect()) == sampled
    assert set(ledger_audit_sample(spark, rough, seed=1).collect()) != sampled
