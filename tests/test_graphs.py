"""Tests for chain resolution and connected components against reference implementations."""

import random

import pytest

from earnmark.analytics.hierarchy import cascade_credits, senior_chain_closure
from earnmark.analytics.order_groups import linked_order_groups
from earnmark.operators.graphs import resolve_chains
from tests.helpers import plain, write_tables


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    edges = {n: n + 1 for n in range(150)} | {500: 500, 501: 502, 502: 501}
    edges |= {n: rng.randrange(1000, 1110) for n in range(1000, 1100)}
    expected = []
    for node in sorted(edges):
        chain = [node]
        while chain[-1] in edges and edges[chain[-1]] not in chain:
            chain.append(edges[chain[-1]])
        expected.append((node, chain, edges.get(chain[-1])))
    edges_df = spark.createDataFrame(edges.items(), "node long, next long")
    assert plain(resolve_chains(edges_df)) == expected


def test_top_role_has_no_senior_regardless_of_split_rules(spark, tmp_path):
    seniors = [(20, 0), (20, 7), (20, 21), (7, 20), (21, 21), (22, 99)]
    source = write_tables(
        tmp_path,
        staff=[
            (n, "Rep", "sales", role)
            for n, role in enumerate([20, 20, 21, 22, 23, None])
        ],
        split_rules=[
            (n, role, None, 10, senior) for n, (role, senior) in enumerate(seniors)
        ],
    )
    assert plain(senior_chain_closure(spark, source)) == [
        (20, 7, 1, "top"),
        (20, 20, 0, "top"),
        (21, 21, 0, "cycle"),
        (22, 22, 0, "open"),
        (22, 99, 1, "open"),
        (23, 23, 0, "open"),
    ]


def test_credit_cascade_stops_after_completing_a_cycle(spark):
    terms_df = spark.sql(
        "SELECT * FROM VALUES (1, 2, 60, 50), (2, 1, 20, 20)"
        " AS terms(role_id, paid_role_id, total_ratio, senior_ratio)"
    )
    credits_df = spark.sql(
        "SELECT * FROM VALUES (1, 100D), (3, -8D) AS credits(role_id, credit)"
    )
    chains_df = resolve_chains(
        terms_df.selectExpr("role_id AS node", "paid_role_id AS next")
    )
    assert plain(cascade_credits(credits_df, terms_df, chains_df)) == [
        pytest.approx(row) for row in [(1, 100, 50, 10), (2, 0, 40, 0), (3, -8, -8, 0)]
    ]


def test_linked_order_groups_match_reference_connected_components(spark, tmp_path):
    rng = random.Random(5)
    long_chain = [(n // 2, f"chain-{(n + 1) // 2}") for n in range(120)]
    hub = [(5000, f"hub-{n}") for n in range(300)]
    barcodes = [None, "", "x", "X", " x", *(f"b{n}" for n in range(400))]
    random_orders = [
        (rng.choice([None, *range(1000, 1400)]), rng.choice(barcodes))
        for _ in range(250)
    ]
    orders = dict(
        enumerate(
            long_chain + hub + random_orders + [(None, ""), (None, ""), (None, None)]
        )
    )

    groups = []
    for order_id, (sample_id, barcode) in orders.items():
        members, link_keys = {order_id}, {sample_id, barcode} - {None, ""}
        for group in [group for group in groups if group[1] & link_keys]:
            groups.remove(group)
            members, link_keys = members | group[0], link_keys | group[1]
        groups.append((members, link_keys))
    expected = sorted(
        (n, min(members), len(members)) for members, _ in groups for n in members
    )

    header_rows = [
        (n, sample_id, 1, 1, None, None, barcode)
        for n, (sample_id, barcode) in orders.items()
    ]
    source = write_tables(tmp_path, order_header=header_rows)
    assert plain(linked_order_groups(spark, source)) == expected
