"""Approximate analyses checked against exact answers computed by DuckDB."""

from __future__ import annotations

import math

from orderlens.plans import sketches
from orderlens.plans.model_sql import MODEL_SQL
from tests.oracle import duck


def test_distinct_customers_within_five_percent(spark, small_dir):
    got = {r["category_name"]: r["customers"]
           for r in sketches.approx_distinct_customers_by_category(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute(MODEL_SQL + """
        SELECT k.category_name, count(DISTINCT o.customer_id)
        FROM m_order_lines l JOIN m_products p ON l.product_id = p.product_id
        JOIN m_categories k ON p.category_id = k.category_id
        JOIN m_orders o ON l.order_id = o.order_id
        WHERE o.customer_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)


def test_order_value_quantiles_rank_within_one_percent(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        rows = sketches.approx_order_value_quantiles(spark, root).collect()
        con = duck(root)
        values = con.execute(MODEL_SQL + """
            SELECT c.country, o.order_id, sum(l.gross) AS v
            FROM m_customers c JOIN m_orders o ON c.customer_id = o.customer_id
            JOIN m_order_lines l ON l.order_id = o.order_id
            GROUP BY c.country, o.order_id""").fetchall()
        by_country: dict = {}
        for country, _, v in values:
            by_country.setdefault(country, []).append(v)
        assert {r["country"] for r in rows} == set(by_country)
        for r in rows:
            vals = sorted(by_country[r["country"]])
            n = len(vals)
            assert r["orders"] == n
            slack = max(1, math.floor(0.01 * n))
            for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(vals) if v == got]
                assert ranks, (r["country"], q, got)
                assert min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark, small_dir):
    got = {r["product_id"]: r["lines"]
           for r in sketches.approx_heavy_hitter_products(spark, small_dir).collect()}
    con = duck(small_dir)
    total = con.execute("SELECT count(*) FROM order_lines").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM order_lines GROUP BY 1")
                 .fetchall())
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total
