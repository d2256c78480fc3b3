"""Approximate reports stay within their stated error of the exact answers computed by DuckDB."""

import math

import pytest

from orderweave.plans import audit, reports
from orderweave.plans.reference_sql import reference_sql
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]

LATENCIES = """
WITH first AS (SELECT order_id, tenant_key, min(create_date) AS shipped_at FROM shipment_tb GROUP BY order_id, tenant_key)
SELECT o.tenant_key AS k, epoch(f.shipped_at - o.create_time) / 60.0 AS v
FROM (SELECT DISTINCT order_id, tenant_key, create_time FROM order_tb) o JOIN first f USING (order_id, tenant_key)
WHERE f.shipped_at IS NOT NULL AND o.create_time IS NOT NULL
"""


def groups(con, sql):
    out = {}
    for k, v in con.sql(sql).fetchall():
        out.setdefault(k, []).append(v)
    return {k: sorted(v) for k, v in out.items()}


def within_rank(values, got, p, tol=0.01):
    """True when ``got`` is an observed value whose rank is within tol * n of the nearest rank of p."""
    n = len(values)
    target = max(1, math.ceil(p * n))
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-6)]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(tol * n, 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = groups(duck(base), LATENCIES)
    got = {r.tenant_key: r for r in reports.approx_latency_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for k, values in exact.items():
        assert got[k].shipments == len(values)
        for p, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            assert within_rank(values, v, p), (k, p, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_duration_quantiles(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    sql = f"""SELECT CAST(ts AS DATE) || '|' || if_id AS k, elapsed_ms AS v
              FROM ({reference_sql()['load_run_history']}) WHERE step = 'END' AND elapsed_ms IS NOT NULL"""
    exact = groups(duck(base), sql)
    got = {f"{r.day}|{r.if_id}": r for r in audit.run_duration_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for k, values in exact.items():
        assert got[k].runs == len(values)
        assert within_rank(values, got[k].p50_ms, 0.5) and within_rank(values, got[k].p95_ms, 0.95), k


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_users_estimate(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = {
        (k, d): (n, u)
        for k, d, n, u in duck(base).sql(
            "SELECT tenant_key, CAST(create_time AS DATE), count(*), count(DISTINCT user_id) FROM order_tb GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.tenant_key, r.day): (r.rows, r.users) for r in reports.approx_distinct_users(spark, base).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, (rows, users) in got.items():
        assert rows == exact[key][0] and users <= rows
        true = exact[key][1]
        close += abs(users - true) <= 0.05 * true if true else users == 0
    assert close >= 0.95 * len(got)
