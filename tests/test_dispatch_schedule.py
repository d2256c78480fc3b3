"""The dispatch schedule replay against a run-by-run simulation, with a cap small enough to bind.

Orders, items and addresses are made up for the test.
"""

import datetime as dt
import random

from orderweave.plans.dispatch import scheduled_runs
from orderweave.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def simulate(arrivals, cap):
    """arrivals: tenant -> {tick: (accepted, missing_key, missing_address)}; one dict per arrival tick."""
    out = {}
    for tenant, by_tick in arrivals.items():
        ticks = sorted(by_tick)
        backlog = key = addr = 0
        for i, t in enumerate(ticks):
            a, k, m = by_tick[t]
            key, addr = key + k, addr + m
            room = max(cap - key - addr, 0)
            waiting = backlog + a
            runs, shipped = 0, 0
            end = ticks[i + 1] if i + 1 < len(ticks) else None
            tick = t
            while (end is not None and tick < end) or (end is None and (runs == 0 or (backlog + a - shipped > 0 and room > 0))):
                ship = min(waiting - shipped, room)
                shipped += ship
                runs += 1
                tick += 1
            backlog = waiting - shipped
            out[(tenant, t)] = (runs, a, shipped, backlog, key + addr)
    return out


def test_replay_matches_simulation_when_the_cap_binds(spark):
    rnd = random.Random(7)
    rows, arrivals, n = [], {}, 0
    for tenant in ("T1", "T2"):
        tick = 0
        for _ in range(25):
            tick += rnd.choice([1, 1, 2, 5])
            acc, key, addr = rnd.randrange(1, 9), rnd.random() < 0.2, rnd.random() < 0.2
            arrivals.setdefault(tenant, {})[tick] = (acc, int(key), int(addr))
            at = T0 + dt.timedelta(minutes=5 * tick - 2)
            for j in range(acc):
                n += 1
                rows.append((f"A{n:09d}", tenant, "u", f"I{j}", "n", "Seoul", "p", "1", "N", at))
            if key:
                n += 1
                rows.append((f"A{n:09d}", tenant, "u", None, "n", "Seoul", "p", "1", "N", at))
            if addr:
                n += 1
                rows.append((f"A{n:09d}", tenant, "u", "I9", "n", "　", "p", "1", "N", at))
    order_tb = spark.createDataFrame(rows, SCHEMAS["order_tb"])
    shipment_tb = spark.createDataFrame([], SCHEMAS["shipment_tb"])
    got = {}
    for r in scheduled_runs(order_tb, shipment_tb, every_minutes=5, cap=6).collect():
        tick = round((r.run_at - dt.datetime(2000, 1, 1)).total_seconds() / 300) - round(
            (T0 - dt.datetime(2000, 1, 1)).total_seconds() / 300)
        got[(r.tenant_key, tick)] = (r.runs, r.arrived, r.shipped, r.backlog, r.skipped)
    want = simulate(arrivals, 6)
    assert got == want
    assert any(v[3] > 0 for v in want.values())  # the cap did bind somewhere
