"""Run-log jobs: the history table renders back to its source lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderweave.operators import history
from orderweave.plans import audit, intake
from orderweave.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_history_gives_back_every_parsed_line(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exported = audit.export_history(spark, base)
    source = Tables(spark, base).run_log.select("line_id", F.regexp_replace("line", "\r$", "").alias("src"))
    joined = exported.join(source, "line_id")
    assert joined.count() == exported.count() == audit.load_run_history(spark, base).count()
    assert joined.where(F.col("line") != F.col("src")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_is_history_or_quarantined(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    good = audit.load_run_history(spark, base).select("line_id")
    bad = audit.bad_log_lines(spark, base).select("line_id")
    assert good.join(bad, "line_id").count() == 0
    assert good.count() + bad.count() == Tables(spark, base).run_log.count()


def test_dispatch_history_agrees_with_dispatch_results(spark, data_dir):
    from orderweave.plans import dispatch

    base = f"{data_dir}/sf0.01"
    h = audit.dispatch_history(spark, base)
    res = {r.tenant_key: r for r in dispatch.dispatch_results(spark, base).collect()}
    ends = {r.tenant_key: r for r in h.where("step = 'END'").collect()}
    assert ends.keys() == res.keys()
    for k, e in ends.items():
        assert (e.result, e.ok, e.skip) == (res[k].result, res[k].processed, res[k].skipped)
    steps = h.groupBy("tx_id").agg(F.count("*").alias("n"), F.max("step_no").alias("last"),
                                   F.count_distinct("step_no").alias("d"))
    assert steps.where("n != last or d != n").count() == 0
    read = dispatch.assign_chunks(spark, base).groupBy("tenant_key").count()
    sent = h.where("step = 'SENDER'").groupBy("tenant_key").agg(F.sum("ok").alias("count"))
    assert read.exceptAll(sent).count() == 0 and sent.exceptAll(read).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlapping_dispatches_match_a_comparison_of_all_runs(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    runs = {}
    for r in audit.load_run_history(spark, base).where("if_id = 'IF-SHP-001' and full_tx_id is not null").collect():
        runs.setdefault(r.full_tx_id, []).append((r.step, r.ts))
    spans = []
    for tx, lines in runs.items():
        starts, ends = ([ts for step, ts in lines if step == wanted] for wanted in ("START", "END"))
        if any(step == "SENDER" for step, _ in lines):
            spans.append((min(starts), tx, max(ends) if ends else min(starts) + dt.timedelta(minutes=4)))
    spans.sort()
    want = {
        (a[1], b[1], b[0], round((min(a[2], b[2]) - b[0]) / dt.timedelta(milliseconds=1)))
        for i, a in enumerate(spans) for b in spans[i + 1 :] if b[0] < a[2]
    }
    assert {tuple(r) for r in audit.overlapping_dispatches(spark, base).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_against_the_log(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    results = {r.msg_id: (r.result, r.processed, r.skipped) for r in intake.order_results(spark, base).collect()}
    logged = {}
    for r in history.load_run_history(Tables(spark, base).intake_log).where("full_tx_id is not null").collect():
        run = logged.setdefault(r.full_tx_id, [])
        if r.step == "END":
            run.append((r.ts, r.line_id, (r.result, r.ok, r.skip)))
    want = set()
    for key in {*results, *logged}:
        own, end = results.get(key), max(logged.get(key) or [(None, None, None)])[2]
        if own is None:
            finding = "NO_MESSAGE"
        elif key not in logged:
            finding = "NO_RUN"
        elif end is None:
            finding = "NO_END"
        else:
            finding = "AGREE" if own == end and None not in own else "DIFFERENT"
        want.add((key, finding, *(own or (None,) * 3), *(end or (None,) * 3)))
    assert {tuple(r) for r in audit.results_vs_log(spark, base).collect()} == want
