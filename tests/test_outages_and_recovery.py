"""What the service's logs tell about outages and lost requests."""

import datetime as dt
import re

from orderweave.operators import history, results
from orderweave.plans import audit
from orderweave.sources.tables import SCHEMAS, Tables

SCHEMA = ("line_id bigint, ts timestamp_ntz, if_id string, full_tx_id string, step string, result string, ok bigint, detail string")


def stepped(lines):
    """Outages by walking through the sorted END lines of each system."""
    codes = {"DATABASE": {"EAI-2001"}, "FILE_SERVER": {"EAI-3001", "EAI-3002", "EAI-3005"}}
    out = []
    for system, down in codes.items():
        now = None
        for line in sorted((r for r in lines if r.step == "END"), key=lambda r: (r.ts, r.line_id)):
            code = re.search(r"EAI-\d{4}", line.detail or "")
            if code and code[0] in down:
                now = now or [system, line.line_id, line.ts, None, 0]
                now[4] += 1
            elif line.result in ("SUCCESS", "PARTIAL") and (line.ok or 0) > 0 and (system == "DATABASE" or line.if_id == "IF-ORD-001"):
                if now:
                    now[3] = line.ts
                    out.append(tuple(now))
                now = None
        if now:
            out.append(tuple(now))
    return sorted(out)


def test_outages_equal_a_walk_through_the_logs(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    t = Tables(spark, base)
    lines = history.parsed_lines(t.run_log).unionByName(history.parsed_lines(t.intake_log)).where("step = 'END'").collect()
    got = sorted(tuple(r) for r in audit.service_outages(spark, base).collect())
    assert got == stepped(lines)
    assert {r[0] for r in got} == {"DATABASE", "FILE_SERVER"}


def test_actions_follow_from_the_logged_steps(spark):
    runs = {  # made-up log lines of one request each: (step, result, ok, detail)
        "stored": ("NONE", [("END", "SUCCESS", 3, None)]),
        "skips": ("NONE", [("END", "PARTIAL", 3, "skip={ORPHAN_ITEM=1}")]),
        "sent": ("NONE", [("RECEIVER_JDBC", "OK", 2, None), ("RECEIVER_FTP", "OK", 2, None)]),
        "no file": ("RECEIPT", [("END", "PARTIAL", 3, "EAI-3005")]),
        "broke off": ("RECEIPT", [("RECEIVER_JDBC", "OK", 2, None)]),
        "no rows": ("INTAKE", [("RECEIVER_JDBC", "OK", 0, None)]),
        "refused": ("NONE", [("END", "FAIL", 0, "EAI-2001"), ("END", "FAIL", 0, "EAI-1001")]),
        "down": ("INTAKE", [("END", "FAIL", 0, "EAI-1001"), ("END", "FAIL", 0, "EAI-2001 no connection")]),
        "aborted": ("INTAKE", [("START", None, None, "txId=aborted"), ("END", "ABORTED", None, None)]),
        "unseen": ("INTAKE", []),
    }
    at, lines = dt.datetime(2026, 3, 1), []
    for request, (_, steps) in runs.items():
        lines += [(len(lines) + i, at, "IF-ORD-001", request, *step) for i, step in enumerate(steps)]
    messages = [(request, "ONE", at, bytearray(b"x")) for request in runs for _ in range(2)]
    actions = history.recovery_actions(
        spark.createDataFrame(messages, SCHEMAS["order_messages"]), spark.createDataFrame(lines, SCHEMA), results.error_catalog(spark)
    )
    rows = actions.collect()
    assert {r.msg_id: r.action for r in rows} == {request: action for request, (action, _) in runs.items()}
    assert len(rows) == len(runs)
