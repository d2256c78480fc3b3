"""Intake jobs against a plain-Python version of the flow, on the small tables and on the odd copy."""

import pytest

from orderweave.plans import intake
from tests import bruteforce_intake as bf

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def expected(data_dir):
    return {f: bf.run(f"{data_dir}/{f}") for f in FOLDERS}


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_messages(spark, data_dir, folder, expected):
    got = {r["msg_id"]: (r["byte_length"], r["text"], r["error_code"])
           for r in rows(intake.decode_messages(spark, f"{data_dir}/{folder}"))}
    assert got == expected[folder]["decoded"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_shred_message_records(spark, data_dir, folder, expected):
    got = sorted(
        (r["msg_id"], r["record"], r["seq"],
         {k.upper(): r[k] for k in ("user_id", "name", "address", "status", "item_id", "item_name", "price")
          if r[k] is not None})
        for r in rows(intake.shred_message_records(spark, f"{data_dir}/{folder}"))
    )
    want = sorted(expected[folder]["records"])
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_counts(spark, data_dir, folder, expected):
    got = {r["msg_id"]: (r["headers"], r["items"], r["matched_rows"])
           for r in rows(intake.message_counts(spark, f"{data_dir}/{folder}"))}
    assert got == expected[folder]["counts"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_violations(spark, data_dir, folder, expected):
    got = sorted((r["msg_id"], r["ordinal"], r["rule"], r["record"], r["seq"], r["field"], r["byte_length"])
                 for r in rows(intake.order_violations(spark, f"{data_dir}/{folder}")))
    assert got == sorted(expected[folder]["violations"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_headers(spark, data_dir, folder, expected):
    got = {r["msg_id"]: (r["first_repeat_seq"], r["user_id"], r["repeats"])
           for r in rows(intake.duplicate_headers(spark, f"{data_dir}/{folder}"))}
    assert got == expected[folder]["duplicates"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_receipt_field_checks(spark, data_dir, folder, expected):
    got = {r["msg_id"]: (r["item_seq"], r["field"], r["error_code"])
           for r in rows(intake.receipt_field_checks(spark, f"{data_dir}/{folder}"))}
    assert got == expected[folder]["receipt"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_results(spark, data_dir, folder, expected):
    got = {r["msg_id"]: (r["tenant_key"], r["result"], r["processed"], r["skipped"], dict(r["skip_detail"]),
                         r["error_code"])
           for r in rows(intake.order_results(spark, f"{data_dir}/{folder}"))}
    assert got == expected[folder]["results"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_skips(spark, data_dir, folder, expected):
    got = sorted((r["msg_id"], r["reason"], r["seq"], r["skip_key"])
                 for r in rows(intake.order_skips(spark, f"{data_dir}/{folder}")))
    assert got == sorted(expected[folder]["skips"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_orders(spark, data_dir, folder, expected):
    cols = intake.ORDER_COLUMNS
    got = sorted(tuple(r[c] for c in cols) for r in rows(intake.ingest_orders(spark, f"{data_dir}/{folder}")))
    want = sorted(tuple(r[c] for c in cols) for r in expected[folder]["rows"])
    assert got == want


FAILING_STEP = {"EAI-1003": "SENDER", "EAI-1004": "SENDER", "EAI-1001": "VALIDATOR"}
STEPS = ["START", "SENDER", "VALIDATOR", "MAPPER", "RECEIVER_JDBC", "RECEIVER_FTP", "END"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_build_history(spark, data_dir, folder, expected):
    from orderweave.plans import audit

    want = []
    for msg_id, (_, result, processed, skipped, detail, code) in expected[folder]["results"].items():
        failing = FAILING_STEP.get(code, "MAPPER") if code else None
        steps = STEPS[: STEPS.index(failing) + 1] + ["END"] if failing else STEPS
        for n, step in enumerate(steps, start=1):
            if step == "START":
                row = (None, None, None, None, f"txId={msg_id}")
            elif step == "END":
                text = code if code else (
                    "skip={" + ", ".join(f"{k}={v}" for k, v in sorted(detail.items())) + "}" if detail else None
                )
                row = (result, processed, skipped, 1 if result == "FAIL" else 0, text)
            else:
                row = ("FAIL" if step == failing else "OK", None, None, None, code if step == failing else None)
            want.append((msg_id, "IF-ORD-001", n, step, *row))
    got = [
        (r["tx_id"], r["if_id"], r["step_no"], r["step"], r["result"], r["ok"], r["skip"], r["fail"], r["detail"])
        for r in rows(audit.build_history(spark, f"{data_dir}/{folder}"))
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


ERROR_NAMES = {"1001": "validation", "1002": "mapping", "1003": "parse", "1004": "source_encoding",
               "2001": "connection", "2002": "execution", "3001": "file_connection", "3002": "upload",
               "3004": "file_encoding", "3005": "after_commit", "4001": "lock_held", "4002": "id_issue",
               "4003": "id_exhausted", "4004": "delivery", "4005": "flow", "4006": "lock_store"}
AREAS = {"1": "message", "2": "table", "3": "file", "4": "operations"}
RETRYABLE = {"EAI-2001", "EAI-3001", "EAI-3002", "EAI-4002", "EAI-4006"}


def receipt_files_of(exp):
    """msg_id -> (tenant, file_name, content bytes) as the receipt layout states."""
    by_msg = {}
    for r in exp["rows"]:
        by_msg.setdefault(r["msg_id"], []).append(r)
    out = {}
    for mid, rs in by_msg.items():
        m = exp["messages"][mid]
        t = exp["tenants"][m["tenant_key"]]
        lines = "".join(
            "^".join(r[f] or "" for f in bf.RECEIPT) + "\n" for r in sorted(rs, key=lambda r: r["order_id"])
        )
        codec = "euc_kr" if t["receipt_charset"].upper() == "EUC-KR" else "utf-8"
        name = f"RCPT_{bf.trim(t['owner_name'])}_{m['occurred_at']:%Y%m%d%H%M%S}.txt"
        out[mid] = (m["tenant_key"], name, lines.encode(codec))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_receipts_and_name_collisions(spark, data_dir, folder, expected):
    base = f"{data_dir}/{folder}"
    want = receipt_files_of(expected[folder])
    got = {r["msg_id"]: (r["tenant_key"], r["file_name"], bytes(r["content"])) for r in
           rows(intake.order_receipts(spark, base))}
    assert got == want
    sizes = {r["msg_id"]: r["size"] for r in rows(intake.order_receipts(spark, base))}
    assert sizes == {k: len(v[2]) for k, v in want.items()}
    by_name = {}
    for mid, (tenant, name, _) in want.items():
        by_name.setdefault((tenant, name), []).append(mid)
    want_coll = {k: (len(v), sorted(v)) for k, v in by_name.items() if len(v) >= 2}
    got_coll = {(r["tenant_key"], r["file_name"]): (r["messages"], list(r["msg_ids"]))
                for r in rows(intake.receipt_name_collisions(spark, base))}
    assert got_coll == want_coll


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_errors_and_export_results(spark, data_dir, folder, expected):
    import json

    base = f"{data_dir}/{folder}"
    res = expected[folder]["results"]
    want = {mid: (code, ERROR_NAMES[code[4:]], AREAS[code[4]], code in RETRYABLE)
            for mid, (_, _, _, _, _, code) in res.items() if code}
    got = {r["msg_id"]: (r["error_code"], r["error_name"], r["area"], r["retryable"])
           for r in rows(intake.label_errors(spark, base))}
    assert got == want
    acks = {r["msg_id"]: r["json"] for r in rows(intake.export_results(spark, base))}
    for mid, (_, result, processed, skipped, detail, code) in res.items():
        obj = {"ifId": "IF-ORD-001", "txId": mid, "result": result, "processed": processed, "skipped": skipped}
        if detail:
            obj["skipDetail"] = dict(sorted(detail.items()))
        if code:
            obj["errorCode"] = code
        assert acks[mid] == json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trend_replay_conflicts_and_size_profile(spark, data_dir, folder, expected):
    from collections import Counter

    from orderweave.plans import reports

    base = f"{data_dir}/{folder}"
    exp = expected[folder]
    res, msgs = exp["results"], exp["messages"]

    trend = Counter()
    sums = {}
    for mid, (tenant, result, processed, skipped, _, code) in res.items():
        k = (msgs[mid]["occurred_at"].date(), tenant, result, code)
        trend[k] += 1
        p, s = sums.get(k, (0, 0))
        sums[k] = (p + processed, s + skipped)
    got = {(r["day"], r["tenant_key"], r["result"], r["error_code"]): (r["messages"], r["processed"], r["skipped"])
           for r in rows(intake.intake_error_trend(spark, base))}
    assert got == {k: (n, *sums[k]) for k, n in trend.items()}

    def later_success(mid):
        m = msgs[mid]
        return any(
            o["tenant_key"] == m["tenant_key"] and o["payload"] == m["payload"]
            and (o["occurred_at"], o["msg_id"]) > (m["occurred_at"], mid)
            and res[o["msg_id"]][1] in ("SUCCESS", "PARTIAL")
            for o in msgs.values()
        )

    want_replay = {mid: (r[0], msgs[mid]["occurred_at"], r[5]) for mid, r in res.items()
                   if r[1] == "FAIL" and r[5] in RETRYABLE and not later_success(mid)}
    got_replay = {r["msg_id"]: (r["tenant_key"], r["occurred_at"], r["error_code"])
                  for r in rows(intake.replay_candidates(spark, base))}
    assert got_replay == want_replay

    keys = Counter((r["order_id"], r["tenant_key"]) for r in exp["rows"])
    want_conf = {(*k, "DUPLICATE_NEW"): n for k, n in keys.items() if n >= 2}
    want_conf.update({(*k, "EXISTS"): n for k, n in keys.items() if k in exp["stored_keys"]})
    got_conf = {(r["order_id"], r["tenant_key"], r["kind"]): r["occurrences"]
                for r in rows(intake.key_conflicts(spark, base))}
    assert got_conf == want_conf

    prof = {}
    for mid, m in msgs.items():
        n = len(m["payload"])
        c = exp["counts"].get(mid)
        t = prof.setdefault(m["tenant_key"], [0, 0, 0, 0, None, None])
        t[0] += 1
        t[1] += n
        t[2] = max(t[2], n)
        t[3] += n == 0
        if c:
            t[4] = c[0] if t[4] is None else max(t[4], c[0])
            t[5] = c[1] if t[5] is None else max(t[5], c[1])
    got_prof = {r["tenant_key"]: [r["messages"], r["total_bytes"], r["max_bytes"], r["empty"], r["max_headers"],
                                  r["max_items"]] for r in rows(reports.message_size_profile(spark, base))}
    assert got_prof == prof
