"""Each intake rule on small hand-made messages.

All shops, users, items and addresses here are made up for the tests.
"""

import datetime as dt

import pytest

from orderweave.plans.intake import Intake
from orderweave.sources.tables import SCHEMAS

T = "TENANT01"
T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def header(user, name="Kim", address="Seoul 1", status="N"):
    parts = [("USER_ID", user), ("NAME", name), ("ADDRESS", address), ("STATUS", status)]
    return "<HEADER>" + "".join(f"<{k}>{v}</{k}>" for k, v in parts if v is not None) + "</HEADER>"


def item(user, item_id="I1", item_name="Pen", price="1000"):
    parts = [("USER_ID", user), ("ITEM_ID", item_id), ("ITEM_NAME", item_name), ("PRICE", price)]
    return "<ITEM>" + "".join(f"<{k}>{v}</{k}>" for k, v in parts if v is not None) + "</ITEM>"


def intake_of(spark, messages, owner="Shop One", charset="EUC-KR", stored_ids=()):
    """Intake over (msg_id, body) pairs of one tenant; a body is text (encoded as EUC-KR) or bytes."""
    rows = []
    for n, (msg_id, body) in enumerate(messages):
        payload = body.encode("euc_kr") if isinstance(body, str) else body
        rows.append((msg_id, T, T0 + dt.timedelta(seconds=n), bytearray(payload)))
    msgs = spark.createDataFrame(rows, SCHEMAS["order_messages"])
    tenants = spark.createDataFrame([(T, owner, charset)], SCHEMAS["tenants"])
    order_tb = spark.createDataFrame(
        [(i, T, "u", "i", "n", "a", "in", "1", "Y", T0) for i in stored_ids], SCHEMAS["order_tb"]
    )
    return Intake(spark, msgs, order_tb, tenants)


def result(intake, msg_id):
    r = intake.results.where(f"msg_id = '{msg_id}'").collect()
    assert len(r) == 1
    return r[0]


def test_sample_shape_gives_63_processed_and_11_skipped(spark):
    body = [header(f"U{i}") for i in range(1, 16)]
    # 63 items spread over the first 11 headers, 7 items for users with no header
    body += [item(f"U{1 + i % 11}", item_id=f"I{i}") for i in range(63)]
    body += [item(f"X{i}", item_id=f"X{i}") for i in range(7)]
    r = result(intake_of(spark, [("m1", "\n".join(body))]), "m1")
    assert (r.result, r.processed, r.skipped, r.error_code) == ("PARTIAL", 63, 11, None)
    assert dict(r.skip_detail) == {"ORPHAN_ITEM": 7, "HEADER_WITHOUT_ITEM": 4}


def test_malformed_orphan_still_rejects_the_message(spark):
    body = header("U1") + item("U1") + item("NOBODY", item_id="  ")
    i = intake_of(spark, [("m1", body)])
    r = result(i, "m1")
    assert (r.result, r.processed, r.skipped, r.error_code) == ("FAIL", 0, 0, "EAI-1001")
    assert dict(r.skip_detail) == {}
    v = i.violations.collect()
    assert [(x.rule, x.record, x.seq, x.field) for x in v] == [("V-02", "ITEM", 2, "ITEM_ID")]


def test_blank_field_raises_only_required_and_long_price_raises_length_and_pattern(spark):
    long_price = "9" * 50 + "원" * 20  # 50 + 60 UTF-8 bytes, not digits
    body = header("U1", name="　 ") + item("U1", price=long_price)
    v = intake_of(spark, [("m1", body)]).violations.orderBy("ordinal").collect()
    assert [(x.ordinal, x.rule, x.record, x.field, x.byte_length) for x in v] == [
        (1, "V-01", "HEADER", "NAME", None),
        (2, "V-06", "ITEM", "PRICE", 110),
        (3, "V-05", "ITEM", "PRICE", None),
    ]


def test_duplicate_headers_with_items_fail_without_items_are_skips(spark):
    with_items = header("U1") + header("U1", name="Lee") + item("U1")
    without = header("U1") + item("U1") + header("U2") + header("U2")
    i = intake_of(spark, [("dup", with_items), ("skip", without)])
    d = result(i, "dup")
    assert (d.result, d.error_code) == ("FAIL", "EAI-1002")
    dup = i.duplicates.collect()
    assert [(x.msg_id, x.first_repeat_seq, x.user_id, x.repeats) for x in dup] == [("dup", 2, "U1", 1)]
    s = result(i, "skip")
    assert (s.result, s.processed, s.skipped) == ("PARTIAL", 1, 2)


def test_keys_match_case_sensitively_and_status_is_always_n(spark):
    body = header("u1", status="Y") + item("U1") + header("U2", status="Y") + item("U2", price="095000")
    i = intake_of(spark, [("m1", body)])
    r = result(i, "m1")
    assert (r.result, r.processed, r.skipped) == ("PARTIAL", 1, 2)
    rows = i.order_rows.collect()
    assert [(x.user_id, x.price, x.status) for x in rows] == [("U2", "095000", "N")]


@pytest.mark.parametrize(
    "body, code",
    [
        (b"", "EAI-1003"),
        (b" \r\n\t", "EAI-1003"),
        (b"\xff\xfe<HEADER/>", "EAI-1004"),
        ("<!DOCTYPE x [<!ENTITY a 'b'>]>" + header("U1"), "EAI-1003"),
        ("<HEADER><USER_ID>U1</USER_ID>", "EAI-1003"),
        ("<HEADER><USER_ID>U1</HEADER>", "EAI-1003"),
    ],
)
def test_unreadable_bodies(spark, body, code):
    r = result(intake_of(spark, [("m1", body)]), "m1")
    assert (r.result, r.processed, r.skipped, r.error_code) == ("FAIL", 0, 0, code)


def test_text_without_records_is_success_with_nothing(spark):
    r = result(intake_of(spark, [("m1", "just words <NOTE>hi</NOTE>")]), "m1")
    assert (r.result, r.processed, r.skipped, r.error_code) == ("SUCCESS", 0, 0, None)


def test_values_are_trimmed_with_cdata_and_references_resolved_at_any_depth(spark):
    body = (
        "<!-- a comment --><WRAP>"
        "<HEADER>\n  <USER_ID>\n U1 \n</USER_ID><NAME><![CDATA[Kim & Co]]></NAME>"
        "<ADDRESS>Seoul &#49;</ADDRESS><STATUS>N</STATUS><EXTRA>x</EXTRA></HEADER>"
        "</WRAP>"
        "<ITEM><USER_ID>U1</USER_ID><ITEM_ID>I1</ITEM_ID><ITEM_NAME>Pen</ITEM_NAME>"
        "<PRICE>100</PRICE><PRICE> </PRICE></ITEM>"
    )
    i = intake_of(spark, [("m1", body)])
    rows = i.order_rows.collect()
    assert [(x.user_id, x.name, x.address, x.price) for x in rows] == [("U1", "Kim & Co", "Seoul 1", "100")]


def test_receipt_checks_delimiter_then_charset(spark):
    caret = header("U1", address="Seoul^1") + item("U1")
    emoji = header("U1", name="Kim &#x1F600;") + item("U1")
    i = intake_of(spark, [("caret", caret), ("emoji", emoji)])
    assert result(i, "caret").error_code == "EAI-1002"
    assert result(i, "emoji").error_code == "EAI-3004"
    checks = {x.msg_id: (x.item_seq, x.field, x.error_code) for x in i.receipt_checks.collect()}
    assert checks == {"caret": (1, "address", "EAI-1002"), "emoji": (1, "name", "EAI-3004")}
    utf8 = intake_of(spark, [("emoji", emoji)], charset="UTF-8")
    assert result(utf8, "emoji").result == "SUCCESS"


def test_owner_name_with_slash_fails_every_message(spark):
    r = result(intake_of(spark, [("m1", header("U1") + item("U1"))], owner=" A/B "), "m1")
    assert (r.result, r.error_code) == ("FAIL", "EAI-4005")


def test_malformed_greatest_id_stops_numbering(spark):
    r = result(intake_of(spark, [("m1", header("U1") + item("U1"))], stored_ids=["A000000001", "b12"]), "m1")
    assert (r.result, r.error_code) == ("FAIL", "EAI-4002")


def test_numbering_continues_from_the_greatest_id_in_arrival_order(spark):
    first = header("U1") + item("U1", item_id="a") + item("U1", item_id="b")
    second = header("U2") + header("U3") + item("U3", item_id="c") + item("U2", item_id="d")
    i = intake_of(spark, [("m1", first), ("m2", second)], stored_ids=["A000000007", "B000000041"])
    rows = sorted((x.order_id, x.msg_id, x.item_id) for x in i.order_rows.collect())
    assert rows == [
        ("B000000042", "m1", "a"),
        ("B000000043", "m1", "b"),
        ("B000000044", "m2", "d"),
        ("B000000045", "m2", "c"),
    ]


def test_resent_content_makes_new_orders_and_a_redelivered_row_counts_once(spark):
    body = header("U1") + item("U1")
    i = intake_of(spark, [("m1", body), ("m2", body), ("m2", body)])
    assert i.order_rows.count() == 2
    assert i.results.count() == 2


def test_receipt_file_bytes_and_name(spark):
    body = header("U1", name="김") + item("U1", item_id="I2") + item("U1", item_id="I1", price="010")
    i = intake_of(spark, [("m1", body)], owner="  Shop One ")
    rec = i.receipts.collect()[0]
    assert rec.file_name == "RCPT_Shop One_20260301090000.txt"
    expected = "A000000000^U1^I2^TENANT01^김^Seoul 1^Pen^1000\nA000000001^U1^I1^TENANT01^김^Seoul 1^Pen^010\n"
    assert bytes(rec.content) == expected.encode("euc_kr")
    assert rec.size == len(expected.encode("euc_kr"))


def test_rules_are_checked_once_however_often_records_are_matched(spark):
    bad = header("U1", name=None) + item("U1")
    twice = header("U1") + header("U1") + item("U1")
    i = intake_of(spark, [("good", header("U1") + item("U1")), ("bad", bad), ("twice", twice), ("both", bad + twice), ("cut", "<HEADER>"), ("none", "")])
    plan = i.matched._jdf.queryExecution().optimizedPlan().toString()
    assert "V-01" not in plan  # the matching reads the outcome of the rules and doesn't check them again
    assert [r.msg_id for r in i.matched.collect()] == ["good"]
    errors = {r.msg_id: r.error_code for r in i.results.collect()}
    assert errors == {"good": None, "bad": "EAI-1001", "twice": "EAI-1002", "both": "EAI-1001", "cut": "EAI-1003", "none": "EAI-1003"}
