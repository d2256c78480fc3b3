"""Request bodies read from files, one folder per tenant.

The shop, users and items are made up for the test.
"""

import os

from orderweave.plans.intake import Intake
from orderweave.sources.files import read_message_files
from orderweave.sources.tables import SCHEMAS

BODY = (
    "<HEADER><USER_ID>U1</USER_ID><NAME>김</NAME><ADDRESS>Seoul 1</ADDRESS><STATUS>N</STATUS></HEADER>"
    "<ITEM><USER_ID>U1</USER_ID><ITEM_ID>I1</ITEM_ID><ITEM_NAME>Pen</ITEM_NAME><PRICE>100</PRICE></ITEM>"
)


def test_files_become_messages_and_orders(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "TENANT01")
    os.makedirs(folder)
    for name, body in [("m1.xml", BODY.encode("euc_kr")), ("m2.xml", b"\xff\xfe"), ("notes.txt", b"x")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    messages = read_message_files(spark, scratch_dir, "*.xml")
    got = {r.msg_id: (r.tenant_key, len(r.payload)) for r in messages.collect()}
    assert got == {"m1": ("TENANT01", len(BODY.encode("euc_kr"))), "m2": ("TENANT01", 2)}

    tenants = spark.createDataFrame([("TENANT01", "Shop", "EUC-KR")], SCHEMAS["tenants"])
    order_tb = spark.createDataFrame([], SCHEMAS["order_tb"])
    intake = Intake(spark, messages, order_tb, tenants)
    results = {r.msg_id: (r.result, r.error_code) for r in intake.results.collect()}
    assert results == {"m1": ("SUCCESS", None), "m2": ("FAIL", "EAI-1004")}
    assert [r.order_id for r in intake.order_rows.collect()] == ["A000000000"]


def test_file_stream_feeds_intake(spark, scratch_dir):
    from orderweave.sources.files import message_file_stream
    from orderweave.streaming.orders import appended_rows, start_order_stream

    inbox = os.path.join(scratch_dir, "inbox", "TENANT01")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "m1.xml"), "wb") as fh:
        fh.write(BODY.encode("euc_kr"))
    tenants = spark.createDataFrame([("TENANT01", "Shop", "EUC-KR")], SCHEMAS["tenants"])
    order_tb = spark.createDataFrame([], SCHEMAS["order_tb"])
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    stream = message_file_stream(spark, os.path.join(scratch_dir, "inbox"), "*.xml")
    start_order_stream(stream, order_tb, tenants, out, ckpt, {"availableNow": True}).awaitTermination()
    with open(os.path.join(inbox, "m2.xml"), "wb") as fh:
        fh.write(BODY.replace("U1", "U2").encode("euc_kr"))
    start_order_stream(stream, order_tb, tenants, out, ckpt, {"availableNow": True}).awaitTermination()
    rows = sorted((r.msg_id, r.order_id, r.user_id) for r in appended_rows(spark, out).collect())
    assert rows == [("m1", "A000000000", "U1"), ("m2", "A000000001", "U2")]
