"""Receipt files of which the latest message's stands, on made-up messages that share a file name."""

import glob
import os

import pytest
from pyarrow import fs
from orderweave.sources.tables import SCHEMAS
from orderweave.streaming.orders import intake_batch, prepare, stored_receipts
from tests.made_up_messages import message


@pytest.mark.parametrize("batches", [[["a", "c"], ["b", "x"]], [["b"], ["c", "x"], ["a"]]])
def test_the_latest_message_keeps_the_file_in_any_batching(spark, scratch_dir, batches):
    items = {"a": 1, "b": 2, "c": 4, "x": 3}
    rows = {}
    for name, n in items.items():
        _, tenant, at, body = message(5 if name != "x" else 6, "ONE", 1, n)
        rows[name] = name, tenant, at, body
    tenants = spark.createDataFrame([("ONE", "Shop", "EUC-KR")], SCHEMAS["tenants"])
    prepare(spark, spark.createDataFrame([], SCHEMAS["order_tb"]), scratch_dir)
    run = intake_batch(tenants, scratch_dir, f"{scratch_dir}/in", latest_receipts=True)
    for number, batch in enumerate(batches):
        messages = spark.createDataFrame([rows[name] for name in batch], SCHEMAS["order_messages"])
        run(messages, number)
    run(messages, len(batches) - 1)  # replayed, as after a failure before the commit
    got = {r.file_name: r for r in stored_receipts(spark, scratch_dir, f"{scratch_dir}/in").collect()}
    shared, single = got["RCPT_Shop_20260301090005.txt"], got["RCPT_Shop_20260301090006.txt"]
    assert (shared.msg_id, shared.messages, shared.line_count, shared.error_code) == ("c", 3, 4, None)
    assert (single.msg_id, single.messages, single.line_count, single.error_code) == ("x", 1, 3, None)
    files = {os.path.basename(f): f for f in glob.glob(f"{scratch_dir}/in/one/*")}
    assert {name: os.path.getsize(f) for name, f in files.items()} == {name: r.size for name, r in got.items()}
    results = spark.read.parquet(f"{scratch_dir}/results").collect()
    assert {r.msg_id: r.error_code for r in results} == dict.fromkeys(items)
    assert len(results) == 4

    os.truncate(files["RCPT_Shop_20260301090005.txt"], 3)
    os.remove(files["RCPT_Shop_20260301090006.txt"])
    found = stored_receipts(spark, scratch_dir, f"{scratch_dir}/in").collect()
    assert sorted((r.size or 0, r.error_code) for r in found) == [(0, "EAI-3005"), (3, "EAI-3005")]
