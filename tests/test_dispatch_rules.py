"""Dispatch rules on small hand-made order and shipment tables.

All orders, items and addresses here are made up for the test.
"""

import datetime as dt

from orderweave.plans import dispatch
from orderweave.sources.tables import SCHEMAS

T = "TENANT01"
AT = dt.datetime(2026, 3, 1, 9, 0, 0)


def orders(spark, rows):
    """rows: (order_id, item_id, address[, status])."""
    full = [(r[0], T, "u", r[1], "n", r[2], "pen", "1", r[3] if len(r) > 3 else "N", AT) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["order_tb"])


def shipments(spark, rows=()):
    """rows: (shipment_id, order_id)."""
    return spark.createDataFrame([(s, T, o, "i", "a", AT) for s, o in rows], SCHEMAS["shipment_tb"])


def tenants(spark):
    return spark.createDataFrame([(T, "Shop", "EUC-KR")], SCHEMAS["tenants"])


def oid(i):
    return f"A{i:09d}"


def run(spark, order_rows, ship_rows=(), **kw):
    d = dispatch.Dispatch(orders(spark, order_rows), shipments(spark, ship_rows), **kw)
    return d, d.results(tenants(spark)).collect()[0]


def test_blank_addresses_and_keys(spark):
    rows = [(oid(1), "I1", None), (oid(2), "I1", ""), (oid(3), "I1", "　 "), (oid(4), " ", " "), (oid(5), "I1", "Seoul")]
    d, r = run(spark, rows)
    got = {x.order_id: x.outcome for x in d.screened.collect()}
    assert got == {oid(1): "MISSING_SHIPPING_ADDRESS", oid(2): "MISSING_SHIPPING_ADDRESS",
                   oid(3): "MISSING_SHIPPING_ADDRESS", oid(4): "MISSING_ORDER_KEY", oid(5): "ACCEPTED"}
    assert (r.result, r.processed, r.skipped) == ("PARTIAL", 1, 4)
    assert dict(r.skip_detail) == {"MISSING_SHIPPING_ADDRESS": 3, "MISSING_ORDER_KEY": 1}


def test_skips_take_places_and_order_follows_ids(spark):
    good = [(oid(1), "I1", "a"), (oid(2), "I1", "a"), (oid(3), "I1", None), (oid(4), "I1", "a")]
    _, r = run(spark, good)
    assert (r.result, r.processed, r.skipped) == ("PARTIAL", 3, 1)
    late_good = [(oid(1), "I1", None), (oid(2), "I1", None), (oid(3), "I1", None), (oid(4), "I1", "a")]
    d, r = run(spark, late_good)
    assert (r.result, r.processed, r.skipped) == ("PARTIAL", 1, 3)
    assert [x.chunk_no for x in d.shipments.collect()] == [1]


def test_cap_is_not_an_error(spark):
    rows = [(oid(i), "I1", "a") for i in range(9)]
    d, r = run(spark, rows, size=3, max_chunks=2)
    assert (r.result, r.processed, r.skipped, r.chunks, r.error_code) == ("SUCCESS", 6, 0, 2, None)
    assert sorted(x.order_id for x in d.shipments.collect()) == [oid(i) for i in range(6)]


def test_126_rows_make_chunks_of_100_and_26_and_a_rerun_ships_none(spark, scratch_dir):
    rows = [(oid(i), "I1", "a") for i in range(126)]
    d, r = run(spark, rows, ship_rows=[("A000000113", "OLD")])
    made = sorted((x.shipment_id, x.order_id, x.chunk_no) for x in d.shipments.collect())
    assert [m[0] for m in made] == [f"A{114 + i:09d}" for i in range(126)]
    assert [m[1] for m in made] == [oid(i) for i in range(126)]
    assert [m[2] for m in made] == [1] * 100 + [2] * 26
    assert (r.result, r.processed, r.chunks) == ("SUCCESS", 126, 2)

    when = dt.datetime(2026, 3, 1, 9, 5, 0)
    o, s, t = orders(spark, rows), shipments(spark, [("A000000113", "OLD")]), tenants(spark)
    dispatch.deliver_dispatch(spark, o, s, t, scratch_dir, "run-1", when)
    second = dispatch.deliver_dispatch(spark, o, s, t, scratch_dir, "run-2", when)
    assert second["shipments"].count() == 0
    assert [(x.result, x.processed, x.chunks) for x in second["results"].collect()] == [("SUCCESS", 0, 0)]


def test_shipment_row_is_the_truth_and_sent_orders_are_not_pending(spark):
    rows = [(oid(1), "I1", "a"), (oid(2), "I1", "a", "Y"), (oid(3), "I1", "a")]
    d, _ = run(spark, rows, ship_rows=[("A000000007", oid(1))])
    assert [x.order_id for x in d.pending.collect()] == [oid(3)]
    assert [x.shipment_id for x in d.shipments.collect()] == ["A000000008"]


def test_malformed_greatest_shipment_id_ships_nothing(spark):
    rows = [(oid(1), "I1", "a"), (oid(2), "I1", None)]
    d, r = run(spark, rows, ship_rows=[("a12", "OLD")])
    assert d.shipments.count() == 0
    assert (r.result, r.processed, r.skipped, r.error_code) == ("FAIL", 0, 1, "EAI-4002")
