"""Malformed ids replaced in made-up tables and in the stored ones."""

import pytest
from pyspark.sql import functions as F

from orderweave.operators.numbering import next_serial
from orderweave.plans.renumbering import read_renumbered, renumber_ids
from orderweave.sources.tables import SCHEMAS, Tables


def tables(spark, orders, shipments):
    order_rows = [(i, t, "u", "i", "n", "a", "pen", "1", "Y", None) for i, t in orders]
    shipment_rows = [(i, t, o, "i", "a", None) for i, t, o in shipments]
    return spark.createDataFrame(order_rows, SCHEMAS["order_tb"]), spark.createDataFrame(shipment_rows, SCHEMAS["shipment_tb"])


def test_ids_follow_the_greatest_and_shipments_follow_their_orders(spark, scratch_dir):
    orders = [("A000000004", "ONE"), ("Z12", "ONE"), ("B-7", "ONE"), ("x", "TWO"), ("Z12", "TWO")]
    shipments = [("S1", "ONE", "Z12"), ("A000000001", "ONE", "Z12"), ("A000000002", "ONE", "A000000008"), ("A000000000", "TWO", "gone")]
    ids = renumber_ids(spark, *tables(spark, orders, shipments), scratch_dir, 1)
    assert sorted(map(tuple, ids.collect())) == [
        ("order", "ONE", "B-7", "A000000009", 0), ("order", "ONE", "Z12", "A000000010", 2),
        ("order", "TWO", "Z12", "A000000000", 0), ("order", "TWO", "x", "A000000001", 0),
        ("shipment", "ONE", "S1", "A000000003", None),
    ]
    _, after = read_renumbered(spark, scratch_dir)
    assert {(r.shipment_id, r.tenant_key, r.order_id) for r in after.collect()} == {
        ("A000000003", "ONE", "A000000010"), ("A000000001", "ONE", "A000000010"), ("A000000002", "ONE", "A000000008"),
        ("A000000000", "TWO", "gone"),
    }


def test_a_full_id_space_changes_nothing(spark, scratch_dir):
    before = tables(spark, [("A1", "ONE")], [])
    renumber_ids(spark, *before, scratch_dir, 1)
    with pytest.raises(ValueError, match="EAI-4003"):
        renumber_ids(spark, *tables(spark, [("Z999999999", "ONE"), ("A1", "ONE")], []), scratch_dir, 2)
    assert [r.order_id for r in read_renumbered(spark, scratch_dir)[0].collect()] == ["A000000000"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_keep_their_rows_and_links(spark, data_dir, scratch_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    assert renumber_ids(spark, t.order_tb, t.shipment_tb, scratch_dir, 1).count() > 0
    orders, shipments = read_renumbered(spark, scratch_dir)
    key = ["order_id", "tenant_key"]
    for before, after in ((t.order_tb, orders), (t.shipment_tb, shipments)):
        assert before.count() == after.count() and before.columns == after.columns
    assert t.shipment_tb.join(t.order_tb, key).count() == shipments.join(orders, key).count()
    for table, column in ((orders, "order_id"), (shipments, "shipment_id")):
        assert next_serial(t.tenants, table, column, "x").where(F.col("error_code") == "EAI-4002").count() == 0
    assert renumber_ids(spark, orders, shipments, scratch_dir, 2).count() == 0
