"""Consecutive numbering: exact, independent of partitioning, and never one task per group."""

import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from orderweave.functions.serial import decode_serial, encode_serial, is_serial
from orderweave.operators.numbering import id_gaps
from orderweave.operators.ordering import sequential_index
from orderweave.plans import intake
from orderweave.plans.dispatch import Dispatch


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_sequential_index_matches_a_sort_with_a_hot_group(spark, partitions):
    rnd = random.Random(partitions)
    # one group holds about a third of the rows; keys repeat across groups
    rows = [("hot" if rnd.random() < 0.34 else f"g{rnd.randrange(20)}", rnd.randrange(10**6), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "grp string, k bigint, tie bigint")
    got = {(r.grp, r.k, r.tie): r.idx for r in sequential_index(df, ["grp"], ["k", "tie"], "idx", partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted(r for r in rows if r[0] == g)):
            want[r] = i
    assert got == want


def test_hot_group_is_numbered_by_many_tasks(spark):
    df = spark.range(20000).select(F.lit("hot").alias("grp"), F.col("id").alias("k"))
    numbered = sequential_index(df, ["grp"], ["k"], "idx", 8)
    per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) >= 4
    assert numbered.agg(F.min("idx"), F.max("idx"), F.count_distinct("idx")).first() == (0, 19999, 20000)


def test_serial_codec_round_trips_the_whole_space_edges(spark):
    idx = [0, 1, 999_999_999, 10**9, 25 * 10**9, 26 * 10**9 - 1]
    df = spark.createDataFrame([(i,) for i in idx], "i bigint")
    got = [(r.id, r.back) for r in df.select(encode_serial("i").alias("id")).select(
        "id", decode_serial("id").alias("back")).collect()]
    assert [b for _, b in got] == idx
    assert got[0][0] == "A000000000" and got[-1][0] == "Z999999999"
    bad = spark.createDataFrame([("a000000001",), ("A12",), ("AA00000000",), (None,)], "id string")
    assert [r.ok for r in bad.select(is_serial("id").alias("ok")).collect()] == [False] * 4
    assert spark.createDataFrame([(26 * 10**9,), (-1,)], "i bigint").select(
        encode_serial("i").alias("id")).where("id is not null").count() == 0


def test_intake_ids_do_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(intake.ingest_orders(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(intake.ingest_orders(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_running_total_matches_a_sorted_sum(spark, partitions):
    from orderweave.operators.ordering import running_total

    rnd = random.Random(100 + partitions)
    rows = [("hot" if rnd.random() < 0.34 else f"g{rnd.randrange(15)}", i, rnd.randrange(1, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, k bigint, n bigint")
    got = {(r.grp, r.k): r.before for r in running_total(df, ["grp"], ["k"], "n", "before", partitions).collect()}
    want, acc = {}, {}
    for g, k, n in sorted(rows):
        want[(g, k)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + n
    assert got == want


def test_a_large_backlog_ships_whole_with_default_settings(spark):
    """Made-up orders: wide rows, several tenants, the full result written rather than counted."""
    n = 1_500_000
    orders = spark.range(n).select(
        F.concat(F.lit("A"), F.lpad(F.floor(F.col("id") / 3).cast("string"), 9, "0")).alias("order_id"),
        F.concat(F.lit("T"), (F.col("id") % 3).cast("string")).alias("tenant_key"),
        F.lit("item").alias("item_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("address"),
        F.lit("N").alias("status"),
    )
    none = spark.createDataFrame([], "shipment_id string, tenant_key string, order_id string")
    path = f"{tempfile.mkdtemp(prefix='orderweave-numbering-')}/shipments"
    Dispatch(orders, none, max_chunks=None).shipments.write.parquet(path)
    made = spark.read.parquet(path)
    index = decode_serial("shipment_id")
    for row in made.groupBy("tenant_key").agg(F.count("*"), F.count_distinct("shipment_id"), F.min(index), F.max(index)).collect():
        assert tuple(row)[1:] == (n // 3, n // 3, 0, n // 3 - 1)
    capped = f"{path}-capped"
    Dispatch(orders, none).shipments.write.parquet(capped)
    assert spark.read.parquet(capped).count() == 3 * 5000


def test_gaps_are_found_among_many_ids(spark):
    ids = spark.range(300_000).select(
        F.lit("order").alias("id_kind"), F.lit("T").alias("tenant_key"), encode_serial(F.col("id") * 2).alias("id"),
        (F.col("id") * 2).alias("id_index"), F.lit(False).alias("malformed"),
    )
    gaps = id_gaps(ids)
    assert gaps.agg(F.count("*"), F.min("missing"), F.max("missing")).first() == (299_999, 1, 1)


def _stored(spark, rows):
    """Ids as the audit gives them, with rows (id_kind, tenant_key, id)."""
    table = spark.createDataFrame(rows, "id_kind string, tenant_key string, id string")
    return table.select("*", decode_serial("id").alias("id_index"), (~is_serial("id")).alias("malformed"))


def test_gaps_match_a_sort_of_each_tenant(spark):
    """Ids next to range borders, ids stored twice, single ids, malformed ids and rows without a tenant or an id."""
    rnd = random.Random(3)
    text = lambda i: f"{chr(65 + i // 10**9)}{i % 10**9:09d}"
    held = {
        ("order", "even"): range(0, 5000),
        ("order", "holes"): [i for i in range(5000) if rnd.random() < 0.9],
        ("shipment", "holes"): [1023, 1024, 2047, 2049, 3071, 3072, 10**9 - 1, 10**9, 10**9 + 2, 26 * 10**9 - 1],
        ("order", "one"): [77],
        ("order", ""): [5, 9],
    }
    rows = [(*key, text(i)) for key, ids in held.items() for i in ids]
    rows += rows[::3] + [("order", None, text(i)) for i in (1, 5)] + [("order", "one", x) for x in ("a000000001", "", "A00000001", None)]
    want = {(*key, text(a), text(b), b - a - 1) for key, ids in held.items() for a, b in zip(ids, [*ids][1:]) if b - a > 1}
    gaps = [tuple(r) for r in id_gaps(_stored(spark, rows)).collect()]
    assert len(gaps) == len(want) and set(gaps) == want
    assert id_gaps(_stored(spark, rows).limit(0)).count() == 0


def test_gaps_shuffle_ids_by_range_only(spark):
    """Only one shuffle moves every id; the others move one row per range."""
    ids = _stored(spark, [("order", "T", f"A{i:09d}") for i in range(5000)])
    plan = re.sub(r"#\d+L?", "", id_gaps(ids)._jdf.queryExecution().executedPlan().toString())
    shuffled_by = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert shuffled_by and not any("id_index" in keys for keys in shuffled_by)
    assert len(re.findall(r"Window \[lag\(id_index", plan)) == 1
