"""Shards of equal size against a plain search over all capacities, on small made-up tables."""

import random

import pytest

from orderweave.llm import sharding


def needed(sizes, capacity):
    """Shards that greedy filling needs."""
    shards, room = 0, 0
    for size in sizes:
        if size > room:
            shards, room = shards + 1, capacity
        room -= size
    return shards


def least(sizes, shards):
    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(sizes, c) <= shards)


@pytest.mark.parametrize(("seed", "shards"), [(1, 2), (2, 5), (3, 7), (4, 24)])
def test_capacity_is_the_smallest_that_works(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "RANGES", 16)  # coarse sums, so that ranges must be split several times
    rnd = random.Random(seed)
    groups = {rnd.getrandbits(64) - (1 << 63): rnd.randrange(1, 40) for _ in range(150)}
    plan = sharding.plan_shards(spark.createDataFrame(list(groups.items()), "grp bigint, size bigint"), shards)
    assert not plan.alone
    assert plan.capacity == least([size for _, size in sorted(groups.items())], shards)
    filled = [0] * shards
    for grp, size in groups.items():
        filled[sum(grp >= start for start in plan.starts)] += size
    assert max(filled) <= plan.capacity
    assert max(filled) - min(filled) < 2 * 40


def test_a_group_above_an_equal_share_fills_a_shard_alone(spark):
    groups = [(5, 1000), (7, 300), *((100 + i, 10) for i in range(40))]
    plan = sharding.plan_shards(spark.createDataFrame(groups, "grp bigint, size bigint"), 6)
    assert plan.alone == [5, 7]
    assert plan.capacity == 1000
    assert len(plan.starts) == 3


def test_written_shards_hold_every_row_once(spark):
    rnd = random.Random(5)
    texts = [None, "", "copy", "é", "long " * 30000, *("w" * rnd.randrange(1, 200) + str(i) for i in range(120))]
    rows = [(i, texts[i % len(texts)], i, "x") for i in range(400)] + [(None, "no id", 1, None), (3, "copy", 3, "x"), (3, "copy", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot int, size string")
    got = sharding.write_shards(docs, shards=5)
    assert got.columns == ["doc_id", "text", "size", "slot", "shard"]
    got = got.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((d or -1, t or "") for d, t, *_ in rows)
    of_text = {}
    for r in got:
        of_text.setdefault(r.text or "", set()).add(r.shard)
    assert all(len(shards) == 1 for shards in of_text.values())
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_table_gives_no_shards(spark):
    assert sharding.write_shards(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
