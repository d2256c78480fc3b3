"""Near-duplicates of texts and vectors against comparisons of all pairs, on small made-up tables."""

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderweave.llm import embeddings
from orderweave.llm.common import components
from orderweave.llm.embeddings import LEAST_COSINE, NAMED_PIVOTS, SHARED_PIVOTS, keep_apart, vector_groups
from orderweave.llm.simhash import close_pairs, drop_near_duplicates, simhash, simhash_components


def groups(ids, linked):
    """Smallest reachable id by a plain search."""
    out = {}
    for start in sorted(set(ids)):
        if start in out:
            continue
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = start
                todo += [other for other in ids if other not in out and linked(at, other)]
    return out


def slow_simhash(text):
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (text or "").split()]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = [*chain, *((7, i) for i in range(200, 260)), (5, 5), (3, 9), (9, 3), (9, 1)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    pairs = {frozenset(e) for e in edges}
    assert got == groups(nodes, lambda a, b: frozenset((a, b)) in pairs)
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprints_and_groups(spark):
    rnd = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    long = [rnd.choice(words) for _ in range(400)]
    texts = ["", None, "One", "one", "two words", " \t\n", "A b C", "a B c", "é É x y z"]
    for _ in range(30):
        copy = list(long)
        for _ in range(rnd.randrange(3)):
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rnd.choices(words, k=50)) for _ in range(20)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    prints = {i: slow_simhash(t) for i, t, _ in rows}
    assert all(simhash(t) == prints[i] for i, t, _ in rows)
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash_components(docs).collect()
    assert {r.id: r.component_id for r in found} == want
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(want.values()))
    assert drop_near_duplicates(docs).columns == docs.columns
    assert simhash_components(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (3, "other words here"), (3, "a b c D"), (None, "a b c d")]
    rows += [(None, "nobody knows this one"), (None, "nobody knows this one"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, id string")
    kept = sorted(((r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == [(1, "a b c d"), (3, "other words here"), (4, None), (None, "nobody knows this one")]


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_close_pairs_miss_nothing(spark, distance):
    rnd = random.Random(distance)
    bases = [rnd.getrandbits(64) for _ in range(20)]
    prints = set()
    for base in bases:
        for _ in range(12):
            value = base
            for bit in rnd.sample(range(64), rnd.randrange(7)):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    got = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), distance).collect()}
    mask = (1 << 64) - 1
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= distance}
    assert got == want


def test_vectors(spark):
    rnd = random.Random(4)
    rows = [(1000, None), (1001, [0.0] * 16), (1002, [1.0, None] + [0.0] * 14), (1003, [math.nan] * 16), (1004, []), (1005, [1.0, 2.0])]
    for i in range(240):
        base = random.Random(i % 60)
        noise = 0.0 if i % 3 == 0 else 0.12
        rows.append((i, [base.gauss(0, 1) + noise * rnd.gauss(0, 1) for _ in range(16)]))
    rows.append((500, rows[-1][1]))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    good = {i: v for i, v in rows if i < 1000}

    def linked(a, b):
        x, y = good[a], good[b]
        return a != b and sum(p * q for p, q in zip(x, y)) >= 0.95 * math.hypot(*x) * math.hypot(*y)

    links = {i: sum(linked(i, j) for j in good) for i in good}
    got = {r.id: (r.n_links, r.component_id) for r in vector_groups(table).collect()}
    assert all(got[i] == (0, i) for i, _ in rows if i >= 1000)
    assert all(got[i][0] <= links[i] for i in good)
    assert sum(got[i][0] for i in good) >= 0.9 * sum(links.values()) > 0
    assert vector_groups(table.filter(F.lit(False))).count() == 0


def test_members_of_a_dense_group_name_the_same_pivots():
    rnd = np.random.default_rng(1)
    centre = rnd.normal(size=64)
    noisy = centre / np.linalg.norm(centre) + 0.022 * rnd.normal(size=(4000, 64))
    rows = np.concatenate([noisy, rnd.normal(size=(8000, 64))])[rnd.permutation(12000)]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pivots = keep_apart(rows[:8192], 2 * LEAST_COSINE - 1, 4096)
    assert len(pivots) == 4096
    group = rows[rows @ centre > 0.9 * np.linalg.norm(centre)][:1000]
    named = np.zeros((len(group), len(pivots)), np.float32)
    np.put_along_axis(named, np.argsort(-(group @ pivots.T), axis=1)[:, :NAMED_PIVOTS], 1, axis=1)
    linked = np.triu(group @ group.T >= LEAST_COSINE, 1)
    assert linked.sum() > 100_000
    assert (linked & (named @ named.T >= SHARED_PIVOTS)).sum() >= 0.99 * linked.sum()


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (3, [3.0, -1.0, 0.0]), (4, [5.0, 1.0]), (5, [5.0, 1.0]), (6, [5.0, 1.01]), (7, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {r[0]: (r.n_links, r.component_id) for r in vector_groups(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}


@pytest.mark.parametrize("block", [700, 6000])
def test_a_dense_group_is_compared_in_blocks_and_tiles(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rnd = np.random.default_rng(8)
    centres = rnd.normal(size=(5, 16))
    rows = (centres[np.minimum(rnd.integers(0, 8, 4000), 4)] + 0.2 * rnd.normal(size=(4000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id int, embedding array<float>")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= LEAST_COSINE).sum(1) - 1
    got = {r.id: r.n_links for r in vector_groups(table).collect()}
    assert all(got[i] <= links[i] for i in range(4000))
    assert sum(got.values()) >= 0.95 * links.sum() > 1_000_000
