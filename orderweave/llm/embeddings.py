"""Near-duplicate vectors by a pivot-permutation index.

A few hundred vectors serve as reference points (pivots).  Every vector is
described by its nearest pivots in order, and each pivot has an inverted list
of the vectors that name it.  Vectors close to each other name nearly the same
pivots, so the candidates of a vector are those that share enough pivots with
it; each candidate pair is then verified by its exact cosine.

Lists are compared in blocks: a list of any length, such as that of a very
common vector's neighbourhood, is spread over many tasks of bounded size.  A
vector is copied once for each BLOCK vectors of a list that names it.  A task
returns link counts and the edges of a spanning star for each group it
finds, never all pairs.  Equal vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.llm.common import components, materialize, read_corpus

LEAST_COSINE = 0.95
NAMED_PIVOTS = 8
SHARED_PIVOTS = 2
MOST_PIVOTS = 4096
BLOCK = 6000  # vectors of one list that a task holds on either side
TILE = 1500  # vectors compared at once


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f4").reshape(len(column), -1)


def packed_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector): the components as bytes; null for vectors that are null, zero or hold null or non-finite components."""

    def pack(value: list | None) -> bytes | None:
        if not value or None in value:
            return None
        row = np.array(value, "<f4")
        return row.tobytes() if np.isfinite(row).all() and row.any() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([pack(v) for v in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["id", "vector"])

    kind = table.schema[id_col].dataType.simpleString()
    return table.select(id_col, vector_col).mapInArrow(run, f"id {kind}, vector binary")


def keep_apart(rows: np.ndarray, least_cosine: float, most: int) -> np.ndarray:
    """At most ``most`` of the unit vectors ``rows``, in order, none within ``least_cosine`` of one taken before.

    A dense group then has few pivots of its own, so all its members name the same ones.
    """
    free, taken = np.ones(len(rows), bool), []
    for i in range(len(rows)):
        if free[i]:
            taken.append(i)
            if len(taken) == most:
                break
            free &= rows @ rows[i] < least_cosine
    return rows[taken]


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, named: int) -> DataFrame:
    """``vectors`` (node, copies, vector) with ``named``: the numbers of the nearest pivots, nearest first."""
    names = [*vectors.columns, "named"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = _unit(_matrix(batch.column(names.index("vector")))) @ pivots.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :named].astype(np.int32)
            lists = pa.array(order.tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=names)

    schema = vectors.select("*", F.array(F.lit(0)).alias("named")).schema
    return vectors.mapInArrow(run, schema)


def _stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's group, for links a-b among nodes 0..n-1."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(pivot: int, same: bool, left: pa.Table, right: pa.Table, least_cosine: float, shared: int, count: int) -> pa.Table:
    """Links between two blocks of one inverted list; a pair that meets in several lists counts in the first only."""
    x, y = (_unit(_matrix(t["vector"])) for t in (left, right))
    p, q = (np.array(t["named"].to_pylist(), np.int64) for t in (left, right))

    def incidence(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), count), np.float32)
        np.put_along_axis(out, rows, 1, axis=1)
        return out

    candidate = incidence(p) @ incidence(q).T >= shared
    if same:
        candidate = np.triu(candidate, 1)
    a, b = np.nonzero(candidate & (x @ y.T >= least_cosine))
    first = np.zeros(len(a), bool)
    for at in range(0, len(a), 100_000):
        i, j = a[at : at + 100_000], b[at : at + 100_000]
        met = (p[i][:, :, None] == q[j][:, None, :]).any(2)
        first[at : at + 100_000] = np.where(met, p[i], count).min(1) == pivot
    a, b = a[first], b[first]
    size = len(left) + (0 if same else len(right))
    b = b if same else b + len(left)
    nodes, copies = (
        np.concatenate([t[c].to_numpy() for t in ((left,) if same else (left, right))]) for c in ("node", "copies")
    )
    links = np.bincount(a, copies[b], size) + np.bincount(b, copies[a], size)
    root, hit = _stars(size, a, b), np.flatnonzero(links)
    return pa.table({"node": nodes[hit], "links": links[hit].astype(np.int64), "root": nodes[root[hit]]})


def linked_vectors(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, named: int = NAMED_PIVOTS, shared: int = SHARED_PIVOTS, seed: int = 5
) -> DataFrame:
    """(node, links, root) rows from the blocks of all lists, for ``vectors`` (node, copies, vector) without repeats.

    Pivots are a sample of the vectors, at most twice the square root of their
    number and MOST_PIVOTS, any two at least twice as far apart as a link reaches
    (in 1 - cosine); every vector is indexed.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("node", F.lit(seed)), "node").select("vector")
    most = min(MOST_PIVOTS, max(2, int(2 * n**0.5)))
    rows = [r[0] for r in sample.limit(2 * most).collect()]
    schema = "node bigint, links bigint, root bigint"
    if not rows:
        return spark.createDataFrame([], schema)
    pivots = keep_apart(_unit(np.frombuffer(b"".join(map(bytes, rows)), "<f4").reshape(len(rows), -1)), 2 * least_cosine - 1, most)
    count, named = len(pivots), min(named, len(pivots))
    shared = min(shared, named)
    index = materialize(nearest_pivots(vectors, pivots, named), "index")
    lists = index.select("*", F.explode("named").alias("pivot"))
    blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))  # at most MOST_PIVOTS rows
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = lists.join(F.broadcast(blocks), "pivot").withColumn("own", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    spread = spread.select(
        "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "vector", "named"
    )

    def run(key: tuple, table: pa.Table) -> pa.Table:
        pivot, i, j = (k.as_py() for k in key)
        own = table["own"].to_numpy()
        left, right = table.filter(pa.array(own == i)), table.filter(pa.array(own == j))
        parts = [pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})]
        for a in range(0, len(left), TILE):
            for b in range(a if i == j else 0, len(right), TILE):
                tiles = left.slice(a, TILE), right.slice(b, TILE)
                parts.append(_compare(pivot, i == j and a == b, *tiles, least_cosine, shared, count))
        return pa.concat_tables(parts)

    return spread.groupBy("pivot", "i", "j").applyInArrow(run, schema)


def vector_groups(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component_id) per row: vectors linked by a cosine of at least ``least_cosine``.

    n_links counts the other rows linked directly, copies included;
    component_id is the smallest id reachable.  Vectors that are null, zero or
    hold null or non-finite components link with nothing; others link with
    vectors of their own length only.
    """
    each = materialize(packed_vectors(table, id_col, vector_col), "vectors")
    keyed = each.select("id", "vector", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node"))
    unique = keyed.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    unique = materialize(unique, "unique")
    size = F.octet_length("vector")
    lengths = sorted(row[0] for row in unique.select(size.alias("n")).distinct().collect())
    parts = [linked_vectors(unique.drop("first").filter(size == n), least_cosine) for n in lengths]
    found = materialize(reduce(DataFrame.union, parts or [linked_vectors(unique.drop("first"), least_cosine)]), "found")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = materialize(
        unique.select("node", "first", "copies").join(roots, "node", "left").join(links, "node", "left").select(
            "node", "first", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        ),
        "rooted",
    )
    least = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "least")
    named = materialize(rooted.join(least, "root").select("node", "n_links", "component_id"), "named")
    return keyed.select("id", "node").join(named, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates (cosine 0.95) and the group it belongs to."""
    found = vector_groups(read_corpus(spark, folder, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
