"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``distance`` of 64 bits are linked by the
generalised pigeonhole principle: the bits are split into parts, part i gets a
threshold t_i, and the sum of (t_i + 1) is distance + 1.  Two fingerprints
within the distance then differ in at most t_i bits of some part i, so looking
up every part within its own threshold finds all of them; the candidates are
verified on the full fingerprints.  A threshold of -1 leaves a part out.

Bits that tend to agree go into one part, and a small dynamic programme picks
the thresholds (and the number of parts) that cost least for the measured bit
statistics and number of fingerprints.  The choice changes the cost only,
never the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.llm.common import components, materialize, read_corpus

BITS = 64
#: most rows (an id and a hash each) that are sent to every task
BROADCAST_ROWS = 2_000_000


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle has one shingle: all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=False)]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint is the signed form of the 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fingerprint bigint")


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them have both bit i and bit j set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        columns = [pa.array(range(BITS), pa.int32()), *map(pa.array, total)]
        yield pa.RecordBatch.from_arrays(columns, names=["bit", *(f"b{j}" for j in range(BITS))])

    schema = "bit int, " + ", ".join(f"b{j} double" for j in range(BITS))
    sums = (
        prints.select("fingerprint").mapInArrow(run, schema).groupBy("bit").agg(*(F.sum(f"b{j}") for j in range(BITS)))
    )
    table = np.zeros((BITS, BITS))
    for row in sums.collect():
        table[row[0]] = row[1:]
    return prints.count(), table


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts; a part grows by the bit most correlated with those it has."""
    if not n:
        return [list(range(i, BITS, parts)) for i in range(parts)]
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for i in range(parts):
        part = [min(left)]
        left.remove(part[0])
        while len(part) < (BITS - sum(map(len, out))) // (parts - i):
            best = max(left, key=lambda b: (correlation[b, part].mean(), -b))
            part.append(best)
            left.remove(best)
        out.append(sorted(part))
    return out


def allocate_thresholds(n: int, share: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds with sum(t_i + 1) = distance + 1, and their cost in rows looked at.

    The cost of a part at threshold t is its look-ups plus the pairs of
    fingerprints expected to differ in at most t of its bits.
    """
    n = max(n, 1)  # an empty table would make the longest list of look-ups as cheap as the shortest
    agree = share**2 + (1 - share) ** 2
    best = {0: (0.0, [])}
    for part in parts:
        differ = np.zeros(distance + 1)
        differ[0] = 1
        for bit in part:
            differ = differ * agree[bit] + np.concatenate([[0], differ[:-1]]) * (1 - agree[bit])
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                if t >= 0:
                    probes = 1 + sum(comb(len(part), k) for k in range(t + 1))
                    price = n * probes + n * n / 2 * differ[: t + 1].sum()
                else:
                    price = 0.0
                if used + t + 1 not in new or cost + price < new[used + t + 1][0]:
                    new[used + t + 1] = (cost + price, [*chosen, t])
        best = new
    return best[distance + 1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in 1 to ``distance`` bits."""
    n, together = bit_agreement(prints)
    share = np.diag(together) / max(n, 1)
    plans = []
    for count in range(1, distance + 2):
        parts = group_bits(n, together, count)
        plans.append((*allocate_thresholds(n, share, parts, distance), parts))
    _, thresholds, parts = min(plans, key=lambda plan: plan[0])
    index, probes = [], []
    for i, (part, t) in enumerate(zip(parts, thresholds, strict=True)):
        if t < 0:
            continue
        flips = [_signed(sum(1 << b for b in bits)) for k in range(t + 1) for bits in combinations(part, k)]
        mask = F.lit(_signed(sum(1 << b for b in part)))
        index.append(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(mask).alias("key")))
        probes += [
            F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(mask).bitwiseXOR(F.lit(f)).alias("key"))
            for f in flips
        ]
    left = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*probes)).alias("at")).select("a", "at.*")
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*index)).alias("at")).select("b", "at.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, (left.part == right.part) & (left.key == right.key) & (left.a < right.b) & near).select(
        "a", "b"
    ).distinct()


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) per document row.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; component_id is the smallest id reachable by links.
    Null and empty texts have fingerprint 0 and are linked like any other; a
    null id keeps its row and never names a component.  Equal fingerprints
    count once, so copies add nothing to the search.
    """
    each = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    unique = materialize(each.groupBy("fingerprint").agg(F.min("id").alias("first")), "unique")
    roots = components(close_pairs(unique, distance))
    rooted = materialize(
        unique.join(roots, unique.fingerprint == roots.node, "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted",
    )
    least = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "least")
    named = materialize(rooted.join(least, "root").select("fingerprint", "component_id"), "named")
    return each.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's 3-word-shingle SimHash and the group of documents within 3 bits it belongs to."""
    found = simhash_components(read_corpus(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each SimHash group: the one with the smallest id.

    A row without an id stays only where its group has none with one.  Of rows
    with one id and different texts each counts as a document of its own; of
    repeated rows one stays.

    The rows to look at again (id and hash, no text) are written and counted
    first.  Up to ``BROADCAST_ROWS`` of them are broadcast; texts are shuffled
    only where there are more.
    """
    key = "near_duplicate_key"
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("doc_id", "text").alias("hash")))
    named = keyed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), key).alias("id"), "text")
    groups = simhash_components(named, "id").groupBy(F.col(f"id.{key}").alias("_row")).agg(
        F.max(F.col("id") != F.col("component_id")).alias("_dropped"), F.count("*").alias("_copies")
    )
    again = materialize(groups.filter("_dropped or _copies > 1").select("_row", "_dropped"), "dropped")
    if again.count() <= BROADCAST_ROWS:
        again = F.broadcast(again)
    alone = keyed.join(again, keyed[key] == again["_row"], "left_anti")
    repeated = keyed.join(again.filter("not _dropped"), keyed[key] == F.col("_row"), "left_semi")
    return alone.union(repeated.dropDuplicates([key])).select(*docs.columns)
