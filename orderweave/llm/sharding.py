"""Shards of nearly equal size that keep copies of a text together.

All documents with one text form a group that no shard boundary may split.
Groups stand in the order of their hash, and a shard is a stretch of that
order.  The smallest capacity that lets all groups fit into the given number of
shards is found by binary search: a capacity works if filling one shard after
the other uses up no more shards than there are.  The cuts then go where equal
shares end, as far as that capacity allows.

The groups never leave the executors.  The search runs on sums over ranges of
hashes.  Such a sum says where a cut lies only up to one range, so every check
is made twice, once as if groups could be split and once with cuts between
ranges only.  While the two disagree, the ranges that hold a cut are summed
again in smaller pieces; at most ``RANGES`` sums are fetched at a time.

A group larger than an equal share (one page copied a million times) fills a
shard alone and comes first in the order; the search deals with the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, new_folder, read_corpus

SHARDS = 24
#: bytes that a record takes besides its text
OVERHEAD = 8
#: most sums over ranges of hashes that reach the driver at a time
RANGES = 1 << 16
#: bytes of one shard that are put in order together
BLOCK_BYTES = 64 << 20


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def record_size() -> Column:
    """Bytes that a document takes in a shard; a null text has none of its own."""
    return F.octet_length(_text()).cast("long") + OVERHEAD


@dataclass
class Ranges:
    """Sums over neighbouring ranges of group hashes, in order.

    A range is all hashes with the same first ``level`` bits, given as the
    number ``prefix``.  Ranges without groups are left out.
    """

    level: np.ndarray
    prefix: np.ndarray
    size: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Ranges:
        columns = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, 4)
        start = columns[:, 1] << (64 - columns[:, 0])
        return cls(*columns[np.argsort(start)].T)

    @property
    def ends(self) -> np.ndarray:
        """Bytes before each range, and the total at the end."""
        return np.concatenate([[0], np.cumsum(self.size)])

    def hash_at(self, cut: int) -> int | None:
        """The first hash behind the ``cut``-th boundary; None at the end."""
        return int(self.prefix[cut] << (64 - self.level[cut])) if cut < len(self.prefix) else None


def filled(ranges: Ranges, shards: int, capacity: int, split: bool) -> np.ndarray:
    """Bytes used up after each shard when every shard takes all it can hold.

    Cuts lie between ranges.  With ``split`` a range of several groups may be
    cut anywhere, which no real cut can surpass.
    """
    ends, used, out = ranges.ends, 0, []
    for _ in range(shards):
        reach = used + capacity
        at = int(np.searchsorted(ends, reach, side="right")) - 1
        used = reach if split and at < len(ranges.groups) and ranges.groups[at] > 1 else int(ends[at])
        out.append(used)
    return np.array(out)


def least_capacity(ranges: Ranges, shards: int, largest: int, split: bool) -> int:
    """The smallest capacity at which ``shards`` shards hold everything, by binary search."""
    total = int(ranges.ends[-1])
    low, high = max(largest, -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if filled(ranges, shards, middle, split)[-1] >= total:
            high = middle
        else:
            low = middle + 1
    return low


def _unsettled(ranges: Ranges, shards: int, low: int, high: int) -> np.ndarray:
    """Numbers of the ranges that must be summed in smaller pieces before the cuts are certain."""
    ends = ranges.ends
    wanted = np.zeros(len(ranges.size), bool)
    if low < high:
        spans = zip(filled(ranges, shards, low, False), filled(ranges, shards, high, True), strict=True)
        for first, last in spans:
            wanted |= (ends[1:] > first) & (ends[:-1] <= last)
    for i in range(1, shards):  # where equal shares end
        share = i * int(ends[-1]) // shards
        wanted |= (ends[1:] > share) & (ends[:-1] <= share)
    return np.flatnonzero(wanted & (ranges.groups > 1))


def even_cuts(ranges: Ranges, shards: int, capacity: int) -> list[int]:
    """Boundaries (numbers of ranges) nearest to equal shares at which no shard exceeds ``capacity``."""
    ends = ranges.ends
    total = int(ends[-1])
    latest = np.searchsorted(ends, filled(ranges, shards, capacity, False))
    earliest = [len(ends) - 1] * shards  # what lies behind a cut must fit into the shards after it
    for i in range(shards - 2, -1, -1):
        earliest[i] = int(np.searchsorted(ends, ends[earliest[i + 1]] - capacity))
    cuts, before = [], 0
    for i in range(shards - 1):
        share = (i + 1) * total / shards
        near = int(np.searchsorted(ends, share))
        if near and share - ends[near - 1] < ends[near] - share:
            near -= 1
        top = int(np.searchsorted(ends, ends[before] + capacity, side="right")) - 1
        before = min(max(near, min(earliest[i], int(latest[i]))), top)
        cuts.append(before)
    return cuts


def _sums(groups: DataFrame, level: int) -> DataFrame:
    prefix = F.shiftright("grp", 64 - level).alias("prefix")
    return groups.groupBy(F.lit(level).alias("level"), prefix).agg(F.sum("size"), F.count("*"))


def _split(groups: DataFrame, ranges: Ranges, chosen: np.ndarray) -> Ranges:
    """The same ranges with the chosen ones summed in smaller pieces."""
    spark = groups.sparkSession
    bits = max(1, (RANGES // len(chosen)).bit_length() - 1)
    parts = []
    for level in np.unique(ranges.level[chosen]).tolist():
        prefixes = ranges.prefix[chosen][ranges.level[chosen] == level]
        inside = spark.createDataFrame([(p,) for p in prefixes.tolist()], "of_range bigint")  # at most RANGES rows
        held = groups.join(F.broadcast(inside), F.shiftright("grp", 64 - level) == F.col("of_range"), "left_semi")
        parts += _sums(held, min(64, level + bits)).collect()
    kept = np.delete(np.arange(len(ranges.size)), chosen)
    rest = np.column_stack([ranges.level, ranges.prefix, ranges.size, ranges.groups])[kept]
    return Ranges.of([*rest.tolist(), *parts])


@dataclass
class Plan:
    """Where groups go: ``alone`` fill the first shards, ``starts`` are the first hashes of the later ones."""

    alone: list[int]
    starts: list[int]
    capacity: int

    def shard(self, grp: Column) -> Column:
        """The shard of a group hash."""
        place = F.lit(len(self.alone))
        for start in self.starts:
            place = place + (grp >= start).cast("int")
        for number, hot in enumerate(self.alone):
            place = F.when(grp == hot, number).otherwise(place)
        return place.cast("int")


def plan_shards(groups: DataFrame, shards: int = SHARDS) -> Plan:
    """Find the cuts for groups (grp, size) with distinct hashes ``grp``."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    top = groups.select("grp", "size").orderBy(F.desc("size"), "grp").limit(shards + 1).collect()
    alone, capacity = [], 0
    while len(alone) < min(shards - 1, len(top)) and top[len(alone)]["size"] * (shards - len(alone)) > total:
        hot = top[len(alone)]
        alone.append(hot["grp"])
        total -= hot["size"]
        capacity = max(capacity, hot["size"])
    others, left = groups.filter(~F.col("grp").isin(alone)), shards - len(alone)
    if not total or left == 1:
        return Plan(alone, [], max(capacity, total))
    largest = top[len(alone)]["size"]
    ranges = Ranges.of(_sums(others, RANGES.bit_length() - 1).collect())
    while True:
        low, high = (least_capacity(ranges, left, largest, split) for split in (True, False))
        chosen = _unsettled(ranges, left, low, high)
        if not len(chosen):
            break
        ranges = _split(others, ranges, chosen)
    starts = [ranges.hash_at(cut) for cut in even_cuts(ranges, left, high)]
    return Plan(alone, [s for s in starts if s is not None], max(capacity, high))


def write_shards(docs: DataFrame, path: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Write the documents as one folder ``shard=N`` per shard and return them as stored.

    Columns: those of ``docs`` plus shard (0 to ``shards`` - 1) and slot (from 0
    in every shard, without gaps).  Input columns with these two names are
    replaced.  Equal texts share a shard; null counts as the empty text.  Rows
    may repeat and ids may be null: every row gets a slot.  An empty table gives
    no rows.  With fewer groups than shards some shards stay empty.  Without a
    path the shards get a new folder in the checkpoint folder.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    path = path or new_folder(spark, "document-shards")
    grp, tie = F.xxhash64(_text()), F.xxhash64("doc_id")
    sizes = materialize(docs.select(grp.alias("grp"), tie.alias("tie"), record_size().alias("size")), "sizes")
    groups = materialize(sizes.groupBy("grp").agg(F.sum("size").alias("size")), "groups")
    plan = plan_shards(groups, shards)

    # a shard is put in order block by block, so that no task holds a whole shard
    blocks = max(1, -(-plan.capacity // BLOCK_BYTES))
    place = [plan.shard(F.col("grp")).alias("shard"), F.pmod("tie", F.lit(blocks)).alias("block")]
    counts = sizes.select(*place).groupBy("shard", "block").agg(F.count("*").alias("rows"))
    upto = Window.partitionBy("shard").orderBy("block")
    starts = materialize(counts.select("shard", "block", (F.sum("rows").over(upto) - F.col("rows")).alias("before")), "starts")

    rows = docs.select(F.struct(*docs.columns).alias("doc"), grp.alias("grp"), tie.alias("tie"))
    rows = rows.select("doc", "grp", *place).join(starts, ["shard", "block"])
    order = Window.partitionBy("shard", "block").orderBy("doc.doc_id", "grp")
    slot = (F.col("before") + F.row_number().over(order) - 1).alias("slot")
    out = rows.select("shard", slot, "doc").select("doc.*", "slot", "shard")
    out.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with size and checksum of the text stored there."""
    stored = write_shards(read_corpus(spark, folder, "documents"))
    return stored.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
