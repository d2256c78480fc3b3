"""Repeated passages: every byte that lies in a long string occurring more than once.

A string of ``length`` bytes is repeated if it starts anywhere else, in the
same text or another.  Three steps find all of them without comparing all text
with all text.

1. Seeds.  The seed of a string is the smallest hash of its 40-byte parts.
   Equal strings have equal seeds.  Neighbouring strings mostly share their
   seed and travel as one piece of text.  Pieces whose seed is found nowhere
   else hold nothing repeated; pieces that occur twice are repeated whole.
2. Merging.  What is left are pieces that share a seed and differ, such as the
   ends of a passage quoted in different places.  Pieces with the same seeds
   meet in one task, which orders the suffixes of each shard of them once and
   then merges the shards' Burrows-Wheeler transforms: starting with one shard
   after the other, each turn extends every suffix to the left by the symbols
   its transform names and redistributes the interleaving by them, which
   orders it one symbol of 40 bytes deeper.  Suffixes that still stand together when the
   depth reaches ``length`` start a repeated string.
3. Seeds with very many different pieces around them, such as the middle of a
   notice in a third of all documents, would be too much for one task.  Their
   strings are hashed one by one and counted by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, read_corpus

LENGTH = 200
SEED = 40
STEP = 40  # divides LENGTH; eight times a power of two, or that plus eight
END = 0xFF  # not a byte of UTF-8 text; closes each piece, and no two ends are equal
SECTION = 1 << 20
BASE = 0x9E3779B97F4A7C15
TEXT_KEY = ("k1", "k2")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hasher:
    """Hashes of all substrings of one text in constant time each."""

    powers = np.empty(0, np.uint64)
    inverse = np.empty(0, np.uint64)
    symbols = {salt: _mixed(np.arange(1 + 1000 * salt, 257 + 1000 * salt, dtype=np.uint64) * np.uint64(BASE)) for salt in (0, 1)}

    def __init__(self, data: np.ndarray, salt: int = 0):
        if len(self.powers) <= len(data):
            n = 1 << (len(data) + 1).bit_length()
            Hasher.powers, Hasher.inverse = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.symbols[salt][data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])

    def all(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_pieces(data: np.ndarray, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """(seed, piece hash, start, stop, weight) arrays of one text.

    A piece holds the strings of a run of starts with one seed.  The weight is
    2 if the seed occurs in the piece more than once, as in periodic text.
    """
    parts = []
    for at in range(0, max(len(data) - length + 1, 0), SECTION):
        hasher = Hasher(data[at : at + SECTION + length - 1])
        grams, width = hasher.all(seed), length - seed + 1
        least = _sliding_min(grams, width)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        lasts = np.append(starts[1:], len(least)) - 1
        windows = np.lib.stride_tricks.sliding_window_view(grams, width)
        twice = lasts - starts >= width
        for i in range(0, len(starts), 4096):
            some = slice(i, i + 4096)
            first, last = (windows[x[some]] == least[starts[some], None] for x in (starts, lasts))
            moved = starts[some] + first.argmax(1) != lasts[some] + last.argmax(1)
            twice[some] |= moved | (first.sum(1) > 1) | (last.sum(1) > 1)
        stops = lasts + length
        parts.append((least[starts], hasher.of(starts, stops), starts + at, stops + at, 1 + twice))
    if not parts:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    seeds, pieces, *rest = (np.concatenate(c) for c in zip(*parts, strict=True))
    return seeds.view(np.int64), pieces.view(np.int64), *(c.astype(np.int64) for c in rest)


def _names(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def symbol_names(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the STEP bytes from each place, in their order; and whether they hold an END.

    What follows an END does not count.
    """
    padded = np.append(text, np.full(8, END, np.uint8))
    key, ended = np.zeros(len(text), np.uint64), np.zeros(len(text), bool)
    for i in range(8):
        byte = padded[i : i + len(text)]
        key = (key << np.uint64(8)) | np.where(ended, 0, byte).astype(np.uint64)
        ended |= byte == END
    eight = named = _names(key)
    ended_in_eight, size = ended, 8
    while size < STEP:
        more = min(size, STEP - size)
        right, right_ended = (named, ended) if more == size else (eight, ended_in_eight)
        follows = np.append(right[size:], np.zeros(size, np.int64))[: len(text)]
        named = _names(named * len(text) + np.where(ended, 0, follows))
        ended = ended | np.append(right_ended[size:], np.ones(size, bool))[: len(text)]
        size += more
    return named, ended


def suffix_order(names: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Places of one shard in the order of their suffixes, compared to ``length`` bytes at least."""
    rank, depth = names, STEP
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        changed = ranked[1:] != ranked[:-1]
        if depth >= length or changed.all():
            return order
        dense = np.zeros(len(rank), np.int64)
        dense[order[1:]] = np.cumsum(changed)
        rank = dense * len(rank) + np.append(dense[depth:], np.zeros(depth, np.int64))[: len(rank)]
        depth *= 2


def _by_symbol(symbols: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32 by two counting passes."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    high = (symbols >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def repeated_starts(shards: list[np.ndarray], length: int = LENGTH) -> np.ndarray:
    """Places in the joined shards that start a string of ``length`` bytes which starts elsewhere too.

    Each shard is a run of pieces that end in END.  The transform of a shard
    lists, for its suffixes in order, the STEP bytes before each.  The
    interleaving says which shard the next suffix comes from; ``together``
    numbers the groups of suffixes that agree as deep as they are ordered.  A
    group never holds a string that runs over an END.
    """
    names, ended = symbol_names(np.concatenate(shards))
    places, transforms, at = [], [], 0
    for shard in shards:
        order = suffix_order(names[at : at + len(shard)], length)
        places.append(order + at)
        transforms.append(at + (order - STEP) % len(shard))
        at += len(shard)
    symbols = [names[t].astype(np.uint32) for t in transforms]
    closed = [ended[t] for t in transforms]
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    together = np.zeros(len(names), np.int32)
    now, split = np.empty(len(names), np.uint32), np.empty(len(names), bool)
    for _ in range(length // STEP):
        for shard in range(len(shards)):
            mine = interleave == shard
            now[mine], split[mine] = symbols[shard], closed[shard]
        turn = _by_symbol(now)
        interleave, was, ordered = interleave[turn], together[turn], now[turn]
        cut = split[turn]
        cut[0] = True
        cut[1:] |= (ordered[1:] != ordered[:-1]) | (was[1:] != was[:-1])
        together = np.cumsum(cut, dtype=np.int32) - 1
    many = np.bincount(together)[together] > 1
    return np.sort(np.concatenate([p[many[interleave == i]] for i, p in enumerate(places)]))


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    names = ["seed", "piece", "start", "stop", "weight", *TEXT_KEY]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2 = (batch.column(i).to_numpy() for i in (0, 1))
            held: list[tuple] = []
            rows = 0
            for i, body in enumerate(batch.column(2)):
                found = cut_pieces(np.frombuffer(body.as_buffer() or b"", np.uint8), length)
                n = len(found[0])
                held.append((*found, np.full(n, k1[i]), np.full(n, k2[i])))
                rows += n
                if rows > 100_000 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names=names)
                    held, rows = [], 0

    return texts.mapInArrow(run, "seed bigint, piece bigint, start bigint, stop bigint, weight bigint, k1 bigint, k2 bigint")


def _merged(pieces: DataFrame, length: int, task_bytes: int) -> DataFrame:
    """Repeated spans of the single pieces among ``pieces`` (seed, n, k1, k2, start, body), by merging transforms."""
    total = pieces.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = max(1, -(-total // task_bytes))

    def run(table: pa.Table) -> pa.Table:
        bodies = [np.frombuffer(b, np.uint8) for b in table["body"].to_pylist()]
        half = -(-len(bodies) // 2)
        end = np.array([END], np.uint8)
        shards = [np.concatenate([x for b in part for x in (b, end)]) for part in (bodies[:half], bodies[half:]) if part]
        first = np.cumsum([0, *(len(b) + 1 for b in bodies)])[:-1]
        starts = repeated_starts(shards, length)
        owner = np.searchsorted(first, starts, "right") - 1
        single = table["n"].to_numpy() == 1
        starts, owner = starts[single[owner]], owner[single[owner]]
        if not len(starts):
            return pa.table({c: pa.array([], pa.int64()) for c in (*TEXT_KEY, "start", "stop")})
        lows, highs = _runs(starts)
        at = np.searchsorted(first, lows, "right") - 1
        begin = table["start"].to_numpy()[at] - first[at]
        keys = {c: table[c].to_numpy()[at] for c in TEXT_KEY}
        return pa.table({**keys, "start": begin + lows, "stop": begin + highs + length})

    bucket = F.pmod(F.xxhash64("seed"), F.lit(buckets))
    return pieces.groupBy(bucket.alias("bucket")).applyInArrow(run, "k1 bigint, k2 bigint, start bigint, stop bigint")


def _counted(pieces: DataFrame, length: int) -> DataFrame:
    """The same spans by hashing every string; for seeds that too many pieces share."""
    names = ["h1", "h2", "n", *TEXT_KEY, "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            given = [columns[c].to_numpy() for c in ("n", *TEXT_KEY, "start")]
            for i, body in enumerate(columns["body"]):
                data = np.frombuffer(body.as_buffer(), np.uint8)
                hashes = [Hasher(data, salt).all(length).view(np.int64) for salt in (0, 1)]
                n, k1, k2, start = (np.full(len(hashes[0]), g[i]) for g in given)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*hashes, n, k1, k2, start + np.arange(len(start))))], names=names)

    strings = pieces.mapInArrow(run, ", ".join(f"{c} bigint" for c in names))
    strings = materialize(strings, "strings")
    many = strings.groupBy(F.col("h1").alias("a"), F.col("h2").alias("b")).count().filter("count > 1").drop("count")
    many = materialize(many, "many")
    found = strings.filter("n = 1").join(many, (F.col("h1") == F.col("a")) & (F.col("h2") == F.col("b")), "left_semi")
    return found.select(*TEXT_KEY, "start", (F.col("start") + length).alias("stop"))


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, task_bytes: int = 1 << 20, most_pieces: int = 10_000
) -> DataFrame:
    """(k1, k2, spans) for each text with repeated strings: the (start, stop) bytes they cover, possibly overlapping.

    k1 and k2 are hashes of the text (96 bits together), so equal texts share a
    row.  A task merges about ``task_bytes`` of pieces; seeds with more than
    ``most_pieces`` different ones are counted by Spark instead.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("k1"), F.hash(body).cast("long").alias("k2"), body.cast("binary").alias("body"))
    pieces = _pieces(texts.filter(F.octet_length("body") >= length), length)
    seeds = pieces.groupBy("seed").agg(
        F.sum("weight").alias("n"), F.min("piece").alias("least"), F.max("piece").alias("most"), F.max("weight").alias("w")
    )
    differ = (F.col("least") != F.col("most")) | (F.col("w") > 1)
    seeds = materialize(seeds.filter("n > 1").select(F.col("seed").alias("known"), differ.alias("differ")), "seeds")
    shared = materialize(pieces.join(seeds, F.col("seed") == F.col("known")).drop("known", "weight"), "shared")
    kinds = shared.groupBy("seed", "piece", "differ").agg(
        F.count("*").alias("n"), F.min(F.struct(*TEXT_KEY, "start", "stop")).alias("at")
    )
    kinds = materialize(kinds, "kinds")
    whole = kinds.filter("n > 1").select(F.col("seed").alias("s"), F.col("piece").alias("p"))
    covered = shared.join(whole, (F.col("seed") == F.col("s")) & (F.col("piece") == F.col("p")), "left_semi")

    open_kinds = kinds.filter("differ")
    groups = open_kinds.groupBy("seed").agg(F.count("*").alias("size"), F.min("n").alias("fewest"))
    groups = materialize(groups.filter("fewest = 1"), "groups")
    wanted = open_kinds.join(groups.select(F.col("seed").alias("s"), "size"), F.col("seed") == F.col("s"))
    wanted = wanted.select("seed", "n", "at.*", (F.col("size") > most_pieces).alias("large"))
    wanted = materialize(wanted.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("seed", "n", "start", "stop", "large")).alias("cuts")), "wanted")
    single = texts.join(wanted.withColumnsRenamed({"k1": "w1", "k2": "w2"}), (F.col("k1") == F.col("w1")) & (F.col("k2") == F.col("w2")))
    cut = single.select(*TEXT_KEY, "body", F.explode("cuts").alias("c"))
    cut = cut.select(
        *TEXT_KEY, "c.seed", "c.n", "c.start", "c.large",
        F.expr("substring(body, cast(c.start + 1 as int), cast(c.stop - c.start as int))").alias("body"),
    )
    cut = materialize(cut.distinct(), "cut")
    spans = covered.select(*TEXT_KEY, "start", "stop").union(_merged(cut.filter("not large"), length, task_bytes))
    if not cut.filter("large").isEmpty():
        spans = spans.union(_counted(cut.filter("large"), length))
    return materialize(spans.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document: the text as UTF-8 without its repeated strings.

    n_spans counts the runs removed.  A null text is empty; texts shorter than
    ``length`` bytes keep everything.
    """
    body = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", body.cast("binary").alias("body"), F.xxhash64(body).alias("d1"), F.hash(body).cast("long").alias("d2"))
    spans = repeated_spans(docs, length)
    joined = keyed.join(spans, (F.col("d1") == F.col("k1")) & (F.col("d2") == F.col("k2")), "left").select("doc_id", "body", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(body.as_buffer() or b"", np.uint8)
                if not spans.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("stop").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of it repeats in 200-byte strings, and a digest of what is left."""
    found = remove_repeats(read_corpus(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
