"""Phrases whose words belong together, counted without loss in quotient filters.

Texts are turned into streams of word numbers, block by block, and only words
frequent enough to stand in a phrase keep a number.  A phrase of two to four
words is the row of its numbers, packed into one integer.  An invertible
permutation of that integer spreads all phrases evenly; its upper bits (the
quotient) say which task counts a phrase and where in the filter it stands, and
the filter keeps all remaining bits (the remainder) and a counter.  As nothing
is cut off, a filter loses nothing, and undoing the permutation gives the words
back.  Every block writes one sorted filter per range of quotients; the filters
of a range are merged by one task.

A very frequent phrase is one entry in each filter, so it costs no task more
than any other phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, read_corpus

LONGEST = 4
LEAST_COUNT = 30
#: a phrase goes if a longer one around it has at least this share (in percent) of its occurrences
COVERED = 80
TOP = 2000
SCALE = 2_000_000
#: words after which a block of text is closed
BLOCK_WORDS = 1 << 20
#: phrases of all blocks that one task merges, on average
RANGE_PHRASES = 1 << 21
#: word numbers are given out in this many buckets, so that no task sorts a whole vocabulary
BUCKETS = 1024

END = b"\xff"  # no byte of UTF-8
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BYTES = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + END * len(_BREAKS)
)


# -- blocks of word numbers ----------------------------------------------------------------


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, text) as blocks: the distinct words of a block, how often each occurs, and its words as positions
    in that list; -1 stands between pieces."""
    held: dict[str, tuple[dict, list]] = {}
    room, number = BLOCK_WORDS, 0
    task = TaskContext.get().partitionId()

    def close(lang: str) -> pa.RecordBatch:
        nonlocal number
        places, parts = held.pop(lang)
        codes = np.concatenate(parts)
        codes[codes == places[END]] = -1
        counts = np.bincount(codes[codes >= 0], minlength=len(places))
        words = [word for word in places if word != END]  # END is always first
        # all first bytes, then all second bytes: most words have small numbers, so this takes half the room
        planes = pa.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
        columns = [[f"{task}-{number}"], [lang], [len(codes)], [planes], [words], [counts[1:].tolist()]]
        number += 1
        kinds = (pa.string(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()))
        names = ["block", "lang", "length", "codes", "words", "counts"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if not text.is_valid:
                continue
            words = (text.as_py().encode().translate(_BYTES) + END).replace(END, b" " + END + b" ").split(b" ")
            if lang not in held:
                held[lang] = {END: 0}, []
            places, parts = held[lang]
            codes = np.fromiter((places.setdefault(word, len(places)) for word in words if word), np.int32)
            parts.append(codes)
            room -= len(codes)
            if room <= 0:  # the language with the most words makes room
                most = max(held, key=lambda one: sum(map(len, held[one][1])))
                room += sum(map(len, held[most][1]))
                yield close(most)
    for lang in list(held):
        yield close(lang)


def word_blocks(docs: DataFrame) -> DataFrame:
    """The texts as blocks (block, lang, length, codes, words, counts) of about ``BLOCK_WORDS`` words of one language.

    A to Z become lower case; spaces and tabs part words, the marks .,;:!? and
    line breaks part pieces.  A null language is ``und``, a null text is left out.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    kinds = "block string, lang string, length bigint, codes binary, words array<binary>, counts array<bigint>"
    return docs.select(lang, "text").mapInArrow(_encode, kinds)


# -- counting quotient filters -------------------------------------------------------------


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A permutation of pairs of ``width``-bit numbers, as 128 bits: all pairs differ in the first 2 x ``width`` of them."""
    mask = np.uint64((1 << width) - 1)
    for turn in range(0, 4, 2):
        left = left ^ (_mixed(right, turn) & mask)
        right = right ^ (_mixed(left, turn + 1) & mask)
    return left << np.uint64(64 - width) | right >> np.uint64(2 * width - 64), right << np.uint64(128 - 2 * width)


def restore(high: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that ``permute`` turned into these bits."""
    mask = np.uint64((1 << width) - 1)
    left = high >> np.uint64(64 - width)
    right = (high << np.uint64(2 * width - 64) | low >> np.uint64(128 - 2 * width)) & mask
    for turn in range(2, -1, -2):
        right = right ^ (_mixed(left, turn + 1) & mask)
        left = left ^ (_mixed(right, turn) & mask)
    return left, right


def counted(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct 128-bit keys in order, with the sum of their counts (default: one each)."""
    order = np.argsort(high, kind="stable")  # made for sorted runs, which merged filters are
    if (np.diff(low[order]) != 0)[np.diff(high[order]) == 0].any():
        order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[: len(high)])
    if counts is None:
        sums = np.diff(np.append(first, len(high)))
    else:
        sums = np.add.reduceat(counts[order], first) if len(first) else counts
    return high[first], low[first], sums


def _low_bytes(numbers: np.ndarray, size: int) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _numbers(rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), 8), np.uint8)
    out[:, : rows.shape[1]] = rows
    return out.view("<u8").ravel()


def pack_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, width: int, known: int) -> bytes:
    """One filter of sorted distinct keys that agree in their first ``known`` bits.

    The next bits are the quotient: for each of its values the filter holds how
    many keys have it.  Then come the remainders with all bits that are left,
    and the counters of one byte each; counts from 255 on stand at the end.
    """
    n = len(high)
    bits = max(1, n.bit_length() - 1)
    gone = np.uint64(known + bits)
    slots = np.bincount((high << np.uint64(known) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    slot_size = 1 if slots.max() < 256 else 8
    large = counts[counts >= 255]
    rest = np.column_stack([high << gone | low >> (np.uint64(64) - gone), low << gone]).astype(">u8").view(np.uint8)
    head = np.array([n, bits, slot_size, len(large)], "<u8").tobytes()
    body = (
        _low_bytes(slots, slot_size),
        rest[:, : -(-(2 * width - known - bits) // 8)].tobytes(),
        np.minimum(counts, 255).astype(np.uint8).tobytes(),
        large.astype("<u8").tobytes(),
    )
    return head + b"".join(body)


def unpack_filter(data: bytes, width: int, known: int, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts of a filter whose keys all begin with ``start``."""
    n, bits, slot_size, large = np.frombuffer(data, "<u8", 4).tolist()
    gone, at = np.uint64(known + bits), 32

    def take(size: int, count: int) -> np.ndarray:
        nonlocal at
        at += size * count
        return np.frombuffer(data, np.uint8, size * count, at - size * count).reshape(count, size)

    slots = _numbers(take(slot_size, 1 << bits))
    quotients = np.repeat(np.arange(1 << bits, dtype=np.uint64), slots.astype(np.int64))
    rest = np.zeros((n, 16), np.uint8)
    size = -(-(2 * width - known - bits) // 8)
    rest[:, :size] = take(size, n)
    first, second = rest.view(">u8").astype(np.uint64).T
    high = np.uint64(start << (64 - known)) | quotients << (np.uint64(64) - gone) | first >> gone
    low = first << (np.uint64(64) - gone) | second >> gone
    counts = _numbers(take(1, n)).astype(np.int64)
    counts[counts == 255] = _numbers(take(8, large)).astype(np.int64)
    return high, low, counts


def _phrases(ids: np.ndarray, start: int, end: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of two to four words that begin in a stretch of word numbers, as pairs of two packed words each."""
    one, two, three, four = (ids[start + i : end + i] for i in range(LONGEST))
    shift, none = np.uint64(bits), np.zeros(end - start, np.uint64)
    of_two = (one > 0) & (two > 0)
    of_three = of_two & (three > 0)
    left, right = [], []
    for whole, third, fourth in ((of_two, none, none), (of_three, three, none), (of_three & (four > 0), three, four)):
        left.append((one << shift | two)[whole])
        right.append((third << shift | fourth)[whole])
    return np.concatenate(left), np.concatenate(right)


def _write_filters(bits: int, width: int, known: int) -> Callable:
    """For each block (lang, length, codes, places, ids): one filter for each range of quotients."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lang, length, codes, places, ids = (batch.column(i)[row] for i in range(5))
                planes = pa.decompress(codes.as_buffer(), 4 * length.as_py(), codec="zstd")
                codes = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
                numbers = np.zeros(max(codes.max(initial=0), 0) + 2, np.uint64)  # the last one is for -1
                numbers[places.values.to_numpy() + 1] = ids.values.to_numpy()
                words = np.concatenate([numbers[codes], np.zeros(LONGEST, np.uint64)])
                for start in range(0, len(codes), BLOCK_WORDS):
                    pairs = _phrases(words, start, min(start + BLOCK_WORDS, len(codes)), bits)
                    high, low, counts = counted(*permute(*pairs, width))
                    ranges = (high >> np.uint64(64 - known)).astype(np.int64)
                    cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(high)] if len(high) else [0]
                    spans = list(zip(cuts, cuts[1:], strict=False))
                    packed = [pack_filter(high[a:b], low[a:b], counts[a:b], width, known) for a, b in spans]
                    columns = [[lang.as_py()] * len(spans), [int(ranges[a]) for a, _ in spans], packed]
                    kinds = (pa.string(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["lang", "range", "filter"]
                    )

    return run


def _merge_filters(bits: int, width: int, known: int, least: int) -> Callable:
    """Add up the filters of one range and return the phrases that occur often enough."""

    def run(held: pa.Table) -> pa.Table:
        lang, start = held.column("lang")[0].as_py(), held.column("range")[0].as_py()
        parts = [unpack_filter(data.as_py(), width, known, start) for data in held.column("filter")]
        high, low, counts = counted(*(np.concatenate(column) for column in zip(*parts, strict=True)))
        often = counts >= least
        left, right = restore(high[often], low[often], width)
        mask = np.uint64((1 << bits) - 1)
        words = np.column_stack([left >> np.uint64(bits), left & mask, right >> np.uint64(bits), right & mask]).astype(np.int64)
        phrases = [row[row > 0] for row in words]
        columns = (pa.array([lang] * len(words), pa.string()), pa.array(phrases, pa.list_(pa.int64())), pa.array(counts[often]))
        return pa.table(columns, names=["lang", "phrase", "a"])

    return run


# -- on Spark --------------------------------------------------------------------------------


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of one to four words that occur at least ``least`` times in their language.

    Returns (lang, phrase, a), where a phrase is an array of word numbers; the
    words (lang, word, id); and the number of all words (lang, n).
    """
    spark = docs.sparkSession
    blocks = materialize(word_blocks(docs), "word-blocks")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = materialize(blocks.groupBy("lang").agg(F.sum(size).alias("n")), "word-totals")

    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip(F.col("words").cast("array<string>").alias("word"), "counts")))
    listed = listed.select("block", "lang", F.col("pos").alias("place"), "col.word", "col.counts")
    words = listed.groupBy("lang", "word").agg(F.sum("counts").alias("a")).filter(F.col("a") >= least)
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    place = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("word")).cast("long")
    words = words.withColumn("bucket", bucket).withColumn("id", place * BUCKETS + F.col("bucket")).drop("bucket")
    words = materialize(words, "phrase-words")

    last = words.agg(F.max("id")).first()[0] or 1
    bits = last.bit_length()
    if bits > 31:
        raise ValueError("too many words for phrases of 124 bits")
    width = max(33, 2 * bits)
    total = totals.agg(F.sum("n")).first()[0] or 0
    known = max(1, ((LONGEST - 1) * total // RANGE_PHRASES).bit_length())

    numbers = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("known")  # at most the distinct words of one block
    )
    coded = blocks.select("block", "lang", "length", "codes").join(numbers, "block").select("lang", "length", "codes", "known.place", "known.id")
    filters = coded.mapInArrow(_write_filters(bits, width, known), "lang string, range bigint, filter binary")
    merged = filters.groupBy("lang", "range").applyInArrow(
        _merge_filters(bits, width, known, least), "lang string, phrase array<bigint>, a bigint"
    )
    phrases = merged.union(words.select("lang", F.array("id"), "a"))
    return materialize(phrases, "phrase-counts"), words.select("lang", "word", "id"), totals


def _part(start: Column, length: Column) -> Column:
    return F.slice("phrase", start, length)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of each language whose words occur together most often for how often they occur at all.

    ``docs`` has lang and text.  A phrase of two to four words that occurs a
    times, ``least`` or more, is cut in two where that gives the lowest score
    floor(2000000 a / (l + r)), l and r being the counts of both parts.  Phrases
    inside a longer frequent one with at least 80 % of their occurrences are
    left out.  Columns: lang, rank (from 1), phrase, a, l, r, n (all words of
    the language), score.  Ties go to the more frequent phrase, then to the
    first in byte order.  Null texts, empty texts and empty tables add nothing.
    """
    counts, words, totals = phrase_counts(docs, least)
    long = counts.filter(F.size("phrase") > 1)
    length = F.size("phrase")

    cuts = long.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    parts = cuts.select("*", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, length).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = F.expr(f"(cast({SCALE} as decimal(10,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    scored = parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    )

    starts = F.explode(F.sequence(F.lit(1), length - 1)).alias("start")
    inner = long.filter(length > 2).select("*", starts)
    inner = inner.select("*", F.explode(F.sequence(F.lit(2), F.least(length - 1, length - F.col("start") + 1))).alias("size"))
    around = inner.groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * COVERED
    kept = scored.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    named = kept.select("*", F.posexplode("phrase").alias("place", "id")).join(words, ["lang", "id"])
    named = named.groupBy("lang", "phrase", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = named.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # first the best of each part, so that no task ranks a whole language
    named = named.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = named.filter(F.col("place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_corpus(spark, folder, "documents"))
