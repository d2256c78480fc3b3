"""Token sequences in training order, as fixed-stride binary shards.

Documents are tokenized and packed into sequences of one length.  A keyed
Feistel network permutes the sequence numbers 0..n-1: every sequence gets one
slot of the training order, any slot can be computed alone, and nothing is
sorted by random numbers.  Networks permute powers of two, so a number that
lands at n or above is permuted again until it falls below (cycle-walking).

Shards are ranges of slots.  All records have the same size, so a reader that
stopped at slot s goes on at byte (s mod records per shard) x stride of shard
s div records per shard.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, new_folder, read_corpus, remove_folder

#: how byte-level BPE vocabularies of this family split a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256
SEQUENCE = 2048
RECORDS_PER_SHARD = 8192
#: shards are written in this many portions, so that only one portion of all tokens is being shuffled at a time
PORTIONS = 3


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def rank_file(folder: str | None = None) -> bytes:
    """The 50k byte-level BPE ranks from a folder of vocabularies (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def pack_sequences(docs: DataFrame, ranks: bytes, length: int = SEQUENCE) -> DataFrame:
    """(doc_ids, n_tokens, tokens): sequences of ``length`` 16-bit token ids, little-endian.

    Documents follow each other, each ending in the end-of-text token, and are
    cut where a sequence is full; the last id of every record is the
    end-of-text token too, so records can be told apart.  The last sequence of
    a task is padded with it.  doc_ids lists the documents a sequence has
    tokens of, in order; n_tokens counts its ids without padding.  A null text
    is an empty document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        room = length - 1
        held, ids, size, out = [], [], 0, []

        def record() -> tuple:
            row = np.full(length, END_OF_TEXT, "<u2")
            row[:size] = np.concatenate(held)
            return list(dict.fromkeys(ids)), size, row.tobytes()

        def flush() -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.list_(pa.int64()), pa.int32(), pa.binary()), strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["doc_ids", "n_tokens", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.array([*encoding.encode_ordinary(text.as_py() or ""), END_OF_TEXT], "<u2")
                while len(found):
                    part, found = found[: room - size], found[room - size :]
                    held.append(part)
                    ids.append(doc_id)
                    size += len(part)
                    if size == room:
                        out.append(record())
                        held, ids, size = [], [], 0
                        if len(out) == 1000:
                            yield flush()
                            out = []
        if size:
            out.append(record())
        if out:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_ids array<bigint>, n_tokens int, tokens binary")


def training_slot(number: Column, n: int, key: int) -> Column:
    """The slot of sequence ``number`` among ``n``: a permutation of 0..n-1 chosen by ``key``."""
    bits = max(2, (n - 1).bit_length())
    low = bits // 2
    high = bits - low

    def permute(x: Column) -> Column:
        left, right = F.shiftright(x, low), x.bitwiseAND((1 << low) - 1)
        for turn in range(0, 6, 2):
            left = left.bitwiseXOR(F.xxhash64(right, F.lit(key), F.lit(turn)).bitwiseAND((1 << high) - 1))
            right = right.bitwiseXOR(F.xxhash64(left, F.lit(key), F.lit(turn + 1)).bitwiseAND((1 << low) - 1))
        return F.shiftleft(left, low).bitwiseOR(right)

    # at least half of the values are below n, so 128 more turns always suffice in practice
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(128)), permute(number), lambda x, _: F.when(x < n, x).otherwise(permute(x)))
    return F.when(walk < n, walk).otherwise(F.raise_error(F.lit("the permutation did not reach the range")))


def training_order(
    docs: DataFrame, ranks: bytes, key: int = 2026, length: int = SEQUENCE, per_shard: int = RECORDS_PER_SHARD
) -> DataFrame:
    """All sequences with their slot, in ranges of slots: (slot, shard, record, doc_ids, n_tokens, tokens)."""
    return in_slots(materialize(pack_sequences(docs, ranks, length), "sequences"), key, per_shard)


def in_slots(packed: DataFrame, key: int, per_shard: int) -> DataFrame:
    """``training_order`` for sequences that are already written to files."""
    # the place of a row in its written file never changes, so the numbers are the same however often they are read
    placed = packed.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = materialize(placed.groupBy("file").agg(F.count("*").alias("rows")), "files")
    before = F.sum("rows").over(Window.orderBy("file")) - F.col("rows")
    starts = materialize(files.select(F.col("file").alias("of_file"), before.alias("before")), "starts")
    n = files.agg(F.sum("rows")).first()[0] or 0
    slot = training_slot(F.col("before") + F.col("row"), n, key)
    slots = placed.join(starts, F.col("file") == F.col("of_file")).withColumn("slot", slot)
    shard = F.floor(F.col("slot") / per_shard).cast("long")
    ordered = slots.select("slot", shard.alias("shard"), (F.col("slot") % per_shard).alias("record"), *packed.columns)
    return ordered.repartitionByRange(F.col("shard")).sortWithinPartitions("slot")


def portions(ordered: DataFrame) -> list[DataFrame]:
    """The records of ``training_order`` in ``PORTIONS`` sets of whole shards."""
    return [ordered.filter(F.pmod("shard", F.lit(PORTIONS)) == part) for part in range(PORTIONS)]


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the records of ``training_order`` as raw binary files, one in each folder shard=N of ``path``.

    The end-of-text token that closes every record is what the text writer puts
    after a row, so the files hold the records and nothing else.
    """
    end = END_OF_TEXT.to_bytes(2, "little")
    body = F.expr("substring(tokens, 1, octet_length(tokens) - 2)").cast("string")
    mode = "errorifexists"
    for portion in portions(ordered):
        rows = portion.sortWithinPartitions("shard", "slot").select("shard", body.alias("record"))
        writer = rows.write.mode(mode).partitionBy("shard").option("lineSep", end.decode("latin-1"))
        writer.option("encoding", "ISO-8859-1").text(path)
        mode = "append"
        del rows, writer
        ordered.sparkSession._jvm.System.gc()  # shuffle files go when the driver collects the plans that made them


def _records(files: DataFrame, first: int, length: int, *keep: str) -> DataFrame:
    """(keep, record, tokens) of whole files (content, length), from record ``first`` on."""
    stride = 2 * length
    numbers = F.sequence(F.lit(first), F.floor(F.col("length") / stride).cast("int") - 1)

    def cut(content: Column) -> Column:
        return F.transform(
            numbers, lambda i: F.struct(i.alias("record"), F.substring(content, i * stride + 1, F.lit(stride)).alias("tokens"))
        )

    # a column is copied each time it is read, the variable of a lambda is not: a file is copied once, not once a record
    records = F.element_at(F.transform(F.array("content"), cut), 1)
    return files.filter(F.col("length") > first * stride).select(*keep, F.explode(records).alias("r")).select(*keep, "r.record", "r.tokens")


def read_shard(spark: SparkSession, path: str, shard: int, record: int = 0, length: int = SEQUENCE) -> DataFrame:
    """(record, tokens) of one written shard from a record on, in order."""
    return _records(spark.read.format("binaryFile").load(f"{path}/shard={shard}"), record, length)


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE) -> DataFrame:
    """(shard, record, tokens) of all written shards."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    shard = F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).try_cast("long")
    return _records(files.withColumn("shard", shard), 0, length, "shard")


def stored_order(
    docs: DataFrame,
    ranks: bytes,
    path: str | None = None,
    key: int = 2026,
    length: int = SEQUENCE,
    per_shard: int = RECORDS_PER_SHARD,
) -> DataFrame:
    """The rows of ``training_order``, written as shards to ``path`` and read back from there.

    Without a path the shards get a new folder in the checkpoint folder.  The
    files hold tokens only, so the documents of each sequence are kept beside
    them and joined by slot.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "shards")
    sequences = new_folder(spark, "sequences")
    packed = pack_sequences(docs, ranks, length)
    packed.write.option("compression", "zstd").parquet(sequences)
    ordered = in_slots(spark.read.schema(packed.schema).parquet(sequences), key, per_shard)
    write_shards(ordered, path)
    about = materialize(ordered.select("slot", "doc_ids", "n_tokens"), "documents-of-slots")
    remove_folder(spark, sequences)  # the shards hold its tokens now
    about = about.withColumn("tokens", F.lit(None).cast("binary"))
    slot = F.col("shard") * per_shard + F.col("record")
    none = (F.lit(None).cast(about.schema[name].dataType).alias(name) for name in ("doc_ids", "n_tokens"))
    both = about.union(read_shards(spark, path, length).select(slot, *none, "tokens"))
    # ranges of slots bring the two rows of a slot together and leave the result in order
    rows = both.repartitionByRange("slot").groupBy("slot").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("doc_ids", "n_tokens", "tokens"))
    )
    shard = F.floor(F.col("slot") / per_shard).cast("long").alias("shard")
    return rows.select("slot", shard, (F.col("slot") % per_shard).alias("record"), "doc_ids", "n_tokens", "tokens")


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as token sequences in training order, written as shards and read from them."""
    return stored_order(read_corpus(spark, folder, "documents"), rank_file())
