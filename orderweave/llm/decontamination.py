"""Benchmark questions in training text, also with other numbers, names or units.

A text is brought to a template: numbers, units after a number and names
within a sentence become typed placeholders.  Windows of template words are
hashed and joined with the windows of the benchmark.  A re-parameterised
question matches in every window, and what fills its placeholders must be
consistent: at one alignment of text and question, equal fillings in the
question have equal fillings in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, read_corpus

UNITS = (
    "km|cm|mm|kg|mg|ml|mi|ft|lb|oz|kwh|mph|meters?|metres?|miles?|feet|inch(?:es)?|litres?|liters?|grams?|pounds?|"
    "dollars?|euros?|cents?|percent|seconds?|minutes?|hours?|days?|weeks?|months?|years?|degrees?"
)
MARK = "\u0001"
WINDOW = 8
NEARBY = 8  # words that may be put into or left out of a copied question
QUOTED_WORDS = 50  # a quote of so many words counts however long its item is
BROADCAST_WINDOWS = 1_000_000
#: a capital within a sentence starts a name; after a comma only where the text is not all in capitals
NAME = r"\p{Lu}(?:(?<=\p{Ll}\x20\p{Lu})|(?<=[,;]\x20\p{Lu})(?!\p{Lu}))[\p{L}'-]*"


def template_words(text: Column) -> Column:
    """Lower-case words of a text; a placeholder is MARK, a letter for its type, and what filled it."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), MARK, " ")
    marked = F.regexp_replace(marked, rf"(?i)(\d)\s?({UNITS})\b", f"$1 {MARK}u$2")
    marked = F.regexp_replace(marked, NAME, f"{MARK}p$0")
    # groups repeat with ++ and *+: plain repeats of a group recurse, and a long list of numbers overflows the stack
    marked = F.regexp_replace(marked, r"\d+(?:[.,]\d+)*+", f"{MARK}n$0")
    words = F.split(F.lower(marked), rf"(?:[^\p{{L}}\p{{N}}{MARK}.,]|[.,](?!\d))++")
    return F.filter(words, lambda w: w != "")


def _windows(table: DataFrame, keep: list[str], lengths: list[int]) -> DataFrame:
    """(keep, at, length, template, fillings, plain) for every window.

    A window that is mostly placeholders says little without what fills them,
    so it is not ``plain`` and its template covers the fillings too.
    """
    words = table.select(*keep, template_words(F.col("text")).alias("words"))
    # most texts have no placeholder, and then no window needs a look for one
    words = words.withColumn("marked", F.exists("words", lambda w: w.startswith(MARK)))
    kinds = F.transform("words", lambda w: F.when(w.startswith(MARK), F.substring(w, 1, 2)).otherwise(w))
    words = words.withColumn("kinds", F.when(F.col("marked"), kinds).otherwise(F.col("words")))
    none = F.array().cast("array<string>")

    def of(length: int) -> Column:
        starts = F.when(F.size("kinds") >= length, F.sequence(F.lit(1), F.size("kinds") - length + 1))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")),
            lambda i: F.struct(
                i.alias("at"),
                F.xxhash64(F.slice("kinds", i, length)).alias("template"),
                F.when(F.col("marked"), F.filter(F.slice("words", i, length), lambda w: w.startswith(MARK)))
                .otherwise(none)
                .alias("fillings"),
            ),
        )

    parts = [
        words.select(*keep, F.explode(of(length)).alias("w")).select(
            *keep, F.lit(length).alias("length"), "w.at", "w.template", "w.fillings"
        )
        for length in lengths
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    plain = F.size("fillings") * 2 <= F.col("length")
    template = F.when(plain, F.col("template")).otherwise(F.xxhash64("template", "fillings"))
    return out.withColumn("plain", plain).withColumn("template", template)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.25, quoted_words: int = QUOTED_WORDS
) -> DataFrame:
    """(doc_id, item_id, windows, share, reworded) for each document that holds a benchmark item.

    An item counts as leaked when at least ``least_share`` of its windows match
    with consistent fillings, or as many as ``quoted_words`` words in a row have.
    Words put in or left out move the rest of a copy, so alignments up to NEARBY
    words apart count together.  ``reworded`` tells that some filling differs.  Items made mostly of numbers or names are found
    only with equal fillings.  Items shorter than a window are looked for as a
    whole.  Names can only be told by their capitals, so items are looked for
    in lower case too: that finds them in texts that are all in one case.  Null
    texts and texts without words hold nothing.
    """
    items = benchmark.filter("item_id is not null").select("item_id", "text")
    items = items.withColumn("lowered", F.lit(False)).union(items.select("item_id", F.lower("text"), F.lit(True))).distinct()
    size = F.least(F.size(template_words(F.col("text"))), F.lit(window))
    lengths = sorted(row[0] for row in items.select(size.alias("n")).distinct().collect() if row[0])
    if not lengths:
        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {kind}, item_id bigint, windows bigint, share double, reworded boolean"
        )
    questions = _windows(items.withColumn("words_used", size), ["item_id", "lowered", "words_used"], lengths)
    questions = questions.filter("length = words_used")
    # other windows count only where an item has no plain one: they would lower the share of reworded items
    some_plain = F.max("plain").over(Window.partitionBy("item_id", "lowered"))
    questions = questions.withColumn("some_plain", some_plain).filter("plain or not some_plain").drop("lowered", "some_plain")
    questions = materialize(questions.distinct(), "questions")
    totals = questions.groupBy("item_id").agg(F.countDistinct("at").alias("of"))
    right = questions.select(
        "item_id", F.col("at").alias("item_at"), F.col("length").alias("item_length"), "template",
        F.col("fillings").alias("item_fillings"),
    )
    if questions.count() <= BROADCAST_WINDOWS:
        right = F.broadcast(right)
    texts = _windows(docs.select("doc_id", "text"), ["doc_id"], lengths).drop("plain")
    hits = texts.join(right, "template").filter(
        (F.col("length") == F.col("item_length")) & (F.size("fillings") == F.size("item_fillings"))
    )
    fillings = F.arrays_zip(F.col("item_fillings").alias("asked"), F.col("fillings").alias("given"))
    aligned = hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(fillings))).alias("pairs")
    )

    def consistent(pairs: str) -> Column:
        return F.size(pairs) == F.size(F.array_distinct(f"{pairs}.asked"))

    near = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-NEARBY, NEARBY)
    aligned = aligned.filter(consistent("pairs")).select(
        "doc_id", "item_id", "places", "pairs",
        F.array_distinct(F.flatten(F.collect_list("places").over(near))).alias("near_places"),
        F.array_distinct(F.flatten(F.collect_list("pairs").over(near))).alias("near_pairs"),
    )
    together = consistent("near_pairs")
    pairs = F.when(together, F.col("near_pairs")).otherwise(F.col("pairs"))
    found = (
        aligned.select(
            "doc_id", "item_id", F.size(F.when(together, F.col("near_places")).otherwise(F.col("places"))).cast("long").alias("windows"),
            F.exists(pairs, lambda p: p["asked"] != p["given"]).alias("reworded"),
        )
        .join(totals, "item_id")
        .withColumn("share", F.col("windows") / F.col("of"))
        .filter((F.col("share") >= least_share) | (F.col("windows") > quoted_words - window))
    )
    return found.groupBy("doc_id", "item_id").agg(
        F.max("windows").alias("windows"), F.max("share").alias("share"), F.min("reworded").alias("reworded")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a question of the benchmark, as it is or with other numbers, names or units."""
    return find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question.

    The ids found are written first: Spark then knows how many there are, and
    shuffles the texts only where they are too many to broadcast.
    """
    leaks = materialize(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")
