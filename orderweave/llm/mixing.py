"""Mixing sources to target weights under a token budget.

Documents form a tree of domain, language and source.  The budget flows down
the tree in proportion to the nodes' weights.  A node that cannot use its part
(all its documents, each at most ``max_epochs`` times) leaves the rest to its
siblings, and only what a whole branch cannot use goes back to the branches
beside it.

A leaf's budget is met by whole passes over its documents and then a prefix of
one more pass in an order seeded for that pass.  The prefix is a threshold on a
hash of the document, so choosing it needs sums over hash ranges and a look
into the one range where the budget ends, never a sort of a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, read_corpus

LEVELS = ("domain", "lang", "source")
LONG_FORM_WORDS = 1000
LEAST_SHARE = 1e-9

#: target share of its parent's budget by node, a node being its path of level values from the top
Shares = Mapping[tuple[str | None, ...], float]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_domain(words: Column) -> Column:
    """The domain of a document in the corpus tables: long-form or short-form text."""
    return F.when(words >= LONG_FORM_WORDS, F.lit("long-form")).otherwise(F.lit("short-form"))


def _target_weights(nodes: DataFrame, path: Sequence[str], shares: Shares) -> DataFrame:
    """Set ``w`` of sibling nodes: the shares given, and what they leave divided among the others in proportion to ``w``."""
    given = {key: share for key, share in shares.items() if len(key) == len(path)}
    if not given:
        return nodes
    pairs = ((F.array(*(F.lit(k).cast("string") for k in key)), F.lit(float(share))) for key, share in given.items())
    table = F.create_map(*(part for pair in pairs for part in pair))
    named = nodes.withColumn("share", F.try_element_at(table, F.array(*(F.col(c).cast("string") for c in path))))
    siblings = Window.partitionBy(*path[:-1])
    rest = F.greatest(1 - F.sum("share").over(siblings), F.lit(LEAST_SHARE))
    others = F.sum(F.when(F.col("share").isNull(), F.col("w"))).over(siblings)
    own = F.greatest("share", F.lit(LEAST_SHARE))
    targets = F.when(F.col("share").isNotNull(), own).otherwise(rest * F.col("w") / others)
    return named.withColumn("w", targets).drop("share")


def leaf_budgets(
    leaves: DataFrame,
    budget: float | None = None,
    flatness: float = 0.5,
    max_epochs: int = 4,
    levels: Sequence[str] = LEVELS,
    shares: Shares | None = None,
) -> DataFrame:
    """Add ``budget`` to a table with one row per leaf (the level columns and ``tokens``).

    A node weighs its tokens to the power ``flatness`` (1: as found, 0: all
    siblings alike), unless ``shares`` sets its share of the parent's budget, as
    in ``{("long-form",): 0.7, ("long-form", "en"): 0.5}``.  A share of 0 takes
    only what the siblings cannot supply.  ``budget`` defaults to the tokens there are.  Among
    siblings with weights w and capacities c the share of a node is
    min(c, w x level); the level that spends the parent's budget is the
    greatest (budget - capacities before) / (weights from here on) over the
    siblings in order of c / w.
    """
    total = F.lit(budget).cast("double") if budget is not None else F.sum("tokens").over(Window.partitionBy())
    nodes = leaves.withColumn("budget", total.cast("double"))
    keys = [f"k{i}" for i in range(len(levels))]
    nodes = nodes.select("*", *(F.struct(*levels[: i + 1]).alias(k) for i, k in enumerate(keys)))
    for depth in range(len(levels)):
        parent = [keys[depth - 1]] if depth else []
        path = levels[: depth + 1]
        own = nodes.groupBy(*parent, keys[depth], *path).agg(F.sum("tokens").alias("t"), F.max("budget").alias("b"))
        own = own.withColumn("c", F.col("t") * float(max_epochs)).withColumn("w", F.pow("t", F.lit(flatness)))
        own = _target_weights(own, path, shares or {})
        order = Window.partitionBy(*parent).orderBy(F.col("c") / F.col("w"), keys[depth])
        before = F.coalesce(F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        onwards = F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        own = own.withColumn("level", (F.col("b") - before) / onwards)
        level = F.max("level").over(Window.partitionBy(*parent))
        own = own.select(F.col(keys[depth]).alias("node"), F.least("c", F.col("w") * level).alias("part"))
        nodes = nodes.join(own, nodes[keys[depth]].eqNullSafe(own.node)).withColumn("budget", F.col("part")).drop("node", "part")
    return nodes.drop(*keys)


def mix(
    docs: DataFrame,
    budget: float | None = None,
    flatness: float = 0.5,
    max_epochs: int = 4,
    seed: int = 11,
    rows_per_range: int = 10_000,
    shares: Shares | None = None,
) -> DataFrame:
    """``docs`` with a column ``epochs``: how many times each document is taken (0: not at all).

    ``docs`` needs doc_id, text, lang and source; a null is a value of its own
    at every level.  ``shares`` sets target weights (see ``leaf_budgets``).  A
    token is a word here.  Documents without words cost
    nothing and are taken as often as their leaf is read whole, at least once.
    Equal rows share a fate.  Other columns pass through.
    """
    key, words = F.xxhash64("doc_id", "text"), word_count(F.col("text"))
    each = materialize(
        docs.select(key.alias("key"), words.alias("tokens"), text_domain(words).alias("domain"), "lang", "source"), "mix"
    )
    leaves = each.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    leaves = materialize(leaves, "leaves")
    with_words = leaves.filter("tokens > 0")
    planned = leaf_budgets(with_words, budget, flatness, max_epochs, shares=shares).select(
        *(F.col(c).alias(f"leaf_{c}") for c in LEVELS),
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"),
    )
    planned = materialize(planned, "planned")
    n = leaves.agg(F.sum("n")).first()[0] or 0
    bits = max(1, (n // rows_per_range).bit_length())

    def in_leaf(table: DataFrame, leaf: DataFrame) -> Column:
        same = F.lit(True)
        for c in LEVELS:
            same = same & table[c].eqNullSafe(leaf[f"leaf_{c}"])
        return same

    # position in the seeded pass: the upper bits name a range, all bits order the documents within it
    place = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed), "whole"), 1)
    placed = each.join(planned, in_leaf(each, planned)).filter("tokens > 0").withColumn("place", place)
    leaf_columns = [f"leaf_{c}" for c in LEVELS]
    ranges = placed.groupBy(*leaf_columns, F.shiftright("place", 63 - bits).alias("range")).agg(
        F.sum("tokens").alias("t"), F.first("rest").alias("rest")
    )
    running = F.sum("t").over(Window.partitionBy(*leaf_columns).orderBy("range"))
    ends = (
        ranges.withColumn("upto", running)
        .filter("upto > rest and upto - t <= rest")
        .select(*(F.col(c).alias(f"end_{c}") for c in leaf_columns), "range", (F.col("rest") - F.col("upto") + F.col("t")).alias("left"))
    )
    ends = materialize(ends, "ends")
    same = F.shiftright("place", 63 - bits) == F.col("range")
    for c in leaf_columns:
        same = same & F.col(c).eqNullSafe(F.col(f"end_{c}"))
    last = placed.join(ends, same).withColumn(
        "upto", F.sum("tokens").over(Window.partitionBy(*leaf_columns, "range").orderBy("place"))
    )
    cuts = last.filter("upto > left").groupBy(*leaf_columns).agg(F.min("place").alias("cut"))
    cuts = cuts.select(*(F.col(c).alias(f"cut_{c}") for c in leaf_columns), "cut")
    same_leaf = F.lit(True)
    for c in leaf_columns:
        same_leaf = same_leaf & F.col(c).eqNullSafe(F.col(f"cut_{c}"))
    plan = planned.join(cuts, same_leaf, "left").select(
        F.struct(*(F.col(c).alias(c.removeprefix("leaf_")) for c in leaf_columns)).alias("mix_leaf"),
        F.struct("whole", F.coalesce("cut", F.lit((1 << 63) - 1)).alias("cut")).alias("mix_plan"),
    )
    plan = materialize(plan, "plan")
    own = F.struct(text_domain(words).alias("domain"), F.col("lang"), F.col("source"))
    chosen = F.col("mix_plan")
    at = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), chosen["whole"]), 1)
    epochs = chosen["whole"] + (at < chosen["cut"]).cast("int")
    epochs = F.when(words == 0, F.greatest(F.coalesce(chosen["whole"], F.lit(1)), F.lit(1))).otherwise(epochs)
    joined = docs.join(plan, own.eqNullSafe(plan["mix_leaf"]), "left")
    return joined.select(*(docs[c] for c in docs.columns if c != "epochs"), epochs.alias("epochs"))


def document_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken when the corpus is mixed to square-root weights at its present size."""
    docs = read_corpus(spark, folder, "documents")
    words = word_count(F.col("text"))
    return mix(docs).select("doc_id", text_domain(words).alias("domain"), "lang", "source", words.alias("tokens"), "epochs")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per document and epoch, without the ``epochs`` column."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("epochs")))
    return mixed.select("*", times.alias("mix_pass")).drop("mix_pass", "epochs")
