"""Groups of words that differ by one letter, led by their common spelling.

A word is described by how often each letter occurs in it.  One replaced letter
lowers one count and raises another, one letter more or less changes one count,
so words one edit apart have count vectors at a distance of at most two.
K-d trees find those vectors: one tree for the words of each length, searched
by the words of that length and of the next.  A search leaves out every box
that more than the allowed changes would be needed to reach, and the words
left over are compared letter by letter.

The upper part of all trees is built on the driver from a bounded sample of
words and cuts the words into boxes of a few thousand.  Every word of the
vocabulary lies in one box and is sent to the boxes that its search reaches;
each box is then searched by one task with a tree of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderweave.llm.common import materialize

#: letters with a count of their own are a to z; all others share the six counts after them
LETTERS = 32
#: most words that the driver sees to build the upper part of the trees
SAMPLE = 200_000
#: words in a box
BOX_WORDS = 4096
#: words that are compared without cutting them further
LEAF_WORDS = 24
#: how much more frequent a spelling must be to lead another
RATIO = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(docs: DataFrame, letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """(doc_id, word): every maximal run of letters of the whole texts, with A to Z in lower case.

    A null text has none.  Other columns are left out.
    """
    found = F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0)))
    return docs.select("doc_id", found.alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def count_words(runs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): distinct words of at least ``least_length`` letters that occur ``least_count`` times or more."""
    long = runs.filter(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


# -- k-d trees ---------------------------------------------------------------------------


def letter_counts(words: np.ndarray) -> np.ndarray:
    """One row of counts per word; ``words`` holds code points, one word per row."""
    columns = np.where((words >= 97) & (words <= 122), words - 97, 26 + words % (LETTERS - 26))
    flat = columns + np.arange(len(words))[:, None] * LETTERS
    return np.bincount(flat.ravel(), minlength=len(words) * LETTERS).reshape(-1, LETTERS)


@dataclass
class Node:
    """A box, cut into two at ``count <= at`` of one letter, or a leaf with a number."""

    leaf: int | None = None
    letter: int = 0
    at: int = 0
    low: Node | None = None
    high: Node | None = None


def grow(counts: np.ndarray, most: int, leaves: list[np.ndarray], rows: np.ndarray | None = None) -> Node:
    """A tree over rows of letter counts; appends the rows of each leaf to ``leaves``.

    A leaf holds at most ``most`` rows, or more if all their counts agree.
    """
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) > most:
        held = counts[rows]
        middle = np.median(held, axis=0).astype(np.int64)
        cuts = np.stack([middle - 1, middle])
        below = np.stack([(held <= cut).sum(axis=0) for cut in cuts])
        which, letter = np.unravel_index(np.argmin(np.abs(2 * below - len(rows))), below.shape)
        if 0 < below[which, letter] < len(rows):
            at = int(cuts[which, letter])
            left = held[:, letter] <= at
            low = grow(counts, most, leaves, rows[left])
            return Node(None, int(letter), at, low, grow(counts, most, leaves, rows[~left]))
    leaves.append(rows)
    return Node(len(leaves) - 1)


def search(tree: Node, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each leaf in reach, the rows of ``counts`` that get there with ``more`` added and ``fewer`` removed letters."""

    def visit(node: Node, rows: np.ndarray, added: np.ndarray, removed: np.ndarray, box: dict):
        if not len(rows):
            return
        if node.leaf is not None:
            yield node.leaf, rows
            return
        value = counts[rows, node.letter]
        least, most = box.get(node.letter, (0, np.iinfo(np.int64).max))
        # letters to remove or to add so that the count enters the smaller box, beyond those for the box before
        down = removed + np.maximum(value - node.at, 0) - np.maximum(value - most, 0)
        up = added + np.maximum(node.at + 1 - value, 0) - np.maximum(least - value, 0)
        near = down <= fewer
        yield from visit(node.low, rows[near], added[near], down[near], box | {node.letter: (least, node.at)})
        near = up <= more
        yield from visit(node.high, rows[near], up[near], removed[near], box | {node.letter: (node.at + 1, most)})

    none = np.zeros(len(counts), np.int64)
    yield from visit(tree, np.arange(len(counts)), none, none, {})


# -- comparing words ---------------------------------------------------------------------


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.int64)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` turn into those of ``b`` by one replaced letter or, if a is longer, by one removed letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.cumprod(a[:, :-1] == b, axis=1).sum(axis=1)
    end = np.cumprod((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return start + end >= b.shape[1]


def near_words(words: np.ndarray, others: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of all pairs words[i], others[j] one edit apart; ``words`` has the length of ``others`` or one more."""
    leaves: list[np.ndarray] = []
    tree = grow(letter_counts(others), LEAF_WORDS, leaves)
    counts, left, right = letter_counts(words), [], []
    step = max(1, (1 << 22) // (LEAF_WORDS * words.shape[1]))  # bounds the memory of one comparison
    for number, rows in search(tree, counts, int(same), 1):
        for at in range(0, len(rows), step):
            for start in range(0, len(leaves[number]), LEAF_WORDS):
                leaf = leaves[number][start : start + LEAF_WORDS]
                i, j = np.repeat(rows[at : at + step], len(leaf)), np.tile(leaf, len(rows[at : at + step]))
                hit = one_edit_apart(words[i], others[j])
                left.append(i[hit])
                right.append(j[hit])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


# -- on Spark ----------------------------------------------------------------------------


HOME, SAME, LONGER = 0, 1, 2
BOX_ROWS = "word string, n bigint, length int, box int, role int"
NEAR_ROWS = "word string, n_near bigint, form string, form_n bigint"


def upper_trees(words: DataFrame) -> dict[int, Node]:
    """For each word length, a tree over the words of a bounded sample; the words with the smallest hashes are taken."""
    by_length: dict[int, list[str]] = {}
    for row in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect():
        by_length.setdefault(len(row.word), []).append(row.word)
    return {length: grow(letter_counts(code_points(held)), BOX_WORDS, []) for length, held in by_length.items()}


def _into_boxes(trees: dict[int, Node]) -> Callable:
    """Send every word to its own box (HOME), and to those its search reaches among words of its length or one less."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), object)
            lengths = np.array([len(word) for word in words], np.int64)
            for length in np.unique(lengths).tolist():
                held = np.flatnonzero(lengths == length)
                counts = letter_counts(code_points(words[held].tolist()))
                # a length that the sample lacks has one box
                tree, shorter = trees.get(length, Node(0)), trees.get(length - 1, Node(0))
                home, sent = np.zeros(len(held), np.int64), []
                for box, rows in search(tree, counts, 0, 0):
                    home[rows] = box
                    sent.append((rows, length, box, HOME))
                sent += [(rows[home[rows] != box], length, box, SAME) for box, rows in search(tree, counts, 1, 1)]
                sent += [(rows, length - 1, box, LONGER) for box, rows in search(shorter, counts, 0, 1)]
                for rows, *place in sent:
                    out = batch.take(pa.array(held[rows]))
                    same = [pa.array(np.full(len(rows), value, np.int32)) for value in place]
                    yield pa.RecordBatch.from_arrays([*out.columns, *same], names=["word", "n", "length", "box", "role"])

    return run


def _search_box(held: pa.Table) -> pa.Table:
    """For the words of one box and those sent to it: how many near words they found here, and the most frequent one."""
    words, n, role = (held.column(name).to_pylist() for name in ("word", "n", "role"))
    role = np.array(role)
    home, same, longer = (np.flatnonzero(chosen) for chosen in (role == HOME, role != LONGER, role == LONGER))
    left, right = [], []
    if len(home):
        points = code_points([words[i] for i in home])
        i, j = near_words(code_points([words[i] for i in same]), points, True)
        left.append(same[i])
        right.append(home[j])
        if len(longer):
            i, j = near_words(code_points([words[i] for i in longer]), points, False)
            left += [longer[i], home[j]]  # the words of the box do not search among longer ones themselves
            right += [home[j], longer[i]]
    none = np.zeros(0, np.int64)
    left, right = np.concatenate([none, *left]), np.concatenate([none, *right])
    by_rank = sorted(range(len(words)), key=lambda row: (-n[row], words[row]))
    rank = np.empty(len(words), np.int64)
    rank[by_rank] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, left, rank[right])
    count = np.bincount(left, minlength=len(words))
    found = np.flatnonzero(count)
    forms = [by_rank[r] for r in best[found]]
    columns = [[words[i] for i in found], count[found], [words[i] for i in forms], [n[i] for i in forms]]
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["word", "n_near", "form", "form_n"])


def spelling_variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a vocabulary (word, n) of distinct words.

    n_near counts the words of the vocabulary that are one inserted, deleted or
    replaced letter away.  The most frequent of them (ties: the first in code
    point order) is the word's ``form`` if it occurs at least ``ratio`` times as
    often, else form and form_n are null.  ``root`` is where following the forms
    ends, the word itself if it has none.  Null and empty words have no near
    words.  An empty vocabulary gives no rows.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than the word")
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    real = words.filter(F.col("word") != "")
    boxes = real.mapInArrow(_into_boxes(upper_trees(real)), BOX_ROWS)
    near = boxes.groupBy("length", "box").applyInArrow(_search_box, NEAR_ROWS)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        F.when(leads, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    )
    joined = materialize(joined, "forms")
    roots = _roots(joined.filter("form is not null").select("word", F.col("form").alias("root")), joined, ratio)
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame, words: DataFrame, ratio: float) -> DataFrame:
    """Follow (word, root) to the end; every turn doubles the steps taken.

    Each step leads to a word ``ratio`` times as frequent, which bounds their number.
    """
    least, most = words.agg(F.min("n"), F.max("n")).first()
    longest = math.log(max(most or 1, 1) / max(least or 1, 1), ratio)
    for _ in range(math.ceil(math.log2(longest + 1))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return steps
