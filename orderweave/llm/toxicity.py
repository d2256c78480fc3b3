"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Nobody reads enough text to label clean documents reliably, so the classifier
is trained from positives and unlabelled documents only.  The risk of calling
a clean document toxic is estimated as the unlabelled risk minus the share of
it that the toxic part (the class prior) explains; that difference is kept
from falling below zero, or a flexible model would drive it there by
overfitting (non-negative positive-unlabelled learning).

A document is described by which words it has, and which word beginnings of
four and five letters, so inflected forms share weights.  Training uses a
bounded sample (``positives`` and ``unlabelled`` documents, whatever the size
of the corpus); every document is scored on its whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.llm.common import read_corpus

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 20
FOLDS = 5


def word_features(word: str) -> set[int]:
    """Feature numbers of one lower-case word: itself and its first four and five letters."""
    forms = {word, word[:4] + "*", word[:5] + "*"} if len(word) > 5 else {word, word[:4] + "*"}
    return {zlib.crc32(form.encode("utf-8", "surrogatepass")) % FEATURES for form in forms}


def text_features(text: str | None) -> list[int]:
    """Sorted distinct feature numbers of a text."""
    words = set(WORD.findall((text or "").lower()))
    return sorted(set().union(*map(word_features, words)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen features and the bias of a linear classifier."""

    weights: dict[int, float]
    bias: float

    def score(self, text: str | None, known: dict[str, frozenset[int]] | None = None) -> float:
        """Between 0 and 1; at 0.5 or more the document is taken to be toxic."""
        known = {} if known is None else known
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            if (hit := known.get(word)) is None:
                hit = frozenset(f for f in word_features(word) if f in self.weights)
                if len(known) < 500_000:
                    known[word] = hit
            found |= hit
        margin = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def train(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    kept_features: int = 1024,
    steps: int = 300,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> ToxicityModel:
    """Fit by full-batch Adam on the non-negative risk with the logistic loss.

    Keeps at most ``kept_features`` features, those that the toxic documents
    have most in excess of the unlabelled ones, and only features whose
    documents are toxic more often than not by the class prior.  Without toxic
    documents every score is the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    if not toxic or not unlabelled:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    count_p = np.bincount(np.concatenate(toxic), minlength=FEATURES)
    count_u = np.bincount(np.concatenate(unlabelled), minlength=FEATURES)
    share_p, share_u = count_p / len(toxic), count_u / len(unlabelled)
    excess = (share_p - share_u) / np.sqrt((share_u + 1 / len(unlabelled)) / len(toxic))
    chosen = np.argsort(-excess, kind="stable")[:kept_features]
    toxic_share = prior * share_p / (share_u + 1 / len(unlabelled))
    chosen = np.sort(chosen[(count_p[chosen] >= 3) & (excess[chosen] > 4) & (toxic_share[chosen] > 0.5)])
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(chosen)), np.float32)
        for i, row in enumerate(rows):
            at = place[row]
            out[i, at[at >= 0]] = 1
        return out

    x_p, x_u = matrix(toxic), matrix(unlabelled)
    w, b = np.zeros(len(chosen)), -1.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        w32 = w.astype(np.float32)
        s_p, s_u = (1 / (1 + np.exp(-np.clip(x @ w32 + b, -30, 30).astype(float))) for x in (x_p, x_u))
        negative_risk = -np.log1p(-np.minimum(s_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(s_p, 1 - 1e-12)).mean()
        # gradients of the losses by the margin: toxic as positive, and both as negative
        as_negative = s_u.astype(np.float32) @ x_u / len(s_u) - prior * (s_p.astype(np.float32) @ x_p) / len(s_p)
        as_negative_b = s_u.mean() - prior * s_p.mean()
        if negative_risk >= 0:
            grad = prior * ((s_p - 1).astype(np.float32) @ x_p) / len(s_p) + as_negative
            grad_b = prior * (s_p - 1).mean() + as_negative_b
        else:
            grad, grad_b = -as_negative, -as_negative_b
        both = np.append(grad + decay * w, grad_b)
        first, second = 0.9 * first + 0.1 * both, 0.999 * second + 0.001 * both**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel({int(f): float(v) for f, v in zip(chosen, w, strict=True)}, float(b))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def _features_of(docs: DataFrame) -> list[np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(text_features(t.as_py()), "<i4").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["features"])

    rows = docs.select("text").mapInArrow(run, "features binary").toLocalIterator()
    return [np.frombuffer(row[0], "<i4") for row in rows]


def fit(docs: DataFrame, labels: DataFrame, positives: int = 3000, unlabelled: int = 9000, seed: int = 7) -> ToxicityModel:
    """Train on at most ``positives`` confirmed toxic and ``unlabelled`` other documents, chosen by a hash of the id.

    The class prior is the toxic share of the labels outside the held-out fold.
    """
    usable = labels.filter(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    prior = usable.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    chance = F.xxhash64(F.col("doc_id"), F.lit(seed))
    known = usable.filter("toxic = 1").select("doc_id").distinct().orderBy(chance, "doc_id").limit(positives)
    toxic = _features_of(docs.join(F.broadcast(known), "doc_id", "left_semi").select("text"))
    n = docs.count()
    among = F.pmod(chance, F.lit(1_000_000)) < int(1_000_000 * min(1.0, unlabelled / max(n, 1)))
    return train(toxic, _features_of(docs.filter(among | F.col("doc_id").isNull() & (n <= unlabelled))), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column toxicity: the score of each whole text (null: empty)."""

    names = [*docs.columns, "toxicity"]
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            scores = pa.array([model.score(t.as_py(), known) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=names)

    schema = docs.select("*", F.lit(0.0).alias("toxicity")).schema
    return docs.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and prediction for every document."""
    docs = read_corpus(spark, folder, "documents")
    model = fit(docs, read_corpus(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier trained on ``labels`` does not take to be toxic."""
    return score_toxicity(docs, fit(docs, labels)).filter("toxicity < 0.5").select(*docs.columns)
