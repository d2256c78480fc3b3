"""Repeated passages, benchmark questions and toxic text on small made-up documents."""

import random
from collections import Counter

import numpy as np
import pytest

from orderweave.llm.decontamination import drop_leaks, find_leaks
from orderweave.llm.repeated_text import END, remove_repeats, repeated_spans, repeated_starts
from orderweave.llm.toxicity import drop_toxic, fit, score_toxicity

LENGTH = 200


def without_repeats(texts):
    """Every byte covered by a 200-byte string that also starts elsewhere, found by counting all strings."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def passages():
    rnd = random.Random(2)
    make = lambda n: "".join(rnd.choice("abcdeé fghij") for _ in range(n))
    shared = make(420)
    texts = [None, "", "short", make(199), "ab" * 150, "x" * 450, make(3000)]
    texts += [make(rnd.randrange(300)) + shared[rnd.randrange(60) : rnd.randrange(250, 420)] + make(rnd.randrange(300)) for _ in range(40)]
    return [*texts, texts[6], texts[6], shared]


def test_repeated_passages(spark):
    texts = passages()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, body int")
    got = [tuple(r)[1:4] + (bytes(r.kept),) for r in remove_repeats(docs).orderBy("doc_id").collect()]
    assert got == without_repeats(texts)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_common_seeds_give_the_same_spans(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(passages())], "doc_id bigint, text string")

    def covered(spans):
        return {(r.k1, r.k2): {b for s in r.spans for b in range(s.start, s.stop)} for r in spans.collect()}

    assert covered(repeated_spans(docs)) == covered(repeated_spans(docs, most_pieces=2))


def test_merged_transforms_find_the_strings_of_two_shards():
    rnd = np.random.default_rng(3)
    for letters in (1, 2, 4):
        base = rnd.integers(97, 97 + letters, 600).astype(np.uint8)
        parts = [base[a : a + rnd.integers(200, 400)] for a in rnd.integers(0, 390, 7)]
        shards = [np.concatenate([np.append(p, np.uint8(END)) for p in some]) for some in (parts[:4], parts[4:])]
        text = np.concatenate(shards).tobytes()
        strings = [text[i : i + LENGTH] for i in range(len(text) - LENGTH + 1)]
        seen = Counter(strings)
        want = [i for i, s in enumerate(strings) if END not in s and seen[s] > 1]
        assert repeated_starts(shards).tolist() == want


QUESTION = "A train leaves the old station at noon with 12 coaches and travels 340 km before Anna and then Peter get off. How far did Anna go?"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (f"Some text before. {QUESTION} And more.", (True, False)),
        (QUESTION.upper(), (True, False)),
        (QUESTION.lower().replace("12 coaches", "9 coaches"), (True, True)),
        (QUESTION.replace("340", "512").replace("Anna", "Maria"), (True, True)),
        (QUESTION.replace("get off. How far did Anna", "get off. How far did Peter"), (False, None)),
        ("A train leaves the old harbour in the morning and nobody is on it.", (False, None)),
        ("", (False, None)),
        (None, (False, None)),
    ],
)
def test_questions_with_other_fillings(spark, text, found):
    docs = spark.createDataFrame([(1, text, 3), (None, text, 3)], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "What is it?"), (None, "x")], "item_id bigint, text string")
    rows = find_leaks(docs, items, least_share=0.95).filter("doc_id = 1").collect()
    assert [(r.item_id, r.reworded) for r in rows] == ([(7, found[1])] if found[0] else [])
    assert drop_leaks(docs.filter("doc_id = 1"), items).count() == (0 if rows or found[0] else 1)
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_questions_made_mostly_of_numbers_are_found_as_they_are(spark):
    texts = ["So: what is 17 + 25 - 9 * 3? Say it.", "So: what is 18 + 25 - 9 * 3? Say it.", "What is it?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "What is 17 + 25 - 9 * 3?")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.share, r.reworded) for r in find_leaks(docs, items).collect()] == [(0, 7, 1.0, False)]


def test_toxic_documents_are_told_from_clean_ones(spark):
    rnd = random.Random(5)
    plain = ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(200)]
    bad = ["vexgrot", "zulkmar", "plonkfid"]  # made-up insults
    rows = []
    for i in range(1500):
        toxic = i % 6 == 0
        words = rnd.choices(plain, k=rnd.randrange(20, 60)) + (rnd.choices(bad, k=4) if toxic else [])
        rnd.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(9001, None, 0), (9002, "", 0), (None, "some words", None)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id bigint, text string, toxicity double").drop("toxicity")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id bigint, toxic int")
    model = fit(docs, labels)
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(x) for i, _, x in rows)
    assert right >= 0.98 * len(rows)
    assert drop_toxic(docs, labels).columns == docs.columns
    assert score_toxicity(docs, fit(docs, labels.limit(0))).filter("toxicity >= 0.5").count() == 0


def test_long_quotes_and_questions_with_words_put_in(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefghijklmnop", k=7))
    essay, question = [word() for _ in range(300)], [word() for _ in range(48)]
    changed = [*question[:16], word(), *question[16:32], word(), *question[32:]]
    texts = [essay[100:170], essay[100:140], changed, [word() for _ in range(400)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(essay)), (8, " ".join(question))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.windows for r in find_leaks(docs, items).collect()}
    assert found == {(0, 7): 63, (2, 8): 27}
