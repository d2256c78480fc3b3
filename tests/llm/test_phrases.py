"""Phrases against plain counting in memory, and filters against exact round trips."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderweave.llm import phrases


def plain(rows, least, top):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    f, n = {}, Counter()
    for lang, text in rows:
        counts = f.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = {}
    for lang, counts in f.items():
        long = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in long.items():
            score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            inside = (b for q, b in long.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= 80 * a for b in inside):
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, n[lang], -score)
    return out


@pytest.mark.parametrize(("block", "merge"), [(1 << 20, 1 << 21), (50, 200)])
def test_same_phrases_as_plain_counting(spark, monkeypatch, block, merge):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "RANGE_PHRASES", merge)
    rnd = random.Random(11)
    words = ["The", "new", "York", "times", "Élan", "élan", "\x01odd", "𝔞", "of", "a"]
    rows = []
    for i in range(300):
        text = "".join(rnd.choice(words[: 4 + i % 7]) + rnd.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rnd.randrange(40)))
        rows.append((rnd.choice(["en", "en", "en", "de", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("fr", "."), ("en", "new York " * 3000), ("en", "x"), ("en", "x")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, text string, phrase string")
    got = {(r.lang, r["rank"]): tuple(r)[2:] for r in phrases.collocations(docs, 5, 12).collect()}
    assert got == plain(rows, 5, 12)
    assert len(got) > 20


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("width", [33, 40, 62])
def test_filters_lose_nothing(width):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(0, 1 << width, 5000, dtype=np.uint64) for _ in range(2))
    high, low = phrases.permute(left, right, width)
    back = phrases.restore(high, low, width)
    assert (back[0] == left).all()
    assert (back[1] == right).all()

    high, low, counts = phrases.counted(np.concatenate([high, high[:700]]), np.concatenate([low, low[:700]]))
    assert counts.sum() == 5700
    counts[::50] += 1000
    for start in range(4):
        part = high >> np.uint64(62) == start
        stored = phrases.pack_filter(high[part], low[part], counts[part], width, 2)
        for a, b in zip(phrases.unpack_filter(stored, width, 2, start), (high[part], low[part], counts[part]), strict=True):
            assert (a == b).all()


def test_keys_that_agree_in_64_bits_stay_apart():
    high, low = np.array([7, 7, 7, 3], np.uint64), np.array([1, 2, 1, 9], np.uint64)
    high, low, counts = phrases.counted(high, low)
    assert list(zip(high.tolist(), low.tolist(), counts.tolist(), strict=True)) == [(3, 9, 1), (7, 1, 2), (7, 2, 1)]
