"""Words one edit apart against a comparison of all pairs, on small made-up vocabularies."""

import random

import pytest

from orderweave.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, ratio):
    out = {}
    for word, n in words.items():
        others = sorted((-m, other) for other, m in words.items() if near(word, other))
        form = others[0] if others and -others[0][0] >= ratio * n else None
        out[word] = [form and form[1], n, len(others), form and -form[0]]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.append(root)
    return out


@pytest.mark.parametrize(("box", "leaf", "sample"), [(4096, 24, 200_000), (10, 3, 40), (7, 1, 200_000)])
def test_same_near_words_as_all_pairs(spark, monkeypatch, box, leaf, sample):
    for name, value in {"BOX_WORDS": box, "LEAF_WORDS": leaf, "SAMPLE": sample}.items():
        monkeypatch.setattr(spelling, name, value)
    rnd = random.Random(3)
    words = {}
    for _ in range(40):
        word = "".join(rnd.choices("abcdeé", k=rnd.randrange(3, 9)))
        for _ in range(8):
            words[word] = 5 ** rnd.randrange(1, 7)
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "bc", "é", "ÿ"]) + word[at + rnd.randrange(2) :]
            word = word or "x"
    words |= {"listen": 7, "silent": 7, "tinsel": 7, "a" * 3000: 9, "a" * 3001: 90, "𝔞bc": 5, "𝔞bd": 50}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in got} == expected(words, spelling.RATIO)
    assert len(got) == len(words)


def test_words_are_counted_over_whole_texts(spark):
    long = "filler " * 20000 + "Ending"
    rows = [(1, "Straße STRASSE Àb", "clash"), (2, None, None), (3, "", None), (4, long, None), (4, long, None), (None, "ending", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word string")
    runs = spelling.word_runs(docs)
    counts = {r.word: r.n for r in spelling.count_words(runs, 2, 1).collect()}
    assert counts == {"straße": 1, "strasse": 1, "Àb": 1, "filler": 40000, "ending": 3}
    assert {r.word for r in spelling.count_words(runs, 6, 3).collect()} == {"filler", "ending"}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
    odd = spark.createDataFrame([(None, 3), ("", 4)], "word string, n bigint")
    assert {(r.word, r.n_near) for r in spelling.spelling_variants(odd).collect()} == {(None, 0), ("", 0)}
