"""Random keys among ordinary words, and texts with very many matches."""

import random
import re

from orderweave.llm.common import MATCH_BLOCK, matches_with_positions
from orderweave.llm.secrets import find_secrets

# alphabets and lengths of keys made up for the test
KEYS = {
    "upper-case hex": ("0123456789ABCDEF", 40),
    "base 32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32),
    "base 62": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 40),
}


def test_a_few_keys_of_any_alphabet_are_found_among_many_words(spark):
    rnd = random.Random(6)
    syllables = [a + b for a in "bdfglmnprst" for b in "aeiou"]
    words = ["".join(rnd.choices(syllables[:30], k=3)) for _ in range(300)]
    rows = []
    for i in range(2000):
        joined = rnd.choice("-_/").join(rnd.choices(words, k=5))  # long like a key, but made of words
        rows.append((i, f"{' '.join(rnd.choices(words, k=20))} {joined} {''.join(rnd.choices(words, k=4)).upper()}"))
    at = {}
    for kind, (alphabet, length) in KEYS.items():
        for _ in range(10):
            at[len(rows)] = kind
            rows.append((len(rows), f"look at {''.join(rnd.choices(alphabet, k=length))} here"))
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).filter("size(secrets) > 0")
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    for kind in KEYS:
        assert sum(at.get(i) == kind for i in ids) >= 9, kind
    assert len(ids - at.keys()) <= 2


def test_positions_of_very_many_matches(spark):
    texts = ["é ab" * n + "c" for n in (0, 1, MATCH_BLOCK, MATCH_BLOCK + 1, 20_000)] + [None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = df.select("i", matches_with_positions(df.text, "a(b)", 1).alias("m")).orderBy("i").collect()
    for row, text in zip(got, texts):
        want = [(m.start(), m.end(), "ab", "b") for m in re.finditer("ab", text or "")]
        assert [tuple(m) for m in row.m] == want


def test_an_empty_table_holds_no_secrets(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
