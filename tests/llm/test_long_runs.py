"""Very long runs of one kind of character pass through the jobs that look for patterns in text."""

import pytest
from pyspark.sql import functions as F

from orderweave.llm.decontamination import find_leaks, template_words
from orderweave.llm.secrets import KNOWN
from orderweave.llm.surrogates import ANY

N = 1_000_000
RUNS = {
    "dashes": "-" * N,
    "spaces": " " * N,
    "numbers": ",".join(["17"] * (N // 3)),
    "dotted": "a@" + "b." * (N // 2),
    "digits": "7" * N,
    "letters": "Ab" * (N // 2),
}


@pytest.mark.parametrize("name", RUNS)
def test_long_runs(spark, name):
    question = "what is the capital of the country north of Spain today"
    docs = spark.createDataFrame([(1, f"{RUNS[name]} {question}")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, question)], "item_id bigint, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [1]
    for pattern in (ANY, *(known[0] for known in KNOWN.values())):
        assert docs.select(F.size(F.split("text", pattern))).first()[0] >= 1


def test_words_and_numbers_of_a_template(spark):
    text = "1,000.5 apples, ..and 3.Then -- x,y 7, 8,"
    words = spark.range(1).select(template_words(F.lit(text))).first()[0]
    assert words == ["\x01n1,000.5", "apples", "and", "\x01n3", "then", "x", "y", "\x01n7", "\x01n8"]
