"""More ways to write persons and phone numbers; all are made up for the test."""

import re

from pyspark.sql import functions as F

from orderweave.llm.surrogates import ANY, GIVEN_NAMES, PATTERNS, has_personal_data, places_of, replace_personal_data


def test_titles_and_phone_numbers_without_separators(spark):
    text = "Dr. Rossi; +14155550123; 06 12 34 56 78"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    person, joined, pairs = replace_personal_data(docs, "key").first().text.split("; ")
    assert re.fullmatch(r"Dr\. \w+", person) and re.fullmatch(r"\+\d{11}", joined) and re.fullmatch(r"\d\d( \d\d){4}", pairs)
    assert not {person, joined, pairs} & set(text.split("; "))


def test_no_given_name_stands_for_itself(spark):
    names = [name for given in GIVEN_NAMES.values() for name in given]
    docs = spark.createDataFrame([(i, f"{name} Smith" if name.isascii() else f"{name} Иванов") for i, name in enumerate(names)], "doc_id int, text string")
    got = {r.doc_id: r.text.split()[0] for r in replace_personal_data(docs, "change this key for each release").collect()}
    assert all(got[i] != name for i, name in enumerate(names)) and len(set(got.values())) == len(names)


def test_every_kind_alone_marks_a_text(spark):
    """Texts are searched for one kind after the other; all persons, numbers and addresses are made up for the test."""
    marked = [
        "to a.b+c@mail.example.com", "x@@y@z.org", "4000 1234 5678 9010", "10.0.0.1", "(626) 555-5759", "+14155550123",
        "06 12 34 56 78", "Dr Rossi", "Señora Pérez", "Anna-Anna Smith", "\nИван Петров", "1@ Anna Smith",
    ]
    plain = ["", "@", "a@b", "mail at x.org", "1.2.3", "1.2.3.4.5", "12345 678", "dr Rossi", "McAnna Smith", "Anna", "ИИван Петров", None]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*marked, *plain])], "doc_id int, text string")
    both = docs.select("doc_id", has_personal_data(F.col("text")).alias("has"), F.coalesce(F.col("text").rlike(ANY), F.lit(False)).alias("any"))
    assert {r.doc_id for r in both.filter("has").collect()} == {r.doc_id for r in both.filter("any").collect()} == set(range(len(marked)))
    replaced = replace_personal_data(docs, "key")
    rows = {r.doc_id: r for r in replaced.collect()}
    assert len(rows) == len(marked) + len(plain) and all(rows[i].replaced > 0 for i in range(len(marked)))
    assert [rows[i + len(marked)].text for i in range(len(plain))] == plain
    plan = re.sub(r"#\d+", "", replaced._jdf.queryExecution().optimizedPlan().toString())
    assert f"RLIKE(text, {PATTERNS['person']}" in plan and f"RLIKE(text, {ANY}" not in plan


def test_a_text_is_digested_once_for_all_its_places(spark):
    """All numbers are made up for the test."""
    docs = spark.createDataFrame([(1, "10.0.0.1 10.0.0.2"), (2, "10.0.0.1 10.0.0.2"), (3, ""), (4, None)], "doc_id int, text string")
    places = places_of(docs)
    plan = places._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate posexplode") < plan.index("md5(")  # the steps of a plan run from below
    assert sorted((r.place, r.value) for r in places.collect()) == [(0, "10.0.0.1"), (1, "10.0.0.2")]
