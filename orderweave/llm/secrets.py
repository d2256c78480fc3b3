"""Credentials in text: known forms, and strings too random to be words.

Known forms are found by pattern.  What no pattern names is found by its
randomness: a long run of key characters is given the smallest alphabet that
holds it, and three tests look at its symbols in that alphabet.

* The chi-squared statistic of the symbol counts tells random strings from
  words, numbers and paths, which repeat their favourite symbols.  Its value
  is turned into the chance that an ordinary string of that length and
  alphabet is so even.
* A runs test (symbols above and below the middle of the alphabet) and the
  correlation of neighbouring symbols sort out strings that are even but
  patterned, such as alphabets and counters.

Short strings give weak evidence and there are many of them, so the limit on
that chance is set per alphabet and length class by the Benjamini-Hochberg
rule: at most ``false_share`` of the strings reported in a class should be
ordinary ones.  How many ordinary strings a class holds is measured on the
corpus.  Hardly any word fits a small alphabet such as upper-case hex, so a few
keys there are reported on evidence that would be too weak among many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderweave.llm.common import matches_with_positions, materialize, read_corpus, using

#: pattern, group that holds the secret, and its least length, by kind in the order of the report
KNOWN = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: encodings from the smallest alphabet up, with the chance that two symbols of an ordinary string are equal
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef", 0.12),
    ("^[0-9A-F]+$", "0123456789ABCDEF", 0.12),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.075),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.07),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0.065),
    (".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.065),
)
PATTERNED = 3.29  # two-sided 0.1 % point of the normal distribution
STEPS = 8  # histogram steps per power of ten
ORDINARY_FROM = 10 ** (-2 / STEPS)  # random strings hardly ever have a greater chance


def _normal_tail(z: Column) -> Column:
    """Chance of a standard normal value below ``z`` (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def _symbol_tests(places: Column, size: int, repeats: float) -> Column:
    """The chance for one string, given the places of its symbols in an alphabet of ``size``."""

    def measure(v: Column) -> Column:
        x, n, mean, high = v["x"], v["n"], v["mean"], v["high"]
        counts = F.transform(F.array_distinct(x), lambda s: F.size(F.filter(x, lambda y: y == s)))
        chi = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) * size / n - n
        drift = (n - 1) * (size * repeats - 1)
        even = (chi - (size - 1) - drift) / F.sqrt(2.0 * (size - 1) + 4 * drift)
        pairs = F.arrays_zip(F.slice(x, 1, n - 1).alias("a"), F.slice(x, 2, n - 1).alias("b"))
        changes = F.filter(pairs, lambda p: (p["a"] * 2 >= size) != (p["b"] * 2 >= size))
        product = 2.0 * high * (n - high)
        runs = F.try_divide(F.size(changes) - product / n, F.sqrt(product * (product - n) / (n * n * (n - 1.0))))
        spread = F.aggregate(x, F.lit(0.0), lambda a, s: a + (s - mean) * (s - mean))
        together = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean))
        serial = F.try_divide(together, spread) * F.sqrt(n.cast("double"))
        patterned = F.coalesce((F.abs(runs) > PATTERNED) | (F.abs(serial) > PATTERNED), F.lit(True))
        return F.when(patterned, 1.0).otherwise(_normal_tail(even))

    def basics(x: Column) -> Column:
        mean = F.aggregate(x, F.lit(0.0), lambda a, s: a + s) / F.size(x)
        high = F.size(F.filter(x, lambda s: s * 2 >= size))
        return F.struct(x.alias("x"), F.size(x).alias("n"), mean.alias("mean"), high.alias("high"))

    return using(places, lambda x: using(basics(x), measure))


def _places(symbols: Column, alphabet: str) -> Column:
    return F.transform(symbols, lambda c: F.instr(F.lit(alphabet), c) - 1)


def ordinary_chance(value: Column) -> Column:
    """Chance that an ordinary string is as even as ``value``; 1 if its symbols are patterned or all digits."""
    symbols = F.filter(F.split(value, ""), lambda c: c != "")
    chance = F.when(value.rlike("^[0-9_/+-]*$"), 1.0)
    for pattern, alphabet, repeats in ENCODINGS:
        chance = chance.when(value.rlike(pattern), _symbol_tests(_places(symbols, alphabet), len(alphabet), repeats))
    return chance


def length_class(length: Column) -> Column:
    return F.floor(F.log2(length.cast("double"))).cast("int")


def alphabet_number(value: Column) -> Column:
    """The place in ENCODINGS of the smallest alphabet that holds ``value``."""
    return F.coalesce(*(F.when(value.rlike(pattern), i) for i, (pattern, _, _) in enumerate(ENCODINGS)))


def chance_limits(candidates: DataFrame, false_share: float) -> dict[tuple[int, int], float]:
    """The greatest chance to report by (alphabet, length class), over all rows (alphabet, length, chance).

    Chances are counted in a histogram with a fixed number of steps, so the
    limits cost one aggregate however many candidates there are.  Ordinary
    strings have every chance equally often; those above ORDINARY_FROM tell how
    many there are, and the Benjamini-Hochberg rule is set against that number.
    """
    step = F.least(F.floor(-F.log10(F.greatest("chance", F.lit(1e-30))) * STEPS), F.lit(30 * STEPS)).cast("int")
    classes = ["alphabet", "class"]
    counts = candidates.groupBy("alphabet", length_class(F.col("length")).alias("class"), step.alias("step")).count()
    whole = Window.partitionBy(*classes)
    high = F.sum(F.when(F.col("step") < 2, F.col("count")).otherwise(0)).over(whole)
    ranked = counts.select(
        *classes,
        F.sum("count").over(whole.orderBy(F.desc("step"))).alias("rank"),
        F.least(F.sum("count").over(whole), (high + 1) / (1 - ORDINARY_FROM)).alias("ordinary"),
        F.pow(F.lit(10.0), -F.col("step") / STEPS).alias("edge"),
    )
    kept = ranked.filter(F.col("edge") * F.col("ordinary") <= false_share * F.col("rank"))
    return {(row[0], row[1]): row[2] for row in kept.groupBy(*classes).agg(F.max("edge")).collect()}


def _span(place: Column, rank: int, kind: str) -> Column:
    return F.struct(
        place["start"].alias("start"), F.lit(rank).alias("rank"), place["end"].alias("end"), F.lit(kind).alias("kind")
    )


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """(doc_id, secrets) per document: an array of (start, rank, end, kind) in order of position.

    Positions are code points, the end is exclusive.  Kinds are those of KNOWN
    and ``random``; a random string that overlaps a known form is not repeated.
    A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))

    def known_form(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        found = F.filter(matches_with_positions(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        return F.transform(found, lambda m: _span(m, rank, kind))

    known = [known_form(rank, kind, *KNOWN[kind]) for rank, kind in enumerate(KNOWN)]
    strings = F.transform(
        matches_with_positions(text, CANDIDATE),
        lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), alphabet_number(m["value"]).alias("alphabet"),
            ordinary_chance(m["value"]).alias("chance"),
        ),
    )
    each = materialize(docs.select("doc_id", F.concat(*known).alias("known"), strings.alias("strings")), "secrets")
    candidates = each.select(F.explode("strings").alias("s")).select(
        "s.alphabet", (F.col("s.end") - F.col("s.start")).alias("length"), "s.chance"
    )
    limits = chance_limits(candidates, false_share)

    def reported(s: Column) -> Column:
        allowed = F.lit(-1.0)
        for (alphabet, length), value in limits.items():
            same = (s["alphabet"] == alphabet) & (length_class(s["end"] - s["start"]) == length)
            allowed = F.when(same, value).otherwise(allowed)
        clash = F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return (s["chance"] <= allowed) & ~clash

    random = F.transform(F.filter("strings", reported), lambda s: _span(s, len(KNOWN), "random"))
    return each.select("doc_id", F.array_sort(F.concat("known", random)).alias("secrets"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their positions, and all positions."""
    found = find_secrets(read_corpus(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KNOWN), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
