"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone and card numbers, IPv4 addresses and names of persons
are replaced by made-up ones.  A surrogate depends on a secret key and the
value alone, so one person stays one person across the corpus.  It keeps what
readers and models rely on: the country code, grouping and length of numbers,
the check digit of cards, and the script and gender of names.

Numbers are permuted by a keyed Feistel network, so different numbers get
different surrogates.  Names and addresses are drawn from an open-ended supply;
where two values draw the same surrogate, all but one draw again, until every
value of the corpus has its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.llm.common import materialize, read_corpus

#: given names by script and gender
GIVEN_NAMES = {
    ("latin", "f"): "Anna Maria Laura Julia Emma Sophie Clara Lucia Elena Sarah Alice Emily Nora Marie Carmen Greta".split(),
    ("latin", "m"): "John Peter Paul Thomas Michael David Daniel Martin Lucas Carlos James Robert Pierre Hans Felix Oscar".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Алексей Сергей Дмитрий Андрей Николай Михаил".split(),
}
#: forms of address by gender
TITLES = {"any": ("Dr", "Prof"), "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"), "m": ("Mr", "Herr", "Monsieur", "Señor", "Господин")}
SYLLABLES = {
    "latin": "ba den for gal hart kin lan mor nel ost per rin sal tor ver win".split(),
    "cyrillic": "бе гор дан жил зор кам лев мир нов пет род сав тих фад чер шум".split(),
}

_NAME = r"\p{Lu}[\p{L}'-]+"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
#: all but the first begin with a look at one character, which rules out most places of a text at once
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "card": r"(?=\d)(?<![\d+])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": (
        r"(?=[+(\d])(?<![\d+])(?:\+\d{8,15}|0\d(?:[ .]\d\d){4}|"
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4})(?!\d)"
    ),
    "person": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLE})\.?\x20{_NAME}(?:\x20{_NAME})?|(?:{_GIVEN})\x20{_NAME})",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


def has_personal_data(text: Column) -> Column:
    """Whether ``ANY`` matches somewhere in ``text``; false for null.

    Separate searches take a fraction of the time of one for all, and the
    slowest, for e-mail addresses, is left out without an @.  Cards, addresses
    and phones begin alike, so one search finds them.
    """
    numbers = "|".join(PATTERNS[name] for name in ("card", "ip", "phone"))
    email = text.contains("@") & text.rlike(PATTERNS["email"])
    return F.coalesce(email | text.rlike(rf"(?=[+(\d])(?:{numbers})") | text.rlike(PATTERNS["person"]), F.lit(False))


def entity_kind(value: Column) -> Column:
    kind = F.when(value.contains("@"), "email")
    for name in ("card", "ip", "phone"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("person")


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _number(*parts: Column | str | int) -> Column:
    """A keyed 63-bit number."""
    return F.shiftrightunsigned(F.xxhash64(*(p if isinstance(p, Column) else F.lit(p) for p in parts)), 1)


def _permuted(digits: Column, salt: list[Column]) -> Column:
    """A string of 2 to 18 digits as another of its length; for one salt no two strings give the same."""
    size = F.length(digits)
    low = F.floor(size / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), size - low), F.substring(digits, size - low + 1, low)
    state = F.struct(left.try_cast("long").alias("a"), right.try_cast("long").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        a = (s["a"] + _number(s["b"], i, *salt) % F.pow(F.lit(10), size - low).cast("long")) % F.pow(F.lit(10), size - low).cast("long")
        b = (s["b"] + _number(a, i, *salt) % F.pow(F.lit(10), low).cast("long")) % F.pow(F.lit(10), low).cast("long")
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(3)), state, turn,
        lambda s: F.concat(F.lpad(s["a"].cast("string"), size - low, F.lit("0")), F.lpad(s["b"].cast("string"), low, F.lit("0"))),
    )


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` one by one."""

    def fill(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(_characters(value), fill), "")


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit for a string of 15 digits."""
    doubled = F.transform(_characters(digits), lambda c, i: c.try_cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return ((10 - total % 10) % 10).cast("string")


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """What replaces ``value``; each attempt gives another one."""
    salt = [F.lit(key), F.lit(attempt)]
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substring(digits, F.lit(2), F.lit(14))
    moved = F.concat(F.substring(digits, 1, 1), _permuted(body, salt))
    valid = F.substring(digits, 16, 1) == _check_digit(F.substring(digits, 1, 15))
    card = F.when(valid, F.concat(moved, _check_digit(moved))).otherwise(F.concat(F.substring(digits, 1, 1), _permuted(F.substring(digits, 2, 15), salt)))
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    phone = F.concat(country, _refill(rest, _permuted(F.regexp_replace(rest, r"\D", ""), salt)))

    octets = F.split(value, r"\.")
    state = F.struct(
        (F.get(octets, 0).try_cast("long") * 256 + F.get(octets, 1).try_cast("long")).alias("a"),
        (F.get(octets, 2).try_cast("long") * 256 + F.get(octets, 3).try_cast("long")).alias("b"),
    )

    def turn(s: Column, i: Column) -> Column:
        a = s["a"].bitwiseXOR(_number(s["b"], i, *salt) % 65536)
        return F.struct(a.alias("a"), s["b"].bitwiseXOR(_number(a, i, *salt) % 65536).alias("b"))

    def dotted(s: Column) -> Column:
        parts = F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256
        return F.concat_ws(".", *(p.cast("string") for p in parts))

    ip = F.aggregate(F.sequence(F.lit(1), F.lit(3)), state, turn, dotted)

    local, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.lower(F.split_part(value, F.lit("@"), F.lit(2)))
    letters = "abcdefghijklmnopqrstuvwxyz"

    def redraw(c: Column, i: Column) -> Column:
        number = _number(F.lower(value), i, *salt)
        letter = F.substring(F.lit(letters), (number % 26 + 1).cast("int"), F.lit(1))
        return F.when(c.rlike("[0-9]"), (number % 10).cast("string")).when(c.rlike("[A-Za-z]"), letter).otherwise(c)

    replaced = F.transform(F.concat(_characters(local), F.array_repeat(F.lit("0"), 3 * attempt)), redraw)
    email = F.concat(F.array_join(replaced, ""), F.lit("@"), F.substring(F.sha2(F.concat(F.lit(key), domain), 256), 1, 10), F.lit(".example"))

    def pick(words: list[str], *more: Column | int) -> Column:
        return F.get(F.array(*map(F.lit, words)), (_number(value, *more, *salt) % len(words)).cast("int"))

    def name(script: str) -> Column:
        def given(gender: str) -> Column:
            return F.concat_ws("-", *(pick(GIVEN_NAMES[script, gender], -1 - n) for n in range(1 + attempt)))

        surname = F.initcap(F.concat(*(pick(SYLLABLES[script], n) for n in range(3 + attempt))))
        return F.when(kind == "given f", given("f")).when(kind == "given m", given("m")).otherwise(surname)

    name = F.when(value.rlike(r"\p{IsCyrillic}$"), name("cyrillic")).otherwise(name("latin"))
    return (
        F.when(kind == "email", email).when(kind == "card", _refill(value, card)).when(kind == "ip", ip).when(kind == "phone", phone).otherwise(name)
    )


def assign_surrogates(values: DataFrame, key: str, most_attempts: int = 40) -> DataFrame:
    """(value, kind, surrogate) for distinct ``values`` (value, kind), no surrogate given twice.

    Where several values drew the same surrogate the smallest value keeps it.  A
    value that drew itself draws again.
    """
    entity, itself = F.struct("value", "kind"), F.col("value") == F.col("surrogate")
    given = materialize(values.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, 0)), "surrogates")
    for attempt in range(1, most_attempts):
        drawn = given.groupBy("surrogate").agg(
            F.min(F.when(~itself, entity)).alias("winner"), F.count("*").alias("n"), F.max(itself).alias("itself")
        )
        shared = drawn.filter("n > 1 or itself")
        shared = materialize(shared.select(F.col("surrogate").alias("drawn"), "winner"), "shared")
        if shared.isEmpty():
            return given
        again = given.join(shared, F.col("surrogate") == F.col("drawn"), "left")
        lost = F.col("drawn").isNotNull() & ~entity.eqNullSafe(F.col("winner"))
        fresh = F.when(lost, surrogate(F.col("kind"), F.col("value"), key, attempt)).otherwise(F.col("surrogate"))
        given = materialize(again.select("value", "kind", fresh.alias("surrogate")), "surrogates")
    raise RuntimeError(f"surrogates still collide after {most_attempts} attempts")


def surrogates_of_mentions(mentions: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct ``mentions`` (value, kind).

    Addresses count as equal in any case.  Given name and surname have a
    surrogate each, so a person keeps both with and without a title or the
    given name.
    """
    kind = F.col("kind")
    title = F.when(kind == "person", F.regexp_extract("value", rf"^(?:{_TITLE})\.?\x20", 0)).otherwise("")
    names = F.split(F.initcap(F.substring(F.col("value"), F.length(title) + 1, F.length("value"))), " ")
    known = {g: [n for (_, gender), given in GIVEN_NAMES.items() if gender == g for n in given] for g in "fm"}
    by_title = F.when(F.regexp_replace(title, r"\W", "").isin(*TITLES["f"]), "given f").otherwise("given m")

    def name_part(name: Column, at: Column) -> Column:
        given = F.when(name.isin(*known["f"]), "given f").when(name.isin(*known["m"]), "given m").otherwise(by_title)
        return F.struct(F.when(at < F.size(names) - 1, given).otherwise("surname").alias("kind"), name.alias("value"))

    whole = F.struct(kind, F.when(kind == "email", F.lower("value")).otherwise(F.col("value")).alias("value"))
    parts = F.when(kind == "person", F.transform(names, name_part)).otherwise(F.array(whole))
    parted = materialize(
        mentions.select(F.col("value").alias("mention"), title.alias("title"), F.posexplode(parts).alias("at", "part")).select(
            "mention", "title", "at", "part.*"
        ),
        "mentions",
    )
    entities = parted.select("value", "kind").distinct()
    # a surrogate takes long for its few bytes, so the work is dealt out by number, not by size
    entities = entities.repartition(1 + entities.count() // 5000, "value")
    drawn = parted.join(assign_surrogates(entities, key), ["value", "kind"]).groupBy("mention", "title").agg(
        F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("parts")
    )
    return drawn.select(F.col("mention").alias("value"), F.concat("title", F.array_join("parts.surrogate", " ")).alias("surrogate"))


def places_of(docs: DataFrame) -> DataFrame:
    """(digest, place, value) for every place with personal data in the distinct texts of ``docs``."""
    found = F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("place", "value")
    # the digest comes first, or it would be worked out anew for every place of a text
    return docs.select(F.md5("text").alias("digest"), "text").select("digest", found).distinct()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and a column ``replaced``: how many places were.

    Null texts stay null.  Equal texts are worked out once; texts without
    personal data are never moved.
    """
    has = has_personal_data(F.col("text"))
    plain = docs.filter(~has).withColumn("replaced", F.lit(0))
    digest = F.md5("text")
    places = materialize(places_of(docs.filter(has)), "places")
    values = places.select("value").distinct().withColumn("kind", entity_kind(F.col("value")))
    given = surrogates_of_mentions(values, key)
    filled = places.join(given, "value").groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("surrogates")
    )
    filled = materialize(filled, "filled")
    rows = docs.filter(has).withColumn("text_digest", digest).join(filled, F.col("text_digest") == F.col("digest"))
    between = F.split("text", ANY, -1)
    pieces = F.zip_with(between, "surrogates.surrogate", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.array_join(pieces, "")
    columns = [changed.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "replaced"]
    return plain.select(*(c for c in docs.columns if c != "replaced"), "replaced").union(
        rows.select(*columns, F.size("surrogates").alias("replaced"))
    )


def surrogate_documents(spark: SparkSession, folder: str, key: str = "change this key for each release") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_corpus(spark, folder, "documents"), key).select("doc_id", "text", "replaced")
