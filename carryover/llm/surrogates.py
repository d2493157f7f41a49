"""Surrogates for personal data: every entity gets a stand-in of its own kind and format.

A stand-in depends on a secret key and the entity alone, so one entity reads the same wherever it
stands, also when it is written differently.  Stand-ins that two entities would share, or that are
real entities of the corpus, are drawn again until all are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.common import bind, stored

# Forms of address, by the gender they tell.
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Господин", "Κύριος")
# Family names that are ordinary words too; alone, without a form of address, they may mean something else.
ORDINARY = (
    "April", "August", "Banks", "Bell", "Best", "Black", "Brown", "Bush", "Church", "Day", "East", "Field", "Friday", "Grant",
    "Green", "Grey", "Hill", "June", "King", "Long", "Love", "March", "Mark", "May", "Monday", "Moon", "North", "Page", "Park",
    "Price", "Rich", "Rivers", "Rose", "Short", "South", "Spring", "Stone", "Strong", "Summer", "Sunday", "West", "White",
    "Will", "Winter", "Wise", "Woods", "Young",
)
# Syllables of invented family names, and given names by gender, per script.
SYLLABLES = {
    "latin": ("ba", "den", "for", "gal", "han", "kel", "lo", "mar", "nor", "pe", "ros", "sten", "tol", "ver", "win", "zan"),
    "cyrillic": ("ба", "ве", "гор", "дан", "ер", "зол", "ка", "лен", "мир", "нов", "пет", "ром", "сер", "тур", "фил", "яр"),
    "greek": ("αλ", "βα", "γερ", "δη", "θεο", "κα", "λα", "μαν", "νικ", "πα", "ρου", "σα", "τσι", "φω", "χρι", "ψα"),
}
GIVEN = {
    "latin": {"f": ("Anna", "Clara", "Elena", "Julia"), "m": ("Adam", "Daniel", "Martin", "Simon")},
    "cyrillic": {"f": ("Анна", "Вера", "Ирина", "Ольга"), "m": ("Антон", "Борис", "Иван", "Павел")},
    "greek": {"f": ("Άννα", "Ελένη", "Μαρία", "Σοφία"), "m": ("Άρης", "Ηλίας", "Νίκος", "Πέτρος")},
}

_TITLE = "|".join(FEMALE + MALE)
# What is personal, by form.
PATTERNS = (
    # e-mail address
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    # IP address
    r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\d)",
    # phone number
    r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\p{N})",
    # card number (only with a valid check digit) or social security number
    r"(?<![\p{L}\p{N}.-])(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\p{L}\p{N}]|-\d)",
    # secret in hexadecimal digits
    r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])",
    # form of address and name
    rf"(?<!\p{{L}})(?:{_TITLE})\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}}",
)
ENTITY = "|".join(PATTERNS)
# Every find has one of these; most texts have none and need no closer look.
HINT = rf"[@\d]|(?:{_TITLE})\.? \p{{Lu}}|[a-fA-F]{{32}}"
_CARD = 14  # digits of a card number, at least
_ATTEMPTS = 50
_FORM_OF_ADDRESS = rf"^(?:{_TITLE})\.? "
_FAMILY_NAME = r"[^ ]+$"


def _kind(entity: Column) -> Column:
    """The kind of a find, by its form alone; what may surround it was checked when it was found."""
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^(?:{'|'.join(FEMALE)})\.? "), "woman")
            .when(entity.rlike(r"^\p{L}+\.? "), "man")
            .when(entity.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address").when(entity.rlike(r"^[+(]|^\d{3}-\d{3}-\d{4}$"), "phone")
            .when(F.length(entity) >= 32, "secret").otherwise("number"))


def _canonical(entity: Column, kind: Column) -> Column:
    """One spelling for all ways to write an entity."""
    return (F.when(kind.isin("phone", "number"), F.regexp_replace(entity, r"\D", ""))
            .when(kind.isin("woman", "man"), F.regexp_replace(entity, _FORM_OF_ADDRESS, "")).otherwise(F.lower(entity)))


def _further_mentions(persons: Column) -> Column:
    """What finds the full and family names of ``persons`` without a form of address, to follow ``ENTITY``."""
    names = F.flatten(F.transform(persons, lambda p: F.array(p["value"], F.regexp_extract(p["value"], _FAMILY_NAME, 0))))
    names = F.filter(names, lambda n: ~n.isin(*ORDINARY))
    longest_first = F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|")
    return F.when(longest_first == "", "").otherwise(F.concat(F.lit(r"|(?<!\p{L})(?:"), longest_first, F.lit(r")(?!\p{L})")))


def _person(entity: Column, persons: Column) -> Column:
    """Who of the text's ``persons`` is meant, by full or family name; null for other finds."""
    titled = entity.rlike(_FORM_OF_ADDRESS)
    name = F.regexp_replace(entity, _FORM_OF_ADDRESS, "")
    meant = F.filter(persons, lambda p: ((p["value"] == name) | p["value"].endswith(F.concat(F.lit(" "), name)))
                     & (~titled | (p["kind"] == _kind(entity))))
    return bind(meant, lambda m: F.coalesce(F.get(F.filter(m, lambda p: p["value"] != name), F.lit(0)), F.get(m, F.lit(0))))


def _pick(items: tuple[str, ...], number: Column) -> Column:
    return F.array(*map(F.lit, items))[F.pmod(number, F.lit(len(items))).cast("int")]


def _with_check_digit(number: Column) -> Column:
    """A card number with its last digit set to the check digit of the others."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    total = F.aggregate(F.transform(F.reverse(F.split(body, "")), lambda d, i: bind(
        d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda x: F.when(x > 9, x - 9).otherwise(x))), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def _stand_in(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The entity's stand-in in canonical spelling, of the same kind, length and script."""
    seed = F.concat_ws("\0", F.lit(key), kind, value, F.lit(str(attempt)))

    def number(i: int) -> Column:  # 60 bits
        return F.conv(F.substring(F.sha2(F.concat(seed, F.lit(f"\0{i}")), 256), 1, 15), 16, 10).cast("long")

    blocks = F.sequence(F.lit(0), F.floor(F.length(value) / 128).cast("int"))  # of 128 hexadecimal digits
    stream = F.array_join(F.transform(blocks, lambda i: F.sha2(F.concat(seed, F.lit("\0"), i.cast("string")), 512)), "")
    digits = F.translate(F.substring(F.sha2(seed, 512), 1, 64), "abcdef", "012345")
    # A phone keeps its country's digits, a card its first one; a card's last digit is its check digit.
    lead = F.when(kind == "phone", F.greatest(F.length(value) - 10, F.lit(0))).otherwise(F.when(F.length(value) >= _CARD, 1).otherwise(0))
    drawn = F.concat(F.substring(value, F.lit(1), lead), F.substring(digits, F.lit(1), F.length(value) - lead))

    number_ = F.when((kind == "number") & (F.length(value) >= _CARD), bind(drawn, _with_check_digit)).otherwise(drawn)
    letters = F.translate(F.substring(stream, 1, 12), "0123456789abcdef", "bcdfghklmnprstvz")
    email = F.concat(F.substring(letters, 1, 6), F.lit("."), F.substring(letters, 7, 6), F.lit("@example.com"))
    octets = F.concat_ws(".", *[(F.pmod(number(i), F.lit(223)) + 1).cast("string") for i in range(4)])

    def name(script: str) -> Column:
        family = F.initcap(F.concat(*[_pick(SYLLABLES[script], F.shiftright(number(0), 4 * i)) for i in range(2 + min(attempt, 8))]))
        given = F.when(kind == "woman", _pick(GIVEN[script]["f"], number(1))).otherwise(_pick(GIVEN[script]["m"], number(1)))
        return F.when(value.rlike("[ -]"), F.concat_ws(" ", given, family)).otherwise(family)

    names = (F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(value.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin")))
    return (F.when(kind == "email", email).when(kind == "address", octets).when(kind.isin("woman", "man"), names)
            .when(kind == "secret", F.substring(stream, F.lit(1), F.length(value))).otherwise(number_))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct ``entities (kind, value)``.

    No two entities of a kind share a surrogate, and none is an entity itself.  The smallest entity
    keeps a shared one; the others draw again.  Where a short format has too few free stand-ins, the last
    entities get a mark such as [phone 0f3a...] instead.
    """
    entities = stored(entities, "entities")
    real = entities.select("kind", F.col("value").alias("surrogate"))
    left, done = entities, []
    for attempt in range(_ATTEMPTS):
        drawn = stored(left.withColumn("surrogate", _stand_in(F.col("kind"), F.col("value"), key, attempt)), "drawn")
        taken = reduce(DataFrame.union, [d.select("kind", "surrogate") for d in done], real)
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        settled = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        done.append(stored(settled, "settled"))
        left = stored(left.join(done[-1], ["kind", "value"], "left_anti"), "left")
        if left.isEmpty():
            break
    code = F.sha2(F.concat_ws("\0", F.lit(key), "kind", "value"), 256)
    marked = left.select("kind", "value", F.concat(F.lit("["), "kind", F.lit(" "), code, F.lit("]")).alias("surrogate"))
    return reduce(DataFrame.union, done, marked)


def _rendered(entity: Column, kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the format the entity was written in."""
    def digit(character: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"\D", ""))
        return F.when(character.rlike(r"\d"), F.substring(surrogate, before + 1, F.lit(1))).otherwise(character)

    family_alone = value.contains(" ") & ~F.regexp_replace(entity, _FORM_OF_ADDRESS, "").contains(" ")
    name = F.when(family_alone, F.regexp_extract(surrogate, _FAMILY_NAME, 0)).otherwise(surrogate)
    return (F.when(surrogate.startswith("["), surrogate).when(kind.isin("phone", "number"), F.array_join(F.transform(F.split(entity, ""), digit), ""))
            .when(kind.isin("woman", "man"), F.concat(F.regexp_extract(entity, _FORM_OF_ADDRESS, 0), name))
            .when((entity == F.upper(entity)) & (entity != F.lower(entity)), F.upper(surrogate)).otherwise(surrogate))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced``; all rows and columns are kept.

    Finds e-mail and IP addresses, phone, card and social security numbers, long hexadecimal
    secrets, and names after a form of address.  Further mentions of such a name in the same text, in
    full or by family name, get the same person's surrogate, unless the family name alone is an ordinary
    word.  Long numbers without a valid check digit stay.  Texts without any find, null and empty ones pass
    unchanged, and only texts with some are shuffled.  A column of ``docs`` named n_replaced is replaced.
    """
    docs = docs.drop("n_replaced")
    personal = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    clean = docs.where(~personal).withColumn("n_replaced", F.lit(0))
    found = docs.where(personal).withColumn("_row", F.xxhash64("doc_id", "text"))
    titled = F.regexp_extract_all("text", F.lit(PATTERNS[-1]), F.lit(0))
    persons = F.transform(titled, lambda e: F.struct(_kind(e).alias("kind"), F.regexp_replace(e, _FORM_OF_ADDRESS, "").alias("value")))
    named = found.select("_row", "text", persons.alias("persons")).withColumn("names", _further_mentions(F.col("persons")))
    finds = F.regexp_extract_all("text", F.concat(F.lit(ENTITY), F.col("names")), F.lit(0))
    places = (named.select("_row", "names", "persons", F.posexplode(finds).alias("at", "entity")).distinct()
              .withColumn("person", _person(F.col("entity"), F.col("persons")))
              .withColumn("kind", F.coalesce("person.kind", _kind(F.col("entity"))))
              .withColumn("value", F.coalesce("person.value", _canonical(F.col("entity"), F.col("kind")))).drop("persons", "person"))
    places = stored(places, "places")
    is_entity = (F.col("kind") != "number") | (F.length("value") < _CARD) | (_with_check_digit(F.col("value")) == F.col("value"))
    assigned = assign_surrogates(places.where(is_entity).select("kind", "value").distinct(), key)
    new = F.when(F.col("surrogate").isNull(), F.col("entity")).otherwise(
        _rendered(F.col("entity"), F.col("kind"), F.col("value"), F.col("surrogate")))
    by_row = (places.join(assigned, ["kind", "value"], "left")
              .select("_row", "names", F.struct("at", new.alias("to"), F.col("surrogate").isNotNull().alias("changed")).alias("new"))
              .groupBy("_row").agg(F.sort_array(F.collect_list("new")).alias("_new"), F.first("names").alias("_names")))
    gaps = F.split("text", F.concat(F.lit(ENTITY), F.col("_names")))
    text = bind(F.col("_new"), lambda new: F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i)["to"], F.lit("")))), ""))
    replaced = found.join(by_row, "_row").select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                                                 F.size(F.filter("_new", lambda x: x["changed"])).alias("n_replaced"))
    return clean.unionByName(replaced)
