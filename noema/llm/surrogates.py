"""Personal data replaced by made-up values of the same kind, alike in every document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noema import session

FEMALE = r"Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Signora|Госпожа"
MALE = r"Mr|Herr|Señor|Sr|Monsieur|Signor|Господин"
_IP = r"(?:\d{1,3}\.){3}\d{1,3}(?!\d)"
_FOURS = r"\d{4}(?:[ -]\d{4}){3}(?!\d)"
# Where a number ends, although digits follow: before an IP address, a card number or an e-mail address.
_GOES_ON = rf"(?![ -](?:{_IP}|\d{{13}}|{_FOURS}|[\p{{L}}\p{{N}}._%+-]++@))"
# A capitalised word without the ending of a possessive.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?!s?(?!\p{L})))++"
_NUMBERS = "|".join((
    rf"(?<![\d.]){_IP}",
    r"\+[17][ .-]?(?:\(\d{3}\)|\d{3})(?:[ .-]?\d){7}(?!\d)",  # always ten digits
    rf"\+\d{{1,3}}[ .-]?\(?\d{{1,4}}\)?(?:{_GOES_ON}[ .-]?\d){{5,10}}(?!\d)",
    r"\(\d{3}\) ?\d{3}[ -]\d{4}(?!\d)",
    r"(?<!\d)\d{13,19}(?!\d)",
    rf"(?<!\d)(?:(?=[2-5]){_FOURS}|{_FOURS}(?![ -]\d{{1,3}}(?![\d.])))",
    rf"(?<!\d)\d(?:{_GOES_ON}[ -]?\d){{12,18}}(?!\d)",
))
_INITIALS = "".join(sorted({title[0] for title in f"{FEMALE}|{MALE}".split("|")}))
# Each alternative starts where no longer run of its characters goes on, so that no text is read twice.
# Numbers and names are only tried at characters that can begin them, which most can't.
PATTERN = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    rf"(?=[\d+(])(?:{_NUMBERS})",
    rf"(?=[{_INITIALS}])(?<![\p{{L}}\p{{N}}])(?:{FEMALE}|{MALE})\.? {_NAME}(?: {_NAME})?",
))
_LATIN = ["bdfgklmnprstvz", "aeiou"]
_CYRILLIC = ["бвгдзклмнпрст", "аеиоу"]


def _parts(found: Column) -> Column:
    """The values inside one match as ``kind, id, raw``; parts of a name, else the match itself.

    The id is what all spellings of a value share. Kind is empty for a title, which stays.
    """
    digits = F.regexp_replace(found, r"\D", "")
    country = F.regexp_extract(found, r"^\+(\d{1,3})(?=\D)", 1)

    def part(kind: str | Column, value: Column, raw: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("id"), raw.alias("raw"))

    words = F.split(found, " ")
    gender = F.when(found.rlike(rf"^(?:{FEMALE})\b"), "f").otherwise("m")
    name = F.transform(words, lambda w, i: part(
        F.when(i == 0, "").when((i == 1) & (F.size(words) == 3), gender).otherwise("surname"), F.initcap(w), w))
    return (
        F.when(found.contains("@"), F.array(part("email", F.lower(found), found)))
        .when(found.rlike(r"^\p{L}"), name)
        .when(found.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), F.array(part("ip", found, found)))
        .when(found.rlike(r"^[+(]"), F.array(part("phone", F.concat(country, F.lit("-"), F.substr(digits, F.length(country) + 1)), found)))
        .otherwise(F.array(part("card", digits, found)))
    )


def _made_up(kind: Column, value: Column, attempt: int, key: str) -> Column:
    """A value of the given kind drawn from a keyed hash; later attempts draw longer names."""
    drawn = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 256)

    def number(i: int | Column, below: int) -> Column:
        at = i * 4 + 1 if isinstance(i, Column) else F.lit(i * 4 + 1)
        return F.conv(F.substr(drawn, at, F.lit(4)), 16, 10).cast("int") % below

    def digits(count: Column) -> Column:
        more = F.sha2(drawn, 256)  # two hexadecimal digits for each decimal one
        return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: (
            F.conv(F.substr(more, i * 2 - 1, F.lit(2)), 16, 10).cast("int") % 10).cast("string")), "")

    def syllables(letters: list[str], count: int) -> Column:
        pick = [F.substr(F.lit(row), number(2 * i + j, len(row)) + 1, F.lit(1)) for i in range(count) for j, row in enumerate(letters)]
        return F.concat(*pick)

    count = min(3 + attempt, 7)
    word = F.initcap(F.when(value.rlike(r"\p{IsCyrillic}"), syllables(_CYRILLIC, count)).otherwise(syllables(_LATIN, count)))
    ending = F.when(value.rlike(r"\p{IsCyrillic}"), F.when(kind == "f", "на").otherwise("н")).otherwise(F.when(kind == "f", "na").otherwise("n"))
    local = F.concat(
        syllables(_LATIN, count + 1), F.when(value.rlike(r"^[^@]*[._-]"), ".").otherwise(""),
        F.when(value.rlike(r"^[^@]*\d"), F.lpad((number(15, 100)).cast("string"), 2, "0")).otherwise(syllables(_LATIN, 1)),
    )
    country = F.regexp_extract(value, r"^(\d*)-", 1)
    return (
        F.when(kind == "email", F.concat(local, F.lit("@example.org")))
        .when(kind == "ip", F.concat_ws(".", *(((number(i, most) + 1).cast("string")) for i, most in enumerate((223, 254, 254, 254)))))
        .when(kind == "phone", F.concat(country, digits(F.length(F.regexp_replace(value, r"^\d*-", "")))))
        .when(kind == "card", F.concat(F.substr(value, F.lit(1), F.lit(1)), digits(F.length(value) - 1)))
        .when(kind == "surname", word).otherwise(F.concat(word, ending))
    )


def choose_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, id, surrogate`` for distinct ``kind, id``, no two alike within a kind.

    A surrogate that another value drew as well, or that is itself a value of the corpus, is
    drawn again for all but the value with the smallest id, until every value has its own.
    """
    todo, done, attempt = values, None, 0
    while True:
        drawn = todo.withColumn("surrogate", _made_up(F.col("kind"), F.col("id"), attempt, key))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("id").alias("id"))
        own = F.when(F.col("kind") == "phone", F.regexp_replace("id", "-", "")).otherwise(F.col("id"))
        taken = values.select("kind", own.alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        won = session.pin(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "id", "surrogate"))
        done = won if done is None else done.union(won)
        todo = session.pin(todo.join(won, ["kind", "id"], "left_anti"))
        if todo.isEmpty():
            return done
        attempt += 1


def _written_like(raw: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of one mention: separators of numbers, capitals of words."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(F.split(raw, ""), start, lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s["text"], F.substr(surrogate, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))), lambda s: s["text"])
    return (
        F.when(kind == "", raw).when(kind.isin("phone", "card"), filled)
        .when((F.upper(raw) == raw) & (F.lower(raw) != raw), F.upper(surrogate)).otherwise(surrogate)
    )


def _swapped(text: Column, pattern: Column, rewrite: Callable[[Column], Column], rest: Callable[[Column], Column]) -> Column:
    """``text`` with ``rewrite`` applied to what matches ``pattern`` and ``rest`` to what lies between."""
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), rewrite)
    between = F.transform(F.split(text, pattern, -1), rest)
    return F.array_join(F.zip_with(between, F.concat(found, F.array(F.lit(""))), lambda before, after: F.concat(before, after)), "")


def _mentions(known: Column) -> Column:
    """The pattern of further mentions of the names in ``known``, one or two words long; null without names."""
    names = F.transform(F.filter(F.map_keys(known), lambda k: k.rlike("^(surname|f|m):")), lambda k: F.regexp_replace(k, "^[a-z]+:", ""))
    longest_first = F.array_join(F.sort_array(names, asc=False), "|")
    name = F.concat(F.lit(r"(?=\p{Lu})(?iu:"), longest_first, F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(names) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), name, F.lit("(?: "), name, F.lit(")?")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """All rows of ``docs`` with the personal data in ``text`` replaced.

    Found are e-mail addresses, IPv4 addresses, phone numbers, card numbers and names after a title.
    Names found after a title are also replaced where the same text has them without one.
    Equal values get equal surrogates in all documents, whatever their spelling, and different
    values different ones; without ``key`` they can't be worked out again. Names keep their
    gender and script, numbers their length, separators and first digits. Null and empty texts,
    and all other columns, stay as they are; each row is kept, whatever its doc_id.
    """
    text = F.col("text").cast("string")
    has = F.coalesce(text.rlike(PATTERN), F.lit(False))
    # Kept, so that the search through all texts isn't repeated for the few that hold personal data.
    rows = session.pin(docs.filter(has).select(F.struct(*docs.columns).alias("row"), F.unhex(F.sha2(text, 256)).alias("same_text")))
    rows = rows.withColumn("text", F.col("row.text").cast("string"))
    spans = (
        rows.select("same_text", F.explode(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)), _parts)))).alias("p"))
        .filter("p.kind <> ''").select("same_text", "p.kind", "p.id").distinct()
    )
    spans = session.pin(spans)
    chosen = choose_surrogates(spans.select("kind", "id").distinct(), key)
    maps = spans.join(chosen, ["kind", "id"]).groupBy("same_text").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "id"), "surrogate"))).alias("known")
    )

    def rewrite(found: Column) -> Column:
        return F.array_join(F.transform(_parts(found), lambda p: _written_like(
            p["raw"], p["kind"], F.element_at(F.col("known"), F.concat_ws(":", p["kind"], p["id"])))), " ")

    def rename(found: Column) -> Column:
        words = F.split(found, " ")

        def chosen_for(word: Column, i: Column) -> Column:
            surname, *first = (F.element_at("known", F.concat(F.lit(f"{kind}:"), F.initcap(word))) for kind in ("surname", "f", "m"))
            leads = (i == 0) & (F.size(words) == 2)
            return _written_like(word, F.lit("surname"), F.when(leads, F.coalesce(*first, surname)).otherwise(F.coalesce(surname, *first)))

        return F.array_join(F.transform(words, chosen_for), " ")

    def untitled(piece: Column) -> Column:
        return F.when(F.col("mentions").isNull(), piece).otherwise(_swapped(piece, F.col("mentions"), rename, lambda rest: rest))

    changed = rows.join(maps.withColumn("mentions", _mentions(F.col("known"))), "same_text").withColumn(
        "text", _swapped(F.col("text"), F.lit(PATTERN), rewrite, untitled)
    )
    return docs.filter(~has).union(changed.select(*(F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns)))
