import re

from noema.llm.surrogates import choose_surrogates, replace_personal_data

# All names, numbers and addresses here are made up for the test.
ROWS = [
    (1, "Call +1 (921) 555-8394 or +1 921 555 8394, not +1 (921) 555-8395.", "x"),
    (2, "ann.24@mail4.example.com wrote; ANN.24@MAIL4.EXAMPLE.COM too.\n bob@example.com\t", "x"),
    (3, "Frau Anna Schmidt met Herr Schmidt and Frau Anna Weber; Госпожа Иванова left.", None),
    (4, "Card 5927243073273351!! and 5927-2430-7327-3351, host 126.40.69.100*** end", None),
    (5, "Nothing personal: 12345, 1.2.3, a@b, Mr who, 3.14 $1 \\1", None),
    (6, None, None), (7, "", None), (None, "bob@example.com", None), (8, "bob@example.com", None), (8, "bob@example.com", None),
]
SCHEMA = "doc_id long, text string, known string"


def test_same_value_same_surrogate_in_its_own_spelling(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    result = replace_personal_data(docs, "k")
    assert result.columns == docs.columns
    got = result.collect()
    assert sorted((r.doc_id or 0, r.known or "") for r in got) == sorted((r[0] or 0, r[2] or "") for r in ROWS)
    texts = {r.doc_id: r.text for r in got}
    phones = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4}), not (\+1 \(\d{3}\) \d{3}-\d{4})\.", texts[1]).groups()
    digits = [re.sub(r"\D", "", p) for p in phones]
    assert digits[0] == digits[1] != digits[2] and "9215558394" not in digits[0]
    mails = re.fullmatch(r"([a-z]+\.\d\d@example\.org) wrote; ([A-Z]+\.\d\d@EXAMPLE\.ORG) too\.\n ([a-z]+@example\.org)\t", texts[2]).groups()
    assert mails[0] == mails[1].lower() != mails[2]
    assert [r.text for r in got].count(mails[2]) == 3
    name = re.fullmatch(r"Frau (\w+) (\w+) met Herr (\w+) and Frau (\w+) (\w+); Госпожа ([А-Я][а-я]+) left\.", texts[3]).groups()
    assert name[0] == name[3] and name[0].endswith("na") and name[1] == name[2] != name[4]
    cards = re.fullmatch(r"Card (5\d{15})!! and (5\d{3}-\d{4}-\d{4}-\d{4}), host (\d+\.\d+\.\d+\.\d+)\*\*\* end", texts[4]).groups()
    assert cards[0] == cards[1].replace("-", "") != "5927243073273351" and cards[2] != "126.40.69.100"
    assert (texts[5], texts[6], texts[7]) == (ROWS[4][1], None, "")
    assert sorted(map(repr, got)) == sorted(map(repr, replace_personal_data(docs.repartition(3), "k").collect()))
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_surrogates_never_collide(spark):
    # Two free digits for 60 numbers, which also are the surrogates to stay clear of.
    values = spark.range(30).selectExpr("'card' as kind", "concat('7', lpad(cast(id as string), 2, '0')) as id")
    got = choose_surrogates(values, "k").collect()
    own = {r.id for r in got}
    assert len(own) == 30 == len({r.surrogate for r in got}) and own.isdisjoint(r.surrogate for r in got)


def test_adjacent_values_are_told_apart(spark):
    """Made-up values in every order, one space between them."""
    values = ["+1 (826) 555-4081", "+49 30 1234567", "(826) 555-4082", "190.137.223.204", "5927243073273351", "6011 2430 7327 3352", "24ann@example.com"]
    rows = [(i, v, None) for i, v in enumerate(values)]
    rows += [(100 + 10 * i + j, f"{v} {w}", None) for i, v in enumerate(values) for j, w in enumerate(values)]
    got = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "k").collect()}
    for i, v in enumerate(values):
        assert got[i] != v
        for j, w in enumerate(values):
            assert got[100 + 10 * i + j] == f"{got[i]} {got[j]}", (v, w)


def test_later_mentions_of_a_titled_name(spark):
    """Made-up people."""
    text = "Frau Anna Schmidt's dog. Schmidt left; SCHMIDT, Anna Schmidt and Anna's son. Schmidtberg, schmidt and Weber stay."
    docs = spark.createDataFrame([(1, text, None), (2, "Schmidt alone, a@example.com", None)], SCHEMA)
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    first, last = re.match(r"Frau (\w+) (\w+)'s dog", got[1]).groups()
    assert {first, last}.isdisjoint({"Anna", "Schmidt"})
    assert got[1] == (
        f"Frau {first} {last}'s dog. {last} left; {last.upper()}, {first} {last} and {first}'s son. Schmidtberg, schmidt and Weber stay."
    )
    assert got[2].startswith("Schmidt alone, ")


def test_very_long_values(spark):
    """Made-up values and repetitive texts far longer than any real one."""
    texts = [
        "x@" + "a." * 100_000 + "com", "Mr " + "A" + "b" * 200_000, "Mr " + "A'b" * 50_000, "1" * 200_000, "1 " * 100_000,
        "a." * 100_000, "+1" * 100_000, "Mr " * 60_000, "1.2.3." * 40_000, "@" * 100_000, "A-" * 100_000, "(826) " * 40_000,
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    assert len(got) == len(texts) and got[0].endswith("@example.org") and len(got[0]) < 40
    assert [got[i] for i in (3, 5, 9, 10)] == [texts[i] for i in (3, 5, 9, 10)]
