import hashlib
import random
import re

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from noema.llm.findings import FORMS, made_up_findings
from noema.llm.secrets import candidates, find_secrets, fit

SCHEMA = "doc_id long, text string, source string, score string"


def test_credentials_are_told_from_other_long_values(spark):
    """Made-up credentials, card-like numbers and identifiers in made-up sentences."""
    rng = random.Random(2)
    rows, secret, plain = [], {}, {}
    for i in range(300):
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        number = "".join(rng.choice("0123456789") for _ in range(16))
        if i % 2:
            rows.append((i, f"set the é token = \"{value}\" and go", "a", None))
            secret[i] = (rows[-1][1].index(value) + 1, value)
        else:
            rows.append((i, f"order {number} of example-file-version-{i} came", "a", None))
            plain[i] = (rows[-1][1].index(number) + 1, number)
    rows += [(900, None, None, None), (901, "", "a", None), (902, "x" * 50_000, "a", None), (None, rows[1][1], None, None), rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = find_secrets(docs, docs["source"], made_up_findings(spark, 200)).collect()
    assert {r.doc_id for r in got if r.is_secret} == {*secret, None}
    assert sum(r.is_secret for r in got) == len(secret) + 2
    for r in got:
        if r.doc_id in secret:
            start, value = secret[r.doc_id]
            assert (r.start, r.length, r.value_sha256) == (start, 40, hashlib.sha256(value.encode()).hexdigest())
    assert {(r.doc_id, r.start) for r in got if not r.is_secret} >= {(i, s) for i, (s, _) in plain.items()}


def test_nothing_to_learn_from(spark):
    nothing = made_up_findings(spark, 0)
    docs = spark.createDataFrame([(1, 'key = "abcdefgh12345678"', None, None)], SCHEMA)
    assert [(r.doc_id, r.score, r.is_secret) for r in find_secrets(docs, docs["source"], nothing).collect()] == [(1, None, True)]
    empty = docs.limit(0)
    assert find_secrets(empty, empty["source"], nothing).count() == 0 == find_secrets(empty, empty["source"], made_up_findings(spark, 5)).count()


def test_precision_and_recall_on_findings_kept_back(spark):
    """A part of the findings is kept from the forest, and then all those from a part of the sources."""
    rows = made_up_findings(spark, 400).withColumn("id", F.monotonically_increasing_id())
    found = candidates(rows).withColumn("is_secret", F.coalesce(F.col("value") == F.col("row.secret"), F.lit(False))).cache()
    assert found.filter("is_secret").count() >= 0.97 * 400 * sum(form[3] for form in FORMS)
    for part, least in ((F.xxhash64("row.id") % 2 == 0, 0.9), (F.xxhash64("row.path") % 3 == 0, 0.8)):
        scored = fit(found.filter(~part)).transform(found.filter(part)).select("is_secret", (vector_to_array("probability")[1] >= 0.5).alias("told"))
        counts = {(r.is_secret, r.told): r["count"] for r in scored.groupBy("is_secret", "told").count().collect()}
        hits = counts.get((True, True), 0)
        precision, recall = hits / (hits + counts.get((False, True), 0)), hits / (hits + counts.get((True, False), 0))
        print(f"precision {precision:.3f}, recall {recall:.3f}")
        assert min(precision, recall) >= least
    found.unpersist()


def test_text_with_very_many_values(spark):
    text = " ".join(f"w{i:016d}" for i in range(60_000))
    got = candidates(spark.createDataFrame([(1, text, "a"), (2, text, None)], "doc_id long, text string, path string"))
    assert got.count() == 120_000 and got.agg(F.max("start")).first()[0] == len(text) - 16


def test_values_of_any_form_after_a_credential_name(spark):
    """Made-up passwords and keys."""
    cases = [
        ('password = "hunter2!" # x', ["hunter2!"]), ("API_KEY=abc123def456ghi789 go", ["abc123def456ghi789"]),
        ("db_passwd: p@$$w;rd, then", ["p@$$w;rd"]), ('{"secret":"two words","n":1}', ["two words"]),
        ("https://a.example/?token=ab1&page=2", ["ab1"]), ("id=QWxhZGRpbjpvcGVu1g== end", ["QWxhZGRpbjpvcGVu1g=="]),
        ("the author: Ann", []), ("no password here", []),
    ]
    docs = spark.createDataFrame([(i, text, None, None) for i, (text, _) in enumerate(cases)], SCHEMA)
    got = {}
    for r in candidates(docs.withColumnRenamed("source", "path")).orderBy("start").collect():
        assert cases[r.row.doc_id][0][r.start - 1 :].startswith(r.value)
        got.setdefault(r.row.doc_id, []).append(r.value)
    assert [got.get(i, []) for i in range(len(cases))] == [values for _, values in cases]


def test_words_are_counted_in_texts_without_candidates_too(spark):
    """Made-up texts; the value is a made-up password."""
    texts = ["the harbour is open", "a harbour, closed", "no harbour", "no harbour", "password = harbour!", "secret = lantern!", "one lantern"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, path string")
    got = {r.value: r.dictionary for r in candidates(docs).collect()}
    assert got == {"harbour!": 7 / 8, "lantern!": 0.0}


def test_copies_of_a_text_use_its_words_once(spark):
    """Made-up texts; the values are made-up passwords. Words are counted without sending each text's own between tasks."""
    texts = ["old harbour"] * 6 + ["harbour"] + ["new lantern"] * 2 + ["lantern"] * 3 + ["a lantern", "password = harbour!", "secret = lantern!"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, path string")
    found = candidates(docs)
    assert {r.value: r.dictionary for r in found.collect()} == {"harbour!": 0.0, "lantern!": 7 / 8}
    assert not re.search(r"hashpartitioning\(text_key#\d+, word#\d+", found._jdf.queryExecution().executedPlan().toString())


def test_made_up_findings_leave_no_long_expressions_behind(spark):
    """Plans that read them several times would otherwise fill the memory of the process that makes the plans."""
    plan = made_up_findings(spark, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" not in plan and len(plan) < 1_000
