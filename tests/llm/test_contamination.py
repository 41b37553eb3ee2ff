import random
import re

import pytest

from noema.llm.contamination import benchmark_matches, drop_contaminated

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS = "item_id long, text string, source string"
DOCS = "doc_id long, text string, n_words string"


def words(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window, near):
    """Every window compared at every position."""
    out = []
    for i, text, _ in docs:
        own, hit, found, close = words(text), set(), set(), set()
        for item, text, _ in items:
            w = words(text)
            for at in range(max(1, len(w) - window + 1) if w else 0):
                part = w[at : at + window]
                for k in range(len(own) - len(part) + 1):
                    if own[k : k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        found.add(str(item))
                if near and any(set(part) <= set(own[k : k + near]) for k in range(len(own))):
                    close.add(str(item))
        out.append((i, len(own), len(hit), sorted(found), sorted(close | found) if near else []))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    """Made-up items and texts over few words, so that partial matches abound."""
    rng = random.Random(5)
    vocab = ["aa", "Bb", "cc", "dd", "été", "f2", "gg"]
    items = [(i, " ".join(rng.choice(vocab) for _ in range(rng.randrange(1, 9))), None) for i in range(25)]
    items += [(30, None, None), (31, "", None), (32, "-- !", None), (33, items[4][1], None), (4, items[4][1], None)]
    docs = [(i, ", ".join(rng.choice(vocab) for _ in range(rng.randrange(50))), "x") for i in range(40)]
    docs += [(50, None, None), (51, "", None), (52, "?! -", None), (None, docs[3][1], None), docs[7]]
    return docs, items


@pytest.mark.parametrize("window,near", [(5, 0), (3, 4), (6, 8)])
def test_same_as_comparing_everywhere(spark, tables, window, near):
    docs, items = tables
    got = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window, near)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items, window, near)


def test_small_chunks_give_the_same(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr("noema.llm.postings.CHUNK_BYTES", 60)
    got = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 5)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items, 5, 0)


def test_more_terms_indexed_than_asked_for(spark, tables, monkeypatch):
    """With few slots every term shares one with a wanted term."""
    docs, items = tables
    monkeypatch.setattr("noema.llm.postings.SLOTS", 1 << 15)
    docs = [(i, t and t + " zz" * 3, x) for i, t, x in docs]
    got = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items[:3], ITEMS), 3, 4)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items[:3], 3, 4)


def test_contaminated_rows_go_and_others_keep_their_columns(spark, tables):
    docs, items = tables
    table = spark.createDataFrame(docs, DOCS)
    clean = {repr(r[0]) for r in expected(docs, items, 7, 0) if not (r[2] and 20 * r[2] >= r[1])}
    kept = drop_contaminated(table, spark.createDataFrame(items, ITEMS), 7)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((d for d in docs if repr(d[0]) in clean), key=repr)


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, (DOCS, ITEMS)))
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).filter("n_hit > 0").count() == 0
