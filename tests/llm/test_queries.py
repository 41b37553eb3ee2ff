"""The jobs over a folder of tables, against plain statements of what they return."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from folders import tables
from noema.llm import queries

WORDS = re.compile("[^\x20\x09-\x0d]+")
COPIES = ["sf0.001", "odd"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=COPIES)
def case(request, spark):
    folder = tables(request.param)
    return spark, folder, {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, *columns):
    rows = df.collect()
    out = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


def test_repeated_passages(case):
    spark, folder, docs = case
    words = {i: WORDS.findall(t or "") for i, t in docs.items()}
    first, expected = {}, {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    for i, ws in words.items():
        gone = {at + n for at in range(len(ws) - 49) if first[tuple(ws[at : at + 50])] < i for n in range(50)}
        expected[i] = (len(ws), len(gone), sha(" ".join(w for n, w in enumerate(ws) if n not in gone)))
    assert by_id(queries.remove_repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_passages(case):
    spark, folder, docs = case
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        ws = word.findall(lower(item.text))
        for at in range(max(1, len(ws) - 12)) if ws else ():
            windows[tuple(ws[at : at + 13])].add(str(item.item_id))
    sizes, expected = {len(w) for w in windows}, {}
    for i, text in docs.items():
        ws, hit, items = word.findall(lower(text)), set(), set()
        for size in sizes:
            for at in range(len(ws) - size + 1):
                if found := windows.get(tuple(ws[at : at + size])):
                    items |= found
                    hit.update(range(at, at + size))
        expected[i] = (len(ws), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(ws))
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert by_id(queries.find_benchmark_passages(spark, folder), *columns) == expected


def test_near_duplicates(case):
    spark, folder, docs = case
    prints = {}
    for i, text in docs.items():
        ws = WORDS.findall(lower(text))
        shingles = [" ".join(ws[n : n + 3]) for n in range(max(1, len(ws) - 2))] if ws else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            least = min(group[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= least < group[a]
            group[a] = least
    got = by_id(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in docs}


def test_quality_counts(case):
    spark, folder, docs = case
    expected = {}
    for i, text in docs.items():
        ws, seen, repeated = WORDS.findall(text or ""), set(), set()
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        runs = Counter(tuple(ws[n : n + 5]) for n in range(len(ws) - 4))
        for n in range(len(ws) - 4):
            if runs[tuple(ws[n : n + 5])] > 1:
                repeated.update(range(n, n + 5))
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(ws) < 10 or 100 * len(repeated) > 20 * len(ws)
        expected[i] = (len(ws), sum(map(len, ws)), symbols, len(lines) - len(seen | set(lines)), len(repeated), failed)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = by_id(queries.judge_quality(spark, folder), *columns, "kept")
    assert {i: r[:-1] for i, r in got.items()} == expected and not any(r[-1] for r in got.values() if r[-2])


def test_mix(case):
    spark, folder, docs = case
    got = queries.mix_sources(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(WORDS.findall(t or "")) for i, t in docs.items()}
    taken, total = Counter(), sum(r["size"] for r in got)
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - total) < 1e-3 and all(abs(taken[s] - target) <= 1 for s, target in targets.items())


def test_toxicity_columns(case):
    spark, folder, docs = case
    got = by_id(queries.score_toxicity(spark, folder), "held_out", "score", "predicted")
    assert set(got) == set(docs)
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_pipeline(spark):
    """Every stage works on what the one before it kept, and the mix holds no personal data of its input."""
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    kept = corpus_pipeline.keep_one_of_each(spark, corpus_pipeline.drop_toxic(spark, docs, folder), folder)
    kept = {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, kept, folder).collect()}
    rows = mixed.collect()
    assert set(docs.columns) <= set(mixed.columns) and rows
    assert {r.doc_id for r in rows} <= kept < {r.doc_id for r in docs.collect()}
    mail = re.compile(r"[\w.+-]+@[\w-]+\.\w+")
    before = {m for r in docs.collect() for m in mail.findall(r.text or "")}
    assert before and before.isdisjoint(m for r in rows for m in mail.findall(r.text or ""))
