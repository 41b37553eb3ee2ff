import random
from collections import Counter

import pytest
import xxhash

from noema.llm.simhash import fingerprint, keep_one_of_each, linked_fingerprints, near_duplicates


def brute_components(prints, ids, max_bits):
    """Union of all pairs compared one by one."""
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    distinct = sorted(set(prints))
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                parent[find(b)] = find(a)
    smallest = {}
    for p, i in zip(prints, ids):
        if i is not None:
            smallest[find(p)] = min(i, smallest.get(find(p), i))
    return [smallest.get(find(p)) for p in prints]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The QUICK brown\tfox  the quick brown fox Éa é b"
    words = "the quick brown fox the quick brown fox Éa é b".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    votes = Counter(b for h in hashes for b in range(64) if h >> b & 1)
    want = sum(1 << b for b in votes if 2 * votes[b] > len(hashes))
    assert fingerprint(text.encode()) & (1 << 64) - 1 == want
    assert fingerprint(b"One  two") & (1 << 64) - 1 == xxhash.xxh64_intdigest("one two", seed=42)
    assert fingerprint(b"") == fingerprint(b" \n") == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_join_what_all_pairs_join(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [0, 1, -1, -(1 << 63)]
    for _ in range(25):
        p = rng.getrandbits(64) - (1 << 63)
        for _ in range(rng.randrange(1, 12)):
            prints.append(p)
            for _ in range(rng.randrange(1, 4)):
                bit = rng.randrange(64)
                p ^= (1 << bit) if bit < 63 else -(1 << 63)
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits).collect()
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[find(a)] = find(b)
    groups = brute_components(prints, range(len(prints)), max_bits)
    first = {}
    for p, i in zip(prints, range(len(prints))):
        first.setdefault(find(p), i)
    assert [first[find(p)] for p in prints] == groups


def test_copies_empty_texts_and_missing_ids(spark):
    base = "one two three four five six seven eight nine ten " * 40
    rows = [(5, base, "a"), (3, base, "b"), (9, base.upper(), None), (4, base + "end", "c"), (20, None, None), (12, "", None),
            (13, "\n", None), (7, "quite another text", None), (7, "quite another text", None), (None, base, None), (None, "alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(docs).collect()
    ids = [r.doc_id for r in got]
    assert sorted(ids, key=repr) == sorted([r[0] for r in rows], key=repr)
    assert [r.component_id for r in got] == brute_components([r.fingerprint for r in got], ids, 2)
    assert {r.doc_id: r.component_id for r in got}[20] == 12
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(
        {r.doc_id for r in got if r.doc_id is not None and r.doc_id == r.component_id} | set(), key=repr) + [None, None]
    assert near_duplicates(docs.limit(0)).count() == 0
