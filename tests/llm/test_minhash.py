from __future__ import annotations

import random

import numpy as np

from riskroll.llm import minhash
from riskroll.llm.components import components
from riskroll.llm.minhash import band_count, drop_near_duplicates, linked, near_duplicates, shingles, signatures


def brute(rows, percent):
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for k, (_, t, _) in enumerate(rows)}
    root = list(range(len(rows)))
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    first = {r: min(rows[k][0] for k in sets if root[k] == r) for r in set(root)}
    return sorted((rows[k][0], len(sets[k]), first[root[k]]) for k in sets)


def family(sentences, rng, seed, copies, edits):
    words = sentences(seed, 120).split()
    for _ in range(copies):
        changed = list(words)
        for _ in range(rng.randint(0, edits)):
            changed[rng.randrange(len(changed))] = f"x{rng.randrange(10**6)}"
        yield " ".join(changed)


def test_groups_equal_a_comparison_of_all_pairs(corpus, sentences):
    rng = random.Random(5)
    texts = [t for seed in range(6) for t in family(sentences, rng, seed, 12, 5)]
    texts += [sentences(100 + k, 80) for k in range(20)] + ["one two", "one two", "One two", "", None, None, "  \n ", "x" * 200_000]
    rng.shuffle(texts)
    rows = [(k, t, "s") for k, t in enumerate(texts)]
    for percent in (80, 85):
        found = near_duplicates(corpus(rows), percent=percent).select("doc_id", "n_shingles", "component_id", "kept").collect()
        assert sorted(tuple(r)[:3] for r in found) == brute(rows, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_blocks_of_a_large_family_give_the_same_groups(corpus, sentences, monkeypatch):
    monkeypatch.setattr("riskroll.llm.minhash.BLOCK_DOCS", 7)
    for edits in (1, 4):  # nearly all copies are linked to the representative, or few
        rows = [(k, t, "s") for k, t in enumerate(family(sentences, random.Random(1), 1, 60, edits))]
        found = near_duplicates(corpus(rows), percent=85).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute(rows, 85)


def test_comparisons_grow_with_the_copies(spark, corpus, sentences, monkeypatch):
    compared = []
    plain = minhash.written
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 10)
    monkeypatch.setattr(minhash, "written", lambda df, purpose: compared.append(plain(df, purpose)) or compared[-1]
                        if purpose == "comparisons" else plain(df, purpose))
    words = sentences(1, 400).split()
    rows = [(k, " ".join(words[:k] + [f"x{k}"] + words[k + 1 :]), "s") for k in range(200)]
    assert {r.component_id for r in near_duplicates(corpus(rows)).collect()} == {0}
    assert sum(df.count() for df in compared) == 200 + 20  # each text once, and the representative once a block


def test_one_row_of_a_group_stays_with_all_columns(corpus, sentences):
    text = sentences(3, 60)
    docs = corpus([(4, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (9, sentences(8, 60), "c"), (None, None, "d"), (7, "", None)])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "7", "9", "None"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_if_ids_are_repeated_or_null(corpus, sentences):
    page, other = sentences(1, 100), sentences(2, 100)
    docs = corpus([(1, page, "a"), (1, f"{page} more", "a"), (2, page, "b"), (None, other, "a"), (None, f"{other} more", "b")])
    kept = drop_near_duplicates(docs).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "None"]


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = np.unique(base[:2000]), np.unique(base[500:2500])
    with np.errstate(over="ignore"):
        one, two = signatures([a, b], 600)
    assert abs((one == two).mean() - 1500 / 2500) < 0.07


def test_small_parts():
    assert len(shingles("A b\x0bc d e f", 5)) == 2 and len(shingles("a\xa0b", 5)) == 1
    assert (shingles("A B", 5) == shingles("a b", 5)).all() and len(shingles(None, 5)) == 0
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [9], [1, 2, 3, 5])]
    assert linked(sets, 80).tolist() == [0, 0, 2, 0]
    assert (1 - 0.85**8) ** band_count(85) <= 1e-6


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("xxhash64(id) a", "xxhash64(id + 1) b")
    other = spark.sql("SELECT xxhash64(1000L) a, xxhash64(1001L) b UNION ALL SELECT NULL, 5L UNION ALL SELECT 7L, 7L")
    found = components(chain.union(other)).groupBy("root").count()
    assert sorted(r["count"] for r in found.collect()) == [2, 301]
