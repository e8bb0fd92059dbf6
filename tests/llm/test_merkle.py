"""The Merkle manifest against digests computed one by one."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from riskroll.llm import merkle

SCHEMA = "doc_id long, source string, leaf string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of the nodes, and for each one its siblings (before, after) on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = at[k] // 3 * 3
            path.append(("".join(nodes[run:at[k]]), "".join(nodes[at[k] + 1:run + 3])))
            at[k] //= 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for doc_id, source, leaf, _ in rows:
        groups.setdefault(source, []).append((-(1 << 63) if doc_id is None else doc_id, leaf, doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for _, leaf, _ in sorted(groups[s], key=lambda r: r[:2])]) for s in order]
    root, tops = climb([subroot for subroot, _ in trees])
    return sorted(((doc_id, source, leaf, subroot, root, path + top) for source, (subroot, paths), top in zip(order, trees, tops)
                   for (_, leaf, doc_id), path in zip(sorted(groups[source], key=lambda r: r[:2]), paths)), key=repr)


def proofs(spark, rows):
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "source", "leaf", "subroot", "root", "path"]
    return sorted(((*r[:5], [tuple(s) for s in r.path]) for r in found.collect()), key=repr)


def test_manifest_equals_digests_computed_one_by_one(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-5000, 5000), 700) + [2**62, -(2**62)]
    rows = [(i, rng.choice(["a", "a", "a", "b", "ä", "", None]), digest(str(i)), 1) for i in ids]
    rows += [(None, "b", digest("no id"), 1), (None, "b", digest("no id either"), 1)]
    rows += [(ids[0], "a", digest(str(k)), 1) for k in range(4)] + [rows[5]] * 3  # repeated ids and repeated rows
    assert proofs(spark, rows) == expected(rows)


def test_lone_leaf_is_the_root_and_empty_tables_have_no_rows(spark):
    assert proofs(spark, [(7, None, "ab", None)]) == [(7, None, "ab", "ab", "ab", [])]
    assert proofs(spark, []) == []


def test_fold_leads_to_the_root_only_from_the_true_leaf(spark):
    rows = [(k, "s", digest(str(k)), None) for k in range(30)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA))
    assert found.filter(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert found.filter(merkle.fold(F.lit(digest("other")), F.col("path")) == F.col("root")).isEmpty()


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a int, b string, c string, d string")
    assert row.select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] == digest("2:12", "-", "2:é", "0:")
