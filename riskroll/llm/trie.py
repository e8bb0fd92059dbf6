"""Prefix trie of conversations: which openings they share, and what is saved by processing each opening once.

A node is a sequence of turns with which some conversation starts.  Conversations are sorted by their
turns and cut into shards.  A shard numbers its own distinct turns in order and builds a ternary
search tree over the numbers; sequences go in by medians, so the tree is balanced.  One pass over its
nodes, children first, adds up members, leaves and savings.  Only nodes on the first and last path of
a shard can lie in several shards.  Each shard counts what begins or ends in it, so that the counts
of these boundary nodes are simply added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.llm.common import sized, written
from riskroll.session import ship_package

#: Turns that a shard holds on average.
SHARD_TURNS = 200_000

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NODE = ("node binary, parent binary, shard int, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_chars long, ends string")


def conversation_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation, with its turns in order: (conv_id, turns array<struct<role, text>>).

    A null turn number comes first; turns with the same number are ordered by role and text.  A null
    role or text becomes empty.  Rows with a null conversation id belong to none and are left out.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    return (rows.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id"))
            .agg(F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over conversations (conv_id, turns), the empty opening included.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars, ends_sha256).
    conv_id is the smallest id among the members, the conversations that start with the node's turns;
    n_leaves counts the nodes without children in the node's subtree, itself included; saved_chars adds up, over the subtree, the characters of
    each node's last turn times its members but one; ends_sha256 is the SHA-256 of the ids, ascending
    and joined by commas, of the members that end at the node.  Repeated rows are members of their
    own.  No conversations give no nodes.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    key = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    turns = F.coalesce("turns", F.array().cast(dict(conversations.dtypes)["turns"]))
    coded = conversations.filter("conv_id is not null").select(
        "conv_id", F.transform(turns, key).alias("keys"), F.transform(turns, lambda t: F.length(t["text"])).alias("chars"))
    coded = written(coded, "coded-turns")
    total = coded.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    placed = written(coded.repartitionByRange(total // SHARD_TURNS + 1, "keys", "conv_id").withColumn("shard", F.spark_partition_id()), "trie-shards")

    order = Window.orderBy("shard")  # one row for each shard
    edges = placed.groupBy("shard").agg(F.min(F.struct("keys", "conv_id"))["keys"].alias("first"), F.max(F.struct("keys", "conv_id"))["keys"].alias("last"))
    borders = edges.select("shard", _common(F.lag("last").over(order), F.col("first")).alias("before"),
                           _common(F.col("last"), F.lead("first").over(order)).alias("after"))
    nodes = written(placed.join(sized(borders), "shard").groupBy("shard").applyInArrow(_shard_nodes, _NODE), "trie-nodes")

    parts = nodes.filter("node is not null")
    ends = parts.filter("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = ends.mapInArrow(_joined_digests, "node binary, ends_sha256 string")
    merged = written(
        parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
        .join(digests, "node", "left"), "boundary-nodes")
    inner = nodes.filter("node is null").withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")), 256))
    above = sized(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    columns = ["parent", "conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    both = inner.select(*columns).unionByName(
        merged.withColumns({"parent_conv_id": F.lit(None).cast("long"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))}).select(*columns))
    return (both.join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_COUNTS, "ends_sha256"))


def _common(a: Column, b: Column) -> Column:
    """The number of turns with which both sequences start; -1 if one is missing."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    other = F.array_position(same, False)
    return F.coalesce(F.when(other > 0, other - 1).when(a.isNotNull() & b.isNotNull(), F.size(same)), F.lit(-1)).cast("int")


class _SearchTree:
    """A ternary search tree over sequences of numbers; node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.number, self.low, self.high, self.down, self.above = [-1], [0], [0], [0], [0]

    def add(self, sequence: list[int]) -> int:
        """The node of a sequence, which is made if it is new."""
        at = 0
        for number in sequence:
            links, link, above = self.down, at, at
            while (child := links[link]) and self.number[child] != number:
                links, link = (self.low if number < self.number[child] else self.high), child
            if not child:
                child = links[link] = len(self.number)
                for column, value in ((self.number, number), (self.low, 0), (self.high, 0), (self.down, 0), (self.above, above)):
                    column.append(value)
            at = child
        return at


def _medians(count: int) -> Iterator[int]:
    """The places of a sorted list, the middle of every part before its halves."""
    parts = [(0, count)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(middle + 1, high), (low, middle)]


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard; those that other shards may also hold have the hash of their turns as node."""
    before, after = shard.column("before")[0].as_py(), shard.column("after")[0].as_py()
    rows = sorted(zip(*(shard.column(c).to_pylist() for c in ("keys", "conv_id", "chars"))))
    lengths = {key: n for keys, _, chars in rows for key, n in zip(keys, chars)}
    turns = sorted(lengths)
    number = {key: k for k, key in enumerate(turns)}
    starts = [k for k, row in enumerate(rows) if k == 0 or row[0] != rows[k - 1][0]]
    tree, ends = _SearchTree(), {}
    for k in _medians(len(starts)):
        alike = rows[starts[k]:starts[k + 1] if k + 1 < len(starts) else len(rows)]
        ends[tree.add([number[key] for key in alike[0][0]])] = [conv for _, conv, _ in alike]

    begun, lasting, shared = set(), set(), {}  # nodes of an earlier shard, nodes of a later one, and the hashes of both
    for found, keys, common in ((begun, rows[0][0], before), (lasting, rows[-1][0], after)):
        path, code = [tree.add([number[key] for key in keys])], hashlib.sha256()
        while path[-1]:
            path.append(tree.above[path[-1]])
        for depth, node in enumerate(reversed(path[-common - 1:] if common >= 0 else [])):
            if depth:
                code.update(keys[depth - 1])
            found.add(node)
            shared[node] = code.digest()

    count = len(tree.number)
    depth, convs, first = [0] * count, [len(ends.get(v, ())) for v in range(count)], [ends[v][0] if v in ends else None for v in range(count)]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for v in range(1, count):
        depth[v] = depth[tree.above[v]] + 1
    for v in range(count - 1, -1, -1):  # a node comes after the one above it
        above, chars = tree.above[v], lengths[turns[tree.number[v]]] if v else 0
        leaves[v] += not tree.down[v] and v not in lasting
        saved[v] += chars * (convs[v] - (v not in begun))
        if v:
            children[above] += v not in begun
            for column in (convs, leaves, saved):
                column[above] += column[v]
            first[above] = first[v] if first[above] is None else min(first[above], first[v])
    nodes = range(count)
    above = [tree.above[v] if v else None for v in nodes]
    columns = {
        "node": [shared.get(v) for v in nodes], "parent": [shared.get(p) for p in above], "shard": [shard.column("shard")[0].as_py()] * count,
        "depth": depth, "conv_id": first, "parent_conv_id": [None if p is None or p in shared else first[p] for p in above],
        "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_chars": saved,
        "ends": [",".join(map(str, ends[v])) if v in ends else None for v in nodes]}
    kinds = {"node": pa.binary(), "parent": pa.binary(), "shard": pa.int32(), "ends": pa.string()}
    return pa.table({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's id lists, joined in the order of the rows; never more than a batch is held."""
    node, digest = None, None

    def done(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.record_batch({"node": pa.array([n for n, _ in found], pa.binary()), "ends_sha256": pa.array([d for _, d in found], pa.string())})

    for batch in batches:
        found = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                found += [(node, digest.hexdigest())] if digest else []
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield done(found)
    if digest:
        yield done([(node, digest.hexdigest())])
