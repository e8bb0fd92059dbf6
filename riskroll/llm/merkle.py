"""Merkle manifest of a dataset: one root digest that commits to every row, and a proof for each row.

The rows of a group are the leaves of its tree, in the order of their ids.  A leaf's place is not
found by sorting the leaves: a compressed bitmap of each group's ids (its non-zero words) carries a
directory of running popcounts, and the rank of an id in it is the place.  Runs of RUN nodes have
their digest as parent.  One grouping puts RUN**LEVELS neighbours into the slots of an array and
reduces LEVELS levels in it, so the shuffles number log(rows) / log(243) and no array grows.  The
roots of the groups are the leaves of a last tree, whose root stands for the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.llm.common import written
from riskroll.operators.ranking import global_positions, running_totals

RUN = 3
LEVELS = 5
_NULL_ID = -(1 << 63)
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text; a null as a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(leaves: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """leaves with the columns subroot, root and path, which prove each row.

    path is an array of (before, after): at each level, the digests of the node's siblings to its left
    and right; ``fold`` follows it.  Groups are ordered bytewise, a null group first.  A null id counts
    as the smallest one; rows that repeat an id follow each other by leaf digest.  All columns of leaves
    travel with the digests, so leave texts out.  An empty table gives no rows.
    """
    rows = written(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NULL_ID)).alias("id"), F.col(f"`{leaf_col}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("item")), "leaves")
    places = written(_places(rows), "leaf-places")
    steps, subroots = _climb(places)
    groups = global_positions(subroots, [F.col("tree")], "index").select(
        F.lit("").alias("tree"), (F.col("index") - 1).alias("index"), "digest", F.struct("tree", "digest").alias("item"))
    top_steps, roots = _climb(groups.withColumn("n", F.lit(subroots.count())))
    root = roots.first()
    start = F.lit(0).cast("long").alias("item")
    groups = _paths(top_steps, roots.select("tree", start, F.array().cast(_PATH).alias("path")))
    found = _paths(steps, groups.select("item.tree", start, "path", F.col("item.digest").alias("subroot")))
    new = ("subroot", "root", "path")
    return found.select(*[F.col(f"item.`{c}`").alias(c) for c in leaves.columns if c.lower() not in new],
                        "subroot", F.lit(root and root["digest"]).alias("root"), "path")


def _places(rows: DataFrame) -> DataFrame:
    """Each leaf with its place among the n leaves of its tree: (tree, index, digest, item, n)."""
    word, bit = F.shiftright("id", 6), F.expr("cast(id & 63 as int)")
    counted = rows.groupBy("tree", "id").agg(F.count("*").alias("rows"))
    repeat = F.when(F.col("rows") > 1, F.struct(bit.alias("bit"), (F.col("rows") - 1).alias("more")))
    words = written(
        counted.groupBy("tree", word.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"), F.sum("rows").alias("n"), F.collect_list(repeat).alias("repeats"))
        .withColumn("block", F.shiftright("word", 10)), "bitmap")
    blocks = running_totals(words.groupBy("tree", "block").agg(F.sum("n").alias("in_block")), [F.col("block")], ["in_block"], ["tree"])
    sizes = blocks.groupBy("tree").agg(F.sum("in_block").alias("total"))
    earlier = Window.partitionBy("tree", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    directory = written(
        words.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(blocks, ["tree", "block"]).join(sizes, "tree")
        .select("tree", "word", "bits", "repeats", (F.col("cum_in_block") - F.col("in_block") + F.col("inside")).alias("before"), "total"), "directory")

    below = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))"))
    more = F.aggregate(F.filter("repeats", lambda r: r["bit"] < bit), F.lit(0).cast("long"), lambda so_far, r: so_far + r["more"])
    ranked = (rows.withColumn("word", word).join(directory, ["tree", "word"])
              .select("tree", (F.col("before") + below + more).alias("index"), "digest", "item", F.col("total").alias("n"), "id",
                      F.exists("repeats", lambda r: r["bit"] == bit).alias("again")))
    if not directory.filter(F.size("repeats") > 0).isEmpty():
        copy = F.row_number().over(Window.partitionBy("tree", "id").orderBy("digest")) - 1
        ranked = ranked.filter("not again").unionByName(ranked.filter("again").withColumn("index", F.col("index") + copy))
    return ranked.select("tree", "index", "digest", "item", "n")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce each tree to its root: the slot arrays of every step, and the roots (tree, digest)."""
    powers = F.array(*[F.lit(RUN**k) for k in range(40)])
    nodes = nodes.withColumn("levels", F.size(F.filter(powers, lambda p: p < F.col("n"))))
    left = nodes.agg(F.max("levels")).first()[0] or 0
    steps = []
    while True:
        slots = F.array_sort(F.collect_list(F.struct("index", "digest", "item")))
        blocks = (nodes.groupBy("tree", "levels", F.floor(F.col("index") / RUN**LEVELS).alias("block")).agg(slots.alias("slots"))
                  .withColumn("level0", F.transform("slots", lambda s: s["digest"])))
        for k in range(LEVELS):
            below = F.col(f"level{k}")
            blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("levels") > k, _parents(below)).otherwise(below))
        blocks = written(blocks.select("tree", "levels", "block", F.transform("slots", lambda s: s["item"]).alias("items"),
                                       F.array(*[f"level{k}" for k in range(LEVELS)]).alias("nodes"), F.col(f"level{LEVELS}")[0].alias("digest")), "slots")
        steps.append(blocks)
        left -= LEVELS
        if left <= 0:
            return steps, blocks.select("tree", "digest")
        nodes = blocks.select("tree", F.greatest(F.col("levels") - LEVELS, F.lit(0)).alias("levels"), F.col("block").alias("index"), "digest",
                              F.col("block").alias("item"))


def _parents(nodes: Column) -> Column:
    """The digests of the runs of an array."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(nodes, k * RUN + 1, RUN), ""), 256))


def _paths(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Lengthen the paths of roots to paths of leaves, a step at a time; further columns of above are handed down."""
    def siblings(place: Column, level: int) -> Column:
        at = F.floor(place / RUN**level).cast("int")
        slot, nodes = at % RUN, F.col("nodes")[level]
        sides = F.struct(F.array_join(F.slice(nodes, at - slot + 1, slot), "").alias("before"),
                         F.array_join(F.slice(nodes, at + 2, RUN - 1 - slot), "").alias("after"))
        return F.when(F.col("levels") > level, sides)

    def lengthened(item: Column, place: Column) -> Column:
        own = F.filter(F.array(*[siblings(place, k) for k in range(LEVELS)]), lambda s: s.isNotNull())
        return F.struct(item.alias("item"), F.concat(own, F.col("path")).alias("path"))

    handed = [c for c in above.columns if c not in ("tree", "item", "path")]
    for blocks in reversed(steps):
        above = (blocks.join(above.withColumnRenamed("item", "block"), ["tree", "block"])
                 .select("tree", *handed, F.inline(F.transform("items", lengthened))))
    return above
