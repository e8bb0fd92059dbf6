"""Near-duplicate detection: circulant MinHash, banding, and exact Jaccard confirmation.

A document's set is its distinct runs of five words.  One permutation scatters the runs over a
circle of 2^32 places; a second one, turned by one place for each coordinate, gives every
coordinate of the signature.  Documents that agree on a whole band form families, which are compared
on the full sets.  Large families are cut into blocks.  Each block is compared within itself and with
one representative of the family, which joins near copies in time proportional to their number.  Only
the texts outside the largest group found so are then compared with all blocks.  A comparison returns
a spanning forest, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.llm.common import row_key, sized, unused, written
from riskroll.llm.components import components
from riskroll.session import ship_package

BAND_ROWS = 8
#: Chance that banding misses a pair of exactly the wanted similarity.
MISS = 1e-6
#: Bands that are compared before all others.
FIRST_BANDS = 8
#: Documents and runs of words that one block of a family may hold.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000

#: Shared bands, of two numbers each, that are broadcast instead of dealing out all bands again; 16 MB.
SHARED_BANDS = 1_000_000

_U64 = np.uint64


class _WordHashes(dict):
    """64-bit hashes of words, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 60_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _scatter(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers."""
    x = (x ^ (x >> _U64(31))) * _U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U64(29))) * _U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct runs of `size` words; A-Z count as a-z.

    Words are separated by ASCII white space.  Fewer words make one run; no words, none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, _U64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), _U64, len(words))
    n = max(1, len(hashes) - size + 1)
    runs = np.full(n, min(size, len(hashes)), _U64)
    for k in range(min(size, len(hashes))):
        runs = runs * _U64(0x100000001B3) + hashes[k : k + n]
    return np.unique(_scatter(runs))


def band_count(percent: int, band_rows: int = BAND_ROWS) -> int:
    """Bands that find a pair of this similarity but for a chance of MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** band_rows)))


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets: one row of uint32 coordinates for each set."""
    out = np.full((len(sets), coordinates), 0xFFFFFFFF, np.uint32)
    start = 0
    while start < len(sets):  # as many sets at once as stay in the processor's cache
        end, total = start + 1, len(sets[start])
        while end < len(sets) and total + len(sets[end]) <= 16_384:
            total += len(sets[end])
            end += 1
        lengths = [len(s) for s in sets[start:end]]
        places = (np.concatenate(sets[start:end]) >> _U64(32)).astype(np.uint32)
        firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        turned, high = np.empty_like(places), np.empty_like(places)
        for k in range(coordinates):
            np.add(places, np.uint32(k), out=turned)  # the second permutation, turned by k places
            np.multiply(turned, np.uint32(0x7FEB352D), out=turned)
            np.right_shift(turned, np.uint32(15), out=high)
            np.bitwise_xor(turned, high, out=turned)
            np.multiply(turned, np.uint32(0x846CA68B), out=turned)
            out[start:end, k] = np.minimum.reduceat(turned, firsts)
        start = end
    return out


def _identity(values: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a whole set."""
    return int(_scatter(_scatter(values).sum(dtype=_U64) + _U64(len(values))).astype(np.int64)) if len(values) else 0


def _sign(size: int, bands: int, band_rows: int):
    kind = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(texts: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            rows = []
            for start in range(0, len(texts), 256):
                sets = [shingles(t, size) for t in texts.slice(start, 256).to_pylist()]
                full = [s for s in sets if len(s)]
                keys = iter(())
                if full:
                    found = signatures(full, bands * band_rows).reshape(len(full), bands, band_rows).astype(_U64)
                    mixed = np.broadcast_to(np.arange(bands, dtype=_U64), found.shape[:2])
                    for k in range(band_rows):
                        mixed = _scatter(mixed * _U64(0x100000001B3) + found[:, :, k])
                    keys = iter(mixed.astype(np.int64))
                rows += [{"n": len(s), "node": _identity(s), "bands": next(keys)} if len(s)
                         else {"n": 0, "node": None, "bands": None} for s in sets]
        return pa.array(rows, kind)

    return F.arrow_udf(sign, "n long, node long, bands array<long>")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first position in its group, where pairs of at least this Jaccard similarity are linked."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(count), sizes.astype(np.int64))
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[column]  # runs of one set only meet no other
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), np.float32)
    width = max(1, 4_000_000 // count)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [low, low + width]))
        block = np.zeros((count, min(width, int(column[-1]) + 1 - low)), np.float32)
        block[owner[here], column[here] - low] = 1
        common += block @ block.T
    link = np.empty((count, count), bool)
    rows = [slice(k, k + 256) for k in range(0, count, 256)]  # the wide numbers exist for a few rows at a time
    for r in rows:
        both = common[r].astype(np.float64)
        link[r] = 100 * both >= percent * (sizes[r, None] + sizes - both)
    np.fill_diagonal(link, True)
    root = np.arange(count)
    while True:
        near = np.concatenate([np.where(link[r], root, count).min(axis=1) for r in rows])
        if (near == root).all():
            return root
        root = near


def _link_group(size: int, percent: int):
    def link(group: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            sets = [shingles(t, size) for t in group.column("text").to_pylist()]
            nodes = [_identity(s) for s in sets]
            known = {node: k for k, (node, want) in enumerate(zip(nodes, group.column("node").to_pylist()))
                     if node == want}
            picked = list(known.values())
            roots = linked([sets[k] for k in picked], percent) if picked else []
        pairs = [(nodes[picked[k]], nodes[picked[r]]) for k, r in enumerate(roots) if k != r]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return link


def _families(sets: DataFrame) -> DataFrame:
    """Label the sets (node, bands) that agree on a band, over any number of others, with one of them: (node, root).

    A few bands find most families.  For the others a family counts as one set, so that a large group
    of near copies does not meet itself in every band.
    """
    first = _meeting(sets.select("node", F.slice("bands", 1, FIRST_BANDS).alias("bands")))
    merged = written(sets.join(sized(first), "node", "left").select("node", F.coalesce("root", "node").alias("family"), "bands"), "merged-sets")
    rest = F.slice("bands", FIRST_BANDS + 1, F.greatest(F.size("bands") - FIRST_BANDS, F.lit(0)))
    second = _meeting(merged.select(F.col("family").alias("node"), rest.alias("bands"))).withColumnRenamed("node", "family")
    roots = merged.select("node", "family").join(sized(second), "family", "left").select("node", F.coalesce("root", "family").alias("root"))
    alone = roots.groupBy("root").count().filter("count = 1").select("root")
    return written(roots.join(alone, "root", "left_anti").select("node", "root"), "families")


def _meeting(sets: DataFrame) -> DataFrame:
    """The components of sets (node, bands) with a band in common: (node, root)."""
    bands = sets.select("node", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .filter("low <> high").select("band", "low"), "bands")
    return components(bands.join(sized(shared, SHARED_BANDS), "band").select(F.col("node").alias("a"), F.col("low").alias("b")))


def _blocks() -> Column:
    """The number of blocks for a group of sets with n runs each."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")


def _block_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _groups(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of linked sets, (node, group), from the families (row_key, node, root, n) and texts (row_key, text)."""
    def links(tasks: DataFrame) -> DataFrame:
        """Compare all texts of the same task (root, i, j)."""
        found = texts.join(sized(written(tasks, "comparisons")), "row_key").select("root", "i", "j", "node", "text")
        return written(found.groupBy("root", "i", "j").applyInArrow(_link_group(size, percent), "a long, b long"), "links")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    families = members.groupBy("root").agg(_blocks().alias("blocks"), F.min_by(F.struct("row_key", "node"), "node").alias("first"))
    families = written(families, "family-blocks")
    members = written(members.join(sized(families.select("root", "blocks")), "root").withColumn("own", _block_of("blocks")), "members")
    own = members.select("row_key", "root", F.col("own").alias("i"), F.lit(0).alias("j"), "node")
    large = families.filter("blocks > 1")
    first = large.select("first.row_key", "root", every("blocks").alias("i"), F.lit(0).alias("j"), "first.node")
    near = links(own.unionByName(first))
    groups = components(near).select("node", F.col("root").alias("group"))
    if large.isEmpty():
        return groups

    parted = written(members.filter("blocks > 1").join(sized(groups), "node", "left").withColumn("group", F.coalesce("group", "node")), "parted")
    largest = (parted.groupBy("root", "group").agg(F.count("*").alias("sets")).groupBy("root")
               .agg(F.max_by("group", F.struct("sets", "group")).alias("largest")))
    rest = written(parted.join(sized(written(largest, "largest-groups")), "root").filter("group <> largest").select("row_key", "root", "blocks", "node", "n"), "rest")
    if rest.isEmpty():
        return groups
    counts = written(rest.groupBy("root").agg(_blocks().alias("rest_blocks")), "rest-blocks")
    counts = sized(counts)
    rest = rest.join(counts, "root").select("row_key", "root", every("blocks").alias("i"), _block_of("rest_blocks").alias("j"), "node")
    others = parted.join(counts, "root").select("row_key", "root", F.col("own").alias("i"), every("rest_blocks").alias("j"), "node")
    return components(near.unionByName(links(others.unionByName(rest).distinct()))).select("node", F.col("root").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose sets of word runs have a Jaccard similarity of percent/100 or more.

    Returns (doc_id, n_shingles, component_id, kept, row_key), a row for each row of docs.
    component_id is the smallest id that can be reached over links; kept marks its row, and of several
    texts under that id the one with the smallest row_key.  A text that is null or has no words has an
    empty set, is linked with nothing and is kept.  Equal sets are one node of the graph, whatever
    their number.  Rows with a null id take part; they are kept only if no row of their group has an
    id.  Sets are told apart by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    signed = written(
        source.select("doc_id", "row_key", _sign(size, band_count(percent), BAND_ROWS)("text").alias("s"))
        .select("doc_id", "row_key", "s.*"), "signatures")

    families = _families(written(signed.filter("node is not null").groupBy("node").agg(F.first("bands").alias("bands")), "sets"))

    members = written(
        signed.join(sized(families), "node").groupBy("node", "root")
        .agg(F.min("row_key").alias("row_key"), F.max("n").alias("n")), "members")
    groups = _groups(source.select("row_key", "text"), members, size, percent)

    labelled = written(
        signed.select("doc_id", "row_key", "n", "node").join(sized(groups), "node", "left")
        .withColumn("group", F.coalesce("group", "node")), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    smallest = written(labelled.filter("group is not null").groupBy("group")
                       .agg(F.min(order).alias("first"), F.count("*").alias("rows")).filter("rows > 1")
                       .select("group", F.col("first.doc_id").alias("first_id"), F.col("first.row_key").alias("first_key")), "smallest")
    return (
        labelled.join(sized(smallest), "group", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first_id", "doc_id").alias("component_id"),
                F.coalesce(F.col("row_key") == F.col("first_key"), F.lit(True)).alias("kept"), "row_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80, size: int = 5) -> DataFrame:
    """docs without near duplicates: of each group the row with the smallest id stays, with all its columns.

    Rows that repeat both id and text come out once.  Texts without words all stay.
    """
    key = unused(docs, "row_key")
    found = written(near_duplicates(docs, id_col, text_col, percent, size), "near-duplicates")
    dropped = found.filter(~F.col("kept")).select(F.col("row_key").alias(key)).distinct()
    kept = docs.withColumn(key, row_key(F.col(id_col), F.col(text_col))).join(sized(dropped), key, "left_anti")
    again = found.filter("kept").groupBy("row_key").count().filter("count > 1")
    if not again.isEmpty():
        kept = kept.dropDuplicates([key])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
