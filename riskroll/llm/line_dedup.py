"""Removal of boilerplate: lines that many sites share.

How far a line spreads is the number of distinct sites with it.  HyperLogLog sketches of the sites
are merged for each line; lines whose estimate is near the threshold are counted exactly.  The
document with the smallest id keeps the line, so nothing vanishes from the corpus as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.llm.common import BROADCAST_ROWS, row_key, sized, unused, written
from riskroll.llm.minhash import near_duplicates

SKETCH_BITS = 12
#: Share of a text's characters in shared lines from which it may be a copy of a page, not a page with boilerplate.
COPY_SHARE = 0.7


def _line_keys(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """A row for each line with a visible character: its two hashes stand for the text between outer white space."""
    lines = docs.select(
        F.col(id_col).alias("doc_id"), F.col(site_col).cast("string").alias("site"),
        row_key(F.col(id_col), F.col(text_col)).alias("row_key"), F.length(text_col).alias("text_chars"),
        F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
    bare = F.trim(F.regexp_replace("line", "[\t\r]", " "))
    return (lines.withColumn("line", bare).filter("line <> ''")
            .select("doc_id", "site", "row_key", "text_chars", "place", F.length("line").alias("chars"),
                    F.xxhash64("line").alias("line_a"), F.hash("line").alias("line_b")))


def line_spread(docs: DataFrame, least_sites: int = 3, id_col: str = "doc_id", text_col: str = "text",
                site_col: str = "source") -> DataFrame:
    """The lines found on least_sites sites or more: (line_a, line_b, n_sites, first_doc).

    n_sites is exact near the threshold and an estimate above it.  A null site counts as none.
    """
    lines = _line_keys(docs, id_col, text_col, site_col)
    slack = max(1, math.ceil(least_sites * 4 * 1.04 / 2 ** (SKETCH_BITS / 2)))
    spread = written(
        lines.groupBy("line_a", "line_b")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("n_sites"), F.min("doc_id").alias("first_doc"))
        .filter(F.col("n_sites") >= least_sites - slack).filter("n_sites > 1"), "line-spread")
    near = spread.filter(F.col("n_sites") <= least_sites + slack).select("line_a", "line_b")
    exact = (lines.select("line_a", "line_b", "site").join(sized(near), ["line_a", "line_b"])
             .groupBy("line_a", "line_b").agg(F.countDistinct("site").alias("exact")))
    return (spread.join(exact, ["line_a", "line_b"], "left")
            .select("line_a", "line_b", F.coalesce("exact", "n_sites").alias("n_sites"), "first_doc")
            .filter(F.col("n_sites") >= least_sites))


def drop_shared_lines(docs: DataFrame, least_sites: int = 3, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", removed: str | None = None, spare_copies: bool = False) -> DataFrame:
    """docs with boilerplate lines taken out of the texts; all rows and other columns stay.

    A line on least_sites sites or more stays only in the document with the smallest id.  Null and
    empty texts stay as they are.  removed names a further column with the number of lines taken out.

    spare_copies leaves copies of whole pages as they are, for a comparison of whole documents that
    comes later: texts that consist of such lines for the most part (COPY_SHARE) and have a near
    duplicate that stays as it is, too.
    """
    shared = written(line_spread(docs, least_sites, id_col, text_col, site_col), "shared-lines")
    other = ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
    found = (  # a set, as repeated rows have one row_key
        _line_keys(docs, id_col, text_col, site_col).join(sized(shared), ["line_a", "line_b"])
        .groupBy("row_key").agg(F.max("text_chars").alias("text_chars"), F.collect_set(F.struct("place", "chars", other.alias("other"))).alias("lines")))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    cuts = written(found.select(
        "row_key", (chars >= COPY_SHARE * F.col("text_chars")).alias("mostly"),
        F.transform(F.filter("lines", lambda line: line["other"]), lambda line: line["place"]).alias("places")), "line-cuts")
    if spare_copies:
        copies = _copies(docs, cuts.filter("mostly or size(places) = 0").select("row_key"), id_col, text_col)
        cuts = cuts.join(sized(copies), "row_key", "left_anti")
    key, places = unused(docs, "row_key"), unused(docs, "places")
    cuts = cuts.filter("size(places) > 0").select(F.col("row_key").alias(key), F.col("places").alias(places))
    if (cuts.agg(F.sum(F.size(places) + 4)).first()[0] or 0) <= 4 * BROADCAST_ROWS:  # counted in numbers, as rows differ in size
        cuts = F.broadcast(cuts)
    text = F.col(f"`{text_col}`")
    cut = F.col(places).isNotNull()
    joined = docs.withColumn(key, row_key(F.col(f"`{id_col}`"), text)).join(cuts, key, "left")
    columns = [F.when(cut, _without(text, F.col(places))).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
               for c in docs.columns]
    return joined.select(*columns, *([F.when(cut, F.size(places)).otherwise(0).alias(removed)] if removed else []))


def _copies(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The keys (row_key) of texts that have a near duplicate among the texts of all keys; a repeated row is none."""
    texts = docs.select(row_key(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("row_key"), F.col(f"`{text_col}`").alias("text"))
    found = near_duplicates(written(texts.join(sized(keys), "row_key"), "copy-texts"), "row_key", "text")
    return written(found.filter("doc_id <> component_id").select(F.explode(F.array("doc_id", "component_id")).alias("row_key")).distinct(), "copies")


def _without(text: Column, places: Column) -> Column:
    """text without the lines at these places."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, place: ~F.array_contains(places, place)), "\n")
