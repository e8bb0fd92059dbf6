"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked.  A row's rank as a fraction of its
source places it among all rows, so every stretch of the common order has the sources in their
overall proportions, and so has every shard cut from it.  Ranks come from counts of small buckets of
the hash, never from one window over a source.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.llm.common import sized, written

#: Rows that a bucket has on average; a bucket is sorted by one task.
BUCKET_ROWS = 2000


def _ranked(rows: DataFrame, place: Column, order: list[str], group: str | None = None) -> DataFrame:
    """rows with `rank`, from 1, by place (0 to 1) within group, and `size`, the rows of the group.

    Equal places are ranked by order.  place must be spread evenly over a group.
    """
    groups = [group] if group else []
    sizes = rows.groupBy(*groups).agg(F.count("*").alias("size"))
    rows = rows.join(sized(written(sizes, "sizes")), groups) if groups else rows.withColumn("size", F.lit(sizes.first()[0]))
    rows = rows.withColumn("bucket", F.floor(place * F.ceil(F.col("size") / BUCKET_ROWS)))
    counts = rows.groupBy(*groups, "bucket").agg(F.count("*").alias("own"))
    before = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.select(*groups, "bucket", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before")), "bucket-counts")
    inside = Window.partitionBy(*groups, "bucket").orderBy(place, *order)
    return (rows.join(counts, [*groups, "bucket"]).withColumn("rank", F.col("before") + F.row_number().over(inside))
            .drop("bucket", "before"))


def interleave(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """Deal all rows of docs into shards that have the same mixture of sources and row counts at most one apart.

    Returns (doc_id, size, text_crc32, shard, slot); slot counts the rows of a shard from 0.  size is
    the UTF-8 bytes of the text plus one; a null text has none.  Rows of a null source are a source
    of their own.  Repeated rows are all dealt.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(source_col).alias("source"),
        (F.octet_length(text).cast("long") + 1).alias("size_bytes"), F.crc32(text).alias("text_crc32"))
        .withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size_bytes")), "shard-rows")
    even = F.shiftrightunsigned("shuffle", 11) / F.lit(float(1 << 53))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(float(1 << 53))  # else small sources would meet in one place
    ranked = _ranked(rows, even, ["doc_id", "text_crc32", "size_bytes"], "source")
    ranked = ranked.withColumn("fraction", (F.col("rank") - 1 + start) / F.col("size")).drop("rank", "size")
    ranked = _ranked(written(ranked, "fractions"), F.col("fraction"), ["source", "doc_id", "text_crc32", "size_bytes"])
    place = F.col("rank") - 1
    return (ranked.withColumn("shard", F.expr(f"CAST((rank - 1) * {shards} DIV size AS int)"))
            .select("doc_id", F.col("size_bytes").alias("size"), "text_crc32", "shard",
                    (place - F.expr(f"(shard * size + {shards} - 1) DIV {shards}")).alias("slot")))
