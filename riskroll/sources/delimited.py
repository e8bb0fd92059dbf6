"""CSV files read in parallel, also when quoted values hold line breaks.

Spark splits a file at line breaks.  A line break belongs to a value if an odd number of quote
characters comes before it.  Most files have no such line, and Spark's own splitting reader takes
them.  For the others the number of quotes in each split of the file, added up over the splits, tells
every task whether it begins inside a value, and only the lines of broken records are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.session import stored

OPTIONS = {"header": "true", "inferSchema": "false", "escape": '"'}


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The column names of a CSV file or folder."""
    return spark.read.options(**OPTIONS).csv(path).columns


def _quotes(line: Column) -> Column:
    return (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a CSV file or folder with header lines, every column as text.

    Quotes inside values must be doubled, and a header must be one line.  A record that a line break
    splits is as large as its lines together: a quote that is never closed runs to the end of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if lines.filter(_quotes(F.col("value")) == 1).isEmpty():
        return spark.read.options(**OPTIONS).csv(path)

    names = header_of(spark, path)
    # Places are written with the lines: another scan may cut the file elsewhere.
    lines = stored(lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("line"), "value", _quotes(F.col("value")).alias("odd")), "csv-lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each split
    splits = (lines.groupBy("file", "block").agg(F.sum("odd").alias("odd_lines"))
              .select("file", "block", F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    counted = (lines.withColumn("seen", F.coalesce(F.sum("odd").over(inside), F.lit(0))).join(splits, ["file", "block"])
               .withColumn("seen", F.col("before") + F.col("seen")))
    broken = (F.col("odd") == 1) | (F.col("seen") % 2 == 1)
    joined = (counted.filter(broken).groupBy("file", F.floor(F.col("seen") / 2).alias("record"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
              .select(F.array_join(F.transform("lines", lambda l: l["value"]), "\n").alias("value")))
    records = counted.filter(~broken).select("value").unionByName(joined).select(F.regexp_replace("value", "\r$", "").alias("value"))
    first = lines.filter("block = 0").orderBy("line").select(F.regexp_replace("value", "\r$", "")).first()[0]
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    parsed = F.from_csv("value", F.lit(schema), {"escape": '"'})
    return records.filter((F.col("value") != first) & (F.trim("value") != "")).select(parsed.alias("r")).select("r.*")
