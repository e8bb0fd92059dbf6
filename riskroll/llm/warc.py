"""WARC archives: writing pages as records, and reading records back by verified boundaries.

The text that starts a record can also stand inside a page.  So a reader takes every occurrence as a
candidate, notes where the record that it would start ends, and keeps what the chain of records from
the start of the file reaches.  Candidates that follow each other without a gap form one stretch;
only the jumps between stretches are followed, and by doubling: after k rounds 2^k jumps are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.llm.common import sized, written

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
#: Payloads from this size on are stored once; later copies refer to the first.
LEAST_SHARED = 100


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of pages (page_id, url, html) to gzipped WARC files in path.

    The payload is the html in UTF-8; null is empty.  Of pages with equal payloads of LEAST_SHARED
    bytes or more, the one with the smallest id is stored as a response, and the others as revisits
    of it, without a payload.  Line breaks in a URL are written as %0A; a null URL has no header.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("length"), F.sha2(html, 256).alias("digest"))
    shared = written(rows.filter(F.col("length") >= LEAST_SHARED).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).filter("rows > 1").drop("rows"), "shared-payloads")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    record = F.concat(
        F.lit(MAGIC), _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(_header("WARC-Target-URI", F.regexp_replace("url", "[\r\n]+", "%0A")), F.lit("")),
        F.when(again, F.concat(_header("WARC-Refers-To", _urn(F.col("first"))),
                               F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"))).otherwise(""),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), F.lit("Content-Type: text/html\r\n"),
        _header("Content-Length", F.when(again, 0).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"), F.when(again, "").otherwise(F.col("html")))
    (rows.join(sized(shared), "digest", "left").select(record.alias("value"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in path: (file, header, payload), payload binary.

    Text that looks like a record but lies inside another
    one is part of that one's payload.  Reading stops at a record whose length leads nowhere.
    """
    # The numbers of the parts depend on how the files are dealt out, so text and number are written together, once.
    raw = written(spark.read.option("lineSep", MAGIC).text(path)
                  .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                          F.monotonically_increasing_id().alias("part")), "warc-text")
    head = F.substring_index("value", BREAK, 1)
    stated = F.expr(r"try_cast(regexp_extract(substring_index(value, '\r\n\r\n', 1), '(?im)^Content-Length:[ \t]*([0-9]+)', 1) AS long)")
    index = written(raw.select("file", "block", "part", F.octet_length("value").cast("long").alias("own"),
                               (F.octet_length(head) + len(BREAK) + stated + len(BREAK)).alias("wanted")), "warc-index")

    along = Window.partitionBy("file").orderBy("block", "part")
    size = len(MAGIC)
    spots = (
        index.withColumn("at", F.sum(F.col("own") + size).over(along) - F.col("own") - 2 * size)  # of the text that starts the record
        .withColumn("after", F.col("at") + size + F.col("wanted")).withColumn("first", F.row_number().over(along) == 1)
        .withColumn("linked", F.lag(F.col("after")).over(along) == F.col("at"))
        .withColumn("stretch", F.sum(F.when(F.coalesce("linked", F.lit(False)), 0).otherwise(1)).over(along)))
    spots = written(spots.filter(~F.col("first")), "warc-spots")  # what precedes the first candidate is no record

    ends = spots.groupBy("file", "stretch").agg(F.max(F.struct("at", "after"))["after"].alias("enter"))
    jumps = ends.join(spots.select("file", F.col("at").alias("enter"), F.col("stretch").alias("to")), ["file", "enter"])
    jumps = written(jumps.select("file", "stretch", "to", "enter"), "warc-jumps")
    reached = written(spots.filter("at = 0").select("file", "stretch", F.col("at").alias("enter")), "warc-reached")
    while not jumps.isEmpty():
        further = jumps.select("file", F.col("stretch").alias("to"), F.col("to").alias("then"), F.col("enter").alias("then_enter"))
        landed = reached.select("file", "stretch").join(jumps, ["file", "stretch"]).select("file", F.col("to").alias("stretch"), "enter")
        reached = written(reached.unionByName(landed).distinct(), "warc-reached")
        jumps = written(jumps.join(further, ["file", "to"]).select("file", "stretch", F.col("then").alias("to"), F.col("then_enter").alias("enter")), "warc-jumps")

    real = F.coalesce(F.col("at") >= F.col("enter"), F.lit(False)) & F.col("after").isNotNull()
    owned = (spots.join(reached, ["file", "stretch"], "left").withColumn("record", F.when(real, F.col("at")))
             .withColumn("owner", F.last("record", ignorenulls=True).over(along)))
    # Most records are one part.  The parts of the others, and candidates outside any record, are few.
    parts = F.count("*").over(Window.partitionBy("file", "owner"))
    owned = written(owned.withColumn("parts", parts).select("file", "part", "at", "owner", "parts"), "warc-parts")
    several = owned.filter("owner is null or parts > 1")
    text = raw.select("file", "part", "value")
    whole = text.join(sized(several.select("file", "part")), ["file", "part"], "left_anti").filter(F.col("value") != "")
    joined = (text.join(sized(several.filter("owner is not null").select("file", "part", "owner")), ["file", "part"])
              .groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("part", "value"))).alias("all"))
              .select("file", F.array_join(F.transform("all", lambda x: x["value"]), MAGIC).alias("value")))
    header = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract("header", r"(?im)^Content-Length:[ \t]*([0-9]+)", 1).cast("int")
    return (whole.select("file", "value").unionByName(joined).withColumn("header", header)
            .select("file", "header", F.substring(F.col("value").cast("binary"), F.octet_length("header") + len(BREAK) + 1, length).alias("payload")))


def _field(name: str) -> Column:
    """A header field of a record; empty if the record has none."""
    return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def page_records(records: DataFrame) -> DataFrame:
    """The pages of an archive: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Size and digest are those of the page's full payload; a revisit takes them from the response
    that it refers to.
    """
    def page(name: str) -> Column:
        return F.regexp_extract(_field(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    rows = written(records.select(
        page("WARC-Record-ID").alias("page_id"), page("WARC-Refers-To").alias("refers_to"), _field("WARC-Type").alias("record_type"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "warc-pages")
    copies = rows.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    stored = written(
        rows.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
        .join(sized(copies.select("refers_to").distinct()), "refers_to", "left_semi").dropDuplicates(["refers_to"]), "revisited")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (rows.filter("record_type = 'response'").select(*columns)
            .unionByName(copies.join(sized(stored), "refers_to", "left").select(*columns)))
