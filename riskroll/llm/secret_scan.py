"""Secret scan with a ledger of blobs: no text is scanned twice with the same version of a rule.

Texts are addressed by their SHA-256.  The ledger has a row for each blob and rule version that has
been scanned, with the spans found.  A scan looks only at pairs that the ledger lacks, whatever
number of documents or earlier versions of a document hold the blob, and joins the findings back to
all of them.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.llm.common import written

LEDGER = "blob string, rule string, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of pattern whose group has at least `least` characters; shorter ones are dropped.

    A changed rule needs a new version.  Patterns must not look beyond the match.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", _ASSIGN, 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),  # the length is in the pattern, else every short run is a match to place
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("key_block", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"(?:https?|ftp|ssh|postgresql|mysql|mongodb|redis|amqp)://[^\s/:@]+:[^\s/:@]+@"),
)


def _running_totals(numbers: Column) -> Column:
    """Sums of an array up to each place, in log2(length) passes: step k adds the sum of the k numbers before."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda k: k < F.size(numbers))
    return F.aggregate(steps, numbers, lambda sums, k: F.transform(
        sums, lambda total, place: total + F.when(place >= k, F.get(sums, place - k)).otherwise(0)))


def spans_of(text: Column, rule: Rule) -> Column:
    """The spans of a rule in a text, in code points, the end excluded.

    The text is cut behind each match, so the lengths of the pieces add up to the ends of the matches.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), F.lit(0))

    def placed(pieces: Column, ends: Column) -> Column:
        def span(piece: Column, place: Column) -> Column:
            end, length = F.get(ends, place), F.length(F.regexp_extract(piece, rule.pattern, 0))
            counted = F.length(F.regexp_extract(piece, rule.pattern, rule.group)) if rule.group else length
            return F.struct((end - length).alias("start"), end.alias("end"), (counted >= rule.least).alias("long_enough"))

        return F.transform(F.filter(F.transform(pieces, span), lambda s: s["long_enough"]),
                           lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    # a transform over one value gives it a name, so that it is computed once
    cut = F.transform(F.array(pieces), lambda p: F.struct(p.alias("pieces"), F.transform(p, F.length).alias("lengths")))
    summed = F.transform(cut, lambda c: F.struct(c["pieces"].alias("pieces"), _running_totals(c["lengths"]).alias("ends")))
    return F.transform(summed, lambda c: placed(c["pieces"], c["ends"]))[0]


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bring the ledger in this folder up to date with docs, and return the findings of each row.

    Returns (doc_id, blob, findings): findings are (start, order, end, kind) by start and then by the
    order of the rules.  A null text counts as an empty one.
    """
    spark = docs.sparkSession
    names = [r.name for r in rules]
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)  # a new ledger is empty
    paths = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paths = paths.withColumn("blob", F.sha2("text", 256))
    seen = (spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rule").isin(names))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    blobs = paths.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
    unseen = F.array_except(F.array(*map(F.lit, names)), F.coalesce("seen", F.array().cast("array<string>")))
    scanned = F.array(*[
        F.when(F.array_contains("unseen", r.name), F.struct(F.lit(r.name).alias("rule"), spans_of(F.col("text"), r).alias("spans")))
        for r in rules])
    (blobs.withColumn("unseen", unseen).filter(F.size("unseen") > 0)
     .select("blob", F.explode(scanned).alias("pair")).filter("pair is not null").select("blob", "pair.*")
     .write.mode("append").parquet(ledger))

    order = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.name, k)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (
        spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rule").isin(names) & (F.size("spans") > 0))
        .withColumn("order", order[F.col("rule")])
        .select("blob", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), F.col("order").alias("order"), s["end"].alias("end"), kinds[F.col("order")].alias("kind"))).alias("spans"))
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("findings")))
    nothing = F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")
    return (paths.select("doc_id", "blob").join(written(found, "findings"), "blob", "left")
            .select("doc_id", "blob", F.coalesce("findings", nothing).alias("findings")))
