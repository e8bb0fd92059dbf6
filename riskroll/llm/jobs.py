"""Corpus jobs: each applies one operator to the tables of a folder and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import (decontaminate, line_dedup, minhash, pieces, pii, quality, secret_scan, shards, toxicity,
                          url_filter, warc)
from riskroll.llm.common import work_path

#: Every fifth document, by a hash of its id, is kept from training.
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def model_path() -> str:
    """The SentencePiece model in the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that several sources share: (doc_id, text, n_removed)."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents"), removed="n_removed").select("doc_id", "text", "n_removed")


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword ids, and whether they decode to the same text: (doc_id, n_ids, ids, same)."""
    docs = table(spark, folder, "documents")
    coded = docs.select("doc_id", "text", pieces.encode(spark, F.col("text"), model_path()).alias("ids"))
    # The expression between the two functions keeps Spark from chaining them, which would encode every text twice.
    back = pieces.decode(spark, F.coalesce("ids", F.array().cast("array<int>")), model_path())
    return coded.select("doc_id", F.size("ids").alias("n_ids"), "ids", (back == F.coalesce("text", F.lit(""))).alias("same"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list size, digest and record type of each."""
    path = work_path(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_archive(spark, path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold: (doc_id, item_id, score, question_overlap, answer_overlap, first_word)."""
    found = decontaminate.contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, at a similarity of 0.85 on runs of five words."""
    found = minhash.near_duplicates(table(spark, folder, "documents"), percent=85).drop("row_key")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with host, path, rule and verdict."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def _spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document, from a new ledger."""
    found = secret_scan.scan(table(spark, folder, "documents"), work_path(spark, "ledger"))
    base = F.filter("findings", lambda s: s["order"] < 3)
    count = lambda k: F.size(F.filter("findings", lambda s: s["order"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_spelled(base), 256).alias("base_sha256"), _spelled(F.col("findings")).alias("spans"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards with the same mixture of sources."""
    return shards.interleave(table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """A model fitted to the labelled documents that are not held out."""
    return toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: (doc_id, held_out, score, predicted)."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, folder))
    return (table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current policy."""
    ledger = quality.rule_ledger(table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes(F.col("failed"), quality.BASE)).alias("base_failed"),
                         quality.passes(F.col("failed"), quality.POLICIES["v2"]).alias("kept"), "failed")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))
    named = lambda spans: F.transform(spans, lambda s: F.struct(kinds[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{pii.KINDS[k]}") for k in range(pii.BASE_KINDS)],
                        F.sha2(_spelled(named(F.col("base"))), 256).alias("base_sha256"),
                        _spelled(named(F.array_sort(F.concat("base", "added")))).alias("spans"))
