"""WARC archives, URL filter, secret scan and shards."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskroll.llm import jobs, secret_scan, shards, url_filter, warc
from riskroll.llm.common import work_path


def test_pages_come_back_whole_from_the_archive(spark):
    inside = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    long = "<p>é</p>" * 50
    pages = [(5, "http://a/é", long), (2, "http://b", long), (9, "http://c\r\nX: y", long), (1, None, None), (3, "u", ""), (4, "u", "short"), (6, "u", "short"),
             (7, "u", inside), (8, "u", f"{inside * 3}tail WARC/1.0\r\n"), (10, "u", "WARC/1.0\r\nContent-Length: 99999\r\n\r\n"), (11, "u", "x" * 300_000), (12, "u", "\r\n\r\n")]
    path = work_path(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    records = warc.read_archive(spark, path)
    found = {r.page_id: r for r in warc.page_records(records).collect()}
    assert sorted(found) == sorted(p[0] for p in pages)
    for page, _, html in pages:
        data = (html or "").encode()
        r = found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest()), page
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page in (5, 9) else ("response", None))
    stored = {bytes(r.payload) for r in records.collect()}
    assert {(h or "").encode() for _, _, h in pages} <= stored


def test_archive_is_read_right_if_the_cluster_changes_meanwhile(spark):
    path = work_path(spark, "archive")
    pages = {k: f"page {k} {warc.MAGIC}" * (1 + k % 5) for k in range(600)}
    warc.write_archive(spark.createDataFrame([(k, None, html) for k, html in pages.items()], "page_id long, url string, html string").repartition(30), path)
    records = warc.read_archive(spark, path)
    names = ("spark.sql.files.openCostInBytes", "spark.sql.leafNodeDefaultParallelism")
    try:
        spark.conf.set(names[0], "100m")
        spark.conf.set(names[1], "3")
        found = [bytes(r.payload).decode() for r in records.collect()]
    finally:
        for name in names:
            spark.conf.unset(name)
    assert sorted(found) == sorted(pages.values())


def test_empty_archive(spark):
    path = work_path(spark, "test-archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.page_records(warc.read_archive(spark, path)).count() == 0


def plain_rule(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in url_filter.RULES if (h := r.split("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h):])]
    return host, path, max(fits, key=len, default=None)


def test_urls_are_split_and_judged_by_rules_first(spark):
    urls = ["http://WWW.Example.NET/en/1?x", "https://a.net", "a.net/en/", None, "", "http://b.org/fr/2#t", "http://example.com/de/?q", "x://y://z/a",
            "http://notexample.com/de/", "http://fr.org/FR/", "http://Éa.net/x\ny", "http://free.example/ok", "http://free.example/ok"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("score", F.lit("own"))
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(urls) and found[0].score == "own"
    for k, url in enumerate(urls):
        r, (host, path, rule) = found[k], plain_rule(url)
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == (url_filter.RULES[rule] if rule else r.verdict) and r.verdict in ("allow", "block")
    assert found[3].verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_the_character_models_tell_unknown_urls_apart(spark):
    rows = [(k, f"http://{'casino' if k % 2 else 'museum'}{k % 50}.{'bad' if k % 2 else 'good'}/{k}") for k in range(400)]
    rows += [(1000 + k, f"http://{'casino' if k % 2 else 'museum'}-x{k}.other/{k}") for k in range(100)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), rules={"bad/": "block", "good/": "allow"})
    found = judged.filter("page_id >= 1000").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in found) >= 95


def test_the_models_read_queries_and_urls_without_a_scheme(spark):
    rows = [(k, f"http://site{k % 50}.{'bad' if k % 2 else 'good'}/?{'casino' if k % 2 else 'museum'}={k}") for k in range(400)]
    rows += [(1000 + k, f"page.other/{k}#{'casino' if k % 2 else 'museum'}") for k in range(100)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), rules={"bad/": "block", "good/": "allow"})
    found = judged.filter("page_id >= 1000").collect()
    assert all(r.host == "" and r.rule is None for r in found)
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in found) >= 95


def plain_spans(text):
    found = []
    for kind, pattern, group, least in (("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                                        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
        found += [(m.start(), len(found) and kind, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    order = ["assign", "access", "hex"]
    return [f"{k}:{s}:{e}" for s, _, k, e in sorted(found, key=lambda x: (x[0], order.index(x[2])))]


#: Credentials made up for this test.
SECRETS = ["", None, "no secret here", "é password = 'hunter2hunter2' and Token:abc secret=token: abcdefgh", "AKIA" + "Q7" * 9 + " AKIAQ AKIA" + "Z" * 16,
           "deadbeef" * 4 + " " + "deadbeef" * 2 + "\n" + "0123456789abcdef" * 3, "api_key=" + "ab12" * 8 + " apikey: x API_KEY\" : \"" + "ff" * 13,
           "token=short token=short token=longenough token=longenough", "-----BEGIN RSA PRIVATE KEY-----", "日本 passwd:" + "a" * 50_000]


def test_spans_equal_a_plain_search(spark, corpus):
    docs = corpus([(k, t, "s") for k, t in enumerate(SECRETS + SECRETS)])
    ledger = work_path(spark, "test-ledger")
    found = {r.doc_id: r.findings for r in secret_scan.scan(docs, ledger).collect()}
    for k, t in enumerate(SECRETS + SECRETS):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in found[k] if s.order < 3] == plain_spans(t), t
    assert found[8][0].kind == "key_block"


def test_many_matches_in_one_text_take_time_in_proportion(spark, corpus):
    rule = secret_scan.RULES[0]

    def seconds(count):
        text = "".join(f"é token=made{k:07}up, " for k in range(count))  # made-up credentials
        docs = corpus([(1, text, "s")]).select(secret_scan.spans_of(F.col("text"), rule).alias("spans"))
        started = time.monotonic()
        spans = docs.first().spans
        taken = time.monotonic() - started
        assert len(spans) == count and text[spans[-1].start : spans[-1].end] == f"token=made{count - 1:07}up"
        return taken

    seconds(100)
    assert seconds(40_000) < 10 * seconds(5_000) + 2


def test_only_unseen_pairs_are_scanned(spark, corpus):
    ledger = work_path(spark, "test-ledger")
    docs = corpus([(1, SECRETS[3], "s"), (2, SECRETS[3], "s"), (3, "plain", "s")])
    first = secret_scan.scan(docs, ledger).count()
    pairs = lambda: spark.read.parquet(ledger).count()
    rules = len(secret_scan.RULES)
    assert (first, pairs()) == (3, 2 * rules)
    secret_scan.scan(docs.union(corpus([(1, "a new version", "s")])), ledger).collect()
    assert pairs() == 3 * rules
    newer = (*secret_scan.RULES[1:], secret_scan.Rule("assign", "password", version=2))
    again = secret_scan.scan(docs, ledger, newer).filter("doc_id = 1").first()
    assert pairs() == 3 * rules + 2 and [s.end - s.start for s in again.findings] == [8]


def test_shards_have_the_mixture_of_all_rows(corpus, monkeypatch):
    monkeypatch.setattr("riskroll.llm.shards.BUCKET_ROWS", 16)
    sources = ["big"] * 700 + ["mid"] * 250 + ["small"] * 40 + [None] * 8 + ["a", "b"]
    rows = [(k if k % 90 else None, None if k == 3 else f"text é {k % 400}", s) for k, s in enumerate(sources)] + [(5, "text é 5", "big")] * 2
    docs = corpus(rows)
    found = shards.interleave(docs, 8).collect()
    assert len(found) == len(rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    by_id = {r.doc_id: r for r in found}
    text = "text é 10".encode()
    assert (by_id[10].size, by_id[10].text_crc32) == (len(text) + 1, zlib.crc32(text)) and by_id[3].size == 1
    mixture = Counter((r.shard, sources[r.doc_id]) for r in found if r.doc_id)
    assert all(abs(mixture[s, "big"] - 700 / 8) <= 4 and abs(mixture[s, "mid"] - 250 / 8) <= 4 for s in range(8))
    assert sorted(map(tuple, shards.interleave(docs.repartition(5), 8).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert shards.interleave(docs.limit(0), 8).count() == 0


@pytest.mark.parametrize("job", ["archived_pages", "judged_urls", "secrets", "mixed_shards", "near_duplicate_groups", "benchmark_leaks"])
def test_jobs_run_on_odd_tables(spark, odd_dir, job):
    table = "pages" if job in ("archived_pages", "judged_urls") else "documents"
    found = getattr(jobs, job)(spark, odd_dir).count()
    assert found == jobs.table(spark, odd_dir, table).count() or job == "benchmark_leaks"
