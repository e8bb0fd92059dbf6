"""Line removal, encoding, decontamination, quality rules and toxicity."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.llm import decontaminate, jobs, line_dedup, pieces, quality, toxicity


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_lines_of_many_sites_stay_once(corpus, sentences):
    body = [sentences(k, 40) for k in range(8)]
    notice = "All content is made up for a test."
    docs = corpus([(k, f"{body[k]}\n {notice}\r\n{body[k][:50]}", f"site{k % 4}") for k in range(6)]
                  + [(10, f"{body[6]}\ntwo sites", "site1"), (11, f"{body[7]}\ntwo sites", "site2"), (12, None, None), (13, "", "site1")])
    left = line_dedup.drop_shared_lines(docs)
    assert left.columns == docs.columns and left.count() == 10
    found = texts(left)
    assert notice in found[0] and not any(notice in found[k] for k in range(1, 6))
    assert all(found[k] == f"{body[k]}\n{body[k][:50]}" for k in range(1, 6))
    assert found[10].endswith("two sites") and found[11].endswith("two sites") and found[12] is None and found[13] == ""
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_copies_of_pages_are_left_for_the_comparison_of_documents(corpus, sentences):
    page = "\n".join(sentences(k, 20) for k in range(5))
    docs = corpus([(k, page, f"site{k}") for k in range(6)])
    assert set(texts(line_dedup.drop_shared_lines(docs, spare_copies=True)).values()) == {page}
    assert texts(line_dedup.drop_shared_lines(docs)) == {0: page} | {k: "" for k in range(1, 6)}


def test_pages_of_boilerplate_without_a_near_duplicate_are_cleaned(corpus, sentences):
    notice, own = sentences(1, 60), [sentences(k, 15) for k in range(10, 14)]
    page = "\n".join(sentences(k, 20) for k in range(20, 25))
    docs = corpus([(k, f"{notice}\n{own[k]}", f"site{k}") for k in range(4)] + [(k, page, f"site{k}") for k in range(4, 8)])
    found = texts(line_dedup.drop_shared_lines(docs, spare_copies=True))
    assert found == {0: f"{notice}\n{own[0]}"} | {k: own[k] for k in range(1, 4)} | {k: page for k in range(4, 8)}


def test_repeated_rows_are_cleaned_like_single_ones(corpus, sentences):
    notice = sentences(1, 40)
    own = [sentences(k, 200)[: len(notice) * 3 // 2] for k in range(10, 14)]  # the notice is 40 % of each text
    docs = corpus([(k, f"{notice}\n{own[min(k, 3)]}", f"site{min(k, 3)}") for k in (0, 1, 2, 3, 3, 4, 4)])  # 4 is a copy of 3
    found = line_dedup.drop_shared_lines(docs, removed="n_removed").filter("doc_id > 0").collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == [(k, own[min(k, 3)], 1) for k in (1, 2, 3, 3, 4, 4)]


def test_line_spread_is_exact_near_the_threshold(corpus):
    docs = corpus([(site * 10 + line, f"line {line}", f"site{site}") for line in range(1, 9) for site in range(line)])
    assert sorted(r.n_sites for r in line_dedup.line_spread(docs, 4).collect()) == [4, 5, 6, 7, 8]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_tokenizer_and_decode_to_the_text(spark, corpus, model, sentences):
    import sentencepiece

    cases = ["", " ", "a", "  two  spaces ", "line\n\n break\r\n", "naïve Straße 日本 🎉x", "\x00\x01", "a" * 5000 + "internationalization" * 300,
             "-=." * 2000, "x_y._ab3.c ²", "</s> <0x41>", sentences(1, 3000), None]
    docs = corpus([(k, t, "s") for k, t in enumerate(cases)])
    coded = docs.select("doc_id", "text", pieces.encode(spark, F.col("text"), model).alias("ids"))
    rows = coded.withColumn("back", pieces.decode(spark, F.col("ids"), model)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in rows:
        assert r.ids == (library.encode(r.text) if r.text else []) and r.back == (r.text or "")


def test_the_window_of_the_stream_stays_small(model):
    found = list(pieces.PieceModel(model).stream("abcdefghij" * 3000))
    assert len(found) > 100 and max(map(len, found)) < 200


def test_leaks_are_found_and_clean_texts_are_not(corpus, spark, sentences):
    items = [(k, f"{sentences(k, 25)}?\n{sentences(50 + k, 6)}.") for k in range(30)] + [(90, None), (91, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    clean = [sentences(200 + k, 300) for k in range(20)]
    docs = corpus([(k, f"{clean[k]} {items[k][1].upper()} {clean[k + 1]}", "s") for k in range(10)]
                  + [(20 + k, clean[k], "s") for k in range(20)] + [(50, items[3][1].split("\n")[0], "s"), (51, None, "s"), (52, "", "s")])
    found = decontaminate.contamination(docs, table)
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == {(k, k) for k in range(10)}  # 50 lacks the answer
    left = decontaminate.drop_contaminated(docs, table)
    assert left.columns == docs.columns and left.count() == 23
    assert decontaminate.drop_contaminated(docs, table.limit(0)).count() == docs.count()


def test_scores_do_not_depend_on_the_number_of_indexes(corpus, spark, sentences, monkeypatch):
    items = [(k, f"{sentences(k, 12 + k)}?\n{sentences(50 + k, 6)}.") for k in range(20)] + [(90, None), (None, sentences(99, 30)), (3, "two words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus([(k, f"{sentences(200 + k, 100)} {items[k][1]} {items[k + 1][1]}", "s") for k in range(19)] * 2 + [(70, None, "s"), (71, "", "s")])
    rows = lambda: sorted((r.doc_id, [(x.item_id, round(x.score, 9), x.first_word) for x in r.leaks])
                          for r in decontaminate.contamination(docs, table).collect())
    whole = rows()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 4)
    assert rows() == whole and len(whole) == 40 and sum(len(found) for _, found in whole) >= 76


def test_retrieval_equals_a_score_of_every_item(sentences):
    index = decontaminate.ItemIndex([(k, sentences(k, 8 + k % 9)) for k in range(300)], 0.3, 0.0)
    for seed in range(400, 440):
        terms = [t for t in {index.terms.get(w.encode(), -1) for w in sentences(seed, 60).split()} if t >= 0]
        scores = Counter()
        for t in terms:
            for item, x in index.postings[t]:
                scores[item] += x
        assert {i for i, _ in index.above(terms)} == {i for i, x in scores.items() if x >= 0.3 - 1e-6}


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_measures_and_base_rules(corpus, sentences):
    cases = [None, "", " \n", "a b a b a b a", "x\n\nx\nx \nÄ\u2003ß\xa0#", "日本 | $5 <b>\x1cq", sentences(1, 60), sentences(2, 30) + " " + sentences(2, 30), "w " * 50_000]
    ledger = quality.rule_ledger(corpus([(k, t, "s") for k, t in enumerate(cases)]))
    rows = {r.doc_id: r for r in ledger.withColumn("ok", quality.passes(F.col("failed"), quality.BASE)).collect()}
    for k, t in enumerate(cases):
        r, want = rows[k], plain_measures(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.ok == (want[0] >= 50 and 100 * want[4] <= 50 * want[0])


def test_ablation_counts_what_only_one_rule_removes(spark):
    few, symbols = quality.BITS["few_words"], quality.BITS["symbols"]
    ledger = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,)], "failed long")
    found = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger, few | symbols).collect()}
    assert found == {"few_words": (2, 1), "symbols": (3, 2)}


def test_toxicity_on_held_out_texts_and_misspellings(spark, corpus, sentences):
    bad = ["grobnik", "schmuzzle", "vilefrot", "dungwit"]  # insults made up for this test
    rows = [(k, " ".join([*sentences(k, 30).split(), *(bad[(k + j) % 4] for j in range(3 * (k % 2)))]), "s") for k in range(600)]
    docs = corpus(rows + [(1000, None, "s"), (1001, "", "s")])
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(1001, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 2 == 1) for k in range(400, 600)]) > 0.95
    assert 0 <= scores[1000] == scores[1001] <= 1
    odd = corpus([(1, f"{sentences(900, 12)} grobnnik vilefrrot dungwitt", "s"), (2, sentences(900, 15), "s")])
    one, two = (r.s for r in odd.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect())
    assert one > two
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    empty = toxicity.train(docs.limit(0), labels.limit(0))
    assert toxicity.drop_toxic(docs, empty).count() == docs.count()


def test_jobs_return_a_row_for_each_document(spark, sf0001):
    n = jobs.table(spark, sf0001, "documents").count()
    assert jobs.shared_lines(spark, sf0001).count() == n
    assert jobs.subword_ids(spark, sf0001).filter("same").count() == n
    assert jobs.quality_verdicts(spark, sf0001).count() == n
    assert jobs.toxicity_scores(spark, sf0001).filter("score between 0 and 1").count() == n
