"""Benchmark decontamination: BM25 retrieval of test items for every training passage, then an overlap check.

The test items are indexed; every passage of every document is a query.  Scores are shares of what
an item would score against itself, so one threshold serves short and long items.  Block maxima
rule out most passages with one vector sum; block-max WAND retrieves all items above the threshold
for the rest.  A retrieved item counts only if the passage holds both its question and its answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.common import unused, written
from riskroll.session import ship_package

#: Share of an item's own score that a passage must reach, and of the word pairs of its question and answer.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.6
#: Test items that one index holds, about; more are handled in several passes over the documents.
INDEX_ITEMS = 5000
BLOCKS = 64
_K1, _B = 1.2, 0.75
_LEAK = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, first_word: long>"
#: ASCII characters other than letters and digits part words.
_MARKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_MARKS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and answer: the answer is the last line, else the last sentence, else the second half."""
    for cut in (text.rstrip().rfind("\n"), text.rstrip(" .!?\n").rfind(". ")):
        question, answer = _words(text[: max(cut, 0)]), _words(text[max(cut, 0) :])
        if len(question) > 1 and len(answer) > 1:
            return question, answer
    words = _words(text)
    return words[: len(words) // 2 + 1], words[len(words) // 2 :]


@dataclass(frozen=True)
class Statistics:
    """Counts over all test items, so that a score does not depend on the index that holds an item."""

    items: int
    words: int
    longest: int
    seen: Mapping[bytes, int]  # items with a word

    @staticmethod
    def of(texts: list[str]) -> Statistics:
        counts = [Counter(_words(t)) for t in texts]
        lengths = [sum(c.values()) for c in counts if c]
        return Statistics(len(lengths), sum(lengths), max(lengths, default=0), Counter(w for c in counts for w in c))


class ItemIndex:
    """Inverted index of test items with block maxima."""

    def __init__(self, items: list[tuple[int, str]], least_score: float, least_overlap: float, whole: Statistics | None = None):
        items = [(i, t) for i, t in items if _words(t)]
        self.ids, self.least_score, self.least_overlap = [i for i, _ in items], least_score, least_overlap
        counts = [Counter(_words(t)) for _, t in items]
        lengths = [sum(c.values()) for c in counts]
        whole = whole or Statistics.of([t for _, t in items])
        mean = whole.words / max(1, whole.items)
        seen = {w: whole.seen[w] for c in counts for w in c}
        self.stride = max(8, whole.longest)
        self.block = max(1, math.ceil(len(items) / BLOCKS))
        self.terms = {w: k for k, w in enumerate(seen)}
        self.postings: list[list[tuple[int, float]]] = [[] for _ in seen]
        self.bounds = np.zeros((len(seen), BLOCKS), np.float32)  # the most that a term adds to an item of a block
        for item, (own, length) in enumerate(zip(counts, lengths)):
            impact = {w: math.log1p((whole.items - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (_K1 + 1)
                      / (n + _K1 * (1 - _B + _B * length / mean)) for w, n in own.items()}
            full = sum(impact.values())
            for w, x in impact.items():
                t = self.terms[w]
                self.postings[t].append((item, x / full))
                self.bounds[t, item // self.block] = max(self.bounds[t, item // self.block], x / full)
        self.most = self.bounds.max(axis=1, initial=0).tolist()
        self.parts = [[set(zip(p, p[1:])) for p in question_and_answer(t)] for _, t in items]

    def above(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score least_score or more against a bag of distinct terms, by block-max WAND."""
        found, least = [], self.least_score - 1e-6
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound = 0.0
            for last, (pivot, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    break
            else:
                return found
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            block = pivot // self.block
            if sum(float(self.bounds[t, block]) for _, _, t in cursors[: last + 1]) < least:
                target = min([(block + 1) * self.block, *(c[0] for c in cursors[last + 1 : last + 2])])
            elif cursors[0][0] == pivot:
                score = sum(self.postings[t][at][1] for _, at, t in cursors[: last + 1])
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for cursor in cursors[: last + 1]:
                posting, at = self.postings[cursor[2]], cursor[1]
                while at < len(posting) and posting[at][0] < target:
                    at += 1
                cursor[0], cursor[1] = (posting[at][0], at) if at < len(posting) else (-1, at)
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def search(self, text: str | None) -> list[dict]:
        """The items that a text holds, each with its best passage.

        Passages are two strides long and start one stride apart, so that every run of words as
        long as an item lies in one of them.
        """
        words = _words(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(terms >= 0)
        if not len(places):
            return []
        pairs = np.unique(places // self.stride * len(self.terms) + terms[places])
        cells, known = pairs // len(self.terms), pairs % len(self.terms)
        bounds = np.zeros((len(words) // self.stride + 2, BLOCKS), np.float32)
        firsts = np.flatnonzero(np.diff(cells, prepend=-1))
        bounds[cells[firsts]] = np.add.reduceat(self.bounds[known], firsts, axis=0)
        best: dict[int, dict] = {}
        for cell in np.flatnonzero((bounds[:-1] + bounds[1:]).max(axis=1) >= self.least_score - 1e-4).tolist():
            inside = np.unique(known[slice(*np.searchsorted(cells, [cell, cell + 2]))])
            if self.bounds[inside].sum(axis=0).max() < self.least_score - 1e-4:
                continue  # the two halves share terms, which counted twice
            hits = self.above(inside.tolist())
            if hits:
                passage = words[cell * self.stride : (cell + 2) * self.stride]
                present = set(zip(passage, passage[1:]))
                for item, score in hits:
                    question, answer = (len(p & present) / len(p) if p else 1.0 for p in self.parts[item])
                    if min(question, answer) >= self.least_overlap and score > best.get(item, {"score": -1})["score"]:
                        best[item] = {"item_id": self.ids[item], "score": score, "question_overlap": question,
                                      "answer_overlap": answer, "first_word": cell * self.stride}
        return [best[k] for k in sorted(best)]


def contamination(docs: DataFrame, items: DataFrame, name: str = "leaks",
                  least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """docs with one more column: the test items (item_id, text) that each text holds.

    The column is an array of (item_id, score, question_overlap, answer_overlap, first_word), empty
    for clean texts and for texts that are null or empty.  Items without words are ignored.  A text
    is searched as a whole, and against all items: about INDEX_ITEMS of them at a time, with counts
    over all items.  The driver holds one index at a time.
    """
    ship_package(docs.sparkSession)
    passes = max(1, math.ceil(items.count() / INDEX_ITEMS))
    if passes == 1:
        return docs.withColumn(name, _searcher(ItemIndex(_listed(items), least_score, least_overlap))("text"))

    dealt = written(items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("part"),
                                 F.arrow_udf(_word_list, "array<binary>")("text").alias("words")).filter("size(words) > 0"), "test-items")
    sums = dealt.agg(F.count("*"), F.sum(F.size("words")), F.max(F.size("words"))).first()
    words = dealt.select("part", F.explode(F.array_distinct("words")).alias("word"))
    seen = written(words.groupBy("word").agg(F.count("*").alias("items"), F.collect_set("part").alias("parts")), "item-words")
    key = unused(docs, "text_key")
    texts = docs.select(F.sha2("text", 256).alias(key), "text")
    found = []
    for part in range(passes):
        counts = {bytes(r.word): r.items for r in seen.filter(F.array_contains("parts", F.lit(part).cast("long"))).toLocalIterator()}
        index = ItemIndex(_listed(dealt.filter(F.col("part") == part)), least_score, least_overlap, Statistics(*(n or 0 for n in sums), counts))
        leaks = texts.select(key, _searcher(index)("text").alias("found"))
        found.append(written(leaks.filter(F.size("found") > 0).dropDuplicates([key]), "leaks"))
    leaks = reduce(DataFrame.unionByName, found).groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("found"))).alias(name))
    return (docs.withColumn(key, F.sha2("text", 256)).join(leaks, key, "left")
            .select(*[F.col(f"`{c}`") for c in docs.columns], F.coalesce(name, F.array().cast(f"array<{_LEAK}>")).alias(name)))


def _listed(items: DataFrame) -> list[tuple[int, str]]:
    return sorted((r.item_id if r.item_id is not None else -1, r.text or "") for r in items.select("item_id", "text").collect())


def _word_list(texts: pa.Array) -> pa.Array:
    return pa.array([_words(t) for t in texts.to_pylist()], pa.list_(pa.binary()))


def _searcher(index: ItemIndex):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                               ("answer_overlap", pa.float64()), ("first_word", pa.int64())]))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.search(t) for start in range(0, len(texts), 256)
                         for t in texts.slice(start, 256).to_pylist()], kind)

    return F.arrow_udf(search, f"array<{_LEAK}>")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs whose text holds no test item."""
    name = unused(docs, "leaks")
    return contamination(docs, items, name).filter(F.size(name) == 0).drop(name)
