"""Toxicity classifier: averaged embeddings of character runs under a linear softmax.

A word's vector is the mean of the vectors of its character runs; a text's vector is the mean over
its words; a softmax turns it into a probability.  Vectors and softmax are trained together with
numpy.  A misspelt word shares most runs with the known one, and so its vector.  Everything up to
the softmax is linear, so a fitted model is one number for each run, and scoring a text averages
the numbers of its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.session import ship_package

BUCKETS = 1 << 16
#: Labelled rows that a fit may use, by class; they are chosen by a hash of the id.
MOST_TOXIC, MOST_CLEAN = 1500, 2500
_WORD = re.compile(r"[^\W_]+(?:['@$!*0-9]+[^\W_]+)*")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; characters that stand in for letters inside a word belong to it."""
    return _WORD.findall((text or "").lower())


def runs_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of three to five bytes of each marked word, and the word that each belongs to."""
    marked = [f"<{w}>".encode("utf-8", "surrogatepass") for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    owner, ends = np.repeat(np.arange(len(marked)), lengths), np.repeat(np.cumsum(lengths), lengths)
    buckets, owners = [], []
    for n in (3, 4, 5):
        count = max(0, len(data) - n + 1)
        mixed = np.full(count, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ data[k : k + count]) * np.uint32(0x01000193)
        whole = np.arange(count) + n <= ends[:count]
        buckets.append(((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))[whole].astype(np.int32))
        owners.append(owner[:count][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text as buckets and their shares, which add up to 1; a text without words is empty."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    buckets, owner = runs_of(words)
    share = 1 / np.bincount(owner, minlength=len(words))[owner] / len(words)
    found, place = np.unique(buckets, return_inverse=True)
    return found, np.bincount(place, share).astype(np.float32)


@dataclass
class Model:
    """weights: the log-odds that each bucket adds; bias: those of a text without words."""

    weights: np.ndarray
    bias: float


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float, dim: int = 2,
        epochs: int = 12, batch: int = 128, rate: float = 0.03, gain: float = 1000.0) -> Model:
    """Train embeddings and softmax together by Adam on small batches.

    share is the part of toxic texts among all labelled ones; the classes are weighted to match it.
    gain scales the mean vector, in which a few telling words are diluted.
    """
    labels = np.asarray(labels)
    full = np.array([k for k, (b, _) in enumerate(bags) if len(b)], np.int64)
    share = min(max(share, 1e-3), 1 - 1e-3)
    prior = np.log(np.array([1 - share, share], np.float32))
    if len(full) == 0 or len(np.unique(labels[full])) < 2:
        return Model(np.zeros(BUCKETS), float(prior[1] - prior[0]))
    importance = np.where(labels == 1, share / (labels[full] == 1).mean(), (1 - share) / (labels[full] == 0).mean())
    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.01, (dim, BUCKETS)).astype(np.float32), rng.normal(0, 0.5, (dim, 2)).astype(np.float32), prior]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(full), max(1, len(full) // batch)):
            step += 1
            vectors, softmax, bias = params
            lengths = np.array([len(bags[k][0]) for k in rows])
            column = np.concatenate([bags[k][0] for k in rows])
            value = np.concatenate([bags[k][1] for k in rows]) * np.float32(gain)
            row, starts = np.repeat(np.arange(len(rows)), lengths), np.cumsum(lengths) - lengths
            mean = np.stack([np.add.reduceat(value * v[column], starts) for v in vectors], 1)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - np.eye(2)[labels[rows]]) * importance[rows, None] / len(rows)
            back = (error @ softmax.T).astype(np.float32)
            slopes = [np.stack([np.bincount(column, value * back[row, d], BUCKETS) for d in range(dim)]),
                      mean.T @ error, error.sum(0)]
            pace = rate * (1 - epoch / epochs)
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k]).astype(np.float32)
                second[k] += 0.01 * (slope**2 - second[k]).astype(np.float32)
                params[k] = params[k] - np.float32(pace) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + np.float32(1e-8))
    vectors, softmax, bias = params
    return Model((gain * (softmax[:, 1] - softmax[:, 0]) @ vectors).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_clean: int = MOST_CLEAN) -> Model:
    """Fit a model to the texts of docs (doc_id, text) that labels (doc_id, toxic) marks.

    At most most_toxic and most_clean rows take part, whatever the size of the tables; their whole
    texts are turned into bags on the executors.  An id with several labels counts as toxic if one
    of them says so; rows with a null id or label are left out.
    """
    ship_package(docs.sparkSession)
    known = (labels.filter("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = known.agg(F.avg("toxic")).first()[0]
    picked = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in ((1, most_toxic), (0, most_clean))]

    def bags(texts: pa.Array) -> pa.Array:
        found = [bag(t) for t in texts.to_pylist()]
        kind = pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
        return pa.array([{"buckets": b, "shares": v} for b, v in found], kind)

    chosen = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    table = (chosen.select("doc_id", "toxic", F.arrow_udf(bags, "buckets array<int>, shares array<float>")("text").alias("bag"))
             .dropDuplicates(["doc_id"]).select("doc_id", "toxic", "bag.*").toArrow().sort_by("doc_id"))
    rows = list(zip(table.column("buckets").combine_chunks(), table.column("shares").combine_chunks())) if len(table) else []
    return fit([(b.values.to_numpy(), v.values.to_numpy()) for b, v in rows],
               np.array(table.column("toxic").to_pylist(), np.int64), 0.0 if share is None else float(share))


def toxicity(text: Column, model: Model) -> Column:
    """The probability, 0 to 1, that a text is toxic; texts that are null or have no words get the bias alone."""
    weights, bias = model.weights, model.bias

    def score(texts: pa.Array) -> pa.Array:
        known: dict[str, float] = {}
        out: list[float] = []
        for start in range(0, len(texts), 256):
            split = [words_of(t) for t in texts.slice(start, 256).to_pylist()]
            if len(known) > 60_000:
                known.clear()
            new = sorted(set(chain.from_iterable(split)) - known.keys())
            if new:
                buckets, owner = runs_of(new)
                known.update(zip(new, (np.bincount(owner, weights[buckets], len(new)) / np.bincount(owner, minlength=len(new))).tolist()))
            out += [sum(map(known.__getitem__, words)) / len(words) if words else 0.0 for words in split]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, np.float64) + bias, -50, 50))))

    return F.arrow_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of docs whose text scores below limit."""
    return docs.filter(toxicity(F.col(text_col), model) < limit)
