"""Quality rules with a ledger: every rule is evaluated once and leaves a bit, policies only combine bits.

The ledger holds a text's measurements and a mask of the rules that it fails.  A policy is a mask
of the rules that count, so a new version, or the question what one rule alone removes, needs no
second look at the texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.session import ship_package

#: Rules by bit, each as an SQL condition over the measurements that is true where a text fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "10 * n_capitals > 4 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "one_word_dominates": "5 * top_word > n_words and n_words >= 20",
}
BITS = {name: 1 << k for k, name in enumerate(RULES)}
#: The rules that no policy can switch off.
BASE = BITS["few_words"] | BITS["repeated_phrases"]
#: Policies by version: the rules that reject a text.
POLICIES = {"v1": BASE | BITS["symbols"], "v2": sum(BITS.values())}

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "top_word"]


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of the ledger's columns.

    Words are separated by ASCII white space.  n_repeat_words counts the words that lie in a run of
    three words found twice or more; n_dup_lines the lines with a word that equal an earlier one.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0,) * len(_MEASURES)
    counts = Counter(words)
    names = {w: k for k, w in enumerate(counts)}
    repeated = 0
    if len(words) >= 4:
        ids = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
        _, place = np.unique(ids[:-1] * len(names) + ids[1:], return_inverse=True)
        _, run, seen = np.unique(place[:-1] * len(names) + ids[2:], return_inverse=True, return_counts=True)
        again = seen[run] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(again)] |= again
        repeated = int(covered.sum())
    lines = [line for line in data.split(b"\n") if line.split()]
    joined = b"".join(words)
    return (len(words), len(joined.decode("utf-8", "surrogatepass")), sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
            len(lines), len(lines) - len(set(lines)), repeated,
            sum(n for w, n in counts.items() if len(w) > 2 and (s := w.decode("utf-8", "surrogatepass")).isupper()), max(counts.values()))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, the measurements, failed): one row for each row of docs.

    failed has the bits of the rules that the text fails.  A null text counts as an empty one,
    which fails for its few words only.
    """
    ship_package(docs.sparkSession)

    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t) for start in range(0, len(texts), 256) for t in texts.slice(start, 256).to_pylist()],
                        np.int64).reshape(-1, len(_MEASURES))
        return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(_MEASURES))], _MEASURES)

    found = docs.select(F.col(id_col).alias("doc_id"),
                        F.arrow_udf(measured, ", ".join(f"{m} long" for m in _MEASURES))(F.col(text_col)).alias("m"))
    mask = " + ".join(f"IF({rule}, {BITS[name]}, 0)" for name, rule in RULES.items())
    return found.select("doc_id", "m.*").withColumn("failed", F.expr(f"CAST({mask} AS long)"))


def passes(failed: Column, policy: int) -> Column:
    """Whether a text with these failure bits passes a policy."""
    return failed.bitwiseAND(F.lit(policy | BASE)) == 0


def ablation(ledger: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy removes: (rule, n_failed, n_only), from the ledger alone.

    n_only counts the texts that no other rule of the policy rejects, which would come back without
    the rule.  The masks are counted first, so the work after one pass grows with the rules.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy)).alias("mask")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit")) for name, bit in BITS.items() if bit & policy]
    return (masks.withColumn("r", F.explode(F.array(*rules))).groupBy("r.rule")
            .agg(F.sum(F.expr("IF(mask & r.bit <> 0, count, 0)")).alias("n_failed"),
                 F.sum(F.expr("IF(mask = r.bit, count, 0)")).alias("n_only")))
