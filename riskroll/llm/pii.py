"""Personal data in texts: fixed patterns, and further spans that weak labelers vote for.

Numbers, names and spelled-out mail addresses that no fixed pattern covers are candidates.  Labelers
(patterns, word lists, the words around) vote for or against each one, or abstain.  Nobody has marked
the truth, so expectation-maximisation estimates from all votes of the corpus how often each labeler
speaks up on personal and on other spans.  The probabilities that follow train the final classifier,
which also knows traits that no labeler looks at.  Both fits work on counts of distinct patterns of
votes and traits, of which there are at most 2**len(BITS), whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.llm.common import written
from riskroll.session import ship_package

#: In the order in which spans with the same start are listed; the first four are fixed patterns.
KINDS = ("email", "ip", "card", "phone", "number", "name", "mail")
BASE_KINDS = 4
#: Labelers that vote for a span, labelers that vote against it, and traits that only the classifier uses.
FOR, AGAINST = ("known_shape", "given_name", "cue", "near_personal_data"), ("odd_shape", "other_cue", "common_word")
BITS = (*FOR, *AGAINST, "is_number", "is_name", "grouped", "long", "quoted")

#: Made-up spans of each class with which the estimate of the labelers begins.
PRIOR_SPANS = 100

#: Common given names; pass others for other corpora.
GIVEN_NAMES = frozenset(
    "Alice Ahmed Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima "
    "Francisco Hans Ivan James Jan Jean Jennifer John Jose Joseph Juan Julia Karen Klaus Laura Linda Lisa Lucas Luis Maria Marie Mark "
    "Mary Maximilian Michael Mohammed Nicolas Olga Patricia Paul Peter Pierre Richard Robert Sarah Sofia Stefan Susan Thomas William".split())
_COMMON = frozenset(
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April June July August September October November "
    "December New North South East West Saint Street Road Avenue University Institute Company Bank License Version The This That".split())

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED = re.compile(r"\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<!\w)[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?!\w)")
_NAME = re.compile(r"(?<!\w)[A-Z][a-zà-ÿ]++(?:[\x20-][A-Z][a-zà-ÿ]++){1,3}+(?!\w)")

_KNOWN_SHAPE = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3}[\x20.-]?[0-9]{3,5}")
_ODD_SHAPE = re.compile(r"([0-9])\1*|(?:19|20)[0-9]{2}[./-]?[01][0-9][./-]?[0-3][0-9]|[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2}.*")
_CUE = re.compile(r"(?i)\b(?:phone|tel|telefon|mobile|fax|call|ssn|passport|social security|account|iban|e-?mail|contact|name|mr|mrs|ms|dr|dear|herr|frau|signed)\b[^\n]{0,12}$")
_OTHER_CUE = re.compile(r"(?i)(?:\b(?:isbn|issn|doi|version|order|invoice|page|total|token|hash|build|id)\b[^\n]{0,12}|[=/#$€£_])$")


def _addresses(text: str, ends: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses, found from their second half, so that a long word is looked at once."""
    last = 0
    for found in ends.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, ordered."""
    found = [(start, 0, end) for start, end in _addresses(text, _DOMAIN)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int]], names: frozenset[str] = GIVEN_NAMES) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, votes and traits as bits) of spans that touch no base span, ordered."""
    found = [(m.start(), 4, m.end()) for m in _NUMBER.finditer(text)]
    found += [(m.start(), 5, m.end()) for m in _NAME.finditer(text)]
    found += [(start, 6, end) for start, end in _addresses(text, _SPELLED)]
    out, next_base, reach = [], 0, 0
    for start, kind, end in sorted(found):
        while next_base < len(base) and base[next_base][0] < end:
            reach = max(reach, base[next_base][2])
            next_base += 1
        if reach > start:
            continue
        span, before = text[start:end], text[max(0, start - 40):start]
        words = re.split(r"[\x20-]", span) if kind == 5 else []
        number = kind == 4
        signs = (
            kind == 6 or number and bool(_KNOWN_SHAPE.fullmatch(span)), bool(words) and words[0] in names, bool(_CUE.search(before)),
            start - reach < 80 and reach > 0 or next_base < len(base) and base[next_base][0] - end < 80,
            number and (bool(_ODD_SHAPE.fullmatch(span)) or 14 <= len(_digits(span)) <= 19), bool(_OTHER_CUE.search(before)),
            any(w in _COMMON for w in words),
            number, kind == 5, number and not span.isdigit(), end - start > 16, before[-1:] in ("'", '"', "(", "<"))
        out.append((start, kind, end, sum(1 << k for k, sign in enumerate(signs) if sign)))
    return out


def _bits(patterns: np.ndarray, low: int, high: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(low, high) & 1).astype(np.float64)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a span is personal data, for each pattern of votes, by expectation-maximisation.

    A labeler is known by how often it votes on personal and on other spans.  PRIOR_SPANS made-up spans
    of each class, on which labelers vote as meant, keep the classes from trading places.
    """
    votes, labelers = _bits(patterns, 0, len(FOR) + len(AGAINST)), len(FOR) + len(AGAINST)
    meant = np.arange(labelers) < len(FOR)
    prior = np.array([np.where(meant, 0.05, 0.5), np.where(meant, 0.5, 0.05)])  # other spans, personal spans
    rates, share = prior.copy(), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(rates[1] / rates[0]) + (1 - votes) @ np.log((1 - rates[1]) / (1 - rates[0]))
        personal = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        weights = np.array([counts * (1 - personal), counts * personal])
        rates = (weights @ votes + PRIOR_SPANS * prior) / (weights.sum(1, keepdims=True) + PRIOR_SPANS)
        share = (weights[1].sum() + PRIOR_SPANS) / (counts.sum() + 2 * PRIOR_SPANS)
    return personal


def fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the final classifier, one for each bit and then the bias: logistic regression on estimated labels."""
    weights = np.zeros(len(BITS) + 1)
    if len(patterns) == 0:
        return weights - 1
    target = estimate(patterns, counts)
    signs = np.column_stack([_bits(patterns, 0, len(BITS)), np.ones(len(patterns))])
    for _ in range(30):  # Newton steps with a small penalty, which keeps the weights finite
        guess = 1 / (1 + np.exp(-np.clip(signs @ weights, -50, 50)))
        slope = signs.T @ (counts * (guess - target)) + weights
        curve = (signs * (counts * guess * (1 - guess))[:, None]).T @ signs + np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def _scan(names: frozenset[str]):
    span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
    kind = pa.struct([("base", pa.list_(pa.struct(span))), ("others", pa.list_(pa.struct([*span, ("signs", pa.int32())])))])

    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            base = base_spans(text)
            rows.append({"base": [dict(zip(("start", "kind", "end"), s)) for s in base],
                         "others": [dict(zip(("start", "kind", "end", "signs"), s)) for s in candidates(text, base, names)]})
        return pa.array(rows, kind)

    span = "start int, kind int, end int"
    return F.arrow_udf(scan, f"base array<struct<{span}>>, others array<struct<{span}, signs int>>")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: frozenset[str] = GIVEN_NAMES) -> DataFrame:
    """The personal data of each row: (doc_id, base, added), both arrays of (start, kind, end) in order.

    kind is a place in KINDS; places in the text are code points, the end excluded.  base holds all
    matches of the fixed patterns, added the other spans that the classifier takes for personal data.
    A text that is null or empty has none.
    """
    ship_package(docs.sparkSession)
    found = written(docs.select(F.col(id_col).alias("doc_id"), _scan(names)(F.col(text_col)).alias("s")).select("doc_id", "s.*"), "personal-data")
    table = found.select(F.explode("others.signs").alias("signs")).groupBy("signs").count().orderBy("signs").toPandas()
    weights = fit(table["signs"].to_numpy(np.int64), table["count"].to_numpy(np.float64)).tolist()

    def accepted(span: Column) -> Column:
        terms = [F.when(span["signs"].bitwiseAND(1 << k) != 0, F.lit(w)).otherwise(0.0) for k, w in enumerate(weights[:-1])]
        return sum(terms, F.lit(weights[-1])) > 0

    return found.select("doc_id", "base", F.transform(F.filter("others", accepted), lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("added"))
