"""Personal data: fixed patterns against the plain expressions, and the estimate of the labelers.  All personal data here is made up."""

from __future__ import annotations

import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskroll.llm import pii


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, right) in enumerate(PLAIN) for m in re.finditer(pattern, text) if right(m[0]))


PIECES = ["a", "Z9", "@", "@@", ".", "-", "+", " ", "(", ")", "0", "1", "255", "256", "1.2.3.4", "ann@b.org", "@c.d", "4111 1111 1111 1111",
          "378282246310005", "+44 20 7946 0958", "\n", "é", "😀"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_fixed_patterns_equal_the_plain_expressions(text):
    assert pii.base_spans(text) == plain_spans(text)


def test_long_runs_take_time_in_proportion():
    begin = time.process_time()
    for text in ("1" * 1_000_000, "a" * 1_000_000 + "@", "a@" * 500_000, "1." * 500_000, "+1 " * 300_000, "Ab " * 300_000):
        pii.candidates(text, pii.base_spans(text))
    assert time.process_time() - begin < 60


def test_labelers_are_told_apart_by_their_agreement():
    """Of two labelers that vote for a span, one speaks at random; spans that only it names are not believed."""
    rng = np.random.default_rng(5)
    personal = rng.random(20_000) < 0.3
    fires = {"known_shape": np.where(personal, 0.9, 0.05), "cue": np.where(personal, 0.8, 0.02), "near_personal_data": np.full(20_000, 0.5),
             "other_cue": np.where(personal, 0.02, 0.6)}
    found = sum((rng.random(20_000) < rate).astype(int) << pii.BITS.index(name) for name, rate in fires.items())
    patterns, place, counts = np.unique(found, return_inverse=True, return_counts=True)
    believed = pii.estimate(patterns, counts)[place] > 0.5
    assert (believed == personal).mean() > 0.95
    assert pii.estimate(np.array([*patterns]), counts)[list(patterns).index(1 << pii.BITS.index("near_personal_data"))] < 0.5


def test_further_spans_join_the_fixed_ones(spark, corpus):
    told = "Contact name: Maria Lopez Garcia, phone 020 794 60958, maria [at] mail [dot] org, maria@mail.org"
    rows = [(k, told, "a") for k in range(200)] + [(1000 + k, f"Results of Green Valley {k} in order 88812345{k:03d}", "b") for k in range(200)]
    rows += [(None, None, None), (5000, "", "a"), (5001, "word " * 200_000 + "x@y.org", "a"), (0, told, "a")]
    found = {r.doc_id: r for r in pii.personal_data(corpus(rows)).collect()}
    spans = lambda r: [(pii.KINDS[s.kind], s.start, s.end) for s in r]
    assert spans(found[7].base) == [("email", told.index("maria@"), len(told))]
    assert [(kind, told[a:b]) for kind, a, b in spans(found[7].added)] == [
        ("name", "Maria Lopez Garcia"), ("number", "020 794 60958"), ("mail", "maria [at] mail [dot] org")]
    assert not found[1007].base and not found[1007].added
    assert not found[None].base and not found[5000].added
    assert spans(found[5001].base) == [("email", 1_000_000, 1_000_007)]


def test_no_texts_give_no_rows(corpus):
    assert pii.personal_data(corpus([])).collect() == []
