"""Small corpora made up for these tests, with odd rows in them."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, row_key int, places string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from (doc_id, text, source); three more columns have names that operators use inside."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "x", 1, None) for i, t, s in rows], DOCS)

    return build


@pytest.fixture(scope="session")
def sentences():
    """Builds invented text: n words over a small vocabulary, the same for the same seed."""

    def build(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "vos"]) for _ in range(rng.randint(1, 4))) for _ in range(n))

    return build


def plain(df):
    return [tuple(r) for r in df.collect()]
