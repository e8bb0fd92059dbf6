"""Declarative entity roll-up: child rows to one row per parent key.

A roll-up is a key plus named measures.  Each measure is an aggregate
expression (filters live inside it, e.g. ``sum(when(cond, x))``) and a
value for parents that have no child row at all.  All measures of one
child table become a single ``groupBy().agg()``: partial aggregation
runs before the shuffle, so a parent holding a third of the rows costs
one combined row per map task, not a hot reducer.  The aggregated blocks
are then left-joined to the spine, each one already hash-partitioned by
the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """One output column of a roll-up.

    ``agg`` aggregates the child rows of a key.  ``default`` replaces the
    value of a spine key with no child row (None keeps it null).  ``dtype``
    casts the final value.
    """

    name: str
    agg: Column
    default: Any = None
    dtype: str | None = None


def aggregate(child: DataFrame, key: str, measures: Sequence[Measure]) -> DataFrame:
    """One row per key of ``child`` with every measure, in one aggregation."""
    return child.groupBy(key).agg(*[m.agg.alias(m.name) for m in measures])


def attach(spine: DataFrame, key: str,
           blocks: Sequence[tuple[DataFrame, Sequence[Measure]]]) -> DataFrame:
    """Left-join aggregated blocks to the spine and apply the no-history defaults.

    The spine must hold each key once; every block holds each key at most
    once, so the result has exactly the spine's rows.
    """
    out = spine
    for block, _ in blocks:
        out = out.join(block, on=key, how="left")
    finals = []
    for _, measures in blocks:
        for m in measures:
            c = F.col(m.name)
            if m.default is not None:
                c = F.coalesce(c, F.lit(m.default))
            if m.dtype:
                c = c.cast(m.dtype)
            finals.append(c.alias(m.name))
    return out.select(*[F.col(c) for c in spine.columns], *finals)


def roll_up(spine: DataFrame, child: DataFrame, key: str,
            measures: Sequence[Measure]) -> DataFrame:
    """Aggregate ``child`` by ``key`` and attach it to ``spine`` with defaults."""
    return attach(spine, key, [(aggregate(child, key, measures), measures)])
