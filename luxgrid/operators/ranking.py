"""Exact ordered (prefix) sums per group without putting a group on one task.

Rank-based statistics need, for every row r of a group, the total weight of the
rows ordered before it (E_r).  ``Window.partitionBy(group).orderBy(...)`` would
sort a whole group in one task; a group holding a third of all rows would then
serialise the job.  Instead the order is given as a lexicographic tuple of
columns (c_1, ..., c_k), coarsest first, chosen so that each c_{j+1} has a
bounded number of distinct values inside any fixed prefix (c_1..c_j) -- for
example (order_bucket(w), w).  The sum over rows of X_r * E_r then decomposes by
levels: at level j the rows sharing a prefix (c_1..c_j) are ordered by c_{j+1}
and only the per-(c_1..c_{j+1}) totals of the finer level are needed.  Each
level is one window over a bounded partition followed by an aggregation on the
same partitioning; tables shrink from level to level.  Nothing is sampled, so
the result is exact and the same however tasks are retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _acc(name: str) -> str:
    return f"_acc_{name}"


def _x(name: str) -> str:
    return f"_x_{name}"


def _s(name: str) -> str:
    return f"_s_{name}"


def prefix_weighted_sums(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Sequence[str]], weight: str,
                         products: Mapping[str, str],
                         sums: Mapping[str, str] | None = None) -> DataFrame:
    """Per group of ``keys``: ``sum_r X_r * E_r`` for every product column X.

    ``rows`` must be unique on ``keys + order``; every order column is ascending
    (negate a value for descending order); several columns may form one level.  E_r is the
    sum of ``weight`` over the rows of r's group that come strictly before r in the order.  The result has
    the ``keys``, one column per product name, ``total_weight`` and one column
    per entry of ``sums`` (plain sums carried through the levels).
    """
    keys, sums = list(keys), dict(sums or {})
    levels = [[level] if isinstance(level, str) else list(level) for level in order]
    cur = rows.select(
        *keys, *chain(*levels),
        F.col(weight).alias("_t"),
        *[F.col(c).alias(_x(p)) for p, c in products.items()],
        *[F.col(c).alias(_s(s)) for s, c in sums.items()],
        *[F.lit(0.0).alias(_acc(p)) for p in products],
    )
    for depth in reversed(range(len(levels))):
        part = [*keys, *chain(*levels[:depth])]
        window = (Window.partitionBy(*part).orderBy(*levels[depth])
                  .rowsBetween(Window.unboundedPreceding, -1))
        before = F.coalesce(F.sum("_t").over(window), F.lit(0))
        cur = cur.select(
            *part, "_t",
            *[_x(p) for p in products],
            *[_s(s) for s in sums],
            *[(F.col(_acc(p)) + F.col(_x(p)) * before).alias(_acc(p)) for p in products],
        )
        cur = cur.groupBy(*part).agg(
            F.sum("_t").alias("_t"),
            *[F.sum(_x(p)).alias(_x(p)) for p in products],
            *[F.sum(_s(s)).alias(_s(s)) for s in sums],
            *[F.sum(_acc(p)).alias(_acc(p)) for p in products],
        )
    return cur.select(
        *keys,
        *[F.col(_acc(p)).alias(p) for p in products],
        F.col("_t").alias("total_weight"),
        *[F.col(_s(s)).alias(s) for s in sums],
    )


def prefix_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  weights: Mapping[str, str], totals: Mapping[str, str] | None = None) -> DataFrame:
    """Per row: for every ``out: weight`` pair, the sum of the weight over the
    rows of its group strictly before it; for every ``out: value`` pair of
    ``totals``, the sum of the value over its whole group.

    Same level decomposition as :func:`prefix_weighted_sums`.  Offsets and totals
    are handed down from level to level on the aggregated tables, so the rows are
    joined once, on the finest prefix, whose partitions are bounded: neither a
    large group nor a frequent value ever meets in one task.
    """
    keys, order, totals = list(keys), list(order), dict(totals or {})
    finest = keys + order[:-1]
    window = (Window.partitionBy(*finest).orderBy(order[-1])
              .rowsBetween(Window.unboundedPreceding, -1))
    within = {out: F.coalesce(F.sum(w).over(window), F.lit(0)) for out, w in weights.items()}
    if len(order) == 1:
        whole = {out: F.sum(v).over(Window.partitionBy(*keys)) for out, v in totals.items()}
        return rows.select("*", *[c.alias(out) for out, c in (within | whole).items()])
    levels = _level_offsets(rows, keys, order[:-1], weights, totals)
    return (rows.select("*", *[c.alias(out) for out, c in within.items()]).join(levels, finest, "inner")
            .withColumns({out: F.col(out) + F.col(f"_off_{out}") for out in weights})
            .drop(*[f"_off_{out}" for out in weights]))


def _level_offsets(rows: DataFrame, keys: list[str], order: list[str], weights: Mapping[str, str],
                   totals: Mapping[str, str]) -> DataFrame:
    """Per distinct ``keys + order``: ``_off_<out>``, the sum of each weight over all rows of
    the group before this prefix, and the group's totals."""
    level = rows.groupBy(*keys, *order).agg(*[F.sum(w).alias(f"_t_{out}") for out, w in weights.items()],
                                            *[F.sum(v).alias(f"_g_{out}") for out, v in totals.items()])
    part = keys + order[:-1]
    before = Window.partitionBy(*part).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = {out: F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)) for out in weights}
    if len(order) == 1:
        return level.select(*keys, *order, *[c.alias(f"_off_{out}") for out, c in offsets.items()],
                            *[F.sum(f"_g_{out}").over(Window.partitionBy(*part)).alias(out) for out in totals])
    own = level.select(*keys, *order, *[c.alias(f"_in_{out}") for out, c in offsets.items()])
    coarser = _level_offsets(
        level, keys, order[:-1], {out: f"_t_{out}" for out in weights}, {out: f"_g_{out}" for out in totals})
    return own.join(coarser, part, "inner").select(
        *keys, *order, *[(F.col(f"_in_{out}") + F.col(f"_off_{out}")).alias(f"_off_{out}") for out in weights], *totals)


def ascending(c: Column) -> Column:
    return c


def descending(c: Column) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    return -c
