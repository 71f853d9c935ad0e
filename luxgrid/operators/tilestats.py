"""Gini and growth of the cells of one tile, computed from its arrays without a shuffle.

A tile holds a few hundred cells, so they are sorted and summed inside the row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from luxgrid.functions.cellmath import is_finite


def _running(items: Column, names: list[str], step) -> Column:
    """A struct of running sums over ``items``; ``step`` gives what each item adds to them."""
    zero = F.struct(*[F.lit(0.0).alias(n) for n in names])
    return F.aggregate(items, zero, lambda done, item: F.struct(
        *[(done[n] + F.coalesce(added, F.lit(0.0))).alias(n) for n, added in zip(names, step(done, item))]))


def gini_sums(wealth: Column, pop: Column, min_pop: float = 1.0) -> Column:
    """n, m (population), mw (weighted wealth) and cross: see ``gini_of``."""
    pairs = F.zip_with(wealth, pop, lambda w, m: F.struct(w.cast("double").alias("w"), m.cast("double").alias("m")))
    usable = F.filter(pairs, lambda c: c["w"].isNotNull() & ~F.isnan(c["w"]) & ~F.isnan(c["m"]) & (c["m"] >= min_pop))
    return _running(F.array_sort(usable), ["n", "m", "mw", "cross"], lambda done, c: (
        F.lit(1.0), c["m"], c["m"] * c["w"], c["m"] * c["w"] * (2 * done["m"] + c["m"])))


def gini_of(sums: Column) -> Column:
    ratio = F.try_divide(sums["cross"], sums["mw"] * sums["m"])
    return F.when(is_finite(ratio), ratio - 1).otherwise(F.lit(0.0))


def growth_sums(a: Column, b: Column) -> Column:
    """n, sums of a, b, b*b/a, and of a and b times their rank: see ``growth_of``.
    Cells are ranked by b, equal ones by falling a."""
    pairs = F.zip_with(a, b, lambda x, y: F.struct(y.cast("double").alias("b"), (-x.cast("double")).alias("na")))
    both = F.filter(pairs, lambda c: c["b"].isNotNull() & c["na"].isNotNull() & ~F.isnan(c["b"]) & ~F.isnan(c["na"]))
    return _running(F.array_sort(both), ["n", "a", "b", "wg", "ai", "bi"], lambda done, c: (
        F.lit(1.0), -c["na"], c["b"], F.try_divide(c["b"] * c["b"], -c["na"]), -c["na"] * done["n"], c["b"] * done["n"]))


def growth_of(s: Column) -> Column:
    middle = (s["n"] - 1) / 2
    value = F.try_divide(F.try_divide(s["bi"] - middle * s["b"], s["wg"]) - F.try_divide(s["ai"] - middle * s["a"], s["b"]),
                         s["n"] - 1)
    return F.when(s["n"] == 0, F.lit(0.0)).when(s["n"] > 1, value)
