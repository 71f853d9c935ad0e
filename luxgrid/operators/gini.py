"""Population-weighted and unweighted Gini coefficients per group, exact and approximate.

With cells ordered by ascending value w, weights m, running weight C_i, total
weight M and weighted total W = sum(m*w):

    gini = sum_i m_i * w_i * (2*C_i - m_i) / (W * M) - 1

and 0.0 when a group has no usable cell or W is 0 (or the ratio is not finite).
Cells with equal value are collinear Lorenz segments, so pre-summing their
weight per (group, w) is lossless: a tie group with total weight m_g contributes
w*m_g*(2*C_g - m_g).  The running weight comes from
:func:`luxgrid.operators.ranking.prefix_weighted_sums` over the order
(order_bucket(w), w), which keeps every window partition bounded even when one
group holds a large share of all cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.functions.cellmath import is_finite
from luxgrid.functions.orderkey import order_bucket
from luxgrid.operators.ranking import prefix_before, prefix_weighted_sums

APPROX_RESOLUTION = 256  # bucket width 2**(1/256)-1 = 0.27%: bounds the Gini error


def usable(cells: DataFrame, value: str, weight: str | None, min_weight: float | None) -> DataFrame:
    """Cells that enter a Gini: value present and not NaN; weight present, not NaN
    and at least ``min_weight`` when weighted."""
    w = F.col(value)
    cond = w.isNotNull() & ~F.isnan(w)
    if weight is not None:
        m = F.col(weight)
        cond = cond & m.isNotNull() & ~F.isnan(m)
        if min_weight is not None:
            cond = cond & (m >= F.lit(float(min_weight)))
    return cells.where(cond)


def gini_of_sums(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, gini, n_cells, population and weighted from the ordered sums of each group."""
    num = F.lit(2.0) * F.col("cross") + F.col("q")
    ratio = F.try_divide(num, F.col("sum_mw") * F.col("total_weight"))
    gini = (F.when((F.col("n_cells") > 0) & (F.col("sum_mw") != 0) & is_finite(ratio), ratio - F.lit(1.0))
            .otherwise(F.lit(0.0)))
    return stats.select(*keys, gini.alias("gini"), F.col("n_cells").cast("bigint").alias("n_cells"),
                        F.col("total_weight").alias("population"), F.col("sum_mw").alias("weighted"))


def gini(cells: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
         min_weight: float | None = 1.0) -> DataFrame:
    """Exact Gini per group of ``keys``.

    Returns keys, gini, n_cells (usable cells), population (M) and weighted (W).
    Groups without a usable cell are absent: join the result onto the list of
    groups that must appear.  ``weight=None`` gives every cell weight 1.
    """
    keys = list(keys)
    ties = (weight_ties(cells, keys, value, weight, min_weight).drop("_mw", "_b")
            .repartition(*keys, order_bucket(F.col("_w")))      # serves both levels; the bucket itself need not move
            .withColumn("_b", order_bucket(F.col("_w"))))
    rows = ties.select("*", (F.col("_m") * F.col("_w")).alias("_mw"), (F.col("_m") * F.col("_m") * F.col("_w")).alias("_q"))
    stats = prefix_weighted_sums(rows, keys, ["_b", "_w"], "_m", {"cross": "_mw"},
                                 {"sum_mw": "_mw", "q": "_q", "n_cells": "_n"})
    return gini_of_sums(stats, keys)


def approx_gini(cells: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
                min_weight: float | None = 1.0,
                resolution: int = APPROX_RESOLUTION) -> DataFrame:
    """Gini per group from value buckets only: one partial aggregation, no sort of cells.

    Cells are summed per (group, order_bucket(w)); inside a bucket every cell is
    treated as having the bucket's weighted mean.  For values of one sign the
    error is at most the relative bucket width 2**(1/resolution) - 1 (0.0027 at
    the default), because each bucket's missing within-bucket term lies between
    w_min*M_b**2 and w_max*M_b**2.  Zero is its own bucket and is exact.
    """
    keys = list(keys)
    cells = usable(cells, value, weight, min_weight if weight is not None else None)
    w = F.col(value).cast("double")
    m = F.col(weight).cast("double") if weight is not None else F.lit(1.0)
    buckets = (cells.groupBy(*keys, order_bucket(w, resolution).alias("_b"))
               .agg(F.sum(m).alias("_m"), F.sum(m * w).alias("_mw"), F.count(F.lit(1)).alias("_n")))
    window = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_m").over(window), F.lit(0.0))
    terms = buckets.select(*keys, "_m", "_mw", "_n",
                           (F.col("_mw") * (F.lit(2.0) * before + F.col("_m"))).alias("_num"))
    stats = terms.groupBy(*keys).agg(
        F.sum("_num").alias("_num"), F.sum("_m").alias("total_weight"),
        F.sum("_mw").alias("sum_mw"), F.sum("_n").alias("n_cells"))
    ratio = F.try_divide(F.col("_num"), F.col("sum_mw") * F.col("total_weight"))
    g = (F.when((F.col("n_cells") > 0) & (F.col("sum_mw") != 0) & is_finite(ratio), ratio - F.lit(1.0))
         .otherwise(F.lit(0.0)))
    return stats.select(*keys, g.alias("gini"), F.col("n_cells").cast("bigint").alias("n_cells"),
                        F.col("total_weight").alias("population"), F.col("sum_mw").alias("weighted"))


def fill_groups(groups: DataFrame, stats: DataFrame, keys: Sequence[str],
                defaults: dict[str, Column | float | int]) -> DataFrame:
    """Left-join per-group statistics onto the groups that must appear, with defaults."""
    joined = groups.join(stats, list(keys), "left")
    out = [F.col(k) for k in keys]
    for name in stats.columns:
        if name in keys:
            continue
        default = defaults.get(name)
        if default is None:
            out.append(F.col(name))
        else:
            d = default if isinstance(default, Column) else F.lit(default)
            out.append(F.coalesce(F.col(name), d.cast(stats.schema[name].dataType)).alias(name))
    return joined.select(*out)


def weight_ties(cells: DataFrame, keys: Sequence[str], value: str, weight: str | None,
                min_weight: float | None = 1.0) -> DataFrame:
    """Usable cells summed per (group, value): keys, _b, _w, _m, _mw, _n."""
    keys = list(keys)
    cells = usable(cells, value, weight, min_weight if weight is not None else None)
    m = F.col(weight).cast("double") if weight is not None else F.lit(1.0)
    ties = (cells.groupBy(*keys, F.col(value).cast("double").alias("_w"))
            .agg(F.sum(m).alias("_m"), F.count(F.lit(1)).alias("_n")))
    return ties.select(*keys, order_bucket(F.col("_w")).alias("_b"), "_w", "_m", "_n",
                       (F.col("_m") * F.col("_w")).alias("_mw"))


def lorenz_points(cells: DataFrame, keys: Sequence[str], value: str, weight: str,
                  min_weight: float | None = 1.0) -> DataFrame:
    """Lorenz curve per group: one point per distinct value with the cumulative
    weight share and weighted-value share of cells at or below it."""
    keys = list(keys)
    ties = weight_ties(cells, keys, value, weight, min_weight)
    ranked = prefix_before(ties, keys, ["_b", "_w"], {"_cm": "_m", "_cmw": "_mw"}, {"_tot_m": "_m", "_tot_mw": "_mw"})
    pop_share = F.try_divide(F.col("_cm") + F.col("_m"), F.col("_tot_m"))
    wealth_share = F.when(F.col("_tot_mw") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("_cmw") + F.col("_mw"), F.col("_tot_mw")))
    return ranked.select(*keys, F.col("_w").alias(value), pop_share.alias("pop_share"),
                         wealth_share.alias("wealth_share"))


def weighted_quantiles(cells: DataFrame, keys: Sequence[str], value: str, weight: str,
                       parts: int = 10, min_weight: float | None = 1.0) -> DataFrame:
    """Weighted quantiles q/parts (q = 1..parts-1) per group, exact.

    For each q the smallest value whose cumulative weight reaches q/parts of the
    group's weight: the weight strictly below it is under q/parts and the weight
    strictly above it is at most (parts-q)/parts.
    """
    keys = list(keys)
    ties = weight_ties(cells, keys, value, weight, min_weight)
    ranked = prefix_before(ties, keys, ["_b", "_w"], {"_cm": "_m"}, {"_tot_m": "_m"}).where(F.col("_tot_m") > 0)
    # the lower end is generous, so that rounding leaves no gap between two values; the smallest value wins
    lo = F.floor(F.col("_cm") * F.lit(float(parts)) / F.col("_tot_m") - F.lit(1e-9)) + F.lit(1)
    hi = F.floor((F.col("_cm") + F.col("_m")) * F.lit(float(parts)) / F.col("_tot_m") + F.lit(1e-12))
    lo_c = F.greatest(lo, F.lit(1))
    hi_c = F.least(hi, F.lit(parts - 1))
    spans = ranked.where(lo_c <= hi_c).select(
        *keys, "_w", F.explode(F.sequence(lo_c.cast("int"), hi_c.cast("int"))).alias("q"))
    return spans.groupBy(*keys, "q").agg(F.min("_w").alias(value))


def means_of_parts(cells: DataFrame, keys: Sequence[str], value: str, weight: str, parts: int = 10,
                   min_weight: float | None = 1.0) -> DataFrame:
    """``keys``, part (1..parts) and mean: each group's weight, lined up by value, is cut into
    equal parts, and a cell on a cut is split there.  Groups without usable weight are absent."""
    keys = list(keys)
    ties = weight_ties(cells, keys, value, weight, min_weight)
    ranked = prefix_before(ties, keys, ["_b", "_w"], {"_cm": "_m"}, {"_tot_m": "_m"}).where(F.col("_tot_m") > 0)
    size = F.col("_tot_m") / F.lit(float(parts))
    begin, end = F.col("_cm") / size, (F.col("_cm") + F.col("_m")) / size      # in parts from the lower end
    last = F.lit(parts - 1)
    split = ranked.select(*keys, "_w", begin.alias("_begin"), end.alias("_end"), F.explode(F.sequence(
        F.least(F.floor(begin).cast("int"), last), F.least(F.floor(end).cast("int"), last))).alias("_part"))
    inside = F.greatest(F.lit(0.0), F.least("_end", F.col("_part") + 1) - F.greatest("_begin", F.col("_part").cast("double")))
    return split.groupBy(*keys, (F.col("_part") + 1).alias("part")).agg(F.sum(inside * F.col("_w")).alias("mean"))
