"""Ordered-sequence helpers: running sums, neighbour sums and rotate-and-pair, without a whole-group sort.

Neighbours are paired level by level of the order, in bounded partitions, so a large group
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.operators.ranking import prefix_before


def cumulative_sum(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str = "cumsum", leading_zero: bool = False) -> DataFrame:
    """Running sum of ``value`` in order; with ``leading_zero`` the sum before each row."""
    ranked = prefix_before(rows, keys, order, {"_before": value})
    total = F.col("_before") if leading_zero else F.col("_before") + F.col(value)
    return ranked.withColumn(out, total).drop("_before")


def rotate_left_apply(rows: DataFrame, keys: Sequence[str], order: Sequence[str], x: str, y: str,
                      fn: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Per group: sum of fn(x rotated left by one, y), pairing by position in order.

    The element after the last one is the first (rotation).  ``fn`` defaults to
    the difference x - y.
    """
    fn = fn or (lambda a, b: a - b)

    def term(row: Column, following: Column) -> Column:
        return fn(following[x], row[y])

    ends = _paired(rows, keys, order, [x, y], {"_sum": term})
    return ends.select(*keys, (F.col("_sum") + term(F.col("_last"), F.col("_first"))).alias("result"))


def neighbour_sums(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   terms: Mapping[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Per group: n_rows and, for every ``out: fn`` of ``terms``, the sum of fn(row, next row).

    The last row has no next one.  ``order`` is a tuple of columns as in
    :mod:`luxgrid.operators.ranking`, unique per group; ``fn`` gets structs of ``values``.
    Rows are paired within the finest level; every level hands on only its first and last
    row, which are paired one level up, so no row is ever looked up by its position.
    """
    return _paired(rows, keys, order, values, terms).select(*keys, "n_rows", *terms)


def _paired(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
            terms: Mapping[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """The sums of :func:`neighbour_sums` with the ``_first`` and ``_last`` row of each group."""
    keys, order = list(keys), list(order)
    row = F.struct(*values)
    level = rows.select(*keys, *order, row.alias("_first"), row.alias("_last"), F.lit(1).cast("bigint").alias("n_rows"),
                        *[F.lit(0.0).alias(out) for out in terms])
    for depth in reversed(range(len(order))):
        part, at = keys + order[:depth], order[depth]
        following = F.lead("_first").over(Window.partitionBy(*part).orderBy(at))
        paired = level.withColumn("_next", following)
        level = paired.groupBy(*part).agg(
            F.min_by("_first", at).alias("_first"), F.max_by("_last", at).alias("_last"), F.sum("n_rows").alias("n_rows"),
            *[(F.sum(out) + F.coalesce(F.sum(F.when(F.col("_next").isNotNull(), fn(F.col("_last"), F.col("_next")))), F.lit(0.0))).alias(out)
              for out, fn in terms.items()])
    return level
