"""Zonal statistics behind the measures: totals, changes, coding shares, no-data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from luxgrid.operators.gini import fill_groups
from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.zones import is_zone, zone_codes, zone_tiles
from luxgrid.plans import sql
from luxgrid.plans.common import YEAR, zoned_wealth_cells
from luxgrid.sources.deliveries import valid_layer_tiles, valid_tiles_by_year
from luxgrid.sources.tables import read_deliveries, read_table

YEARS = [2012, 2013]


def _dsum(c: Column) -> Column:
    return F.coalesce(F.sum(c.cast("double")), F.lit(0.0))


def _layer_change(spark: SparkSession, base: str, layer: str) -> DataFrame:
    tiles = valid_tiles_by_year(read_deliveries(spark, base, layer), layer, YEARS, "v")
    zone_cells = read_table(spark, base, "zone_cells")
    cells = explode_cells(tiles.join(zone_tiles(zone_cells), TILE_KEY), ["code", "v"], ["year", *TILE_KEY])
    cells = cells.where(is_zone(F.col("code")))
    stats = cells.groupBy("code").agg(*[
        _dsum(F.when(F.col("year") == y, F.col("v"))).alias(f"{layer}_{y}") for y in YEARS])
    filled = fill_groups(zone_codes(zone_cells), stats, ["code"], {f"{layer}_{y}": 0.0 for y in YEARS})
    first, last = f"{layer}_{YEARS[0]}", f"{layer}_{YEARS[-1]}"
    return filled.select("code", first, last, F.when(F.col(first) == 0, F.lit(None))
                         .otherwise(F.try_divide(last, first)).alias("ratio"))


def light_change_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Total night-light per zone in 2012 and 2013 and the 2013/2012 ratio."""
    return _layer_change(spark, base, "light")


def pop_change_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Total population per zone in 2012 and 2013 and the 2013/2012 ratio."""
    return _layer_change(spark, base, "pop")


def _null_array(n: int = 256) -> Column:
    return F.array_repeat(F.lit(None).cast("float"), n)


def zone_population_totals(spark: SparkSession, base: str) -> DataFrame:
    """Population, light and lit cells per zone and year over all zone cells;
    cells of tiles without a valid delivery count as missing."""
    zone_cells = read_table(spark, base, "zone_cells")
    zones = zone_tiles(zone_cells).select("*", F.explode(F.array(*[F.lit(y) for y in YEARS])).alias("year"))
    light = valid_tiles_by_year(read_deliveries(spark, base, "light"), "light", YEARS)
    pop = valid_tiles_by_year(read_deliveries(spark, base, "pop"), "pop", YEARS)
    tiles = (zones.join(light, ["year", *TILE_KEY], "left").join(pop, ["year", *TILE_KEY], "left")
             .select("year", *TILE_KEY, "code", F.coalesce("light", _null_array()).alias("light"),
                     F.coalesce("pop", _null_array()).alias("pop")))
    cells = explode_cells(tiles, ["code", "light", "pop"], ["year", *TILE_KEY]).where(is_zone(F.col("code")))
    stats = cells.groupBy("code", "year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        _dsum(F.col("pop")).alias("population"),
        _dsum(F.col("light")).alias("light"),
        F.count(F.when(F.col("light") > 0, 1)).alias("n_lit"),
        F.count(F.when(F.col("pop").isNull(), 1)).alias("n_missing_pop"))
    groups = zone_codes(zone_cells).select("code", F.explode(F.array(*[F.lit(y) for y in YEARS])).alias("year"))
    return fill_groups(groups, stats, ["code", "year"],
                       {"n_cells": 0, "population": 0.0, "light": 0.0, "n_lit": 0, "n_missing_pop": 0})


def _zoned_pop_cells(spark: SparkSession, base: str, year: int = YEAR) -> tuple[DataFrame, DataFrame]:
    zone_cells = read_table(spark, base, "zone_cells")
    pop = valid_layer_tiles(read_deliveries(spark, base, "pop"), "pop", year)
    cells = explode_cells(zone_tiles(zone_cells).join(pop, TILE_KEY), ["code", "pop"])
    return cells.where(is_zone(F.col("code"))), zone_cells


def crushed_share_by_zone(spark: SparkSession, base: str, crush_at: float = 3) -> DataFrame:
    """Cells and people removed by the crush rule, per zone."""
    cells, zone_cells = _zoned_pop_cells(spark, base)
    crushed = F.col("pop") < F.lit(float(crush_at))
    stats = cells.groupBy("code").agg(
        F.count(F.when(crushed, 1)).alias("n_crushed"),
        _dsum(F.when(crushed, F.col("pop"))).alias("crushed_pop"),
        _dsum(F.col("pop")).alias("_total"))
    filled = fill_groups(zone_codes(zone_cells), stats, ["code"], {"n_crushed": 0, "crushed_pop": 0.0})
    return filled.select("code", "n_crushed", "crushed_pop",
                         F.when(F.coalesce("_total", F.lit(0.0)) == 0, F.lit(None))
                         .otherwise(F.try_divide("crushed_pop", "_total")).alias("share_pop"))


def topcoded_cells_by_zone(spark: SparkSession, base: str, top_code_at: float = 252) -> DataFrame:
    """Cells and people above the population top-code, per zone."""
    cells, zone_cells = _zoned_pop_cells(spark, base)
    over = F.col("pop") > F.lit(float(top_code_at))
    stats = cells.groupBy("code").agg(
        F.count(F.when(over, 1)).alias("n_topcoded"),
        _dsum(F.when(over, F.col("pop") - F.lit(float(top_code_at)))).alias("excess_pop"))
    return fill_groups(zone_codes(zone_cells), stats, ["code"], {"n_topcoded": 0, "excess_pop": 0.0})


def zone_nodata_share(spark: SparkSession, base: str, crush_at: float = 3) -> DataFrame:
    """Why zone cells cannot enter the statistics: no light, no population, crushed."""
    cells = zoned_wealth_cells(spark, base)
    light_ok, pop_ok = F.col("light").isNotNull(), F.col("pop").isNotNull()
    stats = cells.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(~light_ok, 1)).alias("n_no_light"),
        F.count(F.when(light_ok & ~pop_ok, 1)).alias("n_no_pop"),
        F.count(F.when(light_ok & pop_ok & (F.col("pop") < F.lit(float(crush_at))), 1)).alias("n_crushed"),
        F.count(F.when(F.col("wealth").isNotNull() & (F.col("pop") >= 1), 1)).alias("n_usable"))
    zero = {c: 0 for c in ["n_cells", "n_no_light", "n_no_pop", "n_crushed", "n_usable"]}
    return fill_groups(zone_codes(read_table(spark, base, "zone_cells")), stats, ["code"], zero)


def zone_cell_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cells, tiles and share of all cells per zone code, background and no-data included."""
    cells = read_table(spark, base, "zone_cells").dropDuplicates([*TILE_KEY, "px"])
    per_tile = cells.groupBy("code", *TILE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_tile.groupBy("code").agg(F.sum("_n").alias("n_cells"), F.count(F.lit(1)).alias("n_tiles"))
    total = F.sum("n_cells").over(Window.partitionBy())
    return per_code.select("code", "n_cells", "n_tiles", (F.col("n_cells") / total).alias("share"))


def _change_sql(layer: str, cells) -> str:
    parts = [f"coalesce(sum({layer}) FILTER (WHERE year = {y}), 0.0) AS {layer}_{y}" for y in YEARS]
    return f"""WITH c AS ({" UNION ALL ".join(f"SELECT {y} AS year, z.code, x.{layer} FROM ({sql.ZONES}) z JOIN ({cells(y)}) x USING (tile_col, tile_row, px)" for y in YEARS)}),
  s AS (SELECT code, {", ".join(parts)} FROM c WHERE code IS NOT NULL AND code <> 0 GROUP BY code)
SELECT k.code, coalesce({layer}_2012, 0.0) AS {layer}_2012, coalesce({layer}_2013, 0.0) AS {layer}_2013,
       CASE WHEN coalesce({layer}_2012, 0.0) = 0 THEN NULL ELSE {layer}_2013 / {layer}_2012 END AS ratio
FROM ({sql.ZONE_CODES}) k LEFT JOIN s USING (code)"""


LIGHT_CHANGE_BY_ZONE_SQL = _change_sql("light", sql.light_cells)
POP_CHANGE_BY_ZONE_SQL = _change_sql("pop", sql.pop_cells)

ZONE_CELL_COUNTS_SQL = """WITH d AS (SELECT DISTINCT tile_col, tile_row, px, code FROM zone_cells)
SELECT code, count(*) AS n_cells, count(DISTINCT (tile_col, tile_row)) AS n_tiles,
       count(*) / (SELECT count(*) FROM d) AS share FROM d GROUP BY code"""

ZONE_NODATA_SHARE_SQL = f"""WITH c AS (SELECT z.code, w.* FROM ({sql.ZONES}) z JOIN ({sql.wealth_layer(2013)}) w
                USING (tile_col, tile_row, px) WHERE z.code IS NOT NULL AND z.code <> 0),
  s AS (SELECT code, count(*) AS n_cells, count(*) FILTER (WHERE light IS NULL) AS n_no_light,
               count(*) FILTER (WHERE light IS NOT NULL AND pop IS NULL) AS n_no_pop,
               count(*) FILTER (WHERE light IS NOT NULL AND pop IS NOT NULL AND pop < 3) AS n_crushed,
               count(*) FILTER (WHERE wealth IS NOT NULL AND pop >= 1) AS n_usable FROM c GROUP BY code)
SELECT k.code, coalesce(n_cells, 0) AS n_cells, coalesce(n_no_light, 0) AS n_no_light,
       coalesce(n_no_pop, 0) AS n_no_pop, coalesce(n_crushed, 0) AS n_crushed, coalesce(n_usable, 0) AS n_usable
FROM ({sql.ZONE_CODES}) k LEFT JOIN s USING (code)"""

ZONED_POP_2013 = f"""SELECT z.code, p.pop FROM ({sql.ZONES}) z JOIN ({sql.pop_cells(2013)}) p
  USING (tile_col, tile_row, px) WHERE z.code IS NOT NULL AND z.code <> 0"""

CRUSHED_SHARE_BY_ZONE_SQL = f"""WITH s AS (SELECT code, count(*) FILTER (WHERE pop < 3) AS n_crushed,
      coalesce(sum(pop) FILTER (WHERE pop < 3), 0.0) AS crushed_pop, coalesce(sum(pop), 0.0) AS total
    FROM ({ZONED_POP_2013}) GROUP BY code)
SELECT k.code, coalesce(n_crushed, 0) AS n_crushed, coalesce(crushed_pop, 0.0) AS crushed_pop,
       CASE WHEN coalesce(total, 0.0) = 0 THEN NULL ELSE crushed_pop / total END AS share_pop
FROM ({sql.ZONE_CODES}) k LEFT JOIN s USING (code)"""

TOPCODED_CELLS_BY_ZONE_SQL = f"""WITH s AS (SELECT code, count(*) FILTER (WHERE pop > 252) AS n_topcoded,
      coalesce(sum(pop - 252) FILTER (WHERE pop > 252), 0.0) AS excess_pop FROM ({ZONED_POP_2013}) GROUP BY code)
SELECT k.code, coalesce(n_topcoded, 0) AS n_topcoded, coalesce(excess_pop, 0.0) AS excess_pop
FROM ({sql.ZONE_CODES}) k LEFT JOIN s USING (code)"""

ZONE_POPULATION_TOTALS_SQL = f"""WITH z AS (SELECT * FROM ({sql.ZONES}) WHERE code IS NOT NULL AND code <> 0),
  c AS ({" UNION ALL ".join(f'''SELECT {y} AS year, z.code, l.light, p.pop FROM z
          LEFT JOIN ({sql.light_cells(y)}) l USING (tile_col, tile_row, px)
          LEFT JOIN ({sql.pop_cells(y)}) p USING (tile_col, tile_row, px)''' for y in YEARS)})
SELECT code, year, count(*) AS n_cells, coalesce(sum(pop), 0.0) AS population, coalesce(sum(light), 0.0) AS light,
       count(*) FILTER (WHERE light > 0) AS n_lit, count(*) FILTER (WHERE pop IS NULL) AS n_missing_pop
FROM c GROUP BY code, year"""


def rotated_difference_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: sum of (2012 light rotated left by one - 2013 light) in cell order."""
    from luxgrid.operators.sequence import rotate_left_apply

    tiles = valid_tiles_by_year(read_deliveries(spark, base, "light"), "light", YEARS)
    wide = (tiles.groupBy(*TILE_KEY).agg(
        F.max_by("light", F.when(F.col("year") == 2012, 1)).alias("x"),
        F.max_by("light", F.when(F.col("year") == 2013, 1)).alias("y")))
    zones = zone_tiles(read_table(spark, base, "zone_cells"))
    cells = explode_cells(zones.join(wide.where(F.col("x").isNotNull() & F.col("y").isNotNull()), TILE_KEY),
                          ["code", "x", "y"])
    cells = cells.where(is_zone(F.col("code")) & F.col("x").isNotNull() & F.col("y").isNotNull())
    out = rotate_left_apply(cells, ["code"], ["tile_row", "tile_col", "px"], "x", "y")
    return out.select("code", F.col("result").cast("double").alias("result"))


ROTATED_DIFFERENCE_SUM_SQL = f"""WITH c AS (SELECT z.code, x.tile_row, x.tile_col, x.px, x.light AS x, y.light AS y
    FROM ({sql.ZONES}) z JOIN ({sql.light_cells(2012)}) x USING (tile_col, tile_row, px)
    JOIN ({sql.light_cells(2013)}) y USING (tile_col, tile_row, px)
    WHERE z.code IS NOT NULL AND z.code <> 0 AND x.light IS NOT NULL AND y.light IS NOT NULL),
  r AS (SELECT code, y, coalesce(lead(x) OVER w, first_value(x) OVER whole) AS xr FROM c
        WINDOW w AS (PARTITION BY code ORDER BY tile_row, tile_col, px),
               whole AS (PARTITION BY code ORDER BY tile_row, tile_col, px
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT code, sum(CAST(xr AS DOUBLE) - y) AS result FROM r GROUP BY code"""
