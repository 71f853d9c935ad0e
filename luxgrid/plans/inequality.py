"""Gini jobs and queries over the zone raster, tiles and the whole area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.functions.orderkey import order_bucket
from luxgrid.operators.bootstrap import gini_interval
from luxgrid.operators.gini import approx_gini, fill_groups, gini, lorenz_points
from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.sequence import neighbour_sums
from luxgrid.operators.tilestats import gini_of, gini_sums
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE, add_wealth, layer_tiles, wealth_tile_arrays, yearly_layer_tiles
from luxgrid.operators.zones import is_zone, zone_codes, zone_tiles
from luxgrid.plans import sql
from luxgrid.plans.common import YEAR, check_zone_tiling, csv_result, zoned_wealth_cells
from luxgrid.sources.tables import read_table

ZONED_WEALTH_2013 = f"""SELECT z.code, w.* FROM ({sql.ZONES}) z
  JOIN ({sql.wealth_layer(2013)}) w USING (tile_col, tile_row, px)
  WHERE z.code IS NOT NULL AND z.code <> 0"""

GINI_BY_ZONE_SQL = f"""WITH u AS (SELECT * FROM ({ZONED_WEALTH_2013}) WHERE {sql.USABLE}),
  g AS ({sql.gini_select('code')})
SELECT c.code, coalesce(g.gini, 0.0) AS gini FROM ({sql.ZONE_CODES}) c LEFT JOIN g USING (code)"""


def gini_by_zone(spark: SparkSession, base: str, year: int = YEAR, crush_at: float = DEFAULT_CRUSH,
                 top_code_at: float = DEFAULT_TOP_CODE, min_pop: float = 1.0, pop_year: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Population-weighted wealth Gini per zone code: code, gini, n_cells."""
    cells = zoned_wealth_cells(spark, base, year, pop_year, crush_at, top_code_at, partitions=partitions)
    stats = gini(cells, ["code"], "wealth", "pop", min_pop).select("code", "gini", "n_cells")
    codes = zone_codes(read_table(spark, base, "zone_cells"))
    return fill_groups(codes, stats, ["code"], {"gini": 0.0, "n_cells": 0})


def gini_by_zone_job(spark: SparkSession, base: str, out: str | None = None, year: int = YEAR,
                     crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE,
                     pop_year: int | None = None, partitions: int | None = None) -> DataFrame:
    """Gini per zone for one year, written as one header-less CSV file (code,gini).

    ``pop_year`` is the year of the population, by default that of the light; ``partitions``
    sets into how many parts the tiles are dealt.

    Fails before any statistics are computed when a zone tile has no valid
    light or population tile.
    """
    check_zone_tiling(spark, base, [("light", "light", year), ("pop", "pop", pop_year or year)])
    result = gini_by_zone(spark, base, year, crush_at, top_code_at, 1.0, pop_year, partitions).select("code", "gini")
    return csv_result(spark, result, out, "gini_by_zone", base)


def gini_overall(spark: SparkSession, base: str, year: int = YEAR, crush_at: float = DEFAULT_CRUSH,
                 top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """One population-weighted Gini over all zoned cells of the area."""
    cells = zoned_wealth_cells(spark, base, year, crush_at=crush_at, top_code_at=top_code_at)
    stats = gini(cells, [], "wealth", "pop")
    return stats.select("gini", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                        F.coalesce("population", F.lit(0.0)).alias("population"))


YEARS = [2012, 2013]


def _yearly_zoned_cells(spark: SparkSession, base: str, crush_at: float, top_code_at: float) -> DataFrame:
    tiles = yearly_layer_tiles(spark, base, YEARS)
    zones = zone_tiles(read_table(spark, base, "zone_cells"))
    cells = explode_cells(tiles.join(zones, TILE_KEY, "inner"), ["code", "light", "pop"],
                          ["year", *TILE_KEY])
    return add_wealth(cells, crush_at, top_code_at).where(is_zone(F.col("code")))


def gini_by_zone_year(spark: SparkSession, base: str, crush_at: float = DEFAULT_CRUSH,
                      top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Gini per (zone, year), each year with its own light and population."""
    cells = _yearly_zoned_cells(spark, base, crush_at, top_code_at)
    stats = gini(cells, ["code", "year"], "wealth", "pop").select("code", "year", "gini", "n_cells")
    groups = (zone_codes(read_table(spark, base, "zone_cells"))
              .select("code", F.explode(F.array(*[F.lit(y) for y in YEARS])).alias("year")))
    return fill_groups(groups, stats, ["code", "year"], {"gini": 0.0, "n_cells": 0})


def gini_by_zone_bootstrap(spark: SparkSession, base: str, crush_at: float = DEFAULT_CRUSH,
                           top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Gini per (zone, year) with low and high, between which 95 % of the values lie that
    resampling the zone's cells gives: a change within them may be noise."""
    cells = _yearly_zoned_cells(spark, base, crush_at, top_code_at)
    interval = gini_interval(cells, ["code", "year"], [*TILE_KEY, "px"], "wealth", "pop")
    zones = gini_by_zone_year(spark, base, crush_at, top_code_at)
    return zones.join(interval, ["code", "year"], "left").select(
        "code", "year", "n_cells", "gini", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("low", "high")])


def gini_change_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Change of each zone's Gini from 2012 to 2013."""
    by_year = gini_by_zone_year(spark, base)
    wide = by_year.groupBy("code").agg(
        F.max(F.when(F.col("year") == 2012, F.col("gini"))).alias("gini_2012"),
        F.max(F.when(F.col("year") == 2013, F.col("gini"))).alias("gini_2013"))
    return wide.select("code", "gini_2012", "gini_2013",
                       (F.col("gini_2013") - F.col("gini_2012")).alias("change"))


def gini_unweighted_light_by_zone(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """Unweighted Gini of night-light per zone: every cell with light counts once."""
    from luxgrid.operators.grid import TILE_KEY, explode_cells
    from luxgrid.operators.zones import is_zone, zone_tiles
    from luxgrid.sources.deliveries import valid_layer_tiles
    from luxgrid.sources.tables import read_deliveries

    light = valid_layer_tiles(read_deliveries(spark, base, "light"), "light", year)
    zone_cells = read_table(spark, base, "zone_cells")
    cells = explode_cells(zone_tiles(zone_cells).join(light, TILE_KEY), ["code", "light"])
    stats = gini(cells.where(is_zone(F.col("code"))), ["code"], "light", None).select("code", "gini")
    return fill_groups(zone_codes(zone_cells), stats, ["code"], {"gini": 0.0})


def gini_unweighted_wealth_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted Gini of wealth per zone: every cell with wealth counts once."""
    cells = zoned_wealth_cells(spark, base)
    stats = gini(cells, ["code"], "wealth", None).select("code", "gini")
    return fill_groups(zone_codes(read_table(spark, base, "zone_cells")), stats, ["code"], {"gini": 0.0})


def gini_by_tile(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """Local inequality map: population-weighted Gini within each tile."""
    tiles = wealth_tile_arrays(layer_tiles(spark, base, year))
    sums = tiles.select(*TILE_KEY, gini_sums(F.col("wealth"), F.col("pop")).alias("s"))
    return sums.select(*TILE_KEY, gini_of(F.col("s")).alias("gini"), F.col("s.n").cast("int").alias("n_cells"),
                       F.col("s.m").alias("population"))


SENSITIVITY_SETTINGS = [(1, 252), (3, 252), (4, 400), (50, 400)]


def gini_crush_sensitivity(spark: SparkSession, base: str,
                           settings: list[tuple[int, int]] | None = None) -> DataFrame:
    """Gini per zone under several (crush, top_code) settings, in one scan.

    Each cell is repeated once per setting (a small fixed list) before the
    wealth expression, so all settings share the tile reads and the shuffle.
    """
    from luxgrid.functions.cellmath import wealth

    settings = settings or SENSITIVITY_SETTINGS
    cells = zoned_wealth_cells(spark, base).drop("wealth")
    grid = F.array(*[F.struct(F.lit(c).alias("crush"), F.lit(t).alias("top_code")) for c, t in settings])
    cells = cells.select("*", F.explode(grid).alias("_s")).select(
        "code", "pop", F.col("_s.crush").alias("crush"), F.col("_s.top_code").alias("top_code"),
        wealth(F.col("light"), F.col("pop"), F.col("_s.crush"), F.col("_s.top_code")).alias("wealth"))
    stats = gini(cells, ["code", "crush", "top_code"], "wealth", "pop").select(
        "code", "crush", "top_code", "gini", "n_cells")
    groups = zone_codes(read_table(spark, base, "zone_cells")).select("code", F.explode(grid).alias("_s")) \
        .select("code", F.col("_s.crush").alias("crush"), F.col("_s.top_code").alias("top_code"))
    return fill_groups(groups, stats, ["code", "crush", "top_code"], {"gini": 0.0, "n_cells": 0})


def lorenz_curve_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Lorenz curve points per zone: cumulative population vs wealth share."""
    cells = zoned_wealth_cells(spark, base)
    points = lorenz_points(cells, ["code"], "wealth", "pop")
    return points.select("code", F.col("wealth").cast("float").alias("wealth"), "pop_share", "wealth_share")


def lorenz_cross_sums_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Two sums along each zone's Lorenz curve, of every point with the next one; their
    difference is the zone's Gini, computed without its closed form."""
    points = lorenz_points(zoned_wealth_cells(spark, base), ["code"], "wealth", "pop")
    sums = neighbour_sums(points.withColumn("bucket", order_bucket(F.col("wealth"))), ["code"], ["bucket", "wealth"],
                          ["pop_share", "wealth_share"], {
                              "ahead": lambda a, b: b["wealth_share"] * a["pop_share"],
                              "behind": lambda a, b: a["wealth_share"] * b["pop_share"]})
    return fill_groups(zone_codes(read_table(spark, base, "zone_cells")), sums.withColumnRenamed("n_rows", "n_points"),
                       ["code"], {"n_points": 0, "ahead": 0.0, "behind": 0.0})


def mean_wealth_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Population-weighted mean wealth per zone with its totals."""
    from luxgrid.operators.gini import usable

    cells = usable(zoned_wealth_cells(spark, base), "wealth", "pop", 1.0)
    stats = cells.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.col("pop").cast("double")).alias("population"),
        F.sum(F.col("pop").cast("double") * F.col("wealth").cast("double")).alias("weighted_wealth"))
    filled = fill_groups(zone_codes(read_table(spark, base, "zone_cells")), stats, ["code"],
                         {"n_cells": 0, "population": 0.0, "weighted_wealth": 0.0})
    return filled.select("code", "n_cells", "population", "weighted_wealth",
                         F.when(F.col("population") == 0, F.lit(None))
                         .otherwise(F.try_divide("weighted_wealth", "population")).alias("mean_wealth"))


def approx_gini_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Approximate Gini per zone from wealth buckets (error at most 0.0027)."""
    cells = zoned_wealth_cells(spark, base)
    stats = approx_gini(cells, ["code"], "wealth", "pop").select("code", "gini", "n_cells")
    return fill_groups(zone_codes(read_table(spark, base, "zone_cells")), stats, ["code"],
                       {"gini": 0.0, "n_cells": 0})


def wealth_quantiles_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Population-weighted wealth deciles per zone (exact weighted quantiles)."""
    from luxgrid.operators.gini import weighted_quantiles

    cells = zoned_wealth_cells(spark, base)
    return weighted_quantiles(cells, ["code"], "wealth", "pop", 10).select(
        "code", F.col("q").cast("int").alias("q"), F.col("wealth").cast("double").alias("wealth"))


GINI_OVERALL_SQL = f"""WITH u AS (SELECT 1 AS k, * FROM ({ZONED_WEALTH_2013}) WHERE {sql.USABLE})
SELECT coalesce(max(gini), 0.0) AS gini, coalesce(max(n_cells), 0) AS n_cells,
       coalesce(max(population), 0.0) AS population FROM ({sql.gini_select('k')})"""

YEARLY_ZONED_WEALTH = " UNION ALL ".join(
    f"""SELECT {y} AS year, z.code, w.* FROM ({sql.ZONES}) z JOIN ({sql.wealth_layer(y)}) w
        USING (tile_col, tile_row, px) WHERE z.code IS NOT NULL AND z.code <> 0""" for y in YEARS)

GINI_BY_ZONE_YEAR_SQL = f"""WITH u AS (SELECT * FROM ({YEARLY_ZONED_WEALTH}) WHERE {sql.USABLE}),
  g AS ({sql.gini_select('code, year')}),
  grp AS (SELECT code, year FROM ({sql.ZONE_CODES}), (VALUES (2012), (2013)) v(year))
SELECT grp.code, grp.year, coalesce(g.gini, 0.0) AS gini, coalesce(g.n_cells, 0) AS n_cells
FROM grp LEFT JOIN g USING (code, year)"""

GINI_CHANGE_BY_ZONE_SQL = f"""WITH y AS ({GINI_BY_ZONE_YEAR_SQL})
SELECT code, max(gini) FILTER (WHERE year = 2012) AS gini_2012, max(gini) FILTER (WHERE year = 2013) AS gini_2013,
       max(gini) FILTER (WHERE year = 2013) - max(gini) FILTER (WHERE year = 2012) AS change
FROM y GROUP BY code"""

GINI_UNWEIGHTED_LIGHT_BY_ZONE_SQL = f"""WITH u AS (
    SELECT z.code, l.light, 1.0 AS one FROM ({sql.ZONES}) z JOIN ({sql.light_cells(2013)}) l
    USING (tile_col, tile_row, px) WHERE z.code IS NOT NULL AND z.code <> 0 AND l.light IS NOT NULL),
  g AS ({sql.gini_select('code', 'light', 'one')})
SELECT c.code, coalesce(g.gini, 0.0) AS gini FROM ({sql.ZONE_CODES}) c LEFT JOIN g USING (code)"""

GINI_UNWEIGHTED_WEALTH_BY_ZONE_SQL = f"""WITH u AS (
    SELECT code, wealth, 1.0 AS one FROM ({ZONED_WEALTH_2013}) WHERE wealth IS NOT NULL),
  g AS ({sql.gini_select('code', 'wealth', 'one')})
SELECT c.code, coalesce(g.gini, 0.0) AS gini FROM ({sql.ZONE_CODES}) c LEFT JOIN g USING (code)"""

GINI_BY_TILE_SQL = f"""WITH w AS ({sql.wealth_layer(2013)}),
  u AS (SELECT * FROM w WHERE {sql.USABLE}),
  g AS ({sql.gini_select('tile_col, tile_row')})
SELECT t.tile_col, t.tile_row, coalesce(g.gini, 0.0) AS gini, CAST(coalesce(g.n_cells, 0) AS INTEGER) AS n_cells,
       coalesce(g.population, 0.0) AS population
FROM (SELECT DISTINCT tile_col, tile_row FROM w) t LEFT JOIN g USING (tile_col, tile_row)"""

GINI_CRUSH_SENSITIVITY_SQL = "WITH " + ", ".join(
    f"""s{i} AS (SELECT c.code, {c} AS crush, {t} AS top_code, coalesce(g.gini, 0.0) AS gini,
                 coalesce(g.n_cells, 0) AS n_cells
        FROM ({sql.ZONE_CODES}) c LEFT JOIN (
          WITH u AS (SELECT * FROM (SELECT z.code, w.* FROM ({sql.ZONES}) z
                     JOIN ({sql.wealth_layer(2013, c, t)}) w USING (tile_col, tile_row, px)
                     WHERE z.code IS NOT NULL AND z.code <> 0) WHERE {sql.USABLE})
          {sql.gini_select('code')}) g USING (code))"""
    for i, (c, t) in enumerate(SENSITIVITY_SETTINGS)) + " " + " UNION ALL ".join(
    f"SELECT * FROM s{i}" for i in range(len(SENSITIVITY_SETTINGS)))

LORENZ_CURVE_BY_ZONE_SQL = f"""WITH u AS (SELECT code, CAST(wealth AS DOUBLE) AS w, CAST(pop AS DOUBLE) AS m
                FROM ({ZONED_WEALTH_2013}) WHERE {sql.USABLE}),
  t AS (SELECT code, w, sum(m) AS m, sum(m * w) AS mw FROM u GROUP BY code, w),
  c AS (SELECT code, w, sum(m) OVER (PARTITION BY code ORDER BY w) AS cm,
               sum(mw) OVER (PARTITION BY code ORDER BY w) AS cmw,
               sum(m) OVER (PARTITION BY code) AS tm, sum(mw) OVER (PARTITION BY code) AS tmw FROM t)
SELECT code, CAST(w AS FLOAT) AS wealth, cm / tm AS pop_share,
       CASE WHEN tmw = 0 THEN 0.0 ELSE cmw / tmw END AS wealth_share FROM c"""

LORENZ_CROSS_SUMS_BY_ZONE_SQL = f"""WITH c AS ({LORENZ_CURVE_BY_ZONE_SQL}),
  n AS (SELECT code, wealth_share v, pop_share p, lead(wealth_share) OVER o AS nv, lead(pop_share) OVER o AS np
        FROM c WINDOW o AS (PARTITION BY code ORDER BY wealth)),
  s AS (SELECT code, count(*) AS n_points, sum(nv * p) AS ahead, sum(v * np) AS behind FROM n GROUP BY code)
SELECT code, coalesce(n_points, 0) AS n_points, coalesce(ahead, 0.0) AS ahead, coalesce(behind, 0.0) AS behind
FROM ({sql.ZONE_CODES}) LEFT JOIN s USING (code)"""

MEAN_WEALTH_BY_ZONE_SQL = f"""WITH s AS (SELECT code, count(*) AS n_cells, sum(CAST(pop AS DOUBLE)) AS population,
                  sum(CAST(pop AS DOUBLE) * CAST(wealth AS DOUBLE)) AS weighted_wealth
           FROM ({ZONED_WEALTH_2013}) WHERE {sql.USABLE} GROUP BY code)
SELECT c.code, coalesce(n_cells, 0) AS n_cells, coalesce(population, 0.0) AS population,
       coalesce(weighted_wealth, 0.0) AS weighted_wealth,
       CASE WHEN coalesce(population, 0.0) = 0 THEN NULL ELSE weighted_wealth / population END AS mean_wealth
FROM ({sql.ZONE_CODES}) c LEFT JOIN s USING (code)"""


def gini_between_within_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """The overall Gini split by zones: what remains if everyone in a zone had its mean
    (between_zones), what the zones' own inequality adds (within_zones) and the part due to
    zones whose wealth ranges overlap."""
    cells = zoned_wealth_cells(spark, base)
    overall = gini(cells, [], "wealth", "pop").select(F.col("gini"), "population", "weighted")
    zones = gini(cells, ["code"], "wealth", "pop").select(
        "code", F.col("gini").alias("own"), "population", "weighted",
        F.try_divide("weighted", "population").alias("mean"))
    between = gini(zones, [], "mean", "population", None).select(F.col("gini").alias("between_zones"))
    within = zones.agg(F.sum("population").alias("p"), F.sum("weighted").alias("w"), F.count("*").alias("n_zones"),
                       F.sum(F.col("population") * F.col("weighted") * F.col("own")).alias("s")).select(
        F.try_divide("s", F.col("p") * F.col("w")).alias("within_zones"), "n_zones")
    parts = (overall.select("gini").unionByName(between, True).unionByName(within, True)
             .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("gini", "between_zones", "within_zones", "n_zones")]))
    return parts.select("gini", "between_zones", "within_zones",
                        (F.col("gini") - F.col("between_zones") - F.col("within_zones")).alias("overlap"), "n_zones")


def gini_by_zone_hierarchy(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """Gini per zone and per parent region; a region's is taken over all its cells together."""
    check_zone_tiling(spark, base, [("light", "light", year), ("pop", "pop", year)])
    parents = read_table(spark, base, "zone_parents").select("code", F.col("region_code").alias("parent_code"))
    cells = zoned_wealth_cells(spark, base, year).withColumn("code", F.col("code").cast("long")).join(parents, "code", "left")
    levels = F.array(F.struct(F.lit("zone").alias("level"), F.col("code")),
                     F.struct(F.lit("region").alias("level"), F.col("parent_code").alias("code")))
    stats = gini(cells.select(F.inline(levels), "wealth", "pop").where("code is not null"), ["level", "code"], "wealth", "pop")
    zones = (zone_codes(read_table(spark, base, "zone_cells")).select(F.col("code").cast("long").alias("code"))
             .join(parents, "code", "left").select(F.lit("zone").alias("level"), "code", "parent_code"))
    regions = (zones.where("parent_code is not null").select("parent_code").distinct()
               .select(F.lit("region").alias("level"), F.col("parent_code").alias("code"),
                       F.lit(None).cast("long").alias("parent_code")))
    filled = zones.union(regions).join(stats, ["level", "code"], "left")
    return filled.select("level", "code", "parent_code", F.coalesce("gini", F.lit(0.0)).alias("gini"),
                         F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
                         F.coalesce("population", F.lit(0.0)).alias("population"))


def gini_trend_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """First and last Gini of every zone over all years on record, archived ones included,
    and its average yearly change by least squares."""
    tiles = yearly_layer_tiles(spark, base, archive=True)
    zones = zone_tiles(read_table(spark, base, "zone_cells"))
    cells = explode_cells(tiles.join(zones, TILE_KEY), ["code", "light", "pop"], ["year", *TILE_KEY])
    yearly = gini(add_wealth(cells).where(is_zone(F.col("code"))), ["code", "year"], "wealth", "pop")
    trend = yearly.groupBy("code").agg(
        F.count("*").cast("int").alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("gini", "year").alias("first_gini"), F.max_by("gini", "year").alias("last_gini"),
        F.regr_slope("gini", "year").alias("slope"))
    return fill_groups(zone_codes(read_table(spark, base, "zone_cells")), trend, ["code"], {"n_years": 0})
