"""The wealth layer as a series of years, with gaps in population filled from other years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE, add_wealth
from luxgrid.plans import sql
from luxgrid.plans.common import write_partitioned
from luxgrid.session import job_path
from luxgrid.sources.deliveries import valid_tiles_by_year
from luxgrid.sources.tables import read_deliveries


def known_years(pop: DataFrame) -> DataFrame:
    """One row per tile with ``known``: for each cell its years with a population, in order.

    Tiles meet as whole arrays, one per year, so a row grows with the years on record only."""
    years = pop.groupBy(*TILE_KEY).agg(F.array_sort(F.collect_list(F.struct("year", "pop"))).alias("_years"))
    cells = F.sequence(F.lit(0), F.array_max(F.transform("_years", lambda y: F.size(y["pop"]))) - 1)
    known = F.transform(cells, lambda px: F.filter(
        F.transform("_years", lambda y: F.struct(y["year"].alias("year"), F.get(y["pop"], px).alias("pop"))),
        lambda y: y["pop"].isNotNull()))
    return years.select(*TILE_KEY, known.alias("known"))


def filled(known: Column, year: Column) -> Column:
    """The value of ``year``: its own, else on the line between the nearest years on both sides,
    else that of the nearest year; NULL without any."""
    before = F.get(F.filter(known, lambda y: y["year"] <= year), F.size(F.filter(known, lambda y: y["year"] <= year)) - 1)
    after = F.get(F.filter(known, lambda y: y["year"] >= year), F.lit(0))
    low, high = before["pop"].cast("double"), after["pop"].cast("double")
    share = (year - before["year"]) / (after["year"] - before["year"])
    return (F.when(before["year"] == year, low).when(before.isNull(), high).when(after.isNull(), low)
            .otherwise(low + (high - low) * share).cast("float"))


def wealth_series_job(spark: SparkSession, base: str, out: str | None = None, crush_at: float = DEFAULT_CRUSH,
                      top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Wealth and population of every cell in every year with night-light, archived years included.

    A cell without population in a year takes it from the years around it and is marked
    ``pop_filled``.  The layer is written as a table by year."""
    light, pop = (valid_tiles_by_year(read_deliveries(spark, base, layer, archive=True), layer) for layer in ("light", "pop"))
    nothing = F.transform("light", lambda v: F.lit(None)).cast("array<array<struct<year:int,pop:float>>>")
    tiles = light.join(known_years(pop), TILE_KEY, "left").withColumn("known", F.coalesce("known", nothing))
    cells = explode_cells(tiles, ["light", "known"], ["year", *TILE_KEY])
    cells = cells.withColumn("pop", filled(F.col("known"), F.col("year")))
    own = F.exists("known", lambda y: y["year"] == F.col("year"))
    layer = add_wealth(cells, crush_at, top_code_at).select(
        "year", *TILE_KEY, "px", "wealth", "pop", (F.col("pop").isNotNull() & ~F.coalesce(own, F.lit(False))).alias("pop_filled"))
    return write_partitioned(layer, out or job_path(spark, "wealth_series", base), ["year"])


def _cells_sql(layer: str, bad: str) -> str:
    """Cells of the valid tiles of all years, archived ones included."""
    return f"""SELECT year, tile_col, tile_row, CAST(px AS INTEGER) AS px, CASE WHEN {bad} THEN NULL ELSE v END AS v
      FROM (SELECT year, tile_col, tile_row, unnest(range(len(cells))) AS px, unnest(cells) AS v
        FROM (SELECT * FROM {layer}_tiles UNION ALL BY NAME SELECT * FROM {layer}_archive) WHERE len(cells) = ncols * nrows
        QUALIFY row_number() OVER (PARTITION BY year, tile_col, tile_row ORDER BY loaded_at DESC, source_file DESC) = 1)"""


WEALTH_SERIES_SQL = f"""WITH l AS ({_cells_sql('light', 'isnan(v)')}),
  p AS (SELECT * FROM ({_cells_sql('pop', 'isnan(v) OR v = -999999')}) WHERE v IS NOT NULL),
  around AS (SELECT l.year, tile_col, tile_row, px, any_value(l.v) AS light, any_value(p.v) FILTER (WHERE p.year = l.year) AS own,
      max(p.year) FILTER (WHERE p.year < l.year) AS y0, arg_max(p.v, p.year) FILTER (WHERE p.year < l.year) AS v0,
      min(p.year) FILTER (WHERE p.year > l.year) AS y1, arg_min(p.v, p.year) FILTER (WHERE p.year > l.year) AS v1
    FROM l LEFT JOIN p USING (tile_col, tile_row, px) GROUP BY ALL),
  f AS (SELECT *, CAST(coalesce(own, CAST(v0 AS DOUBLE) + (CAST(v1 AS DOUBLE) - v0) * (year - y0) / (y1 - y0), v0, v1) AS FLOAT) AS pop FROM around)
SELECT year, tile_col, tile_row, px, {sql.wealth_expr('light', 'pop', 3, 252)} AS wealth, pop,
  own IS NULL AND pop IS NOT NULL AS pop_filled FROM f"""
