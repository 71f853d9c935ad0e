"""Queries on the pre-built coarse-grid wealth/population raster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.functions.cellmath import wealth
from luxgrid.operators.gini import fill_groups, gini
from luxgrid.operators.grid import TILE_KEY, explode_cells, pack_cells, tile_position
from luxgrid.operators.rasterize import Bounds, latest_masks
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE
from luxgrid.operators.zones import is_zone, zone_codes, zone_tiles
from luxgrid.plans.common import YEAR
from luxgrid.session import job_path
from luxgrid.sources.deliveries import valid_layer_tiles
from luxgrid.sources.shapes import accepted_shapes
from luxgrid.sources.stack import rejected_chunks, stack_cells
from luxgrid.sources.tables import read_deliveries, read_grid, read_table

COMMON_GRID = 1
COARSE_GRID = 2
COARSE_TILE = 16


def stack_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Coarse cells of the pre-built raster; malformed chunks are rejected."""
    cells = stack_cells(spark, base)
    target = out or job_path(spark, "stack_cells", base)
    rejected_chunks(spark, base).write.mode("overwrite").parquet(f"{target}_rejected")
    cells.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def retile_stack(spark: SparkSession, base: str) -> DataFrame:
    """Coarse cells re-cut into regular 16x16 tiles with 256-element band arrays."""
    cells = stack_cells(spark, base).select(
        *tile_position(F.col("ccol"), F.col("crow"), COARSE_TILE), "wealth", "pop")
    return pack_cells(cells, ["wealth", "pop"], COARSE_TILE)


def _ratio(spark: SparkSession, base: str) -> int:
    fine, coarse = read_grid(spark, base, COMMON_GRID), read_grid(spark, base, COARSE_GRID)
    r = round(coarse.cell_w / fine.cell_w)
    if r < 1 or abs(coarse.cell_w / fine.cell_w - r) > 1e-9 or fine.x_origin != coarse.x_origin \
            or fine.y_origin != coarse.y_origin:
        raise ValueError("the coarse grid must be an integer multiple of the common grid with the same origin")
    return r


def resample_pop_to_common(spark: SparkSession, base: str) -> DataFrame:
    """Coarse population onto the common grid by nearest cell, divided by the area ratio."""
    r = _ratio(spark, base)
    offsets = F.sequence(F.lit(0), F.lit(r * r - 1))
    cells = stack_cells(spark, base).select("ccol", "crow", "pop", F.explode(offsets).alias("k"))
    return cells.select((F.col("ccol") * r + F.pmod("k", F.lit(r))).cast("int").alias("gcol"),
                        (F.col("crow") * r + F.floor(F.col("k") / r)).cast("int").alias("grow"),
                        (F.col("pop") / F.lit(float(r * r))).cast("float").alias("pop"))


def _resampled_pop_tiles(spark: SparkSession, base: str) -> DataFrame:
    pop = resample_pop_to_common(spark, base)
    return pack_cells(pop.select(*tile_position(F.col("gcol"), F.col("grow")), "pop"), ["pop"])


def gini_resampled_pop_by_zone(spark: SparkSession, base: str, year: int = YEAR,
                               crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Zone Gini with the resampled coarse population as divisor and weight."""
    zone_cells = read_table(spark, base, "zone_cells")
    light = valid_layer_tiles(read_deliveries(spark, base, "light"), "light", year)
    tiles = zone_tiles(zone_cells).join(light, TILE_KEY).join(_resampled_pop_tiles(spark, base), TILE_KEY)
    cells = explode_cells(tiles, ["code", "light", "pop"]).where(is_zone(F.col("code")))
    cells = cells.withColumn("wealth", wealth(F.col("light"), F.col("pop"), crush_at, top_code_at))
    stats = gini(cells, ["code"], "wealth", "pop").select("code", "gini")
    return fill_groups(zone_codes(zone_cells), stats, ["code"], {"gini": 0.0})


def pop_source_comparison(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """Population per zone from the tiles and from the resampled coarse raster."""
    zone_cells = read_table(spark, base, "zone_cells")
    zones = zone_tiles(zone_cells)
    pop = valid_layer_tiles(read_deliveries(spark, base, "pop"), "pop", year, "tiles_pop")
    stack = _resampled_pop_tiles(spark, base).withColumnRenamed("pop", "stack_pop")
    empty = F.array_repeat(F.lit(None).cast("float"), 256)
    tiles = zones.join(pop, TILE_KEY, "left").join(stack, TILE_KEY, "left").select(
        *TILE_KEY, "code", F.coalesce("tiles_pop", empty).alias("tiles_pop"),
        F.coalesce("stack_pop", empty).alias("stack_pop"))
    cells = explode_cells(tiles, ["code", "tiles_pop", "stack_pop"]).where(is_zone(F.col("code")))
    stats = cells.groupBy("code").agg(
        F.coalesce(F.sum(F.col("tiles_pop").cast("double")), F.lit(0.0)).alias("tiles_pop"),
        F.coalesce(F.sum(F.col("stack_pop").cast("double")), F.lit(0.0)).alias("stack_pop"))
    filled = fill_groups(zone_codes(zone_cells), stats, ["code"], {"tiles_pop": 0.0, "stack_pop": 0.0})
    return filled.select("code", "tiles_pop", "stack_pop", F.when(F.col("tiles_pop") == 0, F.lit(None))
                         .otherwise(F.try_divide("stack_pop", "tiles_pop")).alias("ratio"))


def gini_from_stack_by_shape(spark: SparkSession, base: str) -> DataFrame:
    """Gini per district zone from the pre-built coarse raster, polygons laid onto
    the coarse grid (overlaps to the largest feature_seq)."""
    cells = stack_cells(spark, base)
    e = cells.agg(F.min("ccol"), F.max("ccol"), F.min("crow"), F.max("crow")).first()
    if e[0] is None:
        return spark.createDataFrame([], "zone_id int, gini double")
    districts = accepted_shapes(spark, base, "district")
    masks = latest_masks(districts.select("feature_seq", "geom"), read_grid(spark, base, COARSE_GRID),
                         Bounds(e[0], e[1], e[2], e[3]), COARSE_TILE)
    places = F.filter(F.sequence(F.lit(0), F.lit(COARSE_TILE - 1)), lambda c: F.getbit("mask", c) == 1)
    zones = (masks.join(districts.select("feature_seq", "zone_id"), "feature_seq")
             .select("zone_id", "tile_col", (F.col("tile_row") * COARSE_TILE + F.col("row")).alias("crow"), F.explode(places).alias("col"))
             .select("zone_id", (F.col("tile_col") * COARSE_TILE + F.col("col")).alias("ccol"), "crow"))
    joined = zones.join(cells, ["ccol", "crow"], "inner")
    stats = gini(joined, ["zone_id"], "wealth", "pop").select("zone_id", "gini")
    owners = joined.select("zone_id").distinct()
    return fill_groups(owners, stats, ["zone_id"], {"gini": 0.0})


STACK_CELLS = """SELECT DISTINCT CAST(col_off + i % ncols AS INTEGER) AS ccol, CAST(row_off + i // ncols AS INTEGER) AS crow,
       CASE WHEN isnan(w) THEN NULL ELSE w END AS wealth, CASE WHEN isnan(p) THEN NULL ELSE p END AS pop
FROM (SELECT col_off, row_off, ncols, unnest(range(len(bands[1]))) AS i, unnest(bands[1]) AS w, unnest(bands[2]) AS p
      FROM stack_chunks WHERE len(bands[1]) = ncols * nrows AND len(bands[2]) = ncols * nrows)"""

STACK_INGEST_SQL = STACK_CELLS

RESAMPLE_POP_TO_COMMON_SQL = f"""SELECT CAST(ccol * 2 + dx AS INTEGER) AS gcol, CAST(crow * 2 + dy AS INTEGER) AS grow,
       CAST(pop / 4 AS FLOAT) AS pop FROM ({STACK_CELLS}), (VALUES (0), (1)) a(dx), (VALUES (0), (1)) b(dy)"""

RETILE_STACK_SQL = f"""WITH c AS (SELECT ccol // 16 AS tile_col, crow // 16 AS tile_row, (crow % 16) * 16 + ccol % 16 AS k,
                  wealth, pop FROM ({STACK_CELLS})),
  t AS (SELECT DISTINCT tile_col, tile_row FROM c),
  f AS (SELECT tile_col, tile_row, k FROM t, range(256) r(k))
SELECT CAST(tile_col AS INTEGER) AS tile_col, CAST(tile_row AS INTEGER) AS tile_row,
       list(c.wealth ORDER BY f.k) AS wealth, list(c.pop ORDER BY f.k) AS pop
FROM f LEFT JOIN c USING (tile_col, tile_row, k) GROUP BY ALL"""
