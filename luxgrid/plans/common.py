"""Building blocks shared by the jobs: zoned wealth cells, year pairs, outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE, add_wealth, layer_tiles
from luxgrid.operators.zones import is_zone, require_data_tiles, tile_keys, zone_tiles
from luxgrid.session import job_path
from luxgrid.sources.deliveries import valid_layer_tiles
from luxgrid.sources.tables import read_deliveries, read_table

YEAR = 2013
PREVIOUS_YEAR = 2012


def check_zone_tiling(spark: SparkSession, base: str, layers: list[tuple[str, str, int]]) -> None:
    """Fail when a zone tile has no valid tile in one of (name, layer, year)."""
    zones = tile_keys(read_table(spark, base, "zone_cells"))
    data = [(f"{layer} {year}", valid_layer_tiles(read_deliveries(spark, base, layer), layer, year))
            for _, layer, year in layers]
    require_data_tiles(zones, data)


def spread(tiles: DataFrame, partitions: int | None) -> DataFrame:
    """``tiles`` dealt into a set number of partitions, or left to Spark."""
    return tiles if partitions is None else tiles.repartition(partitions, *TILE_KEY)


def zoned_wealth_cells(spark: SparkSession, base: str, year: int = YEAR, pop_year: int | None = None,
                       crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE,
                       keep_unzoned: bool = False, partitions: int | None = None) -> DataFrame:
    """Cells of the zone raster with code, light, wealth and pop (zones only by default)."""
    tiles = layer_tiles(spark, base, year, pop_year)
    zones = zone_tiles(read_table(spark, base, "zone_cells"))
    cells = explode_cells(spread(zones.join(tiles, TILE_KEY, "inner"), partitions), ["code", "light", "pop"])
    cells = add_wealth(cells, crush_at, top_code_at)
    if not keep_unzoned:
        cells = cells.where(is_zone(F.col("code")))
    return cells


def wealth_pair_tiles(spark: SparkSession, base: str, year_a: int = PREVIOUS_YEAR, year_b: int = YEAR,
                      pop_year_a: int = YEAR, pop_year_b: int = YEAR) -> DataFrame:
    """Tiles holding both years' light and population arrays:
    tile_col, tile_row, light_a, light_b, pop_b and, when the two years use
    different population years, pop_a.  A shared population is read once."""
    deliveries_l = read_deliveries(spark, base, "light")
    deliveries_p = read_deliveries(spark, base, "pop")
    la = valid_layer_tiles(deliveries_l, "light", year_a, "light_a")
    lb = valid_layer_tiles(deliveries_l, "light", year_b, "light_b")
    pb = valid_layer_tiles(deliveries_p, "pop", pop_year_b, "pop_b")
    tiles = la.join(lb, TILE_KEY).join(pb, TILE_KEY)
    if pop_year_a != pop_year_b:
        tiles = tiles.join(valid_layer_tiles(deliveries_p, "pop", pop_year_a, "pop_a"), TILE_KEY)
    return tiles


def pair_cells(tiles: DataFrame, crush_at: float, top_code_at: float, extra: list[str] | None = None,
               keys: list[str] | None = None) -> DataFrame:
    """Explode pair tiles into cells: keys, px, extra..., light_a, light_b, pop_a,
    pop_b, a and b (wealth of each year)."""
    keys = keys or TILE_KEY
    extra = extra or []
    own_pop_a = "pop_a" in tiles.columns
    arrays = [*extra, "light_a", "light_b", "pop_b"] + (["pop_a"] if own_pop_a else [])
    cells = explode_cells(tiles, arrays, keys)
    if not own_pop_a:
        cells = cells.withColumn("pop_a", F.col("pop_b"))
    cells = add_wealth(cells, crush_at, top_code_at, light="light_a", pop="pop_a", out="a")
    return add_wealth(cells, crush_at, top_code_at, light="light_b", pop="pop_b", out="b")


def zoned_pair_cells(spark: SparkSession, base: str, crush_at: float = DEFAULT_CRUSH,
                     top_code_at: float = DEFAULT_TOP_CODE, pop_year_a: int = YEAR, pop_year_b: int = YEAR,
                     year_a: int = PREVIOUS_YEAR, year_b: int = YEAR, partitions: int | None = None) -> DataFrame:
    """Zone cells with the wealth of year_a as a and that of year_b as b, paired by cell position."""
    tiles = wealth_pair_tiles(spark, base, year_a, year_b, pop_year_a, pop_year_b)
    zones = zone_tiles(read_table(spark, base, "zone_cells"))
    cells = pair_cells(spread(zones.join(tiles, TILE_KEY, "inner"), partitions), crush_at, top_code_at, extra=["code"])
    return cells.where(is_zone(F.col("code")))


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Replace the table in ``path`` by ``df`` and return the written rows.

    Nothing of an earlier run stays, so ``path`` must be the folder that the run owns: a
    whole table, or one partition of it.  Rows are gathered by partition first, in pieces of
    about equal size, so the number of files follows the data and not the number of tasks."""
    (df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*columns).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_single_csv(df: DataFrame, out: str, header: bool = False) -> None:
    """One CSV part file.  Only the finished rows, one per zone, are gathered in one task; what
    makes them keeps its own tasks."""
    df.repartition(1).write.mode("overwrite").option("header", str(header).lower()).csv(out)


def csv_result(spark: SparkSession, df: DataFrame, out: str | None, job: str, base: str,
               header: bool = False) -> DataFrame:
    """Write ``df`` as one CSV file to ``out``, by default the job's own folder, and
    return the written rows."""
    target = out or job_path(spark, job, base)
    write_single_csv(df, target, header)
    return spark.read.schema(df.schema).option("header", str(header).lower()).csv(target)
