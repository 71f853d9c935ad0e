"""The two-band wealth layer: wealth per person and raw population per cell.

wealth = (light + 1) / d with d the population crushed below ``crush`` to 0 and
top-coded above ``top_code``; NULL where light or population is missing or d
is 0.  Population itself stays raw.  Light and population tiles are joined on
the tile key at tile level (256 cells per row) and exploded only afterwards, so
the shuffle carries compact arrays rather than cell rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.functions.cellmath import wealth
from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.sources.deliveries import valid_layer_tiles, valid_tiles_by_year
from luxgrid.sources.tables import read_deliveries

DEFAULT_CRUSH = 3
DEFAULT_TOP_CODE = 252


def layer_tiles(spark: SparkSession, base: str, light_year: int, pop_year: int | None = None,
                light_col: str = "light", pop_col: str = "pop") -> DataFrame:
    """Valid light tiles of ``light_year`` joined with valid population tiles of
    ``pop_year`` (default the same year): tile_col, tile_row, light, pop arrays."""
    pop_year = light_year if pop_year is None else pop_year
    light = valid_layer_tiles(read_deliveries(spark, base, "light"), "light", light_year, light_col)
    pop = valid_layer_tiles(read_deliveries(spark, base, "pop"), "pop", pop_year, pop_col)
    return light.join(pop, TILE_KEY, "inner")


def yearly_layer_tiles(spark: SparkSession, base: str, years: list[int] | None = None,
                       before: datetime | None = None, archive: bool = False) -> DataFrame:
    """Valid light and population tiles of the same year, for every year present in both;
    optionally from deliveries loaded before a moment, or with the archived years."""
    def tiles(layer: str) -> DataFrame:
        deliveries = read_deliveries(spark, base, layer, archive)
        return valid_tiles_by_year(deliveries if before is None else deliveries.where(F.col("loaded_at") < F.lit(before)),
                                   layer, years)

    light, pop = tiles("light"), tiles("pop")
    return light.join(pop, ["year", *TILE_KEY], "inner")


def add_wealth(cells: DataFrame, crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE,
               light: str = "light", pop: str = "pop", out: str = "wealth") -> DataFrame:
    return cells.withColumn(out, wealth(F.col(light), F.col(pop), crush_at, top_code_at))


def wealth_cells(tiles: DataFrame, crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE,
                 keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Explode joined light/pop tiles into cells with wealth: keys, px, wealth, pop."""
    keys = keys or TILE_KEY
    arrays = ["light", "pop", *(extra or [])]
    cells = explode_cells(tiles, arrays, keys)
    cells = add_wealth(cells, crush_at, top_code_at)
    return cells.select(*keys, "px", *(extra or []), "light", "wealth", "pop")


def wealth_tile_arrays(tiles: DataFrame, crush_at: float = DEFAULT_CRUSH,
                       top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Tile-level map algebra: wealth array computed element-wise from the light
    and pop arrays, without exploding (no shuffle, one row per tile)."""
    return tiles.select(
        *TILE_KEY,
        F.zip_with("light", "pop", lambda l, p: wealth(l, p, crush_at, top_code_at)).alias("wealth"),
        F.col("pop"))
