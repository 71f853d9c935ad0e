"""Zone rasters: cleaning, packing to tiles, attaching zone codes to data tiles.

Code 0 is background and NULL is no-data; neither forms a zone.  Zone cells are
packed into per-tile code arrays (one shuffle of the zone table on the tile
key), so that zones meet data tiles in a tile-level join and the cells are
exploded once, after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, TILE_SIZE, pack_cells


def zone_codes(zone_cells: DataFrame, column: str = "code") -> DataFrame:
    """Distinct zone codes other than background (0) and no-data (NULL)."""
    c = F.col("code")
    return (zone_cells.where(c.isNotNull() & (c != 0)).select(c.alias(column)).distinct())


def zone_tiles(zone_cells: DataFrame, n: int = TILE_SIZE, column: str = "code") -> DataFrame:
    """One row per zone tile: tile_col, tile_row and a code array of n*n elements.

    Marked to be joined by a sort: a zone raster takes so little space on disk that Spark
    would take its tiles for a small table and send them all to every executor."""
    tiles = pack_cells(zone_cells.select(*TILE_KEY, "px", "code"), ["code"], n).hint("merge")
    return tiles.withColumnRenamed("code", column) if column != "code" else tiles


def is_zone(c) -> object:
    return c.isNotNull() & (c != F.lit(0))


class TilingError(RuntimeError):
    """Raised when a zone tile has no matching data tile."""


def require_data_tiles(zone_keys: DataFrame, layers: Sequence[tuple[str, DataFrame]]) -> None:
    """Fail when a zone tile lacks a tile in any of the named data layers.

    Eager on purpose: a lazily raised error inside a column can be pruned away
    by the optimizer when that column is not needed.  Only tile keys are read.
    """
    missing = None
    for name, tiles in layers:
        gap = (zone_keys.join(tiles.select(*TILE_KEY).distinct(), TILE_KEY, "left_anti")
               .select(*TILE_KEY, F.lit(name).alias("layer")))
        missing = gap if missing is None else missing.unionByName(gap)
    rows = missing.limit(5).collect() if missing is not None else []
    if rows:
        listed = ", ".join(f"({r.tile_col},{r.tile_row}) no {r.layer}" for r in rows)
        raise TilingError(f"zone tiles without a valid data tile: {listed}")


def tile_keys(df: DataFrame) -> DataFrame:
    return df.select(*TILE_KEY).distinct()
