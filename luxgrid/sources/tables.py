"""Readers for the raster, zone and polygon tables, always with an explicit schema.

Every table is one Parquet dataset ``<base>/<name>.parquet``; the store is chosen
by the URI scheme of ``base`` (local path, HDFS, object store).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.schema import TABLE_SCHEMAS

LAYER_TABLES = {"light": "light_tiles", "pop": "pop_tiles"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def read_deliveries(spark: SparkSession, base: str, layer: str, archive: bool = False) -> DataFrame:
    """Raw tile deliveries of one layer ('light' or 'pop') with a ``layer`` column,
    optionally with those of earlier years."""
    df = read_table(spark, base, LAYER_TABLES[layer])
    if archive:
        df = df.unionByName(read_table(spark, base, f"{layer}_archive"))
    return df.withColumn("layer", F.lit(layer))


def read_all_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Light and population deliveries as one table keyed by ``layer``."""
    return read_deliveries(spark, base, "light").unionByName(read_deliveries(spark, base, "pop"))


@dataclass(frozen=True)
class Grid:
    """Geo-reference of a grid: upper-left origin, cell size, tile side in cells."""

    grid_id: int
    x_origin: float
    y_origin: float
    cell_w: float
    cell_h: float
    tile_size: int
    crs: str


def read_grid(spark: SparkSession, base: str, grid_id: int) -> Grid:
    """One grid definition; the grids table is a handful of fixed rows."""
    row = (read_table(spark, base, "grids").where(F.col("grid_id") == grid_id)
           .select("grid_id", "x_origin", "y_origin", "cell_w", "cell_h", "tile_size", "crs")
           .first())
    if row is None:
        raise ValueError(f"grid {grid_id} is not defined")
    return Grid(*row)
