"""Explicit schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

TILE_DELIVERY = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("ncols", T.IntegerType()),
    T.StructField("nrows", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.FloatType())),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

ZONE_CELLS = T.StructType([
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("px", T.IntegerType()),
    T.StructField("code", T.IntegerType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

ZONE_SHAPES = T.StructType([
    T.StructField("feature_seq", T.LongType()),
    T.StructField("geom", T.ArrayType(T.ArrayType(POINT))),
    T.StructField("props", T.MapType(T.StringType(), T.StringType())),
])

STACK_CHUNKS = T.StructType([
    T.StructField("chunk_seq", T.LongType()),
    T.StructField("col_off", T.IntegerType()),
    T.StructField("row_off", T.IntegerType()),
    T.StructField("ncols", T.IntegerType()),
    T.StructField("nrows", T.IntegerType()),
    T.StructField("bands", T.ArrayType(T.ArrayType(T.FloatType()))),
    T.StructField("file_path", T.StringType()),
])

GRIDS = T.StructType([
    T.StructField("grid_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("crs", T.StringType()),
    T.StructField("x_origin", T.DoubleType()),
    T.StructField("y_origin", T.DoubleType()),
    T.StructField("cell_w", T.DoubleType()),
    T.StructField("cell_h", T.DoubleType()),
    T.StructField("tile_size", T.IntegerType()),
])

CLEAN_TILES = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.FloatType())),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("n_deliveries", T.IntegerType()),
])

ZONE_PARENTS = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("region_code", T.LongType()),
    T.StructField("name", T.StringType()),
])

TABLE_SCHEMAS = {
    "light_tiles": TILE_DELIVERY,
    "pop_tiles": TILE_DELIVERY,
    "zone_cells": ZONE_CELLS,
    "zone_shapes": ZONE_SHAPES,
    "stack_chunks": STACK_CHUNKS,
    "grids": GRIDS,
    "light_archive": TILE_DELIVERY,
    "pop_archive": TILE_DELIVERY,
    "zone_parents": ZONE_PARENTS,
}
