"""Tile deliveries: completeness, the valid (latest complete) delivery per tile, value cleaning.

A (layer, year, tile) may be delivered several times: exact repeated rows, a
malformed file whose cell array is shorter than ncols*nrows, and later
reprocessed files.  The valid delivery is the complete file with the latest
``loaded_at`` (ties broken by ``source_file`` so that the choice is deterministic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POP_SENTINEL = -999999.0
TILE_KEY = ["tile_col", "tile_row"]
LAYER_KEY = ["layer", "year", "tile_col", "tile_row"]


def is_complete() -> Column:
    return F.size("cells") == F.col("ncols") * F.col("nrows")


def clean_cells(cells: Column, layer: Column | str) -> Column:
    """NaN elements become NULL; in the population layer the -999999 sentinel too."""
    layer_col = F.col(layer) if isinstance(layer, str) else layer
    sentinel = layer_col == F.lit("pop")
    return F.transform(
        cells,
        lambda v: F.when(F.isnan(v) | (sentinel & (v == F.lit(POP_SENTINEL))), F.lit(None)
                         .cast("float")).otherwise(v),
    )


def clean_layer_cells(cells: Column, layer: str) -> Column:
    """Same as :func:`clean_cells` with the layer known when the plan is built."""
    if layer == "pop":
        return F.transform(cells, lambda v: F.when(F.isnan(v) | (v == F.lit(POP_SENTINEL)),
                                                   F.lit(None).cast("float")).otherwise(v))
    return F.transform(cells, lambda v: F.when(F.isnan(v), F.lit(None).cast("float")).otherwise(v))


def latest_complete(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    """The complete delivery with the latest loaded_at per key.

    One partial + final aggregation: repeated rows collapse on the map side,
    so the shuffle carries at most one candidate per key and map task.
    """
    best = F.max_by(F.struct("cells", "loaded_at", "source_file"),
                    F.struct("loaded_at", "source_file"))
    return (deliveries.where(is_complete())
            .groupBy(*keys)
            .agg(best.alias("d"))
            .select(*keys, "d.cells", "d.loaded_at", "d.source_file"))


def valid_layer_tiles(deliveries: DataFrame, layer: str, year: int,
                      column: str | None = None) -> DataFrame:
    """Valid tiles of one layer and year keyed by (tile_col, tile_row), cells cleaned.

    Grouping on the tile key alone (the year is filtered first) leaves the result
    hash-partitioned on the tile key, so joins with other layers of the same
    tiles need no further shuffle.
    """
    out = column or layer
    tiles = latest_complete(deliveries.where(F.col("year") == year), TILE_KEY)
    return tiles.select(*TILE_KEY, clean_layer_cells(F.col("cells"), layer).alias(out))


def valid_tiles_by_year(deliveries: DataFrame, layer: str, years: list[int] | None = None,
                        column: str | None = None) -> DataFrame:
    """Valid tiles of one layer for several years keyed by (year, tile_col, tile_row)."""
    out = column or layer
    df = deliveries if years is None else deliveries.where(F.col("year").isin(years))
    tiles = latest_complete(df, ["year", *TILE_KEY])
    return tiles.select("year", *TILE_KEY, clean_layer_cells(F.col("cells"), layer).alias(out))


def clean_tile_table(deliveries: DataFrame) -> DataFrame:
    """Valid delivery per (layer, year, tile) with cleaned cells and the number of
    distinct delivered files for the key (complete or not)."""
    best = latest_complete(deliveries, LAYER_KEY)
    counts = (deliveries.groupBy(*LAYER_KEY)
              .agg(F.count_distinct("source_file").cast("int").alias("n_deliveries")))
    return (best.join(counts, LAYER_KEY, "inner")
            .select(*LAYER_KEY, clean_cells(F.col("cells"), F.col("layer")).alias("cells"),
                    "loaded_at", "source_file", "n_deliveries"))


def quarantined_deliveries(deliveries: DataFrame) -> DataFrame:
    """Incomplete deliveries with the reason they were refused."""
    return (deliveries.where(~is_complete())
            .select(*LAYER_KEY, "source_file", "loaded_at",
                    F.size("cells").alias("n_elements"),
                    (F.col("ncols") * F.col("nrows")).alias("n_expected"),
                    F.lit("cell array length differs from ncols*nrows").alias("reason"))
            .dropDuplicates(["layer", "year", "tile_col", "tile_row", "source_file"]))
