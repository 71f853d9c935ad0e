"""Connected regions of a tiled raster.

Cells that share an edge belong together, over any number of tiles.  Regions are found inside
each tile first and then joined across the seams between tiles, in blocks that grow until one
holds the whole raster.  A block joins only the seams inside it that no smaller block has
joined, so a task's work grows with the side of its block and never with the size of a region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, TILE_SIZE, explode_cells, gcol, grow
from luxgrid.session import require_scratch_path

ROW = 1 << 32           # a cell's number counts along rows, which are this long
MIDDLE = 1 << 31        # column 0 lies in the middle, so that columns may be negative
BLOCK_GROWTH = 8        # a block's side in blocks of the step before


def cell_number(col: Column, row: Column) -> Column:
    """One number per cell, in order of rows and then columns."""
    return row.cast("bigint") * F.lit(ROW) + col.cast("bigint") + F.lit(MIDDLE)


def cell_position(number: Column) -> list[Column]:
    """gcol and grow of a cell's number."""
    return [(F.pmod(number, F.lit(ROW)) - F.lit(MIDDLE)).cast("int").alias("gcol"),
            F.floor(number / F.lit(ROW)).cast("int").alias("grow")]


def smallest_cells(inside: np.ndarray) -> np.ndarray:
    """For tiles x rows x columns of truth values: the first cell of each cell's region in its tile.

    Every cell takes the smallest number around it, and then what that cell has taken, until
    nothing changes.  Cells outside hold the number of cells in a tile."""
    tiles, height, width = inside.shape
    none = height * width
    found = np.where(inside, np.arange(none).reshape(height, width), none)
    while True:
        near = found.copy()
        near[:, 1:] = np.minimum(near[:, 1:], found[:, :-1])
        near[:, :-1] = np.minimum(near[:, :-1], found[:, 1:])
        near[:, :, 1:] = np.minimum(near[:, :, 1:], found[:, :, :-1])
        near[:, :, :-1] = np.minimum(near[:, :, :-1], found[:, :, 1:])
        near[~inside] = none
        taken = np.concatenate([near.reshape(tiles, none), np.full((tiles, 1), none)], axis=1)
        near = np.take_along_axis(taken, near.reshape(tiles, none), axis=1).reshape(inside.shape)
        if np.array_equal(near, found):
            return found
        found = near


def regions_in_tiles(inside: Column, n: int) -> Column:
    """From an array of n * n truth values: per cell the px of its region's first cell, or n * n outside."""
    @F.pandas_udf("array<int>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for tiles in batches:
            cells = np.array(tiles.tolist(), dtype=bool).reshape(-1, n, n)
            yield pd.Series(list(smallest_cells(cells).reshape(-1, n * n).astype("int32")), dtype=object)
    return label(inside)


def seam_links(tiles: DataFrame, n: int) -> DataFrame:
    """Regions (a, b) that touch across the edge of two tiles, with the second tile of the two
    and whether they lie ``beside`` each other or one below the other."""
    last = n - 1
    px, col, row = F.col("px"), F.pmod("px", F.lit(n)), F.floor(F.col("px") / n)
    edge = explode_cells(tiles, ["region"]).where(F.col("region").isNotNull() & (col.isin(0, last) | row.isin(0, last)))

    def seam(touches: Column, beside: bool, step: int) -> Column:
        return F.when(touches, F.struct(
            F.lit(beside).alias("beside"), (F.col("tile_col") + (step if beside else 0)).alias("tile_col"),
            (F.col("tile_row") + (0 if beside else step)).alias("tile_row"), (row if beside else col).cast("int").alias("at")))

    seams = F.array_compact(F.array(seam(col == 0, True, 0), seam(col == last, True, 1),
                                    seam(row == 0, False, 0), seam(row == last, False, 1)))
    sides = edge.select("region", F.inline(seams))
    return (sides.groupBy("beside", *TILE_KEY, "at").agg(F.min("region").alias("a"), F.max("region").alias("b"))
            .where("a < b").select("beside", *TILE_KEY, "a", "b").distinct())


def join_links(links: pd.DataFrame) -> pd.DataFrame:
    """The regions of one block that become part of another: region and root, the smallest it reaches."""
    roots: dict[int, int] = {}

    def root(region: int) -> int:
        while (above := roots.get(region, region)) != region:
            roots[region] = roots.get(above, above)
            region = above
        return region

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        a, b = root(a), root(b)
        if a != b:
            roots[max(a, b)] = min(a, b)
    return pd.DataFrame({"region": list(roots), "root": [root(r) for r in roots]}, dtype="int64")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again."""
    path = require_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_regions(links: DataFrame) -> DataFrame:
    """region and root for every region that is part of one with a smaller number.

    The number of steps is the logarithm of the raster's side in tiles."""
    ends = links.agg(*[f(c) for c in TILE_KEY for f in (F.min, F.max)]).first()
    if ends[0] is None:
        return links.select(F.col("a").alias("region"), F.col("b").alias("root"))
    # a link names its second tile, so the raster may begin one tile earlier
    first_col, first_row, side = ends[0] - 1, ends[2] - 1, max(ends[1] - ends[0], ends[3] - ends[2]) + 2
    roots, size = None, 1
    while size < side:
        size *= BLOCK_GROWTH
        col, row = F.col("tile_col") - first_col, F.col("tile_row") - first_row
        within = F.when(F.col("beside"), F.pmod(col, F.lit(size)) != 0).otherwise(F.pmod(row, F.lit(size)) != 0)
        found = stored(links.where(within).select(F.floor(col / size).alias("block_col"), F.floor(row / size).alias("block_row"), "a", "b")
                       .groupBy("block_col", "block_row").applyInPandas(join_links, "region bigint, root bigint"), "regions")
        if size < side:
            links = stored(renamed(renamed(links.where(~within), "a", found), "b", found).where("a <> b").distinct(), "seams")
        roots = found if roots is None else stored(renamed(roots, "root", found).unionByName(found), "roots")
    return roots


def renamed(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``rows`` with the regions in ``column`` replaced by their roots, where they have one."""
    new = roots.select(F.col("region").alias(column), F.col("root").alias("_root"))
    return rows.join(new, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root").select(*rows.columns)


def connected_regions(tiles: DataFrame, inside: Column, n: int = TILE_SIZE) -> DataFrame:
    """``tiles`` (one row per tile) with ``region``: per cell the number of its region's first cell,
    by row and then column (see ``cell_position``), and NULL outside.

    ``inside`` is an array of n * n truth values; tiles of another size are refused."""
    whole = F.when(F.size(inside) == n * n, inside).otherwise(F.raise_error(F.lit(f"a tile has not {n} x {n} cells")))
    first = F.transform("_first", lambda px: F.when(px < n * n, cell_number(
        gcol(F.col("tile_col"), px, n), grow(F.col("tile_row"), px, n))))
    local = stored(tiles.withColumn("_first", regions_in_tiles(whole, n)).withColumn("region", first).drop("_first"), "tiles")
    col, row = cell_position(F.col("region"))
    changes = (joined_regions(seam_links(local, n))
               .select(F.floor(col / n).cast("int").alias("tile_col"), F.floor(row / n).cast("int").alias("tile_row"), "region", "root")
               .groupBy(*TILE_KEY).agg(F.map_from_entries(F.collect_list(F.struct("region", "root"))).alias("_roots")))
    final = F.transform("region", lambda r: F.coalesce(F.when(r.isNotNull(), F.try_element_at("_roots", r)), r))
    return local.join(changes, TILE_KEY, "left").withColumn("region", final).drop("_roots")
