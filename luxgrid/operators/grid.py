"""Tile <-> cell conversions on a tiled grid.

A tile row holds row-major cell arrays of one tile (``tile_size`` x ``tile_size``
cells).  A cell's global column and row are ``gcol = tile_col*n + px % n`` and
``grow = tile_row*n + px div n``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ["tile_col", "tile_row"]
TILE_SIZE = 16


def explode_cells(tiles: DataFrame, arrays: Sequence[str], keys: Sequence[str] = TILE_KEY) -> DataFrame:
    """One row per array position: keys, px and one column per array.

    Arrays of different lengths are padded with NULL; no-data cells stay as rows.
    """
    keys = list(keys)
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    return (tiles.select(*keys, F.posexplode(zipped).alias("px", "_z"))
            .select(*keys, F.col("px").cast("int").alias("px"),
                    *[F.col("_z")[a].alias(a) for a in arrays]))


def gcol(tile_col: Column, px: Column, n: int = TILE_SIZE) -> Column:
    return (tile_col * F.lit(n) + F.pmod(px, F.lit(n))).cast("int")


def grow(tile_row: Column, px: Column, n: int = TILE_SIZE) -> Column:
    return (tile_row * F.lit(n) + F.floor(px / F.lit(n))).cast("int")


def with_global_position(cells: DataFrame, n: int = TILE_SIZE) -> DataFrame:
    return cells.withColumn("gcol", gcol(F.col("tile_col"), F.col("px"), n)) \
                .withColumn("grow", grow(F.col("tile_row"), F.col("px"), n))


def tile_position(gcol_c: Column, grow_c: Column, n: int = TILE_SIZE) -> list[Column]:
    """tile_col, tile_row, px of a global cell."""
    return [F.floor(gcol_c / F.lit(n)).cast("int").alias("tile_col"),
            F.floor(grow_c / F.lit(n)).cast("int").alias("tile_row"),
            (F.pmod(grow_c, F.lit(n)) * F.lit(n) + F.pmod(gcol_c, F.lit(n))).cast("int").alias("px")]


def pack_cells(cells: DataFrame, values: Sequence[str], n: int = TILE_SIZE,
               keys: Sequence[str] = TILE_KEY) -> DataFrame:
    """Cells (keys, px, values...) -> one row per tile with arrays of n*n elements.

    Element px holds the cell's value; cells absent from the input are NULL.
    Exact repeated cells collapse, in a hash set during the (map-side) aggregation;
    two different values for one cell, and a px outside the tile, fail.  Holes are
    merged in as cells without values, so a tile costs the same with or without them.
    """
    keys = list(keys)
    size = n * n
    fields = F.struct(*values)
    empty = F.lit(None).cast(cells.select(fields.alias("v")).schema["v"].dataType)

    def filled(entries: Column) -> Column:
        holes = F.array_except(F.sequence(F.lit(0), F.lit(size - 1)), F.transform(entries, lambda e: e["px"]))
        whole = F.array_sort(F.concat(entries, F.transform(holes, lambda px: F.struct(px.alias("px"), empty.alias("v")))))
        return F.when(F.size(entries) + F.size(holes) == size, F.when(F.size(holes) > 0, whole).otherwise(F.array_sort(entries))) \
            .otherwise(F.raise_error(F.lit("a tile holds two values for one cell, or a cell outside itself")))

    entries = F.collect_set(F.struct(F.col("px").cast("int").alias("px"), fields.alias("v")))
    tiles = cells.where(F.col("px").isNotNull()).groupBy(*keys).agg(entries.alias("_e"))
    return tiles.select(*keys, _let(F.col("_e"), lambda e: _let(filled(e), lambda whole: F.struct(
        *[F.transform(whole, lambda c: c["v"][v]).alias(v) for v in values]))).alias("_t")).select(*keys, "_t.*")


def stack_rows(rows: DataFrame, value: str, n: int = TILE_SIZE) -> DataFrame:
    """Rows of tiles (keys, row, an array of n cells) -> one row per tile with an array of n*n
    elements; cells of absent rows are NULL."""
    empty = F.array_repeat(F.lit(None), n).cast(rows.schema[value].dataType)
    tiles = rows.groupBy(*TILE_KEY).agg(F.map_from_entries(F.collect_list(F.struct("row", value))).alias("_rows"))
    return tiles.select(*TILE_KEY, _let(F.col("_rows"), lambda rows: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)), lambda r: F.coalesce(F.try_element_at(rows, r), empty)))).alias(value))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once: the optimizer leaves a lambda's variable alone."""
    return F.element_at(F.transform(F.array(value), use), 1)


def recut(tiles: DataFrame, arrays: Sequence[str], n: int, size: int, halo: int = 0,
          keys: Sequence[str] = TILE_KEY) -> DataFrame:
    """Tiles of n x n cells -> tiles of size x size cells on the same grid, for any two sizes.

    With ``halo`` a tile also holds that many cells of its neighbours on every side, so
    its arrays have (size + 2 * halo) squared elements.  What no input tile covers, and what
    is NULL in it, is NULL.  Input tiles are unique; a NULL array counts as one of NULLs.

    Cells move in runs, the part of a tile's row that falls into one new tile, and a new
    tile is put together from its sorted runs and the gaps between them: the work grows
    with the number of cells, not with the tile's square."""
    keys, others = list(keys), [k for k in keys if k not in TILE_KEY]
    width = size + 2 * halo
    left, top = F.col("tile_col") * n, F.col("tile_row") * n

    def tiles_of(first: Column, last: Column) -> Column:
        return F.sequence(F.floor((first - halo) / size).cast("int"), F.floor((last + halo) / size).cast("int"))

    def run(r: Column, row: Column, col: Column) -> Column:
        begin = F.greatest(col * size - halo, left)
        length = F.least(col * size + size + halo, left + n) - begin
        place = (top + r - row * size + halo) * width + begin - col * size + halo
        return F.struct(col.alias("tile_col"), row.alias("tile_row"), F.struct(
            place.cast("int").alias("at"), length.cast("int").alias("length"),
            *[F.slice(a, (r * n + begin - left + 1).cast("int"), length.cast("int")).alias(a) for a in arrays]).alias("run"))

    runs = F.flatten(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda r: F.transform(
        tiles_of(top + r, top + r), lambda row: F.transform(tiles_of(left, left + n - 1), lambda col: run(r, row, col))))))
    kinds = {a: tiles.schema[a].dataType for a in arrays}
    whole = tiles.select(*keys, *[F.coalesce(a, F.array_repeat(F.lit(None), n * n).cast(kinds[a])).alias(a) for a in arrays])
    moved = whole.select(*others, F.inline(runs)).groupBy(*keys).agg(F.collect_list("run").alias("_r"))

    def joined(runs: Column, a: str) -> Column:
        def gap(length: Column) -> Column:
            return F.array_repeat(F.lit(None), length.cast("int")).cast(kinds[a])

        def after_gap(run: Column, i: Column) -> Column:
            before = F.get(runs, i - 1)
            return F.concat(gap(run["at"] - F.coalesce(before["at"] + before["length"], F.lit(0))), run[a])
        last = F.element_at(runs, -1)
        return F.concat(F.flatten(F.transform(runs, after_gap)), gap(F.lit(width * width) - last["at"] - last["length"]))

    return moved.select(*keys, _let(F.array_sort("_r"), lambda runs: F.struct(
        *[joined(runs, a).alias(a) for a in arrays])).alias("_t")).select(*keys, "_t.*")
