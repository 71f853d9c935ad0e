"""Cells of one grid on another grid of any origin and cell size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, recut
from luxgrid.sources.tables import Grid

HALO = 2    # cells beyond a tile's border that the 4 x 4 cells around a position may reach


def _cubic(t: Column) -> Column:
    """Weight of a cell whose centre lies ``t`` cells away."""
    return F.when(t <= 1, 1.5 * t * t * t - 2.5 * t * t + 1).otherwise(-0.5 * t * t * t + 2.5 * t * t - 4 * t + 2)


def _targets(tile: str, n: int, origin: float, cell: float, to_origin: float, to_cell: float) -> Column:
    """Along one axis, the target cells whose centre lies in a tile: t (number), own (the
    cell in the tile that holds the centre), first (the first of the four cells around it,
    both counted from the halo's edge) and w (their weights).

    Coordinates grow with the cell numbers; for rows they are turned round by the caller."""
    begin = F.col(tile) * n
    low = F.floor((origin + begin * cell - to_origin) / to_cell) - 1
    high = F.floor((origin + (begin + n) * cell - to_origin) / to_cell) + 1

    def target(t: Column) -> Column:
        at = (to_origin + (t + 0.5) * to_cell - origin) / cell      # in source cells
        first = F.floor(at - 0.5) - 1
        return F.struct(t.cast("int").alias("t"), (F.floor(at) - begin).cast("int").alias("own"), (first - begin + HALO).cast("int").alias("first"),
                        F.array(*[_cubic(F.abs(at - 0.5 - first - i)) for i in range(4)]).alias("w"))
    return F.filter(F.transform(F.sequence(low, high), target), lambda t: t["own"].between(0, n - 1))


def resample(tiles: DataFrame, value: str, n: int, source: Grid, target: Grid, smooth: bool = False) -> DataFrame:
    """tcol, trow and ``value`` of every cell of ``target`` whose centre lies in a cell of
    ``tiles`` (tile_col, tile_row and an array of n x n cells of the grid ``source``).

    A target cell takes the value of the source cell that holds its centre.  With ``smooth``
    it is interpolated by a bicubic from the 4 x 4 cells around the centre where all of them
    have a value.  All target cells of a tile are computed inside its row; tiles only trade
    the cells next to their borders."""
    halo = HALO if smooth else 0
    width = n + 2 * halo
    if smooth:
        padded = recut(tiles.select(*TILE_KEY, value), [value], n, n, halo)
        tiles = padded.join(tiles.select(*TILE_KEY), TILE_KEY, "left_semi")
    columns = _targets("tile_col", n, source.x_origin, source.cell_w, target.x_origin, target.cell_w)
    rows = _targets("tile_row", n, -source.y_origin, source.cell_h, -target.y_origin, target.cell_h)
    cells = F.col(value)

    def cell(row: Column, col: Column) -> Column:
        found = F.get(cells, (row["own"] + halo) * width + col["own"] + halo).cast("double")
        if smooth:
            lines = [sum(F.get(col["w"], i) * F.get(cells, (row["first"] + j) * width + col["first"] + i) for i in range(4))
                     for j in range(4)]
            found = F.coalesce(sum(F.get(row["w"], j) * line for j, line in enumerate(lines)), found)
        return F.struct(col["t"].alias("tcol"), row["t"].alias("trow"), found.cast("float").alias(value))

    placed = tiles.select(value, columns.alias("_c"), rows.alias("_r"))
    return placed.select(F.inline(F.flatten(F.transform("_r", lambda r: F.transform("_c", lambda c: cell(r, c))))))
