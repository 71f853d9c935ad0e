"""Tilings of any size and grids that don't line up, against brute force."""

import math
import random
import tempfile

import pytest

from luxgrid.operators.grid import pack_cells, recut
from luxgrid.operators.resample import resample
from luxgrid.sources.tables import Grid

TILES = "tile_col int, tile_row int, v array<float>"


def cells_of(tiles, n, halo=0):
    width = n + 2 * halo
    return {(t.tile_col * n - halo + k % width, t.tile_row * n - halo + k // width): v
            for t in tiles.collect() for k, v in enumerate(t.v)}


@pytest.mark.parametrize("n, size", [(4, 4), (4, 16), (6, 4), (5, 7), (4, 1)])
def test_recut_keeps_every_cell(spark, n, size):
    pick = random.Random(2)
    rows = [(c, r, [pick.choice([None, pick.random()]) for _ in range(n * n)]) for c in range(-2, 3) for r in range(4) if pick.random() < .7]
    tiles = spark.createDataFrame([*rows, (9, 9, None)], TILES)
    known, found = {k: v for k, v in cells_of(tiles.where("v is not null"), n).items() if v is not None}, recut(tiles, ["v"], n, size)
    assert {k: v for k, v in cells_of(found, size).items() if v is not None} == known
    assert all(len(t.v) == size * size for t in found.collect())


def test_halo_holds_the_neighbours(spark):
    tiles = spark.createDataFrame([(c, r, [float(100 * (3 * r + i // 3) + 3 * c + i % 3) for i in range(9)])
                                   for c in range(3) for r in range(3)], TILES)
    middle = recut(tiles, ["v"], 3, 3, 2).where("tile_col = 1 and tile_row = 1").first().v
    assert middle == [100.0 * (1 + i // 7) + 1 + i % 7 for i in range(49)]


def test_large_tile_with_holes(spark):
    cells = spark.range(65536).where("id % 7 > 0").selectExpr("0 tile_col", "0 tile_row", "cast(id as int) px", "id v")
    assert pack_cells(cells.union(cells), ["v"], 256).first().v == [i if i % 7 else None for i in range(65536)]
    for wrong in ("id + 1", "id"):
        with pytest.raises(Exception, match="two values for one cell"):
            px = "px" if wrong == "id + 1" else "px + 70000 px"
            pack_cells(cells.union(cells.selectExpr("tile_col", "tile_row", px, f"v + {int('+' in wrong)}")), ["v"], 256).collect()


def weight(t):
    return 1.5 * t ** 3 - 2.5 * t ** 2 + 1 if t <= 1 else -0.5 * t ** 3 + 2.5 * t ** 2 - 4 * t + 2


@pytest.mark.parametrize("cell, shift", [(0.7, 0.13), (2.3, -0.4), (1.0, 0.0)])
def test_grids_that_do_not_line_up(spark, cell, shift):
    pick = random.Random(8)
    source, target = Grid(1, 10.0, 50.0, 1.0, 1.0, 4, ""), Grid(2, 10 + shift, 50 - shift, cell, cell, 4, "")
    rows = [(c, r, [None if pick.random() < .03 else pick.random() for _ in range(16)]) for c in range(4) for r in range(3) if (c, r) != (1, 1)]
    tiles = spark.createDataFrame(rows, TILES)
    known, want = cells_of(tiles, 4), {}
    for tcol in range(-3, 40):
        for trow in range(-3, 40):
            x, y = shift + (tcol + .5) * cell, shift + (trow + .5) * cell
            if (own := (math.floor(x), math.floor(y))) in known:
                i, j = math.floor(x - .5), math.floor(y - .5)
                around = [(known.get((a, b)), weight(abs(x - .5 - a)) * weight(abs(y - .5 - b)))
                          for a in range(i - 1, i + 3) for b in range(j - 1, j + 3)]
                want[tcol, trow] = known[own], known[own] if None in [v for v, _ in around] else sum(v * w for v, w in around)
    for smooth in (False, True):
        found = {(r.tcol, r.trow): r.v for r in resample(tiles, "v", 4, source, target, smooth).collect()}
        assert found.keys() == want.keys()
        assert all(v == pytest.approx(want[k][smooth], abs=1e-5) for k, v in found.items())
