"""Packing cells into tile arrays and exploding them back."""

import random

import pytest

from luxgrid.operators.grid import explode_cells, pack_cells


def test_pack_complete_tile_with_repeats_and_tile_with_holes(spark):
    rnd = random.Random(7)
    n = 4
    full = [(0, 0, px, px * 10) for px in range(n * n)]
    full += [full[3], full[3], full[15]]  # exact repeats collapse
    holes = [(1, 0, px, None if px == 2 else -px) for px in (0, 2, 5, 15)]
    rows = full + holes
    rnd.shuffle(rows)
    cells = spark.createDataFrame(rows, "tile_col int, tile_row int, px int, code int")
    got = {(r.tile_col, r.tile_row): r.code for r in pack_cells(cells, ["code"], n).collect()}
    assert got[(0, 0)] == [px * 10 for px in range(n * n)]
    want = [None] * (n * n)
    want[0], want[5], want[15] = 0, -5, -15
    assert got[(1, 0)] == want
    back = explode_cells(pack_cells(cells, ["code"], n), ["code"]).where("code IS NOT NULL")
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        {r for r in rows if r[3] is not None})


@pytest.mark.parametrize("present", [[0, 1, 2, 3], [0, 1, 2]], ids=["full", "hole"])
def test_pack_rejects_two_values_for_one_cell(spark, present):
    n = 2
    rows = [(0, 0, px, 1) for px in present] + [(0, 0, 1, 9)]
    cells = spark.createDataFrame(rows, "tile_col int, tile_row int, px int, code int")
    with pytest.raises(Exception):
        pack_cells(cells, ["code"], n).collect()
