"""Connected regions and settlements against a plain flood fill."""

import random
import tempfile

import pytest

from luxgrid.operators.regions import MIDDLE, ROW, connected_regions
from luxgrid.plans import settlements
from luxgrid.sources.deliveries import valid_layer_tiles
from luxgrid.sources.tables import read_deliveries


def flood(inside):
    """For (row, col) cells: the smallest cell that each reaches over shared edges."""
    found = {}
    for start in sorted(inside):
        if start in found:
            continue
        found[start], todo = start, [start]
        while todo:
            r, c = todo.pop()
            for near in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if near in inside and near not in found:
                    found[near] = start
                    todo.append(near)
    return found


def regions_of(spark, inside, n, cols, rows):
    tiles = [(c, r, [(r * n + k // n, c * n + k % n) in inside for k in range(n * n)]) for c in cols for r in rows]
    frame = spark.createDataFrame(tiles, "tile_col int, tile_row int, v array<boolean>")
    return {(t.tile_row * n + k // n, t.tile_col * n + k % n): divmod(v, ROW)
            for t in connected_regions(frame, frame.v, n).collect() for k, v in enumerate(t.region) if v is not None}


def assert_flooded(spark, inside, n, cols, rows):
    want = {cell: (r, c + MIDDLE) for cell, (r, c) in flood(inside).items()}
    assert regions_of(spark, inside, n, cols, rows) == want


@pytest.mark.parametrize("n, share", [(2, .6), (3, .5), (1, .65)])
def test_regions_over_many_tiles(spark, n, share):
    pick = random.Random(n)
    cols, rows = range(-9, 12), range(-3, 9)
    inside = {(r, c) for r in range(-3 * n, 9 * n) for c in range(-9 * n, 12 * n) if pick.random() < share}
    assert_flooded(spark, inside, n, cols, rows)


def test_one_winding_region(spark):
    wide, high = 76, 24
    inside = {(r, c) for r in range(high) for c in range(wide)
              if r % 2 == 0 or c == (wide - 1 if r % 4 == 1 else 0)}
    assert set(flood(inside).values()) == {(0, 0)}
    assert_flooded(spark, inside, 4, range(19), range(6))


def test_corners_do_not_connect_and_nothing_lit(spark):
    inside = {(k, k) for k in range(8)}
    assert_flooded(spark, inside, 4, range(2), range(2))
    assert regions_of(spark, set(), 4, range(2), range(2)) == {}


def test_tiles_of_another_size_are_refused(spark):
    frame = spark.createDataFrame([(0, 0, [True])], "tile_col int, tile_row int, v array<boolean>")
    with pytest.raises(Exception, match="has not 4 x 4 cells"):
        connected_regions(frame, frame.v, 4).collect()


def test_settlements(spark, medium):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/layer"
    found = {(s.grow, s.gcol): s for s in settlements.gini_by_settlement_job(spark, medium, out).collect()}
    light, pop = ({(t.tile_row * 16 + k // 16, t.tile_col * 16 + k % 16): v
                   for t in valid_layer_tiles(read_deliveries(spark, medium, layer), layer, 2013).collect() for k, v in enumerate(t[2])}
                  for layer in ("light", "pop"))
    members = {}
    for cell, first in flood({cell for cell, v in light.items() if v is not None and v > 0}).items():
        members.setdefault(first, []).append(cell)
    assert found.keys() == members.keys() and spark.read.parquet(out).count() == sum(map(len, members.values()))
    for first, cells in members.items():
        people = [pop[c] for c in cells if pop.get(c) is not None]
        usable = [((light[c] + 1) / min(pop[c], 252), pop[c]) for c in cells if pop.get(c) is not None and pop[c] >= 3]
        total = sum(m for _, m in usable) * sum(m * w for w, m in usable)
        mine = found[first]
        assert mine.n_cells == len(cells)
        assert (mine.light, mine.population) == pytest.approx((sum(light[c] for c in cells), sum(people)))
        if len(usable) < 300:
            spread = sum(m * k * abs(w - v) for w, m in usable for v, k in usable)
            assert mine.gini == pytest.approx(spread / 2 / total if total else 0.0, abs=1e-6)
