"""Batches of runs against the single jobs, and the neighbour sums against brute force."""

import glob
import json
import random
import tempfile

import pytest

from luxgrid.operators.sequence import neighbour_sums
from luxgrid.plans import batch, inequality


def by_zone(df):
    return {r[0]: r[1] for r in df.collect()}


def test_every_layer_is_read_once(spark, small):
    plan = batch.run_tiles(spark, small, batch.DEFAULT_RUNS * 3)._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "Relation" in line]
    assert sum("cells#" in line and "loaded_at" in line for line in reads) == 2


def test_unknown_settings_are_refused():
    for wrong in ({"measure": "mean"}, {"regions": "tiles"}, {"measure": "growth"}):
        with pytest.raises(ValueError):
            batch.Run(**{"measure": "gini", "regions": "zones", "light_year": 2013, "pop_year": 2013} | wrong)


def test_neighbour_sums_match_brute_force(spark):
    """One group holds nearly all rows; buckets of very different size, some empty."""
    pick = random.Random(4)
    rows = [("big", v // 97, v, pick.random(), pick.random()) for v in pick.sample(range(9000), 4000)]
    rows += [("small", 0, 5, 0.5, 0.25), ("pair", 1, 2, 3.0, 4.0), ("pair", 9, 20, 5.0, 6.0)]
    df = spark.createDataFrame(rows, "g string, b int, v int, x double, y double").repartition(7)
    found = neighbour_sums(df, ["g"], ["b", "v"], ["x", "y"], {"s": lambda a, b: a["x"] * b["y"], "t": lambda a, b: a["y"]})
    for r in found.collect():
        own = sorted(row[1:] for row in rows if row[0] == r.g)
        assert r.n_rows == len(own)
        assert r.s == pytest.approx(sum(a[2] * b[3] for a, b in zip(own, own[1:]))) and r.t == pytest.approx(sum(a[3] for a in own[:-1]))
    assert found.count() == 3


def test_cross_sums_give_the_gini(spark, small):
    ginis = by_zone(inequality.gini_by_zone(spark, small))
    for r in inequality.lorenz_cross_sums_by_zone(spark, small).collect():
        assert r.ahead - r.behind == pytest.approx(ginis[r.code], abs=1e-9)
