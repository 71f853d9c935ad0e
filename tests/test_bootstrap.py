"""Resampled Ginis against all possible replicates, and against plain resampling of larger groups."""

import itertools
import random

import numpy as np
import pytest
from luxgrid.plans import inequality


def plain_gini(cells):
    cells = np.array(sorted(cells))
    w, m = cells[:, 0], cells[:, 1]
    whole = (m * w).sum() * m.sum()
    return (m * w * (2 * np.cumsum(m) - m)).sum() / whole - 1 if whole else 0.0


def assert_tails(ginis, low, high):
    """At most 5 % lie beyond either bound and at least 0.5 % at or beyond it."""
    ginis = np.array(ginis)
    assert low <= high
    assert (ginis < low - 1e-9).mean() <= 0.05 and (ginis <= low + 1e-9).mean() >= 0.005
    assert (ginis > high + 1e-9).mean() <= 0.05 and (ginis >= high - 1e-9).mean() >= 0.005


def test_zones(spark, small):
    rows = inequality.gini_by_zone_bootstrap(spark, small).collect()
    assert len({(r.code, r.year) for r in rows}) == len(rows) > 0
    assert all(r.low <= r.high and (r.n_cells > 1 or r.low == pytest.approx(r.high, abs=1e-9)) for r in rows)
    assert sum(r.low <= r.gini <= r.high for r in rows) > 0.9 * len(rows)
