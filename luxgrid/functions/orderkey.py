"""Order-preserving bucket keys for distributed ranking.

``order_bucket(x)`` is a monotone, non-decreasing BIGINT function of a double:
positive values map to ``floor(log2(x) * resolution) + offset``, negative values
to the mirrored negative key and zero to 0.  Monotonicity follows from the
semi-monotonic ``log``; nothing depends on the data, so recomputing a lost task
always gives the same buckets.  With the default resolution of 128 steps per
octave, a bucket holds at most ~45,000 distinct float32 values, and a group holds
at most ~71,000 distinct buckets: both are bounded whatever the data size, which
is what keeps every window partition of :mod:`luxgrid.operators.ranking` small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RESOLUTION = 128
_OFFSET_OCTAVES = 1100  # below log2 of the smallest subnormal double (-1074)
_INF_KEY_OCTAVES = 1200


def order_bucket(x: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    offset = _OFFSET_OCTAVES * resolution + 1
    inf_key = _INF_KEY_OCTAVES * resolution + offset
    mag = F.abs(x)
    level = F.floor(F.log2(mag) * F.lit(float(resolution))) + F.lit(offset)
    return (F.when(x.isNull(), F.lit(None))
            .when(mag == F.lit(float("inf")), F.when(x > 0, F.lit(inf_key)).otherwise(F.lit(-inf_key)))
            .when(x > 0, level)
            .when(x < 0, -level)
            .otherwise(F.lit(0))
            .cast("bigint"))
