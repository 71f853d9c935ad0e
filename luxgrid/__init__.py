"""luxgrid: gridded wealth-distribution statistics on Spark.

Night-light and population rasters arrive as tile deliveries; zones come as a
zone raster or as polygons.  The library turns them into a wealth-per-person
layer and computes population-weighted Gini coefficients, rank-covariance
inclusive-growth measures and zonal statistics, all as DataFrame plans.
"""

__all__ = ["session", "schema"]
