"""Audits of deliveries and accepted cell values; band statistics and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, TILE_SIZE, explode_cells
from luxgrid.sources.deliveries import LAYER_KEY, POP_SENTINEL, is_complete, latest_complete
from luxgrid.sources.tables import read_all_deliveries, read_deliveries, read_table

LIGHT_MAX = 63.0
POP_TOP_CODE = 252.0
HISTOGRAM_BUCKETS = 256


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per layer and year: rows, files, repeats, malformed files, tiles and replacements."""
    d = read_all_deliveries(spark, base)
    files = d.groupBy(*LAYER_KEY, "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max((~is_complete()).cast("int")).alias("malformed"),
        F.max(is_complete().cast("int")).alias("complete"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    tiles = files.groupBy(*LAYER_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.sum("malformed").alias("n_malformed"), F.sum("complete").alias("n_complete"),
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))
    out = tiles.groupBy("layer", "year").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_files").alias("n_files"),
        F.sum("n_malformed").alias("n_malformed"),
        F.count(F.when(F.col("n_complete") >= 1, 1)).alias("n_tiles"),
        F.count(F.when(F.col("n_complete") >= 2, 1)).alias("n_replaced"),
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))
    return out.select("layer", "year", F.col("n_rows").cast("bigint"), F.col("n_files").cast("bigint"),
                      (F.col("n_rows") - F.col("n_files")).cast("bigint").alias("n_repeated"),
                      F.col("n_malformed").cast("bigint"), "n_tiles", "n_replaced", "first_loaded", "last_loaded")


def _count_where(pred) -> Column:
    return F.size(F.filter("cells", pred))


def sentinel_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of no-data, NaN, sentinel, negative, out-of-range and zero values in
    the accepted (raw, uncleaned) tiles, computed on the arrays without exploding."""
    best = latest_complete(read_all_deliveries(spark, base), LAYER_KEY)
    over = F.when(F.col("layer") == "light", F.lit(LIGHT_MAX)).otherwise(F.lit(POP_TOP_CODE))
    per_tile = best.select(
        "layer", "year", F.size("cells").alias("n_cells"),
        _count_where(lambda x: x.isNull()).alias("n_null"),
        _count_where(lambda x: F.isnan(x)).alias("n_nan"),
        _count_where(lambda x: x == F.lit(POP_SENTINEL)).alias("n_sentinel"),
        _count_where(lambda x: ~F.isnan(x) & (x < 0) & (x != F.lit(POP_SENTINEL))).alias("n_negative"),
        F.size(F.filter("cells", lambda x: ~F.isnan(x) & (x > over))).alias("n_over"),
        _count_where(lambda x: x == 0).alias("n_zero"))
    counts = ["n_cells", "n_null", "n_nan", "n_sentinel", "n_negative", "n_over", "n_zero"]
    return per_tile.groupBy("layer", "year").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def _valid_values(spark: SparkSession, base: str) -> DataFrame:
    """layer, year, v (valid value or NULL) for every element of the accepted tiles."""
    best = latest_complete(read_all_deliveries(spark, base), LAYER_KEY)
    cells = explode_cells(best, ["cells"], LAYER_KEY)
    v = F.col("cells")
    valid = v.isNotNull() & ~F.isnan(v) & ~((F.col("layer") == "pop") & (v == F.lit(POP_SENTINEL)))
    return cells.select("layer", "year", F.when(valid, v.cast("double")).alias("v"))


def band_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Per layer and year: valid and no-data counts, min, max, mean, population stddev."""
    values = _valid_values(spark, base)
    return values.groupBy("layer", "year").agg(
        F.count("v").alias("n_valid"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_nodata"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"), F.stddev_pop("v").alias("stddev"))


def band_histogram(spark: SparkSession, base: str, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Histogram of valid values per layer and year over each band's own range."""
    values = _valid_values(spark, base).where(F.col("v").isNotNull())
    bounds = values.groupBy("layer", "year").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    joined = values.join(F.broadcast(bounds), ["layer", "year"], "inner")  # one row per layer and year
    raw = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(buckets)))
    bucket = (F.when(F.col("hi") == F.col("lo"), F.lit(0))
              .when(F.col("v") == F.col("hi"), F.lit(buckets - 1))
              .otherwise(raw)).cast("int")
    return joined.groupBy("layer", "year", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def _raw_latest_sql() -> str:
    return """SELECT * FROM (SELECT 'light' AS layer, * FROM light_tiles UNION ALL SELECT 'pop', * FROM pop_tiles)
      WHERE len(cells) = ncols * nrows
      QUALIFY row_number() OVER (PARTITION BY layer, year, tile_col, tile_row ORDER BY loaded_at DESC, source_file DESC) = 1"""


RAW_VALUES = f"""SELECT layer, year, CASE WHEN v IS NULL OR isnan(v) OR (layer = 'pop' AND v = -999999) THEN NULL
    ELSE CAST(v AS DOUBLE) END AS v FROM (SELECT layer, year, unnest(cells) AS v FROM ({_raw_latest_sql()}))"""

BAND_STATISTICS_SQL = f"""SELECT layer, year, count(v) AS n_valid, count(*) - count(v) AS n_nodata, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev FROM ({RAW_VALUES}) GROUP BY layer, year"""

BAND_HISTOGRAM_SQL = f"""WITH v AS (SELECT * FROM ({RAW_VALUES}) WHERE v IS NOT NULL),
  b AS (SELECT layer, year, min(v) lo, max(v) hi FROM v GROUP BY layer, year)
SELECT layer, year, CAST(CASE WHEN hi = lo THEN 0 WHEN v = hi THEN 255 ELSE floor((v - lo) / (hi - lo) * 256) END AS INTEGER)
       AS bucket, count(*) AS count FROM v JOIN b USING (layer, year) GROUP BY ALL"""

SENTINEL_AUDIT_SQL = f"""SELECT layer, year, count(*) AS n_cells, count(*) FILTER (WHERE v IS NULL) AS n_null,
   count(*) FILTER (WHERE isnan(v)) AS n_nan, count(*) FILTER (WHERE v = -999999) AS n_sentinel,
   count(*) FILTER (WHERE NOT isnan(v) AND v < 0 AND v <> -999999) AS n_negative,
   count(*) FILTER (WHERE NOT isnan(v) AND v > CASE WHEN layer = 'light' THEN 63 ELSE 252 END) AS n_over,
   count(*) FILTER (WHERE v = 0) AS n_zero
FROM (SELECT layer, year, unnest(cells) AS v FROM ({_raw_latest_sql()})) GROUP BY layer, year"""

DELIVERY_AUDIT_SQL = """WITH d AS (SELECT 'light' AS layer, * FROM light_tiles UNION ALL SELECT 'pop', * FROM pop_tiles),
  t AS (SELECT layer, year, tile_col, tile_row, count(DISTINCT source_file) FILTER (WHERE len(cells) = ncols * nrows) AS ok
        FROM d GROUP BY ALL)
SELECT layer, year, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(*) - count(DISTINCT source_file) AS n_repeated,
       count(DISTINCT source_file) FILTER (WHERE len(cells) <> ncols * nrows) AS n_malformed,
       (SELECT count(*) FROM t WHERE t.layer = d.layer AND t.year = d.year AND ok >= 1) AS n_tiles,
       (SELECT count(*) FROM t WHERE t.layer = d.layer AND t.year = d.year AND ok >= 2) AS n_replaced,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM d GROUP BY layer, year"""


def layer_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Extent, cell bounds and cell count of each raster layer on its grid."""
    from luxgrid.sources.stack import stack_cells
    from luxgrid.sources.tables import read_grid, read_table

    n = 16
    d = read_all_deliveries(spark, base).where(is_complete())
    tiles = d.groupBy("layer", *TILE_KEY).agg(F.max(F.size("cells")).alias("k"))
    data = tiles.groupBy("layer").agg(
        F.min(F.col("tile_col") * n).alias("col_min"),
        F.max(F.col("tile_col") * n + F.least(F.col("k") - 1, F.lit(n - 1))).alias("col_max"),
        F.min(F.col("tile_row") * n).alias("row_min"),
        F.max(F.col("tile_row") * n + F.floor((F.col("k") - 1) / n)).alias("row_max"),
        F.sum("k").alias("n_cells")).withColumn("grid_id", F.lit(1))
    zc = read_table(spark, base, "zone_cells").select(*TILE_KEY, "px").distinct()
    zone = zc.agg(
        F.min(F.col("tile_col") * n + F.col("px") % n).alias("col_min"),
        F.max(F.col("tile_col") * n + F.col("px") % n).alias("col_max"),
        F.min(F.col("tile_row") * n + F.floor(F.col("px") / n)).alias("row_min"),
        F.max(F.col("tile_row") * n + F.floor(F.col("px") / n)).alias("row_max"),
        F.count(F.lit(1)).alias("n_cells")).select(F.lit("zone").alias("layer"), "*", F.lit(1).alias("grid_id"))
    stack = stack_cells(spark, base).agg(
        F.min("ccol").alias("col_min"), F.max("ccol").alias("col_max"),
        F.min("crow").alias("row_min"), F.max("crow").alias("row_max"),
        F.count(F.lit(1)).alias("n_cells")).select(F.lit("stack").alias("layer"), "*", F.lit(2).alias("grid_id"))
    cols = ["layer", "grid_id", "col_min", "col_max", "row_min", "row_max", "n_cells"]
    layers = data.select(*cols).unionByName(zone.select(*cols)).unionByName(stack.select(*cols))
    grids = read_table(spark, base, "grids").select("grid_id", "x_origin", "y_origin", "cell_w", "cell_h")
    out = layers.join(grids, "grid_id", "inner")
    return out.select(
        "layer", F.col("grid_id").cast("int"), *[F.col(c).cast("int").alias(c) for c in
                                                 ["col_min", "col_max", "row_min", "row_max"]],
        (F.col("x_origin") + F.col("col_min") * F.col("cell_w")).alias("xmin"),
        (F.col("x_origin") + (F.col("col_max") + 1) * F.col("cell_w")).alias("xmax"),
        (F.col("y_origin") - (F.col("row_max") + 1) * F.col("cell_h")).alias("ymin"),
        (F.col("y_origin") - F.col("row_min") * F.col("cell_h")).alias("ymax"),
        F.col("n_cells").cast("bigint").alias("n_cells"))


def tile_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per tile and year, whether light, population and zones are there and complete, so that
    missing deliveries can be chased before a run."""
    deliveries = (read_deliveries(spark, base, "light", archive=True)
                  .unionByName(read_deliveries(spark, base, "pop", archive=True)))
    found = deliveries.groupBy("year", *TILE_KEY).pivot("layer", ["light", "pop"]).agg(F.max(is_complete()))
    zones = read_table(spark, base, "zone_cells").groupBy(*TILE_KEY).agg(
        F.when((F.count_distinct("px") == TILE_SIZE ** 2) & (F.min("px") == 0) & (F.max("px") == TILE_SIZE ** 2 - 1),
               "complete").otherwise("incomplete").alias("zone"))
    years = [row.year for row in deliveries.select("year").distinct().orderBy("year").collect()]   # calendar years
    tiles = found.select(*TILE_KEY).union(zones.select(*TILE_KEY)).distinct().select(
        *TILE_KEY, F.explode(F.array(*map(F.lit, years)).cast("array<int>")).alias("year"))

    def named(complete: str) -> Column:
        return F.when(F.col(complete), "complete").when(~F.col(complete), "incomplete").otherwise("missing").alias(complete)

    return (tiles.join(found, ["year", *TILE_KEY], "left").join(zones, TILE_KEY, "left")
            .select(*TILE_KEY, "year", named("light"), named("pop"), F.coalesce("zone", F.lit("missing")).alias("zone"))
            .withColumn("ready", (F.col("light") == "complete") & (F.col("pop") == "complete") & (F.col("zone") == "complete")))
