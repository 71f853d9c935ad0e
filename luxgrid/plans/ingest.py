"""Ingest jobs: clean tile table, as-of views, late upserts, zone cleaning, wealth layers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.operators.grid import TILE_KEY, TILE_SIZE, explode_cells, with_global_position
from luxgrid.operators.wealth import (DEFAULT_CRUSH, DEFAULT_TOP_CODE, layer_tiles, wealth_cells,
                                      wealth_tile_arrays, yearly_layer_tiles)
from luxgrid.plans import sql
from luxgrid.plans.common import YEAR, write_partitioned
from luxgrid.session import job_path
from luxgrid.sources.deliveries import (LAYER_KEY, clean_tile_table, is_complete, latest_complete,
                                        quarantined_deliveries)
from luxgrid.sources.tables import read_all_deliveries, read_table
from luxgrid.sources.tilestore import TileStore

UPSERT_CUTOFF = datetime(2014, 6, 1, tzinfo=timezone.utc)
AS_OF = datetime(2014, 3, 1, tzinfo=timezone.utc)


def tile_delivery_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean current tile table of both layers.

    The table is written partitioned by layer and year, next to a quarantine table of
    incomplete deliveries; a rerun replaces both.
    """
    deliveries = read_all_deliveries(spark, base)
    clean = clean_tile_table(deliveries)
    target = out or job_path(spark, "clean_tiles", base)
    write_partitioned(quarantined_deliveries(deliveries), f"{target}/quarantine", ["layer", "year"])
    return write_partitioned(clean, f"{target}/tiles", ["layer", "year"])


def tiles_as_of(spark: SparkSession, base: str, moment: datetime = AS_OF) -> DataFrame:
    """The clean tile table as it stood at ``moment``: which file each tile used."""
    deliveries = read_all_deliveries(spark, base).where(F.col("loaded_at") <= F.lit(moment))
    return latest_complete(deliveries, LAYER_KEY).select(*LAYER_KEY, "source_file", "loaded_at")


def late_tile_upsert(spark: SparkSession, base: str, cutoff: datetime = UPSERT_CUTOFF,
                     store_path: str | None = None) -> DataFrame:
    """Build the clean table from deliveries before ``cutoff``, then upsert the later ones.

    The upsert appends only the changed rows to the stored table; merging the same
    deliveries again appends nothing.  ``replaced`` marks keys whose accepted file changed.
    """
    deliveries = read_all_deliveries(spark, base)
    early = deliveries.where(F.col("loaded_at") < F.lit(cutoff))
    late = deliveries.where(F.col("loaded_at") >= F.lit(cutoff))
    store = TileStore(spark, store_path or job_path(spark, "tile_store", base)).ensure()
    store.upsert(early, "before-cutoff")
    store.upsert(late, "after-cutoff")
    merged = store.current()
    # a correction from before the cut-off may have arrived since an earlier run
    before = (store.stored_rows().where(F.col("batch") == "before-cutoff").groupBy(*LAYER_KEY)
              .agg(F.max_by("source_file", F.struct("loaded_at", "source_file")).alias("_before")))
    return (merged.join(before, LAYER_KEY, "left")
            .select(*LAYER_KEY, "source_file", "loaded_at",
                    (F.col("_before").isNotNull() & (F.col("_before") != F.col("source_file"))).alias("replaced")))


class ZoneTileError(RuntimeError):
    """Raised when a zone tile has missing, extra or out-of-range cells."""


def zone_cells_ingest(spark: SparkSession, base: str, out: str | None = None,
                      n: int = TILE_SIZE) -> DataFrame:
    """Deduplicated zone raster with global cell positions, checked tile by tile.

    Fails when a tile does not hold exactly the px values 0..n*n-1 once each.
    The table is written partitioned by tile_row.
    """
    found = F.collect_set(F.struct("px", "code"))       # repeated rows collapse within their tile
    tiles = read_table(spark, base, "zone_cells").groupBy(*TILE_KEY).agg(found.alias("cells"))
    per_tile = tiles.select(*TILE_KEY, F.size("cells").alias("n_rows"), F.size(F.array_compact(F.array_distinct("cells.px"))).alias("n_px"),
                            F.array_min("cells.px").alias("lo"), F.array_max("cells.px").alias("hi"))
    bad = per_tile.where((F.col("n_rows") != n * n) | (F.col("n_px") != n * n)
                         | (F.col("lo") != 0) | (F.col("hi") != n * n - 1)).limit(5).collect()
    if bad:
        raise ZoneTileError("incomplete zone tiles: " + ", ".join(
            f"({r.tile_col},{r.tile_row}) rows={r.n_rows} px={r.n_px} range={r.lo}..{r.hi}" for r in bad))
    clean = with_global_position(tiles.select(*TILE_KEY, F.inline("cells")), n).select(*TILE_KEY, "px", "gcol", "grow", "code")
    target = out or job_path(spark, "zone_cells", base)
    return write_partitioned(clean, target, ["tile_row"])


def tiles_to_pixels(spark: SparkSession, base: str) -> DataFrame:
    """The accepted tiles of both layers exploded to one row per cell."""
    clean = clean_tile_table(read_all_deliveries(spark, base))
    cells = explode_cells(clean, ["cells"], LAYER_KEY)
    return with_global_position(cells).select(*LAYER_KEY, "px", "gcol", "grow",
                                              F.col("cells").alias("value"))


def wealth_raster(spark: SparkSession, base: str, year: int = YEAR, crush_at: float = DEFAULT_CRUSH,
                  top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Two-band wealth layer of one year: tile_col, tile_row, px, wealth, pop."""
    return wealth_cells(layer_tiles(spark, base, year), crush_at, top_code_at).select(
        *TILE_KEY, "px", "wealth", "pop")


def wealth_raster_job(spark: SparkSession, base: str, out: str | None = None, year: int = YEAR,
                      crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Write the wealth layer of one year to ``<out>/year=<year>`` partitioned by
    tile_row; a rerun replaces that year's folder only."""
    layer = wealth_raster(spark, base, year, crush_at, top_code_at)
    target = out or job_path(spark, "wealth_raster", base)
    return write_partitioned(layer, f"{target}/year={year}", ["tile_row"])


def wealth_years(spark: SparkSession, base: str, years: list[int] | None = None, before: datetime | None = None,
                 crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Wealth layers of ``years`` (all present in both inputs) from deliveries loaded before a moment."""
    cells = wealth_cells(yearly_layer_tiles(spark, base, years, before), crush_at, top_code_at, keys=["year", *TILE_KEY])
    return cells.select("year", *TILE_KEY, "px", "wealth", "pop")


def read_wealth_years(spark: SparkSession, path: str) -> DataFrame:
    schema = "year int, tile_col int, tile_row int, px int, wealth float, pop float"
    return spark.read.schema(schema).parquet(path).select("year", *TILE_KEY, "px", "wealth", "pop")


def wealth_raster_all_years(spark: SparkSession, base: str, out: str | None = None,
                            crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE,
                            year: int | None = None) -> DataFrame:
    """Wealth layers of every year present in both inputs, in one table partitioned by
    year and tile_row.  With ``year`` only that year is computed and replaced."""
    target = out or job_path(spark, "wealth_all_years", base)
    layer = wealth_years(spark, base, None if year is None else [year], None, crush_at, top_code_at)
    if year is None:
        write_partitioned(layer, target, ["year", "tile_row"])
    else:
        write_partitioned(layer.drop("year"), f"{target}/year={year}", ["tile_row"])
    return read_wealth_years(spark, target)


def wealth_year_rerun_job(spark: SparkSession, base: str, out: str | None = None, year: int = YEAR,
                          cutoff: datetime = UPSERT_CUTOFF) -> DataFrame:
    """The stored wealth layer as first written before ``cutoff``, with one year rebuilt
    from all deliveries after corrections arrived; the other years' files stay untouched."""
    target = out or job_path(spark, "wealth_year_rerun", base)
    write_partitioned(wealth_years(spark, base, before=cutoff), target, ["year", "tile_row"])
    return wealth_raster_all_years(spark, base, target, year=year)


def wealth_tiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Wealth layer packed as 256-element wealth and pop arrays per tile (no explode)."""
    tiles = wealth_tile_arrays(layer_tiles(spark, base, YEAR))
    target = out or job_path(spark, "wealth_tiles", base)
    return write_partitioned(tiles, target, ["tile_row"])


def crop_to_extent(spark: SparkSession, base: str) -> DataFrame:
    """The wealth layer cut to the smallest cell rectangle holding every wealth value."""
    cells = with_global_position(wealth_raster(spark, base))
    extent = cells.where(F.col("wealth").isNotNull()).agg(
        F.min("gcol").alias("c0"), F.max("gcol").alias("c1"),
        F.min("grow").alias("r0"), F.max("grow").alias("r1")).first()
    if extent is None or extent.c0 is None:
        return cells.where(F.lit(False)).select("gcol", "grow", "wealth", "pop")
    inside = (F.col("gcol").between(extent.c0, extent.c1) & F.col("grow").between(extent.r0, extent.r1))
    return cells.where(inside).select("gcol", "grow", "wealth", "pop")


def tiling_check(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """Tiles where the zone raster and the data layers of ``year`` do not line up."""
    zones = read_table(spark, base, "zone_cells").select(*TILE_KEY).distinct()
    deliveries = read_all_deliveries(spark, base).where((F.col("year") == year) & is_complete())

    def layer(name: str) -> DataFrame:
        return deliveries.where(F.col("layer") == name).select(*TILE_KEY).distinct()

    light, pop = layer("light"), layer("pop")
    no_light = zones.join(light, TILE_KEY, "left_anti").withColumn("problem", F.lit("no_light"))
    no_pop = zones.join(pop, TILE_KEY, "left_anti").withColumn("problem", F.lit("no_pop"))
    no_zone = light.union(pop).distinct().join(zones, TILE_KEY, "left_anti").withColumn("problem", F.lit("no_zone"))
    return no_light.unionByName(no_pop).unionByName(no_zone)


def _valid_tiles_sql(table: str) -> str:
    return f"""SELECT '{'light' if table == 'light_tiles' else 'pop'}' AS layer, year, tile_col, tile_row,
        source_file, loaded_at FROM {table} WHERE len(cells) = ncols * nrows"""


def _latest_sql(cond: str) -> str:
    return f"""SELECT layer, year, tile_col, tile_row, source_file, loaded_at FROM (
      {_valid_tiles_sql('light_tiles')} UNION ALL {_valid_tiles_sql('pop_tiles')}) WHERE {cond}
      QUALIFY row_number() OVER (PARTITION BY layer, year, tile_col, tile_row
                                 ORDER BY loaded_at DESC, source_file DESC) = 1"""


TILES_AS_OF_SQL = _latest_sql("loaded_at <= TIMESTAMPTZ '2014-03-01 00:00:00+00'")

LATE_TILE_UPSERT_SQL = f"""WITH b AS ({_latest_sql("loaded_at < TIMESTAMPTZ '2014-06-01 00:00:00+00'")}),
  m AS ({_latest_sql('true')})
SELECT m.*, coalesce(b.source_file <> m.source_file, false) AS replaced
FROM m LEFT JOIN b USING (layer, year, tile_col, tile_row)"""

TILING_CHECK_SQL = """WITH z AS (SELECT DISTINCT tile_col, tile_row FROM zone_cells),
  l AS (SELECT DISTINCT tile_col, tile_row FROM light_tiles WHERE year = 2013 AND len(cells) = ncols * nrows),
  p AS (SELECT DISTINCT tile_col, tile_row FROM pop_tiles WHERE year = 2013 AND len(cells) = ncols * nrows)
SELECT tile_col, tile_row, 'no_light' AS problem FROM (SELECT * FROM z EXCEPT SELECT * FROM l)
UNION ALL SELECT tile_col, tile_row, 'no_pop' FROM (SELECT * FROM z EXCEPT SELECT * FROM p)
UNION ALL SELECT tile_col, tile_row, 'no_zone' FROM ((SELECT * FROM l UNION SELECT * FROM p) EXCEPT SELECT * FROM z)"""

WEALTH_RASTER_JOB_SQL = f"SELECT tile_col, tile_row, px, wealth, pop FROM ({sql.wealth_layer(2013)})"

WEALTH_RASTER_ALL_YEARS_SQL = " UNION ALL ".join(
    f"SELECT {y} AS year, tile_col, tile_row, px, wealth, pop FROM ({sql.wealth_layer(y)})" for y in (2012, 2013))

CROP_TO_EXTENT_SQL = f"""WITH w AS (SELECT tile_col * 16 + px % 16 AS gcol, tile_row * 16 + px // 16 AS grow, wealth, pop
                FROM ({sql.wealth_layer(2013)})),
  e AS (SELECT min(gcol) c0, max(gcol) c1, min(grow) r0, max(grow) r1 FROM w WHERE wealth IS NOT NULL)
SELECT CAST(gcol AS INTEGER) AS gcol, CAST(grow AS INTEGER) AS grow, wealth, pop FROM w, e
WHERE gcol BETWEEN c0 AND c1 AND grow BETWEEN r0 AND r1"""

ZONE_CELLS_INGEST_SQL = """SELECT DISTINCT tile_col, tile_row, px, CAST(tile_col * 16 + px % 16 AS INTEGER) AS gcol,
       CAST(tile_row * 16 + px // 16 AS INTEGER) AS grow, code FROM zone_cells"""


def _clean_sql(table: str) -> str:
    layer = "light" if table == "light_tiles" else "pop"
    bad = "isnan(x)" if layer == "light" else "isnan(x) OR x = -999999"
    return f"""SELECT '{layer}' AS layer, year, tile_col, tile_row,
        list_transform(cells, lambda x: CASE WHEN {bad} THEN NULL ELSE x END) AS cells, loaded_at, source_file
      FROM {table} WHERE len(cells) = ncols * nrows"""


CLEAN_TILES = f"""SELECT * FROM ({_clean_sql('light_tiles')} UNION ALL {_clean_sql('pop_tiles')})
  QUALIFY row_number() OVER (PARTITION BY layer, year, tile_col, tile_row ORDER BY loaded_at DESC, source_file DESC) = 1"""

TILE_DELIVERY_INGEST_SQL = f"""WITH n AS (SELECT layer, year, tile_col, tile_row, CAST(count(DISTINCT source_file) AS INTEGER) AS n_deliveries
    FROM (SELECT 'light' AS layer, * FROM light_tiles UNION ALL SELECT 'pop', * FROM pop_tiles)
    GROUP BY ALL)
SELECT c.*, n.n_deliveries FROM ({CLEAN_TILES}) c JOIN n USING (layer, year, tile_col, tile_row)"""

TILES_TO_PIXELS_SQL = f"""SELECT layer, year, tile_col, tile_row, CAST(px AS INTEGER) AS px,
       CAST(tile_col * 16 + px % 16 AS INTEGER) AS gcol, CAST(tile_row * 16 + px // 16 AS INTEGER) AS grow, value
FROM (SELECT layer, year, tile_col, tile_row, unnest(range(len(cells))) AS px, unnest(cells) AS value FROM ({CLEAN_TILES}))"""

WEALTH_TILES_SQL = f"""SELECT tile_col, tile_row, list(wealth ORDER BY px) AS wealth, list(pop ORDER BY px) AS pop
FROM ({sql.wealth_layer(2013)}) GROUP BY tile_col, tile_row"""
