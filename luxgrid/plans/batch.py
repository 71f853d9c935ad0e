"""Many Gini and growth calculations with their own settings in one job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.functions.cellmath import wealth
from luxgrid.operators.gini import gini
from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.growth import growth
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE
from luxgrid.operators.zones import TilingError, zone_tiles
from luxgrid.plans.common import spread
from luxgrid.plans.shapes import shape_zone_tiles
from luxgrid.session import job_path, require_scratch_path
from luxgrid.sources.deliveries import clean_layer_cells, is_complete
from luxgrid.sources.shapes import quarantined_shapes
from luxgrid.sources.tables import read_deliveries, read_table

NO_TOP_CODE = 99999999
RUN_SCHEMA = ("measure string, regions string, light_year int, pop_year int, crush double, top_code double, "
              "earlier_light_year int, earlier_pop_year int")


@dataclass(frozen=True)
class Run:
    """One calculation.  ``measure`` is 'gini' or 'growth', ``regions`` 'zones' (the zone
    raster) or 'shapes' (district polygons).  Growth goes from the earlier years to the others."""

    measure: str
    regions: str
    light_year: int
    pop_year: int
    crush: float = DEFAULT_CRUSH
    top_code: float = DEFAULT_TOP_CODE
    earlier_light_year: int | None = None
    earlier_pop_year: int | None = None

    def __post_init__(self):
        if self.measure not in ("gini", "growth") or self.regions not in ("zones", "shapes"):
            raise ValueError(f"unknown measure or regions: {self}")
        if self.measure == "growth" and None in (self.earlier_light_year, self.earlier_pop_year):
            raise ValueError(f"growth needs two light and two population years: {self}")

    def columns(self) -> dict[str, str]:
        """The tile arrays that the run needs; a Gini has no earlier ones and takes its own twice."""
        return {"light_a": f"light_{self.earlier_light_year or self.light_year}", "light_b": f"light_{self.light_year}",
                "pop_a": f"pop_{self.earlier_pop_year or self.pop_year}", "pop_b": f"pop_{self.pop_year}"}


DEFAULT_RUNS = [
    Run("gini", "zones", 2012, 2012, 4, NO_TOP_CODE),
    Run("gini", "shapes", 2012, 2013),
    Run("growth", "zones", 2013, 2012, 4, NO_TOP_CODE, 2012, 2012),
    Run("growth", "shapes", 2013, 2013, earlier_light_year=2012, earlier_pop_year=2012),
]


def read_runs(spark: SparkSession, path: str) -> list[Run]:
    """Runs from a JSON lines file, in the order of its lines; coding limits may be left out."""
    return [Run(**{k: v for k, v in row.asDict().items() if v is not None})
            for row in spark.read.schema(RUN_SCHEMA).json(path).coalesce(1).collect()]


def tiles_by_year(spark: SparkSession, base: str, layer: str, years: set[int], archive: bool = False) -> DataFrame:
    """One row per tile with the valid cells of every year as ``<layer>_<year>``, from one
    read and one aggregation of the deliveries."""
    file = F.struct("loaded_at", "source_file")
    valid = {y: F.max_by("cells", F.when(F.col("year") == y, file)) for y in sorted(years)}
    deliveries = read_deliveries(spark, base, layer, archive)
    complete = deliveries.where(F.col("year").isin(sorted(years)) & is_complete())
    best = complete.groupBy(*TILE_KEY).agg(*[cells.alias(f"{layer}_{y}") for y, cells in valid.items()]) if valid else \
        complete.select(*TILE_KEY).distinct()
    return best.select(*TILE_KEY, *[clean_layer_cells(F.col(f"{layer}_{y}"), layer).alias(f"{layer}_{y}") for y in valid])


def run_tiles(spark: SparkSession, base: str, runs: list[Run], partitions: int | None = None,
              archive: bool = False) -> DataFrame:
    """Every region's tiles with the arrays of all years that the runs need.  Each input is
    read once, however many runs there are."""
    needed = {name for run in runs for name in run.columns().values()}
    light, pop = (tiles_by_year(spark, base, layer, {int(n.split("_")[1]) for n in needed if n.startswith(layer)}, archive)
                  for layer in ("light", "pop"))
    regions = []
    if any(run.regions == "zones" for run in runs):
        regions.append(zone_tiles(read_table(spark, base, "zone_cells")).withColumn("regions", F.lit("zones")))
    if any(run.regions == "shapes" for run in runs):
        years = sorted({run.light_year for run in runs if run.regions == "shapes"})
        regions.append(shape_zone_tiles(spark, base, years).withColumn("regions", F.lit("shapes")))
    codes = regions[0] if len(regions) == 1 else regions[0].unionByName(regions[1])
    return spread(codes.join(light.join(pop, TILE_KEY, "full"), TILE_KEY, "left"), partitions)


def _require_complete(tiles: DataFrame, runs: list[Run]) -> None:
    """Fail when a tile of the zone raster lacks the data of a run on the zone raster."""
    needed = sorted({name for run in runs if run.regions == "zones" for name in run.columns().values()})
    if needed:
        missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in needed]))
        gaps = tiles.where(F.col("regions") == "zones").select(*TILE_KEY, missing.alias("missing")).where(F.size("missing") > 0)
        if rows := gaps.limit(5).collect():
            raise TilingError("zone tiles without a valid data tile: " + ", ".join(
                f"({r.tile_col},{r.tile_row}) no {' '.join(r.missing)}" for r in rows))


def measured(tiles: DataFrame, runs: list[Run]) -> DataFrame:
    """run, zone and value for all runs over the tiles of :func:`run_tiles`.

    Every tile is handed to the runs on its regions, so all runs of a measure share the
    same ordered sums, grouped by run and zone."""
    def settings(number: int, run: Run) -> Column:
        return F.struct(F.lit(number).alias("run"), F.lit(run.measure).alias("measure"), F.lit(run.regions).alias("on"),
                        F.lit(float(run.crush)).alias("crush"), F.lit(float(run.top_code)).alias("top_code"),
                        *[F.col(name).alias(role) for role, name in run.columns().items()])

    each = F.filter(F.array(*[settings(i, run) for i, run in enumerate(runs, 1)]), lambda r: r["on"] == F.col("regions"))
    arrays = ["code", "light_a", "light_b", "pop_a", "pop_b"]
    rows = tiles.select("code", F.inline(each)).where(" and ".join(f"{a} is not null" for a in arrays))
    zone = F.col("code").isNotNull() & ((F.col("code") != 0) | (F.col("on") == "shapes"))
    keys = ["run", "measure", "on", "crush", "top_code"]
    cells = explode_cells(rows, arrays, keys).where(zone).select(
        "run", "measure", F.col("code").alias("zone"), F.col("pop_b").alias("pop"),
        *[wealth(F.col(f"light_{y}"), F.col(f"pop_{y}"), F.col("crush"), F.col("top_code")).alias(y) for y in ("a", "b")])
    by = ["run", "zone"]
    found = (gini(cells.where("measure = 'gini'"), by, "b", "pop").select(*by, F.col("gini").alias("value"))
             .unionByName(growth(cells.where("measure = 'growth'"), by).select(*by, F.col("growth").alias("value")))
             .withColumn("found", F.lit(True)))
    groups = rows.select("run", "on", F.explode(F.array_distinct("code")).alias("code")).where(zone).select(
        "run", F.col("code").alias("zone")).distinct()
    return groups.join(found, by, "left").select(*by, F.when(F.col("found"), F.col("value")).otherwise(0.0).alias("value"))


def measure_batch_job(spark: SparkSession, base: str, out: str | None = None, runs: list[Run] | str | None = None,
                      partitions: int | None = None, archive: bool = False) -> DataFrame:
    """Run a list of Gini and growth calculations and write one CSV file (zone,value) each.

    ``runs`` is a list or the path of a JSON lines file; its runs are numbered from 1.
    ``partitions`` sets into how many parts the tiles are dealt; with ``archive`` runs may
    also use archived years.  Fails when a tile of the
    zone raster lacks data that a run needs; polygons without a valid zone id are written
    beside the result."""
    runs = read_runs(spark, runs) if isinstance(runs, str) else runs or DEFAULT_RUNS
    target = out or job_path(spark, "measure_batch", base)
    if any(run.regions == "shapes" for run in runs):
        quarantined_shapes(spark, base).write.mode("overwrite").parquet(f"{target}_quarantine")
    shared = require_scratch_path(spark, "batch-tiles")
    tiles = run_tiles(spark, base, runs, partitions, archive)
    tiles.write.parquet(shared)
    tiles = spark.read.schema(tiles.schema).parquet(shared)
    _require_complete(tiles, runs)
    result = measured(tiles, runs)
    (result.repartition("run").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("run").csv(target))
    return spark.read.schema("zone int, value double, run int").csv(target).select("run", "zone", "value")
