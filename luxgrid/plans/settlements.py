"""Settlements: zones found in the night-light itself, for areas without a zone map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.operators.gini import gini
from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.regions import cell_position, connected_regions
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE, add_wealth
from luxgrid.plans.common import YEAR, write_partitioned
from luxgrid.session import job_path
from luxgrid.sources.deliveries import valid_layer_tiles
from luxgrid.sources.tables import read_deliveries


def settlement_layer(spark: SparkSession, base: str, out: str, year: int = YEAR) -> DataFrame:
    """Write and return the zone layer of settlements: tile_col, tile_row, px, code, light, pop.

    One row per lit cell.  Lit cells that share an edge have the same code, the number of the
    settlement's first cell by row and column.  A tile without population has NULL there."""
    light = valid_layer_tiles(read_deliveries(spark, base, "light"), "light", year)
    pop = valid_layer_tiles(read_deliveries(spark, base, "pop"), "pop", year)
    lit = F.transform("light", lambda v: F.coalesce(v > 0, F.lit(False)))
    tiles = connected_regions(light, lit).join(pop, TILE_KEY, "left")
    people = F.coalesce("pop", F.transform("light", lambda v: F.lit(None).cast("float")))
    cells = explode_cells(tiles.withColumn("pop", people).withColumnRenamed("region", "code"), ["code", "light", "pop"])
    return write_partitioned(cells.where("code is not null"), out, ["tile_row"])


def gini_by_settlement_job(spark: SparkSession, base: str, out: str | None = None, year: int = YEAR,
                           crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Cells, light, population and wealth Gini of every settlement, named by its first cell
    (gcol, grow).  The zone layer that gives each lit cell its settlement is written to ``out``."""
    cells = settlement_layer(spark, base, out or job_path(spark, "settlements", base), year)
    totals = cells.groupBy("code").agg(
        F.count("*").alias("n_cells"), *[F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(total)
                                         for c, total in (("light", "light"), ("pop", "population"))])
    ginis = gini(add_wealth(cells, crush_at, top_code_at), ["code"], "wealth", "pop").select("code", "gini")
    return totals.join(ginis, "code", "left").select(
        *cell_position(F.col("code")), "n_cells", "light", "population", F.coalesce("gini", F.lit(0.0)).alias("gini"))
