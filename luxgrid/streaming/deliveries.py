"""Streaming maintenance of the clean tile table and of the zone statistics built on it.

Light and population deliveries are read with Structured Streaming from their
Parquet folders.  Every micro-batch is merged into a :class:`TileStore` with
``foreachBatch``: the store keeps, per (layer, year, tile), the complete
delivery with the latest (loaded_at, source_file), a rule that is a maximum, so
deliveries may arrive in any order, corrections of any age replace earlier
files and a replayed micro-batch changes nothing.  No watermark is set on
purpose: a correction that arrives a year or more after the first file must
still win.

The stream's progress lives in ``<state>/checkpoint`` and the store in
``<state>/store``; both sit below the shared ``spark.checkpoint.dir`` unless a
state folder is given.  Restarting with the same state folder resumes where the
last committed micro-batch ended: files already consumed are not read again,
and a micro-batch that was cut short is replayed, which the store absorbs.

Zone statistics are maintained incrementally: after a micro-batch has been
merged, only the zones whose tiles changed are recomputed from the store, and
their rows are written to ``<state>/results/batch=<id>`` (overwritten as a
whole when a batch is replayed).  The current result per zone is the row of its
latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luxgrid.operators.gini import fill_groups, gini
from luxgrid.operators.grid import TILE_KEY, explode_cells
from luxgrid.operators.growth import growth
from luxgrid.operators.wealth import DEFAULT_CRUSH, DEFAULT_TOP_CODE, add_wealth
from luxgrid.operators.zones import is_zone, zone_codes, zone_tiles
from luxgrid.plans.common import PREVIOUS_YEAR, YEAR, pair_cells
from luxgrid.schema import TABLE_SCHEMAS
from luxgrid.session import job_path
from luxgrid.sources.tables import LAYER_TABLES, read_table, table_path
from luxgrid.sources.tilestore import TileStore, path_exists

# Files taken per micro-batch: bounds the size of one merge whatever the backlog.
MAX_FILES_PER_TRIGGER = 64

BatchHook = Callable[[TileStore, DataFrame, int], None]


def _is_directory(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, base: str, table: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """One delivery table as a stream of its files.

    A table kept as a folder of Parquet files is watched as that folder; a
    table that is a single file is watched through its parent folder with a
    file-name filter, since the file source only watches folders.
    """
    path = table_path(base, table)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base)


def delivery_stream(spark: SparkSession, base: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Light and population deliveries as one streaming DataFrame with a layer column."""
    streams = [table_stream(spark, base, table, max_files).withColumn("layer", F.lit(layer))
               for layer, table in LAYER_TABLES.items()]
    return streams[0].unionByName(streams[1])


def run_delivery_stream(spark: SparkSession, base: str, state: str,
                        after_merge: BatchHook | None = None) -> TileStore:
    """Consume every delivery available now into the store below ``state``.

    ``after_merge(store, changed, batch_id)`` runs after each merge with the
    store rows that batch appended (layer, year, tile_col, tile_row, ...).
    The call returns when the backlog is consumed; a later call with the same
    ``state`` picks up only deliveries that arrived since.
    """
    store = TileStore(spark, f"{state}/store").ensure()

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.upsert(batch, f"s{batch_id}")
        finally:
            batch.unpersist()
        if after_merge is not None:
            after_merge(store, store.batch_rows(f"s{batch_id}"), batch_id)

    query = (delivery_stream(spark, base).writeStream
             .queryName(f"deliveries-{abs(hash(state)) % 10**8}")
             .foreachBatch(merge)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store


def tile_delivery_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Clean current tile table kept up to date from streamed deliveries.

    Same rows as the batch ingest: layer, year, tile_col, tile_row, cells
    (NaN and the population sentinel as NULL), loaded_at, source_file and
    n_deliveries.  Incomplete deliveries never enter the store.
    """
    state = state or job_path(spark, "tile_stream", base)
    store = run_delivery_stream(spark, base, state)
    return store.current().select("layer", "year", "tile_col", "tile_row", "cells", "loaded_at",
                                  "source_file", "n_deliveries")


def _layer(clean: DataFrame, layer: str, year: int, column: str) -> DataFrame:
    return (clean.where((F.col("layer") == layer) & (F.col("year") == year))
            .select(*TILE_KEY, F.col("cells").alias(column)))


def _touched_codes(changed: DataFrame, zone_cells: DataFrame, layers: list[tuple[str, int]]) -> DataFrame:
    """Zone codes with a cell in a tile whose light or population of ``layers`` changed."""
    hit = None
    for layer, year in layers:
        cond = (F.col("layer") == layer) & (F.col("year") == year)
        hit = cond if hit is None else hit | cond
    tiles = changed.where(hit).select(*TILE_KEY).distinct()
    return zone_codes(zone_cells.join(tiles, TILE_KEY, "left_semi"))


def _zone_tiles_of(zone_cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Packed zone tiles of every tile that holds a cell of one of ``codes``."""
    tiles = zone_cells.join(codes, "code", "left_semi").select(*TILE_KEY).distinct()
    return zone_tiles(zone_cells.join(tiles, TILE_KEY, "left_semi"))


def zone_gini_from_tiles(clean: DataFrame, zone_cells: DataFrame, codes: DataFrame, year: int = YEAR,
                         crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Population-weighted wealth Gini of the zones in ``codes`` from a clean tile table."""
    tiles = _layer(clean, "light", year, "light").join(_layer(clean, "pop", year, "pop"), TILE_KEY)
    cells = explode_cells(_zone_tiles_of(zone_cells, codes).join(tiles, TILE_KEY), ["code", "light", "pop"])
    cells = add_wealth(cells, crush_at, top_code_at).where(is_zone(F.col("code")))
    stats = gini(cells.join(codes, "code", "left_semi"), ["code"], "wealth", "pop").select("code", "gini")
    return fill_groups(codes, stats, ["code"], {"gini": 0.0})


def zone_growth_from_tiles(clean: DataFrame, zone_cells: DataFrame, codes: DataFrame,
                           crush_at: float = DEFAULT_CRUSH, top_code_at: float = DEFAULT_TOP_CODE) -> DataFrame:
    """Inclusive growth 2012 -> 2013 (2013 population) of the zones in ``codes``."""
    tiles = (_layer(clean, "light", PREVIOUS_YEAR, "light_a")
             .join(_layer(clean, "light", YEAR, "light_b"), TILE_KEY)
             .join(_layer(clean, "pop", YEAR, "pop_b"), TILE_KEY))
    cells = pair_cells(_zone_tiles_of(zone_cells, codes).join(tiles, TILE_KEY), crush_at, top_code_at,
                       extra=["code"])
    stats = growth(cells.where(is_zone(F.col("code"))).join(codes, "code", "left_semi"), ["code"])
    return fill_groups(codes, stats, ["code"],
                       {"growth": F.when(F.col("n_pairs").isNull(), F.lit(0.0)), "n_pairs": 0})


def _maintain_zone_table(spark: SparkSession, base: str, state: str,
                         layers: list[tuple[str, int]],
                         recompute: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
                         values: list[T.StructField]) -> DataFrame:
    """Run the delivery stream and rewrite, per micro-batch, the rows of the
    zones whose tiles changed; return the current row of every zone."""
    zone_cells = read_table(spark, base, "zone_cells")
    results = f"{state}/results"

    def after_merge(store: TileStore, changed: DataFrame, batch_id: int) -> None:
        codes = _touched_codes(changed, zone_cells, layers).persist()
        try:
            if codes.isEmpty():
                return
            tiles = zone_cells.join(codes, "code", "left_semi").select(*TILE_KEY).distinct()
            rows = recompute(store.current(tiles), zone_cells, codes)
            rows.select("code", *[v.name for v in values]).write.mode("overwrite") \
                .parquet(f"{results}/batch={batch_id}")
        finally:
            codes.unpersist()

    run_delivery_stream(spark, base, state, after_merge)
    schema = T.StructType([T.StructField("code", T.IntegerType()), *values,
                           T.StructField("batch", T.LongType())])
    codes = zone_codes(zone_cells)
    if not path_exists(spark, results):
        return codes.select("code", *[F.lit(None).cast(v.dataType).alias(v.name) for v in values])
    latest = (spark.read.schema(schema).parquet(results).groupBy("code")
              .agg(F.max_by(F.struct(*[v.name for v in values]), F.col("batch")).alias("r"))
              .select("code", *[F.col(f"r.{v.name}").alias(v.name) for v in values]))
    return codes.join(latest, "code", "left")


def gini_by_zone_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Per-zone 2013 wealth Gini maintained while deliveries stream in: code, gini."""
    state = state or job_path(spark, "gini_stream", base)
    table = _maintain_zone_table(
        spark, base, state, [("light", YEAR), ("pop", YEAR)],
        lambda clean, zones, codes: zone_gini_from_tiles(clean, zones, codes),
        [T.StructField("gini", T.DoubleType())])
    return table.select("code", F.coalesce("gini", F.lit(0.0)).alias("gini"))


def growth_by_zone_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Per-zone inclusive growth 2012 -> 2013 maintained while deliveries stream in: code, growth."""
    state = state or job_path(spark, "growth_stream", base)
    table = _maintain_zone_table(
        spark, base, state, [("light", PREVIOUS_YEAR), ("light", YEAR), ("pop", YEAR)],
        lambda clean, zones, codes: zone_growth_from_tiles(clean, zones, codes),
        [T.StructField("growth", T.DoubleType()), T.StructField("n_pairs", T.LongType())])
    return table.select("code", F.when(F.col("n_pairs").isNull(), F.lit(0.0))
                        .otherwise(F.col("growth")).alias("growth"))
