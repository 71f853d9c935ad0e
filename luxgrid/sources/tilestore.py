"""A clean tile table kept up to date by upserts, stored as append-only Parquet.

The table holds, per (layer, year, tile_col, tile_row), the complete delivery
with the latest (loaded_at, source_file).  Because that rule is a maximum, the
order in which deliveries are merged does not matter and merging a batch twice
changes nothing.  An upsert appends only the rows that beat the current ones
(``tiles/``) and the delivered file names not seen before (``files/``, for the
per-key delivery count); the current table is the maximum per key over the
stored rows.  Nothing is rewritten or deleted.

Both parts lie in folders by layer, year and block of neighbouring tiles, so a
merge or a partial recomputation reads only the blocks that it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.sources.deliveries import LAYER_KEY, TILE_KEY, clean_cells, latest_complete

BEST_SCHEMA = "tile_col int, tile_row int, cells array<float>, loaded_at timestamp, source_file string"
FILES_SCHEMA = "tile_col int, tile_row int, source_file string"
FOLDERS = ["layer", "year", "block", "batch"]
FOLDER_SCHEMA = "layer string, year int, block string, batch string"
BLOCK_TILES = 64        # tiles along the side of a block


def block() -> Column:
    """The block of a tile, for example ``3_-1``."""
    return F.concat_ws("_", *[F.floor(F.col(c) / BLOCK_TILES).cast("string") for c in TILE_KEY])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def touched_folders(keys: DataFrame) -> Column:
    """A condition on the folders' columns that holds wherever ``keys`` may be stored.

    The driver receives distinct folder values only: a few hundred blocks cover the earth
    at a kilometre a cell."""
    known = keys.withColumn("block", block())
    columns = [c for c in FOLDERS if c in known.columns]
    found = list(zip(*known.select(*columns).distinct().collect())) or [()] * len(columns)
    return reduce(Column.__and__, [F.col(c).isin(sorted(set(values))) for c, values in zip(columns, found)])


class TileStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def tiles_path(self) -> str:
        return f"{self.path}/tiles"

    @property
    def files_path(self) -> str:
        return f"{self.path}/files"

    def ensure(self) -> "TileStore":
        """Create the empty table (schema only) unless it exists."""
        for path, schema in ((self.tiles_path, BEST_SCHEMA), (self.files_path, FILES_SCHEMA)):
            if not path_exists(self.spark, path):
                self.spark.createDataFrame([], f"{schema}, {FOLDER_SCHEMA}") \
                    .write.mode("append").partitionBy(*FOLDERS).parquet(path)
        return self

    def stored_rows(self) -> DataFrame:
        return self.spark.read.schema(f"{BEST_SCHEMA}, {FOLDER_SCHEMA}").parquet(self.tiles_path)

    def stored_files(self) -> DataFrame:
        return self.spark.read.schema(f"{FILES_SCHEMA}, {FOLDER_SCHEMA}").parquet(self.files_path)

    def _append(self, rows: DataFrame, path: str) -> None:
        """Add rows to their folders, one file each unless a folder's share is large."""
        (rows.withColumn("block", block()).hint("rebalance", *[F.col(c) for c in FOLDERS])
         .write.mode("append").partitionBy(*FOLDERS).parquet(path))

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """The clean tile table now: layer, year, tile_col, tile_row, cells,
        loaded_at, source_file, n_deliveries.

        ``only`` (distinct key rows on a subset of the layer key) limits the
        table to those keys before any aggregation, so a merge or a partial
        recomputation reads only their blocks and shuffles only the keys it touches.
        """
        rows, files = self.stored_rows(), self.stored_files()
        if only is not None:
            on = list(only.columns)
            folders = touched_folders(only)
            rows = rows.where(folders).join(only, on, "left_semi")
            files = files.where(folders).join(only, on, "left_semi")
        best = rows.groupBy(*LAYER_KEY).agg(
            F.max_by(F.struct("cells", "loaded_at", "source_file"),
                     F.struct("loaded_at", "source_file")).alias("d")) \
            .select(*LAYER_KEY, "d.cells", "d.loaded_at", "d.source_file")
        counts = files.groupBy(*LAYER_KEY).agg(
            F.count_distinct("source_file").cast("int").alias("n_deliveries"))
        return best.join(counts, LAYER_KEY, "inner")

    def batch_rows(self, batch_id: str) -> DataFrame:
        """Rows appended by one upsert (empty when it changed nothing)."""
        return self.stored_rows().where(F.col("batch") == batch_id).drop("block", "batch")

    def upsert(self, deliveries: DataFrame, batch_id: str) -> DataFrame:
        """Merge raw deliveries (with a layer column) under ``batch_id``.

        Appends the rows that beat the current ones and the new delivered file
        names, then returns the rows this batch appended.  Repeating a batch id
        appends nothing more, so a replayed batch is harmless.
        """
        self.ensure()
        batch = latest_complete(deliveries, LAYER_KEY).select(
            *LAYER_KEY, clean_cells(F.col("cells"), F.col("layer")).alias("cells"), "loaded_at", "source_file")
        keys = deliveries.select(*LAYER_KEY).distinct()
        current = self.current(keys).select(*LAYER_KEY, F.col("loaded_at").alias("_cur_at"),
                                        F.col("source_file").alias("_cur_file"))
        newer = (F.col("_cur_at").isNull()
                 | (F.struct("loaded_at", "source_file") > F.struct("_cur_at", "_cur_file")))
        changed = (batch.join(current, LAYER_KEY, "left").where(newer).drop("_cur_at", "_cur_file")
                   .withColumn("batch", F.lit(batch_id)))
        self._append(changed, self.tiles_path)
        names = [*LAYER_KEY, "source_file"]
        known = self.stored_files().where(touched_folders(keys)).select(*names)
        new_files = deliveries.select(*names).distinct().join(known, names, "left_anti")
        self._append(new_files.withColumn("batch", F.lit(batch_id)), self.files_path)
        return self.batch_rows(batch_id)
