"""Pre-built two-band rasters delivered as uneven, possibly overlapping chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.sources.tables import read_table


def chunk_ok() -> object:
    n = F.col("ncols") * F.col("nrows")
    return (F.size("bands") >= 2) & (F.size(F.col("bands")[0]) == n) & (F.size(F.col("bands")[1]) == n)


def rejected_chunks(spark: SparkSession, base: str) -> DataFrame:
    chunks = read_table(spark, base, "stack_chunks")
    return (chunks.where(~chunk_ok())
            .select("chunk_seq", "file_path", "ncols", "nrows",
                    F.transform("bands", lambda b: F.size(b)).alias("band_sizes"),
                    F.lit("band array length differs from ncols*nrows").alias("reason"))
            .dropDuplicates(["chunk_seq"]))


def stack_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per coarse cell covered by an accepted chunk: ccol, crow, wealth, pop.

    Overlapping chunks and repeated rows carry equal values; the cell-level
    aggregation collapses them (map-side first).  NaN becomes NULL.
    """
    chunks = read_table(spark, base, "stack_chunks").where(chunk_ok())
    cells = chunks.select("col_off", "row_off", "ncols", "chunk_seq", F.posexplode(
        F.arrays_zip(F.col("bands")[0].alias("w"), F.col("bands")[1].alias("p"))).alias("i", "z"))
    cells = cells.select(
        (F.col("col_off") + F.pmod("i", "ncols")).cast("int").alias("ccol"),
        (F.col("row_off") + F.floor(F.col("i") / F.col("ncols"))).cast("int").alias("crow"),
        "chunk_seq",
        F.when(F.isnan(F.col("z")["w"]), F.lit(None)).otherwise(F.col("z")["w"]).alias("wealth"),
        F.when(F.isnan(F.col("z")["p"]), F.lit(None)).otherwise(F.col("z")["p"]).alias("pop"))
    return cells.groupBy("ccol", "crow").agg(
        F.max_by("wealth", "chunk_seq").cast("float").alias("wealth"),
        F.max_by("pop", "chunk_seq").cast("float").alias("pop"))
