"""Intermediate tables: written once to the shared checkpoint folder, read many times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from luxgrid.session import require_scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read again.

    This cuts the lineage with files that survive lost executors, and gives the
    optimizer the true size of the table for its choice of joins."""
    spark = df.sparkSession
    path = require_scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
