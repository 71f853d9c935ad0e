"""Readers of the text tables, with explicit schemas so that only used columns are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def packed(docs: DataFrame, keep: list[str]) -> DataFrame:
    """doc (a struct of the columns ``keep``, whatever their names), row (a number that
    tells equal rows apart) and text (never null) of every row.

    Write the result to a table before using it twice: the numbers depend on the partitions."""
    return docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), F.monotonically_increasing_id().alias("row"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
