"""From raw documents to token ids: the corpus preparation job.

Every stage reads all documents that the stage before it kept and returns documents with
the same columns, but for the last, which returns token ids.  Stages are written to the
shared checkpoint folder one by one, so a lost executor costs only part of one stage.

    from corpus_pipeline import run
    run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/token-ids")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxgrid.llm.decontamination import without_benchmark
from luxgrid.llm.disclosure import sanitised
from luxgrid.llm.line_rules import keep_clean
from luxgrid.llm.pieces import encode, read_model
from luxgrid.llm.simhash import one_per_group
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Without lines that fail, and without documents that are junk or lose too much."""
    return keep_clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Without documents that hold questions of the benchmark."""
    return without_benchmark(docs, read_text_table(spark, base, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """With personal data replaced by its kind."""
    return sanitised(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document."""
    return encode(docs, read_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents below ``base`` that pass the stages."""
    docs = read_text_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
