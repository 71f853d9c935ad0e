"""Token sequences in training order, as binary shards for sequential reads.

Texts become token ids, joined end to end and cut into sequences of equal length.  A
keyed Feistel permutation gives every sequence its place in the training order: the
same key gives the same order, no two sequences share a place, and no table of places
is kept.  Each shard holds a range of places as records of one fixed size, so a reader
that stopped at place p goes on at shard p // rows, byte p % rows * record size.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table
from luxgrid.session import require_scratch_path

SEQUENCE_TOKENS = 1024
SHARD_ROWS = 16384
ORDER_KEY = 2718281828
ROUNDS = 6
TASK_SHARDS = 32        # shards that one task writes, one after the other, where there are very many
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A record ends with one more 16-bit number, which the line end of Spark's text writer completes.
RECORD_END = 0x0A00


class TokenIds:
    """Token ids of texts, as little-endian 16-bit numbers."""

    def __init__(self, ranks: bytes):
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if len(table) >= 1 << 16:
            raise ValueError("records hold 16-bit ids: the vocabulary must leave room for the end mark")
        self.end = len(table)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def of_text(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u2").tobytes()


def _sequence_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, tokens: int) -> Iterator[pa.RecordBatch]:
    ids, part, at = TokenIds(ranks), TaskContext.get().partitionId(), 0
    end, size = array("H", [ids.end]).tobytes(), 2 * tokens
    rest, first = bytearray(), None

    def sequences(data: bytearray, firsts: list, at: int) -> pa.RecordBatch:
        rows = [bytes(data[i * size:(i + 1) * size]) for i in range(len(firsts))]
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(rows), pa.int32()), pa.array(range(at, at + len(rows)), pa.int64()),
             pa.array(firsts, pa.int64()), pa.array(rows, pa.binary())], ["part", "at", "first_doc_id", "tokens"])

    for batch in batches:
        firsts = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if len(rest) == len(firsts) * size:
                first = doc_id
            rest += ids.of_text(text.as_py() or "") + end
            while len(rest) >= (len(firsts) + 1) * size:
                firsts.append(first)
                first = doc_id
        if firsts:
            yield sequences(rest, firsts, at)
            del rest[:len(firsts) * size]
            at += len(firsts)
    if rest:
        yield sequences(rest + end * ((size - len(rest)) // 2), [first], at)


def token_sequences(docs: DataFrame, ranks: bytes, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(part, at, first_doc_id, tokens): sequences of ``tokens`` ids, numbered within the
    partition that made them; first_doc_id is the document of a sequence's first token.

    Every text, null and empty ones included, is followed by the end mark; the last
    sequence of a partition is filled up with end marks."""
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        partial(_sequence_batches, ranks=ranks, tokens=tokens), "part int, at long, first_doc_id long, tokens binary")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` under a keyed permutation of 0 .. size - 1.

    A balanced Feistel network permutes the next larger power of four; numbers that fall
    outside the range walk on along their cycle until they come back into it."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    places = index.astype(np.uint64)
    outside = np.ones(len(places), bool)
    while outside.any():
        left, right = places[outside] >> half, places[outside] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key + turn * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        places[outside] = (left << half) | right
        outside = places >= size
    return places.astype(np.int64)


def in_training_order(sequences: DataFrame, key: int = ORDER_KEY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``sequences`` (a written table) plus slot, the place in the training order, and shard."""
    sizes = sequences.groupBy("part").agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition of the input
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    size = sequences.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    return (sequences.join(F.broadcast(starts), "part").withColumn("slot", slot(F.col("start") + F.col("at")))
            .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")).drop("start"))


def write_shards(ordered: DataFrame, path: str) -> None:
    """One folder ``shard=k`` with one file for each range of places below ``path``; a task
    writes a range of shards.

    Spark's text writer puts the bytes of a record down as they are, so shards reach any
    store that Spark writes to, and a task that is run again leaves no half file behind."""
    shards = (ordered.agg(F.max("shard")).first()[0] or 0) + 1
    parallel = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(shards, max(parallel, -(-shards // TASK_SHARDS)))
    record = F.concat(F.col("tokens"), F.lit(bytes(1))).cast("string")
    (ordered.select("shard", "slot", record.alias("record"))
     .repartitionById(tasks, F.floor(F.col("shard").cast("long") * tasks / shards).cast("int"))
     .sortWithinPartitions("shard", "slot").select("shard", "record")
     .write.mode("overwrite").partitionBy("shard").option("lineSep", "\n").text(path))


def read_shard(file: str, tokens: int = SEQUENCE_TOKENS, start: int = 0) -> np.ndarray:
    """The sequences of one shard file from row ``start`` on, mapped, not loaded."""
    return np.memmap(file, "<u2", "r").reshape(-1, tokens + 1)[start:, :tokens]


def materialise(docs: DataFrame, ranks: bytes, path: str, tokens: int = SEQUENCE_TOKENS, key: int = ORDER_KEY,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write the shards of ``docs`` to ``path``; returns slot, shard, row (within the
    shard) and first_doc_id of every sequence.  An empty table writes no shard."""
    ordered = in_training_order(staged(token_sequences(docs, ranks, tokens), "sequences"), key, shard_rows)
    write_shards(ordered, path)
    return ordered.select("slot", "shard", (F.col("slot") % shard_rows).cast("int").alias("row"), "first_doc_id")


def training_order(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Shards of all documents below the shared checkpoint folder, and where each sequence went.

    ``vocabulary`` is a file of ranked byte tokens; by default one from TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return materialise(read_text_table(spark, base, "documents"), ranks, require_scratch_path(spark, "training-order"))
