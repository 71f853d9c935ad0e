"""Documents drawn so that the sample looks like a target corpus.

Texts are bags of hashed features (runs of words).  A bucket's gain says how much more
frequent it is in the target than in the documents; a document's weight is the sum of its
gains, and a draw without replacement by weight is the top of weight plus Gumbel noise.

Features are hashed by CRC-32, which is linear in the bits of a text: every byte adds a
value that depends only on the byte and its distance from the feature's end.  Those values
come from a table, and one XOR per feature span gives the checksums of all features of a
batch at once.  Spans longer than the table are folded block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table

BUCKETS = 10_000
RUN_WORDS = 1           # features are runs of 1 to RUN_WORDS words
MIN_WORDS = 20          # shorter documents are never drawn
DRAWN_PERCENT = 10
SEED = 2024

BLOCK = 64              # distances from the end that the table covers
CHUNK_BYTES = 1 << 20   # texts hashed together; a longer text is a chunk of its own
# Letters and digits of ASCII in lower case, bytes of all other characters as they are, 0 for the rest.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0
                   for b in range(256)], np.uint8)


def _position_table(length: int) -> np.ndarray:
    """What a byte adds to a checksum, by its distance from the end."""
    rows = np.zeros((length, 256), np.uint32)
    rows[0] = [crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)]
    for distance in range(1, length):
        rows[distance] = (rows[distance - 1] >> 8) ^ rows[0][rows[distance - 1] & 0xFF]
    return rows


TABLE = _position_table(BLOCK)


def _moved(sums: np.ndarray) -> np.ndarray:
    """Linear parts of checksums after BLOCK more bytes: a sum acts like four bytes of text
    at the start of these."""
    return (TABLE[-1][sums & 0xFF] ^ TABLE[-2][(sums >> 8) & 0xFF] ^ TABLE[-3][(sums >> 16) & 0xFF] ^ TABLE[-4][sums >> 24])


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The checksum of as many zero bytes, which every text of a length has in common."""
    known, which = np.unique(lengths, return_inverse=True)
    sums, at, crc = np.empty(len(known), np.uint32), 0, 0
    for i, length in enumerate(known.tolist()):
        crc, at = crc32(bytes(length - at), crc), length
        sums[i] = crc
    return sums[which]


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start:end] for every span; spans may overlap but not be empty."""
    lengths = ends - starts
    if not len(lengths):
        return np.zeros(0, np.uint32)
    size = int(lengths.sum())
    if size > 2 * CHUNK_BYTES and len(lengths) > 1:     # the features of a very long text, piece by piece
        cuts = np.unique(np.searchsorted(np.cumsum(lengths), np.arange(CHUNK_BYTES, size, CHUNK_BYTES)) + 1)
        parts = zip(np.split(starts, cuts), np.split(ends, cuts))
        return np.concatenate([_checksums(data, a, b) for a, b in parts if len(a)])
    return _checksums(data, starts, ends)


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    to_end = np.repeat(offsets + lengths, lengths) - np.arange(lengths.sum()) - 1
    values = TABLE[to_end % BLOCK, data[np.repeat(ends, lengths) - to_end - 1]]
    # blocks are counted from the end of a span, so only its first one may be short
    blocks = (lengths + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    index = np.arange(blocks.sum()) - np.repeat(first, blocks)
    begins = np.repeat(offsets + lengths - blocks * BLOCK, blocks) + index * BLOCK
    folded = np.bitwise_xor.reduceat(values, np.maximum(begins, np.repeat(offsets, blocks)))
    sums = folded[first]
    long = np.flatnonzero(blocks > 1)
    step = 1
    while len(long):
        sums[long] = _moved(sums[long]) ^ folded[first[long] + step]
        step += 1
        long = long[blocks[long] > step]
    return sums ^ _length_constants(lengths)


def feature_checksums(texts: list[bytes], run_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, checksum) of every feature of ``texts``, and each text's number of words.

    A feature is a run of words joined by one space, each in lower case."""
    folded = FOLDED[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff((folded != 0).astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts, "right")
    words = np.bincount(owner, minlength=len(texts))
    if run_words > 1:       # the words once more, with one space after each
        lengths = ends - starts
        new_ends = np.cumsum(lengths + 1) - 1
        joined = np.full(new_ends[-1] + 1 if len(new_ends) else 0, ord(" "), np.uint8)
        source = np.arange(lengths.sum())
        joined[source + np.repeat(np.arange(len(lengths)), lengths)] = folded[folded != 0]
        folded, starts, ends = joined, new_ends - lengths, new_ends
    runs = [(owner[:len(owner) - more][same], span_checksums(folded, starts[:len(starts) - more][same], ends[more:][same]))
            for more in range(min(run_words, max(1, len(owner)))) for same in [owner[:len(owner) - more] == owner[more:]]]
    return np.concatenate([r[0] for r in runs]), np.concatenate([r[1] for r in runs]), words


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _count_batches(batches: Iterator[pa.RecordBatch], run_words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        texts = _texts(batch.column(0))
        for start, end in _chunks(texts):
            total += np.bincount(feature_checksums(texts[start:end], run_words)[1] % buckets, minlength=buckets)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all rows of ``texts``; the driver receives one number a bucket."""
    counts = np.zeros(buckets, np.int64)
    rows = texts.select(texts["text"].cast("string")).mapInArrow(
        partial(_count_batches, run_words=run_words, buckets=buckets), "bucket int, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's smoothed share in the target to that in the documents, in thousandths."""
    in_all, in_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1) * (in_all + buckets) / ((s + 1) * (in_target + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths that depends on the seed and the id only."""
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))


def _score_batches(batches: Iterator[pa.RecordBatch], gains: np.ndarray, run_words: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = _texts(batch.column(1)), batch.column(0).to_pylist()
        features, weights, words = (np.zeros(len(texts), np.int64) for _ in range(3))
        for start, end in _chunks(texts):
            owner, sums, words[start:end] = feature_checksums(texts[start:end], run_words)
            features[start:end] = np.bincount(owner, minlength=end - start)
            np.add.at(weights[start:end], owner, gains[sums % len(gains)])
        scores = weights + np.array([gumbel(i, seed) for i in ids], np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (features, words, weights, scores))],
                                         ["doc_id", "n_features", "n_words", "weight", "score"])


def in_order(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` plus ``place`` (1, 2, 3, ...) in a total order, without one task for all rows.

    Rows are sorted by ranges and written with their number within the range; one row
    for each range then says where it begins."""
    placed = staged(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("place", F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "start", "at"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, run_words: int = RUN_WORDS,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn, by
    falling score, equal scores by doc_id; rank is 1 for the first and null for those not
    drawn.  A null text counts as empty and has weight 0.  Rows without a doc_id share one
    noise value and come last among equals; repeated rows are drawn each.  With an empty
    target all weights tell is how rare a document's words are.  An empty table gives an
    empty table."""
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    scored = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        partial(_score_batches, gains=gains, run_words=run_words, seed=seed),
        "doc_id long, n_features long, n_words long, weight long, score long")
    long_enough = F.col("n_words") >= min_words
    ranked = in_order(scored, [long_enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "scores")
    drawn = ranked.where(long_enough).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents that are most like the benchmark, drawn by importance."""
    return resample(read_text_table(spark, base, "documents"), read_text_table(spark, base, "benchmark"))
