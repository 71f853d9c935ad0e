"""Near-duplicate documents by SimHash and an inverted index over fingerprint bytes.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes of
its word shingles.  Two fingerprints that differ in at most d bits differ in at most
d of their eight bytes, so at least 8 - d bytes agree in value and position.  The
index exploits that: posting lists hold the fingerprints that share bytes at given
positions, the shared positional bytes of each pair that meets in a list are tallied,
pairs below the guaranteed minimum go, and the bit distance of the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.components import connected_components
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FINGERPRINT_BYTES = 8
# Posting lists beyond this length are dealt out in blocks; every pair of blocks still meets.
LIST_ROWS = 4096
VOTE_ROWS = 65536


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, VOTE_ROWS):
        bits = np.unpackbits(hashes[start:start + VOTE_ROWS].view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count).view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))],
                                         ["doc_id", "text_hash", "print"])


def text_hash(docs: DataFrame) -> Column:
    """Tells texts apart that share a doc_id."""
    return F.xxhash64(docs["text"].cast("string"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, print): the fingerprint of every row as a signed long."""
    return (docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"), text_hash(docs).alias("text_hash"))
            .mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words),
                        "doc_id long, text_hash long, print long"))


def index_masks(max_bits: int) -> list[int]:
    """Byte masks of the posting lists: any two fingerprints that agree in the
    guaranteed 8 - max_bits bytes agree under at least one of the masks.

    The guaranteed bytes fall into two halves of four positions, so one half holds
    at least half of them; the lists are all combinations of that many positions."""
    if not 0 <= max_bits < FINGERPRINT_BYTES:
        raise ValueError("the byte index guarantees a shared byte only for 0 to 7 differing bits")
    size = -(-(FINGERPRINT_BYTES - max_bits) // 2)
    halves = (range(0, 4), range(4, 8))
    return [sum(0xFF << 8 * p for p in positions) for half in halves for positions in combinations(half, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def star_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of the fingerprints of one posting list that are connected by links of
    at most ``max_bits`` bits, each as (first member, other members)."""
    rest = prints
    while len(rest) > 1:
        root, frontier, members, rest = rest[0], [rest[0]], [], rest[1:]
        while frontier and len(rest):
            differing = rest ^ frontier.pop()
            shared = (differing.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0).sum(1)
            linked = shared >= FINGERPRINT_BYTES - max_bits
            linked[linked] = np.bitwise_count(differing[linked]) <= max_bits
            if linked.any():
                found = rest[linked]
                members.append(found)
                frontier.extend(found)
                rest = rest[~linked]
        if members:
            yield root, np.concatenate(members)


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the posting lists of a partition sorted by list."""
    def links(lists: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
        ends = np.r_[starts[1:], len(lists)]
        roots, members = [], []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            for root, found in star_links(prints[start:end], max_bits):
                roots.append(np.full(len(found), root))
                members.append(found)
        pairs = [np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in (roots, members)]
        return pa.RecordBatch.from_arrays([pa.array(side) for side in pairs], ["a", "b"])

    lists, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        lists = np.concatenate([lists, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if len(lists):
            open_list = int(np.searchsorted(lists, lists[-1]))  # the last list may go on in the next batch
            yield links(lists[:open_list], prints[:open_list])
            lists, prints = lists[open_list:], prints[open_list:]
    if len(lists):
        yield links(lists, prints)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints of ``distinct`` (column ``print``)
    with at most ``max_bits`` differing bits, without listing every pair of a group."""
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bytes"))
                     for i, m in enumerate(index_masks(max_bits))])
    postings = distinct.select("print", F.explode(keys).alias("key")).select("print", "key.slot", "key.bytes")
    lengths = postings.groupBy("slot", "bytes").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / LIST_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = (postings.join(lengths, ["slot", "bytes"]).withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("slot", "bytes", F.least("own", "other"), F.greatest("own", "other")).alias("list"),
                     "print"))
    return (dealt.repartition("list").sortWithinPartitions("list", "print")
            .mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits),
    component_id, the smallest doc_id among all rows reachable over links of at most
    ``max_bits`` differing bits; then text_hash and root, a fingerprint that names the component.

    Equal fingerprints are collapsed before the search, so copies cost nothing more.
    A null or wordless text has fingerprint zero and links like any other.  A null
    doc_id keeps its row; it never becomes a component_id unless its group has no
    other.  Repeated rows are all returned.  Other columns of ``docs`` are ignored."""
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = staged(grouped.join(smallest, "root").select("print", "component_id", "root"), "components")
    return prints.join(labels, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "text_hash", "root")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row of the smallest
    doc_id stays, with all its columns.  Of rows with equal doc_id and text one stays."""
    key = F.struct("doc_id", "text_hash")     # a struct joins rows without a doc_id too
    kept = (near_duplicates(docs, shingle_words, max_bits).where("doc_id <=> component_id")
            .groupBy("root").agg(F.min(key).alias("key")).select("key"))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                      F.struct(docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs).alias("text_hash")).alias("key"))
    return row.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_text_table(spark, base, "documents"))
