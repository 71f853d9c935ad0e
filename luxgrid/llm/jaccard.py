"""Documents whose sets of word shingles are nearly equal, without a missed pair.

Two sets can only reach the threshold if they share one of their rarest shingles, so sets
that do, and whose sizes and bit patterns allow it, are gathered into neighbourhoods.  Large
sets are first divided by hash: if two sets reach the threshold, so do their shares in at
least one class, and a pattern of fixed length tells small shares apart.
Within one, a T-occurrence search over inverted lists finds the linked sets: a set's short
lists are merged by a heap, its long lists only probed for the few candidates that this
leaves (DivideSkip), and those with the required overlap are kept.

Equal sets are one set throughout, so copies cost nothing more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from luxgrid.llm.components import connected_components
from luxgrid.llm.simhash import text_hash
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table

SHINGLE_WORDS = 3
MIN_PERCENT = 90        # 100 * intersection >= MIN_PERCENT * union

FREQUENT_SHARE = 1 / 1000   # shingles in more documents than this are looked at last
PATTERN_BITS = 256
SHARE_SHINGLES = 512        # larger sets are divided into shares of at most about this size
LIST_ROWS = 4096            # longer lists of sets that share a rare shingle are dealt out in blocks
BLOCK_SHINGLES = 2_000_000  # shingles of a neighbourhood that are searched at once
PROBE_COST = 0.01           # weight of binary searches against heap steps
PROBES_AT_ONCE = 1 << 20
CHUNK_BYTES = 1 << 20

SEPARATORS = b" \t\n\v\f\r"
IS_WORD = ~np.isin(np.arange(256), list(SEPARATORS))
LETTERS = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64)
LETTERS[65:91] = LETTERS[97:123]        # A-Z count as a-z
BASE = 0x9E3779B97F4A7C15
WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of every word, from running sums over stretches of the text."""
    found, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_BYTES, "right")))
        letters = LETTERS[data[starts[i]:ends[j - 1]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * _powers(BASE, len(letters)))])
        begin, end = starts[i:j] - starts[i], ends[i:j] - starts[i]
        found[i:j] = (sums[end] - sums[begin]) * _powers(pow(BASE, -1, 1 << 64), len(letters))[begin]
        i = j
    return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles; a text of fewer words has
    its whole sequence as one, a text without words none."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[data].astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    words = _word_hashes(data, starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, np.concatenate([[0], text_ends]))
    whole = words[:max(0, len(words) - size + 1)] * WEIGHTS[0]
    for i in range(1, size):
        whole = whole + words[i:i + len(whole)] * WEIGHTS[i]
    whole = _mixed(whole)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(whole[a:b - size + 1]))
        else:       # the number of words keeps short sequences apart from shingles
            found.append(_mixed((words[a:b] * WEIGHTS[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))[:b - a])
    return found


def _sets(batch: pa.RecordBatch, column: int, size: int) -> Iterator[np.ndarray]:
    """The shingle sets of a batch's texts, a stretch of texts at a time."""
    held, room = [], 0
    for text in batch.column(column).cast(pa.binary()):
        held.append(text.as_py() or b"")
        room += len(held[-1])
        if room >= CHUNK_BYTES:
            yield from shingle_sets(held, size)
            held, room = [], 0
    if held:
        yield from shingle_sets(held, size)


def least_overlap(size: int | np.ndarray, percent: int):
    """The overlap that a set of ``size`` shingles needs with any set it links to."""
    return -(-percent * size // 100)


def pair_overlap(a, b, percent: int):
    """The overlap that sets of ``a`` and ``b`` shingles need."""
    return -(-percent * (a + b) // (100 + percent))


def _frequent_batches(batches: Iterator[pa.RecordBatch], size: int, share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            shingles, counts = np.unique(np.concatenate(list(_sets(batch, 0, size))), return_counts=True)
            often = counts >= max(3, share * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])


def frequent_shingles(docs: DataFrame, size: int = SHINGLE_WORDS, share: float = FREQUENT_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that about a ``share`` of all documents hold, sorted, and in how many.

    There are at most 1 / share times as many as a document has shingles on average, however
    many documents there are.  They only set the order in which shingles are looked at."""
    found = docs.select(docs["text"].cast("string")).mapInArrow(
        partial(_frequent_batches, size=size, share=share), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = found.where(F.col("n") >= max(3, share * docs.count())).toArrow()
    shingles = table.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table.column("n").to_numpy()[order]


def rarest(shingles: np.ndarray, count: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first ``count`` shingles of a set in an order that is the same for all sets: those
    that are not frequent by hash, then the frequent ones by number of documents."""
    known, counts = frequent
    if not len(known):
        return shingles[:count]
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    often = known[at] == shingles
    rare = shingles[~often][:count]
    if len(rare) == count:
        return rare
    rest, weight = shingles[often], counts[at[often]]
    return np.concatenate([rare, rest[np.argsort(weight, kind="stable")][:count - len(rare)]])


def _classes(size: int) -> int:
    """Into how many classes a set of ``size`` shingles is divided: a power of two."""
    return 1 << (-(-size // SHARE_SHINGLES) - 1).bit_length()


def shares(shingles: np.ndarray, percent: int, frequent) -> Iterator[dict]:
    """The parts of a set by which it is compared: class (the number of classes plus its own),
    n (shingles), pattern (the parity of their number in each of PATTERN_BITS slots) and rare.

    A set that may link to smaller ones with fewer classes is divided both ways."""
    size = len(shingles)
    for classes in sorted({_classes(size), _classes(least_overlap(size, percent))}) if size else ():
        own = ((shingles >> np.uint64(40)) % classes).astype(np.int64)
        for i in range(classes):
            part = shingles[own == i] if classes > 1 else shingles
            if n := len(part):
                parity = np.bincount((part % PATTERN_BITS).astype(np.int64), minlength=PATTERN_BITS) & 1
                yield {"class": classes + i, "n": n, "pattern": np.packbits(parity.astype(np.uint8)).tobytes(),
                       "rare": rarest(part, n - least_overlap(n, percent) + 1, frequent).view(np.int64)}


def _row_batches(batches: Iterator[pa.RecordBatch], size: int, percent: int, frequent) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("class", pa.int32()), ("n", pa.int32()), ("pattern", pa.binary()), ("rare", pa.list_(pa.int64()))]))
    for batch in batches:
        rows = [(xxhash.xxh64_intdigest(s.tobytes()) if len(s) else None, len(s), list(shares(s, percent, frequent)))
                for s in _sets(batch, 1, size)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array([r[0] for r in rows], pa.uint64()).view(pa.int64()),
             pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], kind)],
            ["doc_id", "text_hash", "set_id", "n", "shares"])


def _star(size: int, linked) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of 0 .. size - 1 that are connected, each as (first member, other members);
    ``linked(i, rest)`` gives those of ``rest`` that i is linked with."""
    rest = np.arange(size)
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        frontier, members = [root], []
        while frontier and len(rest):
            found = linked(frontier.pop(), rest)
            if len(found):
                members.append(found)
                frontier.extend(found.tolist())
                rest = np.setdiff1d(rest, found, assume_unique=True)
        if members:
            yield root, np.concatenate(members)


def _links(ids: np.ndarray, stars: Iterator[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    pairs = [(np.full(len(found), ids[root]), ids[found]) for root, found in stars]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *side])) for side in (zip(*pairs) if pairs else ((), ()))], ["a", "b"])


def _possible(sizes: np.ndarray, patterns: np.ndarray, a, b, percent: int) -> np.ndarray:
    """Whether sizes and patterns allow a link between the sets ``a`` and ``b``: bits in which
    the patterns differ are shingles that only one of the two sets has."""
    both, need = sizes[a] + sizes[b], pair_overlap(sizes[a], sizes[b], percent)
    differing = np.bitwise_count(patterns[a] ^ patterns[b]).sum(1)
    return (np.minimum(sizes[a], sizes[b]) >= need) & (differing <= both - 2 * need)


def _neighbour_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Possible links within each list of a partition that is sorted by list."""
    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        lists, ids, sizes = (rows.column(i).to_numpy().astype(np.int64) for i in range(3))
        patterns = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint64).reshape(len(ids), -1)
        starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
        lengths = np.diff(np.r_[starts, len(lists)])
        pairs = starts[lengths == 2]        # most lists that are shared at all
        pairs = pairs[_possible(sizes, patterns, pairs, pairs + 1, percent)]
        found = np.unique(np.stack([ids[pairs], ids[pairs + 1]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
        for start, length in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist()):
            yield _links(ids[start:start + length], _star(length, lambda i, rest: rest[
                _possible(sizes, patterns, start + i, start + rest, percent)]))

    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            lists = held.column(0).to_numpy()
            open_list = int(np.searchsorted(lists, lists[-1]))      # the last list may go on in the next batch
            if open_list:
                yield from links(held.slice(0, open_list))
                held = held.slice(open_list)
    if held is not None:
        yield from links(held)


def neighbourhoods(distinct: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """(node, root): sets that may link to others, by the neighbourhood they are searched in."""
    shares = distinct.select("set_id", F.inline("shares"))
    postings = shares.select("class", "set_id", "n", "pattern", F.explode("rare").alias("shingle")) \
        .select(F.xxhash64("class", "shingle").alias("shingle"), "set_id", "n", "pattern")
    # most shingles stand in one set only; the window finds the others in the one shuffle that all postings take
    shared = postings.withColumn("rows", F.count("*").over(Window.partitionBy("shingle"))).where("rows > 1")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (shared.withColumn("blocks", F.ceil(F.col("rows") / LIST_ROWS).cast("int")).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("list"),
                     "set_id", "n", "pattern"))
    links = (dealt.repartition("list").sortWithinPartitions("list")
             .mapInArrow(partial(_neighbour_batches, percent=percent), "a long, b long"))
    return connected_components(staged(links.distinct(), "possible-links"))


class InvertedLists:
    """The sets of one neighbourhood by shingle, for T-occurrence search."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.starts, lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.ends = self.starts + lengths
        # list and member as one number: all lists end to end are sorted by it
        self.places = np.repeat(np.arange(len(lengths)), lengths) * len(sets) + self.members

    def linked(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Those of ``rest`` (sorted) whose sets overlap enough with set ``i``."""
        lists = np.searchsorted(self.shingles, self.sets[i])
        lengths = self.ends[lists] - self.starts[lists]
        order = np.argsort(lengths, kind="stable")
        need = least_overlap(len(lists), self.percent)
        skipped = min(need - 1, int(need / (PROBE_COST * math.log2(lengths[order[-1]] + 1) + 1)))
        short, long = lists[order[:len(lists) - skipped]], lists[order[len(lists) - skipped:]]
        short = short[self.ends[short] - self.starts[short] > 1]        # the others hold set i alone
        merged = merge(*[self.members[a:b].tolist() for a, b in zip(self.starts[short].tolist(), self.ends[short].tolist())])
        often = [(member, n) for member, same in groupby(merged) if (n := sum(1 for _ in same)) >= need - skipped]
        candidates, overlap = np.array(often, np.int64).reshape(-1, 2).T
        open_ones = np.isin(candidates, rest, assume_unique=True)
        candidates, overlap = candidates[open_ones], overlap[open_ones] + self._probe(long, candidates[open_ones])
        return candidates[overlap >= pair_overlap(len(lists), self.sizes[candidates], self.percent)]

    def _probe(self, lists: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """In how many of ``lists`` a binary search finds each candidate."""
        found = np.zeros(len(candidates), np.int64)
        step = max(1, PROBES_AT_ONCE // max(1, len(lists)))
        for start in range(0, len(candidates) if len(lists) else 0, step):
            wanted = lists[:, None] * len(self.sets) + candidates[start:start + step]
            at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            found[start:start + step] = (self.places[at] == wanted).sum(0)
        return found


def _search_batches(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each neighbourhood of a partition that is sorted by neighbourhood."""
    rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _sets(batch, 2, size)))
    for _, group in groupby(rows, lambda row: row[0]):
        found = {set_id: shingles for _, set_id, shingles in group}
        if len(found) > 1:
            yield _links(np.array(list(found), np.int64), _star(len(found), InvertedLists(list(found.values()), percent).linked))


def set_links(docs: DataFrame, distinct: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect all sets of the same neighbourhood that reach the threshold."""
    members = distinct.join(places.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "n", "key", "root")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = staged(members.join(blocks, "root").select("set_id", "key", "root", "blocks"), "neighbourhoods")
    key = F.struct(docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs).alias("text_hash"))
    texts = docs.select(key.alias("key"), docs["text"].cast("string").alias("text")).join(wanted.hint("shuffle_hash"), "key")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "set_id", "text"))
    return (dealt.repartition("list").sortWithinPartitions("list")
            .mapInArrow(partial(_search_batches, size=size, percent=percent), "a long, b long"))


def jaccard_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links between documents
    whose sets of distinct shingles have 100 * intersection >= percent * union.  A text of
    fewer words than a shingle has its whole sequence as its only one; a null or wordless
    text has none and is linked with nothing.  A row without a doc_id keeps its row and
    names a component only if that has no other id.  Repeated rows are all returned; other
    columns are ignored.  An empty table gives an empty table."""
    frequent = frequent_shingles(docs, shingle_words)
    rows = staged(docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"), text_hash(docs).alias("text_hash"))
                  .mapInArrow(partial(_row_batches, size=shingle_words, percent=percent, frequent=frequent),
                              "doc_id long, text_hash long, set_id long, n long, "
                              "shares array<struct<class:int,n:int,pattern:binary,rare:array<long>>>"), "shingle-sets")
    distinct = staged(rows.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("key"),
        *[F.first(c).alias(c) for c in ("n", "shares")]), "distinct-sets")
    links = set_links(docs, distinct, neighbourhoods(distinct, percent), shingle_words, percent)
    roots = connected_components(staged(links, "set-links")).withColumnRenamed("node", "set_id")
    grouped = distinct.select("set_id", "first_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = staged(grouped.join(smallest, "root").select("set_id", "component_id"), "components")
    return rows.join(labels, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_equal_documents(spark: SparkSession, base: str) -> DataFrame:
    """Component of every document over links of nearly equal shingle sets."""
    return jaccard_groups(read_text_table(spark, base, "documents"))
