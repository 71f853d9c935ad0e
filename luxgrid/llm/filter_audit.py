"""What each of five filters removes, in every order in which they may run.

A document's outcome is one of 2^5 cells: it passes or fails each filter.  Counts per part
of the corpus are all that the audit needs, so each part is a 2x2x2x2x2 tensor.  A step of
an order asks for those that passed the filters before it and fail its own: a contraction
that selects pass, fail or all along each axis.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.tables import read_text_table

FILTERS = "ABCDE"       # short, repetitive, shouting, marked up, copied
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
MARKUP = re.compile(r"[#$%&*|]")
NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)

COUNTS = ("n", "good", "toxic")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
PARTS_AT_ONCE = 256
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_rules(text: str) -> int:
    """The rules A to D that a text fails, as bits 0 to 3."""
    raw = text.encode()
    words = raw.split()
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * len(raw.translate(None, NOT_CAPITAL)) > MAX_CAPITAL_PERCENT * len(text)) << 2
            | (MARKUP.search(text) is not None) << 3)


def _rule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([failed_rules(t) for t in texts], pa.int32()),
             pa.array([sha256(t.encode()).digest() for t in texts], pa.binary())],
            ["doc_id", "part", "rules", "digest"])


def outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cell, n, good, toxic): documents of each part by the filters they fail, as bits.

    Rows are added up per text and part before texts meet, so a text with very many copies
    is one row for each part that holds it."""
    rules = docs.select(docs["doc_id"].cast("long"), F.coalesce(docs["source"].cast("string"), F.lit("")).alias("part"),
                        docs["text"].cast("string")).mapInArrow(
        _rule_batches, "doc_id long, part string, rules int, digest binary")
    marks = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(
        *[F.max((labels[c] == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    known = rules.join(marks, "doc_id", "left")
    numbered = F.coalesce("doc_id", F.lit(2 ** 63 - 1))     # a row without an id comes after all others
    rows = known.groupBy("digest", "part", "rules", numbered.alias("doc_id")).agg(
        F.count("*").alias("n"), F.sum(F.coalesce("quality", F.lit(0))).alias("good"),
        F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    texts = rows.groupBy("digest", "part", "rules").agg(
        F.min("doc_id").alias("first"), F.min_by(F.struct(*COUNTS), "doc_id").alias("own"),
        F.struct(*[F.sum(c).alias(c) for c in COUNTS]).alias("all"))
    first = texts.groupBy("digest").agg(F.min("first").alias("text_first"))
    originals = F.when(F.col("first") == F.col("text_first"), F.col("own"))
    split = texts.join(first, "digest").select("part", F.inline(F.array(
        F.struct(F.col("rules").alias("cell"), *[F.coalesce(originals[c], F.lit(0)).alias(c) for c in COUNTS]),
        F.struct((F.col("rules") + 16).alias("cell"),
                 *[(F.col("all")[c] - F.coalesce(originals[c], F.lit(0))).alias(c) for c in COUNTS]))))
    return split.where("n > 0").groupBy("part", "cell").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit_tensor(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Every count of the audit for ``counts`` (parts, 3, 2, 2, 2, 2, 2), whose axes from the
    third on are the filters and hold 0 for pass and 1 for fail; results are (parts, orders, steps)."""
    size = len(FILTERS)
    orders = list(permutations(range(size)))

    def contracted(select) -> np.ndarray:
        """``select(order, step, axis)`` names what a step takes along an axis."""
        picks = [np.array([[select(order, step, axis) for step in range(size)] for order in orders], np.int64)
                 for axis in range(size)]
        return np.einsum("pmabcde,osa,osb,osc,osd,ose->mpos", counts, *picks, optimize=True)

    removed = contracted(lambda order, step, axis: FAIL if axis == order[step] else PASS if axis in order[:step] else ALL)
    kept = contracted(lambda order, step, axis: PASS if axis in order[:step + 1] else ALL)
    failing = contracted(lambda order, step, axis: FAIL if axis == order[step] else ALL)
    unique = contracted(lambda order, step, axis: FAIL if axis == order[step] else PASS)
    which = np.array(orders)
    by_filter = np.stack([(removed[0] * (which == axis)).sum((1, 2)) for axis in range(size)], 1)
    return {"kept": kept[0], "removed": removed[0], "redundant": failing[0] - removed[0], "unique_fails": unique[0],
            "good_lost": removed[1], "toxic_lost": removed[2], "shapley": by_filter[:, which]}


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["".join(FILTERS[i] for i in order) for order in permutations(range(len(FILTERS)))]
    for batch in batches:
        for start in range(0, batch.num_rows, PARTS_AT_ONCE):
            parts, cells = (column.to_pylist() for column in batch.slice(start, PARTS_AT_ONCE).columns)
            flat = np.zeros((len(parts), len(COUNTS), 2 ** len(FILTERS)), np.int64)
            for i, row in enumerate(cells):
                for cell in row:
                    flat[i, :, cell["cell"]] = [cell[c] for c in COUNTS]
            # bit 0 is the last axis of the reshaped tensor, so the axes are turned round
            tensor = flat.reshape(-1, len(COUNTS), *[2] * len(FILTERS)).transpose(0, 1, *range(len(FILTERS) + 1, 1, -1))
            found = audit_tensor(tensor)
            steps = len(FILTERS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(parts, object), len(names) * steps), pa.string()),
                 pa.array(np.tile(np.repeat(names, steps), len(parts)), pa.string()),
                 pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(parts) * len(names))),
                 *[pa.array(np.ascontiguousarray(column).ravel()) for column in found.values()]],
                ["part", "filter_order", "step", *found])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (``source``), order of the five filters and step of that order:

    kept (after this step), removed (by it), redundant (failing its filter, but removed
    before), unique_fails (failing its filter only), good_lost and toxic_lost (removed rows
    labelled so), and shapley (what its filter removes, summed over all orders).

    The filters fail a text that has under MIN_WORDS words (A), repeats its words (B), has
    many capitals (C) or markup signs (D), or equals the text of a smaller doc_id anywhere
    in the table (E).  A null text or source counts as empty.  Repeated rows count each and
    don't copy one another; rows without a doc_id come last.  Labels without a document are
    ignored, repeated ones count once.  An empty table gives an empty table."""
    cells = F.array_sort(F.collect_list(F.struct("cell", *COUNTS))).alias("cells")     # at most 32 a part
    return outcomes(docs, labels).groupBy("part").agg(cells).mapInArrow(_audit_batches, AUDIT)


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The filter audit of all documents by source."""
    return filter_interactions(read_text_table(spark, base, "documents"), read_text_table(spark, base, "labels"))
