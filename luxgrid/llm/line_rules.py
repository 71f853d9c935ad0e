"""Line-first cleaning of documents.

Every line of a text is judged on its own: by its punctuation, by signs of a navigation
bar and by boilerplate wording.  Lines that fail are removed, and a document that loses
too much of its text with them is rejected.  Documents that are too short or repeat
themselves are rejected outright.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.tables import read_text_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The marks that end a sentence in any script, among them the danda and the Arabic question mark.
SENTENCE_MARKS = "".join(regex.findall(r"\p{Sentence_Terminal}", "".join(map(chr, range(0x20000)))))
OTHER_MARKS = "".join(c for c in SENTENCE_MARKS if c not in ".!?")
SENTENCE_ENDS = tuple(SENTENCE_MARKS + "…:;\"'”’»)]」』")
SENTENCE_INSIDE = re.compile(rf"[.!?…]\s|[{OTHER_MARKS}]")   # prose whose last sentence is cut is still prose
UNMARKED_SCRIPT = re.compile("[\u0e01-\u0fbc]")     # Thai, Lao and Tibetan set no such marks
# Marks in runs, such as "!!" or "$$$": prose has few words that end in one.
MARK_RUN = re.compile(r"[!?#*$%&~^=_]{2,}(?=\s|$)")
MAX_MARKED_SHARE = 0.3
# A navigation bar is made of short entries between separators.
SEPARATOR = re.compile(r"(?:^|\s)[|»›>•·/]+(?=\s|$)")
MAX_SEPARATOR_SHARE = 0.15
BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|terms of (?:use|service)|cookie|enable javascript|copyright ©|"
    r"©\s*\d{4}|click here|sign (?:in|up)\b|log ?in\b|subscribe|skip to (?:main )?content|lorem ipsum", re.IGNORECASE)
BOILERPLATE_WORDS = 25   # wording of this kind in a longer line is part of a text


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    lost_share: float
    kept: bool


def line_fails(line: str) -> bool:
    """Whether a line with words breaks a punctuation, navigation or boilerplate rule."""
    line = line.strip()
    words = line.count(" ") + 1
    if not (line.endswith(SENTENCE_ENDS) or SENTENCE_INSIDE.search(line) or UNMARKED_SCRIPT.search(line)):
        return True
    if len(MARK_RUN.findall(line)) > MAX_MARKED_SHARE * words:
        return True
    if len(SEPARATOR.findall(line)) > MAX_SEPARATOR_SHARE * words:
        return True
    return words <= BOILERPLATE_WORDS and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    uses = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if uses[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def clean(text: str | None) -> tuple[Measures, str]:
    """Measures of a whole text, and the text without the lines that fail."""
    text = text or ""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    seen: set[str] = set()
    repeated = lost = 0
    left = []
    for line in text.split("\n"):
        if not line.strip(WHITE_SPACE):
            left.append(line)
            continue
        repeated += line in seen
        seen.add(line)
        if line_fails(line):
            lost += len(line)
        else:
            left.append(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    share = lost / max(1, len(text))
    return Measures(len(words), word_chars, sum(map(text.count, SYMBOLS)), repeated, repeats, failed, share,
                    not failed and share <= MAX_LOST_SHARE), "\n".join(left)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [clean(text.as_py())[0] for text in batch.column(1)]
        columns = list(zip(*rows)) or [[] for _ in Measures._fields]
        types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], ["doc_id", *Measures._fields])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every row of ``docs``: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, lost_share and kept.

    A null text counts as empty; an empty text has no words and is not kept.  Other
    columns are ignored, repeated rows are measured each."""
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        _measure_batches, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, lost_share double, kept boolean")


def _clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cleaned = [clean(text.as_py()) for text in batch.column("text")]
        keep = pa.array([measures.kept for measures, _ in cleaned], pa.bool_())
        texts = pa.array([text for _, text in cleaned], batch.schema.field("text").type)
        columns = [texts if name == "text" else
                   pc.utf8_length(texts).cast(pa.int64()) if name == "n_chars" else batch.column(name)
                   for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(keep)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, without the lines that fail; n_chars, where
    there is such a column, is the new length.  All other columns pass through."""
    fixed = [F.col(f"`{c}`").cast({"text": "string", "n_chars": "long"}[c]).alias(c)
             if c in ("text", "n_chars") else F.col(f"`{c}`") for c in docs.columns]
    docs = docs.select(*fixed)
    return docs.mapInArrow(_clean_batches, docs.schema)


def line_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure(read_text_table(spark, base, "documents"))
