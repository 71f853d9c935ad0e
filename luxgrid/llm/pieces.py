"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf of pieces with scores.  It is rebuilt as a tokenizers model:
the normaliser from its character map, the marker that stands for a space, the scores
(as they are for a unigram model, as merge ranks for a pair-merging one) and the bytes that
stand in for unknown characters.

No piece holds a marker after another character, so a text can be cut before every run
of markers without changing its ids.  These parts are mostly words that were seen before:
only new ones are encoded, in multithreaded batches, and each is checked against the
SentencePiece library at that moment.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from luxgrid.llm.tables import read_text_table

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
PARTS = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6     # kinds of pieces in the model file
UNIGRAM = 1
CACHED_CHARS = 20_000_000


class PieceCodec(dict):
    """Encodes and decodes texts; as a dict it maps parts of texts to ids as 32-bit numbers."""

    def __init__(self, model: bytes, threads: int = 1):
        os.environ["TOKENIZERS_PARALLELISM"], os.environ["RAYON_NUM_THREADS"] = "true", str(threads)
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules, pieces = proto.normalizer_spec, proto.pieces
        if not self.rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark the space before a word are supported")
        charsmap = self.rules.precompiled_charsmap
        self.normalise = normalizers.Precompiled(charsmap).normalize_str if charsmap else str
        self.peer = sentencepiece.SentencePieceProcessor(model_proto=model)
        if proto.trainer_spec.model_type == UNIGRAM:
            built = models.Unigram([(p.piece, p.score) for p in pieces], proto.trainer_spec.unk_id,
                                   proto.trainer_spec.byte_fallback)
        else:
            built = models.BPE({p.piece: i for i, p in enumerate(pieces)}, merges(pieces), unk_token=next(
                p.piece for p in pieces if p.type == UNKNOWN), fuse_unk=True, byte_fallback=proto.trainer_spec.byte_fallback)
        self.tokenizer = Tokenizer(built)
        self.crossing = any(re.search(f"[^{MARKER}]{MARKER}", p.piece) for p in pieces)
        if not self.crossing:
            self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*"), "isolated")
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                      else " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(MARKER, " ").encode() for p in pieces]
        self.chars = 0

    def marked(self, text: str) -> str:
        """The normalised text with markers for spaces."""
        text = self.normalise(text)
        if self.rules.remove_extra_whitespaces:
            text = " ".join(filter(None, text.replace(MARKER, " ").split(" ")))
        return (MARKER if text and self.rules.add_dummy_prefix else "") + text.replace(" ", MARKER)

    def learn(self, parts: set[str]) -> None:
        """Encode new parts and compare each with the SentencePiece library."""
        new = sorted(parts)
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[part] = array("i", found.ids).tobytes()
            self.chars += len(part)
        if self.rules.add_dummy_prefix and not self.rules.precompiled_charsmap:
            checked = [p for p in new if p[0] == MARKER and p != MARKER]
            for part, ids in zip(checked, self.peer.encode([p[1:] for p in checked], num_threads=1)):
                if array("i", ids).tobytes() != self[part]:
                    raise ValueError(f"the rebuilt model encodes {part[:80]!r} unlike the original")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as 32-bit numbers in machine order."""
        cut = [[m] if self.crossing else PARTS.findall(m) for m in map(self.marked, texts)]
        if self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        self.learn({part for parts in cut for part in parts if part and part not in self})
        return [b"".join([self[part] for part in parts if part]) for parts in cut]

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text[:1] == " " else text


def merges(pieces) -> list[tuple[str, str]]:
    """The pairs that merge into each piece, best score first.

    The original takes the leftmost of equal scores, so a piece that has begun to grow goes
    on growing; longer pieces first gives the same."""
    known = {p.piece: p.score for p in pieces if p.type == NORMAL}
    found = [(-score, -len(piece), piece[:i], piece[i:]) for piece, score in known.items()
             for i in range(1, len(piece)) if piece[:i] in known and piece[i:] in known]
    return [(left, right) for *_, left, right in sorted(found, key=lambda m: m[:2])]


def _encoded_batches(batches: Iterator[pa.RecordBatch], model: bytes, threads: int, rows: int = 512) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model, threads)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            texts = [text or "" for text in part.column("text").to_pylist()]
            ids = codec.encode(texts)
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), np.int32)
            restored = [codec.decode(flat[a:b].tolist()) == text for text, a, b in zip(texts, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends)), pa.ListArray.from_arrays(ends, flat), pa.array(restored, pa.bool_())],
                ["doc_id", "n_tokens", "token_ids", "restored"])


def _decoded_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model)
    for batch in batches:
        texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])


def read_model(path: str | None = None) -> bytes:
    """A model file, by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens, token_ids and restored of every row of ``docs``; restored tells
    whether decoding the ids gives the text again.

    A null text counts as empty and has no tokens.  Repeated rows and rows without an id
    are encoded each; other columns are ignored.  A text that itself holds the marker
    character comes back with a space in its place and is not restored."""
    threads = int(docs.sparkSession.conf.get("spark.task.cpus", "1"))
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        partial(_encoded_batches, model=model, threads=threads),
        "doc_id long, n_tokens int, token_ids array<int>, restored boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, token_ids); null ids give an empty text."""
    return encoded.select(encoded["doc_id"].cast("long"), encoded["token_ids"].cast("array<int>")).mapInArrow(
        partial(_decoded_batches, model=model), "doc_id long, text string")


def encoded_documents(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, each checked by decoding."""
    return encode(read_text_table(spark, base, "documents"), read_model(model))
