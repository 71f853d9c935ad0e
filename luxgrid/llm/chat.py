"""Chat conversations as training windows of limited length, with a loss mask.

Every turn is written between markers; marker strings inside a text are escaped and can
be restored.  Running sums of the turns' token counts cut a conversation, always between
turns, into windows that keep to a budget.  Each window opens with the system turn and a
few of the last turns before it, so that the model sees what an answer refers to; these
repeated turns are masked, and every answer is a target exactly once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxgrid.llm.pieces import PieceCodec
from luxgrid.llm.staging import staged
from luxgrid.operators.ranking import prefix_before

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
HISTORY_TURNS = 8
SECTION_TURNS = 512     # turns per section; sections of one conversation are formatted apart

TURN_END = "</turn>\n"
# A backslash goes before backslashes and into marker strings: "</turn" becomes "<\\/turn".
CONTROL = re.compile(r"\\|(?<=<)/?(?=turn)|(?<=>)\n")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\>]|\\.|>(?!\n))*)>\n(.*?)</turn>\n", re.DOTALL)
WINDOWS = ("conv_id long, section long, window int, text string, fresh_at int, "
           "targets array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    """``text`` without marker strings; ``unescape`` restores it."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The turn between its markers, and where its text begins."""
    head = f"<turn {escape(role)}>\n"
    return head + escape(text) + TURN_END, len(head)


def spans(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """Ranges of turns that hold at most ``room`` tokens; a longer turn has a range of its own."""
    sums, found, start = [0, *accumulate(sizes)], [], 0
    while start < len(sizes):
        end = max(start + 1, bisect_right(sums, sums[start] + room) - 1)
        found.append((start, end))
        start = end
    return found


def window(opening: list[tuple[str, str]], fresh: list[tuple[str, str]]) -> tuple[str, int, list[dict]]:
    """The text of a window, where its own turns begin, and the spans of its targets."""
    parts, at, fresh_at, targets = [], 0, 0, []
    for i, (role, text) in enumerate([*opening, *fresh]):
        written, begin = format_turn(role, text)
        if i == len(opening):
            fresh_at = at
        if i >= len(opening) and role == "assistant":
            targets.append({"start": at + begin, "end": at + len(written) - len(TURN_END)})
        parts.append(written)
        at += len(written)
    return "".join(parts), fresh_at, targets


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _window_batches(batches: Iterator[pa.RecordBatch], model: bytes, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    """Windows of a partition that is sorted by conversation, section and turn.  A section
    is read in runs of at most SECTION_TURNS rows, whatever its size."""
    codec, schema = PieceCodec(model), pa.schema([
        ("conv_id", pa.int64()), ("section", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
        ("fresh_at", pa.int32()), ("targets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def sizes(turns: list[tuple[str, str]]) -> list[int]:
        return [len(ids) // 4 for ids in codec.encode([format_turn(*turn)[0] for turn in turns])]

    def runs(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        run = []
        for row in rows:
            run.append(row)
            if len(run) == SECTION_TURNS:
                yield run
                run = []
        if run:
            yield run

    out = []
    for (conv_id, section), rows in groupby(_rows(batches), itemgetter(0, 1)):
        system, before, number = [], [], 0
        for run in runs(rows):
            lead = [(role, text) for *_, place, role, text in run if place == 0]
            before = (before + [(role, text) for *_, place, role, text in run if place == 1])[-HISTORY_TURNS:]
            turns = [(role, text) for *_, place, role, text in run if place == 2]
            system = system or lead
            if not turns:
                continue
            opens = not (system or before or number) and turns[0][0] == "system"
            counts, kept = sizes(turns), sizes(system or turns[:1] * opens)
            seen, seen_counts = before + turns, sizes(before) + counts
            for start, end in spans(counts, max(1, budget - sum(kept) - history)):
                first = start + len(before)     # in ``seen``
                back, room = first, history
                while back > 0 and seen_counts[back - 1] <= room and seen[back - 1][0] != "system":
                    back -= 1
                    room -= seen_counts[back]
                text, fresh_at, targets = window(system + seen[back:first], turns[start:end])
                out.append((conv_id, section, number, text, fresh_at, targets))
                number += 1
                if opens:
                    system, opens = turns[:1], False
            before = seen[-HISTORY_TURNS:]
            if len(out) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _placed(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and at, the turn's position in its conversation, from 0.

    Positions are added up over ranges of turn numbers, so no task sorts a long conversation."""
    turn = F.col("turn")
    rows = turns.select(
        turns["conv_id"].cast("long"), turns["turn"].cast("long"), F.coalesce(turns["role"].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns["text"].cast("string"), F.lit("")).alias("text"), F.lit(1).alias("one"))
    number = F.coalesce(turn, F.lit(-1 << 63))
    keyed = rows.withColumns({"conv": F.struct("conv_id"), "far": F.shiftright(number, 18), "near": F.shiftright(number, 9),
                              "order": F.struct("turn", "role", "text")})
    return staged(prefix_before(keyed, ["conv"], ["far", "near", "order"], {"at": "one"})
                  .select("conv_id", "turn", "role", "text", "at"), "turns")


def format_conversations(turns: DataFrame, model: bytes, budget: int = WINDOW_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of every conversation of ``turns`` (conv_id, turn, role, text): conv_id,
    section and window (their order), text, fresh_at (where the turns begin that no earlier
    window holds) and targets (spans of the answers to learn), in code points.

    ``model`` is a SentencePiece model that counts the tokens.  Long conversations are
    spread over tasks by sections of SECTION_TURNS turns; the system turn and the turns before
    a section travel with it, whatever gaps the turn numbers have.  A turn beyond the budget has a window of its own and stays whole.
    Null texts and roles count as empty.  Turns of equal number are ordered by role and text,
    turns without a number come first, repeated rows are written each, and rows without a
    conv_id form one conversation.  Other columns are ignored."""
    rows = _placed(turns).withColumns({"section": F.floor(F.col("at") / SECTION_TURNS), "place": F.lit(2)})
    columns = ["conv_id", "section", "place", "role", "text", "turn"]
    later = rows.where("section > 0").select("conv_id", "section").distinct()
    first = (rows.where("section = 0 and role = 'system'").groupBy("conv_id")
             .agg(F.min_by(F.struct("role", "text", "turn"), F.struct("turn", "role", "text")).alias("s")))
    systems = (later.join(first, later["conv_id"].eqNullSafe(first["conv_id"]))
               .select(later["conv_id"], "section", F.lit(0).alias("place"), "s.role", "s.text", "s.turn"))
    carried = (rows.where(F.col("at") % SECTION_TURNS >= SECTION_TURNS - HISTORY_TURNS)
               .withColumns({"section": F.col("section") + 1, "place": F.lit(1)}))
    rows, carried = rows.select(columns), carried.select(columns)
    return (rows.union(carried).union(systems).repartition("conv_id", "section")
            .sortWithinPartitions("conv_id", "section", "place", "turn", "role", "text")
            .select("conv_id", "section", "place", "role", "text")
            .mapInArrow(partial(_window_batches, model=model, budget=budget, history=history), WINDOWS))


def read_turns(text: str, fresh_at: int) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that a window adds to the earlier ones."""
    for turn in TURN.finditer(text, fresh_at):
        yield unescape(turn[1]), unescape(turn[2])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digests() -> Iterator[tuple]:
        for conv_id, windows in groupby(_rows(batches), itemgetter(0)):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, text, fresh_at, targets in windows:
                chars += len(text)
                for role, said in read_turns(text, fresh_at):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for target in targets:
                    said = unescape(text[target["start"]:target["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    out = []
    for row in digests():
        out.append(row)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def window_digests(windows: DataFrame) -> DataFrame:
    """What ``windows`` say when read back, per conversation: conv_id, n_turns, turns_sha256 (of
    role and text of every turn, each followed by a line end), loss_chars and loss_sha256 (of all
    text to learn) and formatted_chars.  Windows are read one after the other, never gathered."""
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "section", "window")
            .select("conv_id", "text", "fresh_at", "targets").mapInArrow(
                _digest_batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long"))
