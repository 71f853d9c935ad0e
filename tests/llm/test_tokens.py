"""Token ids, chat windows and training shards: exact round trips."""

import glob
import random
import tempfile

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from luxgrid.llm import chat, training_order
from luxgrid.llm.pieces import PieceCodec, decode, encode, read_model

ODD = [" " * n + "x" + " " * n + "\n" for n in range(40)] + ["<s> </s> <0x41>", "\x00é漢😀\t\r\n", "a  b   c"]
TURNS = "conv_id long, turn long, role string, text string, section int, place string"


def ids(raw):
    return np.frombuffer(raw, np.int32).tolist()


def test_ids_equal_the_original_library(texts):
    model = read_model()
    peer, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    rows = [t for t in texts if t is not None] + ODD
    assert [ids(raw) for raw in codec.encode(rows)] == peer.encode(rows)


def test_unigram_model():
    """A small hand-made unigram model with scores and byte pieces."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    words = [("▁", -3), ("▁ab", -1.5), ("a", -2), ("b", -2.5), ("ab", -4), ("▁a", -2.2), ("ba", -1)]
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{i:02X}>", 0, 6) for i in range(256)),
                               *((w, s, 1) for w, s in words)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model, pick = proto.SerializeToString(), random.Random(3)
    peer, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    rows = ["".join(pick.choices("ab é", k=pick.randint(0, 20))) for _ in range(300)]
    assert [ids(raw) for raw in codec.encode(rows)] == peer.encode(rows)


def test_encode_and_decode(docs, texts):
    model, rows = read_model(), [*texts, *ODD]
    encoded = encode(docs(rows), model).cache()
    back = [r.text for r in decode(encoded, model).orderBy("doc_id").collect()]
    assert back == [(t or "").replace("▁", " ") for t in rows]
    assert [r.restored for r in encoded.orderBy("doc_id").collect()] == ["▁" not in (t or "") for t in rows]
    assert encode(docs([]), model).count() == 0


def made_up_turns():
    pick = random.Random(9)
    bits = ["\\", "</turn>\n", "<turn user>\n", ">\n", "word ", "<", "/", "\n"]
    rows = [(c, t, ("system", "user", "assistant")[t and 1 + t % 2], "".join(pick.choices(bits, k=pick.randint(0, 90))), 1, "p")
            for c in range(4) for t in range(pick.randint(1, 60))]
    rows += [(9, t, ("user", "assistant")[t % 2], f"turn {t}", 1, "p") for t in range(1200)]
    return rows + [(8, 0, None, None, 1, "p"), (8, 1, "assistant", None, 1, "p"), (8, 1, "assistant", None, 1, "p"),
                   (None, None, "user", "hi", 1, "p")]


def test_chat_windows(spark):
    rows = made_up_turns()
    windows = chat.format_conversations(spark.createDataFrame(rows, TURNS), read_model(), 300, 40)
    found, codec = {}, PieceCodec(read_model())
    for w in windows.orderBy("conv_id", "section", "window").collect():
        turns, loss = found.setdefault(w.conv_id, ([], []))
        own = list(chat.read_turns(w.text, w.fresh_at))
        turns += own
        loss += [chat.unescape(w.text[t.start:t.end]) for t in w.targets]
        assert len(own) == 1 or len(ids(codec.encode([w.text])[0])) <= 300
        assert all(t.start >= w.fresh_at for t in w.targets)
        if w.conv_id in range(4) and w.window:
            assert next(chat.read_turns(w.text, 0))[0] == "system" and w.fresh_at > 0
    for conv_id, (turns, loss) in found.items():
        want = [(role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id]
        assert turns == want and loss == [text for role, text in want if role == "assistant"]
    assert len(found) == 7
    assert chat.window_digests(windows).count() == 7
    assert chat.window_digests(chat.format_conversations(spark.createDataFrame([], TURNS), read_model())).count() == 0


@pytest.mark.parametrize("step", [1, 1000, 10 ** 9])
def test_history_does_not_depend_on_turn_numbers(spark, step):
    rows = [(c, t * step, ("user", "assistant")[t % 2], f"turn {t}", 1, "p") for c in (1, None) for t in range(1100)]
    windows = chat.format_conversations(spark.createDataFrame(rows, TURNS), read_model(), 300, 40)
    found = windows.where("conv_id = 1").orderBy("section", "window").collect()
    assert len(found) < 110 and all(w.fresh_at > 0 for w in found[1:])
    assert [said for w in found for _, said in chat.read_turns(w.text, w.fresh_at)] == [f"turn {t}" for t in range(1100)]
    assert windows.where("conv_id is null").count() == len(found)


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_permutation(size):
    places = training_order.permuted(np.arange(size), size, 77)
    assert sorted(places.tolist()) == list(range(size))
    assert size < 5 or places.tolist() != list(range(size))


def test_shards_hold_every_text_in_training_order(docs, texts):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], training_order.VOCABULARY), "rb") as file:
        ranks = file.read()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    table = docs(texts).coalesce(1)
    placed = training_order.materialise(table, ranks, path, tokens=64, shard_rows=100).collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    shards = [np.array(training_order.read_shard(glob.glob(f"{path}/shard={k}/*.txt")[0], 64)) for k in range(-(-len(placed) // 100))]
    records = np.concatenate(shards)
    assert len(records) == len(placed)
    order = training_order.permuted(np.arange(len(placed)), len(placed), training_order.ORDER_KEY)
    ids = training_order.TokenIds(ranks)
    stream = b"".join(ids.of_text(t or "") + np.uint16(ids.end).tobytes() for t in texts)
    joined = records[order].astype("<u2").tobytes()
    assert joined[:len(stream)] == stream and set(np.frombuffer(joined[len(stream):], "<u2")) <= {ids.end}
    assert training_order.materialise(docs([]), ranks, path + "-none").count() == 0
