"""Filter audit, importance resampling and the Jaccard join against plain versions."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import plain
import pytest

from luxgrid.llm import jaccard, resampling
from luxgrid.llm.filter_audit import filter_interactions

LABELS = "doc_id long, quality int, toxic int"


def failed(rows):
    """The letters of the filters that each (doc_id, text) fails."""
    found = []
    for doc_id, text in rows:
        text = text or ""
        words = plain.words(text)
        rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((other or "") == text and i < doc_id for i, other in rows)}
        found.append({letter for letter, fails in rules.items() if fails})
    return found


def test_every_order_of_the_filters(spark, texts):
    pick = random.Random(3)
    long = [" ".join(f"w{pick.randint(0, 400)}" for _ in range(220)) for _ in range(6)]
    rows = [*texts, *long, long[0], long[0] + " $", long[1] + " BIG" * 9, "x " * 300, "x " * 300, long[0]]
    sources = [("web", "books", None)[i % 3] for i in range(len(rows))]
    docs = spark.createDataFrame([(i, t, s, 1, "p") for i, (t, s) in enumerate(zip(rows, sources))],
                                 "doc_id long, text string, source string, n int, part string")
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)] + [(0, 0, 1), (999, 1, 1), (1, None, None)]
    good, toxic = ({i for i, *m in marks if m[k] == 1} for k in (0, 1))
    fails, want = failed(list(enumerate(rows))), Counter()
    for i, (source, own) in enumerate(zip(sources, fails)):
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                key, gone = (source or "", order, step + 1), bool(own & set(order[:step]))
                removed = letter in own and not gone
                want[*key, "kept"] += not own & set(order[:step + 1])
                want[*key, "removed"] += removed
                want[*key, "redundant"] += letter in own and gone
                want[*key, "unique_fails"] += own == {letter}
                want[*key, "good_lost"] += removed and i in good
                want[*key, "toxic_lost"] += removed and i in toxic
                want[source or "", letter] += removed
    found = filter_interactions(docs, spark.createDataFrame(marks, LABELS)).collect()
    assert len(found) == 3 * 600
    for r in found:
        for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[c] == want[r.part, r.filter_order, r.step, c], (r, c)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]


def test_repeated_rows_do_not_copy_one_another(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string") \
        .selectExpr("*", "'s' source")
    labels = spark.createDataFrame([], LABELS)
    last = filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (3, 2)
    assert filter_interactions(docs.limit(0), labels).count() == 0


def test_checksums_of_spans():
    pick = random.Random(1)
    data = np.frombuffer(pick.randbytes(9000), np.uint8)
    starts = [pick.randrange(7000) for _ in range(500)]
    ends = [a + pick.choice([1, 3, 4, 5, 63, 64, 65, 128, 129, 1000]) for a in starts]
    found = resampling.span_checksums(data, np.array(starts), np.array(ends))
    assert found.tolist() == [crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("run_words, chunk", [(1, 1 << 20), (2, 500)])
def test_resampling(docs, texts, monkeypatch, run_words, chunk):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", chunk)
    target = [texts[1], texts[2] + " Straße", None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.lower(text))
        return [crc32(" ".join(words[i:i + n]).encode()) % 100 for n in range(1, run_words + 1)
                for i in range(len(words) - n + 1)], len(words)

    own, others = [features(t) for t in texts], [features(t) for t in target]
    source, wanted = (Counter(b for f, _ in side for b in f) for side in (own, others))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 100) / ((source[b] + 1) * (wanted.total() + 100))))
            for b in range(100)}
    want = []
    for i, (f, words) in enumerate(own):
        draw = int(sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        want.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))))
    order = sorted((w for w, (_, words) in zip(want, own) if words >= 20), key=lambda w: (-w[3], w[0]))
    ranks = {w[0]: k + 1 for k, w in enumerate(order[:len(order) * 40 // 100])}
    found = resampling.resample(docs(texts), docs(target), 40, run_words, 100, seed=9).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(*w, ranks.get(w[0])) for w in want]


def test_resampling_of_few_rows(docs):
    assert resampling.resample(docs([]), docs(["a"])).count() == 0
    rows = resampling.resample(docs(["a b"] * 3, [None, 4, 4]), docs([]), min_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [None, 400])
def test_jaccard_groups(docs, texts, monkeypatch, block):
    """Near copies around the threshold, alone and in families, also where lists are dealt out in blocks."""
    if block:
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
        monkeypatch.setattr(jaccard, "LIST_ROWS", 8)
        monkeypatch.setattr(jaccard, "SHARE_SHINGLES", 32)
    pick, rows = random.Random(11), [*texts, "Two WORDS", "two  words ", "a b c", "b c a", "\x00 a\x1c b"]
    for size in (9, 10, 40, 120, 300):
        start = [f"v{pick.randrange(300 if size > 9 else 9)}" for _ in range(size)]
        rows += [edited(pick, start, pick.randint(0, 1 + size // 40)) for _ in range(14)]
        rows += [" ".join(start[:-k]) for k in range(1, 1 + size // 8)]

    def shingles(text):
        w = plain.words(plain.lower(text))
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [(i, shingles(t)) for i, t in enumerate(rows)]
    want = plain.groups(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 90 * len(a | b))
    found = jaccard.jaccard_groups(docs(rows)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in found] == [len(s) for _, s in sets]
    assert [r.component_id for r in found] == want and len(set(want)) < len(want) - 30


def test_jaccard_of_odd_rows(docs, texts):
    table = docs([texts[0], texts[0], texts[0], None, ""], [4, 4, None, 7, None])
    assert sorted((r.doc_id or 0, r.component_id) for r in jaccard.jaccard_groups(table).collect() if r.n_shingles) == [(0, 4), (4, 4), (4, 4)]
    assert jaccard.jaccard_groups(docs([])).count() == 0
