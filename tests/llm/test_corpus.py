"""Operators that look across documents: duplicates, benchmark copies, likelihoods."""

import math
from collections import Counter
from zlib import crc32

import plain
import pytest

from luxgrid.llm import simhash
from luxgrid.llm.components import connected_components
from luxgrid.llm.decontamination import contaminated, without_benchmark
from luxgrid.llm.language_model import score_documents, tokens

QUESTION = "A baker in Lyon sells 12 loaves for 30 euros while her brother Marc sells 12 rolls, how much is one loaf of bread"


def test_fingerprints_and_groups(docs, texts):
    rows = list(enumerate(texts))
    found = simhash.near_duplicates(docs(texts)).orderBy("doc_id").collect()
    prints = [(i, plain.fingerprint(t)) for i, t in rows]
    assert [r.fingerprint for r in found] == [f"{p:016x}" for _, p in prints]
    assert [r.component_id for r in found] == plain.groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    kept = simhash.one_per_group(docs(texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.component_id for r in found}) and kept[0].row == "r"


@pytest.mark.parametrize("most", [8, 4096])
def test_links_in_long_lists(spark, monkeypatch, most):
    """Every pair within the distance is connected, also where a list is dealt out in blocks."""
    monkeypatch.setattr(simhash, "LIST_ROWS", most)
    start = 0x0123456789ABCDEF
    prints = [start ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(a)] + [start ^ 0xFFFF << 20]
    df = spark.createDataFrame([(simhash._signed(p),) for p in sorted(set(prints))], "print long")
    links = connected_components(simhash.fingerprint_links(df, 2))
    want = plain.groups([(p, p) for p in sorted(set(prints))], lambda a, b: (a ^ b).bit_count() <= 2)
    assert links.select("root").distinct().count() == sum(n > 1 for n in Counter(want).values())
    assert links.count() == sum(n for n in Counter(want).values() if n > 1)


def test_rows_without_id_and_repeated_rows(docs, texts):
    table = docs([texts[0], texts[0], texts[1], texts[2]], [4, 4, None, None])
    assert simhash.near_duplicates(table).count() == 4
    assert sorted(r.text for r in simhash.one_per_group(table).collect()) == sorted(texts[:3])
    assert simhash.one_per_group(docs([])).count() == 0


def test_benchmark_copies(spark, docs, texts):
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    changed = QUESTION.replace("12", "17").replace("30", "51").replace("Lyon", "Metz")
    uneven = QUESTION.replace("12 loaves", "17 loaves")     # one value became two: no re-parameterised copy
    rows = [f"{texts[0]} {QUESTION}. {texts[1]}", f"{texts[2]} {changed}.", uneven.split(" while")[0], *texts]
    found = {(r.doc_id, r.item_id, r.reparameterised) for r in contaminated(docs(rows), benchmark).collect()}
    assert found == {(0, 1, False), (1, 1, True)}
    kept = without_benchmark(docs(rows), benchmark)
    assert kept.count() == len(rows) - 2 and kept.columns == docs([]).columns
    assert contaminated(docs([]), benchmark).count() == contaminated(docs(rows), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("text, reparameterised", [
    (QUESTION.replace("12 loaves", "17 loaves"), False),                    # the rest is verbatim
    (QUESTION.replace("12", "40").replace("30", "40"), True)])              # two values became the same
def test_uneven_copies(spark, docs, text, reparameterised):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert [r.reparameterised for r in contaminated(docs([text]), benchmark).collect()] == [reparameterised]


APPLES = "Tom has 12 apples. Tom buys 5 more apples. Tom eats 3 of them. How many apples are left?"
PRICES = "The shop sold lamps for 900 euros in spring, then for 800 euros in summer and for 600 euros in autumn, so what was the mean price"


@pytest.mark.parametrize("item, text, reparameterised", [
    (APPLES, APPLES.replace("Tom", "Mia"), True),
    (APPLES, APPLES.replace("Tom", "Mia Berg"), True),
    (APPLES, "so " + APPLES.replace(". How", ", how"), False),
    (PRICES, PRICES.replace("900", "1,200").replace("800", "1,500").replace("600", "2.5"), True)])
def test_values_of_any_length(spark, docs, item, text, reparameterised):
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.reparameterised for r in contaminated(docs([text]), benchmark).collect()] == [reparameterised]


def test_short_and_dense_items(spark, docs):
    items = ["Who wrote this old play?", "Add 3 4 5 6 7 8 9 10 11 12 13"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [f"We ask: {items[0]} Nobody knows.", f"Now. {items[1]}.", "Add 2 4 6 8 1 3 5 7 9 12 14", "Who wrote this new play?"]
    assert {(r.doc_id, r.item_id) for r in contaminated(docs(rows), benchmark).collect()} == {(0, 0), (1, 1)}


def test_common_words_are_no_copies(spark, docs, texts):
    """A one-word item is reported, but documents go only for what is rare."""
    benchmark = spark.createDataFrame([(0, "yes"), (1, "Who wrote this old play?")], "item_id long, text string")
    rows = ["Oh yes, of course.", "He said yes twice.", "Quiz: who wrote this old play?", texts[0]]
    assert {(r.doc_id, r.item_id) for r in contaminated(docs(rows), benchmark).collect()} == {(0, 0), (1, 0), (2, 1)}
    assert sorted(r.doc_id for r in without_benchmark(docs(rows), benchmark).collect()) == [0, 1, 3]


def test_likelihoods(docs, texts):
    rows = [t for i in range(40) for t in (f"the {'red green'.split()[i % 2]} fox met the {'red green'.split()[i % 2]} hen " * 30,
                                           texts[i % len(texts)])]
    found = score_documents(docs(rows)).orderBy("doc_id").collect()
    held = [crc32(str(i).encode()) % 5 == 1 for i in range(len(rows))]
    counts = Counter(w for t, h in zip(rows, held) if not h for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for r, text, out in zip(found, rows, held):
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out, len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    foxes = [r for r in found if r.held_out and r.doc_id % 2 == 0]
    assert sum(r.score for r in foxes) > sum(r.base_score for r in foxes)


def test_no_training_text(docs):
    assert score_documents(docs([])).count() == 0
    row = score_documents(docs(["a b"], [next(i for i in range(99) if crc32(str(i).encode()) % 5 == 1)])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
