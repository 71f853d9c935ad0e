"""Log-likelihood of documents under a gated recurrent language model trained on the corpus.

Words are counted over all training documents.  A GRU in numpy reads each text word by
word; its softmax has two steps, first a class and then a word of that class.  The most
frequent words are learned one by one.  Rarer ones share classes by frequency, in which
their counts decide, so every word of any text has a probability.

Each task trains on its own part of the corpus by truncated backpropagation; the weights
are averaged between rounds.  For scoring, the state is carried from window to window, so
the likelihood is that of the complete document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table

END = b""               # the token after the last word of a text
COMMON = 1 << 16        # a word is common above this share of all tokens, so there are fewer common words than this
CLASS_WORDS, CLASSES = 32, 32
LEARNED = CLASS_WORDS * CLASSES
BANDS = 6               # classes of common words by rank, each twice as wide as the last, and one for the rest
UNITS = 8
WINDOW, SCORE_WINDOW = 16, 128     # steps read at a time; scoring carries the state on
LANES = 1024            # texts that a task reads side by side
SECTION_WORDS = 1024    # training cuts longer texts; scoring never does
TRAIN_TOKENS, SCORE_TOKENS = 500_000, 2_000_000     # tokens a task holds at a time
RATE = 0.02
ROUND_SHARES = (0, 1, 4, 16)    # sixteenths of the training texts at which a new round begins
BLOCK = 64
# Texts run along the last axis of every array, so that numpy works on long rows.
SHAPES = {"embedding": (UNITS, LEARNED + BANDS), "input": (3 * UNITS, UNITS), "state": (3 * UNITS, UNITS),
          "gates": (3 * UNITS, 1), "classes": (CLASSES + BANDS, UNITS), "class_bias": (CLASSES + BANDS, 1),
          "words": (CLASSES, CLASS_WORDS, UNITS), "word_bias": (CLASSES, CLASS_WORDS, 1)}


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only) and the end mark."""
    return [*(text or "").encode().lower().split(), END]


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


class Vocabulary:
    """The common words with their counts, and what each stands for in the model."""

    def __init__(self, common: list[tuple[bytes, int]], total: int, distinct: int):
        self.total, self.distinct = total, distinct
        self.places = {word: i for i, (word, _) in enumerate(common)}
        self.rare = len(common)
        uses = np.array([c for _, c in common] + [0], np.float64)
        rank = np.arange(len(uses))
        self.slots = np.where(rank < LEARNED, rank, LEARNED + np.minimum(
            np.log2(np.maximum(rank, LEARNED) / LEARNED).astype(int), BANDS - 2)).astype(np.int32)
        self.slots[self.rare] = LEARNED + BANDS - 1
        self.known = np.log10(uses + 0.5)
        self.known[self.rare] = 0
        rare_mass = total - uses.sum() + 0.5 * (distinct - self.rare) + 0.5
        self.mass = np.bincount(self.slots, uses + 0.5, LEARNED + BANDS)
        self.mass[-1] = rare_mass
        self.within = np.where(rank < LEARNED, 0, self.known - np.log10(self.mass[self.slots]))
        self.within[self.rare] = -math.log10(rare_mass)
        self.log_all = math.log10(total + 0.5 * (distinct + 1))

    def read(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.places.get, words, repeat(self.rare)), np.int32, len(words))


class GatedModel:
    """A GRU with a class-factored softmax; ``theta`` holds all weights in one row."""

    def __init__(self, theta: np.ndarray):
        self.theta, self.buffers, at = theta, {}, 0
        for name, shape in SHAPES.items():
            setattr(self, name, theta[at:at + math.prod(shape)].reshape(shape))
            at += math.prod(shape)

    @classmethod
    def empty(cls) -> GatedModel:
        return cls(np.zeros(sum(map(math.prod, SHAPES.values())), np.float32))

    @classmethod
    def fresh(cls, vocabulary: Vocabulary) -> GatedModel:
        """Small random weights; the biases alone give the words' frequencies."""
        model, random = cls.empty(), np.random.default_rng(7)
        for name in ("embedding", "input", "state", "classes", "words"):
            part = getattr(model, name)
            part[:] = random.normal(0, 0.5 / math.sqrt(UNITS) if name != "embedding" else 0.5, part.shape)
        words = vocabulary.mass[:LEARNED].reshape(CLASSES, CLASS_WORDS)
        model.word_bias[..., 0] = np.log(words + 1e-6)
        model.class_bias[:, 0] = np.log(np.r_[words.sum(1), vocabulary.mass[LEARNED:]] + 1e-6)
        model.class_bias -= model.class_bias.max()
        return model

    def room(self, name: str, *shape: int) -> np.ndarray:
        """Memory for an array that the next window overwrites; fresh memory costs more than the sums."""
        size = math.prod(shape)
        if name not in self.buffers or len(self.buffers[name]) < size:
            self.buffers[name] = np.empty(size, np.float32)
        return self.buffers[name][:size].reshape(shape)

    def read(self, slots: np.ndarray, keep: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        """States after each step of a window (units, steps, lanes), what went into them, and
        the embedded inputs; ``keep`` is 0 where a text begins."""
        embedded = np.take(self.embedding, slots, 1, self.room("embedded", UNITS, *slots.shape), "clip")
        pushed = np.matmul(self.input, embedded.reshape(UNITS, -1), out=self.room("pushed", 3 * UNITS, slots.size))
        pushed += self.gates
        pushed = pushed.reshape(-1, *slots.shape)
        states, steps = self.room("states", UNITS, *slots.shape), []
        for t in range(len(slots)):
            before = state * keep[t]
            pull = self.state @ before
            gates = np.tanh((pushed[:2 * UNITS, t] + pull[:2 * UNITS]) * 0.5) * 0.5 + 0.5
            reset, update = gates[:UNITS], gates[UNITS:]
            new = np.tanh(pushed[2 * UNITS:, t] + reset * pull[2 * UNITS:])
            state = states[:, t] = new + update * (before - new)
            steps.append((before, pull[2 * UNITS:], reset, update, new))
        return states, steps, embedded

    def likelihood(self, states: np.ndarray, slots: np.ndarray, slope: GatedModel | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of each next word; with ``slope``, adds the gradient of
        the summed loss there and returns that by the states too."""
        def choose(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            """Log-probability of the chosen row; ``logits`` become the loss's gradient."""
            logits -= logits.max(0)
            at = np.arange(len(chosen))
            own = logits[chosen, at]
            np.exp(logits, out=logits)
            total = logits.sum(0)
            if slope:
                logits /= total
                logits[chosen, at] -= 1
            return own - np.log(total)

        classes = np.where(slots < LEARNED, slots // CLASS_WORDS, slots - LEARNED + CLASSES).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        states = np.take(states, order, 1, self.room("sorted", *states.shape), "clip")
        slots, classes = slots[order], classes[order]
        logits = np.matmul(self.classes, states, out=self.room("logits", len(self.classes), len(slots)))
        logits += self.class_bias
        sums, back = choose(logits, classes), states
        if slope:
            slope.classes += logits @ states.T
            slope.class_bias += logits.sum(1, keepdims=True)
            back = np.matmul(self.classes.T, logits, out=self.room("back", *states.shape))
        ends = np.searchsorted(classes, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)):
            own = slice(ends[c], ends[c + 1])
            logits = self.words[c] @ states[:, own] + self.word_bias[c]
            sums[own] += choose(logits, slots[own] % CLASS_WORDS)
            if slope:
                slope.words[c] += logits @ states[:, own].T
                slope.word_bias[c] += logits.sum(1, keepdims=True)
                back[:, own] += self.words[c].T @ logits
        found, by_state = np.empty_like(sums), self.room("by_state", *back.shape)
        found[order] = sums
        if slope:
            by_state[:, order] = back
        return found, by_state

    def learn_back(self, slots: np.ndarray, keep: np.ndarray, steps: list, embedded: np.ndarray, back: np.ndarray,
                   slope: GatedModel) -> None:
        """Carry the gradient by the states back through the steps of one window."""
        pushes, pulls = self.room("pushes", 2, 3 * UNITS, *slots.shape)
        later = np.zeros_like(back[:, 0])
        for t in range(len(steps) - 1, -1, -1):
            before, pull, reset, update, new = steps[t]
            later = later + back[:, t]
            by_new = later * (1 - update) * (1 - new * new)
            pushes[:UNITS, t] = pulls[:UNITS, t] = by_new * pull * reset * (1 - reset)
            pushes[UNITS:2 * UNITS, t] = pulls[UNITS:2 * UNITS, t] = later * (before - new) * update * (1 - update)
            pushes[2 * UNITS:, t] = by_new
            pulls[2 * UNITS:, t] = by_new * reset
            later = (later * update + self.state.T @ pulls[:, t]) * keep[t]
        befores = np.stack([s[0] for s in steps], 1).reshape(UNITS, -1)
        pushes = pushes.reshape(3 * UNITS, -1)
        slope.state += pulls.reshape(3 * UNITS, -1) @ befores.T
        slope.input += pushes @ embedded.reshape(UNITS, -1).T
        slope.gates += pushes.sum(1, keepdims=True)
        order = np.argsort(slots.ravel(), kind="stable")
        ids = slots.ravel()[order]
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        slope.embedding[:, ids[starts]] += np.add.reduceat((self.input.T @ pushes)[:, order], starts, axis=1)


def lanes(texts: list[np.ndarray], most: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """``texts`` dealt out to lanes of about equal length, longest first: for every step and
    lane the position in the joined texts (-1 behind the last), and 0 where a text begins."""
    sizes = np.array([len(t) for t in texts])
    count = int(min(most, max(1, -(-sizes.sum() // sizes.max()))))
    offsets = np.r_[0, np.cumsum(sizes)]
    loads, dealt = [(0, lane) for lane in range(count)], [[] for _ in range(count)]
    for i in np.argsort(-sizes, kind="stable"):
        load, lane = loads[0]
        heapq.heapreplace(loads, (load + int(sizes[i]), lane))
        dealt[lane].append(i)
    places = np.full((count, max(loads)[0]), -1, np.int32)
    keep = np.ones(places.shape, np.float32)
    for lane, own in enumerate(dealt):
        at = 0
        for i in own:
            places[lane, at:at + sizes[i]] = np.arange(offsets[i], offsets[i + 1])
            keep[lane, at] = 0
            at += sizes[i]
    return np.ascontiguousarray(places.T), np.ascontiguousarray(keep.T)


def windows(texts: list[np.ndarray], end: int, steps: int) -> Iterator[tuple]:
    """For each window: the words before and at every step, their positions, and ``keep``."""
    places, keep = lanes(texts)
    joined = np.r_[np.concatenate(texts), end]     # position -1 reads the end mark
    before = np.full((1, places.shape[1]), end, np.int32)
    for at in range(0, len(places), steps):
        own = places[at:at + steps]
        words = joined[own]
        yield np.concatenate([before, words[:-1]]), words, own, keep[at:at + steps]
        before = words[-1:]


def _word_batches(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Words of a partition with their counts, in parts that fit in memory."""
    counts: Counter[bytes] = Counter()

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "uses"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > most:
                yield told()
                counts.clear()
    yield told()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, uses) over all of ``texts`` (one text column), the end mark included."""
    return (texts.mapInArrow(_word_batches, "word binary, uses long")
            .groupBy("word").agg(F.sum("uses").alias("uses")))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The common words, most frequent first; fewer than COMMON, as each has a larger share."""
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("uses") * COMMON > total).collect()
    return Vocabulary(sorted(((bytes(w), c) for w, c in common), key=lambda x: (-x[1], x[0])), total, distinct)


def _training_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, theta: np.ndarray) -> Iterator[pa.RecordBatch]:
    model, slope = GatedModel(theta.copy()), GatedModel.empty()
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    end, turns, seen = int(vocabulary.slots[vocabulary.places.get(END, vocabulary.rare)]), 0, 0

    def train(texts: list[np.ndarray]) -> None:
        nonlocal turns
        state = None
        for before, words, places, keep in windows(texts, end, WINDOW):
            state = np.zeros((UNITS, words.shape[1]), np.float32) if state is None else state
            states, steps, embedded = model.read(before, keep, state)
            state = states[:, -1].copy()
            used = (places >= 0).ravel()
            slope.theta[:] = 0
            back = np.zeros((UNITS, used.size), np.float32)
            _, back[:, used] = model.likelihood(states.reshape(UNITS, -1)[:, used], words.ravel()[used], slope)
            model.learn_back(before, keep, steps, embedded, back.reshape(states.shape), slope)
            turns += 1
            slope.theta /= used.sum()
            mean[:] += 0.1 * (slope.theta - mean)
            spread[:] += 0.01 * (slope.theta ** 2 - spread)
            model.theta -= RATE * mean / (1 - 0.9 ** turns) / (np.sqrt(spread / (1 - 0.99 ** turns)) + 1e-6)

    texts, held = [], 0
    for batch in batches:
        for text in batch.column(0):
            slots = vocabulary.slots[vocabulary.read(tokens(text.as_py()))]
            texts += [slots[i:i + SECTION_WORDS] for i in range(0, len(slots), SECTION_WORDS)]
            held += len(slots)
            if held >= TRAIN_TOKENS:
                train(texts)
                texts, held, seen = [], 0, seen + held
    if texts:
        train(texts)
    if seen + held:
        blocks = np.r_[model.theta, np.zeros(-len(theta) % BLOCK, np.float32)].astype(np.float64) * (seen + held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks) // BLOCK), pa.int32()), pa.array([seen + held] * (len(blocks) // BLOCK), pa.int64()),
             pa.FixedSizeListArray.from_arrays(blocks, BLOCK).cast(pa.list_(pa.float64()))], ["block", "tokens", "weights"])


def train(texts: DataFrame, vocabulary: Vocabulary) -> GatedModel:
    """A model that has read every row of ``texts`` (text, part: 0 to 15) once.

    Rounds begin with small shares of the texts, so that the tasks' weights stay close
    enough to be averaged.  Spark sums the weights; the driver receives one set a round."""
    model = GatedModel.fresh(vocabulary)
    for start, stop in zip(ROUND_SHARES, ROUND_SHARES[1:]):
        own = texts.where((F.col("part") >= start) & (F.col("part") < stop)).select("text")
        sums = (own.mapInArrow(partial(_training_batches, vocabulary=vocabulary, theta=model.theta),
                               "block int, tokens long, weights array<double>")
                .groupBy("block").agg(F.sum("tokens"), *[F.sum(F.col("weights")[i]) for i in range(BLOCK)])
                .orderBy("block").collect())
        if sums:
            model = GatedModel(np.array([np.array(row[2:]) / row[1] for row in sums])
                               .ravel()[:len(model.theta)].astype(np.float32))
    return model


def score_texts(texts: list[np.ndarray], vocabulary: Vocabulary, model: GatedModel) -> np.ndarray:
    """Log10 probability of each text, but for the counts of its rare words."""
    slots = [vocabulary.slots[t] for t in texts]
    found = np.zeros(sum(map(len, texts)) + 1)
    state = None
    end = int(vocabulary.slots[vocabulary.places.get(END, vocabulary.rare)])
    for before, words, places, keep in windows(slots, end, SCORE_WINDOW):
        state = np.zeros((UNITS, words.shape[1]), np.float32) if state is None else state
        states, *_ = model.read(before, keep, state)
        state = states[:, -1].copy()
        used = (places >= 0).ravel()
        found[places.ravel()[used]] = model.likelihood(states.reshape(UNITS, -1)[:, used], words.ravel()[used])[0]
    found[:-1] = found[:-1] / math.log(10) + vocabulary.within[np.concatenate(texts)]
    return np.add.reduceat(found, np.cumsum([0, *map(len, texts[:-1])]))


def _score_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, theta: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scores of the common words, and each text's rare words with their uses."""
    model, texts, rows, rares, held = GatedModel(theta), [], [], [], 0

    def told() -> pa.RecordBatch:
        columns = [*zip(*rows), [len(t) for t in texts], [int((t < vocabulary.rare).sum()) for t in texts],
                   [float(vocabulary.known[t].sum()) for t in texts], score_texts(texts, vocabulary, model), rares]
        types = [*[pa.int64()] * 4, *[pa.float64()] * 2, pa.map_(pa.binary(), pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "row", "n_tokens", "n_common", "known", "found", "rare"])

    for batch in batches:
        for *row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = tokens(text.as_py())
            ids = vocabulary.read(words)
            rows.append(row)
            texts.append(ids)
            rares.append(list(Counter([words[i] for i in np.flatnonzero(ids == vocabulary.rare)]).items()))
            held += len(words)
            if held >= SCORE_TOKENS:
                yield told()
                texts, rows, rares, held = [], [], [], 0
    if texts:
        yield told()


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known (tokens that
    training texts have), train_tokens, base_score (log10 probability by smoothed word counts
    alone) and score (by the model).

    A fifth of the documents, chosen by a checksum of the doc_id, is held out; the rest is
    learned.  A null or empty text has the end mark as its only token.  Rows without a
    doc_id belong to the training texts; repeated rows are learned and scored each.  If
    nothing is there to learn, every word is equally unknown."""
    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    learned = rows.where(~held_out(F.col("doc_id"))).select("text", F.pmod(F.xxhash64("doc_id"), F.lit(16)).alias("part"))
    counts = staged(word_counts(learned.select("text")), "word-counts")
    vocabulary = read_vocabulary(counts)
    model = train(learned, vocabulary)
    scored = staged(rows.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        partial(_score_batches, vocabulary=vocabulary, theta=model.theta),
        "doc_id long, row long, n_tokens long, n_common long, known double, found double, rare map<binary,int>"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word", "n"))
            .join(counts.where(F.col("uses") * COMMON <= vocabulary.total), "word")
            .groupBy("row").agg(F.sum("n").alias("rare_known"),
                                F.sum(F.col("n") * F.log10(F.col("uses") + 0.5)).alias("rare_sum")))
    known = F.col("n_common") + F.coalesce("rare_known", F.lit(0))
    rest = F.coalesce("rare_sum", F.lit(0.0)) + (F.col("n_tokens") - known) * math.log10(0.5)
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", known.alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("known") + rest - F.col("n_tokens") * vocabulary.log_all).alias("base_score"),
        (F.col("found") + rest).alias("score"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of every document."""
    return score_documents(read_text_table(spark, base, "documents"))
