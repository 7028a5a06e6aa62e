"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class after the words before it, times
that of the word within its class.  The class is a softmax over hashed features:
the word before, the one before that, both together, and the third one back.
Frequent words have classes of their own or share one with words about as
frequent; all rare words form one class, which also holds a share for words
never seen.  Within a class the only feature is the word itself, for which the
best weights are known: its share of the class's count.

Words never seen share what is set aside for them by their spelling: a chain over
bytes, counted in all training texts, gives every string its own probability.

Counts of frequent words are broadcast, up to a fixed number of words.  Counts
of rare words, whose number grows with the corpus, are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.llm.words import WordHasher, mix
from moneyloom.sources.tables import read_table

#: Most words whose counts are broadcast (16 bytes each), and the fewest times such a word occurs.
FREQUENT, LEAST_COUNT = 1 << 18, 3
CLASSES, SINGLE = 32, 20
#: Hashed feature rows, and the pieces in which tasks return their weights.
ROWS, PIECES = 1 << 15, 64
#: Words that count as themselves in features; others count as their class.
CONTEXT_WORDS = 4_096
#: Passes of gradient updates, each over another part of the training texts.
PASSES = 2
RATE, CAUTION = 0.5, 30.0
#: Words in one gradient step, and words that are counted or scored at once.
LESSON, STEP = 1 << 12, 1 << 15
DISCOUNT = 0.75
_END = np.uint64(0x5EED0F7E47)
#: Bytes of lower-cased texts, with all white space as one symbol.
_LETTERS = np.array([32 if c == 32 or 9 <= c <= 13 else c | 0x20 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _spelled(texts: list[str | None]) -> np.ndarray:
    """Letters of the texts, one after the other, with white space around each."""
    return _LETTERS[np.frombuffer(f" {' '.join(t or '' for t in texts)} ".encode("utf-8", "replace"), np.uint8)]


def letter_pairs(texts: list[str | None]) -> np.ndarray:
    """How often each letter follows each other within words, white space before and after them included."""
    letters = _spelled(texts).astype(np.int64)
    pairs = np.bincount(letters[:-1] * 256 + letters[1:], minlength=1 << 16)
    pairs[32 * 257] = 0
    return pairs


def spelling_scores(texts: list[str | None], table: np.ndarray) -> np.ndarray:
    """Log probability (base 10) of the spelling of every word of the texts in order."""
    letters = _spelled(texts)
    steps = np.concatenate([[0.0], np.cumsum(table[letters[:-1].astype(np.int64) * 256 + letters[1:]])])
    gap = letters == 32
    start, end = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    return steps[end] - steps[start]


@dataclass
class ClassModel:
    """Counts of frequent words, their classes, and the feature weights of the classes."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    rank: np.ndarray
    tokens: int
    types: int
    weights: np.ndarray  # one row for each hashed feature, the last one for the class alone
    pairs: np.ndarray  # counts of neighbouring letters

    def __post_init__(self) -> None:
        size = len(self.words)
        spread = np.log(np.maximum(self.rank, SINGLE) / SINGLE) / np.log(max(size, SINGLE + 1) / SINGLE)
        band = SINGLE + np.minimum((spread * (CLASSES - SINGLE - 1)).astype(int), CLASSES - SINGLE - 2)
        # Class of each word; the last class and the last place stand for rare words.
        self.classes = np.append(np.where(self.rank < SINGLE, self.rank, band), CLASSES - 1).astype(np.int64)
        self.context = np.append(np.where(self.rank < CONTEXT_WORDS, self.rank + CLASSES, band), CLASSES - 1).astype(np.uint64)
        self.class_counts = np.bincount(self.classes[:-1], weights=self.counts, minlength=CLASSES)
        self.rare_tokens = self.tokens - int(self.counts.sum())
        self.rare_types = self.types - size
        self.class_counts[-1] = self.rare_tokens + 1
        # An open-addressing table is quicker to ask than a sorted list: most words lie in the first place looked at.
        self._top = self.words >> np.uint64(44)
        self._from = np.searchsorted(self._top, np.arange((1 << 20) + 1, dtype=np.uint64))
        self._deepest = int(np.diff(self._from).max(initial=0))

    def start(self) -> ClassModel:
        """Weights under which every class has its share of the corpus."""
        self.weights[-1] = np.log((self.class_counts + 0.5) / (self.class_counts + 0.5).sum())
        return self

    def spelling(self) -> np.ndarray:
        """Log probability (base 10) of each letter after each other; pairs never seen keep a little."""
        counts = self.pairs.reshape(256, 256) + 0.01
        counts[32, 32] = 0.0
        with np.errstate(divide="ignore"):
            table = np.log10(counts / counts.sum(axis=1, keepdims=True))
        table[32, 32] = 0.0
        return table.ravel()

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones; one past the last for others."""
        size = len(self.words)
        found = np.full(len(words), size)
        if not size:
            return found
        at = self._from[(words >> np.uint64(44)).astype(np.int64)]
        for step in range(self._deepest):
            here = np.minimum(at + step, size - 1)
            found = np.where(self.words[here] == words, here, found)
        return found

    def features(self, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows of the four features of every token; ``starts`` are the first tokens of the texts."""
        seen = self.context[places] + np.uint64(1)
        before = []
        for back in (1, 2, 3):
            past = np.zeros(len(seen), np.uint64)
            past[back:] = seen[:-back]
            for k in range(back):
                past[starts[starts + k < len(seen)] + k] = 0
            before.append(past)
        one, two, three = before
        keys = (one << np.uint64(2), two << np.uint64(2) | np.uint64(1), (one << np.uint64(24) | two) << np.uint64(2) | np.uint64(2), three << np.uint64(2) | np.uint64(3))
        return np.stack([(mix(k) >> np.uint64(49)).astype(np.int64) for k in keys])

    def log_classes(self, features: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class's probability, a row for each token."""
        score = self.weights[features[0]] + self.weights[-1]
        for rows in features[1:]:
            score += self.weights[rows]
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))

    def learn(self, places: np.ndarray, starts: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step; ``seen`` counts how often each feature row took part."""
        features = self.features(places, starts)
        slope = np.exp(self.log_classes(features))
        slope[np.arange(len(places)), self.classes[places]] -= 1
        for rows in features:
            order = np.argsort(rows.astype(np.uint16), kind="stable")
            first = np.flatnonzero(np.diff(rows[order], prepend=-1))
            times = np.diff(np.append(first, len(rows)))
            row = rows[order[first]]
            self.weights[row] -= RATE * np.add.reduceat(slope[order], first, axis=0) / (times + CAUTION)[:, None]
            seen[row] += times


def _token_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the words of their texts, each text closed by an end token, and where the texts start."""
    hasher = WordHasher()
    for whole in batches:
        at, rows, held = 0, [], 0
        for k, words in enumerate(hasher.words(whole.column("text").to_pylist()), start=1):
            rows.append(np.append(words, _END))
            held += len(rows[-1])
            if held >= least or k == whole.num_rows:
                yield whole.slice(at, k - at), np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])
                at, rows, held = k, [], 0


def word_counts(docs: DataFrame) -> DataFrame:
    """Stored counts of all words and of the end token: ``word`` (hash) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, words, _ in _token_batches(batches, STEP):
            held.append(words)
            if sum(map(len, held)) > 4_000_000:
                yield flush(held)
                held = []
        if held:
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long")
    return T.stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def fit_classes(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Learn the class model from all ``docs``, whose words are counted in ``counts``."""
    # Counts in steps of an eighth of a doubling: the lowest step that keeps the number of frequent words in bounds.
    step = F.floor(F.log2("n") * 8).cast("int")
    steps = sorted(counts.where(F.col("n") >= LEAST_COUNT).groupBy(step.alias("step")).count().collect(), reverse=True)
    total, lowest = 0, 1 << 30
    for row in steps:
        total += row["count"]
        if total > FREQUENT:
            break
        lowest = row["step"]
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.where((F.col("n") >= LEAST_COUNT) & (step >= lowest)).toPandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.lexsort((words, -n))
    rank = np.empty(len(n), np.int64)
    rank[order] = np.arange(len(n))
    order = np.argsort(words)
    model = ClassModel(words[order], n[order], rank[order], int(sums.n), int(sums.v), np.zeros((ROWS + 1, CLASSES), np.float32), np.zeros(1 << 16)).start()
    part = F.pmod(F.xxhash64(F.lit(29), "text"), F.lit(PASSES))
    for number in range(PASSES):
        model = _trained(docs.where(F.coalesce(part, F.lit(0)) == number), model)
    return model


def _trained(docs: DataFrame, model: ClassModel) -> ClassModel:
    """One pass: every task takes gradient steps from the same weights; its changes count by how often it saw each feature."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = ROWS // PIECES

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, weights=shared.value.weights.copy())
        seen, pairs = np.zeros(ROWS + 1, np.float32), np.zeros(1 << 16)
        for batch, words, starts in _token_batches(batches, LESSON):
            own.learn(own.places(words), starts, seen)
            pairs += letter_pairs(batch.column("text").to_pylist())
        change = np.hstack([(own.weights - shared.value.weights) * seen[:, None], seen[:, None]])[:-1]
        if seen.any():
            yield pieces({k: change[k * size : (k + 1) * size] for k in range(PIECES)} | {PIECES: pairs})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(data, np.float32)
        if sums:
            yield pieces(sums)

    def pieces(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = [np.ascontiguousarray(p, np.float32).tobytes() for p in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(data, pa.binary())], names=["piece", "change"])

    schema = "piece int, change binary"
    summed = docs.select("text").mapInArrow(learn, schema).repartition(PIECES, "piece").mapInArrow(add, schema).collect()
    weights, letters = model.weights.copy(), model.pairs
    for piece, data in summed:
        if piece == PIECES:
            letters = letters + np.frombuffer(data, np.float32)
            continue
        change = np.frombuffer(data, np.float32).reshape(size, CLASSES + 1)
        weights[piece * size : (piece + 1) * size] += change[:, :-1] / np.maximum(change[:, -1:], 1)
    return replace(model, weights=weights, pairs=letters)


def score_texts(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (single word frequencies) and ``score`` (the model), base 10.

    A null text is empty: it has the end token alone.  Repeated rows are scored
    one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        base = np.append(np.log10(own.counts + 0.5), 0.0)
        inner = np.append(np.log(own.counts / own.class_counts[own.classes[:-1]]), -np.log(own.class_counts[-1]))
        table = own.spelling()
        for batch, words, starts in _token_batches(batches, STEP):
            places = own.places(words)
            spelling = np.zeros(len(words))
            spelling[np.delete(np.arange(len(words)), np.append(starts[1:], len(words)) - 1)] = spelling_scores(batch.column("text").to_pylist(), table)
            chosen = np.empty(len(words))
            features = own.features(places, starts)
            for at in range(0, len(words), STEP):
                here = slice(at, at + STEP)
                logs = own.log_classes(features[:, here])
                chosen[here] = logs[np.arange(len(logs)), own.classes[places[here]]]
            rare = places == len(own.words)
            n = np.diff(np.append(starts, len(words)))
            n_rare = np.add.reduceat(rare.astype(np.int64), starts)
            edges = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n), pa.array(n - n_rare), pa.array(np.add.reduceat(base[places], starts)),
                pa.array(np.add.reduceat(chosen + inner[places], starts) / np.log(10)),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(words[rare].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(spelling[rare].astype(np.float32))),
            ], names=["doc_id", "n_tokens", "_known", "_base", "_score", "_rare", "_spelling"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, _known long, _base double, _score double, _rare array<long>, _spelling array<float>"
    scored = T.stored(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()), "text-scores")

    rare = scored.select("_row", F.inline(F.arrays_zip(F.col("_rare").alias("word"), F.col("_spelling").alias("spelling")))).join(counts, "word", "left")
    unseen = F.lit(math.log10(DISCOUNT * model.rare_types + 1)) + F.col("spelling")
    rare = rare.groupBy("_row").agg(
        F.count("n").alias("_more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_more_base"),
        F.sum(F.coalesce(F.log10(F.col("n") - DISCOUNT), unseen)).alias("_more_score"))
    norm = float(np.log10(model.tokens + 0.5 * (model.types + 1)))

    def total(own: str, more: str) -> Column:
        return F.col(own) + F.coalesce(more, F.lit(0))

    return scored.drop("_rare", "_spelling").join(rare, "_row", "left").select(
        "doc_id", "n_tokens", total("_known", "_more_known").alias("n_known"),
        (total("_base", "_more_base") - F.col("n_tokens") * norm).alias("base_score"), total("_score", "_more_score").alias("score"))


def held_out() -> Column:
    """Rows that are never learned from; rows without an id are learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the language model and under single word frequencies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = docs.where(~held_out())
    counts = word_counts(training)
    model = fit_classes(training, counts)
    scored = score_texts(docs, counts, model)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
