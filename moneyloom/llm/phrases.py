"""Find the phrases of a corpus: words that stand together far more often than apart.

Counts of all runs of up to three words are kept in weighted automata.  A task
sorts the three-word paths of its texts and writes them as states: for every
first word, or range of second words after a frequent one, the labels that
follow and how often.  Equal beginnings are stored once, and the weight of a
shorter run is the sum of the paths through it.  Spark brings the states of one
prefix together, and their union adds the weights.  Runs that are frequent enough
are then composed with the counts of their parts.

Words travel as 64-bit hashes of the word and its language; among a billion
different words, two would share one with a chance of about three in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.llm.words import WordHasher, mix
from moneyloom.sources.tables import read_table

#: Occurrences that make a phrase, phrases reported for each language, and the part (in percent) of a phrase's
#: occurrences inside one longer phrase from which on only the longer one counts.
LEAST_COUNT, MOST_PHRASES, COVERED = 10, 2_000, 50
#: Bytes of text in one automaton.
SHARD = 1 << 22
#: A first word with more than this part of all words has its states dealt out by ranges of the second word.
#: No more words than this number can be so frequent.
HOT_PARTS = 1 << 14

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if c in _BREAKS else c | 0x20 if 65 <= c <= 90 else c for c in range(256))


class _Shard:
    """Words of a batch of texts: their codes, starts and pieces (parts of texts that no phrase leaves)."""

    def __init__(self, texts: list[bytes], langs: list[int], hasher: WordHasher) -> None:
        self.data = b"\n".join(texts).translate(_PLAIN)
        self.raw = np.frombuffer(self.data, np.uint8)
        hashes, self.start = hasher.buffer(self.data)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, self.start, side="right")
        # Zero marks the end of a piece.
        self.codes = np.maximum(mix(hashes ^ np.array(langs, np.int64).view(np.uint64)[self.text]), np.uint64(1))
        self.piece = np.cumsum(self.raw == 10, dtype=np.int32)[self.start]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Shard, list[str]]]:
    hasher, texts, langs, names, size = WordHasher(), [], [], [], 0
    for batch in batches:
        for text, code, name in zip(*(batch.column(c).to_pylist() for c in ("text", "_code", "lang")), strict=True):
            texts.append(text.encode("utf-8", "replace"))
            langs.append(code)
            names.append(name)
            size += len(texts[-1])
            if size >= SHARD:
                yield _Shard(texts, langs, hasher), names
                texts, langs, names, size = [], [], [], 0
    if texts:
        yield _Shard(texts, langs, hasher), names


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different word of a shard with its count."""
    for shard, names in _shards(batches):
        codes, first, count = np.unique(shard.codes, return_index=True, return_counts=True)
        space = np.append(np.flatnonzero((shard.raw == 32) | (shard.raw >= 9) & (shard.raw <= 13)), len(shard.raw))
        start = shard.start[first]
        end = space[np.searchsorted(space, start)]
        words = [shard.data[a:b].decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        lang = pa.array(names, pa.string()).take(pa.array(shard.text[first]))
        yield pa.RecordBatch.from_arrays([lang, pa.array(words, pa.string()), pa.array(codes.view(np.int64)), pa.array(count, pa.int64())],
                                         names=["lang", "word", "code", "count"])


def _runs(*columns: np.ndarray) -> np.ndarray:
    """First places of the runs of equal rows."""
    new = np.full(len(columns[0]), True)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def summed_paths(paths: tuple[np.ndarray, ...], weights: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Distinct paths in order, each with the sum of its weights."""
    if not len(weights):
        return paths, weights
    order = np.lexsort(paths[::-1])
    paths = tuple(p[order] for p in paths)
    first = _runs(*paths)
    return tuple(p[first] for p in paths), np.add.reduceat(weights[order], first)


def written_states(paths: tuple[np.ndarray, ...], weights: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """An automaton's states as rows: a first word, and the labels that follow it with their weights.

    A label of weight 0 is a second word; those after it, up to the next 0, are
    third words.  A weight above 255 takes several labels.
    """
    times = -(-weights // 255)
    leaf = np.repeat(np.arange(len(weights)), times)
    last = np.cumsum(times) - 1
    small = np.full(len(leaf), 255, np.int64)
    small[last] = weights - 255 * (times - 1)
    one, two, three, part = (c[leaf] for c in (*paths, part))
    nodes = _runs(one, two)
    ahead = np.zeros(len(leaf), np.int64)
    ahead[nodes] = 1
    at = np.arange(len(leaf)) + np.cumsum(ahead)
    labels, marks = np.zeros(len(leaf) + len(nodes), np.uint64), np.zeros(len(leaf) + len(nodes), np.uint8)
    labels[at], marks[at] = three, small
    labels[at[nodes] - 1] = two[nodes]
    rows = _runs(one, part)
    offsets = np.append(at[rows] - 1, len(labels)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(labels.view(np.int64)))
    packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(marks)])
    return pa.RecordBatch.from_arrays([pa.array(one[rows].view(np.int64)), pa.array(part[rows].astype(np.int32)), lists, packed],
                                      names=["prefix", "part", "labels", "weights"])


def read_states(batch: pa.RecordBatch) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Paths and weights of rows made by :func:`written_states`."""
    lists, packed = batch.column("labels"), batch.column("weights")
    labels = lists.flatten().to_numpy().view(np.uint64)
    ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    marks = np.frombuffer(packed.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    one = np.repeat(batch.column("prefix").to_numpy().view(np.uint64), np.diff(ends))
    node = np.maximum.accumulate(np.where(marks == 0, np.arange(len(marks)), 0))
    leaf = marks > 0
    return (one[leaf], labels[node[leaf]], labels[leaf]), marks[leaf].astype(np.int64)


def _state_rows(hot: np.ndarray, parts: np.ndarray):
    """Task that writes the automata of its texts; ``hot`` first words are dealt out in so many ``parts``."""
    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _ in _shards(batches):
            one, ends = shard.codes, np.append(shard.piece, [-1, -2])
            n = len(one)
            if not n:
                continue
            after = np.append(one, np.zeros(2, np.uint64))
            two = np.where(ends[1 : n + 1] == ends[:n], after[1 : n + 1], np.uint64(0))
            three = np.where(ends[2 : n + 2] == ends[:n], after[2 : n + 2], np.uint64(0))
            paths, weights = summed_paths((one, two, three), np.ones(n, np.int64))
            part = np.zeros(len(weights), np.int64)
            if len(hot):
                at = np.minimum(np.searchsorted(hot, paths[0]), len(hot) - 1)
                among = np.where(hot[at] == paths[0], parts[at], 1).astype(np.uint64)
                part = ((paths[1] >> np.uint64(32)) * among >> np.uint64(32)).astype(np.int64)
            yield written_states(paths, weights, part)

    return states


_Automaton = tuple[tuple[np.ndarray, ...], np.ndarray]
_EMPTY: _Automaton = (tuple(np.zeros(0, np.uint64) for _ in range(3)), np.zeros(0, np.int64))


def union(one: _Automaton, other: _Automaton) -> _Automaton:
    """Both automata's paths, with the weights of common ones added."""
    return summed_paths(tuple(np.concatenate(p) for p in zip(one[0], other[0], strict=True)), np.concatenate([one[1], other[1]]))


def _frequent(automaton: _Automaton, least: int) -> pa.RecordBatch:
    """Runs of two and three words whose weight is ``least`` or more."""
    (one, two, three), weights = automaton
    nodes = _runs(one, two)
    sums = np.add.reduceat(weights, nodes) if len(nodes) else weights
    pairs, triples = (sums >= least) & (two[nodes] > 0), (weights >= least) & (three > 0)
    a, b = (np.concatenate([c[nodes][pairs], c[triples]]).view(np.int64) for c in (one, two))
    c = np.concatenate([np.zeros(pairs.sum(), np.uint64), three[triples]])
    counts = np.concatenate([sums[pairs], weights[triples]])
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(c.view(np.int64), mask=c == 0), pa.array(counts)], names=["a", "b", "c", "count"])


def _add_up(least: int):
    """Task that unites the states of each prefix, which lie next to each other, and returns the frequent runs."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_key = _EMPTY, None
        for batch in batches:
            if not batch.num_rows:
                continue
            prefix, part = batch.column("prefix").to_numpy(), batch.column("part").to_numpy()
            key = (prefix[-1], part[-1])
            # The next batch may go on with the last key.
            split = int(np.argmax((prefix == key[0]) & (part == key[1])))
            if key != held_key:
                yield _frequent(union(held, read_states(batch.slice(0, split))), least)
                held, held_key = _EMPTY, key
            held = union(held, read_states(batch.slice(split)))
        yield _frequent(held, least)

    return add_up


def frequent_runs(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Codes ``a``, ``b``, ``c`` (null for two words) and ``count`` of all runs that occur ``least`` times."""
    total = words.agg(F.sum("count")).first()[0] or 0
    share = max(1, total // HOT_PARTS)
    hot = words.where(F.col("count") > share).select("code", "count").toPandas()
    codes = hot["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    parts = (-(-hot["count"].to_numpy(np.int64) // share))[order]
    states = docs.mapInArrow(_state_rows(codes[order], parts), "prefix long, part int, labels array<long>, weights binary")
    states = states.repartition("prefix", "part").sortWithinPartitions("prefix", "part")
    return states.mapInArrow(_add_up(least), "a long, b long, c long, count long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a * a / (left * right), rounded down."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def phrase_scores(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES, covered: int = COVERED) -> DataFrame:
    """The phrases of two and three words that hold together best, for every language.

    A phrase occurs ``a`` times, ``least`` at least.  Cut in two, its parts occur
    ``l`` and ``r`` times by themselves, and a*a / (l*r) tells how closely they
    belong together; the weakest cut counts, the first of equal ones.  A pair
    that stands inside one longer phrase in ``covered`` percent of its
    occurrences gives way to it.  ``n`` counts the language's words.

    Letters A-Z count as a-z.  Phrases don't cross punctuation or line ends.
    Null and empty texts have no words; a null language is ``und``.  Repeated
    rows count each time.  Equal scores are ordered by ``a``, then by phrase.
    Columns other than ``text`` and ``lang`` are ignored.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    docs = docs.withColumn("_code", F.xxhash64("lang"))
    words = docs.mapInArrow(_word_rows, "lang string, word string, code long, count long")
    words = T.stored(words.groupBy("lang", "word", "code").agg(F.sum("count").alias("count")), "corpus-words")
    runs = T.stored(frequent_runs(docs, words, least), "frequent-runs")

    pairs, triples = runs.where("c is null").drop("c"), runs.where("c is not null")
    known = words.where(F.col("count") >= least)
    first, second, third = (known.select(F.col("code").alias(c), F.col("count").alias(f"_{c}"), F.col("word").alias(f"_{c}_word")) for c in "abc")
    longer = triples.select("a", "b", "count").union(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "count"))
    longer = longer.groupBy("a", "b").agg(F.max("count").alias("_longer"))
    two = pairs.join(longer, ["a", "b"], "left").where(F.col("_longer").isNull() | (100 * F.col("_longer") < covered * F.col("count")))
    two = two.join(first, "a").join(second, "b").select(
        "a", F.concat_ws(" ", "_a_word", "_b_word").alias("phrase"), F.col("count").alias("_n"), F.col("_a").alias("l"), F.col("_b").alias("r"),
        _score(F.col("count"), F.col("_a"), F.col("_b")).alias("score"))

    heads, tails = pairs.select("a", "b", F.col("count").alias("_head")), pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("count").alias("_tail"))
    three = triples.join(heads, ["a", "b"]).join(tails, ["b", "c"]).join(first, "a").join(second, "b").join(third, "c")
    early, late = _score(F.col("count"), F.col("_a"), F.col("_tail")), _score(F.col("count"), F.col("_head"), F.col("_c"))
    cut = F.when(early <= late, F.struct(F.col("_a").alias("l"), F.col("_tail").alias("r"), early.alias("score"))).otherwise(
        F.struct(F.col("_head").alias("l"), F.col("_c").alias("r"), late.alias("score")))
    three = three.select("a", F.concat_ws(" ", "_a_word", "_b_word", "_c_word").alias("phrase"), F.col("count").alias("_n"), cut.alias("_cut")).select(
        "a", "phrase", "_n", "_cut.*")

    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    found = two.union(three).join(known.select(F.col("code").alias("a"), "lang"), "a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("_n"), "phrase"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang")
    return found.select("lang", "rank", "phrase", F.col("_n").alias("a"), "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest phrases of every language of the corpus."""
    return phrase_scores(read_table(spark, data_dir, "documents"))
