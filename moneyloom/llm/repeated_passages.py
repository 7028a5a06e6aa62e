"""Remove long passages that an earlier document already holds, by parsing every document against the corpus.

Each text is factored against a reference made of the first occurrence of every
phrase in the corpus:

1. A phrase is a stretch of overlapping windows that share an anchor, the
   smallest hash of a few words within the window.  Equal windows have equal
   anchors wherever they stand, so an anchor names the one block of the
   reference that can hold its windows.
2. A phrase that an earlier document holds as a whole is a long factor, and all
   of it repeats.
3. Repeats that begin or end inside a phrase are found at the factors'
   boundaries: where one anchor leads several different phrases, the first
   occurrence of each is compared window by window.
4. Overlapping factors join into spans, which are cut out of the text.

Copies of a phrase count once from the first shuffle on, so a passage that a
third of all documents share costs no more than one that two share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moneyloom.llm import tables as T
from moneyloom.llm.words import WordHasher, mix
from moneyloom.sources.tables import read_table

#: Shortest passage that counts as a repeat, in words.
LEAST_WORDS = 50
RESULTS = ("n_words", "n_removed", "spans", "kept_text")
#: Words handled at once; a longer text is handled by itself.
BATCH_WORDS = 1 << 19
#: Documents without an id come after all others.
_LAST = (1 << 63) - 1


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` neighbouring words, built from runs of half the length."""
    out, done, power, reach = None, 0, words, 1
    while True:
        if width & reach:
            if out is None:
                out = power
            else:
                n = len(words) - done - reach + 1
                out = mix(out[:n] * np.uint64(3) + power[done : done + n])
            done += reach
        if done == width:
            return out
        power = mix(power[:-reach] * np.uint64(5) + power[reach:])
        reach *= 2


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def phrases_of(texts: list[np.ndarray], least: int) -> tuple[np.ndarray, ...]:
    """Phrases of several texts: number of the text, anchor, content hash, first window and number of windows."""
    sizes = np.array([len(t) for t in texts])
    long = np.flatnonzero(sizes >= least)
    if not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    flat, held = np.concatenate([texts[k] for k in long]), sizes[long]
    seed = max(1, 2 * least // 5)
    windows, anchors = run_hashes(flat, least), sliding_minima(run_hashes(flat, seed), least - seed + 1)
    starts = np.cumsum(held) - held
    count = held - least + 1
    of = np.repeat(np.arange(len(long)), count)
    place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[of] + place
    windows, anchors = windows[at], anchors[at]
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])]))
    lengths = np.diff(np.append(first, len(of)))
    step = (np.arange(len(of)) - np.repeat(first, lengths)).astype(np.uint64)
    content = np.add.reduceat(mix(windows + step * np.uint64(0x9E3779B97F4A7C15)), first)
    return long[of[first]], anchors[first], content, place[first], lengths


def _in_batches(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Hashed words of the batch's texts, as many texts at a time as hold ``BATCH_WORDS``; with the first text's row."""
    start, texts, held = 0, [], 0
    for words in hasher.words(batch.column("text").to_pylist()):
        texts.append(words)
        held += len(words)
        if held >= BATCH_WORDS:
            yield start, texts
            start, texts, held = start + len(texts), [], 0
    if texts:
        yield start, texts


def _phrase_rows(least: int):
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=False)
        for batch in batches:
            docs, rows = (batch.column(c).to_numpy() for c in ("_doc", "_row"))
            for start, texts in _in_batches(batch, hasher):
                of, anchors, content, first, count = phrases_of(texts, least)
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[start + of]), pa.array(rows[start + of]), pa.array(anchors.view(np.int64)), pa.array(content.view(np.int64)),
                    pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                ], names=["_doc", "_row", "anchor", "phrase", "first", "windows"])

    return phrases


def _window_rows(least: int):
    """Single windows of the phrases listed in ``_open``."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=False)
        for batch in batches:
            docs, rows, lists = batch.column("_doc").to_numpy(), batch.column("_row").to_numpy(), batch.column("_open")
            for start, texts in _in_batches(batch, hasher):
                for k, words in enumerate(texts, start):
                    hashes = run_hashes(words, least)
                    at = np.concatenate([np.arange(p["first"], p["first"] + p["windows"]) for p in lists[k].as_py()])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(at), docs[k])), pa.array(np.full(len(at), rows[k])), pa.array(hashes[at].view(np.int64)), pa.array(at.astype(np.int32)),
                    ], names=["_doc", "_row", "window", "first"])

    return windows


def _cut(least: int):
    """Task that removes the covered words of each text."""
    def cut(text: str | None, factors: list[dict] | None) -> tuple[int, int, list[dict], str]:
        words = (text or "").encode("utf-8", "replace").split()
        if not factors:
            return len(words), 0, [], b" ".join(words).decode()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, [f["first"] for f in factors], 1)
        np.add.at(change, [f["first"] + f["windows"] + least - 1 for f in factors], -1)
        keep = np.cumsum(change[:-1]) == 0
        edge = np.flatnonzero(np.diff(~keep, prepend=False, append=False)).tolist()
        spans = [{"start": a, "words": b - a} for a, b in zip(edge[::2], edge[1::2], strict=True)]
        return len(words), int(len(keep) - keep.sum()), spans, b" ".join(compress(words, keep)).decode()

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())])), pa.string()]

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                done = [cut(t, f) for t, f in zip(batch.column("text").to_pylist(), batch.column("_factors").to_pylist(), strict=True)]
                found = [pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("_in"), *found], names=["_in", *RESULTS])

    return cut_all


def repeated_factors(texts: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Factors of each text that stand in an earlier document.

    ``texts`` has ``_doc`` (the order of the documents), ``_row`` (what tells
    texts apart) and ``text``.  Returns ``_row``, ``first`` and ``windows``: so
    many windows of ``least`` words, from the word ``first`` on, repeat.
    """
    schema = "_doc long, _row long, anchor long, phrase long, first int, windows int"
    phrases = T.stored(texts.mapInArrow(_phrase_rows(least), schema), "phrases")
    known = phrases.groupBy("anchor", "phrase").agg(F.min("_doc").alias("_first_doc"), F.max("_doc").alias("_last_doc"))
    known = T.stored(known, "distinct-phrases")
    anchors = known.groupBy("anchor").agg(F.count("*").alias("_phrases"), F.min("_first_doc").alias("_from"), F.max("_last_doc").alias("_to"))
    shared = anchors.where("_from < _to").select("anchor", (F.col("_phrases") > 1).alias("_several"))
    reference = T.stored(known.join(shared, "anchor").drop("_last_doc"), "reference-phrases")
    placed = phrases.join(reference, ["anchor", "phrase"]).where("_doc > _first_doc or _several")
    placed = T.stored(placed.select("_doc", "_row", "first", "windows", (F.col("_doc") > F.col("_first_doc")).alias("_whole")), "placed-phrases")

    pending = placed.where("not _whole").groupBy("_row").agg(F.collect_set(F.struct("first", "windows")).alias("_open"))
    windows = texts.join(pending, "_row").select("_doc", "_row", "text", "_open")
    windows = T.stored(windows.mapInArrow(_window_rows(least), "_doc long, _row long, window long, first int"), "boundary-windows")
    earliest = windows.groupBy("window").agg(F.min("_doc").alias("_first_doc"), F.max("_doc").alias("_last_doc"))
    # Stored, so that Spark can split the other side of the join where very many phrases hold one window.
    earliest = T.stored(earliest.where("_first_doc < _last_doc").drop("_last_doc"), "earliest-windows")
    partial = windows.join(earliest, "window").where("_doc > _first_doc").select("_row", "first", F.lit(1).alias("windows"))
    return placed.where("_whole").select("_row", "first", "windows").union(partial)


def without_repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Every document with the passages cut out that a document with a smaller ``doc_id`` holds.

    A word goes if it lies in ``least`` neighbouring words that also stand, with
    the same letters, in an earlier document; what was removed there doesn't
    matter.  Adds ``n_words``, ``n_removed``, ``spans`` (first word from 0 and
    number of words of each removed stretch) and ``kept_text``, the other words
    joined by single spaces.

    Null and empty texts have no words and an empty ``kept_text``; texts of
    fewer than ``least`` words stay whole.  Documents without an id come last and
    are not compared with each other, nor are rows that share an id.  Repeated
    rows each get the same result.  An empty table gives an empty result.  Input
    columns named like a result are replaced, all others pass through.
    """
    docs = T.without(docs, RESULTS)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_doc"), F.xxhash64("doc_id", "text").alias("_row"), "text")
    once = texts.where(F.length("text") >= 2 * least - 1)
    found = repeated_factors(once, least).groupBy("_row").agg(F.collect_set(F.struct("first", "windows")).alias("_factors"))
    found = T.stored(found, "repeated-factors")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_in"), F.xxhash64("doc_id", "text").alias("_row"), "text")
    rows = rows.join(found, "_row", "left").select("_in", "text", "_factors")
    results = "n_words long, n_removed long, spans array<struct<start:int,words:int>>, kept_text string"
    schema = rows.select("_in").schema
    for field in StructType.fromDDL(results):
        schema = schema.add(field)
    return rows.mapInArrow(_cut(least), schema).select("_in.*", *RESULTS)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and the checksum of what is left of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
