"""Score the quality of texts by the labels of their nearest neighbours.

Texts become latent-semantic vectors: weighted counts of hashed byte trigrams
and of surface patterns, projected on the main directions of a labelled sample.
The sample's vectors are broadcast; every text is compared with all of them in
blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

#: Labelled texts that are learned from: this many of them, chosen by hash.
SAMPLE = 4_000
TRIGRAMS, SHAPES = 2_048, 1_000
DIRECTIONS = 64
NEIGHBOURS = 15
ACCEPTED = 0.3
#: Bytes whose terms are counted together.
CHUNK = 1 << 20

# Classes of bytes in surface patterns: white space, small letters and bytes of other alphabets, capitals, digits,
# sentence marks, and six groups of other signs.
_CLASS = np.full(256, 9, np.uint32)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123] = _CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
for _group, _signs in enumerate((b".,;:'", b"!?", b"#%&*$", b"|/\\", b"<>{}[]"), start=4):
    _CLASS[list(_signs)] = _group


def term_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of byte trigrams and of patterns of three byte classes, a row for each text.

    The last column counts repeats: places where a text has the same 8 bytes as
    one word before.
    """
    width = TRIGRAMS + SHAPES + 1
    out = np.zeros((len(texts), width), np.float32)
    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        for at in range(0, len(data), CHUNK):
            raw = np.frombuffer(data[max(0, at - 2) : at + CHUNK], np.uint8)
            if len(raw) < 3:
                continue
            wide = raw.astype(np.uint32)
            code = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2_654_435_761) >> np.uint32(21)
            out[row, :TRIGRAMS] += np.bincount(code, minlength=TRIGRAMS)
            kind = _CLASS[raw]
            out[row, TRIGRAMS:-1] += np.bincount(kind[:-2] * 100 + kind[1:-1] * 10 + kind[2:], minlength=SHAPES)
        words = data.split()
        out[row, -1] = sum(map(bytes.__eq__, words, words[1:]))
    return out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times rarity; trigrams and patterns each with length 1."""
    weighted = np.sqrt(counts) * rarity
    for part in (slice(0, TRIGRAMS), slice(TRIGRAMS, None)):
        length = np.linalg.norm(weighted[:, part], axis=1, keepdims=True)
        weighted[:, part] /= np.maximum(length, 1e-9)
    return weighted


@dataclass
class NeighbourModel:
    """Labelled vectors and the projection that made them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, seed: int = 5) -> NeighbourModel:
        rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
        rows = _weighted(counts, rarity)
        # Randomised singular vectors: a few products with a thin random matrix find the main directions.
        basis = np.random.default_rng(seed).standard_normal((rows.shape[1], min(DIRECTIONS + 16, len(rows)))).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
        directions = basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T[:, :DIRECTIONS]
        model = cls(rarity, directions.astype(np.float32), np.empty(0), labels.astype(np.float32))
        model.vectors = model.project(counts)
        return model

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = _weighted(counts, self.rarity) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, by similarity; the sample's mean where a text is like none."""
        near = self.project(term_counts(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        votes = (weight * self.labels[best]).sum(axis=1)
        return np.where(total > 0, votes / np.where(total > 0, total, 1), self.labels.mean())


def held_out() -> F.Column:
    """Rows that are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourModel | None:
    """Learn from up to ``sample`` labelled documents that are not held out; None if there are none.

    Labels without a document don't count.  Of several texts or labels under one
    id, the first text in order and the higher label are learned from.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.where(~held_out()).join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64(F.lit(3), "doc_id")).limit(sample)
    rows = docs.select("doc_id", "text").join(T.stored(known, "quality-labels"), "doc_id")
    rows = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("quality").alias("quality"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                # Counts above 65,535 change nothing once damped and scaled.
                counts = np.minimum(term_counts(part.column("text").to_pylist()), 65_535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array([c.tobytes() for c in counts], pa.binary())], names=["doc_id", "quality", "counts"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, counts binary"
    found = sorted(rows.withColumn("quality", F.col("quality").cast("int")).mapInArrow(count, schema).collect())
    if not found:
        return None
    counts = np.frombuffer(b"".join(r.counts for r in found), np.uint16).reshape(len(found), -1)
    return NeighbourModel.fit(counts.astype(np.float32), np.array([r.quality for r in found]))


def score_quality(docs: DataFrame, model: NeighbourModel | None) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every document.

    A null or empty text scores the mean label of the sample; without any
    labelled document every score is 0.5.  An input column ``quality_score`` is
    replaced.
    """
    docs = T.without(docs, ["quality_score"])
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = shared.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*part.schema.names, "quality_score"])

    return docs.mapInArrow(score, ST.StructType([*docs.schema.fields, ST.StructField("quality_score", ST.DoubleType())]))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``ACCEPTED``."""
    return score_quality(docs, fit_quality(docs, labels)).where(F.col("quality_score") >= ACCEPTED).select(*docs.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
