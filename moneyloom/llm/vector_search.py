"""Exact top-k search by inner product over an impact-ordered index.

Vectors are whole numbers.  Measured from the end of its range that a query
favours, a component is never negative; this distance is its impact, and sorted
into levels it gives posting segments of equal impact.  A search adds up segments
from the highest level down and knows for every vector a lower and an upper bound
of its score.  It stops when the bounds prove that few vectors can still be
among the best, and scores those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

SCALE = 1024
BEST = 10
EVERY = 100
#: Impact levels of a component, and the rounds in which a search takes them; it looks for a proof after each round.
LEVELS, ROUNDS = 256, 8
#: Vectors in a part of the index, and queries that are broadcast or compared at once.
PART = 8_192
BROADCAST_QUERIES, TOGETHER = 8_192, 256
#: The search may stop once this many times the wanted number of vectors are still possible.
POSSIBLE = 40


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``whole``: every component times ``scale``, rounded down.

    Vectors that are null, lack an id, or hold a null or non-finite component
    are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole"))


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix; missing components are 0."""
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width).astype(np.int64)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def build_index(vectors: DataFrame, width: int) -> DataFrame:
    """Stored index, a row for each part: ids, vectors, and posting segments from the highest impact down.

    ``places`` holds the vectors' places segment by segment; a segment has its
    level, its component (those measured from the top end follow the others) and
    its end in ``places``.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PART):
                batch = whole.slice(at, PART)
                x = _matrix(batch.column("whole"), width)
                low, high = x.min(axis=0), x.max(axis=0)
                step = int((high - low).max(initial=0)) // LEVELS + 1
                level = np.hstack([x - low, high - x]) // step
                order = np.lexsort((np.tile(np.arange(2 * width), len(x)), -level.ravel()))
                place, component = np.divmod(order, 2 * width)
                sorted_level = level.ravel()[order]
                last = np.flatnonzero(np.append(np.diff(sorted_level * (2 * width) - component) != 0, True)) if len(order) else order
                segments = np.stack([sorted_level[last], component[last], last + 1], axis=1)
                cells = [batch.column("vec_id").to_numpy().astype("<i8"), x.astype("<i8"), place.astype("<u2"), segments.astype("<i8")]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in cells] + [pa.array([step])], names=["ids", "vectors", "places", "segments", "step"])

    return T.stored(vectors.mapInArrow(build, "ids binary, vectors binary, places binary, segments binary, step long"), "vector-index")


def search_part(queries: np.ndarray, x: np.ndarray, places: np.ndarray, segments: np.ndarray, step: int, best: int) -> list[np.ndarray]:
    """For each query the places of all vectors that can be among the ``best`` of this part."""
    n = len(x)
    if n <= best:
        return [np.arange(n)] * len(queries)
    weight = np.vstack([np.maximum(queries, 0).T, np.maximum(-queries, 0).T]).astype(np.float64)
    total = weight.sum(axis=0)
    found, met = np.zeros((n, len(queries))), np.zeros((n, len(queries)))

    def possible(some: slice, below: int) -> np.ndarray:
        """Vectors whose upper bound reaches the lower bound of the last of the best; what they have not met is at most ``below``."""
        sums, weights = found[:, some], met[:, some]
        sure = np.partition(sums, n - best, axis=0)[n - best]
        return sums + (step - 1) * weights + below * (total[some] - weights) >= sure

    levels, components, ends = segments.T
    sizes = np.diff(ends, prepend=0)
    lowest = levels[0] * np.arange(ROUNDS - 1, -1, -1) // ROUNDS
    first = 0
    for last in np.unique(np.searchsorted(-levels, -lowest, side="right")).tolist():
        # The postings of these segments as a matrix, so that one product adds them up for all queries.
        here = slice(first, last)
        cells = places[ends[first] - sizes[first] : ends[last - 1]], np.repeat(components[here], sizes[here])
        postings = np.zeros((n, len(weight)))
        postings[cells] = 1
        met += postings @ weight
        postings[cells] = np.repeat(levels[here] * step, sizes[here])
        found += postings @ weight
        first, done = last, last == len(levels)
        # The proof must hold for every query, so one that fails it saves the others.
        below = max(0, int(levels[last - 1]) * step - 1)
        if done or possible(slice(0, 1), below).sum() <= POSSIBLE * best:
            left = possible(slice(None), below)
            if done or left.sum(axis=0).max() <= POSSIBLE * best:
                break
    return [np.flatnonzero(p) for p in left.T]


def top_products(index: DataFrame, queries: DataFrame, width: int, best: int = BEST) -> DataFrame:
    """The ``best`` vectors for each query by inner product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Ties go to the smaller id.  Vectors with the query's own id are no
    candidates.  Of several queries with one id the smallest vector counts.
    Queries are broadcast in blocks of a fixed size.
    """
    queries = T.stored(queries.groupBy("vec_id").agg(F.min("whole").alias("whole")), "search-queries")
    blocks = max(1, -(-queries.count() // BROADCAST_QUERIES))
    parts = max(1, index.count())
    spark, found = index.sparkSession, None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        whole = pa.concat_arrays(rows.column("whole").chunks)
        shared = spark.sparkContext.broadcast((rows.column("vec_id").to_numpy(), _matrix(whole, width)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, wanted = shared.value
            for batch in batches:
                for row in batch.to_pylist():
                    ids, x = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"], "<i8").reshape(-1, width)
                    places, segments = np.frombuffer(row["places"], "<u2"), np.frombuffer(row["segments"], "<i8").reshape(-1, 3)
                    for at in range(0, len(names), TOGETHER):
                        some = wanted[at : at + TOGETHER]
                        out = []
                        # One more than asked for: the query itself may be among them, and its repeats.
                        own = max(1, int(np.isin(ids, names[at : at + TOGETHER]).any()) * int(np.unique(ids, return_counts=True)[1].max()))
                        for name, q, near in zip(names[at : at + TOGETHER], some, search_part(some, x, places, segments, row["step"], best + own), strict=True):
                            near = near[ids[near] != name]
                            scores = x[near] @ q
                            top = np.lexsort((ids[near], -scores))[:best]
                            out.append((np.full(len(top), name), ids[near][top], scores[top]))
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

        # By range, as parts dealt out at random would share tasks.
        part = index.repartitionByRange(parts, "ids").mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    width = vectors.agg(F.max(F.size("whole"))).first()[0] or 1
    return top_products(build_index(vectors, width), vectors.where(F.col("vec_id") % EVERY == 0), width)
