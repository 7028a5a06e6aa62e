"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of five-word shingles and 252 minima of hashed
   shingles.  Bands of minima propose candidates; of each minimum only two
   mixed bits are kept, packed into 64 bytes.
2. Texts with equal sets count once.  Texts that share a band and whose packed
   signatures don't rule them out are gathered into groups, so that chance hits
   don't chain unlike texts together.
3. Within a group, packed signatures are compared by counting bits, corrected
   for chance agreement; pairs near the threshold or above are confirmed on their
   full sets.  Large groups are dealt out as pairs of blocks.
4. Confirmed links form the final components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.llm.components import connected_components
from moneyloom.llm.words import WordHasher, mix, shingles
from moneyloom.sources.tables import read_table

SHINGLE_WORDS = 5
#: 36 bands of 7 minima miss a pair of similarity 0.85 once in a million times, one of 0.80 once in 5,000.
BANDS, BAND_ROWS = 36, 7
MINIMA = BANDS * BAND_ROWS
BITS = 2
#: Pairs whose estimate lies this far below the threshold are not confirmed: five standard errors.
MARGIN = 0.15
#: Fewest texts in a block of a candidate group; bands that at most so many texts share are checked before groups form.
LEAST_BLOCK = 100

_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)
_ODD_BITS = np.uint64(0x5555555555555555)


def minima_of(sets: list[np.ndarray]) -> np.ndarray:
    """``MINIMA`` rows of minima, a column for each of the non-empty sets."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * a + b, starts) for a, b in zip(_FACTORS, _OFFSETS, strict=True)])


def band_keys(minima: np.ndarray) -> np.ndarray:
    """A key for each set (row) and band (column)."""
    keys = []
    for band in range(BANDS):
        key = np.full(minima.shape[1], band + 1, np.uint64)
        for row in minima[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
            key = mix(key * np.uint64(31) + row)
        keys.append(key)
    return np.stack(keys, axis=1)


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, 64 bytes for each set.

    Minima are mixed first: their own lowest bits follow from those of the
    shingle, so that two small sets would agree by chance too often or too rarely.
    """
    low = np.zeros((minima.shape[1], 256), np.uint8)
    low[:, :MINIMA] = (mix(minima.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).T
    cells = low.reshape(-1, 64, 4)
    return cells[:, :, 0] | cells[:, :, 1] << 2 | cells[:, :, 2] << 4 | cells[:, :, 3] << 6


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (8 numbers of 64 bits each), less what agrees by chance."""
    differ = one ^ many
    unequal = np.bitwise_count((differ | differ >> np.uint64(1)) & _ODD_BITS).sum(axis=-1)
    chance = 1 / (1 << BITS)
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = [shingles(words, SHINGLE_WORDS) for words in hasher.words(batch.column("text").to_pylist())]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            ids = np.zeros(len(sets), np.uint64)
            keys, bits = np.zeros((0, BANDS), np.uint64), np.zeros((0, 64), np.uint8)
            if len(full):
                held = [sets[k] for k in full]
                ids[full] = np.add.reduceat(mix(np.concatenate(held) ^ np.uint64(977)), np.cumsum([0, *sizes[full][:-1]]))
                minima = minima_of(held)
                keys, bits = band_keys(minima), packed_bits(minima)
            none = sizes == 0
            edges = np.concatenate([[0], np.cumsum(~none) * BANDS]).astype(np.int32)
            data = iter(bits)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("_row"), pa.array(sizes, pa.int64()),
                pa.array(ids.view(np.int64), mask=none),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(keys.ravel().view(np.int64))),
                pa.array([None if empty else next(data).tobytes() for empty in none], pa.binary()),
            ], names=["doc_id", "_row", "n_shingles", "_set", "_bands", "_bits"])


def alike(ids: np.ndarray, bits: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links between texts whose signatures may reach a similarity; as ``linked``, no more than join them."""
    of = np.arange(len(ids))
    for one in range(len(ids) - 1):
        others = one + 1 + np.flatnonzero(estimated_similarity(bits[one], bits[one + 1 :]) >= least)
        for other in others:
            if of[other] != of[one]:
                of[of == of[other]] = of[one]
                yield int(ids[one]), int(ids[other])


def linked(ids: list[int], sets: list[np.ndarray], bits: np.ndarray, first: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the texts of one block pair; not one for every similar pair, but no component is left in parts.

    ``first`` marks the texts of the first block, which are compared with those
    of the second; without a second block all are compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    of = np.arange(len(ids))
    within = bool(first.all())
    for one in np.flatnonzero(first):
        others = np.arange(one + 1, len(ids)) if within else np.flatnonzero(~first)
        others = others[of[others] != of[one]]
        others = others[estimated_similarity(bits[one], bits[others]) >= percent / 100 - MARGIN]
        if not len(others):
            continue
        mark = np.zeros(codes.max() + 1, bool)
        mark[codes[starts[one] : starts[one + 1]]] = True
        common = np.array([np.count_nonzero(mark[codes[starts[k] : starts[k + 1]]]) for k in others])
        for other in others[100 * common >= percent * (sizes[one] + sizes[others] - common)]:
            if of[other] != of[one]:
                of[of == of[other]] = of[one]
                yield ids[one], ids[other]


def _confirm(percent: int):
    """Task that reads the block pairs one after the other and returns their links."""
    def links(rows: list[tuple], hasher: WordHasher) -> pd.DataFrame:
        rows = list({r[0]: r for r in rows}.values())
        sets = [shingles(w, SHINGLE_WORDS) for w in hasher.words(r[1] for r in rows)]
        bits = np.frombuffer(b"".join(r[2] for r in rows), np.uint64).reshape(-1, 8)
        first = np.array([r[3] for r in rows], bool)
        return pd.DataFrame(linked([r[0] for r in rows], sets, bits, first, percent), columns=["a", "b"], dtype="int64")

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, key, rows = WordHasher(), None, []
        for batch in batches:
            columns = (batch[c].array for c in ("_group", "_i", "_j", "_set", "text", "_bits", "_first"))
            for group, i, j, *row in zip(*columns, strict=True):
                if (group, i, j) != key:
                    if len(rows) > 1:
                        yield links(rows, hasher)
                    key, rows = (group, i, j), []
                rows.append(row)
        if len(rows) > 1:
            yield links(rows, hasher)

    return confirm


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all sets that may be similar to another one; ``sets`` has ``_set``, ``_bands`` and ``_bits``.

    A band that more than ``LEAST_BLOCK`` sets share joins them all.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch.column("_members"):
                ids, bits = members.values.flatten()
                signatures = np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(-1, 8)
                found += alike(ids.to_numpy(), signatures, percent / 100 - MARGIN)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    banded = sets.select("_set", F.explode("_bands").alias("_key"))
    leaders = T.stored(banded.groupBy("_key").agg(F.min("_set").alias("a"), F.count("*").alias("_n")).where("_n > 1"), "band-leaders")
    shared = T.stored(banded.join(leaders, "_key"), "shared-bands")
    large = shared.where(F.col("_n") > LEAST_BLOCK).select("a", F.col("_set").alias("b"))
    # Similar texts share many bands with the same others, and each such company is checked once.
    small = shared.where(F.col("_n") <= LEAST_BLOCK).groupBy("_key").agg(F.sort_array(F.collect_list("_set")).alias("_sets"))
    small = small.groupBy(F.xxhash64("_sets").alias("_band")).agg(F.first("_sets").alias("_sets"))
    members = small.select("_band", F.explode("_sets").alias("_set")).join(sets.select("_set", "_bits"), "_set")
    members = members.groupBy("_band").agg(F.collect_list(F.struct("_set", "_bits")).alias("_members"))
    return connected_components(large.union(members.select("_members").mapInArrow(check, "a long, b long")))


def _groups(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Stored signatures of all rows, and the representative and smallest id of each component of sets."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text")
    schema = "doc_id long, _row long, n_shingles long, _set long, _bands array<long>, _bits binary"
    signed = T.stored(rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(_signatures, schema), "signatures")

    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    sets = signed.where("_set is not null").groupBy("_set").agg(F.min(own).alias("_own"), F.first("_bands").alias("_bands"), F.first("_bits").alias("_bits"))
    sets = T.stored(sets, "distinct-sets")
    groups = candidate_groups(sets, percent)

    # Blocks grow with the square root of a group, and so does the number of blocks that a text meets.
    counts = groups.groupBy("root").agg(F.count("*").alias("_n"))
    block = F.greatest(F.lit(LEAST_BLOCK), 2 * F.sqrt("_n"))
    counts = T.stored(counts.select("root", F.ceil(F.col("_n") / block).cast("int").alias("_blocks")), "group-sizes")
    members = groups.join(counts, "root").join(sets.select(F.col("_set").alias("node"), F.col("_own._row").alias("_row"), "_bits"), "node")
    members = members.select("_row", F.col("node").alias("_set"), F.col("root").alias("_group"), "_bits", "_blocks", F.pmod(F.xxhash64("node"), "_blocks").cast("int").alias("_mine"))
    members = T.stored(members, "group-members")

    texts = rows.select("_row", "text").join(members, "_row")
    dealt = texts.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "_group", F.least("_mine", "_other").alias("_i"), F.greatest("_mine", "_other").alias("_j"), "_set", "text", "_bits",
        (F.col("_mine") <= F.col("_other")).alias("_first"))
    keys = ["_group", "_i", "_j"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_confirm(percent), "a long, b long")
    roots = connected_components(links)

    joined = sets.select("_set", "_own").join(roots.toDF("_set", "_root"), "_set", "left").withColumn("_root", F.coalesce("_root", "_set"))
    joined = T.stored(joined, "set-roots")
    chosen = T.stored(joined.groupBy("_root").agg(F.min("_own").alias("_chosen")), "chosen-rows")
    return signed, joined.select("_set", "_root").join(chosen, "_root").select("_set", "_chosen")


def near_duplicate_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two texts are linked when they share ``percent`` of their joint shingles;
    ``component_id`` is the smallest id that links lead to, and that document is
    ``kept``.  Null and empty texts have no shingles, are linked with nothing and
    kept.  Rows with a null id take part; they are kept only where no row of the
    component has an id.  Other input columns are ignored.
    """
    signed, chosen = _groups(docs, percent)
    found = signed.select("doc_id", "n_shingles", "_set").join(chosen, "_set", "left")
    component = F.when(F.col("_chosen").isNull(), F.col("doc_id")).otherwise(F.col("_chosen.doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each component, that with the smallest id; rows equal in id and text count once."""
    signed, chosen = _groups(docs, percent)
    kept = signed.join(chosen, "_set", "left").where("_chosen is null or _chosen._row = _row").select("_row").distinct()
    kept = T.stored(kept, "kept-rows").withColumnRenamed("_row", "_kept")
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = rows.join(kept, rows["_row"] == kept["_kept"], "left_semi")
    once = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return rows.withColumn("_once", once).where("_once = 1").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), percent=85)
