"""Audit how the vocabularies of a corpus' sources differ.

Terms are counted where the texts lie.  Each task keeps a slice of texts as one
Arrow buffer and a pointer to the start of every term in it, and sorts the
pointers by the bytes they point at: first by eight bytes, then, where those are
equal, by the next eight.  Runs of equal terms give their count for each source
and the number of documents that hold them.  Spark adds the slices up.

Shares are whole numbers, in billionths, and every division rounds down, so the
figures don't depend on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

#: Documents of a language that must hold a term, and terms reported for each source.
LEAST_DOCUMENTS, MOST_TERMS = 3, 200
#: Bytes of text sorted at once.
SLICE = 1 << 23
#: Steps of eight bytes by which pointers are sorted; the few terms still equal then are compared whole.
STEPS = 8

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x80) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES | 0x20, _BYTES).astype(np.uint8)


def term_pointers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every term in a buffer: the longest runs of letters and non-ASCII characters."""
    edge = np.flatnonzero(np.diff(_LETTER[data].view(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2] - edge[::2]


def equal_terms(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A number for every pointer; equal numbers for equal terms."""
    padded = np.concatenate([data, np.zeros(8 * STEPS, np.uint8)])
    run = np.zeros(len(start), np.int64)
    open_ones = np.arange(len(start))
    if not len(start):
        return run
    for step in range(STEPS):
        at, left = start[open_ones] + 8 * step, np.clip(size[open_ones] - 8 * step, 0, 8)
        key = np.zeros(len(at), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | np.where(k < left, padded[np.minimum(at + k, len(padded) - 1)], 0).astype(np.uint64)
        order = np.argsort(key, kind="stable") if step == 0 else np.lexsort((key, run[open_ones]))
        key, before, open_ones = key[order], run[open_ones][order], open_ones[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (before[1:] != before[:-1])])
        group = np.cumsum(new) - 1
        longer = size[open_ones] > 8 * (step + 1)
        # Terms that end here and terms that go on are different ones; each run is named by its first pointer.
        for part in (~longer, longer):
            name = np.zeros(group[-1] + 1, np.int64)
            name[group[part][::-1]] = open_ones[part][::-1]
            run[open_ones[part]] = name[group[part]]
        open_ones = open_ones[longer & ~(new & np.append(new[1:], True))]
        if not len(open_ones):
            return run
    named: dict[tuple, int] = {}
    for k in open_ones.tolist():
        rest = data[start[k] + 8 * STEPS : start[k] + size[k]].tobytes()
        run[k] = named.setdefault((int(run[k]), rest), k)
    return run


def _slice_counts(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Count and documents of every term of each group of texts; the texts stand in the order of their groups."""
    data = _LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    start, size = term_pointers(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    of = np.searchsorted(ends, start, side="right")
    run = equal_terms(data, start, size)
    # Texts of one group are neighbours: sorted by term and text, each term's pointers lie group by group.
    places = np.sort(run.astype(np.uint64) * np.uint64(len(texts)) + of.astype(np.uint64))
    term, text = (places // np.uint64(len(texts))).astype(np.int64), (places % np.uint64(len(texts))).astype(np.int64)
    group = groups[text]
    new_term = np.diff(term, prepend=-1) != 0
    first = np.flatnonzero(new_term | (np.diff(group, prepend=-1) != 0))
    documents = np.add.reduceat((new_term | (np.diff(text, prepend=-1) != 0)).astype(np.int64), first) if len(first) else first
    count = np.diff(np.append(first, len(places)))
    at, length = start[term[first]], size[term[first]]
    offsets = np.concatenate([[0], np.cumsum(length)])
    letters = data[np.repeat(at - offsets[:-1], length) + np.arange(offsets[-1])]
    terms = pa.Array.from_buffers(pa.large_utf8(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    return group[first], count, documents, terms.cast(pa.utf8())


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the terms of each language and source, slice by slice."""
    held: list[tuple[str, str, bytes]] = []
    size = 0

    def counted() -> pa.RecordBatch:
        held.sort(key=lambda row: row[:2])
        names = list(dict.fromkeys(row[:2] for row in held))
        number = {name: k for k, name in enumerate(names)}
        group, count, documents, terms = _slice_counts([row[2] for row in held], np.array([number[row[:2]] for row in held]))
        langs, sources = (pa.array([name[k] for name in names], pa.string()).take(pa.array(group)) for k in (0, 1))
        return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(count, pa.int64()), pa.array(documents, pa.int64())],
                                          names=["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            held.append((lang, source, text.encode("utf-8", "replace")))
            size += len(held[-1][2])
            if size >= SLICE:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """``count`` and ``documents`` of every ``term`` for each ``lang`` and ``source``, which must not be null."""
    schema = "lang string, source string, term string, count long, documents long"
    counted = docs.select("lang", "source", "text").mapInArrow(_term_rows, schema)
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down."""
    wide = (count.cast("decimal(20,0)") + 1) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", wide, total + terms) + 1


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _sum_of(value: str) -> Column:
    return F.sum(F.expr(value).cast("decimal(20,0)"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How far each source's use of words lies from that of others, and the terms it uses more than its language.

    A term is a run of letters A-Z in either case and non-ASCII characters.  A
    language's vocabulary are the terms that ``least_documents`` of its documents
    hold.  With p and q the smoothed shares of a term, (p - q)^2 / q measures
    its part in the gap.  Rows with part ``pair`` sum that over the vocabulary
    for every other source of the language; rows with part ``term`` list the
    source's own terms, at most ``most_terms``, by their gap to the language.

    Null texts, languages and sources count as empty ones; a source without
    terms has shares like any other.  Each row is a document, repeated or not.
    Ranks order equal values by ``item``.  Columns other than ``text``, ``lang``
    and ``source`` are ignored.  An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = T.stored(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("documents").alias("_held"), F.sum("count").alias("_count"), F.collect_list(F.struct("source", "count")).alias("_in"))
    terms = T.stored(terms.where(F.col("_held") >= least_documents).drop("_held"), "vocabulary")

    whole = terms.groupBy("lang").agg(F.count("*").alias("_terms"), F.sum("_count").alias("_lang_total"))
    cells = terms.select("lang", "term", "_count", F.explode("_in").alias("_cell")).select("lang", "term", "_count", "_cell.source", "_cell.count")
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("_total"), F.count("*").alias("_own"))
    zero = F.lit(0).cast("long")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(whole, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("_total", "_own", "_terms", "_lang_total")])
    # Without a vocabulary no share is ever used.
    groups = T.stored(groups.withColumn("_none", F.when(F.col("_terms") > 0, _share(zero, F.col("_total"), F.col("_terms")))), "source-totals")

    shares = cells.join(groups, ["lang", "source"]).withColumn("_p", _share(F.col("count"), F.col("_total"), F.col("_terms")))
    shares = T.stored(shares.withColumn("_q", _share(F.col("_count"), F.col("_lang_total"), F.col("_terms"))).select(
        "lang", "source", "term", "_p", "_q", "_none"), "term-shares")

    own = shares.where("_p > _q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_gap("_p", "_q")).alias("value"))
    return _ranked(own).where(F.col("rank") <= most_terms).unionByName(_ranked(_pair_gaps(groups, shares)))


def _pair_gaps(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed gap of every two sources of a language.

    Most terms are missing from most sources, where their share is the same for
    all terms.  So one sum goes over the terms of the one source as if the other
    had none, one over those of the other, and only terms that both have are
    looked at in pairs, to put right what the two sums took for them.
    """
    two = groups.select("lang", "source", F.col("_own").alias("_p_own"), F.col("_none").alias("_p_none"), "_terms").join(
        groups.select("lang", F.col("source").alias("item"), F.col("_own").alias("_q_own"), F.col("_none").alias("_q_none")), "lang").where("source <> item")
    two = T.stored(two, "source-pairs")
    levels = T.stored(shares.groupBy("lang", "source", "_p").agg(F.count("*").alias("_n")), "share-levels")
    of_p = two.join(levels, ["lang", "source"]).groupBy("lang", "source", "item").agg(_sum_of(f"_n * ({_gap('_p', '_q_none')})").alias("_of_p"))
    of_q = two.join(levels.select("lang", F.col("source").alias("item"), F.col("_p").alias("_q"), "_n"), ["lang", "item"]).groupBy(
        "lang", "source", "item").agg(_sum_of(f"_n * ({_gap('_p_none', '_q')})").alias("_of_q"))

    both = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", F.col("_p").alias("p"), F.col("_none").alias("none"))).alias("_in"))
    both = both.select("lang", F.explode("_in").alias("a"), "_in").select("lang", "a", F.explode("_in").alias("b")).where("a.source <> b.source")
    both = both.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(
        F.count("*").alias("_shared"), _sum_of(f"{_gap('a.p', 'b.p')} - {_gap('a.p', 'b.none')} - {_gap('a.none', 'b.p')}").alias("_of_both"))

    keys = ["lang", "source", "item"]
    for part in (of_p, of_q, both):
        two = two.join(part, keys, "left")
    absent = F.col("_terms") - F.col("_p_own") - F.col("_q_own") + F.coalesce("_shared", F.lit(0))
    sums = [F.coalesce(c, F.lit(0).cast("decimal(20,0)")) for c in ("_of_p", "_of_q", "_of_both")]
    value = sums[0] + sums[1] + sums[2] + F.coalesce(absent.cast("decimal(20,0)") * F.expr(_gap("_p_none", "_q_none")), F.lit(0))
    return two.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("long").alias("value"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between the sources of every language, and the terms that set each source apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
