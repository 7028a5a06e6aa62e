"""Find benchmark passages in a corpus by spaced seeds.

A spaced seed is a fixed mask over neighbouring words: words under a 1 are
hashed, words under a 0 are ignored, so a changed word under a 0 leaves the hash
as it is.  Windows of documents and benchmark items that share a hash point to
an alignment of the two texts, which is then compared word by word.  Equal words
count only within one stretch, so that words which two long texts share here and
there by chance do not add up.

A window that many items hold, such as "which of the following is", would align
every document that has it with all of them.  Such a window must meet one more
equal word, at its own distance from the window.  An item needs so many equal
words to count as leaked that its most common ones can't suffice, so only its
rarer words are looked for and no leaked passage is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

#: However words are changed in an item of up to 20 words, one of these fits if enough stay equal to count as leaked.
SEEDS = ("1111", "11011", "100111", "1010101")
#: Items of fewer words must stand in a document as they are.
LEAST_WORDS = 8
#: Benchmark windows that are broadcast at once (about 32 bytes each); a larger benchmark is searched in several blocks.
BROADCAST_WINDOWS = 400_000
#: A window that stands in benchmark items more often than this is common and needs one more equal word.
COMMON_WINDOWS = 50
#: A passage counts as leaked when a stretch of an alignment agrees in this many words, or in this share of a shorter item.
LEAKED_WORDS = 13
LEAKED_SHARE = 0.8
#: A stretch reaches on to another equal word if fewer changed words than this lie between.
EQUAL_WEIGHT = 4
#: The first ``LEAKED_WORDS`` equal words of a stretch lie within this many places.
REACH = LEAKED_WORDS * (EQUAL_WEIGHT + 1) - 1

_WORDS = r"[\p{L}\p{N}]+"


def _words(text: str) -> Column:
    """Hashes of a text's words: runs of letters and digits, without case."""
    return F.transform(F.regexp_extract_all(F.lower(F.col(text)), F.lit(_WORDS), F.lit(0)), lambda w: F.xxhash64(w))


def _windows(words: Column, seed: str, number: int) -> Column:
    """Hash of every window under a seed, in order; empty where the text is shorter than the seed."""
    places = [k for k, used in enumerate(seed) if used == "1"]
    last = F.size(words) - len(seed)
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + k) for k in places]))
    return F.when(last >= 0, hashes)


def _seeded(rows: DataFrame, key: str) -> DataFrame:
    """One row for each window: its key, hash and place."""
    windows = F.array(*[_windows(F.col("_words"), seed, n) for n, seed in enumerate(SEEDS)])
    return rows.select(key, F.explode(windows).alias("_hashes")).select(key, F.posexplode("_hashes").alias("_at", "_hash"))


def _equal_in_stretch(words: Column, wanted: Column, first: Column) -> Column:
    """Equal words in the best stretch of the alignment that puts the start of ``wanted`` at place ``first`` of ``words``."""
    start = F.struct(*[F.lit(0).alias(name) for name in ("score", "same", "best", "found")])

    def step(state: Column, k: Column) -> Column:
        equal = F.coalesce(F.get(words, first + k) == F.get(wanted, k), F.lit(False))
        score = F.greatest(F.lit(0), state["score"] + F.when(equal, EQUAL_WEIGHT).otherwise(-1))
        same = F.when(score == 0, 0).otherwise(state["same"] + equal.cast("int"))
        better = score > state["best"]
        return F.struct(
            score.alias("score"), same.alias("same"), F.greatest(score, state["best"]).alias("best"), F.when(better, same).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.sequence(F.lit(0), F.size(wanted) - 1), start, step, lambda state: state["found"])


def _runs(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, in order; empty where there are fewer."""
    return _windows(words, "1" * size, -size)


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold all words of a short item in a row; ``docs`` and ``items`` have ``_words``."""
    sizes = [r.size for r in items.select(F.size("_words").alias("size")).distinct().collect()]
    if not sizes:
        return docs.sparkSession.createDataFrame([], docs.select("_doc", "doc_id").schema).crossJoin(items.select("item_id").limit(0)).selectExpr(
            "_doc", "doc_id", "item_id", "0 AS matched_words", "0 AS item_words", "0 AS first_word")
    wanted = reduce(DataFrame.union, [items.where(F.size("_words") == n).select("item_id", F.lit(n).alias("item_words"), _runs(F.col("_words"), n)[0].alias("_hash")) for n in sizes])
    runs = docs.select("_doc", "doc_id", F.explode(F.array(*[_runs(F.col("_words"), n) for n in sizes])).alias("_hashes"))
    runs = runs.select("_doc", "doc_id", F.posexplode("_hashes").alias("first_word", "_hash"))
    # One row for each different run of a document, so a phrase that it repeats is matched once.
    runs = runs.groupBy("_doc", "doc_id", "_hash").agg(F.min("first_word").alias("first_word"))
    return runs.join(T.stored(wanted, "short-items"), "_hash").select("_doc", "doc_id", "item_id", F.col("item_words").alias("matched_words"), "item_words", "first_word")


def _needed(size: Column) -> Column:
    """Equal words that make a passage of an item of ``size`` words count as leaked."""
    return F.least(F.lit(LEAKED_WORDS), F.ceil(size * LEAKED_SHARE))


def _longer_seeds(common: DataFrame, items: DataFrame) -> DataFrame:
    """Common windows of the items, each joined with one of the item's rarer words: ``_item``, ``_from`` and ``_longer``.

    Of the words around a window all but ``needed - 1`` are taken, the rarest
    first, so every leaked passage that has the window has one of them too.
    """
    words = common.join(items, "_item").select("_item", "_hash", "_from", _needed(F.size("_words")).alias("_needed"), F.posexplode("_words").alias("_k", "_word"))
    words = words.where(F.abs(F.col("_k") - F.col("_from")) <= REACH)
    words = T.stored(words.select("_item", "_hash", "_from", "_needed", _longer(F.col("_k") - F.col("_from"))), "longer-windows")
    held = words.groupBy("_longer").agg(F.count("*").alias("_held"))
    window = Window.partitionBy("_item", "_hash", "_from")
    ranked = words.join(held, "_longer").withColumns({"_rank": F.row_number().over(window.orderBy("_held", "_longer")), "_of": F.count("*").over(window)})
    return T.stored(ranked.where("_rank <= _of - _needed + 1").select("_item", "_from", "_longer").distinct(), "longer-seeds")


def _longer(distance: Column) -> Column:
    """Hash of a window together with the word at a distance from its start."""
    return F.xxhash64("_hash", distance.cast("int"), "_word").alias("_longer")


def _alignments(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored places where an item may begin in a document, and the words of the documents that have such places.

    ``docs`` has ``_doc``, ``doc_id`` and ``text``, ``items`` has ``_item`` and ``_words``.
    """
    seeds = T.stored(_seeded(items, "_item").withColumnRenamed("_at", "_from"), "benchmark-windows")
    common = T.stored(seeds.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") > COMMON_WINDOWS).select("_hash"), "common-windows")
    # A common window is looked up once, without its items, so no hash has more than COMMON_WINDOWS rows.
    single = seeds.join(common, "_hash", "left_anti").select("_hash", "_item", "_from")
    wanted = T.stored(single.union(common.selectExpr("_hash", "CAST(NULL AS BIGINT)", "0")), "wanted-windows")
    blocks = max(1, -(-wanted.count() // BROADCAST_WINDOWS))
    windows = _seeded(docs.select("_doc", _words("text").alias("_words")), "_doc")
    hits = []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.col("_hash"), F.lit(blocks)) == block)
        window = F.when(F.col("_item").isNull(), F.col("_hash")).alias("_hash")
        hits.append(windows.join(F.broadcast(part), "_hash").select("_doc", "_item", (F.col("_at") - F.col("_from")).alias("first_word"), window))
    hits = T.stored(reduce(DataFrame.union, hits).distinct(), "benchmark-hits")
    met = docs.join(hits.select("_doc").distinct(), "_doc", "left_semi").select("_doc", "doc_id", _words("text").alias("_words"))
    met = T.stored(met.distinct(), "documents-with-hits")

    found = hits.where("_item IS NOT NULL").select("_doc", "_item", "first_word")
    if not common.isEmpty():
        longer = _longer_seeds(seeds.join(common, "_hash", "left_semi"), items)
        at = F.col("first_word")
        first = F.greatest(at - REACH, F.lit(0))
        near = met.join(hits.where("_item IS NULL").drop("_item"), "_doc").select(
            "_doc", "_hash", "first_word", first.alias("_first"), F.slice("_words", first + 1, at + REACH + 1 - first).alias("_near"))
        near = near.select("_doc", "_hash", "first_word", "_first", F.posexplode("_near").alias("_k", "_word"))
        near = near.select("_doc", "first_word", _longer(F.col("_first") + F.col("_k") - at))
        found = found.union(near.join(longer, "_longer").select("_doc", "_item", (at - F.col("_from")).alias("first_word"))).distinct()
    return T.stored(found, "alignments"), met


def _overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of :func:`benchmark_overlaps` with ``_doc``, the hash of the document's id and text."""
    every = T.stored(benchmark.select("item_id", F.xxhash64("item_id", "text").alias("_item"), _words("text").alias("_words")).distinct().where(F.size("_words") > 0), "benchmark-words")
    items = every.where(F.size("_words") >= LEAST_WORDS)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_doc"), "text")
    places, met = _alignments(rows, items.select("_item", "_words"))

    aligned = met.join(places, "_doc").join(items.select("item_id", "_item", F.col("_words").alias("_wanted")), "_item")
    same = _equal_in_stretch(F.col("_words"), F.col("_wanted"), F.col("first_word"))
    aligned = aligned.select("_doc", "doc_id", "item_id", F.size("_wanted").alias("item_words"), same.alias("_same"), "first_word")
    best = aligned.groupBy("_doc", "doc_id", "item_id", "item_words").agg(F.max(F.struct("_same", (-F.col("first_word")).alias("_back"))).alias("_best"))
    found = best.select("_doc", "doc_id", "item_id", F.col("_best._same").alias("matched_words"), "item_words", (-F.col("_best._back")).alias("first_word"))
    found = found.where(F.col("matched_words") >= _needed(F.col("item_words")))
    short = every.where(F.size("_words") < LEAST_WORDS)
    return found.unionByName(_whole_items(rows.select("_doc", "doc_id", _words("text").alias("_words")), short)).distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaked passages: one row for each document and benchmark item that overlap.

    Columns: ``doc_id``, ``item_id``, ``matched_words``, ``item_words`` and
    ``first_word``, the place in the document where the item would begin (below
    0 if its start is missing).  Of several alignments the one whose best
    stretch has most equal words is given, the earliest among equals.  Items of
    fewer than ``LEAST_WORDS`` words are found only where all their words stand in
    a row.  Null and empty texts overlap with nothing.  Texts of any length are
    searched whole.  Repeated rows give one row; rows that share an id, or have
    none, but differ in text are documents of their own.
    """
    return _overlaps(docs, benchmark).drop("_doc")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, whatever other rows with the same id, or without one, hold."""
    leaked = T.stored(_overlaps(docs, benchmark).select(F.col("_doc").alias("_leaked")).distinct(), "leaked-documents")
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["_leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
