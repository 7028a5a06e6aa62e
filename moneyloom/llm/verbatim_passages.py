"""Report which benchmark passages stand word for word in which documents, how much of each, and where.

Runs of 13 words are hashed on both sides.  The benchmark's different hashes are
broadcast in blocks of bounded size, so documents are never shuffled; only runs
that stand in the benchmark go on.  Neighbouring runs that keep their distance in
both texts add up to longer ones.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

#: Words that must stand in a row; a shorter item must stand whole.
RUN_WORDS = 13
#: Different runs that are broadcast at once (8 bytes each); a larger benchmark is searched in several blocks.
BROADCAST_RUNS = 1_000_000

_WORDS = r"[\p{L}\p{M}\p{Nd}]+"
#: Texts without such characters are composed already.
_MAY_COMPOSE = r"[^\x{0}-\x{2FF}]"

BENCHMARK_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(nfc_normalize(lower(text)), '[\p{L}\p{M}\p{Nd}]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(nfc_normalize(lower(text)), '[\p{L}\p{M}\p{Nd}]+') AS words FROM benchmark
), wanted AS (
    SELECT item_id, len(words) AS item_words, least(13, len(words)) AS size, unnest(range(1, len(words) - least(13, len(words)) + 2)) AS item_place, words
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place, words FROM docs, (SELECT DISTINCT size FROM wanted)
), hits AS (
    SELECT doc_id, item_id, item_words, wanted.size, place, place - item_place AS shift
    FROM (SELECT doc_id, size, place, array_to_string(words[place : place + size - 1], ' ') AS run FROM runs) AS runs
    JOIN (SELECT *, array_to_string(words[item_place : item_place + size - 1], ' ') AS run FROM wanted) AS wanted USING (size, run)
), numbered AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY place) AS island FROM hits
), stretches AS (
    SELECT doc_id, item_id, item_words, size + count(*) - 1 AS matched, min(place) AS position FROM numbered GROUP BY doc_id, item_id, item_words, size, shift, island
)
SELECT doc_id, item_id, CAST(item_words AS INT) AS item_words, CAST(max(matched) AS INT) AS matched_words,
       CAST(arg_min(position, (-matched, position)) AS INT) AS position
FROM stretches GROUP BY doc_id, item_id, item_words
"""


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _word_hashes(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``_words``, the hashes of its words; only texts that may need composing visit Python."""
    rows = rows.withColumn("text", F.lower("text"))
    rows = rows.withColumn("_composed", _composed(F.when(F.col("text").rlike(_MAY_COMPOSE), F.col("text"))))
    words = F.regexp_extract_all(F.coalesce("_composed", "text"), F.lit(_WORDS), F.lit(0))
    return rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w))).drop("text", "_composed")


def _runs(words: str, size: int | Column) -> Column:
    """Hashes of all runs of ``size`` words, in order; null where there are fewer."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, size))))


def verbatim_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share 13 words in a row, or all words of a shorter item.

    Words are runs of letters, marks and digits in lower case and composed form.
    ``matched_words`` is the length of the longest shared run and ``position`` the
    place, in words from 1, where the first of that length starts in the document.

    Null texts and texts without words share nothing.  Texts of any length are
    searched whole.  Repeated rows give one row; where rows with one id differ in
    text, the longest run of any of them counts.  Other columns are ignored.
    """
    size = F.least(F.lit(RUN_WORDS), F.size("_words"))
    items = _word_hashes(benchmark.select("item_id", "text").where("text IS NOT NULL")).where(F.size("_words") > 0)
    items = items.select("item_id", F.xxhash64("_words").alias("_item"), F.size("_words").alias("item_words"), size.alias("_size"), F.posexplode(_runs("_words", size)).alias("_from", "_hash"))
    items = T.stored(items.distinct(), "benchmark-runs")
    wanted = T.stored(items.select("_size", "_hash").distinct(), "different-runs")
    blocks = max(1, -(-wanted.count() // BROADCAST_RUNS))
    sizes = sorted(r["_size"] for r in wanted.select("_size").distinct().collect()) or [RUN_WORDS]

    words = _word_hashes(docs.select("doc_id", "text").where("text IS NOT NULL")).withColumn("_doc", F.xxhash64("_words"))
    runs = F.explode(F.array(*[F.struct(F.lit(n).alias("_size"), _runs("_words", n).alias("_hashes")) for n in sizes])).alias("_runs")
    runs = words.select("doc_id", "_doc", runs).select("doc_id", "_doc", "_runs._size", F.posexplode("_runs._hashes").alias("_at", "_hash"))
    parts = [wanted.where(F.pmod("_hash", F.lit(blocks)) == block) for block in range(blocks)]
    held = T.stored(reduce(DataFrame.union, [runs.join(F.broadcast(part), ["_size", "_hash"], "left_semi") for part in parts]).distinct(), "shared-runs")

    pair = ["doc_id", "_doc", "item_id", "_item", "item_words", "_size"]
    hits = held.join(items, ["_size", "_hash"]).select(*pair, "_at", (F.col("_at") - F.col("_from")).alias("_shift"))
    number = F.row_number().over(Window.partitionBy(*pair, "_shift").orderBy("_at"))
    stretches = hits.withColumn("_island", F.col("_at") - number).groupBy(*pair, "_shift", "_island").agg(F.count("*").alias("_n"), F.min("_at").alias("_at"))
    matched = (F.col("_size") + F.col("_n") - 1).cast("int")
    best = stretches.groupBy("doc_id", "item_id").agg(F.max(F.struct(matched.alias("matched"), (-F.col("_at")).alias("back"), "item_words")).alias("_best"))
    return best.select("doc_id", "item_id", "_best.item_words", F.col("_best.matched").alias("matched_words"), (1 - F.col("_best.back")).cast("int").alias("position"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in the documents, with their length and place."""
    return verbatim_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
