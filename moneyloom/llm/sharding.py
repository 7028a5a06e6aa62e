"""Cut a corpus into shards that all hold the same mixture of sources.

Documents are shuffled within their source by a pseudo-random key.  A document's
rank divided by its source's size is its fractional rank; in the order of
fractional ranks the sources interleave in proportion, so every contiguous cut
holds them in the proportion of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

SHARDS = 40
RESULTS = ("shard", "slot")


def interleave_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 23, identity: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Add ``shard`` and ``slot``, the place within the shard, to every document.

    Shard sizes differ by one row at most and slots count from 0 without gaps.
    ``identity`` names the columns that the shuffle depends on; rows equal in
    them and in ``source`` are interchangeable.  Null is a source of its own.
    An empty table gives an empty result.  Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    docs = T.without(docs, RESULTS)
    total = docs.count()
    buckets = T.even_buckets(total)
    key = T.shuffle_key(seed, *identity, "source")
    rows = docs.withColumns({"_key": T.group_key(F.col("source")), "_order": key, "_bucket": T.bucket_of(key, buckets)})

    parts = T.stored(rows.groupBy("_key", "_bucket").agg(F.count("*").alias("_n")), "shard-parts")
    counts = parts.groupBy("_key").agg(F.sum("_n").alias("_of"))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_key", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    starts = T.stored(starts.join(counts, "_key"), "shard-starts")

    in_bucket = Window.partitionBy("_key", "_bucket").orderBy("_order")
    ranked = rows.join(starts, ["_key", "_bucket"]).withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket) - 1)
    # Fractional rank (rank + 1/2) / size, cut into equal ranges with whole numbers only.
    ranked = ranked.withColumns({
        "_part": F.expr(f"((2 * _rank + 1) * {buckets}) div (2 * _of)"), "_fraction": (F.col("_rank") + 0.5) / F.col("_of"),
    }).drop("_bucket", "_before", "_of", "_rank")

    # A source has a known number of ranks below each range's start, so the ranges' places follow from its size.
    # Sources of one size count together: n rows have sources of at most sqrt(2n) sizes, so this table stays below 1.5 n rows.
    sizes = counts.groupBy("_of").agg(F.count("*").alias("_sources"))
    edges = sizes.select("_of", "_sources", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("_part"))
    below = F.expr(f"greatest((2 * _part * _of + {buckets - 1}) div {2 * buckets}, 0L)")
    places = T.stored(edges.groupBy("_part").agg(F.sum(below * F.col("_sources")).alias("_start")), "shard-places")

    in_part = Window.partitionBy("_part").orderBy("_fraction", "_key", "_order")
    placed = ranked.join(places, "_part").withColumn("_place", F.col("_start") + F.row_number().over(in_part) - 1)
    of = max(1, total)
    shard = F.expr(f"(_place * {shards}) div {of}")
    slot = F.expr(f"_place - (shard * {of} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", slot).select(
        *docs.columns, F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = interleave_shards(docs, identity=("doc_id", "text_crc32"))
    return placed.select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
