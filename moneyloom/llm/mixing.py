"""Mix the sources of a corpus to target weights.

Every document gets a pseudo-random key from its content.  The keys order each
source at random; a distributed prefix sum over that order gives the words that
precede each document, and the source's budget cuts the order at one place.  A
budget above the source's size repeats the whole source and cuts the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import tables as T
from moneyloom.sources.tables import read_table

RESULTS = ("size", "source_size", "target", "copies", "taken")
#: Weights dealt to the sources in order of their names, and the corpus share and repeats of the standard mixture.
CYCLE = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2.0


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Weights for the distinct ``source`` names, dealt in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source").distinct().select("source", F.get(values, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """Words to take from each source.

    ``share`` times all words are divided by weight.  No source gives more than
    ``most_passes`` times its size; what it can't give is shared by the others
    by weight.  Sorted by size per unit of weight, the sources that reach their
    limit are a leading run, so prefix sums find the final division at once.
    Sources missing from ``weights``, or with a null or negative weight, get 0.
    The table has one row for each source.
    """
    key = T.group_key(F.col("source"))
    w = weights.select(key.alias("_key"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("_w"))
    w = w.groupBy("_key").agg(F.max("_w").alias("_w"))
    rows = sizes.withColumn("_key", key).join(w, "_key", "left").withColumn("_w", F.coalesce("_w", F.lit(0.0)))
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(most_passes)))
    rate = F.when(F.col("_w") > 0, F.col("_limit") / F.col("_w")).otherwise(F.lit(float("inf")))
    rows = rows.withColumn("_rate", rate)
    everything = Window.partitionBy()
    up_to = Window.orderBy("_rate", "_key").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum("_limit").over(up_to), F.lit(0.0))
    weight_left = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(up_to), F.lit(0.0))
    rows = rows.withColumn("_level", F.when((F.col("_w") > 0) & (weight_left > 0), F.greatest(left, F.lit(0.0)) / weight_left))
    # Past the last full source the level stays the same; it is the first level that its own source can't reach.
    final = F.min(F.when(F.col("_rate") > F.col("_level"), F.struct("_rate", "_key", "_level"))).over(everything)["_level"]
    target = F.when(F.col("_w") == 0, 0.0).otherwise(F.least("_limit", F.coalesce(F.col("_w") * final, F.col("_limit"))))
    return rows.select("_key", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE, most_passes: float = MOST_PASSES,
    seed: int = 11, size: Column | None = None,
) -> DataFrame:
    """Every document with the number of copies that the mixture takes of it.

    Adds ``size`` (words, or the given ``size`` column), ``source_size``,
    ``target`` (the source's words in the mixture), ``copies`` and ``taken``
    (``copies`` times ``size``).  A document is taken when its middle lies
    before the cut, so a source misses its target by half a document at most.

    A null text has size 0; null is a source of its own.  Rows that are equal in
    id, text and source are interchangeable.  An empty table gives an empty
    result.  Input columns named like a result are replaced.
    """
    docs = T.without(docs, RESULTS)
    buckets = T.even_buckets(docs.count())
    key = T.shuffle_key(seed, "doc_id", "text", "source")
    rows = docs.withColumns({
        "size": T.word_count(F.col("text")) if size is None else size,
        "_key": T.group_key(F.col("source")), "_order": key, "_bucket": T.bucket_of(key, buckets),
    })
    parts = T.stored(rows.groupBy("source", "_key", "_bucket").agg(F.sum("size").alias("_words")), "mixture-parts")
    sizes = parts.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, cycled_weights(sizes) if weights is None else weights, share, most_passes)
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_key", "_bucket", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    plan = T.stored(parts.join(targets, "_key"), "mixture-plan")

    within = Window.partitionBy("_key", "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(plan, ["_key", "_bucket"]).withColumn("_end", F.col("_before") + F.sum("size").over(within))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.col("target") - passes * F.col("source_size")
    copies = (passes + (F.col("_end") - F.col("size") / 2 < rest).cast("long")).cast("int")
    rows = rows.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    return rows.select(*docs.columns, *RESULTS)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each document as many times as :func:`mix_sources` takes it."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the standard mixture takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken", "copies")
