"""Sketches, heavy hitters and reproducible per-key sampling.

All of these are aggregates Spark pre-combines per partition, so a key that
holds a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.sources.layers import materialize

# Number of hash buckets used to locate each key's sample boundary.
SAMPLE_BUCKETS = 4096
_HASH_SPAN = float(2**63)


def distinct_counterparties(typed_lines: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct payees (transfers out) and payers (transfers in)."""
    t = F.col("transaction_type")
    return typed_lines.groupBy(*keys).agg(
        F.approx_count_distinct(F.when(t == "transfer_out", F.col("payee_name")), rsd).alias("payees_est"),
        F.approx_count_distinct(F.when(t == "transfer_in", F.col("payer_name")), rsd).alias("payers_est"),
    )


def amount_quantiles(cleansed: DataFrame, keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute amounts per group.

    ``percentile_approx`` returns values that occur in the data, with rank error
    at most n / accuracy.
    """
    rows = cleansed.where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.abs("amount"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        *keys, "n",
        F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,4)").alias("p99"),
    )


def frequent_items(items: DataFrame, item: str, share: float = 0.0075) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    Counts are exact (a partial-aggregated group count); the total is a scalar
    subquery, so no row of the data passes through the driver.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("est_count"))
    total = items.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))


def _uniform_hash(seed: int, id_cols: Sequence[str]):
    """A reproducible uniform value in [0, 1) per row identity."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(_HASH_SPAN)


def sample_per_key(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    fraction: float = 0.01,
    seed: int = 0,
    buckets: int = SAMPLE_BUCKETS,
) -> DataFrame:
    """Exactly ceil(fraction × n) rows per key, uniformly without replacement.

    Each row gets a seeded hash draw; the sample is each key's smallest draws.
    Counting draws per (key, bucket) locates the bucket holding each key's
    boundary; only the few buckets below it are kept and ranked, each holding
    about 1/``buckets`` of its key, so no key is sorted whole.  The same seed and input give the same rows.
    """
    u = _uniform_hash(seed, id_cols)
    drawn = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    per_bucket = drawn.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_key = Window.partitionBy(*keys)
    w_cum = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bucket.select(
        *keys, "_b", "_n",
        F.sum("_n").over(w_cum).alias("_cum"),
        F.ceil(F.sum("_n").over(w_key) * F.lit(fraction)).alias("_k"),
    )
    # Buckets up to and including the one where the running count reaches k.
    needed = cum.where(F.col("_cum") - F.col("_n") < F.col("_k")).select(
        *keys, "_b", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_take"), "_n"
    )
    chosen = drawn.join(needed, [*keys, "_b"])
    rank = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("_u", *id_cols))
    ranked = chosen.withColumn("_rank", rank)
    return ranked.where(F.col("_rank") <= F.col("_take")).drop("_u", "_b", "_take", "_n", "_rank")


# --------------------------------------------------------------------------
# Daily summaries that answer for any span of months

#: Sizes of the stored sketches: about 1.6 percent error in counts of people, half a percent in ranks of amounts.
PEOPLE_LG_K, AMOUNTS_K = 12, 500


def daily_activity_summaries(cleansed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, and mergeable sketches of people and of absolute amounts, for every key and ``date``.

    ``cleansed`` also carries ``payee_name`` and ``payer_name``.  People are the
    payees of outgoing and the payers of incoming transfers.  Rows without a
    time or an amount are left out.
    """
    kind = F.col("transaction_type")
    person = F.when(kind == "transfer_out", F.col("payee_name")).when(kind == "transfer_in", F.col("payer_name"))
    # Ten-thousandths are whole numbers, so a sketch returns amounts as they were.
    amount = (F.abs("amount") * 10_000).cast("bigint")
    rows = cleansed.where("datetime IS NOT NULL AND amount IS NOT NULL").select(*keys, F.to_date("datetime").alias("date"), person.alias("_person"), amount.alias("_amount"))
    return rows.groupBy(*keys, "date").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("_person", F.lit(PEOPLE_LG_K)).alias("people"), F.kll_sketch_agg_bigint("_amount", F.lit(AMOUNTS_K)).alias("amounts"))


def activity_by_span(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Figures for every span between two months in which a key was active, from its daily summaries.

    Days are merged into months first.  From each first month on, a running merge
    adds one month at a time, so every span costs a single merge.
    """
    def merged(count: Column, people: Column, amounts: Column) -> list[Column]:
        return [count.alias("n"), people.alias("people"), amounts.alias("amounts")]

    sums = F.sum("n"), F.hll_union_agg("people"), F.kll_merge_agg_bigint("amounts", F.lit(AMOUNTS_K))
    months = materialize(summaries.groupBy(*keys, F.date_format("date", "yyyy-MM").alias("last_month")).agg(*merged(*sums)), "monthly-summaries")
    spans = months.join(months.select(*keys, F.col("last_month").alias("first_month")), list(keys)).where("first_month <= last_month")
    so_far = Window.partitionBy(*keys, "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.select(*keys, "first_month", "last_month", *merged(*[s.over(so_far) for s in sums]))
    at = [(F.kll_sketch_get_quantile_bigint("amounts", F.lit(q)) / F.lit(10_000).cast("decimal(5,0)")).cast("decimal(18,4)").alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))]
    return spans.select(*keys, "first_month", "last_month", "n", F.hll_sketch_estimate("people").alias("people_est"), *at)
