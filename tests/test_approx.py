"""Estimates and samples checked against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_root
from moneyloom.operators import approx, ledger
from moneyloom.plans import insights


def test_sample_sizes_are_exact_and_reproducible(spark, odd_dir):
    first = insights.sampled_audit_lines(spark, odd_dir, seed=7)
    again = insights.sampled_audit_lines(spark, odd_dir, seed=7)
    other = insights.sampled_audit_lines(spark, odd_dir, seed=8)
    rows = first.collect()

    def ids(rs):
        return {(r.file_name, r.line_no) for r in rs}

    assert ids(rows) == ids(again.collect())
    assert ids(rows) != ids(other.collect())
    cleansed = ledger.cleanse_statement(spark.read.parquet(os.path.join(odd_dir, "statement_lines.parquet")))
    want = {(r.account_id, r.currency): math.ceil(r["count"] * 0.01) for r in cleansed.groupBy("account_id", "currency").count().collect()}
    got = {}
    for r in rows:
        got[(r.account_id, r.currency)] = got.get((r.account_id, r.currency), 0) + 1
    assert got == want
    assert len({(r.file_name, r.line_no) for r in rows}) == len(rows)


def test_sample_is_the_smallest_draws(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("line"))
    got = approx.sample_per_key(df, ["k"], ["line"], fraction=0.05, seed=1, buckets=64)
    u = approx._uniform_hash(1, ["line"])
    ranked = df.withColumn("u", u).collect()
    want = set()
    for k in range(3):
        rows = sorted((r.u, r.line) for r in ranked if r.k == k)
        want |= {line for _, line in rows[: math.ceil(len(rows) * 0.05)]}
    assert {r.line for r in got.collect()} == want


def test_distinct_counterparty_estimates(spark):
    d = os.path.join(data_root(), "sf0.01")
    est = {(r.account_id, r.currency): (r.payees_est, r.payers_est) for r in insights.approx_distinct_counterparties(spark, d).collect()}
    from moneyloom.functions.categories import categorize

    lines = spark.read.parquet(os.path.join(d, "statement_lines.parquet")).withColumn("t", categorize("description"))
    exact = lines.groupBy("account_id", "currency").agg(
        F.count_distinct(F.when(F.col("t") == "transfer_out", F.col("payee_name"))).alias("p"),
        F.count_distinct(F.when(F.col("t") == "transfer_in", F.col("payer_name"))).alias("q"),
    ).collect()
    for r in exact:
        e = est[(r.account_id, r.currency)]
        for got, want in ((e[0], r.p), (e[1], r.q)):
            assert (want == 0 and got == 0) or abs(got - want) <= 0.05 * want


def test_quantiles_are_data_values_with_bounded_rank(spark, sf0001):
    q = insights.approx_amount_quantiles(spark, sf0001).collect()
    cleansed = ledger.cleanse_statement(spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet")))
    groups = {}
    for r in cleansed.where(F.col("amount").isNotNull()).collect():
        groups.setdefault((r.account_id, r.currency, r.transaction_type), []).append(abs(r.amount))
    for r in q:
        values = sorted(groups[(r.account_id, r.currency, r.transaction_type)])
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_top_merchants_thresholds(spark, sf0001):
    got = {r.merchant: r.est_count for r in insights.approx_top_merchants(spark, sf0001).collect()}
    from moneyloom.functions.categories import categorize

    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet")).dropDuplicates(["file_name", "line_no"])
    cards = lines.where((categorize("description") == "card") & F.col("merchant").isNotNull())
    counts = {r.merchant: r["count"] for r in cards.groupBy("merchant").count().collect()}
    n = sum(counts.values())
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, e in got.items():
        assert abs(e - counts[m]) <= 0.005 * n


def test_category_classifier_holdout_accuracy(spark):
    d = os.path.join(data_root(), "sf0.01")
    pred = insights.category_classifier(spark, d)
    truth = spark.read.parquet(os.path.join(d, "statement_lines.parquet")).dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", "category")
    joined = pred.join(truth, ["file_name", "line_no"])
    acc = joined.where("holdout").agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert joined.where(F.col("predicted_category").isNull()).count() == 0
    assert pred.count() == truth.count()


def test_category_month_spend_covers_every_dated_line(spark, sf0001):
    out = insights.category_month_spend(spark, sf0001)
    cleansed = ledger.cleanse_statement(spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet")))
    dated = cleansed.where(F.col("datetime").isNotNull())
    assert out.agg(F.sum("row_count")).first()[0] == dated.count()
    assert out.where(F.col("spending_category").isNull()).count() == 0
    net = out.agg(F.sum(F.col("money_in") - F.col("money_out"))).first()[0]
    assert net == dated.agg(F.sum("amount")).first()[0]


def test_span_estimates_stay_within_their_error(spark, sf0001):
    """Every span of months is compared with exact figures from the transactions."""
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    exact = ledger.cleanse_statement(lines, carry=("payee_name", "payer_name")).where("datetime IS NOT NULL AND amount IS NOT NULL").toPandas()
    exact["month"] = exact["datetime"].dt.strftime("%Y-%m")
    exact["person"] = exact["payee_name"].where(exact["transaction_type"] == "transfer_out", exact["payer_name"].where(exact["transaction_type"] == "transfer_in"))
    by_key = {key: rows.assign(size=rows["amount"].abs()) for key, rows in exact.groupby(["account_id", "currency"])}
    found = insights.period_activity_estimates(spark, sf0001).collect()
    assert len(found) == sum(m * (m + 1) // 2 for m in (rows["month"].nunique() for rows in by_key.values()))
    people_off, rank_off = [], []
    for r in found:
        rows = by_key[r.account_id, r.currency]
        rows = rows[(rows["month"] >= r.first_month) & (rows["month"] <= r.last_month)]
        people = rows["person"].nunique()
        assert r.n == len(rows) and (r.people_est > 0) == (people > 0)
        people_off.append(abs(r.people_est - people) / max(people, 1))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = rows["size"].rank(method="min")[rows["size"] == value].iloc[0], (rows["size"] <= value).sum()
            rank_off.append((max(ranks[0] - q * r.n, q * r.n - ranks[1], 0) - 1) / r.n)
    people_off, rank_off = pd.Series(people_off), pd.Series(rank_off)
    assert people_off.quantile(0.95) <= 0.05 and people_off.max() <= 0.2
    assert rank_off.quantile(0.95) <= 0.01 and rank_off.max() <= 0.03
