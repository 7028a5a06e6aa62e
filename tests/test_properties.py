"""Invariants that must hold on any input, checked on the odd tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from moneyloom.operators import ledger
from moneyloom.operators import pensions as P
from moneyloom.operators import timeseries as T
from moneyloom.plans import pensions as pension_plans


def _lines(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "statement_lines.parquet"))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_dedup_is_idempotent(spark, odd_dir):
    once = ledger.cleanse_statement(_lines(spark, odd_dir))
    twice = ledger.dedupe_transactions(once)
    assert _rows(twice.select(*once.columns)) == _rows(once)


def test_daily_counts_sum_to_dated_rows(spark, odd_dir):
    cleansed = ledger.cleanse_statement(_lines(spark, odd_dir))
    daily = ledger.daily_balances(cleansed)
    assert daily.agg(F.sum("transaction_count")).first()[0] == cleansed.where(F.col("datetime").isNotNull()).count()


def test_removing_an_account_leaves_the_others_unchanged(spark, odd_dir):
    lines = _lines(spark, odd_dir)
    first = lines.select(F.min("account_id")).first()[0]
    full = ledger.daily_balances(ledger.cleanse_statement(lines)).where(F.col("account_id") != first)
    without = ledger.daily_balances(ledger.cleanse_statement(lines.where(F.col("account_id") != first)))
    assert _rows(full) == _rows(without)


def test_interpolated_values_lie_between_their_anchors(spark, odd_dir):
    events = pension_plans.events(spark, odd_dir)
    carried = T.carry_valuations(events)
    value = T.interpolate(F.col("timestamp"), F.col("prev_point"), F.col("next_point"), F.col("snapshot_value"))
    between = carried.where(F.col("prev_point").isNotNull() & F.col("next_point").isNotNull()).select(
        value.alias("v"), F.col("prev_point.v").cast("double").alias("a"), F.col("next_point.v").cast("double").alias("b")
    )
    outside = between.where((F.col("v") < F.least("a", "b") - 1e-9) | (F.col("v") > F.greatest("a", "b") + 1e-9))
    assert between.count() > 0 and outside.count() == 0


def test_final_cash_equals_the_dated_contributions(spark, odd_dir):
    cleansed = pension_plans.cleansed_worksheets(spark, odd_dir)
    recon = P.cash_reconciliation(P.performance_series(cleansed), cleansed)
    assert recon.count() > 0 and recon.where(~F.col("matches")).count() == 0
