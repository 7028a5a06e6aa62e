"""Forecasts beat simple guesses on days held back, and planted outliers stand out."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from moneyloom.operators import models

KEYS = ["account_id", "currency"]


def test_balance_forecast_beats_the_last_value(spark):
    draw, start, days = random.Random(5), dt.date(2025, 1, 1), []
    for account in range(20):  # made-up accounts that gain or lose a steady amount with some noise
        trend = draw.uniform(-9, 9)
        days += [(account, "GBP", start + dt.timedelta(days=k), 1000 + trend * k + draw.gauss(0, 5)) for k in range(150)]
    daily = spark.createDataFrame(days, "account_id long, currency string, date date, closing_balance double")
    known = daily.where(F.col("date") < F.lit(start + dt.timedelta(days=120)))
    guesses = models.balance_forecast(known, KEYS).withColumnRenamed("forecast_date", "date").join(daily, [*KEYS, "date"])
    last = known.groupBy(*KEYS).agg(F.max_by("closing_balance", "date").alias("last"))
    errors = guesses.join(last, KEYS).agg(
        F.avg(F.abs(F.col("forecast_balance") - F.col("closing_balance"))), F.avg(F.abs(F.col("last") - F.col("closing_balance"))), F.count("*")).first()
    assert errors[2] == 600 and errors[0] < 0.5 * errors[1]


def test_old_history_counts(spark):
    rows = [(1, "GBP", dt.date(2024, 1, 1), 100.0), (1, "GBP", dt.date(2025, 1, 1), 465.0 + 1)]
    daily = spark.createDataFrame(rows, "account_id long, currency string, date date, closing_balance double")
    first = models.balance_forecast(daily, KEYS).where("horizon_days = 1").first()
    assert first.history_points == 2 and abs(first.trend_per_day - 1) < 1e-3


def test_planted_amounts_score_above_ordinary_ones(spark):
    draw = random.Random(7)
    rows = [(k % 5, "GBP", "f", k, None, "card", round(-20 + draw.gauss(0, 4), 2)) for k in range(1_000)]
    rows += [(k, "GBP", "f", 5_000 + k, None, "card", -900.0) for k in range(5)]
    frame = spark.createDataFrame(rows, "account_id long, currency string, file_name string, line_no long, datetime timestamp_ntz, transaction_type string, amount double")
    scored = models.anomaly_scores(frame, KEYS).orderBy(F.desc("score")).collect()
    assert {r.line_no for r in scored[:5]} == {5_000, 5_001, 5_002, 5_003, 5_004} and all(r.is_anomaly for r in scored[:5])
    assert sum(r.is_anomaly for r in scored) < 30


def test_pension_projection_beats_the_last_value(spark):
    """Made-up pensions that grow by 8, 20 or 150 percent a year, projected from two years."""
    start, points, returns = dt.datetime(2022, 1, 1), [], []
    for holder, growth in enumerate((0.08, 0.2, 1.5)):
        end = start + dt.timedelta(days=730)
        points.append((holder, "a", end, 1000 * (1 + growth) ** 2, 1000.0))
        returns.append((holder, "a", (1 + growth) ** 2 - 1, start, end))
    performance = spark.createDataFrame(points, "holder_id long, platform string, timestamp timestamp_ntz, imputed_pension_value double, cash_invested double")
    twr = spark.createDataFrame(returns, "holder_id long, platform string, twr double, first_valuation_at timestamp_ntz, last_valuation_at timestamp_ntz")
    flows = spark.createDataFrame([], "holder_id long, platform string, timestamp timestamp_ntz, value double")
    year = models.pension_projection(performance, twr, flows, ["holder_id", "platform"]).where("horizon_months = 12").collect()
    for r in year:
        truth = 1000 * (1 + (0.08, 0.2, 1.5)[r.holder_id]) ** 3
        assert abs(r.projected_value - truth) < 0.01 * truth
