"""Segments of weekly series against trying every way to cut them, and planted changes of level."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from moneyloom.operators import shifts


def _all_cuts(n: int, least: int, start: int = 0):
    if n - start >= least:
        yield (start,)
    for end in range(start + least, n - least + 1):
        for rest in _all_cuts(n, least, end):
            yield (start, *rest)


def test_segments_equal_trying_every_cut():
    draw = random.Random(6)
    several = 0
    for _ in range(400):
        n = draw.randint(1, 20)
        level, values = 0, []
        for _ in range(n):
            level = draw.choice([level] * 6 + [draw.randint(0, 20)])
            values.append(float(level + draw.choice([0, 0, 1])))
        series = np.array(values)
        penalty = 2 * series.var() * math.log(n)

        def cost(cuts, series=series, penalty=penalty):
            return round(sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(series, cuts[1:])), 6)

        want = min(_all_cuts(n, 4), key=lambda c: (cost(c), len(c), c), default=(0,))
        assert shifts.best_segments(series) == list(want), values
        several += len(want) > 1
    assert several > 50


def test_planted_shift_is_found_and_outliers_are_not(spark):
    monday = dt.date(2025, 1, 6)
    days = []
    for week in range(40):
        day = monday + dt.timedelta(7 * week + week % 5)
        days.append((1, "GBP", day, 1000.0 if week < 20 else 400.0, 100.0, 0.0))  # the balance drops for good
        days.append((2, "GBP", day, 500.0, 900.0 if week == 11 else 50.0, 5.0))  # one dear week
    days = [d for d in days if not (d[0] == 1 and 5 < (d[2] - monday).days // 7 < 9)]  # idle weeks keep the balance
    schema = "account_id long, currency string, date date, closing_balance double, withdrawals double, fees double"
    rows = shifts.lasting_shifts(spark.createDataFrame(days, schema), ["account_id", "currency"]).collect()
    balance = sorted((r.week_start, r.weeks, r.level, r["shift"]) for r in rows if r.account_id == 1 and r.measure == "balance")
    assert balance == [(monday, 20, 1000.0, None), (monday + dt.timedelta(140), 20, 400.0, -600.0)]
    assert [(r.measure, r.weeks) for r in rows if r.account_id == 2 and r.measure == "spending"] == [("spending", 40)]
