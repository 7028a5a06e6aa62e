"""Lasting changes in the level of weekly series, found by cutting each into the segments that fit it best."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewest weeks of a segment.
LEAST_WEEKS = 4


def best_segments(values: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """First places of the consecutive segments, of ``least`` values or more, that cost least.

    A segment costs its squared deviations from its own mean, plus twice the
    mean squared deviation of the whole series times the logarithm of its
    length, so a cut must explain more than chance would.  Of equal costs the
    fewest segments win, then the earliest cuts.  A shorter series is one segment.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred * centred))
    penalty = 2 * squares[-1] / n * math.log(n)
    near = 1e-9 * max(squares[-1], 1e-9)
    # For each end: the least cost up to there, with the cuts that reach it.
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        total = sums[end] - sums[start]
        costs = cost[start] + squares[end] - squares[start] - total * total / (end - start) + penalty
        ties = np.flatnonzero(costs <= costs.min() + near)
        cuts[end] = min(((*cuts[k], int(k)) for k in ties), key=lambda c: (len(c), c))
        cost[end] = costs[cuts[end][-1]]
    return list(cuts[n])


def weekly_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spending and balance of every week from Monday on, idle weeks included.

    ``spending`` sums withdrawals and fees.  ``balance`` is the last known close
    up to the week's end, and null before the first one.
    """
    week = F.to_date(F.date_trunc("week", "date"))
    spent = F.coalesce("withdrawals", F.lit(0.0)).cast("decimal(18,2)") + F.coalesce("fees", F.lit(0.0)).cast("decimal(18,2)")
    active = daily.groupBy(*keys, week.alias("week")).agg(
        F.sum(spent).cast("double").alias("_spent"), F.max_by("closing_balance", F.when(F.col("closing_balance").isNotNull(), F.col("date"))).alias("_close"))
    span = active.groupBy(*keys).agg(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS")).alias("_weeks"))
    weeks = span.select(*keys, F.explode("_weeks").alias("week")).join(active, [*keys, "week"], "left")
    known = F.last("_close", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, 0))
    return weeks.select(*keys, "week", F.coalesce("_spent", F.lit(0.0)).alias("spending"), known.alias("balance"))


def lasting_shifts(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Segments of every key's weekly balance and spending, with their level and its change from the one before.

    A single unusual week moves no level for long and makes no segment of its own.
    """
    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows.sort_values("week"), []
        for measure in ("balance", "spending"):
            series = rows[rows[measure].notna()]
            if series.empty:
                continue
            values = series[measure].to_numpy(float)
            starts = best_segments(values)
            levels = [float(part.mean()) for part in np.split(values, starts[1:])]
            for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(values)], strict=True)):
                out.append((*rows[list(keys)].iloc[0], measure, series["week"].iloc[start], end - start, levels[k], levels[k] - levels[k - 1] if k else None))
        return pd.DataFrame(out, columns=[*keys, "measure", "week_start", "weeks", "level", "shift"])

    types = dict(daily.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", measure string, week_start date, weeks int, level double, shift double"
    return weekly_series(daily, keys).groupBy(*keys).applyInPandas(segments, schema)
