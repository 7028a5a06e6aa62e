"""Irregular time series per entity key: collapse, running totals, carry and interpolation.

Ordered scans (running sums, last or next non-null value) are computed by a
bucketed scan: a window within (key, bucket) plus a carry from the key's
earlier or later buckets, taken from a small per-bucket summary.  Buckets are
contiguous ranges of the rows ordered by key and time, so a key with a very
long history is processed by as many tasks as it spans ranges instead of one,
and the result equals a single window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.sources.layers import materialize_ranges

PENSION_KEYS = ("holder_id", "platform")
SNAPSHOTS = "snapshots"
CASHFLOWS = "cashflows"
MICROS = "MICROSECOND"


@dataclass(frozen=True)
class Scan:
    """One ordered scan over a key.

    kind is ``sum`` (running sum, null until the first non-null value),
    ``last`` (last non-null value at or before the row), ``prev`` (last
    non-null value strictly before the row) or ``next`` (first non-null value
    at or after the row).
    """

    name: str
    kind: str
    value: Column


def month_bucket(ts: str = "timestamp") -> Column:
    return F.trunc(F.col(ts), "month")


def bucketed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    scans: Sequence[Scan],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ordered scans per key; ``order`` must be unique within a key.

    Without an explicit ``bucket`` the rows are stored in ranges of (keys,
    order) and each range is a bucket: the sampled range bounds cut a key that
    holds a large share of the rows into many buckets whatever its time spread.
    """
    if bucket is None:
        base = materialize_ranges(df, [*[F.asc(k) for k in keys], F.asc(order)], "_bucket", "series-ranges")
    else:
        base = df.withColumn("_bucket", bucket)
    for s in scans:
        base = base.withColumn(f"_v_{s.name}", s.value)

    part = [*keys, "_bucket"]
    asc_run = Window.partitionBy(*part).orderBy(F.asc(order)).rowsBetween(Window.unboundedPreceding, 0)
    asc_before = Window.partitionBy(*part).orderBy(F.asc(order)).rowsBetween(Window.unboundedPreceding, -1)
    desc_run = Window.partitionBy(*part).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)

    within = base
    for s in scans:
        v = F.col(f"_v_{s.name}")
        if s.kind == "sum":
            within = within.withColumn(f"_in_{s.name}", F.sum(v).over(asc_run))
        elif s.kind in ("last", "prev"):
            frame = asc_run if s.kind == "last" else asc_before
            within = within.withColumn(f"_in_{s.name}", F.last(v, ignorenulls=True).over(frame))
        elif s.kind == "next":
            within = within.withColumn(f"_in_{s.name}", F.last(v, ignorenulls=True).over(desc_run))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")

    # Each bucket's summary is read off the windowed rows themselves (its last row
    # carries the bucket's sum and last value, its first row the first value), so
    # the input is scanned and shuffled once and the summary needs no new shuffle.
    summaries = []
    for s in scans:
        inner, v = F.col(f"_in_{s.name}"), F.col(f"_v_{s.name}")
        if s.kind == "sum":
            at_last = inner
        elif s.kind == "last":
            at_last = inner
        elif s.kind == "prev":
            at_last = F.coalesce(v, inner)
        else:
            at_first = inner
            summaries.append(F.min(F.struct(F.col(order).alias("o"), at_first.alias("v"))).getField("v").alias(f"_b_{s.name}"))
            continue
        summaries.append(F.max(F.struct(F.col(order).alias("o"), at_last.alias("v"))).getField("v").alias(f"_b_{s.name}"))
    per_bucket = within.groupBy(*part).agg(*summaries)
    before = Window.partitionBy(*keys).orderBy(F.asc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for s in scans:
        b = F.col(f"_b_{s.name}")
        if s.kind == "sum":
            carries.append(F.sum(b).over(before).alias(f"_c_{s.name}"))
        elif s.kind in ("last", "prev"):
            carries.append(F.last(b, ignorenulls=True).over(before).alias(f"_c_{s.name}"))
        else:
            carries.append(F.last(b, ignorenulls=True).over(after).alias(f"_c_{s.name}"))
    carry = per_bucket.select(*part, *carries)

    out = within.join(carry, part)
    for s in scans:
        inner, carried = F.col(f"_in_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind == "sum":
            combined = F.when(inner.isNull() & carried.isNull(), F.lit(None)).otherwise(
                F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))
            )
        else:
            combined = F.coalesce(inner, carried)
        out = out.withColumn(s.name, combined)
    drop = ["_bucket"] + [f"_{p}_{s.name}" for s in scans for p in ("v", "in", "c")]
    return out.drop(*drop)


def collapse_events(cleansed: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """One event per key and non-null timestamp: last valuation by row, summed flows.

    ``snapshot_value`` is the non-null valuation with the greatest row number at
    that timestamp; ``flow_total`` sums non-null contributions (null if none).
    """
    is_snap = F.col("sheet") == SNAPSHOTS
    is_flow = F.col("sheet") == CASHFLOWS
    dated = cleansed.where(F.col("timestamp").isNotNull())
    return dated.groupBy(*keys, "timestamp").agg(
        F.max(F.when(is_snap & F.col("value").isNotNull(), F.struct("row_no", "value"))).getField("value").alias("snapshot_value"),
        F.sum(F.when(is_flow, F.col("value"))).alias("flow_total"),
        F.max(is_snap).alias("has_snapshot"),
        F.max(is_flow).alias("has_flow"),
    )


def cumulative_invested(cashflows: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Running total of contributions per key, ties summed; null until the first value."""
    per_ts = cashflows.where(F.col("timestamp").isNotNull()).groupBy(*keys, "timestamp").agg(
        F.sum("value").alias("flow_total")
    )
    scanned = bucketed_scan(per_ts, keys, "timestamp", [Scan("cash_invested", "sum", F.col("flow_total"))])
    return scanned.select(
        *keys, "timestamp", "flow_total", F.col("cash_invested").cast("decimal(18,4)").alias("cash_invested")
    )


def _valuation_point() -> Column:
    return F.when(
        F.col("snapshot_value").isNotNull(),
        F.struct(F.col("timestamp").alias("t"), F.col("snapshot_value").alias("v")),
    )


def carry_valuations(events: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Add the last valuation at or before (``prev_point``) and the next at or after (``next_point``)."""
    return bucketed_scan(
        events, keys, "timestamp",
        [Scan("prev_point", "last", _valuation_point()), Scan("next_point", "next", _valuation_point())],
    )


def interpolate(t: Column, prev_point: Column, next_point: Column, observed: Column) -> Column:
    """Observed value, else linear in elapsed microseconds, else the flat tail, else null."""
    t0, v0 = prev_point.getField("t"), prev_point.getField("v").cast("double")
    t1, v1 = next_point.getField("t"), next_point.getField("v").cast("double")
    span = F.timestamp_diff(MICROS, t0, t1).cast("double")
    elapsed = F.timestamp_diff(MICROS, t0, t).cast("double")
    linear = (v1 - v0) * elapsed / span + v0
    return (
        F.when(observed.isNotNull(), observed.cast("double"))
        .when(prev_point.isNotNull() & next_point.isNotNull(), linear)
        .when(prev_point.isNotNull(), v0)
    )


def time_interpolated(events: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    carried = carry_valuations(events, keys)
    return carried.select(
        *keys, "timestamp",
        interpolate(F.col("timestamp"), F.col("prev_point"), F.col("next_point"), F.col("snapshot_value")).alias("interpolated_value"),
    )


def last_known_valuation(events: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    carried = bucketed_scan(events, keys, "timestamp", [Scan("prev_point", "last", _valuation_point())])
    return carried.select(
        *keys, "timestamp",
        F.col("prev_point.v").alias("last_valuation"),
        F.col("prev_point.t").alias("last_valuation_at"),
    )
