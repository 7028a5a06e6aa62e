"""Money-weighted return (internal rate of return) per key, solved with Spark aggregates.

For each key the rate r solves  Σ F_j (1 + r)^τ_j = V  where τ_j is the time from
flow j to the final valuation in years of 365 days.  In x = ln(1 + r) the
left side is Σ F_j e^(x τ_j), a smooth function evaluated for many candidate
rates at once by exploding each flow over a fixed candidate list and summing
per (key, candidate): a grouped aggregate Spark pre-combines per partition, so
no key's flows are ever gathered in one task.

1. A coarse grid over x locates sign changes; the bracket whose root is
   nearest r = 0 is kept.
2. Each refinement round splits every key's bracket into ``SPLITS`` parts and
   keeps the part holding the sign change nearest 0.
3. One Newton step from the final bracket's midpoint polishes the root.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.sources.layers import materialize

RATE_LOW = -0.9999
RATE_HIGH = 100.0
GRID_POINTS = 100
SPLITS = 64
ROUNDS = 2
DAYS_PER_YEAR = 365.0


def _x_bounds() -> tuple[float, float]:
    return math.log1p(RATE_LOW), math.log1p(RATE_HIGH)


def irr_inputs(events: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Flows (keys, tau, amount) and targets (keys, value, flow_count) from collapsed events.

    The target is the last non-null valuation; flows are non-null contributions
    at or before it.  When the first valuation comes before every flow it is
    added as an opening flow at its time.
    """
    snap = F.col("snapshot_value").isNotNull()
    bounds = events.groupBy(*keys).agg(
        F.max(F.when(snap, F.struct("timestamp", "snapshot_value"))).alias("_last"),
        F.min(F.when(snap, F.struct("timestamp", "snapshot_value"))).alias("_first"),
    ).where(F.col("_last").isNotNull()).select(
        *keys,
        F.col("_last.timestamp").alias("_t_end"), F.col("_last.snapshot_value").cast("double").alias("target"),
        F.col("_first.timestamp").alias("_t_first"), F.col("_first.snapshot_value").cast("double").alias("_v_first"),
    )
    flows = events.where(F.col("flow_total").isNotNull()).join(bounds, list(keys)).where(
        F.col("timestamp") <= F.col("_t_end")
    ).select(*keys, "timestamp", F.col("flow_total").cast("double").alias("amount"), "_t_end")
    first_flow = flows.groupBy(*keys).agg(F.min("timestamp").alias("_t_flow"))
    opening = bounds.join(first_flow, list(keys), "left").where(
        F.col("_t_flow").isNull() | (F.col("_t_first") < F.col("_t_flow"))
    ).select(*keys, F.col("_t_first").alias("timestamp"), F.col("_v_first").alias("amount"), "_t_end")
    all_flows = flows.unionByName(opening)
    years = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("_t_end")).cast("double") / F.lit(
        DAYS_PER_YEAR * 86_400_000_000
    )
    tau = all_flows.select(*keys, years.alias("tau"), "amount")
    counts = tau.groupBy(*keys).agg(F.count(F.lit(1)).alias("flow_count"))
    every = events.select(*keys).distinct()
    targets = every.join(bounds.select(*keys, "target"), list(keys), "left").join(counts, list(keys), "left").select(
        *keys, "target", F.coalesce("flow_count", F.lit(0)).cast("bigint").alias("flow_count")
    )
    return tau, targets


def _curve(flows: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Σ F e^(x τ) and its slope at every candidate x of a key's ``cell``."""
    joined = flows.join(candidates, list(keys))
    pts = joined.select(*keys, "cell", "tau", "amount", F.posexplode("xs").alias("i", "x"))
    grown = F.col("amount") * F.exp(F.col("x") * F.col("tau"))
    return pts.groupBy(*keys, "cell", "i").agg(F.first("x").alias("x"), F.sum(grown).alias("pv"), F.sum(grown * F.col("tau")).alias("slope"))


def _cells(values: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Neighbouring candidates that may enclose a root.

    Either the difference to the target changes its sign between them, or it
    heads for zero at both ends, so that two roots may lie close together inside.
    """
    f = values.join(targets.select(*keys, "target"), list(keys)).withColumn("f", F.col("pv") - F.col("target"))
    w = Window.partitionBy(*keys, "cell").orderBy("i")
    pairs = f.select(
        *keys, "i", F.col("x").alias("lo"), F.col("f").alias("f_lo"), F.col("slope").alias("_s_lo"),
        F.lead("x").over(w).alias("hi"), F.lead("f").over(w).alias("f_hi"), F.lead("slope").over(w).alias("_s_hi"),
    ).where(F.col("hi").isNotNull())
    crossing = (F.signum("f_lo") * F.signum("f_hi") < 0) | (F.col("f_lo") == 0)
    dip = (F.signum("f_lo") * F.signum("_s_lo") < 0) & (F.signum("f_hi") * F.signum("_s_hi") > 0)
    return pairs.where(crossing | dip).select(*keys, "lo", "hi", "f_lo", "f_hi", crossing.alias("crossing"))


def _nearest_zero(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The enclosing pair of each key that lies nearest to the rate 0."""
    # Measured in the rate itself (x = ln(1 + r) is not symmetric about 0): zero when the pair contains r = 0.
    dist = F.when((F.col("lo") <= 0) & (F.col("hi") >= 0), F.lit(0.0)).otherwise(
        F.least(F.abs(F.expm1("lo")), F.abs(F.expm1("hi")))
    )
    best = cells.where("crossing").groupBy(*keys).agg(F.min(F.struct(dist.alias("d"), "lo", "hi", "f_lo", "f_hi")).alias("_b"))
    return best.select(*keys, "_b.lo", "_b.hi", "_b.f_lo", "_b.f_hi")


def _split(lo: Column, hi: Column, parts: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(parts)), lambda k: lo + (hi - lo) * k / F.lit(parts))


def money_weighted_return(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Annualised money-weighted return per key; null without a valuation, flows or a root."""
    flows, targets = irr_inputs(events, keys)
    # Flows and targets feed every round; store them once.
    flows = materialize(flows, "irr-flows")
    targets = materialize(targets, "irr-targets")
    x_lo, x_hi = _x_bounds()
    grid = [x_lo + (x_hi - x_lo) * i / GRID_POINTS for i in range(GRID_POINTS + 1)]
    start = targets.where((F.col("flow_count") > 0) & F.col("target").isNotNull())
    start = start.select(*keys, F.lit(0.0).alias("cell"), F.array(*[F.lit(v) for v in grid]).alias("xs"))
    cells = materialize(_cells(_curve(flows, start, keys), targets, keys), "irr-cells")
    for _ in range(ROUNDS):
        exact = cells.where("f_lo = 0")
        finer = cells.where("f_lo <> 0").select(*keys, F.col("lo").alias("cell"), _split(F.col("lo"), F.col("hi"), SPLITS).alias("xs"))
        cells = materialize(exact.unionByName(_cells(_curve(flows, finer, keys), targets, keys)), "irr-cells")
    bracket = _nearest_zero(cells, keys)
    mid = bracket.select(
        *keys, F.when(F.col("f_lo") == 0, F.col("lo")).otherwise((F.col("lo") + F.col("hi")) / 2).alias("x0"), "lo", "hi",
    )
    newton = flows.join(mid, list(keys)).groupBy(*keys).agg(
        F.first("x0").alias("x0"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.sum(F.col("amount") * F.exp(F.col("x0") * F.col("tau"))).alias("pv"),
        F.sum(F.col("amount") * F.col("tau") * F.exp(F.col("x0") * F.col("tau"))).alias("dpv"),
    ).join(targets.select(*keys, "target"), list(keys))
    step = F.when(F.col("dpv") != 0, F.col("x0") - (F.col("pv") - F.col("target")) / F.col("dpv")).otherwise(F.col("x0"))
    x = F.when((step >= F.col("lo")) & (step <= F.col("hi")), step).otherwise(F.col("x0"))
    solved = newton.select(*keys, (F.exp(x) - 1).alias("irr"))
    return targets.join(solved, list(keys), "left").select(*keys, "flow_count", "irr")
