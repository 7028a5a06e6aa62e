"""Pension worksheets: current landings, cleansing, performance series and reports.

Valuations (a level) and contributions (an increment) arrive as two hand-typed
worksheets, landed whole each time.  Only each holder's newest landing counts.
Rows are keyed by (holder_id, platform) throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.functions.formatting import money_label, percent_label, round_cents, sign_class
from moneyloom.functions.parsing import day_first_timestamp, pound_amount, try_day_first
from moneyloom.operators.timeseries import (
    CASHFLOWS, PENSION_KEYS, SNAPSHOTS, Scan, bucketed_scan, collapse_events, interpolate,
)

# Pension providers reported when no tracked-platforms table is given (exact names).
DEFAULT_TRACKED_PLATFORMS = ("Wahed", "Standard Life")

REQUIRED_WORKSHEET_COLUMNS = ("platform", "entry_value", "entry_time")

LANDING_COLUMNS = (
    "sheet", "holder_id", "sheet_version", "row_no", "entry_time", "platform", "entry_value", "token_amount", "notes",
)


def tracked_list(tracked: DataFrame | None) -> tuple[str, ...]:
    """Tracked platform names from a (platform, ...) table."""
    if tracked is None:
        return DEFAULT_TRACKED_PLATFORMS
    rows = tracked.select("platform").where(F.col("platform").isNotNull()).distinct().collect()
    return tuple(sorted(r.platform for r in rows))


def latest_landing(rows: DataFrame, sheet: str) -> DataFrame:
    """Rows of each holder's greatest sheet_version, untouched, tagged with the sheet name.

    The newest stamp per holder comes from a small aggregate and is applied with a
    semi join on (holder_id, sheet_version), so a holder with many landings is
    spread over its versions rather than sent to one task.
    """
    newest = rows.groupBy("holder_id").agg(F.max("sheet_version").alias("sheet_version"))
    current = rows.join(newest, ["holder_id", "sheet_version"], "left_semi")
    token = F.col("token_amount") if "token_amount" in rows.columns else F.lit(None).cast("string")
    return current.select(
        F.lit(sheet).alias("sheet"), "holder_id", "sheet_version", "row_no", "entry_time", "platform",
        "entry_value", token.alias("token_amount"), "notes",
    )


def current_landings(snapshots: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Newest landing of both worksheets, each resolved on its own."""
    return latest_landing(snapshots, SNAPSHOTS).unionByName(latest_landing(cashflows, CASHFLOWS))


def keep_tracked(landed: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Rows whose platform equals a tracked name exactly; null platforms drop."""
    return landed.where(F.col("platform").isin(*tracked))


def cleanse_worksheets(landed: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Keep tracked platforms, then type pound amounts and day-first dates.

    The platform filter runs before parsing, so an unreadable date on an untracked
    platform never fails the job; on a tracked one it does.
    """
    kept = keep_tracked(landed, tracked)
    return kept.select(
        "sheet", "holder_id", "sheet_version", "row_no", "platform",
        day_first_timestamp("entry_time").alias("timestamp"),
        pound_amount("entry_value").alias("value"),
        "notes",
    )


def key_inputs(cleansed: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Row counts of each sheet per key and whether both are present."""
    out = cleansed.groupBy(*keys).agg(
        F.count_if(F.col("sheet") == SNAPSHOTS).alias("snapshot_rows"),
        F.count_if(F.col("sheet") == CASHFLOWS).alias("cashflow_rows"),
    )
    return out.withColumn("qualifies", (F.col("snapshot_rows") > 0) & (F.col("cashflow_rows") > 0))


def _gain_pct(value: Column, cash: Column) -> Column:
    return F.try_divide(F.lit(100.0) * (value - cash), cash)


def performance_series(cleansed: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Event series of cash invested, observed and interpolated value, and gain or loss.

    Only keys with at least one valuation row and one contribution row qualify.
    Events before the first contribution are dropped after interpolation, so they
    still anchor it.  Every figure is a double rounded to the cent last.
    """
    qualifying = key_inputs(cleansed, keys).where("qualifies").select(*keys)
    events = collapse_events(cleansed.join(qualifying, list(keys), "left_semi"), keys)
    point = F.when(
        F.col("snapshot_value").isNotNull(),
        F.struct(F.col("timestamp").alias("t"), F.col("snapshot_value").alias("v")),
    )
    scanned = bucketed_scan(
        events, keys, "timestamp",
        [Scan("cash", "sum", F.col("flow_total")), Scan("prev_point", "last", point), Scan("next_point", "next", point)],
    )
    cash = F.col("cash").cast("double")
    observed = F.col("snapshot_value").cast("double")
    imputed = F.coalesce(
        interpolate(F.col("timestamp"), F.col("prev_point"), F.col("next_point"), F.col("snapshot_value")), cash
    )
    series = scanned.where(F.col("cash").isNotNull()).select(
        *keys, "timestamp", cash.alias("_cash"), observed.alias("_pv"), imputed.alias("_ipv"),
    )
    return series.select(
        *keys, "timestamp",
        round_cents("_cash").alias("cash_invested"),
        round_cents("_pv").alias("pension_value"),
        round_cents("_ipv").alias("imputed_pension_value"),
        round_cents(F.col("_pv") - F.col("_cash")).alias("gain_loss_absolute"),
        round_cents(_gain_pct(F.col("_pv"), F.col("_cash"))).alias("gain_loss_percentage"),
        round_cents(F.col("_ipv") - F.col("_cash")).alias("imputed_gain_loss_absolute"),
        round_cents(_gain_pct(F.col("_ipv"), F.col("_cash"))).alias("imputed_gain_loss_percentage"),
    )


PERFORMANCE_COLUMNS = (
    "cash_invested", "pension_value", "imputed_pension_value", "gain_loss_absolute",
    "gain_loss_percentage", "imputed_gain_loss_absolute", "imputed_gain_loss_percentage",
)


def latest_events(performance: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Each key's row with the greatest timestamp, as an aggregate (no window)."""
    last = F.max(F.struct("timestamp", *PERFORMANCE_COLUMNS)).alias("_last")
    return performance.groupBy(*keys).agg(last).select(
        *keys, "_last.timestamp", *[F.col(f"_last.{c}").alias(c) for c in PERFORMANCE_COLUMNS]
    )


def latest_figures(performance: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Observed value, cash, gain and gain % of each key's latest event, with labels."""
    last = latest_events(performance, keys)
    return last.select(
        *keys, "timestamp", "pension_value", "cash_invested", "gain_loss_absolute", "gain_loss_percentage",
        money_label("pension_value").alias("value_label"),
        money_label("cash_invested").alias("cash_label"),
        money_label("gain_loss_absolute").alias("gain_label"),
        percent_label("gain_loss_percentage").alias("percentage_label"),
    )


def chart_series(performance: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    return performance.select(
        *keys, "timestamp", "imputed_pension_value", "pension_value", "cash_invested",
        "gain_loss_absolute", "gain_loss_percentage", sign_class("gain_loss_absolute").alias("gain_sign"),
    )


def portfolio_totals(performance: DataFrame) -> DataFrame:
    """Per holder: totals over each platform's latest event, summed exactly in cents."""
    last = latest_events(performance)
    agg = last.groupBy("holder_id").agg(
        F.count(F.lit(1)).alias("platform_count"),
        F.sum(F.col("imputed_pension_value").cast("decimal(18,2)")).alias("_value"),
        F.sum(F.col("cash_invested").cast("decimal(18,2)")).alias("_cash"),
        F.max("timestamp").alias("as_of"),
    )
    value, cash = F.col("_value").cast("double"), F.col("_cash").cast("double")
    return agg.select(
        "holder_id", "platform_count",
        round_cents(value).alias("total_value"),
        round_cents(cash).alias("total_cash_invested"),
        round_cents((F.col("_value") - F.col("_cash")).cast("double")).alias("total_gain"),
        round_cents(F.try_divide(F.lit(100.0) * (F.col("_value") - F.col("_cash")).cast("double"), cash)).alias("gain_percentage"),
        "as_of",
    )


def time_weighted_return(events: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Chain-linked return between consecutive valuations, net of the flows between them."""
    point = F.when(
        F.col("snapshot_value").isNotNull(),
        F.struct(F.col("snapshot_value").alias("v"), F.col("_cum").alias("c")),
    )
    with_cum = bucketed_scan(events, keys, "timestamp", [Scan("_cum", "sum", F.coalesce(F.col("flow_total"), F.lit(0)))])
    scanned = bucketed_scan(with_cum, keys, "timestamp", [Scan("_prev", "prev", point)])
    points = scanned.where(F.col("snapshot_value").isNotNull())
    v_prev = F.col("_prev.v")
    flows = F.col("_cum") - F.col("_prev.c")
    factor = F.when(
        F.col("_prev").isNotNull() & (v_prev > 0),
        (F.col("snapshot_value") - flows).cast("double") / v_prev.cast("double"),
    )
    agg = points.withColumn("_factor", factor).groupBy(*keys).agg(
        F.count("_factor").cast("int").alias("periods"),
        F.product("_factor").alias("_product"),
        F.min("timestamp").alias("first_valuation_at"),
        F.max("timestamp").alias("last_valuation_at"),
    )
    return agg.select(
        *keys, "periods",
        F.when(F.col("periods") > 0, F.col("_product") - 1.0).alias("twr"),
        "first_valuation_at", "last_valuation_at",
    )


def stale_valuations(cleansed: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """When each key was last valued and last paid into, and the valuation's age in days."""
    has_value = F.col("value").isNotNull()
    agg = cleansed.groupBy(*keys).agg(
        F.max(F.when((F.col("sheet") == SNAPSHOTS) & has_value, F.col("timestamp"))).alias("last_valuation_at"),
        F.max(F.when((F.col("sheet") == CASHFLOWS) & has_value, F.col("timestamp"))).alias("last_contribution_at"),
        F.max("timestamp").alias("last_event_at"),
    )
    return agg.withColumn(
        "days_since_valuation", F.datediff(F.to_date("last_event_at"), F.to_date("last_valuation_at")).cast("int")
    )


def cash_reconciliation(performance: DataFrame, cleansed: DataFrame, keys: Sequence[str] = PENSION_KEYS) -> DataFrame:
    """Final cash invested of each series against the sum of its dated contributions."""
    final = latest_events(performance, keys).select(*keys, F.col("cash_invested").alias("final_cash_invested"))
    flows = cleansed.where(
        (F.col("sheet") == CASHFLOWS) & F.col("timestamp").isNotNull() & F.col("value").isNotNull()
    ).groupBy(*keys).agg(F.sum("value").alias("_sum"))
    joined = final.join(flows, list(keys), "left")
    flow_sum = round_cents(F.col("_sum").cast("double"))
    return joined.select(
        *keys, "final_cash_invested", flow_sum.alias("flow_sum"),
        F.coalesce(F.col("final_cash_invested") == flow_sum, F.lit(False)).alias("matches"),
    )


def landing_diff(rows: DataFrame, sheet: str, compare: Sequence[str]) -> DataFrame:
    """Rows added, removed and changed between each holder's two newest landings."""
    versions = rows.groupBy("holder_id", "sheet_version").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("holder_id").orderBy(F.desc("sheet_version"))
    top2 = versions.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    pairs = top2.groupBy("holder_id").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("sheet_version"))).alias("newest_version"),
        F.max(F.when(F.col("_rank") == 2, F.col("sheet_version"))).alias("previous_version"),
    ).where(F.col("previous_version").isNotNull())
    cols = ["row_no", *compare]
    newest = rows.join(pairs.select("holder_id", F.col("newest_version").alias("sheet_version")), ["holder_id", "sheet_version"], "left_semi")
    previous = rows.join(pairs.select("holder_id", F.col("previous_version").alias("sheet_version")), ["holder_id", "sheet_version"], "left_semi")
    n = newest.select(F.col("holder_id").alias("n_holder_id"), *[F.col(c).alias(f"n_{c}") for c in cols]).withColumn("_in_n", F.lit(True))
    p = previous.select(F.col("holder_id").alias("p_holder_id"), *[F.col(c).alias(f"p_{c}") for c in cols]).withColumn("_in_p", F.lit(True))
    joined = n.join(
        p, (F.col("n_holder_id") == F.col("p_holder_id")) & (F.col("n_row_no") == F.col("p_row_no")), "full_outer"
    ).select(
        F.coalesce("n_holder_id", "p_holder_id").alias("holder_id"), "_in_n", "_in_p",
        *[F.col(f"n_{c}") for c in compare], *[F.col(f"p_{c}") for c in compare],
    )
    changed = None
    for c in compare:
        diff = ~F.col(f"n_{c}").eqNullSafe(F.col(f"p_{c}"))
        changed = diff if changed is None else (changed | diff)
    both = F.col("_in_n").isNotNull() & F.col("_in_p").isNotNull()
    counts = joined.groupBy("holder_id").agg(
        F.count_if(F.col("_in_n").isNotNull() & F.col("_in_p").isNull()).alias("rows_added"),
        F.count_if(F.col("_in_p").isNotNull() & F.col("_in_n").isNull()).alias("rows_removed"),
        F.count_if(both & changed).alias("rows_changed"),
    )
    out = pairs.join(counts, ["holder_id"], "left")
    return out.select(
        F.lit(sheet).alias("sheet"), "holder_id", "newest_version", "previous_version",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_added", "rows_removed", "rows_changed")],
    )


def worksheet_quality(landed: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Per sheet, holder and typed platform: tracked or not, unreadable values and dates."""
    group = ["sheet", "holder_id", "platform"]
    flagged = landed.select(
        *group, "entry_time",
        pound_amount("entry_value").isNull().alias("_bad_value"),
        try_day_first("entry_time").isNull().alias("_bad_date"),
    )
    per_text = flagged.groupBy(*group, "entry_time").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_bad_value").alias("_bad_values"),
        F.count_if("_bad_date").alias("_bad_dates"),
    )
    repeated = F.when(F.col("entry_time").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    agg = per_text.groupBy(*group).agg(
        F.sum("_n").alias("row_count"),
        F.sum("_bad_values").alias("bad_values"),
        F.sum("_bad_dates").alias("bad_dates"),
        F.sum(repeated).alias("repeated_dates"),
    )
    return agg.select(
        "sheet", "holder_id", "platform",
        F.coalesce(F.col("platform").isin(*tracked), F.lit(False)).alias("tracked"),
        *[F.col(c).cast("bigint").alias(c) for c in ("row_count", "bad_values", "bad_dates", "repeated_dates")],
    )


def provider_comparison(performance: DataFrame) -> DataFrame:
    """Each holder's platforms side by side on one monthly calendar.

    For every month from the holder's first to last event month and every
    platform with a series, the platform's imputed value and cash invested at
    its last event on or before the month's end (null before its first event),
    its gain, and its share of the holder's value that month.
    """
    keys = list(PENSION_KEYS)
    month = F.trunc("timestamp", "month")
    per_month = performance.groupBy(*keys, month.alias("_m")).agg(
        F.max(F.struct("timestamp", "imputed_pension_value", "cash_invested")).alias("_last")
    )
    span = performance.groupBy("holder_id").agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    calendar = span.select("holder_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    platforms = performance.select(*keys).distinct()
    grid = calendar.join(platforms, ["holder_id"])
    carried = grid.join(per_month, [*keys, "_m"], "left").withColumn(
        "_c", F.last("_last", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    value = F.col("_c.imputed_pension_value")
    cash = F.col("_c.cash_invested")
    holder_total = F.sum(value).over(Window.partitionBy("holder_id", "_m"))
    return carried.select(
        "holder_id", F.date_format("_m", "yyyy-MM").alias("month"), "platform",
        value.alias("value"), cash.alias("cash_invested"),
        round_cents(value - cash).alias("gain"),
        round_cents(F.try_divide(F.lit(100.0) * value, holder_total)).alias("share_percentage"),
    )
