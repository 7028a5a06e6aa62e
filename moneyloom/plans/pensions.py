"""Pension jobs: worksheet landings to cleansed tables, performance series and reports.

Each public function takes a SparkSession and the folder holding the landing
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.functions.formatting import normalized_name
from moneyloom.functions.parsing import pound_amount, try_day_first
from moneyloom.operators import pensions as P
from moneyloom.operators import timeseries as T
from moneyloom.sources.layers import materialize
from moneyloom.sources.tables import BALANCE_SHEET_ROWS, CASHFLOW_ROWS, TRACKED_PLATFORMS, read_table

SNAPSHOT_COMPARE = ("entry_time", "platform", "entry_value", "notes", "token_amount")
CASHFLOW_COMPARE = ("entry_time", "platform", "entry_value", "notes")


def _sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, BALANCE_SHEET_ROWS), read_table(spark, data_dir, CASHFLOW_ROWS)


def _tracked(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return P.tracked_list(read_table(spark, data_dir, TRACKED_PLATFORMS))


def current_landings(spark: SparkSession, data_dir: str, require_both: bool = True) -> DataFrame:
    snapshots, cashflows = _sheets(spark, data_dir)
    if require_both:
        for name, df in ((BALANCE_SHEET_ROWS, snapshots), (CASHFLOW_ROWS, cashflows)):
            if df.isEmpty():
                raise ValueError(f"worksheet {name} has no landing")
    return P.current_landings(snapshots, cashflows)


def cleansed_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cleanse_worksheets(current_landings(spark, data_dir), _tracked(spark, data_dir))


def stored_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed current worksheets stored once in the shared folder.

    The performance plan reads its input in several branches (key
    qualification, events, per-range summaries); starting from this copy
    resolves the newest landings and parses each row once.
    """
    return materialize(cleansed_worksheets(spark, data_dir), "cleansed-worksheets")


def performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.performance_series(stored_worksheets(spark, data_dir))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.collapse_events(cleansed_worksheets(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL

_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PLAIN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
_DAY_FIRST = r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?'"


def _pound_sql(c: str) -> str:
    stripped = f"regexp_replace({c}, '[£,]', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, {_PLAIN}) THEN CAST(trim({stripped}) AS DECIMAL(18,4)) END"


def _day_first_sql(c: str) -> str:
    return (
        f"CASE WHEN NOT regexp_full_match({c}, {_DAY_FIRST}) THEN NULL "
        f"WHEN regexp_full_match({c}, '.* .*:.*:.*') THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '.* .*') THEN try_strptime({c}, '%d/%m/%Y %H:%M') "
        f"ELSE try_strptime({c}, '%d/%m/%Y') END"
    )


LANDING_CTE = """
landing AS (
  SELECT 'snapshots' AS sheet, holder_id, sheet_version, row_no, entry_time, platform, entry_value, token_amount, notes
  FROM balance_sheet_rows b
  WHERE sheet_version = (SELECT max(sheet_version) FROM balance_sheet_rows x WHERE x.holder_id = b.holder_id)
  UNION ALL
  SELECT 'cashflows', holder_id, sheet_version, row_no, entry_time, platform, entry_value, NULL, notes
  FROM cashflow_rows c
  WHERE sheet_version = (SELECT max(sheet_version) FROM cashflow_rows x WHERE x.holder_id = c.holder_id)
)"""

CLEANSED_CTE = LANDING_CTE + f""",
pcleansed AS (
  SELECT sheet, holder_id, sheet_version, row_no, platform,
    CASE WHEN entry_time IS NULL OR regexp_full_match(entry_time, '{_WS}*') THEN NULL
         ELSE coalesce({_day_first_sql('entry_time')}, error('unreadable entry_time: ' || entry_time)) END AS timestamp,
    {_pound_sql('entry_value')} AS value,
    notes
  FROM landing WHERE platform IN (SELECT platform FROM tracked_platforms)
)"""

EVENTS_CTE = CLEANSED_CTE + """,
pevents AS (
  SELECT holder_id, platform, timestamp,
    arg_max(value, row_no) FILTER (WHERE sheet = 'snapshots' AND value IS NOT NULL) AS snapshot_value,
    sum(value) FILTER (WHERE sheet = 'cashflows') AS flow_total,
    bool_or(sheet = 'snapshots') AS has_snapshot,
    bool_or(sheet = 'cashflows') AS has_flow
  FROM pcleansed WHERE timestamp IS NOT NULL GROUP BY holder_id, platform, timestamp
)"""


def _round(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


PERFORMANCE_CTE = EVENTS_CTE + f""",
pkeys AS (
  SELECT holder_id, platform FROM pcleansed GROUP BY holder_id, platform
  HAVING count(*) FILTER (WHERE sheet = 'snapshots') > 0 AND count(*) FILTER (WHERE sheet = 'cashflows') > 0
),
pscan AS (
  SELECT e.*,
    sum(flow_total) OVER (PARTITION BY holder_id, platform ORDER BY timestamp
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash,
    last_value(CASE WHEN snapshot_value IS NOT NULL THEN {{'t': timestamp, 'v': snapshot_value}} END IGNORE NULLS)
      OVER (PARTITION BY holder_id, platform ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
    first_value(CASE WHEN snapshot_value IS NOT NULL THEN {{'t': timestamp, 'v': snapshot_value}} END IGNORE NULLS)
      OVER (PARTITION BY holder_id, platform ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1
  FROM pevents e JOIN pkeys USING (holder_id, platform)
),
pimputed AS (
  SELECT holder_id, platform, timestamp, CAST(cash AS DOUBLE) AS c, CAST(snapshot_value AS DOUBLE) AS pv,
    coalesce(
      CASE WHEN snapshot_value IS NOT NULL THEN CAST(snapshot_value AS DOUBLE)
           WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN
             (CAST(p1.v AS DOUBLE) - CAST(p0.v AS DOUBLE)) * CAST(epoch_us(timestamp) - epoch_us(p0.t) AS DOUBLE)
             / CAST(epoch_us(p1.t) - epoch_us(p0.t) AS DOUBLE) + CAST(p0.v AS DOUBLE)
           WHEN p0 IS NOT NULL THEN CAST(p0.v AS DOUBLE) END,
      CAST(cash AS DOUBLE)) AS ipv
  FROM pscan WHERE cash IS NOT NULL
),
performance AS (
  SELECT holder_id, platform, timestamp,
    {_round('c')} AS cash_invested,
    {_round('pv')} AS pension_value,
    {_round('ipv')} AS imputed_pension_value,
    {_round('pv - c')} AS gain_loss_absolute,
    {_round('100.0 * (pv - c) / nullif(c, 0)')} AS gain_loss_percentage,
    {_round('ipv - c')} AS imputed_gain_loss_absolute,
    {_round('100.0 * (ipv - c) / nullif(c, 0)')} AS imputed_gain_loss_percentage
  FROM pimputed
)"""

_LANDING_COLS = "sheet, holder_id, sheet_version, row_no, entry_time, platform, entry_value, token_amount, notes"


# --------------------------------------------------------------------------
# Landings and cleansing


def pension_latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the newest landing of each holder's valuation and contribution worksheets."""
    return current_landings(spark, data_dir)


LATEST_LANDING_SQL = f"WITH {LANDING_CTE} SELECT {_LANDING_COLS} FROM landing"


def tracked_platform_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current worksheet rows of tracked platforms, by exact name, unparsed."""
    kept = P.keep_tracked(current_landings(spark, data_dir), _tracked(spark, data_dir))
    return kept.select("sheet", "holder_id", "sheet_version", "row_no", "entry_time", "platform", "entry_value", "notes")


TRACKED_FILTER_SQL = f"""WITH {LANDING_CTE}
SELECT sheet, holder_id, sheet_version, row_no, entry_time, platform, entry_value, notes
FROM landing WHERE platform IN (SELECT platform FROM tracked_platforms)"""


def pension_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current worksheets of tracked platforms, valuations and contributions together."""
    return cleansed_worksheets(spark, data_dir)


PENSION_CLEANSE_SQL = f"WITH {CLEANSED_CTE} SELECT * FROM pcleansed"


def platforms_with_both_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder-platform keys with valuation and contribution row counts."""
    return P.key_inputs(cleansed_worksheets(spark, data_dir))


BOTH_INPUTS_SQL = f"""WITH {CLEANSED_CTE}
SELECT holder_id, platform, count(*) FILTER (WHERE sheet = 'snapshots') AS snapshot_rows,
  count(*) FILTER (WHERE sheet = 'cashflows') AS cashflow_rows,
  count(*) FILTER (WHERE sheet = 'snapshots') > 0 AND count(*) FILTER (WHERE sheet = 'cashflows') > 0 AS qualifies
FROM pcleansed GROUP BY holder_id, platform"""


def pension_value_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct worksheet value text reads as a pound amount."""
    snapshots, cashflows = _sheets(spark, data_dir)
    texts = snapshots.select(F.col("entry_value").alias("raw_text")).unionAll(
        cashflows.select(F.col("entry_value").alias("raw_text"))
    ).where(F.col("raw_text").isNotNull())
    counts = texts.groupBy("raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("raw_text", pound_amount("raw_text").alias("value"), "occurrences")


VALUE_PARSING_SQL = f"""
WITH t AS (SELECT entry_value AS raw_text FROM balance_sheet_rows UNION ALL SELECT entry_value FROM cashflow_rows)
SELECT raw_text, {_pound_sql('raw_text')} AS value, count(*) AS occurrences
FROM t WHERE raw_text IS NOT NULL GROUP BY raw_text"""


def worksheet_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct worksheet date text reads day-first, and whether it would block cleansing."""
    snapshots, cashflows = _sheets(spark, data_dir)
    tracked = _tracked(spark, data_dir)
    texts = snapshots.select("entry_time", "platform").unionAll(cashflows.select("entry_time", "platform"))
    per_text = texts.where(F.col("entry_time").isNotNull()).groupBy(F.col("entry_time").alias("raw_text")).agg(
        F.max(F.coalesce(F.col("platform").isin(*tracked), F.lit(False))).alias("on_tracked")
    )
    ts = try_day_first("raw_text")
    return per_text.select("raw_text", ts.alias("timestamp"), "on_tracked", (ts.isNull() & F.col("on_tracked")).alias("blocking"))


DATE_PARSING_SQL = f"""
WITH t AS (SELECT entry_time, platform FROM balance_sheet_rows UNION ALL SELECT entry_time, platform FROM cashflow_rows),
g AS (SELECT entry_time AS raw_text, bool_or(coalesce(platform IN (SELECT platform FROM tracked_platforms), false)) AS on_tracked
      FROM t WHERE entry_time IS NOT NULL GROUP BY entry_time)
SELECT raw_text, {_day_first_sql('raw_text')} AS timestamp, on_tracked,
  ({_day_first_sql('raw_text')}) IS NULL AND on_tracked AS blocking
FROM g"""


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw worksheet column with its normalised name and whether names collide."""
    snapshots, cashflows = _sheets(spark, data_dir)
    rows = []
    for table, df in ((BALANCE_SHEET_ROWS, snapshots), (CASHFLOW_ROWS, cashflows)):
        names = [normalized_name(c) for c in df.columns]
        for i, c in enumerate(df.columns, start=1):
            rows.append((table, i, c, names[i - 1], names.count(names[i - 1]) > 1))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_name string, normalized_name string, collides boolean"
    )


# --------------------------------------------------------------------------
# Time series


def collapse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per holder-platform and timestamp: last valuation and summed flows."""
    return events(spark, data_dir)


COLLAPSE_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM pevents"


def cumulative_invested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of contributions per holder-platform in time order."""
    cleansed = cleansed_worksheets(spark, data_dir)
    return T.cumulative_invested(cleansed.where(F.col("sheet") == T.CASHFLOWS))


CUMULATIVE_INVESTED_SQL = f"""WITH {CLEANSED_CTE},
f AS (SELECT holder_id, platform, timestamp, sum(value) AS flow_total FROM pcleansed
      WHERE sheet = 'cashflows' AND timestamp IS NOT NULL GROUP BY ALL)
SELECT holder_id, platform, timestamp, flow_total,
  CAST(sum(flow_total) OVER (PARTITION BY holder_id, platform ORDER BY timestamp
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS cash_invested
FROM f"""


def last_known_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the last observed valuation at or before it."""
    return T.last_known_valuation(events(spark, data_dir))


LAST_KNOWN_VALUATION_SQL = f"""WITH {EVENTS_CTE},
s AS (SELECT holder_id, platform, timestamp,
  last_value(CASE WHEN snapshot_value IS NOT NULL THEN {{'t': timestamp, 'v': snapshot_value}} END IGNORE NULLS)
    OVER (PARTITION BY holder_id, platform ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM pevents)
SELECT holder_id, platform, timestamp, p.v AS last_valuation, p.t AS last_valuation_at FROM s"""


def time_interpolated_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation at every event, linear in elapsed time between observed valuations."""
    return T.time_interpolated(events(spark, data_dir))


TIME_INTERPOLATED_SQL = f"""WITH {EVENTS_CTE},
s AS (SELECT *,
  last_value(CASE WHEN snapshot_value IS NOT NULL THEN {{'t': timestamp, 'v': snapshot_value}} END IGNORE NULLS)
    OVER (PARTITION BY holder_id, platform ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
  first_value(CASE WHEN snapshot_value IS NOT NULL THEN {{'t': timestamp, 'v': snapshot_value}} END IGNORE NULLS)
    OVER (PARTITION BY holder_id, platform ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1
  FROM pevents)
SELECT holder_id, platform, timestamp,
  CASE WHEN snapshot_value IS NOT NULL THEN CAST(snapshot_value AS DOUBLE)
       WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN
         (CAST(p1.v AS DOUBLE) - CAST(p0.v AS DOUBLE)) * CAST(epoch_us(timestamp) - epoch_us(p0.t) AS DOUBLE)
         / CAST(epoch_us(p1.t) - epoch_us(p0.t) AS DOUBLE) + CAST(p0.v AS DOUBLE)
       WHEN p0 IS NOT NULL THEN CAST(p0.v AS DOUBLE) END AS interpolated_value
FROM s"""


def pension_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder-platform event series of cash invested, value and gain or loss."""
    return performance(spark, data_dir)


PERFORMANCE_SQL = f"WITH {PERFORMANCE_CTE} SELECT * FROM performance"


def latest_pension_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures from each holder-platform's latest event, with labels."""
    return P.latest_figures(performance(spark, data_dir))


LATEST_FIGURES_SQL = f"""WITH {PERFORMANCE_CTE},
l AS (SELECT * FROM performance QUALIFY row_number() OVER (PARTITION BY holder_id, platform ORDER BY timestamp DESC) = 1)
SELECT holder_id, platform, timestamp, pension_value, cash_invested, gain_loss_absolute, gain_loss_percentage,
  '£' || format('{{:,.2f}}', pension_value) AS value_label,
  '£' || format('{{:,.2f}}', cash_invested) AS cash_label,
  '£' || format('{{:,.2f}}', gain_loss_absolute) AS gain_label,
  format('{{:.2f}}', gain_loss_percentage) || '%' AS percentage_label
FROM l"""


def performance_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed and observed value against cash invested per event, with gain sign."""
    return P.chart_series(performance(spark, data_dir))


CHART_SERIES_SQL = f"""WITH {PERFORMANCE_CTE}
SELECT holder_id, platform, timestamp, imputed_pension_value, pension_value, cash_invested,
  gain_loss_absolute, gain_loss_percentage,
  CASE WHEN gain_loss_absolute > 0 THEN 'positive' ELSE 'non_positive' END AS gain_sign
FROM performance"""


def holder_portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holder's tracked platforms totalled from their latest events."""
    return P.portfolio_totals(performance(spark, data_dir))


PORTFOLIO_TOTALS_SQL = f"""WITH {PERFORMANCE_CTE},
l AS (SELECT * FROM performance QUALIFY row_number() OVER (PARTITION BY holder_id, platform ORDER BY timestamp DESC) = 1),
h AS (SELECT holder_id, count(*) AS platform_count,
        sum(CAST(imputed_pension_value AS DECIMAL(18,2))) AS v, sum(CAST(cash_invested AS DECIMAL(18,2))) AS c,
        max(timestamp) AS as_of FROM l GROUP BY holder_id)
SELECT holder_id, platform_count, {_round('CAST(v AS DOUBLE)')} AS total_value,
  {_round('CAST(c AS DOUBLE)')} AS total_cash_invested, {_round('CAST(v - c AS DOUBLE)')} AS total_gain,
  {_round('100.0 * CAST(v - c AS DOUBLE) / nullif(CAST(c AS DOUBLE), 0)')} AS gain_percentage, as_of
FROM h"""


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-linked time-weighted return between observed valuations."""
    return P.time_weighted_return(events(spark, data_dir))


TWR_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT *, sum(coalesce(flow_total, 0)) OVER (PARTITION BY holder_id, platform ORDER BY timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM pevents),
p AS (SELECT *, lag(snapshot_value) OVER w AS pv, lag(cum) OVER w AS pc
      FROM c WHERE snapshot_value IS NOT NULL WINDOW w AS (PARTITION BY holder_id, platform ORDER BY timestamp)),
f AS (SELECT *, CASE WHEN pv IS NOT NULL AND pv > 0 THEN CAST(snapshot_value - (cum - pc) AS DOUBLE) / CAST(pv AS DOUBLE) END AS factor FROM p)
SELECT holder_id, platform, CAST(count(factor) AS INTEGER) AS periods,
  CASE WHEN count(factor) > 0 THEN product(factor) - 1.0 END AS twr,
  min(timestamp) AS first_valuation_at, max(timestamp) AS last_valuation_at
FROM f GROUP BY holder_id, platform"""


def cash_invested_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cash invested of each series against its summed dated contributions."""
    cleansed = stored_worksheets(spark, data_dir)
    return P.cash_reconciliation(P.performance_series(cleansed), cleansed)


RECONCILIATION_SQL = f"""WITH {PERFORMANCE_CTE},
l AS (SELECT holder_id, platform, first(cash_invested ORDER BY timestamp DESC) AS final_cash_invested
      FROM performance GROUP BY ALL),
s AS (SELECT holder_id, platform, sum(value) AS s FROM pcleansed
      WHERE sheet = 'cashflows' AND timestamp IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT l.holder_id, l.platform, final_cash_invested, {_round('CAST(s.s AS DOUBLE)')} AS flow_sum,
  coalesce(final_cash_invested = {_round('CAST(s.s AS DOUBLE)')}, false) AS matches
FROM l LEFT JOIN s USING (holder_id, platform)"""


def stale_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each holder-platform was last valued and paid into, and the valuation's age."""
    return P.stale_valuations(cleansed_worksheets(spark, data_dir))


STALE_VALUATIONS_SQL = f"""WITH {CLEANSED_CTE}
SELECT holder_id, platform,
  max(timestamp) FILTER (WHERE sheet = 'snapshots' AND value IS NOT NULL) AS last_valuation_at,
  max(timestamp) FILTER (WHERE sheet = 'cashflows' AND value IS NOT NULL) AS last_contribution_at,
  max(timestamp) AS last_event_at,
  CAST(CAST(max(timestamp) AS DATE) - CAST(max(timestamp) FILTER (WHERE sheet = 'snapshots' AND value IS NOT NULL) AS DATE) AS INTEGER)
    AS days_since_valuation
FROM pcleansed GROUP BY holder_id, platform"""


# --------------------------------------------------------------------------
# Worksheet quality


def worksheet_landing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, removed and changed between each worksheet's two newest landings."""
    snapshots, cashflows = _sheets(spark, data_dir)
    return P.landing_diff(snapshots, T.SNAPSHOTS, SNAPSHOT_COMPARE).unionByName(
        P.landing_diff(cashflows, T.CASHFLOWS, CASHFLOW_COMPARE)
    )


def _diff_sql(table: str, sheet: str, cols: tuple[str, ...]) -> str:
    changed = " OR ".join(f"n.{c} IS DISTINCT FROM p.{c}" for c in cols)
    return f"""
SELECT '{sheet}' AS sheet, v.holder_id, v.nv AS newest_version, v.pv AS previous_version,
  (SELECT count(*) FROM {table} n WHERE n.holder_id = v.holder_id AND n.sheet_version = v.nv
     AND n.row_no NOT IN (SELECT row_no FROM {table} p WHERE p.holder_id = v.holder_id AND p.sheet_version = v.pv)) AS rows_added,
  (SELECT count(*) FROM {table} p WHERE p.holder_id = v.holder_id AND p.sheet_version = v.pv
     AND p.row_no NOT IN (SELECT row_no FROM {table} n WHERE n.holder_id = v.holder_id AND n.sheet_version = v.nv)) AS rows_removed,
  (SELECT count(*) FROM {table} n JOIN {table} p ON n.holder_id = p.holder_id AND n.row_no = p.row_no
     WHERE n.holder_id = v.holder_id AND n.sheet_version = v.nv AND p.sheet_version = v.pv AND ({changed})) AS rows_changed
FROM (SELECT holder_id, max(sheet_version) AS nv,
        max(sheet_version) FILTER (WHERE sheet_version < (SELECT max(sheet_version) FROM {table} y WHERE y.holder_id = x.holder_id)) AS pv
      FROM {table} x GROUP BY holder_id) v
WHERE v.pv IS NOT NULL"""


LANDING_DIFF_SQL = (
    _diff_sql("balance_sheet_rows", "snapshots", SNAPSHOT_COMPARE)
    + "\nUNION ALL\n"
    + _diff_sql("cashflow_rows", "cashflows", CASHFLOW_COMPARE)
)


def worksheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of current worksheets per sheet, holder and typed platform name."""
    return P.worksheet_quality(current_landings(spark, data_dir), _tracked(spark, data_dir))


QUALITY_REPORT_SQL = f"""WITH {LANDING_CTE},
r AS (SELECT *, count(*) OVER (PARTITION BY sheet, holder_id, platform, entry_time) AS same_text FROM landing)
SELECT sheet, holder_id, platform,
  coalesce(platform IN (SELECT platform FROM tracked_platforms), false) AS tracked,
  count(*) AS row_count,
  count(*) FILTER (WHERE ({_pound_sql('entry_value')}) IS NULL) AS bad_values,
  count(*) FILTER (WHERE entry_time IS NULL OR ({_day_first_sql('entry_time')}) IS NULL) AS bad_dates,
  count(*) FILTER (WHERE entry_time IS NOT NULL AND same_text > 1) AS repeated_dates
FROM r GROUP BY sheet, holder_id, platform"""


PENSION_END_TO_END_SQL = f"""WITH {PERFORMANCE_CTE}
SELECT *, replace(lower(platform), ' ', '_') AS platform_slug FROM performance"""

PARTITIONED_WRITE_SQL = f"""WITH {PERFORMANCE_CTE}
SELECT holder_id, platform, replace(lower(platform), ' ', '_') AS platform_slug, count(*) AS rows_written,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM performance GROUP BY holder_id, platform"""


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised money-weighted return per holder-platform."""
    from moneyloom.operators.returns import money_weighted_return as irr

    return irr(events(spark, data_dir), list(T.PENSION_KEYS))


def provider_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holder's tracked platforms side by side, month by month."""
    return P.provider_comparison(performance(spark, data_dir))


PROVIDER_COMPARISON_SQL = f"""WITH {PERFORMANCE_CTE},
span AS (SELECT holder_id, date_trunc('month', min(timestamp)) AS lo, date_trunc('month', max(timestamp)) AS hi
         FROM performance GROUP BY holder_id),
cal AS (SELECT holder_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
grid AS (SELECT c.holder_id, c.m, p.platform FROM cal c JOIN (SELECT DISTINCT holder_id, platform FROM performance) p
         USING (holder_id)),
v AS (SELECT g.holder_id, g.m, g.platform,
        (SELECT first(imputed_pension_value ORDER BY timestamp DESC) FROM performance x WHERE x.holder_id = g.holder_id
           AND x.platform = g.platform AND x.timestamp < g.m + INTERVAL 1 MONTH) AS value,
        (SELECT first(cash_invested ORDER BY timestamp DESC) FROM performance x WHERE x.holder_id = g.holder_id
           AND x.platform = g.platform AND x.timestamp < g.m + INTERVAL 1 MONTH) AS cash_invested
      FROM grid g)
SELECT holder_id, strftime(m, '%Y-%m') AS month, platform, value, cash_invested,
  {_round('value - cash_invested')} AS gain,
  {_round('100.0 * value / nullif(sum(value) OVER (PARTITION BY holder_id, m), 0)')} AS share_percentage
FROM v"""
