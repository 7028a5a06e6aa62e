"""Reports over a record's past: statement periods never landed, pension growth by tax year, figures as once reported and revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.functions.formatting import round_cents
from moneyloom.operators import ledger
from moneyloom.operators import pensions as P
from moneyloom.operators.timeseries import CASHFLOWS, PENSION_KEYS, SNAPSHOTS, Scan, bucketed_scan, collapse_events, interpolate
from moneyloom.plans.bank import DAILY_CTE, cleansed_transactions
from moneyloom.plans.layers import DEFAULT_ENVIRONMENT, PENSION_DOMAIN
from moneyloom.plans.pensions import LANDING_CTE, PERFORMANCE_CTE, stored_worksheets
from moneyloom.sources import layers as L
from moneyloom.sources.differences import differing_ranges, ranges_for, write_ranges
from moneyloom.sources.layers import materialize
from moneyloom.sources.tables import BALANCE_SHEET_ROWS, CASHFLOW_ROWS, STATEMENT_LINES, TRACKED_PLATFORMS, read_table

ACCOUNT = list(ledger.ACCOUNT_KEYS)
PENSION = list(PENSION_KEYS)
_PERIOD = r"_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv"


def uncovered_periods(lines: DataFrame) -> DataFrame:
    """Runs of days between an account's first and last covered day that no statement file covers."""
    def day(group: int) -> Column:
        return F.regexp_extract("file_name", _PERIOD + r"\z", group).try_cast("date")

    periods = lines.select(*ACCOUNT, day(1).alias("_from"), day(2).alias("_to")).where("_from <= _to").distinct()
    earlier = Window.partitionBy(*ACCOUNT).orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    gaps = periods.withColumn("_covered", F.max("_to").over(earlier)).where(F.col("_from") > F.date_add("_covered", 1))
    return gaps.select(*ACCOUNT, F.date_add("_covered", 1).alias("gap_start"), F.date_sub("_from", 1).alias("gap_end"))


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods without a statement file, and how much of the balance's move over each the ledger can't explain.

    An unexplained amount of 0 fits an idle period; any other points to
    transactions that never landed.
    """
    rows = materialize(cleansed_transactions(spark, data_dir), "ledger-for-gaps")
    amounts = rows.where("datetime is not null").groupBy(*ACCOUNT, F.to_date("datetime").alias("date")).agg(F.sum("amount").alias("_amount"))
    days = ledger.daily_balances(rows).select(*ACCOUNT, "date", F.struct("opening_balance").alias("_open"), F.struct("closing_balance").alias("_close"))
    days = days.join(amounts, [*ACCOUNT, "date"]).withColumn("_order", F.lit(1))

    # Each gap's two ends take their places among the account's days, so one pass in date order meets them all.
    gaps = uncovered_periods(read_table(spark, data_dir, STATEMENT_LINES))
    ends = gaps.withColumn("_end", F.explode(F.array(F.struct(F.col("gap_start").alias("date"), F.lit(0).alias("_order")), F.struct(F.col("gap_end").alias("date"), F.lit(2).alias("_order")))))
    timeline = days.unionByName(ends.select(*ACCOUNT, "gap_start", "gap_end", "_end.*"), allowMissingColumns=True)
    ordered = Window.partitionBy(*ACCOUNT).orderBy("date", "_order")
    before = ordered.rowsBetween(Window.unboundedPreceding, 0)
    # The next balance is the last one met in reverse order: a running frame, where a look ahead would start anew for each row.
    after = Window.partitionBy(*ACCOUNT).orderBy(F.desc("date"), F.desc("_order")).rowsBetween(Window.unboundedPreceding, 0)
    met = timeline.withColumns({
        "_before": F.last("_close", ignorenulls=True).over(before), "_after": F.last("_open", ignorenulls=True).over(after),
        "_sum": F.coalesce(F.sum("_amount").over(before), F.lit(0)),
    }).where("gap_start is not null")

    def at(order: int, value: str) -> Column:
        return F.max(F.when(F.col("_order") == order, F.col(value)))

    found = met.groupBy(*ACCOUNT, "gap_start", "gap_end").agg(
        at(0, "_before.closing_balance").alias("balance_before"), at(2, "_after.opening_balance").alias("balance_after"),
        (at(2, "_sum") - at(0, "_sum")).cast("decimal(18,4)").alias("_known"))
    moved = F.col("balance_after").cast("decimal(18,4)") - F.col("balance_before").cast("decimal(18,4)")
    return found.select(
        *ACCOUNT, "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("missing_days"), "balance_before", "balance_after",
        F.col("_known").cast("double").alias("known_amount"), (moved - F.col("_known")).cast("double").alias("unexplained"))


COVERAGE_GAPS_SQL = rf"""WITH {DAILY_CTE},
periods AS (SELECT DISTINCT account_id, currency, TRY_CAST(regexp_extract(file_name, '{_PERIOD}$', 1) AS DATE) AS a,
  TRY_CAST(regexp_extract(file_name, '{_PERIOD}$', 2) AS DATE) AS b FROM statement_lines),
covered AS (SELECT DISTINCT account_id, currency, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM periods WHERE a <= b),
gaps AS (SELECT account_id, currency, day + 1 AS gap_start, lead(day) OVER (PARTITION BY account_id, currency ORDER BY day) - 1 AS gap_end
  FROM covered QUALIFY gap_end >= gap_start),
known AS (SELECT account_id, currency, gap_start, sum(amount) AS amount FROM gaps JOIN cleansed USING (account_id, currency)
  WHERE CAST(datetime AS DATE) BETWEEN gap_start AND gap_end GROUP BY ALL),
balances AS (SELECT account_id, currency, gap_start, first(closing_balance ORDER BY date DESC) FILTER (WHERE date < gap_start) AS balance_before,
  first(opening_balance ORDER BY date) FILTER (WHERE date > gap_end) AS balance_after
  FROM gaps JOIN daily USING (account_id, currency) GROUP BY ALL)
SELECT account_id, currency, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS missing_days, balance_before, balance_after,
  CAST(coalesce(amount, 0) AS DOUBLE) AS known_amount,
  CAST(CAST(balance_after AS DECIMAL(18,4)) - CAST(balance_before AS DECIMAL(18,4)) - coalesce(amount, 0) AS DOUBLE) AS unexplained
FROM gaps LEFT JOIN known USING (account_id, currency, gap_start) LEFT JOIN balances USING (account_id, currency, gap_start)"""


def _tax_year(moment: str) -> Column:
    """Calendar year in which the UK tax year of a moment starts, on 6 April."""
    return F.year(F.date_sub(F.add_months(F.to_date(moment), -3), 5))


def tax_year_summary(cleansed: DataFrame) -> DataFrame:
    """Opening value, money paid in and withdrawn, growth and closing value for each pension and UK tax year.

    The value at a year's start lies on the straight line between the valuations
    around it; after the last valuation it stays, and before the first it is the
    money paid in so far.  Idle years between a pension's first and last entry
    have rows too.
    """
    entries = cleansed.where("timestamp is not null and value is not null")
    used = cleansed.groupBy(*PENSION).agg(
        F.max(F.col("sheet") == SNAPSHOTS).alias("_valued"),
        F.max((F.col("sheet") == CASHFLOWS) & F.col("timestamp").isNotNull() & F.col("value").isNotNull()).alias("_paid"))
    entries = entries.join(used.where("_valued and _paid"), PENSION, "left_semi")

    def start(year: Column) -> Column:
        return F.make_date(year, F.lit(4), F.lit(6))

    span = entries.groupBy(*PENSION).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    starts = span.select(*PENSION, F.explode(F.sequence(_tax_year("_first"), _tax_year("_last") + 1)).alias("_year"))
    starts = starts.select(*PENSION, start(F.col("_year")).cast("timestamp_ntz").alias("timestamp"), F.lit(True).alias("_start"))
    events = collapse_events(entries).select(*PENSION, "timestamp", "snapshot_value", "flow_total")
    events = events.join(starts, [*PENSION, "timestamp"], "full")
    point = F.when(F.col("snapshot_value").isNotNull(), F.struct(F.col("timestamp").alias("t"), F.col("snapshot_value").alias("v")))
    scanned = bucketed_scan(events, PENSION, "timestamp", [
        Scan("_cash", "sum", F.col("flow_total")), Scan("_prev", "prev", point), Scan("_next", "next", point)]).where("_start")
    paid_before = F.coalesce("_cash", F.lit(0)) - F.coalesce("flow_total", F.lit(0))
    value = F.coalesce(interpolate(F.col("timestamp"), F.col("_prev"), F.col("_next"), F.lit(None)), paid_before.cast("double"))
    values = scanned.select(*PENSION, F.to_date("timestamp").alias("year_start"), value.alias("_opening"))
    values = values.withColumn("_closing", F.lead("_opening").over(Window.partitionBy(*PENSION).orderBy("year_start"))).where("_closing is not null")

    flow = F.col("value")
    flows = entries.where(F.col("sheet") == CASHFLOWS).groupBy(*PENSION, start(_tax_year("timestamp")).alias("year_start")).agg(
        F.sum(F.when(flow > 0, flow)).cast("double").alias("_in"), F.abs(F.sum(F.when(flow < 0, flow))).cast("double").alias("_out"))
    years = values.join(flows, [*PENSION, "year_start"], "left").fillna(0.0, ["_in", "_out"])
    growth = F.col("_closing") - F.col("_opening") - F.col("_in") + F.col("_out")
    return years.select(
        *PENSION, "year_start", round_cents("_opening").alias("opening_value"), round_cents("_in").alias("paid_in"), round_cents("_out").alias("withdrawn"),
        round_cents(growth).alias("growth"), round_cents("_closing").alias("closing_value"))


def pension_tax_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each pension's growth came from, by UK tax year."""
    return tax_year_summary(stored_worksheets(spark, data_dir))


def _cents(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


_VALUE_SQL = """CASE WHEN p.t IS NOT NULL AND n.t IS NOT NULL THEN (n.v::DOUBLE - p.v::DOUBLE) * (epoch_us(b.since) - epoch_us(p.t))::DOUBLE
    / (epoch_us(n.t) - epoch_us(p.t))::DOUBLE + p.v::DOUBLE WHEN p.t IS NOT NULL THEN p.v::DOUBLE
  ELSE coalesce((SELECT sum(value) FROM entries e WHERE e.holder_id = b.holder_id AND e.platform = b.platform AND sheet = 'cashflows' AND e.timestamp < b.since), 0)::DOUBLE END"""

TAX_YEAR_SQL = f"""WITH {PERFORMANCE_CTE},
entries AS (SELECT *, year(timestamp) - (strftime(timestamp, '%m%d') < '0406')::INT AS y FROM pcleansed
  WHERE timestamp IS NOT NULL AND value IS NOT NULL AND (holder_id, platform) IN (SELECT (holder_id, platform) FROM performance)),
b AS (SELECT *, make_timestamp(y, 4, 6, 0, 0, 0) AS since
  FROM (SELECT holder_id, platform, unnest(range(min(y), max(y) + 2)) AS y FROM entries GROUP BY holder_id, platform)),
points AS (SELECT holder_id, platform, timestamp AS t, snapshot_value AS v FROM pevents WHERE snapshot_value IS NOT NULL),
v AS (SELECT b.*, {_VALUE_SQL} AS value FROM b
  ASOF LEFT JOIN points p ON b.holder_id = p.holder_id AND b.platform = p.platform AND b.since > p.t
  ASOF LEFT JOIN points n ON b.holder_id = n.holder_id AND b.platform = n.platform AND b.since <= n.t),
f AS (SELECT holder_id, platform, y, coalesce(sum(value) FILTER (WHERE value > 0), 0)::DOUBLE AS i, abs(coalesce(sum(value) FILTER (WHERE value < 0), 0))::DOUBLE AS o
  FROM entries WHERE sheet = 'cashflows' GROUP BY ALL),
years AS (SELECT v.holder_id, v.platform, v.since, v.value AS a, w.value AS z, coalesce(i, 0) AS i, coalesce(o, 0) AS o
  FROM v JOIN v w ON v.holder_id = w.holder_id AND v.platform = w.platform AND w.y = v.y + 1
  LEFT JOIN f ON f.holder_id = v.holder_id AND f.platform = v.platform AND f.y = v.y)
SELECT holder_id, platform, since::DATE AS year_start, {_cents('a')} AS opening_value, {_cents('i')} AS paid_in, {_cents('o')} AS withdrawn,
  {_cents('z - a - i + o')} AS growth, {_cents('z')} AS closing_value FROM years"""


def reported_worksheets(landings: DataFrame) -> DataFrame:
    """The landing of each worksheet (``_used``) that the report of every version (``_report``) rests on: the newest up to it."""
    holder = Window.partitionBy("holder_id").orderBy("sheet_version").rowsBetween(Window.unboundedPreceding, 0)
    versions = landings.where("sheet_version is not null").groupBy("holder_id", "sheet_version").agg(*[
        F.max(F.when(F.col("sheet") == s, F.col("sheet_version"))).alias(s) for s in (SNAPSHOTS, CASHFLOWS)])
    used = F.array(*[F.struct(F.lit(s).alias("sheet"), F.max(s).over(holder).alias("_used")) for s in (SNAPSHOTS, CASHFLOWS)])
    return versions.withColumn("_sheets", used).select("holder_id", F.col("sheet_version").alias("_report"), F.inline("_sheets"))


def figures_by_landing(cleansed: DataFrame, landings: DataFrame) -> DataFrame:
    """Latest pension figures as every landing would have reported them, and how they changed from one to the next.

    ``landings`` lists ``sheet``, ``holder_id`` and ``sheet_version``.  A report
    uses each worksheet's newest landing up to its own version.
    """
    reports = reported_worksheets(landings)
    rows = cleansed.withColumnRenamed("sheet_version", "_used").join(reports, ["holder_id", "sheet", "_used"]).withColumnRenamed("_report", "sheet_version")

    keys = ["holder_id", "sheet_version", "platform"]
    last = P.latest_events(P.performance_series(materialize(rows, "reported-worksheets"), keys), keys)
    earlier = Window.partitionBy("holder_id", "platform").orderBy("sheet_version")

    def change(figure: str) -> Column:
        return round_cents(F.col(figure) - F.lag(figure).over(earlier))

    return last.select(
        *keys, "timestamp", "cash_invested", "imputed_pension_value", "imputed_gain_loss_absolute",
        change("cash_invested").alias("cash_change"), change("imputed_pension_value").alias("value_change"))


def _all_landings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleansed rows of every landing of both worksheets, and the list of landings."""
    sheets = [read_table(spark, data_dir, t).withColumn("sheet", F.lit(s)) for t, s in ((BALANCE_SHEET_ROWS, SNAPSHOTS), (CASHFLOW_ROWS, CASHFLOWS))]
    rows = sheets[0].unionByName(sheets[1], allowMissingColumns=True)
    tracked = P.tracked_list(read_table(spark, data_dir, TRACKED_PLATFORMS))
    return P.cleanse_worksheets(rows, tracked), rows.select("sheet", "holder_id", "sheet_version").distinct()


def pension_figures_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the reported value of each pension and the cash invested were revised from landing to landing."""
    return figures_by_landing(*_all_landings(spark, data_dir))


# The performance SQL over all reports at once: a report and its holder together take the holder's place.
_REPORT_LANDINGS = """
reports AS (SELECT holder_id, sheet_version FROM balance_sheet_rows UNION SELECT holder_id, sheet_version FROM cashflow_rows),
landing AS (
  SELECT 'snapshots' AS sheet, {'h': r.holder_id, 's': r.sheet_version} AS holder_id, b.sheet_version, row_no, entry_time, platform, entry_value, token_amount, notes
  FROM reports r JOIN balance_sheet_rows b ON b.holder_id = r.holder_id
    AND b.sheet_version = (SELECT max(sheet_version) FROM balance_sheet_rows x WHERE x.holder_id = r.holder_id AND x.sheet_version <= r.sheet_version)
  UNION ALL
  SELECT 'cashflows', {'h': r.holder_id, 's': r.sheet_version}, c.sheet_version, row_no, entry_time, platform, entry_value, NULL, notes
  FROM reports r JOIN cashflow_rows c ON c.holder_id = r.holder_id
    AND c.sheet_version = (SELECT max(sheet_version) FROM cashflow_rows x WHERE x.holder_id = r.holder_id AND x.sheet_version <= r.sheet_version)
)"""

FIGURES_BY_LANDING_SQL = f"""WITH {PERFORMANCE_CTE.replace(LANDING_CTE, _REPORT_LANDINGS)},
l AS (SELECT holder_id.h AS holder_id, holder_id.s AS sheet_version, platform, timestamp, cash_invested, imputed_pension_value, imputed_gain_loss_absolute
  FROM performance QUALIFY row_number() OVER (PARTITION BY holder_id, platform ORDER BY timestamp DESC) = 1)
SELECT *, {_cents('cash_invested - lag(cash_invested) OVER w')} AS cash_change, {_cents('imputed_pension_value - lag(imputed_pension_value) OVER w')} AS value_change
FROM l WINDOW w AS (PARTITION BY holder_id, platform ORDER BY sheet_version)"""


REVISED = ("cash_invested", "pension_value", "imputed_pension_value")


def series_differences(before: DataFrame, newest: DataFrame) -> DataFrame:
    """Events that only one of two stored performance series holds, or that both hold with other figures."""
    keys = [*PENSION, "timestamp"]
    old, new = (df.select(*keys, F.struct(*REVISED).alias(name)) for df, name in ((before, "_old"), (newest, "_new")))
    both = old.join(new, keys, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.select(*keys, change.alias("change"), *[F.col(f"{side}.{c}").alias(f"{side[1:]}_{c}") for c in REVISED for side in ("_old", "_new")])


def pension_series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest landing changed in each pension's performance series.

    The series of each holder's last two reports are stored as two versions of
    the staging layer, the older one first.  Only ranges of pensions whose
    fingerprints differ are read again and compared row by row.
    """
    cleansed, landings = _all_landings(spark, data_dir)
    reports = reported_worksheets(landings)
    age = Window.partitionBy("holder_id").orderBy(F.desc("_report"))
    reports = materialize(reports.withColumn("_age", F.dense_rank().over(age)).where("_age <= 2"), "last-reports")
    # A holder's first report has nothing to be compared with.
    revised = reports.where("_age = 2").select("holder_id").distinct()
    rows = cleansed.withColumnRenamed("sheet_version", "_used").join(reports.join(revised, "holder_id", "left_semi"), ["holder_id", "sheet", "_used"])
    rows = materialize(rows.withColumnRenamed("_report", "sheet_version"), "reported-worksheets")
    dataset = L.dataset_path(L.fresh_run_dir(spark, "series-revisions"), DEFAULT_ENVIRONMENT, PENSION_DOMAIN, "staging", "performance")
    series = [P.performance_series(rows.where(F.col("_age") == n)) for n in (2, 1)]
    ranges = ranges_for(rows.count())
    stored = [write_ranges(df, dataset, PENSION, ranges) for df in series]
    return series_differences(*differing_ranges(spark, *stored, series[0].schema))


_REVISED_SQL = ", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in REVISED)
SERIES_REVISIONS_SQL = f"""WITH {PERFORMANCE_CTE.replace(LANDING_CTE, _REPORT_LANDINGS)},
ages AS (SELECT holder_id, sheet_version, row_number() OVER (PARTITION BY holder_id ORDER BY sheet_version DESC) AS age FROM reports),
s AS (SELECT a.holder_id AS holder, a.age, p.* FROM performance p JOIN ages a ON p.holder_id.h = a.holder_id AND p.holder_id.s = a.sheet_version
  WHERE a.holder_id IN (SELECT holder_id FROM ages WHERE age = 2))
SELECT coalesce(o.holder, n.holder) AS holder_id, coalesce(o.platform, n.platform) AS platform, coalesce(o.timestamp, n.timestamp) AS timestamp,
  CASE WHEN o.holder IS NULL THEN 'added' WHEN n.holder IS NULL THEN 'removed' ELSE 'changed' END AS change, {_REVISED_SQL}
FROM (SELECT * FROM s WHERE age = 2) o FULL JOIN (SELECT * FROM s WHERE age = 1) n ON o.holder = n.holder AND o.platform = n.platform AND o.timestamp = n.timestamp
WHERE o.holder IS NULL OR n.holder IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in REVISED)}"""
