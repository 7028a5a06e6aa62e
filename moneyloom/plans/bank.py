"""Bank statement jobs: raw statement lines to cleansed ledger, daily balances and reports.

Each public function takes a SparkSession and the folder holding the landing
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.functions.categories import categorize, rules_from_table
from moneyloom.functions.parsing import plain_decimal, statement_datetime
from moneyloom.operators import ledger, reports
from moneyloom.sources import csv as csv_io
from moneyloom.sources.layers import new_stamp
from moneyloom.sources.tables import CATEGORY_RULES, STATEMENT_LINES, read_table

CARRY_NAMES = ("merchant", "payee_name", "payer_name")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATEMENT_LINES)


def cleansed_transactions(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    return ledger.cleanse_statement(_lines(spark, data_dir), carry=carry)


# --------------------------------------------------------------------------
# Reference SQL.  Shared common table expressions come first.

_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PLAIN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"

TYPED_LINES_CTE = rf"""
typed AS (
  SELECT account_id, currency,
    CASE WHEN transaction_datetime IS NULL OR regexp_full_match(transaction_datetime, '{_WS}*') THEN NULL
         ELSE strptime(transaction_datetime, '%d-%m-%Y %H:%M:%S.%n') END AS datetime,
    CASE WHEN regexp_full_match(amount, {_PLAIN}) THEN CAST(trim(amount) AS DECIMAL(18,4)) END AS amount,
    CASE WHEN regexp_full_match(running_balance, {_PLAIN}) THEN CAST(trim(running_balance) AS DECIMAL(18,4)) END AS running_balance,
    CASE WHEN s = 'GBP Assets service fee' THEN 'fee'
         WHEN starts_with(s, 'Received money') THEN 'transfer_in'
         WHEN starts_with(s, 'Sent money') THEN 'transfer_out'
         WHEN starts_with(s, 'Card transaction') THEN 'card'
         WHEN starts_with(s, 'Wise Charges for') THEN 'fee'
         ELSE 'other' END AS transaction_type,
    description, landed_at, file_name, line_no, merchant, payee_name, payer_name
  FROM (SELECT *, regexp_replace(description, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM statement_lines)
)"""

CLEANSED_CTE = TYPED_LINES_CTE + """,
cleansed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, currency, datetime, amount, description
                                 ORDER BY landed_at, file_name, line_no) AS rn
    FROM typed) WHERE rn = 1
)"""

DAILY_CTE = CLEANSED_CTE + """,
daily_totals AS (
  SELECT account_id, currency, CAST(datetime AS DATE) AS date,
    first(running_balance - amount ORDER BY datetime, landed_at, file_name, line_no) AS opening,
    first(running_balance ORDER BY datetime DESC, landed_at DESC, file_name DESC, line_no DESC) AS closing,
    count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (WHERE transaction_type = 'transfer_in'), 0) AS deposits_sum,
    coalesce(sum(amount) FILTER (WHERE transaction_type IN ('transfer_out', 'card')), 0) AS spend_sum,
    coalesce(sum(amount) FILTER (WHERE transaction_type = 'fee'), 0) AS fees_sum,
    min(running_balance) AS lowest_balance
  FROM cleansed WHERE datetime IS NOT NULL
  GROUP BY account_id, currency, CAST(datetime AS DATE)
),
daily AS (
  SELECT account_id, currency, date,
    CAST(round_even(opening, 2) AS DOUBLE) AS opening_balance,
    CAST(round_even(closing, 2) AS DOUBLE) AS closing_balance,
    CAST(round_even(closing - opening, 2) AS DOUBLE) AS net_change,
    transaction_count,
    CAST(round_even(deposits_sum, 2) AS DOUBLE) AS deposits,
    CAST(round_even(abs(spend_sum), 2) AS DOUBLE) AS withdrawals,
    CAST(round_even(abs(fees_sum), 2) AS DOUBLE) AS fees
  FROM daily_totals
)"""

_CLEANSED_COLS = "account_id, currency, datetime, amount, running_balance, transaction_type, description, landed_at, file_name, line_no"


# --------------------------------------------------------------------------
# Cleansing and daily balances


def bank_statement_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, categorised, deduplicated transactions per account and currency."""
    return cleansed_transactions(spark, data_dir)


STATEMENT_CLEANSE_SQL = f"WITH {CLEANSED_CTE} SELECT {_CLEANSED_COLS} FROM cleansed"


def bank_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account, currency and active day with balances and buckets."""
    return ledger.daily_balances(cleansed_transactions(spark, data_dir))


DAILY_BALANCES_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"


def monthly_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, closing, net change, counts and buckets per account, currency and month."""
    return ledger.monthly_summary(cleansed_transactions(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""WITH {DAILY_CTE}
SELECT account_id, currency, strftime(date, '%Y-%m') AS month,
  CAST(round_even(first(opening ORDER BY date), 2) AS DOUBLE) AS opening_balance,
  CAST(round_even(first(closing ORDER BY date DESC), 2) AS DOUBLE) AS closing_balance,
  CAST(round_even(first(closing ORDER BY date DESC) - first(opening ORDER BY date), 2) AS DOUBLE) AS net_change,
  CAST(sum(transaction_count) AS BIGINT) AS transaction_count,
  count(*) AS active_days,
  CAST(round_even(sum(deposits_sum), 2) AS DOUBLE) AS deposits,
  CAST(round_even(abs(sum(spend_sum)), 2) AS DOUBLE) AS withdrawals,
  CAST(round_even(abs(sum(fees_sum)), 2) AS DOUBLE) AS fees
FROM daily_totals GROUP BY account_id, currency, strftime(date, '%Y-%m')"""


def rolling_30_day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-calendar-day spend, fees and row count at each active day."""
    return ledger.rolling_spend(cleansed_transactions(spark, data_dir), days=30)


ROLLING_SPEND_SQL = f"""WITH {DAILY_CTE}
SELECT a.account_id, a.currency, a.date,
  CAST(round_even(abs(sum(b.spend_sum)), 2) AS DOUBLE) AS spend_30d,
  CAST(round_even(abs(sum(b.fees_sum)), 2) AS DOUBLE) AS fees_30d,
  CAST(sum(b.transaction_count) AS BIGINT) AS rows_30d
FROM daily_totals a JOIN daily_totals b
  ON a.account_id = b.account_id AND a.currency = b.currency
 AND b.date BETWEEN a.date - INTERVAL 29 DAY AND a.date
GROUP BY a.account_id, a.currency, a.date"""


# --------------------------------------------------------------------------
# Reports on cleansed rows


def transaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows per account, currency and transaction type, most frequent first."""
    return reports.transaction_type_counts(cleansed_transactions(spark, data_dir))


TRANSACTION_TYPE_COUNTS_SQL = f"""WITH {CLEANSED_CTE}
SELECT account_id, currency, transaction_type, count(*) AS row_count,
  CAST(row_number() OVER (PARTITION BY account_id, currency ORDER BY count(*) DESC, transaction_type) AS INTEGER) AS rank
FROM cleansed GROUP BY account_id, currency, transaction_type"""


def statement_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing datetime, amount and balance counts per account and currency."""
    return reports.null_profile(cleansed_transactions(spark, data_dir))


NULL_PROFILE_SQL = f"""WITH {CLEANSED_CTE}
SELECT account_id, currency, count(*) AS row_count,
  count(*) FILTER (WHERE datetime IS NULL) AS null_datetime,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount,
  count(*) FILTER (WHERE running_balance IS NULL) AS null_running_balance,
  (count(*) FILTER (WHERE datetime IS NULL) + count(*) FILTER (WHERE amount IS NULL)
   + count(*) FILTER (WHERE running_balance IS NULL)) > 0 AS has_nulls
FROM cleansed GROUP BY account_id, currency"""


def daily_balance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and days closing below zero per account and currency, with a verdict."""
    cleansed = cleansed_transactions(spark, data_dir)
    return reports.balance_checks(cleansed, ledger.daily_balances(cleansed))


DAILY_BALANCE_CHECKS_SQL = f"""WITH {DAILY_CTE},
keys AS (SELECT DISTINCT account_id, currency FROM cleansed),
d AS (SELECT account_id, currency, count(*) AS day_count,
             count(*) FILTER (WHERE closing_balance < 0) AS negative_days FROM daily GROUP BY ALL)
SELECT k.account_id, k.currency, coalesce(d.day_count, 0) AS day_count, coalesce(d.negative_days, 0) AS negative_days,
  coalesce(d.day_count, 0) = 0 AS is_empty, coalesce(d.day_count, 0) > 0 AND coalesce(d.negative_days, 0) = 0 AS passed
FROM keys k LEFT JOIN d USING (account_id, currency)"""


def account_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest closing balance and total deposits, withdrawals and fees, with labels."""
    return reports.headline_figures(ledger.daily_totals(cleansed_transactions(spark, data_dir)))


HEADLINE_FIGURES_SQL = f"""WITH {DAILY_CTE},
h AS (
  SELECT account_id, currency, max(date) AS as_of,
    first(closing_balance ORDER BY date DESC) AS current_balance,
    CAST(sum(CAST(deposits AS DECIMAL(18,2))) AS DOUBLE) AS total_deposits,
    CAST(sum(CAST(withdrawals AS DECIMAL(18,2))) AS DOUBLE) AS total_withdrawals,
    CAST(sum(CAST(fees AS DECIMAL(18,2))) AS DOUBLE) AS total_fees
  FROM daily GROUP BY account_id, currency
)
SELECT * EXCLUDE (sign),
  CASE WHEN current_balance IS NOT NULL THEN sign || format('{{:,.2f}}', current_balance) END AS balance_label,
  sign || format('{{:,.2f}}', total_deposits) AS deposits_label,
  sign || format('{{:,.2f}}', total_withdrawals) AS withdrawals_label,
  sign || format('{{:,.2f}}', total_fees) AS fees_label
FROM (SELECT *, CASE currency WHEN 'GBP' THEN '£' WHEN 'EUR' THEN '€' WHEN 'USD' THEN '$' ELSE currency || ' ' END AS sign FROM h)"""


def balance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing balance and net change with whether the day gained."""
    return reports.balance_series(bank_daily_balances(spark, data_dir))


BALANCE_SERIES_SQL = f"""WITH {DAILY_CTE}
SELECT account_id, currency, date, closing_balance, net_change,
  CASE WHEN net_change > 0 THEN 'positive' ELSE 'non_positive' END AS change_sign FROM daily"""


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by day-of-month cells with net change, close and a symmetric colour range."""
    return reports.calendar_heatmap(bank_daily_balances(spark, data_dir))


CALENDAR_HEATMAP_SQL = f"""WITH {DAILY_CTE}
SELECT account_id, currency, date, strftime(date, '%Y-%m') AS month, CAST(day(date) AS INTEGER) AS day_of_month,
  dayname(date) AS weekday, net_change, closing_balance,
  -max(abs(net_change)) OVER (PARTITION BY account_id, currency) + 0.0 AS range_low,
  max(abs(net_change)) OVER (PARTITION BY account_id, currency) AS range_high
FROM daily"""


def net_change_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric range from minus to plus the largest absolute daily net change."""
    return reports.net_change_range(bank_daily_balances(spark, data_dir))


NET_CHANGE_RANGE_SQL = f"""WITH {DAILY_CTE}
SELECT account_id, currency, -max(abs(net_change)) + 0.0 AS low, max(abs(net_change)) AS high
FROM daily GROUP BY account_id, currency"""


EXPORT_SCHEMA = (
    "account_id bigint, currency string, position bigint, datetime timestamp_ntz, amount decimal(18,4), running_balance decimal(18,4), "
    "transaction_type string, description string, landed_at timestamp_ntz, file_name string, line_no bigint"
)


def chronological_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed transactions with an explicit position in time order per key."""
    numbered = ledger.chronological_ledger(ledger.type_statement_lines(_lines(spark, data_dir)))
    return numbered.select(
        "account_id", "currency", "position", "datetime", "amount", "running_balance",
        "transaction_type", "description", "landed_at", "file_name", "line_no",
    )


def write_chronological_export(spark: SparkSession, data_dir: str, target_root: str) -> str:
    """Write the time-ordered export as header CSV into a new folder for this run.

    Rows are range-partitioned and sorted by (account, currency, position), so
    files read in name order list each key's transactions in time order; the
    position column keeps the order however the files are later stored.
    """
    path = f"{target_root.rstrip('/')}/run={new_stamp()}"
    ordered = chronological_export(spark, data_dir).orderBy("account_id", "currency", "position")
    csv_io.write_csv(ordered, path)
    return path


CHRONOLOGICAL_EXPORT_SQL = f"""WITH {CLEANSED_CTE}
SELECT account_id, currency,
  row_number() OVER (PARTITION BY account_id, currency ORDER BY datetime ASC NULLS LAST, landed_at, file_name, line_no) AS position,
  datetime, amount, running_balance, transaction_type, description, landed_at, file_name, line_no
FROM cleansed"""


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance at each month end, idle months carrying the last known close."""
    return reports.month_end_balances(bank_daily_balances(spark, data_dir))


MONTH_END_BALANCES_SQL = f"""WITH {DAILY_CTE},
span AS (SELECT account_id, currency, date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi
         FROM daily GROUP BY ALL),
months AS (SELECT account_id, currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT m.account_id, m.currency, strftime(m.m, '%Y-%m') AS month,
  (SELECT max(d.date) FROM daily d WHERE d.account_id = m.account_id AND d.currency = m.currency
     AND d.date <= last_day(m.m)) AS last_active_date,
  (SELECT first(d.closing_balance ORDER BY d.date DESC) FROM daily d WHERE d.account_id = m.account_id
     AND d.currency = m.currency AND d.date <= last_day(m.m)) AS month_end_balance
FROM months m"""


def negative_balance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days closing below zero with the day's lowest running balance."""
    return reports.negative_balance_days(ledger.daily_totals(cleansed_transactions(spark, data_dir)))


NEGATIVE_BALANCE_DAYS_SQL = f"""WITH {DAILY_CTE}
SELECT d.account_id, d.currency, d.date, d.closing_balance, CAST(t.lowest_balance AS DOUBLE) AS lowest_balance,
  d.transaction_count
FROM daily d JOIN daily_totals t USING (account_id, currency, date) WHERE d.closing_balance < 0"""


def weekday_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days, withdrawals and transactions by day of week."""
    return reports.weekday_spending(ledger.daily_totals(cleansed_transactions(spark, data_dir)))


WEEKDAY_SPENDING_SQL = f"""WITH {DAILY_CTE},
w AS (SELECT account_id, currency, dayname(date) AS weekday, count(*) AS n,
        CAST(sum(CAST(round(withdrawals * 100) AS BIGINT)) AS BIGINT) AS tc, sum(transaction_count) AS tx
      FROM daily GROUP BY account_id, currency, dayname(date))
SELECT account_id, currency, weekday, n AS active_days, tc / 100.0 AS total_withdrawals,
  CAST(tc // n + CASE WHEN 2 * (tc % n) > n THEN 1 WHEN 2 * (tc % n) = n AND (tc // n) % 2 = 1 THEN 1 ELSE 0 END
       AS DOUBLE) / 100 AS average_withdrawals,
  CAST(tx AS BIGINT) AS total_transactions
FROM w"""


def longest_idle_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of idle days between each key's first and last active day."""
    return reports.longest_idle_streak(bank_daily_balances(spark, data_dir))


LONGEST_IDLE_STREAK_SQL = f"""WITH {DAILY_CTE},
g AS (SELECT account_id, currency, date, lag(date) OVER (PARTITION BY account_id, currency ORDER BY date) AS prev FROM daily),
gaps AS (SELECT *, coalesce(date - prev - 1, 0) AS idle FROM g)
SELECT account_id, currency, count(*) AS active_days, min(date) AS first_active, max(date) AS last_active,
  CAST(max(idle) AS INTEGER) AS idle_days,
  CASE WHEN max(idle) > 0 THEN first(prev + 1 ORDER BY idle DESC, prev) END AS idle_start
FROM gaps GROUP BY account_id, currency"""


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows whose balance differs from the previous balance plus their amount."""
    return ledger.balance_continuity_breaks(cleansed_transactions(spark, data_dir))


CONTINUITY_BREAKS_SQL = f"""WITH {CLEANSED_CTE},
o AS (SELECT *, lag(running_balance) OVER (PARTITION BY account_id, currency
        ORDER BY datetime, landed_at, file_name, line_no) AS previous_balance
      FROM cleansed WHERE datetime IS NOT NULL)
SELECT account_id, currency, datetime, file_name, line_no, previous_balance, amount, running_balance,
  CAST(running_balance - (previous_balance + amount) AS DECIMAL(18,4)) AS difference
FROM o WHERE previous_balance IS NOT NULL AND amount IS NOT NULL AND running_balance IS NOT NULL
  AND running_balance <> previous_balance + amount"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late transactions land after they happen, per account and currency."""
    return reports.late_arrivals(cleansed_transactions(spark, data_dir))


LATE_ARRIVALS_SQL = f"""WITH {CLEANSED_CTE},
l AS (SELECT *, epoch_us(landed_at) - epoch_us(datetime) AS late_us FROM cleansed WHERE datetime IS NOT NULL)
SELECT account_id, currency, count(*) AS row_count,
  count(*) FILTER (WHERE late_us > 7 * 86400000000) AS late_rows,
  CAST(floor(max(late_us) / 86400000000) AS BIGINT) AS max_lateness_days,
  max(landed_at) AS latest_landed_at
FROM l GROUP BY account_id, currency"""


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, currency and day: distinct landings that contributed rows."""
    return reports.late_revisions(cleansed_transactions(spark, data_dir))


LATE_REVISIONS_SQL = f"""WITH {CLEANSED_CTE}
SELECT account_id, currency, CAST(datetime AS DATE) AS date, min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at, count(DISTINCT landed_at) AS landings, count(DISTINCT landed_at) - 1 AS revisions,
  CAST(floor((epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 86400000000) AS BIGINT) AS revised_after_days
FROM cleansed WHERE datetime IS NOT NULL GROUP BY account_id, currency, CAST(datetime AS DATE)"""


def top_merchants_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five merchants by net card spend per account and currency."""
    return reports.top_merchants_by_spend(cleansed_transactions(spark, data_dir, carry=("merchant",)))


TOP_MERCHANTS_SQL = f"""WITH {CLEANSED_CTE},
m AS (SELECT account_id, currency, merchant, CAST(-coalesce(sum(amount), 0) AS DECIMAL(18,4)) AS spend, count(*) AS card_rows
      FROM cleansed WHERE transaction_type = 'card' AND merchant IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY account_id, currency ORDER BY spend DESC, merchant) AS INTEGER) AS rank FROM m)
SELECT account_id, currency, rank, merchant, spend, card_rows FROM r WHERE rank <= 5"""


def counterparty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent to and received from each named counterparty."""
    return reports.counterparty_totals(cleansed_transactions(spark, data_dir, carry=("payee_name", "payer_name")))


COUNTERPARTY_TOTALS_SQL = f"""WITH {CLEANSED_CTE},
n AS (SELECT account_id, currency, transaction_type, amount,
        CASE WHEN transaction_type = 'transfer_out' THEN payee_name
             WHEN transaction_type = 'transfer_in' THEN payer_name END AS counterparty FROM cleansed)
SELECT account_id, currency, counterparty,
  CAST(abs(coalesce(sum(amount) FILTER (WHERE transaction_type = 'transfer_out'), 0)) AS DECIMAL(18,4)) AS sent_total,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'transfer_in'), 0) AS DECIMAL(18,4)) AS received_total,
  count(*) AS transfers
FROM n WHERE counterparty IS NOT NULL GROUP BY account_id, currency, counterparty"""


# --------------------------------------------------------------------------
# Reports on raw lines


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions arriving more than once and the copy the cleansed table keeps."""
    return reports.duplicate_transactions(ledger.type_statement_lines(_lines(spark, data_dir)))


DUPLICATE_REPORT_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT account_id, currency, datetime, amount, description, count(*) AS line_count,
  count(DISTINCT (file_name, line_no)) AS distinct_lines, count(DISTINCT file_name) AS file_count,
  first(file_name ORDER BY landed_at, file_name, line_no) AS kept_file_name,
  first(line_no ORDER BY landed_at, file_name, line_no) AS kept_line_no
FROM typed GROUP BY account_id, currency, datetime, amount, description HAVING count(*) > 1"""


def statement_amount_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw amount or balance text types as a decimal."""
    lines = _lines(spark, data_dir)
    texts = lines.select(F.col("amount").alias("raw_text")).unionAll(
        lines.select(F.col("running_balance").alias("raw_text"))
    ).where(F.col("raw_text").isNotNull())
    counts = texts.groupBy("raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
    value = plain_decimal("raw_text")
    return counts.select("raw_text", value.alias("value"), value.isNotNull().alias("parsed"), "occurrences")


AMOUNT_PARSING_SQL = f"""
WITH t AS (SELECT amount AS raw_text FROM statement_lines UNION ALL SELECT running_balance FROM statement_lines)
SELECT raw_text,
  CASE WHEN regexp_full_match(raw_text, {_PLAIN}) THEN CAST(trim(raw_text) AS DECIMAL(18,4)) END AS value,
  regexp_full_match(raw_text, {_PLAIN}) AS parsed,
  count(*) AS occurrences
FROM t WHERE raw_text IS NOT NULL GROUP BY raw_text"""


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction type of every distinct statement line from the ordered rules table."""
    rules = rules_from_table(read_table(spark, data_dir, CATEGORY_RULES))
    lines = _lines(spark, data_dir).select("file_name", "line_no", "account_id", "description")
    # Repeated lines are copies, so any one of them stands for the line.
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    return distinct.select(
        "file_name", "line_no", "account_id", "description",
        categorize("description", rules).alias("transaction_type"),
    )


CATEGORIZE_SQL = rf"""
WITH l AS (SELECT DISTINCT file_name, line_no, account_id, description FROM statement_lines),
s AS (SELECT *, regexp_replace(description, '^{_WS}+|{_WS}+$', '', 'g') AS stripped FROM l),
m AS (SELECT s.file_name, s.line_no, r.label, r.rule_order FROM s JOIN category_rules r
      ON (r.match_kind = 'equals' AND s.stripped = r.pattern) OR (r.match_kind = 'starts_with' AND starts_with(s.stripped, r.pattern)))
SELECT s.file_name, s.line_no, s.account_id, s.description,
  coalesce((SELECT first(label ORDER BY rule_order) FROM m WHERE m.file_name = s.file_name AND m.line_no = s.line_no), 'other') AS transaction_type
FROM s"""


def statement_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of landed statement files: lines, repeats, time range and landing delay."""
    lines = _lines(spark, data_dir)
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("account_id").alias("account_id"),
        F.min("currency").alias("currency"),
        F.min(statement_datetime("transaction_datetime")).alias("_dt"),
        F.min("landed_at").alias("landed_at"),
    )
    agg = per_line.groupBy("file_name").agg(
        F.min("account_id").alias("account_id"),
        F.min("currency").alias("currency"),
        F.sum("_copies").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("_dt").alias("first_datetime"),
        F.max("_dt").alias("last_datetime"),
        F.min("landed_at").alias("landed_at"),
    )
    period_end = F.to_date(F.regexp_extract("file_name", r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1), "yyyy-MM-dd")
    return agg.select(
        "file_name", "account_id", "currency", period_end.alias("period_end"),
        F.col("line_count").cast("bigint").alias("line_count"), "distinct_lines",
        "first_datetime", "last_datetime", "landed_at",
        F.datediff(F.to_date("landed_at"), period_end).alias("landing_delay_days"),
    )


FILE_SUMMARY_SQL = rf"""
WITH t AS (SELECT *, CASE WHEN transaction_datetime IS NULL OR regexp_full_match(transaction_datetime, '{_WS}*') THEN NULL
         ELSE strptime(transaction_datetime, '%d-%m-%Y %H:%M:%S.%n') END AS dt,
         CAST(regexp_extract(file_name, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv$', 1) AS DATE) AS period_end
         FROM statement_lines)
SELECT file_name, min(account_id) AS account_id, min(currency) AS currency, min(period_end) AS period_end,
  count(*) AS line_count, count(DISTINCT line_no) AS distinct_lines, min(dt) AS first_datetime, max(dt) AS last_datetime,
  min(landed_at) AS landed_at, CAST(CAST(min(landed_at) AS DATE) - min(period_end) AS INTEGER) AS landing_delay_days
FROM t GROUP BY file_name"""



def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, net amount, money in and money out per account, currency, month and transaction type."""
    return reports.type_month_totals(cleansed_transactions(spark, data_dir))


CATEGORY_MONTH_TOTALS_SQL = f"""WITH {CLEANSED_CTE}
SELECT account_id, currency, strftime(datetime, '%Y-%m') AS month, transaction_type, count(*) AS row_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,4)) AS amount_total,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,4)) AS money_in,
  CAST(abs(coalesce(sum(amount) FILTER (WHERE amount < 0), 0)) AS DECIMAL(18,4)) AS money_out
FROM cleansed WHERE datetime IS NOT NULL
GROUP BY account_id, currency, strftime(datetime, '%Y-%m'), transaction_type"""
