"""Reports across days and files of an account: regular payments, value in pounds, layer freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.functions.parsing import plain_decimal
from moneyloom.operators import ledger
from moneyloom.operators.timeseries import Scan, bucketed_scan
from moneyloom.plans.bank import DAILY_CTE
from moneyloom.sources.layers import materialize
from moneyloom.sources.tables import LAYER_OBJECTS, STATEMENT_LINES, read_table

KEYS = list(ledger.ACCOUNT_KEYS)


def _ledger_with(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    """Cleansed ledger with more columns of each kept line."""
    typed = ledger.type_statement_lines(read_table(spark, data_dir, STATEMENT_LINES), carry=carry)
    return ledger.dedupe_transactions(typed, carry=carry)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payees that an account paid in at least three calendar months in a row."""
    rows = _ledger_with(spark, data_dir, "merchant", "payee_name").where(F.col("datetime").isNotNull())
    rows = rows.withColumn("_month", F.year("datetime") * 12 + F.month("datetime") - 1)
    rows = materialize(rows.select(*KEYS, "_month", "amount", "transaction_type", "merchant", "payee_name"), "dated-ledger")
    latest = rows.groupBy(*KEYS).agg(F.max("_month").alias("_latest"))
    payee = F.when(F.col("transaction_type") == "card", F.col("merchant")).when(F.col("transaction_type") == "transfer_out", F.col("payee_name"))
    paid = rows.where(F.col("amount") < 0).withColumn("payee", payee).where(F.col("payee").isNotNull())
    months = paid.groupBy(*KEYS, "payee", "_month").agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
    # Months in a row share the difference between the month and its rank.
    run = F.col("_month") - F.row_number().over(Window.partitionBy(*KEYS, "payee").orderBy("_month"))
    runs = months.withColumn("_run", run).groupBy(*KEYS, "payee", "_run").agg(
        F.min("_month").alias("_first"), F.max("_month").alias("_last"), F.count("*").alias("months"),
        F.sum("_n").alias("payments"), F.abs(F.sum("_sum")).cast("decimal(18,4)").alias("total_paid")).where("months >= 3")

    def text(month: str) -> F.Column:
        return F.format_string("%04d-%02d", F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"))

    return runs.join(latest, KEYS).select(
        *KEYS, "payee", text("_first").alias("first_month"), text("_last").alias("last_month"), F.col("months").cast("int").alias("months"), "payments",
        "total_paid", (F.col("total_paid").cast("double") / F.col("months")).alias("monthly_average"), (F.col("_last") == F.col("_latest")).alias("ongoing"))


def account_value_in_pounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pounds and euros of every account on its active days, at the latest exchange rate known on the day."""
    rows = materialize(_ledger_with(spark, data_dir, "exchange_rate"), "ledger-with-rates")
    balances = ledger.daily_balances(rows.drop("exchange_rate")).where(F.col("currency").isin("GBP", "EUR"))
    days = balances.groupBy("account_id", "date").agg(*[
        F.max(F.when(F.col("currency") == c, F.struct(F.lit(True).alias("seen"), F.col("closing_balance").alias("close")))).alias(c) for c in ("GBP", "EUR")])
    held = bucketed_scan(days, ["account_id"], "date", [Scan("_gbp", "last", F.col("GBP")), Scan("_eur", "last", F.col("EUR"))])

    rate = plain_decimal("exchange_rate")
    order = F.struct("datetime", "landed_at", "file_name", "line_no", rate.alias("rate"))
    rates = rows.where(F.col("datetime").isNotNull() & (rate > 0)).groupBy(F.to_date("datetime").alias("date")).agg(F.max(order)["rate"].alias("rate"))
    # One row for each calendar day, so a single window is no burden.
    calendar = held.select("date").distinct().join(rates, "date", "full").select("date", F.last("rate", ignorenulls=True).over(Window.orderBy("date")).alias("eur_rate"))
    out = held.join(calendar, "date").select("account_id", "date", F.col("_gbp.close").alias("gbp_balance"), F.col("_eur.close").alias("eur_balance"), "eur_rate", "_gbp", "_eur")
    pounds = F.when(F.col("_gbp").isNull(), F.lit(0.0)).otherwise(F.col("gbp_balance"))
    euros = F.when(F.col("_eur").isNull(), F.lit(0.0)).otherwise(F.col("eur_balance") / F.col("eur_rate").cast("double"))
    return out.withColumn("total_gbp", pounds + euros).drop("_gbp", "_eur")


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current each stored domain's layers are, and the stage from which it must run again."""
    datasets = read_table(spark, data_dir, LAYER_OBJECTS).where(F.col("dataset").isNotNull()).groupBy("environment", "domain", "layer", "dataset").agg(
        F.max(F.when(F.col("committed"), F.col("written_at"))).alias("at"))

    def of(layer: str, value: F.Column) -> F.Column:
        return F.when(F.col("layer") == layer, value)

    late = F.lit("0001-01-01").cast("timestamp_ntz")
    layers = datasets.groupBy("environment", "domain").agg(*[
        x for n in ("raw", "cleansed", "staging") for x in (F.max(of(n, F.col("at"))).alias(f"{n}_at"), F.min(of(n, F.coalesce("at", late))).alias(f"_{n}"))])

    def behind(source: str, output: str) -> F.Column:
        return F.col(f"{source}_at").isNotNull() & (F.col(f"_{output}").isNull() | (F.col(f"_{output}") < F.col(f"{source}_at")))

    stage = F.when(behind("raw", "cleansed"), "cleansed").when(behind("cleansed", "staging"), "staging").otherwise("none")
    return layers.select("environment", "domain", "raw_at", "cleansed_at", "staging_at", stage.alias("rerun_from"))


LAYER_FRESHNESS_SQL = """WITH d AS (
  SELECT environment, domain, layer, dataset, max(written_at) FILTER (WHERE committed) AS moment
  FROM layer_objects WHERE dataset IS NOT NULL GROUP BY ALL),
l AS (SELECT environment, domain, max(moment) FILTER (WHERE layer = 'raw') AS raw_at, max(moment) FILTER (WHERE layer = 'cleansed') AS cleansed_at,
  max(moment) FILTER (WHERE layer = 'staging') AS staging_at FROM d GROUP BY ALL)
SELECT environment, domain, raw_at, cleansed_at, staging_at, CASE
  WHEN raw_at IS NOT NULL AND (NOT EXISTS (SELECT 1 FROM d WHERE d.environment = l.environment AND d.domain = l.domain AND layer = 'cleansed')
    OR EXISTS (SELECT 1 FROM d WHERE d.environment = l.environment AND d.domain = l.domain AND layer = 'cleansed' AND (moment IS NULL OR moment < raw_at))) THEN 'cleansed'
  WHEN cleansed_at IS NOT NULL AND (NOT EXISTS (SELECT 1 FROM d WHERE d.environment = l.environment AND d.domain = l.domain AND layer = 'staging')
    OR EXISTS (SELECT 1 FROM d WHERE d.environment = l.environment AND d.domain = l.domain AND layer = 'staging' AND (moment IS NULL OR moment < cleansed_at))) THEN 'staging'
  ELSE 'none' END AS rerun_from FROM l"""

_KEPT = "SELECT c.*, s.merchant, s.payee_name, s.exchange_rate FROM cleansed c JOIN (SELECT DISTINCT ON (file_name, line_no, landed_at) * FROM statement_lines) s USING (file_name, line_no, landed_at)"

RECURRING_PAYMENTS_SQL = f"""WITH {DAILY_CTE}, kept AS ({_KEPT}),
m AS (SELECT account_id, currency, CASE transaction_type WHEN 'card' THEN merchant WHEN 'transfer_out' THEN payee_name END AS payee,
  date_trunc('month', datetime)::DATE AS month, count(*) AS n, sum(amount) AS total
  FROM kept WHERE datetime IS NOT NULL AND amount < 0 GROUP BY ALL HAVING payee IS NOT NULL),
r AS (SELECT *, month - to_months(row_number() OVER (PARTITION BY account_id, currency, payee ORDER BY month)::INT) AS run FROM m),
last AS (SELECT account_id, currency, strftime(max(datetime), '%Y-%m') AS latest FROM cleansed GROUP BY ALL)
SELECT account_id, currency, payee, strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month, count(*)::INT AS months,
  sum(n)::BIGINT AS payments, abs(sum(total)) AS total_paid, abs(sum(total))::DOUBLE / count(*) AS monthly_average, strftime(max(month), '%Y-%m') = any_value(latest) AS ongoing
FROM r JOIN last USING (account_id, currency) GROUP BY account_id, currency, payee, run HAVING count(*) >= 3"""

VALUE_IN_POUNDS_SQL = f"""WITH {DAILY_CTE}, kept AS ({_KEPT}),
days AS (SELECT DISTINCT account_id, date FROM daily WHERE currency IN ('GBP', 'EUR')),
rates AS (SELECT datetime, landed_at, file_name, line_no, TRY_CAST(trim(exchange_rate) AS DECIMAL(18,4)) AS rate FROM kept
  WHERE datetime IS NOT NULL AND regexp_full_match(exchange_rate, ' *[+-]?[0-9]+([.][0-9]+)? *') AND TRY_CAST(trim(exchange_rate) AS DECIMAL(18,4)) > 0),
dates AS (SELECT date, (SELECT arg_max(rate, (datetime, landed_at, file_name, line_no)) FROM rates WHERE datetime < d.date + INTERVAL 1 DAY) AS eur_rate
  FROM (SELECT DISTINCT date FROM days) d),
held AS (SELECT d.account_id, d.date, eur_rate, g.account_id AS g, e.account_id AS e, g.closing_balance AS gbp_balance, e.closing_balance AS eur_balance
  FROM days d JOIN dates USING (date)
  ASOF LEFT JOIN (SELECT * FROM daily WHERE currency = 'GBP') g ON d.account_id = g.account_id AND d.date >= g.date
  ASOF LEFT JOIN (SELECT * FROM daily WHERE currency = 'EUR') e ON d.account_id = e.account_id AND d.date >= e.date)
SELECT account_id, date, gbp_balance, eur_balance, eur_rate,
  CASE WHEN g IS NULL THEN 0 ELSE gbp_balance END + CASE WHEN e IS NULL THEN 0 ELSE eur_balance / eur_rate::DOUBLE END AS total_gbp FROM held"""
