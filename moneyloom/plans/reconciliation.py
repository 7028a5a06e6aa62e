"""Jobs that reconcile the ledger: genuine repeats in overlapping files, and the place of transactions with equal or missing times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyloom.operators import ledger, reconcile
from moneyloom.plans.bank import CLEANSED_CTE, TYPED_LINES_CTE, cleansed_transactions
from moneyloom.plans.layers import BANK_DOMAIN, DEFAULT_ENVIRONMENT
from moneyloom.sources import layers as L
from moneyloom.sources.tables import STATEMENT_LINES, read_table

REPEATS_COLUMNS = (
    "account_id", "currency", "datetime", "amount", "description", "occurrence", "running_balance", "transaction_type", "landed_at", "file_name", "line_no",
)


def ledger_with_true_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger that keeps equal transactions as often as one file lists them, as a new cleansed version."""
    typed = ledger.type_statement_lines(read_table(spark, data_dir, STATEMENT_LINES))
    dataset = L.dataset_path(L.fresh_run_dir(spark, "ledger-repeats"), DEFAULT_ENVIRONMENT, BANK_DOMAIN, "cleansed", "transactions_with_repeats")
    L.write_version(reconcile.ledger_with_repeats(typed).select(*REPEATS_COLUMNS), dataset)
    return L.read_latest(spark, dataset)


TRUE_REPEATS_SQL = f"""WITH {TYPED_LINES_CTE},
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) AS copy FROM typed) WHERE copy = 1),
held AS (SELECT account_id, currency, datetime, amount, description, file_name, count(*) AS n, min(landed_at) AS landed, min(line_no) AS line
  FROM lines GROUP BY ALL),
fullest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, currency, datetime, amount, description
    ORDER BY n DESC, landed, file_name, line) AS place FROM held) WHERE place = 1)
SELECT l.account_id, l.currency, l.datetime, l.amount, l.description,
  CAST(row_number() OVER (PARTITION BY l.account_id, l.currency, l.datetime, l.amount, l.description ORDER BY l.line_no) AS INTEGER) AS occurrence,
  l.running_balance, l.transaction_type, l.landed_at, l.file_name, l.line_no
FROM lines l JOIN fullest f ON l.file_name = f.file_name AND l.account_id = f.account_id AND l.currency = f.currency
  AND l.datetime IS NOT DISTINCT FROM f.datetime AND l.amount IS NOT DISTINCT FROM f.amount AND l.description IS NOT DISTINCT FROM f.description"""


def tied_transaction_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that share a time, in the order their running balances tell."""
    return reconcile.tied_order(cleansed_transactions(spark, data_dir))


def undated_transaction_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between which transactions each one without a date belongs, as far as the balances tell."""
    return reconcile.placed_undated(L.materialize(cleansed_transactions(spark, data_dir), "ledger-for-placement"))


UNDATED_PLACEMENT_SQL = f"""WITH {CLEANSED_CTE},
steps AS (SELECT *, lag(running_balance) OVER w AS balance_before, lag(datetime) OVER w AS time_before FROM cleansed WHERE datetime IS NOT NULL
  WINDOW w AS (PARTITION BY account_id, currency ORDER BY datetime, landed_at, file_name, line_no)),
breaks AS (SELECT *, row_number() OVER () AS gap FROM steps WHERE running_balance <> balance_before + amount),
fits AS (SELECT u.file_name, u.line_no, b.gap, b.time_before, b.datetime AS time_after, count(*) OVER (PARTITION BY b.gap) AS rivals
  FROM cleansed u JOIN breaks b ON u.datetime IS NULL AND u.account_id = b.account_id AND u.currency = b.currency
    AND u.running_balance - u.amount = b.balance_before AND u.running_balance = b.running_balance - b.amount),
found AS (SELECT file_name, line_no, count(*) AS gaps, max(rivals) AS rivals, min(time_before) AS earliest, min(time_after) AS latest FROM fits GROUP BY ALL)
SELECT c.file_name, c.line_no, c.account_id, c.currency, c.amount, c.running_balance, coalesce(f.gaps, 0) AS gaps,
  CASE WHEN f.gaps = 1 AND f.rivals = 1 THEN f.earliest END AS earliest, CASE WHEN f.gaps = 1 AND f.rivals = 1 THEN f.latest END AS latest
FROM cleansed c LEFT JOIN found f ON c.file_name = f.file_name AND c.line_no = f.line_no WHERE c.datetime IS NULL"""
