"""Ledger operators on hand-worked statements and against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moneyloom.operators import ledger, reports

LANDED = dt.datetime(2025, 1, 8, 9, 0, 0)
FILE = "statement_1_GBP_2025-01-01_2025-01-07.csv"
RAW_SCHEMA = (
    "account_id bigint, currency string, file_name string, line_no bigint, landed_at timestamp_ntz, "
    "transaction_datetime string, amount string, description string, running_balance string"
)

# Invented statement covering an out-of-order row, a verbatim repeat, a quoted comma, a refund,
# leading spaces, a timestamp tie, a case mismatch, idle days, a bad amount, a null description,
# an overdraft and a missing timestamp.
STATEMENT = [
    ("03-01-2025 18:00:00.000", "-0.50", "GBP Assets service fee", "1069.00"),
    ("02-01-2025 09:00:00.000", "1000.00", "Received money from ACME", "1100.00"),
    ("02-01-2025 12:30:00.250", "-25.50", "Card transaction at Cafe, Leeds", "1074.50"),
    ("02-01-2025 12:30:00.250", "-25.50", "Card transaction at Cafe, Leeds", "1074.50"),
    ("02-01-2025 15:00:00.000", "5.50", "Card transaction refund", "1080.00"),
    ("03-01-2025 08:00:00.000", "-10.00", "  Sent money to B", "1070.00"),
    ("03-01-2025 08:00:00.000", "-0.50", "Wise Charges for: TRANSFER-1", "1069.50"),
    ("06-01-2025 10:00:00.000", "2.00", "received money in lower case", "1071.00"),
    ("07-01-2025 10:00:00.000", "abc", None, "1071.00"),
    ("07-01-2025 11:00:00.000", "-1100.00", "Sent money to C", "-29.00"),
    ("", "5.00", "Received money undated", "-24.00"),
]


def statement(spark, rows=STATEMENT, account=1):
    data = [(account, "GBP", FILE, i + 1, LANDED, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_cleanse_counts_and_types(spark):
    cleansed = ledger.cleanse_statement(statement(spark))
    assert cleansed.count() == 10
    types = {r.transaction_type: r.row_count for r in reports.transaction_type_counts(cleansed).collect()}
    assert types == {"fee": 2, "transfer_in": 2, "transfer_out": 2, "card": 2, "other": 2}
    prof = reports.null_profile(cleansed).first()
    assert (prof.null_datetime, prof.null_amount, prof.null_running_balance, prof.has_nulls) == (1, 1, 0, True)


def test_daily_balances_fixture(spark):
    daily = ledger.daily_balances(ledger.cleanse_statement(statement(spark)))
    got = {r.date.isoformat(): tuple(r)[3:] for r in daily.orderBy("date").collect()}
    assert got == {
        "2025-01-02": (100.0, 1080.0, 980.0, 3, 1000.0, 20.0, 0.0),
        "2025-01-03": (1080.0, 1069.0, -11.0, 3, 0.0, 10.0, 1.0),
        "2025-01-06": (1069.0, 1071.0, 2.0, 1, 0.0, 0.0, 0.0),
        "2025-01-07": (None, -29.0, None, 2, 0.0, 1100.0, 0.0),
    }


def test_reports_on_fixture(spark):
    cleansed = ledger.cleanse_statement(statement(spark))
    totals = ledger.daily_totals(cleansed)
    head = reports.headline_figures(totals).first()
    assert (head.current_balance, head.total_deposits, head.total_withdrawals, head.total_fees) == (-29.0, 1000.0, 1130.0, 1.0)
    assert head.balance_label == "£-29.00" and head.withdrawals_label == "£1,130.00"
    rng = reports.net_change_range(ledger.daily_balances(cleansed)).first()
    assert (rng.low, rng.high) == (-980.0, 980.0)
    checks = reports.balance_checks(cleansed, ledger.daily_balances(cleansed)).first()
    assert (checks.day_count, checks.negative_days, checks.passed) == (4, 1, False)
    cell = reports.calendar_heatmap(ledger.daily_balances(cleansed)).where(F.col("date") == "2025-01-06").first()
    assert (cell.day_of_month, cell.month, cell.weekday) == (6, "2025-01", "Monday")


def test_duplicates_keep_first_in_source_order(spark):
    rows = [
        ("02-01-2025 09:00:00.0", "-1.00", "Sent money to X", "10.00"),
        ("02-01-2025 09:00:00.0", "-1.00", "Sent money to X", "99.00"),
    ]
    cleansed = ledger.cleanse_statement(statement(spark, rows)).collect()
    assert len(cleansed) == 1 and cleansed[0].running_balance == 10 and cleansed[0].line_no == 1


def test_refund_only_day_reports_positive_withdrawal(spark):
    rows = [("04-01-2025 10:00:00.0", "5.50", "Card transaction refund", "10.00")]
    day = ledger.daily_balances(ledger.cleanse_statement(statement(spark, rows))).first()
    assert day.withdrawals == 5.5


def _random_ledger(spark, seed=7, accounts=3, n=400):
    rnd = random.Random(seed)
    data = []
    for a in range(accounts):
        bal = 100.0
        for i in range(n):
            day = rnd.randint(1, 40)
            ts = dt.datetime(2025, 1, 1) + dt.timedelta(days=day, seconds=rnd.randint(0, 3) * 3600)
            amt = round(rnd.uniform(-50, 50), 2)
            bal = round(bal + amt, 2)
            shown = bal + (1 if rnd.random() < 0.05 else 0)
            text = ts.strftime("%d-%m-%Y %H:%M:%S.0") if rnd.random() > 0.02 else ""
            data.append((a, "GBP", f"f{rnd.randint(0, 2)}", i, LANDED + dt.timedelta(days=rnd.randint(0, 2)),
                         text, f"{amt:.2f}", f"Card transaction {i}", f"{shown:.2f}"))
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_positions_equal_one_window_per_key(spark):
    from pyspark.sql import Window

    cleansed = ledger.cleanse_statement(_random_ledger(spark))
    got = ledger.chronological_positions(cleansed).select("file_name", "line_no", "account_id", "position")
    w = Window.partitionBy("account_id", "currency").orderBy(F.asc_nulls_last("datetime"), "landed_at", "file_name", "line_no")
    want = cleansed.select("file_name", "line_no", "account_id", F.row_number().over(w).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_lines_are_deduplicated_within_the_ranges_of_the_time_order(spark, monkeypatch):
    stored, store = [], ledger.materialize
    monkeypatch.setattr(ledger, "materialize", lambda df, purpose: stored.append(df) or store(df, purpose))
    typed = ledger.type_statement_lines(_random_ledger(spark))
    got = ledger.chronological_ledger(typed.union(typed))
    assert stored[0]._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    want = ledger.chronological_positions(ledger.dedupe_transactions(typed))
    assert sorted(got.select("file_name", "line_no", "account_id", "position").collect()) == sorted(want.select("file_name", "line_no", "account_id", "position").collect())


def test_continuity_breaks_equal_one_window_per_key(spark):
    from pyspark.sql import Window

    cleansed = ledger.cleanse_statement(_random_ledger(spark, seed=11))
    got = ledger.balance_continuity_breaks(cleansed).select("file_name", "line_no", "account_id", "difference")
    w = Window.partitionBy("account_id", "currency").orderBy("datetime", "landed_at", "file_name", "line_no")
    prev = cleansed.where(F.col("datetime").isNotNull()).withColumn("p", F.lag("running_balance").over(w))
    want = prev.where(F.col("p").isNotNull() & (F.col("running_balance") != F.col("p") + F.col("amount"))).select(
        "file_name", "line_no", "account_id", (F.col("running_balance") - F.col("p") - F.col("amount")).cast("decimal(18,4)").alias("difference")
    )
    assert sorted(got.collect()) == sorted(want.collect())
    assert len(want.collect()) > 0


def test_results_do_not_depend_on_partitioning(spark):
    lines = _random_ledger(spark, seed=3)
    one = ledger.daily_balances(ledger.cleanse_statement(lines.coalesce(1))).collect()
    many = ledger.daily_balances(ledger.cleanse_statement(lines.repartition(7))).collect()
    assert sorted(one) == sorted(many)


def test_missing_raw_columns_are_all_named(spark):
    import pytest

    lines = statement(spark).drop("amount", "currency")
    with pytest.raises(ValueError, match="amount, currency"):
        ledger.type_statement_lines(lines)


@pytest.mark.parametrize("partitions", [8, 40])
def test_positions_of_many_rows_are_complete(spark, partitions):
    """One key holds half of 240,000 rows; every row keeps its place, however many ranges there are."""
    n = 240_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 97 + 2).cast("bigint").alias("account_id"), F.lit("GBP").alias("currency"),
        F.timestamp_seconds(F.xxhash64("id") % 1_000_000).cast("timestamp_ntz").alias("datetime"), F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"), F.lit(1).cast("decimal(18,4)").alias("amount"),
        F.col("id").cast("decimal(18,4)").alias("running_balance"), F.repeat(F.lit("x"), 20).alias("description"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = ledger.chronological_positions(rows)
        single = Window.partitionBy("account_id", "currency").orderBy("datetime", "line_no")
        want = rows.withColumn("position", F.row_number().over(single).cast("bigint"))
        assert found.count() == n and found.select(*want.columns).exceptAll(want).isEmpty()
        previous = F.lag("running_balance").over(single)
        breaks = rows.withColumn("p", previous).where(F.col("p").isNotNull() & (F.col("p") + 1 != F.col("running_balance"))).count()
        assert ledger.balance_continuity_breaks(rows).count() == breaks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
