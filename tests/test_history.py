"""Gaps between statement files and pension growth by tax year, on entries made up for the test."""

from __future__ import annotations

import datetime as dt

from compare import assert_matches_sql
from moneyloom.operators.pensions import cleanse_worksheets
from moneyloom.plans import history

FILES = "file_name string, line_no long, landed_at timestamp_ntz, account_id long, currency string, transaction_datetime string, amount string, running_balance string, description string, merchant string, payee_name string, payer_name string"


def _statements(spark, folder, rows):
    landed = dt.datetime(2024, 6, 1)
    lines = [(f"statement_1_GBP_{period}.csv", n, landed, 1, "GBP", f"{day} 09:00:00.000", amount, balance, "Sent money to A", None, None, None)
             for n, (period, day, amount, balance) in enumerate(rows)]
    spark.createDataFrame(lines, FILES).write.parquet(f"{folder}/statement_lines.parquet")


def test_gaps_tell_missing_statements_from_idle_periods(spark, tmp_path):
    _statements(spark, tmp_path, [
        ("2024-01-01_2024-01-31", "05-01-2024", "-10", "90"),
        ("2024-01-10_2024-01-20", "15-01-2024", "-10", "80"),  # nested in the first
        ("2024-02-11_2024-02-29", "12-02-2024", "-5", "75"),  # 10 idle days before it
        ("2024-03-01_2024-03-10", "02-03-2024", "-5", "70"),  # follows without a gap
        ("2024-03-12_2024-03-20", "13-03-2024", "-1", "49"),  # 20 are gone on the day before, never landed
        ("2024-05-01_2024-04-01", "14-03-2024", "-1", "48"),  # period ends before it starts
        ("2024-04-31_2024-05-31", "15-03-2024", "-1", "47"),  # no such day
    ])
    found = history.statement_coverage_gaps(spark, str(tmp_path))
    rows = sorted((r.gap_start.isoformat(), r.missing_days, r.balance_before, r.balance_after, r.known_amount, r.unexplained) for r in found.collect())
    assert rows == [("2024-02-01", 10, 80.0, 80.0, 0.0, 0.0), ("2024-03-11", 1, 70.0, 50.0, 0.0, -20.0)]
    assert_matches_sql(found, str(tmp_path), history.COVERAGE_GAPS_SQL)


def test_tax_years_explain_growth_and_keep_idle_years(spark):
    rows = [("cashflows", 1, "v1", 1, "05/04/2020", "Wahed", "100", None), ("cashflows", 1, "v1", 2, "06/04/2020", "Wahed", "50", None),
            ("cashflows", 1, "v1", 3, "07/04/2020", "Wahed", "-20", None), ("snapshots", 1, "v1", 1, "06/04/2022", "Wahed", "200", None)]
    sheets = spark.createDataFrame(rows, "sheet string, holder_id long, sheet_version string, row_no long, entry_time string, platform string, entry_value string, notes string")
    years = history.tax_year_summary(cleanse_worksheets(sheets, ["Wahed"])).orderBy("year_start").collect()
    assert [(r.year_start.year, *r[3:]) for r in years] == [
        (2019, 0.0, 100.0, 0.0, 0.0, 100.0), (2020, 100.0, 50.0, 20.0, 0.0, 130.0), (2021, 130.0, 0.0, 0.0, 0.0, 130.0), (2022, 130.0, 0.0, 0.0, 70.0, 200.0)]
