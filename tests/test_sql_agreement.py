"""Every query with SQL stating its result agrees with that SQL, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_matches_sql
from conftest import data_root
from moneyloom.plans import accounts, bank, history, layers, pensions, reconciliation

CASES = [
    (bank.bank_statement_cleanse, bank.STATEMENT_CLEANSE_SQL),
    (bank.bank_daily_balances, bank.DAILY_BALANCES_SQL),
    (bank.monthly_account_summary, bank.MONTHLY_SUMMARY_SQL),
    (bank.rolling_30_day_spend, bank.ROLLING_SPEND_SQL),
    (bank.transaction_type_counts, bank.TRANSACTION_TYPE_COUNTS_SQL),
    (bank.statement_null_profile, bank.NULL_PROFILE_SQL),
    (bank.daily_balance_checks, bank.DAILY_BALANCE_CHECKS_SQL),
    (bank.account_headline_figures, bank.HEADLINE_FIGURES_SQL),
    (bank.balance_series, bank.BALANCE_SERIES_SQL),
    (bank.calendar_heatmap, bank.CALENDAR_HEATMAP_SQL),
    (bank.net_change_range, bank.NET_CHANGE_RANGE_SQL),
    (bank.chronological_export, bank.CHRONOLOGICAL_EXPORT_SQL),
    (bank.month_end_balances, bank.MONTH_END_BALANCES_SQL),
    (bank.negative_balance_days, bank.NEGATIVE_BALANCE_DAYS_SQL),
    (bank.weekday_spending, bank.WEEKDAY_SPENDING_SQL),
    (bank.longest_idle_streak, bank.LONGEST_IDLE_STREAK_SQL),
    (bank.balance_continuity_breaks, bank.CONTINUITY_BREAKS_SQL),
    (bank.late_arrivals, bank.LATE_ARRIVALS_SQL),
    (bank.late_revisions, bank.LATE_REVISIONS_SQL),
    (bank.top_merchants_by_spend, bank.TOP_MERCHANTS_SQL),
    (bank.counterparty_totals, bank.COUNTERPARTY_TOTALS_SQL),
    (bank.duplicate_transaction_report, bank.DUPLICATE_REPORT_SQL),
    (bank.statement_amount_parsing, bank.AMOUNT_PARSING_SQL),
    (bank.categorize_transactions, bank.CATEGORIZE_SQL),
    (bank.statement_file_summary, bank.FILE_SUMMARY_SQL),
    (bank.category_month_totals, bank.CATEGORY_MONTH_TOTALS_SQL),
    (pensions.pension_latest_landing, pensions.LATEST_LANDING_SQL),
    (pensions.tracked_platform_filter, pensions.TRACKED_FILTER_SQL),
    (pensions.pension_cleanse, pensions.PENSION_CLEANSE_SQL),
    (pensions.platforms_with_both_inputs, pensions.BOTH_INPUTS_SQL),
    (pensions.pension_value_parsing, pensions.VALUE_PARSING_SQL),
    (pensions.worksheet_date_parsing, pensions.DATE_PARSING_SQL),
    (pensions.collapse_events, pensions.COLLAPSE_EVENTS_SQL),
    (pensions.cumulative_invested, pensions.CUMULATIVE_INVESTED_SQL),
    (pensions.last_known_valuation, pensions.LAST_KNOWN_VALUATION_SQL),
    (pensions.time_interpolated_value, pensions.TIME_INTERPOLATED_SQL),
    (pensions.pension_performance, pensions.PERFORMANCE_SQL),
    (pensions.latest_pension_figures, pensions.LATEST_FIGURES_SQL),
    (pensions.performance_chart_series, pensions.CHART_SERIES_SQL),
    (pensions.holder_portfolio_totals, pensions.PORTFOLIO_TOTALS_SQL),
    (pensions.time_weighted_return, pensions.TWR_SQL),
    (pensions.cash_invested_reconciliation, pensions.RECONCILIATION_SQL),
    (pensions.stale_valuations, pensions.STALE_VALUATIONS_SQL),
    (pensions.worksheet_landing_diff, pensions.LANDING_DIFF_SQL),
    (pensions.worksheet_quality_report, pensions.QUALITY_REPORT_SQL),
    (pensions.provider_comparison, pensions.PROVIDER_COMPARISON_SQL),
    (layers.latest_version_resolve, layers.LATEST_VERSION_SQL),
    (layers.csv_round_trip, layers.CSV_ROUND_TRIP_SQL),
    (layers.cleansed_layer_round_trip, bank.STATEMENT_CLEANSE_SQL),
    (layers.bank_statement_end_to_end, bank.DAILY_BALANCES_SQL),
    (layers.pension_end_to_end, pensions.PENSION_END_TO_END_SQL),
    (layers.platform_partitioned_write, pensions.PARTITIONED_WRITE_SQL),
    (layers.statement_cleanse_job, bank.STATEMENT_CLEANSE_SQL),
    (layers.daily_balances_job, bank.DAILY_BALANCES_SQL),
    (layers.chronological_export_job, bank.CHRONOLOGICAL_EXPORT_SQL),
    (layers.latest_landing_job, pensions.LATEST_LANDING_SQL),
    (layers.worksheet_cleanse_job, pensions.PENSION_CLEANSE_SQL),
    (layers.performance_job, pensions.PERFORMANCE_SQL),
    (accounts.recurring_payments, accounts.RECURRING_PAYMENTS_SQL),
    (accounts.account_value_in_pounds, accounts.VALUE_IN_POUNDS_SQL),
    (accounts.layer_freshness, accounts.LAYER_FRESHNESS_SQL),
    (history.statement_coverage_gaps, history.COVERAGE_GAPS_SQL),
    (history.pension_tax_year_summary, history.TAX_YEAR_SQL),
    (history.pension_figures_by_landing, history.FIGURES_BY_LANDING_SQL),
    (history.pension_series_revisions, history.SERIES_REVISIONS_SQL),
    (reconciliation.ledger_with_true_repeats, reconciliation.TRUE_REPEATS_SQL),
    (reconciliation.undated_transaction_placement, reconciliation.UNDATED_PLACEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql) >= 0
