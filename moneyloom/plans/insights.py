"""Estimates, samples, suggestions and forecasts over the ledger and pension series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.functions.categories import categorize
from moneyloom.operators import approx, ledger, models, shifts
from moneyloom.operators import pensions as P
from moneyloom.operators import timeseries as T
from moneyloom.plans import pensions as pension_plans
from moneyloom.plans.layers import BANK_DOMAIN, DEFAULT_ENVIRONMENT
from moneyloom.sources import layers as L
from moneyloom.sources.tables import STATEMENT_LINES, read_table

ACCOUNT_KEYS = list(ledger.ACCOUNT_KEYS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATEMENT_LINES)


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct payees and payers per account and currency."""
    lines = _lines(spark, data_dir)
    typed = lines.select(*ACCOUNT_KEYS, "payee_name", "payer_name", categorize("description").alias("transaction_type"))
    return approx.distinct_counterparties(typed, ACCOUNT_KEYS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute amounts per type."""
    cleansed = ledger.cleanse_statement(_lines(spark, data_dir))
    return approx.amount_quantiles(cleansed, [*ACCOUNT_KEYS, "transaction_type"])


def period_activity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """People dealt with and typical amounts for any span of months, from stored daily summaries alone."""
    cleansed = ledger.cleanse_statement(_lines(spark, data_dir), carry=("payee_name", "payer_name"))
    dataset = L.dataset_path(L.fresh_run_dir(spark, "activity-summaries"), DEFAULT_ENVIRONMENT, BANK_DOMAIN, "staging", "daily_activity")
    L.write_version(approx.daily_activity_summaries(cleansed, ACCOUNT_KEYS), dataset)
    return approx.activity_by_span(L.read_latest(spark, dataset), ACCOUNT_KEYS)


def balance_and_spending_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in the level of each account's weekly balance and spending."""
    return shifts.lasting_shifts(ledger.daily_balances(ledger.cleanse_statement(_lines(spark, data_dir))), ACCOUNT_KEYS)


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card merchants holding a large share of distinct card lines, with counts."""
    lines = _lines(spark, data_dir).select("file_name", "line_no", "merchant", "description")
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    cards = distinct.where((categorize("description") == "card") & F.col("merchant").isNotNull())
    return approx.frequent_items(cards.select("merchant"), "merchant")


def sampled_audit_lines(spark: SparkSession, data_dir: str, seed: int = 20250101) -> DataFrame:
    """A reproducible one-percent sample of cleansed transactions per account and currency."""
    cleansed = ledger.cleanse_statement(_lines(spark, data_dir))
    return approx.sample_per_key(cleansed, ACCOUNT_KEYS, ["file_name", "line_no"], fraction=0.01, seed=seed)


def category_classifier(spark: SparkSession, data_dir: str, holdout_every: int = 5) -> DataFrame:
    """Suggest a spending category for every statement line from the holders' own labels.

    Lines whose line number is a multiple of ``holdout_every`` are held out of
    training so their accuracy can be measured.
    """
    lines = _lines(spark, data_dir).dropDuplicates(["file_name", "line_no"])
    feats = models.line_features(lines).select(
        "file_name", "line_no", "category", "features_text",
        F.col("category").isNotNull().alias("labelled"),
        (F.col("category").isNotNull() & (F.col("line_no") % holdout_every == 0)).alias("holdout"),
    )
    training = feats.where(F.col("labelled") & ~F.col("holdout"))
    model = models.fit_category_model(training)
    scored = models.predict_categories(model, feats)
    return scored.select("file_name", "line_no", "labelled", "holdout", "predicted_category")


def balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of closing balance per account and currency from the recent trend."""
    daily = ledger.daily_balances(ledger.cleanse_statement(_lines(spark, data_dir)))
    return models.balance_forecast(daily, ACCOUNT_KEYS, horizon=30)


def anomalous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores of amounts within each account, currency and transaction type."""
    cleansed = ledger.cleanse_statement(_lines(spark, data_dir))
    return models.anomaly_scores(cleansed, ACCOUNT_KEYS)


def pension_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month projection of each holder-platform's value."""
    cleansed = pension_plans.cleansed_worksheets(spark, data_dir)
    perf = P.performance_series(cleansed)
    twr = P.time_weighted_return(T.collapse_events(cleansed))
    flows = cleansed.where((F.col("sheet") == T.CASHFLOWS) & F.col("timestamp").isNotNull())
    return models.pension_projection(perf, twr, flows, list(T.PENSION_KEYS))


def category_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in and out per account, currency, month and spending category.

    The category is the one the holder assigned to the kept line; lines left
    uncategorised take the category the model suggests, and are counted in
    ``suggested_rows`` so a reader can see how much of each figure is inferred.
    """
    cleansed = ledger.cleanse_statement(_lines(spark, data_dir), carry=("category",))
    suggestions = category_classifier(spark, data_dir).select("file_name", "line_no", "predicted_category")
    dated = cleansed.where(F.col("datetime").isNotNull()).join(suggestions, ["file_name", "line_no"], "left")
    zero = F.lit(0).cast("decimal(18,4)")
    agg = dated.groupBy(
        *ACCOUNT_KEYS,
        F.date_format("datetime", "yyyy-MM").alias("month"),
        F.coalesce("category", "predicted_category").alias("spending_category"),
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("category").isNull()).alias("suggested_rows"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).alias("_in"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), zero).alias("_out"),
    )
    return agg.select(
        *ACCOUNT_KEYS, "month", "spending_category", "row_count", "suggested_rows",
        F.col("_in").cast("decimal(18,4)").alias("money_in"),
        F.abs("_out").cast("decimal(18,4)").alias("money_out"),
    )
