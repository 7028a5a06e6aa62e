"""Learned and statistical figures: category suggestions, forecasts and anomaly scores.

Training and scoring run as Spark jobs: the classifier is a Spark ML pipeline
(tokenise, hash, multinomial naive Bayes) fitted with distributed aggregation;
forecasts and scores are closed-form least squares and robust statistics
computed with grouped aggregates, so no series or group is gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# --------------------------------------------------------------------------
# Category suggestions


def line_features(lines: DataFrame) -> DataFrame:
    """One text per statement line made of the fields that describe it.

    Merchant and counterparty names are kept whole as single tokens, the bank
    reference contributes its kind (CARD, TRANSFER, ...), and the amount its sign.
    """
    def whole(prefix: str, c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.concat(F.lit(prefix), F.regexp_replace(F.lower(F.col(c)), r"\s+", "_")))

    kind = F.concat(F.lit("kind_"), F.lower(F.split(F.coalesce(F.col("transaction_id"), F.lit("none")), "-").getItem(0)))
    sign = F.when(F.col("amount").startswith("-"), F.lit("sign_out")).otherwise(F.lit("sign_in"))
    text = F.concat_ws(
        " ", kind, sign, whole("m_", "merchant"), whole("payee_", "payee_name"), whole("payer_", "payer_name"),
        F.lower(F.coalesce(F.col("description"), F.lit(""))),
    )
    return lines.withColumn("features_text", text)


def fit_category_model(training: DataFrame, label: str = "category", num_features: int = 1 << 18, smoothing: float = 0.05):
    """Fit tokeniser → hashed term counts → multinomial naive Bayes on labelled lines."""
    indexer = StringIndexer(inputCol=label, outputCol="label", handleInvalid="error")
    tokenizer = RegexTokenizer(inputCol="features_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=False)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[indexer, tokenizer, tf, nb]).fit(training)
    return model


def predict_categories(model, lines: DataFrame, output: str = "predicted_category") -> DataFrame:
    """Apply a fitted category model; every line gets one of the training labels."""
    labels = model.stages[0].labels
    scored = model.stages[1].transform(lines)
    scored = model.stages[2].transform(scored)
    scored = model.stages[3].transform(scored)
    back = IndexToString(inputCol="prediction", outputCol=output, labels=labels)
    return back.transform(scored).drop("tokens", "features", "rawPrediction", "probability", "prediction")


# --------------------------------------------------------------------------
# Balance forecast


def balance_forecast(daily: DataFrame, keys: Sequence[str], horizon: int = 30, half_life: float = 30.0) -> DataFrame:
    """Next ``horizon`` days of closing balance per key from a least-squares trend.

    The trend is fitted on all closing balances of the key; a day counts half as
    much as one that is ``half_life`` days younger.  The forecast starts from the
    last observed close and adds the trend per day, with a band of two residual
    standard deviations.
    """
    x = F.unix_date("date").cast("double")
    last = daily.groupBy(*keys).agg(F.max("date").alias("_last_date"))
    dated = daily.join(last, list(keys)).where(F.col("closing_balance").isNotNull())
    dated = dated.withColumn("_x", x - F.unix_date("_last_date").cast("double"))
    y, w = F.col("closing_balance"), F.exp(F.col("_x") * (math.log(2) / half_life))
    fit = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_points"), F.sum(w).alias("_n"),
        F.sum(w * F.col("_x")).alias("_sx"), F.sum(w * y).alias("_sy"),
        F.sum(w * F.col("_x") * F.col("_x")).alias("_sxx"), F.sum(w * F.col("_x") * y).alias("_sxy"),
        F.sum(w * y * y).alias("_syy"),
        F.max(F.struct("date", y.alias("v"))).alias("_last"),
    )
    denom = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when((F.col("_points") > 1) & (denom > 0), (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("_sy") - slope * F.col("_sx")) / F.col("_n")
    sse = (F.col("_syy") - intercept * F.col("_sy") - slope * F.col("_sxy"))
    sigma = F.when(F.col("_points") > 2, F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("_n") * F.col("_points") / (F.col("_points") - 2))).otherwise(F.lit(0.0))
    params = fit.select(
        *keys, F.col("_last.date").alias("last_date"), F.col("_last.v").alias("last_close"),
        slope.alias("trend_per_day"), sigma.alias("_sigma"), F.col("_points").alias("history_points"),
    )
    steps = params.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    point = F.col("last_close") + F.col("trend_per_day") * F.col("horizon_days")
    band = F.lit(2.0) * F.col("_sigma") * F.sqrt(F.col("horizon_days").cast("double"))
    return steps.select(
        *keys,
        F.date_add("last_date", F.col("horizon_days")).alias("forecast_date"),
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.round(point, 2).alias("forecast_balance"),
        F.round(point - band, 2).alias("lower_balance"),
        F.round(point + band, 2).alias("upper_balance"),
        F.round("trend_per_day", 4).alias("trend_per_day"),
        "history_points",
    )


# --------------------------------------------------------------------------
# Anomaly scores


def anomaly_scores(cleansed: DataFrame, keys: Sequence[str], threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of each amount within its key and transaction type.

    score = 0.6745 × |amount − median| ÷ MAD, with the median and the median
    absolute deviation estimated per group by ``percentile_approx``; a group with
    zero MAD scores any deviation from its median as infinitely unusual and
    scores its median itself 0.  Scores above ``threshold`` are flagged.
    """
    group = [*keys, "transaction_type"]
    rows = cleansed.where(F.col("amount").isNotNull()).withColumn("_a", F.col("amount").cast("double"))
    med = rows.groupBy(*group).agg(F.percentile_approx("_a", 0.5, accuracy).alias("_median"), F.count(F.lit(1)).alias("group_rows"))
    with_med = rows.join(med, group)
    mad = with_med.groupBy(*group).agg(F.percentile_approx(F.abs(F.col("_a") - F.col("_median")), 0.5, accuracy).alias("_mad"))
    scored = with_med.join(mad, group)
    dev = F.abs(F.col("_a") - F.col("_median"))
    score = F.when(F.col("_mad") > 0, F.lit(0.6745) * dev / F.col("_mad")).when(dev == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))
    return scored.select(
        *keys, "file_name", "line_no", "datetime", "transaction_type", "amount",
        F.col("_median").alias("typical_amount"),
        F.col("_mad").alias("typical_deviation"),
        "group_rows",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


# --------------------------------------------------------------------------
# Pension projection


def pension_projection(
    performance: DataFrame,
    twr: DataFrame,
    cashflows: DataFrame,
    keys: Sequence[str],
    months: int = 12,
) -> DataFrame:
    """Project each key's value month by month from growth and recent contributions.

    Growth is the key's time-weighted return as a yearly rate.  A span of less
    than a year is not extrapolated: its return counts as that of a whole year.
    The monthly contribution is the
    average over the twelve months before its last event.  Value after m months
    is V·r^m + c·(r^m − 1)/(r − 1) with r the monthly growth factor.
    """
    last = performance.groupBy(*keys).agg(
        F.max(F.struct("timestamp", "imputed_pension_value", "cash_invested")).alias("_l")
    ).select(*keys, F.col("_l.timestamp").alias("as_of"), F.col("_l.imputed_pension_value").alias("_v"),
             F.col("_l.cash_invested").alias("_c"))
    years = F.timestamp_diff("DAY", F.col("first_valuation_at"), F.col("last_valuation_at")) / F.lit(365.0)
    growth = F.when(
        F.col("twr").isNotNull() & (years > 0) & (F.col("twr") > -1), F.pow(F.lit(1.0) + F.col("twr"), F.lit(1.0) / F.greatest(years, F.lit(1.0))) - 1
    ).otherwise(F.lit(0.0))
    g = twr.select(*keys, growth.alias("annual_growth"))
    recent = cashflows.join(last.select(*keys, "as_of"), list(keys)).where(
        (F.col("timestamp") > F.col("as_of") - F.expr("INTERVAL 365 DAYS")) & (F.col("timestamp") <= F.col("as_of"))
    ).groupBy(*keys).agg((F.coalesce(F.sum("value"), F.lit(0)).cast("double") / 12.0).alias("monthly_contribution"))
    base = last.join(g, list(keys), "left").join(recent, list(keys), "left").select(
        *keys, "as_of", "_v", "_c",
        F.coalesce("annual_growth", F.lit(0.0)).alias("annual_growth"),
        F.coalesce("monthly_contribution", F.lit(0.0)).alias("monthly_contribution"),
    )
    steps = base.withColumn("horizon_months", F.explode(F.sequence(F.lit(1), F.lit(months))))
    r = F.pow(F.lit(1.0) + F.col("annual_growth"), F.lit(1.0 / 12.0))
    m = F.col("horizon_months").cast("double")
    rm = F.pow(r, m)
    contrib = F.when(F.abs(r - 1) < 1e-12, F.col("monthly_contribution") * m).otherwise(
        F.col("monthly_contribution") * (rm - 1) / (r - 1)
    )
    return steps.select(
        *keys,
        F.col("horizon_months").cast("int").alias("horizon_months"),
        F.to_date(F.add_months(F.to_date("as_of"), F.col("horizon_months"))).alias("forecast_date"),
        F.round(F.col("_v") * rm + contrib, 2).alias("projected_value"),
        F.round(F.col("_c") + F.col("monthly_contribution") * m, 2).alias("projected_cash_invested"),
        F.round("annual_growth", 6).alias("annual_growth"),
        F.round("monthly_contribution", 2).alias("monthly_contribution"),
    )
