"""Dashboard and check tables built on the ledger's daily figures.

These inputs hold at most one row per key and active day, so windows
partitioned by key here are bounded by the number of days, not by the number
of transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.functions.formatting import currency_sign, money_label, sign_class
from moneyloom.operators.ledger import ACCOUNT_KEYS, SOURCE_ORDER, _cents


def transaction_type_counts(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Rows per key and transaction type, ranked most frequent first."""
    counts = cleansed.groupBy(*keys, "transaction_type").agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy(*keys).orderBy(F.desc("row_count"), F.asc("transaction_type"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def null_profile(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Null counts of datetime, amount and running balance per key; removes nothing."""
    out = cleansed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("running_balance").isNull()).alias("null_running_balance"),
    )
    return out.withColumn(
        "has_nulls", (F.col("null_datetime") + F.col("null_amount") + F.col("null_running_balance")) > 0
    )


def balance_checks(cleansed: DataFrame, daily: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Day count and days closing below zero per key; the verdict is reported only."""
    present = cleansed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    days = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.count_if(F.col("closing_balance") < 0).alias("negative_days"),
    )
    out = present.join(days, list(keys), "left").select(
        *keys,
        F.coalesce("day_count", F.lit(0)).cast("bigint").alias("day_count"),
        F.coalesce("negative_days", F.lit(0)).cast("bigint").alias("negative_days"),
    )
    return out.withColumn("is_empty", F.col("day_count") == 0).withColumn(
        "passed", (F.col("day_count") > 0) & (F.col("negative_days") == 0)
    )


def headline_figures(totals: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Latest closing balance and exact bucket totals per key, with display labels."""
    agg = totals.groupBy(*keys).agg(
        F.max("date").alias("as_of"),
        F.max(F.struct("date", "closing")).getField("closing").alias("_closing"),
        F.sum(F.bround("deposits_sum", 2)).alias("_dep"),
        F.sum(F.bround(F.abs("spend_sum"), 2)).alias("_wd"),
        F.sum(F.bround(F.abs("fees_sum"), 2)).alias("_fee"),
    )
    sign = currency_sign("currency") if "currency" in keys else F.lit("£")
    out = agg.select(
        *keys, "as_of",
        _cents("_closing").alias("current_balance"),
        _cents("_dep").alias("total_deposits"),
        _cents("_wd").alias("total_withdrawals"),
        _cents("_fee").alias("total_fees"),
    )
    return out.select(
        "*",
        money_label("current_balance", sign).alias("balance_label"),
        money_label("total_deposits", sign).alias("deposits_label"),
        money_label("total_withdrawals", sign).alias("withdrawals_label"),
        money_label("total_fees", sign).alias("fees_label"),
    )


def balance_series(daily: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Closing balance and net change per day, with the sign of the change."""
    return daily.select(*keys, "date", "closing_balance", "net_change", sign_class("net_change").alias("change_sign"))


def net_change_range(daily: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Colour range symmetric about zero: minus to plus the largest absolute net change."""
    out = daily.groupBy(*keys).agg(F.max(F.abs("net_change")).alias("high"))
    return out.select(*keys, (-F.col("high") + F.lit(0.0)).alias("low"), "high")


def calendar_heatmap(daily: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Month by day-of-month cells with net change, close and the key's symmetric range."""
    w = Window.partitionBy(*keys)
    high = F.max(F.abs("net_change")).over(w)
    return daily.select(
        *keys, "date",
        F.date_format("date", "yyyy-MM").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        F.date_format("date", "EEEE").alias("weekday"),
        "net_change", "closing_balance",
        (-high + F.lit(0.0)).alias("range_low"),
        high.alias("range_high"),
    )


def month_end_balances(daily: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Closing balance at each month end from first to last active month, idle months carried."""
    with_month = daily.withColumn("_month", F.trunc("date", "month"))
    last_in_month = with_month.groupBy(*keys, "_month").agg(
        F.max(F.struct("date", "closing_balance")).alias("_last")
    )
    span = with_month.groupBy(*keys).agg(F.min("_month").alias("_lo"), F.max("_month").alias("_hi"))
    months = span.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    )
    w = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(last_in_month, [*keys, "_month"], "left").withColumn(
        "_carried", F.last("_last", ignorenulls=True).over(w)
    )
    return filled.select(
        *keys,
        F.date_format("_month", "yyyy-MM").alias("month"),
        F.col("_carried.date").alias("last_active_date"),
        F.col("_carried.closing_balance").alias("month_end_balance"),
    )


def negative_balance_days(totals: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Days closing below zero, with the day's lowest running balance."""
    return totals.where(F.col("closing") < 0).select(
        *keys, "date",
        _cents("closing").alias("closing_balance"),
        F.col("lowest_balance").cast("double").alias("lowest_balance"),
        "transaction_count",
    )


def weekday_spending(totals: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Active days, withdrawals and transactions per weekday, with the average withdrawal."""
    per_day = totals.select(
        *keys, F.date_format("date", "EEEE").alias("weekday"),
        F.bround(F.abs("spend_sum"), 2).alias("_wd"), "transaction_count",
    )
    agg = per_day.groupBy(*keys, "weekday").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_wd").alias("_total"),
        F.sum("transaction_count").alias("total_transactions"),
    )
    return agg.select(
        *keys, "weekday", "active_days",
        _cents("_total").alias("total_withdrawals"),
        F.bround(F.col("_total") / F.col("active_days"), 2).cast("double").alias("average_withdrawals"),
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
    )


def longest_idle_streak(daily: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Longest run of days without transactions between a key's first and last active day."""
    w = Window.partitionBy(*keys).orderBy("date")
    gaps = daily.select(*keys, "date", F.lag("date").over(w).alias("_prev"))
    gaps = gaps.withColumn("_idle", F.coalesce(F.datediff("date", "_prev") - 1, F.lit(0)))
    agg = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("date").alias("first_active"),
        F.max("date").alias("last_active"),
        # Longest gap first; among equal gaps the earliest start.
        F.min(F.struct((-F.col("_idle")).alias("neg"), F.date_add("_prev", 1).alias("start"))).alias("_best"),
    )
    idle = (-F.col("_best.neg")).cast("int")
    return agg.select(
        *keys, "active_days", "first_active", "last_active",
        idle.alias("idle_days"),
        F.when(idle > 0, F.col("_best.start")).alias("idle_start"),
    )


def late_arrivals(cleansed: DataFrame, late_after_days: int = 7, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """How long transactions took to land, per key."""
    micros_per_day = 86_400_000_000
    dated = cleansed.where(F.col("datetime").isNotNull()).withColumn(
        "_late_us", F.timestamp_diff("MICROSECOND", F.col("datetime"), F.col("landed_at"))
    )
    return dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_late_us") > late_after_days * micros_per_day).alias("late_rows"),
        F.floor(F.max("_late_us") / F.lit(micros_per_day)).cast("bigint").alias("max_lateness_days"),
        F.max("landed_at").alias("latest_landed_at"),
    )


def late_revisions(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Per key and day: how many separate landings contributed transactions."""
    dated = cleansed.where(F.col("datetime").isNotNull()).withColumn("date", F.to_date("datetime"))
    landings = dated.groupBy(*keys, "date", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    agg = landings.groupBy(*keys, "date").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("landings"),
    )
    return agg.select(
        *keys, "date", "first_landed_at", "last_landed_at", "landings",
        (F.col("landings") - 1).alias("revisions"),
        F.floor(
            F.timestamp_diff("MICROSECOND", F.col("first_landed_at"), F.col("last_landed_at")) / F.lit(86_400_000_000)
        ).cast("bigint").alias("revised_after_days"),
    )


def top_merchants_by_spend(cleansed_with_merchant: DataFrame, top: int = 5, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Top merchants by net card spend per key; refunds offset purchases."""
    cards = cleansed_with_merchant.where((F.col("transaction_type") == "card") & F.col("merchant").isNotNull())
    agg = cards.groupBy(*keys, "merchant").agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast("decimal(18,4)").alias("spend"),
        F.count(F.lit(1)).alias("card_rows"),
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("spend"), F.asc("merchant"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(*keys, "rank", "merchant", "spend", "card_rows")


def counterparty_totals(cleansed_with_names: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Money sent to and received from each named counterparty per key."""
    t = F.col("transaction_type")
    named = cleansed_with_names.select(
        *keys, "amount", t.alias("transaction_type"),
        F.when(t == "transfer_out", F.col("payee_name")).when(t == "transfer_in", F.col("payer_name")).alias("counterparty"),
    ).where(F.col("counterparty").isNotNull())
    zero = F.lit(0).cast("decimal(18,4)")
    agg = named.groupBy(*keys, "counterparty").agg(
        F.coalesce(F.sum(F.when(t == "transfer_out", F.col("amount"))), zero).alias("_sent"),
        F.coalesce(F.sum(F.when(t == "transfer_in", F.col("amount"))), zero).alias("_received"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return agg.select(
        *keys, "counterparty",
        F.abs("_sent").cast("decimal(18,4)").alias("sent_total"),
        F.col("_received").cast("decimal(18,4)").alias("received_total"),
        "transfers",
    )


def duplicate_transactions(typed: DataFrame) -> DataFrame:
    """Transactions held by more than one line, with the copy the cleansed table keeps."""
    key = ["account_id", "currency", "datetime", "amount", "description"]
    per_line = typed.groupBy(*key, "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("landed_at").alias("landed_at")
    )
    agg = per_line.groupBy(*key).agg(
        F.sum("_copies").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("file_name").alias("file_count"),
        F.min(F.struct(*[F.col(c) for c in SOURCE_ORDER])).alias("_kept"),
    )
    return agg.where(F.col("line_count") > 1).select(
        *key,
        F.col("line_count").cast("bigint").alias("line_count"),
        "distinct_lines", "file_count",
        F.col("_kept.file_name").alias("kept_file_name"),
        F.col("_kept.line_no").alias("kept_line_no"),
    )


def type_month_totals(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Per key, month and transaction type: rows, net amount, money in and money out (exact)."""
    dated = cleansed.where(F.col("datetime").isNotNull()).withColumn("month", F.date_format("datetime", "yyyy-MM"))
    zero = F.lit(0).cast("decimal(18,4)")
    agg = dated.groupBy(*keys, "month", "transaction_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("amount"), zero).alias("_net"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).alias("_in"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), zero).alias("_out"),
    )
    return agg.select(
        *keys, "month", "transaction_type", "row_count",
        F.col("_net").cast("decimal(18,4)").alias("amount_total"),
        F.col("_in").cast("decimal(18,4)").alias("money_in"),
        F.abs("_out").cast("decimal(18,4)").alias("money_out"),
    )
