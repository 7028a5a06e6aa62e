"""Bank ledger operators: typing, categorising, deduplicating and daily rollups.

Everything is keyed by an entity key (by default ``account_id`` and
``currency``), so one job handles any number of accounts.  Source order is
``landed_at, file_name, line_no``; it decides which copy of a repeated
transaction survives and breaks timestamp ties.

Scale notes
-----------
* Deduplication and every per-day figure are aggregates (``min``/``max`` over a
  struct that leads with the ordering columns), not windows, so Spark combines
  partial results map-side before the shuffle and a hot key or a large group of
  copies never lands in one task whole.
* Orderings that must number or compare neighbouring rows (positions, balance
  continuity) range-partition the rows by key and time, run a window per
  (range, key) and stitch ranges together through a small per-range summary,
  so a busy account, or a busy day, is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.functions.categories import CategoryRule, categorize
from moneyloom.functions.parsing import plain_decimal, statement_datetime
from moneyloom.sources.layers import materialize, materialize_ranges

ACCOUNT_KEYS = ("account_id", "currency")
SOURCE_ORDER = ("landed_at", "file_name", "line_no")
DEDUP_KEY = ("account_id", "currency", "datetime", "amount", "description")

# Raw statement columns the cleansing job needs.
REQUIRED_RAW_COLUMNS = ("transaction_datetime", "amount", "currency", "description", "running_balance")
# Cleansed columns the daily rollup needs.
REQUIRED_CLEANSED_COLUMNS = ("datetime", "amount", "running_balance", "transaction_type")

CLEANSED_COLUMNS = (
    "account_id", "currency", "datetime", "amount", "running_balance",
    "transaction_type", "description", "landed_at", "file_name", "line_no",
)

SPEND_TYPES = ("transfer_out", "card")
FEE_TYPES = ("fee",)
DEPOSIT_TYPES = ("transfer_in",)


def require_all_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Reject a table lacking any required column, naming every missing one."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def require_first_column(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Reject a table lacking a required column, naming the first one missing."""
    for c in required:
        if c not in df.columns:
            raise ValueError(f"{what} is missing required column: {c}")


def type_statement_lines(
    lines: DataFrame,
    rules: Sequence[CategoryRule] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Type raw statement lines: timestamp, money and transaction type.

    ``datetime`` fails the job on malformed non-blank text; money that is not a
    plain signed decimal becomes null.  ``carry`` names raw columns kept as-is.
    """
    require_all_columns(lines, REQUIRED_RAW_COLUMNS, "raw statement")
    return lines.select(
        "account_id",
        "currency",
        statement_datetime("transaction_datetime").alias("datetime"),
        plain_decimal("amount").alias("amount"),
        plain_decimal("running_balance").alias("running_balance"),
        categorize("description", rules).alias("transaction_type"),
        "description",
        "landed_at",
        "file_name",
        "line_no",
        *carry,
    )


def dedupe_transactions(typed: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Keep the first line in source order per (account, currency, datetime, amount, description).

    Nulls in the key compare equal.  The survivor is chosen by an aggregate
    over a struct led by the source order, which Spark pre-aggregates per
    partition before shuffling.  ``within`` names further columns that follow from
    the key: rows that already lie together by them and the account need no new
    shuffle, and come out sorted by these.  ``extra`` are aggregates over all
    lines of a transaction.
    """
    payload = ["running_balance", "transaction_type", *carry]
    first = F.min(F.struct(*[F.col(c) for c in (*SOURCE_ORDER, *payload)])).alias("first")
    added = typed.select(*extra).columns if extra else []
    rest = [c for c in DEDUP_KEY if c not in ACCOUNT_KEYS]
    return typed.groupBy(*ACCOUNT_KEYS, *within, *rest).agg(first, *extra).select(
        "account_id", "currency", "datetime", "amount",
        F.col("first.running_balance").alias("running_balance"),
        F.col("first.transaction_type").alias("transaction_type"),
        "description",
        *[F.col(f"first.{c}").alias(c) for c in SOURCE_ORDER],
        *[F.col(f"first.{c}").alias(c) for c in carry],
        *within, *added,
    )


def cleanse_statement(
    lines: DataFrame,
    rules: Sequence[CategoryRule] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Raw statement lines to typed, categorised, deduplicated transactions."""
    return dedupe_transactions(type_statement_lines(lines, rules, carry), carry)


def _bucket_sum(types: Sequence[str]) -> Column:
    """Signed decimal sum of amounts of the given types; an empty sum is 0."""
    return F.coalesce(F.sum(F.when(F.col("transaction_type").isin(*types), F.col("amount"))), F.lit(0).cast("decimal(18,4)"))


def daily_totals(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS, extra: Sequence[Column] = ()) -> DataFrame:
    """Exact per-day figures of a ledger, in decimal, one row per active day.

    Columns: keys, ``date``, ``opening`` (first row's balance minus its amount),
    ``closing`` (last row's balance), ``transaction_count``, signed sums
    ``deposits_sum``, ``spend_sum`` and ``fees_sum``, and ``lowest_balance``.
    Rows without a timestamp have no day and are left out.  ``extra`` are further
    aggregates over a day.  A ``date`` that the rows have already is taken as it is.
    """
    require_first_column(cleansed, REQUIRED_CLEANSED_COLUMNS, "cleansed statement")
    order = [F.col("datetime"), *[F.col(c) for c in SOURCE_ORDER]]
    dated = cleansed.where(F.col("datetime").isNotNull())
    if "date" not in dated.columns:
        dated = dated.withColumn("date", F.to_date("datetime"))
    added = dated.select(*extra).columns if extra else []
    return dated.groupBy(*keys, "date").agg(
        F.min(F.struct(*order, (F.col("running_balance") - F.col("amount")).alias("v"))).alias("first"),
        F.max(F.struct(*order, F.col("running_balance").alias("v"))).alias("last"),
        F.count(F.lit(1)).alias("transaction_count"),
        _bucket_sum(DEPOSIT_TYPES).alias("deposits_sum"),
        _bucket_sum(SPEND_TYPES).alias("spend_sum"),
        _bucket_sum(FEE_TYPES).alias("fees_sum"),
        F.min("running_balance").alias("lowest_balance"),
        *extra,
    ).select(
        *keys, "date",
        F.col("first.v").alias("opening"),
        F.col("last.v").alias("closing"),
        "transaction_count", "deposits_sum", "spend_sum", "fees_sum", "lowest_balance", *added,
    )


def _cents(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 2).cast("double")


def daily_balances_from_totals(totals: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    return totals.select(
        *keys, "date",
        _cents("opening").alias("opening_balance"),
        _cents("closing").alias("closing_balance"),
        _cents(F.col("closing") - F.col("opening")).alias("net_change"),
        "transaction_count",
        _cents("deposits_sum").alias("deposits"),
        _cents(F.abs("spend_sum")).alias("withdrawals"),
        _cents(F.abs("fees_sum")).alias("fees"),
    )


def daily_balances(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """One row per key and active day: opening, closing, net change, count and buckets.

    Withdrawals and fees are the absolute value of the day's signed sum, so a
    refund offsets spending; ``other`` rows count but fall in no bucket.
    """
    return daily_balances_from_totals(daily_totals(cleansed, keys), keys)


def monthly_summary(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """One row per key and month, rolled up from the exact daily figures."""
    totals = daily_totals(cleansed, keys).withColumn("month", F.date_format("date", "yyyy-MM"))
    monthly = totals.groupBy(*keys, "month").agg(
        F.min(F.struct("date", "opening")).getField("opening").alias("opening"),
        F.max(F.struct("date", "closing")).getField("closing").alias("closing"),
        F.sum("transaction_count").alias("transaction_count"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("deposits_sum").alias("deposits_sum"),
        F.sum("spend_sum").alias("spend_sum"),
        F.sum("fees_sum").alias("fees_sum"),
    )
    return monthly.select(
        *keys, "month",
        _cents("opening").alias("opening_balance"),
        _cents("closing").alias("closing_balance"),
        _cents(F.col("closing") - F.col("opening")).alias("net_change"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("active_days").cast("bigint").alias("active_days"),
        _cents("deposits_sum").alias("deposits"),
        _cents(F.abs("spend_sum")).alias("withdrawals"),
        _cents(F.abs("fees_sum")).alias("fees"),
    )


def rolling_spend(cleansed: DataFrame, days: int = 30, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Trailing ``days``-day spend, fees and row count at each active day.

    The window runs over the per-day totals (one row per active day), ranging
    over calendar days, so idle days count toward the span without rows.
    """
    totals = daily_totals(cleansed, keys).withColumn("day_no", F.unix_date("date"))
    w = Window.partitionBy(*keys).orderBy("day_no").rangeBetween(-(days - 1), 0)
    return totals.select(
        *keys, "date",
        _cents(F.abs(F.sum("spend_sum").over(w))).alias(f"spend_{days}d"),
        _cents(F.abs(F.sum("fees_sum").over(w))).alias(f"fees_{days}d"),
        F.sum("transaction_count").over(w).cast("bigint").alias(f"rows_{days}d"),
    )


def _range_segments(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows stored in contiguous ranges of keys and then ``order``; ``_seg`` numbers the ranges."""
    return materialize_ranges(df, [*[F.asc(k) for k in keys], *order], "_seg", "ledger-ranges")


def chronological_positions(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Number each key's rows from 1 by datetime (nulls last), then source order.

    Rows are stored in sorted ranges, so even a key or a day holding a large share
    of the data is numbered by many tasks.
    """
    return _positions(cleansed.repartitionByRange(*_time_order(keys)), keys)


def chronological_ledger(typed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Typed lines to deduplicated transactions with their ``position``; see :func:`chronological_positions`.

    Lines of one transaction share its time, so the ranges of the time order also
    bring repeats together, and the lines are shuffled once for both.
    """
    ranged = typed.repartitionByRange(*[F.asc(k) for k in keys], F.asc_nulls_last("datetime"))
    return _positions(dedupe_transactions(ranged), keys)


def _time_order(keys: Sequence[str]) -> list[Column]:
    return [*[F.asc(k) for k in keys], F.asc_nulls_last("datetime"), *[F.asc(c) for c in SOURCE_ORDER]]


def _positions(ranged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number rows that lie in ranges of keys and time.

    Ids ascend by one within a range and key.  What they start from, and the rows
    of the key's earlier ranges, come from a small table with a row for each.
    """
    ordered = ranged.sortWithinPartitions(*_time_order(keys))
    stored = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), "ledger-ranges")
    seg = stored.withColumn("_seg", F.shiftright("_id", 33))
    per_seg = seg.groupBy("_seg", *keys).agg(F.min("_id").alias("_least"), F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_least")
    shifts = materialize(per_seg.select("_seg", *keys, shift.alias("_shift")), "ledger-range-shifts")
    return seg.join(shifts, ["_seg", *keys]).withColumn("position", F.col("_id") + F.col("_shift")).drop("_seg", "_id", "_shift")


def balance_gaps(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Rows whose running balance is not the previous balance plus their amount, with the ``previous`` balance and time.

    A row's predecessor is the previous dated row of its key in time order.
    Within a range of the globally ordered rows it comes from a window; the
    first row of a (range, key) takes the last one of the key's previous
    range from a small per-range summary.
    """
    order = [F.asc(c) for c in ("datetime", *SOURCE_ORDER)]
    dated = cleansed.where(F.col("datetime").isNotNull())
    seg = _range_segments(dated, keys, order)
    seg_w = Window.partitionBy("_seg", *keys).orderBy(*order)
    row = F.struct(F.col("running_balance").alias("balance"), "datetime")
    with_prev = seg.select(
        "_seg", *keys, "datetime", *SOURCE_ORDER, "amount", "running_balance",
        F.lag(row).over(seg_w).alias("_prev_in_seg"),
        (F.row_number().over(seg_w) == 1).alias("_first_of_seg"),
    )
    seg_last = with_prev.groupBy("_seg", *keys).agg(F.max(F.struct("datetime", *SOURCE_ORDER, row.alias("v"))).getField("v").alias("_last"))
    prev_seg = seg_last.select(
        "_seg", *keys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_seg")).alias("_prev_seg_last"),
    )
    previous = F.when(F.col("_first_of_seg"), F.col("_prev_seg_last")).otherwise(F.col("_prev_in_seg"))
    rows = with_prev.join(prev_seg, ["_seg", *keys]).withColumn("previous", previous)
    return rows.where(F.col("running_balance") != F.col("previous.balance") + F.col("amount")).select(
        *keys, "datetime", "file_name", "line_no", "amount", "running_balance", "previous")


def balance_continuity_breaks(cleansed: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Rows whose running balance is not the previous balance plus their amount, and by how much."""
    before = F.col("previous.balance")
    return balance_gaps(cleansed, keys).select(
        *keys, "datetime", "file_name", "line_no", before.cast("decimal(18,4)").alias("previous_balance"), "amount", "running_balance",
        (F.col("running_balance") - (before + F.col("amount"))).cast("decimal(18,4)").alias("difference"),
    )
