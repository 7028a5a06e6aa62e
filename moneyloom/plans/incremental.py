"""Incremental upkeep of the cleansed ledger and the daily balance table.

Statement files arrive over time.  Each batch of whole files adds to a store
instead of recomputing it (see ``moneyloom.sources.commits``):

* A batch's typed lines are written as they come, as new files by transaction
  month.  Reading keeps, per transaction, the line first in source order, so
  merging a line twice changes nothing and the result never depends on how files
  were split into batches.
* The (account, currency, date) days that a batch touches are recomputed from
  all lines seen so far and written as new revisions; readers take each day's
  latest one.  Other days are neither read nor written.
* One snapshot per batch publishes all of it, with the files the batch consumed.
  A restart skips consumed files; a batch cut short is simply merged again.
* Batches that pile up are merged into larger ones; ``compact`` merges all.

The same ``merge_batch`` runs inside Structured Streaming's ``foreachBatch``
(see ``moneyloom.streaming``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.operators import ledger
from moneyloom.sources import layers as L
from moneyloom.sources.commits import CommitLog, Part, latest_rows
from moneyloom.sources.tables import STATEMENT_LINES, read_table

KEYS = list(ledger.ACCOUNT_KEYS)
CLEANSED_SCHEMA = (
    "account_id bigint, currency string, datetime timestamp_ntz, amount decimal(18,4), "
    "running_balance decimal(18,4), transaction_type string, description string, "
    "landed_at timestamp_ntz, file_name string, line_no bigint, month string"
)
DAILY_SCHEMA = (
    "account_id bigint, currency string, date date, opening_balance double, closing_balance double, "
    "net_change double, transaction_count bigint, deposits double, withdrawals double, fees double, "
    "lowest_balance double, revision bigint"
)
DAILY_COLUMNS = (
    "account_id", "currency", "date", "opening_balance", "closing_balance", "net_change",
    "transaction_count", "deposits", "withdrawals", "fees",
)


def _first_lines(lines: DataFrame) -> DataFrame:
    once = ledger.dedupe_transactions(lines.drop("month")).select(*ledger.CLEANSED_COLUMNS)
    return once.withColumn("month", F.date_format("datetime", "yyyy-MM"))


TABLES = {
    "cleansed": Part(CLEANSED_SCHEMA, ("month",), _first_lines),
    "daily": Part(DAILY_SCHEMA, reduced=lambda days: latest_rows(days, [*KEYS, "date"])),
    "files": Part("file_name string", reduced=lambda files: files.distinct()),
}


@dataclass(frozen=True)
class LedgerStore:
    """Folder of one incrementally maintained ledger."""

    root: str
    fan_in: int = 16

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.root, self.fan_in)


def _lines(spark: SparkSession, store: LedgerStore) -> DataFrame:
    return store.log.read(spark, "cleansed", CLEANSED_SCHEMA)


def merge_batch(
    spark: SparkSession, store: LedgerStore, lines: DataFrame, batch_id: int, refresh_daily: bool = True, writer: str = "batches",
) -> None:
    """Merge one batch of raw statement lines and publish it together with its revised days.

    Batches are told apart by ``writer`` and number: what one backfill or stream
    brought stays when another starts counting anew.
    """
    log = store.log
    revision = log.next_revision(spark)
    # Whoever reads lines drops repeats over all batches, so doing it here as well would only shuffle the batch once more.
    typed = ledger.type_statement_lines(lines).select(*ledger.CLEANSED_COLUMNS)
    parts = {
        "cleansed": log.write_part(typed.withColumn("month", F.date_format("datetime", "yyyy-MM")), "cleansed", "month"),
        "files": log.write_part(lines.select("file_name").distinct(), "files"),
    }
    if refresh_daily:
        fresh = spark.read.schema(CLEANSED_SCHEMA).parquet(parts["cleansed"])
        parts["daily"] = log.write_part(_revised_days(fresh, _lines(spark, store), revision), "daily")
    log.commit(spark, revision, (writer, batch_id), parts)
    log.merge(spark, TABLES)


def _revised_days(fresh: DataFrame, earlier: DataFrame, revision: int) -> DataFrame:
    """Balances of the days that ``fresh`` lines touch, from these and all earlier lines."""
    dated = fresh.where(F.col("datetime").isNotNull())
    # Stored, this list is mostly small enough for Spark to filter earlier lines without shuffling them.
    touched = L.materialize(dated.select(*KEYS, "month").distinct(), "touched-months")
    # The touched months name the folders to read; there are no more of them than calendar months.
    months = [r.month for r in touched.select("month").distinct().collect()]
    seen = earlier.where(F.col("month").isin(months)).join(touched, [*KEYS, "month"], "left_semi").select(*fresh.columns)
    rows = dated.withColumn("_fresh", F.lit(True)).unionByName(seen.withColumn("_fresh", F.lit(False))).drop("month")
    # Brought together by day once, lines are deduplicated and added up where they lie.
    rows = rows.withColumn("date", F.to_date("datetime")).repartition(*KEYS, "date")
    any_fresh = F.max("_fresh").alias("_fresh")
    once = ledger.dedupe_transactions(rows, within=["date"], extra=[any_fresh])
    totals = ledger.daily_totals(once, extra=[any_fresh]).where("_fresh")
    balances = ledger.daily_balances_from_totals(totals.withColumnRenamed("lowest_balance", "_lowest"), [*KEYS, "_lowest"])
    return balances.select(*DAILY_COLUMNS, F.col("_lowest").cast("double").alias("lowest_balance"), F.lit(revision).cast("bigint").alias("revision"))


def compact(spark: SparkSession, store: LedgerStore) -> None:
    """Merge the live parts of the store into one.  Of a batch committed once more after that, reading drops the repeated lines."""
    store.log.merge(spark, TABLES, everything=True)


def consumed_files(spark: SparkSession, store: LedgerStore) -> DataFrame:
    """Names of the files that committed batches have merged."""
    return store.log.read(spark, "files", "file_name string")


def run_incremental(spark: SparkSession, lines: DataFrame, store: LedgerStore, unit: str = "month",
                    refresh_daily: bool = True) -> int:
    """Merge every unconsumed file, one landing window at a time; returns batches run.

    A file belongs to the window (``unit``) of its first landing.  The new lines
    are written once by window, so each batch reads its own files only.
    """
    lines = lines.select(*dict.fromkeys([*KEYS, *ledger.REQUIRED_RAW_COLUMNS, *ledger.SOURCE_ORDER]))
    start = F.date_trunc(unit, "landed_at")
    window = F.date_format(start, "yyyyMMddHHmmss")
    fresh = lines.where("file_name IS NOT NULL").join(consumed_files(spark, store), ["file_name"], "left_anti")
    # Most files land within one window, which each of their lines tells; only the others are looked up.
    # Times, unlike their texts, are compared without sorting the lines.
    spans = fresh.groupBy("file_name").agg(F.min(start).alias("_first"), F.max(start).alias("_last"), F.count(start).alias("_told"), F.count("*").alias("_n"))
    first = F.date_format("_first", "yyyyMMddHHmmss").alias("_first")
    spread = L.materialize(spans.where("_first < _last OR _told < _n").select("file_name", first), "spread-files")
    placed = fresh.join(spread, ["file_name"], "left").select(*lines.columns, F.coalesce("_first", window).alias("_window"))
    landed = store.log.write_part(placed, "landing", "_window")
    table = spark.read.schema(lines.withColumn("_window", F.lit("")).schema).parquet(landed)
    windows = [r[0] for r in table.select("_window").distinct().orderBy("_window").collect()]
    run = f"run-{uuid.uuid4().hex}"
    for n, name in enumerate(windows):
        merge_batch(spark, store, table.where(F.col("_window") == name).drop("_window"), n, refresh_daily, run)
    return len(windows)


def read_cleansed(spark: SparkSession, store: LedgerStore) -> DataFrame:
    return ledger.dedupe_transactions(_lines(spark, store).drop("month")).select(*ledger.CLEANSED_COLUMNS)


def _daily(spark: SparkSession, store: LedgerStore, figures: Sequence[str]) -> DataFrame:
    """Each day's latest figures; only those asked for are shuffled."""
    days = store.log.read(spark, "daily", DAILY_SCHEMA).select(*KEYS, "date", *figures, "revision")
    return latest_rows(days, [*KEYS, "date"]).select(*KEYS, "date", *figures)


def read_daily(spark: SparkSession, store: LedgerStore) -> DataFrame:
    return _daily(spark, store, [c for c in DAILY_COLUMNS if c not in (*KEYS, "date")])


def read_closes(spark: SparkSession, store: LedgerStore, accounts: DataFrame) -> DataFrame:
    """Closing balances of the days of some accounts, in every ``revision``."""
    days = store.log.read(spark, "daily", DAILY_SCHEMA).select(*KEYS, "date", "closing_balance", "revision")
    return days.join(accounts, KEYS, "left_semi")


def read_negative_days(spark: SparkSession, store: LedgerStore) -> DataFrame:
    """Standing overdraft alerts: days that currently close below zero."""
    return _daily(spark, store, ["closing_balance", "lowest_balance", "transaction_count"]).where(F.col("closing_balance") < 0)


def statement_incremental_merge(spark: SparkSession, data_dir: str, unit: str = "quarter") -> DataFrame:
    """Cleansed table built by merging statement files batch by batch in landing order.

    Each batch holds the files whose first line landed in one ``unit`` window.
    """
    store = LedgerStore(L.fresh_run_dir(spark, "ledger-merge"))
    run_incremental(spark, read_table(spark, data_dir, STATEMENT_LINES), store, unit=unit, refresh_daily=False)
    return read_cleansed(spark, store)


def daily_balances_incremental_refresh(spark: SparkSession, data_dir: str, unit: str = "quarter") -> DataFrame:
    """Daily balance table kept current batch by batch, recomputing only touched days."""
    store = LedgerStore(L.fresh_run_dir(spark, "ledger-refresh"))
    run_incremental(spark, read_table(spark, data_dir, STATEMENT_LINES), store, unit=unit)
    return read_daily(spark, store)
