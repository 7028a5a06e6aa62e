"""Watch accounts while statements stream in: those that fall silent, and those that stay overdrawn.

An alert is due a fixed time after the day it starts from, whether or not the
account gets new lines.  So each batch works out, for the accounts it touches,
every alert that their days could lead to, and stores it with the day it is due.
Time is the latest day seen on any account: as it moves on, stored alerts fall
due by themselves.  A late line makes its account's alerts be worked out anew,
which withdraws those that it disproves.

What changed is stored as notices in the same commit, so each alert is raised
once, also when a restart runs the last batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneyloom.plans.incremental import KEYS, LedgerStore, merge_batch, read_closes
from moneyloom.sources import layers as L
from moneyloom.sources.commits import CommitLog, Part, latest_rows
from moneyloom.streaming.ledger import stream_name

#: Days without a line, or below zero, after which an alert is due.
PATIENCE = 30
ALERT = "account_id bigint, currency string, kind string, since date, alert_date date, ended_on date"
ALERT_COLUMNS = [c.split()[0] for c in ALERT.split(", ")]
ALERTS = f"{ALERT}, revision bigint"
ACCOUNTS = "account_id bigint, currency string, latest date, revision bigint"
NOTICES = f"{ALERT}, notice string, today date, revision bigint"


def possible_alerts(daily: DataFrame, days: int = PATIENCE) -> DataFrame:
    """Every alert that the given days lead to once its ``alert_date`` has come.

    'silent' starts from a day with no other in the ``days`` after it and ends
    with the next one.  'overdrawn' starts when the close falls below zero and
    ends with the first close at or above it; days without a close are skipped.
    """
    account = Window.partitionBy(*KEYS)
    below = F.col("closing_balance") < 0
    before = F.last(below, ignorenulls=True).over(account.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    # From the last day backwards, so that each day adds to a running minimum.
    later = account.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    recovered = F.min(F.when(~below, F.col("date"))).over(later)
    # Both kinds come from one pass, which brings the days of an account together once.
    told = daily.select(*KEYS, "date", (below & ~F.coalesce(before, F.lit(False))).alias("_falls"),
                        F.lead("date").over(account.orderBy("date")).alias("_next"), recovered.alias("_recovered"))
    silent = F.struct(F.lit("silent").alias("kind"), F.col("_next").alias("ended_on"))
    overdrawn = F.struct(F.lit("overdrawn").alias("kind"), F.col("_recovered").alias("ended_on"))
    kinds = F.when(F.col("_falls"), F.array(silent, overdrawn)).otherwise(F.array(silent))
    found = told.select(*KEYS, F.col("date").alias("since"), F.date_add("date", days).alias("alert_date"), F.inline(kinds))
    return found.where("ended_on IS NULL OR ended_on > alert_date").select(*ALERT_COLUMNS)


def _of_last_revision(rows: DataFrame) -> DataFrame:
    return rows.join(rows.groupBy(*KEYS).agg(F.max("revision").alias("revision")), [*KEYS, "revision"], "left_semi")


TABLES = {
    "accounts": Part(ACCOUNTS, reduced=lambda rows: latest_rows(rows, KEYS)),
    "alerts": Part(ALERTS, reduced=_of_last_revision),
    "notices": Part(NOTICES),
}


def _watch_log(store: LedgerStore) -> CommitLog:
    return CommitLog(f"{store.root.rstrip('/')}/watch", store.fan_in)


def _due(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts of each account's last revision that are due on the latest day of all accounts."""
    last = latest_rows(accounts, KEYS)
    today = last.agg(F.max("latest").alias("today"))
    current = alerts.join(last.select(*KEYS, "revision"), [*KEYS, "revision"], "left_semi")
    return current.crossJoin(F.broadcast(today)).where("alert_date <= today").select(*ALERT_COLUMNS, "today")


def watch_batch(spark: SparkSession, store: LedgerStore, lines: DataFrame, batch: tuple[str, int], days: int = PATIENCE) -> None:
    """Work out the alerts of the accounts in a batch that ``store`` has merged, and note what changed for all accounts."""
    log = _watch_log(store)
    revision = log.next_revision(spark)
    stamp = F.lit(revision).cast("bigint").alias("revision")
    closes = read_closes(spark, store, L.materialize(lines.select(*KEYS).distinct(), "watched-accounts"))
    parts = {
        "accounts": log.write_part(closes.groupBy(*KEYS).agg(F.max("date").alias("latest")).select("*", stamp), "accounts"),
        "alerts": log.write_part(possible_alerts(latest_rows(closes.repartition(*KEYS), [*KEYS, "date"]), days).select("*", stamp), "alerts"),
    }
    old = [log.read(spark, name, schema, without=batch) for name, schema in (("accounts", ACCOUNTS), ("alerts", ALERTS))]
    new = [table.unionByName(spark.read.schema(table.schema).parquet(parts[name])) for name, table in zip(("accounts", "alerts"), old, strict=True)]
    key = [*KEYS, "kind", "since"]
    before, now = _due(*old), _due(*new)
    raised = now.join(before, key, "left_anti").select(*ALERT_COLUMNS, F.lit("raised").alias("notice"), "today", stamp)
    withdrawn = before.join(now, key, "left_anti").select(*ALERT_COLUMNS, F.lit("withdrawn").alias("notice"), "today", stamp)
    parts["notices"] = log.write_part(raised.union(withdrawn), "notices")
    log.commit(spark, revision, batch, parts)
    log.merge(spark, TABLES)


def start_account_watch(lines: DataFrame, store: LedgerStore, checkpoint: str, available_now: bool = True, days: int = PATIENCE) -> StreamingQuery:
    """Merge streaming statement lines into ``store`` and keep its alerts current."""
    def process(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        writer = stream_name(spark, checkpoint)
        merge_batch(spark, store, rows, batch_id, writer=writer)
        watch_batch(spark, store, rows, (writer, batch_id), days)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_alerts(spark: SparkSession, store: LedgerStore) -> DataFrame:
    """Alerts that are due and not disproved, ended ones included."""
    log = _watch_log(store)
    return _due(log.read(spark, "accounts", ACCOUNTS), log.read(spark, "alerts", ALERTS)).drop("today")


def read_notices(spark: SparkSession, store: LedgerStore) -> DataFrame:
    """What was raised and withdrawn, in order of ``revision``."""
    return _watch_log(store).read(spark, "notices", NOTICES)
