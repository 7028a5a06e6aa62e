"""Structured Streaming jobs over landing statement lines and worksheet landings.

Each micro-batch is merged into stored tables by ``foreachBatch``.  Progress
(which input files were consumed) lives in the stream's checkpoint; the merges
themselves are idempotent, so when a restart replays the last micro-batch the
tables end up exactly as if it had run once.  No watermark is used on purpose:
a line landing months after its transaction still revises its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneyloom.operators import pensions as P
from moneyloom.operators import timeseries as T
from moneyloom.plans.incremental import LedgerStore, merge_batch
from moneyloom.sources import layers as L
from moneyloom.sources.commits import CommitLog, Part

LANDING_SCHEMA = (
    "sheet string, holder_id bigint, sheet_version string, row_no bigint, entry_time string, platform string, "
    "entry_value string, token_amount string, notes string, revision bigint"
)
FIGURES_SCHEMA = (
    "holder_id bigint, platform string, timestamp timestamp_ntz, pension_value double, cash_invested double, "
    "gain_loss_absolute double, gain_loss_percentage double, value_label string, cash_label string, "
    "gain_label string, percentage_label string, revision bigint"
)
TABLES = {"landings": Part(LANDING_SCHEMA), "figures": Part(FIGURES_SCHEMA)}


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint through all restarts; a new checkpoint has another."""
    return spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first().value


def start_statement_stream(
    lines: DataFrame,
    store: LedgerStore,
    checkpoint: str,
    refresh_daily: bool = True,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Cleanse streaming statement lines into ``store`` (and refresh its daily table)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, store, batch, batch_id, refresh_daily, stream_name(batch.sparkSession, checkpoint))

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --------------------------------------------------------------------------
# Pension worksheets


def merge_landings(spark: SparkSession, root: str, landings: DataFrame, tracked: Sequence[str], batch_id: int, writer: str = "landings") -> None:
    """Add one batch of worksheet landing rows and recompute the figures of the holders in it.

    Of each holder's worksheet the newest landing counts, whatever order the
    landings arrive in and however many batches one is split over.  The batch's
    rows and the figures are published together; a batch merged again replaces
    what it brought the first time.
    """
    log = CommitLog(root)
    revision = log.next_revision(spark)
    landed = landings.select(*P.LANDING_COLUMNS, F.lit(revision).cast("bigint").alias("revision"))
    parts = {"landings": log.write_part(landed, "landings")}
    fresh = spark.read.schema(LANDING_SCHEMA).parquet(parts["landings"])
    earlier = log.read(spark, "landings", LANDING_SCHEMA, without=(writer, batch_id))
    rows = fresh.unionByName(earlier.join(fresh.select("holder_id").distinct(), ["holder_id"], "left_semi"))
    newest = rows.groupBy("sheet", "holder_id").agg(F.max("sheet_version").alias("sheet_version"))
    current = L.materialize(rows.join(newest, ["sheet", "holder_id", "sheet_version"], "left_semi"), "pension-sheets")
    figures = P.latest_figures(P.performance_series(P.cleanse_worksheets(current.select(*P.LANDING_COLUMNS), tracked)))
    parts["figures"] = log.write_part(figures.withColumn("revision", F.lit(revision).cast("bigint")), "figures")
    log.commit(spark, revision, (writer, batch_id), parts)
    log.merge(spark, TABLES)


def start_pension_stream(
    snapshots: DataFrame,
    cashflows: DataFrame,
    root: str,
    checkpoint: str,
    tracked: Sequence[str],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep pension headline figures current as worksheet landings stream in."""
    token = F.lit(None).cast("string")
    both = snapshots.select(F.lit(T.SNAPSHOTS).alias("sheet"), *[c for c in P.LANDING_COLUMNS if c != "sheet"]).unionByName(
        cashflows.select(F.lit(T.CASHFLOWS).alias("sheet"), *[token.alias(c) if c == "token_amount" else F.col(c)
                                                             for c in P.LANDING_COLUMNS if c != "sheet"])
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_landings(batch.sparkSession, root, batch, tracked, batch_id, stream_name(batch.sparkSession, checkpoint))

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_pension_figures(spark: SparkSession, root: str) -> DataFrame:
    """Figures of each holder as of the last batch that held the holder's rows; none where no platform qualifies any more."""
    log = CommitLog(root)
    last = log.read(spark, "landings", LANDING_SCHEMA).groupBy("holder_id").agg(F.max("revision").alias("revision"))
    return log.read(spark, "figures", FIGURES_SCHEMA).join(last, ["holder_id", "revision"], "left_semi").drop("revision")
