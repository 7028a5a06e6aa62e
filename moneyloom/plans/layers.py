"""Storage jobs: version resolution, round trips, per-platform outputs and whole pipelines.

Jobs that write take a layer root folder.  The registered queries write under
the session's shared work folder (``spark.checkpoint.dir``), each into a fresh
run folder, and return what they read back.

Versions follow ``sources.layers``: a complete new directory per run, visible
only once its commit marker exists, never overwritten.  Row counts per stage
come from ``DataFrame.observe`` on the write itself, so reporting costs no
extra pass over the data.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moneyloom.functions.categories import TRANSACTION_TYPES
from moneyloom.operators import ledger
from moneyloom.operators import pensions as P
from moneyloom.plans.bank import EXPORT_SCHEMA, write_chronological_export
from moneyloom.sources import csv as csv_io
from moneyloom.sources import layers as L
from moneyloom.sources.tables import (
    BALANCE_SHEET_ROWS, CASHFLOW_ROWS, LAYER_OBJECTS, STATEMENT_LINES, TRACKED_PLATFORMS, read_table,
)

LOG = logging.getLogger(__name__)

BANK_DOMAIN = "bank-statements"
PENSION_OUTPUT_SCHEMA = (
    "holder_id bigint, platform string, timestamp timestamp_ntz, cash_invested double, pension_value double, "
    "imputed_pension_value double, gain_loss_absolute double, gain_loss_percentage double, "
    "imputed_gain_loss_absolute double, imputed_gain_loss_percentage double, platform_slug string"
)
PENSION_DOMAIN = "pensions"
DEFAULT_ENVIRONMENT = "develop"


# --------------------------------------------------------------------------
# Version resolution over an object listing


def latest_version_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest committed version of every stored dataset in an object listing."""
    return resolve_latest_versions(read_table(spark, data_dir, LAYER_OBJECTS))


def resolve_latest_versions(objects: DataFrame) -> DataFrame:
    group = ["environment", "domain", "layer", "dataset"]
    candidates = objects.where(
        F.col("committed") & F.col("dataset").isNotNull() & F.col("version_stamp").isNotNull()
    )
    best = candidates.groupBy(*group).agg(
        F.max(F.struct("version_stamp", "object_key")).alias("_best"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*group, F.col("_best.version_stamp").alias("latest_version"), F.col("_best.object_key").alias("object_key"), "versions")
    pending = objects.where(~F.col("committed") & F.col("version_stamp").isNotNull()).select(*group, F.col("version_stamp").alias("_stamp"))
    newer = best.select(*group, "latest_version").join(pending, group).where(F.col("_stamp") > F.col("latest_version"))
    pending_counts = newer.groupBy(*group).agg(F.count(F.lit(1)).alias("pending_newer"))
    return best.join(pending_counts, group, "left").select(
        *group, "latest_version", "object_key", "versions",
        F.coalesce("pending_newer", F.lit(0)).cast("bigint").alias("pending_newer"),
    )


LATEST_VERSION_SQL = """
WITH c AS (SELECT * FROM layer_objects WHERE committed AND dataset IS NOT NULL AND version_stamp IS NOT NULL),
b AS (SELECT environment, domain, layer, dataset, max(version_stamp) AS latest_version,
        max(object_key) FILTER (WHERE version_stamp = (SELECT max(version_stamp) FROM c c2
          WHERE c2.environment = c.environment AND c2.domain = c.domain AND c2.layer = c.layer AND c2.dataset = c.dataset)) AS object_key,
        count(*) AS versions
      FROM c GROUP BY environment, domain, layer, dataset)
SELECT b.*, (SELECT count(*) FROM layer_objects u WHERE NOT u.committed AND u.environment = b.environment
    AND u.domain = b.domain AND u.layer = b.layer AND u.dataset = b.dataset AND u.version_stamp > b.latest_version) AS pending_newer
FROM b"""


# --------------------------------------------------------------------------
# Round trips


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every statement line as header CSV into a fresh folder and scan it back."""
    lines = read_table(spark, data_dir, STATEMENT_LINES)
    target = L.fresh_run_dir(spark, "csv-round-trip")
    csv_io.write_csv(lines, target)
    return csv_io.read_csv(spark, target, lines.schema)


def _string_columns_sql(table_columns: list[tuple[str, str]]) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in csv_io.MISSING_TOKENS)
    return ", ".join(
        f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" if t == "string" else c
        for c, t in table_columns
    )


_STATEMENT_LINE_COLUMNS = [
    ("account_id", "bigint"), ("file_name", "string"), ("line_no", "bigint"), ("landed_at", "timestamp"),
    ("transaction_id", "string"), ("transaction_date", "string"), ("transaction_datetime", "string"),
    ("amount", "string"), ("currency", "string"), ("description", "string"), ("payment_reference", "string"),
    ("running_balance", "string"), ("exchange_rate", "string"), ("payer_name", "string"), ("payee_name", "string"),
    ("merchant", "string"), ("card_last_four_digits", "string"), ("total_fees", "string"), ("category", "string"),
    ("note", "string"),
]

CSV_ROUND_TRIP_SQL = f"SELECT {_string_columns_sql(_STATEMENT_LINE_COLUMNS)} FROM statement_lines"


def _layer_root(spark: SparkSession, data_dir: str) -> str:
    # One stable layer root per input folder, so versions of earlier runs accumulate beside new ones.
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return f"{L.shared_work_dir(spark).rstrip('/')}/moneyloom/layers/{tag}"


def cleansed_layer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleansed transactions as a new version and reload the newest committed one."""
    cleansed = ledger.cleanse_statement(read_table(spark, data_dir, STATEMENT_LINES))
    dataset = L.dataset_path(_layer_root(spark, data_dir), DEFAULT_ENVIRONMENT, BANK_DOMAIN, "cleansed", "transactions")
    L.write_version(cleansed, dataset, L.new_stamp())
    return L.read_latest(spark, dataset, schema=cleansed.schema)


# --------------------------------------------------------------------------
# Whole pipelines


@dataclass
class StageReport:
    stage: str
    rows_in: int
    rows_out: int
    extra: dict = field(default_factory=dict)


def _observed_write(df: DataFrame, name: str, dataset_dir: str, stamp: str, extra_metrics=(), **kw) -> dict:
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows_out"), *extra_metrics)
    L.write_version(observed, dataset_dir, stamp, **kw)
    return obs.get


def cleanse_to_layer(spark: SparkSession, lines: DataFrame, layer_root: str, stamp: str | None = None,
                     environment: str = DEFAULT_ENVIRONMENT) -> tuple[str, StageReport]:
    """Raw statement lines to a new cleansed version; returns the dataset folder and its report.

    Raw columns are checked before anything is written.  The report carries
    rows read and written, null counts of datetime, amount and balance, and
    rows per transaction type, all observed during the write itself.
    """
    ledger.require_all_columns(lines, ledger.REQUIRED_RAW_COLUMNS, "raw statement")
    cleansed_dir = L.dataset_path(layer_root, environment, BANK_DOMAIN, "cleansed", "transactions")
    rows_in = Observation("raw_lines")
    cleansed = ledger.cleanse_statement(lines.observe(rows_in, F.count(F.lit(1)).alias("rows_in")))
    quality = [
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("running_balance").isNull()).alias("null_running_balance"),
        *[F.count_if(F.col("transaction_type") == t).alias(f"type_{t}") for t in TRANSACTION_TYPES],
    ]
    metrics = _observed_write(cleansed, "cleansed", cleansed_dir, stamp or L.new_stamp(), quality)
    report = StageReport("statement_cleanse", rows_in.get["rows_in"], metrics["rows_out"],
                         {k: v for k, v in metrics.items() if k != "rows_out"})
    return cleansed_dir, report


def daily_to_layer(spark: SparkSession, layer_root: str, stamp: str | None = None,
                   environment: str = DEFAULT_ENVIRONMENT) -> tuple[str, StageReport]:
    """Newest committed cleansed version to a new staging version of daily balances.

    The report carries days written and days closing below zero; the verdict is
    reported, not enforced.
    """
    cleansed_dir = L.dataset_path(layer_root, environment, BANK_DOMAIN, "cleansed", "transactions")
    staging_dir = L.dataset_path(layer_root, environment, BANK_DOMAIN, "staging", "daily_balances")
    cleansed = L.read_latest(spark, cleansed_dir)
    ledger.require_first_column(cleansed, ledger.REQUIRED_CLEANSED_COLUMNS, "cleansed statement")
    daily_in = Observation("cleansed_in")
    daily = ledger.daily_balances(cleansed.observe(daily_in, F.count(F.lit(1)).alias("rows_in")))
    checks = [F.count_if(F.col("closing_balance") < 0).alias("negative_days")]
    metrics = _observed_write(daily, "daily", staging_dir, stamp or L.new_stamp(), checks)
    report = StageReport("daily_balances", daily_in.get["rows_in"], metrics["rows_out"],
                         {"negative_days": metrics["negative_days"], "is_empty": metrics["rows_out"] == 0})
    return staging_dir, report


def run_bank_job(spark: SparkSession, lines: DataFrame, layer_root: str, stamp: str | None = None,
                 environment: str = DEFAULT_ENVIRONMENT) -> tuple[DataFrame, list[StageReport]]:
    """Raw statement lines to a cleansed version, then daily balances to a staging version.

    Both versions share one run stamp; each becomes visible only once complete,
    so a stopped run leaves nothing readers would pick, and a rerun writes a
    fresh, identical version.
    """
    stamp = stamp or L.new_stamp()
    _, cleanse_report = cleanse_to_layer(spark, lines, layer_root, stamp, environment)
    staging_dir, daily_report = daily_to_layer(spark, layer_root, stamp, environment)
    return L.read_latest(spark, staging_dir), [cleanse_report, daily_report]


def _pension_dir(layer_root: str, environment: str, layer: str, dataset: str) -> str:
    return L.dataset_path(layer_root, environment, PENSION_DOMAIN, layer, dataset)


def _per_sheet() -> list:
    return [F.count_if(F.col("sheet") == s).alias(f"rows_{s}") for s in ("snapshots", "cashflows")]


def land_worksheets(spark: SparkSession, snapshots: DataFrame, cashflows: DataFrame, layer_root: str, stamp: str,
                    environment: str = DEFAULT_ENVIRONMENT) -> tuple[str, dict]:
    """Newest landing of both worksheets to one raw version; returns its dataset folder and row counts."""
    for name, df in ((BALANCE_SHEET_ROWS, snapshots), (CASHFLOW_ROWS, cashflows)):
        ledger.require_all_columns(df, P.REQUIRED_WORKSHEET_COLUMNS, f"raw worksheet {name}")
        if df.isEmpty():
            raise ValueError(f"worksheet {name} has no landing")
    raw_dir = _pension_dir(layer_root, environment, "raw", "worksheets")
    return raw_dir, _observed_write(P.current_landings(snapshots, cashflows), "raw", raw_dir, stamp, _per_sheet())


def worksheets_to_layer(spark: SparkSession, tracked: tuple[str, ...], layer_root: str, stamp: str,
                        environment: str = DEFAULT_ENVIRONMENT) -> tuple[str, dict]:
    """Newest raw version of the worksheets to a cleansed version; returns its dataset folder and row counts."""
    landed = L.read_latest(spark, _pension_dir(layer_root, environment, "raw", "worksheets"))
    cleansed_dir = _pension_dir(layer_root, environment, "cleansed", "worksheets")
    return cleansed_dir, _observed_write(P.cleanse_worksheets(landed, tracked), "cleansed", cleansed_dir, stamp, _per_sheet())


def performance_to_layer(spark: SparkSession, layer_root: str, stamp: str,
                         environment: str = DEFAULT_ENVIRONMENT) -> tuple[str, int]:
    """Newest cleansed worksheets to one staging output per platform slug; returns its folder and the new rows.

    Nothing is written when no key qualifies; the previous version then stays
    the newest.  Keys that no longer qualify keep their last written series.
    """
    staging_dir = _pension_dir(layer_root, environment, "staging", "performance")
    cleansed = L.read_latest(spark, _pension_dir(layer_root, environment, "cleansed", "worksheets"))
    perf = L.materialize(P.performance_series(cleansed), "performance")
    rows = perf.count()
    if rows:
        out = perf
        if L.committed_versions(spark, staging_dir):
            previous = L.read_latest(spark, staging_dir).drop("platform_slug")
            older = previous.join(perf.select(*P.PENSION_KEYS).distinct(), list(P.PENSION_KEYS), "left_anti")
            out = perf.unionByName(older.select(*perf.columns))
        L.write_by_platform_slug(out, staging_dir, stamp)
    return staging_dir, rows


def run_pension_job(spark: SparkSession, snapshots: DataFrame, cashflows: DataFrame, tracked: tuple[str, ...],
                    layer_root: str, stamp: str | None = None,
                    environment: str = DEFAULT_ENVIRONMENT) -> tuple[DataFrame | None, list[StageReport]]:
    """Newest landings to raw and cleansed versions, then one staging output per platform slug."""
    stamp = stamp or L.new_stamp()
    _, raw = land_worksheets(spark, snapshots, cashflows, layer_root, stamp, environment)
    _, cleansed = worksheets_to_layer(spark, tracked, layer_root, stamp, environment)
    staging_dir, rows = performance_to_layer(spark, layer_root, stamp, environment)
    reports = [
        StageReport("pension_cleanse_snapshots", raw["rows_snapshots"], cleansed["rows_snapshots"]),
        StageReport("pension_cleanse_cashflows", raw["rows_cashflows"], cleansed["rows_cashflows"]),
        StageReport("pension_performance", cleansed["rows_out"], rows),
    ]
    return (L.read_latest(spark, staging_dir) if rows else None), reports


# --------------------------------------------------------------------------
# Single stages as jobs: each writes its layer, logs its report and returns what readers now see


def statement_cleanse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statement lines to a new cleansed version, with its quality counts in the log."""
    cleansed_dir, report = cleanse_to_layer(spark, read_table(spark, data_dir, STATEMENT_LINES), L.fresh_run_dir(spark, "bank-job"))
    LOG.info("%s", report)
    return L.read_latest(spark, cleansed_dir).select(*ledger.CLEANSED_COLUMNS)


def daily_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cleansed version to a new staging version of daily balances, with day counts in the log."""
    daily, reports = run_bank_job(spark, read_table(spark, data_dir, STATEMENT_LINES), L.fresh_run_dir(spark, "bank-job"))
    LOG.info("%s", reports)
    return daily


def chronological_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered ledger as CSV in a folder of this run, read back."""
    path = write_chronological_export(spark, data_dir, L.fresh_run_dir(spark, "chronological-export"))
    return csv_io.read_csv(spark, path, EXPORT_SCHEMA)


def _landed(spark: SparkSession, data_dir: str, root: str, stamp: str) -> tuple[str, dict]:
    return land_worksheets(spark, read_table(spark, data_dir, BALANCE_SHEET_ROWS), read_table(spark, data_dir, CASHFLOW_ROWS), root, stamp)


def latest_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landing of both worksheets as one raw version."""
    raw_dir, counts = _landed(spark, data_dir, L.fresh_run_dir(spark, "pension-job"), L.new_stamp())
    LOG.info("worksheet rows landed: %s", counts)
    return L.read_latest(spark, raw_dir).select(*P.LANDING_COLUMNS)


def worksheet_cleanse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landings to a raw and a cleansed version under one stamp, with rows in and out in the log."""
    root, stamp = L.fresh_run_dir(spark, "pension-job"), L.new_stamp()
    _, before = _landed(spark, data_dir, root, stamp)
    cleansed_dir, after = worksheets_to_layer(spark, P.tracked_list(read_table(spark, data_dir, TRACKED_PLATFORMS)), root, stamp)
    LOG.info("worksheet rows in %s, out %s", before, after)
    return L.read_latest(spark, cleansed_dir)


def performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance series from the newest cleansed version, written to staging by platform."""
    return pension_end_to_end(spark, data_dir).drop("platform_slug")


def bank_statement_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bank job: raw lines to cleansed layer to daily balances in staging."""
    out, _ = run_bank_job(spark, read_table(spark, data_dir, STATEMENT_LINES), L.fresh_run_dir(spark, "bank-job"))
    return out


def pension_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole pension job: landings to cleansed tables to per-platform performance outputs."""
    tracked = P.tracked_list(read_table(spark, data_dir, TRACKED_PLATFORMS))
    out, _ = run_pension_job(
        spark, read_table(spark, data_dir, BALANCE_SHEET_ROWS), read_table(spark, data_dir, CASHFLOW_ROWS),
        tracked, L.fresh_run_dir(spark, "pension-job"),
    )
    if out is None:
        return spark.createDataFrame([], PENSION_OUTPUT_SCHEMA)
    return out.select("holder_id", "platform", "timestamp", *P.PERFORMANCE_COLUMNS, "platform_slug")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows into and out of each stage of both jobs, counted while the stages are written."""
    _, bank_reports = run_bank_job(spark, read_table(spark, data_dir, STATEMENT_LINES), L.fresh_run_dir(spark, "bank-job"))
    tracked = P.tracked_list(read_table(spark, data_dir, TRACKED_PLATFORMS))
    _, pension_reports = run_pension_job(
        spark, read_table(spark, data_dir, BALANCE_SHEET_ROWS), read_table(spark, data_dir, CASHFLOW_ROWS),
        tracked, L.fresh_run_dir(spark, "pension-job"),
    )
    rows = [(r.stage, int(r.rows_in), int(r.rows_out)) for r in (*bank_reports, *pension_reports)]
    return spark.createDataFrame(rows, "stage string, rows_in bigint, rows_out bigint")


def platform_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write performance series per platform slug and report what each holder-platform wrote."""
    tracked = P.tracked_list(read_table(spark, data_dir, TRACKED_PLATFORMS))
    landed = P.current_landings(read_table(spark, data_dir, BALANCE_SHEET_ROWS), read_table(spark, data_dir, CASHFLOW_ROWS))
    perf = P.performance_series(P.cleanse_worksheets(landed, tracked))
    dataset = L.dataset_path(_layer_root(spark, data_dir), DEFAULT_ENVIRONMENT, PENSION_DOMAIN, "staging", "performance")
    L.write_by_platform_slug(perf, dataset, L.new_stamp())
    written = L.read_latest(spark, dataset)
    return written.groupBy("holder_id", "platform", "platform_slug").agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each input carries the columns its job needs, by exact name."""
    lines = read_table(spark, data_dir, STATEMENT_LINES)
    cleansed = ledger.cleanse_statement(lines)
    checks = [
        ("raw_statement", lines, ledger.REQUIRED_RAW_COLUMNS),
        ("cleansed_statement", cleansed, ledger.REQUIRED_CLEANSED_COLUMNS),
        ("raw_snapshots", read_table(spark, data_dir, BALANCE_SHEET_ROWS), P.REQUIRED_WORKSHEET_COLUMNS),
        ("raw_cashflows", read_table(spark, data_dir, CASHFLOW_ROWS), P.REQUIRED_WORKSHEET_COLUMNS),
    ]
    rows = [(name, c, c in df.columns) for name, df, required in checks for c in required]
    return spark.createDataFrame(rows, "check_name string, column_name string, present boolean")
