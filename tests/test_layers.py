"""Versioned layers, CSV round trips and partitioned outputs on local folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from moneyloom.operators import ledger
from moneyloom.plans import layers as jobs
from moneyloom.sources import layers as L


def test_readers_skip_uncommitted_versions(spark, scratch_dir):
    ds = os.path.join(scratch_dir, "develop", "d", "cleansed", "t")
    df = spark.createDataFrame([(1,)], "x int")
    L.write_version(df, ds, "20250101_000000")
    L.write_version(spark.createDataFrame([(2,)], "x int"), ds, "20250201_000000")
    # A newer directory without its commit marker stands for a stopped write.
    os.makedirs(os.path.join(ds, "version=20250301_000000"))
    assert L.latest_version(spark, ds) == "20250201_000000"
    assert [r.x for r in L.read_latest(spark, ds).collect()] == [2]
    with pytest.raises(Exception):
        L.write_version(df, ds, "20250201_000000")


def test_missing_dataset_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        L.latest_version(spark, os.path.join(scratch_dir, "nothing"))


def test_platform_slug_folders_prune_on_read(spark, scratch_dir):
    rows = [(1, "Standard Life", 1.0), (1, "Wahed", 2.0), (2, "Standard Life", 3.0), (3, "standard life", 4.0)]
    df = spark.createDataFrame(rows, "holder_id bigint, platform string, v double")
    ds = os.path.join(scratch_dir, "perf")
    L.write_by_platform_slug(df, ds, "20250101_000000")
    names = sorted(n for n in os.listdir(os.path.join(ds, "version=20250101_000000")) if not n.startswith("."))
    assert names == ["_SUCCESS", "platform_slug=standard_life", "platform_slug=wahed"]
    one = L.read_platform_slug(spark, ds, "standard_life")
    assert sorted(r.v for r in one.collect()) == [1.0, 3.0, 4.0]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "standard_life" in plan


def test_bank_job_rerun_gives_identical_rows(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    first, reports = jobs.run_bank_job(spark, lines, os.path.join(scratch_dir, "a"))
    second, _ = jobs.run_bank_job(spark, lines, os.path.join(scratch_dir, "a"))
    assert sorted(first.collect()) == sorted(second.collect())
    stages = {r.stage: r for r in reports}
    assert stages["statement_cleanse"].rows_in == lines.count()
    assert stages["daily_balances"].rows_out == first.count()
    assert stages["statement_cleanse"].rows_out == ledger.cleanse_statement(lines).count()


def test_bank_job_checks_columns_before_writing(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet")).drop("amount")
    root = os.path.join(scratch_dir, "b")
    with pytest.raises(ValueError, match="amount"):
        jobs.run_bank_job(spark, lines, root)
    assert not os.path.exists(root)


def test_stage_row_counts_match_the_stage_outputs(spark, sf0001):
    counts = {r.stage: (r.rows_in, r.rows_out) for r in jobs.stage_row_counts(spark, sf0001).collect()}
    assert set(counts) == {"statement_cleanse", "daily_balances", "pension_cleanse_snapshots",
                           "pension_cleanse_cashflows", "pension_performance"}
    assert counts["statement_cleanse"][1] == counts["daily_balances"][0]


def test_required_columns_check(spark, sf0001):
    rows = jobs.required_columns_check(spark, sf0001).collect()
    assert len(rows) == 15 and all(r.present for r in rows)


def test_version_resolution_ignores_pending_and_stray_objects(spark):
    rows = [
        ("k1", "e", "d", "raw", "ds", "20250101_000000", 1, True, dt.datetime(2025, 1, 1)),
        ("k2", "e", "d", "raw", "ds", "20250201_000000", 1, True, dt.datetime(2025, 2, 1)),
        ("k3", "e", "d", "raw", "ds", "20250301_000000", 1, False, dt.datetime(2025, 3, 1)),
        ("k4", "e", "d", "raw", None, None, 1, True, dt.datetime(2025, 3, 1)),
    ]
    objects = spark.createDataFrame(rows, "object_key string, environment string, domain string, layer string, dataset string, "
                                          "version_stamp string, size_bytes bigint, committed boolean, written_at timestamp_ntz")
    out = jobs.resolve_latest_versions(objects).collect()
    assert [(r.latest_version, r.object_key, r.versions, r.pending_newer) for r in out] == [("20250201_000000", "k2", 2, 1)]


def test_stage_functions_write_versions_and_report(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    cleansed_dir, report = jobs.cleanse_to_layer(spark, lines, scratch_dir)
    assert report.rows_in == lines.count()
    assert sum(v for k, v in report.extra.items() if k.startswith("type_")) == report.rows_out
    staging_dir, daily_report = jobs.daily_to_layer(spark, scratch_dir)
    assert daily_report.rows_in == report.rows_out
    assert L.read_latest(spark, staging_dir).count() == daily_report.rows_out
    assert len(L.committed_versions(spark, cleansed_dir)) == 1


def test_pension_job_keeps_older_outputs_of_keys_that_stop_qualifying(spark, sf0001, scratch_dir):
    from moneyloom.operators import pensions as P

    snaps = spark.read.parquet(os.path.join(sf0001, "balance_sheet_rows.parquet"))
    flows = spark.read.parquet(os.path.join(sf0001, "cashflow_rows.parquet"))
    first, _ = jobs.run_pension_job(spark, snaps, flows, P.DEFAULT_TRACKED_PLATFORMS, scratch_dir)
    keys = sorted({(r.holder_id, r.platform) for r in first.select("holder_id", "platform").collect()})
    dropped = keys[0]
    # Contributions of one key disappear, so it no longer qualifies.
    fewer = flows.where(~((F.col("holder_id") == dropped[0]) & (F.col("platform") == dropped[1])))
    second, _ = jobs.run_pension_job(spark, snaps, fewer, P.DEFAULT_TRACKED_PLATFORMS, scratch_dir)
    assert sorted({(r.holder_id, r.platform) for r in second.select("holder_id", "platform").collect()}) == keys
    old_rows = first.where((F.col("holder_id") == dropped[0]) & (F.col("platform") == dropped[1])).count()
    assert second.where((F.col("holder_id") == dropped[0]) & (F.col("platform") == dropped[1])).count() == old_rows
