"""Incremental merges: batch splits, restarts and replays give the full recompute."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moneyloom.operators import ledger
from moneyloom.plans import incremental as I
from moneyloom.sources.commits import CommitLog, Part, latest_rows
from moneyloom.streaming import ledger as S


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_restart_and_replay_match_full_recompute(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "statement_lines.parquet"))
    store = I.LedgerStore(os.path.join(scratch_dir, "store"))
    cutoff = F.lit("2025-07-01").cast("timestamp_ntz")
    first_files = lines.groupBy("file_name").agg(F.min("landed_at").alias("t")).where(F.col("t") < cutoff).select("file_name")
    early = lines.join(first_files, ["file_name"], "left_semi")
    # A run that stopped halfway: only files landed before July were merged.
    assert I.run_incremental(spark, early, store, unit="quarter") > 0
    # The restart sees every file but merges only the ones not yet logged.
    I.run_incremental(spark, lines, store, unit="quarter")
    # Replaying an already merged batch changes nothing.
    I.merge_batch(spark, store, early, 10_000)
    want_cleansed = ledger.cleanse_statement(lines)
    assert _rows(I.read_cleansed(spark, store)) == _rows(want_cleansed.select(*ledger.CLEANSED_COLUMNS))
    assert _rows(I.read_daily(spark, store)) == _rows(ledger.daily_balances(want_cleansed))
    negative = ledger.daily_totals(want_cleansed).where(F.col("closing") < 0).count()
    assert I.read_negative_days(spark, store).count() == negative


def test_a_merge_stopped_before_it_is_published_loses_nothing(spark, sf0001, scratch_dir, monkeypatch):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    store = I.LedgerStore(os.path.join(scratch_dir, "store"))
    publish, calls = CommitLog.commit, []

    def stopping(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")
        return publish(self, *args, **kwargs)

    monkeypatch.setattr(CommitLog, "commit", stopping)
    with pytest.raises(RuntimeError):
        I.run_incremental(spark, lines, store, unit="quarter")
    merged = I.read_cleansed(spark, store)
    assert merged.count() > 0 and len(store.log.entries(spark)) == 2
    assert I.run_incremental(spark, lines, store, unit="quarter") > 0
    want = ledger.cleanse_statement(lines)
    assert _rows(I.read_cleansed(spark, store)) == _rows(want.select(*ledger.CLEANSED_COLUMNS))
    assert _rows(I.read_daily(spark, store)) == _rows(ledger.daily_balances(want))
    I.compact(spark, store)
    assert I.run_incremental(spark, lines, store) == 0
    assert _rows(I.read_cleansed(spark, store)) == _rows(want.select(*ledger.CLEANSED_COLUMNS))
    assert _rows(I.read_daily(spark, store)) == _rows(ledger.daily_balances(want))


def test_a_stream_adds_to_a_backfill_and_a_new_checkpoint_to_an_old_store(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    third = F.pmod(F.xxhash64("file_name"), F.lit(3))
    store = I.LedgerStore(f"{scratch_dir}/store")
    I.run_incremental(spark, lines.where(third == 0), store, unit="year")
    for part in (1, 2):
        lines.where(third == part).coalesce(1).write.parquet(f"{scratch_dir}/landing-{part}")
        stream = spark.readStream.schema(lines.schema).parquet(f"{scratch_dir}/landing-{part}")
        S.start_statement_stream(stream, store, f"{scratch_dir}/checkpoint-{part}").awaitTermination()
    want = ledger.cleanse_statement(lines)
    assert _rows(I.read_cleansed(spark, store)) == _rows(want.select(*ledger.CLEANSED_COLUMNS))
    assert _rows(I.read_daily(spark, store)) == _rows(ledger.daily_balances(want))


def test_the_live_parts_stay_few_as_batches_pile_up(spark, scratch_dir):
    log = CommitLog(scratch_dir, fan_in=3)
    tables = {"rows": Part("k long, revision long", reduced=lambda rows: latest_rows(rows, ["k"]))}
    most = 0
    for batch in range(30):
        for _ in range(1 + (batch % 7 == 0)):  # some batches are committed twice
            revision = log.next_revision(spark)
            rows = spark.createDataFrame([(batch, revision), (batch % 5, revision)], "k long, revision long").coalesce(1)
            log.commit(spark, revision, ("w", batch), {"rows": log.write_part(rows, "rows")})
            log.merge(spark, tables)
        most = max(most, len(log.entries(spark)))
    # At most two parts of each of four sizes, the writer's last batch, and one that is about to be merged.
    assert most <= 10
    found = {r.k: r.revision for r in latest_rows(log.read(spark, "rows", "k long, revision long"), ["k"]).collect()}
    assert sorted(found) == list(range(30)) and found[4] > found[3] > found[2] > found[1] > found[0] > found[24]
    # The newest snapshot is found although a later one was never finished.
    os.makedirs(f"{scratch_dir}/commits/{9:012d}/version={999:012d}_x")
    assert revision < log.next_revision(spark) < 999


def _landing(version: str, *values: tuple) -> list[tuple]:
    rows = [("snapshots", 1, version, k, day, "Wahed", value, None, None) for k, (day, value) in enumerate(values, start=2)]
    return [*rows, ("cashflows", 1, version, 2, "01/01/2024", "Wahed", "£50.00", None, None)]


def test_a_landing_split_over_batches_and_replayed_counts_once(spark, scratch_dir, monkeypatch):
    schema = "sheet string, holder_id bigint, sheet_version string, row_no bigint, entry_time string, platform string, entry_value string, token_amount string, notes string"
    
    def frame(rows):
        return spark.createDataFrame(rows, schema)

    old, new = _landing("20240101_000000", ("02/01/2024", "£60.00")), _landing("20240201_000000", ("02/01/2024", "£100.00"), ("03/01/2024", "£150.00"))

    def value():
        return [r.pension_value for r in S.read_pension_figures(spark, scratch_dir).collect()]

    S.merge_landings(spark, scratch_dir, frame(new[:1] + new[2:]), ("Wahed",), 0)
    assert value() == [100.0]
    publish = CommitLog.commit
    monkeypatch.setattr(CommitLog, "commit", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped after the data was written
        S.merge_landings(spark, scratch_dir, frame(new[1:2]), ("Wahed",), 1)
    assert value() == [100.0]
    monkeypatch.setattr(CommitLog, "commit", publish)
    for _ in range(2):  # the restart merges the batch again, and once more
        S.merge_landings(spark, scratch_dir, frame(new[1:2]), ("Wahed",), 1)
        assert value() == [150.0]
    S.merge_landings(spark, scratch_dir, frame(old), ("Wahed",), 2)
    assert value() == [150.0]
    S.merge_landings(spark, scratch_dir, frame([("snapshots", 1, "20240301_000000", 2, "02/01/2024", "Other", "£1", None, None)]), ("Wahed",), 3)
    assert value() == []


def test_each_part_of_a_batch_is_shuffled_once_at_most(spark, sf0001, scratch_dir, monkeypatch):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    write, shuffles = CommitLog.write_part, {}

    def noting(self, df, name, *partition_by):
        shuffles.setdefault(name, set()).add(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write(self, df, name, *partition_by)

    monkeypatch.setattr(CommitLog, "write_part", noting)
    I.run_incremental(spark, lines, I.LedgerStore(f"{scratch_dir}/store"), unit="quarter")
    assert (shuffles["landing"], shuffles["cleansed"], shuffles["daily"]) == ({0}, {0}, {1})


def test_lines_of_revised_days_are_sorted_once(spark, sf0001, scratch_dir, monkeypatch):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet"))
    write, sorts = CommitLog.write_part, []

    def noting(self, df, name, *partition_by):
        if name == "daily":
            sorts.append(df._jdf.queryExecution().executedPlan().toString().count("- Sort ["))
        return write(self, df, name, *partition_by)

    monkeypatch.setattr(CommitLog, "write_part", noting)
    I.merge_batch(spark, I.LedgerStore(f"{scratch_dir}/store"), lines, 0)
    assert sorts == [1]


def test_landing_windows_of_files_are_found_without_sorting_lines(spark, sf0001, scratch_dir, monkeypatch):
    lines = spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet")).limit(50)
    store_rows, plans = I.L.materialize, {}

    def noting(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store_rows(df, purpose)

    monkeypatch.setattr(I.L, "materialize", noting)
    I.run_incremental(spark, lines, I.LedgerStore(f"{scratch_dir}/store"), unit="year", refresh_daily=False)
    assert "HashAggregate" in plans["spread-files"] and "SortAggregate" not in plans["spread-files"]


def test_overdraft_alerts_shuffle_only_their_own_figures(spark, sf0001, scratch_dir):
    store = I.LedgerStore(f"{scratch_dir}/store")
    I.merge_batch(spark, store, spark.read.parquet(os.path.join(sf0001, "statement_lines.parquet")).limit(50), 0)
    plan = I.read_negative_days(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert "lowest_balance" in plan and "deposits" not in plan
