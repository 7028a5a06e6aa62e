"""Account alerts fall due by time alone, once, and are withdrawn when a late line disproves them."""

from __future__ import annotations

import datetime as dt

from moneyloom.plans.incremental import LedgerStore, merge_batch
from moneyloom.sources.commits import CommitLog
from moneyloom.streaming import watch

RAW = "account_id long, currency string, transaction_datetime string, amount string, description string, running_balance string, landed_at timestamp_ntz, file_name string, line_no long"


def _line(account: int, day: dt.date, balance: int, file: str) -> tuple:
    return account, "GBP", f"{day:%d-%m-%Y} 10:00:00.0", "-1", "Card transaction", str(balance), dt.datetime(2025, 6, 1), file, 1


def test_alerts_are_raised_once_and_withdrawn(spark, scratch_dir):
    store = LedgerStore(f"{scratch_dir}/store")
    start = dt.date(2025, 1, 1)

    def batch(number: int, *lines: tuple) -> set[tuple]:
        rows = spark.createDataFrame(list(lines), RAW)
        for _ in range(2):  # a restart runs the batch again
            merge_batch(spark, store, rows, number)
            watch.watch_batch(spark, store, rows, ("batches", number))
        return {(r.account_id, r.kind, (r.since - start).days) for r in watch.read_alerts(spark, store).collect()}

    assert batch(0, _line(1, start, -5, "a"), _line(2, start, 5, "b")) == set()
    # Another account's line moves time on; both alerts of account 1 and the silence of account 2 fall due.
    assert batch(1, _line(3, start + dt.timedelta(30), 5, "c")) == {(1, "silent", 0), (1, "overdrawn", 0), (2, "silent", 0)}
    # A late line breaks the silence of account 1 but leaves it below zero.
    assert batch(2, _line(1, start + dt.timedelta(10), -6, "d")) == {(1, "overdrawn", 0), (2, "silent", 0)}
    assert batch(3, _line(1, start + dt.timedelta(20), 6, "e"), _line(3, start + dt.timedelta(40), 5, "f")) == {(2, "silent", 0)}
    notices = watch.read_notices(spark, store).orderBy("revision").collect()
    assert sorted((r.account_id, r.kind, r.notice) for r in notices) == [
        (1, "overdrawn", "raised"), (1, "overdrawn", "withdrawn"), (1, "silent", "raised"), (1, "silent", "withdrawn"), (2, "silent", "raised")]


def test_days_are_brought_together_once(spark, scratch_dir, monkeypatch):
    store = LedgerStore(f"{scratch_dir}/store")
    rows = spark.createDataFrame([_line(1, dt.date(2025, 1, 1), -5, "a")], RAW)
    merge_batch(spark, store, rows, 0)
    write, shuffles = CommitLog.write_part, {}

    def noting(self, df, name, *partition_by):
        shuffles[name] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        return write(self, df, name, *partition_by)

    monkeypatch.setattr(CommitLog, "write_part", noting)
    watch.watch_batch(spark, store, rows, ("batches", 0))
    assert shuffles["alerts"] == 1


def test_days_without_a_close_are_skipped(spark):
    day = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(0, 200, 40)]
    closes = [-1.0, None, -2.0, 3.0, None]
    daily = spark.createDataFrame([(1, "GBP", d, c) for d, c in zip(day, closes, strict=True)], "account_id long, currency string, date date, closing_balance double")
    found = {(r.kind, r.since, r.ended_on) for r in watch.possible_alerts(daily).collect()}
    assert found == {("overdrawn", day[0], day[3])} | {("silent", d, n) for d, n in zip(day, [*day[1:], None], strict=True)}
