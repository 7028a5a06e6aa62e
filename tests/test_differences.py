"""Stored versions compared by the fingerprints of their ranges, against a full comparison."""

from __future__ import annotations

import random

import pytest

from moneyloom.sources import differences as D

SCHEMA = "account long, day int, amount double, note string"


def _rows(draw: random.Random, accounts: int) -> list[tuple]:
    return [(a if a else None, d, draw.choice([None, 1.5, 2.0, float("nan")]), draw.choice([None, "", "x"])) for a in range(accounts) for d in range(3)]


def _compared(spark, folder, old, new, ranges=(64, 64)):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (old, new)]
    paths = [D.write_ranges(df, folder, ["account"], n) for df, n in zip(frames, ranges, strict=True)]
    return D.differing_ranges(spark, *paths, frames[0].schema)


def _sorted(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_only_ranges_with_changes_are_read(spark, scratch_dir):
    old = _rows(random.Random(1), 400)
    new = [r for r in old if r[:2] != (7, 1)] + [(900, 1, 1.0, "new")]
    new[new.index(next(r for r in new if r[0] == 20))] = (20, 0, 99.0, None)
    random.Random(2).shuffle(new)
    before, newest = _compared(spark, scratch_dir, old, new)
    kept = [_sorted(df.collect()) for df in (before, newest)]
    for one, other, rows, others in ((0, 1, old, new), (1, 0, new, old)):
        assert set(kept[one]) - set(kept[other]) == set(_sorted(rows)) - set(_sorted(others))
    # The ranges are chosen by folder, before any file is opened.
    plan = before._jdf.queryExecution().executedPlan().toString()
    assert len(kept[0]) < len(old) / 8 and "key_range" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_values_that_trade_places_with_nulls_are_changes(spark, scratch_dir):
    schema = "key long, a int, b int, c array<int>"
    frames = [spark.createDataFrame(rows, schema) for rows in ([(1, 5, None, [1, None])], [(1, None, 5, [1, None])], [(1, None, 5, [None, 1])])]
    paths = [D.write_ranges(df, scratch_dir, ["key"], 4) for df in frames]
    for one, other in ((0, 1), (1, 2)):
        assert [df.count() for df in D.differing_ranges(spark, paths[one], paths[other], frames[0].schema)] == [1, 1]


@pytest.mark.parametrize("ranges", [(64, 64), (16, 64), (64, 1)])
def test_equal_versions_differ_nowhere(spark, scratch_dir, ranges):
    rows = _rows(random.Random(3), 100)
    rows += rows[:5]
    assert [df.count() for df in _compared(spark, scratch_dir, rows, rows[::-1], ranges)] == [0, 0]


def test_a_repeated_row_and_an_empty_version_are_changes(spark, scratch_dir):
    rows = _rows(random.Random(4), 10)
    before, newest = _compared(spark, f"{scratch_dir}/a", rows, [*rows, rows[4]])
    assert newest.count() == before.count() + 1
    assert [df.count() for df in _compared(spark, f"{scratch_dir}/b", [], rows)] == [0, 30]
    assert [df.count() for df in _compared(spark, f"{scratch_dir}/c", [], [])] == [0, 0]


def test_number_of_ranges(spark, scratch_dir):
    assert [D.ranges_for(n) for n in (0, 99_999, 250_000, 10**13)] == [1, 1, 4, D.MOST_RANGES]
    with pytest.raises(ValueError, match="power of two"):
        D.write_ranges(spark.createDataFrame([(1,)], "key long"), scratch_dir, ["key"], 3)
