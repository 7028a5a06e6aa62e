"""Shared pieces of the corpus operators: stored intermediates, column names, word counts, even buckets."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyloom.sources import layers

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the written files, so they neither repeat the work
    nor depend on the executors that did it.
    """
    path = layers.fresh_run_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop input columns that carry a name the operator gives to its own results."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def even_buckets(rows: int) -> int:
    """Square root of the row count: as many buckets as rows in each, so neither side grows out of hand."""
    return max(1, math.isqrt(max(0, rows - 1)) + 1)


def shuffle_key(seed: int, *columns: str) -> Column:
    """A seeded pseudo-random 53-bit number that depends only on the row's content."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)


def bucket_of(key: Column, buckets: int) -> Column:
    """Range bucket of a :func:`shuffle_key`: equal ranges, in the order of the keys."""
    return F.least(F.floor(key / F.lit(float(1 << 53)) * F.lit(buckets)), F.lit(buckets - 1)).cast("long")


def group_key(column: Column) -> Column:
    """A non-null text for each value of a column, null included, so it can be a join and window key."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))
