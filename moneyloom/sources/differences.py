"""Compare two stored versions of a dataset and read only the parts that differ.

A version is stored in ranges of hashed keys.  Each range has a fingerprint that
does not depend on the order of its rows, and fingerprints add up: a range of a
coarser division has the sum of those it spans.  So versions stay comparable when
a growing dataset is divided more finely.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StructType

from moneyloom.sources import layers as L

#: Partition columns: into how many ranges the version is divided, and the row's own.
RANGES, RANGE = "ranges", "key_range"
#: Rows that a range should hold, and the most ranges (and so folders) of a version.
RANGE_ROWS, MOST_RANGES = 100_000, 1 << 14
_FINGERPRINTS = "fingerprints"


def ranges_for(rows: int) -> int:
    """A power of two that gives ranges of about ``RANGE_ROWS`` rows."""
    return min(MOST_RANGES, 1 << max(0, (rows // RANGE_ROWS).bit_length()))


def write_ranges(df: DataFrame, dataset_dir: str, by: Sequence[str], ranges: int, stamp: str | None = None) -> str:
    """Write ``df`` as a new version in ``ranges`` ranges, with their fingerprints, and return its path.

    ``by`` names columns that identify what changes together, such as an account;
    they must belong to the key by which versions are compared.  ``ranges`` is a
    power of two.
    """
    if ranges < 1 or ranges & (ranges - 1):
        raise ValueError(f"the number of ranges must be a power of two, not {ranges}")
    placed = df.withColumns({RANGES: F.lit(ranges), RANGE: F.pmod(F.xxhash64(*by), F.lit(ranges)).cast("int")})
    # Brings a range's rows together in few files, but splits one that is large for one task.
    path = L.write_version(placed.hint("rebalance", RANGE), dataset_dir, stamp, partition_by=(RANGES, RANGE))
    fingerprints(df.sparkSession, path, df.schema)
    return path


def _stored_rows(spark: SparkSession, version: str, schema: StructType) -> DataFrame:
    full = StructType([*schema.fields]).add(RANGES, IntegerType()).add(RANGE, IntegerType())
    return spark.read.schema(full).parquet(version)


def _row_hash(schema: StructType, seed: int) -> Column:
    """Hash of a row; it names the null columns too, as the hash function passes over them."""
    nested = (ArrayType, MapType, StructType)
    values = [F.to_json(f.name, {"ignoreNullFields": "false"}) if isinstance(f.dataType, nested) else F.col(f.name) for f in schema]
    return F.xxhash64(F.lit(seed), *values, *[F.col(f.name).isNull() for f in schema]).cast("decimal(20,0)")


def fingerprints(spark: SparkSession, version: str, schema: StructType) -> DataFrame:
    """Fingerprints of a version's ranges; computed once, then read from where they were stored."""
    dataset, _, stamp = version.rpartition(f"/{L.VERSION_PREFIX}")
    folder = f"{dataset}/{_FINGERPRINTS}"
    found = [s for s in L.committed_versions(spark, folder) if s.startswith(f"{stamp}-")]
    if found:
        return spark.read.parquet(L.version_path(folder, found[0]))
    sums = [F.sum(_row_hash(schema, seed)).cast("decimal(38,0)").alias(f"sum_{seed}") for seed in (1, 2)]
    summed = _stored_rows(spark, version, schema).groupBy(RANGES, RANGE).agg(*sums)
    return spark.read.parquet(L.write_version(summed, folder, f"{stamp}-{uuid.uuid4().hex}"))


def differing_ranges(spark: SparkSession, before: str, newest: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions in those ranges whose fingerprints differ.

    ``before`` and ``newest`` are paths of versions that :func:`write_ranges`
    wrote by the same columns; ``schema`` is that of their rows.  Rows left out are
    equal in both versions, so a join of the results by key finds every change.
    Folders of equal ranges are not read.  An empty version differs in every range
    of the other.
    """
    prints = [fingerprints(spark, path, schema) for path in (before, newest)]
    fewest = prints[0].union(prints[1]).agg(F.min(RANGES)).first()[0] or 1
    coarse = F.pmod(RANGE, F.lit(fewest))
    old, new = (p.groupBy(coarse.alias("part")).agg(F.struct(F.sum("sum_1"), F.sum("sum_2")).alias(side)) for p, side in zip(prints, ("old", "new"), strict=True))
    # At most MOST_RANGES numbers.
    parts = [r.part for r in old.join(new, "part", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("part").collect()]
    rows = [_stored_rows(spark, path, schema).where(coarse.isin(parts)).drop(RANGES, RANGE) for path in (before, newest)]
    return rows[0], rows[1]
