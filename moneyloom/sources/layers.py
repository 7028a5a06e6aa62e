"""Versioned raw, cleansed and staging layers.

A dataset lives under ``{root}/{environment}/{domain}/{layer}/{dataset}/`` and
every run writes a complete new ``version=<stamp>`` directory next to the
older ones.  A version counts only once its commit marker exists: Spark writes
``_SUCCESS`` after every task has committed through the output committer, so a
stopped write leaves a directory readers skip, and an existing version is never
overwritten (``errorifexists``).  Readers resolve the greatest committed stamp
and scan only that directory.

The layout works on any Hadoop file system Spark can reach (local paths in
tests, object stores on a cluster); listing uses Spark's own Hadoop client.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.functions.formatting import platform_slug

COMMIT_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="
STAMP_FORMAT = "%Y%m%d_%H%M%S_%f"


def new_stamp(now: _dt.datetime | None = None) -> str:
    """A run stamp ``%Y%m%d_%H%M%S_%f`` in UTC; stamps sort as text in time order."""
    return (now or _dt.datetime.now(_dt.timezone.utc)).strftime(STAMP_FORMAT)


def dataset_path(root: str, environment: str, domain: str, layer: str, dataset: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate((root, environment, domain, layer, dataset)))


def version_path(dataset_dir: str, stamp: str) -> str:
    return f"{dataset_dir.rstrip('/')}/{VERSION_PREFIX}{stamp}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, dataset_dir: str) -> list[str]:
    """Stamps of the versions under ``dataset_dir`` whose write finished."""
    fs, hpath, jvm = _fs_and_path(spark, dataset_dir)
    if not fs.exists(hpath):
        return []
    stamps = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(VERSION_PREFIX):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
        if fs.exists(marker):
            stamps.append(name[len(VERSION_PREFIX):])
    return sorted(stamps)


def latest_version(spark: SparkSession, dataset_dir: str) -> str:
    """Greatest committed stamp; a dataset without one is an error."""
    stamps = committed_versions(spark, dataset_dir)
    if not stamps:
        raise FileNotFoundError(f"no committed version under {dataset_dir}")
    return stamps[-1]


def write_version(
    df: DataFrame,
    dataset_dir: str,
    stamp: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version and return its path.

    The write fails rather than overwrite when the version exists.  Spark's
    committer publishes task output only at job commit and then writes the
    ``_SUCCESS`` marker, which is what makes the version visible.
    """
    spark = df.sparkSession
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    path = version_path(dataset_dir, stamp or new_stamp())
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def read_latest(
    spark: SparkSession,
    dataset_dir: str,
    fmt: str = "parquet",
    schema=None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan only the newest committed version of a dataset."""
    path = version_path(dataset_dir, latest_version(spark, dataset_dir))
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def write_by_platform_slug(df: DataFrame, dataset_dir: str, stamp: str | None = None) -> str:
    """Write one output folder per platform slug under a new version."""
    with_slug = df.withColumn("platform_slug", platform_slug("platform"))
    # Brings each slug's rows together in few files, but splits a slug that is large for one task.
    return write_version(with_slug.hint("rebalance", "platform_slug"), dataset_dir, stamp, partition_by=("platform_slug",))


def read_platform_slug(spark: SparkSession, dataset_dir: str, slug: str) -> DataFrame:
    """Read one slug of the newest version; the partition filter prunes the others."""
    return read_latest(spark, dataset_dir).where(F.col("platform_slug") == F.lit(slug))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``).  Without one, written tables go
    under the session's warehouse folder, where managed tables live.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir") + "/moneyloom-work"
    return path


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared work folder."""
    return f"{shared_work_dir(spark).rstrip('/')}/moneyloom/{purpose}/run-{new_stamp()}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Cut a DataFrame's lineage by writing it to the shared folder and reading it back.

    The data survives the loss of any executor, and later jobs start from the
    stored rows instead of recomputing the plan.
    """
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_ranges(df: DataFrame, order: Sequence[Column], number: str, purpose: str) -> DataFrame:
    """Store the rows in contiguous ranges of ``order``; column ``number`` counts the ranges.

    The ranges' bounds come from a sample, so a key that holds a large share of
    the rows is cut across many of them.  Sampling again would give other bounds:
    the rows are stored with their range's number, and whatever is derived from
    them agrees on it.
    """
    return materialize(df.repartitionByRange(*order).withColumn(number, F.spark_partition_id()), purpose)
