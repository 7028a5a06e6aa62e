"""A commit log for tables that grow batch by batch.

A batch writes its parts (new rows, revised days, the files it consumed) as new
folders that nothing refers to yet.  One small manifest then publishes it: a
snapshot that lists every live part of the table.  Before its commit marker is in
place nothing of the batch counts, so a stop at any moment leaves the table as
the last commit left it.

Opening a table reads the newest snapshot only.  When ``fan_in`` batches have
piled up, their parts are merged into one, and so many of those into a larger
one, so the list stays short and each row is rewritten only a few times, however
many batches arrive.  Data files are never changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moneyloom.sources import layers as L

SNAPSHOT = "revision bigint, level int, writer string, batch_id bigint, parts map<string,string>"
#: Commits whose snapshots share a folder, so that finding the newest lists few names.
FOLDER = 100


@dataclass(frozen=True)
class Part:
    """How one table of a log is merged: its schema, its partition columns and what may be dropped from its rows."""

    schema: str
    partition_by: tuple[str, ...] = ()
    reduced: Callable[[DataFrame], DataFrame] = lambda rows: rows


@dataclass(frozen=True)
class CommitLog:
    """Commits under one folder; a table has one writer at a time, but may have many one after the other."""

    root: str
    fan_in: int = 16

    def _newest(self, spark: SparkSession) -> tuple[int, str] | None:
        """Revision and path of the newest finished snapshot."""
        def names(folder: str) -> list[str]:
            return sorted((s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))), reverse=True)

        root = f"{self.root.rstrip('/')}/commits"
        fs, path, jvm = L._fs_and_path(spark, root)
        for folder in names(root) if fs.exists(path) else []:
            for name in names(f"{root}/{folder}"):
                if L.path_exists(spark, f"{root}/{folder}/{name}/{L.COMMIT_MARKER}"):
                    return int(name[len(L.VERSION_PREFIX):].split("_")[0]), f"{root}/{folder}/{name}"
        return None

    def entries(self, spark: SparkSession) -> list[Row]:
        """Live commits in order."""
        newest = self._newest(spark)
        return sorted(spark.read.schema(SNAPSHOT).parquet(newest[1]).collect(), key=lambda e: e.revision) if newest else []

    def next_revision(self, spark: SparkSession) -> int:
        newest = self._newest(spark)
        return newest[0] + 1 if newest else 1

    def write_part(self, df: DataFrame, name: str, *partition_by: str) -> str:
        """Write rows into a new folder and return its path; a commit makes it count."""
        path = f"{self.root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        return path

    def _publish(self, spark: SparkSession, revision: int, live: list[tuple]) -> None:
        snapshot = spark.createDataFrame(live, SNAPSHOT).coalesce(1)
        L.write_version(snapshot, f"{self.root.rstrip('/')}/commits/{revision // FOLDER:012d}", f"{revision:012d}_{uuid.uuid4().hex}")

    def commit(self, spark: SparkSession, revision: int, batch: tuple[str, int], parts: dict[str, str]) -> None:
        """Publish a batch, named by its writer and number; the same batch committed again takes its earlier place."""
        others = [tuple(e) for e in self.entries(spark) if (e.writer, e.batch_id) != batch]
        self._publish(spark, revision, [*others, (revision, 0, *batch, parts)])

    def merge(self, spark: SparkSession, tables: Mapping[str, Part], everything: bool = False) -> None:
        """Merge the parts of batches that have piled up, or of all.

        A writer's last batch stays as it is, since a restart may commit it again.
        """
        while True:
            entries = self.entries(spark)
            last = {e.writer: e.revision for e in entries}
            settled = [e for e in entries if everything or e.level > 0 or e.revision != last[e.writer]]
            levels: dict[int, list[Row]] = {}
            for e in settled:
                levels.setdefault(0 if everything else e.level, []).append(e)
            full = next((group for _, group in sorted(levels.items()) if len(group) >= (2 if everything else self.fan_in)), None)
            if full is None:
                return
            parts = {}
            for name, table in tables.items():
                paths = [e.parts[name] for e in full if name in e.parts]
                if paths:
                    parts[name] = self.write_part(table.reduced(_rows_at(spark, paths, table.schema)), name, *table.partition_by)
            merged = {e.revision for e in full}
            kept = [tuple(e) for e in entries if e.revision not in merged]
            revision = self.next_revision(spark)
            self._publish(spark, revision, [*kept, (revision, 1 + max(e.level for e in full), f"merge-{revision}", revision, parts)])

    def read(self, spark: SparkSession, name: str, schema: str, without: tuple[str, int] | None = None) -> DataFrame:
        """Rows of one part over the live commits; ``without`` leaves one batch out."""
        paths = [e.parts[name] for e in self.entries(spark) if name in e.parts and (e.writer, e.batch_id) != without]
        return _rows_at(spark, paths, schema)


def _rows_at(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        # The limit tells the optimizer that there is nothing to join with.
        return spark.createDataFrame([], schema).limit(0)
    # Each part is a table of its own, with partition folders below it.
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rows of each key, the one with the greatest ``revision``."""
    others = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "revision").alias("_last"))
    return last.select(*keys, *[F.col("_last")[c].alias(c) for c in others])
