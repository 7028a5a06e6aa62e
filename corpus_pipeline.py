"""Prepare a training corpus: reject poor texts, remove near duplicates and benchmark passages, mix sources, cut shards.

Each stage takes the documents that the stage before it kept, stored as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyloom.llm import tables
from moneyloom.llm.decontamination import without_benchmark
from moneyloom.llm.mixing import mixed_documents
from moneyloom.llm.near_duplicates import without_near_duplicates
from moneyloom.llm.quality import accepted_documents
from moneyloom.llm.sharding import interleave_shards
from moneyloom.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Columns that the stages work with.
WORKED_WITH = ("doc_id", "text", "lang", "source")


def keeping_columns(stage: Stage) -> Stage:
    """A stage that passes all other columns through unchanged, whatever their names.

    They go under neutral names meanwhile, so none can clash with what the stage
    adds.  A column that the stage returns itself, such as ``shard``, takes the
    place of one that came in under that name.
    """
    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = {c: f"passed {k}" for k, c in enumerate(docs.columns) if c not in WORKED_WITH}
        done = stage(spark, docs.select(*[F.col(f"`{c}`").alias(neutral.get(c, c)) for c in docs.columns]), sf_dir)
        new = [c for c in done.columns if c not in WORKED_WITH and c not in neutral.values()]
        taken = {c.lower() for c in new}
        return done.select(*[F.col(neutral.get(c, c)).alias(c) for c in docs.columns if c.lower() not in taken], *new)

    return kept


@keeping_columns
def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return accepted_documents(docs, read_table(spark, sf_dir, "labels"))


@keeping_columns
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


@keeping_columns
def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; a document taken twice becomes two rows."""
    return mixed_documents(docs)


@keeping_columns
def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its slot there."""
    return interleave_shards(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", reject_poor_texts),
    ("near duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("mixture", mix_to_weights),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
