"""Named landing tables under a data folder.

Each landing table is one Parquet dataset named after the table.  Reads go
through ``spark.read.parquet`` so Catalyst prunes columns and pushes filters
into the scan; nothing here materialises data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STATEMENT_LINES = "statement_lines"
BALANCE_SHEET_ROWS = "balance_sheet_rows"
CASHFLOW_ROWS = "cashflow_rows"
LAYER_OBJECTS = "layer_objects"
CATEGORY_RULES = "category_rules"
TRACKED_PLATFORMS = "tracked_platforms"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landing table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
