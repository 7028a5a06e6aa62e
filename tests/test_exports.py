"""Files under their original headers reach the cleansed layers."""

from __future__ import annotations

import os

import pytest

from moneyloom.functions.formatting import normalize_columns

HEADER = "Date Time,Amount,Currency,Description,Running Balance,Account Id,Landed At,File Name,Line No"
LINE = '01-02-2025 10:00:00.5,-5.50,GBP,"Card transaction, "" quoted""\nat a shop",94.50,7,2025-03-01 00:00:00.000000,a.csv,1'


def _write(folder: str, name: str, *lines: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    return folder


def test_clashing_names_are_rejected(spark):
    with pytest.raises(ValueError, match="'My Note' and 'my_note' become 'my_note'"):
        normalize_columns(spark.createDataFrame([(1, 2)], "`My Note` int, my_note int"))


PLAIN = "Date Time,Amount,Currency,Description,Running Balance"
