"""Benchmark passages that stand word for word in documents, against SQL and a word-by-word comparison."""

from __future__ import annotations

import os
import random
import re
import unicodedata

import duckdb
import pytest

from conftest import data_root
from moneyloom.llm import verbatim_passages as V


def _words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W_]|[̀-ͯ])+", unicodedata.normalize("NFC", (text or "").lower()))


def _by_hand(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Longest shared run of every document and item, from every pair of places."""
    found = set()
    for doc_id, text in docs:
        doc = _words(text)
        for item_id, passage in items:
            item, best = _words(passage), (0, 0)
            for at in range(len(doc)):
                for start in range(len(item)):
                    n = 0
                    while at + n < len(doc) and start + n < len(item) and doc[at + n] == item[start + n]:
                        n += 1
                    best = max(best, (n, -at))
            if item and best[0] >= min(13, len(item)):
                found.add((doc_id, item_id, len(item), best[0], 1 - best[1]))
    return found


@pytest.mark.parametrize("block", [V.BROADCAST_RUNS, 7])
def test_passages_equal_comparing_every_place(spark, monkeypatch, block):
    monkeypatch.setattr(V, "BROADCAST_RUNS", block)
    draw = random.Random(4)

    def text(words: int) -> str:
        return " ".join(draw.choice(["alpha", "beta", "gamma", "été", "7"]) + draw.choice("xyz") for _ in range(words))

    items = [(k, text(20)) for k in range(8)] + [(20, "Café au lait"), (21, None), (22, "?!"), (23, "word " * 15), (24, items_of_13 := text(13))]
    whole = items[2][1]
    docs = [
        (1, text(30) + " " + whole + " " + text(10)), (2, " ".join(whole.split()[:12])), (3, ", ".join(whole.upper().split()[3:17])),
        (4, unicodedata.normalize("NFD", "Ein CAFÉ, au\nlait! " + items[3][1])), (5, "cafe au lait"), (6, None), (7, ""), (8, "word " * 18),
        (9, items[4][1] + " and " + items[5][1] + " " + items[4][1]), (10, items[6][1].replace(" ", " - ")), (1, "extra"), (11, items_of_13),
    ]
    frame = spark.createDataFrame([(*d, 1) for d in [*docs, docs[8]]], "doc_id long, text string, _words int")
    found = [tuple(r) for r in V.verbatim_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert len(found) == len(set(found)) and set(found) == _by_hand(docs, items)
    assert {(r[0], r[1]) for r in found} >= {(1, 2), (3, 2), (4, 20), (4, 3), (8, 23), (9, 4), (9, 5), (10, 6), (11, 24)}


def test_empty_tables_share_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "some text")], "id long, text string")
    assert V.verbatim_passages(docs, items).count() == 0
    assert V.verbatim_passages(one.toDF("doc_id", "text"), items).count() == 0
    assert V.verbatim_passages(docs, one.toDF("item_id", "text")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_passages_agree_with_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(path, name)}.parquet')")
    result = V.benchmark_passages(spark, path)
    query = con.execute(V.BENCHMARK_PASSAGES_SQL)
    assert result.columns == [c[0] for c in query.description]
    assert sorted(map(tuple, result.collect())) == sorted(query.fetchall())
