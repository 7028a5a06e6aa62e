"""Removal of repeated passages, against a version that compares every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from moneyloom.llm import repeated_passages as R

SCHEMA = "doc_id long, text string"


def _brute(docs: list[tuple], least: int) -> list[tuple]:
    """Cut every window that also starts in a document with a smaller id."""
    first: dict[tuple, int] = {}
    split = [(i, (t or "").encode().split()) for i, t in docs]
    order = lambda i: R._LAST if i is None else i
    for i, words in split:
        for k in range(len(words) - least + 1):
            key = tuple(words[k : k + least])
            first[key] = min(order(i), first.get(key, R._LAST))
    out = []
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - least + 1):
            if first[tuple(words[k : k + least])] < order(i):
                gone[k : k + least] = [True] * least
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        out.append((i, len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _corpus(seed: int) -> list[tuple]:
    """Made-up documents that share passages of many lengths, with copies, loops and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abAB", k=draw.randint(1, 5)))
    passages = [[word() for _ in range(draw.randint(5, 60))] for _ in range(8)]
    docs = []
    for k in range(120):
        words: list[str] = []
        for _ in range(draw.randint(0, 5)):
            words += draw.choice(passages)[draw.choice([0, 0, 3]) :] if draw.random() < 0.6 else [word() for _ in range(draw.randint(1, 30))]
        docs.append((k, draw.choice([" ", "\n", " \t"]).join(words)))
    loop = " ".join(["x"] * 90)
    return [*docs, docs[7], (200, docs[9][1]), (201, None), (202, ""), (203, " \t\n"), (None, docs[3][1]), (None, docs[3][1]),
            (7, docs[11][1]), (300, loop), (301, loop + " y"), (302, "ab " * 70), (303, "ba " * 70)]


def test_equals_comparison_of_all_windows(spark):
    for seed, least in ((1, 10), (2, 25), (3, 50)):
        docs = _corpus(seed)
        out = R.without_repeated_passages(spark.createDataFrame(docs, SCHEMA), least).collect()
        got = sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in out), key=str)
        assert got == _brute(docs, least)
        assert any(r.n_removed for r in out)
        for r in out:
            assert sum(s["words"] for s in r.spans) == r.n_removed
            gone = {k for s in r.spans for k in range(s["start"], s["start"] + s["words"])}
            assert " ".join(w for k, w in enumerate((r.text or "").split()) if k not in gone) == r.kept_text


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, Spans int, _row string, _in string, first int"
    assert R.without_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{k}" for k in range(60))
    rows = R.without_repeated_passages(spark.createDataFrame([(1, text, 5, "r", "i", 7), (2, "z " + text, 5, "r", "i", 7)], schema)).orderBy("doc_id").collect()
    assert [(r.n_removed, r.kept_text, r._row, r._in, r["first"]) for r in rows] == [(0, text, "r", "i", 7), (60, "z", "r", "i", 7)]


def test_very_long_text_is_cut_whole(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300_000)]
    docs = [(1, " ".join(words[200_000:])), (2, " ".join(words))]
    rows = {r.doc_id: r.n_removed for r in R.without_repeated_passages(spark.createDataFrame(docs, SCHEMA)).select("doc_id", "n_removed").collect()}
    assert rows == {1: 0, 2: 100_000}


def test_run_hashes_and_minima():
    words = np.random.default_rng(1).integers(0, 4, 500).astype(np.uint64)
    for width in (1, 2, 7, 20, 50):
        hashes = R.run_hashes(words, width)
        runs = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
        assert len(hashes) == len(runs) and len(set(hashes.tolist())) == len(set(runs)) == len(set(zip(runs, hashes.tolist())))
        assert R.sliding_minima(words, width).tolist() == [min(r) for r in runs]
