"""Phrases against plain counting, and the automata that carry the counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from moneyloom.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string"


def _brute(docs: list[tuple], least: int, most: int) -> list[tuple]:
    runs = defaultdict(Counter)
    for _, text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            runs["und" if lang is None else lang].update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, f in runs.items():
        total = sum(c for run, c in f.items() if len(run) == 1)
        rows = []
        for run, a in f.items():
            if len(run) == 1 or a < least:
                continue
            if len(run) == 2 and any(len(o) == 3 and run in (o[:2], o[1:]) and c >= least and 100 * c >= 50 * a for o, c in f.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[run[:k]] * f[run[k:]]), k, f[run[:k]], f[run[k:]]) for k in range(1, len(run)))
            rows.append((-score, -a, " ".join(run).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def _corpus(seed: int, rows: int = 300) -> list[tuple]:
    """Made-up texts with set phrases, one word that is everywhere, odd separators and rows without text or language."""
    draw = random.Random(seed)
    words = ["The", "the", "of", "New", "York", "City", "é a", "日本", "x\x00y", *("".join(draw.choices("abc", k=2)) for _ in range(9))]
    fixed = ["new york city", "New  York", "state of\tthe art", "hot hot hot hot"]
    docs = []
    for k in range(rows):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 25))]
        docs.append((k, "".join(p + draw.choice([" ", " ", " ", " ", ", ", "\n", ".", "\t"]) for p in parts), draw.choice(["en", "en", "fr", None])))
    return [*docs, docs[3], docs[3], (900, None, "en"), (901, "", None), (902, " .. ", "xx")]


def test_equals_plain_counting(spark):
    for seed, least, most in ((1, 10, 2000), (2, 3, 25)):
        docs = _corpus(seed)
        found = P.phrase_scores(spark.createDataFrame(docs, SCHEMA).repartition(5), least, most)
        got = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
        assert got == _brute(docs, least, most) and len(got) > 20


def test_automata_are_read_back_and_united():
    draw = np.random.default_rng(4)
    total = Counter()
    held = P._EMPTY
    for _ in range(3):
        paths = tuple(draw.integers(0, 5, 4000).astype(np.uint64) for _ in range(3))
        total.update(zip(*(p.tolist() for p in paths)))
        paths, weights = P.summed_paths(paths, draw.integers(1, 2, 4000))
        weights = weights * 100
        states = P.written_states(paths, weights, (paths[1] > 2).astype(np.int64))
        assert states.num_rows == 10
        back = P.read_states(states)
        back = P.summed_paths(*back)
        assert all(np.array_equal(a, b) for a, b in zip((*back[0], back[1]), (*paths, weights)))
        parts = P.read_states(states.slice(0, 4)), P.read_states(states.slice(4))
        held = P.union(held, P.union(*parts))
    assert dict(zip(zip(*(p.tolist() for p in held[0])), held[1].tolist())) == {k: 100 * n for k, n in total.items()}


def test_no_documents(spark):
    assert P.phrase_scores(spark.createDataFrame([], SCHEMA)).count() == 0
