"""The source audit against plain counting with exact whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from moneyloom.llm import source_audit as A

SCHEMA = "doc_id long, text string, lang string, source string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _brute(docs: list[tuple], least: int, most: int) -> set[tuple]:
    cells, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        cells[lang or "", source or ""].update(_terms(text))
        held[lang or ""].update(set(_terms(text)))
    out = set()
    for lang in {g[0] for g in cells}:
        kept = [t for t, n in held[lang].items() if n >= least]
        of_lang = Counter()
        sources = {s: c for (at, s), c in cells.items() if at == lang}
        for c in sources.values():
            of_lang.update(c)

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        q_lang, by_source = shares(of_lang), {s: shares(c) for s, c in sources.items()}
        for s, p in by_source.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in by_source.items() if o != s]
            own = [((p[t] - q_lang[t]) ** 2 // q_lang[t], t) for t in kept if sources[s][t] and p[t] > q_lang[t]]
            for part, rows, top in (("pair", pairs, len(pairs)), ("term", own, most)):
                ranked = sorted(rows, key=lambda r: (-r[0], r[1].encode()))[:top]
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def _corpus(rows: int, seed: int) -> list[tuple]:
    """Made-up texts with a hot source, odd bytes, long terms that differ late, and rows without text or names."""
    draw = random.Random(seed)
    long = "x" * 70
    words = ["the", "The", "THE", "été", "ÉTÉ", "naïve-ness", "a1b", "日本語", "abcdefgh", "abcdefghi", "ABCDEFGHij", long, long + "a", long + "b", "don't", "_z_"]
    words += ["".join(draw.choices("abcde", k=draw.randint(1, 12))) for _ in range(60)]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(0, 30))), draw.choice(["en", "en", "fr", None]), "hot" if k % 3 == 0 else f"s{k % 5}") for k in range(rows)]
    return [*docs, docs[4], docs[4], (900, None, "en", "silent"), (901, "", "xx", "one"), (902, "12 34", "xx", None), (903, "\x00 a\x00b", "en", "s1")]


def test_equals_plain_counting(spark):
    for rows, seed, least, most in ((150, 1, 3, 200), (400, 2, 5, 7)):
        docs = _corpus(rows, seed)
        found = A.source_divergence(spark.createDataFrame(docs, SCHEMA).repartition(5), least, most)
        got = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
        assert len(got) == len(set(got)) and set(got) == _brute(docs, least, most)


def test_slices_add_up():
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("AbcÉ.", k=draw.randint(1, 90))) for _ in range(40)).encode() for _ in range(50)]
    groups = np.sort(np.array([draw.randint(0, 3) for _ in texts]))
    group, count, documents, terms = A._slice_counts(texts, groups)
    want, held = Counter(), Counter()
    for text, g in zip(texts, groups.tolist()):
        want.update((g, t) for t in _terms(text.decode()))
        held.update({(g, t) for t in _terms(text.decode())})
    keys = list(zip(group.tolist(), terms.to_pylist()))
    assert dict(zip(keys, count.tolist())) == want and dict(zip(keys, documents.tolist())) == held and len(keys) == len(want)


def test_no_documents(spark):
    assert A.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
