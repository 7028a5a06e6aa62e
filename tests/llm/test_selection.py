"""Mixing, sharding, near duplicates, benchmark passages and quality, on small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneyloom.llm import decontamination, mixing, near_duplicates, quality, sharding
from moneyloom.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string"


def _text(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(words))


def _corpus(rows: int = 300, seed: int = 1) -> list[tuple]:
    """Made-up documents: a hot source, a null source, nulls, empty texts and repeated rows."""
    draw = random.Random(seed)
    out = [(k, _text(draw, draw.randint(1, 60)), "hot" if k % 3 else f"s{k % 7}") for k in range(rows)]
    return [*out, (None, "no id here", "hot"), (rows, None, None), (rows + 1, "", None), (rows + 2, " \t\n", "s1"), out[5], out[5]]


def test_mixture_meets_every_target(spark):
    docs = _corpus()
    rows = mixing.mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(rows) == len(docs)
    total = sum(r.size for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").split()) and r.taken == r.copies * r.size <= 2 * r.size
        by_source[r.source].append(r)
    targets = {s: rs[0].target for s, rs in by_source.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, rs in by_source.items():
        size = sum(r.size for r in rs)
        assert rs[0].source_size == size and targets[source] <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in rs) - targets[source]) <= max(r.size for r in rs) / 2
    # Sources below their limit get shares in proportion to their weights, dealt by name with null last.
    names = sorted(s for s in by_source if s is not None) + [None]
    free = [targets[s] / mixing.CYCLE[k % 3] for k, s in enumerate(names) if targets[s] < 2 * by_source[s][0].source_size - 1e-6]
    assert max(free) == pytest.approx(min(free))


def test_mixture_agrees_between_runs_and_layouts(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    one = Counter(mixing.mix_sources(docs).select("doc_id", "taken").collect())
    assert one == Counter(mixing.mix_sources(docs.repartition(7)).select("doc_id", "taken").collect())


def test_given_weights_and_source_without_weight(spark):
    docs = spark.createDataFrame([(k, "a b", "xyz"[k % 3]) for k in range(90)], SCHEMA)
    weights = spark.createDataFrame([("x", 1.0), ("y", 3.0)], "source string, weight double")
    taken = Counter()
    for r in mixing.mix_sources(docs, weights, share=0.5).collect():
        taken[r.source] += r.taken
    assert taken == {"x": 22, "y": 68, "z": 0} or taken == {"x": 24, "y": 68, "z": 0} or taken == {"x": 22, "y": 66, "z": 0}


def test_mixed_documents_repeat_and_keep_columns(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", k) for k in range(10)], SCHEMA + ", size int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.count() == 15 and set(mixed.columns) <= {*docs.columns}


def test_shards_hold_the_mixture(spark):
    docs = _corpus(400)
    rows = sharding.interleave_shards(spark.createDataFrame(docs, SCHEMA), shards=8).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter(docs)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [len(rs) for rs in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    for rs in shards.values():
        assert sorted(r.slot for r in rs) == list(range(len(rs)))
    for source, n in Counter(d[2] for d in docs).items():
        held = [sum(r.source == source for r in rs) for rs in shards.values()]
        assert max(abs(h - n / 8) for h in held) < 2


def test_fewer_documents_than_shards_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "s", 9), (2, "b", "s", 9)], SCHEMA + ", Shard int")
    rows = sharding.interleave_shards(docs, shards=5).collect()
    assert len({r.shard for r in rows}) == 2 and {r.slot for r in rows} == {0}


def test_components_of_long_path_star_and_loop(spark):
    path = [(k * 7919 % 1009, (k + 1) * 7919 % 1009) for k in range(300)]
    star = [(5_000, k) for k in range(5_001, 5_400)]
    found = connected_components(spark.createDataFrame([*path, *star, (9_000, 9_000)], "a long, b long")).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.root].add(r.node)
    assert sorted(map(len, groups.values())) == [301, 400]


def _brute_components(docs: list[tuple], percent: int) -> dict:
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    draw = random.Random(3)
    docs, base = [], _text(draw, 150).split()
    for k in range(260):  # near copies with 0 to 12 changed words, more than one block of them
        words = list(base)
        for _ in range(k % 13):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        docs.append((k, " ".join(words)))
    docs += [(1000 + k, _text(draw, draw.randint(1, 30))) for k in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "one two"), (2003, "ONE\ttwo"), (2004, "two one"), (2005, "word " * 70_000), (2006, "word " * 60_000)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string"), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute_components(docs, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_signatures_of_small_similar_sets_pass_the_check():
    draw = np.random.default_rng(3)
    larger = [draw.integers(0, 1 << 63, 5).astype(np.uint64) for _ in range(5_000)]
    one, other = (near_duplicates.packed_bits(near_duplicates.minima_of(sets)).view(np.uint64) for sets in (larger, [s[:4] for s in larger]))
    assert near_duplicates.estimated_similarity(one, other).min() >= 0.8 - near_duplicates.MARGIN


def test_bands_shared_by_chance_do_not_chain_unlike_texts(spark):
    draw = np.random.default_rng(5)
    unlike = [(k, [k, k + 1], draw.bytes(64)) for k in range(300)]
    same = draw.bytes(64)
    similar = [(1000 + k, [1000 + k, 1001 + k], same) for k in range(30)]
    frequent = [(2000 + k, [5000], draw.bytes(64)) for k in range(near_duplicates.LEAST_BLOCK + 1)]
    sets = spark.createDataFrame(unlike + similar + frequent, "_set long, _bands array<long>, _bits binary")
    groups = defaultdict(set)
    for row in near_duplicates.candidate_groups(sets, 80).collect():
        groups[row.root].add(row.node)
    assert sorted(map(sorted, groups.values())) == [[r[0] for r in similar], [r[0] for r in frequent]]


def test_one_document_of_each_group_stays(spark):
    same = "this text stands here in several copies of itself"
    rows = [(3, same, "a"), (2, same, "b"), (2, same, "b"), (None, same, "c"), (4, "", "a"), (5, None, "a"), (6, "another text", "a")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6] and kept.columns == ["doc_id", "text", "_source"]


def test_benchmark_passages_are_found_despite_changed_words(spark):
    draw = random.Random(8)
    items = [(k, _text(draw, 30)) for k in range(20)] + [(90, "short but whole"), (91, None), (92, "")]
    changed = items[4][1].split()
    changed[7] = changed[15] = changed[24] = "other"
    docs = [
        (1, _text(draw, 80) + " " + items[3][1].upper().replace(" ", ",  ") + " " + _text(draw, 50)), (2, " ".join(changed)),
        (3, items[5][1] + " " + items[6][1]), (4, _text(draw, 500)), (5, " ".join(items[7][1].split()[:9])), (6, None), (7, ""), (8, "Short, but whole"),
        (9, _text(draw, 40_000) + " " + items[8][1]), (3, items[5][1] + " " + items[6][1]),
    ]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlaps(*frames).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 3), (2, 4), (3, 5), (3, 6), (8, 90), (9, 8)]
    assert {r.doc_id: (r.matched_words, r.first_word) for r in found if r.doc_id < 3} == {1: (30, 80), 2: (27, 0)}
    clean = decontamination.without_benchmark(*frames)
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7]


@pytest.mark.parametrize("size", range(8, 21))
def test_some_seed_fits_every_accepted_change(size):
    equal = min(decontamination.LEAKED_WORDS, -(-4 * size // 5))
    kept = np.array([sum(1 << k for k in places) for places in combinations(range(size), equal)])
    fits = np.zeros(len(kept), bool)
    for seed in decontamination.SEEDS:
        for at in range(size - len(seed) + 1):
            window = int(seed[::-1], 2) << at
            fits |= kept & window == window
    assert fits.all()


def test_benchmark_passages_with_evenly_changed_words_are_found(spark):
    draw = random.Random(14)
    items = [(every, _text(draw, 59)) for every in (2, 3, 4, 5, 6)]
    docs = [(every, " ".join("other" if k % every == 1 else w for k, w in enumerate(text.split()))) for every, text in items]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found.collect()) == [(2, 2, 30), (3, 3, 39), (4, 4, 44), (5, 5, 47), (6, 6, 49)]


def test_short_items_are_found_whole(spark):
    draw = random.Random(21)
    texts = [_text(draw, 40).split() for _ in range(60)]
    items = [(k, " ".join(texts[k][5 : 5 + k % 9 + 1]).upper()) for k in range(30)] + [(40, "..."), (41, None), (42, "zz zz")]
    texts[50] = "zz a zz b".split()
    texts[51] = "b zz, ZZ zz".split()
    docs = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(99, None)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = {(k, k, k % 9 + 1, 5) for k in range(30)} | {(51, 42, 2, 1)}
    assert {(r.doc_id, r.item_id, r.matched_words, r.first_word) for r in found.collect()} == want


def test_labels_without_documents_leave_all_others_usable(spark):
    docs = spark.createDataFrame([(k, ("good text. " if k % 2 else "BAD!! ") * 9) for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(20_000)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, sample=150)
    assert len(model.labels) == 150


def test_clean_documents_stay_beside_leaked_ones_with_the_same_id_or_none(spark):
    draw = random.Random(15)
    item, *clean = (_text(draw, 30) for _ in range(4))
    docs = spark.createDataFrame([(None, item), (None, clean[0]), (None, None), (7, item), (7, clean[1]), (8, clean[2])], "doc_id long, text string")
    kept = decontamination.without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, clean[0]), (None, None), (7, clean[1]), (8, clean[2])])


def test_long_texts_with_few_words_in_common_places_are_clean(spark):
    draw = random.Random(12)
    words = _text(draw, 40).split()
    item, doc, phrase = (" ".join(draw.choices(words, k=n)) for n in (2_000, 3_000, 9))
    frames = spark.createDataFrame([(1, f"{phrase} {doc}"), (2, f"{doc} {' '.join(item.split()[700:720])}")], "doc_id long, text string"), \
        spark.createDataFrame([(1, f"{phrase} {item}")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(*frames).collect()
    assert [r.doc_id for r in found] == [2] and 20 <= found[0].matched_words < 25


def test_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 50)
    draw = random.Random(9)
    items = [(k, _text(draw, 20)) for k in range(12)]
    docs = spark.createDataFrame([(k, f"{_text(draw, 9)} {t}") for k, t in items], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(12)]


def _leaks_by_hand(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Every place of every item in every document, compared word by word."""
    found = set()
    for doc_id, text in docs:
        words = text.split()
        for item_id, item in items:
            wanted, best = item.split(), 0
            for first in range(-len(wanted) + 1, len(words)):
                score = same = high = kept = 0
                for k, word in enumerate(wanted):
                    equal = 0 <= first + k < len(words) and words[first + k] == word
                    score = max(0, score + (decontamination.EQUAL_WEIGHT if equal else -1))
                    same = same + equal if score else 0
                    if score > high:
                        high, kept = score, same
                best = max(best, kept)
            if best >= min(decontamination.LEAKED_WORDS, -(-4 * len(wanted) // 5)):
                found.add((doc_id, item_id, best))
    return found


@pytest.mark.parametrize("common", [0, 3, 10_000])
def test_benchmark_search_equals_comparing_everything(spark, monkeypatch, common):
    monkeypatch.setattr(decontamination, "COMMON_WINDOWS", common)
    draw = random.Random(31)
    phrase = "which of the following statements is true"
    items = [(k, " ".join([*phrase.split()[: draw.randint(0, 7)], *_text(draw, draw.randint(8, 13)).split()])) for k in range(30)]
    docs = []
    for k in range(60):
        words = draw.choice(items)[1].split()
        for place in draw.sample(range(len(words)), draw.randint(0, 4)):
            words[place] = "other"
        docs.append((k, " ".join([_text(draw, draw.randint(1, 9)), *words, phrase, _text(draw, 5)])))
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    wanted = _leaks_by_hand(docs, items)
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found.collect()} == wanted and 20 < len(wanted) < 70


def test_a_phrase_that_many_items_share_does_not_pair_them_with_every_document(spark):
    draw = random.Random(32)
    phrase = "which of the following statements is true about"
    items = [(k, f"{phrase} {_text(draw, 12)}") for k in range(300)]
    docs = [(k, f"{_text(draw, 20)} {phrase} {_text(draw, 20)}") for k in range(300)] + [(900, items[7][1])]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("_doc", F.col("doc_id"))
    wanted = spark.createDataFrame(items, "_item long, text string").select("_item", decontamination._words("text").alias("_words"))
    places, _ = decontamination._alignments(rows, wanted)
    assert places.count() < 300 and places.where("_doc = 900 and _item = 7 and first_word = 0").count() == 1


def test_quality_is_learned_from_labels(spark):
    draw = random.Random(4)
    docs, labels = [], []
    for k in range(600):
        good = draw.random() < 0.7
        text = _text(draw, draw.randint(20, 80))
        docs.append((k, text.capitalize() + "." if good else text.upper().replace(" ", "!! ")))
        labels.append((k, int(good)))
    docs += [(9_000, None), (9_001, ""), (None, "a text")]
    frame = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, quality_score double")
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(frame, known)
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(frame, model).where(quality.held_out()).collect()}
    right = [(scores[k] >= 0.3) == bool(q) for k, q in labels if k in scores]
    assert len(right) > 80 and sum(right) / len(right) > 0.95
    everything = quality.score_quality(frame, model).collect()
    assert len(everything) == len(docs) and all(0 <= r.quality_score <= 1 for r in everything)


def test_without_labels_every_document_is_accepted(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert quality.accepted_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        mixing.mix_sources(docs), mixing.mixed_documents(docs), sharding.interleave_shards(docs), near_duplicates.near_duplicate_components(docs),
        near_duplicates.without_near_duplicates(docs), decontamination.benchmark_overlaps(docs, items), quality.accepted_documents(docs, labels),
    ):
        assert result.count() == 0
