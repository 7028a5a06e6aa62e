"""Token files, web archives, main text, likelihood and vector search, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moneyloom.llm import likelihood, main_text, token_files, vector_search, web_archive
from moneyloom.llm.page_blocks import features_of, page_blocks
from moneyloom.llm.words import WordHasher, shingles

ODD_TEXTS = (
    "Don't stop, it's 12.5% of <|endoftext|> all!!", "İstanbul ÉCOLE école ß", "a b c", "...", "", None, "'s 's, x'", "日本語 text、 mixed",
    "word," * 3_000, "tab\tand\nline\r\x0b\x0cfeed \x1c odd", "###a%%% b&&& C$$$", "🙂🙂 ok🙂",
)


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("remembered", [token_files.REMEMBERED, 12])
def test_encoder_equals_the_tokenizer_on_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    monkeypatch.setattr(token_files, "BATCH", remembered)
    encoder = token_files.Encoder(_tokenizer_file())
    for _ in range(2):  # the second time all words are known
        for text, data in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS), strict=True):
            assert np.frombuffer(data, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 31])
def test_packed_file_round_trip_and_random_access(scratch_dir, bits):
    draw = np.random.default_rng(bits)
    docs = [(k if k % 3 else None, draw.integers(0, 1 << bits, n).astype("<u4")) for k, n in enumerate([0, 5, 70_000, 1, 0, 140_000, 3])]
    path = f"{scratch_dir}/a/ids.tok"
    token_files.write_file(path, ((i, ids.tobytes()) for i, ids in docs), bits)
    held = token_files.TokenFile(path)
    assert [(i, ids.tolist()) for i, ids in held.each()] == [(i, ids.tolist()) for i, ids in docs]
    everything = np.concatenate([ids for _, ids in docs])
    for start, stop in ((0, 1), (65_535, 65_537), (100_000, 200_000), (len(everything) - 2, len(everything)), (9, 9)):
        assert (held.ids(start, stop) == everything[start:stop]).all()


def test_token_files_hold_all_documents_in_order(spark, scratch_dir):
    rows = [(k * 37 % 101, ODD_TEXTS[k % len(ODD_TEXTS)]) for k in range(101)] + [(None, "no id"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    listed = token_files.write_token_files(docs, scratch_dir, _tokenizer_file())
    found = token_files.read_documents(listed, lambda ids: (zlib.crc32(np.ascontiguousarray(ids, "<u4")),), "crc long").collect()
    encoder = token_files.Encoder(_tokenizer_file())
    want = Counter()
    for doc_id, text in rows:
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        want[doc_id, len(ids), zlib.crc32(ids)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.crc) for r in found) == want
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert [r.doc_id for r in found] == [None, *sorted(r[0] for r in rows if r[0] is not None)]


def test_archives_round_trip(spark, scratch_dir):
    long, bad = "<p>é" + "x" * 1_000, "<p>\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a.example/x?y=1", long), (2, "http://b.example/\r\nevil: 1", long), (3, None, long), (4, "http://[bad", bad), (5, "u", bad), (6, "u", None), (7, "u", ""), (None, "u", long)]
    listed = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), scratch_dir)
    captures = web_archive.assemble_captures(web_archive.read_records(listed, payloads=True)).collect()
    found = {}
    for c in captures:
        about = c.metadata.fields
        found[int(about["page-id"]) if "page-id" in about else None] = (c.response.record_type, about.get("refers-to-page"), c.response.payload, c.response.payload_bytes, c.response.payload_digest)
        assert c.request.target_uri == c.response.target_uri and c.response.status == 200
    assert len(captures) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = page_id in (1, 2, None)
        assert found[page_id] == ("revisit" if again else "response", "3" if again else None, None if again else data, len(data), hashlib.sha1(data).hexdigest())


def _foreign_record(kind: str, name: str, tied: list[str], block: str, **more: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", "WARC-Date: 2024-01-01T00:00:00Z", *[f"WARC-Concurrent-To: <urn:{t}>" for t in tied]]
    head += [f"{k.replace('_', '-')}: {v}" for k, v in more.items()]
    return gzip.compress("\r\n".join([*head, f"Content-Length: {len(block)}", "", block, "", ""]).encode())


def test_archives_with_links_in_other_directions(spark, scratch_dir):
    """Made-up records as other crawlers write them."""
    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>a"
    path = f"{scratch_dir}/other.warc.gz"
    with open(path, "wb") as out:
        out.write(b"".join([
            _foreign_record("warcinfo", "w", [], "software: x\r\n"), _foreign_record("response", "dns", [], "20240101\r\na.example. 60 IN A 1.2.3.4", Content_Type="text/dns"),
            _foreign_record("request", "q1", [], "GET / HTTP/1.1\r\n\r\n"), _foreign_record("response", "r1", ["q1"], page),
            _foreign_record("metadata", "m1", ["q1"], "one: 1\r\nboth: first\r\n"), _foreign_record("metadata", "m2", ["r1", "q1"], "two: 2\r\nboth: second\r\n"),
            _foreign_record("revisit", "r2", [], "", WARC_Payload_Digest="sha1:" + "A" * 32), _foreign_record("revisit", "r3", [], "", WARC_Payload_Digest="md5:00"),
            _foreign_record("metadata", "alone", ["gone"], "x: y\r\n"),
        ]))
    records = web_archive.read_records(spark.createDataFrame([(path,)], "path string"))
    found = {r.record_id: r for r in web_archive.assemble_captures(records).collect()}
    assert sorted(found) == ["urn:r1", "urn:r2", "urn:r3"]
    first = found["urn:r1"]
    assert first.request.record_id == "urn:q1" and first.metadata.record_id == "urn:m1"
    assert first.metadata.fields == {"one": "1", "two": "2", "both": "first"} and first.response.payload_bytes == 4
    assert [(found[k].metadata, found[k].response.payload_digest) for k in ("urn:r2", "urn:r3")] == [(None, "0" * 40), (None, None)]


def test_archive_records_can_be_read_one_by_one(spark, scratch_dir):
    listed = web_archive.write_archives(spark.createDataFrame([(1, "http://a.example/", "<p>a")], "page_id long, url string, html string"), scratch_dir)
    with open(listed.first().path, "rb") as archive:
        text = gzip.decompress(archive.read()).decode()
    assert text.count("WARC/1.1\r\n") == 3 and text.count("WARC-Concurrent-To") == 2


def test_field_labels_made_up_pages_it_has_not_seen():
    field, right, total = main_text.trained_field(), 0, 0
    for html in main_text.labelled_pages(100, seed=77):
        blocks = page_blocks(html)
        labels = field.decode(list(features_of(blocks)))
        right += sum(label == (b.mark == "main") for label, b in zip(labels, blocks, strict=True))
        total += len(blocks)
    assert right / total > 0.98


def test_viterbi_finds_the_best_labelling():
    field = main_text.ChainField({"a": (0.0, 1.0), "b": (0.7, 0.0), "c": (0.0, 0.2)}, ((0.5, -0.4), (-0.3, 0.6)))
    blocks = [["a"], ["b"], ["c"], ["b", "unknown"], ["a", "c"], ["b"]]

    def score(labels):
        own = sum(field.weights[f][y] for block, y in zip(blocks, labels, strict=True) for f in block if f in field.weights)
        return own + sum(field.follows[x][y] for x, y in zip(labels, labels[1:]))

    every = [[n >> k & 1 for k in range(len(blocks))] for n in range(1 << len(blocks))]
    assert score(field.decode(blocks)) == pytest.approx(max(map(score, every)))


def test_main_text_of_odd_pages(spark):
    page = (
        "<html><head><title>Title</title><style>p{}</style><script>var a='</p><p>no';</script></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>"
        "<div class=cookie-notice>We use cookies.</div><article><h1>A &amp;  B</h1><p><b>First\n line.<br>Still it.<p>Second &lt;one&gt; here.</p><div class='ad'>Buy this now.</div></article>"
        "<section class='comments'><p>Nice article, thanks.</p></section><footer>&copy; Site</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<<<>"), (5, f"<article><p>{'long text. ' * 50_000}</p></article>")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, text string")).collect()}
    assert found[1] == "A & B\n\nFirst line. Still it.\n\nSecond <one> here."
    assert found[2] == found[3] == "" and len(found[5]) == 11 * 50_000 - 1


def test_word_hashes_follow_the_words():
    texts = ["The  the\tTHE", "é É", "", None, "x" * 3_000_000 + " the", " lead", "the"]
    found = [w.tolist() for w in WordHasher().words(texts)]
    assert [len(f) for f in found] == [3, 2, 0, 0, 2, 1, 1]
    assert len({*found[0], found[4][1], found[6][0]}) == 1 and found[1][0] != found[1][1]
    assert len(shingles(np.arange(10, dtype=np.uint64), 5)) == 6 and len(shingles(np.arange(3, dtype=np.uint64), 5)) == 1


def test_likelihood_beats_single_words_and_counts_exactly(spark):
    draw = random.Random(6)
    follow = {w: draw.sample(range(50), 3) for w in range(50)}  # a made-up language: each word allows three next ones
    docs = []
    for k in range(4_900):
        word, words = draw.randrange(50), []
        for _ in range(draw.randint(0, 60)):
            word = draw.choice(follow[word])
            words.append(f"W{word}")
        docs.append((k, " ".join(words)))
    docs += [(5_000, None), (5_001, "never seen words"), (None, "w1 w2")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    training = frame.where(~likelihood.held_out())
    counts = likelihood.word_counts(training)
    found = {r.doc_id: r for r in likelihood.score_texts(frame, counts, likelihood.fit_classes(training, counts)).collect()}

    tokens = {i: [*(t or "").lower().split(), "</end>"] for i, t in docs}
    held = {i for i in tokens if i is not None and zlib.crc32(str(i).encode()) % 5 == 1}
    seen = Counter(w for i, words in tokens.items() if i not in held for w in words)
    norm = math.log10(seen.total() + 0.5 * (len(seen) + 1))
    for i, words in tokens.items():
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in seen for w in words))
        assert found[i].base_score == pytest.approx(sum(math.log10(seen[w] + 0.5) - norm for w in words))
    assert sum(found[i].score for i in held) > 0.9 * sum(found[i].base_score for i in held)


def test_word_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(k, "a b c a a " + f"rare{k} x y") for k in range(50)], "doc_id long, text string")
    counts = likelihood.word_counts(docs)
    model = likelihood.fit_classes(docs, counts)
    within = np.bincount(model.classes[:-1], weights=model.counts / model.class_counts[model.classes[:-1]], minlength=likelihood.CLASSES)
    assert np.allclose(within[within > 0], 1)
    rare = [r.n for r in counts.collect() if r.n < likelihood.LEAST_COUNT]
    share = sum(n - likelihood.DISCOUNT for n in rare) + likelihood.DISCOUNT * model.rare_types + 1
    assert share == pytest.approx(model.class_counts[-1])
    assert np.allclose(np.exp(model.log_classes(np.array([[0, 5], [1, 6], [2, 7], [3, 8]]))).sum(axis=1), 1, atol=1e-4)


def _brute_search(rows, best):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, q in whole.items():
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole.items() if j != i)[:best]
            out += [(i, k, j, -s) for k, (s, j) in enumerate(scores, start=1)]
    return sorted(out)


@pytest.mark.parametrize("rows", [5, 700])
def test_vector_search_equals_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_search, "PART", 150)
    monkeypatch.setattr(vector_search, "BROADCAST_QUERIES", 3)
    draw = random.Random(rows)
    data = [(k, [draw.gauss(0, 0.2) for _ in range(12)]) for k in range(rows)]
    data += [(rows + k, data[1][1]) for k in range(30)]  # ties
    data += [(10_000, None), (10_100, [None] * 12), (10_200, [math.nan] * 12), (10_300, [math.inf] * 12), (None, data[2][1]), (10_400, [0.0] * 12)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    found = vector_search.top_products(vector_search.build_index(vectors, 12), vectors.where("vec_id % 100 = 0"), 12)
    assert sorted(map(tuple, found.collect())) == _brute_search(data, 10)


def test_vectors_without_components_score_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/embeddings.parquet"
    spark.createDataFrame([(k, []) for k in range(30)], "vec_id long, embedding array<float>").write.parquet(path)
    found = vector_search.nearest_vectors(spark, scratch_dir).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(found)] == [(0, k, k, 0) for k in range(1, 11)]


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = vector_search.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    counts = likelihood.word_counts(docs)
    for result in (
        token_files.read_documents(token_files.write_token_files(docs, scratch_dir, _tokenizer_file()), lambda ids: (0,), "crc long"),
        web_archive.assemble_captures(web_archive.read_records(web_archive.write_archives(pages, scratch_dir))), main_text.extract_main_text(pages),
        likelihood.score_texts(docs, counts, likelihood.fit_classes(docs, counts)), vector_search.top_products(vector_search.build_index(vectors, 0), vectors, 0),
    ):
        assert result.count() == 0


def test_pipeline_stages_pass_on_whole_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    sharded = corpus_pipeline.run(spark, odd_dir)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert 0 < sharded.select("doc_id").distinct().count() < docs.count()
    assert sharded.select(*docs.columns).distinct().join(docs.distinct(), docs.columns, "left_semi").count() > 0


def test_made_up_strings_score_below_real_rare_words(spark):
    draw = random.Random(12)
    parts = ["ber", "lin", "ta", "mo", "ren", "sul", "ka", "vid", "on", "est"]

    def word() -> str:
        return "".join(draw.choices(parts, k=draw.randint(2, 4)))

    docs = [(k, " ".join(word() for _ in range(40))) for k in range(600)]
    training = spark.createDataFrame(docs, "doc_id long, text string")
    counts = likelihood.word_counts(training)
    model = likelihood.fit_classes(training, counts)
    seen = {w for _, t in docs for w in t.split()}
    once = [w for w, n in Counter(w for _, t in docs for w in t.split()).items() if n == 1][:20]
    unseen = [w for w in (word() for _ in range(9000)) if w not in seen][:20]
    noise = ["".join(draw.choices("qwxzjkpvbg", k=9)) for _ in range(20)]
    texts = [(1, " ".join(once)), (2, " ".join(unseen)), (3, " ".join(noise)), (4, " ".join(noise) + " \t"), (5, None)]
    score = {r.doc_id: r.score for r in likelihood.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), counts, model).collect()}
    assert len(once) == len(unseen) == 20
    assert score[5] > score[1] > score[2] > score[3] + 20 and score[3] == pytest.approx(score[4])


def test_spelling_gives_each_string_its_share():
    texts = ["Ab ba", None, "", "a\tÉ  b"]
    pairs = likelihood.letter_pairs(texts)
    assert pairs.sum() == 3 + 3 + 2 + 3 + 2 and pairs[32 * 256 + ord("a")] == 2 and pairs[32 * 257] == 0
    model = likelihood.ClassModel(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)), 0, 0, np.zeros((likelihood.ROWS + 1, likelihood.CLASSES)), pairs)
    table = model.spelling()
    assert np.allclose((10 ** table.reshape(256, 256)).sum(axis=1)[[33, 97, 200]], 1)
    scores = likelihood.spelling_scores(texts, table)
    assert len(scores) == 5 and scores[0] == pytest.approx(table[32 * 256 + 97] + table[97 * 256 + 98] + table[98 * 256 + 32])


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><article><h1>Head</h1><p>Some text.</p></article>", "<title>T</title><meta x=y><style>p {}</style><p>Head<p>Some text.",
    "<head><title>T</title></head><body><p>Head</p><p>Some text.</p></body>",
])
def test_head_ends_with_the_first_visible_element(page):
    assert [b.text for b in page_blocks(page)] == ["Head", "Some text."]


def test_deeply_nested_page_is_read_in_order():
    blocks = page_blocks("".join(f"<div class=c{k % 9}>t{k} " for k in range(50_000)) + "</div>" * 60_000)
    assert len(blocks) == 50_000 and blocks[-1].text == "t49999"


def test_pipeline_stages_pass_other_columns_through(spark, sf0001):
    """Columns named like those that stages make for themselves come out as they went in."""
    names = ["size", "_key", "_before", "_rank", "_row", "_copy", "_part", "Slot x"]
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text", "lang", "source", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, sf0001)
        assert rows.columns == docs.columns + (["shard", "slot"] if name == "shards" else [])
        found = rows.select("doc_id", *[f"`{n}`" for n in names]).collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)
