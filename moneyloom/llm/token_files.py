"""Tokenise a corpus into packed binary files and read them back.

Layout of a file, numbers little-endian:

=========  ==================================================================
blocks     ids, each in ``bits`` bits; a block holds ``BLOCK`` ids and is filled up to whole bytes
documents  one record for each document: id (8 bytes), 1 if it has an id (1), number of ids (8)
offsets    place of each block (8 bytes each), then the end of the last one
footer     ``TOKPACK1``, then bits, BLOCK, documents, ids and blocks, 8 bytes each
=========  ==================================================================

Every id has the same width, so id ``k`` lies in block ``k // BLOCK`` at a known
bit, and numpy unpacks a block in a few array operations.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyloom.llm import files, tables as T
from moneyloom.sources import layers
from moneyloom.sources.tables import read_table

MAGIC = b"TOKPACK1"
BLOCK = 1 << 16
FOOTER = struct.Struct("<8s5q")
RECORD = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n", "<i8")])
#: Words whose ids a worker remembers, about 200 bytes each. When half of them are new, those that were not met meanwhile are forgotten.
REMEMBERED = 1_600_000
#: Bytes of text encoded together.
BATCH = 1 << 20
#: ASCII punctuation that always forms words of its own; an apostrophe may belong to a word.
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    raw = np.frombuffer(data, np.uint8)
    octets = np.zeros((n, 4), np.uint8)
    if bits % 8 == 0:
        octets[:, : bits // 8] = raw[: n * bits // 8].reshape(n, bits // 8)
    else:
        cells = np.unpackbits(raw, bitorder="little", count=n * bits).reshape(n, bits)
        octets[:, : (bits + 7) // 8] = np.packbits(cells, axis=1, bitorder="little")
    return octets.view("<u4").ravel()


class Encoder:
    """Ids of whole texts, as 4-byte numbers, from a ``tokenizers`` file.

    The tokenizer must drop white space and never join across it, as those with
    word ends do; a text's ids are then those of its words in a row, and each
    different word is encoded once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._ends = np.zeros(self.size, bool)
        for token, k in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self._ends[k] = token.endswith("</w>")
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of these words.

        Words of letters only are encoded in one go, as each ends with one
        word-end id; punctuation after them has ids of its own.
        """
        new = words.difference(self._known)
        if len(self._known) + len(new) > REMEMBERED // 2:
            self._earlier, self._known, new = self._known, {}, words
        known, earlier = self._known, self._earlier
        stems = {}
        for word in new:
            if word in earlier:
                known[word] = earlier[word]
                continue
            stem = word.rstrip(PUNCTUATION)
            if stem and stem.decode("utf-8").isalpha():
                stems[word] = stem
        plain = [s.decode("utf-8") for s in set(stems.values()) if s not in known]
        if plain:
            joined = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
            ids = np.array(joined[0].ids, "<u4")
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(plain):
                data, start = ids.tobytes(), 0
                for word, end in zip(plain, (4 * ends).tolist(), strict=True):
                    known[word.encode()] = data[start:end]
                    start = end
        for word in new:
            if word not in known:
                stem = stems.get(word)
                if stem in known:
                    tail = word[len(stem):]
                    if tail not in known:
                        known[tail] = self._whole(tail)
                    known[word] = known[stem] + known[tail]
                else:
                    known[word] = self._whole(word)

    def _whole(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """4-byte ids of each text, in order; none for null."""
        batch, held = [], 0
        for text in texts:
            batch.append((text or "").encode("utf-8", "replace"))
            held += len(batch[-1])
            if held > BATCH:
                yield from self._encode(batch)
                batch, held = [], 0
        yield from self._encode(batch)

    def _encode(self, batch: list[bytes]) -> Iterator[bytes]:
        words = [data.split() for data in batch]
        self._learn(set().union(*words))
        for row in words:
            yield b"".join(map(self._known.__getitem__, row))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """The worker's encoder; it outlives a task, so later tasks know the words of earlier ones."""
    return Encoder(path)


def write_file(uri: str, documents: Iterable[tuple[int | None, bytes]], bits: int) -> tuple[int, int]:
    """Write documents, given as id and 4-byte token ids, as one file; returns their number and that of all ids."""
    records, offsets, held, size, total = [], [0], [], 0, 0
    with files.create(uri) as out:
        def flush(last: bool) -> None:
            nonlocal held, size
            ids = np.frombuffer(b"".join(held), "<u4")
            whole = len(ids) if last else len(ids) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                data = pack(ids[at : min(at + BLOCK, whole)], bits)
                out.write(data)
                offsets.append(offsets[-1] + len(data))
            held, size = [ids[whole:].tobytes()], len(ids) - whole

        for doc_id, data in documents:
            n = len(data) // 4
            records.append((doc_id or 0, doc_id is not None, n))
            held.append(data)
            size, total = size + n, total + n
            if size >= BLOCK:
                flush(False)
        flush(True)
        out.write(np.array(records, RECORD).tobytes())
        out.write(np.array(offsets, "<i8").tobytes())
        out.write(FOOTER.pack(MAGIC, bits, BLOCK, len(records), total, len(offsets) - 1))
    return len(records), total


class TokenFile:
    """Random access to a packed file."""

    def __init__(self, uri: str) -> None:
        self._file = files.open_at(uri)
        end = self._file.size()
        magic, self.bits, self.block, docs, self.total, blocks = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a packed token file")
        at = end - FOOTER.size - 8 * (blocks + 1)
        self.offsets = np.frombuffer(self._read(at, 8 * (blocks + 1)), "<i8")
        self.documents = np.frombuffer(self._read(at - docs * RECORD.itemsize, docs * RECORD.itemsize), RECORD)

    def _read(self, at: int, n: int) -> bytes:
        self._file.seek(at)
        return self._file.read(n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids ``start`` to ``stop`` of the file; reads only the blocks that hold them."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        data = self._read(int(self.offsets[first]), int(self.offsets[last + 1] - self.offsets[first]))
        # Every block but the file's last holds a multiple of 8 ids, so blocks follow each other without gaps.
        held = min(self.total, (last + 1) * self.block) - first * self.block
        return unpack(data, held, self.bits)[start - first * self.block : stop - first * self.block]

    def each(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """All documents in order, read a few blocks at a time."""
        at = base = 0
        ready = np.empty(0, "<u4")
        for doc_id, has_id, n in self.documents.tolist():
            if at + n > base + len(ready):
                base, ready = at, self.ids(at, min(self.total, max(at + n, at + 16 * self.block)))
            yield (doc_id if has_id else None), ready[at - base : at - base + n]
            at += n


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents in ascending ``doc_id`` order (null first) into packed files under ``folder``.

    A null text counts as empty.  ``end_id`` closes every document.  Returns the
    stored list of files: place in the order, path, documents and ids.  Rows of
    one ``doc_id`` stand next to each other, ordered by text.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer)
        bits = max(encoder.size - 1, end_id).bit_length()
        closing = np.array([end_id], "<u4").tobytes()
        rows = ((None if pd.isna(i) else int(i), ids + closing)
                for b in batches for i, ids in zip(b["doc_id"].array, encoder.encode(b["text"].array), strict=True))
        first = next(rows, None)
        if first is not None:
            path = files.new_name(folder, ".tok")
            n, total = write_file(path, _again(first, rows), bits)
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "documents": [n], "ids": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return T.stored(ordered.mapInPandas(encode, "part int, path string, documents long, ids long"), "token-file-list")


def _again(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_documents(listed: DataFrame, result: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """Read packed files back: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and what ``result`` makes of the ids."""
    names = [c.split()[0] for c in schema.split(",")]
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = listed.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                rows = []
                for doc_id, ids in TokenFile(path).each():
                    rows.append((doc_id, start, len(ids), *result(ids)))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _frame(rows, names)
                        rows = []
                yield _frame(rows, names)

    return placed.repartition(max(1, listed.count())).mapInPandas(read, f"doc_id long, start long, n_tokens long, {schema}")


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", *names])
    return frame.astype({"doc_id": "Int64"})


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token files and check them: place, length and checksum of each document's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    listed = write_token_files(read_table(spark, data_dir, "documents"), layers.fresh_run_dir(spark, "token-files"), tokenizer)
    return read_documents(listed, lambda ids: (zlib.crc32(np.ascontiguousarray(ids, "<u4")),), "ids_crc32 long")
