"""Words of whole texts as 64-bit numbers, found with numpy for many texts at once.

Letters A-Z count as a-z unless asked otherwise; a word is a run of bytes other than the six ASCII
white-space characters.  A word's number is a polynomial hash of its bytes,
read off running sums, so the cost is a few array operations for each byte of
text and does not depend on how many different words there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once; longer texts are cut at white space, which leaves their words as they are.
CHUNK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes words; keeps the powers it needs between calls."""

    def __init__(self, fold: bool = True) -> None:
        self._fold = fold
        self._up = self._down = np.empty(0, np.uint64)

    def _piece(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start places of the words of one buffer."""
        raw = np.frombuffer(data, np.uint8)
        n = len(raw)
        if n + 1 > len(self._up):
            self._up, self._down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        word = (raw != 32) & ((raw < 9) | (raw > 13))
        edge = np.flatnonzero(np.diff(word.astype(np.int8), prepend=0, append=0))
        start, end = edge[::2], edge[1::2]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=total[1:])
        return mix((total[end] - total[start]) * self._down[start]), start

    def buffer(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start places of the words of a buffer of any length, hashed piece by piece."""
        hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for piece in _cut(data):
            found, start = self._piece(piece)
            hashes.append(found)
            starts.append(start + at)
            at += len(piece)
        return np.concatenate(hashes), np.concatenate(starts)

    def words(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text the hashes of its words in order; none for null."""
        batch: list[bytes] = []
        held = 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            data = data.lower() if self._fold else data
            if len(data) > CHUNK:
                yield from self._flush(batch)
                batch, held = [], 0
                yield self.buffer(data)[0]
                continue
            batch.append(data)
            held += len(data) + 1
            if held > CHUNK:
                yield from self._flush(batch)
                batch, held = [], 0
        yield from self._flush(batch)

    def _flush(self, batch: list[bytes]) -> Iterator[np.ndarray]:
        if batch:
            hashes, start = self._piece(b"\n".join(batch))
            ends = np.cumsum([len(b) + 1 for b in batch])
            yield from np.split(hashes, np.searchsorted(start, ends[:-1]))


def _cut(data: bytes) -> Iterator[bytes]:
    """Pieces of about ``CHUNK`` bytes that end where a word ends."""
    at = 0
    while at < len(data):
        end = min(len(data), at + CHUNK)
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield data[at:end]
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``width`` words; of the whole text where it has fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = words[:n].copy()
    for k in range(1, width):
        out = mix(out + np.uint64(k)) ^ words[k : k + n]
    # A short text's run never equals a full one.
    return np.unique(mix(out + np.uint64(width)))
