"""Hashes of words and word windows for many texts at once, with numpy inside Spark's tasks.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so memory stays
bounded whatever a batch holds; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15


def byte_class(spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags, set outside the given inclusive spans."""
    table = np.ones(256, dtype=bool)
    for first, last in spans:
        table[first : last + 1] = False
    return table


# Words of anything but ASCII white space, and words of digits, small letters and non-ASCII characters.
SPACED_WORDS = byte_class([(0x20, 0x20), (0x09, 0x0D)])
LETTER_WORDS = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all bits; distinct numbers stay distinct."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
        return x ^ (x >> _U64(31))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_powers = np.ones((2, 1), dtype=_U64)


def _powers_to(n: int) -> np.ndarray:
    """The powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n + n // 4), dtype=_U64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def hash_prefixes(codes: np.ndarray) -> Callable[[np.ndarray, int | np.ndarray], np.ndarray]:
    """Reads some bytes once and returns a function from starts and lengths to the hashes of these stretches."""
    up, down = _powers_to(len(codes) + 1)
    sums = np.concatenate((np.zeros(1, dtype=_U64), np.cumsum(_BYTE_VALUES[codes] * up[: len(codes)], dtype=_U64)))
    return lambda starts, lengths: scramble((sums[starts + lengths] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of a block of texts: where each stands in ``data``, and its hash.

    ``offsets[i]`` is the first word of text ``i``; the last entry is the number of words.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``n`` words inside one text, and the first word of each."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.empty(0, dtype=_U64), np.empty(0, dtype=np.int64)
        total = np.zeros(count, dtype=_U64)
        for k in range(n):
            total = total * _U64(_BASE) + self.hashes[k : k + count]
        # The last n - 1 words of a text start no window.
        inside = np.ones(count + n, dtype=bool)
        for k in range(1, n):
            ends = self.offsets[1:] - k
            inside[ends[(ends >= self.offsets[:-1])]] = False
        first = np.flatnonzero(inside[:count])
        return scramble(total[first] + _U64(n)), first


def read_words(texts: list[bytes], word_bytes: np.ndarray, hashed: bool = True, lower: bool = True) -> Words:
    """The words of several texts, A-Z lower-cased unless ``lower`` is off."""
    data = b"\n".join(texts)
    if lower:
        data = data.translate(_LOWER)
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word_bytes[codes], [False])).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    offsets = np.searchsorted(starts, text_starts)
    hashes = np.empty(0, dtype=_U64)
    if hashed and len(starts):
        hashes = hash_prefixes(codes)(starts, ends - starts)
    return Words(data, starts, ends, hashes, offsets)


def blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Groups texts, as UTF-8, into blocks of about ``BLOCK_BYTES``; a missing text is empty."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        encoded = (text or "").encode("utf-8")
        if block and size + len(encoded) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(encoded)
        size += len(encoded)
    if block:
        yield block
