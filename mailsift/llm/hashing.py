"""Word and n-gram hashes of many texts at once.

Texts reach Python as Arrow buffers; words are found and hashed with array
operations over the bytes of a whole chunk of rows, never word by word. A-Z
count as a-z. Equal words have equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Which bytes belong to a word: all but ASCII white space, or ASCII letters, digits and all beyond ASCII.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
LETTER_OR_DIGIT = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every input bit spread over all output bits (one-to-one)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]


class _Powers:
    """Powers of a number modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, _CHUNK_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def chunks(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text is a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all ``texts``, in order, and where each text's begin.

    The second array has one entry more than there are texts, so the words of
    text ``i`` are ``hashes[first[i]:first[i + 1]]``. A null text has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = inside[raw]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]  # a word never runs from one text into the next
    opens[edges] = word[edges]
    closes[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[raw] * _UP.upto(n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _DOWN.upto(n)[starts])
    return hashes, np.searchsorted(starts, bounds).astype(np.int64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, as long as ``n`` are left."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mixed(total)


def in_order(wanted: list[int], words: list[int]) -> int:
    """How many of the ``wanted`` words stand in ``words`` in the same order."""
    longest = [0] * (len(wanted) + 1)
    for word in words:
        before = 0
        for k, own in enumerate(wanted, 1):
            before, longest[k] = longest[k], before + 1 if word == own else max(longest[k], longest[k - 1])
    return longest[-1]
