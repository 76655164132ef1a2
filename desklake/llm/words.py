"""Words of Arrow text columns as 64-bit numbers, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and return, with A-Z
in lower case. Equal words get equal numbers; different words collide with a chance of about one in
10**17 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes hashed at a time; a chunk only ends between words.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, CHUNK * 2), _powers(_BASE_INVERSE, CHUNK * 2)


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words of a string column, and the offsets of each text's words (one more than
    texts). NULL texts have no words."""
    return word_spans(texts)[:2]


def word_spans(texts: pa.Array, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """As ``word_numbers``, and the bytes of all texts in lower case with each word's start and end. ``gap`` tells of
    each byte whether it parts words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.uint8), none, none
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    numbers = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        lo = starts[first]
        last = max(np.searchsorted(ends, lo + CHUNK, "right"), first + 1)
        hi = ends[last - 1]
        n = hi - lo
        powers, inverses = (_POWERS, _INVERSES) if n < len(_POWERS) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data[lo:hi]] * powers[:n], out=sums[1:])
        a, b = starts[first:last] - lo, ends[first:last] - lo
        numbers[first:last] = (sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64)
        first = last
    return mix(numbers), np.searchsorted(starts, offsets).astype(np.int64), _LOWER[data], starts, ends


def each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word numbers of one text after the other."""
    numbers, offsets = word_numbers(texts)
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield numbers[a:b]
