"""Sets of hashed word shingles, computed with array operations over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    """A random number for each byte, the same for A-Z and a-z, and 0 for ASCII white space."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_VALUES = _byte_values()
_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and how many words begin before each of ``starts``, where new texts begin."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    values = _VALUES[data]
    inside = values != 0
    new = np.zeros(n + 1, bool)
    new[starts] = True
    before = np.concatenate(([False], inside))
    begin = np.flatnonzero(inside & (~before[:-1] | new[:-1]))
    end = np.flatnonzero(inside & (np.append(~inside[1:], True) | new[1:]))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:n], dtype=np.uint64)))
    return _mixed((sums[end + 1] - sums[begin]) * down[begin]), np.searchsorted(begin, starts)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in pieces that end at white space."""
    at = 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data) and _VALUES[data[end]] != 0:
            end += 1
        yield data[at:end]
        at = end


def _sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    n = max(0, len(words) - size + 1)
    factors = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled += words[k : k + n] * factors[k]
    rolled = _mixed(rolled)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        count = last - first
        if count >= size:
            yield np.unique(rolled[first : last - size + 1])
        elif count:
            few = (words[first:last] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield _mixed(np.array([few], np.uint64))
        else:
            yield np.array([], np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text without NULLs, the ascending distinct 64-bit hashes of its shingles of ``size`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer words is one shingle; one
    without words has none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.array([], np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK, "right")) - 1)
        stop = min(stop, len(texts))
        block = data[offsets[row] : offsets[stop]]
        if len(block) <= _BLOCK:
            words, bounds = _word_hashes(block, offsets[row : stop + 1] - offsets[row])
        else:
            words = np.concatenate([_word_hashes(p, np.zeros(1, np.int64))[0] for p in _pieces(block)])
            bounds = np.array([0, len(words)])
        yield from _sets(words, bounds, size)
        row = stop


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit id of a whole set."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)
