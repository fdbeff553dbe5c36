"""Vectorised word and shingle hashing over Arrow string columns.

Words are the runs between ASCII white space, with A-Z lower-cased.  A word's
64-bit hash is a polynomial over its bytes: one running sum over the buffer
gives the hash of every word without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes of words made of letters and digits; all non-ASCII characters count as letters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_LOWER = _BYTE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n positions."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of whole texts of about
    `limit` bytes.  Null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        end = min(end, n)
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def words(raw: np.ndarray, offsets: np.ndarray, *, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word index
    (one entry more than texts)."""
    starts, (hashes,) = stems(raw, offsets, ~_SPACE, fold_case=fold_case)
    return hashes, np.searchsorted(starts, offsets)


def stems(
    raw: np.ndarray, offsets: np.ndarray, of_word: np.ndarray, sizes: tuple[int, ...] = (), *, fold_case: bool = True
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where words begin, then hashes of the words and of their first `size` bytes
    for each of `sizes`.  A word that is no longer than a size has 0 there.  Without
    `fold_case`, a word's capitals count."""
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.int64), [np.zeros(0, np.uint64)] * (1 + len(sizes))
    power, inverse = _power_tables(n)
    inside = of_word[raw]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if fold_case else _BYTE)[raw] * power[:n], dtype=np.uint64, out=total[1:])
    hashes = [mix((total[ends] - total[starts]) * inverse[starts])]
    for size in sizes:
        stem = (total[np.minimum(starts + size, n)] - total[starts]) * inverse[starts]
        hashes.append(np.where(ends - starts > size, mix(stem + np.uint64(size)), np.uint64(0)))
    return starts, hashes


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its `size`-word shingles.
    A text with fewer words, but some, has its whole word sequence as one."""
    for _, raw, offsets in chunks(texts):
        hashes, first = words(raw, offsets)
        total = len(hashes)
        run = np.zeros(total, np.uint64)
        padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
        for j in range(size):
            run = (run + padded[j : j + total]) * _STEP
            run ^= run >> np.uint64(29)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                found = np.sort(run[a : b - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                short = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for h in hashes[a:b]:
                        short = (short + h) * _STEP
                        short ^= short >> np.uint64(29)
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
