"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

An Arrow string column is one run of UTF-8 bytes.  Words are found and hashed
on that run with array operations, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ASCII_ALNUM = bytes(b for b in range(0x80) if not chr(b).isalnum())
PLAIN = np.arange(256, dtype=np.uint8)
LOWER = PLAIN.copy()
LOWER[65:91] += 32  # A-Z to a-z, nothing else

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_powers = {_STEP: np.ones(1, np.uint64), _STEP_INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of row ``i``, in order."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly; equal in, equal out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        have = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def batches_by_size(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``most_bytes`` of text each; a longer text stands alone."""
    ends = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def tidily(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` over a task's batches, giving back the memory that Arrow would keep for later batches.

    Workers outlive their tasks, and the next stage may need the memory elsewhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.default_memory_pool()
        pool.release_unused()
        yield from work(batches)
        pool.release_unused()

    return run


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each row begins in them (one entry more than rows)."""
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    run = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return run[offsets[0] : offsets[-1]], offsets - offsets[0]


def range_hashes(run: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``run[start:stop]`` of each range, wherever it stands."""
    sums = np.zeros(len(run) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[run] * _power(_STEP, len(run)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _power(_STEP_INVERSE, len(run) + 1)[starts])


def word_bounds(run: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words end at separators and at row ends."""
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = np.zeros(len(run) + 1, bool)
    inside[:-1] = ~apart[run]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(run))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words_of(texts: pa.Array, separators: bytes = WHITESPACE, fold: np.ndarray = LOWER) -> Words:
    """Hashed words of each text; ``fold`` maps bytes before they are compared.  Nulls have none."""
    run, offsets = text_bytes(texts)
    run = fold[run]
    starts, stops = word_bounds(run, offsets, separators)
    return Words(range_hashes(run, starts, stops), np.searchsorted(starts, offsets))


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles_of(words: Words, width: int) -> Words:
    """Hashes of ``width`` consecutive words; a shorter row has one shingle of all its words."""
    hashes, offsets = words
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(counts)), sizes)
    first = offsets[:-1][row] + np.arange(out[-1]) - out[:-1][row]
    total = np.minimum(counts, width)[row].astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        factor = np.uint64(pow(_STEP, k + 1, 2**64))
        word = padded[first + k]
        if (counts < width).any():
            word = np.where(k < counts[row], word, np.uint64(0))
        total = total + word * factor
    return Words(mix(total), out)


def distinct_per_row(items: Words) -> Words:
    """Each row's distinct hashes, in ascending order."""
    row = rows_of(items.offsets)
    order = np.lexsort((items.hashes, row))
    hashes, row = items.hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return Words(hashes[new], np.searchsorted(row[new], np.arange(len(items.offsets))))
