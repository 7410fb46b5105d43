"""Hash the words of whole Arrow text columns with numpy.

A word is a run of characters other than ASCII white space.  Texts are taken
in blocks of about a megabyte, so memory does not grow with the batch; only a
single longer text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def row_key() -> Column:
    """Tells documents apart by id and text, also where these are null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


class Words(NamedTuple):
    """Words of the rows first..last-1 of a column: word k of row r is at
    index bounds[r - first] + k; begin and end are its bytes in data."""

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES * 2), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) > BLOCK_BYTES * 2:
            return have  # made for one very long text: not kept
        _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Blocks of word hashes; null texts have no words, ``lower`` ignores A-Z case."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    rows = len(texts)
    if not rows:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + rows + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    codes = _LOWER_CODES if lower else _BYTE_CODES
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), rows)
        edges = offsets[first:last + 1] - offsets[first]
        block = data[offsets[first]:offsets[last]]
        yield _hash_block(block, edges, codes, first, last)
        first = last


def _hash_block(block, edges, codes, first, last) -> Words:
    n = len(block)
    space = _IS_SPACE[block]
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    inner = edges[(edges > 0) & (edges < n)]  # words end where texts do
    starts[inner] = ~space[inner]
    ends[inner - 1] = ~space[inner - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[block] * _power_table(_BASE, n + 1)[:n], out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _power_table(_INVERSE, n + 1)[begin]
    hashes = mix(hashes + (end - begin).astype(np.uint64))
    return Words(first, last, hashes, np.searchsorted(begin, edges), begin, end, block)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive values from each position."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
    return mix(out)


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)
