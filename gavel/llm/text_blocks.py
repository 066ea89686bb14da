"""Texts as flat byte arrays: blocks of bounded size, word boundaries and polynomial hashes in numpy.

Hashes are 64-bit. A hash of any run of elements comes from two prefix sums, so all windows of a
block are hashed in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Word separators: space and the controls 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Consecutive documents: ids, their bytes end to end, and offsets (one more than documents)."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches of (id long, text string without nulls) into blocks of about `block_bytes`.

    A longer document makes a block of its own.
    """
    for batch in batches:
        text = batch.column(1)
        if not len(text):
            continue
        kind = np.int64 if pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type) else np.int32
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        first = 0
        while first < len(ids):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(ids))
            yield Block(ids[first:last], data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power(direction: str, count: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64, for at least `count` positions."""
    if len(_powers[direction]) < count:
        base = _BASE if direction == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps, dtype=np.uint64)
    return _powers[direction][:count]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which `run_hashes` takes the hash of any run of `values`."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("up", len(values) + 1)[:-1], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run [start, end); equal runs have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


class Words(NamedTuple):
    """Words of a block: byte range of each, a hash of its text, and offsets by document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words(block: Block, lower: bool = False) -> Words:
    """Split a block into words, runs of bytes that are not separators; documents end a word."""
    data = block.data
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~IS_SPACE[data]
    begins = solid[1:] & ~solid[:-1]
    stops = solid[:-1] & ~solid[1:]
    inner = block.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[solid[inner] & solid[inner + 1]]
    begins[cut] = True
    stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = run_hashes(prefix_sums(data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))
