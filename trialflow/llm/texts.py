"""Arrow text columns as byte arrays, and vectorised hashing of the words in them.

The operators of this package read texts as one UTF-8 byte array per slice of a
batch, so that splitting and hashing run as numpy operations over many documents
at once.  Slices are bounded by bytes, not rows, which keeps memory flat when
some texts are very long; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_HASH_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


@dataclass
class Texts:
    """UTF-8 bytes of several texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte spans within ``Texts``; those of text ``i`` are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def as_texts(column: pa.Array) -> Texts:
    """The bytes of a string column, null texts being empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most`` bytes of text, but of one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def runs(texts: Texts, kinds: np.ndarray) -> Spans:
    """Maximal runs of bytes of one kind within a text; kind 0 separates runs."""
    if not len(texts.data):
        empty = np.empty(0, np.int64)
        return Spans(empty, empty, np.zeros(len(texts) + 1, np.int64))
    kind = kinds[texts.data]
    edge = np.empty(len(kind) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[texts.offsets] = True
    at = np.flatnonzero(edge)
    filled = kind[at[:-1]] != 0
    starts, ends = at[:-1][filled], at[1:][filled]
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) <= n:
        size = max(n, _HASH_BLOCK) + 1
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            _powers[name] = np.cumprod(row, dtype=np.uint64)
    return _powers["up"][: n + 1], _powers["down"][: n + 1]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span of ``data`` follows."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes of ordered spans, equal for equal bytes anywhere."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + _HASH_BLOCK, "right")))
        sums = prefix_sums(data[origin : ends[to - 1]])
        _, down = powers(len(sums) - 1)
        low, high = starts[at:to] - origin, ends[at:to] - origin
        hashes[at:to] = mix((sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64))
        at = to
    return hashes
