"""Words and word-window fingerprints of many texts at once, as numpy arrays.

A word is a maximal run of characters other than the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return), unchanged.
Fingerprints are 64-bit polynomial hashes built from prefix sums, so the cost
grows with the bytes of text and not with the number or length of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1 modulo 2**64; kept and grown as longer runs come."""
    known = _POWERS[base]
    if len(known) < n:
        steps = np.full(max(n, 2 * len(known)), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def is_space(raw: np.ndarray) -> np.ndarray:
    """Which bytes part words."""
    return _SPACE[raw]


@dataclass
class Words:
    """The words of several texts: word i covers ``data[start[i]:end[i]]``; text t owns words ``first[t]:first[t + 1]``."""

    data: bytes
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of the ``size`` words from each word on, and whether they all lie in one text."""
        n = len(self.hash)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        sums = _prefix(self.hash * _powers(_BASE, n))
        prints = mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, n - size + 1))
        last = np.repeat(self.first[1:], np.diff(self.first))
        return prints, np.arange(size, n + 1) <= last[: n - size + 1]


def split(texts: list[str | None]) -> Words:
    """The words of ``texts``; a null text has none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(parts) + b" "
    offset = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offset[1:])
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
    start, end = edges[0::2], edges[1::2]
    sums = _prefix(_BYTE_CODE[raw] * _powers(_BASE, len(raw)))
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(raw))[start])
    return Words(data, offset, start, end, hashes, np.searchsorted(start, offset))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text, so that memory stays bounded."""
    return slices(batch, pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), limit)


def slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes, for rows of these sizes."""
    ends = np.cumsum(sizes.astype(np.int64) + 1)
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop
