"""Hashes of all byte windows of a text, from one running sum.

With an odd base ``B``, the sum of ``byte[j] * B**j`` over a window, times
``B**-start`` (which exists modulo 2**64), depends on the window's bytes alone.
A running sum therefore yields the hash of any window in two operations.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20  # values worked on at a time, so that long texts take no more memory than their result
STEP = 1 << 16  # powers are kept up to here, and in steps of this size beyond


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**(STEP * i)`` for i below ``STEP``: a product of two gives any power up to ``STEP**2``."""

    def series(factor: int) -> np.ndarray:
        out = np.full(STEP, factor, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(base), series(pow(base, STEP, 1 << 64))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads each hash over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span ``values[start:end]``, for starts that rise."""
    if len(values) <= PIECE or starts.ndim > 1:
        return _span_hashes(values, starts, ends)
    out = []
    for some in np.split(np.arange(len(starts)), np.searchsorted(starts, range(PIECE, len(values), PIECE))):
        if len(some):
            own, upto = starts[some], ends[some]
            out.append(_span_hashes(values[own[0] : upto.max()], own - own[0], upto - own[0]))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *out])


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    low, high = _powers(BASE)
    n = len(values)
    power = low[:n] if n <= STEP else np.multiply.outer(high[: -(-n // STEP)], low).reshape(-1)[:n]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power, out=sums[1:])
    low, high = _powers(pow(BASE, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * low[starts % STEP] * high[starts // STEP])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` values, by its start."""
    starts = np.arange(max(0, len(values) - width + 1))
    return span_hashes(values, starts, starts + width)
