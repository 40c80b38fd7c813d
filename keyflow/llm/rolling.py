"""Vectorised hashes of words and of runs of consecutive symbols."""

from __future__ import annotations

import numpy as np

#: Two independent odd multipliers; a pair of hashes, one by each, has 128 bits.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits, one to one."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte offsets of the words between ASCII white space."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.diff(inside)
    return np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]


def word_hashes(text: bytes, bounds: tuple[np.ndarray, np.ndarray], multiplier: int) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    starts, ends = bounds
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(before, lengths)
    symbols = np.frombuffer(text, np.uint8)[within + np.repeat(starts, lengths)]
    powers = np.full(int(lengths.max()), multiplier, np.uint64)
    np.cumprod(powers, out=powers)
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(multiplier))
    return mixed(np.add.reduceat(table[symbols] * powers[within], before))


def run_hashes(symbols: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive symbols, by doubling lengths."""
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    total = len(symbols) - width + 1
    out, done, block, size = None, 0, symbols, 1
    while True:
        step = np.uint64(pow(multiplier, size, 1 << 64))
        if width & size:
            out = block[:total] if out is None else out * step + block[done : done + total]
            done += size
        if done == width:
            return mixed(out)
        block = block[:-size] * step + block[size:]
        size *= 2
