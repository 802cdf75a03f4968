"""Hashes of all words of a text at once, from its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RANDOM = np.random.PCG64(7).random_raw(256 + (1 << 16))
# Words end at the space and the control characters before it.
CODES = np.where(np.arange(256) > 32, RANDOM[:256], 0).astype(np.uint64)
WEIGHTS = RANDOM[256:] | np.uint64(1)
TURN = len(WEIGHTS) - 1


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of ``codes``; ``starts`` begins with 0. The order within a run counts."""
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    return mixed(np.add.reduceat(codes * WEIGHTS[place & TURN], starts))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of ``data``."""
    chars = np.frombuffer(data, np.uint8)
    inside = chars > 32
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    return hash_runs(CODES[chars[starts[0] :]], starts - starts[0]), starts


def text_blocks(texts: pa.Array, chars: int = 200_000) -> Iterator[tuple[int, list[str]]]:
    """The texts (null: empty) in lists of about ``chars`` characters, each with its first position."""
    begin, size, block = 0, 0, []
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= chars:
            yield begin, block
            begin, size, block = begin + len(block), 0, []
    if block:
        yield begin, block
