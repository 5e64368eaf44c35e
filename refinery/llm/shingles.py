"""Hashed word shingles of whole texts.

Words are maximal runs of bytes other than the six ASCII white-space characters, after
lower-casing A-Z.  A text's shingles are its distinct runs of ``width`` words; a shorter text has
one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from refinery.llm.textarrays import LOWER_ASCII, Block, mixed, powers, utf8_blocks

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: One random 64-bit value per byte value (after lower-casing); white space adds nothing.
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[LOWER_ASCII]
_BYTE_VALUES[_IS_SPACE] = 0
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and for each text where its words begin among them."""
    inside = ~_IS_SPACE[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    word_offsets = np.searchsorted(starts, block.offsets)
    if not len(starts):
        return np.empty(0, np.uint64), word_offsets
    lengths = np.diff(starts, append=len(block.data))
    at = np.arange(starts[0], len(block.data)) - np.repeat(starts, lengths)
    values = _BYTE_VALUES[block.data[starts[0] :]] * powers(_BYTE_BASE, int(lengths.max()))[at]
    return mixed(np.add.reduceat(values, starts - starts[0])), word_offsets


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct 64-bit hashes of its shingles."""
    for block in utf8_blocks(texts):
        words, bounds = _word_hashes(block)
        weights = powers(_WORD_BASE, width)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * weights[k]
        runs = mixed(runs)
        for i in range(block.rows):
            first, last = bounds[i], bounds[i + 1]
            if last - first >= width:
                yield np.unique(runs[first : last - width + 1])
            elif last > first:
                short = words[first:last]
                yield mixed((short * weights[: len(short)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(short)))
            else:
                yield np.empty(0, np.uint64)
