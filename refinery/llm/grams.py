"""Hashed byte n-grams of whole texts, and sums of per-gram values for each text.

Texts are lower-cased in A-Z, and every ASCII character that is no letter counts as a space, so that
n-grams see word beginnings and ends but no digits or punctuation.
"""

from __future__ import annotations

import numpy as np

from refinery.llm.textarrays import LOWER_ASCII, Block

_LETTERS = LOWER_ASCII.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def gram_ids(block: Block, width: int, bits: int) -> np.ndarray:
    """A bucket below 2**bits for every position of the block's bytes; the last ``width`` - 1
    positions of each text, where no full n-gram begins, get the extra bucket 2**bits."""
    data = _LETTERS[block.data].astype(np.uint64)
    grams = np.zeros(len(data), np.uint64)
    full = max(0, len(data) - width + 1)
    for k in range(width):
        grams[:full] = (grams[:full] << np.uint64(8)) | data[k : k + full]
    ids = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32)
    for k in range(1, width):
        ends = block.offsets[1:] - k
        ids[ends[ends >= block.offsets[:-1]]] = 1 << bits
    return ids


def gram_counts(block: Block, width: int) -> np.ndarray:
    return np.maximum(np.diff(block.offsets) - width + 1, 0)


def gram_means(block: Block, width: int, bits: int, table: np.ndarray) -> np.ndarray:
    """For each text, the mean of ``table[bucket]`` over its n-grams; zero where it has none.  The
    table has 2**bits rows and a last row of zeros."""
    out = np.zeros((block.rows, table.shape[1]))
    some = np.diff(block.offsets) > 0
    if some.any():
        values = table[gram_ids(block, width, bits)]
        out[some] = np.add.reduceat(values, block.offsets[:-1][some], axis=0, dtype=np.float64)
    return out / np.maximum(gram_counts(block, width), 1)[:, None]
