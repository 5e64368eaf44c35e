"""Words of many texts at once, as one Arrow array that points into their bytes.

Which bytes belong to words is a table of 256 flags, so any split at ASCII characters can be stated.
A-Z are lower-cased; all other bytes stay as they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from refinery.llm.textarrays import LOWER_ASCII, Block


def all_bytes_but(*excluded: int) -> np.ndarray:
    """The table for words that hold any byte except the given ones."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = all_bytes_but(*[b for b in range(128) if not chr(b).isalnum()])


class Words(NamedTuple):
    """Text i has the words ``bounds[i]:bounds[i + 1]``; word j takes up the bytes
    ``starts[j]:starts[j] + lengths[j]`` of the block."""

    text: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def split_words(block: Block, belongs: np.ndarray) -> Words:
    """All words of a block in order.  A word never goes on in the next text."""
    inside = belongs[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters = LOWER_ASCII[block.data[inside]]
    before = np.cumsum(inside, dtype=np.int32)[starts] - 1 if len(starts) else starts
    ends = np.append(before, len(letters))
    text = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    return Words(text, starts, np.diff(ends), np.searchsorted(starts, block.offsets))
