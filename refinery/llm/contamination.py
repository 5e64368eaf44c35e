"""Passages of test items in training texts, found with generalised suffix automata.

An automaton holds every word sequence that occurs inside the test items.  The words of a text stream
through it, which gives at each word the longest sequence ending there that some item has too.  Where that
reaches the window, the window's words are a leaked passage.  Only runs of words that the items know at all
enter the automaton, so most of a text is passed over without a step.

Items are dealt over automata of bounded size, and the texts pass through one automaton after the other, so
the memory of a task does not grow with the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import stored
from refinery.llm.textarrays import utf8_blocks
from refinery.llm.words import ALPHANUMERIC, split_words

#: Text of the items in one automaton, in bytes: it takes about 100 times as much memory in every task.
AUTOMATON_BYTES = 1 << 20

_PASSAGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = "doc_id long, text string, n_words long, passages array<struct<start:long,end:long>>, items array<string>"


@dataclass
class Automaton:
    """A suffix automaton over several word sequences; state 0 is the empty sequence."""

    width: int
    vocabulary: pa.Array = None
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    shorter: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    #: By state: widths of the windows that it stands for, with the items that have them.
    windows: dict[int, dict[int, set]] = field(default_factory=dict)
    #: The state itself or the nearest one with fewer words that stands for a window, else -1.
    marked: list[int] = field(default_factory=list)

    def _state(self, longest: int, steps: dict[int, int], shorter: int) -> int:
        self.longest.append(longest)
        self.steps.append(steps)
        self.shorter.append(shorter)
        return len(self.steps) - 1

    def _own_state(self, before: int, word: int) -> int:
        """The state of ``before`` plus ``word`` alone, split off if it also stands for longer sequences."""
        shared = self.steps[before][word]
        if self.longest[shared] == self.longest[before] + 1:
            return shared
        own = self._state(self.longest[before] + 1, dict(self.steps[shared]), self.shorter[shared])
        self.shorter[shared] = own
        while before >= 0 and self.steps[before].get(word) == shared:
            self.steps[before][word] = own
            before = self.shorter[before]
        return own

    def _extended(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._own_state(last, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._own_state(last, word)
        return new

    def follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest sequence that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield state, length

    def add(self, sequences: list[tuple[str | None, list[int]]]) -> None:
        """Learn the sequences of all items, then which states stand for their windows."""
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extended(last, word)
        for item, words in sequences:
            width = min(self.width, len(words))
            for state, length in self.follow(words):
                if length >= width > 0:
                    while self.longest[self.shorter[state]] >= width:
                        state = self.shorter[state]
                    self.windows.setdefault(state, {}).setdefault(width, set()).add(item)
        self.marked = [-1] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            self.marked[state] = state if state in self.windows else self.marked[self.shorter[state]]

    def leaks(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Windows in a text's words: first word, end and items."""
        for at, (state, length) in enumerate(self.follow(words), 1):
            state = self.marked[state]
            while state > 0:
                for width, items in self.windows[state].items():
                    if width <= length:
                        yield at - width, at, items
                state = self.marked[self.shorter[state]]


def build_automaton(items: pa.Table, width: int) -> Automaton:
    """The automaton of items given as id and text."""
    sequences, words = [], []
    for block in utf8_blocks(items.column(1).combine_chunks()):
        found = split_words(block, ALPHANUMERIC)
        words.append(found.text)
        sequences += np.diff(found.bounds).tolist()
    coded = pa.chunked_array(words, pa.large_binary()).combine_chunks().dictionary_encode()
    ids, bounds = coded.indices.to_numpy(), np.cumsum([0, *sequences])
    automaton = Automaton(width, coded.dictionary)
    automaton.add([(item, ids[bounds[i] : bounds[i + 1]].tolist()) for i, item in enumerate(items.column(0).to_pylist())])
    return automaton


def _automata(items: DataFrame, width: int) -> Iterator[Automaton]:
    """Automata over all items, each of bounded size."""
    items = items.where("text IS NOT NULL")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0) // AUTOMATON_BYTES)
    for part in range(parts):
        yield build_automaton(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow(), width)


def _runs(known: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``least`` known words inside one text."""
    inner = np.append(known, False)
    begins, ends = inner.copy(), np.append(False, known)
    begins[1:] &= ~known
    ends &= ~inner
    edges = bounds[(bounds > 0) & (bounds < len(known))]
    edges = np.unique(edges[known[edges] & known[edges - 1]])
    starts, stops = np.union1d(np.flatnonzero(begins), edges), np.union1d(np.flatnonzero(ends), edges)
    long = stops - starts >= least
    return zip(starts[long].tolist(), stops[long].tolist(), strict=True)


def _scan(shared: Broadcast):
    """Add the passages and items that one automaton finds to those found before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        least = min((width for widths in automaton.windows.values() for width in widths), default=1)
        for batch in batches:
            for block in utf8_blocks(batch.column("text")):
                rows = batch.slice(block.first_row, block.rows)
                words = split_words(block, ALPHANUMERIC)
                ids = pc.index_in(words.text, automaton.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
                changes, items = np.zeros(len(ids) + 1, np.int64), defaultdict(set)
                for text, (passages, known) in enumerate(zip(rows.column("passages").to_pylist(), rows.column("items").to_pylist(), strict=True)):
                    if passages:
                        items[text].update(known)
                        for p in passages:
                            changes[words.bounds[text] + p["start"]] += 1
                            changes[words.bounds[text] + p["end"]] -= 1
                for start, stop in _runs(ids >= 0, words.bounds, least):
                    text = int(np.searchsorted(words.bounds, start, "right")) - 1
                    for first, end, found in automaton.leaks(ids[start:stop].tolist()):
                        changes[start + first] += 1
                        changes[start + end] -= 1
                        items[text] |= found
                yield _with_found(rows, words.bounds, np.cumsum(changes[:-1]) > 0, items)

    return run


def _with_found(rows: pa.RecordBatch, bounds: np.ndarray, hit: np.ndarray, items: dict[int, set]) -> pa.RecordBatch:
    """The rows with their hit words as passages, and their items in order."""
    spans = list(_runs(hit, bounds, 1))
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    text = np.searchsorted(bounds, starts, "right") - 1
    passages = pa.StructArray.from_arrays([pa.array(starts - bounds[text]), pa.array(ends - bounds[text])], fields=list(_PASSAGE))
    offsets = np.searchsorted(starts, bounds).astype(np.int32)
    named = [sorted(items[i], key=lambda item: (item is None, item or "")) if i in items else [] for i in range(len(rows))]
    return pa.record_batch(
        [rows.column("doc_id"), rows.column("text"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, passages), pa.array(named, pa.list_(pa.string()))],
        names=["doc_id", "text", "n_words", "passages", "items"],
    )


def leaked_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 10) -> DataFrame:
    """What every document shares with the test items (``item_id``, ``text``).

    One row per input row: the id, ``text``, ``n_words``, ``passages`` (first word and end of each run of
    leaked words, from 0) and ``items`` (ids of the items with a window in the text, in order).  A window is
    ``width`` consecutive words of an item, or the whole item if it has fewer.  Null and empty texts have no
    words and no passages, and an item without words never occurs.  An item without an id is listed as null.
    """
    items = stored(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), "items")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("passages"),
        F.array().cast("array<string>").alias("items"),
    )
    share = docs.sparkSession.sparkContext.broadcast
    automata = _automata(items, width)
    found = rows.mapInArrow(_scan(share(next(automata, None) or Automaton(width, pa.array([], pa.large_binary())))), _FOUND)
    for automaton in automata:  # stored between, so that a task holds one automaton at a time
        found = stored(found, "leaks").mapInArrow(_scan(share(automaton)), _FOUND)
    return found


def _cut(least_words: int):
    """Texts without their passages of at least so many words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in utf8_blocks(batch.column("text")):
                rows = batch.slice(block.first_row, block.rows)
                words, texts = split_words(block, ALPHANUMERIC), rows.column("text").to_pylist()
                for text, passages in enumerate(rows.column("passages").to_pylist()):
                    keep = np.ones(int(np.diff(block.offsets)[text]), bool)
                    for p in passages:
                        first, last = words.bounds[text] + p["start"], words.bounds[text] + p["end"] - 1
                        if last - first + 1 >= least_words:
                            keep[words.starts[first] - block.offsets[text] : words.starts[last] + words.lengths[last] - block.offsets[text]] = False
                    if not keep.all():
                        texts[text] = block.data[block.offsets[text] : block.offsets[text + 1]][keep].tobytes().decode()
                yield pa.record_batch([rows.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return run


def without_leaks(leaks: DataFrame, least_words: int = 10, most_share: float = 0.5) -> DataFrame:
    """Documents (id and text) without the passages that ``leaked_passages`` found in them.

    A document of which more than ``most_share`` of all words leaked is left out as a whole; from the others,
    passages of at least ``least_words`` words are cut.  Texts without passages stay as they are, null too."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return leaks.where(hit <= F.col("n_words") * most_share).select("doc_id", "text", "passages").mapInArrow(_cut(least_words), "doc_id long, text string")
