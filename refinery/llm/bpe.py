"""Byte-pair encoding and decoding for word-level BPE vocabularies (``tokenizer.json`` files).

Texts are cut at white space, and pieces seen before come from a cache.  New pieces are cut into words by
the tokenizer's own pattern, and all new words of a block of texts are merged together: their symbols lie in one flat array, and each round
merges every word's lowest-rank pair, found by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.textarrays import text_slices

#: Words and pieces whose ids a worker remembers before it starts anew; about 150 bytes each.
CACHED = 500_000
#: No id has such bytes, as ids stay below 2**24.
_SEPARATOR = b"\xff\xff\xff\xff"
_NO_RANK = np.int64(1) << 40


def _byte_symbols() -> list[str]:
    """The printable stand-in of every byte value in byte-level vocabularies: itself if it is a
    visible Latin-1 character, else the next character from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class BytePairCoder:
    """Encodes as a tokenizer does whose normaliser is NFC, white-space folding and lower case, and
    whose words end in a suffix.  Special tokens inside a text are recognised."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        self.size = max(*vocab.values(), *self.special.values()) + 1
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[:, 2]
        self.tokens = [b""] * self.size
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token.encode()
        self._start()

    def _start(self) -> None:
        self.find_words = regex.compile(self.pattern + "|\n").findall
        self.find_pieces = regex.compile(r"\S+").findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self._forget()

    def _forget(self) -> None:
        self.words = {"\n": _SEPARATOR}
        self.pieces = {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "pieces", "find_words", "find_pieces", "split_special")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of non-empty words, given in UTF-8, by merge rounds over all of them at once."""
        lengths = np.array([len(w) for w in words])
        symbols = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[np.frombuffer(b"".join(words), np.uint8)[ends - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # ranks[i] is that of the pair (i, i + 1); the last symbol of a word has none.
        ranks = np.append(self._pair_ranks(symbols[:-1], symbols[1:]), _NO_RANK)
        ranks[ends - 1] = _NO_RANK
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            place = np.arange(len(symbols))
            best = np.minimum.reduceat(np.where(ranks < _NO_RANK, ranks * (1 << 32) + place, np.int64(1) << 62), starts)
            open_words = best < (np.int64(1) << 62)
            keep = np.repeat(open_words, np.diff(starts, append=len(symbols)))
            done.append((owner[~keep], symbols[~keep]))
            at = best[open_words] & ((1 << 32) - 1)
            symbols[at] = self.merged[ranks[at]]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = _NO_RANK
            changed = changed[changed + 1 < len(owner)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        ids, ends = symbols[order].astype("<u4").tobytes(), (4 * np.cumsum(np.bincount(owner))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _cut(self, text: str) -> list[str]:
        """The special tokens of a text and its pieces between white space, in order."""
        if any(token in text for token in self.special):
            parts = self.split_special(text)
            return [p for part in parts for p in ([part] if part in self.special else self._cut(part))]
        # str.split() also cuts at four control characters that are no white space for a tokenizer.
        return self.find_pieces(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        # Lower-casing goes by character: a capital sigma never becomes a final one.
        folded = unicodedata.normalize("NFC", "\n".join(pieces)).replace("\u03a3", "\u03c3").lower().split("\n")
        whole = {p: f for p, f in zip(pieces, folded, strict=True) if f.isalpha()}
        mixed = {p: f for p, f in zip(pieces, folded, strict=True) if not f.isalpha()}
        words = self.find_words("\n".join(mixed.values()))
        new = list({*whole.values(), *words}.difference(self.words))
        for i in range(0, len(new), 20_000):
            self.words |= zip(new[i : i + 20_000], self.merge([w.encode() for w in new[i : i + 20_000]]), strict=True)
        self.pieces |= {p: self.words[w] for p, w in whole.items()}
        if mixed:
            self.pieces |= zip(mixed, b"".join([self.words[w] for w in words]).split(_SEPARATOR), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) + len(self.pieces) > CACHED:
            self._forget()
        cut = [self._cut(t) for t in texts]
        new = list(set().union(*cut).difference(self.pieces))
        if new:
            self._learn(new)
        return [b"".join([self.pieces[p] for p in pieces]) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        """The tokens of the ids, joined by spaces, in UTF-8."""
        return b" ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def load_coder(spark: SparkSession, path: str) -> BytePairCoder:
    """Read a ``tokenizer.json`` through Spark, from any store that it reaches."""
    return BytePairCoder(spark.read.text(path, wholetext=True).first()[0])


def encode_and_decode(docs: DataFrame, coder: BytePairCoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``ids`` (token ids as little-endian unsigned 32-bit integers) and
    ``decoded``, the text read back from the ids.  Null text counts as empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1):
                ids = shared.value.encode(rows.column(1).fill_null("").to_pylist())
                decoded = pa.array([shared.value.decode(i) for i in ids], pa.binary()).cast(pa.string())
                yield pa.record_batch([rows.column(0), pa.array(ids, pa.binary()), decoded], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, ids binary, decoded string"
    )
