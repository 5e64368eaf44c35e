"""Phrases whose words stand together more often than chance, mined with an FM-index for each shard.

A shard is a block of texts in one language as a sequence of word ids, with a break wherever a phrase must not
go on.  Its index is the Burrows-Wheeler transform of that sequence: all places of a phrase are one interval of
its rows.  Putting a word before a phrase maps its interval to a new one, and the words after it divide it, so
the phrases of each length, with their counts, follow from those one word shorter in a few passes over arrays.

Counts are summed over all shards one length at a time.  A phrase can only be frequent if the phrases without
its first and without its last word are, so shards count no others.  These counts are summed by a 64-bit key
first, and only phrases whose key reaches the least count are listed as text and summed again.  Shards learn such
keys through a table of bits of fixed size; a bit that is set by chance costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.storage import stored
from refinery.llm.textarrays import mixed, powers, utf8_blocks
from refinery.llm.words import all_bytes_but, split_words
from refinery.operators.joins import broadcast_if_small

#: Text of one shard in bytes, and the number of bits that tell shards which phrases are frequent (8 MB).
SHARD_BYTES, FILTER_BITS = 2 << 20, 1 << 26
#: Phrases in one Arrow batch.
ROWS_SENT = 50_000

_PIECE_ENDS = [ord(c) for c in ".,;:!?\n\v\f\r"]
_WORD_BYTES = all_bytes_but(*_PIECE_ENDS, ord(" "), ord("\t"))
_ENDS_PIECE = ~all_bytes_but(*_PIECE_ENDS)
_SHARD = "lang string, words array<string>, counts array<long>, keys array<long>, bwt binary"


def _order(values: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers; value and place are sorted as one integer where both fit."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    packed = (values.astype(np.int64) << bits) | np.arange(len(values))
    packed.sort()
    return packed & ((1 << bits) - 1)


def transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform of a sequence, whose rotations are sorted by ``depth`` symbols at least."""
    rank, sorted_by, order = symbols.astype(np.int64), 1, _order(symbols)
    while sorted_by < depth:
        pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -sorted_by)
        order = _order(pairs)
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
        sorted_by *= 2
    return symbols[order - 1]


def _in_table(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER_BITS - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrases(bwt: np.ndarray, keys: np.ndarray, length: int, table: np.ndarray, of_parts: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids, counts and keys of a shard's phrases of ``length`` words, two at least.

    Symbol 0 is a break, and ``keys`` holds one key for each symbol.  ``table`` tells which phrases are listed: by
    their own keys, or with ``of_parts`` by those of their first and last ``length`` - 1 words."""
    after = _order(bwt).astype(np.int32)  # row r without its first symbol is row after[r]
    first = bwt[after]
    whole, starts = first > 0, np.flatnonzero(np.diff(first, prepend=-1))
    interval = np.cumsum(np.diff(first, prepend=first[0]) != 0, dtype=np.int32)
    key = keys[first[starts]]
    for _ in range(length - 1):
        rest, shorter = interval[after], (interval, key)
        whole = (first > 0) & whole[after]
        new = (np.diff(first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0)
        starts, interval = np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - 1
        key = mixed(key[rest[starts]] * np.uint64(3) + keys[first[starts]])
    if of_parts:
        known = _in_table(shorter[1], table)
        listed = known[shorter[0][starts]] & known[rest[starts]]
    else:
        listed = _in_table(key, table)
    listed &= whole[starts]
    at, ids = starts[listed], []
    for _ in range(length):
        ids.append(first[at])
        at = after[at]
    return np.array(ids), np.diff(starts, append=len(bwt))[listed], key[listed]


def _word_keys(words: pa.Array, lang: str) -> np.ndarray:
    """A key for each word, the same in every shard of the language."""
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int64)[: len(words) + 1]
    lengths = np.diff(starts)
    at = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
    values = np.frombuffer(data, np.uint8)[: starts[-1]].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(values * powers(0x9E3779B97F4A7C15, int(lengths.max()))[at], starts[:-1]) + np.uint64(crc32(lang.encode())))


def _index(depth: int):
    """One row per shard: the language, its distinct words with counts and keys, and the transform."""

    def shard(lang: str, words: pa.Array, breaks: np.ndarray) -> pa.RecordBatch:
        coded = words.dictionary_encode()
        distinct, ids = coded.dictionary, coded.indices.to_numpy() + 1
        symbols = np.append(np.insert(ids, breaks, 0), 0).astype(np.int32)
        listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), values)
        columns = {
            "lang": pa.array([lang]),
            "words": listed(distinct.cast(pa.large_string()).cast(pa.string())),
            "counts": listed(pa.array(np.bincount(ids)[1:])),
            "keys": listed(pa.array(_word_keys(distinct, lang).view(np.int64))),
            "bwt": pa.array([transform(symbols, depth).tobytes()], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for block in utf8_blocks(texts, SHARD_BYTES):
                    words = split_words(block, _WORD_BYTES)
                    if len(words.starts):
                        piece = np.cumsum(_ENDS_PIECE[block.data], dtype=np.int32)[words.starts]
                        new = np.diff(piece, prepend=piece[0]) > 0
                        new[words.bounds[words.bounds < len(new)]] = True
                        yield shard(lang, words.text, np.flatnonzero(new))
        pa.default_memory_pool().release_unused()  # the worker stays for other tasks

    return run


def _listed(length: int, shared: Broadcast, of_parts: bool):
    """Phrases of a number of words in each shard with their counts: as keys alone, or as text if their own
    keys are in the shared table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for keys, bwt, *named in zip(*batch.columns, strict=True):
                by_symbol = np.append(0, keys.values.to_numpy()).view(np.uint64)
                ids, counts, own = phrases(np.frombuffer(bwt.as_py(), np.int32), by_symbol, length, shared.value, of_parts)
                columns = {"key": pa.array(own.view(np.int64)), "n": pa.array(counts)}
                if named:
                    lang, words = named
                    text = pc.binary_join_element_wise(*[words.values.take(pa.array(column - 1)) for column in ids], " ")
                    found.append(pa.table({"lang": pa.repeat(lang, len(counts)), "phrase": text} | columns))
                else:
                    yield from pa.table(columns).to_batches(ROWS_SENT)
            if found:  # shards of one task share most frequent phrases
                summed = pa.concat_tables(found).group_by(["lang", "phrase", "key"]).aggregate([("n", "sum")])
                yield from summed.rename_columns(["lang", "phrase", "key", "n"]).to_batches(ROWS_SENT)
        pa.default_memory_pool().release_unused()

    return run


def _table(frequent: DataFrame) -> np.ndarray:
    """The bits of all keys, as ``FILTER_BITS`` / 64 numbers."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    rows = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> list[DataFrame]:
    """For each length from one word to ``longest``, the phrases of each language that occur ``least`` times or
    more (all single words): ``lang``, ``phrase`` with single spaces, and ``n``."""
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = stored(rows.mapInArrow(_index(longest), _SHARD), "shards", SHARD_BYTES)
    words = shards.select("lang", F.inline(F.arrays_zip("words", "counts", "keys"))).groupBy("lang", F.col("words").alias("phrase"))
    levels = [stored(words.agg(F.sum("counts").alias("n"), F.max("keys").alias("key")), "words")]
    share = docs.sparkSession.sparkContext.broadcast
    for length in range(2, longest + 1):
        parts = share(_table(levels[-1].where(F.col("n") >= least)))
        sums = shards.select("keys", "bwt").mapInArrow(_listed(length, parts, True), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        own = share(_table(sums.where(F.col("n") >= least)))
        found = shards.select("keys", "bwt", "lang", "words").mapInArrow(_listed(length, own, False), "lang string, phrase string, key long, n long")
        summed = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("key").alias("key"))
        levels.append(stored(summed.where(F.col("n") >= least), "phrases"))
    return [level.drop("key") for level in levels]


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language that stand together most above chance.

    A phrase has 2 to ``longest`` words within one piece of text (pieces end at ``.,;:!?`` and line breaks) and
    occurs ``least`` times or more.  Cut in two parts that occur l and r times, its score is
    floor(1000 * a * n / (l * r)) for a occurrences among n words; the cut with the lowest score counts, the
    first of equal ones.  Phrases that only occur inside one longer phrase are left out.

    Columns: ``lang`` (``und`` if null), ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  Ties
    go to the more frequent phrase, then to the first in byte order.  Null and empty texts have no words, and an
    empty table has no phrases.  Scores are exact while no count has more than 15 digits."""
    words, *levels = frequent_phrases(docs, least, longest, text_col, lang_col)
    part = lambda words: F.substring_index("phrase", " ", words)
    candidates = []
    for length, (level, longer) in enumerate(zip(levels, [*levels[1:], None]), 2):
        if longer is not None:  # an equal count means that the phrase never stands without the longer one
            inside = longer.select("lang", part(length).alias("phrase"), "n").union(longer.select("lang", part(-length).alias("phrase"), "n"))
            level = level.join(inside, ["lang", "phrase", "n"], "left_anti")
        cuts = F.array(*[F.struct(F.lit(k).alias("cut"), part(k).alias("left"), part(k - length).alias("right")) for k in range(1, length)])
        candidates.append(level.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts)))
    known = stored(reduce(DataFrame.union, [words.where(F.col("n") >= least), *levels]), "known")
    count_of = lambda side, name: broadcast_if_small(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)))
    parts = reduce(DataFrame.union, candidates).join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    parts = parts.join(broadcast_if_small(stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")), "lang")
    wide = lambda column: F.col(column).cast("decimal(18,0)")
    parts = parts.withColumn("over", (F.col("a") * 1000).cast("decimal(19,0)") * wide("n")).withColumn("under", wide("l") * wide("r"))
    best = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
