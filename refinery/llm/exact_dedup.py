"""Exact deduplication by an exchange of compressed fingerprints.

Each partition hashes its texts and sends every owner the sorted distinct fingerprints of the
owner's range, Golomb-coded.  Owners answer with one bit per fingerprint: seen by another partition
or not.  Only documents whose fingerprint repeats, the suspects, have their texts shuffled and
compared byte by byte, so unique documents cost a few bits of traffic each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm import golomb
from refinery.llm.skew import join_groups
from refinery.llm.storage import stored
from refinery.operators.joins import broadcast_if_small

#: Fingerprints that one owner compares at once, on average: 8 bytes each in its memory.
OWNER_FINGERPRINTS = 1_000_000
#: Bits per fingerprint beyond log2(documents): about one unique text in 2**12 is a false suspect.
SPARE_BITS = 12

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SENT = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.binary()), ("part", pa.int64()), ("owner", pa.int64()), ("message", pa.binary())]
)


def _sent(rows: int, part: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of the first pass: documents (id and digest) or messages (owner and code)."""
    columns["part"] = pa.array([part] * rows, pa.int64())
    return pa.record_batch([columns.get(f.name, pa.nulls(rows, f.type)) for f in _SENT], schema=_SENT)


def _fingerprints(digests: pa.Array, bits: int) -> np.ndarray:
    """The leading ``bits`` bits of each digest."""
    heads = b"".join(d[:8] for d in digests.to_pylist())
    return np.frombuffer(heads, ">u8").astype(np.uint64) >> np.uint64(64 - bits)


def _owners(fingerprints: np.ndarray, bits: int, owners: int) -> np.ndarray:
    return (fingerprints.astype(np.float64) * (owners / 2.0**bits)).astype(np.int64)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose whole texts are equal after lower-casing A-Z; one row per input row.

    Returns the id, ``keep_id`` (the largest id of the group), ``group_size`` (rows), ``kept`` and
    ``text_sha256`` of the lower-cased text.  Null text counts as empty, so empty and null texts form
    one group.  Rows that repeat an id count each; rows without an id group like others but never
    stay while a row with an id does.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    n = docs.count()
    bits = min(60, max(1, n).bit_length() + SPARE_BITS)
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // OWNER_FINGERPRINTS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own = TaskContext.get().partitionId(), [np.empty(0, np.uint64)]
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            digests = pa.array([hashlib.sha256(t.as_py().lower()).digest() for t in texts], pa.binary())
            own.append(_fingerprints(digests, bits))
            yield _sent(len(batch), part, doc_id=batch.column(0), digest=digests)
        distinct = np.unique(np.concatenate(own))
        to, starts = np.unique(_owners(distinct, bits, owners), return_index=True)
        messages = [golomb.encode(x) for x in np.split(distinct, starts[1:])] if len(distinct) else []
        yield _sent(len(messages), part, owner=pa.array(to, pa.int64()), message=pa.array(messages, pa.binary()))

    def answer(messages: pa.Table) -> pa.Table:
        sets = [golomb.decode(m) for m in messages["message"].to_pylist()]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        repeated = values[counts > 1]
        bitmaps = [np.packbits(np.isin(s, repeated, assume_unique=True)).tobytes() for s in sets]
        return pa.table({"part": messages["part"], "owner": messages["owner"], "bitmap": pa.array(bitmaps, pa.binary())})

    def suspects_of(documents: pa.Table, answers: pa.Table) -> pa.Table:
        own = _fingerprints(documents["digest"], bits)
        distinct, back, counts = np.unique(own, return_inverse=True, return_counts=True)
        to, sent = np.unique(_owners(distinct, bits, owners), return_counts=True)
        bitmaps = dict(zip(answers["owner"].to_pylist(), answers["bitmap"].to_pylist(), strict=True))
        flags = [np.unpackbits(np.frombuffer(bitmaps[o], np.uint8), count=k) for o, k in zip(to.tolist(), sent.tolist(), strict=True)]
        repeated = np.concatenate([np.empty(0, np.uint8), *flags]).astype(bool) | (counts > 1)
        return documents.select(["doc_id"]).filter(pa.array(repeated[back]))

    sent = stored(rows.mapInArrow(send, "doc_id long, digest binary, part long, owner long, message binary"), "fingerprints")
    digests = sent.where("owner IS NULL").select("doc_id", "digest", "part")
    answers = sent.where("owner IS NOT NULL").select("part", "owner", "message").groupBy("owner").applyInArrow(answer, "part long, owner long, bitmap binary")
    suspects = stored(
        digests.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(suspects_of, "doc_id long").distinct(), "suspects"
    ).withColumnRenamed("doc_id", "suspect_id")

    compared = (
        rows.join(broadcast_if_small(suspects), F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
        .select("doc_id", F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER).alias("text"))
        .groupBy(F.unhex(F.sha2("text", 256)).alias("group_digest"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.min("text").alias("first"), F.max("text").alias("last"))
        # Equal digests of different texts would be a broken hash, not a duplicate.
        .where(F.when(F.col("first") == F.col("last"), F.lit(True)).otherwise(F.raise_error(F.lit("texts differ under one digest")).cast("boolean")))
        .select(F.col("group_digest").alias("digest"), "keep_id", "group_size")
    )
    return join_groups(digests, stored(compared, "groups"), "digest", "group_size", n, "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
