"""Near-duplicate vectors through iterative quantisation and multi-index Hamming tables.

A rotation learned from a bounded sample turns vectors into balanced binary codes (iterative
quantisation).  The code is cut into bytes, one Hamming table each: vectors meet if they agree in one
byte at least, which holds for every pair whose codes differ in fewer bits than there are tables.
Vectors that meet are compared by their original components in double precision.

A bucket is compared in blocks of bounded size, so a group of copies of any size spreads over many tasks,
and blocks return counts and a spanning forest, never all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import connected_components
from refinery.llm.storage import stored
from refinery.operators.joins import broadcast_if_small

#: Vectors that the rotation is learned from at most, code length in bytes, and rounds of learning.
SAMPLE_VECTORS, CODE_BYTES, ROUNDS = 8192, 8, 30
#: Vectors on each side of one comparison.
BLOCK_VECTORS = 2048


@dataclass(frozen=True)
class Quantiser:
    mean: np.ndarray
    rotation: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``CODE_BYTES`` bytes for each unit vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def fit(sample: np.ndarray) -> Quantiser:
    """Alternate between the codes of the rotated principal components and the rotation nearest to them."""
    random, mean = np.random.default_rng(1), sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    # Vectors with fewer dimensions than bits are projected on more directions than they have.
    axes = np.concatenate([axes[:, ::-1], *[random.normal(size=axes.shape)] * (8 * CODE_BYTES // len(axes))], axis=1)[:, : 8 * CODE_BYTES]
    principal = centred @ axes
    rotation = np.linalg.qr(random.normal(size=(principal.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(principal.T @ np.where(principal @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return Quantiser(mean, axes @ rotation)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from non-empty lists of equal length."""
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches by the links (a, b)."""
    roots = np.arange(nodes)
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _compare(least_cosine: float):
    def run(rows: pa.Table) -> pa.Table:
        table, left, right = (rows[c][0].as_py() for c in ("table", "left", "right"))
        ids, blocks = rows["vec_id"].to_numpy(), rows["block"].to_numpy()
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        unit = _matrix(rows["vector"])
        x, y = np.flatnonzero(blocks == left), np.flatnonzero(blocks == right)
        found = []
        for i in range(0, len(x), BLOCK_VECTORS):
            for j in range(0, len(y), BLOCK_VECTORS):
                a, b = np.nonzero(unit[x[i : i + BLOCK_VECTORS]] @ unit[y[j : j + BLOCK_VECTORS]].T >= least_cosine)
                found.append(np.stack([x[a + i], y[b + j]]))
        a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        # A pair counts in the first table where it meets, and once.
        first = ~(codes[a, :table] == codes[b, :table]).any(axis=1) & ((a < b) if left == right else True)
        a, b = a[first], b[first]
        links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[_local_roots(len(ids), a, b)[linked]]})

    return run


def similar_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least_cosine`` or more; one row per input row.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable,
    itself included) and ``kept``.  A vector that is null, empty, zero or holds null or non-finite components, or
    has no label, links with nothing; vectors are compared only with those of equal length.  Rows that
    repeat an id are vectors of their own but share links and component.  An empty table stays empty.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    few = usable.select(F.size("vector").alias("size"), "vector", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    sizes = np.array(few["size"].to_pylist(), np.int64)
    quantisers = {int(n): fit(_matrix(few.filter(pa.array(sizes == n))["vector"])) for n in np.unique(sizes)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)], np.int64)
            for n in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == n))
                # A length that the sample lacks has one bucket for all.
                codes = quantisers[n].codes(_matrix(own.column(1))) if n in quantisers else np.zeros((len(own), CODE_BYTES), np.uint8)
                yield pa.record_batch([*own.columns, pa.array([c.tobytes() for c in codes], pa.binary())], names=["vec_id", "vector", "label", "code"])

    coded = stored(usable.mapInArrow(encode, f"vec_id long, vector array<double>, label {rows.schema['label'].dataType.simpleString()}, code binary"), "codes")
    bucket = ["label", "length", "table", "byte"]
    met = coded.select("*", F.size("vector").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(CODE_BYTES - 1))).alias("table")).withColumn(
        "byte", F.expr("substring(code, table + 1, 1)")
    )
    crowds = met.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    pairs = (
        met.join(broadcast_if_small(crowds), bucket)
        .withColumn("block", F.pmod(F.xxhash64("vec_id", "code"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*bucket, F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "vec_id", "code", "vector")
    )
    found = stored(pairs.groupBy(*bucket, "left", "right").applyInArrow(_compare(least_cosine), "vec_id long, links long, root long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "linked_id")
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("root", "vec_id")
    return (
        rows.select("vec_id")
        .join(counts, F.col("vec_id") == F.col("linked_id"), "left")
        .join(roots, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
    )
