"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its target share.  A document's number of
copies is the Poisson quantile of a hash of its id and a seed, so that it does not depend on
partitions, retries or other documents; copies are then spread over all partitions in random order.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.joins import broadcast_if_small


def _quantile_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """P(copies <= k) for k = 0, 1, ... up to 1, for each row's rate."""
    for batch in batches:
        steps = []
        for rate in batch.column(1).to_pylist():
            k = np.arange(int(rate + 12 * rate**0.5 + 30))
            log_factorial = np.array([lgamma(i + 1.0) for i in k])
            steps.append(np.cumsum(np.exp(k * np.log(max(rate, 1e-300)) - rate - log_factorial)))
        yield pa.record_batch([batch.column(0), pa.array(steps, pa.list_(pa.float64()))], names=["source", "steps"])


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """Replicate documents so that each source reaches its target share, and shuffle them globally.

    ``weights`` gives a weight per source; sources it does not name are left out.  Without it, a source
    weighs its number of rows to the power ``flatten``: 1 keeps the shares, 0 makes them equal.  The
    expected number of rows is ``epochs`` times the input's.  Returns the columns of ``docs``, whatever their
    names, and with ``copy_col`` the number of the copy, from 1.  Null is a source of its own.  Rows that
    repeat an id get the same number of copies.  An empty table stays empty.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("n"), F.lit(flatten)))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "named string, weight double").where("weight > 0")
        sizes = sizes.join(named, F.col("source") == F.col("named")).drop("named")
    sums = sizes.agg(F.sum("weight").alias("weights"))
    total = docs.count()
    rates = sizes.crossJoin(F.broadcast(sums)).select(  # one row on the right
        "source", (F.lit(epochs * total) * F.col("weight") / F.col("weights") / F.col("n")).alias("rate")
    )
    steps = rates.mapInArrow(_quantile_steps, "source string, steps array<double>")
    # The input's row travels as one struct, so that its column names cannot clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("own"), F.col(id_col).alias("id"))
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = (
        rows.join(broadcast_if_small(steps), F.col("own").eqNullSafe(F.col("source")))
        .withColumn("draw", draw)
        .withColumn("copies", F.size(F.filter("steps", lambda p: p <= F.col("draw"))))
        .where("copies > 0")
        .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64("id", "copy", F.lit(seed + 1)))
    )
    spread = copies.repartition("place").sortWithinPartitions("place")
    return spread.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
