"""Intermediate tables in the session's shared work folder.

A written table cuts the lineage: if an executor is lost, later stages read the table again
instead of repeating everything before it.  The tables stay until the folder's own retention
removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from refinery.sources.warehouse import work_root


def stored(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the table read back.  Row groups of
    ``group_bytes`` let a table of large rows be read in smaller parts."""
    path = f"{work_root(df.sparkSession)}/refinery-llm/{name}-{uuid.uuid4().hex}"
    writer = df.write.option("parquet.block.size", group_bytes) if group_bytes else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
