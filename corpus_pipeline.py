"""From raw documents to a tokenised training mixture, in five stages.

Every stage reads the whole table that the one before it wrote, as read from its files or with columns
chosen from it; the result of a join has to be stored first.  All but the last stage return the documents'
own columns, so stages can be left out or reordered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from refinery.llm import bpe, language
from refinery.llm.exact_dedup import exact_groups
from refinery.llm.mixing import mix_sources
from refinery.llm.near_dedup import near_duplicate_groups
from refinery.llm.storage import stored
from refinery.operators.joins import broadcast_if_small
from refinery.sources.loadorder import parquet_load_order


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as one struct with a key of its own, as ids may be missing or repeated.

    The key is the row's position in the files of a stored table.  Other input has no such position and is
    stored first, so that a row has the same key whenever it is read."""
    rows = docs.select(F.struct("*").alias("row"))
    try:
        return parquet_load_order(rows, "key")
    except AnalysisException:
        return parquet_load_order(stored(rows, "rows"), "key")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Keyed rows whose key is not a ``doc_id`` of ``dropped``.  Few keys are broadcast; else both sides shuffle."""
    keys = stored(dropped.select(F.col("doc_id").alias("dropped_key")), "dropped")
    return rows.join(broadcast_if_small(keys), F.col("key") == F.col("dropped_key"), "left_anti").select("row.*")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model recognises with confidence."""
    rows = _keyed(docs)
    model = language.train(rows, "key", "row.text", "row.lang")
    return _without(rows, language.identify(rows, model, "key", "row.text").where("rejected"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = _keyed(docs)
    return _without(rows, exact_groups(rows, "key", "row.text").where("NOT kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _keyed(docs)
    return _without(rows, near_duplicate_groups(rows, "key", "row.text").where("NOT kept"))


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order.

    The text takes part in the draw, so that documents without an id are not all left out together."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    return mix_sources(rows, id_col="key", source_col="row.source").select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The id, number of tokens and token ids (little-endian, 32 bits each) of every document."""
    coder = bpe.load_coder(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    coded = bpe.encode_and_decode(docs, coder)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mixture", balanced_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
