"""The operators applied to the tables of a folder: each function takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import bpe, language, secrets, toxicity
from refinery.llm.collocations import collocations
from refinery.llm.contamination import leaked_passages
from refinery.llm.exact_dedup import exact_groups
from refinery.llm.licenses import find_licenses
from refinery.llm.mixing import mix_sources
from refinery.llm.near_dedup import near_duplicate_groups
from refinery.llm.vectors import similar_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which copy stays."""
    return exact_groups(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents share three quarters of their five-word shingles, and which one stays."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"))


def _held_out(docs: DataFrame) -> Column:
    """A quarter of all documents, by a checksum of the id, never takes part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = _table(spark, source_dir, "documents")
    found = language.identify(docs, language.train(docs.where(~_held_out(docs))))
    return found.select("doc_id", _held_out(found), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels outside the held-out quarter."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.train(docs.where(~_held_out(docs)), labels.where(~_held_out(labels)))
    found = toxicity.score(docs, model)
    return found.select("doc_id", _held_out(found), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    coder = bpe.load_coder(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    coded = bpe.encode_and_decode(_table(spark, source_dir, "documents"), coder)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents, replicated so that large sources weigh less, in random order."""
    return mix_sources(_table(spark, source_dir, "documents"), copy_col="copy")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which licences every document names, and where."""
    found = find_licenses(_table(spark, source_dir, "documents"))
    starts, base = F.col("phrases.start"), F.array_sort(F.array_distinct("phrases.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices"))), ",").alias("labels"),
        "score",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind."""
    docs = _table(spark, source_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))
    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM.kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(form.kind) for form in secrets.FORMS],
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which embeddings of one label nearly coincide, and which one stays."""
    return similar_vectors(_table(spark, source_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document also stands in benchmark items, and in which."""
    found = leaked_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(_table(spark, source_dir, "documents"))
