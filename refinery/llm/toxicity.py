"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as examples; all others are unlabelled and hold toxic ones too.
The risk of calling unlabelled text clean is corrected by the class prior: what the hidden toxic texts
add to it is taken off, and the corrected part is kept from falling below zero, which would reward
overfitting.  The classifier is linear in the frequencies of hashed byte 5-grams, so that it
also learns stems of inflected insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.grams import gram_ids, gram_means
from refinery.llm.textarrays import utf8_blocks

#: Most texts of each kind that training reads.
TOXIC_TEXTS, UNLABELLED_TEXTS = 2000, 6000
WIDTH, BITS, FEATURES = 5, 20, 1024
#: A gram is a feature if it is so many times as frequent among toxic as among unlabelled texts.
LEAST_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    table: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        means = [gram_means(b, WIDTH, BITS, self.table)[:, 0] for b in utf8_blocks(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *means]) + self.bias, -30, 30)))


def _frequencies(texts: pa.Array, columns: np.ndarray) -> np.ndarray:
    """Share of each chosen gram (column number by bucket, -1 for others) in each text."""
    out = np.zeros((len(texts), columns.max() + 1), np.float32)
    for block in utf8_blocks(texts):
        column = columns[gram_ids(block, WIDTH, BITS)]
        for i in range(block.rows):
            own = column[block.offsets[i] : block.offsets[i + 1]]
            out[block.first_row + i] = np.bincount(own[own >= 0], minlength=out.shape[1]) / max(1, len(own) - WIDTH + 1)
    return out


def _presence(texts: pa.Array) -> np.ndarray:
    """For each bucket, the number of texts that hold it."""
    out = np.zeros((1 << BITS) + 1, np.int64)
    for block in utf8_blocks(texts):
        ids = gram_ids(block, WIDTH, BITS)
        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            out[np.unique(ids[a:b])] += 1
    return out


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float, steps: int = 400, rate: float = 0.5) -> ToxicityModel:
    """Minimise the non-negative risk: prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] -
    prior * E_toxic[loss(-)]), with the logistic loss, by Adam steps over all given texts."""
    p, u = _presence(toxic), _presence(unlabelled)
    rate_p, rate_u = (p + 0.1) / (len(toxic) + 1), (u + 0.1) / (len(unlabelled) + 1)
    distinct = np.where((p >= 3) & (rate_p >= LEAST_RATIO * rate_u), np.sqrt(rate_p) * np.log(rate_p / rate_u), 0)
    distinct[-1] = 0
    chosen = np.argsort(-distinct, kind="stable")[:FEATURES]
    chosen = chosen[distinct[chosen] > 0]
    columns = np.full(len(distinct), -1, np.int64)
    columns[chosen] = np.arange(len(chosen))
    table = np.zeros((len(distinct), 1), np.float32)
    if not len(chosen):
        return ToxicityModel(table, float(np.log(prior / (1 - prior))))
    xp, xu = _frequencies(toxic, columns), _frequencies(unlabelled, columns)
    scale = 1 / (xp.mean() * len(chosen))  # a toxic text's features sum to about 1
    xp, xu = xp * scale, xu * scale
    w = np.zeros(len(chosen) + 1, np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    mean = lambda x, error: np.append(error @ x, error.sum()) / np.float32(len(x))
    for step in range(1, steps + 1):
        zp, zu = xp @ w[:-1] + w[-1], xu @ w[:-1] + w[-1]
        sp, su = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (zp, zu))
        # The loss of calling a text with output z clean is log(1 + exp(z)).
        corrected = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean = mean(xu, su) - prior * mean(xp, sp)
        gradient = prior * mean(xp, sp - 1) + clean if corrected >= 0 else -clean
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    table[chosen, 0] = w[:-1] * scale
    return ToxicityModel(table, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel | None:
    """Fit on at most ``TOXIC_TEXTS`` texts labelled toxic and ``UNLABELLED_TEXTS`` of all, chosen by a hash
    of the id; the prior is the toxic share of all labels.  None without a toxic example."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    known = labels.select(F.col("doc_id").alias("label_id"), "toxic").where("toxic IS NOT NULL")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).collect()[0][0]
    if not prior:
        return None
    draw = F.xxhash64(F.col("id"), F.lit("toxicity sample"))
    toxic = known.where("toxic = 1").select(F.col("label_id").alias("id")).distinct()

    def read(ids: DataFrame, most: int) -> pa.Array:
        few = F.broadcast(ids.orderBy(draw, "id").limit(most))  # at most ``most`` ids
        return texts.join(few, "id", "left_semi").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])["text"].combine_chunks()

    # Unlabelled text is drawn from all texts, so that its hidden toxic share is the prior.
    examples, unlabelled = read(toxic, TOXIC_TEXTS), read(texts.select("id"), UNLABELLED_TEXTS)
    if not len(examples) or not len(unlabelled):
        return None
    return fit(examples, unlabelled, min(prior, 0.99))


def score(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, the probability that the whole text is toxic.  Null
    text counts as empty; empty text, and all text without a model, scores what the prior says."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch)) if shared.value is None else shared.value.scores(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")
