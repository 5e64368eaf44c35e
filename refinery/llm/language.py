"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean embedding of its hashed byte trigrams.  Embeddings and softmax weights are
trained together by stochastic gradient descent on a bounded sample of labelled texts, and a
temperature fitted on a part of the sample kept aside turns the outputs into calibrated
probabilities.  A prediction that is more likely wrong than right is rejected.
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

#: Texts per language that training reads, on average.  Beyond 200 languages they share
#: ``TRAINING_TEXTS``, but each has ``LEAST_TEXTS`` if it occurs so often.
TEXTS_PER_LANGUAGE, TRAINING_TEXTS, LEAST_TEXTS = 1000, 200_000, 20
#: Probabilities that are computed at once.
CELLS = 4_000_000
WIDTH, BITS, DIMENSIONS = 3, 14, 16
UNKNOWN = "und"
#: Least calibrated probability of a prediction that is not rejected.
LEAST_CONFIDENCE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Softmax input of every bucket: its embedding times the weights over the temperature.
    table: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of probabilities for each text."""
        means = [gram_means(b, WIDTH, BITS, self.table) for b in utf8_blocks(texts)]
        return _softmax(np.concatenate([np.empty((0, len(self.languages))), *means]) + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, languages: list[str], epochs: int = 12, rate: float = 40.0, batch: int = 32) -> LanguageModel:
    """Train on labelled texts; a fifth of them only calibrates."""
    names = sorted(set(languages))
    y = np.searchsorted(names, languages)
    counts = []
    for block in utf8_blocks(texts):
        ids = gram_ids(block, WIDTH, BITS)
        counts += [np.unique(ids[a:b], return_counts=True) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
    random = np.random.default_rng(3)
    order = random.permutation(len(y))
    _, first = np.unique(y[order], return_index=True)  # one text of every language always trains
    order = np.concatenate([np.delete(order, first), order[first]])
    calibrating = min(len(y) // 5, len(y) - len(names))
    calibration, training = order[:calibrating], order[calibrating:]
    embeddings = random.normal(0, 0.1, ((1 << BITS) + 1, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names), np.float32)

    def features(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), len(embeddings)), np.float32)
        for i, row in enumerate(rows):
            x[i, counts[row][0]] = counts[row][1]
        x[:, -1] = 0
        return x / np.maximum(x.sum(axis=1, keepdims=True), 1)

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(training), max(1, len(training) // batch)):
            x = features(rows)
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= 0.1 * step * (hidden.T @ error)
            bias -= 0.01 * step * error.sum(axis=0)
            embeddings -= step * (x.T @ back)
    embeddings[-1] = 0
    table, scale = embeddings @ weights, 1.0
    if len(calibration):
        z = np.concatenate([features(rows) @ table for rows in np.array_split(calibration, len(calibration) // batch + 1)]) + bias
        loss = {s: -np.log(_softmax(z * s)[np.arange(len(z)), y[calibration]] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
        scale = min(loss, key=loss.get)
    return LanguageModel(names, (table * scale).astype(np.float32), bias * scale)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit a model on the labelled rows, about ``TEXTS_PER_LANGUAGE`` for each language that occurs,
    chosen by a hash of the id.  None if no row has text and label."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    rows = labelled.groupBy("lang").count().collect()
    if not rows:
        return None
    texts = max(LEAST_TEXTS, min(TEXTS_PER_LANGUAGE, TRAINING_TEXTS / len(rows)))
    share = F.create_map(*[F.lit(v) for r in rows for v in (r["lang"], texts / r["count"])])
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < share[F.col("lang")]).toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if len(sample) else None


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred``, ``score`` (calibrated probability) and ``rejected``.

    Text that is null or has no letter is ``und`` with score 0 and rejected, as is every text when
    there is no model.  Texts too short for a trigram get the most frequent outcome by prior.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        step = max(1, CELLS // len(model.languages)) if model else CELLS
        for batch in (b.slice(i, step) for b in batches for i in range(0, len(b), step)):
            lettered = np.array([t is not None and _has_letter(t) for t in batch.column(1).to_pylist()], bool)
            if model is None:
                lettered[:] = False
                names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            else:
                p = model.probabilities(batch.column(1))
                names, scores = np.array(model.languages, object)[p.argmax(axis=1)], np.where(lettered, p.max(axis=1, initial=0), 0.0)
            names = np.where(lettered, names, UNKNOWN)
            yield pa.record_batch(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < LEAST_CONFIDENCE)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def _has_letter(text: str) -> bool:
    return text[:1].isalpha() or any(map(str.isalpha, text))
