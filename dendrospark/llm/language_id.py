"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier over hashed byte
n-grams predicts each bit; the language whose codeword loses least against the
predicted bits wins, each bit weighted by how well its classifier did in training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dendrospark.llm.batches import gram_counts, text_blocks
from dendrospark.llm.learning import bounded_sample, fit_logistic

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-gram buckets x bits
    offsets: np.ndarray
    bit_weights: np.ndarray
    bits: int  # log2 of the number of n-gram buckets


def codewords(classes: int) -> np.ndarray:
    """Codewords of -1 and 1: every split of the classes up to five of them, else well-separated random ones."""
    if classes <= 5:
        splits = range(1, 1 << max(classes - 1, 1)) if classes > 1 else range(1)
        return np.array([[1 if (s >> c) & 1 else -1 for s in splits] for c in range(classes)], np.float32)
    length, rng = int(np.ceil(10 * np.log2(classes))), np.random.default_rng(7)
    tries = [rng.choice(np.array([-1, 1], np.float32), (classes, length)) for _ in range(200)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * length * np.eye(classes)))


def features(block, bits: int) -> np.ndarray:
    """Square roots of n-gram shares: rows of length about one, so that long and short texts compare."""
    counts = gram_counts(block, bits, fold_case=True)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def train(documents: DataFrame, per_language: int = 700, bits: int = 12) -> LanguageModel:
    """Learn from about ``per_language`` documents of each non-null value of ``lang``.

    Only n-gram shares of the sampled documents reach the driver, ``4 * 2**bits`` bytes each.
    """
    usable = documents.where(F.col("text").rlike(r"\p{L}"))
    chosen = bounded_sample(usable.select("doc_id", F.col("lang").alias("label")), per_language)
    texts = usable.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")

    def extract(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                labels = batch.column("label").slice(block.first, block.rows)
                rows = [row.tobytes() for row in features(block, bits)]
                yield pa.RecordBatch.from_arrays([labels, pa.array(rows, pa.binary())], ["label", "shares"])

    sample = texts.mapInArrow(extract, "label string, shares binary").toPandas().sort_values(["label", "shares"])
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0), np.float32)] * 2, np.zeros(0), np.zeros(0), bits)
    x = np.stack([np.frombuffer(row, np.float32) for row in sample["shares"]])
    codes = codewords(len(languages))
    y = codes[np.searchsorted(languages, sample["label"])]
    weights, offsets = fit_logistic(x, y > 0, penalty=1e-5)
    accuracy = np.mean((x @ weights + offsets > 0) == (y > 0), axis=0)
    return LanguageModel(languages, codes, weights, offsets, accuracy / accuracy.sum(), bits)


def decode(model: LanguageModel, x: np.ndarray, sharpness: float = 4.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: the nearest codeword, its share of the weight of all codewords, and its lead over the second."""
    margins = x @ model.weights + model.offsets
    losses = np.log1p(np.exp(-np.clip(margins[:, None, :] * model.codes[None], -30, 30))) @ model.bit_weights
    near = np.exp(-sharpness * (losses - losses.min(1, keepdims=True)))
    near /= near.sum(1, keepdims=True)
    best = near.argmax(1)
    score = near[np.arange(len(x)), best]
    second = np.partition(near, -2, axis=1)[:, -2] if near.shape[1] > 1 else np.zeros(len(x))
    return best, score, score - second


def identify(documents: DataFrame, model: LanguageModel, ambiguous_below: float = 0.1) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every document, from its whole text.

    A null text, a text without letters, or a model that learned from no rows gives ``und`` with
    score 0 and ambiguous true. A document whose best two languages lie within ``ambiguous_below``
    is ambiguous. Repeated rows each get their own result row. ``doc_id`` can have any type.
    """
    rows = documents.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))

    def score(batches):
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            has_text = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            best = np.full(batch.num_rows, len(model.languages))
            sure, lead = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for block in text_blocks(batch.column("text")) if model.languages else ():
                part = slice(block.first, block.first + block.rows)
                best[part], sure[part], lead[part] = decode(model, features(block, model.bits))
            best[~has_text] = len(model.languages)
            sure[~has_text] = lead[~has_text] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure), pa.array(lead < ambiguous_below)],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    columns = StructType([rows.schema["doc_id"]]).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(score, columns)
