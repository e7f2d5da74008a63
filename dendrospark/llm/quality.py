"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Labelled documents become tf-idf rows of hashed byte n-grams, reduced to a few
latent dimensions. Every document is compared with all labelled vectors by exact
cosine products, and its nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dendrospark.llm.batches import Block, gram_counts, text_blocks
from dendrospark.llm.learning import bounded_sample


class QualityModel(NamedTuple):
    idf: np.ndarray
    axes: np.ndarray  # n-gram buckets (and one column for repetition) x latent dimensions
    vectors: np.ndarray  # labelled documents x latent dimensions, unit length
    labels: np.ndarray
    bits: int


def term_rows(block: Block, bits: int) -> np.ndarray:
    """Damped n-gram shares of unit length, and beside them how much the text repeats words."""
    counts = gram_counts(block, bits, fold_case=False)
    shares = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return np.hstack([shares, 2 * np.sqrt(repeated_words(block))[:, None]]).astype(np.float32)


def repeated_words(block: Block) -> np.ndarray:
    """Per row: the share of words that equal the word before them."""
    inside = block.data > 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = block.bounds[:-1][np.diff(block.bounds) > 0]
    begins[row_starts] = inside[row_starts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(block.rows)
    place = np.arange(len(block.data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(block.data)]])))
    mixed = inside * (block.data + np.uint32(1)) * (2 * place.astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
    words = np.add.reduceat(mixed, first)
    row = np.searchsorted(block.bounds, first, "right") - 1
    again = np.zeros(len(first), bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    return np.bincount(row, again, block.rows) / np.maximum(np.bincount(row, minlength=block.rows), 1)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_axes(x: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration."""
    basis = np.random.default_rng(7).standard_normal((x.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    _, _, turn = np.linalg.svd(x @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :dimensions].astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, per_class: int = 1500, dimensions: int = 48, bits: int = 11) -> QualityModel:
    """Learn from (doc_id, label 0 or 1): about ``per_class`` documents of each label."""
    chosen = bounded_sample(labels, per_class)
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")

    def extract(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = [row.tobytes() for row in term_rows(block, bits)]
                kept = batch.column("label").slice(block.first, block.rows).cast(pa.int32())
                yield pa.RecordBatch.from_arrays([kept, pa.array(rows, pa.binary())], ["label", "terms"])

    sample = texts.mapInArrow(extract, "label int, terms binary").toPandas().sort_values(["label", "terms"])
    if sample.empty:
        return QualityModel(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), bits)
    x = np.stack([np.frombuffer(row, np.float32) for row in sample["terms"]])
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    axes = latent_axes(x * idf, min(dimensions, *x.shape))
    return QualityModel(idf, axes, unit((x * idf) @ axes), sample["label"].to_numpy(np.float32), bits)


def vote(model: QualityModel, block: Block, neighbours: int) -> np.ndarray:
    """Similarity-weighted share of label 1 among each row's nearest labelled vectors."""
    cosines = unit((term_rows(block, model.bits) * model.idf) @ model.axes) @ model.vectors.T
    k = min(neighbours, cosines.shape[1])
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6) ** 8
    return (weight * model.labels[nearest]).sum(1) / weight.sum(1)


def score(documents: DataFrame, model: QualityModel, neighbours: int = 15, empty_score: float = 0.0) -> DataFrame:
    """(doc_id, score) for every document from its whole text; higher means label 1 is likelier.

    A null or empty text scores ``empty_score``; a model without labelled rows scores everything 0.5.
    Repeated rows each get their own result row. ``doc_id`` can have any type.
    """

    def run(batches):
        for batch in batches:
            out = np.full(batch.num_rows, 0.5)
            for block in text_blocks(batch.column("text")):
                if len(model.labels):
                    out[block.first : block.first + block.rows] = vote(model, block, neighbours)
                out[block.first : block.first + block.rows][np.diff(block.bounds) == 0] = empty_score
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(out, 0, 1))], ["doc_id", "score"])

    columns = StructType([documents.schema["doc_id"]]).add("score", "double")
    return documents.select("doc_id", "text").mapInArrow(run, columns)
