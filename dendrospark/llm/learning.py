"""Training samples of bounded size, and the linear classifier that several operators fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def bounded_sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class of (doc_id, label), chosen by a hash of the id.

    Rows with a null label are left out. Classes with fewer rows are taken whole. The result is
    marked for broadcast: it holds ids and labels of ``per_class`` rows times the number of classes.
    """
    rows = labelled.where(F.col("label").isNotNull())
    sizes = rows.groupBy("label").agg(F.count("*").alias("class_rows"))
    unit = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(F.broadcast(sizes), "label").where(unit * F.col("class_rows") < per_class)
    return F.broadcast(chosen.select("doc_id", "label"))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of one logistic classifier per column of ``y`` (0 or 1)."""
    x, y = x.astype(np.float32), y.astype(np.float32)
    lipschitz = 0.25 * float(np.mean(np.einsum("ij,ij->i", x, x)) + 1) + penalty
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    ahead_w, ahead_b = w, b
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead_w + ahead_b, -30, 30))) - y
        new_w = ahead_w - (x.T @ error / len(x) + penalty * ahead_w) / lipschitz
        new_b = ahead_b - error.mean(0) / lipschitz
        momentum = step / (step + 3)
        ahead_w, ahead_b = new_w + momentum * (new_w - w), new_b + momentum * (new_b - b)
        w, b = new_w, new_b
    return w, b
