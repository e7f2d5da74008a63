"""Toxicity scores from a support vector machine with a gap-tolerant string kernel.

Two words are alike when they share subsequences of four characters, counted with
less weight the wider the characters lie apart, so an insult with inserted characters
still resembles the plain one. The machine is trained on labelled texts, each standing
for its strongest word, in the space that a set of landmark words spans (Nystroem's approximation of the kernel). Since the
kernel is a product of subsequence weights, the trained machine folds into one weight
per subsequence, and whole texts are scored in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrospark.llm.batches import LOWER, Block, text_blocks
from dendrospark.llm.learning import bounded_sample, fit_logistic

BITS = 18
LONGEST_WORD = 40
#: Bytes that count: white space, letters, digits and everything beyond ASCII.
KEPT = np.array([b <= 32 or b >= 128 or chr(b).isalnum() for b in range(256)])
DECAY = 0.6
#: Places of the later characters of a subsequence after its first one; up to two others may stand between.
SHAPES = [(*inner, last) for last in (3, 4, 5) for inner in combinations(range(1, last), 2)]


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # per hashed subsequence
    slopes: np.ndarray  # of the probability over a text's two strongest words
    offset: float


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, where each word starts, and each word's row.

    Punctuation is left out. A word includes the white space before it, as a mark of its start.
    Letters that stand alone one after another (``i d i o t``) count as one word.
    """
    kept = KEPT[block.data]
    text, bounds = LOWER[block.data[kept]], np.append(0, np.cumsum(kept))[block.bounds]
    space = text <= 32
    opens = np.zeros(len(text), bool)
    opens[1:] = space[1:] & ~space[:-1]
    row_starts = bounds[:-1][np.diff(bounds) > 0]
    opens[row_starts] = True
    starts = np.flatnonzero(opens)
    rows = np.searchsorted(bounds, starts, "right") - 1
    letters = np.add.reduceat((~space & ((text & 0xC0) != 0x80)).astype(np.int32), starts) if len(starts) else starts
    single = letters == 1
    follows = np.zeros(len(starts), bool)
    follows[1:] = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    return text, starts[~follows], rows[~follows]


def subsequences(text: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per shape: the hashed subsequence that begins at each byte, and its weight, zero where it leaves the word."""
    ends = np.append(starts[1:], len(text))
    left = np.repeat(ends, ends - starts) - np.arange(starts[0], len(text))
    padded = np.append(np.where(text > 32, text, 32)[starts[0] :].astype(np.uint32), np.zeros(5, np.uint32))
    n = len(left)
    for i, j, last in SHAPES:
        grams = (padded[:n] << 24) | (padded[i : n + i] << 16) | (padded[j : n + j] << 8) | padded[last : n + last]
        yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), np.where(left > last, np.float32(DECAY ** (last - 3)), np.float32(0))


def word_margins(weights: np.ndarray, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The machine's value for each word: weighted subsequences over the word's own length in the kernel's space."""
    total = norm = np.float32(0)
    for grams, weight in subsequences(text, starts):
        total = total + weights[grams] * weight
        norm = norm + weight * weight
    within = starts - starts[0]
    return np.add.reduceat(total, within) / np.sqrt(np.maximum(np.add.reduceat(norm, within), 1))


def strongest(weights: np.ndarray, block: Block) -> tuple[np.ndarray, list[str]]:
    """Per row: the values of its two most toxic words, and the first of them; -3 where there is none."""
    out, found = np.full((block.rows, 2), -3.0), [""] * block.rows
    text, starts, rows = words_of(block)
    if not len(starts):
        return out, found
    values = word_margins(weights, text, starts)
    of_row = np.flatnonzero(np.diff(rows, prepend=-1))
    best = np.maximum.reduceat(values, of_row)
    tops = np.flatnonzero(values == np.repeat(best, np.diff(np.append(of_row, len(rows)))))
    ends = np.append(starts[1:], len(text))
    for top in tops[np.unique(rows[tops], return_index=True)[1]]:
        found[rows[top]] = text[starts[top] : min(ends[top], starts[top] + LONGEST_WORD)].tobytes().decode(errors="ignore").strip()
    values[tops] = -3
    out[rows[of_row]] = np.column_stack([best, np.maximum.reduceat(values, of_row)])
    return out, found


def evidence(values: np.ndarray) -> np.ndarray:
    return 4 * np.clip(values, -1, 1.5)


class Landmarks(NamedTuple):
    """Landmark words by the subsequences that they hold."""

    grams: np.ndarray
    vectors: np.ndarray  # landmarks x grams, unit length


def joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words as one folded text, and where each starts."""
    parts = [b" " + word.encode() for word in words]
    return LOWER[np.frombuffer(b"".join(parts), np.uint8)], np.cumsum([0, *map(len, parts)])[:-1]


def landmarks_of(words: list[str]) -> Landmarks:
    text, starts = joined(words)
    word = np.searchsorted(starts, np.arange(len(text)), "right") - 1
    parts = list(subsequences(text, starts))
    used = np.unique(np.concatenate([grams[weight > 0] for grams, weight in parts]))
    vectors = np.zeros((len(words), len(used)), np.float32)
    norm = np.zeros(len(words))
    for grams, weight in parts:
        held = weight > 0
        np.add.at(vectors, (word[held], np.searchsorted(used, grams[held])), weight[held])
        norm += np.bincount(word, weight * weight, len(words))
    return Landmarks(used, vectors / np.sqrt(np.maximum(norm, 1))[:, None].astype(np.float32))


def kernel(words: list[str], marks: Landmarks, step: int = 500) -> np.ndarray:
    """The string kernel between each word and each landmark."""
    out = []
    table = np.zeros((1 << BITS), np.int64)
    table[marks.grams] = np.arange(1, len(marks.grams) + 1)
    columns = np.vstack([np.zeros(len(marks.vectors), np.float32), marks.vectors.T])
    for first in range(0, len(words), step):
        text, starts = joined(words[first : first + step])
        total, norm = np.zeros((len(text), columns.shape[1]), np.float32), np.zeros(len(text), np.float32)
        for grams, weight in subsequences(text, starts):
            total += columns[table[grams]] * weight[:, None]
            norm += weight * weight
        out.append(np.add.reduceat(total, starts) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1))[:, None])
    return np.vstack(out)


def labelled_words(texts: DataFrame, toxic_words: int, clean_words: int) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, and words of clean ones, from a bounded sample of (label, text).

    Copies count once: texts with the same set of words.
    """
    words = texts.select("label", F.array_sort(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("words"))
    each = words.withColumn("copy", F.xxhash64("words")).dropDuplicates(["label", "copy"]).select("label", F.explode("words").alias("word"))
    each = each.withColumn("word", F.regexp_replace("word", r"^[^\p{L}]+|[^\p{L}]+$", "")).where(F.length("word").between(2, LONGEST_WORD))
    counts = each.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    typical = counts.where("toxic >= 4 and toxic > 20 * clean").orderBy(F.desc("toxic"), "word").limit(toxic_words)
    ordinary = counts.where("clean > 0 and toxic <= 3 * clean").orderBy(F.xxhash64("word"), "word").limit(clean_words)
    common = counts.where("clean > 0 and toxic <= 3 * clean").orderBy(F.desc("clean"), "word").limit(clean_words // 4)
    take = lambda rows: [r.word for r in rows.select("word").collect()]
    return take(typical), sorted({*take(ordinary), *take(common)})


def train(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 2500,
    landmarks: int = 320,
    toxic_words: int = 600,
    clean_words: int = 6000,
    rounds: int = 4,
) -> ToxicityModel:
    """Learn from (doc_id, label 0 or 1): about ``per_class`` documents of each label.

    The machine starts from words typical of either label. In each round it then learns from the labelled texts
    themselves, each standing for its strongest word: what makes many clean texts look toxic weighs as much as they do.
    Only the chosen words and one word and number per sampled document reach the driver.
    """
    chosen = bounded_sample(labels, per_class)
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "text").where(F.length("text") > 0).persist()
    toxic, clean = labelled_words(texts, toxic_words, clean_words)
    typical = pd.DataFrame({"word": toxic + clean, "label": [1] * len(toxic) + [0] * len(clean), "texts": 1})
    weights, examples = np.zeros(1 << BITS, np.float32), typical
    for _ in range(rounds if toxic and clean else 0):
        weights = fit_words(examples, landmarks)
        sample = strongest_words(texts, weights)
        # A toxic text in which the machine finds no insult would teach it an ordinary word.
        told = (sample.word != "") & ((sample.label == 0) | (sample.value > 0))
        strong = sample[told].groupby(["word", "label"]).size().rename("texts").reset_index()
        # Words that once misled the machine stay; toxic texts may change theirs.
        misled = examples[(examples.label == 0) & (examples.texts > 1)]
        examples = pd.concat([typical, misled, strong]).groupby(["word", "label"], as_index=False)["texts"].max()
    texts.unpersist()
    if not weights.any():
        return ToxicityModel(weights, np.ones(2), -3.0)
    slopes, offset = fit_logistic(evidence(sample[["value", "second"]].to_numpy()), sample[["label"]].to_numpy(), penalty=1e-6, steps=3000)
    return ToxicityModel(weights, slopes[:, 0], float(offset[0]))


def fit_words(examples: pd.DataFrame, landmarks: int) -> np.ndarray:
    """Weights per subsequence of a machine trained on (word, label, texts), each word counting as often as texts hold it.

    Half of the landmarks are the most frequent words of either label, the others a fixed random choice.
    """
    mixed = examples.sample(frac=1, random_state=7)
    picked = []
    for label in (0, 1):
        words = mixed[mixed.label == label]
        frequent = words.sort_values("texts", ascending=False, kind="stable").word[: landmarks // 4]
        picked += [*frequent, *words.word[~words.word.isin(frequent)][: landmarks // 4]]
    marks = landmarks_of(list(dict.fromkeys(picked)))
    values, axes = np.linalg.eigh(marks.vectors @ marks.vectors.T)
    kept = values > 1e-3 * values[-1]
    to_features = axes[:, kept] / np.sqrt(values[kept])
    side = np.where(examples.label == 1, 1.0, -1.0)
    alpha = to_features @ fit_machine(kernel(examples.word.tolist(), marks) @ to_features, side, examples.texts.to_numpy(float))
    weights = np.zeros(1 << BITS, np.float32)
    weights[marks.grams] = alpha @ marks.vectors
    return weights


def fit_machine(x: np.ndarray, side: np.ndarray, count: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes weighing the same, by Newton steps."""
    cost = 0.5 * count / np.where(side > 0, count[side > 0].sum(), count[side < 0].sum())
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = side * (x @ w) < 1
        part = x[active] * cost[active, None]
        new = np.linalg.solve(part.T @ x[active] + penalty * np.eye(len(w)), part.T @ side[active])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def strongest_words(texts: DataFrame, weights: np.ndarray) -> pd.DataFrame:
    """The most toxic word of each sampled text, with its value and the text's label."""

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                values, words = strongest(weights, block)
                labels = batch.column("label").slice(block.first, block.rows).cast(pa.int32())
                yield pa.RecordBatch.from_arrays([labels, *map(pa.array, values.T), pa.array(words, pa.string())], ["label", "value", "second", "word"])

    return texts.mapInArrow(run, "label int, value double, second double, word string").toPandas().sort_values(["label", "value", "word"])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document from its whole text; higher means toxic is likelier.

    A null or empty text scores 0. Repeated rows each get their own result row.
    """

    def run(batches):
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for block in text_blocks(batch.column("text")):
                chance = 1 / (1 + np.exp(-np.clip(evidence(strongest(model.weights, block)[0]) @ model.slopes + model.offset, -30, 30)))
                out[block.first : block.first + block.rows] = np.where(np.diff(block.bounds) > 0, chance, 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
