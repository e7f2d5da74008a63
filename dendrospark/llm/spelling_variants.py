"""Groups words with their rare misspellings: words one letter apart, of which one is far more frequent.

One edit touches one piece of a word and leaves what stands around it. So every word goes to one
bucket for each of its pieces, named by the rest of the word, and words one edit apart meet there.
A bucket is a sorted list. Each of its words is compared with the words after it by rows of a banded
edit matrix: a word that shares its beginning with the one before reuses that one's rows, and once all
of a row is beyond one edit, all words that share the prefix are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrospark.llm.batches import whole_groups
from dendrospark.operators.components import resolve_roots
from dendrospark.session import cut_lineage

#: Runs of Latin letters, written as a Java pattern.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE, MOST_PIECES = 4, 8


def word_counts(texts: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): how often every run of letters occurs in all texts, with A-Z lower-cased."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    spelt = runs.where(F.length("run") >= min_letters).groupBy("run").count()
    words = spelt.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return words.where(F.col("n") >= min_count)


def bucketed(words: DataFrame, min_letters: int) -> DataFrame:
    """(length, bucket, piece, word, n): a row per piece of every word, for partners of its length, shorter and longer.

    ``length`` is that of the shorter word of a pair. A piece has four letters at most, or an eighth of a long word,
    which bounds how many words can share a bucket.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(F.col("length") >= min_letters)
    rows = rows.withColumn("pieces", F.least(F.ceil(F.col("length") / PIECE), F.lit(MOST_PIECES)).cast("int"))
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    cut = lambda i: F.floor(i * F.col("length") / F.col("pieces")).cast("int")
    before, after = F.left("word", cut(F.col("piece"))), F.right("word", F.col("length") - cut(F.col("piece") + 1))
    return rows.select("length", F.xxhash64("piece", before, after).alias("bucket"), "piece", "word", "n")


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b), a < b, of rows that one inserted, deleted or replaced letter parts.

    ``letters`` holds distinct sorted words, padded with 0; row a is compared with the rows up to ``stop[a]``.
    """
    count, width = letters.shape
    shared = np.append(0, (letters[1:] != letters[:-1]).argmax(1))
    following = np.empty((width + 1, count + 1), np.int64)  # the next row that shares fewer than r letters with the one before
    for r in range(width + 1):
        following[r] = np.minimum.accumulate(np.append(np.where(shared < r, np.arange(count), count), count)[::-1])[::-1]
    padded = np.zeros((count, width + 2), letters.dtype)
    padded[:, 1:-1] = letters
    band = np.full((count, width + 1, 3), 9, np.uint8)  # cells (r, r - 1), (r, r) and (r, r + 1) of each row's matrix
    band[:, 0, 1:] = 0, 1

    row = np.flatnonzero(stop > np.arange(count) + 1)
    other, depth = row + 1, np.zeros(len(row), np.int64)
    found = [(row[:0], row[:0])]
    while len(row):
        letter, old = letters[other, depth], band[row, depth]
        differs = [padded[row, depth + i] != letter for i in range(3)]
        low = np.minimum(old[:, 0] + differs[0], old[:, 1] + 1)
        mid = np.minimum(np.minimum(old[:, 1] + differs[1], old[:, 2] + 1), low + 1)
        high = np.minimum(old[:, 2] + differs[2], mid + 1)
        depth = depth + 1
        band[row, depth] = np.column_stack([low, mid, high])
        hopeless = np.minimum(np.minimum(low, mid), high) > 1
        ended = ~hopeless & (depth == sizes[other])
        longer = sizes[row] - sizes[other]
        near = ended & (np.select([longer == -1, longer == 0, longer == 1], [low, mid, high], 9) <= 1)
        found.append((row[near], other[near]))
        # Skip every word with a hopeless prefix; otherwise go on with the next letter or the next word.
        target = np.where(hopeless, following[depth, other + 1], np.where(ended, other + 1, other))
        moved = target != other
        open_ = target < stop[row]
        depth = np.where(moved, shared[np.minimum(target, count - 1)], depth)
        row, other, depth = row[open_], target[open_], depth[open_]
    return tuple(np.concatenate(side) for side in zip(*found))


def near_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, form_n, form) per bucket: how many near words a word meets there, and the most frequent of them."""
    for table in whole_groups(batches, ["length", "bucket"]):
        length = table.column("length").to_numpy()
        for part in np.split(np.arange(len(table)), np.flatnonzero(np.diff(length)) + 1):
            group = table.slice(part[0], len(part))
            bucket = group.column("bucket").to_numpy()
            edge = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(part))
            stop = np.repeat(edge, np.diff(np.append(0, edge)))
            alone = np.diff(np.append(0, edge))[np.searchsorted(edge, np.arange(len(part)), "right")] == 1
            group, stop = group.filter(pa.array(~alone)), (stop - np.cumsum(alone)[stop - 1])[~alone]
            if len(group):
                yield nearest_of(group, int(length[part[0]]), stop)


def nearest_of(group: pa.Table, length: int, stop: np.ndarray) -> pa.RecordBatch:
    words = np.array(group.column("word").to_pylist())
    letters = words.view(np.uint32).reshape(len(words), -1)
    sizes = (letters > 0).sum(1)
    a, b = one_edit_apart(letters, sizes, stop)

    # A pair can meet in two buckets; it counts in that of the piece with the first differing letter.
    pieces = min(-(-length // PIECE), MOST_PIECES)
    cuts = np.arange(1, pieces) * length // pieces
    place = (letters[a] != letters[b]).argmax(1)
    own = (np.minimum(sizes[a], sizes[b]) == length) & (np.searchsorted(cuts, place, "right") == group.column("piece").to_numpy()[a])
    a, b = a[own], b[own]
    word, near, n = np.append(a, b), np.append(b, a), group.column("n").to_numpy()
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, np.diff(word) != 0)[: len(word)])
    counts = np.diff(np.append(first, len(word)))
    columns = [words[word[first]], counts, n[near[first]], words[near[first]]]
    return pa.RecordBatch.from_arrays([pa.array(c.tolist(), t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])], ["word", "n_near", "form_n", "form"])


def variants(words: DataFrame, min_letters: int = 7, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n).

    Near words differ by one inserted, deleted or replaced letter. ``form`` is the most frequent near word, the first in
    code-point order among equals, if it is at least ``times`` as frequent; else ``form`` and ``form_n`` are null.
    ``root`` is where following forms ends, the word itself if it has none. Words must be distinct, not null, and of
    ``min_letters`` letters at least.
    """
    words = cut_lineage(words.select("word", "n"))
    rows = bucketed(words, min_letters).repartition("length", "bucket").sortWithinPartitions("length", "bucket", "word")
    near = rows.mapInArrow(near_in_buckets, "word string, n_near long, form_n long, form string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    joined = cut_lineage(joined.select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ))
    roots = resolve_roots(joined.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent")), [])
    found = joined.join(roots.select(F.col("node").alias("word"), "root"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
