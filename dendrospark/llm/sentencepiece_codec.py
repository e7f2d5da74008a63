"""SentencePiece encoding in NumPy batches, and the exact way back to text.

Words of equal length advance together, and hashes of their substrings are looked up among the
sorted keys of the pieces. With a unigram vocabulary a Viterbi search finds the pieces with the
largest total score: at each character the best total and its last piece are kept for every word
at once. A merge vocabulary (BPE) defines its pieces otherwise, by joining the best-scored
neighbours first; all words of a batch make their next merge at once.
"""

from __future__ import annotations

import heapq
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from dendrospark.llm.batches import text_blocks

SPACE = "▁"  # the mark that stands for a space in pieces
#: A word takes the spaces before it. Pieces never reach from a word into the next one's spaces.
WORDS = re.compile(r" *[^ ]+| +")
STEP = 0x9E3779B97F4A7C15
FILTER_BITS = 20
UNKNOWN_PENALTY = 10.0
LONG_WORD = 300


class Vocabulary(NamedTuple):
    keys: np.ndarray  # sorted hashes of the pieces' characters
    ids: np.ndarray  # per key
    scores: np.ndarray  # per key
    occupied: np.ndarray  # whether any key starts with these bits
    longest: int
    byte_ids: np.ndarray  # the piece of each byte value
    texts: list[bytes]  # what each id decodes to
    merges: bool  # a merge vocabulary, whose scores are ranks, and not a unigram one


def load(model_file: str) -> Vocabulary:
    """Read a model with byte pieces; the file is needed on the driver only."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(names))]
    of_byte = {int(name[3:5], 16): i for i, name in enumerate(names) if model.is_byte(i)}
    if len(of_byte) != 256:
        raise ValueError("the model needs a piece for every byte to encode any text")
    texts = [b"" if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    for value, i in of_byte.items():
        texts[i] = bytes([value])
    plain = [i for i, name in enumerate(names) if not special[i] and not model.is_byte(i)]
    if any(SPACE in names[i].lstrip(SPACE) for i in plain):
        raise ValueError("the model has pieces that span words")
    keys = np.array([hash_of(names[i].replace(SPACE, " ")) for i in plain], np.uint64)
    order = np.argsort(keys)
    occupied = np.zeros(1 << FILTER_BITS, bool)
    occupied[keys >> np.uint64(64 - FILTER_BITS)] = True
    scores = np.array([model.get_score(i) for i in plain])
    return Vocabulary(
        keys[order], np.array(plain, np.int32)[order], scores[order], occupied,
        max(len(names[i]) for i in plain), np.array([of_byte[b] for b in range(256)], np.int32), texts,
        bool((scores == np.round(scores)).all()),
    )


def hash_of(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value * STEP + ord(char) + 1) % 2**64
    return spread(np.array([value], np.uint64))[0]


def spread(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def looked_up(hashes: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Place of each substring among the pieces, or -1."""
    keys = spread(hashes)
    found = np.full(len(keys), -1)
    maybe = np.flatnonzero(vocabulary.occupied[keys >> np.uint64(64 - FILTER_BITS)])
    at = np.minimum(np.searchsorted(vocabulary.keys, keys[maybe]), len(vocabulary.keys) - 1)
    found[maybe] = np.where(vocabulary.keys[at] == keys[maybe], at, -1)
    return found


def merged_pieces(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Like :func:`best_pieces`, by merging neighbours in the order of their scores, the leftmost first."""
    size, count = len(words[0]), len(words)
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(count, size).astype(np.uint64)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, STEP, np.uint64)]))
    prefix = np.zeros((count, size + 1), np.uint64)
    for end in range(size):
        prefix[:, end + 1] = prefix[:, end] * powers[1] + chars[:, end] + np.uint64(1)

    def place(word, start, end):
        return looked_up(prefix[word, end] - prefix[word, start] * powers[end - start], vocabulary)

    def worth(word, start, end):
        at = place(word, start, end)
        return np.where(at >= 0, vocabulary.scores[at], -np.inf)

    ends = np.tile(np.arange(1, size + 1), (count, 1))  # of the piece that starts at each character
    before = np.tile(np.arange(-1, size), (count, 1))  # start of the piece before the one that starts there
    gain = np.full((count, size), -np.inf)  # of merging that piece with the next one
    for start in range(size - 1):
        gain[:, start] = worth(np.arange(count), np.full(count, start), np.full(count, start + 2))
    live = np.arange(count)
    while size > 1:
        start = gain[live].argmax(1)
        live, start = (x[gain[live, start] > -np.inf] for x in (live, start))
        if not len(live):
            break
        middle = ends[live, start]
        end = ends[live, middle]
        ends[live, start], ends[live, middle], gain[live, middle], before[live, end] = end, -1, -np.inf, start
        gain[live, start] = -np.inf
        for from_, to in ((start, np.where(end < size, ends[live, np.minimum(end, size - 1)], -1)), (before[live, start], end)):
            both = (from_ >= 0) & (to > 0)
            gain[live[both], from_[both]] = worth(live[both], from_[both], to[both])
    word, start = np.nonzero(ends > 0)
    at = place(word, start, ends[word, start])
    ids = np.where(at >= 0, vocabulary.ids[at], -1).astype(np.int32)
    return [
        with_bytes(text, own, vocabulary) if (own < 0).any() else own.tobytes()
        for text, own in zip(words, np.split(ids, np.searchsorted(word, np.arange(1, count))))
    ]


def scores_by_text(vocabulary: Vocabulary) -> dict[str, tuple[float, int]]:
    """The negative score and the id of every piece."""
    return {vocabulary.texts[i].decode(): (-score, i) for score, i in zip(vocabulary.scores, vocabulary.ids)}


def merged_long(word: str, vocabulary: Vocabulary, scores: dict[str, tuple[float, int]]) -> bytes:
    """The same merges for one very long word, with a queue in place of a search over all its neighbours."""
    ends, before, size = list(range(1, len(word) + 1)), list(range(-1, len(word))), len(word)
    queue = [(scores[word[i : i + 2]][0], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in scores]
    heapq.heapify(queue)
    while queue:
        _, start, middle, end = heapq.heappop(queue)
        if ends[start] != middle or middle >= size or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, -1, start
        for a, b, c in ((start, end, ends[end] if end < size else -1), (before[start], start, end)):
            if a >= 0 and c > 0 and c - a <= vocabulary.longest and word[a:c] in scores:
                heapq.heappush(queue, (scores[word[a:c]][0], a, b, c))
    starts = [i for i in range(size) if ends[i] > 0]
    return with_bytes(word, np.array([scores.get(word[i : ends[i]], (0, -1))[1] for i in starts]), vocabulary)


def best_pieces(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """The ids (as bytes of 32-bit numbers) of the best pieces of words that all have the same length."""
    size, count = len(words[0]), len(words)
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(count, size).T.astype(np.uint64)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(min(size, vocabulary.longest), STEP, np.uint64)]))
    prefix = np.zeros((size + 1, count), np.uint64)
    total = np.full((size + 1, count), -np.inf)
    total[0] = 0
    last, width = np.full((size + 1, count), -1, np.int32), np.ones((size + 1, count), np.int32)
    unknown = vocabulary.scores.min() - UNKNOWN_PENALTY
    for end in range(1, size + 1):
        prefix[end] = prefix[end - 1] * powers[1] + chars[end - 1] + np.uint64(1)
        total[end] = total[end - 1] + unknown
        for length in range(1, min(end, vocabulary.longest) + 1):
            at = looked_up(prefix[end] - prefix[end - length] * powers[length], vocabulary)
            maybe = np.flatnonzero(at >= 0)
            at = at[maybe]
            value = total[end - length, maybe] + vocabulary.scores[at]
            better = value > total[end, maybe]
            maybe = maybe[better]
            total[end, maybe], last[end, maybe], width[end, maybe] = value[better], vocabulary.ids[at[better]], length
    return traced(words, last, width, vocabulary)


def traced(words: list[str], last: np.ndarray, width: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """Follow the stored pieces back from the end of every word."""
    size, count = last.shape[0] - 1, last.shape[1]
    column, place = np.arange(count), np.full(count, size)
    pieces = np.full((count, size), -2, np.int32)
    step = size
    while (place > 0).any():
        step -= 1
        open_words = place > 0
        pieces[open_words, step] = last[place, column][open_words]
        place = np.where(open_words, place - width[place, column], 0)
    strange = (pieces == -1).any(1)
    found = []
    for row, word in enumerate(words):
        ids = pieces[row][pieces[row] != -2]
        found.append(with_bytes(word, ids, vocabulary) if strange[row] else ids.tobytes())
    return found


def with_bytes(word: str, ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """Spell characters that no piece holds by the pieces of their bytes."""
    out, place = [], 0
    for piece in ids.tolist():
        if piece == -1:
            out += vocabulary.byte_ids[list(word[place].encode())].tolist()
            place += 1
        else:
            out.append(piece)
            place += len(vocabulary.texts[piece].decode())
    return np.array(out, np.int32).tobytes()


class Encoder:
    """Encodes texts and remembers the words it has met, up to a number of them."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 300_000, at_once: int = 1 << 21):
        self.vocabulary, self.remembered, self.at_once = vocabulary, remembered, at_once
        self.known: dict[str, bytes] = {}
        self.scores: dict[str, tuple[float, int]] = {}  # filled for the first very long word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        by_length: dict[int, list[str]] = {}
        for word in set().union(*split) - self.known.keys():
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            if self.vocabulary.merges and length > LONG_WORD:
                self.scores = self.scores or scores_by_text(self.vocabulary)
                self.known.update((word, merged_long(word, self.vocabulary, self.scores)) for word in words)
                continue
            pieces_of = merged_pieces if self.vocabulary.merges else best_pieces
            step = max(self.at_once // (32 * length), 1)
            for first in range(0, len(words), step):
                part = words[first : first + step]
                self.known.update(zip(part, pieces_of(part, self.vocabulary)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with a column ``token_ids``. A null text has null ids and an empty text none.

    The text counts as preceded by one space, as the pieces expect. Every row is encoded whole.
    """
    documents = documents.drop("token_ids")
    place = documents.columns.index("text")

    def run(batches):
        encoder = Encoder(vocabulary)
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                part = batch.slice(block.first, block.rows)
                texts = part.column(place).to_pylist()
                ids = encoder.encode([text or "" for text in texts])
                column = pa.array([None if text is None else own for text, own in zip(texts, ids)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "token_ids"])

    return documents.mapInArrow(run, StructType([*documents.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows with a column ``decoded``, added or replaced: the text that ``token_ids`` stand for."""
    encoded = encoded.drop("decoded")
    place = encoded.columns.index("token_ids")

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = part.column(place)
                flat, bounds = ids.flatten().to_numpy(zero_copy_only=False).tolist(), np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
                texts = [b"".join(map(vocabulary.texts.__getitem__, flat[a:b]))[1:].decode() for a, b in zip(bounds[:-1], bounds[1:])]
                column = pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
