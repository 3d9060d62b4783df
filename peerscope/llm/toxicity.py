"""Toxic texts by a linear softmax over averaged subword embeddings.

A word is the bag of its character n-grams, so a misspelling
that was never seen still shares most of its vectors with the word it distorts.
The embeddings and the softmax are trained jointly. Since a few words can make
a long text toxic, each text is judged by its worst window of a few words, in
training and in scoring alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches
from peerscope.llm.words import BYTE_STEP, Words, find_words, lower_bytes, slices

#: Hash buckets of subwords, size of their vectors, lengths of character n-grams.
BUCKET_BITS, WIDTH, LENGTHS = 18, 8, (3, 4, 5)
BUCKETS = 1 << BUCKET_BITS
#: Words judged together.
WINDOW = 12


class Subwords:
    """Buckets of the character n-grams of several texts, one row for each length.

    Entry i of a row is the n-gram that starts at byte i. The last bucket, whose
    value is always 0, stands where the word ends before the n-gram does.
    """

    def __init__(self, words: Words):
        low = np.concatenate([lower_bytes(words.data), np.zeros(max(LENGTHS), np.uint8)]).astype(np.uint64)
        n_bytes, size = len(words.data), words.end - words.start
        in_word, self.rows = inside(words, n_bytes), []
        for n in LENGTHS:
            packed = low[:n_bytes].copy()
            for i in range(1, n):
                packed |= low[i : n_bytes + i] << np.uint64(8 * i)
            row = (packed * np.uint64(BYTE_STEP) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            for i in range(1, n):  # the last bytes of each word
                row[(words.end - i)[size >= i]] = BUCKETS
            row[~in_word] = BUCKETS
            self.rows.append(row)
        self.words = words
        self.grams = np.concatenate([[0], np.cumsum(sum(np.maximum(size - n + 1, 0) for n in LENGTHS))])
        first, at = words.first, np.arange(len(size))
        last = np.repeat(first[1:], np.diff(first))
        #: Words of the window that starts at each word; the last ones of a text reach back.
        self.end = np.minimum(at + WINDOW, last)
        self.start = np.maximum(np.minimum(at, last - WINDOW), np.repeat(first[:-1], np.diff(first)))

    def means(self, value: np.ndarray) -> np.ndarray:
        """Mean value of the n-grams in every window."""
        total = np.zeros(len(self.words.data) + 1)
        np.cumsum(sum(value[row] for row in self.rows), out=total[1:])
        n = self.grams[self.end] - self.grams[self.start]
        return (total[self.words.end[self.end - 1]] - total[self.words.start[self.start]]) / np.maximum(n, 1)

    def worst(self, value: np.ndarray) -> np.ndarray:
        """The highest mean of a window in each text, 0 for a text without words."""
        best, full = np.zeros(len(self.words.first) - 1), np.diff(self.words.first) > 0
        if full.any():
            best[full] = np.maximum.reduceat(self.means(value), self.words.first[:-1][full])
        return best

    def worst_grams(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets in the worst window of each text, and the text of each."""
        mean, text = self.means(value), self.words.text_of()
        hits = np.flatnonzero(mean == self.worst(value)[text])
        hits = hits[np.unique(text[hits], return_index=True)[1]]
        low, high = self.words.start[self.start[hits]], self.words.end[self.end[hits] - 1]
        owner = np.repeat(np.arange(len(hits)), high - low)
        at = np.arange(len(owner)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        used = np.concatenate([row[at] for row in self.rows])
        owner = np.tile(text[hits][owner], len(self.rows))
        return used[used < BUCKETS], owner[used < BUCKETS]


def inside(words: Words, n_bytes: int) -> np.ndarray:
    """Whether each byte belongs to a word."""
    steps = np.zeros(n_bytes + 1, np.int8)
    steps[words.start] += 1
    steps[words.end] -= 1  # never the start of the next word, unless a text begins there
    return np.cumsum(steps[:-1], dtype=np.int8) > 0


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 120, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Value of each subword bucket for the class toxic, and the bias.

    The values are the embeddings times the difference of the softmax's two
    rows; nothing else of the model is needed to score. They start from how much
    more frequent a subword is in toxic texts. Every few rounds each text's
    worst window is looked for again.
    """
    whole = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], names=["id", "text"])
    groups = [Subwords(find_words(part.column(1), lower=True)) for part in slices(whole)]  # slice by slice, for less memory
    offsets = np.cumsum([0, *(len(group.words.first) - 1 for group in groups)])
    random = np.random.default_rng(seed)
    softmax = random.normal(0, 1, (2, WIDTH))
    lean = (toxic == 1) / max(1, toxic.sum()) - (toxic == 0) / max(1, (toxic == 0).sum())
    start = np.zeros(BUCKETS + 1)
    for group, offset in zip(groups, offsets, strict=False):
        count = np.diff(group.words.first)
        by_word = np.repeat(lean[offset : offset + len(count)] / np.maximum(count, 1), count)
        by_byte = np.repeat(by_word, group.words.end - group.words.start)
        where = inside(group.words, len(group.words.data))
        for row in group.rows:
            start += np.bincount(row[where], by_byte, BUCKETS + 1)
    start = start / np.abs(start).max() if np.abs(start).max() else start
    vectors = random.normal(0, 0.01, (BUCKETS + 1, WIDTH)) + np.outer(start, softmax[1] - softmax[0])
    bias = np.zeros(2)
    target = np.stack([1 - toxic, toxic], axis=1).astype(float)
    balance = np.where(toxic == 1, len(toxic) / max(1, 2 * toxic.sum()), len(toxic) / max(1, 2 * (1 - toxic).sum()))
    seen = np.full((BUCKETS + 1, 1), 1e-8)
    for step in range(rounds):
        vectors[BUCKETS] = 0
        if step % 4 == 0:
            value = vectors @ (softmax[1] - softmax[0])
            found = [group.worst_grams(value) for group in groups]
            used = np.concatenate([grams for grams, _ in found])
            owner = np.concatenate([text + offset for (_, text), offset in zip(found, offsets, strict=False)])
            size = np.maximum(np.bincount(owner, minlength=len(toxic)), 1)
        mean = np.stack([np.bincount(owner, vectors[used, k], len(size)) for k in range(WIDTH)], axis=1) / size[:, None]
        scores = mean @ softmax.T + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - target) * balance[:, None] / len(size)
        pull = np.stack([np.bincount(used, (error[:, k] / size)[owner], BUCKETS + 1) for k in range(2)], axis=1)
        slope = pull @ softmax
        seen += (slope**2).mean(1, keepdims=True)
        softmax -= rate * error.T @ mean
        bias -= rate * error.sum(0)
        vectors -= rate * slope / np.sqrt(seen)
    vectors[BUCKETS] = 0
    return (vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str, label_col: str) -> tuple[pa.Array, np.ndarray]:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of their ids."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "toxic").toArrow()
    return rows["text"].combine_chunks(), rows["toxic"].to_numpy()


def toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Score every row of ``docs`` after training on the rows of ``labels``.

    Returns ``id_col`` and ``score``, the chance that the text is toxic. The
    model learns from at most ``per_class`` labelled texts of each class; null
    labels are left out. Scores depend on texts only. A text without words gets
    the score of the bias alone, and 0.5 if there was nothing to learn from.
    Repeated rows and null ids are kept as they are; other columns are not read.
    """
    texts, toxic = labelled_sample(docs, labels, per_class, id_col, text_col, label_col)
    value, bias = train(texts, toxic) if len(toxic) else (np.zeros(BUCKETS + 1, np.float32), 0.0)
    model = docs.sparkSession.sparkContext.broadcast((value, bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, bias = model.value
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column(1), lower=True)
                best = Subwords(words).worst(value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-best - bias)))], names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, scored, f"id {id_type}, score double").withColumnRenamed("id", id_col)
