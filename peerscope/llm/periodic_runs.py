"""Periodic runs: stretches of words that repeat the same few (or many) words four times or more.

Long periods are found through minimizers at several scales. At the scale of
``w`` words every run of ``w`` words has a hash, and in each window of ``w / 2``
places the least hash is marked. Inside a run with a period from ``w / 2`` to
``w``, what is marked repeats at the distance of the period, so two neighbouring
marks with an equal hash give the period and a place in the run. Marks of one
period that overlap are one stretch, which only has to be extended by a few words
at both ends. Short periods are found by comparing all words with those 1, 2, 3,
... words before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches
from peerscope.llm.words import find_words, mixed, slices

#: Times that a period must fit into a run, and the fewest words of a run.
REPEATS, SHORTEST = 4, 6
#: Periods up to this one are found by comparison.
SHORT_PERIOD = 8


def stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).view(np.int8)))
    return change[::2], change[1::2]


def shifted_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def marked(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least in some window of ``width`` places."""
    least = shifted_least(hashes, width)
    # The greatest of the least values of all windows around a place.
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(~shifted_least(~around, width) == hashes)


def minimizer_stretches(words: np.ndarray, grams: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the runs whose smallest period is over ``width / 2`` and at most ``width``."""
    at = marked(grams, width // 2)
    order = at[np.argsort(grams[at], kind="stable")]
    period = order[1:] - order[:-1]
    again = (grams[order[1:]] == grams[order[:-1]]) & (period > width // 2) & (period <= width)
    start, period = order[:-1][again], period[again]
    if not len(start):
        return
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > start[:-1] + width)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    long_enough = start[last] - start[first] + 3 * width + period[first] >= REPEATS * period[first]
    for a, b, p in zip(start[first][long_enough].tolist(), start[last][long_enough].tolist(), period[first][long_enough].tolist(), strict=True):
        b += width
        while a and (n := equal_words(words[max(0, a - width) : a][::-1], words[max(0, a + p - width) : a + p][::-1])):
            a -= n
        while b + p < len(words) and (n := equal_words(words[b : b + width], words[b + p : b + p + width])):
            b += n
        yield a, b + p, p


def equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words from the start on are equal."""
    n = min(len(left), len(right))
    differ = np.flatnonzero(left[:n] != right[:n])
    return int(differ[0]) if len(differ) else n


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs in a sequence of word hashes, in order.

    ``longest`` is the length of the longest part that can hold a run.
    """
    longest = len(words) if longest is None else longest
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT_PERIOD, longest // REPEATS) + 1):
        start, end = stretches(words[period:] == words[:-period])
        length = end + period - start
        fits = length >= max(SHORTEST, REPEATS * period)
        found.append(np.stack([start[fits], length[fits], np.full(fits.sum(), period)], axis=1))
    grams, width = words, 1
    while REPEATS * (width // 2 + 1) <= longest and width <= len(words):
        if width > SHORT_PERIOD:
            rows = [(a, b - a, p) for a, b, p in minimizer_stretches(words, grams, width) if b - a >= REPEATS * p]
            found.append(np.array(rows, np.int64).reshape(-1, 3))
        grams, width = mixed(grams[:-width] * np.uint64(3) + mixed(grams[width:])), 2 * width
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run repeats at multiples of its smallest period as well.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with each run reduced to its first period.

    A run is a longest possible stretch of six words or more in which words a
    period apart are identical and into which its smallest period fits four times.
    Returns for each row of ``docs`` its ``id_col``; ``runs``, an array of
    ``start`` (a word number from 0), ``length`` and ``period`` in order; and
    ``collapsed``, the words that no run has after its first period, joined by one
    space. A null text counts as empty and has no run. Repeated rows and null
    ids are kept as they are; other columns are not read.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), *runs_of(part.column(1))], names=["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_batches(rows, searched, schema).withColumnRenamed("id", id_col)


def runs_of(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    words = find_words(texts)
    count = np.diff(words.first)
    # One word between texts that no other equals, so that no run goes on from text to text.
    between = mixed(np.arange(len(count), dtype=np.uint64) + np.uint64(1 << 40))
    ends = words.first[1:] + np.arange(len(count))
    line = np.insert(words.hash, words.first[1:], between)
    runs = find_runs(line, int(count.max(initial=0)))
    text = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] -= (words.first[:-1] + np.arange(len(count)))[text]
    bounds = np.searchsorted(text, np.arange(len(count) + 1))
    collapsed = []
    for i, value in enumerate(texts.to_pylist()):
        own = (value or "").encode().split()  # of bytes, at the same six signs as above
        if bounds[i] < bounds[i + 1]:
            keep = np.ones(len(own), bool)
            for start, length, period in runs[bounds[i] : bounds[i + 1]].tolist():
                keep[start + period : start + length] = False
            own = [own[j] for j in np.flatnonzero(keep)]
        collapsed.append(b" ".join(own).decode())
    fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields), pa.array(collapsed, pa.string())
