"""Remove passages that an earlier document has already.

Every document is cut into reference blocks of eight words that do not overlap.
Rolling windows of eight words probe them, in every fifth stretch of eight
starts: wherever two documents share fifty words in a row, one of those probes
of either document falls on a block of the other. Around each hit the repeat is
extended word by word: the windows of fifty words that contain the hit are
compared exactly, so maximal repeats of at least fifty words come out whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.meeting import Entries, common_places, number_of_parts
from peerscope.llm.tasks import map_batches
from peerscope.llm.words import find_words, ngrams, slices

#: Words in a block, and of how many stretches of that length one is probed.
BLOCK, STRETCHES = 8, 5
#: Bytes of a block's hash; a false hit costs a comparison, not a word.
BLOCK_HASH_BYTES = 5


def anchors(batch: pa.RecordBatch) -> Iterator[Entries]:
    """Reference blocks and probes of every document."""
    for part in slices(batch):
        words = find_words(part.column(1))
        hashes, start = ngrams(words, BLOCK)
        text = words.text_of()[start]
        at = start - words.first[text]
        used = (at % BLOCK == 0) | (at // BLOCK % STRETCHES == 0)
        yield hashes[used], part.column(0).to_numpy(zero_copy_only=False)[text[used]], at[used]


def windows_at(length: int):
    """Entries for all windows of ``length`` words that contain a hit; the hits are column 2."""

    def entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        for part in slices(batch):
            words = find_words(part.column(1))
            n_hits = np.diff(part.column(2).offsets.to_numpy())
            text = np.repeat(np.arange(part.num_rows), n_hits)
            hit = part.column(2).flatten().to_numpy() + words.first[text]
            steps = np.zeros(len(words.hash) + 1, np.int32)
            np.add.at(steps, np.maximum(hit + BLOCK - length, words.first[text]), 1)
            np.add.at(steps, hit + 1, -1)
            near = np.cumsum(steps[:-1]) > 0
            hashes, start = ngrams(words, length)
            hashes, start = hashes[near[start]], start[near[start]]
            text = words.text_of()[start]
            yield hashes, part.column(0).to_numpy(zero_copy_only=False)[text], start - words.first[text]

    return entries


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each word inside a run of ``length`` words that a document with a smaller id has too.

    Returns for each row of ``docs`` its ``id_col``, ``n_words``, ``n_removed``
    and ``kept_text``, the words that stay, joined by one space. Runs are judged
    on the input, not on what is left of it. ``id_col`` is a number. A null or
    empty text has no words. A row with a null id keeps all its words and takes
    none from others; rows repeated with one id count as one document and do not
    take words from each other. Other columns are not read. ``length`` is at
    least ``BLOCK * (STRETCHES + 1) - 1``.
    """
    if length < BLOCK * (STRETCHES + 1) - 1:
        raise ValueError("runs are too short for the blocks")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known, parts = rows.where("id IS NOT NULL"), number_of_parts(docs)
    hits = common_places(known, anchors, parts, later_only=False, hash_bytes=BLOCK_HASH_BYTES)
    near = known.join(hits, "id").select("id", "text", "places")
    repeats = common_places(near, windows_at(length), parts, later_only=True)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column(1))
                n_removed, texts = [], []
                for i, places in enumerate(part.column(2)):
                    first, last = words.first[i], words.first[i + 1]
                    gone = np.zeros(last - first + 1, np.int32)
                    if places.is_valid:
                        starts = places.values.to_numpy()
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, np.minimum(starts + length, last - first), -1)
                    stays = np.cumsum(gone[:-1]) == 0
                    n_removed.append(int(len(stays) - stays.sum()))
                    bounds = zip(words.start[first:last][stays].tolist(), words.end[first:last][stays].tolist(), strict=True)
                    data = words.data.data
                    texts.append(b" ".join([data[a:b] for a, b in bounds]))
                n_words = pa.array(np.diff(words.first), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_words, pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "n_removed", "kept_text"],
                )

    # Rows without id go their own way, so both joins read the same shuffled texts.
    marked = known.join(repeats, "id", "left").select("id", "text", "places")
    marked = marked.union(rows.where("id IS NULL").select("id", "text", F.lit(None).cast("array<int>")))
    schema = "id long, n_words long, n_removed long, kept_text string"
    return map_batches(marked, cleaned, schema).withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
