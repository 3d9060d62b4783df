"""Byte-level BPE: texts to token ids by merge rank, and ids back to bytes.

A text is cut into pieces by a split pattern, and each piece is merged on its
own: always the adjacent pair with the lowest rank, the leftmost of equals.
The pairs wait in a queue of one bucket per rank. A bitmap of two levels marks
the ranks that hold entries, so the next one is found by the lowest set bit.
Entries whose pair has changed meanwhile are skipped. A piece of n bytes takes
O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches
from peerscope.llm.words import slices, unicode_spaces

#: Cuts a text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Encoded pieces that one Python worker remembers, half of them for sure: those it met last.
REMEMBERED_PIECES = 500_000
#: Longer texts are cut piece by piece instead of all at once.
LONG_TEXT = 1 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder(dict):
    """Maps a piece of text to its packed ids, which it remembers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks, self.pattern = ranks, regex.compile(unicode_spaces(pattern))
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        size = max(ranks.values(), default=0) + 1
        # The queue, empty between pieces: positions by rank, the ranks in use as
        # bits of 64-bit words, and the words in use as bits of one more number.
        self.buckets: list[list[int] | None] = [None] * size
        self.used = [0] * (size // 64 + 1)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            ids = self.packed.get(data) or self.merge(data)
        if len(piece) < 64:
            if 2 * len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> bytes:
        """Packed ids of one piece."""
        ranks, longest, n = self.ranks.get, self.longest, len(data)
        buckets, used, top = self.buckets, self.used, 0
        after = list(range(1, n + 2))  # where the token that starts here ends
        before = list(range(-1, n))
        waiting = [None] * (n + 1)  # rank of the pair that starts here
        new = [(ranks(data[i : i + 2]), i) for i in range(n - 1)]
        while True:
            for rank, i in new:
                waiting[i] = rank
                if rank is None:
                    continue
                if buckets[rank] is None:
                    buckets[rank] = [i]
                    word = rank >> 6
                    used[word] |= 1 << (rank & 63)
                    top |= 1 << word
                else:
                    heappush(buckets[rank], i)
            while top:
                word = (top & -top).bit_length() - 1
                bits = used[word]
                rank = word << 6 | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    buckets[rank] = None
                    used[word] = bits = bits & (bits - 1)
                    if not bits:
                        top &= top - 1
                if waiting[i] == rank:
                    break
            else:
                break
            middle = after[i]
            end = after[i] = after[middle]
            before[end] = i
            waiting[middle] = None
            far = after[end] if end < n else i + longest + 1
            new = [(ranks(data[i:far]) if far - i <= longest else None, i)]
            if i:
                left = before[i]
                new.append((ranks(data[left:end]) if end - left <= longest else None, left))
        ids, i = [], 0
        while i < n:
            ids.append(self.packed[data[i : after[i]]])
            i = after[i]
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if len(text) < LONG_TEXT:
            return b"".join(map(self.__getitem__, self.pattern.findall(text)))
        return b"".join(map(self.__getitem__, map(methodcaller("group"), self.pattern.finditer(text))))


@lru_cache(maxsize=2)
def encoder_of(ranks: bytes, pattern: str) -> Encoder:
    """One encoder for all tasks of a worker, so that it goes on remembering pieces."""
    return Encoder(read_ranks(ranks), pattern)


@lru_cache(maxsize=2)
def tokens_of(ranks: bytes) -> dict[int, bytes]:
    """Rank to token bytes, read once by a worker."""
    return {rank: token for token, rank in read_ranks(ranks).items()}


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row (``id_col``, ``ids``) for each row of ``docs``.

    ``ranks`` is the content of a rank file. ``ids`` holds the text's token ids
    as little-endian unsigned 32-bit integers; it is empty for a null or empty
    text. Repeated rows and null ids are kept as they are; other columns are
    not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(content.value, pattern)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(text) if text else b"" for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, encoded, f"id {id_type}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids_col`` stand for.

    Returns ``id_col``, ``ids_col`` and ``decoded``. Null ids decode to no
    bytes; an id that the rank file lacks is an error.
    """
    content = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(content.value)
        for batch in batches:
            for part in slices(batch):
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["id", "ids", "decoded"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return map_batches(rows, decoded, f"id {id_type}, ids binary, decoded binary").withColumnsRenamed({"id": id_col, "ids": ids_col})
