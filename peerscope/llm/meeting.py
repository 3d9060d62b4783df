"""Find out which hashes different documents have in common, with a small shuffle.

Hashes travel packed, a few hundred thousand to a row. Within a slice of the
input only the smallest document with a hash is sent on; what the others need
to know is settled on the spot. So a hash that a third of all documents share
reaches its task once for each slice, not once for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches

#: Bytes of text for which one more part is planned, and the fewest parts.
TEXT_PER_PART, FEWEST_PARTS = 24 << 20, 24
PACKED = "part int, hash binary, doc binary, at binary, sure_doc binary, sure_at binary"

#: Hash, document id and place of each entry of a record batch.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def number_of_parts(docs: DataFrame, text_col: str = "text") -> int:
    """Parts that keep what one task gathers at the same size, however large the input."""
    return max(FEWEST_PARTS, (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // TEXT_PER_PART)


def planes(values: np.ndarray) -> bytes:
    """Bytes of integers, all first bytes first, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def smallest(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: the smallest document with its hash, and whether another one has it too."""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(h)))
    low, high = d[starts], d[starts + sizes - 1]
    first, shared = np.empty_like(docs), np.empty(len(docs), bool)
    first[order], shared[order] = np.repeat(low, sizes), np.repeat(low != high, sizes)
    return first, shared


def common_places(
    rows: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]], parts: int, later_only: bool, hash_bytes: int = 8
) -> DataFrame:
    """Places whose hash another document has as well: one row (``id``, ``places``) for each document with any.

    ``entries`` gives the hashes of a batch of ``rows``. With ``later_only``, a
    place counts if a document with a smaller id has the hash. Hashes shortened
    to ``hash_bytes`` bytes may report a few places too many.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, docs, at in entries(batch):
                first, shared = smallest(hashes, docs)
                sure = docs != first if later_only else shared
                part = (hashes % np.uint64(parts)).astype(np.int32)
                forward = np.flatnonzero(docs == first)
                if not later_only:  # one witness for each hash and slice is enough
                    known = forward[sure[forward]]
                    witness = known[np.unique(hashes[known], return_index=True)[1]]
                    forward = np.sort(np.concatenate([forward[~sure[forward]], witness]))
                columns: list[list] = [[] for _ in range(6)]
                sure = np.flatnonzero(sure)
                for own, ends, offset in ((forward, part[forward], 1), (sure, (docs[sure] % parts).astype(np.int32), 4)):
                    order = np.argsort(ends, kind="stable")
                    own, ends = own[order], ends[order]
                    cuts = np.flatnonzero(np.diff(ends)) + 1
                    for chosen in np.split(own, cuts) if len(own) else []:
                        short = planes((hashes[chosen] // np.uint64(parts)).astype("<u8"))[: hash_bytes * len(chosen)]
                        columns[0].append(int(part[chosen[0]]) if offset == 1 else int(docs[chosen[0]] % parts))
                        pair = [planes(docs[chosen].astype("<i8")), planes(at[chosen].astype("<i4"))]
                        for k, value in enumerate([short, *pair, b"", b""] if offset == 1 else [b"", b"", b"", *pair]):
                            columns[k + 1].append(value)
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=PACKED.replace(",", "").split()[::2])

    def met(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([from_planes(x, kind) for x in table[name].to_pylist()])

        docs, at = joined("doc", "<i8"), joined("at", "<i4")
        short = [x + bytes(len(d) - len(x)) for x, d in zip(table["hash"].to_pylist(), table["doc"].to_pylist(), strict=True)]
        hashes = np.concatenate([from_planes(x, "<u8") for x in short])
        first, shared = smallest(hashes, docs)
        hit = docs != first if later_only else shared
        docs = np.concatenate([docs[hit], joined("sure_doc", "<i8")])
        at = np.concatenate([at[hit], joined("sure_at", "<i4")])
        order = np.argsort(docs, kind="stable")
        docs, at = docs[order], at[order]
        starts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, np.int64)
        places = pa.ListArray.from_arrays(pa.array(np.append(starts, len(docs)), pa.int32()), pa.array(at, pa.int32()))
        return pa.table({"id": pa.array(docs[starts], pa.int64()), "places": places})

    found = map_batches(rows, sent, PACKED).groupBy("part").applyInArrow(met, "id long, places array<int>")
    return found.groupBy("id").agg(F.flatten(F.collect_list("places")).alias("places"))
