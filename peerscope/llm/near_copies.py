"""Near copies: an exact Jaccard join on word n-grams, as connected groups.

1. A document can only have a partner if others share most of its shingles.
   Half of the hash space is enough to tell: a partner lacks at most a quarter
   of the shingles, in that half too. Most documents are settled here.
2. The rest are linked into families by their rarest shingles: two partners
   always share one among the first quarter, rarest first.
3. Within a family a signature tree is traversed with itself, which prunes pairs
   of nodes by the largest overlap they could have, and compares what is left
   exactly. Large families are cut into blocks, and every pair of blocks is
   compared.

Documents with equal shingle sets are compared once, for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.meeting import Entries, common_places, number_of_parts
from peerscope.llm.signature_tree import similar_links
from peerscope.llm.tasks import map_batches
from peerscope.llm.words import Words, find_words, mixed, ngrams, slices
from peerscope.operators.components import components
from peerscope.session import work_root

#: Documents of a family that one task compares with as many others.
BLOCK = 1500
#: Rows of two numbers up to which a table is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 2_000_000
HALF = np.uint64(1 << 63)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text in ascending order, and where each text's begin.

    A text with fewer than ``n`` words has one: all of its words.
    """
    hashes, start = ngrams(words, n)
    text = words.text_of()[start]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = [mixed(np.array([int.from_bytes(hashlib.blake2b(words.hash[words.first[i] : words.first[i + 1]].tobytes(), digest_size=8).digest(), "little")], np.uint64))[0] for i in short]
    hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def bounded(table: DataFrame) -> DataFrame:
    """Write a table of few small columns down, and broadcast it if it is short enough."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def near_copies(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connected groups of documents whose word ``n``-grams have a Jaccard similarity of ``percent`` or more.

    Words are compared after lower-casing A-Z. Returns for each row of ``docs``
    its ``id_col``, a number; ``n_shingles``, the size of its set; and
    ``component_id``, the smallest id it is connected with, itself included. A
    null or empty text has no shingles and no partner, nor has a row with a null
    id. Rows repeated with one id count as one document. Other columns are not
    read.
    """
    work_root(docs.sparkSession)
    slack = lambda size: size * (100 - percent) // 100  # shingles that a partner may lack
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = number_of_parts(docs, text_col)

    def sample(batch: pa.RecordBatch) -> Iterator[Entries]:
        for part in slices(batch):
            hashes, begin = shingles(find_words(part.column(1), lower=True), n)
            ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), np.diff(begin))
            half = hashes < HALF
            yield hashes[half], ids[half], np.zeros(half.sum(), np.int32)

    shared = common_places(rows.where("id IS NOT NULL"), sample, parts, later_only=False, hash_bytes=5)
    shared = bounded(shared.select("id", F.size("places").alias("n_shared")))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, begin = shingles(find_words(part.column(1), lower=True), n)
                met = part.column(2).to_numpy(zero_copy_only=False)
                sets = []
                for a, b, n_met in zip(begin, begin[1:], met, strict=False):
                    own = hashes[a:b]
                    missing = int(np.searchsorted(own, HALF)) - n_met
                    sets.append(own.tobytes() if len(own) and missing <= slack(len(own)) else None)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(begin)), pa.array(sets, pa.binary())], names=["id", "size", "hashes"])

    joined = rows.join(shared, "id", "left").select("id", "text", F.coalesce("n_shared", F.lit(0)).alias("n_shared"))
    sets = map_batches(joined, described, "id long, size long, hashes binary").checkpoint()

    open_sets = sets.where("id IS NOT NULL AND hashes IS NOT NULL")
    digests = open_sets.select("id", "size", F.unhex(F.sha2("hashes", 256)).alias("digest"))
    same = digests.groupBy("digest").agg(F.min("id").alias("low"), F.first("size").alias("size"))
    copies = digests.join(same.select("digest", "low"), "digest").select("id", "low")
    distinct = bounded(same.select(F.col("low").alias("id")))
    unique = open_sets.join(distinct, "id").select("id", "size", "hashes")

    families = components(family_edges(unique, parts, percent)).withColumnRenamed("low", "family")
    links = compare(unique, families, percent)
    groups = components(links.union(copies)).withColumnRenamed("low", "component_id")
    found = sets.select("id", F.col("size").alias("n_shingles")).join(groups, "id", "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "id"))
    kind = docs.schema[id_col].dataType
    return found.select(F.col("id").cast(kind).alias(id_col), "n_shingles", F.col("component_id").cast(kind).alias("component_id"))


def family_edges(sets: DataFrame, parts: int, percent: int) -> DataFrame:
    """Edges (``id``, ``low``) between documents that share one of their rarest shingles."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text=2):
                lists = [np.frombuffer(x, np.uint64) for x in part.column(2).to_pylist()]
                hashes, ids = np.concatenate(lists), np.repeat(part.column(0).to_numpy(), [len(x) for x in lists])
                to = (hashes % np.uint64(parts)).astype(np.int32)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(parts + 1))
                packed = [(hashes[order[a:b]].tobytes(), ids[order[a:b]].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*packed, strict=True))], names=["part", "hashes", "ids"])

    def ranked(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        kinds, count = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
        often = count[kinds]
        rank = np.log2(often).astype(np.int64) << 57 | (hashes >> np.uint64(7)).astype(np.int64)
        rank, ids = rank[often > 1], ids[often > 1]
        order = np.argsort(ids, kind="stable")
        rank, ids = rank[order], ids[order]
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(rank))
        return pa.table({"id": pa.array(ids[starts], pa.int64()), "keys": lists})

    shared = map_batches(sets, sent, "part int, hashes binary, ids binary").groupBy("part").applyInArrow(ranked, "id long, keys array<long>")
    shared = shared.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("keys"))).alias("keys")).join(sets.select("id", "size"), "id")
    # Shingles that nobody shares come first of all, so they use up part of the quarter.
    left = F.floor(F.col("size") * (100 - percent) / 100) + 1 - (F.col("size") - F.size("keys"))
    keys = shared.select("id", F.explode(F.slice("keys", F.lit(1), F.greatest(left, F.lit(0)).cast("int"))).alias("key")).checkpoint()
    return keys.join(keys.groupBy("key").agg(F.min("id").alias("low")), "key").select("id", "low").where("id != low")


def compare(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (``id``, ``low``) that connect the same documents as all similar pairs do."""
    members = families.union(families.select(F.col("family").alias("id"), "family").distinct())
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = bounded(members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = sets.join(members, "id").select("id", "hashes", "family", "block", other.alias("other"))
    placed = placed.withColumns({"low_block": F.least("block", "other"), "high_block": F.greatest("block", "other")})

    def linked(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
        ids = table["id"].to_numpy()[order]
        root = similar_links([lists[i] for i in order], percent)
        return pa.table({"id": ids, "low": ids[root]}).filter(pa.array(root != np.arange(len(root))))

    return placed.groupBy("family", "low_block", "high_block").applyInArrow(linked, "id long, low long")
