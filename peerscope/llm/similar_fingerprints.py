"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits, as connected groups.

Two fingerprints are compared as rings of 16 equal segments. If they differ in
at most two bits, then from some segment on every chain of consecutive ones
stays within its share of them: n segments differ in at most ``n * 2 / 16``
bits. The first seven segments of such a chain must therefore be equal, which is
what fingerprints are joined on; longer chains and then the whole distance decide
the rest.

Many different fingerprints may agree in the same segments. Those of such a
crowded key are not paired. Each is written down as it is and with every single
bit flipped instead: two are at most two bits apart exactly if such variants of
theirs are equal, and at most 65 fingerprints can share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches
from peerscope.llm.words import slices
from peerscope.operators.components import components
from peerscope.session import work_root

#: Bits in which linked fingerprints may differ, and parts of a fingerprint.
BITS, SEGMENTS = 2, 16
#: Fingerprints with a common key that are compared with each other one by one.
CROWD = 256
#: Rows over which a group of copies is spread when each looks up its group.
SALTS = 32
#: Shingle hashes whose bits are counted at once.
HASHES = 1 << 14


def fingerprint(text: str | None, n: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word ``n``-grams: a bit is set if it is in more than half of their hashes."""
    words = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    grams = zip(*(words[i:] for i in range(n)), strict=False) if len(words) >= n else [words] if words else []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(seed)), np.uint64)
    often = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES):
        part = hashes[i : i + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        often += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * often > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint``, a signed long, for each row of ``docs``; a text without words has 0."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(text, n) for text in part.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, computed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def rotated(value: Column, by: int) -> Column:
    """Move the highest ``by`` bits of a long to its end."""
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by)) if by else value


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (``id``, ``low``) that connect the same fingerprints as all pairs within BITS bits do.

    ``prints`` has distinct values ``fingerprint`` and an ``id`` for each.
    """
    width = 64 // SEGMENTS
    # Bits of the longest chain that may differ in 0, 1, ... bits.
    chains = [width * min(SEGMENTS, ((allowed + 1) * SEGMENTS - 1) // BITS) for allowed in range(BITS + 1)]
    ring = lambda by: F.struct(F.lit(by).alias("turn"), rotated(F.col("fingerprint"), by).alias("ring"))
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*map(ring, range(0, 64, width)))).alias("key")).select("id", "fingerprint", "key.*")
    keyed = keyed.withColumn("head", F.shiftrightunsigned("ring", 64 - chains[0]))
    sizes = keyed.groupBy("turn", "head").agg(F.count("*").alias("size")).where("size > 1")
    keyed = keyed.join(sizes, ["turn", "head"]).checkpoint()

    few = keyed.where(F.col("size") <= CROWD)
    others = few.select("turn", "head", F.col("id").alias("low"), F.col("ring").alias("other"))
    differ = F.col("ring").bitwiseXOR(F.col("other"))
    within = F.lit(True)
    for allowed, chain in enumerate(chains):
        within &= F.bit_count(F.shiftrightunsigned(differ, 64 - chain)) <= allowed
    pairs = few.join(others, ["turn", "head"]).where((F.col("low") < F.col("id")) & within).select("id", "low")

    crowded = keyed.where(F.col("size") > CROWD).select("id", "fingerprint").distinct()
    flips = [F.lit(0), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64))]
    variants = crowded.select("id", F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(flip) for flip in flips))).alias("variant"))
    shared = variants.groupBy("variant").agg(F.min("id").alias("low"), F.count("*").alias("size")).where("size > 1")
    return pairs.union(variants.join(shared, "variant").where("id != low").select("id", "low"))


def similar_fingerprints(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connected groups of documents whose fingerprints differ in at most two bits.

    Words are compared after lower-casing A-Z. Returns for each row of ``docs``
    its ``id_col``, a number; ``fingerprint``, 16 hexadecimal digits; and
    ``component_id``, the smallest id it is connected with, itself included. Null
    and empty texts have fingerprint zero and are linked like any other. Rows
    repeated with one id are alike; a row with a null id is linked with
    nothing and has a null ``component_id``. Other columns are not read.
    """
    work_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType
    found = fingerprints(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), n, "id", "text").checkpoint()
    groups = found.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("size")).checkpoint()
    linked = components(close_pairs(groups.drop("size"))).withColumnRenamed("low", "component_id")
    groups = groups.join(linked, "id", "left").where("size > 1 OR component_id IS NOT NULL")
    groups = groups.select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    # Many documents may ask for one group, so each group is there several times.
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>")))
    found = found.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    found = found.join(groups, ["fingerprint", "salt"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").cast(kind).alias(id_col), F.format_string("%016x", "fingerprint").alias("fingerprint"), component.cast(kind).alias("component_id"))
