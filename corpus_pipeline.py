"""Build a training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.byte_pairs import encode_texts
from peerscope.llm.exact_copies import exact_copies
from peerscope.llm.meeting import number_of_parts
from peerscope.llm.mixing import mix_sources
from peerscope.llm.near_copies import bounded, near_copies
from peerscope.llm.quality import quality_rules
from peerscope.llm.queries import tokenizer_file
from peerscope.session import fresh_dir, work_root

#: Shards of the mixture, a power of two.
SHARDS = 64


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules(docs, with_row=True).where("kept").select("row.*")


def without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ids are not in ``dropped``; few ids are broadcast, many are joined."""
    work_root(spark)
    return docs.join(bounded(dropped), "doc_id", "left_anti").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return without(spark, docs, exact_copies(docs).where("NOT kept").select("doc_id"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(spark, docs, near_copies(docs).where("doc_id != component_id").select("doc_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the mixture does, in shards and in random order within each.

    Large shards are cut into random pieces, so that the shards of any input are
    written by as many tasks as ``spark.sql.shuffle.partitions`` allows. Rows
    repeated with one id are taken equally often; null ids count as one id.
    """
    pieces = -(-number_of_parts(docs) // SHARDS)
    mixture = mix_sources(docs, shard_levels=SHARDS.bit_length() - 1).where("taken > 0")
    mixture = mixture.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.struct(F.size("shards"), "place", "shards")).alias("_most"))
    mixture = mixture.select("_id", F.col("_most.place").alias("_place"), F.explode("_most.shards").alias("_shard"))
    mixed = docs.join(mixture, docs["doc_id"].eqNullSafe(mixture["_id"])).withColumn("_piece", F.pmod("_place", F.lit(pieces)))
    mixed = mixed.repartition("_shard", "_piece").sortWithinPartitions("_shard", "_piece", "_place")
    return mixed.select([docs[name] for name in docs.columns])


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("mixture", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
