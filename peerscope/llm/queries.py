"""Queries over the text tables: each runs one operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm import byte_pairs, exact_copies, mixing, periodic_runs, personal_data, prefix_counts, quality, toxicity, warc
from peerscope.llm import near_copies as similar
from peerscope.llm import repeated_passages as passages
from peerscope.llm import similar_fingerprints as fingerprints
from peerscope.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048."""
    counts = prefix_counts.prefix_token_counts(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").decode())
    counts = counts.select("doc_id", "n_bytes", prefix_counts.token_count(F.col("prefix_counts")).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances from ordinary language and the verdict for every document."""
    return quality.quality_rules(table(spark, root, "documents"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture of all sources takes of every document."""
    return mixing.mix_sources(table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string")) % 3 == 1
    labels = table(spark, root, "labels").where(~held_out("doc_id"))
    scores = toxicity.toxicity(table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = fresh_dir(spark, "archives")
    pages = table(spark, root, "pages")
    warc.write_archives(pages, path)
    full = warc.read_archives(spark, path).where("record_type = 'response'")
    again = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit'")
    full = full.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("digest"))
    again = again.select("*", F.col("payload_length").cast("long").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("digest"))
    id_type = pages.schema["page_id"].dataType
    return full.union(again).select(
        warc.page_of(F.col("record_id")).cast(id_type).alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        warc.page_of(F.col("refers_to")).cast(id_type).alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(table(spark, root, "documents"))


def copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that differ in the case of A-Z at most; the latest stays."""
    return exact_copies.exact_copies(table(spark, root, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has."""
    cleaned = passages.remove_repeats(table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return similar.near_copies(table(spark, root, "documents"))


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits at most."""
    return fingerprints.similar_fingerprints(table(spark, root, "documents"))


def repetitions(docs: DataFrame) -> DataFrame:
    """How each document repeats itself: its runs, the one with most periods, and a digest of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    ranked = lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length")
    )
    listed = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = found.withColumn("most", F.array_max(F.transform("runs", ranked)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", listed), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
