"""The stages of the corpus pipeline on made-up documents."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["the", "of", "and", "to", "in", "that", "it"] * 2 + [f"{a}{b}" for a in ("riv", "ston", "blu", "tre", "hous") for b in ("er", "e", "ing", "ed", "al", "ly", "en", "or")]
    return " ".join(draw.choice(words) for _ in range(n)) + "."


def test_documents_are_filtered_deduplicated_mixed_and_encoded(spark, tmp_path):
    own = {i: invented(i, 150) for i in range(1, 9)}
    near = own[3].replace(".", " again.")
    texts = [*own.items(), (20, own[2].upper()), (21, own[2]), (22, near), (30, "too short"), (31, None), (32, "x y z " * 100)]
    rows = [(i, text, "en", "a", len(text or "")) for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    ids = {row[0] for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert ids == set(own)


def test_mixture_takes_repeated_and_null_ids_once_for_each_row(spark):
    rows = [(i, invented(i, 60), "en", "a", 1) for i in range(6)]
    rows += [(7, invented(7, 60), "en", "a", 1)] * 2 + [(None, invented(8, 60), "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(row[0] for row in rows)
