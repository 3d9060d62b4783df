"""Sketches of crash signatures: never below what two runs share, and close enough to leave most pairs out."""

from pyspark.sql import functions as F

from peerscope.plans.failures import most_shared, sketch


def test_sketch_bounds_shared_templates(spark):
    # Made-up signatures: each run has five of six common templates and up to nine of its own.
    runs = spark.range(60).select(
        F.expr("concat(filter(sequence(0L, 5L), x -> x != id % 6), transform(sequence(0L, id % 9), x -> 100 * id + x + 10))").alias("signature")
    )
    runs = runs.select("signature", F.size("signature").alias("size"), *sketch(F.col("signature")))
    pairs = runs.crossJoin(runs.select(*[F.col(c).alias(f"match_{c}") for c in runs.columns]))
    shared = F.size(F.array_intersect("signature", "match_signature"))
    below, total, bound, same = pairs.select(
        F.count_if(most_shared() < shared), F.sum(shared), F.sum(most_shared()),
        F.count_if((F.col("signature") == F.col("match_signature")) & (most_shared() == F.col("size"))),
    ).first()
    assert below == 0 and bound < 1.2 * total and same == 60
