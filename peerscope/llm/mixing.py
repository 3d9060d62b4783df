"""Mix sources to target weights: exact quotas, split over blocks and output shards.

The rows of a source fall into a fixed number of blocks by a hash of their id.
A source's quota says how often all of its blocks are taken and how much more:
that rest is drawn block by block in a random order, and in the block in which
the quota ends row by row. All drawn blocks are then dealt to the output shards by halving: at each node of
a binary tree a random half goes left, so the number of blocks that a shard gets
of each source follows the multivariate hypergeometric distribution. The tables of
blocks have a few hundred rows for each source, whatever the input's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No row is taken more often than this.
MOST_COPIES = 3
#: What lies between words.
SPACES = r"[\x20\x09-\x0D]+"
#: What a block is known by.
KEY = ["no_source", "source", "block"]


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row for each source with its ``source_size``.

    Sources share the total size by weight. A source stops at ``most`` times its
    own size, and the others share the excess by weight. Filled in the order in
    which sources reach their limit, that takes one pass.
    """
    in_order = Window.orderBy("no_source", "source")
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    shared = sizes.withColumn("place", F.row_number().over(in_order)).withColumn("weight", weight)
    shared = shared.withColumn("cap", F.col("source_size") * most)
    whole = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    shared = shared.withColumn("level", left / F.sum("weight").over(after))  # for one unit of weight
    full = F.col("cap") <= F.col("level") * F.col("weight")
    shared = shared.withColumn("open_level", F.max(F.when(~full, F.col("level"))).over(whole))
    target = F.when(full, F.col("cap")).otherwise(F.least(F.col("open_level") * F.col("weight"), F.col("cap")))
    return shared.select("no_source", "source", "source_size", target.cast("double").alias("target"))


def deal(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal draws to ``2 ** levels`` shards: at each node of a binary tree a random half goes left."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed + level), *KEY, "copy"), *KEY, "copy")
        right = F.row_number().over(order) * 2 > F.count("*").over(node)
        draws = draws.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    return draws


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    blocks: int = 256,
    shard_levels: int = 4,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each row, and where the copies go.

    Returns for each row of ``docs`` its ``id_col``, ``size`` in words, the
    ``source_size`` and ``target`` of its source, ``taken`` in words (whole
    copies only, so a source misses its target by half a text at most),
    ``shards`` (the output shard of each copy) and ``place``, the random order
    of rows within a shard. A null source is a source of its own. A null or
    empty text has size 0 and is not taken. Rows repeated with one id count as
    rows of their own. Reruns give the same mix. Other columns are not read.
    """
    place = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumns({"place": place, "block": F.pmod(place, F.lit(blocks)), "no_source": F.col("source").isNull()})
    rows = rows.withColumn("source", F.coalesce("source", F.lit("")))

    by_block = rows.groupBy(*KEY).agg(F.sum("size").alias("block_size"))
    sizes = by_block.groupBy("no_source", "source").agg(F.sum("block_size").alias("source_size"))
    targets = source_targets(sizes, weights)
    quota, size = F.round("target").cast("long"), F.nullif(F.col("source_size"), F.lit(0))
    targets = targets.withColumns({"rounds": F.coalesce(F.floor(quota / size), F.lit(0)), "rest": F.coalesce(quota % size, F.lit(0))})

    # Every block is taken ``rounds`` times; in random order they are taken once more until the rest is used up.
    order = Window.partitionBy("no_source", "source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    before = F.sum("block_size").over(order) - F.col("block_size")
    by_block = by_block.join(targets, ["no_source", "source"]).withColumn("before", before)
    copies = F.col("rounds") + (F.col("before") < F.col("rest")).cast("int")
    draws = by_block.select(*KEY, F.explode(F.sequence(F.lit(0), copies.cast("int"))).alias("copy"))
    dealt = deal(draws.where("copy > 0"), shard_levels, seed)
    dealt = dealt.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    by_block = by_block.join(dealt, KEY, "left")

    # In the block in which the rest ends, rows are taken once more up to the one whose middle lies beyond it.
    inside = Window.partitionBy(*KEY).orderBy("place", "id")
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    copies = F.col("rounds") + (middle < F.col("rest")).cast("int")
    mixed = rows.join(by_block, KEY).withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
    return mixed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), F.col("copies")).alias("shards"),
        "place",
    )
