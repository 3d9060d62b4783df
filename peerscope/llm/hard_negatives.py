"""Hard negatives: for an anchor and each of its positives, the closest rows of another label below it.

Vectors are dealt into cells of a block of rows and a block of anchors. In a
cell the anchors are clustered by direction, and every cluster has one list of
the rows, sorted by the largest inner product that a member of length one could
have with them: a row at angle t from the centre cannot be closer to a member
than t less the widest angle of the cluster. Each member walks that list until
no row further down can reach what it still looks for. The best of each cell
are then merged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.tasks import send_package

#: Rows and anchors of a cell.
ROW_BLOCK, ANCHOR_BLOCK = 1 << 14, 1 << 14
#: Anchors of a cluster: as planned, and as many as walk the list together.
CLUSTER, TOGETHER = 64, 256
#: Rows looked at in the first step of a walk; every step doubles it up to the last number.
FIRST_STEP, LAST_STEP = 256, 4096
#: Scaled vectors from this length on take no part, so that a hundred times a score fits into a long.
TOO_LONG = 2.0**27

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


class Vectors(NamedTuple):
    """Vectors of whole numbers with their ids, labels and lengths."""

    id: np.ndarray
    label: np.ndarray
    value: np.ndarray
    length: np.ndarray
    row: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(*(column[rows] for column in self))

    def units(self) -> np.ndarray:
        return self.value / np.maximum(self.length, 1)[:, None]


def whole_numbers(table: pa.Table, scale: int, width: int) -> Vectors:
    """Usable vectors of a table, one for each id; shorter ones are filled up with zeros."""
    lists = pa.chunked_array(table["vector"]).combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    value = np.zeros((len(sizes), width))
    value[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(all="ignore"):
        value = np.floor(scale * value)
        length = np.sqrt((value * value).sum(1))
        row = np.flatnonzero(length < TOO_LONG)  # not true for nulls and NaN either
    ids, labels = (table[name].to_numpy() for name in ("id", "label"))
    if len(np.unique(ids[row])) < len(row):
        row = np.array(sorted(row.tolist(), key=lambda i: (ids[i], labels[i], value[i].tolist())))
        row = row[np.unique(ids[row], return_index=True)[1]]
    return Vectors(ids[row], labels[row], value[row], length[row], row)


def inner_products(a: Vectors, b: Vectors) -> np.ndarray:
    """Exact inner products of all vectors of ``a`` with all of ``b``."""
    if a.length.max(initial=0) * b.length.max(initial=0) < 2.0**53:  # every sum on the way is exact too
        return (a.value @ b.value.T).astype(np.int64)
    return a.value.astype(np.int64) @ b.value.astype(np.int64).T


def clusters(anchors: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Centres of length one, and the cluster of each anchor."""
    units = anchors.units()
    centres = units[:: max(1, CLUSTER)]
    for _ in range(4):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres, np.argmax(units @ centres.T, axis=1)


def shared_list(centre: np.ndarray, members: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Rows in falling order of their bound, and the bounds."""
    sine = lambda cosine: np.sqrt(np.maximum(0, 1 - cosine * cosine))
    widest = np.clip((members.units() @ centre).min(), -1, 1)
    cosine = np.clip(rows.units() @ centre, -1, 1)
    apart = np.where(cosine >= widest, 1, cosine * widest + sine(cosine) * sine(widest))
    bound = rows.length * apart
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(members: Vectors, rows: Vectors, order: np.ndarray, bound: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
    """The best ``k`` rows of each member in each of its score windows ``low`` to ``high``.

    Returns the window's number (member by member), the row and the score.
    """
    windows, need = low.shape[1], low.copy()
    window, row, score = (np.zeros(0, np.int64) for _ in range(3))
    start, step = 0, FIRST_STEP
    while start < len(order):
        # Some room for rounding; it can only make a walk longer.
        reach = members.length * bound[start] * (1 + 1e-6) + 1
        going = np.flatnonzero((reach[:, None] >= need).any(1))
        if not len(going):
            break
        block = order[start : start + step]
        start, step = start + step, min(2 * step, LAST_STEP)
        own, others = members.take(going), rows.take(block)
        scores = inner_products(own, others)
        fits = ((own.label[:, None] == others.label) == same_label) & (own.id[:, None] != others.id)
        parts = [(window, row, score)]
        for w in range(windows):
            i, j = np.nonzero(fits & (scores >= need[going, w, None]) & (scores <= high[going, w, None]))
            parts.append((going[i] * windows + w, block[j], scores[i, j]))
        window, row, score = (np.concatenate(column) for column in zip(*parts, strict=True))
        best = np.lexsort((rows.id[row], -score, window))
        window, row, score = window[best], row[best], score[best]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        need.flat[window[rank == k - 1]] = score[rank == k - 1]
        window, row, score = window[rank < k], row[rank < k], score[rank < k]
    return window, row, score


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Rows of another label whose score with an anchor is ``percent`` of that of one of its positives.

    Every component is multiplied by ``scale`` and rounded down; a score is an
    inner product of such vectors. Higher scores come first, ties by smaller id.
    ``anchors`` is a condition on the columns of ``vectors``. The positives of
    an anchor are its first other rows with the same label. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``, with fewer rows where fewer fit.

    Rows with a null id, label or vector take no part, nor do vectors with a
    null, NaN or infinite component or, once scaled, a length of 2**27 or more.
    Shorter vectors count as filled up with zeros. Rows repeated with one id
    count once (if they differ, the one with the smallest label and vector).
    Other columns are only read by ``anchors``.
    """
    send_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchors.alias("is_anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    n_rows, n_anchors, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    row_blocks, anchor_blocks = (-(-n // block) or 1 for n, block in ((n_rows, ROW_BLOCK), (n_anchors, ANCHOR_BLOCK)))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def searched(k: int, same_label: bool):
        def search(asking: pa.Table, given: pa.Table) -> pa.Table:
            own, others = whole_numbers(asking, scale, width), whole_numbers(given, scale, width)
            results = [pa.table({name: pa.array([], pa.int64()) for name in FOUND.replace(",", "").split()[::2]})]
            if len(own.id) and len(others.id):
                centres, cluster = clusters(own)
                positive = asking["positives"].combine_chunks()
                for c in np.unique(cluster):
                    all_members = own.take(np.flatnonzero(cluster == c))
                    order, bound = shared_list(centres[c], all_members, others)
                    for a in range(0, len(all_members.id), TOGETHER):
                        members = all_members.take(slice(a, a + TOGETHER))
                        known = [positive[int(i)].as_py() or [] for i in members.row]
                        windows = max(1, *map(len, known))
                        low = np.full((len(known), windows), np.iinfo(np.int64).max if not same_label else np.iinfo(np.int64).min)
                        high = np.full((len(known), windows), np.iinfo(np.int64).max if same_label else np.iinfo(np.int64).min)
                        ids, scores = np.zeros((2, len(known), windows), np.int64)
                        for i, found in enumerate(known):
                            for j, entry in enumerate(found):
                                ids[i, j], scores[i, j] = entry["id"], entry["score"]
                                low[i, j], high[i, j] = -(-percent[0] * entry["score"] // 100), percent[1] * entry["score"] // 100
                        window, row, score = walk(members, others, order, bound, low, high, k, same_label)
                        found = [members.id[window // windows], ids.flat[window], scores.flat[window], others.id[row], score]
                        results.append(pa.table(dict(zip(results[0].column_names, found, strict=True))))
            return pa.concat_tables(results)

        return search

    def best(asking: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The first ``k`` over all cells, with their ``rank``."""
        cell = ["row_block", "anchor_block"]
        asking = dealt(asking, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*cell)
        given = dealt(rows.select(*(F.col(name).alias(name) for name in ("id", "label", "vector"))), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*cell)
        found = asking.cogroup(given).applyInArrow(searched(k, same_label), FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = rows.where("is_anchor").drop("is_anchor")
    closest = best(asking.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")), positives, True)
    closest = closest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = best(asking.join(closest, "id"), negatives, False)
    kind = vectors.schema[id_col].dataType
    return found.select(
        F.col("anchor_id").cast(kind).alias("anchor_id"), F.col("positive_id").cast(kind).alias("positive_id"), "rank",
        F.col("id").cast(kind).alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
