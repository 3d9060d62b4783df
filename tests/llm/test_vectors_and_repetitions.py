"""Hard negatives, fingerprints and periodic runs against plain Python on made-up rows."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from peerscope.llm import hard_negatives as negatives
from peerscope.llm import similar_fingerprints as similar
from peerscope.llm.hard_negatives import hard_negatives
from peerscope.llm.periodic_runs import find_runs, periodic_runs
from peerscope.llm.queries import repetitions
from peerscope.llm.similar_fingerprints import close_pairs, similar_fingerprints
from peerscope.llm.words import mixed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, embedding array<double>, label int, id string, vector int, rank int"


def closest_negatives(rows: list, is_anchor, k: int = 5) -> set:
    """The definition, row by row."""
    usable = {}
    for row_id, vector, label, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        if None not in (row_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            usable.setdefault(row_id, ([int(np.floor(256 * x)) for x in vector], label))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0], strict=False))
    found = set()
    for anchor in filter(is_anchor, usable):
        others = sorted((i for i in usable if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in others if usable[i][1] == usable[anchor][1]][:k]:
            top = score(anchor, positive)
            fits = [i for i in others if usable[i][1] != usable[anchor][1] and 80 * top <= 100 * score(anchor, i) <= 100 * top]
            found |= {(anchor, positive, n, i, top, score(anchor, i)) for n, i in enumerate(fits[:k], 1)}
    return found


def invented_vectors() -> list:
    """Vectors in a few directions, many of them equal, with odd ones among them."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + draw.choice([0, 0.01, 0.3]) for x in draw.choice(centres)], draw.randrange(3), "x", 1, 2) for i in range(300)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [1e300] * 6, [3e4] * 6]
    rows += [(300 + i, vector, 1, "x", 1, 2) for i, vector in enumerate(odd)]
    return rows + [(400, centres[0], None, "x", 1, 2), (None, centres[0], 1, "x", 1, 2), rows[0], rows[7]]


@pytest.mark.parametrize("block", [1 << 14, 50])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROW_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block // 4)
    rows = invented_vectors()
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0)
    got = [tuple(row) for row in got.collect()]
    rows = [row for row in rows if row[1] != [1e300] * 6]  # too long to take part
    assert len(got) == len(set(got)) and set(got) == closest_negatives(rows, lambda i: i % 5 == 0)


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    lonely = spark.createDataFrame([(1, [1.0], 1, "", 0, 0)], VECTORS)
    assert hard_negatives(lonely, F.lit(True)).count() == 0


def groups_of(prints: dict, bits: int = 2) -> dict:
    """Smallest id that each is connected with, by comparing all pairs."""
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("crowd", [256, 3])
def test_pairs_of_close_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(similar, "CROWD", crowd)
    draw = random.Random(8)
    prints = [draw.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    for _ in range(150):  # up to four bits from another one
        prints.append(draw.choice(prints) ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 4))}))
    prints = dict(enumerate(sorted(set(prints))))
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "id long, fingerprint long")
    links = [tuple(row) for row in close_pairs(rows).collect()]
    got = {i: i for i in prints}
    for a, b in links:
        low, high = sorted((got[a], got[b]))
        got = {i: low if g == high else g for i, g in got.items()}
    assert got == groups_of(prints)


def test_similar_fingerprints(spark):
    draw = random.Random(4)  # invented prose with copies and small changes
    prose = lambda n: " ".join(draw.choice(["river", "née", "Stone,", "BLUE", "İ", "7"]) + str(draw.randrange(30)) for _ in range(n))
    long = prose(900)
    texts = [None, "", " \n", "One two", "one  TWO", long, long.upper(), long + " end", prose(3), "a b c " * 50] + [prose(40) for _ in range(10)]
    rows = [(3 * i, text, "x", 1) for i, text in enumerate(texts)]
    prints = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m.group().lower(), word) for word in WORD.findall(text or "")]
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    schema = "doc_id long, text string, fingerprint string, component_id int"
    got = [tuple(row) for row in similar_fingerprints(spark.createDataFrame([*rows, rows[5], (None, long, "x", 1)], schema)).collect()]
    groups = groups_of(prints)
    expected = [(i, f"{p:016x}", groups[i]) for i, p in prints.items()]
    key = lambda row: (row[0] is None, row)
    assert sorted(got, key=key) == sorted([*expected, expected[5], (None, expected[5][1], None)], key=key)
    assert groups[0] == groups[6] and similar_fingerprints(spark.createDataFrame([], schema)).count() == 0


def runs_by_definition(words: list) -> list:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i + period < len(words) and words[i] == words[i + period]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_many_sequences():
    draw = random.Random(1)
    for _ in range(400):
        words, kinds = [], draw.choice([1, 2, 3, 5, 50])
        for _ in range(draw.randint(0, 8)):
            period = [draw.randrange(kinds) for _ in range(draw.choice([1, 2, 3, 8, 9, 12, 15, 16, 17, 31, 33, 40]))]
            words += (period * 8)[: draw.randint(2, 7 * len(period))] + [draw.randrange(kinds) for _ in range(draw.randint(0, 9))]
        assert list(map(tuple, find_runs(mixed(np.array(words, np.uint64))).tolist())) == runs_by_definition(words)


def test_periodic_runs_of_documents(spark):
    # Invented lines that repeat a phrase.
    texts = [None, "", "no no no no no", "no no no no no no yes", "x " + "a b c\n" * 9 + "a b d", "é " * 30_000, "a b c d " * 4, "d a b c " * 4]
    texts += [" ".join(f"w{i % 37}" for i in range(37 * 5 + 11))] * 2
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, runs string, start int"
    docs = spark.createDataFrame([*rows, (None, "z " * 7, "x", 1)], schema)
    got = {doc_id: ([tuple(run) for run in runs], collapsed) for doc_id, runs, collapsed in periodic_runs(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = runs_by_definition(words) if len(words) < 1000 else [(0, 30_000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[doc_id] == (runs, " ".join(word for i, word in enumerate(words) if i not in gone))
    assert got[None] == ([(0, 7, 1)], "z")
    most = repetitions(docs.where("doc_id = 4 OR doc_id = 2")).orderBy("doc_id").collect()
    assert most[0][1:6] == (0, None, None, None, None) and most[1][1:6] == (1, 1, 29, 3, 9666)
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0
