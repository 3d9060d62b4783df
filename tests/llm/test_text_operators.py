"""Text operators against plain Python on made-up rows: nulls, empty and long texts, copies, clashing columns."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peerscope.llm import byte_pairs, exact_copies, mixing, near_copies, personal_data, prefix_counts, quality, repeated_passages, toxicity, warc
from peerscope.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, words int, row string, places string"


def invented_texts() -> list:
    """Invented prose with copies, near copies, shared passages and odd values."""
    draw = random.Random(5)
    words = ["the", "of", "and", "née", "Straße", "x1", "stone,", "river", "blue", "Cat", "don't", "7"] + [f"w{i}" for i in range(80)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base = prose(60), prose(120)
    near = base.split()
    near[7] = "changed"
    texts = [None, "", " \n\t ", "one two", "One  two", base, base.upper(), " ".join(near), base]
    texts += [f"{prose(40)}\n{passage} {prose(30)}" for _ in range(4)]
    texts += ["a b c " * 400, "ab" * 20_000, prose(5000), "line\nline\n\nline two\nline two", "<|endoftext|> 're\x1c é😀"]
    return texts + [prose(draw.randint(1, 90)) for _ in range(20)]


@pytest.fixture(scope="module")
def rows() -> list:
    return [(i * 3, text, [None, "a", "b", "c"][i % 4], "x", 1, "y", "z") for i, text in enumerate(invented_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_prefix_counts_equal_the_library_at_every_prefix(docs, rows):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(content)
    n_tokens = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    got = by_id(prefix_counts.prefix_token_counts(docs, content))
    for doc_id, text, *_ in rows:
        assert got[doc_id][0] == len((text or "").encode())
        assert got[doc_id][1][-1] == n_tokens(text or "")
    counter = prefix_counts.PrefixCounter(content)
    text = "don't we're y'all <|endoftext|>unbelievably café !!! 2024"
    for n in range(0, 30):
        assert counter.counts(text)[n] == n_tokens(text[:n])


def test_longest_prefix_within_budget(spark):
    counts = spark.createDataFrame([([0, 1, 1, 2, 1, 3],)], "c array<int>")
    assert counts.select(prefix_counts.longest_prefix_within(F.col("c"), 1)).first()[0] == 4


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, rows):
    import tiktoken

    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(content)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_pairs.decode_ids(byte_pairs.encode_texts(docs, content), content))
    for doc_id, text, *_ in rows:
        ids, decoded = got[doc_id]
        assert list(memoryview(bytes(ids)).cast("I")) == library.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()


def test_quality_counts(docs, rows):
    got = by_id(quality.quality_rules(docs))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated))
        assert got[doc_id][:5] == counts
        assert got[doc_id][5] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_keeps_ordinary_texts_of_many_languages(spark):
    draw = random.Random(4)  # invented texts of real words
    plain = {
        "ru": "и в не на что он как это город река утром люди дома работа время книга дорога вечером говорили старый новый",
        "tr": "ve bir bu için çok şehir nehir sabah insanlar evler zaman kitap yol akşam eski yeni güzel büyük geldi gitti",
        "el": "και το να η πόλη ποτάμι πρωί άνθρωποι σπίτια χρόνος βιβλίο δρόμος βράδυ παλιός νέος ωραίος μεγάλος ήρθε",
    }
    texts = [(lang, " ".join(draw.choice(words.split()) for _ in range(300)) + ".") for lang, words in plain.items()]
    letters = lambda: "".join(draw.choice("bcdfghjklmnpqrstvwxz") for _ in range(7))
    texts += [("letters", " ".join(letters() for _ in range(300))), ("signs", " ".join(f"{letters()}$%&{draw.random()}" for _ in range(300)))]
    got = {row.doc_id: row.kept for row in quality.quality_rules(spark.createDataFrame(texts, "doc_id string, text string")).collect()}
    assert got == {"ru": True, "tr": True, "el": True, "letters": False, "signs": False}


def test_exact_copies_spread_one_dominant_text(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 4 = 0, concat('own ', id), 'Same') AS text")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        groups = exact_copies.exact_copies(docs).withColumn("task", F.spark_partition_id()).cache()
        sizes = [row["count"] for row in groups.groupBy("task").count().collect()]
        assert groups.where("group_size = 3000 AND keep_id = 1").count() == 3000 and sum(sizes) == 4000
        assert max(sizes) < 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_exact_copies_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, None), (2, "")], "doc_id long, text string")
    got = sorted((row.doc_id or 0, row.keep_id, row.group_size, row.kept) for row in exact_copies.exact_copies(docs).collect())
    assert got == [(0, 1, 3, False), (0, 2, 2, False), (1, 1, 3, True), (1, 1, 3, True), (2, 2, 2, True)]


def test_exact_copies(docs, rows):
    groups: dict = {}
    lower = str.maketrans(exact_copies.UPPER, exact_copies.LOWER)
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(lower), []).append(doc_id)
    got = by_id(exact_copies.exact_copies(docs, keep="largest", runs=5, fan_in=2))
    for text, ids in groups.items():
        for doc_id in ids:
            assert got[doc_id] == (max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())


def test_near_copies(docs, rows):
    lower = str.maketrans(exact_copies.UPPER, exact_copies.LOWER)
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert by_id(near_copies.near_copies(docs)) == {k: (len(sets[k]), group[k]) for k in sets}


def test_repeated_passages(docs, rows):
    words = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    first: dict = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][i : i + 50]), doc_id)
    got = by_id(repeated_passages.remove_repeats(docs))
    for doc_id, own in words.items():
        gone = {i + k for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < doc_id for k in range(50)}
        assert got[doc_id] == (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))


def test_mixture_meets_targets(docs, rows):
    got = by_id(mixing.mix_sources(docs))
    assert got == by_id(mixing.mix_sources(docs.repartition(5)))
    for source in (None, "a", "b", "c"):
        own = [doc_id for doc_id, _, s, *_ in rows if s == source]
        longest = max(got[i][0] for i in own)
        assert abs(sum(got[i][3] for i in own) - got[own[0]][2]) <= longest / 2 + 1
        assert all(got[i][3] <= 3 * got[i][0] and len(got[i][4]) * got[i][0] == got[i][3] for i in own)


def test_personal_data(spark):
    # Invented values; the card number is a public test number.
    text = "mail a.b+c@mail.example.com, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 or +1 (555) 010-9999."
    got = personal_data.personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    spans = {kind: text[int(a) : int(b)] for kind, a, b in (span.split(":") for span in got[0]["spans"].split(","))}
    assert spans == {"email": "a.b+c@mail.example.com", "ip": "10.0.0.25", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    assert got[1]["spans"] == "" and got[1]["n_email"] == 0


def test_toxicity_finds_unseen_spellings(spark):
    draw = random.Random(2)  # invented texts; "grumbolt" stands for an insult
    prose = lambda: " ".join(draw.choice(["river", "stone", "walks", "blue", "over", "tree", "light"]) for _ in range(40))
    texts = [(i, prose() + (" grumbolt" if i % 2 else "")) for i in range(80)] + [(900, prose() + " grumbolts"), (901, prose()), (902, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    got = by_id(toxicity.toxicity(docs, labels))
    assert got[900][0] > 0.7 > 0.5 > got[901][0] and 0 <= got[902][0] <= 1


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 40
    pages = spark.createDataFrame([(1, "http://a/ b", page), (2, None, page), (3, "u", None), (4, "u", "x"), (5, "u", "x")], "page_id long, url string, html string")
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path)
    got = {warc_id: (kind, body, refers) for warc_id, kind, body, refers in records.select("record_id", "record_type", "payload", "refers_to").collect()}
    assert got["<urn:page:1>"][:2] == ("response", page.encode()) and got["<urn:page:3>"][1] == b""
    assert got["<urn:page:2>"] == ("revisit", b"", "<urn:page:1>") and got["<urn:page:5>"][0] == "response"
    assert warc.read_archives(spark, path, payload=False).where("record_type = 'revisit'").count() == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for result in (
        byte_pairs.encode_texts(empty, ranks), quality.quality_rules(empty), exact_copies.exact_copies(empty), near_copies.near_copies(empty),
        repeated_passages.remove_repeats(empty), mixing.mix_sources(empty), personal_data.personal_data(empty),
        prefix_counts.prefix_token_counts(empty, tokenizer_file("word_bpe_49k.json").decode()),
    ):
        assert result.count() == 0
