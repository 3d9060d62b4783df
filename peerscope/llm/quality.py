"""Quality rules: simple counts, and how far a text strays from ordinary language.

A text is compared with language references in two ways: the shares of its
character classes, and the shares of a language's commonest words among all its
words. Both use the Jensen-Shannon distance (0: same shares, 1: nothing in
common). The nearest language counts. Texts too short for stable shares pass,
and texts in a script that no reference uses are not judged by their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

#: Shares of capitals, digits, SYMBOLS, white space and all else in ordinary prose.
CLASS_SHARES = [0.025, 0.005, 0.001, 0.155, 0.814]
#: The ten commonest function words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del"),
    "it": ("di", "e", "che", "la", "il", "un", "a", "per", "in", "non"),
    "pt": ("de", "a", "o", "que", "e", "do", "da", "em", "um", "para"),
    "nl": ("de", "van", "het", "een", "en", "in", "is", "dat", "op", "te"),
    "sv": ("och", "i", "att", "en", "det", "som", "är", "av", "på", "för"),
    "fi": ("ja", "on", "ei", "että", "se", "oli", "hän", "mutta", "ovat", "myös"),
    "pl": ("w", "i", "na", "z", "się", "nie", "do", "to", "że", "o"),
    "ru": ("и", "в", "не", "на", "что", "с", "он", "я", "как", "это"),
    "tr": ("ve", "bir", "bu", "da", "de", "için", "ile", "çok", "ne", "gibi"),
}
KNOWN_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})
#: The scripts of these languages.
SCRIPTS = r"\p{IsLatin}\p{IsCyrillic}"
#: Joint share of the common words among all words; the n-th of them has a part in it like 1 / (n + 2).
COMMON_SHARE = 0.25


def js_distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of an array of shares from fixed ones, by base 2."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + q * F.log2(q / middle)) / 2

    parts = F.zip_with(shares, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)))


def with_rest(shares: Column) -> Column:
    """Append what the shares leave of the whole."""
    return F.array_append(shares, F.greatest(F.lit(0.0), F.aggregate(shares, F.lit(1.0), lambda left, x: left - x)))


def common_word_reference() -> list[float]:
    """Shares of the ten common words, then of all others."""
    weights = [1 / (n + 2) for n in range(1, 11)]
    return [COMMON_SHARE * w / sum(weights) for w in weights] + [1 - COMMON_SHARE]


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    guard_words: int = 100,
    max_class_distance: float = 0.18,
    max_word_distance: float = 0.34,
    with_row: bool = False,
) -> DataFrame:
    """Counts and verdict for each row of ``docs``.

    Returns ``id_col``; ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words inside a run of
    three that occurs again in the text; ``base_failed`` for fewer than
    ``min_words`` words or too many repeated ones; ``class_distance`` and
    ``word_distance`` from the nearest language; and ``kept``. The distances
    judge only texts of at least ``guard_words`` words; the second is null, and
    does not judge, where under half of the signs in words are letters of SCRIPTS
    and hardly any word is a common one. A null or empty text has no words and fails. Repeated rows and null ids are kept as they are.
    ``with_row`` adds the input row as the struct ``row``; else other columns
    are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    carried = [F.struct(*(docs[name] for name in docs.columns)).alias("row")] if with_row else []
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *carried)
    carried = ["row"] if with_row else []
    rows = rows.withColumns({
        "words": F.array_remove(F.split("text", SPACES), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)),
    })

    # Every run of three words with its place, sorted so that equal runs lie side by side.
    first = F.expr("slice(words, 1, greatest(size(words) - 2, 0))")
    runs = F.transform(first, lambda word, i: F.struct(F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("at")))
    rows = rows.withColumn("runs", F.sort_array(runs))
    again = F.filter("runs", lambda x, i: x["run"].eqNullSafe(F.get("runs", i + 1)["run"]) | (i > 0) & x["run"].eqNullSafe(F.get("runs", F.greatest(i - 1, F.lit(0)))["run"]))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x["at"])))
    covered = F.transform("again", lambda at, i: F.least(F.coalesce(F.get("again", i + 1) - at, F.lit(3)), F.lit(3)))

    def only(signs: str) -> Column:
        """How many of these signs the text has."""
        return F.char_length(F.regexp_replace("text", f"[^{signs}]+", "")).cast("long")

    rows = rows.withColumn("common", F.filter("words", lambda word: word.isin(KNOWN_WORDS)))
    rare = 50 * F.size("common") < F.size("words")  # only then the script matters
    counts = rows.select(
        "id",
        *carried,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
        F.char_length("text").alias("length"),
        only(r"\p{Lu}").alias("n_capitals"),
        only("0-9").alias("n_digits"),
        F.concat(F.lit(" "), F.array_join("common", "  "), F.lit(" ")).alias("common"),
        F.when(rare, only(SCRIPTS)).alias("n_letters"),
    )
    counts = counts.withColumn("known_shares", known_shares())
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    known_script = F.col("n_letters").isNull() | (2 * F.col("n_letters") >= F.col("word_chars"))
    judged = counts.withColumns({"base_failed": failed, "class_distance": class_distance(), "word_distance": F.when(known_script, word_distance())})
    strays = (F.col("class_distance") > max_class_distance) | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False))
    kept = ~failed & ((F.col("n_words") < guard_words) | ~strays)
    named = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    result = F.struct(F.col("id").alias(id_col), *named, kept.alias("kept"), "class_distance", "word_distance", *carried)
    # Unfolding one struct keeps a later filter on the verdict from being pushed into, and repeated in, every step above.
    return judged.select(F.inline(F.array(result)))


def class_distance() -> Column:
    """Distance from the character classes of ordinary prose."""
    counts = F.array("n_capitals", "n_digits", "n_symbols", F.col("length") - F.col("word_chars"))
    return js_distance(with_rest(F.transform(counts, lambda n: n / F.greatest("length", F.lit(1)))), CLASS_SHARES)


def known_shares() -> Column:
    """Share of each of KNOWN_WORDS among all words."""
    common, n_words = F.col("common"), F.greatest(F.col("n_words"), F.lit(1))

    def share(word: Column) -> Column:  # the words stand between two spaces each
        return (F.octet_length(common) - F.octet_length(F.replace(common, word, F.lit("")))) / F.octet_length(word) / n_words

    return F.transform(F.array(*(F.lit(f" {word} ") for word in KNOWN_WORDS)), share)


def word_distance() -> Column:
    """Distance from the common words of the nearest language."""
    places = F.array(*(F.array(*(F.lit(KNOWN_WORDS.index(word)) for word in words)) for words in COMMON_WORDS.values()))

    def distance(language: Column) -> Column:
        return js_distance(with_rest(F.transform(language, lambda place: F.get("known_shares", place))), common_word_reference())

    # One expression for all languages keeps the generated code short enough to be compiled.
    return F.array_min(F.transform(places, distance))
