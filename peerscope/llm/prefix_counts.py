"""Exact token counts of every prefix of a text, for vocabularies with word ends.

The counts come from a dynamic program over prefixes: the encoding of a prefix
is the encoding of a shorter one plus one last token, and that last token is
the one that the merge rules leave next to the token before it. With the counts
stored, a text's length, a token budget or the place to cut it are read off and
nothing is encoded again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, repeat
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches
from peerscope.llm.words import slices, unicode_spaces

#: Words that one Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Short prefixes and token pairs whose outcome it remembers.
REMEMBERED_STATES, SHORT_PREFIX = 600_000, 12
#: Longer texts are cut word by word instead of all at once.
LONG_TEXT = 1 << 20
#: Comes after every merge rank.
NO_RANK = 1 << 60
#: Of a prefix: its last token and token count if the word goes on, and its count if the word ends there.
State = tuple[str, int, int]


def byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


class PrefixCounter(dict):
    """Maps a word to its packed count changes, one 16-bit integer for each code point."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        super().__init__()
        spec = json.loads(content)
        model, self.end = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        self.ended = {token.removesuffix(self.end) for token in model["vocab"] if token.endswith(self.end)}
        self.inner = {token for token in model["vocab"] if not self.end or not token.endswith(self.end)}
        self.merges = {tuple(pair.split(" ") if isinstance(pair, str) else pair): i for i, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.ended | self.inner))
        self.halves = {left + right: (left, right) for left, right in self.merges}
        made = {left + right: rank for (left, right), rank in self.merges.items()}
        #: Whether each token has one merge, which comes after those of its halves.
        self.orderly = len(made) == len(self.merges) and all(rank > max(made.get(half, -1) for half in pair) for pair, rank in self.merges.items())
        self.whole: dict[str, bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        splits = [unicode_spaces(step["pattern"]["Regex"]) for step in spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        self.words = regex.compile(splits[0])
        #: A space before a word comes with it, unless words have spaces of their own.
        self.space = "" if self.words.match(" a") else " ?"
        self.pieces = regex.compile(f"{self.space}(?:{splits[0]})|.", regex.DOTALL)
        self.normalizer = Tokenizer.from_str(content).normalizer
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        plain = all(step["type"] in ("NFC", "Lowercase") or step["type"] == "Replace" and "Regex" in step["pattern"] for step in steps)
        self.ascii_steps = steps if plain else None
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.signs = byte_signs()
        self.states: dict[str, State] = {"": ("", 0, 0)}
        self.inner_pairs: dict[tuple[str, str], bool] = {}
        self.ended_pairs: dict[tuple[str, str], bool] = {}

    def forget(self) -> None:
        """Make room for new prefixes and pairs; pairs, which come up more often, stay longer."""
        if len(self.states) > REMEMBERED_STATES:
            self.states = {"": ("", 0, 0)}
        for pairs in (self.inner_pairs, self.ended_pairs):
            if len(pairs) > REMEMBERED_STATES // 2:
                pairs.clear()

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merge rules to a few symbols."""
        while len(symbols) > 1:
            ranks = list(map(self.merges.get, zip(symbols, symbols[1:], strict=False), repeat(NO_RANK)))
            rank = min(ranks)
            if rank == NO_RANK:
                break
            i = ranks.index(rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at the left (0) or right (1) edge while a token is merged, each with the rank of the merge that uses it up."""
        found = self.edges[side].get(token)
        if found is None:
            halves = self.halves.get(token)
            found = self.edges[side][token] = [(token, NO_RANK)]
            if halves:
                (half, _), *smaller = self.edge(halves[side], side)
                found += [(half, self.merges[halves]), *smaller]
        return found

    def adjoin(self, left: str, right: str, ends: bool) -> bool:
        """Whether the merge rules leave these two tokens side by side."""
        suffix = self.end if ends else ""
        token = right + suffix
        if not left or not self.orderly:
            return self.merged([*left, *right[:-1], right[-1] + suffix]) == [*([left] if left else []), token]
        whole = self.whole.get(token)
        if whole is None:
            whole = self.whole[token] = self.adjoin("", right, ends)
        if not whole:
            return False
        # They are torn apart if a merge across the border comes before those that use up its two sides; of equal merges the left one comes first.
        rank_of, beside = self.merges.get, self.edge(token, 0)
        for a, used_a in self.edge(left, 1):
            for b, used_b in beside:
                rank = rank_of((a, b), NO_RANK)
                if rank < used_a and rank <= used_b:
                    return False
        return True

    def extended(self, row: list[State], text: str, first: int, end: int) -> State:
        """The state of ``text[:end]`` from those of the shorter prefixes in ``row``."""
        inner, ended, inner_pairs, ended_pairs = self.inner, self.ended, self.inner_pairs, self.ended_pairs
        last = total = None
        for start in range(first, end):
            token = text[start:end]
            if last is None and token in inner:
                pair = (row[start][0], token)
                apart = inner_pairs.get(pair)
                if apart is None:
                    apart = inner_pairs[pair] = self.adjoin(*pair, False)
                if apart:
                    last, count = token, row[start][1] + 1
                    if total is not None:
                        break
            if total is None and token in ended:
                pair = (row[start][0], token)
                apart = ended_pairs.get(pair)
                if apart is None:
                    apart = ended_pairs[pair] = self.adjoin(*pair, True)
                if apart:
                    total = row[start][1] + 1
                    if last is not None:
                        break
        return last, count, total

    def prefix_counts(self, word: str) -> list[int]:
        """Token count of each prefix of a word, by code points."""
        if word.isascii() and word.isprintable():
            text, ends = word, range(1, len(word) + 1)
        else:
            text = "".join(self.signs[b] for b in word.encode())
            ends = accumulate(len(char.encode()) for char in word)
        states, longest = self.states, self.longest
        row = [states[""]]
        for end in range(1, len(text) + 1):
            start = text[:end]
            state = states.get(start)
            if state is None:
                state = self.extended(row, text, max(0, end - longest), end)
                if end <= SHORT_PREFIX:
                    states[start] = state
            row.append(state)
        return [row[end][2] for end in ends]

    def __missing__(self, piece: str) -> bytes:
        self.forget()
        spaced = self.space and len(piece) > 1 and piece[0] == " "
        counts = [0, *self.piece_counts(piece[1:])] if spaced else self.piece_counts(piece)
        changes = array("h", map(sub, counts, [0, *counts])).tobytes()
        if len(piece) < 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[piece] = changes
        return changes

    def piece_counts(self, piece: str) -> list[int]:
        """Token count of each prefix of a word or of a sign between words."""
        if not self.words.match(piece):
            return [0] * len(piece)
        if len(piece) == 1 or piece.isalpha() or self.words.match(piece[:-1]).end() == len(piece) - 1:
            return self.prefix_counts(piece)
        # A contraction, whose beginning alone is cut in two.
        starts = [piece[:n] for n in range(1, len(piece) + 1)]
        return [sum(self.prefix_counts(word)[-1] for word in self.words.findall(start)) for start in starts]

    def normalized(self, text: str) -> str:
        if self.ascii_steps is None or not text.isascii():
            return self.normalizer.normalize_str(text) if self.normalizer else text
        for step in self.ascii_steps:  # the same, much faster
            if step["type"] == "Lowercase":
                text = text.lower()
            elif step["type"] == "Replace":
                text = regex.sub(unicode_spaces(step["pattern"]["Regex"]), step["content"], text)
        return text

    def changes(self, text: str) -> bytes:
        found = self.pieces.findall(text) if len(text) < LONG_TEXT else (m.group() for m in self.pieces.finditer(text))
        return b"".join(map(self.__getitem__, found))

    def counts(self, text: str) -> np.ndarray:
        """Token count of the first 0, 1, 2, ... code points of the normalised text."""
        parts = self.special.split(text) if self.special else [text]
        packed = [b"\0\0"]
        for plain, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
            own = self.normalized(plain)
            if not special:
                packed.append(self.changes(own))
                continue
            # Until its last sign is there, a special string is ordinary text.
            open_ended = np.frombuffer(self.changes(own + special[:-1]), np.int16)
            packed += [open_ended.tobytes(), np.int16(1 - open_ended[len(own) :].sum()).tobytes()]
        return np.cumsum(np.frombuffer(b"".join(packed), np.int16), dtype=np.int32)


@lru_cache(maxsize=2)
def counter_of(tokenizer: str) -> PrefixCounter:
    """One counter for all tasks of a worker, so that it goes on remembering words."""
    return PrefixCounter(tokenizer)


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id_col``, ``n_bytes``, ``prefix_counts``) for each row of ``docs``.

    ``tokenizer`` is the content of a tokenizer file. ``prefix_counts[n]`` is
    the exact number of tokens of the first ``n`` code points of the text as
    the tokenizer normalises it; the last entry is the whole text's. A null or
    empty text has the one entry 0. Repeated rows and null ids are kept as they
    are; other columns are not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(content.value)
        for batch in batches:
            for part in slices(batch):
                counts = [counter.counts(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                values = pa.array(np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "n_bytes", "prefix_counts"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return map_batches(rows, counted, f"id {id_type}, n_bytes long, prefix_counts array<int>").withColumnRenamed("id", id_col)


def token_count(prefix_counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_counts, -1).cast("long")


def longest_prefix_within(prefix_counts: Column, budget: int) -> Column:
    """Code points of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_counts, lambda count, n: F.when(count <= budget, n).otherwise(0))
    return F.array_max(fits)
