"""Personal data in texts: anchors find candidates, local parsers settle their bounds.

One pass of a multi-pattern automaton finds signs that personal data cannot do
without: ``@``, ``+``, a dot or a digit after a digit, address schemes and
words that announce an identifier. From each anchor a small parser walks left
and right to the bounds of the value and checks it. Text without anchors is
never looked at again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tasks import map_batches
from peerscope.llm.words import slices

#: Kinds with a fixed definition, in the order in which their spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Further kinds: account numbers, access keys, passwords and logins inside addresses.
ADDED_KINDS = ("account", "key", "password", "login")

Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ACCESS_KEY = re.compile(r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])")
PASSWORD = re.compile(r"\s{0,3}[=:]\s{0,3}([^\s\"',;]{6,128})")
LOGIN = re.compile(r"[^\s/@:]{1,64}:[^\s/@]{1,128}(?=@)")
DIGITS = frozenset("0123456789")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def account_check(value: str) -> bool:
    """Whether the check digits of an international account number fit."""
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def email(text: str, at: int, free: int) -> tuple[Span | None, int]:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return ((start, domain.end()), domain.end()) if domain else (None, free)


def ip(text: str, at: int, free: int) -> tuple[Span | None, int]:
    start = at
    while start > free and text[start - 1] in DIGITS:
        start -= 1
    found = ADDRESS.match(text, start) if start < at else None
    if not found:
        return None, free
    fits = all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.group().split("."))
    return found.span() if fits else None, found.end()


def card(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = CARD.match(text, at)
    if not found:
        return None, free
    digits = found.group().replace(" ", "").replace("-", "")
    return found.span() if 16 <= len(digits) <= 19 and luhn(digits) else None, found.end()


def phone(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = PHONE.match(text, at)
    if not found:
        return None, free
    return found.span() if 8 <= sum(c in DIGITS for c in found.group()) <= 15 else None, found.end()


def account(text: str, at: int, free: int) -> tuple[Span | None, int]:
    start = at - 2  # the anchor is the first digit after the country's letters
    if start < free or start and text[start - 1].isalnum():
        return None, free
    found = ACCOUNT.match(text, start)
    return (found.span(), found.end()) if found and account_check(found.group()) else (None, free)


def key(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = ACCESS_KEY.match(text, at) if not at or not text[at - 1].isalnum() else None
    return (found.span(), found.end()) if found else (None, free)


def password(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = PASSWORD.match(text, at)
    return (found.span(1), found.end()) if found else (None, free)


def login(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = LOGIN.match(text, at)
    return (found.span(), found.end()) if found else (None, free)


#: Anchor, kind, whether the parser starts behind the anchor instead of at it.
ANCHORS = (
    [("@", "email", False), ("+", "phone", False), ("AKIA", "key", False), ("ASIA", "key", False), ("://", "login", True)]
    + [(word, "password", True) for word in ("password", "Password", "PASSWORD", "passwd", "pwd")]
)
PARSERS: dict[str, Callable[[str, int, int], tuple[Span | None, int]]] = {
    f.__name__: f for f in (email, ip, card, phone, account, key, password, login)
}


def anchor_automaton() -> ahocorasick.Automaton:
    """Finds every anchor in one pass; digits lead to cards, addresses and accounts."""
    automaton = ahocorasick.Automaton()
    for word, kind, behind in ANCHORS:
        automaton.add_word(word, (kind, 1 if behind else 1 - len(word)))
    for digit in sorted(DIGITS):
        automaton.add_word(digit, ("number", 0))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> dict[str, list[Span]]:
    """Spans of every kind, leftmost first and without overlap within a kind."""
    spans: dict[str, list[Span]] = {kind: [] for kind in PARSERS}
    free = dict.fromkeys(PARSERS, 0)  # where the next value of a kind may start

    def look(kind: str, at: int) -> None:
        if at >= free[kind]:
            span, free[kind] = PARSERS[kind](text, at, free[kind])
            if span:
                spans[kind].append(span)

    number_end = 0
    for end, (kind, shift) in automaton.iter(text):
        if kind != "number":
            look(kind, end + shift)
        elif end >= number_end:  # the first digit of a run
            number_end = end + 1
            while text[number_end : number_end + 1] in DIGITS:
                number_end += 1
            look("card", end)
            if text[number_end : number_end + 1] == ".":
                look("ip", number_end)
            if end > 1 and number_end - end >= 2 and "A" <= text[end - 1] <= "Z":
                look("account", end)
    return spans


def listed(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, by kind in the given order, then by start."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each row's whole text.

    Returns ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (digest of the list of those spans) and ``spans``, the list
    of all spans as ``kind:start:end`` in code points, end exclusive, which
    also has account numbers, access keys, passwords and logins. A null or
    empty text has no spans. Repeated rows and null ids are kept as they are;
    other columns are not read.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchor_automaton()
        for batch in batches:
            for part in slices(batch):
                spans = [find_spans(text or "", automaton) for text in part.column(1).to_pylist()]
                counts = [pa.array([len(s[kind]) for s in spans], pa.int64()) for kind in BASE_KINDS]
                digests = [hashlib.sha256(listed(s, BASE_KINDS).encode()).hexdigest() for s in spans]
                lists = [listed(s, BASE_KINDS + ADDED_KINDS) for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                    names=["id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return map_batches(rows, found, f"id {id_type}, {counts}, base_sha256 string, spans string").withColumnRenamed("id", id_col)
