"""Candidate span generation for PII detection.

Strict rules match the *base* kinds, which are always reported. Looser patterns propose candidates of the other
kinds for the trained classifier to accept or reject. Every search runs in linear time in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from quotemill.llm.pii_gazetteer import GIVEN_NAMES, STREET_WORDS, TITLES

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = (
    "name",
    "address",
    "birthdate",
    "ssn",
    "iban",
    "account",
    "telephone",
    "mailbox",
)
KINDS = BASE_KINDS + LEARNED_KINDS

_EMAIL_USER = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile(r"[0-9]")
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_CAPITALISED_RUN = re.compile(rf"{_CAPITALISED}(?: {_CAPITALISED})++")
_SPELLED_AT = ("[at]", "(at)")
_SPELLED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,8}"
)
_NUMBERED_KINDS = {
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} (?:{'|'.join(sorted(map(str.title, STREET_WORDS)))})",
    "birthdate": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    "account": r"[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{3,5}",
    "telephone": r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
}
_NUMBERED = re.compile(
    r"(?<![\w-])(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBERED_KINDS.items())
    + r")(?![\w-])"
)


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_candidate_spans(text: str) -> list[Span]:
    """Return all base spans plus proposals that overlap no previously accepted span, sorted by kind and start."""
    spans = list(find_base_spans(text))
    proposals = list(_propose_spans(text))
    if proposals:
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for span in proposals:
            if covered.find(1, span.start, span.end) < 0:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each base kind. Matches that fail validation are not retried."""
    if "@" in text:
        yield from _find_emails(text)
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find each host, then match the user name backwards. A forward search is quadratic on long runs of letters."""
    search_start = 0
    for host in _EMAIL_HOST.finditer(text):
        if user := _EMAIL_USER.match(text[search_start : host.start()][::-1]):
            yield Span("email", host.start() - user.end(), host.end())
        search_start = host.end() if user else host.start()


def _propose_spans(text: str) -> Iterator[Span]:
    if any(marker in text for marker in _SPELLED_AT):
        yield from (
            Span("mailbox", *match.span()) for match in _SPELLED_EMAIL.finditer(text)
        )
    if _DIGIT.search(text):
        yield from (
            Span(match.lastgroup, *match.span()) for match in _NUMBERED.finditer(text)
        )
    for run in _CAPITALISED_RUN.finditer(text):
        words = run[0].lower().split(" ")
        name_starts = (
            i
            for i, word in enumerate(words)
            if word in GIVEN_NAMES or (i and words[i - 1] in TITLES)
        )
        name_words = words[next(name_starts, 0) :]
        if 2 <= len(name_words) <= 3:
            yield Span("name", run.end() - len(" ".join(name_words)), run.end())
