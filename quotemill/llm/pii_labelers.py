"""Noisy labeling functions (labelers) for candidate PII spans, and feature extraction for the span classifier.

Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from quotemill.llm import pii_gazetteer as lists
from quotemill.llm.pii_candidates import BASE_KINDS, Span, extract_digits, passes_luhn

# The lowest feature indices are reserved for labeler votes, then the "no votes" and "votes masked in training" flags.
NUM_FEATURE_BUCKETS = 1 << 14
_NO_VOTE, VOTES_HIDDEN = 62, 63

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 60, 4
_WORD = re.compile(r"[^\W\d_]+")

# The format that a genuine value of each kind is expected to match.
_STANDARD_FORMATS = {
    "address": re.compile(r"[1-9][0-9]{0,4}(?: \w+){2,3}"),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "telephone": re.compile(
        r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}|\(?0[1-9].{8,}"
    ),
    "mailbox": re.compile(r".+\W[a-z]{2,6}"),
}


@dataclass(frozen=True)
class Mention:
    """A candidate span with its lowercased words and surrounding context words."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        kind, start, end = span
        before = _WORD.findall(
            text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
        )[-_CONTEXT_WORDS:]
        after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())[
            :_CONTEXT_WORDS
        ]
        return cls(
            kind, text[start:end], _WORD.findall(text[start:end].lower()), before, after
        )


def usual_form(mention: Mention) -> int:
    if mention.kind in _STANDARD_FORMATS:
        return _to_vote(_STANDARD_FORMATS[mention.kind].fullmatch(mention.value))
    return int(mention.kind in BASE_KINDS)


def check_digits(mention: Mention) -> int:
    if mention.kind in ("card", "account"):
        return _to_vote(passes_luhn(extract_digits(mention.value)))
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _to_vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return 0


def placeholder(mention: Mention) -> int:
    if mention.kind == "name":
        return -(len(set(mention.words)) < len(mention.words))
    digits = extract_digits(mention.value)
    return -(
        len(digits) >= 8 and (len(set(digits)) == 1 or digits in "01234567890123456789")
    )


def listed_as_personal(mention: Mention) -> int:
    match mention.kind:
        case "name":
            return int(mention.words[0] in lists.GIVEN_NAMES)
        case "email" | "mailbox":
            return int(not lists.MAIL_PROVIDERS.isdisjoint(mention.words))
        case "card" | "account":
            return _to_vote(mention.value.startswith(lists.CARD_PREFIXES))
        case "iban":
            return int(mention.value[:2].lower() in lists.IBAN_COUNTRIES)
    return 0


def listed_as_impersonal(mention: Mention) -> int:
    match mention.kind:
        case "name":
            return -(not lists.INSTITUTION_WORDS.isdisjoint(mention.words))
        case "email" | "mailbox":
            return -(not lists.ROLE_MAILBOXES.isdisjoint(mention.words[:1]))
        case "ip":
            return -mention.value.startswith(lists.LOCAL_NETWORKS)
    return 0


def personal_context(mention: Mention) -> int:
    """Vote PII if a cue word precedes the span. Dates are only PII in context, so a date with no cue gets -1."""
    has_cue = not lists.PERSONAL_CUES[mention.kind].isdisjoint(mention.before)
    return _to_vote(has_cue) if mention.kind == "birthdate" else int(has_cue)


def impersonal_context(mention: Mention) -> int:
    return -(not lists.IMPERSONAL_CUES.isdisjoint(mention.before[-2:]))


REGEX_LABELERS = (usual_form, check_digits, placeholder)
GAZETTEER_LABELERS = (listed_as_personal, listed_as_impersonal)
CONTEXT_LABELERS = (personal_context, impersonal_context)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS


def extract_features(mention: Mention, votes: Sequence[int]) -> list[int]:
    """Return sorted feature indices: the votes, then hashed words and shapes to generalise beyond the gazetteers."""
    shape = _WORD.sub("a", re.sub(r"[0-9]", "9", mention.value))
    feature_names = [
        "bias",
        f"shape {shape}",
        *(f"word {word}" for word in mention.words),
        *(f"before {word}" for word in mention.before[-2:]),
        *(f"after {word}" for word in mention.after[:1]),
    ]
    hashes = (zlib.crc32(f"{mention.kind} {name}".encode()) for name in feature_names)
    vote_features = [
        2 * labeler_idx + (vote > 0) for labeler_idx, vote in enumerate(votes) if vote
    ] or [_NO_VOTE]
    return vote_features + sorted(
        {
            VOTES_HIDDEN + 1 + value % (NUM_FEATURE_BUCKETS - VOTES_HIDDEN - 1)
            for value in hashes
        }
    )


def _to_vote(condition: object) -> int:
    return 1 if condition else -1
