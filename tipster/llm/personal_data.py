"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds and their rules:

- ``email``, ``ip`` (four parts of at most 255), ``card`` (16 to 19 digits that pass Luhn)
  and ``phone`` (international, 8 to 15 digits) always count;
- ``iban`` counts if it passes mod 97;
- ``ssn`` (three, two and four digits) has no checksum, and counts only with a word nearby
  that speaks of such a number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: no match can begin inside one.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

NEAR = 50  # characters on either side that count as context
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|\btel\b|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "ssn": re.compile(r"\bssn\b|social security", re.I),
}
SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_ADDS, NEEDED = 0.2, 0.5
BASE = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(text: str) -> bool:
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each found from its @: what may stand before it is one run of characters."""
    end = 0
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            yield start, (end := domain.end())


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *s) for s in _emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 16 <= len(_digits(m[0])) <= 19 and passes_luhn(m[0]):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if passes_mod_97(m[0]):
            yield "iban", *m.span()
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def find_spans(text: str | None) -> list[Span]:
    """The spans of a text by kind, then start (code points, end exclusive); null has none."""
    found = []
    for kind, start, end in _proposed(text or ""):
        around = f"{text[max(0, start - NEAR): start]} {text[end: end + NEAR]}"
        score = SCORE[kind] + CONTEXT_ADDS * bool(CONTEXT[kind].search(around))
        if score >= NEEDED or kind in BASE:
            found.append(Span(kind, start, end, round(score, 2)))
    return found


def redact_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans as one."""
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at: span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join(parts) + text[at:] if parts else text


def spans(text: Column) -> Column:
    """The spans of each text, as an array of (kind, start, end, score)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def column(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)
    return F.arrow_udf(column, "array<struct<kind: string, start: long, end: long, score: double>>")(text)


def redacted(text: Column) -> Column:
    """Each text without its personal data; null stays null."""
    return F.arrow_udf(lambda texts: pa.array([redact_text(t.as_py()) for t in texts], pa.string()), "string")(text)
