"""Finding and masking personal data.

Regular expressions propose spans; checks of length, range and check digits
(Luhn for cards, remainder 97 for bank accounts) confirm them; words nearby
raise or lower the score of a span, and masking leaves spans of a low score alone. Long
random strings count as secrets only where such a word stands right before them. All
patterns run in time linear in the text: none can start over inside a run that it has just
failed on, except for bank accounts, whose runs are short.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.documents import read_documents, slices, texts_of

Span = tuple[int, int, str, float]
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
SECRET = re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
                    r"([A-Za-z0-9+/_.=-]{16,}+)")

# Length of a bank account number by its country, spaces left out.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

# First digits of the card numbers that banks issue.
ISSUED = re.compile(r"3[04-9]|4|5|6|22[2-9]|2[3-6]|27[01]|2720")

# Words that make a kind likelier when they stand within CONTEXT characters before the span.
CONTEXT = 40
WORDS = {
    "email": re.compile(r"(?i)mail|contact|write|address"),
    "ip": re.compile(r"(?i)\bip\b|host|server|address|login"),
    "card": re.compile(r"(?i)card|visa|credit|payment|account"),
    "phone": re.compile(r"(?i)phone|call|tel|mobile|fax|contact"),
    "iban": re.compile(r"(?i)iban|bank|account|transfer"),
    "secret": re.compile(r"(?i)token|secret|password|key"),
}
# Words there that speak for another meaning of the same digits.
OTHERS = {
    "ip": re.compile(r"(?i)version|release|build|section|chapter"),
    "card": re.compile(r"(?i)\b(?:isbn|ean|order|serial|tracking|article|part)\b"),
}
# Score of a confirmed span without any such word: check digits say more than a pattern.
CONFIRMED = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "secret": 0.6}
LIKELIER, UNLIKELIER = 0.1, 0.4


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Check digits of an international bank account number without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from their at signs outwards."""
    free = 0  # where the previous address ended
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


@cache
def _account(length: int) -> re.Pattern:
    return re.compile(rf"(?:\x20?[A-Z0-9]){{{length}}}(?![A-Za-z0-9])")


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank account numbers.

    Capitals and digits after an account look like more of it, so the length that its
    country fixes tells where it ends.
    """
    free = 0
    for start in IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(start[0][:2])
        if length and start.start() >= free:
            account = _account(length).match(text, start.start())
            if account and mod_97(account[0].replace(" ", "")):
                free = account.end()
                yield account.span()


def _ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in text.split("."))


def _card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


CONFIRM: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (IP, _ip), "card": (DIGIT_RUN, _card), "phone": (PHONE, _phone)}


def score(text: str, start: int, end: int, kind: str) -> float:
    """How surely a confirmed span is of its kind, by the words before it and, for cards, by its first digits."""
    near = max(0, start - CONTEXT), start
    other = kind in OTHERS and OTHERS[kind].search(text, *near) or kind == "card" and not ISSUED.match(text, start, end)
    return round(CONFIRMED[kind] + LIKELIER * bool(WORDS[kind].search(text, *near)) - UNLIKELIER * bool(other), 1)


def find(text: str) -> list[Span]:
    """(start, end, kind, score) by start, then in the order of ``KINDS``; positions count characters."""
    found = [(a, b, "email") for a, b in emails(text)] + [(a, b, "iban") for a, b in accounts(text)]
    for kind, (pattern, confirm) in CONFIRM.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text) if confirm(m[0])]
    if "=" in text or ":" in text:
        found += [(*m.span(1), "secret") for m in SECRET.finditer(text)
                  if any(c.isdigit() for c in m[1]) and any(c.isalpha() for c in m[1])]
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [(a, b, kind, score(text, a, b, kind)) for a, b, kind in found]


def masked(text: str, least_score: float = 0.5) -> str:
    """``text`` with the kind of each span in its place; spans that overlap become one."""
    parts, end = [], 0
    for a, b, kind, sure in find(text):
        if sure < least_score:
            continue
        if a >= end:
            parts += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(parts) + text[end:] if parts else text


SPANS = "doc_id long, spans array<struct<start: int, end: int, kind: string, score: double>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` per document; NULL and empty texts have an empty list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                   ("score", pa.float64())]))
        names = ("start", "end", "kind", "score")
        for batch in slices(batches, "text"):
            spans = [[dict(zip(names, s, strict=True)) for s in find(t)] for t in texts_of(batch)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SPANS)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars``, where there is one, counted anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            old = batch.column("text").to_pylist()
            new = [None if t is None else masked(t) for t in old]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, batch.column("text").type))
            if "n_chars" in batch.schema.names:
                at = batch.schema.get_field_index("n_chars")
                changed = np.array([a != b for a, b in zip(old, new, strict=True)])
                counts = [len(b) if c else n for b, c, n in zip(new, changed, batch.column(at).to_pylist(), strict=True)]
                batch = batch.set_column(at, "n_chars", pa.array(counts, batch.column(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per kind, a digest of the spans of the four basic kinds, and all spans."""
    found = personal_data(read_documents(spark, source_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(line(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        line("spans").alias("spans"))
