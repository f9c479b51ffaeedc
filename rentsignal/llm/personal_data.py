"""Personal data in texts: patterns propose spans, checks confirm them, words nearby settle doubtful ones.

E-mail addresses, IP addresses, payment cards and international phone numbers count once their check
passes. Account numbers, national phone numbers and social security numbers look like much else, so they
also need a score of 0.5, to which words such as ``call`` or ``account`` near the span add.

Every pattern is read in one pass over the text, however long its runs of digits or letters are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "local_phone", "ssn")
NEAR = 40
CONTEXT_SCORE = 0.4

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?+[0-9]){11,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[2-9][0-9]{2}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Scores before the words nearby are weighed, and the words that speak for each kind.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.6, "local_phone": 0.3, "ssn": 0.3}
CONTEXT = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in {
    "email": "e-?mail|mail|contact|write|reply",
    "ip": "ip|address|host|server|login|client",
    "card": "card|credit|debit|visa|mastercard|payment|pay",
    "phone": "phone|tel|call|mobile|cell|fax|text|whatsapp|contact",
    "iban": "iban|account|bank|transfer",
    "local_phone": "phone|tel|call|mobile|cell|fax|text|whatsapp|contact",
    "ssn": "ssn|social security|taxpayer",
}.items()}


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Every second digit from the right is doubled, with 9 taken off above 9; the sum must end in 0."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Country and check digits go to the end, letters count from 10; the number must leave 1 over 97."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each @ with a domain, and all that may stand before it."""
    end = 0
    for match in DOMAIN.finditer(text):
        before = text[end:match.start()]
        start = end + len(before.rstrip(LOCAL_PART))
        if start < match.start():
            end = match.end()
            yield start, end


def matching(pattern: re.Pattern, check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if check(m[0]))


FINDERS = {
    "email": emails,
    "ip": matching(IP, is_ip),
    "card": matching(CARD, lambda found: len(digits(found)) <= 19 and passes_luhn(digits(found))),
    "phone": matching(PHONE, lambda found: 9 <= len(digits(found)) <= 15),
    "iban": matching(IBAN, passes_mod_97),
    "local_phone": matching(LOCAL_PHONE, lambda found: True),
    "ssn": matching(SSN, lambda found: True),
}


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in ``text``, by start and then in the order of ``KINDS``."""
    found, taken = [], []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            near = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
            score = min(1.0, SCORES[kind] + (CONTEXT_SCORE if CONTEXT[kind].search(near) else 0.0))
            if kind in CERTAIN:
                taken.append((start, end))
            elif score < 0.5 or any(start < e and s < end for s, e in taken):
                continue
            found.append((kind, start, end, score))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the first one's kind in brackets."""
    out, end = [], 0
    for kind, start, stop, _ in spans:
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _found(batches):
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(1)]
        spans = [find_spans(t) for t in texts]
        rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in row] for row in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPAN), pa.array(map(masked, texts, spans), pa.string())],
                                         names=["id", "spans", "masked"])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans, masked) for every row: the personal data found, and the text with it masked.

    ``spans`` holds structs of kind, start, end (characters, end exclusive) and score. A null text counts as empty;
    rows without findings have an empty list.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _found, f"id {kind}, spans array<struct<kind string, start int, end int, score double>>, masked string")
