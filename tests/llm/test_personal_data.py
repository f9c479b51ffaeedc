"""Personal data on texts made up here: no number, address or account belongs to anyone."""

import random
import re
import time

import pytest

from rentsignal.llm import personal_data as P

DIRECT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def sums_to_ten(number: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def direct(text: str) -> list[tuple[str, int, int]]:
    """The certain kinds, read by their plain patterns."""
    checks = {"email": lambda m, d: True, "ip": lambda m, d: all(int(p) <= 255 for p in m.split(".")),
              "card": lambda m, d: 12 <= len(d) <= 19 and sums_to_ten(d), "phone": lambda m, d: 9 <= len(d) <= 15}
    return [(kind, *m.span()) for kind, pattern in DIRECT.items() for m in re.finditer(pattern, text)
            if checks[kind](m[0], re.sub("[^0-9]", "", m[0]))]


def test_certain_kinds_equal_their_plain_patterns():
    rng = random.Random(3)
    parts = ["a@b.c", "._x@d-e.f", "@", ".", "-", " ", "+1", "(323) 555", "4111 1111 1111 1111", "4111111111111112", "0", "1.2.3.4", "256",
             "5", "00012", "é", "x", "+44 20 7946 0958"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        found = [s[:3] for s in P.find_spans(text) if s[0] in P.CERTAIN]
        assert sorted(found) == sorted(direct(text)), text


@pytest.mark.parametrize("text, kinds", [
    ("transfer to GB82 WEST 1234 5698 7654 32 today", ["iban"]),
    ("GB83 WEST 1234 5698 7654 32", []),
    ("call (212) 555-0123 now", ["local_phone"]),
    ("item (212) 555-0123 of the list", []),
    ("SSN 123-45-6789", ["ssn"]),
    ("part 123-45-6789", []),
])
def test_doubtful_kinds_need_check_and_context(text, kinds):
    assert [s[0] for s in P.find_spans(text)] == kinds


def test_long_runs_take_one_pass():
    for run in ("7" * 300_000, "a" * 300_000, "1." * 150_000, "a@" * 150_000, "1 " * 150_000, "+1 " * 100_000, "A1" * 150_000):
        start = time.monotonic()
        P.find_spans(run)
        assert time.monotonic() - start < 5, run[:4]


def test_rows_keep_their_ids(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "mail a@b.example, a@b.example", None), (3, "mail a@b.example, a@b.example", None), (None, "é 1.2.3.4", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(P.find_personal_data(docs).collect(), key=lambda r: (r["id"] or 0, r["masked"]))
    assert [(r["id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"]], r["masked"]) for r in found] == [
        (None, [("ip", 2, 9)], "é [ip]"), (1, [], ""), (2, [], ""),
        *[(3, [("email", 5, 16), ("email", 18, 29)], "mail [email], [email]")] * 2]
    assert P.find_personal_data(docs.limit(0)).count() == 0
