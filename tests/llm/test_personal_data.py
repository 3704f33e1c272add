"""Personal data against plain regular expressions, and identifiers known only
by their context.  All addresses and numbers are made up for the test."""

import random
import re
import time

import pyarrow as pa

from tagstream.llm.personal_data import KINDS, _patterns, find_personal_data, spans_by_form
from tagstream.llm.words import Words

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [(EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
              (CARD, lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
              (PHONE, lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted(((*m.span(), k) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m)),
                  key=lambda s: (s[0], s[2]))


def test_usual_forms():
    texts = ["", "a@b.c d@e f@g.h.i@j.k x@@y.z .@a.b", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
             "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111114111111111111111",
             "+49 (30) 123-4567. +1 +12345678901234567 ++1 234 567 8901-", "é𝔘 +1 234 567 8901"]
    rng = random.Random(6)
    texts += ["".join(rng.choice("0123456789+ -.()@aé") for _ in range(rng.randint(5, 120))) for _ in range(4000)]
    texts += ["".join(rng.choice("ab1.@-_ ") for _ in range(60)) for _ in range(2000)]
    for text in texts:
        assert spans_by_form(text)[0] == _plain(text), text


def test_context_discovers_unusual_forms(spark):
    rows = [(i, f"Text {i} é. Please call me at +1 555 010 {2000 + i} or so", "x") for i in range(40)]
    rows += [(100, "Write or call me at 555-010-7788 today", "x"), (101, "it weighs 555-010-7788 tons", "x"),
             (102, None, "x"), (103, "", None), (104, "call me at noon@home", "x"), (None, "mail a@b.example", "x"),
             (None, "mail a@b.example", "x"), (105, "word " * 100_000 + "a@b.example", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    got = find_personal_data(spark, docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.by_form] == _plain(r.document.text or "")
    added = {r.document.doc_id: [(r.document.text[s.start:s.end], KINDS[s.kind]) for s in r.by_context] for r in got}
    assert {i: s for i, s in added.items() if s} == {100: [("555-010-7788", "phone")]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(spark, docs).collect() == []


def test_long_lists_of_identifiers_take_time_in_proportion():
    # Made-up numbers; the first list has the usual form, the second does not.
    for line in ("é +49 30 {:07d}, ", "ü {:09d}, "):
        text = "".join(line.format(i) for i in range(60_000))
        words = Words(pa.array([text]))
        begun = time.monotonic()
        found, other = spans_by_form(text)
        patterns = _patterns(words, 0, text, [s[0] for s in found + other])
        assert time.monotonic() - begun < 30
        assert len(found + other) == len(patterns) == 60_000
        assert len(set(patterns[2:])) > 50_000


def test_looks_like_one_only_where_no_identifier_is():
    rng = random.Random(2)
    parts = ["a@b.de", "1.2.3.4", "999.1.1.1", "+49 30 1234567", "12345678", "x@y", " ", "-", "4111 1111 1111 1111"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(8))
        found, other = spans_by_form(text)
        assert not any(a < d and c < b for a, b, _ in found for c, d, _ in other)
