"""Personal data in small texts; all addresses and numbers are made up for the tests."""

import re
import time
from hashlib import sha256

import numpy as np
import pytest

from bankmart.llm.personal_data import KINDS, is_card, is_ip, is_phone, luhn, pattern_spans, personal_data
from bankmart.llm.queries import personal_data_spans

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
}


def plain_spans(text):
    return [(KINDS.index(k), *m.span()) for k, (p, valid) in PLAIN.items() for m in re.finditer(p, text) if valid(m[0])]


def card(seed):
    """A made-up number with a right checksum."""
    digits = "".join(map(str, np.random.default_rng(seed).integers(0, 10, 15)))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def test_patterns_match_plain_search():
    draw = np.random.default_rng(4)
    parts = [*"aé.@-+%_ ()\n", "1", "22", "255", "256", "@b.c", "1.2.3.4", "+1 (017) 555-7713", card(1), " ", "٣"]
    for _ in range(3000):
        text = "".join(draw.choice(parts, draw.integers(1, 25)))
        assert pattern_spans(text) == plain_spans(text), text


def test_patterns_take_linear_time():
    begin = time.process_time()
    for part in ("x", "1", "1 ", "@", "a@", "+1 ", "1.", "+1("):
        pattern_spans(part * 200_000)
    assert time.process_time() - begin < 15


def test_runs_of_numbers_are_told_apart(spark):
    """The patterns miss numbers that stand side by side; the field finds both and leaves other numbers alone."""
    phones = [f"+1 ({100 + i}) 555-{7000 + 13 * i}" for i in range(60)]
    cards = [card(i) for i in range(60)]
    texts = [f"Call {phones[i]} or pay with {cards[i]} today." for i in range(50)]
    texts += [f"Write to user{i}@mail.example.com from 10.0.{i}.7, version {i}.0 of 2024-01-{10 + i}." for i in range(20)]
    texts += [f"Item {i * 7919} of {i}.5 kg" for i in range(20)]
    tests = [
        (f"Both {phones[55]} {cards[55]} here", [("phone", phones[55]), ("card", cards[55])]),
        (f"Now {cards[56]} {cards[57]}", [("card", cards[56]), ("card", cards[57])]),
        ("At home (123) 555-1234 only", [("phone", "(123) 555-1234")]),
        ("Nothing: 3.0 of 2024-01-15, no. 12345678", []),
        (None, []),
        ("", []),
        (f"é🙂 user@mail.example.com {'9 ' * 2000}", [("email", "user@mail.example.com")]),
    ]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *[t for t, _ in tests]])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, spans string").repartition(4)
    got = personal_data(docs).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        text = rows[row["doc_id"]][1] or ""
        by_pattern = [(KINDS.index(s["kind"]), s["begin"], s["end"]) for s in row["spans"] if s["pattern"]]
        assert by_pattern == plain_spans(text)
        if row["doc_id"] >= len(texts):
            expected = tests[row["doc_id"] - len(texts)][1]
            assert sorted((s["kind"], text[s["begin"] : s["end"]]) for s in row["spans"]) == sorted(expected)
    assert personal_data(docs.limit(0)).count() == 0
    assert [r["spans"] for r in personal_data(docs.where("text = ''")).collect()] == [[]]


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_digests_match_plain_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = personal_data_spans(spark, tables).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    for row in got:
        expected = plain_spans(texts[row["doc_id"]])
        written = [f"{KINDS[k]}:{a}:{b}" for k, a, b in expected]
        assert row["base_sha256"] == sha256(",".join(written).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for k, *_ in expected) for i in range(4)]
        assert set(written) <= set(row["spans"].split(","))
