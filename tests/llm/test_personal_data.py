"""Personal data against its patterns; all names and numbers are made up for these tests."""

import random
import re

import numpy as np

from cartcast.llm import personal_data
from cartcast.llm.personal_data import base_spans, find_personal_data

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_pattern(text):
    keep = (lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
            lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)), lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if keep[k](m[0])]


def test_exact_patterns_on_random_texts():
    rng = random.Random(4)
    found = 0
    for _ in range(20000):
        text = "".join(rng.choices("a_.@-+ 0123456789()é🙂", weights=[4, 1, 5, 3, 2, 2, 2, *[2] * 10, 1, 1, 1, 1], k=rng.randint(5, 60)))
        assert base_spans(text) == by_pattern(text), text
        found += len(base_spans(text))
    assert found > 1000
    assert by_pattern(card := "🙂 4111 1111-11111111, 10.0.0.256 or 010.0.0.1") == base_spans(card) and len(base_spans(card)) == 2


def test_long_runs_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "Ab " * 100_000, "@" * 300_000, "(" * 300_000):
        spans = base_spans(text)
        list(personal_data.candidates(text, spans))


def test_labelers_that_agree_are_trusted():
    patterns = np.array([[1, 1, 1], [-1, -1, -1], [1, 1, -1], [-1, -1, 1], [1, 0, 0], [0, 0, 1]])
    right, personal = personal_data.reliabilities(patterns, np.array([400.0, 400, 300, 300, 50, 50]))
    assert min(right[:2]) > 0.9 > 0.7 > right[2] and personal[0] > 0.9 > personal[5] and personal[1] < 0.1


def test_candidates_are_judged_by_form_lists_and_context(spark):
    personal = ["Please call 020 555 0143 today.", "Contact Maria Keller about it.", "She lives at 12 Baker Street now.", "Dear John Smith, thank you."]
    other = ["See page 12 of order 4711 0815 22.", "On Monday April came.", "The total 1234567 is right.", "Released 2018-04-09 as New Edition."]
    rows = [(i, t, "x") for i, t in enumerate(personal + other)] * 2 + [(90, None, "x"), (91, "", "x"), (92, "mail a.b@example.com", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(frame).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows}
    said = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in found}
    assert said == {0: [("number", "020 555 0143")], 1: [("name", "Maria Keller")], 2: [("street", "12 Baker Street")], 3: [("name", "John Smith")],
                    4: [], 5: [], 6: [], 7: [], 90: [], 91: [], 92: [("email", "a.b@example.com")]}
    assert find_personal_data(frame.where("false")).count() == 0
