"""Personal data against the plain patterns, on invented names, numbers and addresses."""

from __future__ import annotations

import random
import re
import time

from sensorflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if confirmed(k, m[0])]


def made_up_texts() -> list[str | None]:
    """Invented personal data and random mixtures of the characters that it is made of."""
    rng = random.Random(4)
    known = ["jo.doe@mail.example.com", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "010.1.1.1", "1.2.3.256", "1.2.3.4.5.6.7.8", "+49 (30) 1234-567", "+1 2", "a@b@c.d.e", "a@b.c_d@e.f", "💳 4111111111111111 "]
    texts = [None, "", " ", *known, *known, "x" * 200_000 + "@", "1 " * 50_000, "+1" + " " * 50_000]
    for _ in range(3000):
        texts.append("".join(rng.choices(["1", "4", "0", "25", ".", "-", " ", "@", "a", "é", "+", "(", "_", rng.choice(known)], [9, 5, 9, 5, 9, 5, 5, 2, 5, 1, 2, 1, 1, 2], k=rng.randint(1, 40))))
    return texts


def test_certain_kinds_equal_the_plain_patterns(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, id string, spans string")
    got = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in PLAIN] for r in personal_data.personal_data(rows).collect()}
    # The plain patterns need quadratic time for the long texts, which hold nothing.
    assert got == {i: [] if t and len(t) > 10_000 else plain_spans(t) for i, t in enumerate(texts)}
    assert {k for spans in got.values() for k, *_ in spans} == set(PLAIN)


def test_words_nearby_decide_on_uncertain_kinds():
    kinds = lambda text: [s["kind"] for s in personal_data.find_spans(text)]
    assert kinds("Pay to DE89 3704 0044 0532 0130 00 BIC COBADEFF") == ["iban"]
    assert kinds("Pay to DE88 3704 0044 0532 0130 00") == []
    assert kinds("my social security number is 123-45-6789") == ["ssn"]
    assert kinds("part 123-45-6789") == kinds("123-45-6789") == kinds("ssn 000-45-6789") == []
    assert kinds("credit card 378282246310005") == ["short_card"] and kinds("378282246310005") == []
    near, far = (personal_data.find_spans(t)[0]["score"] for t in ("call +49 30 1234567", "version +49 30 1234567"))
    assert near > far


def test_long_texts_take_linear_time():
    start = time.perf_counter()
    for text in ("a" * 1_000_000, "a." * 500_000 + "@", "7" * 1_000_000, "1.2." * 250_000, "+1 " * 300_000, "A1" * 500_000):
        personal_data.find_spans(text)
    assert time.perf_counter() - start < 30
