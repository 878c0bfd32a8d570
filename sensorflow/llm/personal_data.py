"""Finding personal data: patterns propose spans, checksums confirm them, words nearby adjust the score.

Every kind has a score of its own. Words around a span that speak of such data raise it, words
that speak of other numbers lower it, and spans below the threshold are left out. E-mail and IP
addresses, payment cards and telephone numbers are certain by form and checksum and always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds that always stay, in the order in which spans are listed; the others follow.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "short_card", "ssn")
_SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "short_card": 0.3, "ssn": 0.3}
#: Code points before and after a span in which words count.
NEARBY = 40
_STEP = 0.3
_FOR = {
    "email": "mail email e-mail correo courriel contact",
    "ip": "ip address host server client",
    "card": "card credit debit visa mastercard payment tarjeta carte karte",
    "phone": "phone tel telephone mobile cell call fax teléfono téléphone telefon",
    "iban": "iban account bank bic swift cuenta compte konto",
    "short_card": "card credit debit amex express diners payment tarjeta carte karte",
    "ssn": "ssn social security taxpayer",
}
_FOR = {kind: frozenset(words.split()) for kind, words in _FOR.items()}
_AGAINST = frozenset("version isbn order serial part invoice tracking example".split())
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never begins inside a run of digits, so the rest of a run needs no second try.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_ALSO_DIGITS = str.maketrans("", "", " -().+")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number has the remainder 1 by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back to the start of the name, which keeps long runs of letters linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all spans whose form and checksum are right, by kind and start."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    short = []
    for m in _CARD.finditer(text):
        digits = m[0].translate(_ALSO_DIGITS) if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            if len(digits) >= 16:
                yield "card", *m.span()
            else:
                short.append(m.span())
    for m in _PHONE.finditer(text):
        if 8 <= len(m[0].translate(_ALSO_DIGITS)) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        groups = m[0].split(" ")  # words in capitals may follow the number
        while len("".join(groups)) >= 15:
            if mod97("".join(groups)):
                yield "iban", m.start(), m.start() + len(" ".join(groups))
                break
            groups.pop()
    for span in short:
        yield "short_card", *span
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own score, more or less by the words around the span."""
    around = text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY]
    words = {w.lower() for w in _WORD.findall(around)}
    return min(1.0, max(0.0, _SCORES[kind] + _STEP * bool(words & _FOR[kind]) - _STEP * bool(words & _AGAINST)))


def find_spans(text: str | None, least: float = 0.5) -> list[dict]:
    """Spans (kind, start, end, score) of a whole text in code points, by kind and start."""
    text, out = text or "", []
    for kind, start, end in proposals(text):
        s = score(text, kind, start, end)
        if kind in CERTAIN or s >= least:
            out.append({"kind": kind, "start": start, "end": end, "score": s})
    return out


_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: id, spans (kind, start, end, score).

    NULL and empty texts have no spans; repeated rows and NULL ids stay separate rows. Kinds
    other than the certain ones need a score of ``least`` or more.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([find_spans(t.as_py(), least) for t in batch.column(1)], kind)], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id long, spans {_SPANS}")
