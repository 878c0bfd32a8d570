"""Normalised sensor labels: case, accents and blanks ignored.

Spark SQL has no Unicode normaliser, so the canonical decomposition is applied in two
JVM-side steps: precomposed letters of any script are translated to their base letter, and
combining marks left over from already-decomposed text are removed. The translation table
is derived from the Unicode database at import time rather than written out by hand.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

def _base_letter_table() -> tuple[str, str]:
    sources, targets = [], []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(char)[:1] in ("", "<"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != char:
            sources.append(char)
            targets.append(base)
    return "".join(sources), "".join(targets)


_ACCENTED, _BASE = _base_letter_table()


def sensor_label(text: Column) -> Column:
    """Accents stripped, upper-cased, trimmed, inner white space made one blank.

    NULL stays NULL.
    """
    stripped = F.regexp_replace(F.translate(text, _ACCENTED, _BASE), r"\p{M}", "")
    upper = F.upper(stripped)
    trimmed = F.regexp_replace(upper, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")
