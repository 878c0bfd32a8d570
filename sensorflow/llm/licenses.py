"""Finding license wording by templates with optional and replaceable regions.

A template is text with the markup of license lists: ``<<optional>> ... <<end>>`` may be left
out, and ``<<any:N>>`` stands for up to N words of any kind. It is compiled into an automaton
over words. A text is accepted where its mandatory words follow each other exactly.
"""

from __future__ import annotations

import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import Memo

#: Phrases whose places are counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    """Notices of a GNU license: spelt out as its texts recommend, and the usual short forms."""
    under, zero = "under <<optional>>the<<end>> <<optional>>terms of the<<end>>", "" if " " in version else "<<optional>>0<<end>>"
    published = "<<optional>>as published by the free software foundation <<optional>>either<<end>><<end>>"
    return (
        f"{under} gnu {name} general public license <<optional>>{short}<<end>> {published} version {version} {zero}",
        f"{under} gnu {name} general public license <<optional>>{short}<<end>> v{version} {zero}",
        f"{under} <<optional>>gnu<<end>> {short} <<optional>>license<<end>> <<optional>>version<<end>> <<optional>>v<<end>> {version} {zero}",
        f"{under} <<optional>>gnu<<end>> {short} v{version} {zero}",
        f"{under} <<optional>>gnu<<end>> {short}v{version} {zero}",
    )


#: Spellings of the terms of Creative Commons licenses.
_TERMS = {"by": ["attribution"], "nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"], "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"]}


def _creative_commons(terms: str, version: str) -> tuple[str, ...]:
    under = "under <<optional>>a<<end>> <<optional>>the<<end>> <<optional>>terms of the<<end>>"
    tail = "<<optional>>international<<end>> <<optional>>unported<<end>> <<optional>>generic<<end>> <<optional>>public<<end>> <<optional>>license<<end>>"
    names = [" ".join(x) for x in product(*(_TERMS[t] for t in terms.split()))]
    return f"{under} cc {terms} {version}", *(f"{under} creative commons {name} <<optional>>license<<end>> <<optional>>version<<end>> {version} {tail}" for name in names)


def _versioned(name: str, short: str, version: str) -> tuple[str, ...]:
    """Notices of a license that is named with its version."""
    under = "<<optional>>subject to<<end>> <<optional>>under<<end>> <<optional>>the<<end>> <<optional>>terms of the<<end>>"
    return f"{under} {name} <<optional>>version<<end>> <<optional>>v<<end>> {version}", f"{under} {name} v{version}", f"under <<optional>>the<<end>> {short} <<optional>>version<<end>> {version}"


#: License notices and texts by label; a label with several templates is found by any of them.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "apache-2.0": (
        "<<optional>>licensed<<end>> under <<optional>>the<<end>> <<optional>>terms of the<<end>> apache <<optional>>software<<end>> license <<optional>>version<<end>> 2 0",
        "<<optional>>licensed<<end>> under <<optional>>the<<end>> apache 2 0 <<optional>>license<<end>>",
    ),
    "mit": "<<optional>>released<<end>> under the <<optional>>terms of the<<end>> mit license",
    "isc": "under the <<optional>>terms of the<<end>> isc license",
    "bsd-2-clause": ("under <<optional>>the<<end>> <<optional>>a<<end>> bsd 2 clause", "under <<optional>>the<<end>> <<optional>>a<<end>> 2 clause bsd license", "under the simplified bsd license"),
    "bsd-3-clause": ("under <<optional>>the<<end>> <<optional>>a<<end>> bsd 3 clause", "under <<optional>>the<<end>> <<optional>>a<<end>> 3 clause bsd license", "under the new bsd license", "under the modified bsd license"),
    "bsd": ("under <<optional>>the<<end>> <<optional>>a<<end>> <<optional>>terms of the<<end>> bsd license", "governed by a bsd style license"),
    "gpl-2.0": _gnu("", "gpl", "2"),
    "gpl-3.0": _gnu("", "gpl", "3"),
    "lgpl-2.0": "under the <<optional>>terms of the<<end>> gnu library general public license <<optional>>as published by the free software foundation <<optional>>either<<end>><<end>> version 2",
    "lgpl-2.1": _gnu("lesser", "lgpl", "2 1"),
    "lgpl-3.0": _gnu("lesser", "lgpl", "3"),
    "agpl-3.0": _gnu("affero", "agpl", "3"),
    "mpl-1.1": _versioned("mozilla public license", "mpl", "1 1"),
    "mpl-2.0": _versioned("mozilla public license", "mpl", "2 0"),
    "epl-1.0": _versioned("eclipse public license", "epl", "1 0"),
    "epl-2.0": _versioned("eclipse public license", "epl", "2 0"),
    "bsl-1.0": "under the boost software license version 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-1.0": ("cc0 1 0 <<optional>>universal<<end>>", "creative commons zero <<optional>>v1 0<<end>> <<optional>>1 0<<end>> <<optional>>universal<<end>>"),
    **{f"cc-{terms.replace(' ', '-')}-{version.replace(' ', '.')}": _creative_commons(terms, version) for terms in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd") for version in ("1 0", "2 0", "2 5", "3 0", "4 0")},
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction
        including without limitation the rights to use copy modify merge publish distribute sublicense
        and or sell copies of the software and to permit persons to whom the software is furnished to do so
        subject to the following conditions the above copyright notice and this permission notice
        <<optional>>including the next paragraph<<end>> shall be included in all copies or substantial
        portions of the software the software is provided as is without warranty of any kind express or
        implied including but not limited to the warranties of merchantability fitness for a particular
        purpose and noninfringement in no event shall <<any:20>> be liable for any claim damages or other
        liability whether in an action of contract tort or otherwise arising from <<optional>>out of<<end>> or in
        connection with the software or the use or other dealings in the software""",
    "isc-text": """permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose
        with or without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies the software is provided as is and <<any:20>> disclaims all warranties with
        regard to this software including all implied warranties of merchantability and fitness in no event
        shall <<any:20>> be liable for any special direct indirect or consequential damages or any damages
        whatsoever resulting from loss of use data or profits whether in an action of contract negligence or
        other tortious action arising out of or in connection with the use or performance of this software""",
    "bsd-text": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met <<any:3>> redistributions of source code must retain
        the above copyright notice this list of conditions and the following disclaimer <<any:3>>
        redistributions in binary form must reproduce the above copyright notice this list of conditions and
        the following disclaimer in the documentation and or other materials provided with the distribution
        <<optional>><<any:3>> all advertising materials mentioning features or use of this software must display
        the following acknowledgement this product includes software developed by <<any:20>><<end>>
        <<optional>><<any:40>> may <<optional>>not<<end>> be used to endorse or promote products derived from this
        software without specific prior written permission<<end>> this software is provided by <<any:20>> as is
        and any express or implied warranties including but not limited to the implied warranties of
        merchantability and fitness for a particular purpose are disclaimed in no event shall <<any:20>> be
        liable for any direct indirect incidental special exemplary or consequential damages including but not
        limited to procurement of substitute goods or services loss of use data or profits or business
        interruption however caused and on any theory of liability whether in contract strict liability or tort
        including negligence or otherwise arising in any way out of the use of this software even if advised of
        the possibility of such damage""",
}

_MARK = re.compile(r"<<(optional|end|any:\d+)>>|([^\s<>]+)")
_OTHER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Template:
    """An automaton over words; state i waits for the i-th token of the template."""

    def __init__(self, text: str):
        self.words: list[bytes | None] = []
        self.skip: dict[int, set[int]] = {}
        self.loops: dict[int, int] = {}
        opened, runs, run = [], [], []
        for mark, word in _MARK.findall(text):
            if mark == "optional":
                opened.append(len(self.words))
            elif mark == "end":
                self.skip.setdefault(opened.pop(), set()).add(len(self.words))
            elif mark:
                for i in range(n := int(mark[4:])):
                    self.skip.setdefault(len(self.words) + i, set()).add(len(self.words) + n)
                self.words += [None] * n
            else:
                self.words.append(word.encode())
            if word and not opened:
                run.append(word.encode())
            else:
                runs, run = [*runs, run], []
        #: What every accepted text holds, longest first.
        self.runs = sorted({b" " + b" ".join(r) + b" " for r in [*runs, run] if r}, key=len, reverse=True)
        self.anchor = b" " + b" ".join(max([*runs, run], key=len)) + b" "
        self.first = {self.words[s] for s in self._open({0}) if s < len(self.words)}

    def _open(self, states: set[int]) -> set[int]:
        """The states and all that skipping optional regions reaches from them."""
        found, todo = set(), list(states)
        while todo:
            s = todo.pop()
            if s not in found:
                found.add(s)
                todo += self.skip.get(s, ())
        return found

    def match(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted run of words from ``start``, or -1."""
        states, end = self._open({0}), -1
        for i in range(start, len(words) + 1):
            if len(self.words) in states:
                end = i
            if i == len(words):
                break
            states = self._open({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[i])})
            if not states:
                break
        return end

    def find(self, words: list[bytes], text: bytes) -> list[tuple[int, int]]:
        """Accepted spans, from left to right and without overlap; text is the words between blanks."""
        spans, at, word, seen = [], text.find(self.anchor), 0, 0
        while at >= 0:
            word += text.count(b" ", seen, at)
            seen = at
            for start in range(max(spans[-1][1] if spans else 0, word - len(self.words)), word + 1):
                if words[start] in self.first and (end := self.match(words, start)) > word:
                    spans.append((start, end))
                    break
            at = text.find(self.anchor, at + 1)
        return spans


def compiled(templates: dict[str, str | tuple[str, ...]]) -> list[tuple[str, Template]]:
    """(label, automaton) for every template."""
    return [(label, Template(t)) for label, given in templates.items() for t in ([given] if isinstance(given, str) else given)]


def scan(text: str | None, templates: list[tuple[str, Template]], phrases: dict[bytes, str] | None = None) -> tuple:
    """(n_words, [(label, first word, end word, is phrase)]) of a whole text."""
    words = (text or "").encode().translate(_OTHER).split()
    joined = b" " + b" ".join(words) + b" "
    spans = []
    for phrase, label in (phrases or {}).items():
        at, word, seen = joined.find(phrase), 0, 0
        while at >= 0:
            word += joined.count(b" ", seen, at)
            seen = at
            spans.append((label, word, word + phrase.count(b" ") - 1, True))
            at = joined.find(phrase, at + 1)
    there = Memo(joined.__contains__)  # many templates share runs of words
    for label, template in templates:
        if all(there[run] for run in template.runs):
            spans += [(label, *span, False) for span in template.find(words, joined)]
    return len(words), sorted(set(spans), key=lambda s: (s[1:3], s))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str | tuple[str, ...]] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: id, n_words, spans (label, start, end, phrase), in words from 0.

    Words are runs of ASCII letters, digits and all other non-ASCII characters; A-Z count as
    lower case. NULL and empty texts have no words and no spans.
    """
    given = templates or TEMPLATES
    wanted = {b" " + p.encode() + b" ": label for p, label in (phrases or PHRASES).items()}
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("phrase", pa.bool_())]))

    def run(batches):
        automata = compiled(given)
        for batch in batches:
            found = [scan(t.as_py(), automata, wanted) for t in batch.column(1)]
            spans = [[dict(zip(("label", "start", "end", "phrase"), s, strict=True)) for s in x[1]] for x in found]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.int64()), pa.array(spans, kind)], ["id", "n_words", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, spans array<struct<label:string,start:long,end:long,phrase:boolean>>")
