"""Token ids of packed documents against the tokenizer itself, on random characters of many scripts."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import unicodedata

import numpy as np
import pyarrow as pa

from sensorflow.llm import packing


def test_ids_equal_the_tokenizers(monkeypatch):
    monkeypatch.setattr(packing, "_MOST_WORDS", 5000)
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    rng = random.Random(3)
    letters = "abİIıßŒΣσςéÉǰJ̌.,!?'$%*ⅣАбﬁ中अनु한글12٣ \n\t　​<>|&'s'll"
    texts = ["TÜRKİYE TARİHİ.", "İ", "İ!!", "x'S 'S it's", "<|endoftext|> a", "a <|endoftext|>b", *("".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(20_000))]
    for i in range(0, len(texts), 500):
        part = texts[i : i + 500]
        want = [e.ids + [1] for e in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(part, pa.string()))] == want
    assert encoder.old
    assert encoder.encode(pa.array(["no", None, "", "a b"]).slice(1)) == encoder.encode(pa.array(["", "", "a b"]))


def test_words_that_never_come_again_are_not_kept():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    for i in range(0, 100_000, 10_000):
        encoder.encode(pa.array([f"often {name(j)} seen" for j in range(i, i + 10_000)]))
    assert {"often", "seen"} <= encoder.words.keys()
    assert len(encoder.words) < 10_000


def test_letters_that_normalising_takes_apart():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    letters = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000)]) if c.isalpha() and unicodedata.normalize("NFC", c) != c]
    texts = [text for c in letters for text in (c, f"{c}.", f"A{c}b?!", f"{c} {c},")]
    want = [e.ids + [1] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))] == want


def test_tasks_tokenize_without_threads_of_their_own():
    code = """
import os, sys
import pyarrow as pa
from sensorflow.llm import packing
encoder = packing.shared_encoder(sys.argv[1], 1)
texts = pa.array([f"word x{i}" for i in range(5000)])
before = len(os.listdir("/proc/self/task"))
encoder.encode(texts)
print(len(os.listdir("/proc/self/task")) - before)
"""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", code, file], env=env, capture_output=True, text=True, check=True).stdout.strip() == "0"
