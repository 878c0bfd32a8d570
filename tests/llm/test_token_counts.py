"""Token counts against the library, on random letters and on long runs without blanks."""

from __future__ import annotations

import os
import random
import time

from sentencepiece import SentencePieceProcessor

from sensorflow.llm.token_counts import PieceCounter


def test_counts_equal_the_librarys():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, counter, rng = SentencePieceProcessor(model_file=file), PieceCounter(file), random.Random(9)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for letters in ("ab", "aab ", "etaoin", "the of and ", "éèßа中한 ", "==--  ", "0123.,") for _ in range(3000)]
    texts += ["a" * n for n in range(70)] + ["ab" * 2000, "=" * 5001, "the" * 3000]
    assert counter.count(texts) == [len(x) for x in library.encode(texts)]


def test_a_long_run_takes_seconds():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    start, texts = time.perf_counter(), ["a" * 1_000_000, "ab" * 500_000]
    assert PieceCounter(file).count(texts) == [len(x) for x in SentencePieceProcessor(model_file=file).encode(texts)]
    assert time.perf_counter() - start < 60
