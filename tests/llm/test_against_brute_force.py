"""Every operator against a plain version of it, on small rows made up for the test.

The rows hold NULLs, empty and long texts, ties, repeated rows and columns whose names clash
with those that the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorflow.llm import neighbours, queries

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, id string, bucket long, size string"


def made_up_texts() -> list[str | None]:
    """Invented texts: near and exact copies, shared lines, license lines and odd characters."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnoéñü", k=rng.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    texts: list[str | None] = [None, None, "", "", " \t\n", "one", "One  two", "one two three", "x" * 3000, "\n\n", "🙂 ▁▁a  b\x00c d\r\n<s> </s><|endoftext|>", "ÀÉ İ ß ﬁ é"]
    for _ in range(30):
        texts.append("\n".join(line(rng.randint(3, 40)) for _ in range(rng.randint(1, 6))))
    base = line(300).split()
    for i in range(40):  # near copies around the threshold
        copy = list(base)
        for at in rng.sample(range(300), i // 4):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[15]] * 25 + [(texts[16] or "").upper()]
    texts += [line(9) + "\n  A Shared LINE\t\n" + line(5) for _ in range(12)] + ["Also shared\n" + line(4) for _ in range(9)]
    texts += [line(5) + " Licensed under the Apache License, Version 2.0. All rights reserved. " + line(3), "CC BY, cc-by GNU General Public License", " ".join(line(50) for _ in range(200))]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    out = [(3 * i + 1, t, "en", None if i % 7 == 0 else f"s{(i * i) % 5}", 1, i, "x", i, "y") for i, t in enumerate(texts)]
    random.Random(1).shuffle(out)
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(str(path / "embeddings.parquet"))
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(path / "pages.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.mark.parametrize("name", ["near_embeddings", "near_documents", "license_notices", "exact_copies", "source_mix", "document_tokens", "toxic_documents", "packed_sequences", "repeated_lines", "archived_pages"])
def test_empty_tables_give_empty_results(spark, empty, name):
    assert getattr(queries, name)(spark, empty).count() == 0


def components(nodes, links):
    of = {n: n for n in nodes}

    def root(x):
        while of[x] != x:
            x = of[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        of[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def test_near_documents(spark, folder, rows):
    sets = {}
    for r in rows:
        w = WORD.findall(ascii_lower(r[1]))
        sets[r[0]] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    of = components(ids, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in queries.near_documents(spark, folder).collect()}
    assert got == {i: (len(sets[i]), of[i], of[i] == i) for i in ids}
    assert len(set(of.values())) < len(ids)


def test_license_notices(spark, folder, rows):
    got = {r["doc_id"]: r for r in queries.license_notices(spark, folder).collect()}
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, text, *_ in rows:
        w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))
        found = [(at, label) for p, label in phrases.items() for at in range(len(w)) if w[at : at + p.count(" ") + 1] == p.split()]
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(w), len(found))
        assert (r["first_word"], r["last_word"]) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r["base_labels"] == ",".join(sorted({x[1] for x in found}))
        assert 0 <= r["score"] <= 1
    assert any("apache-2.0" in r["labels"].split(",") for r in got.values())


def test_exact_copies(spark, folder, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_source_mix(spark, folder, rows):
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    per = Counter()
    for r in rows:
        per[r[3]] += size[r[0]]
    order = sorted((s for s in per if s is not None), key=lambda s: s.encode()) + [None]
    weight, target, total = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, sum(per.values())
    while True:
        left = [s for s in order if s not in target]
        share = {s: (total - sum(target.values())) * weight[s] / sum(weight[x] for x in left) for s in left}
        over = [s for s in left if share[s] > 3 * per[s]]
        target |= {s: 3.0 * per[s] for s in over} if over else share
        if not over:
            break
    got = queries.source_mix(spark, folder).collect()
    source, taken = {r[0]: r[3] for r in rows}, Counter()
    for r in got:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], per[source[r["doc_id"]]])
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        assert r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= max(size[i] for i in size if source[i] == s) for s in order)
    again = {r["doc_id"]: r["taken"] for r in queries.source_mix(spark, folder).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}


def test_document_tokens(spark, folder, rows):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in queries.document_tokens(spark, folder).collect()}
    want = {r[0]: (len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows}
    assert got == {i: (b, n, n > 4096) for i, (b, n) in want.items()}


def test_packed_sequences(spark, folder, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert docs.keys() == ids.keys()
    for i, pieces in docs.items():
        at = 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids[i])) and p["length"] > 0
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[i][at : at + p["length"]], "<u4").tobytes())
            at += p["length"]
        assert at == len(ids[i])
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    assert padding == 0


def test_repeated_lines(spark, folder, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").encode().lower()
    found = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in queries.repeated_lines(spark, folder).collect()}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < 10]
        assert got[i] == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert sum(x[1] for x in got.values()) > 30


def test_archived_pages(spark, tmp_path):
    pages = [(i, f"https://example.org/{i}" if i % 3 else None, h) for i, h in enumerate([None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, "a\r\n\r\nb" * 50, "z" * 100_000, "z" * 99, "z" * 99])]
    spark.createDataFrame(pages[::-1], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    first = {}
    for i, _, h in pages:
        first.setdefault(h or "", i)
    want = {}
    for i, _, h in pages:
        b = (h or "").encode()
        copy = len(b) >= 100 and first[h or ""] != i
        want[i] = (len(b), hashlib.sha256(b).hexdigest(), "revisit" if copy else "response", first[h or ""] if copy else None)
    assert {r[0]: tuple(r)[1:] for r in queries.archived_pages(spark, str(tmp_path)).collect()} == want


def test_near_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    near = [centres[i % 40] + rng.standard_normal(16) * 0.12 for i in range(600)]
    vectors = [[float(x) for x in np.float32(v)] for v in near] + [[0.0] * 16, [float("nan")] * 16, None, [], [None] * 16, [float("inf")] * 16]
    vectors += [vectors[0]] * 30 + [[2.0 * x for x in vectors[1]], [1.0, 0.0]]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    fine = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    m = np.array([vectors[i] for i in fine], np.float64)
    m /= np.linalg.norm(m, axis=1)[:, None]
    sims = m @ m.T
    links = [(fine[a], fine[b]) for a, b in np.argwhere(sims >= 0.9) if a < b]
    n, of = Counter(x for link in links for x in link), components(range(len(vectors)), links)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in queries.near_embeddings(spark, str(tmp_path)).collect()}
    assert got == {i: (n[i], of[i], of[i] == i) for i in range(len(vectors))}


def test_lone_pairs_among_many_embeddings(spark):
    """Made-up vectors: 150 pairs at a cosine of about 0.92 among 5,000 that are near nothing."""
    m = np.random.default_rng(8).standard_normal((5150, 64))
    m /= np.linalg.norm(m, axis=1)[:, None]
    m = np.concatenate([m, m[:150] + 0.42 * m[150:300]])
    found = neighbours.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>"))
    of = {r["id"]: r["component"] for r in found.collect()}
    assert sum(of[5150 + i] == of[i] for i in range(150)) >= 147


def test_two_near_embeddings(spark):
    found = neighbours.near_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.1])], "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in found.select("id", "n_links", "component").collect()} == {(1, 1, 1), (2, 0, 2), (3, 1, 1)}


def test_embeddings_just_below_the_threshold(spark):
    rows = [(i, [c, (1 - c * c) ** 0.5]) for i, c in enumerate([1.0, 0.9 - 5e-7])] + [(i, [0.0, 0.0, c, (1 - c * c) ** 0.5]) for i, c in enumerate([1.0, 0.9 + 5e-7], 2)]
    found = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in found.select("id", "n_links", "component").collect()} == {(0, 0, 0), (1, 0, 1), (2, 1, 2), (3, 1, 2)}


def test_toxic_documents_on_held_out_rows(spark, data_root, tmp_path):
    from sensorflow.llm import toxicity

    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    model = toxicity.fit_labelled(docs, labels.where("doc_id % 2 = 0"))
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.with_severity(docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model).select("toxic", "severity.toxic").toPandas()
    found.columns = ["label", "toxic"]
    hit = (found.label == 1) & found.toxic
    assert hit.sum() / (found.label == 1).sum() > 0.8
    assert hit.sum() / found.toxic.sum() > 0.95
