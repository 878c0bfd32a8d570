"""The pipeline's stages on a small table, each judged on its own input."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        seen[name] = (before.count(), docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "mixing":
            given = {r[0] for r in before.select("doc_id").collect()}
            times = Counter(r[0] for r in docs.select("doc_id").collect())
            assert times.keys() <= given and max(times.values()) <= 3
    assert seen["toxicity"][1] < seen["toxicity"][0]
    assert seen["line_dedup"][0] == seen["line_dedup"][1]
    assert seen["near_dedup"][1] < seen["near_dedup"][0]
    assert seen["packing"][1] >= seen["packing"][0]


def test_rows_with_nulls_and_repeats(spark, sf001):
    rows = [(None, None, None, None, None), (None, "a b c d e f", "en", None, 1), (1, "a b c d e f", "en", "s", 1), (1, "a b c d e f", "en", "s", 1), (2, None, "en", "s", 1), (3, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).collect(), docs.schema)
        assert docs.count() == (4 if name == "near_dedup" else 6)
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_repeated_lines_stay_once(spark, sf001):
    """Made-up texts: one with many copies, and a line that many others share, twice in each."""
    copied = "first line\nsecond line\nthird line"
    texts = {i: copied for i in range(100, 140)} | {i: f"Shared\nown {i}\nshared " for i in range(200, 260)}
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    want = {i: "" for i in range(101, 140)} | {i: f"own {i}" for i in range(201, 260)} | {100: copied, 200: "Shared\nown 200"}
    assert {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, sf001).collect()} == want


def test_one_row_of_each_group_stays(spark, sf001):
    """Made-up rows: repeated ones, copies without an id, and copies of which only some have one."""
    ids = {"a b c d e f": [7, 7, 7], "g h i j k l": [None, None, None], "m n o p q r": [None, 9, 8, 8], "s t u v w x": [7]}
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for t, of in ids.items() for i in of], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["text"][0], r["doc_id"]) for r in corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()]
    assert sorted(kept, key=str) == [("a", 7), ("g", None), ("m", 8), ("s", 7)]
