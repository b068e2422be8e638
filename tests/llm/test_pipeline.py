"""All stages from raw documents to the mix, on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from storewise.sources.workspace import run_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, accepted string, items string, n_words string, " \
    "secrets string, new string, row string, `a.b` string"
MARKS = ("own accepted", "own items", "own n_words", "own secrets", "own new", "own row", "own a.b")


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def _tables(spark, documents):
    folder = run_folder(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", s, len(t or ""), *MARKS) for i, t, s in documents], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i, _, _ in documents if i is not None and i < 40]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    question = "the made up question of the benchmark asks for ten or more words in a row"
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, question


def test_every_stage_keeps_its_documents_and_their_columns(spark):
    rng = random.Random(4)
    good = [_text(rng, 60) for _ in range(40)]
    bad = ["spam " * 60 + _text(rng, 3) for _ in range(20)]
    documents = [(2 * i, t, "web") for i, t in enumerate(good)] + [(2 * i + 1, t, "web") for i, t in enumerate(bad)]
    folder, question = _tables(spark, documents)
    more = [(100, good[0], "web"), (101, good[1] + " " + question, "books"), (102, "password=hunter2hunter " + _text(rng, 60), "books"),
            (103, None, None), (104, "", "web"), (None, _text(rng, 60), "books"), (105, _text(rng, 60_000), "books")]
    spark.createDataFrame([(i, t, None, s, len(t or ""), *MARKS) for i, t, s in more], COLUMNS).write.mode("append").parquet(f"{folder}/documents.parquet")

    mixed = corpus_pipeline.run(spark, folder)
    given = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert set(given) < set(mixed.columns)
    found = {r["doc_id"]: r for r in mixed.collect()}
    assert all(tuple(r)[5:12] == MARKS for r in found.values())
    assert len({0, 100} & set(found)) == 1 and {2 * i for i in range(2, 40)} < set(found)
    assert not any(i in found for i in range(1, 40, 2))
    assert None in found and found[105]["text"] == more[-1][1]
    assert "hunter2" not in found[102]["text"] and found[102]["n_chars"] == len(found[102]["text"])
    if 101 in found:
        assert "benchmark" not in found[101]["text"]


@pytest.mark.parametrize("documents", [[], [(1, None, None)]])
def test_empty_tables_pass_through(spark, documents):
    folder, _ = _tables(spark, documents)
    assert corpus_pipeline.run(spark, folder).count() <= len(documents)
