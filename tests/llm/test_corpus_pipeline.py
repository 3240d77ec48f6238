"""The corpus pipeline over documents that the test makes."""

import random

import numpy as np
import pytest

import corpus_pipeline
from bankpulse.llm import byte_bpe
from bankpulse.session import fresh_work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string"


@pytest.fixture
def rows(words):
    rng = random.Random(9)
    made = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=120)) + "\nAll rights reserved"
        made.append((i, text, "en", rng.choice(["web", "book"]), len(text), "x"))
    made += [(100 + i, made[i][1] + " indeed", "en", "web", made[i][4] + 7, "x") for i in range(20)]
    return made + [(200, None, None, None, None, None), (201, "", "en", "web", 0, "x"), (202, "1 2 3", "en", "web", 5, "x")]


def test_each_decision_takes_effect(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    ids, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        ids.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert ids[0] == ids[1] == {*range(60), *range(100, 120)}
    assert ids[2] == set(range(60))
    assert ids[3] <= ids[2]
    assert docs.where("text LIKE '%rights reserved%'").isEmpty()


def test_one_of_many_copies_stays_whole(spark, words):
    text = "\n".join(" ".join(random.Random(i).choices(words, k=20)) for i in range(5)) + "\n\nThe end"
    docs = spark.createDataFrame([(i, text, "en", "web", len(text), "x") for i in range(25)], SCHEMA)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_each_class):
        docs = stage(spark, docs, "")
    assert [(r["doc_id"], r["text"]) for r in docs.collect()] == [(0, text)]


def test_edited_copies_keep_the_lines_they_share(spark, words):
    lines = [" ".join(random.Random(i).choices(words, k=20)) for i in range(7)]
    made = []
    for i in range(25):
        own = [*lines[: i % 7], lines[i % 7] + f" {i}", *lines[i % 7 + 1 :], "All rights reserved"]
        made.append((i, "\n".join(own)))
    others = [(100 + i, " ".join(random.Random(50 + i).choices(words, k=40)) + "\nAll rights reserved") for i in range(12)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text), "x") for i, text in made + others], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert found == {i: text.removesuffix("\nAll rights reserved") for i, text in made + others}


def test_documents_without_labels_stay(spark, words):
    docs = spark.createDataFrame([(i, t, None, "web", 1, "x") for i, t in enumerate(["one two", "", None, "12"])], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [0]


def test_run_returns_tokens_of_the_mix(spark, rows):
    folder = fresh_work_path(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    encoder, known = byte_bpe.encoding(byte_bpe.read_ranks()), {r[0]: r[1] for r in rows}
    assert found
    for row in found:
        text = byte_bpe.decode_ids(bytes(row["token_ids"]), encoder).decode()
        assert row["n_tokens"] == len(np.frombuffer(row["token_ids"], "<u4"))
        assert set(text.split()) <= set(known[row["doc_id"]].split())


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.collect() == []
