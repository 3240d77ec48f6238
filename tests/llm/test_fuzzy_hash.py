"""Fingerprints: equal for equal texts, near for edited ones, far for others."""

import random

import pytest

from bankpulse.llm import fuzzy_hash
from bankpulse.llm.fuzzy_hash import fingerprint, fingerprint_column, likeness, likeness_column


def text_of(rng, words, n):
    return " ".join(rng.choices(words, k=n)).encode()


def test_edits_keep_texts_near_and_others_stay_far(words):
    rng = random.Random(1)
    for n in (400, 2000, 20_000):
        text, other = text_of(rng, words, n), text_of(rng, words, n)
        middle = len(text) // 2
        assert likeness(fingerprint(text), fingerprint(text[:middle] + b" a few new words " + text[middle:])) > 0.85
        assert likeness(fingerprint(text), fingerprint(text[:middle] + other[middle:])) == pytest.approx(0.5, abs=0.25)
        assert likeness(fingerprint(text), fingerprint(other)) < 0.3


def test_all_of_a_repetitive_text_counts(words):
    rng = random.Random(4)
    for _ in range(200):
        line, other = text_of(rng, words, 8), text_of(rng, words, 8)
        assert likeness(fingerprint(line * 200), fingerprint(line * 100 + other * 100)) < 0.8


def test_common_subsequence_is_that_of_the_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            before = row[:]
            for j, y in enumerate(b):
                row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
        assert fuzzy_hash._common_subsequence(a, b) == row[-1]


def test_long_data_in_stretches_gives_the_same(words, monkeypatch):
    data = text_of(random.Random(3), words, 5000)
    whole = fingerprint(data)
    monkeypatch.setattr(fuzzy_hash, "STRETCH", 777)
    assert fingerprint(data) == whole


def test_columns_with_odd_rows(spark):
    texts = [None, "", "a", "a", "é" * 100, "x" * 200_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    column = fingerprint_column(docs["text"])
    found = docs.select(column.alias("f")).select("f", likeness_column("f", "f").alias("same")).collect()
    assert [r["same"] for r in found] == [1.0] * len(texts)
    prints = [r["f"] for r in found]
    assert prints[0] == prints[1] == "0::"
    assert prints[2] == prints[3]
    assert likeness("0::", prints[2]) == 0
