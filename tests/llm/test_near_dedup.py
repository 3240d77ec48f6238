"""Near-duplicate classes against all pairs, and signatures against exact similarities."""

import random
from collections import Counter

import numpy as np
import pytest

from bankpulse.llm.near_dedup import bags, drop_near_duplicates, near_duplicate_classes, overlap, packed_bags, signatures


def shingles(text):
    words = (text or "").split()
    if not words:
        return Counter()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def plain_classes(texts, least=0.8):
    """Smallest position linked to each text, by comparing all pairs."""
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or similarity(texts[i], texts[j]) >= least:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.fixture
def texts(words):
    rng = random.Random(5)
    made = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(80, 200))
        made.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            # Edits of edits: the ends of a chain may be less alike than its links.
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            made.append(" ".join(base))
    made += [made[0], made[0], None, "", " \n", "one two", "one  two", "one two three", "x " * 300, "x " * 310]
    rng.shuffle(made)
    return made


def test_classes_are_those_of_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_classes(texts)


def test_links_between_edited_copies_far_from_the_original(spark, words):
    rng = random.Random(8)
    base, texts = rng.choices(words, k=120), []
    for i in range(500):
        copy = list(base)
        for at in rng.sample(range(120), 3):
            copy[at] = f"changed{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    expected = plain_classes(texts)
    assert 1 < len(set(expected)) < len(texts)
    assert [found[i] for i in range(len(texts))] == expected


def test_one_row_of_each_class_stays(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, node string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_classes(texts)))


def test_many_copies_and_no_ids(spark, words):
    text = " ".join(words * 3)
    rows = [(i, text if i % 2 else text + " end") for i in range(400)] + [(None, "alone here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_classes(docs).collect()
    assert {r["class_id"] for r in found if r["doc_id"] is not None} == {0}
    assert len(found) == len(rows)
    assert drop_near_duplicates(docs).count() == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []


def test_signatures_estimate_weighted_similarity(words):
    rng = random.Random(1)
    pairs = []
    for share in (0.1, 0.4, 0.7, 0.95):
        common = [" ".join(rng.choices(words, k=5)) for _ in range(100)]
        own = [[" ".join(rng.choices(words, k=5)) for _ in range(100)] for _ in range(2)]
        cut = int(100 * share)
        pairs.append([" ".join(common[:cut] * 3 + o[cut:]) for o in own])
    for pair in pairs:
        doc, shingle, weight = bags(pair)
        signed = signatures(2, doc, shingle, weight, size=2048)
        exact = similarity(*pair)
        assert abs(np.mean(signed[0] == signed[1]) - exact) < 0.05
        assert overlap(*packed_bags(pair)) == pytest.approx(exact, abs=1e-9)
