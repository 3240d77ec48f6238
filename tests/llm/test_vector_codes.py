"""Codebooks and codes equal a plain version that compares every part with every entry."""

import math
import random

import numpy as np
import pytest

from bankpulse.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, x string, row int"


def nearest(part, book):
    distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain(rows, n_parts, n_entries, n_rounds, scale=1024):
    """Codes, errors and codebooks by lists and loops."""
    kept = [(i, [math.floor(scale * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    width = len(kept[0][1]) // n_parts
    parts = {i: [v[k * width : (k + 1) * width] for k in range(n_parts)] for i, v in kept}
    books = [[parts[i][k] for i in sorted(parts)[:n_entries]] for k in range(n_parts)]
    for _ in range(n_rounds):
        for k, book in enumerate(books):
            own = [[] for _ in book]
            for found in parts.values():
                own[nearest(found[k], book)[0]].append(found[k])
            books[k] = [[sum(c) // len(c) for c in zip(*some)] if some else old for some, old in zip(own, book)]
    codes = {i: [nearest(p, book) for p, book in zip(found, books)] for i, found in parts.items()}
    return {i: (bytes(c for c, _ in found).hex(), sum(d for _, d in found)) for i, found in codes.items()}, books


@pytest.fixture
def vectors():
    rng = random.Random(4)
    made = [(i, [np.float32(rng.choice([rng.gauss(0, 0.3), 0.25, -0.5])).item() for _ in range(8)]) for i in range(300)]
    made += [(300 + i, made[7][1]) for i in range(40)]
    return made + [(900, None), (901, [None] * 8), (902, [float("nan")] + [0.0] * 7), (903, [float("-inf")] * 8), (904, [])]


def test_codes_equal_the_plain_version(spark, vectors):
    table = spark.createDataFrame([(i, v, None, "x", 1) for i, v in vectors], SCHEMA).repartition(5)
    books = vector_codes.fit_codebooks(table, n_parts=4, n_entries=20, n_rounds=3)
    found = vector_codes.encode_vectors(table, books).select("row.vec_id", "code", "error").collect()
    codes, entries = plain(vectors, 4, 20, 3)
    assert books.entries.tolist() == entries
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes


@pytest.mark.parametrize("values,width", [(2, 12), (3, 5), (1000, 4), (1 << 22, 3)])
def test_trie_finds_the_nearest_entry(values, width):
    rng = np.random.default_rng(width)
    parts = np.unique(rng.integers(-values, values, (3000, width)), axis=0)
    entries = rng.integers(-values, values, (50, width))
    codes, errors = vector_codes.nearest_entries(parts, entries)
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(3, [0.5, 1.0], 1, "", 1), (3, [0.5, 1.0], 1, "", 1), (None, [1e30, 0.0], 1, "", 1)], SCHEMA)
    books = vector_codes.fit_codebooks(few, n_parts=2)
    assert [r["error"] for r in vector_codes.encode_vectors(few, books).collect()] == [0, 0, 0]
    none = few.limit(0)
    books = vector_codes.fit_codebooks(none)
    assert books.entries.size == 0
    assert vector_codes.encode_vectors(none, books).collect() == []
