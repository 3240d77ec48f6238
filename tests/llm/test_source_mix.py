"""Apportionment against single steps of highest quotients; mixes against their targets."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from bankpulse.llm.source_mix import apportion, mix_sources, mixed_documents, source_targets, word_run


def plain_apportion(votes, seats, limits):
    got = [0] * len(votes)
    for _ in range(seats):
        open_ = [i for i in range(len(votes)) if got[i] < limits[i] and votes[i]]
        if not open_:
            break
        got[max(open_, key=lambda i: (Fraction(votes[i], 2 * got[i] + 1), -i))] += 1
    return got


def test_seats_go_by_highest_quotients():
    rng = random.Random(4)
    for _ in range(300):
        votes = [rng.choice([0, rng.randint(1, 50)]) for _ in range(rng.randint(1, 7))]
        limits = [rng.choice([1000, rng.randint(0, 10)]) for _ in votes]
        seats = rng.randint(0, 60)
        assert apportion(votes, seats, limits).tolist() == plain_apportion(votes, seats, limits)


def test_targets_share_what_small_sources_cannot_take():
    assert source_targets([10, 100, 100], [5, 2, 1], 3).tolist() == pytest.approx([30, 120, 60])
    assert source_targets([0, 0], [5, 2], 3).tolist() == [0, 0]


@pytest.fixture
def docs(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["web", "web", "web", "book", None]), rng.choice([0, 1, 30, 400])) for i in range(3000)]
    return spark.createDataFrame(rows + rows[:3], "doc_id long, source string, size long")


def test_sources_meet_their_targets(docs):
    found = mix_sources(docs).select("doc.*", "source_size", "target", "taken").collect()
    assert len(found) == docs.count()
    taken, target = defaultdict(int), {}
    for row in found:
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    sizes = {r["source"]: r["source_size"] for r in found}
    assert target["book"] == pytest.approx(min(3 * sizes["book"], target["book"]))
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.01)


def test_reruns_agree_however_rows_are_dealt(docs):
    def rows(df):
        return sorted(map(repr, mix_sources(df).collect()))

    assert rows(docs) == rows(docs.repartition(11, "size"))


def test_mixed_rows_hold_the_words_taken(spark, words):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 90))), rng.choice("ab"), 0, "x") for i in range(300)]
    rows += [(900, None, "a", None, "x"), (901, "", None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")
    sized = docs.selectExpr("doc_id", "source", "CAST(size(split(trim(text), ' ')) AS long) AS size", "text")
    sized = sized.selectExpr("doc_id", "source", "CASE WHEN coalesce(text, '') = '' THEN 0L ELSE size END AS size")
    expected = {r["doc_id"]: r["taken"] for r in mix_sources(sized).select("doc.doc_id", "taken").collect() if r["taken"]}
    found = defaultdict(int)
    for row in mixed_documents(docs).collect():
        assert row["n_chars"] == len(row["text"])
        found[row["doc_id"]] += len(row["text"].split())
    assert found == expected
    assert mixed_documents(docs).columns == docs.columns


def test_runs_go_on_at_the_start():
    assert word_run("a b  c d", 1, 2) == "b  c"
    assert word_run("a b c d", 3, 2) == "d\na"


def test_empty_table_and_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(none).collect() == []
    empty = spark.createDataFrame([(1, "a", 0), (2, None, 0)], none.schema)
    assert [r["taken"] for r in mix_sources(empty).collect()] == [0, 0]
