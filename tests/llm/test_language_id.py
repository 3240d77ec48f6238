"""Language identification on sentences made up from short word lists."""

import random

import pytest

from bankpulse.llm.language_id import UNKNOWN, fit_languages, identify_languages

LISTS = {
    "de": "der die das und nicht ist ein eine schnell straße über haus wasser zwischen heute morgen können".split(),
    "en": "the and not is a house water between today tomorrow could quickly street over which there with".split(),
    "fr": "le la les et pas est une maison eau entre aujourd'hui demain pouvait rue dessus où être avec".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(1), []
    for i in range(600):
        lang = rng.choice(list(LISTS))
        rows.append((i, " ".join(rng.choices(LISTS[lang], k=rng.randint(4, 40))), lang))
    rows += [(None, None, "en"), (700, "123 456", "de"), (701, "the house", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(labelled):
    model = fit_languages(labelled.where("doc_id % 4 != 2"))
    held = labelled.where("doc_id % 4 = 2 AND doc_id < 600")
    found = identify_languages(held, model).select("doc.lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    assert all(0 < r["score"] <= 1 for r in found)


def test_odd_texts(spark, labelled):
    model = fit_languages(labelled)
    rows = [(None, 1.0), ("", None), (" 12 !? \n", 1.0), ("le la les et pas " * 50_000, 1.0), ("漢字", 0.0)]
    docs = spark.createDataFrame(rows, "text string, score double")
    found = {r["text"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).select("doc.text", "lang_pred", "score").collect()}
    assert [found[t] for t in (None, "", " 12 !? \n")] == [(UNKNOWN, 0.0)] * 3
    assert found["le la les et pas " * 50_000][0] == "fr"
    assert found["漢字"][0] in LISTS


def test_nothing_learned_and_no_rows(spark, labelled):
    model = fit_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in identify_languages(labelled, model).collect()} == {UNKNOWN}
    assert identify_languages(labelled.limit(0), model).collect() == []
