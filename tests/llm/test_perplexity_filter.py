"""Base measures against a plain version, the model's probabilities, and verdicts on junk."""

import random
import re
from collections import Counter

import numpy as np

from bankpulse.llm.perplexity_filter import BITS, FEATURES, fit_char_models, judge_quality, text_features


def plain_features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(line in lines[:i] and bool(line.strip(" \t\n\x0b\x0c\r")) for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_measures_are_those_of_the_plain_version():
    rng = random.Random(3)
    for text in [None, "", "\n\n", " \n ", *("".join(rng.choices("ab# \n\t<é", k=60)) for _ in range(300))]:
        assert text_features(text) == plain_features(text)


def test_probabilities_after_any_symbols_add_up_to_one(spark, words):
    rng = random.Random(4)
    docs = spark.createDataFrame([(" ".join(rng.choices(words, k=40)), "en") for _ in range(50)] + [(None, "en")], "text string, lang string")
    model = fit_char_models(docs)["en"]
    for _ in range(50):
        before = rng.randrange(1 << 2 * BITS) if rng.random() < 0.5 else int(rng.choice(model.orders[2][2]))
        keys = (before << BITS) + np.arange(1 << BITS)
        assert abs(np.exp(model.log_prob(keys)).sum() - 1) < 1e-6


def test_junk_goes_and_clean_text_stays(spark, words):
    rng = random.Random(5)
    clean = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(300)]
    # Made-up junk: letters without any order.
    junk = [" ".join("".join(rng.choices("qxzjkvwp0123456789", k=8)) for _ in range(80)) for _ in range(5)]
    short = [None, "", "too short", "same words again " * 50]
    rows = [(i, t, None if i % 3 else "en", 0) for i, t in enumerate(clean + junk + short)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    found = {r["doc"]["doc_id"]: r for r in judge_quality(docs).collect()}
    assert len(found) == len(rows)
    assert sum(found[i]["kept"] for i in range(300)) >= 297
    assert not any(found[i]["kept"] for i in range(300, len(rows)))
    assert all(found[i]["base_failed"] for i in range(305, len(rows)))
    assert not any(found[i]["base_failed"] for i in range(305))
    names = [field.split()[0] for field in FEATURES.split(", ")]
    assert tuple(found[3][n] for n in names) == plain_features(clean[3])


def test_words_with_odd_marks_go(spark, words):
    rng = random.Random(6)
    # Made-up junk: the last 10 texts have a percent sign after every word, not a question mark.
    texts = [" ".join(w + "?%"[i >= 300] for w in rng.choices(words, k=100)) for i in range(310)]
    docs = spark.createDataFrame([(i, t, "de") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc"]["doc_id"] for r in judge_quality(docs).where("kept").collect()}
    assert len(kept) >= 297
    assert not kept & set(range(300, 310))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
