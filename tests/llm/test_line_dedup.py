"""Removal of shared lines against a plain Python version."""

import random
import string
from collections import Counter

import pytest

from bankpulse.llm.line_dedup import BLANKS, drop_common_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(texts, min_documents, min_chars=1):
    split = [(t or "").split("\n") for t in texts]
    keys = [[line.strip(BLANKS).translate(LOWER) for line in lines] for lines in split]
    found = Counter(k for own in keys for k in set(own) if len(k) >= min_chars)
    result = []
    for lines, own in zip(split, keys):
        kept = [line for line, k in zip(lines, own) if len(k) < min_chars or found[k] < min_documents]
        result.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def rows_of(spark, texts, min_documents, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = drop_common_lines(docs, min_documents, **options).select("doc.doc_id", "kept_text", "n_lines", "n_dropped")
    return [tuple(r)[1:] for r in sorted(found.collect())]


@pytest.mark.parametrize("min_chars", [1, 4])
def test_same_as_plain_version(spark, min_chars):
    rng = random.Random(3)
    lines = ["Home", " home\t", "HOME\r", "", "  ", "É", "é", " home", "a b", "terms", "Ünique", "x" * 5000]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", texts[0], texts[0], "only here"]
    assert rows_of(spark, texts, 12, min_chars=min_chars) == plain(texts, 12, min_chars)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "menu\na", 1, "p"), (None, "menu\na", 1, "p"), (7, "menu\nb", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int, positions string")
    found = drop_common_lines(docs, 3)
    assert sorted(r["kept_text"] for r in found.collect()) == ["a", "a", "b"]
    assert found.select("doc.*").columns == docs.columns


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs).collect() == []


def test_no_python_in_the_plan(spark, capsys):
    docs = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    drop_common_lines(docs).explain("formatted")
    assert "Python" not in capsys.readouterr().out
