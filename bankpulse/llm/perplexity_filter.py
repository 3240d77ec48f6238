"""Quality rules with an n-gram language model: odd and monotonous documents go.

Each language has a modified Kneser-Ney model over runs of three characters, counted by Spark
over all its documents. Every character counts as itself, so that odd marks stand out, and the
model grows with what the corpus holds. Each order is a sorted array of n-gram keys beside their
log probabilities. A language's documents set its band of perplexity; what lies outside is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.session import fresh_work_path

#: Three code points of 21 bits fill a 64-bit key.
ORDER, BITS = 3, 21
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
BLANK_CODES = np.array([code for code in range(0x3001) if chr(code).isspace()], np.uint32)
#: Characters that are scored at a time, to bound a task's memory.
CHUNK_CHARS = 500_000
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def gram_keys(text: str) -> np.ndarray:
    """A key for each run of three characters, blanks before the text included."""
    codes = np.frombuffer((" " * ORDER + text.lower()).encode("utf-32-le", "replace"), "<u4")
    symbols = np.where(np.isin(codes, BLANK_CODES), 0, codes).astype(np.int64)
    # Runs of blanks count as one, but for those that lead in.
    keep = (symbols > 0) | (np.roll(symbols, 1) > 0)
    keep[:ORDER] = True
    symbols = symbols[keep]
    keys = np.zeros(len(symbols) - ORDER, np.int64)
    for k in range(ORDER):
        keys = (keys << BITS) | symbols[k + 1 : len(symbols) - ORDER + k + 1]
    return keys


@dataclass(frozen=True)
class CharModel:
    """For each order from one up: sorted keys, log probabilities, sorted contexts, log back-off weights."""

    orders: tuple[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], ...]

    def log_prob(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of the last symbol of each key after those before it."""
        if order == 0:
            return np.full(len(keys), -BITS * np.log(2.0))
        grams, log_probs, contexts, weights = self.orders[order - 1]
        if not len(grams):
            return self.log_prob(keys & ((1 << BITS * (order - 1)) - 1), order - 1)
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        found = log_probs[at]
        new = np.flatnonzero(grams[at] != keys)
        if len(new):
            before = keys[new] >> BITS
            place = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            weight = np.where(contexts[place] == before, weights[place], 0.0)
            found[new] = weight + self.log_prob(keys[new] & ((1 << BITS * (order - 1)) - 1), order - 1)
        return found


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> CharModel:
    """The model from the counts of the longest n-grams, whose keys are sorted."""
    levels = [(keys.astype(np.int64), counts.astype(np.int64))]
    for order in range(ORDER - 1, 0, -1):
        # Shorter n-grams count the different symbols seen before them.
        levels.append(np.unique(levels[-1][0] & ((1 << BITS * order) - 1), return_counts=True))
    model: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    for order, (grams, seen) in enumerate(reversed(levels), start=1):
        n = np.bincount(np.minimum(seen, 5), minlength=6).astype(float)
        share = n[1] / max(1.0, n[1] + 2 * n[2])
        # Discounts for n-grams seen once, twice, and more often.
        discounts = [0.0] + [
            float(np.clip(k - (k + 1) * share * n[k + 1] / n[k], 0.1, k)) if n[k] else 0.5 for k in (1, 2, 3)
        ]
        cut = np.minimum(np.array(discounts)[np.minimum(seen, 3)], seen)
        contexts, start = np.unique(grams >> BITS, return_index=True)
        if not len(grams):
            model.append((grams, np.empty(0), contexts, np.empty(0)))
            continue
        total, freed = np.add.reduceat(seen, start), np.add.reduceat(cut, start)
        where = np.searchsorted(contexts, grams >> BITS)
        lower = np.exp(CharModel(tuple(model)).log_prob(grams & ((1 << BITS * (order - 1)) - 1), order - 1))
        probs = (seen - cut) / total[where] + (freed / total)[where] * lower
        model.append((grams, np.log(probs), contexts, np.log(freed / total)))
    return CharModel(tuple(model))


def fit_char_models(docs: DataFrame) -> dict[str | None, CharModel]:
    """Count the n-grams of every whole ``text`` and build a model for each ``lang``, NULL included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in _by_language(batch["text"], batch["lang"]):
                for keys in _chunked_keys(texts):
                    found, n = np.unique(np.concatenate(keys), return_counts=True)
                    known, before = totals.get(lang, (found[:0], n[:0]))
                    both, where = np.unique(np.concatenate([known, found]), return_inverse=True)
                    totals[lang] = both, np.bincount(where, np.concatenate([before, n])).astype(np.int64)
        for lang, (grams, n) in totals.items():
            yield pd.DataFrame({"lang": pd.Series([lang] * len(grams), dtype=object), "gram": grams, "n": n})

    counted = docs.where("text IS NOT NULL").select("text", "lang").mapInPandas(count, "lang string, gram long, n long")
    found = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram")
    return {lang: kneser_ney(n["gram"].to_numpy(), n["n"].to_numpy()) for lang, n in _by_language(found, found["lang"])}


def _by_language(rows: pd.Series | pd.DataFrame, langs: pd.Series) -> Iterator[tuple[str | None, pd.Series | pd.DataFrame]]:
    for lang, part in rows.groupby(langs.to_numpy(), dropna=False):
        yield (None if pd.isna(lang) else lang), part


def _chunked_keys(texts: pd.Series) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for text in texts:
        held.append(gram_keys(text or ""))
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def log_perplexities(texts: pd.Series, model: CharModel) -> np.ndarray:
    """Mean negative log probability of a text's symbols; NaN for empty texts."""
    parts = []
    for keys in _chunked_keys(texts):
        sizes = np.array([len(k) for k in keys])
        total = np.cumsum(np.append(0.0, model.log_prob(np.concatenate(keys))))
        ends = np.cumsum(sizes)
        parts.append(np.where(sizes > 0, (total[ends - sizes] - total[ends]) / np.maximum(sizes, 1), np.nan))
    return np.concatenate(parts) if parts else np.empty(0)


def text_features(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if line in lines:
            repeated += WORD.search(line) is not None
        lines.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    covered = 0
    if len(set(windows)) < len(windows):
        counts, reach = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + 3 - max(i, reach)
                reach = i + 3
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated, covered


def judge_quality(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, spread: float = 2.5
) -> DataFrame:
    """Base rules and perplexity bands for every row: ``doc`` (the input row), features and ``kept``.

    ``docs`` needs ``text`` and ``lang``. ``base_failed`` marks texts of under ``min_words`` words, or
    with more than ``max_repeat_percent`` of them in repeated windows. Of the others, each
    language (NULL counts as one) keeps those whose log perplexity is within ``spread``
    interquartile ranges of its median; the default suits documents labelled by quality. A NULL
    text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_char_models(docs))

    @F.pandas_udf(FEATURES + ", log_perplexity double")
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in FEATURES.split(", ")]
        for texts, langs in batches:
            found = pd.DataFrame([text_features(t) for t in texts], columns=names, dtype="int64")
            scores = pd.Series(np.nan, texts.index)
            for lang, part in _by_language(texts, langs):
                # A language without any text has no model, and nothing to score.
                if lang in shared.value:
                    scores[part.index] = log_perplexities(part, shared.value[lang])
            yield found.assign(log_perplexity=scores.to_numpy())

    path = fresh_work_path(docs.sparkSession, "quality")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    measured = rows.select("doc", measure("text", "doc.lang").alias("found")).select("doc", "found.*")
    too_repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    measured.withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = judged.where("NOT base_failed").groupBy(F.col("doc.lang").alias("of_lang")).agg(quartiles.alias("q"))
    width = spread * (F.col("q")[2] - F.col("q")[0])
    inside = F.abs(F.col("log_perplexity") - F.col("q")[1]) <= width
    found = judged.join(bands, F.col("doc.lang").eqNullSafe(F.col("of_lang")), "left")
    return found.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("of_lang", "q")
