"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text is lower-cased, everything but letters becomes one space, and each run of one to
four characters falls into one of ``buckets`` hash buckets. The model is a matrix of log
probabilities, languages by buckets, that every task gets by broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)
#: Characters that are scored at a time, to bound a task's memory.
CHUNK_CHARS = 300_000


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[l, b]``: log probability of bucket b in ``languages[l]``; the last bucket is empty."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(text: str | None) -> np.ndarray:
    """Code points of the words of a text, one space before each word and one at the end."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    return np.where(letter, codes, 32)[keep].astype(np.uint32)


def ngram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """The bucket of each n-gram of a text, repeats included; none if it has no letter."""
    codes = _letters(text)
    if len(codes) < 2:
        return np.empty(0, np.int32)
    shift, mixed, found = 32 - buckets.bit_length() + 1, np.zeros(len(codes), np.uint32), []
    for order in ORDERS:
        if len(codes) < order:
            break
        mixed = (mixed[: len(codes) - order + 1] * np.uint32(0x01000193)) ^ (codes[order - 1 :] + np.uint32(order))
        found.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(shift))
    return np.concatenate(found).astype(np.int32)


def _chunks(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def fit_languages(
    labelled: DataFrame, per_language: int = 2000, buckets: int = 1 << 16, smoothing: float = 0.1
) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or label are skipped.

    The classifier sees about ``per_language`` documents of each language, chosen by a hash
    of their id, or all where there are fewer. What reaches the driver is one count for each
    language and bucket.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, buckets + 1), np.float32), np.zeros(0))
    grain = 1 << 30
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, max(1, grain * per_language // sizes[k]))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(grain)) < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(buckets, np.int64))
                total += np.bincount(ngram_buckets(text, buckets), minlength=buckets)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    found = (
        sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    counts = np.full((len(languages), buckets), smoothing)
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, (found["lang"].map(place).to_numpy(int), found["bucket"].to_numpy(int)), found["n"].to_numpy(float))
    log_prob = np.log(counts / counts.sum(axis=1, keepdims=True))
    prior = np.log(np.array([sizes[k] for k in languages], float) / sum(sizes.values()))
    return LanguageModel(languages, np.pad(log_prob, ((0, 0), (0, 1))).astype(np.float32), prior)


def score_languages(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the best language's index, or -1, and its tempered posterior probability."""
    buckets = model.log_prob.shape[1] - 1
    rows = [ngram_buckets(t, buckets) for t in texts]
    sizes = np.array([len(r) for r in rows], int)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not model.languages or not sizes.any():
        return best, score
    # Sparse rows: the bucket ids one after another, each text closed by the empty bucket.
    ids = np.concatenate([np.append(r, buckets) for r in rows])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    total = np.stack([np.add.reduceat(row[ids].astype(np.float64), starts) for row in model.log_prob], axis=1)
    # n-grams overlap, so evidence grows with the root of their number rather than with it.
    tempered = (total + model.log_prior) / np.sqrt(np.maximum(sizes, 1))[:, None]
    odds = np.exp(tempered - tempered.max(axis=1, keepdims=True))
    known = sizes > 0
    best[known] = tempered.argmax(axis=1)[known]
    score[known] = (odds.max(axis=1) / odds.sum(axis=1))[known]
    return best, score


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole ``text``: ``doc`` (the input row), ``lang_pred``, ``score``.

    ``score`` is between 0 and 1. Texts that are NULL or have no letter get ``und`` and 0, and so
    does every text if the model has learned no language. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for texts in batches:
            parts = [score_languages(chunk, shared.value) for chunk in _chunks(texts)]
            best = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, int)
            score = np.concatenate([p[1] for p in parts]) if parts else np.empty(0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    rows = docs.select(F.struct("*").alias("doc"))
    # A filter on the prediction must not compute it a second time.
    return rows.withColumn("found", predict.asNondeterministic()("doc.text")).select("doc", "found.*")
