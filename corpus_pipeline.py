"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Documents have the columns
``doc_id, text, lang, source, n_chars``, and any others go along; the last stage returns token
ids. Between the stages the documents are written to the shared checkpoint folder, so that a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm import byte_bpe, language_id, line_dedup, near_dedup, source_mix
from bankpulse.session import fresh_work_path, ship_package

#: Below this score the languages are too close to tell apart.
LANGUAGE_SCORE = 0.5
#: A document of which less than this share is its own text is a copy to the line stage.
OWN_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, and put the one found into ``lang``.

    Without any label no language can be learned; then all documents with letters stay as they are.
    """
    ship_package(spark)
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model)
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE))
    return known.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more different texts share; documents of which nothing is left go.

    Lines that only copies of one text share stay, exact or edited ones: the next stage keeps
    one of the copies, which needs its lines.
    """
    found = line_dedup.drop_common_lines(docs, count_copies=False, own_share=OWN_SHARE).where("n_dropped < n_lines")
    text = F.col("kept_text")
    changed = F.col("doc").withField("text", text).withField("n_chars", F.char_length(text).cast("long"))
    return found.select(F.when(F.col("n_dropped") > 0, changed).otherwise(F.col("doc")).alias("doc")).select("doc.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    ship_package(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep, cut or drop documents so that the sources' words meet their target weights."""
    ship_package(spark)
    return source_mix.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as unsigned 32-bit integers with the lowest byte first."""
    ship_package(spark)
    found = byte_bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), byte_bpe.read_ranks())
    return found.select("doc.doc_id", "doc.lang", "doc.source", "n_tokens", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            path = fresh_work_path(spark, f"corpus-stage-{number + 1}")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
