"""The corpus operators over the tables of a folder, by name.

Each function takes ``(spark, tables_folder)``, reads its whole table and returns one row
per input row, with digests in place of long texts where that is what a reader compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm import (
    byte_bpe,
    chat_format,
    language_id,
    line_dedup,
    near_dedup,
    perplexity_filter,
    source_mix,
    token_files,
    tree_bpe,
    url_filter,
    vector_codes,
    whitening,
)
from bankpulse.session import fresh_work_path, ship_package

#: Site rules of the crawl: English and French sections that are known, and those that are not wanted.
SITE_RULES = (
    ("com/", url_filter.ALLOW),
    ("example.com/en/", url_filter.BLOCK),
    ("www.example.com/en/", url_filter.ALLOW),
    ("net/es/", url_filter.BLOCK),
    ("net/fr/", url_filter.BLOCK),
)


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    found = url_filter.filter_urls(_table(spark, folder, "pages", "page_id", "url"), url_filter.UrlPolicy(SITE_RULES))
    return found.select("page.page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document, decode the ids again, and return digests of both."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents", "doc_id", "text"), ranks)
    found = byte_bpe.decode_documents(encoded.select("doc.doc_id", "n_tokens", "token_ids"), ranks)
    return found.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of each document after lines of ten or more documents are dropped."""
    found = line_dedup.drop_common_lines(_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from each document."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "source")
    sized = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    return source_mix.mix_sources(sized).select("doc.doc_id", "doc.size", "source_size", "target", "taken")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the order of their ids, and read each one back."""
    path = fresh_work_path(spark, "token-files")
    token_files.write_token_files(
        _table(spark, folder, "documents", "doc_id", "text"), path, token_files.read_tokenizer()
    )
    return token_files.read_token_files(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    found = near_dedup.near_duplicate_classes(_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", "class_id")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered for training."""
    return chat_format.format_conversations(_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    found = perplexity_filter.judge_quality(_table(spark, folder, "documents", "doc_id", "text", "lang"))
    measures = [field.split()[0] for field in perplexity_filter.FEATURES.split(", ")]
    return found.select("doc.doc_id", *measures, "base_failed", "kept", "log_perplexity")


def whole_text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document by halves that are joined, decode it, and return digests of ids and text."""
    tokenizer = token_files.read_tokenizer()
    encoded = tree_bpe.encode_documents(_table(spark, folder, "documents", "doc_id", "text"), tokenizer)
    found = tree_bpe.decode_documents(encoded.select("doc.doc_id", "n_tokens", "token_ids"), tokenizer)
    return found.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector, how far it is from it, and the same summed over the vectors of its label."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding", "label")
    codebooks = vector_codes.fit_codebooks(vectors)
    path = fresh_work_path(spark, "vector-codes")
    vector_codes.encode_vectors(vectors, codebooks).select("row.vec_id", "row.label", "code", "error").write.parquet(path)
    coded = spark.read.parquet(path)
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256")
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of each vector, one a row, with measures of the fit."""
    found = whitening.whiten(_table(spark, folder, "embeddings", "vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("row.vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "part.whitened",
        "part.explained",
        "identity_error",
    )
