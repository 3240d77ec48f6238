"""Removal of lines that many documents share (menus, licences, footers).

Lines are compared by a hash of their key: blanks stripped at both ends, A-Z in lower
case. The text itself is shuffled once, to meet the positions of its dropped lines;
everything else moves only hashes and positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.session import fresh_work_path

BLANKS = " \t\n\x0b\x0c\r"
SALTS = 32


def text_lines(text: Column) -> Column:
    """The lines of a text split at line feeds; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same line."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _line_hashes(text: Column, min_chars: int) -> Column:
    """One hash for each line, NULL where the key is too short to be judged."""
    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))

    return F.transform(text_lines(text), hashed)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    count_copies: bool = True,
    own_share: float = 0.0,
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc`` (the
    input row), ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    Each row counts as a document, repeated rows and NULL ids included. Without ``count_copies``,
    rows with exactly the same text count as one document. A NULL text counts
    as an empty one and comes back empty. Keys under ``min_chars`` code points always stay.

    With ``own_share``, a line must also occur in ``min_documents`` documents of which at least that
    share of characters is not in common lines. So lines that only the edited copies of one text
    share stay, while a licence that stands in documents of all kinds goes from the copies too.
    """
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.xxhash64("doc.doc_id", "doc.text").alias("row_key"),
        F.hash("doc.text", "doc.doc_id").alias("row_check"),
    )
    hashes = _line_hashes(F.col("doc.text"), min_chars)
    text = F.xxhash64(F.coalesce("doc.text", F.lit(""))).alias("text")
    lines = rows.select(*([] if count_copies else [text]), F.explode(F.array_distinct(hashes)).alias("line")).where("line IS NOT NULL")
    common = (
        (lines if count_copies else lines.distinct())
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_documents)
    )
    # A line in a third of all documents meets its key in many tasks, not in one.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    sizes = F.transform(text_lines(F.col("doc.text")), F.char_length)
    placed = F.posexplode(F.arrays_zip(hashes.alias("line"), sizes.alias("size"))).alias("position", "of")
    matched = (
        rows.select("row_key", "row_check", text, F.char_length("doc.text").alias("n_chars"), placed)
        .select("row_key", "row_check", "text", "n_chars", "position", "of.*")
        .where("line IS NOT NULL")
        .withColumn("salt", F.pmod("row_key", F.lit(SALTS)).cast("int"))
        .join(common.select("line", salts), ["line", "salt"], "left_semi")
    )
    if own_share > 0:
        path = fresh_work_path(docs.sparkSession, "common-lines")
        matched.distinct().write.parquet(path)
        matched = docs.sparkSession.read.parquet(path)
        copies = matched.groupBy("row_key", "row_check").agg((F.sum("size") / F.first("n_chars")).alias("share"))
        own = matched.join(copies.where(F.col("share") > 1 - own_share), ["row_key", "row_check"], "left_anti")
        own = own.select("line", "row_key" if count_copies else "text").distinct().groupBy("line").count()
        common = own.where(F.col("count") >= min_documents)
        matched = matched.join(common.select("line", salts), ["line", "salt"], "left_semi")
    dropped = matched.groupBy("row_key", "row_check").agg(F.array_sort(F.collect_set("position")).alias("positions"))
    found = rows.join(dropped.hint("shuffle_hash"), ["row_key", "row_check"], "left").select(
        "doc", text_lines(F.col("doc.text")).alias("lines"), "positions"
    )
    # The kept lines are the runs between dropped positions.
    edges = F.concat(F.array(F.lit(-1)), F.col("positions"), F.array(F.size("lines")))
    framed = found.select("doc", "lines", "positions", edges.alias("edges"))

    def run(i: Column) -> Column:
        return F.slice("lines", F.col("edges")[i] + 2, F.col("edges")[i + 1] - F.col("edges")[i] - 1)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("positions")), run))
    return framed.select(
        "doc",
        F.when(F.col("positions").isNull(), F.coalesce("doc.text", F.lit("")))
        .otherwise(F.array_join(kept, "\n"))
        .alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
