"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is bought in blocks of equally many words. Each block goes to the source with the
highest quotient of target and odd divisor, and a source's blocks go to its shards in the
same way. A shard is a ring of documents in seeded order: its blocks follow one another
from a seeded word on, so that only the documents at both ends are cut, and a shard with
more blocks than words goes round again.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[float], weights: Sequence[float], max_repeats: float) -> np.ndarray:
    """Share the sum of all sizes by weight; what a source can't repeat is shared out again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, targets = sizes * max_repeats, np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        rest = sizes.sum() - limits[~free].sum()
        targets = np.where(free, rest * weights / weights[free].sum(), limits)
        over = free & (targets > limits)
        if not over.any():
            break
        free &= ~over
    return np.minimum(targets, limits)


def apportion(votes: Sequence[float], seats: int, limits: Sequence[int]) -> np.ndarray:
    """Sainte-Laguë seats by highest quotients ``vote / (2 * seats + 1)``, none above its limit.

    Starts from the rounded shares, which are the result for a nearby number of seats, and
    then gives or takes single seats. Of equal quotients the first wins. Seats that no limit
    admits stay empty.
    """
    votes, limits = np.asarray(votes, float), np.asarray(limits, np.int64)
    if not votes.sum():
        return np.zeros(len(votes), np.int64)
    got = np.minimum(np.floor(votes / votes.sum() * seats + 0.5).astype(np.int64), limits)
    short = seats - int(got.sum())
    if short > 0:
        heap = [(-votes[i] / (2 * got[i] + 1), i) for i in np.flatnonzero((got < limits) & (votes > 0))]
        heapq.heapify(heap)
        while short and heap:
            _, i = heapq.heappop(heap)
            got[i] += 1
            short -= 1
            if got[i] < limits[i]:
                heapq.heappush(heap, (-votes[i] / (2 * got[i] + 1), i))
    else:
        heap = [(votes[i] / (2 * got[i] - 1), -i) for i in np.flatnonzero(got)]
        heapq.heapify(heap)
        while short:
            _, i = heapq.heappop(heap)
            got[-i] -= 1
            short += 1
            if got[-i]:
                heapq.heappush(heap, (votes[-i] / (2 * got[-i] - 1), i))
    return got


def _quotas(shards: pd.DataFrame, weights: Sequence[float], max_repeats: int, block_words: int) -> pd.DataFrame:
    """Words to take from each shard, from rows of source, shard and size."""
    sizes = shards.groupby("source_no")["size"].sum()
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    least = min((t for t in targets if t > 0), default=0)
    block = int(max(1, min(block_words, least // 1000)))
    blocks = apportion(targets, round(sizes.sum() / block), (sizes * max_repeats // block).to_numpy())
    shards = shards.assign(source_size=sizes.to_numpy()[shards["source_no"]], target=targets[shards["source_no"]], quota=0)
    for no, own in shards.groupby("source_no"):
        shares = apportion(own["size"], int(blocks[no]), own["size"] * max_repeats // block)
        shards.loc[own.index, "quota"] = shares * block
    return shards


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 512,
    shard_documents: int = 500,
    max_shards: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """Decide how many words of each document the mix takes, repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (in words). Sources in the order of
    their code points, NULL last, take the ``weights`` in turn, and together they share the
    size of all documents; none gets more than ``max_repeats`` times its own size.

    Returns ``doc`` (the input row), ``source_size``, ``target`` (both of the source),
    ``taken``, ``laps`` (whole repeats of the document), and ``first_word`` and ``n_words`` of
    the run that is taken once more; a run that passes the document's end goes on at its
    start. Documents without words take nothing. Reruns over the same rows agree.

    The driver sees one row for each source and shard: at most ``max_shards`` besides the
    sources, since shards grow with the input beyond that. Blocks are smaller than
    ``block_words`` where a source's target is under a thousand of them.
    """
    spark = docs.sparkSession
    counts = docs.groupBy("source").count().toPandas()
    order = sorted(range(len(counts)), key=lambda i: (counts["source"][i] is None, counts["source"][i] or ""))
    per_shard = max(shard_documents, int(counts["count"].sum()) // max_shards)
    sources = [(counts["source"][i], no, int(-(-counts["count"][i] // per_shard))) for no, i in enumerate(order)]
    numbered = spark.createDataFrame(sources, "name string, source_no int, n_shards int")
    drawn = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.size")
    rows = (
        docs.select(F.struct("*").alias("doc"))
        .join(F.broadcast(numbered), F.col("doc.source").eqNullSafe(F.col("name")))
        .select("doc", "source_no", F.pmod(drawn, "n_shards").cast("int").alias("shard"), drawn.alias("drawn"))
    )
    shards = rows.groupBy("source_no", "shard").agg(F.sum("doc.size").alias("size")).toPandas()
    shards = shards.sort_values(["source_no", "shard"], ignore_index=True)
    quotas = _quotas(shards, weights, max_repeats, block_words)
    columns = ["source_no", "shard", "size", "source_size", "target", "quota"]
    shared = spark.createDataFrame(
        list(quotas[columns].itertuples(index=False, name=None)),
        "source_no int, shard int, ring long, source_size long, target double, quota long",
    )
    ring = Window.partitionBy("source_no", "shard").orderBy("drawn", "doc.doc_id", "doc.size")
    size, start = F.col("doc.size"), F.col("start")
    placed = (
        rows.withColumn("end", F.sum("doc.size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(shared), ["source_no", "shard"])
        # Words from the seeded start of the ring's blocks to the document.
        .withColumn("origin", F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), F.greatest("ring", F.lit(1))))
        .withColumn("start", F.when(F.col("ring") > 0, F.pmod(F.col("end") - size - F.col("origin"), "ring")).otherwise(0))
        .withColumn("rest", F.when(F.col("ring") > 0, F.col("quota") % F.col("ring")).otherwise(0))
        .withColumn("laps", F.when(F.col("ring") > 0, F.floor(F.col("quota") / F.col("ring"))).otherwise(0))
    )
    # The run covers [0, rest) of the ring; a document may lie across the ring's origin.
    head = F.least(size, F.greatest(F.col("rest") - start, F.lit(0)))
    tail = F.least(F.greatest(start + size - F.col("ring"), F.lit(0)), F.col("rest"))
    first = F.when(head > 0, F.lit(0)).otherwise(F.col("ring") - start)
    crossing = (head > 0) & (tail > 0)
    return placed.select(
        "doc",
        "source_size",
        "target",
        (F.col("laps") * size + head + tail).alias("taken"),
        F.col("laps").cast("int").alias("laps"),
        F.when(crossing, F.col("ring") - start).when(head + tail > 0, first).otherwise(0).alias("first_word"),
        (head + tail).alias("n_words"),
    )


def word_run(text: str, first: int, count: int) -> str:
    """The text from word ``first`` on over ``count`` words; past the end it goes on at the start."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    parts = [(first, min(first + count, len(spans))), (0, first + count - len(spans))]
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in parts if b > a)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: a document once for each whole repeat, and once for its cut run.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``n_chars``; cut rows carry the length of
    their own text. Options as for :func:`mix_sources`. Documents without words are left out,
    for they add nothing to any source.
    """
    sized = docs.select(F.struct("*").alias("row")).select(
        "row", "row.doc_id", "row.source", word_count(F.col("row.text")).alias("size")
    )

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, firsts, counts in batches:
            runs = [t and word_run(t, int(a), int(n)) for t, a, n in zip(texts, firsts, counts)]
            yield pd.Series(runs, dtype=object)

    part = (F.col("n_words") > 0) & (F.col("n_words") < F.col("doc.size"))
    mixed = mix_sources(sized, **options).where("taken > 0").select(
        F.col("doc.row").alias("row"),
        (F.col("laps") + F.when(F.col("n_words") == F.col("doc.size"), 1).otherwise(0)).alias("whole"),
        cut(F.when(part, F.col("doc.row.text")), "first_word", "n_words").alias("cut"),
    )
    copies = F.concat(
        F.array_repeat(F.col("row.text"), F.col("whole").cast("int")),
        F.when(F.col("cut").isNotNull(), F.array("cut")).otherwise(F.array().cast("array<string>")),
    )
    copied = mixed.select("row", F.explode(copies).alias("copy"))
    return copied.select(
        F.col("row").withField("text", F.col("copy")).withField("n_chars", F.char_length("copy").cast("long")).alias("row")
    ).select("row.*")
