"""Near-duplicate documents by BagMinHash signatures over five-word shingles.

A document is a bag: each shingle weighs as often as it occurs. For every shingle a Poisson
process runs over (time, weight level), its points falling on random signature components;
a bag sees the points below its own weight, and each component keeps the earliest. Two
bags agree in a component with the probability of their weighted Jaccard similarity. The
levels double from one process to the next, so that a heavy shingle costs few processes,
and a process ends once its next point comes too late for every component.

Texts that agree in all components of a band meet in a bucket. There each is compared with
the bucket's leaders, on the full bags; links join texts to classes. The first round looks at
two bands, which gathers most of a large group. In the next ones each class sends one member to
a bucket.

Leaders miss links between other texts. So all texts that still share a bucket with another
class then go through an exact join: of two bags that are alike enough, the rarest shingles
have one in common, at places that leave room for the overlap they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.operators.components import connected_components
from bankpulse.session import fresh_work_path

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 26, 5
FIRST_BANDS = 2
#: Rounds with leaders before the exact join. More of them leave it fewer classes, and change no result.
LEADER_ROUNDS = 3
#: Texts with the same shingle that meet in one task, on either side of the exact join.
CELL_TEXTS = 1000
SIGNATURE = BANDS * BAND_ROWS
SPREAD = 16
#: Bytes of text whose signatures are computed together.
STRETCH = 400_000
_PRIMES = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(8)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(max(0, size - 1), 0x100000001B3)]).astype(np.uint64))


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle hash (48 bits) and weight of every different shingle.

    Words stand between ASCII blanks. A text of one to four words has one shingle, all of them.
    """
    data = [text.encode("utf-8", "replace") for text in texts]
    joined = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    blank = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(len(joined)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(joined)]])))
    letters = np.where(blank, np.uint64(0), (joined.astype(np.uint64) + np.uint64(1)) * _powers(int(place.max()) + 1)[place])
    words = _mix(np.add.reduceat(letters, starts))
    doc = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, side="right")
    counts = np.bincount(doc, minlength=len(texts))
    # Four empty words after each document keep its shingles apart from the next one's.
    gap = SHINGLE_WORDS - 1
    at = np.arange(len(words)) + gap * doc
    spaced = np.zeros(len(words) + gap * len(texts), np.uint64)
    spaced[at] = words
    number = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    full = (number + gap < counts[doc]) | (number == 0)
    at, doc = at[full], doc[full]
    shingles = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += spaced[at + k] * _PRIMES[k]
    keys = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (_mix(shingles) >> np.uint64(16)))
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    weights = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), weights


def signatures(n_docs: int, doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """BagMinHash signatures, one row for each document; rows without shingles stay infinite."""
    # Process k covers the weight levels from 2**(k-1) to 2**k, process 0 those below 1.
    steps = np.ceil(np.log2(weight)).astype(np.int64) + 1
    level = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    doc, seed, weight = (np.repeat(x, steps) for x in (doc, shingle, weight))
    seed = _mix(seed + level.astype(np.uint64) * _PRIMES[5])
    base = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(base, 1.0)
    time, found, number = np.zeros(len(doc)), np.full(n_docs * size, np.inf), 0
    while len(doc):
        # Few processes left: several points of each at once. The order of additions stays.
        points = 1 if len(doc) > 20_000 else 16
        draws = _mix(seed[:, None] + np.arange(number + 1, number + points + 1, dtype=np.uint64) * _PRIMES[6])
        number += points
        waits = -np.log(((draws >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / (size * width)[:, None]
        times = np.cumsum(np.column_stack([time, waits]), axis=1)[:, 1:]
        more = _mix(draws ^ _PRIMES[7])
        component = ((more >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        height = base[:, None] + width[:, None] * ((more & np.uint64(0xFFFFFFFF)) * 2.0**-32)
        seen = height < weight[:, None]
        np.minimum.at(found, (doc[:, None] * size + component)[seen], times[seen])
        time = times[:, -1]
        busy, where = np.unique(doc, return_inverse=True)
        late = found.reshape(n_docs, size)[busy].max(axis=1)[where]
        going = time <= late
        doc, seed, weight, base, width, time = (x[going] for x in (doc, seed, weight, base, width, time))
    return found.reshape(n_docs, size)


def band_hashes(texts: list[str]) -> list[np.ndarray | None]:
    """One hash for each band of a text's signature; None for texts without words."""
    doc, shingle, weight = bags(texts)
    signed = signatures(len(texts), doc, shingle, weight)
    # Single precision: the last bits of a logarithm differ between processors.
    rows = signed.astype(np.float32).view(np.uint32).reshape(len(texts), BANDS, BAND_ROWS).astype(np.uint64)
    mixed = np.arange(BANDS, dtype=np.uint64) * _PRIMES[5]
    for k in range(BAND_ROWS):
        mixed = _mix(mixed + rows[:, :, k] * _PRIMES[k])
    worded = np.isfinite(signed[:, 0])
    return [row if has else None for row, has in zip(mixed.view(np.int64), worded)]


def packed_bags(texts: list[str]) -> list[bytes]:
    """Each text's bag as a sorted set of 32-bit numbers, one for each occurrence of a shingle."""
    doc, shingle, weight = bags(texts)
    copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    items = _mix(np.repeat(shingle, weight) + copy.astype(np.uint64) * _PRIMES[5]) >> np.uint64(32)
    keys = np.unique((np.repeat(doc, weight).astype(np.uint64) << np.uint64(32)) | items)
    cuts = np.searchsorted(keys >> np.uint64(32), np.arange(1, len(texts)))
    return [part.astype("<u4").tobytes() for part in np.split(keys, cuts)]


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed bags."""
    left, right = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.sort(np.concatenate([left, right]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / max(1, len(both) - shared)


def _in_stretches(function, texts: pd.Series) -> list:
    """Apply a function on lists of texts to pieces of a batch that bound its memory."""
    found, held, size = [], [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= STRETCH or len(held) >= 1 << 15:
            found += function(held)
            held, size = [], 0
    return found + (function(held) if held else [])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(_in_stretches(band_hashes, texts), dtype=object)


# A filter on the signatures must not compute them a second time.
_bands = _bands.asNondeterministic()


@F.pandas_udf(T.BinaryType())
def _bags(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(_in_stretches(packed_bags, texts), dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _items(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for bags_ in batches:
        yield pd.Series([np.frombuffer(bag, "<i4") for bag in bags_], dtype=object)


@F.pandas_udf(T.DoubleType())
def _overlaps(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for left, right in batches:
        yield pd.Series([overlap(a, b) for a, b in zip(left, right)], dtype=float)


def _written(df: DataFrame, label: str) -> DataFrame:
    """Cut the lineage with a table in the shared checkpoint folder."""
    path = fresh_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_node(text: Column) -> Column:
    """Stands for all documents with exactly this text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _spread(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))


def _members(texts: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``node, component, bucket`` for each bucket of each text; a text without class is its own."""
    labelled = texts.withColumn("component", F.col("node"))
    if classes is not None:
        labelled = texts.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return labelled.select("node", "component", F.size("buckets").alias("n_buckets"), F.explode("buckets").alias("bucket"))


def _leader_pairs(members: DataFrame, salt: int) -> DataFrame:
    """In each bucket, pair one text of every class with two leaders from among them.

    One leader is central, one of the texts that are in most buckets: in a large group of edited
    copies those are the least edited ones, to which the others are nearest. The other comes from
    any class. The order of the texts is that of their exclusive or with a hash of the bucket and
    the salt, and so different in every bucket and round.
    """
    key = F.xxhash64("bucket", F.lit(salt))
    rank = F.col("node").bitwiseXOR(key)
    sent = members.groupBy("bucket", "component").agg(
        F.min(rank).alias("rank"),
        F.max(F.struct("n_buckets", rank.alias("rank"), "component")).alias("central"),
    )
    leaders = (
        sent.groupBy("bucket")
        .agg(F.max("central").alias("central"), F.max(F.struct("rank", "component")).alias("any"), F.count("*").alias("n_classes"))
        .where("n_classes > 1")
    )
    part = F.pmod("rank", F.lit(SPREAD)).cast("int")
    met = sent.select("bucket", "component", "rank", part.alias("part")).join(_spread(leaders), ["bucket", "part"])
    node, ends = F.col("rank").bitwiseXOR(key), []
    for leader in ("central", "any"):
        other = F.col(leader)["rank"].bitwiseXOR(key)
        ends.append(F.struct(F.least(node, other).alias("a"), F.greatest(node, other).alias("b"), F.col(leader)["component"].alias("of")))
    found = met.select("component", F.explode(F.array(*ends)).alias("pair")).where("pair.of != component")
    return found.select("pair.a", "pair.b").distinct()


def _still_open(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts with those of their buckets in which pairs of different classes are left to compare.

    A bucket of two texts is done with after one comparison.
    """
    members = _members(texts, classes)
    mixed = (
        members.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_texts"))
        .where("low != high AND n_texts > 2")
    )
    placed = members.withColumn("part", F.pmod("node", F.lit(SPREAD)).cast("int"))
    kept = placed.join(_spread(mixed.select("bucket")), ["bucket", "part"], "left_semi")
    return kept.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))


def _rare_pairs(bagged: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that can be ``similarity`` alike, from ``node, component, bag``.

    Each bag is put in order from the rarest shingle to the most common one. If the first
    shingle that two bags share is at place i of one and j of the other, they share no more than
    what follows there. A pair comes up at every shared shingle that leaves enough, its first
    one among them, so that no pair is lost. Shingles of many texts are dealt over a grid of cells.
    """
    items = bagged.select("node", "component", (F.length("bag") / 4).cast("int").alias("size"), F.explode(_items("bag")).alias("item"))
    items = _written(items.withColumn("part", F.pmod("node", F.lit(SPREAD)).cast("int")), "items")
    shared = items.groupBy("item").agg(F.count("*").alias("n_texts")).where("n_texts > 1")
    ordered = (
        items.join(_spread(shared), ["item", "part"])
        .groupBy("node", "component", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n_texts", "item"))).alias("items"))
        .select("node", "component", "size", F.posexplode("items").alias("place", "of"), F.size("items").alias("n_shared"))
    )
    # Shingles of one text only come first. What a bag holds from a place on:
    left = F.col("n_shared") - F.col("place")
    slack = 1e-6
    placed = ordered.select("node", "component", "size", "of.*", left.alias("left")).where(left >= similarity * F.col("size") - slack)
    placed = _written(placed, "rare")
    grid = F.ceil(F.col("n_texts") / CELL_TEXTS).cast("int")
    own, every = F.pmod(F.xxhash64("node"), grid).cast("int"), F.explode(F.sequence(F.lit(0), grid - 1))
    # The smaller bag of a pair needs more of itself in the other one.
    small = placed.where(F.col("left") >= 2 * similarity / (1 + similarity) * F.col("size") - slack)
    small = small.select("item", own.alias("row"), every.alias("column"), *(F.col(c).alias(f"{c}_a") for c in ("node", "component", "size", "left")))
    large = placed.select("item", every.alias("row"), own.alias("column"), *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "left")))
    needed = similarity / (1 + similarity) * (F.col("size_a") + F.col("size_b")) - slack
    fits = (F.col("component_a") != F.col("component_b")) & (F.least("left_a", "left_b") >= needed)
    in_order = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("node_a") < F.col("node_b")))
    met = small.alias("s").join(large.alias("l"), (F.col("s.item") == F.col("l.item")) & (F.col("s.row") == F.col("l.row")) & (F.col("s.column") == F.col("l.column")) & in_order & fits)
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _joined_classes(links: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The classes after new links ``a, b``; only the classes that they touch are worked on."""
    if classes is None:
        return connected_components(links)
    ends = links
    for end in ("a", "b"):
        own = classes.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
        ends = ends.join(own, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    moved = connected_components(ends.select("of_a", "of_b")).select(F.col("node").alias("component"), F.col("component").alias("into"))
    alone = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node", "left_anti")
    known = classes.unionByName(alone.withColumn("component", F.col("node")))
    return known.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))


def near_duplicate_texts(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``node, component``: the class of every text that has a near duplicate with other text."""
    node = text_node(F.col("text")).alias("node")
    signed = _written(docs.select(node, _bands(F.col("text")).alias("buckets")).where("buckets IS NOT NULL"), "signatures")
    texts = signed.dropDuplicates(["node"])
    bagged, classes = docs.sparkSession.createDataFrame([], "node long, bag binary"), None

    def with_bags(nodes: DataFrame) -> DataFrame:
        asked = _written(nodes.distinct().join(bagged, "node", "left_anti"), "asked")
        if asked.isEmpty():
            return bagged
        chosen = docs.select(node, "text").join(asked, "node", "left_semi")
        chosen = chosen.select("node", _bags(F.col("text")).alias("bag")).dropDuplicates(["node"])
        return bagged.unionByName(_written(chosen, "bags"))

    def classes_after(pairs: DataFrame) -> DataFrame | None:
        first = pairs.join(bagged.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
        both = first.join(bagged.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b")
        near = _written(both.where(_overlaps("bag_a", "bag_b") >= similarity).select("a", "b"), "links")
        return classes if near.isEmpty() else _written(_joined_classes(near, classes), "classes")

    for salt in range(LEADER_ROUNDS):
        seen = texts.withColumn("buckets", F.slice("buckets", 1, FIRST_BANDS)) if salt == 0 else texts
        pairs = _written(_leader_pairs(_members(seen, classes), salt), "pairs")
        bagged = with_bags(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        classes = classes_after(pairs)
        if salt > 0:
            texts = _written(_still_open(texts, classes), "open")
    if not texts.isEmpty():
        bagged = with_bags(texts.select("node"))
        apart = texts.select("node") if classes is None else texts.select("node").join(classes, "node", "left")
        component = F.col("node") if classes is None else F.coalesce("component", "node")
        apart = apart.select("node", component.alias("component")).join(bagged, "node")
        classes = classes_after(_written(_rare_pairs(apart, similarity), "pairs"))
    return classes if classes is not None else signed.select("node", F.col("node").alias("component")).limit(0)


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, node, class_id`` for every document; the class is named by its smallest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``. Two documents share a class if their texts are equal or
    a chain of texts joins them, each at least ``similarity`` like the next. Texts without
    words are like equal texts only. NULL counts as the empty text. A class without any id has
    a NULL ``class_id``.
    """
    ids = docs.select("doc_id", text_node(F.col("text")).alias("node"))
    first = ids.groupBy("node").agg(F.min("doc_id").alias("first"))
    named = first.join(near_duplicate_texts(docs, similarity), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("class_id"))
    part = F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int")
    classes = named.withColumn("part", part).join(_spread(smallest), ["component", "part"]).select("node", "class_id")
    own = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    return ids.withColumn("part", own).join(_spread(classes), ["node", "part"]).select("doc_id", "node", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stand for their class: those with its smallest ``doc_id``.

    Of repeated rows with the same id and text one stays; so does one of each text in a class
    that has no id at all.
    """
    classes = near_duplicate_classes(docs.select("doc_id", "text"), similarity)
    standing = classes.where("doc_id <=> class_id").groupBy("doc_id", "node").agg(F.count("*").alias("n_rows"))
    standing = _written(standing, "standing")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text_node(F.col("text")).alias("node"))
    kept = rows.join(
        standing.select(F.col("doc_id").alias("id"), F.col("node").alias("of")).hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("node") == F.col("of")),
        "left_semi",
    )
    # Only repeated rows need a second look.
    if not standing.where("n_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "node"])
    return kept.select("doc.*")
