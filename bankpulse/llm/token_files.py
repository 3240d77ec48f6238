"""Token ids in files of Simple-8b blocks.

Each 64-bit word holds a selector in its top four bits and as many ids, all of the
selector's width, as fit into the other sixty. An id too wide for any selector leaves an
escape word, and its full value follows after the block's words. A file row is one block of
whole documents with their offsets, so that a block is decoded by a few array operations
and any document is found without reading what comes before it. Spark writes the rows as
Parquet, and so to any store, with its usual commit of finished tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Sequence as Steps
from tokenizers.pre_tokenizers import Split

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Ids in a word by selector; each has 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
BLOCK_IDS = 1 << 16
BLOCK_SCHEMA = (
    "shard int, block int, first_id long, n_ids int, n_escapes int, words binary, "
    "doc_ids array<long>, doc_ends array<int>"
)
_BLOCK_TYPES = pa.schema(
    [
        *[(name, pa.int32()) for name in ("shard", "block")],
        ("first_id", pa.int64()),
        *[(name, pa.int32()) for name in ("n_ids", "n_escapes")],
        ("words", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int32())),
    ]
)
#: Pieces of text that an encoder remembers at least, and characters that it encodes at a time.
_KNOWN_PIECES, _CHARS_AT_ONCE = 400_000, 2_000
#: Parts the pieces of a word, and those that are encoded in one string.
_SEPARATOR = "\0"
#: A space before white space; after white space too, the tokenizer may start no token there.
_UNSAFE = r" [\s\x0b\x85\pZ]|\x00"
#: Letters and digits end a token where a mark or a line's end follows.
_BEFORE_MARK = r"([\pL\pN])([!-/:-@\[-`{-~\n])"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default the file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts piece by piece, each different piece once as long as it is remembered.

    The tokenizer starts a token at every single space, and ends one between a letter and a mark.
    So the ids of words with the space before them, and of the marks behind, are those of the whole
    text. Arrow parts the texts and finds the different words and pieces of a batch; only those meet
    Python. Pieces that were not seen for long are forgotten. Texts with longer runs of blanks are
    encoded whole.
    """

    def __init__(self, tokenizer: str, remembered: int = _KNOWN_PIECES) -> None:
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer, self._parted = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = self._parted.encode_special_tokens = True
        self._parted.pre_tokenizer = Steps([Split(_SEPARATOR, "removed"), self._parted.pre_tokenizer])
        self.token_bytes = token_bytes(self._tokenizer)
        self._remembered = remembered
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode many pieces in one string, and part the ids by their bytes."""
        groups, size = [[]], 0
        for piece in pieces:
            if size > _CHARS_AT_ONCE:
                groups.append([])
                size = 0
            groups[-1].append(piece)
            size += len(piece)
        texts = map(_SEPARATOR.join, groups)
        for group, found in zip(groups, self._parted.encode_batch_fast(list(texts), add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum([len(piece.encode()) for piece in group])
            cuts = (4 * np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, side="right")).tolist()
            data = ids.tobytes()
            self._known.update(zip(group, map(data.__getitem__, map(slice, [0, *cuts], cuts))))

    def _ids_of(self, pieces: list[str]) -> pa.Array:
        if len(self._known) > self._remembered:
            self._older, self._known = self._known, {"": b""}
        new = set(pieces).difference(self._known)
        again = new & self._older.keys()
        self._known.update(zip(again, map(self._older.__getitem__, again)))
        if new := new - again:
            self._learn(new)
        return pa.array(map(self._known.__getitem__, pieces), pa.large_binary())

    def _encode_words(self, words: pa.Array, after_space: np.ndarray) -> pa.Array:
        """The ids of each word, as bytes."""
        pieces = pc.split_pattern(pc.replace_substring_regex(words, _BEFORE_MARK, rf"\1{_SEPARATOR}\2"), _SEPARATOR)
        coded, starts = pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()
        spaced = np.zeros(len(coded), np.int64)
        spaced[starts[:-1]] = after_space
        used, places = np.unique(2 * coded.indices.to_numpy().astype(np.int64) + spaced, return_inverse=True)
        names = coded.dictionary.take(pa.array(used // 2)).to_numpy(zero_copy_only=False).tolist()
        found = self._ids_of([" " + name if odd else name for name, odd in zip(names, (used % 2).tolist())])
        _, ends, data = found.take(pa.array(places)).buffers()
        # A word's pieces lie side by side.
        ends = np.frombuffer(ends, np.int64)[starts]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), data])

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a NULL text has none."""
        if not len(texts):
            return
        texts = texts.fill_null("")
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        words = pc.split_pattern(pc.if_else(unsafe, "", texts), " ")
        flat, starts = words.flatten(), words.offsets.to_numpy()
        coded = flat.dictionary_encode()
        # All words but the first of a text have a space before them.
        different = pa.concat_arrays([coded.dictionary, flat.take(pa.array(starts[:-1]))])
        places = coded.indices.to_numpy().astype(np.int64)
        places[starts[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        after_space = np.arange(len(different)) < len(coded.dictionary)
        _, ends, data = self._encode_words(different, after_space).take(pa.array(places)).buffers()
        ids, bounds = np.frombuffer(data or b"", "<u4"), (np.frombuffer(ends, np.int64)[starts] // 4).tolist()
        for i, whole in enumerate(unsafe.to_pylist()):
            if whole:
                yield np.array(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
            else:
                yield ids[bounds[i] : bounds[i + 1]]


def token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes that each id stands for: in a byte-level vocabulary each character of a token is one."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def pack(ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Simple-8b words of the ids, then the escaped values; and how many were escaped."""
    ids = np.concatenate([np.asarray(ids, np.uint64), np.zeros(COUNTS[0], np.uint64)])
    size = len(ids) - COUNTS[0]
    if not size:
        return np.empty(0, np.uint64), 0
    # From each id on, the most ids that fit into one word: all those in reach must be narrow.
    narrow = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    widest, reach, fits = narrow, 1, np.full(size, ESCAPE, np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[selector]
        while reach < count:
            step = min(reach, count - reach)
            widest, reach = np.maximum(widest[: len(widest) - step], widest[step:]), reach + step
        fits[widest[:size] <= 60 // count] = selector
    jumps, starts, at = np.array([*COUNTS, 0, 1])[fits].tolist(), [], 0
    while at < size:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts)
    selectors = fits[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors[selectors != ESCAPE]):
        count, mine = COUNTS[selector], np.flatnonzero(selectors == selector)
        packed, first = words[mine], starts[mine]
        for k in range(count):
            packed |= ids[first + k] << np.uint64(k * (60 // count))
        words[mine] = packed
    escaped = ids[starts[selectors == ESCAPE]]
    return np.concatenate([words, escaped]), len(escaped)


def unpack(words: np.ndarray, n_ids: int, n_escapes: int) -> np.ndarray:
    """The ids behind the words that :func:`pack` made."""
    escaped, words = words[len(words) - n_escapes :], words[: len(words) - n_escapes]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([*COUNTS, 0, 1])[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = selectors == selector
        if selector == ESCAPE:
            ids[starts[mine]] = escaped
            continue
        count = COUNTS[selector]
        width = np.uint64(60 // count)
        for k in range(count):
            ids[starts[mine] + k] = words[mine] >> np.uint64(k) * width & (np.uint64(1) << width) - np.uint64(1)
    return ids[:n_ids]


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole ``text`` and write the ids, each document closed by id 0, to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; documents go in ascending order of ``doc_id``, NULL ids
    first, equal ids in the order of a hash of their text. A NULL text has only the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(shared.value), TaskContext.get().partitionId()
        held: list[tuple[int | None, np.ndarray]] = []
        size, first, block = 0, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            words, n_escapes = pack(ids)
            values = {
                "shard": shard,
                "block": block,
                "first_id": first,
                "n_ids": len(ids),
                "n_escapes": n_escapes,
                "words": words.astype("<u8").tobytes(),
                "doc_ids": [doc_id for doc_id, _ in held],
                "doc_ends": np.cumsum([len(x) for _, x in held]),
            }
            return pa.RecordBatch.from_pylist([values], _BLOCK_TYPES)

        for batch in batches:
            for doc_id, text_ids in zip(batch.column("doc_id").to_pylist(), encoder(batch.column("text"))):
                held.append((doc_id, np.append(text_ids, np.uint32(END_ID))))
                size += len(text_ids) + 1
                if size >= BLOCK_IDS:
                    yield row()
                    held, first, block, size = [], first + size, block + 1, 0
        if held:
            yield row()

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files. The driver sees one
    count for each file.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    starts = dict(zip([r["shard"] for r in sizes], np.cumsum([0, *[r["n"] for r in sizes]]).tolist()))
    shared = spark.sparkContext.broadcast(starts)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                ids = unpack(np.frombuffer(block.words, "<u8"), block.n_ids, block.n_escapes).astype("<u4")
                ends = np.asarray(block.doc_ends, np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in block.doc_ids], "Int64"),
                        "start": shared.value[block.shard] + block.first_id + begins,
                        "n_tokens": ends - begins,
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)],
                    }
                )

    return blocks.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
