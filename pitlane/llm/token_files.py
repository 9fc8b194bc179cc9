"""Token ids in binary files for training: word-aligned coding that decodes a whole file at once.

Each 64-bit word starts with a selector of four bits, which says how many ids the other 60 bits hold: from
240 zeros down to one id of any size, the escape for ids that fit no smaller field. Words begin anew every
1,024 ids, and the place of each such block is stored, so a reader can start anywhere.

A file is a row of segments, all of little-endian 64-bit words: ``MAGIC``, the numbers of documents, blocks
and words; the documents' ids; their numbers of tokens; where each block begins among the words; those
words; and ``END``. An id of -2**63 stands for a missing one.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.llm.packing import SPLIT
from pitlane.llm.words import groups
from pitlane.session import materialize

#: Ids in a word and bits for each of them, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK = 1024
MAGIC, END = b"tokens8b", "s8b-end\n"
NO_ID = -(1 << 63)


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids``, and where each block of them begins."""
    ids = ids.astype(np.uint64)
    at = np.arange(0, len(ids), BLOCK)
    ends = np.minimum(at + BLOCK, len(ids))
    room = np.repeat(ends, ends - at) - np.arange(len(ids))

    # At each id, the selector that takes the most ids from there on.
    selector = np.full(len(ids), len(COUNTS) - 1)
    for s in range(len(COUNTS) - 2, -1, -1):
        fits = ids < np.uint64(1 << int(BITS[s]))
        size = 1
        while size < COUNTS[s] and fits.any():
            ahead = min(size, COUNTS[s] - size)
            fits[: max(0, len(fits) - ahead)] &= fits[ahead:]
            size += ahead
        selector[fits & (room >= COUNTS[s])] = s

    # All blocks move on together, a word at a time.
    begins = []
    while len(at):
        begins.append(at)
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    begin = np.sort(np.concatenate(begins)) if begins else np.zeros(0, int)
    chosen = selector[begin]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows, nth = np.flatnonzero(chosen == s), np.arange(COUNTS[s])
        if BITS[s]:
            words[rows] |= np.bitwise_or.reduce(ids[begin[rows, None] + nth] << (nth * BITS[s]).astype(np.uint64), axis=1)
    return words, np.flatnonzero(begin % BLOCK == 0)


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids in any whole number of blocks, as 32-bit numbers."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    begin = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    ids = np.zeros(COUNTS[selector].sum(), "<u4")
    for s in np.unique(selector):
        rows, nth = np.flatnonzero(selector == s), np.arange(COUNTS[s])
        if BITS[s]:
            ids[begin[rows, None] + nth] = words[rows, None] >> (nth * BITS[s]).astype(np.uint64) & np.uint64((1 << int(BITS[s])) - 1)
    return ids


def segment(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one segment, without the end mark."""
    words, blocks = pack_ids(ids)
    head = np.array([len(keys), len(blocks), len(words)])
    return MAGIC + b"".join(x.astype("<i8").tobytes() for x in (head, keys, sizes, blocks)) + words.astype("<u8").tobytes()


def segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of tokens, and all token ids of each segment of a file."""
    data, at = np.frombuffer(content, "<i8"), 0
    magic, end = (int.from_bytes(x, "little") for x in (MAGIC, END.encode()))
    while at < len(data):
        docs, blocks, words = data[at + 1 : at + 4].tolist()
        first = at + 4 + 2 * docs + blocks
        if data[at] != magic or data[first + words] != end:
            raise ValueError("damaged token file")
        keys, sizes = data[at + 4 : at + 4 + 2 * docs].reshape(2, docs)
        yield keys, sizes, unpack_ids(data[first : first + words].view("<u8"))
        at = first + words + 1


def write_token_files(docs: DataFrame, ranks: str, path: str, end_token: int = 0) -> None:
    """Write the token ids of all documents, each with ``end_token`` behind, to files in the order of ``doc_id``.

    ``ranks`` is the path of a byte-level vocabulary in rank form; the driver reads it and sends it along.
    A null text is an empty one. Documents without an id come first; rows with the same id are ordered
    by text. There is a file for each shuffle partition, and ``path`` must not exist.
    """
    with open(ranks, "rb") as file:
        vocabulary = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in vocabulary.splitlines())
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        for batch, part in ((b, g) for b in batches for g in groups(b["text"])):
            ids = [np.array(encoding.encode_ordinary(text.as_py() or "") + [end_token], "<u4") for text in batch["text"][part]]
            keys = batch["doc_id"][part].fill_null(NO_ID).to_numpy()
            yield pa.record_batch([pa.array([segment(keys, np.array([len(x) for x in ids]), np.concatenate(ids))], pa.binary())], names=["segment"])

    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    # Spark's writer for text puts the bytes down as they are, and the end mark behind each segment.
    ordered.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string")).write.option("lineSep", END).text(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers.
    """
    kinds = {"file": pa.string(), "doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int32())} if keep_ids else {}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, content in ((f.as_py(), c.as_py()) for b in batches for f, c in zip(b["path"], b["content"])):
            before = 0
            for keys, sizes, ids in segments(content):
                stops = np.cumsum(sizes)
                parts = [ids[stop - size : stop] for stop, size in zip(stops.tolist(), sizes.tolist())]
                columns = [[file] * len(keys), pa.array(keys, mask=keys == NO_ID), before + stops - sizes, sizes, [zlib.crc32(x) for x in parts]]
                columns += [[x.astype(np.int32) for x in parts]] if keep_ids else []
                yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(columns, kinds.values())], names=list(kinds))
                before += len(ids)

    schema = "file string, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids
    found = materialize(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(decode, schema), "token_documents")
    # Only the files' totals are summed up in one task.
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("_size"), F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("_first"))
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return found.join(starts, "file").withColumn("start", F.col("start") + F.col("_before")).drop("file", "_before")
