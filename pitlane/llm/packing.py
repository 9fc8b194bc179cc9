"""Packing tokenised documents into training sequences of a fixed length, with next to no padding.

How many documents there are of each length fits on one page, however large the corpus is. So the plan
is made on that histogram: all patterns of two or three lengths that fill a sequence exactly are
listed, non-negative least squares finds how often to repeat each, and best fit packs what is left by
rounding. Spark then numbers the documents of each length and hands out the places.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.llm.words import groups
from pitlane.session import materialize

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Plan = list[tuple[tuple[int, ...], int]]


def _exact_patterns(length: int) -> np.ndarray:
    """All sorted triples of lengths that sum to ``length``; 0 stands for no document."""
    a = np.repeat(np.arange(length // 3 + 1), length + 1)
    b = np.tile(np.arange(length + 1), length // 3 + 1)
    c = length - a - b
    return np.column_stack([a, b, c])[(a <= b) & (b <= c) & (b > 0)]


def _repeats(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats of each pattern whose lengths come closest to the histogram (least squares)."""

    def lengths(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram))
        total[0] = 0
        return total

    def pull(rest: np.ndarray) -> np.ndarray:
        return rest[patterns].sum(axis=1)

    v = np.ones(len(patterns))
    for _ in range(30):
        v = pull(lengths(v))
        steepest = np.linalg.norm(v)
        v /= steepest
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead + pull(histogram - lengths(ahead)) / (1.05 * steepest))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        x, ahead, speed = new, new + (speed - 1) / faster * (new - x), faster
    return x


def _best_fit(left: np.ndarray, length: int) -> Plan:
    """Pack a histogram by best fit, longest first; equal sequences are filled together."""
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def put(space: int, pattern: tuple[int, ...], times: int) -> None:
        room[space][pattern] = room[space].get(pattern, 0) + times

    for size in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[size])
        while todo:
            space = next((s for s in range(size, length) if room.get(s)), None)
            if space is None:
                each = min(length // size, todo)
                times = todo // each
                put(length - each * size, (size,) * each, times)
                todo -= times * each
            else:
                pattern, times = room[space].popitem()
                used = min(times, todo)
                put(space - size, (*pattern, size), used)
                if times > used:
                    put(space, pattern, times - used)
                todo -= used
    return [x for patterns in room.values() for x in patterns.items()]


def plan_sequences(counts: dict[int, int], length: int) -> Plan:
    """Patterns of document lengths, and how many sequences to fill with each, that use up ``counts``."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan: Plan = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0
    patterns = _exact_patterns(length)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if len(patterns):
        wish = _repeats(left.astype(float), patterns)
        for i in np.argsort(-wish, kind="stable")[: np.count_nonzero(wish >= 0.5)]:
            sizes, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            times = int(min(round(wish[i]), (left[sizes] // each).min()))
            if times:
                left[sizes] -= times * each
                plan.append((tuple(patterns[i][patterns[i] > 0].tolist()), times))
    return plan + _best_fit(left, length)


def tokenized_pieces(docs: DataFrame, ranks: str, length: int, end_token: int, keep_ids: bool) -> DataFrame:
    """Token ids of every document with ``end_token`` behind, in pieces of at most ``length``.

    Only the first piece may be shorter. ``ranks`` is the path of a byte-level vocabulary in rank form;
    the driver reads it and sends it along.
    """
    with open(ranks, "rb") as file:
        vocabulary = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in vocabulary.splitlines())
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        for batch, part in ((b, g) for b in batches for g in groups(b["text"])):
            rows = []
            for key, text in zip(batch["doc_id"][part].to_pylist(), batch["text"][part]):
                ids = np.array(encoding.encode_ordinary(text.as_py() or "") + [end_token], "<u4")
                stops = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    own = ids[start:stop]
                    rows.append((key, piece, start, len(own), zlib.crc32(own)) + (own.astype(np.int32),) * keep_ids)
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, ranks: str, length: int = 1024, end_token: int = 2, keep_ids: bool = True) -> DataFrame:
    """A row for each piece of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, unless ``keep_ids`` is false, the token ``ids``.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its sequence,
    which has no gaps. ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers. A null or
    empty text is only the end token. Repeated rows, and rows without an id, are packed one by one.
    """
    pieces = materialize(tokenized_pieces(docs, ranks, length, end_token, keep_ids), "pieces")
    plan = plan_sequences({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, length)

    # Documents of one length, numbered from 0, take the places for that length in this order.
    used: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for size in pattern:
            places.append((size, used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    size, first, base, offset = np.array(sorted(places), np.int64).reshape(-1, 4).T

    def place(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        wanted, number = sizes.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(size * (1 << 48) + first, wanted * (1 << 48) + number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(base[at] + number - first[at]), pa.array(offset[at])], ["sequence_id", "offset"])

    # A length may be very common, so each is numbered in many parts, which then follow each other.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = split.withColumn("_nth", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
    placed = numbered.withColumn("_place", F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("_start") + F.col("_nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_place.*", *["ids"] * keep_ids)
