"""Removing passages that already occurred earlier in the corpus.

A passage is a run of ``window`` words. Comparing every window with every other would ship each word
``window`` times. Instead, consecutive windows that share their smallest word group (the minimiser)
travel together as one packed string. Equal windows have equal minimisers, so they meet in the same
bucket, where sorting finds the repeats. A minimiser that very many strings share, such as a greeting or a
passage that is everywhere, would fill a bucket; its windows are counted one by one in Spark instead, which
merges equal ones before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import Words, groups, in_groups, mix, unused, window_hashes, window_minima
from pitlane.session import materialize

#: Words in the groups of which a window's smallest is its minimiser.
ANCHOR = 3

#: Bytes of text whose own repeats are found before anything is sent.
CHUNK_BYTES = 8 << 20

#: Packed strings (some 200 bytes each) that may share a minimiser before their windows part.
CROWD = 20_000

#: One in so many strings, chosen by its place, is looked at to find the crowded minimisers.
LOOKED_AT = 16

#: Bytes of text for each bucket, which bounds what a task holds however large the corpus is.
BUCKET_BYTES = 4 << 20

SENT = "bucket int, doc_ids array<long>, starts array<int>, lengths array<int>, packed binary"
SPANS = "doc_id long, start int, stop int"
KEPT = "kept_text string, n_words long, n_removed long"


def _minimisers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's smallest word group, whether it lies in one document, and whether it goes on with the
    string of the window before (with one more value at the end)."""
    last = len(words) - window + 1
    smallest = window_minima(window_hashes(words.hashes(), ANCHOR), window - ANCHOR + 1)
    whole = words.doc[:last] == words.doc[window - 1 :]
    same = np.zeros(last + 1, bool)
    same[1:-1] = whole[1:] & whole[:-1] & (smallest[1:] == smallest[:-1])
    return smallest, whole, same


def crowded_minimisers(docs: DataFrame, window: int, crowd: int) -> np.ndarray:
    """Sorted minimisers that more than about ``crowd`` packed strings share; strings equal within a chunk count once.

    The estimate only decides how windows travel, not what is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in groups(batch["text"], CHUNK_BYTES):
                words, ids = Words(batch["text"][rows]), batch["doc_id"][rows].to_numpy()
                if len(words) < window:
                    continue
                smallest, whole, same = _minimisers(words, window)
                begin, end = np.flatnonzero(whole & ~same[:-1]), np.flatnonzero(whole & ~same[1:])
                value = window_hashes(words.hashes(), window)
                value = mix(value[begin]) + value[end]
                begin = begin[np.unique(value, return_index=True)[1]]
                doc = words.doc[begin]
                place = mix(ids[doc].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (begin - words.first[doc]).astype(np.uint64))
                found = smallest[begin[place % np.uint64(LOOKED_AT) == 0]]
                yield pa.record_batch([pa.array(found.view(np.int64))], names=["minimiser"])

    counts = docs.mapInArrow(count, "minimiser long").groupBy("minimiser").count()
    found = counts.where(F.col("count") > crowd / LOOKED_AT).select("minimiser").toArrow()["minimiser"].to_numpy()
    return np.sort(found.astype(np.int64).view(np.uint64))


def _is_crowded(smallest: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    if not len(crowded):
        return np.zeros(len(smallest), bool)
    return crowded[np.minimum(np.searchsorted(crowded, smallest), len(crowded) - 1)] == smallest


def _crowded_spans(docs: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """Repeats among the windows of crowded minimisers, by the words themselves.

    Of equal windows the earliest place is found by aggregation. The join that follows is by place, so equal
    windows never meet in one task, however many there are.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            words = Words(texts)
            if len(words) < window:
                continue
            smallest, whole, _ = _minimisers(words, window)
            begin = np.flatnonzero(whole & _is_crowded(smallest, crowded))
            text, at = words.joined()
            doc = words.doc[begin]
            passages = [text[a : b - 1] for a, b in zip(at[begin].tolist(), at[begin + window].tolist())]
            yield pa.record_batch([pa.array(passages, pa.binary()), pa.array(ids[doc]), pa.array(begin - words.first[doc])], names=["passage", "doc_id", "start"])

    found = materialize(docs.mapInArrow(windows, "passage binary, doc_id long, start long"), "crowded_windows")
    first = found.groupBy("passage").agg(F.min(F.struct("doc_id", "start")).alias("_at")).select("passage", "_at.*")
    later = found.join(first, ["doc_id", "start", "passage"], "left_anti")
    return later.select("doc_id", F.col("start").cast("int"), (F.col("start") + window).cast("int").alias("stop"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts of documents in the order of their ids, a bounded number of bytes at a time."""
    for batch in batches:
        for rows in groups(batch["text"], CHUNK_BYTES):
            part = batch.slice(rows.start, rows.stop - rows.start)
            part = part.take(pa.compute.sort_indices(part["doc_id"]))
            yield part["doc_id"].to_numpy(), part["text"]


def _pack(ids: np.ndarray, texts: pa.Array, window: int, buckets: int, crowded: np.ndarray) -> Iterator[tuple]:
    """Rows of ``SENT`` for one chunk of documents in the order of their ids.

    A row holds the packed strings of a bucket. Strings that the chunk has had before are repeats
    whatever the other chunks hold: only their places are sent, in rows without text. So a passage
    that fills the corpus arrives at its bucket once a chunk, not once a document.
    """
    words = Words(texts)
    if len(words) < window:
        return
    smallest, whole, same = _minimisers(words, window)
    # Windows with a crowded minimiser go another way; windows joined into one string share theirs.
    alone = _is_crowded(smallest, crowded)
    whole &= ~alone
    same[:-1] &= ~alone
    begin, stop = np.flatnonzero(whole & ~same[:-1]), np.flatnonzero(whole & ~same[1:]) + window
    text, at = words.joined()
    doc_ids, starts = ids[words.doc[begin]], begin - words.first[words.doc[begin]]
    seen: dict[bytes, int] = {}
    packed = [text[a:b] for a, b in zip(at[begin].tolist(), (at[stop] - 1).tolist())]
    lead = np.fromiter((seen.setdefault(x, i) for i, x in enumerate(packed)), np.int64, len(packed))
    bucket = (smallest[begin] % np.uint64(buckets)).astype(np.int64)
    new = lead == np.arange(len(lead))
    again = np.flatnonzero(~new & ((doc_ids != doc_ids[lead]) | (starts != starts[lead])))
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for rows, fresh in ((np.flatnonzero(new), True), (again, False)):
        key = bucket[rows] if fresh else doc_ids[rows] % buckets
        order = np.argsort(key, kind="stable")
        rows, key = rows[order], key[order]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(key)) + 1):
            if len(part):
                of = rows[part]
                yield int(key[part[0]]), doc_ids[of], starts[of], (stop - begin)[of], squeeze(b"\n".join([packed[i] for i in of])) if fresh else None


def _repeats(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and end of the passages in one bucket that occurred earlier."""
    flat = lambda name, part: part[name].combine_chunks().flatten().to_numpy()
    known, sent = table.filter(table["packed"].is_null()), table.filter(table["packed"].is_valid())
    spans = [(flat("doc_ids", known), flat("starts", known), flat("starts", known) + flat("lengths", known))]
    if sent.num_rows:
        ids, starts = flat("doc_ids", sent), flat("starts", sent)
        loosen = zstandard.ZstdDecompressor().decompress
        texts = [x for blob in sent["packed"] for x in loosen(blob.as_buffer()).split(b"\n")]
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        words = Words(pa.array([texts[i] for i in order], pa.large_binary()))
        text, at = words.joined()
        windows = np.flatnonzero(words.doc[: len(words) - window + 1] == words.doc[window - 1 :])
        value = window_hashes(words.hashes(), window)[windows]
        order = np.argsort(value, kind="stable")
        head = np.concatenate([[True], np.diff(value[order]) != 0])
        lead = np.empty_like(order)
        lead[order] = order[np.flatnonzero(head)][np.cumsum(head) - 1]

        def runs(chosen: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Runs of chosen windows that follow each other, in ``other`` as well: first and last."""
            joint = (np.diff(chosen) == 1) & (np.diff(windows[chosen]) == 1) & (np.diff(windows[other]) == 1)
            cut = np.flatnonzero(~joint)
            return chosen[np.concatenate([[0], cut + 1])], chosen[np.concatenate([cut, [len(chosen) - 1]])]

        chosen = np.flatnonzero(lead != np.arange(len(lead)))
        if len(chosen):
            first, last = runs(chosen, lead[chosen])
            a, b, c = at[windows[first]], at[windows[last] + window], at[windows[lead[first]]]
            if any(text[i:j] != text[k : k + j - i] for i, j, k in zip(a.tolist(), b.tolist(), c.tolist())):
                # Two different windows share a hash: compare the words themselves.
                seen: dict[bytes, int] = {}
                cuts = zip(at[windows].tolist(), at[windows + window].tolist())
                lead = np.array([seen.setdefault(text[i:j], n) for n, (i, j) in enumerate(cuts)])
            of = words.doc[windows]
            place = starts[of] + windows - words.first[of]
            chosen = np.flatnonzero((ids[of] != ids[of[lead]]) | (place != place[lead]))
        if len(chosen):
            first, last = runs(chosen, chosen)
            spans.append((ids[of[first]], place[first], place[last] + window))
    return tuple(np.concatenate(x) for x in zip(*spans))


def packed_strings(docs: DataFrame, window: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """The rows of ``SENT`` for all documents: every window's text, in the bucket where its equals are."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            if made := list(_pack(ids, texts, window, buckets, crowded)):
                kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*made), kinds)], names=["bucket", "doc_ids", "starts", "lengths", "packed"])

    return docs.mapInArrow(send, SENT)


def bucket_count(docs: DataFrame) -> int:
    """Four buckets for each shuffle partition, and more if the text needs them."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def repeated_spans(docs: DataFrame, window: int = 20, buckets: int | None = None, crowd: int = CROWD) -> DataFrame:
    """Runs of words (``doc_id``, ``start``, ``stop``) covered by passages that also start earlier.

    Earlier means in a document with a smaller id, or nearer to the start of the same one. Spans may
    touch or overlap. ``buckets`` defaults to a number that follows the size of the text. Windows whose
    minimiser more than ``crowd`` strings share are compared one by one; this changes no result.
    """
    if window < ANCHOR:
        raise ValueError(f"window must be at least {ANCHOR} words")
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    buckets = buckets or bucket_count(named)
    crowded = crowded_minimisers(named, window, crowd)

    def find(table: pa.Table) -> pa.Table:
        ids, start, stop = _repeats(table, window)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32())})

    spans = packed_strings(named, window, buckets, crowded).groupBy("bucket").applyInArrow(find, SPANS)
    return spans.unionByName(_crowded_spans(named, window, crowded)) if len(crowded) else spans


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's words outside its spans, joined by one space, with the counts of both."""
    words = Words(texts)
    edges = spans.flatten()
    of = np.repeat(np.arange(len(spans)), pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    change = np.zeros(len(words) + 1, np.int64)
    for name, step in (("start", 1), ("stop", -1)):
        np.add.at(change, words.first[of] + edges.field(name).to_numpy(zero_copy_only=False), step)
    kept = np.cumsum(change)[:-1] == 0
    text, at = words.joined()
    size = np.diff(at)
    text = np.frombuffer(text, np.uint8)[np.repeat(kept, size)].tobytes()
    end = np.concatenate([[0], np.cumsum(size * kept)])[words.first].tolist()
    left = np.concatenate([[0], np.cumsum(kept)])[words.first]
    counts = words.counts()
    out = [text[a : max(a, b - 1)].decode() for a, b in zip(end, end[1:])]
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts), pa.array(counts - np.diff(left))], ["kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 20, buckets: int | None = None, crowd: int = CROWD) -> DataFrame:
    """Every document with ``kept_text``, the words outside repeated passages, ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space; those kept are joined by one space.
    ``doc_id`` names a document: copies of a whole row count once, and both get the same answer. A null
    text has no words. Documents without an id have no place in the order; they stay whole and make no
    other document's passage a repeat. Columns that carry one of the new names are replaced.
    """
    spans = repeated_spans(docs, window, buckets, crowd).groupBy(F.col("doc_id").alias("_doc"))
    spans = spans.agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    cut = F.arrow_udf(lambda texts, spans: in_groups(_cut, texts, spans), KEPT)
    named = docs.drop("kept_text", "n_words", "n_removed")
    joined, made = named.join(spans, named["doc_id"] == spans["_doc"], "left"), unused(named, "cut")
    return joined.select(*(named[c] for c in named.columns), cut(named["text"], spans["_spans"]).alias(made)).select(*named.columns, f"{made}.*")
