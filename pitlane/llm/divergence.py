"""How the words of each source differ from those of its language and of the other sources in it.

Word shares are whole numbers in parts per thousand million, smoothed by one occurrence, so results are exact.
A word's value is the squared difference of two shares divided by the one compared with, rounded down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.llm.words import Words, groups
from pitlane.session import materialize

#: The bytes that end a term: ASCII but for letters. All other characters are letters here.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Text worked on at once, and rows of which a task keeps the skyband at once.
_TEXT_BYTES = 16 << 20
_SKYBAND_ROWS = 500_000

#: Counts (terms times sources) that one task compares, and the sources whose pairs it adds up.
_BLOCK_CELLS = 1_000_000
_SHARE = 1000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` that hold the term, in lower-case ASCII.

    A term has one row for each stretch of text worked on; these are to be added up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in ((b, g) for b in batches for g in groups(b["text"], _TEXT_BYTES)):
            words = Words(batch["text"][part], _NO_LETTER)
            letters = _LOWER[words.data[~_NO_LETTER[words.data]]]
            ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
            spelled = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
            terms = spelled.dictionary
            # Sorted by document and term, then by group and term.
            keys = words.doc * len(terms) + spelled.indices.to_numpy()
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            times = np.diff(first, append=len(keys))
            doc, term = np.divmod(keys[first], max(1, len(terms)))
            langs, sources = (batch[x][part].dictionary_encode() for x in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            keys = group[doc] * len(terms) + term
            order = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.diff(keys[order], prepend=-1))
            if len(first):
                group, term = np.divmod(keys[order][first], len(terms))
                lang, source = np.divmod(group, len(sources.dictionary))
                yield pa.record_batch([
                    langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.take(pa.array(term)).cast(pa.string()),
                    pa.array(np.add.reduceat(times[order], first)), pa.array(np.diff(first, append=len(order))),
                ], names=["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def skyband(lower: np.ndarray, earlier: np.ndarray, k: int) -> np.ndarray:
    """Which rows fewer than ``k`` rows before them beat in both columns (``lower`` may be equal)."""
    keep = np.ones(len(lower), bool)
    band = np.zeros((2, 0), np.int64)
    for at in range(0, len(lower) if len(lower) > k else 0, 256):
        a, b = lower[at : at + 256], earlier[at : at + 256]
        beaten = ((band[0][:, None] <= a) & (band[1][:, None] < b)).sum(axis=0)
        beaten += np.triu((a[:, None] <= a) & (b[:, None] < b), 1).sum(axis=0)
        keep[at : at + 256] = beaten < k
        band = np.hstack([band, np.stack([a, b])[:, beaten < k]])
    return keep


def dominant_terms(counts: DataFrame, k: int) -> DataFrame:
    """The rows of ``lang``, ``source``, ``term``, ``n``, ``lang_n`` that can be among the ``k`` most typical of a source.

    A term that is more frequent in the source, rarer in the language and earlier in the alphabet than another
    is ahead of it whatever the totals are. Each task drops the terms that ``k`` others of theirs are ahead of.
    """
    names = ["lang", "source", "term", "n", "lang_n"]

    def retain(rows: pa.Table) -> pa.Table:
        rank = np.empty(len(rows), np.int64)
        rank[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
        langs, sources = (rows[x].combine_chunks().dictionary_encode() for x in names[:2])
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        order = np.lexsort((rank, lang_n, -n, group))
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        return rows.take(pa.array(np.concatenate([part[skyband(lang_n[part], rank[part], k)] for part in parts])))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kept = [], 0
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _SKYBAND_ROWS + kept:
                held = retain(pa.Table.from_batches(held)).to_batches()
                kept = sum(map(len, held))
                if kept >= _SKYBAND_ROWS:
                    yield from held
                    held, kept = [], 0
        if held:
            yield from retain(pa.Table.from_batches(held)).to_batches()

    return counts.select(*names).mapInArrow(work, "lang string, source string, term string, n long, lang_n long")


def _share(n: str, total: str) -> Column:
    """Parts per thousand million of a term seen ``n`` times, smoothed; decimals keep large products exact."""
    return F.expr(f"1 + ((1000000000BD * ({n} + 1)) div ({total} + kept_terms))")


def _pair_values(cells: DataFrame, groups_: DataFrame, blocks: int, shares: int) -> DataFrame:
    """For each two sources of a language, the values of all kept terms, added up.

    Terms are dealt into blocks. A block's shares form a matrix of terms and sources, so no pair of rows is
    ever sent anywhere. With many sources, each task adds up the pairs of a part of them.
    """
    deal = [F.explode(F.sequence(F.lit(0), F.lit(x - 1))) for x in (blocks, shares)]
    left = cells.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    left = left.withColumn("part", deal[1])
    right = groups_.select("lang", "source", F.when(F.col("kept_terms") > 0, _share("0L", "total")).otherwise(1).alias("share"))
    right = right.withColumn("block", deal[0]).withColumn("part", deal[1])

    def compare(seen: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("source")
        names = sources["source"].combine_chunks()
        terms = seen["term"].combine_chunks().dictionary_encode()
        row, column, share = terms.indices.to_numpy(), pc.index_in(seen["source"], names).to_numpy(), seen["share"].to_numpy()
        own = np.arange(sources["part"][0].as_py() if len(sources) else 0, len(names), shares)
        total = np.zeros((len(own), len(names)), np.int64)
        order = np.argsort(row, kind="stable")
        step = max(1, _BLOCK_CELLS // max(1, len(names)))
        for at in range(0, len(terms.dictionary), step):
            here = order[slice(*np.searchsorted(row[order], [at, at + step]))]
            matrix = np.tile(sources["share"].to_numpy(), (min(step, len(terms.dictionary) - at), 1))
            matrix[row[here] - at, column[here]] = share[here]
            for i, source in enumerate(own):
                apart = matrix[:, source, None] - matrix
                total[i] += (apart * apart // matrix).sum(axis=0)
        one, other = np.divmod(np.arange(total.size), max(1, len(names)))
        one, values = own[one], total.ravel()
        differ = one != other
        lang = pa.array([sources["lang"][0].as_py()] * int(differ.sum()) if len(sources) else [], pa.string())
        return pa.table([lang, names.take(pa.array(one[differ])), names.take(pa.array(other[differ])), pa.array(values[differ])], names=["lang", "source", "item", "value"])

    keys = ["lang", "block", "part"]
    sums = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of what sets each source apart.

    Part ``pair`` ranks all other sources of the language by how far their word shares are from this one's.
    Part ``term`` ranks the ``top`` words that are more frequent here than in the whole language. Ranks start
    at 1 with the greatest value; ties go to the smaller item. Only terms in at least ``min_docs`` documents of
    the language count. Null texts, languages and sources are empty ones. Repeated rows count each. A source
    without such terms has pairs but no terms; no documents give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    key = ["lang", "source"]
    counts = term_counts(docs).groupBy(*key, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = materialize(counts, "term_counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("_docs")).where(F.col("_docs") >= min_docs)
    kept = materialize(counts.drop("docs").join(terms.drop("_docs"), ["lang", "term"]), "kept_terms")

    # A row for each source of each language, with its own total and the language's.
    totals = kept.groupBy(*key).agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("kept_terms"))
    sizes = docs.select(*key).distinct().join(totals, key, "left").join(langs, "lang", "left").fillna(0)
    sizes = materialize(sizes, "source_sizes")

    sources = sizes.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    cells = kept.join(sizes, key).withColumn("share", _share("n", "total"))
    pairs = _pair_values(cells, sizes, kept.count() // _BLOCK_CELLS + 8, sources // _SHARE + 1).withColumn("part", F.lit("pair"))

    typical = dominant_terms(kept, top).join(sizes, key).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    value = F.expr("(p - q) * (p - q) div q")
    typical = typical.where("p > q").select(*key, F.col("term").alias("item"), value.alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy(*key).orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.unionByName(pairs.withColumn("rank", F.row_number().over(order))).select(*key, "part", "item", "value", "rank")
