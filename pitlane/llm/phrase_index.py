"""Finding benchmark passages in a corpus with a positional inverted index.

The index stores where each benchmark word occurs in the training documents. A passage is looked up by
its rarest words: their lists of places, each shifted by the word's offset in the passage, are
intersected. Only the few alignments that remain are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.row_keys import row_key, without_keys
from pitlane.session import materialize
from pitlane.sources.tables import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Everything in ASCII but digits and lower-case letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Rarest words of a window whose lists are intersected.
TERMS = 2

#: The search terms are broadcast up to this many rows (about 100 MB); beyond it, the join is shuffled.
ANCHOR_ROWS = 2_000_000


def word_list(text: str) -> Column:
    """Words of a text in lower case (A-Z only). Null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _items(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct benchmark items with words: ``item``, ``item_id``, ``item_words`` and window size ``span``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_list("text").alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct().withColumn("span", F.least(F.size("item_words"), F.lit(window)))
    return items.withColumn("item", F.xxhash64("item_id", "item_words"))


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places (``term``, ``doc_id``, ``at``) of all words that an item has. Other words can't be searched for."""
    terms = bounded_broadcast(items.select(F.explode("item_words").alias("term")).distinct())
    placed = docs.select("doc_id", F.posexplode(word_list("text")).alias("at", "term"))
    return materialize(placed.join(terms, "term"), "phrase_index")


def _anchors(index: DataFrame, items: DataFrame) -> DataFrame:
    """For each window of each item its rarest words: ``term``, ``item``, ``start`` and offset ``q`` in the item."""
    counts = index.groupBy("term").count()
    placed = items.select("item", "span", F.size("item_words").alias("n"), F.posexplode("item_words").alias("q", "term"))
    placed = placed.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    starts = F.sequence(F.greatest(F.lit(0), F.col("q") - F.col("span") + 1), F.least(F.col("q"), F.col("n") - F.col("span")))
    inside = placed.select("item", "span", F.explode(starts).alias("start"), F.struct("count", "q", "term").alias("word"))
    ranked = inside.groupBy("item", "span", "start").agg(F.slice(F.array_sort(F.collect_list("word")), 1, TERMS).alias("rarest"))
    needed = ranked.select("item", "start", F.size("rarest").alias("needed"), F.explode("rarest").alias("word"))
    return needed.select("item", "start", "needed", "word.term", "word.q")


def alignments(index: DataFrame, items: DataFrame) -> DataFrame:
    """Candidates (``doc_id``, ``item``, ``shift``): word i of the item may be word ``shift + i`` of the document."""
    anchors = bounded_broadcast(materialize(_anchors(index, items), "anchors"), ANCHOR_ROWS)
    places = index.join(anchors, "term").select("doc_id", "item", "start", "needed", (F.col("at") - F.col("q")).alias("shift"))
    met = places.groupBy("doc_id", "item", "start", "shift", "needed").count().where(F.col("count") >= F.col("needed"))
    return met.select("doc_id", "item", "shift").distinct()


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, reach: int | None = None) -> DataFrame:
    """Every place where a window of a benchmark item occurs: ``doc_id``, ``item_id``, ``start``, ``stop``.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window. Places
    count words from 0. With ``reach``, proximity matches are returned instead: windows that
    agree with the document in one of their rarest words, and whose other words all lie within ``reach``
    words of the place this gives the window, in any order.
    Items without words are ignored, and so are documents without an id. ``doc_id`` must be unique.
    """
    items = materialize(_items(benchmark, window), "items")
    named = docs.where("doc_id is not null").select("doc_id", "text")
    index = build_index(named, items)
    found = alignments(index, items) if reach is None else _near(index, items)
    wanted = found.join(bounded_broadcast(items), "item").select("doc_id", "item_id", "item_words", "span", "shift")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item_words", "span", "shift")).alias("wanted"))
    texts = named.join(wanted, "doc_id").select("doc_id", word_list("text").alias("words"), "wanted")

    def occurring(x: Column) -> Column:
        """Starts in the document of the windows of one aligned item that are there."""
        first, last = F.greatest(F.lit(0), -x["shift"]), F.least(F.size(x["item_words"]), F.size("words") - x["shift"]) - x["span"]
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        here = lambda s: F.slice(F.col("words"), x["shift"] + s + 1, x["span"])
        if reach is None:
            same = lambda s: here(s) == F.slice(x["item_words"], s + 1, x["span"])
        else:
            begin = lambda s: F.greatest(F.lit(0), x["shift"] + s - reach)
            around = lambda s: F.slice(F.col("words"), begin(s) + 1, x["shift"] + s + x["span"] + reach - begin(s))
            same = lambda s: F.size(F.array_except(F.slice(x["item_words"], s + 1, x["span"]), around(s))) == 0
        return F.transform(F.filter(starts, same), lambda s: F.struct(x["item_id"].alias("item_id"), (x["shift"] + s).alias("start"), (x["shift"] + s + x["span"]).alias("stop")))

    return texts.select("doc_id", F.explode(F.flatten(F.transform("wanted", occurring))).alias("hit")).select("doc_id", "hit.*").distinct()


def _near(index: DataFrame, items: DataFrame) -> DataFrame:
    """Alignments on which any of a window's rarest words agrees; the other words may be near it."""
    anchors = bounded_broadcast(materialize(_anchors(index, items).select("item", "term", "q").distinct(), "anchors"), ANCHOR_ROWS)
    return index.join(anchors, "term").select("doc_id", "item", (F.col("at") - F.col("q")).alias("shift")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the document's words inside any occurrence of a window, ``item_ids`` are the sorted
    ids (as text) of the items found. A null or empty text has no words and no hits, and so has a
    document without an id.
    """
    hits = phrase_matches(docs, benchmark, window).groupBy("doc_id")
    hits = hits.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    none = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n"))
    cover = lambda done, x: F.struct(
        F.greatest(done["stop"], x["stop"]).alias("stop"),
        (done["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(done["stop"], x["start"]))).alias("n"),
    )
    hits = hits.select(F.col("doc_id").alias("_doc"), "item_ids", F.aggregate("spans", none, cover)["n"].alias("n_hit"))
    sized = docs.select("doc_id", F.size(word_list("text")).cast("long").alias("n_words"))
    return sized.join(hits, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of a benchmark item occurs, with or without an id. Columns stay as they are."""
    return without_keys(docs, phrase_matches(docs.select(row_key(docs).alias("doc_id"), "text"), benchmark, window))
