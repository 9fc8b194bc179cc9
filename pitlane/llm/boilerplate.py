"""Removing lines that many sites share, such as licence notices, menus and cookie banners."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import materialize

#: Size of the sketches: 2^8 registers, which estimate a spread to about 7 %.
SKETCH_LOG_SIZE = 8

#: Estimates within this share of the limit (three standard errors) are settled by an exact count.
MARGIN = 0.2


def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions; null where there are none to drop."""
    out = []
    for text, drop in zip(texts, drops):
        gone = set(drop.as_py() or ())
        lines = text.as_py().split("\n") if gone else ()
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else None)
    return pa.array(out, pa.string())


def line_spread(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites: ``line_hash``, ``check_hash`` and ``first``, their first place.

    A sketch per line merges in the tasks that read it, so a line that fills the corpus is no hot key.
    Only lines whose estimate is too close to the limit are counted exactly.
    """
    keys = ["line_hash", "check_hash"]
    spread = lines.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE)).alias("sites"),
        F.min(F.struct("doc_id", "at")).alias("first"),
    )
    spread = materialize(spread.where(F.col("sites") >= int(min_sites * (1 - MARGIN))), "line_spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN))
    close = spread.where(F.col("sites") <= min_sites * (1 + MARGIN))
    exact = lines.join(close.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.countDistinct("site").alias("exact"))
    close = close.join(exact.where(F.col("exact") >= min_sites).select(*keys), keys, "left_semi")
    return sure.unionByName(close).select(*keys, "first")


def drop_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Every document with ``text`` free of boilerplate, and ``n_lines`` and ``n_removed``.

    A line is boilerplate if documents of ``min_sites`` sites or more have it, leading and trailing
    spaces aside. Its first place in the corpus (smallest ``doc_id``, then position) keeps it, so
    nothing disappears altogether. Blank lines stay. A document may end up with an empty text; none is
    dropped. Null texts stay null, with 0 lines. Documents without a site don't add to a line's spread,
    and documents without an id are left alone. Columns that carry a new name are replaced.
    """
    named = docs.drop("n_lines", "n_removed")
    split = named.where("doc_id is not null").select("doc_id", F.col(site).cast("string").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    split = split.withColumn("line", F.trim("line")).where("line != ''")
    keyed = split.select("doc_id", "site", "at", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("check_hash"))
    lines = materialize(keyed, "lines")
    found = lines.join(line_spread(lines, min_sites), ["line_hash", "check_hash"])
    drops = found.where(F.struct("doc_id", "at") != F.col("first")).groupBy(F.col("doc_id").alias("_doc"))
    drops = drops.agg(F.collect_set("at").alias("_drop"))
    joined = named.join(drops, named["doc_id"] == drops["_doc"], "left")
    cleaned = F.arrow_udf(_without, "string")(F.when(drops["_drop"].isNotNull(), named["text"]), drops["_drop"])
    kept = [F.coalesce(cleaned, named["text"]).alias("text") if c == "text" else named[c] for c in named.columns]
    total = F.when(named["text"].isNull(), 0).otherwise(F.size(F.split(named["text"], "\n")))
    return joined.select(*kept, total.cast("long").alias("n_lines"), F.coalesce(F.size(drops["_drop"]), F.lit(0)).cast("long").alias("n_removed"))
