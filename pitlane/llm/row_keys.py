"""Keys for documents, some of which may come without an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Ids made from a text are at least this large, so that given ids come first.
MADE = 1 << 62


def row_key(docs: DataFrame) -> Column:
    """A document's ``doc_id``, or one made from its text where it has none. Such documents share it if their texts are equal."""
    made = F.xxhash64("text").bitwiseAND(F.lit(MADE - 1)).bitwiseOR(F.lit(MADE))
    if isinstance(docs.schema["doc_id"].dataType, StringType):
        made = F.concat(F.lit(chr(0x10FFFF)), made.cast("string"))
    return F.coalesce("doc_id", made)


def without_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key isn't among the ``doc_id`` of ``keys``, with their columns as they are."""
    gone = keys.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, row_key(docs) == gone["_gone"], "left_anti").select(docs.columns)
