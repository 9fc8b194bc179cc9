"""How text filters overlap: what each of them removes in every order in which they could run.

A document is described by the set of filters that it fails, so a corpus shrinks to one count for each
such set. Running filters one after another walks through the lattice of all sets of filters: a step from
one set to the next larger one removes the same documents whatever came before. The number of orders
through each step then gives every filter's share over all orders, without going through them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import materialize


def orders_through(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of filters (a bit each): orders that reach it from none, and orders that go on to all."""
    states = 1 << filters
    reach, leave = np.zeros(states, np.int64), np.zeros(states, np.int64)
    reach[0] = leave[-1] = 1
    for state in range(states):
        for larger in {state | 1 << f for f in range(filters)} - {state}:
            reach[larger] += reach[state]
    for state in reversed(range(states - 1)):
        leave[state] = sum(leave[larger] for larger in {state | 1 << f for f in range(filters)} - {state})
    return reach, leave


def filter_overlap(rows: DataFrame, filters: Sequence[str], losses: Sequence[str] = (), part: str = "part") -> DataFrame:
    """What each filter does at each step of every order of the filters, for each value of ``part``.

    ``rows`` has a boolean column for each filter, true where the document fails it, and one for each kind
    of loss. NULL counts as false there; a NULL part is a part of its own. Columns of the result:
    ``part``, ``filter_order`` (the filters' names joined), ``step`` (from 1), ``kept``, ``removed``,
    ``redundant`` (fail the filter but were removed before), ``unique_fails`` (fail no other filter), the
    losses among the removed, and ``shapley``: the filter's removed documents summed over all orders. No
    rows give no result.
    """
    n = len(filters)
    fails = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counts = rows.groupBy(F.col(part).alias("part"), fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col(name)).alias(f"loss{i}") for i, name in enumerate(losses))
    )
    orders = np.array(list(permutations(range(n))), np.int64).reshape(-1, n)
    after = np.cumsum(1 << orders, axis=1)
    names = np.repeat(["".join(filters[f] for f in order) for order in orders], n)
    columns = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]

    def audit(group: pa.Table) -> pa.Table:
        sizes = np.zeros((1 << n, 1 + len(losses)), np.int64)
        sizes[group["fails"].to_numpy()] = np.column_stack([group[x].to_numpy() for x in group.column_names[2:]])
        states = np.arange(1 << n)
        passing = (states[:, None] & states == 0).astype(np.int64) @ sizes
        before = after - (1 << orders)
        removed = passing[before] - passing[after]

        reach, leave = orders_through(n)
        shapley, failing = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for f in range(n):
            without = states[states >> f & 1 == 0]
            larger = without | 1 << f
            shapley[f] = (reach[without] * leave[larger] * (passing[without, 0] - passing[larger, 0])).sum()
            failing[f] = passing[0, 0] - passing[1 << f, 0]
        values = [passing[after, 0], removed[..., 0], failing[orders] - removed[..., 0], sizes[1 << orders, 0]]
        values += [removed[..., 1 + i] for i in range(len(losses))] + [shapley[orders]]
        steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
        value = pa.array([group["part"][0].as_py()] * len(names), group["part"].type)
        return pa.table([value, pa.array(names), pa.array(steps), *(pa.array(v.ravel()) for v in values)], names=["part", "filter_order", "step", *columns])

    kind = counts.schema["part"].dataType.simpleString()
    schema = f"part {kind}, filter_order string, step int, " + ", ".join(f"{name} long" for name in columns)
    return counts.groupBy("part").applyInArrow(audit, schema)


def text_faults(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and five faults of each document, named A to E.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters are capital
    letters from A to Z; D: holds one of ``#$%&*|``; E: a document with a smaller id has the same text. A
    null text is empty. A null source is an empty one. A document without an id has no smaller ids, and none
    is smaller for it; repeated rows of one id are not copies of each other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text"), words.alias("words"))
    faults = materialize(read.select(
        "doc_id", "source",
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
        F.sha2("text", 256).alias("digest"),
    ), "text_faults")
    # Joined by text and id, copies of one text are spread over all tasks.
    first = faults.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copies = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return faults.join(first, ["digest", "doc_id"], "left").select("doc_id", "source", *"ABCD", copies.alias("E"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five faults overlap in each source, with the good and the toxic documents lost at each step.

    See ``text_faults`` and ``filter_overlap``. Repeated labels count once; a document is good or toxic if
    one of its labels says so.
    """
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good_lost"), ("toxic", "toxic_lost"))))
    return filter_overlap(text_faults(docs).join(marks, "doc_id", "left"), "ABCDE", ["good_lost", "toxic_lost"], "source")
