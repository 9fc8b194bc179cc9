"""Near copies by SimHash: fingerprints of word shingles that differ in few bits.

Two fingerprints within ``max_distance`` bits agree closely in at least one of several groups of bits.
How closely each group has to agree is chosen so that the fewest candidates are expected, and only
candidates are compared in full. Everything runs on distinct fingerprints, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import components
from pitlane.llm.row_keys import row_key, without_keys
from pitlane.llm.words import Words, in_groups
from pitlane.session import materialize

BITS = 64

#: Fingerprints that agree in a group of bits are compared pair by pair up to this many. Larger
#: crowds are linked through common neighbours, which finds the same links in linear time.
CROWD = 32


def _fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """Majority of each bit over the hashes of a text's shingles, as a signed 64-bit number."""
    words = Words(texts)
    upper = (words.data >= 65) & (words.data <= 90)
    words.data = words.data + upper.astype(np.uint8) * np.uint8(32)
    text, at = words.joined()
    counts = words.counts()
    size = np.minimum(counts, shingle)
    many = np.where(counts > 0, counts - size + 1, 0)
    row = np.repeat(np.arange(words.rows), many)
    begin = np.arange(len(row)) - (np.cumsum(many) - many)[row] + words.first[row]
    ends = at[begin + size[row]] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(at[begin].tolist(), ends.tolist())), np.uint64, len(row))
    out = np.zeros(words.rows, np.int64)
    if len(row):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        full = np.flatnonzero(many)
        ones = np.add.reduceat(bits, (np.cumsum(many) - many)[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > many[full, None], axis=1).view(">i8")[:, 0]
    return pa.array(out)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and SimHash ``fingerprint`` of every document's lower-cased (A-Z) word shingles.

    Shorter texts are one shingle; a text without words, or null, has fingerprint 0.
    """
    made = F.arrow_udf(lambda texts: in_groups(lambda part: _fingerprints(part, shingle), texts), "long")
    return docs.select("doc_id", made("text").alias("fingerprint"))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _within(bits: list[int], distance: int) -> list[int]:
    """Masks that flip up to ``distance`` of the bits."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(distance + 1) for chosen in combinations(bits, k)]


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together (on the diagonal: each bit), over all fingerprints."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            value = batch["fingerprint"].to_numpy()[:, None]
            bits = ((value >> np.arange(BITS)) & 1).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array([total.astype(np.int64).ravel()])], names=["both"])

    cells = prints.select("fingerprint").mapInArrow(count, "both array<long>").select(F.posexplode("both").alias("at", "n"))
    out = np.zeros(BITS * BITS)
    for at, n in cells.groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out.reshape(BITS, BITS)


def plan_groups(both: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits, each with the distance to search it at, that find every pair most cheaply.

    Bits that tend to agree go to the same group, which leaves the groups independent of each other.
    With m groups, the distances of a pair within ``max_distance`` can't exceed, in every group, limits
    that sum to ``max_distance - m + 1`` (-1: the group is not searched). Dynamic programming over the
    groups picks the limits with the fewest expected probes and candidates.
    """
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = np.clip(2 * share * (1 - share), 1e-6, 0.5)

    def cost(bits: list[int], limit: int) -> float:
        if limit < 0:
            return 0.0
        chance = np.array([1.0] + [0.0] * limit)
        for b in bits:
            chance = chance * (1 - differ[b]) + np.concatenate([[0.0], chance[:-1]]) * differ[b]
        return rows * sum(comb(len(bits), k) for k in range(limit + 1)) + rows * rows * float(chance.sum()) / 2

    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for m in range(2, max_distance + 3):
        left, groups = list(range(BITS)), []
        for i in range(m):
            head = max(left, key=lambda b: tie[b, left].sum())
            groups.append(sorted(left, key=lambda b: (b != head, -tie[head, b]))[: -(-len(left) // (m - i))])
            left = [b for b in left if b not in groups[-1]]
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            grown: dict[int, tuple[float, list[int]]] = {}
            for total, (spent, limits) in plans.items():
                for limit in range(-1, max_distance + 1):
                    option = (spent + cost(bits, limit), [*limits, limit])
                    grown[total + limit] = min(grown.get(total + limit, (np.inf, [])), option)
            plans = grown
        spent, limits = plans[max_distance - m + 1]
        best = min(best, (spent, [(g, t) for g, t in zip(groups, limits) if t >= 0]), key=lambda x: x[0])
    return best[1]


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints, enough to connect all that are near.

    ``prints`` has ``id`` and ``fingerprint``, without repeats. ``max_distance`` must be even: crowds are
    linked through fingerprints that lie within half of it of each member.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    plan = plan_groups(_bit_counts(prints), prints.count(), max_distance)
    homes, probes = [], []
    for i, (bits, limit) in enumerate(plan):
        home = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        keys = [home.bitwiseXOR(F.lit(flip)) for flip in _within(bits, limit)]
        homes.append(prints.select(F.lit(i).alias("part"), home.alias("key"), "id", "fingerprint"))
        probes.append(prints.select(F.lit(i).alias("part"), F.explode(F.array(*keys)).alias("key"), "id", "fingerprint"))
    homes, probes = reduce(DataFrame.unionByName, homes), reduce(DataFrame.unionByName, probes)
    crowds = homes.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key")

    calm = homes.join(crowds, ["part", "key"], "left_anti").withColumnsRenamed({"id": "b", "fingerprint": "other"})
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    pairs = probes.join(calm, ["part", "key"]).where((F.col("id") < F.col("b")) & near).select(F.col("id").alias("a"), "b")

    # Fingerprints near the same neighbour are near each other, and no neighbour has many of them.
    crowd = probes.join(crowds, ["part", "key"], "left_semi").select("id", "fingerprint").distinct()
    keys = [F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in _within(list(range(BITS)), max_distance // 2)]
    met = crowd.select("id", F.explode(F.array(*keys)).alias("key")).groupBy("key").agg(F.collect_list("id").alias("ids"))
    met = met.where(F.size("ids") > 1).select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
    return pairs.unionByName(met.where("a != b")).distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over near fingerprints.

    Every row of ``docs`` gives one row. Documents without an id belong to the group of their
    fingerprint; where no member has an id, ``component_id`` is null.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "distinct_fingerprints")
    roots = components(near_links(prints, max_distance))
    named = prints.join(roots, prints["id"] == roots["node"], "left")
    named = named.select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Columns stay as they are.

    A document without an id only stays if no other of its group has one. Repeated rows (same id, or no id and
    the same text) stay or go together.
    """
    groups = near_copy_groups(docs.select(row_key(docs).alias("doc_id"), "text"), shingle, max_distance)
    return without_keys(docs, groups.where("component_id != doc_id"))
