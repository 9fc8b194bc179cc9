"""Language of a text by rank order: its most frequent letter groups against those of each language.

A profile lists the most frequent groups of one to three letters, padded with a blank at the ends of
words, from the most frequent one down. The distance of a document to a language sums how far each of
its own top groups is out of place in that language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.llm.words import groups

#: Groups in a profile.
TOP = 400

UNKNOWN = "und"

#: Bytes of text whose letter groups are sorted at a time; small arrays stay in the processor's cache.
SMALL = 1 << 20

#: Stands for everything that is no letter. Letter groups are numbers with 21 bits for each character.
BLANK_CODE = 1


def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _frequent(texts: pa.Array, owner: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter groups of the texts by owner: owner, group, count; each owner's most frequent ones first.

    Ties go to the group that has fewer letters, then to the smaller letters.
    """
    lowered = [x.as_py().lower() if x.is_valid else "" for x in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    of = np.repeat(owner, [len(x) + 1 for x in lowered]) if len(lowered) else np.zeros(0, np.int64)
    of = np.concatenate([of[:1], of, of[-1:]])[: len(codes)]
    codes[~letters[codes]] = BLANK_CODE
    keep = np.concatenate([[True], (codes[1:] != BLANK_CODE) | (codes[:-1] != BLANK_CODE)])
    codes, of = codes[keep], of[keep]
    present = np.zeros(len(letters), bool)
    present[codes] = present[BLANK_CODE] = True
    symbols, own = np.flatnonzero(present), np.cumsum(present)[codes]
    bits = int(len(symbols)).bit_length()
    letter = own > 1
    one = np.flatnonzero(letter)
    before, after = own[one - 1], own[np.minimum(one + 1, len(own) - 1)]
    last = one[after == 1]
    parts = [own[one], before << bits | own[one], own[last] << bits | 1, (before << bits | own[one]) << bits | after]
    owners = [of[one], of[one], of[last], of[one]]
    found = np.sort(np.concatenate([o << 3 * bits | g for o, g in zip(owners, parts)]))
    head = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
    count = np.diff(np.concatenate([head, [len(found)]]))
    found = found[head]
    order = np.argsort((found >> 3 * bits << 40) - count, kind="stable")
    found, count = found[order], count[order]
    symbols = np.concatenate([[0], symbols])
    mask = (1 << bits) - 1
    group = symbols[found >> 2 * bits & mask] << 42 | symbols[found >> bits & mask] << 21 | symbols[found & mask]
    return found >> 3 * bits, group, count


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each the letter groups of its profile in order."""

    languages: list[str]
    profiles: list[list[int]]

    def predict(self, text: Column | str) -> Column:
        """A struct of the nearest language ``lang_pred`` and ``score``, its share of all closeness (0 to 1).

        A null text, or one without a letter, gets ``und`` and 0, as does every text if no language is
        known. Equally near languages: the first in alphabetical order.
        """
        languages, profiles = self.languages, self.profiles

        def nearest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letters, names = _letters(), np.array([*languages, UNKNOWN], object)
            known = np.unique(np.array([g for p in profiles for g in p], np.int64))
            places = np.full((len(languages), len(known) + 1), -1)
            for i, p in enumerate(profiles):
                places[i, np.searchsorted(known, p)] = np.arange(len(p))
            for texts in parts:
                best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
                for rows in groups(texts, SMALL) if languages else ():
                    many = rows.stop - rows.start
                    doc, group, _ = _frequent(texts[rows], np.arange(many), letters)
                    first = np.searchsorted(doc, np.arange(many))
                    rank = np.arange(len(doc)) - first[doc]
                    doc, group, rank = (x[rank < TOP] for x in (doc, group, rank))
                    at = np.minimum(np.searchsorted(known, group), len(known) - 1)
                    at[known[at] != group] = len(known)
                    far = [np.bincount(doc, np.where(p[at] < 0, TOP, np.abs(p[at] - rank)), many) for p in places]
                    size = np.bincount(doc, minlength=many)
                    near = np.maximum(1 - np.array(far) / np.maximum(size * TOP, 1), 1e-9)
                    some = np.flatnonzero(size)
                    best[rows][some] = near.argmax(axis=0)[some]
                    score[rows][some] = (near.max(axis=0) / near.sum(axis=0))[some]
                yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

        return F.arrow_udf(nearest, "lang_pred string, score double")(text)


def fit_languages(docs: DataFrame, lang: str = "lang") -> LanguageModel:
    """Profiles of all languages named in ``lang``, from every document that has a language and a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen = _letters(), {}
        for batch in batches:
            codes = batch["lang"].dictionary_encode()
            for rows in groups(batch["text"], SMALL):
                who, group, n = _frequent(batch["text"][rows], codes.indices[rows].to_numpy().astype(np.int64), letters)
                for i in np.unique(who).tolist():
                    seen.setdefault(codes.dictionary[i].as_py(), []).append((group[who == i], n[who == i]))
            for name, parts in seen.items():
                group, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                seen[name] = [(group, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64))]
        for name, [(group, n)] in seen.items():
            yield pa.record_batch([pa.array([name] * len(group), pa.string()), pa.array(group), pa.array(n)], names=["lang", "letters", "n"])

    known = docs.select(F.col(lang).cast("string").alias("lang"), "text").where("lang is not null and text is not null")
    totals = known.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    profiles: dict[str, list[int]] = {}
    for r in totals.withColumn("place", place).where(F.col("place") <= TOP).orderBy("lang", "place").collect():
        profiles.setdefault(r.lang, []).append(r.letters)
    return LanguageModel(list(profiles), list(profiles.values()))
