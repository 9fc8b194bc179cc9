"""Token counts under a unigram model of a byte-level vocabulary, without tokenising every word anew.

Texts repeat words, and words repeat beginnings. So the distinct pre-tokens form a trie, each node of which
has the best split of the prefix it stands for. Walked depth first, which is the order of the alphabet, a
word only costs the bytes behind the beginning that it shares with the one before.

The vocabulary comes without weights. They are learned from the corpus: its distinct pre-tokens are counted,
then split and the pieces counted anew in turns.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from math import log

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import groups
from pitlane.session import materialize

#: How the vocabulary's tokenizer parts a text before it looks at single pieces.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same with Latin-1's letters, numbers and white space spelled out. Most texts hold no other characters,
#: and Python's own regular expressions split them in half the time.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xA0"
_LATIN = f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

#: The same for Spark's own regular expressions, which count the pre-tokens of a corpus.
_JAVA_PRE_TOKENS = "(?U)" + PRE_TOKENS

#: Log-weight of a byte that the vocabulary lacks.
UNKNOWN = -50.0

#: A task forgets the counts of whole words beyond this many (some 200 MB); results stay the same.
WORDS = 2_000_000


def pre_tokens() -> Callable[[str], list[str]]:
    """A function that parts a text as the vocabulary's tokenizer does."""
    any_text, latin = regex.compile(PRE_TOKENS).findall, re.compile(_LATIN).findall

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return any_text(text)
        return latin(text)

    return split


def piece_scores(ranks: bytes) -> dict[bytes, float]:
    """Log-weights to start from, for the pieces of a vocabulary in rank form.

    Pieces were added from the most frequent one down, so weights fall with the rank as word frequencies
    do. Single bytes come first in the file whatever their use; they weigh less than all other pieces.
    """
    pairs = [line.split() for line in ranks.splitlines()]
    known = {base64.b64decode(a): int(b) for a, b in pairs}
    last = 10 * max(known.values(), default=0) + 10
    return {x: -log(r + 1 if len(x) > 1 else last) for x, r in known.items()}


class PrefixTrie:
    """Finds the likeliest split of byte strings into pieces; of equally likely splits, one with the fewest.

    A node has the weight and the number of pieces of its prefix's best split, and where the last of these
    begins. A byte outside the vocabulary is a piece of its own.
    """

    def __init__(self, scores: dict[bytes, float]):
        # With the ends of all pieces, which have no weight, a search from the right knows when to stop.
        self.ends: dict[bytes, float | None] = {x[i:]: None for x in scores for i in range(1, len(x))}
        self.ends.update(scores)

    def walk(self, words: Iterable[bytes]) -> Iterator[list[tuple[float, int, int]]]:
        """The nodes on the way to each word, root first. Words in order share most of them; they hold until the next word."""
        find, path, previous = self.ends.get, [(0.0, 0, 0)], b""
        for word in words:
            shared = 0
            for x, y in zip(word, previous):
                if x != y:
                    break
                shared += 1
            del path[shared + 1 :]
            for i in range(len(path), len(word) + 1):
                weight, pieces, last = path[i - 1]
                weight, pieces, last = weight + UNKNOWN, pieces + 1, i - 1
                for begin in range(i - 1, -1, -1):
                    score = find(word[begin:i], 1)
                    if score is None:
                        continue
                    if score == 1:
                        # No piece ends like this; a log-weight is never 1.
                        break
                    before, count, _ = path[begin]
                    before += score
                    if before > weight or before == weight and count < pieces:
                        weight, pieces, last = before, count + 1, begin
                path.append((weight, pieces, last))
            previous = word
            yield path


def learn_weights(docs: DataFrame, ranks: str, rounds: int = 3) -> dict[bytes, float]:
    """Log-weights of all pieces of a vocabulary, from how often the corpus needs them.

    Every pre-token of every document counts. Spark adds up the distinct ones; each round splits those by the
    weights so far and counts their pieces. Only a number for each piece of the vocabulary is gathered. A
    piece that is never needed keeps a weight below all others. Without text the first weights stay.
    """
    with open(ranks, "rb") as file:
        scores = piece_scores(file.read())
    words = F.explode(F.regexp_extract_all("text", F.lit(_JAVA_PRE_TOKENS), F.lit(0)))
    counted = docs.select(words.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.sortWithinPartitions("word"), "pre_tokens")

    def pieces(weights: dict[bytes, float]) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, total = PrefixTrie(weights), defaultdict(int)
            for batch in batches:
                words = batch["word"].cast(pa.binary()).to_pylist()
                for word, n, path in zip(words, batch["n"].to_pylist(), trie.walk(words)):
                    end = len(word)
                    while end:
                        begin = path[end][2]
                        total[word[begin:end]] += n
                        end = begin
            yield pa.record_batch([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["piece", "n"])

        return counted.mapInArrow(count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))

    for _ in range(rounds):
        found = pieces(scores).toArrow()
        times = dict(zip(found["piece"].to_pylist(), found["n"].to_pylist()))
        if not times:
            break
        total = log(sum(times.values()) + len(scores))
        scores = {x: log(times.get(x, 0) + 0.5) - total for x in scores}
    return scores


def token_counts(text: Column | str, ranks: str, weights: dict[bytes, float] | None = None) -> Column:
    """A struct of ``n_pretokens`` and ``n_tokens`` of a text; both are 0 for a null or empty one.

    ``ranks`` is the path of a byte-level vocabulary in rank form; the driver reads it and sends it along.
    ``weights`` are those that ``learn_weights`` found; without them, weights follow the rank.
    """
    if weights is None:
        with open(ranks, "rb") as file:
            weights = piece_scores(file.read())

    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, trie = pre_tokens(), PrefixTrie(weights)
        known: dict[str, int] = {}
        for texts in parts:
            words, tokens = [], []
            for part in groups(texts):
                found = [split(text.as_py() or "") for text in texts[part]]
                if len(known) > WORDS:
                    known.clear()
                new = sorted(set().union(*found) - known.keys())
                paths = trie.walk(word.encode("utf-8", "surrogatepass") for word in new)
                known.update((word, path[-1][1]) for word, path in zip(new, paths))
                words += map(len, found)
                tokens += (sum(map(known.__getitem__, x)) for x in found)
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_pretokens", "n_tokens"])

    return F.arrow_udf(count, "n_pretokens long, n_tokens long")(text)
