import os
import random
from functools import cache

import regex
from tokenizers import Tokenizer

from pitlane.llm.jobs import rank_file
from pitlane.llm.token_counts import PRE_TOKENS, UNKNOWN, PrefixTrie, learn_weights, piece_scores, pre_tokens, token_counts
from tests.conftest import tables_dir


def test_trie_finds_the_best_split_of_every_word():
    rng = random.Random(1)
    scores = {bytes(rng.choices(b"abc", k=rng.randint(1, 4))): -rng.random() * 5 for _ in range(30)}
    trie = PrefixTrie(scores)

    def plain(word):
        @cache
        def best(end):
            if not end:
                return 0.0, 0
            options = [(best(end - 1)[0] + UNKNOWN, -best(end - 1)[1] - 1)]
            options += [(best(i)[0] + scores[word[i:end]], -best(i)[1] - 1) for i in range(end) if word[i:end] in scores]
            weight, pieces = max(options)
            return weight, -pieces

        return best(len(word))[1]

    words = sorted(bytes(rng.choices(b"abcd", k=size)) for size in [*range(12)] * 30 + [73])
    for order in (words, words[::-1]):
        for word, path in zip(order, trie.walk(order)):
            assert path[-1][1] == plain(word)


def test_texts_are_parted_alike_whatever_characters_they_hold():
    rng, split, pattern = random.Random(7), pre_tokens(), regex.compile(PRE_TOKENS)
    for last in (0xFF, 0x2FF):
        for _ in range(20_000):
            text = "".join(chr(rng.randint(0, last)) if rng.random() < 0.5 else rng.choice("a 'sd\n1") for _ in range(rng.randint(0, 12)))
            assert split(text) == pattern.findall(text)


def test_counts_of_texts(spark):
    texts = ["", None, "the the", "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.n for r in docs.select("i", token_counts("text", rank_file()).alias("n")).collect()}
    assert [tuple(found[i]) for i in range(3)] == [(0, 0), (0, 0), (2, 2)]
    assert found[3].n_pretokens == 1 and 0 < found[3].n_tokens <= 50_000
    assert piece_scores(b"IQ== 0\nISE= 300\n")[b"!"] < piece_scores(b"IQ== 0\nISE= 300\n")[b"!!"]


def test_learned_weights_split_like_the_vocabularys_tokenizer(spark):
    """The tokenizer merges bytes in another way, so numbers differ here and there, but hardly in total."""
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.select("text", token_counts("text", rank_file(), learn_weights(docs, rank_file()))["n_tokens"].alias("n")).collect()
    merged = [len(x.ids) for x in known.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    assert abs(sum(r.n for r in rows) / sum(merged) - 1) < 0.01
    assert all(abs(r.n - n) <= 0.15 * n + 3 for r, n in zip(rows, merged))


def test_weights_follow_the_pieces_that_are_needed(spark):
    docs = spark.createDataFrame([("the cat the cat",), (None,), ("",)], "text string")
    weights = learn_weights(docs, rank_file())
    assert weights[b" cat"] > weights[b" dog"] and weights[b"the"] < weights[b" cat"]
    with open(rank_file(), "rb") as file:
        assert learn_weights(docs.limit(0), rank_file()) == piece_scores(file.read())
