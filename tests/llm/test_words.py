import random
import re

import numpy as np
import pyarrow as pa

from pitlane.llm.words import Words, window_hashes, window_minima


def test_words_and_window_hashes_match_a_plain_split():
    rng = random.Random(1)
    texts = [None, "", " ", "ab  c\n", "\x0bé longerthaneightbytes x"]
    texts += ["".join(rng.choice("ab \n\x0cé") for _ in range(rng.randint(0, 50))) for _ in range(500)]
    words = Words(pa.array(texts))
    expected = [(i, x.encode()) for i, t in enumerate(texts) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert [(int(d), words.data[a:b].tobytes()) for d, a, b in zip(words.doc, words.start, words.end)] == expected
    assert words.joined()[0] == b"".join(x + b" " for _, x in expected)
    hashes = words.hashes()
    assert len(set(zip(hashes.tolist(), (x for _, x in expected)))) == len({x for _, x in expected}) == len(set(hashes.tolist()))
    for n in (1, 3, 20):
        seen = {tuple(hashes[i : i + n].tolist()): int(h) for i, h in enumerate(window_hashes(hashes, n))}
        assert len(set(seen.values())) == len(seen)
        assert window_minima(hashes, n).tolist() == [int(np.min(hashes[i : i + n])) for i in range(len(hashes) - n + 1)]
