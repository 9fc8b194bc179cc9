import numpy as np
import pyarrow as pa

from pitlane.llm.toxicity import ToxicityModel
from pitlane.llm.words import Words


def test_words_are_tagged_alike_wherever_they_stand_in_a_text():
    feature = Words(pa.array(["bad"])).hashes()
    model = ToxicityModel(feature, np.array([10.0, -4.0]), np.array([[1.0, -2.0], [-2.0, 3.0]]), np.zeros(3))
    texts = ["so " * n + "bad one bad" + " so" * 40 for n in (30, 62, 63, 64, 127)]
    words, p = model.tag(pa.array([*texts, None, ""]))
    spans = [p[a + n - 5 : a + n + 8] for a, n in zip(words.first, (30, 62, 63, 64, 127))]
    assert spans[0][6] > 0.5
    assert all(np.allclose(x, spans[0]) for x in spans)
