import random
from collections import defaultdict

from pitlane.llm.boilerplate import drop_boilerplate


def test_lines_of_many_sites_keep_their_first_place_only(spark):
    rng = random.Random(2)
    lines = [f"line {i}" for i in range(120)] + ["", " ", "  line 3 "]
    weights = [rng.random() ** 3 for _ in lines]
    sites = [None, *(f"s{j}" for j in range(30))]
    rows = [(i * 7 % 4001, "\n".join(rng.choices(lines, weights, k=rng.randint(0, 9))) if i % 50 else None, rng.choice(sites)) for i in range(500)]
    spread, first = defaultdict(set), {}
    for doc, text, site in sorted(rows, key=lambda r: r[0]):
        for i, line in enumerate((text or "").split("\n")):
            first.setdefault(line.strip(" "), (doc, i))
            spread[line.strip(" ")] |= {site} - {None}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least in (3, 15):
        stays = lambda x, place: not x or len(spread[x]) < least or first[x] == place
        expected = {d: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if stays(x.strip(" "), (d, i))) for d, t, _ in rows}
        assert {r.doc_id: r.text for r in drop_boilerplate(docs, least).collect()} == expected
