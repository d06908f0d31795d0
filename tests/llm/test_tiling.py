"""Benchmark coverage against greedy string tiling in plain Python. All texts are made up for the test."""

import random

import pytest

from tablecontracts.llm import decontaminate


def tiled(text, item, least=5):
    """Words of the item that tiles cover, and their number: the longest free common run first, then the first in the text."""
    marked, covered, tiles = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                       and a + n not in marked and b + n not in covered):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return len(covered), tiles
        marked.update(range(a, a + n))
        covered.update(range(b, b + n))
        tiles += 1


@pytest.mark.parametrize("words", [3, 40])
def test_coverage_matches_greedy_tiling(spark, words):
    rng = random.Random(words)
    items = [[f"w{rng.randrange(words)}" for _ in range(rng.randrange(10, 25))] for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(4):
            item = rng.choice(items)
            a = rng.randrange(len(item))
            parts += item[a:a + rng.randrange(4, 20)] + [f"w{rng.randrange(words)}"]
        texts.append(parts)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.coverage * len(items[r.item_id])), r.tiles)
           for r in decontaminate.find_leaks(docs, bench, threshold=0.6).collect()}
    expected = {(d, i): tiled(t, item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {k: v for k, v in expected.items() if v[0] >= 0.6 * len(items[k[1]])}
    assert expected and got == expected
