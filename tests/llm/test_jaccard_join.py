"""The similarity join against all pairs of word sets. All texts are made up for the test."""

import random
import re

import numpy as np
import pytest

from tablecontracts.llm import jaccard_join as J

SCHEMA = "doc_id long, text string, text_key string, root int"


def sets_of(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    return [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()} for w in words]


def expected(texts):
    """Size and component of each text, by comparing all pairs."""
    sets, root = sets_of(texts), list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and find(a) != find(b) and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(s), find(k)) for k, s in enumerate(sets)}


def edited(rng, words, most):
    words = list(words)
    for _ in range(rng.randrange(most)):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
    return " ".join(words)


@pytest.mark.parametrize("tree, common", [(512, 64), (8, 4)])
def test_components_match_all_pairs(spark, scratch, monkeypatch, tree, common):
    # Small trees are split, and their texts visit each other's parts.
    monkeypatch.setattr(J, "_TREE", tree)
    monkeypatch.setattr(J, "COMMON", common)
    rng = random.Random(1)
    bases = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (120, 120, 60, 30, 9, 9, 400)]
    texts = [edited(rng, rng.choice(bases), 7) for _ in range(260)]
    # A passage that many otherwise different texts share, and a chain of ever later edits.
    texts += [" ".join([*bases[0][:80], *(f"own{rng.randrange(9999)}" for _ in range(60))]) for _ in range(60)]
    chain = list(bases[1])
    for k in range(0, 100, 4):
        chain[k] = "step"
        texts.append(" ".join(chain))
    texts += [None, "", " \n", "one two", "ONE\x0btwo", "one", "a b c d", "a b c d e", "word " * 5000, "a b " * 300] + texts[:20]
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.similar_texts(docs, scratch).collect()}
    assert got == expected(texts)


def test_empty_tables_and_null_ids(spark, scratch):
    rows = [(None, "same old text", "", 1), (7, "same old text", "", 1), (7, "same old text", "", 1), (3, "", "", 1), (3, "other", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in J.similar_texts(docs, f"{scratch}/a").collect()), key=str)
    assert got == [(3, 0, 3), (3, 1, 3), (7, 1, 7), (7, 1, 7), (None, 1, 7)]
    assert J.similar_texts(docs.limit(0), f"{scratch}/b").count() == 0


def test_texts_meet_once_however_many_shingles_they_share(spark, scratch):
    words = [f"w{k}" for k in range(400)]
    docs = spark.createDataFrame([(k, " ".join([*words, *["end"] * k]), "", 1) for k in range(2)], SCHEMA)
    assert {r.component_id for r in J.similar_texts(docs, scratch).collect()} == {0}
    assert spark.read.parquet(f"{scratch}/members").count() == 2


def test_trees_lose_no_similar_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, (6, 600), dtype=np.uint64)
    sets = []
    for _ in range(300):
        s = base[rng.integers(6)][:rng.integers(1, 600)].copy()
        s[rng.random(len(s)) < rng.choice([0, 0.05, 0.1])] += np.uint64(rng.integers(1, 9))
        sets.append(np.unique(s))
    sizes, trees = np.array([len(s) for s in sets]), np.sort(rng.integers(0, 3, 300))
    tree = J.Tree(trees, J.points(sets), sizes, np.arange(300), np.ones(300, bool))
    a, b, _ = tree.pairs()
    found = {tuple(sorted(p)) for p in zip(tree.order[a].tolist(), tree.order[b].tolist())}
    similar = {(i, j) for j in range(300) for i in range(j) if trees[i] == trees[j]
               and 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}
    assert similar and similar <= found and len(found) < 4 * len(similar)


def test_pairs_that_share_late_shingles_alone_are_not_named_again_and_again(spark, scratch, monkeypatch):
    named, compared = [], J._compared

    def counted(rows, nearest):
        pairs = compared(rows, nearest)
        named.append(pairs.count())
        return pairs

    monkeypatch.setattr(J, "_compared", counted)
    monkeypatch.setattr(J, "COMMON", 4)
    # Texts that share one long, common passage; each one's other words stand in a single text besides.
    passage = " ".join(f"p{k}" for k in range(3000))
    other = [" ".join(f"t{n}w{k}" for k in range(600)) for n in range(12)]
    texts = [f"{passage} {o}" for o in other] + [f"own{n} {o}" for n, o in enumerate(other)]
    docs = spark.createDataFrame([(k, t, "", 1) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in J.similar_texts(docs, scratch).collect()}
    assert got == {k: root for k, (_, root) in expected(texts).items()}
    assert sum(named) <= 12 * 11
