"""Collocations against a plain-Python count. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from tablecontracts.llm import collocations as C
from tablecontracts.llm import frequent

SCHEMA = "doc_id long, text string, lang string, n string, phrase int"


def counted(docs, best=2000):
    """The same ranking from a count of every phrase."""
    rows = []
    docs = [(text, "und" if lang is None else lang) for text, lang in docs]
    for lang in {d[1] for d in docs}:
        f, n = Counter(), 0
        for text in (d[0] or "" for d in docs if d[1] == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(rows)


@pytest.mark.parametrize("bits", [28, 8])
def test_ranking_matches_plain_python(spark, scratch, monkeypatch, bits):
    # With few bits nearly every pair counts as frequent; results stay the same.
    monkeypatch.setattr(frequent, "BITS", bits)
    rng = random.Random(1)
    vocabulary = [*(f"w{k}" for k in range(40)), "É", "Éa", "THE", "the", "a b c", "x\x0by", "once, more", "new york city"]
    docs = [(" ".join(rng.choices(vocabulary, k=rng.randrange(60))) + rng.choice(["", ".", "\n w1"]), rng.choice(["en", "de", None, ""]))
            for _ in range(800)]
    docs += [(None, "en"), ("", "fr"), ("only.one,word;each!", "it"), ("same words here " * 4000, "long"), ("EN en", "EN")] + [docs[0]] * 3
    frame = spark.createDataFrame([(k, t, lang, "own", 1) for k, (t, lang) in enumerate(docs)], SCHEMA).repartition(7)
    got = sorted(tuple(r) for r in C.collocations(frame, scratch).collect())
    assert got == counted(docs)
    assert {r[0] for r in got} == {"en", "de", "und", "", "long"}


def test_only_the_best_are_ranked(spark, scratch, monkeypatch):
    monkeypatch.setattr(C, "BEST", 3)
    docs = [("b a, a b, c d e, x y", "en")] * 12
    frame = spark.createDataFrame([(1, t, lang, "", 1) for t, lang in docs], SCHEMA)
    assert sorted(tuple(r) for r in C.collocations(frame, f"{scratch}/a").collect()) == counted(docs, 3)
    assert C.collocations(frame.limit(0), f"{scratch}/b").count() == 0


def test_words_spelled_like_their_language_count(spark, scratch):
    docs = [("is it an en dash, it is de facto", lang) for lang in ("it", "is", "de", "en", None)] * 12 + [("und so weiter", None)] * 12
    frame = spark.createDataFrame([(1, t, lang, "", 1) for t, lang in docs], SCHEMA)
    assert sorted(tuple(r) for r in C.collocations(frame, scratch).collect()) == counted(docs)
