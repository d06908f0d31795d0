"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, credentials and labels here are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecontracts.llm import (
    bpe, checksums, context_mixing, decontaminate, graphs, licenses, lm_score, near_duplicates, quality_model, quality_rules, secrets,
    token_records, url_filter, word_contexts)
from tablecontracts.llm.words import blocks, find_words, hash_of, text_of

ODD = [None, "", "  ", "it's  a  b.", "a  b", "\n\n x", "x<|endoftext|>  y", "aaaaaaa aaaa", "　x y　",
       "A<|ENDOFTEXT|>b.", "a\x01b \x01", "word " * 3000, "é, ñ. ###", "same text", "same text", "z" * 5000]
SCHEMA = "doc_id long, text string, score string, spans int"


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a null id, repeated rows, and columns whose names clash with results."""
    rows = [(k if k != 3 else None, t, "own", 1) for k, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def prose(rng, n, words=300):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_words_are_those_of_a_regular_expression():
    texts = [t or "" for t in ODD]
    words = find_words(text_of(pa.array(ODD)))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    assert np.diff(words.first).tolist() == [len(e) for e in expected]
    assert words.hashes.tolist() == [int(hash_of(w)) for e in expected for w in e]


def test_blocks_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": ODD})
    assert [t for b in blocks([batch], most=10) for t in b.column("text").to_pylist()] == ODD


def test_checksum_of_a_known_string():
    data = np.frombuffer(b"123456789", np.uint8)
    assert checksums.crc32c(data, np.array([0, 0]), np.array([9, 0])).tolist() == [0xE3069283, 0]


def test_token_records_hold_the_tokenizers_ids(spark, odd, empty, scratch, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    index = token_records.write_token_records(odd, f"{scratch}/a", vocabulary)
    got = token_records.read_token_records(index).orderBy("start").collect()
    rows = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    expected = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in rows]
    assert [r.n_tokens for r in got] == expected
    assert [r.start for r in got] == [sum(expected[:k]) for k in range(len(expected))]
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    ids = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in rows]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    # Single records through the index, in an order of their own.
    shuffled = index.orderBy(F.xxhash64("offset", "shard"))
    fetched = token_records.fetch_records(shuffled).collect()
    assert [r.doc_id for r in fetched] == [r.doc_id for r in shuffled.collect()]
    assert sorted(map(str, ((r.doc_id, r.ids) for r in fetched))) == sorted(map(str, zip((r.doc_id for r in rows), ids)))
    assert token_records.fetch_records(index.limit(0)).count() == 0
    nothing = token_records.write_token_records(empty, f"{scratch}/b", vocabulary)
    assert token_records.read_token_records(nothing).count() == 0


def test_a_damaged_record_is_noticed(tmp_path):
    data, _ = token_records._framed([b"payload"])
    path = tmp_path / "x"
    path.write_bytes(data[:14] + b"!" + data[15:])
    with pytest.raises(ValueError, match="checksum"):
        list(token_records.records_of(f"file://{path}"))


def test_bpe_gives_the_tokenizers_ids_and_the_text_back(odd, empty):
    tokenizer = Tokenizer.from_str(bpe.byte_vocabulary())
    for row in bpe.encode_texts(odd.withColumn("doc_id", F.col("text")), bpe.byte_vocabulary()).collect():
        assert row.ids == tokenizer.encode(row.doc_id or "", add_special_tokens=False).ids
        assert row.decoded == (row.doc_id or "")
    assert bpe.encode_texts(empty, bpe.byte_vocabulary()).count() == 0


def test_secrets_are_found_and_masked(spark, odd, empty):
    rng = random.Random(1)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    texts = [f"{prose(rng, 5)} password={key()} {prose(rng, 5)} ordinaryverylongword" for _ in range(80)]
    bare = key()
    docs = spark.createDataFrame([*enumerate([*texts, f"just {bare} here", "token: token: abcdefgh"])], "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs, formats).collect()}
    assert all([s[0] for s in found[k]] == ["assign"] for k in range(80))
    assert found[80] == [("format", 5, 25)]
    assert found[81] == []
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, formats).collect()}
    assert masked[80] == "just [secret] here" and "password=[secret] " in masked[0]
    assert sorted(secrets.mask_secrets(odd, None).collect(), key=str) == sorted(odd.collect(), key=str)
    assert secrets.learn_formats(empty) is None


def test_quality_model_on_held_out_labels(spark, odd, empty):
    rng = random.Random(2)
    rows = [(k, prose(rng, 60) if k % 3 else " ".join(f"w{rng.randrange(300)}###" for _ in range(60)), int(k % 3 > 0))
            for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit_quality(docs.drop("quality"), docs.where("doc_id < 400"))
    scored = quality_model.with_quality(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.97
    again = quality_model.with_quality(odd, model).collect()
    assert len(again) == odd.count() and all(0 <= r.score <= 1 for r in again)
    nothing = quality_model.fit_quality(empty, docs)
    assert {r.score for r in quality_model.with_quality(odd, nothing).collect()} == {0.5}


def test_components_of_random_links(spark, scratch):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(30)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in graphs.components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/g").collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: root[x] for x in linked}


def test_near_duplicates_match_all_pairs(spark, odd, scratch):
    rng = random.Random(4)
    texts = [prose(rng, 80, 5000) for _ in range(20)] + [None, "", "one two", "ONE  two"]
    for _ in range(150):
        words = texts[rng.randrange(3)].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    root = list(range(len(texts)))
    links = [(a, b) for b in range(len(texts)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in range(10):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, f"{scratch}/a").collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(odd, f"{scratch}/b")
    assert kept.columns == odd.columns
    assert kept.where("text = 'same text'").count() == 1 and kept.where("text like 'zzz%'").count() == 1


def test_moved_benchmark_passages_are_found(spark, odd, empty):
    rng = random.Random(5)
    item = prose(rng, 40, 5000).split()
    moved = " ".join([*item[20:], prose(rng, 30, 5000), *item[:20]])
    docs = spark.createDataFrame([(1, moved), (2, prose(rng, 100, 5000)), (3, " ".join(item[:10])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found] == [(1, 7, 1.0, 2)]
    assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == {2, 3, 4}
    assert decontaminate.without_leaks(odd, items).count() == odd.count()
    assert decontaminate.find_leaks(odd, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "it is Two plus two , two plus two"), (2, "two plus"), (3, "two"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "two plus two"), (8, "TWO PLUS TWO"), (9, ""), (10, "plus two two plus")],
                                  "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, items).collect())
    assert found == [(1, 7, 1.0, 1), (1, 8, 1.0, 1)]
    assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == {2, 3, 4}


def test_licences_by_phrase_and_by_notice(spark, odd, empty):
    rng = random.Random(6)
    notice = licenses.NOTICES["mit-notice"].split()
    rng.shuffle(notice)
    docs = spark.createDataFrame([
        (1, f"{prose(rng, 100)} {' '.join(notice)} {prose(rng, 50)}"), (2, "under the Apache-License, or CC BY."),
        (3, prose(rng, 200)), (4, "apache. other license")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert found[1].notice_labels == ["mit-notice"] and found[1].containment == 1.0
    assert found[2].phrase_labels == ["apache", "cc-by"] and found[2].places == [2, 5]
    assert not found[3].notice_labels and not found[4].phrase_labels
    assert licenses.find_licenses(odd).count() == odd.count() and licenses.find_licenses(empty).count() == 0


def test_notices_are_found_wherever_they_start(spark):
    notice = licenses.NOTICES["mit-notice"].split()
    stretched = " ".join(f"{word} between" for word in notice)
    long = " ".join(f"term{k}" for k in range(150))
    docs = spark.createDataFrame([*((k, "other " * k + stretched) for k in range(64)), (64, f"so {long} it is")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs, notices={"mit": " ".join(notice), "long": long}).collect()}
    assert all(found[k].notice_labels == ["mit"] and found[k].containment == 1.0 for k in range(64))
    assert found[64].notice_labels == ["long"] and found[64].containment == 1.0


def test_url_rules(spark, scratch):
    urls = ["http://a.example.net/en/1", "http://A.example.NET/de/1", "http://example.com/de/x?y", "http://x.org/fr/",
            "http://net", "no url", None, "http://new.io/de/3"] * 5
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, scratch).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("a.example.net", "/de/1", "net/", "block")
    assert got[2][2:] == ("example.com/de/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4] == ("net", "", None, "allow") and got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2:] == (None, "block")


def test_url_rules_from_labels_of_their_own(spark, scratch):
    labels = [(f"http://site{k}.info/{('en', 'de')[k % 2]}/{k}", "allow") for k in range(2000)]
    labels += [(f"http://free-bets.site{k}.info/en/{k}", "block") for k in range(6)]
    pages = spark.createDataFrame([(1, "http://free-bets.new.org/en/7"), (2, "http://new.info/de/7"), (3, "http://a.net/x")],
                                  "page_id long, url string")
    labels = spark.createDataFrame(labels, "url string, verdict string")
    got = {r.page_id: (r.verdict, r.by_mined_rule) for r in url_filter.judge_urls(pages, scratch, labels=labels).collect()}
    assert got == {1: ("block", True), 2: ("allow", True), 3: ("block", False)}


def test_base_score_by_hand(spark, odd, scratch):
    docs = spark.createDataFrame([(1, "a b A"), (2, "b new"), (3, None)], "doc_id long, text string")
    counts = lm_score.word_counts(docs.where("doc_id = 1"))
    model = lm_score.fit_language_model(counts, common=1)
    got = {r.doc_id: r for r in lm_score.score_texts(docs, counts, model, f"{scratch}/a").collect()}
    # Training tokens: a twice, b, and one end; four in all, three distinct.
    assert got[1].base_score == pytest.approx(np.log10([3 / 8, 2 / 8, 3 / 8, 2 / 8]).sum())
    assert got[2].base_score == pytest.approx(np.log10([2 / 8, 1 / 8, 2 / 8]).sum())
    assert (got[2].n_tokens, got[2].n_known, got[3].n_tokens) == (3, 2, 1)
    assert all(r.score < 0 for r in got.values())
    assert lm_score.score_texts(odd.drop("score"), counts, model, f"{scratch}/b").count() == odd.count()


def test_model_score_depends_on_word_order_and_repetition(spark, scratch):
    rng = random.Random(7)
    phrases = [prose(rng, 8) for _ in range(30)]
    learned = [" ".join(rng.choices(phrases, k=12)) for _ in range(60)]
    text = " ".join(phrases[:10]).split()
    shuffled = rng.sample(text, len(text))
    fresh = [f"new{k}" for k in range(20)]
    repeated = fresh * 4
    docs = spark.createDataFrame([*enumerate([*learned, " ".join(text), " ".join(shuffled), " ".join(repeated),
                                              " ".join(rng.sample(repeated, len(repeated)))])], "doc_id long, text string")
    is_learned = F.col("doc_id") < len(learned)
    counts = lm_score.word_counts(docs.where(is_learned))
    scored = lm_score.score_texts(docs, counts, lm_score.fit_language_model(counts), scratch, is_learned).collect()
    ordered, mixed_up, repeats, mixed_repeats = (r.bits_per_byte for r in sorted(scored, key=lambda r: r.doc_id)[-4:])
    assert ordered < 0.6 * mixed_up and repeats < 0.8 * mixed_repeats


def test_spelling_is_fitted_to_every_word(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abcdefg", k=rng.randrange(1, 9))) for _ in range(3000)})
    times = np.array([rng.choice([1, 1, 2, 40]) for _ in words])
    rows = [(k, w, int(n)) for k, (w, n) in enumerate(zip(words, times))]
    counts = spark.createDataFrame(rows, "key long, word string, n long").repartition(3)
    got = lm_score.fit_language_model(counts).mixer
    words = [w.encode() for w in words]
    slots = context_mixing.count_bits(words, times)
    left, fit = context_mixing.without_one(slots), context_mixing.Fit()
    costs = []
    for _ in range(lm_score._PASSES):
        sums = context_mixing.tally(fit.next, left, words, times)
        fit.add(sums)
        costs.append(fit.costs.sum())
    assert costs == sorted(costs, reverse=True) and costs[-1] < costs[0]
    assert np.allclose(got.weights, fit.best, atol=1e-4) and np.allclose(got.refined, fit.mixer(slots).refined, atol=1e-4)


def test_probabilities_of_all_texts_add_up_to_one_at_most():
    texts = [" ".join(words) for n in range(10) for words in itertools.product("ab", repeat=n)]
    found = word_contexts.runs_of(text_of(pa.array(texts)))
    spelled = np.full(int(found.first[-1]), np.log2(1 / 3))
    unseen = np.zeros(len(found.distinct()[0]))
    whole = 2 ** word_contexts.log2_of_texts(found, unseen, np.zeros(len(texts), np.int64), spelled, 0)
    assert whole[0] == pytest.approx(1 / 3) and 0.7 < whole.sum() <= 1


def test_native_counts_match_plain_python(odd):
    for r in quality_rules.text_counts(odd.withColumn("own", F.col("text"))).collect():
        text = r.own or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + i for k, w in enumerate(windows) if (len(set(windows)) == 1 < len(windows) or windows.count(w) > 1) for i in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_runs_are_counted_in_all_other_chunks_and_take_little_room(spark):
    rng = random.Random(8)
    chunks = [[prose(rng, 3000, 90), prose(rng, 2000, 90), None] for _ in range(3)]
    rows = [(k, 30 << 20, [t or "" for t in texts]) for k, texts in enumerate(chunks)]
    # The first text of each chunk is a learned one; each text is a block of its own.
    read = lambda data: [(text_of(pa.array([t.as_py()])), np.array([int(k == 0)])) for k, t in enumerate(data.values)]
    found = word_contexts.other_totals(spark.createDataFrame(rows, "chunk long, size long, data array<string>"), read).toArrow()
    runs = [[word_contexts.runs_of(text_of(pa.array([t]))).hashes.tolist() for t in texts] for texts in chunks]
    for k in range(3):
        totals = word_contexts.joined_totals(found.filter(pa.array([c == k for c in found["chunk"].to_pylist()])))
        learned = Counter(h for j in range(3) if j != k for h in runs[j][0])
        assert totals.tolist() == [learned[h] for h in sorted({h for own in runs[k] for h in own})]
    hashes = np.unique(word_contexts.runs_of(text_of(pa.array([prose(rng, 200_000, 5000)]))).hashes)
    assert len(word_contexts.packed(np.diff(hashes))) < 4.5 * len(hashes)
