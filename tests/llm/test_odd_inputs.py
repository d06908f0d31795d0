"""Text operators on inputs that used to hang them, change them or confuse them. All texts, keys and urls are made up."""

import random
import re

import pytest

import corpus_pipeline
from tablecontracts.llm import licenses, near_duplicates, quality_rules, secrets, url_filter


def test_letters_of_labels_are_ascii():
    # The long s and the Kelvin sign count as s and k where case is ignored beyond ASCII.
    assert not secrets.declared_spans("paſſword: hunter22 toKen: hunter22")[0]
    assert [s.kind for s in secrets.declared_spans("PassWord: hunter22 ToKeN=hunter22")[0]] == ["assign", "assign"]


def test_many_hashes_in_one_text_take_linear_time():
    rng = random.Random(1)
    text = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(100_000))
    found, free = secrets.declared_spans(text)
    assert sum(s.kind == "hex" for s in found) > 99_000 and len(free) < 1000


def test_what_matches_leave_of_a_token_is_judged():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["token=abc1234", "x" * 20, "AKIA" + "B" * 16, "0123456789abcdef" * 2, "/", " ", "=", "Zz9" * 7]) for _ in range(8))
        found, free = secrets.declared_spans(text)
        covered = {k for s in found for k in range(s.start, s.end)}
        letters = "".join(" " if k in covered else c for k, c in enumerate(text))
        # A token is what stands between other characters in the text itself; parts of one stay apart where a match lies between.
        assert free == [m.span() for m in re.finditer(r"[A-Za-z0-9+/_.=-]{16,}", letters)]


def test_notices_are_split_as_texts_are(spark):
    notice = 'Permission is hereby granted, free-of-charge: to any person ("the licensee")!'
    docs = spark.createDataFrame([(1, f"So: {notice} End."), (2, "other"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs, {"free-of-charge": "free"}, {"own": notice, "blank": "!!"}).collect()}
    assert found[1].notice_labels == ["own"] and found[1].containment == 1.0 and found[1].phrase_labels == ["free"]
    assert not found[2].notice_labels
    nothing = licenses.find_licenses(docs, {}, {}).collect()
    assert len(nothing) == 3 and not any(r.notice_labels or r.phrase_labels for r in nothing)


def test_urls_with_forty_shared_keys(spark, scratch):
    keys = "&".join(f"k{k}=1" for k in range(40))
    labels = spark.createDataFrame([(f"http://s{k}.org/a?{keys}", "block") for k in range(6)] + [(f"http://t{k}.org/b", "allow") for k in range(20)],
                                   "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://new.info/x?k7=2"), (2, "http://new.info/b")], "page_id long, url string")
    got = {r.page_id: (r.verdict, r.by_mined_rule) for r in url_filter.judge_urls(pages, scratch, labels=labels).collect()}
    assert got == {1: ("block", True), 2: ("allow", True)}


def test_long_and_short_baskets_give_the_same_rules(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(sorted(rng.sample("abcdefg", rng.randrange(1, 6))), rng.choice(["allow", "block", "block"])) for _ in range(200)]
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    mined = [tuple(map(str, r)) for r in url_filter.mine_rules(labelled, least_confidence=0.7).collect()]
    monkeypatch.setattr(url_filter, "_MOST_ITEMS", 1)
    assert mined and sorted(tuple(map(str, r)) for r in url_filter.mine_rules(labelled, least_confidence=0.7).collect()) == sorted(mined)


OWN = "doc_id long, text string, lang string, source string, text_key string, _quality string, quality string, n_words string, one int, `doc` int"


@pytest.fixture(scope="module")
def own_columns(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(f"w{rng.randrange(90)}" for _ in range(80)), "en", "s", f"key{k}", "q", "r", "n", k, k) for k in range(40)]
    return spark.createDataFrame([*rows, (99, rows[0][1], "en", "s", "copy", "q", "r", "n", 1, 1)], OWN)


def test_own_columns_survive(spark, own_columns, scratch):
    kept = near_duplicates.without_near_duplicates(own_columns, scratch)
    assert kept.columns == own_columns.columns and sorted(kept.collect()) == sorted(own_columns.where("doc_id < 99").collect())
    spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int").write.parquet(f"{scratch}/in/labels.parquet")
    good = corpus_pipeline.keep_good(spark, own_columns, f"{scratch}/in")
    assert good.columns == own_columns.columns and good.exceptAll(own_columns).isEmpty()


def test_limits_follow_each_group(spark, own_columns):
    # In one source every word stands for a symbol; there, that is usual.
    rng = random.Random(5)
    rows = [(k, " ".join(f"w{rng.randrange(5000)}{'#' * (k % 2)}" for _ in range(60)), "en", f"s{k % 2}") for k in range(600)]
    odd = " ".join(f"w{k}###" for k in range(60))
    docs = spark.createDataFrame([*rows, (600, odd, "en", "s0"), (601, "", "en", "s0"), (602, None, None, None)], "doc_id long, text string, lang string, source string")
    counts = quality_rules.text_counts(docs)
    judged = {r.doc_id: r.unusual for r in quality_rules.judged(counts, quality_rules.group_limits(counts)).collect()}
    assert "symbol_share" in judged.pop(600)
    assert len(judged) == 602 and sum(bool(judged[k]) for k in range(600)) == 0
    assert quality_rules.group_limits(quality_rules.text_counts(own_columns)).count() == 1


def test_repeated_lines_and_base_rules(spark, scratch):
    words = " ".join(f"w{k}" for k in range(60))
    texts = ["a\nb\na\n\n\na \n", words, "same old words " * 30, "few words", None]
    spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(spark, scratch).collect()}
    assert [got[k].n_dup_lines for k in range(5)] == [1, 0, 0, 0, 0]
    assert [got[k].base_failed for k in range(5)] == [True, False, True, True, True]
    assert not any(got[k].kept for k in (0, 2, 3, 4))
