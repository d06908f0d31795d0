"""Licence notices in texts: named phrases, and blocks that contain a notice's words.

A block is any run of words of a given length, twice the notice's own or more. It
matches a notice where it holds at least a given share of the notice's distinct
words, in any order and with others between. The join is exact. The notices'
words are ordered by how many documents hold them, rarest first, so a matching
block must hold one of the first few; only blocks around those are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.llm.words import PLAIN, Words, blocks, find_words, text_of
from tablecontracts.sources.tables import TableFolder

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences that open the notices of common licences, with the label of each.
NOTICES = {
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files to deal in the software without restriction",
    "apache-notice": "licensed under the apache license version 2 0 you may not use this file except in compliance "
                     "with the license",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "cc-notice": "this work is licensed under a creative commons attribution 4 0 international license",
}
#: Length of a block for notices of up to half as many words.
BLOCK_WORDS = 64
_FOUND = ("doc_id {kind}, n_words long, places array<long>, phrase_labels array<string>, "
          "notice_labels array<string>, containment double")


class Notice(NamedTuple):
    """Which of the shared words a notice has, and which of them are its rarest; the last entry stands for all others."""

    label: str
    words: np.ndarray
    rare: np.ndarray
    least: int
    block: int


def _hashes(text: str) -> np.ndarray:
    """A notice's or phrase's words, split as those of documents are."""
    return find_words(text_of(pa.array([text])), PLAIN).hashes


def _order(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """The words, those in the fewest documents first (ties by hash)."""
    if not len(words):
        return words

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in blocks(batches):
            found = find_words(text_of(batch.column("text")), PLAIN)
            at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
            hit = np.flatnonzero(words[at] == found.hashes)
            total += np.bincount(np.unique(found.rows()[hit] * len(words) + at[hit]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(words)), "n": total})

    totals = np.zeros(len(words), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return words[np.lexsort((words, totals))]


def _most_held(places: list[int], codes: list[int], size: int) -> int:
    """The most distinct codes that any block of `size` words holds; places ascend."""
    held: dict[int, int] = {}
    best = start = 0
    for place, code in zip(places, codes, strict=True):
        held[code] = place
        while places[start] <= place - size:
            if held.get(codes[start]) == places[start]:
                del held[codes[start]]
            start += 1
        best = max(best, len(held))
    return best


def _noticed(code: np.ndarray, first: np.ndarray, notice: Notice) -> Iterator[tuple[int, float]]:
    """Rows with a block that contains the notice well enough, and the share held; code: each word's place or -1."""
    hits = np.flatnonzero(notice.words[code])
    seeds = hits[notice.rare[code[hits]]]
    rows = np.searchsorted(first, seeds, "right") - 1
    begins = np.searchsorted(hits, np.maximum(seeds - notice.block + 1, first[rows]))
    ends = np.searchsorted(hits, np.minimum(seeds + notice.block, first[rows + 1]))
    enough = ends - begins >= notice.least
    for row, a, b in zip(rows[enough].tolist(), begins[enough].tolist(), ends[enough].tolist(), strict=True):
        codes = code[hits[a:b]].tolist()
        if len(set(codes)) >= notice.least:
            held = _most_held(hits[a:b].tolist(), codes, notice.block)
            if held >= notice.least:
                yield row, held / np.count_nonzero(notice.words)


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another in one text."""
    at = np.flatnonzero(words.hashes == phrase[0])
    at = at[at + len(phrase) <= words.first[np.searchsorted(words.first, at, "right")]]
    for k, word in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + k] == word]
    return at


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  threshold: float = 0.8) -> DataFrame:
    """Each text's licence phrases and the notices that one of its blocks contains.

    Columns: doc_id, n_words, places (word positions of all phrases, ascending),
    phrase_labels and notice_labels (sorted, distinct), containment (the largest
    share of a notice that counts; 0 without one). A notice counts where a block
    holds `threshold` of its words. Null and empty texts have no words and no
    labels. Notices and phrases are split into words as texts are; those without
    words match nothing. Every row gives a row; columns other than doc_id and text
    are ignored.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    hashed = {label: _hashes(text) for label, text in notices.items()}
    split = {label: np.unique(words) for label, words in hashed.items() if len(words)}
    order = _order(docs, np.unique(np.concatenate([np.zeros(0, np.uint64), *split.values()])))
    known, codes = np.sort(order), np.argsort(order)
    listed = []
    for label, words in split.items():
        least = math.ceil(threshold * len(words) - 1e-9)
        places = np.sort(codes[np.searchsorted(known, words)])
        held, rare = np.zeros((2, len(known) + 1), bool)
        held[places] = rare[places[:len(places) - least + 1]] = True
        listed.append(Notice(label, held, rare, least, max(BLOCK_WORDS, 2 * len(hashed[label]))))
    named_by = [(_hashes(phrase), label) for phrase, label in phrases.items()]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = find_words(text_of(batch.column("text")), PLAIN)
            n = len(batch)
            places = [[] for _ in range(n)]
            named, noticed, best = ([set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n))
            for phrase, label in named_by:
                at = _phrase_places(words, phrase)
                for row, place in zip((np.searchsorted(words.first, at, "right") - 1).tolist(), at.tolist(), strict=True):
                    places[row].append(place - int(words.first[row]))
                    named[row].add(label)
            code = np.full(len(words.hashes), -1)
            if listed:
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                code = np.where(known[at] == words.hashes, codes[at], -1)
            for notice in listed:
                for row, share in _noticed(code, words.first, notice):
                    noticed[row].add(notice.label)
                    best[row] = max(best[row], share)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(words.first).astype(np.int64),
                "places": pa.array([sorted(p) for p in places], pa.list_(pa.int64())),
                "phrase_labels": pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                "notice_labels": pa.array([sorted(x) for x in noticed], pa.list_(pa.string())), "containment": best})

    return docs.select("doc_id", "text").mapInArrow(find, _FOUND.format(kind=kind))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_licenses(TableFolder(spark, folder).table("documents"))
    labels = F.array_sort(F.array_union("phrase_labels", "notice_labels"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"))
