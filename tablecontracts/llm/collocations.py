"""Collocations: phrases whose words stand together more often than chance lets them.

Only the longest windows are counted: each word with the ones that follow it in
columns of their own, padded where a piece of text ends. A ROLLUP over these
columns then sums the windows by ever shorter beginnings, which gives the counts
of all shorter phrases at once.

A first pass finds which phrases are frequent enough to be ranked. Windows are
padded from where they would be rare, so that few distinct ones remain. The
frequent phrases are a bitmap of bounded size; where several share a bit, some
windows are longer than they have to be, and no count changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecontracts.llm.frequent import frequent_bits, is_set
from tablecontracts.llm.pieces import gathered
from tablecontracts.llm.words import LOWER, Text, Words, blocks, find_words, mixed, span_hashes, text_of
from tablecontracts.sources.tables import TableFolder, new_work_dir

LONGEST = 3
LEAST_COUNT = 10
#: Share of a phrase's places, in percent, that a longer phrase must cover to replace it.
COVERED = 50
BEST = 2000
_BLOCK_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Blanks stand between words (class 0), signs between pieces of text (class 2).
_CLASSES = np.ones(256, np.uint8)
_CLASSES[[0x20, 0x09]] = 0
_CLASSES[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def _words_of(batch: pa.RecordBatch) -> tuple[Text, Words, np.ndarray, np.ndarray, pa.DictionaryArray]:
    """A block's text and words; for each word its key within its language, and whether the next one is in its piece."""
    text = text_of(batch.column("text"))
    found = find_words(text, _CLASSES)
    langs = batch.column("lang").dictionary_encode()
    names = text_of(langs.dictionary)
    marks = span_hashes(names, names.offsets[:-1], names.offsets[1:], fold=False)
    rows = found.rows()
    # Not simply combined by XOR: a word that is spelled like its language would get the key 0, which stands for no word.
    keys = found.hashes + marks[langs.indices.to_numpy()[rows]] * _STEP if len(rows) else found.hashes
    is_word = _CLASSES[text.data[found.starts]] == 1
    followed = np.zeros(len(rows), bool)
    followed[:-1] = is_word[:-1] & is_word[1:] & (rows[:-1] == rows[1:])
    return text, found._replace(hashes=keys), is_word, followed, langs


def _phrases(keys: np.ndarray, is_word: np.ndarray, followed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, of two and so on: the key of the one that starts at each word, and whether there is one."""
    phrase, there, end = keys, is_word, np.arange(len(keys))
    for k in range(LONGEST):
        yield phrase, there
        # The last words of a block start no longer phrase: nothing follows the very last one.
        there = there & followed[end]
        end = np.minimum(end + 1, len(keys) - 1)
        phrase = mixed(phrase * _STEP + keys[end])


def _keys_of(batch: pa.RecordBatch) -> np.ndarray:
    """The keys of all phrases of a block."""
    _, found, is_word, followed, _ = _words_of(batch)
    return np.concatenate([keys[there] for keys, there in _phrases(found.hashes, is_word, followed)])


def window_counts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """How often each longest frequent window occurs: lang, w1, w2, w3, n.

    Missing words are empty. Every word starts one window, also one that is not
    frequent itself: its window is empty.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=_BLOCK_BYTES):
            text, found, is_word, followed, langs = _words_of(batch)
            lead, inside = np.zeros((LONGEST, len(is_word)), np.uint64), is_word
            for k, (phrase, there) in enumerate(_phrases(found.hashes, is_word, followed)):
                inside = inside & there & is_set(shared.value, phrase)
                here = np.flatnonzero(inside)
                lead[k, here] = found.hashes[here + k]
            row_lang = langs.indices.to_numpy()[found.rows()].astype(np.uint64)
            key = row_lang
            for column in lead:
                key = mixed(key * _STEP + column)
            key, lead, at = key[is_word], lead[:, is_word], np.flatnonzero(is_word)
            _, one, n = np.unique(key, return_index=True, return_counts=True)
            columns = []
            for k in range(LONGEST):
                there = lead[k, one] > 0
                word = np.minimum(at[one] + k, len(found.starts) - 1)
                sizes = np.where(there, found.ends[word] - found.starts[word], 0)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
                data = LOWER[gathered(text.data, found.starts[word], sizes)]
                columns.append(pa.Array.from_buffers(pa.large_string(), len(one), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                               .cast(pa.string()))
            lang = langs.dictionary.take(pa.array(row_lang[at[one]].astype(np.int64)))
            # One text for each window: a row with fewer columns takes half the room in the shuffle, more so among its like.
            windows = pc.binary_join_element_wise(*columns, lang, "\t")
            order = pc.sort_indices(windows)
            yield pa.RecordBatch.from_arrays([windows.take(order), pa.array(n).take(order)], ["window", "n"])

    counted = texts.mapInArrow(count, "window string, n long").groupBy("window").agg(F.sum("n").alias("n"))
    # No word holds a tab.
    parts = F.split("window", "\t", LONGEST + 1)
    return counted.select(parts[LONGEST].alias("lang"), *(parts[k].alias(f"w{k + 1}") for k in range(LONGEST)), "n")


def collocations(docs: DataFrame, work: str) -> DataFrame:
    """Each language's BEST phrases of two to LONGEST words: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z. Words stand between blanks; a phrase never reaches over a
    line end or one of `.,;:!?`. A null text is empty, a null lang is `und`. Rows
    that repeat count as often as they come, and other columns are ignored.

    A phrase needs LEAST_COUNT places (a) in its language, which has n words. Cut
    in two parts that occur l and r times, it scores floor(1000000 * a * a / (l * r));
    its weakest cut counts, of equal ones the first. Phrases that stand inside
    a longer one at COVERED percent of their places or more are left out. Equal
    scores are ranked by a, then by the phrase's bytes. Intermediate tables are
    written under `work`.
    """
    spark = docs.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    names = [f"w{k + 1}" for k in range(LONGEST)]
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    bits, = frequent_bits(texts, _keys_of, [LEAST_COUNT], _BLOCK_BYTES)
    windows = kept(window_counts(texts, bits), "windows")
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # Of `size` words, where the last one is not just padding.
    size = F.lit(LONGEST) - F.bit_count("level").cast("int")
    last = F.element_at(F.array(F.lit("-"), *names), size + 1)
    counts = kept(sums.where(F.col("level") < 1 << LONGEST).withColumn("size", size).where(last != "")
                  .select("lang", "size", F.array_join(F.slice(F.array(*names), 1, size), " ").alias("phrase"), "f")
                  .where((F.col("size") == 0) | (F.col("f") >= LEAST_COUNT)), "counts")
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")

    # The first k words, and those after them.
    parts = (phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
             .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
             .select("lang", "a", "k", "first", F.expr("substring(phrase, length(first) + 2)").alias("rest")))
    short = counts.where((F.col("size") > 0) & (F.col("size") < LONGEST))
    left = short.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = short.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    weakest = (parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
               .groupBy("lang", F.concat_ws(" ", "first", "rest").alias("phrase"), "a")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    words = F.split("phrase", " ").alias("words")
    within = F.explode(F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
                              "i -> array_join(slice(words, i, n), ' '))))"))
    longer = (phrases.where("size > 2").select("lang", "size", "a", words).select("lang", within.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(longer, ["lang", "phrase"], "left").where(f"within is null or 100 * within < {COVERED} * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= BEST)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(TableFolder(spark, folder).table("documents"), new_work_dir(spark, "collocations"))
