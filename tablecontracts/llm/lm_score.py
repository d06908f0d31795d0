"""How likely each text is, by word counts and by a context-mixing model of the corpus.

Words of the training documents are counted over the whole corpus. The base
score is that of single words with one added to each count. The model's score
codes each text from start to end with the previous words as contexts (see
`word_contexts`). Words are also spelled bit by bit (see `context_mixing`), so it
tells apart words that the corpus never held.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.llm.context_mixing import END, SLOTS, Fit, Mixer, Tally, count_bits, tally, without_one
from tablecontracts.llm.pieces import PieceTable
from tablecontracts.llm.word_contexts import counted_runs, joined_totals, log2_of_texts, other_totals, packed, runs_of, unpacked, unsorted_runs
from tablecontracts.llm.words import Text, blocks, find_words, hash_of, span_hashes, text_of, word_spans
from tablecontracts.sources.tables import TableFolder, new_work_dir

#: Blocks whose words are counted together before they are sent.
_MERGE = 16
#: Passes over the words that fit the mixing weights; further ones hardly move them.
_PASSES = 4
_BLOCK_BYTES = 2 << 20
#: Blocks of texts whose runs of words are counted together.
_CHUNK_BLOCKS = 8
#: Groups that add up the bit counts of all tasks.
_SLOT_PARTS = 64
_END_KEY = int(hash_of(END.decode()).view(np.int64))
_tables: dict[int, PieceTable] = {}


def held_out() -> Column:
    """Whether a document is kept out of training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: key (its hash), word, n. Every text ends in one END."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, np.ndarray, list[bytes]]] = []
        ends = 0

        def merged() -> pa.RecordBatch:
            keys, first, codes = np.unique(np.concatenate([p[0] for p in pending]), return_index=True, return_inverse=True)
            totals = np.bincount(codes, np.concatenate([p[1] for p in pending]), len(keys)).astype(np.int64)
            words = [w for p in pending for w in p[2]]
            found = pa.array([words[i] for i in first.tolist()], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([found, pa.array(totals)], ["word", "n"])

        for batch in blocks(batches, most=_BLOCK_BYTES):
            text = text_of(batch.column("text"))
            words = find_words(text)
            keys, first, totals = np.unique(words.hashes, return_index=True, return_counts=True)
            raw = text.data.tobytes()
            pending.append((keys, totals, [raw[a:b].lower() for a, b in zip(
                words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]))
            ends += len(batch)
            if len(pending) == _MERGE:
                yield merged()
                pending = []
        if pending:
            yield merged()
        yield pa.RecordBatch.from_pydict({"word": [END.decode()], "n": [ends]})

    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = text_of(batch.column("word"))
            keys = span_hashes(words, words.offsets[:-1], words.offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["key", "word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").mapInArrow(add_keys, "key long, word string, n long"))


class LanguageModel(NamedTuple):
    """The mixer, the log2 probabilities and counts of the commonest words (by ascending key), and the corpus totals."""

    mixer: Mixer
    keys: np.ndarray
    bits: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def values_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word its log2 probability and its count, or -1 if it is not among the commonest."""
        ends = np.cumsum([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        keys = span_hashes(Text(data, ends), np.concatenate([[0], ends[:-1]]), ends)
        values = np.full((len(words), 2), -1.0)
        at = np.searchsorted(self.keys, keys)
        common = np.append(self.keys, np.uint64(0))[at] == keys
        common &= at < len(self.keys)
        values[common] = np.stack([self.bits[at[common]], self.counts[at[common]]], 1)
        values[~common, 0] = self.mixer.log2_of([words[k] for k in np.flatnonzero(~common).tolist()])
        return values.ravel(), np.full(len(words), 2)


def _tallied(counts: DataFrame, weights: np.ndarray, slots: Broadcast) -> Tally:
    """The sums by which a mixer of these weights improves, over all counted words."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = without_one(slots.value)
        total = Tally.empty()
        for batch in batches:
            found = tally(weights, left, [w.encode() for w in batch.column("word").to_pylist()], batch.column("n").to_numpy())
            for own, more in zip(total, found, strict=True):
                own += more
        flat = np.concatenate([x.ravel() for x in total])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat)), "value": flat})

    found = counts.select("word", "n").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    empty = Tally.empty()
    flat = np.zeros(sum(x.size for x in empty))
    flat[found["place"].to_numpy()] = found["value"].to_numpy()
    cuts = np.cumsum([x.size for x in empty])[:-1]
    return Tally(*(x.reshape(like.shape) for x, like in zip(np.split(flat, cuts), empty, strict=True)))


def fit_language_model(counts: DataFrame, common: int = 500_000) -> LanguageModel:
    """The model of all counted words (see `word_counts`).

    The bits of every word of the corpus are counted, into a fixed number of
    slots. The mixing weights and the correcting table are then fitted to every
    occurrence of every word, in a few passes over the words. Executors
    get the counts of at most `common` words; the rest are joined.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SLOTS))
        for batch in batches:
            total += count_bits([w.encode() for w in batch.column("word").to_pylist()], batch.column("n").to_numpy())
        yield pa.RecordBatch.from_pydict({"part": np.arange(_SLOT_PARTS), "sums": [packed(x) for x in np.split(total.ravel(), _SLOT_PARTS)]})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "sums": [packed(sum(unpacked(x.as_py()) for x in table["sums"]))]})

    bits = (counts.select("word", "n").mapInArrow(count, "part long, sums binary")
            .groupBy("part").applyInArrow(add, "part long, sums binary").toArrow().sort_by("part"))
    slots = np.concatenate([unpacked(x) for x in bits["sums"].to_pylist()] or [np.zeros(2 * SLOTS)]).reshape(2, SLOTS).astype(np.float32)
    slots_seen = counts.sparkSession.sparkContext.broadcast(slots)
    fit = Fit()
    for _ in range(_PASSES):
        fit.add(_tallied(counts, fit.next, slots_seen))
    slots_seen.destroy()
    mixer = fit.mixer(slots)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = shared.value.log2_of([w.encode() for w in batch.column("word").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits), batch.column("n")], ["key", "bits", "n"])

    shared = counts.sparkSession.sparkContext.broadcast(mixer)
    top = (counts.orderBy(F.desc("n"), "key").limit(common).sort("word")
           .mapInArrow(spell, "key long, bits double, n long").toArrow())
    shared.destroy()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return LanguageModel(mixer, keys[order], top["bits"].to_numpy()[order], top["n"].to_numpy()[order], totals[0], totals[1])


def _packed_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _rows_of(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def _texts_of(chunk: pa.Scalar) -> Iterator[tuple[Text, np.ndarray]]:
    for data in chunk.values:
        batch = _rows_of(data)
        yield text_of(batch.column("text")), _learned(batch)


def _learned(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_learned").to_numpy(zero_copy_only=False).astype(np.int64)


def _write_chunks(docs: DataFrame, path: str) -> None:
    """Write the rows in chunks of packed blocks: chunk, size, data. Adds _row, a number of each row's own."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        found = blocks(batches, most=_BLOCK_BYTES)
        while own := list(islice(found, _CHUNK_BLOCKS)):
            chunk, size, data = row, 0, []
            for batch in own:
                size += len(text_of(batch.column("text")).data)
                data.append(_packed_rows(batch.append_column("_row", pa.array(row + np.arange(len(batch))))))
                row += len(batch)
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "size": [size], "data": [data]})

    docs.mapInArrow(pack, "chunk long, size long, data array<binary>").write.parquet(path)


def score_texts(docs: DataFrame, counts: DataFrame, model: LanguageModel, work: str,
                learned: Column | None = None) -> DataFrame:
    """Both scores of each whole text, with all columns of `docs` but the text.

    Adds n_tokens (words and one end), n_known (tokens that training texts
    hold), train_tokens, base_score and score (log10 probabilities), and
    bits_per_byte of the words with one blank after each. Null and empty texts
    consist of their end alone. Every row gives a row. `learned` says which
    rows are training texts: what follows a word is counted in them. Without
    it, a text's contexts are known from its own earlier words only.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "text"]
    stamp = hash(work)
    size = 0 if learned is None else model.tokens
    flag = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    _write_chunks(docs.select(*others, "text", flag.alias("_learned")), f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")

    def score(chunk: pa.Table, others_hold: pa.Table) -> pa.Table:
        own = shared.value
        if stamp not in _tables:
            _tables.clear()
            _tables[stamp] = PieceTable(own.values_of, fold=True, dtype=np.float64)
        table = _tables[stamp]
        batches = [_rows_of(data) for data in chunk["data"][0].values]
        texts = [text_of(batch.column("text")) for batch in batches]
        slots = table.learn([(text, *word_spans(text)) for text in texts])
        # Runs are found again below, since those of all blocks take much memory.
        hashes, totals = counted_runs((unsorted_runs(text), _learned(batch)) for text, batch in zip(texts, batches, strict=True))
        totals += joined_totals(others_hold)
        end = own.mixer.log2_of([END])[0]
        return pa.concat_tables([score_block(batch, text, table.tokens(words)[0].reshape(-1, 2).T, end, hashes, totals)
                                 for batch, text, words in zip(batches, texts, slots, strict=True)])

    def score_block(batch: pa.RecordBatch, text: Text, values: np.ndarray, end: float, hashes: np.ndarray, totals: np.ndarray) -> pa.Table:
        contexts = runs_of(text)
        own_totals = totals[np.searchsorted(hashes, contexts.hashes[contexts.distinct()[0]])]
        bits, found = values
        starts, ends = word_spans(text)
        first = np.searchsorted(starts, text.offsets)
        common = found >= 0
        rare = np.flatnonzero(~common)
        keys = span_hashes(text, starts[rare], ends[rare]).view(np.int64)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[first])

        spelled = np.full(int(contexts.first[-1]), end)
        spelled[np.arange(len(starts)) + 2 * np.repeat(np.arange(len(batch)), np.diff(first)) + 1] = bits
        log2 = log2_of_texts(contexts, own_totals, _learned(batch), spelled, size)
        return pa.Table.from_arrays(
            [*(batch.column(c) for c in others), batch.column("_row"), pa.array(np.diff(first) + 1),
             pa.array(summed(common)), pa.array(summed(np.where(common, np.log10(found + 1 + ~common), 0.0))),
             pa.array(log2 * math.log10(2)), pa.array(-log2 / (summed(ends - starts + 1) + 1)),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(keys))],
            [*others, "_row", "n_tokens", "_known", "_logs", "score", "bits_per_byte", "_rare"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    chunks.select("chunk", "data").groupBy("chunk").cogroup(other_totals(chunks, _texts_of).groupBy("chunk")).applyInArrow(
        score, f"{kinds}_row long, n_tokens long, _known long, _logs double, score double, bits_per_byte double, "
               "_rare array<long>").write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    rare = (scored.select("_row", F.explode("_rare").alias("key")).join(counts.select("key", "n"), "key")
            .groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_more_logs")))
    ending = counts.where(F.col("key") == _END_KEY).select("n").first()
    ending = ending[0] if ending else 0
    size = math.log10(model.tokens + model.distinct + 1)
    return scored.join(rare, "_row", "left").select(
        *others, "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0)) + int(ending > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0)) + math.log10(ending + 1) - F.col("n_tokens") * size).alias("base_score"),
        "score", "bits_per_byte")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of every document, learned from the documents that are not held out."""
    docs = TableFolder(spark, folder).table("documents").select("doc_id", held_out().alias("held_out"), "text")
    work = new_work_dir(spark, "language-model")
    # Sorted, since words that begin alike are spelled together.
    word_counts(docs.where("not held_out")).sortWithinPartitions("word").write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    return score_texts(docs, counts, fit_language_model(counts), work, ~F.col("held_out"))
