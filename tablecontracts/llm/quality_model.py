"""Text quality learned from labels: random-indexing word vectors and a small network.

Every hashed word has a fixed random index vector. A word's own vector is the
sum of its neighbours' index vectors over the whole corpus. A document is
described by the mean vector of its words and of its distinct words, which
differ where a text repeats itself. A two-layer network turns that into a
probability, calibrated by a temperature on labelled documents kept apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablecontracts.llm.words import SIGNED, Words, blocks, find_words, text_of
from tablecontracts.sources.tables import TableFolder

_SLOT_BITS = 14
_SLOTS = 1 << _SLOT_BITS
_SIZE = 32
_REACH = 2


def _index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each slot, and an empty one for the text's edge."""
    vectors = np.random.default_rng(7).choice(np.float32([-1, 0, 0, 1]), (_SIZE, _SLOTS + 1))
    vectors[:, _SLOTS] = 0
    return vectors


def _slots(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of each word slot, of length 1, from all texts.

    Words are hashed to a fixed number of slots, so that the vectors take 2 MB
    whatever the size of the corpus. Slots that no word falls in stay zero.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index_vectors()
        total = np.zeros((_SIZE, _SLOTS))
        for batch in blocks(batches):
            words = find_words(text_of(batch.column("text")), SIGNED)
            slots, rows = _slots(words), words.rows()
            near = np.zeros((_SIZE, len(slots)), np.float32)
            for k in range(1, _REACH + 1):
                same = rows[k:] == rows[:-k]
                near[:, k:] += index[:, np.where(same, slots[:-k], _SLOTS)]
                near[:, :-k] += index[:, np.where(same, slots[k:], _SLOTS)]
            for d in range(_SIZE):
                total[d] += np.bincount(slots, near[d], _SLOTS)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *(pa.array(total[d, used].astype(np.int64)) for d in range(_SIZE))],
            ["slot", *(f"v{d}" for d in range(_SIZE))])

    parts = docs.select("text").mapInArrow(count, "slot int, " + ", ".join(f"v{d} long" for d in range(_SIZE)))
    sums = parts.groupBy("slot").agg(*(F.sum(f"v{d}").alias(f"v{d}") for d in range(_SIZE))).toArrow()
    vectors = np.zeros((_SLOTS, _SIZE), np.float32)
    if len(sums):
        vectors[sums["slot"].to_numpy()] = np.stack([sums[f"v{d}"].to_numpy() for d in range(_SIZE)], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(words: Words, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean vector of its words, that of its distinct words, and the share of distinct words."""
    slots, rows = _slots(words), words.rows()
    n = len(words.first) - 1
    out = np.zeros((n, 2 * vectors.shape[1] + 1), np.float32)
    keys = np.unique(rows * _SLOTS + slots)
    distinct = np.bincount(keys // _SLOTS, minlength=n)
    for at, own_rows, own_slots, counts in (
            (0, rows, slots, np.diff(words.first)), (1, keys // _SLOTS, keys % _SLOTS, distinct)):
        full = np.flatnonzero(counts)
        if len(full):
            starts = np.searchsorted(own_rows, full)
            size = vectors.shape[1]
            out[full, at * size:(at + 1) * size] = np.add.reduceat(vectors[own_slots], starts) / counts[full, None]
    out[:, -1] = distinct / np.maximum(np.diff(words.first), 1)
    return out


class Network(NamedTuple):
    """A two-layer network over standardized inputs; its output is divided by the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        x = (inputs - self.mean) / self.spread
        return np.tanh(x @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_network(inputs: np.ndarray, labels: np.ndarray, width: int = 32, epochs: int = 60,
                  rate: float = 0.003, decay: float = 1e-3) -> Network:
    """Fit on four fifths of the rows by Adam, then the temperature on the rest."""
    rng = np.random.default_rng(11)
    held = rng.permutation(len(labels)) % 5 == 0
    x, y = inputs[~held].astype(np.float64), labels[~held]
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / spread
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)), np.zeros(width),
               rng.normal(0, width ** -0.5, width), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            step += 1
            hidden = np.tanh(x[batch] @ weights[0] + weights[1])
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[batch]) / len(batch)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            slopes = [x[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for w, slope, m, v in zip(weights, slopes, first, second, strict=True):
                slope = slope + decay * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if not held.any():
        return network
    logits, y = network.logits(inputs[held]), labels[held]

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    return network._replace(temperature=min(np.geomspace(1, 10, 61), key=loss))


class QualityModel(NamedTuple):
    """Word vectors with the network over them; without labels of both kinds, the share of good ones alone."""

    vectors: np.ndarray
    network: Network | None
    share: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.share)
        return self.network.probabilities(pooled(find_words(text_of(texts), SIGNED), self.vectors))


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> QualityModel:
    """Learn from labelled documents (labels: doc_id, quality of 0 or 1).

    Word vectors come from all texts, the network from at most `most_labels`
    labelled documents, those with the smallest hashes of their ids. Null ids
    and labels are left out; an id labelled both ways counts as bad. With no
    labels at all every text scores 0.5.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            inputs = pooled(find_words(text_of(batch.column("text")), SIGNED), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.FixedSizeListArray.from_arrays(inputs.ravel(), inputs.shape[1])
                 .cast(pa.list_(pa.float32()))], ["doc_id", "inputs"])

    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    described = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (described.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, inputs array<float>")
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels).toArrow())
    known = rows["label"].to_numpy()
    if len(np.unique(known)) < 2:
        return QualityModel(vectors, None, float(known.mean()) if len(known) else 0.5)
    inputs = rows["inputs"].combine_chunks().flatten().to_numpy().reshape(len(known), -1)
    return QualityModel(vectors, train_network(inputs, known), float(known.mean()))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """All rows and columns, with each whole text's probability of good quality as column `name`.

    Null and empty texts are scored as texts without words. A column that has
    that name already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            scores = pa.array(shared.value.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned without the held-out ones' labels."""
    tables = TableFolder(spark, folder)
    docs = tables.table("documents")
    model = fit_quality(docs, tables.table("labels").where(~held_out()))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
