"""Secrets in texts: declared patterns, and formats learned from what they match.

The patterns find labelled credentials in the corpus. A probabilistic automaton
learns their formats, another one the formats of other long tokens. Whatever the
patterns leave of a long token is then judged by how much likelier the first makes it, which finds
credentials that no pattern describes, such as a bare key.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.llm.automata import Automaton
from tablecontracts.sources.tables import TableFolder

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(
    r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens long enough to be a secret of their own; they contain every access and hex match.
_LEAST_TOKEN = 16
_LONG = re.compile(rf"[A-Za-z0-9+/_.=-]{{{_LEAST_TOKEN},}}")
_LEAST_VALUE = 6
_LONGEST_EXAMPLE = 256
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("value_start", pa.int64()), ("end", pa.int64())])


class Span(NamedTuple):
    """Code points start:end of a text; the secret itself begins at value_start."""

    kind: str
    start: int
    value_start: int
    end: int


def declared_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the declared patterns match, by start; and what is left of long tokens outside of all matches."""
    found = []
    if ":" in text or "=" in text:
        found += [Span("assign", m.start(), m.start(1), m.end()) for m in _ASSIGN.finditer(text)
                  if m.end() - m.start(1) >= _LEAST_VALUE]
    tokens = [m.span() for m in _LONG.finditer(text)]
    for a, b in tokens:
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            found += [Span(kind, m.start(), m.start(), m.end()) for m in pattern.finditer(text, a, b)]
    found.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
    # Both lists ascend, so one walk along both is enough. A match may reach into the next token.
    free, k, covered = [], 0, 0
    for a, b in tokens:
        at = max(a, covered)
        while k < len(found) and found[k].start < b:
            free.append((at, found[k].start))
            covered = max(covered, found[k].end)
            at = max(at, covered)
            k += 1
        free.append((at, b))
    return found, [(a, b) for a, b in free if b - a >= _LEAST_TOKEN]


class SecretFormats(NamedTuple):
    """Formats of labelled credentials and of other tokens, and the bits of evidence asked for."""

    secret: Automaton
    other: Automaton
    least_bits: float

    def likely(self, value: str) -> bool:
        return self.secret.log2_likelihood(value) - self.other.log2_likelihood(value) >= self.least_bits


def learn_formats(docs: DataFrame, examples: int = 3000, least_bits: float = 10.0) -> SecretFormats | None:
    """Learn both automata from tokens of all texts; None where there are no labelled credentials.

    Each learns from at most `examples` distinct tokens, those with the smallest
    hashes, so that the driver gets a bounded number whatever the corpus holds.
    """
    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column("text").to_pylist():
                spans, free = declared_spans(text or "")
                rows.update((True, text[s.value_start:s.end]) for s in spans)
                rows.update((False, text[a:b]) for a, b in free)
            rows = [r for r in rows if len(r[1]) <= _LONGEST_EXAMPLE]
            yield pa.RecordBatch.from_pydict({"secret": pa.array([r[0] for r in rows], pa.bool_()),
                                              "value": pa.array([r[1] for r in rows], pa.string())})

    found = docs.select("text").mapInArrow(tokens, "secret boolean, value string").distinct()
    order = (F.xxhash64("value"), F.col("value"))
    drawn = [found.where(F.col("secret") == kind).orderBy(*order).limit(examples) for kind in (True, False)]
    rows = drawn[0].unionAll(drawn[1]).collect()
    secret, other = ([r.value for r in rows if r.secret == kind] for kind in (True, False))
    return SecretFormats(Automaton(secret), Automaton(other), least_bits) if secret else None


def spans_of(text: str | None, formats: SecretFormats | None) -> list[Span]:
    """All secrets in a text, by start; declared ones always stay."""
    found, free = declared_spans(text or "")
    if formats:
        found += [Span("format", a, a, b) for a, b in free if formats.likely(text[a:b])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(docs: DataFrame, formats: SecretFormats | None) -> DataFrame:
    """The secrets of each whole text: doc_id and spans (kind, start, value_start, end).

    Null and empty texts have no spans. Every row gives a row, repeated ones
    too; columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in spans_of(t, shared.value)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN))],
                                             ["doc_id", "spans"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, value_start: long, end: long>>")


def mask_secrets(docs: DataFrame, formats: SecretFormats | None, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with `mask` in place of each secret in `text`.

    Overlapping secrets share one mask; a key's name before its value stays.
    Texts without secrets, null ones too, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for span in spans_of(text, shared.value):
            if span.value_start >= at:
                parts += [text[at:span.value_start], mask]
            at = max(at, span.end)
        return "".join([*parts, text[at:]]) if parts else text

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([masked(t) for t in batch.column(at).to_pylist()], pa.string()))

    return docs.mapInArrow(scan, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = TableFolder(spark, folder).table("documents")
    found = find_secrets(docs, learn_formats(docs))
    declared = F.filter("spans", lambda s: s.kind != "format")
    return found.select(
        "doc_id",
        *map(_count, KINDS[:3]),
        F.sha2(_listed(declared), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        _count("format"))
