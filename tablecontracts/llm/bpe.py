"""Byte-pair encoding and decoding by an index of where each pair occurs.

The new words of a partition are merged together, not one after another. An
index maps each pair of neighbouring symbols that has a merge rule to all its
positions. The rules that have positions are applied from the lowest rank up,
each at all its positions, and the pairs that a merge forms join the index. A
word sees its rules in the same order as when it is encoded alone.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tablecontracts.llm.pieces import PieceTable, gathered, without_signs
from tablecontracts.llm.words import Text, blocks, text_of, word_spans
from tablecontracts.sources.tables import TableFolder

#: How byte-level vocabularies split text before merging: contractions, then letters, digits or
#: other signs with one space before them, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_PENDING_BYTES = 16 << 20
_models: dict[int, tuple[ByteBpe, PieceTable]] = {}


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from code point 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level vocabulary with its merge rules, from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first_ids = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        keys = np.array([a << 32 | b for a, b, _ in self.rules], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pairs = keys[self.pair_ranks]
        back = {letter: b for b, letter in letters.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.every_id = np.arange(size)
        self.bytes_of = np.full(size, b"", object)
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(back[c] for c in token)
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        longest = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of text end to end, and how many each has."""
        words: dict[str, int] = {}
        plan: list[int] = []
        firsts = []
        for piece in pieces:
            firsts.append(len(plan))
            text = piece.decode()
            for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
                if k % 2:
                    plan.append(-1 - self.added[part])
                else:
                    plan += [words.setdefault(w, len(words)) for w in WORDS.findall(part)]
        ids, sizes = self.merge([w.encode() for w in words])
        # Added tokens count from the end: number -1 - id stands for that id.
        begins = np.concatenate([np.cumsum(sizes) - sizes, len(ids) + self.every_id[::-1]])
        ids, sizes = np.concatenate([ids, self.every_id]), np.concatenate([sizes, np.ones_like(self.every_id)])
        return gathered(ids, begins[plan], sizes[plan]), np.add.reduceat(sizes[plan], firsts)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end after every merge rule that applies, and how many each has."""
        # All words' symbols end to end, with -1 before, between and after them.
        raw = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ends = np.cumsum([0] + [len(w) + 1 for w in words])
        symbols = self.first_ids[raw]
        symbols[ends] = -1
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray, to: np.ndarray) -> None:
            """Add the pairs of symbols at `at` and `to` to the index."""
            left, right = symbols[at], symbols[to]
            keys = left << 32 | right
            row = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            found = np.flatnonzero((self.pairs[row] == keys) & (left >= 0) & (right >= 0))
            ranks = self.pair_ranks[row[found]]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[found[order]]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b:
                    rank = int(ranks[a])
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(active, rank)
                    places[rank].append(at[a:b])

        note(np.arange(len(symbols) - 1), np.arange(1, len(symbols)))
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.rules[rank]
            lists = places.pop(rank)
            at = np.concatenate(lists) if len(lists) > 1 else lists[0]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                at = _apart(np.unique(at), after)
            if not len(at):
                continue
            to = after[at]
            symbols[at], symbols[to] = joined, -2
            after[at] = end = after[to]
            before[end] = at
            start = before[at]
            note(np.concatenate([start, at]), np.concatenate([at, end]))
        left_over = symbols >= 0
        return symbols[left_over], np.diff(np.cumsum(left_over)[ends])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.bytes_of[ids].tolist()).decode(errors="replace")


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap their neighbours (in "aaa"), every second one from the first."""
    index = np.arange(len(at))
    follows = np.zeros(len(at), bool)
    follows[1:] = at[1:] == after[at[:-1]]
    return at[(index - np.maximum.accumulate(np.where(follows, 0, index))) % 2 == 0]


def _pieces(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Spans of white space with the word after it, over the whole text, closing signs apart.

    A word is only closed where no white space outside ASCII stands at its
    end, since that belongs to one run with the white space that follows.
    """
    _, ends = word_spans(text)
    data = text.data
    wide = (data[np.maximum(ends - 2, 0)] == 0xC2) | ((data[np.maximum(ends - 3, 0)] >> 2) == 0xE0 >> 2)
    cuts = np.union1d(text.offsets, ends[~wide])
    return without_signs(text, cuts[:-1], cuts[1:])


def _model(tokenizer_json: str) -> tuple[ByteBpe, PieceTable]:
    """This process's vocabulary and the words that it has encoded, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _models:
        model = ByteBpe(tokenizer_json)
        _models[key] = model, PieceTable(model.encode)
    return _models[key]


def encode_texts(docs: DataFrame, tokenizer_json: str, keep: str = "doc_id", digests: bool = False) -> DataFrame:
    """Encode each whole text and decode the ids again.

    Returns the column `keep`, n_tokens and, by default, ids (array of int)
    and decoded. With `digests`, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 stand in their place. A null text counts as
    empty: no ids, an empty decoded text. Every row gives a row, repeated ones
    too; other columns are ignored. Names of added tokens within a text are
    read as those tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = docs.select(keep, "text").schema[keep]
    out = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"

    def finish(pending: list[tuple[pa.RecordBatch, Text]]) -> Iterator[pa.RecordBatch]:
        model, table = _model(shared.value)
        spans = [_pieces(text) for _, text in pending]
        learned = table.learn([(text, *span) for (_, text), span in zip(pending, spans, strict=True)])
        for (batch, text), (starts, _), slots in zip(pending, spans, learned, strict=True):
            ids, sizes = table.tokens(slots)
            upto = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, text.offsets)]
            rows = [ids[a:b] for a, b in zip(upto[:-1], upto[1:], strict=True)]
            decoded = [model.decode(row) for row in rows]
            found = {keep: batch.column(keep), "n_tokens": np.diff(upto).astype(np.int64)}
            if digests:
                found["ids_sha256"] = [hashlib.sha256(",".join(map(str, r.tolist())).encode()).hexdigest() for r in rows]
                found["decoded_sha256"] = [hashlib.sha256(t.encode()).hexdigest() for t in decoded]
            else:
                found["ids"] = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids, pa.int32()))
                found["decoded"] = decoded
            yield pa.RecordBatch.from_pydict(found)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in blocks(batches):
            pending.append((batch, text_of(batch.column("text"))))
            size += len(pending[-1][1].data)
            if size >= _PENDING_BYTES:
                yield from finish(pending)
                pending, size = [], 0
        if pending:
            yield from finish(pending)

    return docs.select(keep, "text").mapInArrow(
        encode, f"`{kept.name}` {kept.dataType.simpleString()}, n_tokens long, {out}")


def byte_vocabulary() -> str:
    """The JSON text of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return encode_texts(TableFolder(spark, folder).table("documents"), byte_vocabulary(), digests=True)
