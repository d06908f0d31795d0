"""Token ids as length-delimited binary records with a separate offset index.

Each document is one record: its length (8 bytes), the masked CRC-32C of those
bytes, the payload, and the payload's masked CRC-32C; all numbers are little
endian. Readers of the common record format for training data can read these
files. The payload is one byte that tells whether the document has an id, one
byte with the width of a token id (2 or 4), the id (8 bytes) and the token ids.

The index is a Parquet table with one row for each record, so a reader that
shuffles can fetch any record by file and offset.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecontracts.llm.checksums import crc32c, masked
from tablecontracts.llm.pieces import PieceTable, without_signs
from tablecontracts.llm.words import blocks, text_of, word_spans
from tablecontracts.sources.tables import TableFolder, new_work_dir

INDEX = "doc_id long, shard int, file string, offset long, length long, n_tokens long"
_HEAD = np.dtype([("length", "<u8"), ("length_sum", "<u4")])
_PREFIX = np.dtype([("has_id", "u1"), ("width", "u1"), ("doc_id", "<i8")])
_BUFFER = 4 << 20
_BETWEEN = "\x01"
_TOGETHER = 2000
_tables: dict[int, PieceTable] = {}


def _piece_table(tokenizer_json: str) -> PieceTable:
    """This process's ids of words already met, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)

        def ids_of(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        between = ids_of(_BETWEEN)[0]

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            """Encode many words as one text, with a sign between them that no other word holds."""
            ids, alone = [], []
            for k in range(0, len(words), _TOGETHER):
                texts = [w.decode() for w in words[k:k + _TOGETHER]]
                alone += [k + i for i, t in enumerate(texts) if _BETWEEN in t]
                ids += ids_of("".join(f"{t.replace(_BETWEEN, '')} {_BETWEEN} " for t in texts))
            ids = np.array(ids, np.int32)
            ends = np.flatnonzero(ids == between)
            sizes = np.diff(ends, prepend=-1) - 1
            ids = np.delete(ids, ends)
            for i in reversed(alone):
                at, own = int(sizes[:i].sum()), ids_of(words[i].decode())
                ids = np.concatenate([ids[:at], own, ids[at + sizes[i]:]])
                sizes[i] = len(own)
            return ids, sizes

        _tables[key] = PieceTable(encode, fold=True)
    return _tables[key]


def _framed(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The payloads as records, and the size of each record."""
    sizes = np.array([len(p) for p in payloads], np.int64)
    ends = np.cumsum(sizes)
    sums = masked(crc32c(np.frombuffer(b"".join(payloads), np.uint8), ends - sizes, ends)).astype("<u4")
    heads = np.zeros(len(payloads), _HEAD)
    heads["length"] = sizes
    at = np.arange(len(payloads)) * 8
    heads["length_sum"] = masked(crc32c(sizes.astype("<u8").view(np.uint8), at, at + 8))
    parts = [x for k, p in enumerate(payloads) for x in (heads[k].tobytes(), p, sums[k].tobytes())]
    return b"".join(parts), sizes + _HEAD.itemsize + 4


def write_token_records(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """Write every document's token ids to record files under `folder`; returns the index.

    Documents (columns doc_id, text; others are ignored) are written in
    ascending doc_id order, null ids first, over files numbered in that order.
    `end_id` closes each document. A null text counts as empty and gives a
    record that holds `end_id` alone; repeated rows give a record each. The
    tokenizer, given as its JSON text, must drop white space, so that a word's
    ids do not depend on its neighbours. A task that runs again writes the
    same file again, and a file appears under its name only when complete.
    """
    from tokenizers import Tokenizer

    largest = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True).values())
    width = 2 if largest < 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        target = f"{folder}/records/part-{shard:06d}.tfrecord"
        part = None
        offset = 0
        for batch in blocks(batches):
            if part is None:
                store, path = fs.FileSystem.from_uri(target)
                store.create_dir(os.path.dirname(path), recursive=True)
                part = f"{path}.{uuid.uuid4().hex}"
                out = store.open_output_stream(part)
                table = _piece_table(shared.value)
            text = text_of(batch.column("text"))
            starts, ends = without_signs(text, *word_spans(text))
            ids, sizes = table.tokens(table.learn([(text, starts, ends)])[0])
            upto = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, text.offsets)]
            doc_ids = batch.column("doc_id").to_pylist()
            payloads = []
            for k, doc_id in enumerate(doc_ids):
                prefix = np.array([(doc_id is not None, width, doc_id or 0)], _PREFIX)
                own = np.append(ids[upto[k]:upto[k + 1]], end_id).astype(f"<u{width}")
                payloads.append(prefix.tobytes() + own.tobytes())
            data, lengths = _framed(payloads)
            out.write(data)
            begins = offset + np.cumsum(lengths) - lengths
            offset += len(data)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "shard": pa.array([shard] * len(doc_ids), pa.int32()),
                "file": [target] * len(doc_ids), "offset": begins, "length": lengths,
                "n_tokens": np.diff(upto).astype(np.int64) + 1})
        if part is not None:
            out.close()
            store.move(part, path)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text"))
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def records_of(file: str) -> Iterator[tuple[list[bytes], int]]:
    """The payloads of a record file, some megabytes at a time, with their first offset.

    Raises ValueError where a length or a payload does not match its checksum
    or the file stops within a record.
    """
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_stream(path) as stream:
        rest, offset, more = b"", 0, True
        while more:
            read = stream.read(_BUFFER)
            more = bool(read)
            rest += read
            at, spans = 0, []
            while at + _HEAD.itemsize <= len(rest):
                length = int.from_bytes(rest[at:at + 8], "little")
                end = at + _HEAD.itemsize + length + 4
                if end > len(rest):
                    break
                spans.append((at, end))
                at = end
            if spans:
                data = np.frombuffer(rest, np.uint8)
                begins, ends = np.array(spans).T
                for a, b, kept in ((begins, begins + 8, begins + 8), (begins + 12, ends - 4, ends - 4)):
                    stored = data[kept[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
                    if (masked(crc32c(data, a, b)) != stored).any():
                        raise ValueError(f"{file}: a record does not match its checksum")
                yield [rest[a + 12:b - 4] for a, b in spans], offset
            rest, offset = rest[at:], offset + at
        if rest:
            raise ValueError(f"{file}: the last record is cut off")


def payload_ids(payload: bytes) -> tuple[int | None, np.ndarray]:
    """A payload's doc_id and token ids."""
    head = np.frombuffer(payload, _PREFIX, 1)[0]
    ids = np.frombuffer(payload, f"<u{head['width']}", offset=_PREFIX.itemsize)
    return int(head["doc_id"]) if head["has_id"] else None, ids


def fetch_records(chosen: DataFrame) -> DataFrame:
    """The token ids of chosen rows of the index, in their order: doc_id and ids.

    A training job shuffles the index, which is small, and reads the records by
    file and offset, some megabytes at a time. Raises ValueError where a record
    does not match its checksum.
    """
    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            groups = np.cumsum(lengths) // _BUFFER if lengths else np.zeros(0)
            for group in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(groups)) + 1):
                records: dict[int, bytes] = {}
                # Each file is opened once for its records, and read from its start to its end.
                for k in sorted(group.tolist(), key=lambda k: (files[k], offsets[k])):
                    if not records or files[k] != name:
                        name = files[k]
                        store, path = fs.FileSystem.from_uri(name)
                        stream = store.open_input_file(path)
                    records[k] = stream.read_at(lengths[k], offsets[k])
                found = [payload_ids(_payload(records[k], files[k])) for k in group.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()), pa.array([ids.astype(np.int64) for _, ids in found], pa.list_(pa.int64()))],
                    ["doc_id", "ids"])

    return chosen.select("file", "offset", "length").mapInArrow(fetch, "doc_id long, ids array<long>")


def _payload(record: bytes, file: str) -> bytes:
    """What a single record holds, checked."""
    data = np.frombuffer(record, np.uint8)
    stored = np.frombuffer(record[8:12] + record[-4:], "<u4")
    if (masked(crc32c(data, np.array([0, 12]), np.array([8, len(data) - 4]))) != stored).any():
        raise ValueError(f"{file}: a record does not match its checksum")
    return record[12:-4]


def read_token_records(index: DataFrame) -> DataFrame:
    """Read back every file that the index names: one row for each record.

    Columns: doc_id, start (token ids in all records before it), n_tokens,
    ids_crc32 (of the ids as 32-bit numbers). Each file is read by one task, in
    pieces; files are dealt evenly over the tasks.
    """
    shards = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("records"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = shards.select("shard", "file", "records", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    tasks = max(1, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            start, seen = row["base"], 0
            for payloads, _ in records_of(row["file"]):
                found = [payload_ids(p) for p in payloads]
                counts = np.array([len(ids) for _, ids in found], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([d for d, _ in found], pa.int64()),
                    "start": start + np.cumsum(counts) - counts, "n_tokens": counts,
                    "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in found], pa.int64())})
                start, seen = start + int(counts.sum()), seen + len(found)
            if seen != row["records"]:
                raise ValueError(f"{row['file']}: {seen} records, {row['records']} in the index")

    return files.repartitionByRange(tasks, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, read back from newly written record files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    docs = TableFolder(spark, folder).table("documents")
    return read_token_records(write_token_records(docs, new_work_dir(spark, "token-records"), tokenizer_json))
