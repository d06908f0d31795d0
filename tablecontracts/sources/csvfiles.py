"""CSV files on disk: written with headers, and read in parallel whatever their text holds.

A quoted field may contain line breaks, so a line's end is not always a record's
end. Whether a line feed lies within quotes depends on the number of quotes
before it in the file. Spark cuts a large file into blocks, and each block is
summed up by itself: its quotes, and its records for either state at its start.
The sums of the earlier blocks then tell each block its state, so that all of a
file's blocks are read at once. Only a record that reaches over a block's end is
put together from two or more blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions.columns import is_float, is_integer, is_string, normalize_name
from tablecontracts.functions.csvtext import null_if_token, parse_decimal, parse_integer
from tablecontracts.functions.salting import is_small
from tablecontracts.sources import rawcsv

#: A record longer than this one can only come from a quote that is never closed.
MOST_CHARACTERS = 64 << 20


def write_csv(df: DataFrame, folder: str) -> None:
    """Write all rows as CSV files in a new folder, each file with a header.

    Any reader that follows RFC 4180 gets every value back: text is quoted, a
    quote inside is doubled, and a backslash is just a backslash. A null is an
    empty field. Numbers are written so that they are read back equal.
    """
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"').option("nullValue", "")
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").csv(folder))


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Pieces of files between line feeds, in the order of their blocks within each task."""
    return spark.read.text(path, lineSep="\n").select(
        F.struct(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block")).alias("part"),
        F.monotonically_increasing_id().alias("place"), "value")


def _by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """The batches cut where a new block starts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column("part").flatten()
        files, blocks = names.dictionary_encode(), blocks.to_numpy()
        codes = files.indices.to_numpy()
        starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (blocks[1:] != blocks[:-1]))).tolist()
        for a, b in zip(starts, [*starts[1:], len(codes)]):
            yield files.dictionary[int(codes[a])].as_py(), int(blocks[a]), batch.slice(a, b - a)


def _quotes_before(lines: pa.Array) -> np.ndarray:
    """The number of quotes before each line and after the last one."""
    return np.append(0, np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)))


def _block_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block or piece of one: its quotes, and the lines that start a record if it starts outside quotes or inside."""
    sums: dict[tuple[str, int], list[int]] = {}
    for name, block, batch in _by_block(batches):
        total = sums.setdefault((name, block), [0, 0, 0])
        before = (_quotes_before(batch.column("value")) + total[0]) % 2
        inside = int(before[:-1].sum())
        total[0] += int(_quotes_before(batch.column("value"))[-1])
        total[1] += batch.num_rows - inside
        total[2] += inside
    names = ["quotes", "outside", "inside"]
    rows = [{"part": {"file_name": name, "block": block}} | dict(zip(names, total)) for (name, block), total in sums.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema(
        [("part", pa.struct([("file_name", pa.string()), ("block", pa.int64())])), *((n, pa.int64()) for n in names)]))


def _records_up_to(most_characters: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records and pieces of records: file_name, line_no, block, line, and whether the record is whole.

        Rows have the block's state: `open` (it starts inside quotes) and `earlier`,
        the records that start in earlier blocks.
        """
        names = ["file_name", "line_no", "block", "line", "whole"]
        at, held = None, []

        def piece() -> pa.RecordBatch:
            text = "\n".join(held)
            if len(text) > most_characters:
                raise ValueError(f"{at[0]}: record {number} does not end; a closing quote is missing")
            return pa.RecordBatch.from_arrays([pa.array([at[0]]), pa.array([number]), pa.array([at[1]]), pa.array([text]), pa.array([False])], names)

        number = quotes = 0
        for name, block, batch in _by_block(batches):
            if (name, block) != at:
                if held:
                    yield piece()
                at, held = (name, block), []
                number, quotes = batch.column("earlier")[0].as_py(), int(batch.column("open")[0].as_py())
            lines = batch.column("value")
            before = _quotes_before(lines) + quotes
            quotes = int(before[-1])
            starts = np.flatnonzero(before[:-1] % 2 == 0)
            first = int(starts[0]) if len(starts) else len(lines)
            held += lines.slice(0, first).to_pylist()
            if not len(starts):
                continue
            # What is held is complete now, but for a record that an earlier block began.
            if held:
                yield piece()
                held = []
            # The last record may go on in the next batch or block.
            ends = starts[1:]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines), "\n") if len(ends) else lines[:0]
            numbers = number + 1 + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(ends), pa.string()), pa.array(numbers), pa.array([block] * len(ends), pa.int64()),
                                              texts.cast(pa.string()), pa.array([True] * len(ends), pa.bool_())], names)
            number += len(starts)
            held = lines.slice(int(starts[-1])).to_pylist()
        if held:
            yield piece()

    return records


def read_records(spark: SparkSession, path: str | list[str], work: str, most_characters: int = MOST_CHARACTERS) -> DataFrame:
    """The records of CSV files: file_name (the full path), line_no, line.

    line_no counts a file's records from 1, the header. `line` is a record's text
    as it stands in the file, with the line breaks inside quotes. Large files are
    read by many tasks. The records are written under `work` once, so that what
    follows reads them there. A record of more than `most_characters` fails the
    read: a quote in it is never closed.
    """
    lines = _lines(spark, path)
    blocks = lines.select("part", "value").mapInArrow(_block_sums, "part struct<file_name:string,block:long>, quotes long, outside long, inside long")
    # One row per block of a file.
    earlier = Window.partitionBy("part.file_name").orderBy("part.block").rowsBetween(Window.unboundedPreceding, -1)
    state = blocks.withColumn("open", F.coalesce(F.sum("quotes").over(earlier) % 2, F.lit(0)))
    starts = F.when(F.col("open") == 0, F.col("outside")).otherwise(F.col("inside"))
    state = state.withColumn("starts", starts).select("part", "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("earlier"))
    state.write.parquet(f"{work}/blocks")
    state = spark.read.parquet(f"{work}/blocks")
    if is_small(state):
        rows = lines.join(F.broadcast(state), "part")
    else:
        # A block's lines fit in one task, and are put back in their order.
        rows = lines.join(state.hint("merge"), "part").sortWithinPartitions("part", "place")
    rows.select("part", "value", "open", "earlier").mapInArrow(
        _records_up_to(most_characters), "file_name string, line_no long, block long, line string, whole boolean").write.parquet(f"{work}/records")
    found = spark.read.parquet(f"{work}/records")
    joined = found.where("not whole").groupBy("file_name", "line_no").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "line")))["line"], "\n").alias("line"))
    return found.where("whole").select("file_name", "line_no", "line").unionByName(joined)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, work: str) -> DataFrame:
    """The rows of CSV files with headers, as columns of `schema`.

    Columns are matched by the header of each file, however it spells and orders
    them; a column that a file lacks is null. Missing-value spellings and numbers
    that do not parse are null too. Rows with more or fewer fields than their
    header are left out. Text comes back as written.
    """
    records = read_records(spark, path, work)
    names = tuple(normalize_name(c) for c in schema.names)
    rows = rawcsv.kept_lines(records, rawcsv.column_positions(records, names))
    return rows.select(*(_typed(null_if_token(rawcsv.field_of(name)), field.dataType).alias(field.name)
                         for name, field in zip(names, schema.fields)))


def _typed(text: Column, kind: T.DataType) -> Column:
    if is_integer(kind):
        return parse_integer(text).cast(kind)
    if is_float(kind):
        return parse_decimal(text).cast(kind)
    return text if is_string(kind) else text.try_cast(kind)
