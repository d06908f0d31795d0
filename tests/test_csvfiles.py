"""CSV files on disk: exact round trips, and large files read in many blocks. All rows are made up."""

import csv
import glob
import random

import pytest
from pyspark.sql import types as T
from tablecontracts.sources import csvfiles

TEXTS = ["plain", " blanks ", "line\nbreak", "win\r\nbreak\r", '"', '""', 'say "hi", then\n"bye"', "back\\slash\\", '\\"', ",", ",,\n,",
         "\n", "\n\n", "007", "é ñ x", "﻿mark", "#comment", "'single'", "tab\t", "x" * 300, 'q"' * 3000, "ends\\"]
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("Some Text", T.StringType()), T.StructField("amount", T.DoubleType())])


@pytest.fixture()
def small_blocks(spark):
    """Files are cut into blocks of a few hundred bytes."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_every_text_comes_back_from_many_blocks(spark, scratch, small_blocks, monkeypatch):
    rng = random.Random(1)
    rows = [(k, rng.choice([*TEXTS, None]), rng.choice([0.1, 1e300, -5.0, 12345678901.25, None])) for k in range(400)]
    csvfiles.write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(2), f"{scratch}/out")
    assert csvfiles._lines(spark, f"{scratch}/out").rdd.getNumPartitions() > 20
    got = csvfiles.read_csv(spark, f"{scratch}/out", SCHEMA, f"{scratch}/a")
    assert got.columns == SCHEMA.names
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    # Blocks' states that are too large to be sent to the lines.
    monkeypatch.setattr(csvfiles, "is_small", lambda _: False)
    assert sorted(map(tuple, csvfiles.read_csv(spark, f"{scratch}/out", SCHEMA, f"{scratch}/b").collect())) == sorted(rows)


def test_other_readers_read_the_export(spark, scratch):
    rows = [(k, text, 1.5) for k, text in enumerate(TEXTS)]
    csvfiles.write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch}/out")
    name, = glob.glob(f"{scratch.removeprefix('file:')}/out/*.csv")
    with open(name, encoding="utf-8", newline="") as file:
        header, *found = csv.reader(file)
    assert header == SCHEMA.names and [(int(a), b, float(c)) for a, b, c in found] == rows


def test_records_are_numbered_as_in_the_file(spark, tmp_path, scratch, small_blocks):
    # Windows line ends, no line break at the end, a column that the schema lacks and one that the file lacks.
    records = ['Some_text,ID,"other\r\ncolumn"'] + [f'"a{k}\r\n{"b" * (k % 90)}",{k},x' for k in range(200)]
    (tmp_path / "a.csv").write_bytes("\r\n".join(records).encode())
    (tmp_path / "b.csv").write_bytes(b"id\n1\n\n2,3\nno number\n")
    found = csvfiles.read_records(spark, str(tmp_path / "a.csv"), f"{scratch}/a").orderBy("line_no").collect()
    assert [r.line_no for r in found] == list(range(1, 202))
    assert [r.line.removesuffix("\r") for r in found] == records
    rows = csvfiles.read_csv(spark, str(tmp_path), SCHEMA, f"{scratch}/b")
    assert {tuple(r) for r in rows.collect()} == {(k, f"a{k}\r\n{'b' * (k % 90)}", None) for k in range(200)} | {(1, None, None), (None, None, None)}


def test_a_quote_that_is_never_closed_fails(spark, tmp_path, scratch):
    text = 'id\n1\n"2\n' + "3\n" * 20
    (tmp_path / "a.csv").write_text(text)
    found = csvfiles.read_records(spark, str(tmp_path / "a.csv"), f"{scratch}/a").where("line_no = 3").first()
    assert found.line == text[5:-1]
    with pytest.raises(Exception, match="closing quote is missing"):
        csvfiles.read_records(spark, str(tmp_path / "a.csv"), f"{scratch}/b", most_characters=20)
