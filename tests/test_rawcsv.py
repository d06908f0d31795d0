"""The raw CSV reader against Python's csv module on made-up lines."""

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions import salting
from tablecontracts.sources import rawcsv

HEADER = "﻿Rndrng_NPI, Tot Benes ,Tot_Srvcs,Rndrng_Prvdr_City\r"
# Made-up lines covering quoting, missing-value spellings and broken lines.
LINES = [
    HEADER,
    '0123456789,12,1.5,"SPRINGFIELD, EAST"\r',
    '1000000001,NA,2e3,"A ""B"" C"',
    '',
    '1000000002,,NaN,""',
    '1000000003,7,3',
    '1000000004,7,3,X,Y',
    '1000000005,8,.5,"UNCLOSED, CITY',
    '1000000006,-9,+4.,N/A',
    '12AB,9223372036854775808,1e999,ok',
    '"1000000007",None,abc,"ends with quote"""',
    '1000000008,5,,',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_lines_are_not_shuffled_to_meet_their_headers(spark, lines):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rawcsv.scan_csv(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_headers_too_large_to_broadcast_give_the_same_rows(lines, monkeypatch):
    want = sorted(map(repr, rawcsv.scan_csv(lines).collect()))
    monkeypatch.setattr(salting, "BROADCAST_BYTES", 0)
    assert sorted(map(repr, rawcsv.scan_csv(lines).collect())) == want


def test_lines_under_a_broken_header_are_malformed(spark):
    # Made-up file whose header never closes its quote.
    rows = [("f.csv", 1, 'a,"b'), ("f.csv", 2, "1,2"), ("f.csv", 3, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert rawcsv.scan_csv(lines).count() == 0
    got = {(r.line_no, r.reason, r.expected_fields, r.found_fields) for r in rawcsv.malformed_lines(lines).collect()}
    assert got == {(2, "field_count", None, 2), (3, "blank", None, 0)}


def test_files_on_disk_read_as_their_lines(spark, lines, tmp_path):
    texts = {"f.csv": LINES, "long.csv": [HEADER] + [f"{i},{i},1.5,CITY" for i in range(500)], "empty.csv": []}
    for name, content in texts.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in content).encode())
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        read = rawcsv.read_lines(spark, str(tmp_path))
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in read.collect()}
        assert read.rdd.getNumPartitions() > 3
        scanned = rawcsv.scan_csv(read).where("file_name LIKE '%/f.csv'").drop("file_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    # Reading drops a file's byte-order mark.
    assert got == {(name, i + 1): x.lstrip("\ufeff") for name, content in texts.items() for i, x in enumerate(content)}
    assert sorted(map(repr, scanned)) == sorted(map(repr, rawcsv.scan_csv(lines).drop("file_name").collect()))


def test_typed_scan_pins_types(lines):
    rows = {r.line_no: r for r in rawcsv.scan_csv_typed(lines).collect()}
    assert rows[2].rndrng_npi == "0123456789" and rows[2].tot_benes == 12
    assert rows[3].tot_srvcs == 2000.0 and rows[3].tot_benes is None
    assert rows[9].tot_benes == -9 and rows[9].tot_srvcs == 4.0
    assert rows[10].tot_benes is None
    assert rows[11].tot_srvcs is None


def test_inferred_types(lines):
    got = {r.column_name: (r.inferred_type, r.present_count, r.missing_count)
           for r in rawcsv.infer_column_types(lines).collect()}
    assert got["rndrng_npi"][0] == "string"
    assert got["tot_benes"][0] == "double"
    assert got["tot_srvcs"][0] == "string"
    assert got["rndrng_prvdr_city"][0] == "string"
    sub = lines.where(F.col("line_no").isin(1, 2, 9))
    got = {r.column_name: r.inferred_type for r in rawcsv.infer_column_types(sub).collect()}
    assert got == {"rndrng_npi": "bigint", "tot_benes": "bigint", "tot_srvcs": "double",
                   "rndrng_prvdr_city": "string"}


def test_unparseable_values(lines):
    got = {(r.column_name, r.value) for r in rawcsv.unparseable_values(lines).collect()}
    assert ("tot_benes", "9223372036854775808") in got
    assert ("tot_srvcs", "abc") in got
    assert ("tot_srvcs", "1e999") not in got


def test_schema_drift(lines):
    rows = {r.column_name: r for r in rawcsv.schema_drift(lines).collect()}
    assert rows["rndrng_npi"].respelled is False and rows["rndrng_npi"].file_position == 1
    assert rows["tot_benes"].respelled is True and rows["tot_benes"].raw_header == " Tot Benes "
    assert rows["rndrng_prvdr_city"].expected_position == 9
    assert rows["tot_hcpcs_cds"].in_file is False and rows["tot_hcpcs_cds"].file_position is None


def test_null_token_counts(lines):
    got = {(r.column_name, r.token): r.field_count for r in rawcsv.null_token_counts(lines).collect()}
    assert got[("tot_benes", "NA")] == 1 and got[("tot_benes", "")] == 1
    assert got[("tot_srvcs", "NaN")] == 1 and got[("rndrng_prvdr_city", "")] == 2
    assert got[("tot_srvcs", "")] == 1


def test_landing_status(spark, lines):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    # Made-up manifest: one complete announcement repeated, one short, one unknown size.
    landed = spark.createDataFrame([
        ("f.csv", "2024-01", "u", t, 10, 10), ("f.csv", "2024-01", "u", t, 10, 10),
        ("g.csv", "2024-02", "u", t, 5, 9), ("h.csv", "2024-03", "u", t, 5, None)],
        "file_name string, release string, source_url string, landed_at timestamp, "
        "byte_count bigint, expected_bytes bigint")
    got = {r.file_name: (r.announcements, r.status, r.line_count)
           for r in rawcsv.landing_status(landed, lines).collect()}
    assert got == {"f.csv": (2, "complete", len(LINES)), "g.csv": (1, "incomplete", 0),
                   "h.csv": (1, "unverified", 0)}


def test_release_gaps(spark):
    import datetime as dt

    import duckdb

    from tablecontracts.plans.reference_sql import reference_sql
    from tests.compare import assert_same_rows, normalize, spark_rows

    def t(day):
        return dt.datetime(2025, 1, day)

    # Made-up manifest: 2024-02 never announced, 2024-04 lands before 2024-03,
    # 2024-05 only short, 2024-01 announced twice, a second year, two odd labels.
    rows = [
        ("a.csv", "2024-01", "u", t(1), 10, 10), ("a.csv", "2024-01", "u", t(1), 10, 10),
        ("c.csv", "2024-03", "u", t(9), 10, 10), ("d.csv", "2024-04", "u", t(5), 10, None),
        ("d2.csv", "2024-04", "u", t(6), 3, 10), ("e.csv", "2024-05", "u", t(10), 3, 10),
        ("y.csv", "2023-02", "u", t(2), 10, 10), ("z.csv", "2024-13", "u", t(3), 10, 10),
        ("n.csv", None, "u", t(4), 10, 10)]
    schema = ("file_name string, release string, source_url string, landed_at timestamp, "
              "byte_count bigint, expected_bytes bigint")
    landed = spark.createDataFrame(rows, schema)
    res = rawcsv.release_gaps(landed)
    got = {(r.release, r.status): (r.announcements, r.files, r.complete_files) for r in res.collect()}
    assert got == {
        ("2024-01", "ok"): (2, 1, 1), ("2024-02", "missing"): (0, 0, 0),
        ("2024-03", "ok"): (1, 1, 1), ("2024-04", "out_of_order"): (2, 2, 1),
        ("2024-05", "incomplete"): (1, 1, 0), ("2023-01", "missing"): (0, 0, 0),
        ("2023-02", "ok"): (1, 1, 1), ("2024-13", "unparseable"): (1, 1, 1),
        (None, "unparseable"): (1, 1, 1)}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("landed_files", landed.toPandas())
    assert_same_rows(spark_rows(res), normalize(con.execute(reference_sql("release_order_gaps")).fetchall()))


# Made-up file whose header repeats names exactly and after normalization.
BINDING_LINES = ["a,A,dup,dup,x y,X_Y,Solo Name", "1,2,3,4,5,6,7", "8,9,10,11,12,13,14"]
BINDING_COLUMNS = ["a", "A", "dup", "x y", "x_y", "X_Y", "solo_name", "Solo Name", "absent"]
