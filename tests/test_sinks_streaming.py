"""Writers, the JDBC split, the resumable load and the streams, on small made-up data."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablecontracts.operators.rules import Rule, Suite
from tablecontracts.operators.validate import evaluate
from tablecontracts.sources import sinks
from tablecontracts.streaming import ingest, repeats, totals

T0 = dt.datetime(2025, 3, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_and_append(spark, scratch):
    old = spark.createDataFrame([(1, "x")], "a int, b string")
    new = spark.createDataFrame([(2,), (2,)], "c int")
    sinks.replace_table(old, scratch)
    sinks.replace_table(new, scratch)
    assert spark.read.parquet(scratch).columns == ["c"] and spark.read.parquet(scratch).count() == 2
    sinks.append_rows(new, scratch)
    assert spark.read.parquet(scratch).count() == 4


def test_write_counted(spark, scratch):
    df = spark.range(1234)
    assert sinks.write_counted(df, scratch) == 1234


def test_a_load_replaces_the_standing_table(spark, scratch):
    # Made-up keys; half of the rows share one.
    df = spark.range(4000).selectExpr("if(id % 2 = 0, '9', string(id % 50)) AS k", "id AS v").repartition(12)
    table = f"loaded_{uuid.uuid4().hex[:8]}"
    assert sinks.replace_key_clustered(df.limit(7), table, "k", 4, f"{scratch}/a") == 7
    assert sinks.replace_key_clustered(df, table, "k", 4, f"{scratch}/b") == 4000
    got = spark.table(table)
    assert rows_of(got) == rows_of(df)
    assert len(got.inputFiles()) <= 4
    grouped = got.groupBy("k").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE {table}")


def test_chunked_load_resumes_without_repeats(spark, scratch):
    # Made-up rows with exact copies and a NaN.
    df = spark.createDataFrame([(i % 37, float(i % 5) if i % 7 else float("nan")) for i in range(500)],
                               "a int, b double")
    target, state = f"{scratch}/t", f"{scratch}/s"
    sinks.chunked_load(df, target, state, chunks=6, max_chunks=2)
    sinks.chunked_load(df, target, state, chunks=6, max_chunks=1)
    sinks.chunked_load(df, target, state, chunks=6)
    sinks.chunked_load(df, target, state, chunks=6)
    got = sinks.read_chunked(spark, target)
    assert got.count() == 500
    assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0


MANIFEST = "file_name string, release string, source_url string, landed_at timestamp, " \
           "byte_count bigint, expected_bytes bigint"


def test_ingest_takes_each_complete_file_once(spark, scratch):
    lines = spark.createDataFrame(
        [("a.csv", 1, "h"), ("a.csv", 2, "x"), ("b.csv", 1, "h"), ("c.csv", 1, "h")],
        "file_name string, line_no bigint, line string")
    # Made-up announcements: a repeated, b short at first, c of unknown size.
    waves = [
        [("a.csv", "r", "u", T0, 4, 4), ("b.csv", "r", "u", T0, 1, 2)],
        [("a.csv", "r", "u", T0, 4, 4)],
        [("b.csv", "r", "u", T0 + dt.timedelta(days=1), 2, 2), ("c.csv", "r", "u", T0, 2, None)],
        [],
    ]
    manifest, store, ckpt = f"{scratch}/m", f"{scratch}/store", f"{scratch}/ck"
    for wave in waves:
        if wave:
            spark.createDataFrame(wave, MANIFEST).write.mode("append").parquet(manifest)
        ingest.ingest_new_files(spark, manifest, spark.createDataFrame([], MANIFEST).schema,
                                lines, store, ckpt)
    got = ingest.read_store(spark, store).select("file_name", "line_no").collect()
    assert sorted(tuple(r) for r in got) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("c.csv", 1)]


def _provider_like(spark):
    # Made-up rows in three files landing in order; keys repeat within and across files.
    data = [("f1", T0, 1, 5.0), ("f1", T0, 1, -1.0), ("f1", T0, 2, None),
            ("f2", T0 + dt.timedelta(days=1), 2, 3.0), ("f2", T0 + dt.timedelta(days=1), 3, 1.0),
            ("f3", T0 + dt.timedelta(days=2), 3, float("nan")), ("f3", T0 + dt.timedelta(days=2), None, 2.0)]
    return spark.createDataFrame(data, "src_file string, landed_at timestamp, npi bigint, pay double")


def _arrive(df, source):
    for f in ("f1", "f2", "f3"):
        df.where(F.col("src_file") == f).coalesce(1).write.mode("append").parquet(source)
        yield f


def test_stream_totals_equal_batch_results(spark, scratch):
    df = _provider_like(spark)
    suite = Suite("t", None, (Rule(1, "not_null", "pay"), Rule(2, "between", "pay", min_value=0.0),
                              Rule(3, "unique", "npi"), Rule(4, "not_null", "no_such_column")))
    source, log, ckpt = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ck"
    for i, _ in enumerate(_arrive(df, source)):
        if i != 1:
            totals.run_rule_totals(spark, source, df.schema, suite, log, ckpt)
    totals.run_rule_totals(spark, source, df.schema, suite, log, ckpt)
    got = {r.rule_pos: (r.element_count, r.unexpected_count, r.success) for r in
           totals.current_totals(spark, log, suite, df.schema).collect()}
    want = {r.rule_pos: (r.element_count, r.unexpected_count, r.success) for r in evaluate(df, suite).collect()}
    assert got == want


def test_stream_repeat_flags_match_brute_force(spark, scratch):
    df = _provider_like(spark)
    source = f"{scratch}/src"
    args = (df.schema, "npi", "src_file", "landed_at", f"{scratch}/seen", f"{scratch}/flag",
            f"{scratch}/ck")
    for i, _ in enumerate(_arrive(df, source)):
        if i == 0:
            repeats.run_repeat_flags(spark, source, *args)
    repeats.run_repeat_flags(spark, source, *args)
    repeats.run_repeat_flags(spark, source, *args)
    got = sorted((r.npi, r.src_file, r.first_file) for r in repeats.read_flagged(spark, f"{scratch}/flag").collect())
    rows = [r for r in df.collect() if r.npi is not None]
    want = []
    for r in rows:
        earlier = [o for o in rows if o.npi == r.npi and o.landed_at < r.landed_at]
        if earlier:
            first = min((o.landed_at, o.src_file) for o in rows if o.npi == r.npi)
            want.append((r.npi, r.src_file, first[1]))
    assert got == sorted(want)


def test_part_files_that_landed_together_are_one_batch(spark, scratch):
    df = _provider_like(spark)
    source, log = f"{scratch}/src", f"{scratch}/log"
    df.repartition(5).write.parquet(source)
    suite = Suite("t", None, (Rule(1, "not_null", "pay"), Rule(2, "unique", "npi")))
    totals.run_rule_totals(spark, source, df.schema, suite, log, f"{scratch}/ck")
    assert spark.read.parquet(log).select("batch_id").distinct().count() == 1
    got = {r.rule_pos: r.unexpected_count for r in totals.current_totals(spark, log, suite, df.schema).collect()}
    assert got == {r.rule_pos: r.unexpected_count for r in evaluate(df, suite).collect()}
