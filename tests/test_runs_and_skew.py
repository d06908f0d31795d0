"""Failing runs, streams with empty batches, and keys that half of all rows share.

All rows are made up for these tests.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tablecontracts.operators.duplicates import duplicate_key_groups
from tablecontracts.operators.profiles import heavy_hitters
from tablecontracts.operators.reports import ContractViolation
from tablecontracts.functions.salting import SALT, for_each_salt, with_salt
from tablecontracts.run import main, run_check
from tablecontracts.sources.rawcsv import complete_files
from tablecontracts.streaming import ingest, repeats

LANDED = "file_name string, release string, source_url string, landed_at timestamp, byte_count bigint, expected_bytes bigint"


def at(hour):
    return dt.datetime(2025, 1, 1, hour)


def test_a_failed_rule_fails_the_run_after_the_report(spark, scratch):
    def job(session, folder):
        return session.createDataFrame([(1, True), (2, False)], "rule_pos int, success boolean")

    with pytest.raises(ContractViolation):
        run_check(spark, job, "unused", f"{scratch}/report")
    assert spark.read.parquet(f"{scratch}/report").count() == 2
    run_check(spark, lambda s, f: job(s, f).where("success"), "unused", f"{scratch}/passed")


def test_an_incomplete_file_that_lands_first_is_taken_later(spark, scratch):
    lines = spark.createDataFrame([("a.csv", 1, "x"), ("a.csv", 2, "1")], "file_name string, line_no bigint, line string")
    manifest, store, checkpoint = f"{scratch}/manifest", f"{scratch}/store", f"{scratch}/checkpoint"
    schema = spark.createDataFrame([], LANDED).schema

    def announce(hour, size):
        spark.createDataFrame([("a.csv", "2025-01", "u", at(hour), size, 4)], LANDED).write.mode("append").parquet(manifest)
        ingest.ingest_new_files(spark, manifest, schema, lines, store, checkpoint)

    announce(1, 2)
    assert ingest.read_store(spark, store).count() == 0
    announce(2, 4)
    announce(3, 4)
    rows = ingest.read_store(spark, store).orderBy("line_no").collect()
    assert [(r.line_no, r.landed_at) for r in rows] == [(1, at(1)), (2, at(1))]


def test_a_batch_reads_its_own_files_only(spark, scratch):
    schema = "file_name string, line_no bigint, line string"
    lines = spark.createDataFrame([(f"{k}.csv", 1, "x") for k in range(9)], schema)
    lines.write.partitionBy("file_name").parquet(f"{scratch}/lines")
    stored = spark.read.schema(schema).parquet(f"{scratch}/lines")
    new = spark.createDataFrame([("3.csv",)], "file_name string")
    read = ingest.lines_of(stored, new).select("*", F.input_file_name().alias("path"))
    assert re.search(r"PartitionFilters: \[[^]]*file_name", read._jdf.queryExecution().toString())
    assert [r.file_name for r in read.collect()] == ["3.csv"]


def test_the_scheduled_run_ends_with_a_failure_status(spark, data_dir, scratch, capsys):
    # Announcements land as files of a folder.
    for name in ("landed_files", "provider_lines", "rule_catalog"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    arguments = ["provider_run", f"{scratch}/in", f"{scratch}/report", "--state", f"{scratch}/state"]
    for _ in range(2):
        assert main(arguments) == 1
    assert "validations failed" in capsys.readouterr().err
    steps = {r.step: r for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert set(steps) == {"ingest", "file_check", "load", "table_check", "report"} and not steps["file_check"].success
    lines = spark.read.parquet(f"{data_dir}/sf0.001/provider_lines.parquet")
    complete = complete_files(spark.read.parquet(f"{data_dir}/sf0.001/landed_files.parquet"))
    assert ingest.read_store(spark, f"{scratch}/state/raw_store").count() == lines.join(complete, "file_name", "left_semi").count()
    with pytest.raises(SystemExit):
        main(["validate_many", "a", "b", "--state", "c"])


def test_rows_of_a_common_key_have_many_salts(spark):
    rows = spark.range(1000).select(F.lit(9).alias("npi"), F.lit("f").alias("src_file"), F.col("id").cast("string").alias("name"))
    assert with_salt(rows).select(SALT).distinct().count() > 50


def test_a_stream_without_repeated_keys_reads_as_empty(spark, scratch):
    schema = "npi bigint, src_file string, landed_at timestamp"
    source = f"{scratch}/source"
    spark.createDataFrame([(1, "a", at(1)), (2, "a", at(1))], schema).write.parquet(source)
    repeats.run_repeat_flags(spark, source, spark.read.parquet(source).schema, "npi", "src_file", "landed_at",
                             f"{scratch}/seen", f"{scratch}/flagged", f"{scratch}/checkpoint")
    assert repeats.read_flagged(spark, f"{scratch}/flagged").count() == 0


def test_a_key_on_half_of_the_rows_is_counted_whole(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("npi"), F.lit("f").alias("src_file"),
        F.lit(at(1)).alias("landed_at"), F.col("id").alias("amount"))
    found = duplicate_key_groups(rows, "npi", "src_file", "landed_at").collect()
    assert [(r.npi, r.row_count, r.distinct_rows) for r in found] == [(7, 2001, 2001)]


def test_heavy_hitters_of_many_rows_have_exact_counts(spark):
    n = 1_200_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 4 == 0, F.lit(None)).when(F.col("id") % 4 == 1, "often")
        .otherwise(F.col("id").cast("string")).alias("v"))
    found = {(r.value, r.is_null): r.approx_rows for r in heavy_hitters(rows, ["v"]).collect()}
    assert found == {(None, True): n / 4, ("often", False): n / 4}


def test_keys_repeated_for_each_salt_are_not_broadcast(spark):
    rows = with_salt(spark.range(1000).withColumnRenamed("id", "npi"))
    joined = rows.join(for_each_salt(spark.range(5).withColumnRenamed("id", "npi"), SALT), ["npi", SALT])
    assert joined.count() == 5
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
