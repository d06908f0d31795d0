"""Versions, corrections and incidents against plain-Python replays of made-up files."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tablecontracts.operators import reports
from tablecontracts.plans import jobs

NAN = float("nan")
T0 = dt.datetime(2025, 3, 1)
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SCHEMA = "npi long, name string, amount double, src_file string, landed_at timestamp"


def files_of(rng):
    """Rows of six files: some land together, and not in the order of their names."""
    landed = {"f1": 0, "f5": 1, "f2": 2, "f4": 2, "f3": 3, "f6": 4}
    rows = []
    for name, days in landed.items():
        for npi in [9, None, *range(20, 40)]:
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                rows.append((npi, rng.choice(["a", "b", None]), rng.choice([1.0, NAN]), name, T0 + dt.timedelta(days=days)))
    return rows


def plain(row):
    return tuple("nan" if v != v else v for v in row)


def in_order(rows):
    return sorted({(r[4], r[3]) for r in rows})


def corrected(rows):
    """All rows of each key's last file, but for what only the first file has."""
    first, *later = in_order(rows)
    last = {r[0]: name for _, name in later for r in rows if r[3] == name and r[0] not in (None, 9)}
    return [plain(r[:3]) for r in rows if last.get(r[0]) == r[3]]


def content(spark, url):
    return sorted((tuple(r) for r in spark.read.jdbc(url, "T", properties=DERBY).collect()), key=str)


def test_incidents_of_separate_runs(spark, scratch):
    # Each letter is one run of a rule: failed, passed, or an error without a verdict.
    runs = {1: "fpffpf", 2: "pppppp", 3: "ffffff", 4: "pefepf"}
    success = {"f": False, "p": True, "e": None}
    rows = [(rule, success[c], k, f"file{k}") for rule, letters in runs.items() for k, c in enumerate(letters)]
    results = spark.createDataFrame(rows, "rule_pos int, success boolean, unexpected_count long, run_file string").withColumn(
        "run_at", F.timestamp_seconds(F.col("unexpected_count") * 60))
    results = results.withColumns({f.name: F.lit(None).cast(f.dataType) for f in reports.HISTORY_SCHEMA if f.name not in results.columns})
    for part in (F.col("run_file") < "file3", F.col("run_file") >= "file2"):
        reports.record_runs(results.where(part), scratch)
    got = sorted((tuple(r)[:2] + tuple(r)[3:] for r in reports.incidents(reports.recorded_runs(spark, scratch)).collect()), key=str)
    assert got == [(1, "file0", "file0", 1, 0, "file1"), (1, "file2", "file3", 2, 3, "file4"), (1, "file5", "file5", 1, 5, None),
                   (3, "file0", "file5", 6, 5, None), (4, "file2", "file2", 1, 2, "file3"), (4, "file5", "file5", 1, 5, None)]


def test_a_later_run_finds_the_earlier_results(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    once = sorted(jobs.rule_incidents(spark, folder, scratch).collect())
    assert once and sorted(jobs.rule_incidents(spark, folder, scratch).collect()) == once
    results = jobs.record_rule_results(spark, folder, scratch)
    assert results.count() == 29 * spark.read.parquet(f"{folder}/provider_records.parquet").select("src_file").distinct().count()
