"""Results of the jobs over a folder of small tables, made up for these tests."""

import datetime as dt
import uuid

import pytest

from tablecontracts.plans import gate, jobs
from tablecontracts.sources.tables import TableFolder, new_work_dir

DAY = dt.datetime(2025, 1, 1)
NEXT_DAY = dt.datetime(2025, 1, 2)
CATALOG = ("suite_name string, target_table string, rule_pos int, dimension string, check_type string, "
           "column_name string, min_value double, max_value double, length int, type_name string, "
           "value_set array<string>")


def rule(suite, table, pos, dimension, check, column, low=None, high=None, length=None):
    return suite, table, pos, dimension, check, column, low, high, length, None, None


TABLES = {
    "provider_records": ("Rndrng_NPI bigint, Tot_Mdcr_Pymt_Amt double, src_file string, landed_at timestamp", [
        (1, 5.0, "a", DAY), (1, -1.0, "a", DAY), (2, None, "a", DAY), (3, 2.0, "b", NEXT_DAY)]),
    "provider_loaded": ("rndrng_npi string, tot_mdcr_pymt_amt double", [("1", 5.0), ("2", None), ("3", 2.0)]),
    "provider_lines": ("file_name string, line_no bigint, line string", [
        ("f.csv", 1, "Rndrng_NPI,Tot_Mdcr_Pymt_Amt"), ("f.csv", 2, "1,5.0"), ("f.csv", 3, "01,-1"),
        ("f.csv", 4, "2,NA"), ("f.csv", 5, "one field"),
        ("short.csv", 1, "Rndrng_NPI,Tot_Mdcr_Pymt_Amt"), ("short.csv", 2, "7,7")]),
    "landed_files": ("file_name string, release string, source_url string, landed_at timestamp, "
                     "byte_count bigint, expected_bytes bigint", [
                         ("f.csv", "2025-01", "u", DAY, 9, 9), ("short.csv", "2025-02", "u", DAY, 3, 9)]),
    "rule_catalog": (CATALOG, [
        rule("provider_file", "provider_records", 1, "schema", "column_exists", "Rndrng_NPI"),
        rule("provider_file", "provider_records", 2, "completeness", "not_null", "Tot_Mdcr_Pymt_Amt"),
        rule("provider_file", "provider_records", 3, "range", "between", "Tot_Mdcr_Pymt_Amt", low=0.0),
        rule("provider_file", "provider_records", 4, "uniqueness", "unique", "Rndrng_NPI"),
        rule("provider_file", "provider_records", 5, "volume", "row_count_between", None, 1.0, 10.0),
        rule("provider_table", "provider_loaded", 1, "schema", "column_exists", "rndrng_npi"),
        rule("provider_table", "provider_loaded", 2, "format", "length_equals", "rndrng_npi", length=1),
        rule("provider_table", "provider_loaded", 3, "completeness", "not_null", "no_such_column")]),
}


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "test-tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_every_suite_on_its_own_table(spark, folder):
    got = {(r.suite_name, r.rule_pos): (r.success, r.missing_count, r.unexpected_count, r.error)
           for r in jobs.validate_many(spark, folder).collect()}
    assert got == {
        ("provider_file", 1): (True, None, None, None), ("provider_file", 2): (False, 1, 1, None),
        ("provider_file", 3): (False, 1, 1, None), ("provider_file", 4): (False, 0, 2, None),
        ("provider_file", 5): (True, None, None, None), ("provider_table", 1): (True, None, None, None),
        ("provider_table", 2): (True, 0, 0, None), ("provider_table", 3): (False, None, None, "missing_column")}
    table = jobs.validate_provider_table(spark, folder).collect()
    assert {r.rule_pos: r.success for r in table} == {1: True, 2: True, 3: False}


def test_verdicts_and_report(spark, folder):
    verdicts = {tuple(r) for r in jobs.suite_verdict(spark, folder).collect()}
    assert verdicts == {("provider_file", False, 5, 2, 3), ("provider_table", False, 3, 2, 1)}
    report = {(r.level, r.suite_name, r.dimension): (r.rules, r.passed, r.failed, r.errored)
              for r in jobs.quality_report(spark, folder).collect()}
    assert report[2, None, None] == (8, 4, 4, 1)
    assert report[1, "provider_file", None] == (5, 2, 3, 0)
    assert report[0, "provider_table", "completeness"] == (1, 0, 1, 1)
    assert len(report) == 1 + 2 + 8


def test_parity_of_records_and_table(spark, folder):
    got = {r.rule_pos: (r.left_unexpected, r.right_unexpected, r.same)
           for r in jobs.source_parity(spark, folder).collect()}
    assert got == {1: (None, None, True), 2: (1, 1, True), 3: (1, 0, False), 4: (2, 0, False), 5: (None, None, False)}


def test_history_keeps_the_latest_run(spark, folder):
    got = {r.rule_pos: (r.run_file, r.success, r.runs_failed) for r in jobs.result_history(spark, folder).collect()}
    assert got == {1: ("b", True, 0), 2: ("b", True, 1), 3: ("b", True, 1), 4: ("b", True, 1), 5: ("b", True, 0)}


def test_a_load_runs_only_behind_a_passed_check(spark, folder, scratch):
    stages = [(r.stage, r.ran, r.success, r.rows) for r in jobs.gated_load(spark, folder).collect()]
    assert stages == [("file_check", True, False, 4), ("load", False, False, None), ("table_check", False, False, None)]
    tables = TableFolder(spark, folder)
    suite = jobs.load_suite(tables("rule_catalog"), "provider_file")
    clean = gate.gated_load(tables("provider_records").where("src_file = 'b'"), suite, scratch).collect()
    assert [(r.stage, r.ran, r.success, r.rows) for r in clean] == [
        ("file_check", True, True, 1), ("load", True, True, 1), ("table_check", True, True, 1)]
    assert spark.read.parquet(scratch).columns[0] == "rndrng_npi"


def test_sampled_percentages_of_a_small_table_are_exact(spark, folder):
    got = {r.rule_pos: (r.sampled_rows, r.estimated_percent) for r in jobs.sampled_validation(spark, folder).collect()}
    assert got == {2: (4, 25.0), 3: (4, pytest.approx(100 / 3))}


def test_landed_files_are_judged_by_the_types_they_hold(spark, folder):
    got = {(r.file_name, r.rule_pos): (r.success, r.unexpected_count)
           for r in jobs.validate_provider_file(spark, folder).collect()}
    # '1' and '01' are one integer, so the key repeats.
    assert got == {("f.csv", 1): (True, None), ("f.csv", 2): (False, 1), ("f.csv", 3): (False, 1),
                   ("f.csv", 4): (False, 2), ("f.csv", 5): (True, None)}


def test_the_loaded_table_holds_complete_files_once(spark, folder):
    target = f"loaded_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        table = jobs.load_provider_table(spark, folder, 2, target)
    assert sorted((r.rndrng_npi, r.tot_mdcr_pymt_amt) for r in table.where("tot_mdcr_pymt_amt IS NOT NULL").collect()) == [
        ("01", -1.0), ("1", 5.0)]
    assert table.count() == 3
    written = spark.sql(f"SHOW TBLPROPERTIES {target} ('rows_written')").first()["value"]
    assert written == "3"
    spark.sql(f"DROP TABLE {target}")


def test_clustered_table_keeps_every_row(spark, folder):
    got = jobs.sink_key_clustered(spark, folder, 2)
    assert sorted(map(tuple, got.collect())) == [("1", 5.0), ("2", None), ("3", 2.0)]
