"""Jobs over a folder of provider tables.

Every job takes a Spark session and the folder holding the tables as
``<name>.parquet`` (``provider_records``, ``provider_loaded``,
``provider_lines``, ``landed_files``, ``rule_catalog`` and the tables the
other suites target) and returns a DataFrame.  Jobs that write keep their
output under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.operators import duplicates, failures, outliers, profiles, reports, versions
from tablecontracts.operators.rules import (
    BETWEEN,
    COLUMN_EXISTS,
    DIGITS,
    IN_SET,
    LENGTH_EQUALS,
    NOT_NULL,
    OF_TYPE,
    ROW_COUNT_BETWEEN,
    UNIQUE,
    Suite,
    bind,
    load_suite,
    load_suites,
)
from tablecontracts.operators.validate import RESULT_COLUMNS, RESULT_SCHEMA, evaluate, evaluate_suites
from tablecontracts.plans import provider_files
from tablecontracts.sources import rawcsv, sinks
from tablecontracts.sources.tables import TableFolder, new_work_dir

RECORDS = "provider_records"
LOADED = "provider_loaded"
LINES = "provider_lines"
LANDED = "landed_files"
CATALOG = "rule_catalog"
FILE_SUITE = "provider_file"
TABLE_SUITE = "provider_table"

NPI = "Rndrng_NPI"
# The NPI of rows that name no provider.
NOBODY = 9999999999
STATE = "Rndrng_Prvdr_State_Abrvtn"
PROVIDER_TYPE = "Rndrng_Prvdr_Type"
PAYMENT = "Tot_Mdcr_Pymt_Amt"
SRC_FILE = "src_file"
LANDED_AT = "landed_at"

# Numeric measure columns of the provider records.
MEASURES = [
    "Tot_HCPCS_Cds", "Tot_Benes", "Tot_Srvcs", "Tot_Sbmtd_Chrg", "Tot_Mdcr_Alowd_Amt",
    "Tot_Mdcr_Pymt_Amt", "Tot_Mdcr_Stdzd_Amt", "Bene_Avg_Age", "Bene_Avg_Risk_Scre",
]

CHECK_COLUMNS = ["suite_name", "rule_pos", "column_name", "success", "element_count",
                 "missing_count", "unexpected_count", "unexpected_percent", "observed_value", "error"]


def _suite(tables: TableFolder, name: str) -> Suite:
    return load_suite(tables(CATALOG), name)


def _file_suite(tables: TableFolder) -> Suite:
    return _suite(tables, FILE_SUITE)


# ---------------------------------------------------------------- rule checks

def run_suite(tables: TableFolder, suite: Suite) -> DataFrame:
    return evaluate(tables(suite.target_table), suite)


def validate_suite(spark: SparkSession, tables_dir: str, suite_name: str = "provider_strict") -> DataFrame:
    """One declared suite on its target table, one result row per rule."""
    tables = TableFolder(spark, tables_dir)
    return run_suite(tables, _suite(tables, suite_name))


def provider_contract(spark: SparkSession, tables_dir: str, min_rows: float = 1_000_000,
                      max_rows: float = 15_000_000) -> DataFrame:
    """The 29-rule provider contract on the provider records."""
    tables = TableFolder(spark, tables_dir)
    suite = _file_suite(tables).with_row_count_bounds(min_rows, max_rows)
    return evaluate(tables(RECORDS), suite)


def _many(tables: TableFolder, check_types: tuple[str, ...] | None = None) -> DataFrame:
    """Every declared suite on its target table; suites sharing a table share its scans."""
    by_table: dict[str, list[Suite]] = {}
    for suite in load_suites(tables(CATALOG)):
        if check_types is not None:
            suite = suite.only(*check_types)
        if suite.rules:
            by_table.setdefault(suite.target_table, []).append(suite)
    parts = []
    for table, suites in sorted(by_table.items()):
        res = evaluate_suites(tables(table), suites)
        parts.append(res.select("suite_name", F.lit(table).alias("target_table"), *RESULT_COLUMNS))
    if not parts:
        empty = tables.spark.createDataFrame([], RESULT_SCHEMA)
        return empty.select(F.lit(None).cast("string").alias("suite_name"),
                            F.lit(None).cast("string").alias("target_table"), *RESULT_COLUMNS)
    return reports.union_all(parts)


def validate_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared suite on its own target table, keyed by suite."""
    return _many(TableFolder(spark, tables_dir))


def _checks(spark, tables_dir, check_type) -> DataFrame:
    return _many(TableFolder(spark, tables_dir), (check_type,)).select(*CHECK_COLUMNS)


def check_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared column-existence rule on its target table."""
    return _checks(spark, tables_dir, COLUMN_EXISTS)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared completeness rule on its target table."""
    return _checks(spark, tables_dir, NOT_NULL)


def check_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared type rule on its target table."""
    return _checks(spark, tables_dir, OF_TYPE)


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared length rule on its target table."""
    return _checks(spark, tables_dir, LENGTH_EQUALS)


def check_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared digits rule on its target table."""
    return _checks(spark, tables_dir, DIGITS)


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared range rule on its target table."""
    return _checks(spark, tables_dir, BETWEEN)


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared allowed-values rule on its target table."""
    return _checks(spark, tables_dir, IN_SET)


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared volume rule on its target table."""
    return _checks(spark, tables_dir, ROW_COUNT_BETWEEN)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared uniqueness rule on its target table."""
    return _checks(spark, tables_dir, UNIQUE)


def catalog_rule_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every declared rule binds in its target's schema, or why it cannot.

    Only schemas are read; the result has one row per declared rule.
    """
    tables = TableFolder(spark, tables_dir)
    rows = []
    for suite in load_suites(tables(CATALOG)):
        schema = tables(suite.target_table).schema
        for r in suite.rules:
            b = bind(r, schema)
            err = None if (r.check_type == COLUMN_EXISTS and b.error == "missing_column") else b.error
            rows.append((r.suite_name, r.rule_pos, r.check_type, r.column_name,
                         b.column, b.column_type, err))
    return spark.createDataFrame(
        rows, "suite_name string, rule_pos int, check_type string, column_name string, "
              "resolved_column string, column_type string, error string")


def validate_provider_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table suite on the loaded provider table, with its report written."""
    tables = TableFolder(spark, tables_dir)
    res = evaluate(tables(LOADED), _suite(tables, TABLE_SUITE))
    out = new_work_dir(spark, "validate_provider_table")
    res.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*[c for c in RESULT_COLUMNS if c != "dimension"])


def suite_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail per validation: file suite on records, table suite on the table."""
    tables = TableFolder(spark, tables_dir)
    parts = [
        evaluate(tables(RECORDS), _suite(tables, FILE_SUITE)).withColumn("validation", F.lit(FILE_SUITE)),
        evaluate(tables(LOADED), _suite(tables, TABLE_SUITE)).withColumn("validation", F.lit(TABLE_SUITE)),
    ]
    return reports.verdict(reports.union_all(parts))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules passed, failed and errored by suite and dimension, written as JSON."""
    rep = reports.quality_report(validate_many(spark, tables_dir))
    out = new_work_dir(spark, "quality_report")
    rep.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(rep.schema).json(out)


def source_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file suite on the read rows against the same suite on the loaded table."""
    tables = TableFolder(spark, tables_dir)
    suite = _file_suite(tables)
    return reports.source_parity(evaluate(tables(RECORDS), suite), evaluate(tables(LOADED), suite))


def _recorded(spark: SparkSession, tables_dir: str, state: str | None) -> tuple[DataFrame, DataFrame]:
    """Judge each source file as a run, add the results to the history, and return both."""
    tables = TableFolder(spark, tables_dir)
    runs = reports.per_run_results(tables(RECORDS), _file_suite(tables), SRC_FILE, LANDED_AT)
    path = f"{state or new_work_dir(spark, 'rule_results')}/rule_results"
    reports.record_runs(runs, path)
    history = reports.recorded_runs(spark, path)
    return history.join(tables(RECORDS).select(F.col(SRC_FILE).alias("run_file")).distinct(), "run_file", "left_semi"), history


def record_rule_results(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The file suite's results for each source file, kept for later runs.

    ``state`` is the folder in which separate runs keep their history; without
    it the history starts anew.  Running a file again replaces its results.
    """
    return _recorded(spark, tables_dir, state)[0]


def result_history(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Record one run per source file, then the latest result per rule over all runs kept in ``state``."""
    return reports.latest_results(_recorded(spark, tables_dir, state)[1])


def rule_incidents(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Record one run per source file, then each period in which a rule kept failing over all runs kept in ``state``."""
    return reports.incidents(_recorded(spark, tables_dir, state)[1])


def quality_trend_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return reports.quality_trend(tables(RECORDS), _file_suite(tables), SRC_FILE, LANDED_AT)


def rule_result_drift(spark: SparkSession, tables_dir: str, jump: float = 5.0) -> DataFrame:
    """Per rule of the file suite and landed file: failure rate, change since the previous file."""
    tables = TableFolder(spark, tables_dir)
    return reports.rule_drift(tables(RECORDS), _file_suite(tables), SRC_FILE, LANDED_AT, jump)


# ------------------------------------------------------------- failure detail

def unexpected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return failures.unexpected_values(tables(RECORDS), _file_suite(tables))


def top_offending_values(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return failures.top_offending_values(tables(RECORDS), _file_suite(tables), k)


def unexpected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return failures.unexpected_rows(tables(RECORDS), _file_suite(tables))


def failure_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    out = failures.failure_rate_by_segment(tables(RECORDS), _file_suite(tables), STATE)
    return out.withColumnRenamed("segment", "state")


def failure_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return failures.failure_cooccurrence(tables(RECORDS), _file_suite(tables))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the records into a clean table and a quarantine table, both written.

    The rows are judged once and staged; both tables are cut from the stage,
    so every row lands in exactly one of them.
    """
    tables = TableFolder(spark, tables_dir)
    split = failures.quarantine_split(tables(RECORDS), _file_suite(tables))
    base = new_work_dir(spark, "quarantine")
    split.write.mode("overwrite").parquet(f"{base}/staged")
    staged = spark.read.parquet(f"{base}/staged")
    staged.where(~F.col("quarantined")).drop("broken_rules", "quarantined") \
        .write.mode("overwrite").parquet(f"{base}/clean")
    staged.where(F.col("quarantined")).drop("quarantined") \
        .write.mode("overwrite").parquet(f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").withColumn(
        "broken_rules", F.array().cast("array<int>")).withColumn("quarantined", F.lit(False))
    held = spark.read.parquet(f"{base}/quarantine").withColumn("quarantined", F.lit(True))
    return clean.unionByName(held)


def sampled_validation(spark: SparkSession, tables_dir: str, target_rows: int = 200_000) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return failures.sampled_validation(tables(RECORDS), _file_suite(tables), target_rows)


# ------------------------------------------------------------------ profiles

def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_columns(TableFolder(spark, tables_dir)(RECORDS))


def profile_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_by_group(TableFolder(spark, tables_dir)(RECORDS), PROVIDER_TYPE,
                                     "provider_type")


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.numeric_profile(TableFolder(spark, tables_dir)(RECORDS), MEASURES)


def _text_columns(df: DataFrame) -> list[str]:
    return profiles.string_columns(df)


def string_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = TableFolder(spark, tables_dir)(RECORDS)
    return profiles.string_length_profile(df, _text_columns(df))


def top_values_per_column(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    df = TableFolder(spark, tables_dir)(RECORDS)
    return profiles.top_values_per_column(df, _text_columns(df), k)


def heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    df = TableFolder(spark, tables_dir)(RECORDS)
    cols = [NPI, "Tot_HCPCS_Cds", "Tot_Benes"] + _text_columns(df)
    return profiles.heavy_hitters(df, cols, share)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_profile(TableFolder(spark, tables_dir)(RECORDS))


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_quantiles(TableFolder(spark, tables_dir)(RECORDS), MEASURES)


def approx_duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_duplicate_rate(TableFolder(spark, tables_dir)(RECORDS), NPI)


def payment_outliers(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Providers whose payment per service is far from their provider type's median.

    Robust z-score 0.6745 * (rate - median) / MAD within each provider type,
    over rows with a present payment and a positive service count; rows
    beyond ``threshold`` are returned.  Rows without a type are one type, and
    where most rates of a type are equal the mean deviation replaces the MAD.
    """
    df = TableFolder(spark, tables_dir)(RECORDS)
    out = outliers.robust_outliers(df, PROVIDER_TYPE, PAYMENT, "Tot_Srvcs",
                                   [NPI, SRC_FILE], new_work_dir(spark, "payment_outliers"), threshold)
    return out.select(F.col(NPI).alias("npi"), SRC_FILE,
                      F.col("group_value").alias("provider_type"),
                      F.col("rate").alias("payment_per_service"),
                      F.col("group_median").alias("type_median"),
                      F.col("group_mad").alias("type_mad"), "robust_z")


# ------------------------------------------------------ duplicates and copies

def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.repeated_rows(TableFolder(spark, tables_dir)(RECORDS))


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_key_groups(TableFolder(spark, tables_dir)(RECORDS), NPI,
                                           SRC_FILE, LANDED_AT)


def latest_record_per_npi(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """The current row per NPI, written as a table bucketed by NPI."""
    cur = duplicates.latest_per_key(TableFolder(spark, tables_dir)(RECORDS), NPI, LANDED_AT, SRC_FILE)
    path = new_work_dir(spark, "latest_record_per_npi")
    name = f"latest_provider_{uuid.uuid4().hex[:10]}"
    return sinks.write_key_clustered(cur, name, NPI, buckets, path)


def provider_history(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Every version of each provider's data and when it held, written as a table bucketed by NPI."""
    records = TableFolder(spark, tables_dir)(RECORDS)
    columns = [c for c in records.columns if c not in (SRC_FILE, LANDED_AT)]
    found = versions.versions(records, NPI, columns, SRC_FILE, LANDED_AT, NOBODY)
    path = new_work_dir(spark, "provider_history")
    return sinks.write_key_clustered(found, f"provider_history_{uuid.uuid4().hex[:10]}", NPI, buckets, path)


def resend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.resend_changes(TableFolder(spark, tables_dir)(RECORDS), NPI, PAYMENT,
                                     SRC_FILE, LANDED_AT)


def reconcile_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the annual file (as read) against the loaded table, by copies."""
    tables = TableFolder(spark, tables_dir)
    first = duplicates.rows_of_first_file(tables(RECORDS), SRC_FILE, LANDED_AT)
    left = sinks.to_loaded_form(first)
    right = tables(LOADED)
    return duplicates.multiset_difference(left, right.select(*left.columns))


def key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    rec, loaded = tables(RECORDS), tables(LOADED)
    return duplicates.key_reconciliation(F.col(NPI).cast("string"), rec,
                                         F.col("rndrng_npi"), loaded)


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.normalize_names(TableFolder(spark, tables_dir)(RECORDS))


# ---------------------------------------------------------------- raw files

def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.scan_csv(TableFolder(spark, tables_dir)(LINES))


def scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.scan_csv_typed(TableFolder(spark, tables_dir)(LINES))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.infer_column_types(TableFolder(spark, tables_dir)(LINES))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.malformed_lines(TableFolder(spark, tables_dir)(LINES))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.schema_drift(TableFolder(spark, tables_dir)(LINES))


def null_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.null_token_counts(TableFolder(spark, tables_dir)(LINES))


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawcsv.unparseable_values(TableFolder(spark, tables_dir)(LINES))


def landing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return rawcsv.landing_status(tables(LANDED), tables(LINES))


def release_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly releases per year missing, incomplete or landed out of release order."""
    return rawcsv.release_gaps(TableFolder(spark, tables_dir)(LANDED))


def validate_provider_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete landed file against the file suite, report written.

    One pass over the lines finds each file's types and counts its violations;
    a second one counts repeated keys.
    """
    tables = TableFolder(spark, tables_dir)
    lines = provider_files.complete_lines(tables(LINES), tables(LANDED)).drop("landed_at")
    out = new_work_dir(spark, "validate_provider_file")
    with provider_files.checked_files(lines, _file_suite(tables)) as res:
        res.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("file_name", *[c for c in RESULT_COLUMNS if c != "dimension"])


def load_provider_table(spark: SparkSession, tables_dir: str, buckets: int | None = None,
                        target: str = "provider_table") -> DataFrame:
    """Replace the provider table with the typed rows of every complete file.

    Names are checked for collisions before anything is written.  The table is
    bucketed and sorted by NPI, and its property rows_written holds the number
    of rows counted during the write; returns the table read back.
    """
    tables = TableFolder(spark, tables_dir)
    rows = reports.normalize_names(provider_files.loaded_rows(tables(LINES), tables(LANDED)))
    path = new_work_dir(spark, "provider_table")
    written = sinks.replace_key_clustered(rows, target, "rndrng_npi", buckets, path)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('rows_written' = '{written}')")
    return spark.table(target)


def load_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loaded provider table and report the rows counted while writing."""
    df = TableFolder(spark, tables_dir)(LOADED)
    n = sinks.write_counted(df, new_work_dir(spark, "load_row_count"))
    return spark.createDataFrame([(n,)], "rows_written bigint")


def sink_key_clustered(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    df = TableFolder(spark, tables_dir)(LOADED)
    path = new_work_dir(spark, "provider_clustered")
    name = f"provider_clustered_{uuid.uuid4().hex[:10]}"
    return sinks.write_key_clustered(df, name, "rndrng_npi", buckets, path)


def gated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the records, load them only if every rule passes, check the table."""
    tables = TableFolder(spark, tables_dir)
    from tablecontracts.plans.gate import gated_load as run_gate
    return run_gate(tables(RECORDS), _file_suite(tables), new_work_dir(spark, "gated_load"))
