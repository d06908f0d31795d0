"""The scheduled run: take new landed files, check them, load, check, report.

1. Newly complete landed files are taken into the raw store exactly once.
2. Every file in the raw store is checked with the file suite.
3. The provider table is replaced with the typed rows of the raw store,
   bucketed by NPI, counting the rows written.
4. The loaded table is checked with the table suite.
5. Rule results and their quality report are written for browsing.

Returns one row per step.  `python -m tablecontracts.run provider_run` ends with
exit status 1 when any step failed, after everything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.operators.reports import normalize_names, quality_report
from tablecontracts.operators.rules import Suite, load_suite
from tablecontracts.operators.validate import RESULT_COLUMNS, evaluate
from tablecontracts.plans.jobs import CATALOG, FILE_SUITE, LANDED, LINES, TABLE_SUITE
from tablecontracts.plans.provider_files import checked_files
from tablecontracts.sources import rawcsv
from tablecontracts.sources.sinks import write_counted
from tablecontracts.sources.tables import TableFolder, new_work_dir
from tablecontracts.streaming.ingest import ingest_new_files, read_store

STEP_SCHEMA = "step string, success boolean, rules_failed int, rows bigint, output string"


def _failed(results: DataFrame) -> int:
    ok = F.coalesce(F.col("success"), F.lit(False))
    return int(results.agg(F.count(F.when(~ok, 1))).first()[0])


def scheduled_run(spark: SparkSession, manifest_dir: str, manifest_schema, lines: DataFrame,
                  file_suite: Suite, table_suite: Suite, work: str) -> DataFrame:
    store = f"{work}/raw_store"
    ingest_new_files(spark, manifest_dir, manifest_schema, lines, store, f"{work}/_ingest_checkpoint")
    raw = read_store(spark, store).drop("landed_at")
    taken = raw.select("file_name").distinct().count()

    with checked_files(raw, file_suite) as file_results:
        file_results.write.mode("overwrite").parquet(f"{work}/file_results")
    file_results = spark.read.parquet(f"{work}/file_results")
    file_failed = _failed(file_results)

    rows = normalize_names(rawcsv.scan_csv_typed(raw))
    written = write_counted(rows, f"{work}/provider_table")
    table = spark.read.parquet(f"{work}/provider_table")
    table_results = evaluate(table, table_suite)
    table_results.write.mode("overwrite").parquet(f"{work}/table_results")
    table_results = spark.read.parquet(f"{work}/table_results")
    table_failed = _failed(table_results)

    both = (file_results.select(F.lit(file_suite.name).alias("suite_name"), *RESULT_COLUMNS)
            .unionByName(table_results.select(F.lit(table_suite.name).alias("suite_name"),
                                              *RESULT_COLUMNS)))
    quality_report(both).coalesce(1).write.mode("overwrite").json(f"{work}/quality_report")

    steps = [
        ("ingest", True, None, taken, store),
        ("file_check", file_failed == 0, file_failed, None, f"{work}/file_results"),
        ("load", True, None, written, f"{work}/provider_table"),
        ("table_check", table_failed == 0, table_failed, None, f"{work}/table_results"),
        ("report", file_failed == 0 and table_failed == 0, file_failed + table_failed, None,
         f"{work}/quality_report"),
    ]
    return spark.createDataFrame(steps, STEP_SCHEMA)


def provider_run(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The scheduled run over a folder where announcements and lines of files land.

    ``state`` is the folder of the raw store, the provider table and the reports;
    a later run with the same folder takes only files that landed since.
    """
    tables = TableFolder(spark, tables_dir)
    return scheduled_run(spark, tables.path(LANDED), tables(LANDED).schema, tables(LINES), load_suite(tables(CATALOG), FILE_SUITE),
                         load_suite(tables(CATALOG), TABLE_SUITE), state or new_work_dir(spark, "provider_run"))
