"""Check each raw file with a suite as soon as it has landed completely.

Files are taken from the landing manifest stream exactly as
:mod:`tablecontracts.streaming.ingest` takes them (complete, once, across
restarts).  Each micro-batch checks its new files with the per-file
evaluator and appends their rule results to a results table, one partition
per batch, so a replayed batch replaces its own results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.operators.rules import Suite
from tablecontracts.plans.provider_files import checked_files
from tablecontracts.streaming.ingest import (
    BATCH_COL,
    lines_of,
    log_taken,
    new_complete_files,
    run_manifest_stream,
    write_batch,
)


def stream_file_validation(spark: SparkSession, manifest_dir: str, manifest_schema,
                           lines: DataFrame, suite: Suite, results: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_complete_files(batch, manifest_dir, f"{results}/taken", batch_id)
        with checked_files(lines_of(lines, new), suite) as checked:
            out = checked.join(new.withColumnRenamed("landed_at", "checked_file_landed_at"),
                               "file_name")
            write_batch(out.withColumn(BATCH_COL, F.lit(batch_id)), f"{results}/rules")
        log_taken(new, f"{results}/taken", batch_id)

    run_manifest_stream(spark, manifest_dir, manifest_schema, checkpoint, handle)


RESULTS_SCHEMA = ("file_name string, rule_pos int, check_type string, column_name string, success boolean, "
                  "element_count bigint, missing_count bigint, unexpected_count bigint, unexpected_percent double, "
                  "observed_value string, error string, checked_file_landed_at timestamp")


def read_results(spark: SparkSession, results: str) -> DataFrame:
    return spark.read.schema(RESULTS_SCHEMA).parquet(f"{results}/rules")
