"""Gated load: check the data, load it only if every rule passes, check the table.

The checks are distributed aggregates; only their per-rule results (one row
per rule) reach the driver, which decides whether the next stage runs.  A
failed first check writes nothing, so the target keeps its old content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontracts.operators.reports import normalize_names
from tablecontracts.operators.rules import Suite
from tablecontracts.operators.validate import evaluate
from tablecontracts.sources.sinks import write_counted

STAGE_SCHEMA = "stage string, ran boolean, success boolean, rules_failed int, rows bigint"


def _summary(results: DataFrame):
    ok = F.coalesce(F.col("success"), F.lit(False))
    row = results.agg(F.count(F.when(~ok, 1)).alias("failed"),
                      F.max("element_count").alias("rows")).first()
    return int(row["failed"]), row["rows"]


def gated_load(df: DataFrame, suite: Suite, target: str) -> DataFrame:
    """Stages ``file_check``, ``load`` and ``table_check``, one row each."""
    spark = df.sparkSession
    failed, rows = _summary(evaluate(df, suite))
    stages = [("file_check", True, failed == 0, failed, rows)]
    if failed:
        stages += [("load", False, False, None, None), ("table_check", False, False, None, None)]
        return spark.createDataFrame(stages, STAGE_SCHEMA)
    written = write_counted(normalize_names(df), target)
    stages.append(("load", True, True, None, written))
    t_failed, t_rows = _summary(evaluate(spark.read.parquet(target), suite))
    stages.append(("table_check", True, t_failed == 0, t_failed, t_rows))
    return spark.createDataFrame(stages, STAGE_SCHEMA)
