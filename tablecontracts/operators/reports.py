"""Verdicts, summaries, histories and comparisons built on rule results.

Rule results are small (one row per rule, or per rule and file), so the
reports here are plain aggregates, rollups, windows and joins over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions.columns import col, normalize_name
from tablecontracts.operators.rules import (
    BETWEEN,
    DIGITS,
    IN_SET,
    LENGTH_EQUALS,
    NOT_NULL,
    UNIQUE,
    Suite,
)
from tablecontracts.operators.validate import RESULT_SCHEMA, evaluate, with_breaks
from tablecontracts.operators.failures import row_level


class ContractViolation(Exception):
    """Raised when a run must fail because a rule failed."""


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized spelling; fail on collisions."""
    new = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalize to {n!r}")
        seen[n] = old
    return df.select(*[col(o).alias(n) for o, n in zip(df.columns, new)])


def verdict(results: DataFrame, by: str = "validation") -> DataFrame:
    """One pass/fail row per validation; an errored rule counts as failed."""
    ok = F.coalesce(F.col("success"), F.lit(False))
    return results.groupBy(by).agg(
        F.bool_and(ok).alias("success"),
        F.count(F.lit(1)).cast("int").alias("rules"),
        F.count(F.when(ok, 1)).cast("int").alias("rules_passed"),
        F.count(F.when(~ok, 1)).cast("int").alias("rules_failed"),
    )


def raise_on_failure(verdicts: DataFrame) -> None:
    """Fail the run when any validation failed (after its report is written)."""
    failed = [r[0] for r in verdicts.where(~F.col("success")).select(verdicts.columns[0]).collect()]
    if failed:
        raise ContractViolation(f"validations failed: {', '.join(map(str, failed))}")


def quality_report(results: DataFrame) -> DataFrame:
    """Rules passed, failed and errored by suite and dimension, with totals."""
    ok = F.coalesce(F.col("success"), F.lit(False))
    rolled = results.rollup("suite_name", "dimension").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count(F.when(ok, 1)).alias("passed"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("errored"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select("suite_name", "dimension", level.cast("int").alias("level"),
                         "rules", "passed", "failed", "errored")


def source_parity(left: DataFrame, right: DataFrame) -> DataFrame:
    """The same suite's results on two copies of a table, rule by rule."""
    lsel = left.select("rule_pos", F.col("success").alias("left_success"),
                       F.col("unexpected_count").alias("left_unexpected"),
                       F.col("observed_value").alias("left_observed"),
                       F.col("error").alias("left_error"))
    rsel = right.select("rule_pos", F.col("success").alias("right_success"),
                        F.col("unexpected_count").alias("right_unexpected"),
                        F.col("observed_value").alias("right_observed"),
                        F.col("error").alias("right_error"))
    j = lsel.join(rsel, "rule_pos", "full")
    same = (F.col("left_success").eqNullSafe(F.col("right_success"))
            & F.col("left_unexpected").eqNullSafe(F.col("right_unexpected"))
            & F.col("left_observed").eqNullSafe(F.col("right_observed"))
            & F.col("left_error").eqNullSafe(F.col("right_error")))
    return j.select("rule_pos", "left_success", "right_success", "left_unexpected",
                    "right_unexpected", "left_observed", "right_observed", same.alias("same"))


def per_run_results(df: DataFrame, suite: Suite, run_col: str, time_col: str) -> DataFrame:
    """The suite judged separately on each run's rows (one run per source file)."""
    res = evaluate(df, suite, group_by=[run_col, time_col])
    return res.withColumnRenamed(run_col, "run_file").withColumnRenamed(time_col, "run_at")


def record_runs(results: DataFrame, history_path: str) -> None:
    """Store results with one partition per run; rewriting a run replaces only it."""
    (results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_file").parquet(history_path))


HISTORY_SCHEMA = T.StructType([T.StructField("run_at", T.TimestampType()), *RESULT_SCHEMA.fields,
                               T.StructField("run_file", T.StringType())])


def recorded_runs(spark: SparkSession, history_path: str) -> DataFrame:
    """The results of every run that :func:`record_runs` has stored there."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path)


def incidents(history: DataFrame) -> DataFrame:
    """Each longest series of consecutive runs in which a rule failed, one row per rule and series.

    Runs are in order of their time, then their file.  ``closed_file`` is the
    run that ended the series, null while the rule still fails.  A rule's runs
    are put in order in one task: one small row for each run.
    """
    in_order = Window.partitionBy("rule_pos").orderBy("run_at", "run_file")
    failed = F.col("success") == F.lit(False)
    runs = history.select(
        "rule_pos", "run_file", "run_at", "unexpected_count", failed.alias("failed"),
        F.lead("run_file").over(in_order).alias("next_file"),
        # Runs without a failure so far: the same throughout a series.
        F.count(F.when(~F.coalesce(failed, F.lit(False)), 1)).over(in_order).alias("series"))
    last = F.max_by(F.struct("run_file", "next_file"), F.struct("run_at", "run_file"))
    first = F.min(F.struct("run_at", "run_file"))
    found = runs.where("failed").groupBy("rule_pos", "series").agg(
        first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("runs_failed"),
        F.max("unexpected_count").alias("peak_unexpected"))
    return found.select("rule_pos", F.col("first.run_file").alias("opened_file"), F.col("first.run_at").alias("opened_at"),
                        F.col("last.run_file").alias("last_file"), "runs_failed", "peak_unexpected",
                        F.col("last.next_file").alias("closed_file"))


def latest_results(history: DataFrame) -> DataFrame:
    """Per rule: the result of the latest run, and how many runs it failed."""
    latest = F.max_by(F.struct("run_file", "run_at", "success", "unexpected_count", "error"),
                      F.struct("run_at", "run_file"))
    out = history.groupBy("rule_pos").agg(
        latest.alias("l"),
        F.count(F.when(~F.coalesce(F.col("success"), F.lit(False)), 1)).alias("runs_failed"))
    return out.select("rule_pos", "l.run_file", "l.run_at", "l.success", "l.unexpected_count",
                      "l.error", F.col("runs_failed").cast("bigint"))


def quality_trend(df: DataFrame, suite: Suite, file_col: str, time_col: str) -> DataFrame:
    """Per file in landing order: rows, failed rules, failing rows, new failures."""
    res = evaluate(df, suite, group_by=[file_col, time_col])
    ok = F.coalesce(F.col("success"), F.lit(False))
    prev = F.lag(ok).over(Window.partitionBy("rule_pos").orderBy(time_col, file_col))
    res = res.withColumn("newly", (~ok) & prev)
    per_file = res.groupBy(file_col, time_col).agg(
        F.count(F.when(~ok, 1)).cast("int").alias("rules_failed"),
        F.count(F.when(F.col("newly"), 1)).cast("int").alias("newly_failing"),
    )
    flagged = with_breaks(df, row_level(suite), group_by=[file_col])
    rows = flagged.groupBy(col(file_col).alias(file_col)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.size("broken_rules") > 0, 1)).alias("failing_rows"))
    seq = F.row_number().over(Window.orderBy(time_col, file_col)).cast("int")
    j = per_file.join(rows, file_col)
    return j.select(
        file_col, time_col, seq.alias("seq"), "rows", "rules_failed", "failing_rows",
        F.when(seq > 1, F.col("newly_failing")).cast("int").alias("newly_failing"))


# Rules whose result carries an unexpected percent.
RATE_CHECKS = (NOT_NULL, LENGTH_EQUALS, DIGITS, BETWEEN, IN_SET, UNIQUE)


def rule_drift(df: DataFrame, suite: Suite, file_col: str, time_col: str,
               jump: float = 5.0) -> DataFrame:
    """Per rule and file in landing order: how the failure rate moved.

    The suite is judged per file in one grouped pass; the previous file's
    percent comes from ``lag`` over one small partition per rule (one row per
    file).  ``jumped`` is true when the percent moved by more than ``jump``
    points, null for a rule's first file or when either percent is unknown.
    """
    rules = suite.only(*RATE_CHECKS)
    res = evaluate(df, rules, group_by=[file_col, time_col])
    w = Window.partitionBy("rule_pos").orderBy(time_col, file_col)
    pct = F.col("unexpected_percent")
    prev = F.lag(pct).over(w)
    out = res.select(file_col, time_col, "rule_pos", "check_type", "column_name", "error",
                     pct.alias("unexpected_percent"), prev.alias("previous_percent"),
                     F.lag(col(file_col)).over(w).alias("previous_file"))
    change = F.col("unexpected_percent") - F.col("previous_percent")
    return out.select(file_col, time_col, "rule_pos", "check_type", "column_name",
                      "previous_file", "previous_percent", "unexpected_percent",
                      change.alias("change"), (F.abs(change) > F.lit(jump)).alias("jumped"),
                      "error")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
