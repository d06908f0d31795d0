"""Running per-rule violation totals while provider rows arrive as a stream.

Every row is spread into small keyed contributions:

* ``(0, null)`` counts the row;
* ``(rule, null)`` counts it once more for each row-level rule it breaks;
* ``(rule, value)`` counts its present value for each uniqueness rule.

One streaming aggregation sums them per key, with Spark's state store
holding the totals across batches (partial sums are combined on each
partition first, so the shared keys are not hot).  In update mode each
batch emits only the keys it changed; these are appended to a log, one
partition per batch, so a replayed batch replaces its own entries.  The
totals at any moment are the latest count per key: rows seen, breaks per
rule, and for uniqueness the rows whose value count has reached two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col, is_present
from tablecontracts.operators.rules import ROW_LEVEL_CHECKS, UNIQUE, Suite
from tablecontracts.operators.validate import bind_suite, breaks
from tablecontracts.streaming.ingest import BATCH_COL, file_stream, write_batch

ROWS_KEY = 0


def _canonical(c: Column, dtype) -> Column:
    if dtype.typeName() in ("double", "float"):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def contributions(df: DataFrame, suite: Suite) -> DataFrame:
    """(rule_pos, value) keys each row adds to: see the module notes."""
    items = [F.struct(F.lit(ROWS_KEY).alias("rule_pos"), F.lit(None).cast("string").alias("value"))]
    for b in bind_suite(suite, df.schema):
        if b.error is not None:
            continue
        pos = F.lit(b.rule.rule_pos)
        if b.rule.check_type == UNIQUE:
            c = col(b.column)
            items.append(F.when(is_present(c, b.dtype), F.struct(
                pos.alias("rule_pos"), _canonical(c, b.dtype).alias("value"))))
            continue
        cond = breaks(b)
        if cond is not None:
            items.append(F.when(cond, F.struct(pos.alias("rule_pos"),
                                               F.lit(None).cast("string").alias("value"))))
    return df.select(F.explode(F.array_compact(F.array(*items))).alias("k")).select("k.*")


def run_rule_totals(spark: SparkSession, source_dir: str, schema, suite: Suite, log: str,
                    checkpoint: str, files_per_batch: int | None = None) -> None:
    """Consume every new source file and log the changed running totals.

    All that has landed is one batch unless ``files_per_batch`` is given.
    """
    stream = file_stream(spark, source_dir, schema, files_per_batch)
    counts = contributions(stream, suite).groupBy("rule_pos", "value").agg(
        F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn(BATCH_COL, F.lit(batch_id)), log)

    q = (counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_totals(spark: SparkSession, log: str, suite: Suite, schema) -> DataFrame:
    """Per row-level rule: rows seen, rows breaking it so far, and success.

    A rule that cannot run on the stream's ``schema`` fails without counts.
    """
    latest = (spark.read.parquet(log).groupBy("rule_pos", "value")
              .agg(F.max_by("n", BATCH_COL).alias("n")))
    uniq = [r.rule_pos for r in suite.rules if r.check_type == UNIQUE]
    per_rule = latest.groupBy("rule_pos").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("flat"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("dups"))
    rows = per_rule.where(F.col("rule_pos") == ROWS_KEY).select(F.col("flat").alias("element_count"))
    rules = F.array(*[F.lit(r.rule_pos) for r in suite.rules if r.check_type in ROW_LEVEL_CHECKS])
    wanted = rows.select("element_count", F.explode(rules).alias("rule_pos"))
    j = wanted.join(per_rule, "rule_pos", "left")
    unexpected = F.coalesce(
        F.when(F.col("rule_pos").isin(uniq) if uniq else F.lit(False), F.col("dups"))
        .otherwise(F.col("flat")), F.lit(0)).cast("bigint")
    broken = [b.rule.rule_pos for b in bind_suite(suite, schema) if b.error is not None]
    runs = ~F.col("rule_pos").isin(broken) if broken else F.lit(True)
    return j.select(F.col("rule_pos").cast("int"), F.when(runs, F.col("element_count")).cast("bigint").alias("element_count"),
                    F.when(runs, unexpected).alias("unexpected_count"), (runs & (unexpected == 0)).alias("success"))
