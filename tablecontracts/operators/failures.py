"""What broke, and where: offending values, offending rows and their summaries.

All of these start from the same per-row judgement (:func:`with_breaks` and
:func:`breaks`) and stay distributed: offending values are counted with a
grouped aggregate, rows are flagged in place, and top-k cuts use a window
that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col, is_numeric, is_present, is_string
from tablecontracts.operators.rules import (
    DIGITS,
    IN_SET,
    LENGTH_EQUALS,
    NOT_NULL,
    ROW_LEVEL_CHECKS,
    UNIQUE,
    BETWEEN,
    Suite,
)
from tablecontracts.operators.validate import bind_suite, breaks, evaluate, with_breaks

VALUE_CHECKS = (NOT_NULL, LENGTH_EQUALS, DIGITS, BETWEEN, IN_SET, UNIQUE)


def _value_struct(pos: int, c: Column | None, dtype) -> Column:
    vs = c if (c is not None and is_string(dtype)) else F.lit(None).cast("string")
    vn = c.cast("double") if (c is not None and is_numeric(dtype)) else F.lit(None).cast("double")
    return F.struct(F.lit(pos).cast("int").alias("rule_pos"),
                    vs.alias("value_string"), vn.alias("value_number"))


def unexpected_values(df: DataFrame, suite: Suite) -> DataFrame:
    """Every offending value with the number of rows holding it, per rule.

    ``not_null`` gives one row with both values null counting the missing
    rows; ``unique`` gives each present value held by two or more rows with
    its full count.  Per rule the counts sum to the rule's unexpected count.
    """
    bindings = [b for b in bind_suite(suite, df.schema)
                if b.error is None and b.rule.check_type in VALUE_CHECKS]
    parts: list[DataFrame] = []
    hits: list[Column] = []
    for b in bindings:
        if b.rule.check_type == UNIQUE:
            c = col(b.column)
            counts = (df.select(c.alias("v")).where(is_present(F.col("v"), b.dtype))
                      .groupBy("v").agg(F.count(F.lit(1)).alias("row_count"))
                      .where(F.col("row_count") > 1))
            s = _value_struct(b.rule.rule_pos, F.col("v"), b.dtype)
            parts.append(counts.select(s.alias("s"), "row_count").select("s.*", "row_count"))
            continue
        value = None if b.rule.check_type == NOT_NULL else col(b.column)
        hits.append(F.when(breaks(b), _value_struct(b.rule.rule_pos, value, b.dtype)))
    if hits:
        flagged = (df.select(F.explode(F.array_compact(F.array(*hits))).alias("s"))
                   .select("s.*")
                   .groupBy("rule_pos", "value_string", "value_number")
                   .agg(F.count(F.lit(1)).alias("row_count")))
        parts.insert(0, flagged)
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "rule_pos int, value_string string, value_number double, row_count bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, ranked 1..k.

    A row_number filter lets Spark cut each group to ``k`` rows on every
    partition before the shuffle, so a large group never moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_offending_values(df: DataFrame, suite: Suite, k: int = 20) -> DataFrame:
    vals = unexpected_values(df, suite)
    order = [F.col("row_count").desc(), F.col("value_string").asc_nulls_first(),
             F.col("value_number").asc_nulls_first()]
    return top_per_group(vals, ["rule_pos"], order, k).select(
        "rule_pos", "rank", "value_string", "value_number", "row_count")


def row_level(suite: Suite) -> Suite:
    return suite.only(*ROW_LEVEL_CHECKS)


def unexpected_rows(df: DataFrame, suite: Suite) -> DataFrame:
    """Rows breaking at least one row-level rule, with the rules they break."""
    flagged = with_breaks(df, row_level(suite))
    return flagged.where(F.size("broken_rules") > 0)


def quarantine_split(df: DataFrame, suite: Suite) -> DataFrame:
    """Every row once, with ``broken_rules`` and ``quarantined``."""
    flagged = with_breaks(df, row_level(suite))
    return flagged.withColumn("quarantined", F.size("broken_rules") > 0)


def failure_rate_by_segment(df: DataFrame, suite: Suite, segment: str) -> DataFrame:
    flagged = with_breaks(df, row_level(suite))
    failing = F.count(F.when(F.size("broken_rules") > 0, 1))
    out = flagged.groupBy(col(segment).alias("segment")).agg(
        F.count(F.lit(1)).alias("rows"), failing.alias("failing_rows"))
    return out.withColumn("failing_percent",
                          F.col("failing_rows").cast("double") * 100.0 / F.col("rows"))


def failure_cooccurrence(df: DataFrame, suite: Suite) -> DataFrame:
    """Rows breaking both rules of each pair of rules (rule_a < rule_b).

    Rows are first counted per set of broken rules, which Spark combines on
    every partition, so only the distinct sets (few, whatever the table's
    size) reach the shuffle.  Pairs are formed within each set, bounded by
    the size of the suite, and weighted by the set's row count.
    """
    sets = (with_breaks(df, row_level(suite)).select("broken_rules")
            .where(F.size("broken_rules") > 0)
            .groupBy("broken_rules").agg(F.count(F.lit(1)).alias("n")))
    singles = (sets.select(F.explode("broken_rules").alias("rule"), "n")
               .groupBy("rule").agg(F.sum("n").alias("rule_rows")))
    # A set of one rule forms no pair; it is not filtered out, so that both
    # branches read the same grouped sets and Spark computes them once.
    pairs = sets.select(
        F.explode(F.flatten(F.transform(
            "broken_rules",
            lambda a: F.transform(F.filter("broken_rules", lambda b: b > a),
                                  lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b")))
        ))).alias("p"), "n").select("p.*", "n")
    counted = pairs.groupBy("rule_a", "rule_b").agg(F.sum("n").alias("row_count"))
    a = singles.select(F.col("rule").alias("rule_a"), F.col("rule_rows").alias("rule_a_rows"))
    b = singles.select(F.col("rule").alias("rule_b"), F.col("rule_rows").alias("rule_b_rows"))
    return counted.join(a, "rule_a").join(b, "rule_b").select(
        "rule_a", "rule_b", F.col("row_count").cast("bigint"), F.col("rule_a_rows").cast("bigint"),
        F.col("rule_b_rows").cast("bigint"))


def sampled_validation(df: DataFrame, suite: Suite, target_rows: int = 200_000,
                       seed: int = 17) -> DataFrame:
    """Violation percentages estimated on a uniform Bernoulli row sample.

    Each row enters independently with probability min(1, target_rows / rows);
    with 200,000 sampled rows the standard error of a percentage is at most
    0.11 points, inside a 0.5-point bound at 99% confidence.
    """
    rows = df.count()
    fraction = 1.0 if rows <= target_rows else target_rows / rows
    sample = df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    checks = suite.only(NOT_NULL, LENGTH_EQUALS, DIGITS, BETWEEN, IN_SET)
    res = evaluate(sample, checks)
    return res.select("rule_pos", F.col("element_count").alias("sampled_rows"),
                      F.col("unexpected_percent").alias("estimated_percent"))
