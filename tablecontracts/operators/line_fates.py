"""What becomes of each line of raw provider files: loaded, or kept aside with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontracts.functions.csvtext import is_decimal_text, is_integer_text, null_if_token
from tablecontracts.operators.rules import BETWEEN, IN_SET, LENGTH_EQUALS, NOT_NULL, UNIQUE, Suite
from tablecontracts.operators.validate import bind_suite, with_breaks
from tablecontracts.sources import rawcsv

HEADER, MALFORMED, UNPARSEABLE, REJECTED, LOADED = "header", "malformed", "unparseable", "rejected", "loaded"


def line_fates(lines: DataFrame, suite: Suite) -> DataFrame:
    """Each line once: file_name, line_no, fate, reason, broken_rules, and its typed values.

    The fate is the first that applies: ``header``; ``malformed``, when a reader
    leaves the line out; ``unparseable``, when a value is not the number that its
    column declares; ``rejected``, when the row breaks a row-level rule of the
    suite; else ``loaded``.  ``reason`` names what is wrong: the malformation, the
    columns or the rules.  A repeated key breaks a uniqueness rule on all its
    rows of one file.  Rules on columns that a file lacks break none of its rows.
    """
    rules = suite.only(NOT_NULL, LENGTH_EQUALS, BETWEEN, IN_SET, UNIQUE)
    texts = {c: null_if_token(rawcsv.field_of(c)) for c in rawcsv.SCAN_COLUMNS}
    data = rawcsv.classified_lines(lines, rawcsv.column_positions(lines))
    tests = [(c, is_integer_text) for c in rawcsv.INTEGER_COLUMNS] + [(c, is_decimal_text) for c in rawcsv.DECIMAL_COLUMNS]
    unread = F.array_compact(F.array(*(F.when(texts[c].isNotNull() & ~reads(texts[c]), F.lit(c)) for c, reads in tests)))
    lacking = F.array_compact(F.array(*(F.when(rawcsv.field_of_is_missing(c), F.lit(c)) for c in rawcsv.SCAN_COLUMNS)))
    kept = data.where(F.col("status") == rawcsv.OK).select(
        "file_name", "line_no", unread.alias("__unread"), lacking.alias("__lacking"), *(t.alias(c) for c, t in texts.items()))
    judged = with_breaks(rawcsv.type_text_columns(kept), rules, group_by=["file_name"])
    ignored = F.array_compact(F.array(F.lit(None).cast("int"), *(
        F.when(F.array_contains("__lacking", b.column), F.lit(b.rule.rule_pos)) for b in bind_suite(rules, kept.schema) if b.column)))
    broken = F.array_except("broken_rules", ignored)
    fate = F.when(F.size("__unread") > 0, UNPARSEABLE).when(F.size(broken) > 0, REJECTED).otherwise(LOADED)
    nothing = F.array().cast("array<int>")
    judged = judged.withColumn("fate", fate).select(
        "file_name", "line_no", "fate",
        F.when(F.col("fate") == UNPARSEABLE, F.array_join("__unread", ", "))
        .when(F.col("fate") == REJECTED, F.concat(F.lit("rules "), F.array_join(broken.cast("array<string>"), ", "))).alias("reason"),
        F.when(F.col("fate") == REJECTED, broken).otherwise(nothing).alias("broken_rules"), *rawcsv.SCAN_COLUMNS)
    others = [lines.where(F.col("line_no") == 1).select("file_name", "line_no", F.lit(HEADER).alias("fate"), F.lit(None).cast("string").alias("reason")),
              data.where(F.col("status") != rawcsv.OK).select("file_name", "line_no", F.lit(MALFORMED).alias("fate"), F.col("status").alias("reason"))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [judged, *(o.withColumn("broken_rules", nothing) for o in others)])
