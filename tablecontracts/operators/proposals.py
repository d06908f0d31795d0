"""Rules proposed from a table's own rows, as a first contract for columns that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions.columns import col, is_numeric, is_present, is_string
from tablecontracts.operators.rules import BETWEEN, COLUMN_EXISTS, IN_SET, NOT_NULL, OF_TYPE, TYPE_NAMES, UNIQUE

PROPOSAL_SCHEMA = ("column_name string, dimension string, check_type string, type_name string, "
                   "min_value double, max_value double, value_set array<string>")
# How far an estimated number of distinct values may lie from the true one.
_MARGIN = 0.2


def propose_rules(df: DataFrame, most_values: int = 100) -> DataFrame:
    """Rules that all of ``df`` keeps, one row per column and rule.

    Each column gets its existence and type; completeness, if no value is missing;
    the range of its numbers; the set of its texts, if there are ``most_values``
    at most; and uniqueness, if no present value repeats.

    One pass finds counts, ranges and estimated numbers of distinct values.
    Only columns whose estimate leaves a value set or uniqueness open are looked
    at again, so large columns are never listed.
    """
    fields = df.schema.fields
    stats = []
    for i, f in enumerate(fields):
        value = F.when(is_present(col(f.name), f.dataType), col(f.name))
        stats += [F.count(value).alias(f"n{i}"), F.approx_count_distinct(value).alias(f"d{i}")]
        if is_numeric(f.dataType):
            stats += [F.min(value).cast("double").alias(f"low{i}"), F.max(value).cast("double").alias(f"high{i}")]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *stats).first()

    few = [i for i, f in enumerate(fields) if is_string(f.dataType) and 0 < found[f"d{i}"] <= (1 + _MARGIN) * most_values + 1]
    sets = df.agg(F.lit(0).alias("none"), *(F.collect_set(col(fields[i].name)).alias(f"s{i}") for i in few)).first()
    names = {spark: name for name, spark in TYPE_NAMES.items()}
    rows = []
    for i, f in enumerate(fields):
        present, kind = found[f"n{i}"], f.dataType.simpleString()

        def propose(dimension: str, check: str, **given: object) -> None:
            rows.append((f.name, dimension, check, given.get("type"), given.get("low"), given.get("high"), given.get("values")))

        propose("schema", COLUMN_EXISTS)
        propose("type", OF_TYPE, type=names.get(kind, kind))
        if present == found["rows"]:
            propose("completeness", NOT_NULL)
        if present and is_numeric(f.dataType):
            propose("range", BETWEEN, low=found[f"low{i}"], high=found[f"high{i}"])
        if i in few and len(sets[f"s{i}"]) <= most_values:
            propose("categorical", IN_SET, values=sorted(sets[f"s{i}"]))
        if present and found[f"d{i}"] >= (1 - _MARGIN) * present and not _repeats(df, f):
            propose("uniqueness", UNIQUE)
    return df.sparkSession.createDataFrame(rows, PROPOSAL_SCHEMA)


def _repeats(df: DataFrame, field: T.StructField) -> bool:
    """Whether any present value stands on two rows."""
    values = df.select(col(field.name).alias("v")).where(is_present(F.col("v"), field.dataType))
    return not values.groupBy("v").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
