"""Provider values judged against each other and repaired where only one correction is possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col
from tablecontracts.functions.salting import is_small

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def zip_conflicts(rows: DataFrame, prefixes: DataFrame, zip_col: str, state_col: str) -> DataFrame:
    """Rows whose ZIP code and state are both given but don't agree, with reason and allowed_states.

    ``prefixes`` (zip_prefix, state) lists the states of the ZIP codes' first
    three digits. A prefix with several states allows each of them. reason is
    ``malformed_zip``, ``unknown_prefix`` or ``other_state``; only the last one
    has allowed_states.
    """
    states = prefixes.groupBy("zip_prefix").agg(F.sort_array(F.collect_set("state")).alias("allowed_states"))
    given = rows.where(col(zip_col).isNotNull() & col(state_col).isNotNull())
    judged = given.join(F.broadcast(states) if is_small(states) else states, F.substring(col(zip_col), 1, 3) == F.col("zip_prefix"), "left")
    reason = (F.when(~col(zip_col).rlike(r"^[0-9]{5}\z"), "malformed_zip").when(F.col("allowed_states").isNull(), "unknown_prefix")
              .when(~F.array_contains("allowed_states", col(state_col)), "other_state"))
    return judged.withColumn("reason", reason).where("reason is not null").withColumn(
        "allowed_states", F.when(F.col("reason") == "other_state", F.col("allowed_states"))).drop("zip_prefix")


def repaired_rows(rows: DataFrame, texts: list[str], state_col: str, states: tuple[str, ...], zip_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows with their certain repairs and the names of the repaired columns; and a log of the changes.

    Text loses the spaces at its ends, and is missing if nothing is left. A state
    becomes upper case where that makes it one of ``states``. A ZIP code of three
    or four digits gets back its leading zeros. Repairing twice changes nothing
    more. The log counts each old and new value per column.
    """
    fixed: dict[str, Column] = {}
    for name in texts:
        value = F.trim(col(name))
        fixed[name] = F.when(value != "", value)
    upper = F.translate(fixed[state_col], _LOWER, _UPPER)
    fixed[state_col] = F.when(~fixed[state_col].isin(*states) & upper.isin(*states), upper).otherwise(fixed[state_col])
    fixed[zip_col] = F.when(fixed[zip_col].rlike(r"^[0-9]{3,4}\z"), F.lpad(fixed[zip_col], 5, "0")).otherwise(fixed[zip_col])
    changes = F.array_compact(F.array(*(
        F.when(~col(c).eqNullSafe(new), F.struct(F.lit(c).alias("column_name"), col(c).alias("old_value"), new.alias("new_value")))
        for c, new in fixed.items())))
    names = F.transform(changes, lambda c: c["column_name"])
    log = rows.select(F.explode(changes).alias("c")).groupBy("c.column_name", "c.old_value", "c.new_value").agg(F.count(F.lit(1)).alias("row_count"))
    return rows.select(*(fixed[c].alias(c) if c in fixed else col(c) for c in rows.columns), names.alias("repaired")), log


def spelling_variants(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Values that differ from another value of their column in signs, blanks or the case of a-z alone.

    One row per such value: column_name, value, row_count, and main_value, the
    most frequent of its spellings (of equally frequent ones the first). Only
    counted values are compared, so a common value is one row.
    """
    cells = rows.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns))).alias("c"))
    counts = cells.select("c.*").where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    plain = F.translate(F.regexp_replace("value", r"[^\p{L}\p{N}]", ""), _LOWER, _UPPER)
    counts = counts.withColumn("plain", plain).where("plain != ''")
    mains = counts.groupBy("column_name", "plain").agg(
        F.min_by("value", F.struct(-F.col("row_count"), "value")).alias("main_value"), F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return counts.join(mains, ["column_name", "plain"]).select("column_name", "value", "row_count", "main_value")
