"""Robust outliers of a rate within groups (median and MAD per group).

The rate is amount / count per row.  Each group's median and median
absolute deviation come from ``percentile_approx`` sketches, combined per
partition before the shuffle, so a group holding a third of the rows costs
one small sketch per partition.  The statistics (one row per group) are
stored, and their size decides how they reach the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col, is_present
from tablecontracts.functions.salting import join_per_key

# Scale the median and the mean absolute deviation to a standard deviation of normally distributed rates.
MAD_TO_SD = 0.6745
MEAN_DEVIATION_TO_SD = 0.7979


def robust_outliers(df: DataFrame, group: str, amount: str, count: str, keep: list[str], work: str,
                    threshold: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Rows whose rate lies more than ``threshold`` robust z-scores from its group's median.

    Rows without a group form one of their own.  Where more than half of a
    group's rates are equal, its MAD is 0 and the mean absolute deviation takes
    its place.  ``work`` is a new folder for the groups' statistics.
    """
    adt, cdt = df.schema[amount].dataType, df.schema[count].dataType
    ok = is_present(col(amount), adt) & is_present(col(count), cdt) & (col(count) > 0)
    # Arrays, unlike plain values, are equal when both hold a null.
    rows = df.where(ok).select(
        *[col(c) for c in keep], F.array(col(group)).alias("group_key"),
        (col(amount).cast("double") / col(count).cast("double")).alias("rate"))

    def stored(statistics: DataFrame, name: str) -> DataFrame:
        statistics.write.parquet(f"{work}/{name}")
        return df.sparkSession.read.schema(statistics.schema).parquet(f"{work}/{name}")

    medians = stored(rows.groupBy("group_key").agg(
        F.percentile_approx("rate", 0.5, accuracy).alias("group_median"),
        F.count(F.lit(1)).alias("group_rows")), "medians")
    apart = join_per_key(rows, medians, "group_key").withColumn(
        "deviation", F.abs(F.col("rate") - F.col("group_median")))
    spreads = stored(apart.groupBy("group_key").agg(
        F.percentile_approx("deviation", 0.5, accuracy).alias("group_mad"),
        F.avg("deviation").alias("mean_deviation")), "spreads")
    apart_by = F.col("rate") - F.col("group_median")
    scored = join_per_key(apart, spreads, "group_key").withColumn(
        "robust_z", F.when(F.col("group_mad") > 0, MAD_TO_SD * apart_by / F.col("group_mad"))
        .when(F.col("mean_deviation") > 0, MEAN_DEVIATION_TO_SD * apart_by / F.col("mean_deviation")))
    return scored.where(F.abs("robust_z") > threshold).select(
        *keep, F.col("group_key")[0].alias("group_value"), "rate", "group_median", "group_mad", "group_rows",
        "robust_z")
