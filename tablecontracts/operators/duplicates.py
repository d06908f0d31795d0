"""Repeated keys, repeated rows, current versions and resent providers.

Rows compare on all their columns with null equal to null and NaN equal to
NaN, which is how Spark's grouping treats them.  Grouping by the full row
spreads rows by their whole content, so a key held by many distinct rows
does not pile onto one task; per-key results then group the (already
combined) distinct rows by key, which Spark also combines per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col, is_float, is_present
from tablecontracts.functions.salting import SALT, for_each_salt, with_salt


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Candidates are found first by a 64-bit hash of each row, counted with
    per-partition combining, so only 8 bytes per row cross the shuffle; only
    rows whose hash repeats are then grouped on their full content, which
    keeps the result exact (a hash collision only adds a candidate).
    """
    cols = [col(c) for c in df.columns]
    # Grouping treats -0.0 and 0.0 as equal, so the hash must too.
    h = F.xxhash64(*[(col(f.name) + F.lit(0.0)) if is_float(f.dataType) else col(f.name)
                     for f in df.schema.fields])
    hashed = df.withColumn("__h", h)
    repeated = (hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__c"))
                .where(F.col("__c") > 1).select("__h"))
    candidates = hashed.join(repeated, "__h", "left_semi").drop("__h")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def duplicate_key_groups(df: DataFrame, key: str, file_col: str, time_col: str) -> DataFrame:
    """Keys on two or more rows: rows, distinct rows, files, first and last time.

    The repeated keys are found first (a grouped count combined per
    partition); only their rows are then grouped on full content.
    """
    dt = df.schema[key].dataType
    present = df.where(is_present(col(key), dt))
    keys = (present.groupBy(col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__c"))
            .where(F.col("__c") > 1).select("__k"))
    # A common key's rows are spread over many tasks by the salt.
    keys = for_each_salt(keys, "__k_salt")
    rows = with_salt(present).join(
        keys, (col(key) == F.col("__k")) & (F.col(SALT) == F.col("__k_salt")), "left_semi").drop(SALT)
    distinct_rows = rows.groupBy(*[col(c) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(col(key).alias("npi")).agg(
        F.sum("__n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(col(file_col)).alias("file_count"),
        F.min(col(time_col)).alias("first_landed_at"),
        F.max(col(time_col)).alias("last_landed_at"),
    )
    return per_key.select(
        "npi", F.col("row_count").cast("bigint"), "distinct_rows", "file_count",
        "first_landed_at", "last_landed_at")


def latest_per_key(df: DataFrame, key: str, time_col: str, file_col: str,
                   versions_col: str = "versions") -> DataFrame:
    """One row per present key: the row from the latest (time, file), unchanged.

    ``max_by`` keeps one candidate per key on each partition before the
    shuffle, so a key on a third of the rows costs one row per partition.
    """
    dt = df.schema[key].dataType
    cols = df.columns
    rows = df.where(is_present(col(key), dt))
    best = rows.groupBy(col(key).alias("__k")).agg(
        F.max_by(F.struct(*[col(c) for c in cols]),
                 F.struct(col(time_col), col(file_col))).alias("__row"),
        F.count(F.lit(1)).alias(versions_col))
    return best.select(*[F.col("__row").getField(c).alias(c) for c in cols], versions_col)


def first_file(df: DataFrame, file_col: str, time_col: str) -> DataFrame:
    """The one file with the earliest landing time (ties: smallest name)."""
    return df.agg(F.min(F.struct(col(time_col), col(file_col))).alias("__f")).select(
        F.col("__f").getField(file_col).alias("__first_file"))


def resend_changes(df: DataFrame, key: str, amount: str, file_col: str, time_col: str) -> DataFrame:
    """Keys in the first file and in later files: payment first vs latest resend."""
    dt = df.schema[key].dataType
    adt = df.schema[amount].dataType
    pay = F.when(is_present(col(amount), adt), col(amount))
    per_file = (df.where(is_present(col(key), dt))
                .groupBy(col(key).alias("npi"), col(file_col).alias("f"), col(time_col).alias("t"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(pay).alias("pay")))
    first = F.broadcast(first_file(df, file_col, time_col))
    marked = per_file.join(first, F.col("f") == F.col("__first_file"), "left").withColumn(
        "is_first", F.col("__first_file").isNotNull())
    later = ~F.col("is_first")
    per_key = marked.groupBy("npi").agg(
        F.sum(F.when(F.col("is_first"), F.col("n"))).alias("first_rows"),
        F.sum(F.when(later, F.col("n"))).alias("later_rows"),
        F.max(F.when(F.col("is_first"), F.col("pay"))).alias("first_payment"),
        F.max_by(F.when(later, F.struct(F.col("f").alias("file"), F.col("pay").alias("pay"))),
                 F.when(later, F.struct("t", "f"))).alias("latest"),
    )
    out = per_key.where(F.col("first_rows").isNotNull() & F.col("later_rows").isNotNull())
    return out.select(
        "npi", F.col("first_rows").cast("bigint"), F.col("later_rows").cast("bigint"),
        "first_payment", F.col("latest.file").alias("latest_file"),
        F.col("latest.pay").alias("latest_payment"),
        (~F.col("first_payment").eqNullSafe(F.col("latest.pay"))).alias("changed"))


def rows_of_first_file(df: DataFrame, file_col: str, time_col: str) -> DataFrame:
    first = F.broadcast(first_file(df, file_col, time_col))
    return df.join(first, col(file_col) == F.col("__first_file"), "left_semi")


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between two tables.

    Both sides are tagged and grouped together on the full row, so the
    comparison is one shuffle with per-partition combining and no join.
    """
    cols = left.columns
    tagged = (left.select(*[col(c) for c in cols], F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .unionByName(right.select(*[col(c) for c in cols], F.lit(0).alias("__l"),
                                        F.lit(1).alias("__r"))))
    counted = tagged.groupBy(*[col(c) for c in cols]).agg(
        F.sum("__l").cast("bigint").alias("left_count"),
        F.sum("__r").cast("bigint").alias("right_count"))
    return counted.where(F.col("left_count") != F.col("right_count"))


def key_reconciliation(left_keys: Column, left: DataFrame, right_keys: Column,
                       right: DataFrame) -> DataFrame:
    """Keys on either side with row counts and a status; null keys in one row."""
    tagged = (left.select(left_keys.alias("npi"), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .unionByName(right.select(right_keys.alias("npi"), F.lit(0).alias("__l"),
                                        F.lit(1).alias("__r"))))
    counted = tagged.groupBy("npi").agg(F.sum("__l").cast("bigint").alias("left_rows"),
                                        F.sum("__r").cast("bigint").alias("right_rows"))
    status = (F.when(F.col("npi").isNull(), F.lit("null_key"))
              .when(F.col("right_rows") == 0, F.lit("left_only"))
              .when(F.col("left_rows") == 0, F.lit("right_only"))
              .when(F.col("left_rows") == F.col("right_rows"), F.lit("both_equal"))
              .otherwise(F.lit("both_differ")))
    return counted.withColumn("status", status)
