"""Joins on a key that very many rows share, spread over tasks by a salt.

The side with the many rows gets a salt from each row's content; the other
side, one row for each key, is repeated for every salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontracts.functions.columns import col

SALT = "__salt"
SALTS = 64
# Largest measured size, as JSON text, of a table that is sent to every executor.
BROADCAST_BYTES = 64 << 20


def with_salt(df: DataFrame) -> DataFrame:
    """The rows with a salt that a repeated task computes again."""
    return df.withColumn(SALT, F.pmod(F.xxhash64(*map(col, df.columns)), F.lit(SALTS)))


def for_each_salt(keys: DataFrame, name: str) -> DataFrame:
    """Each row once for every salt, as column ``name``, for a join that shuffles both sides.

    Spark judges these rows by their size before they are repeated, and would
    send SALTS times as much through the driver to every executor.
    """
    return keys.withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))).hint("merge")


def is_small(table: DataFrame) -> bool:
    """Whether a table is small enough to be sent to every executor; it is measured."""
    return (table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """The rows with the columns that ``per_key``, one row for each key, holds for them.

    Rows whose key it lacks are left out.  ``per_key`` is measured first: up to
    BROADCAST_BYTES it goes to the rows, which then need no shuffle; beyond
    that both sides are shuffled by key and salt.
    """
    if is_small(per_key):
        return rows.join(F.broadcast(per_key), key)
    return with_salt(rows).join(for_each_salt(per_key, SALT), [key, SALT]).drop(SALT)
