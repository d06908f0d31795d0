"""Missing values, name normalization and type names.

A value is *missing* when it is null or, in a float or double column, NaN.
Empty or blank strings are values.  Column names are normalized the way the
loaded SQL table spells them: surrounding blanks removed, lower case, each
remaining space turned into one underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = INTEGER_TYPES + FLOAT_TYPES + (T.DecimalType,)


def normalize_name(name: str) -> str:
    """Trim, lower-case and turn each space into an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_name_col(c: Column) -> Column:
    """The same normalization as :func:`normalize_name`, as a Spark expression."""
    trimmed = F.regexp_replace(c, r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$", "")
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))


def type_name(dtype: T.DataType) -> str:
    """Lower-case Spark type name: bigint, int, double, string, timestamp, ..."""
    return dtype.simpleString().lower()


def is_integer(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGER_TYPES)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def is_missing(c: Column | str, dtype: T.DataType) -> Column:
    """Null, or NaN for float and double columns."""
    c = F.col(c) if isinstance(c, str) else c
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: Column | str, dtype: T.DataType) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if is_float(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and blanks resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))
