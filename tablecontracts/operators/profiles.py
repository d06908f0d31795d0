"""Column profiles: null audits, distributions, lengths, frequent values.

Each profile is one aggregate over the table (per group where asked), with
one output row per column produced by ``inline``; frequent-value profiles
count (column, value) pairs with a grouped aggregate that Spark combines on
each partition first, so a value held by a third of the rows moves as one
partial count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions.columns import col, is_float, is_missing, is_present, is_string, type_name
from tablecontracts.operators.failures import top_per_group

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part.cast("double") * 100.0 / whole.cast("double"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, type, row count and missing count and percent of every column."""
    fields = df.schema.fields
    agg = [F.count(F.lit(1)).alias("n")]
    agg += [_count_if(is_missing(col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    row = df.agg(*agg)
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col("n").alias("row_count"), F.col(f"m{i}").alias("missing_count"),
                        _pct(F.col(f"m{i}"), F.col("n")).alias("missing_percent"))
               for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*structs)))


def profile_by_group(df: DataFrame, group: str, group_alias: str = "group") -> DataFrame:
    """Rows and missing values per column within each value of ``group``."""
    fields = df.schema.fields
    agg = [F.count(F.lit(1)).alias("__n")]
    agg += [_count_if(is_missing(col(f.name), f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)]
    rows = df.groupBy(col(group).alias(group_alias)).agg(*agg)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col("__n").alias("rows"),
                        F.col(f"__m{i}").alias("missing_count"),
                        _pct(F.col(f"__m{i}"), F.col("__n")).alias("missing_percent"))
               for i, f in enumerate(fields)]
    return rows.select(group_alias, F.inline(F.array(*structs)))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact summary of numeric columns over present (non-null, non-NaN) values."""
    agg, structs = [], []
    for i, name in enumerate(columns):
        dt = df.schema[name].dataType
        c = col(name)
        v = F.when(is_present(c, dt), c.cast("double"))
        nan = _count_if(F.isnan(c)) if is_float(dt) else F.lit(0).cast("bigint")
        agg += [F.count(v).alias(f"p{i}"), nan.alias(f"nan{i}"), F.min(v).alias(f"mn{i}"),
                F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                _count_if(v == 0).alias(f"z{i}"), _count_if(v < 0).alias(f"neg{i}")]
        structs.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"p{i}").alias("present_count"),
            F.col(f"nan{i}").cast("bigint").alias("nan_count"), F.col(f"mn{i}").alias("min_value"),
            F.col(f"mx{i}").alias("max_value"), F.col(f"av{i}").alias("mean_value"),
            F.col(f"sd{i}").alias("stddev_value"), F.col(f"z{i}").alias("zero_count"),
            F.col(f"neg{i}").alias("negative_count")))
    return df.agg(*agg).select(F.inline(F.array(*structs)))


def string_length_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Lengths, byte sizes, blanks, padding and non-ASCII text per text column."""
    agg, structs = [], []
    for i, name in enumerate(columns):
        c = col(name)
        blank = c.rlike(r"(?U)^\s*\z")
        padded = ~blank & c.rlike(r"(?U)^\s|\s\z")
        agg += [F.count(c).alias(f"p{i}"), F.min(F.length(c)).alias(f"mn{i}"),
                F.max(F.length(c)).alias(f"mx{i}"), F.max(F.octet_length(c)).alias(f"b{i}"),
                _count_if(blank).alias(f"bl{i}"), _count_if(padded).alias(f"pd{i}"),
                _count_if(c.rlike("[^\\x00-\\x7F]")).alias(f"na{i}")]
        structs.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"p{i}").alias("present_count"),
            F.col(f"mn{i}").cast("int").alias("min_chars"), F.col(f"mx{i}").cast("int").alias("max_chars"),
            F.col(f"b{i}").cast("int").alias("max_bytes"), F.col(f"bl{i}").alias("blank_count"),
            F.col(f"pd{i}").alias("padded_count"), F.col(f"na{i}").alias("non_ascii_count")))
    return df.agg(*agg).select(F.inline(F.array(*structs)))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def _value_cells(df: DataFrame, columns: list[str], keep_null: bool) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
                      for c in columns])
    out = df.select(F.inline(cells))
    return out if keep_null else out.where(F.col("value").isNotNull())


def top_values_per_column(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The k most frequent present values of each column (ties by value)."""
    counts = (_value_cells(df, columns, keep_null=False)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    order = [F.col("row_count").desc(), F.col("value").asc()]
    return top_per_group(counts, ["column_name"], order, k).select(
        "column_name", "rank", "value", "row_count")


def heavy_hitters(df: DataFrame, columns: list[str], share: float = 0.01,
                  tracked: int = 10_000) -> DataFrame:
    """Values (null included) that each hold at least ``share`` of all rows.

    Candidates come from one frequent-items sketch per column, which tracks up
    to ``tracked`` values and misses none whose share is well over 2 /
    ``tracked``.  At most 2 / share candidates per column are taken, so their
    number has a proven bound and they are broadcast.  They are then counted
    exactly over the whole table in one pass, and those reaching the share are
    returned with their true counts.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value string, is_null boolean, approx_rows double")
    most = int(2 / share)
    texts = df.select(*[col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)])
    sketches = texts.agg(*[F.expr(f"approx_top_k(c{i}, {most}, {max(tracked, most)})").alias(f"c{i}")
                           for i in range(len(columns))])
    # Null is always a candidate; the sketches' own entry for it, if any, is dropped.
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.array_append(
        F.filter(F.transform(f"c{i}", lambda x: x["item"]), lambda v: v.isNotNull()),
        F.lit(None).cast("string")).alias("items")) for i, c in enumerate(columns)])
    candidates = sketches.select(F.inline(named)).select("column_name", F.explode("items").alias("value"))
    candidates = candidates.withColumn("is_null", F.col("value").isNull())
    cand = F.broadcast(candidates.withColumnRenamed("value", "cand_value"))
    all_cells = _value_cells(df, columns, keep_null=True).withColumn("is_null", F.col("value").isNull())
    matched = all_cells.join(cand, (all_cells.column_name == cand.column_name)
                             & all_cells.value.eqNullSafe(cand.cand_value)
                             & (all_cells.is_null == cand.is_null), "left_semi")
    counts = matched.groupBy("column_name", "value", "is_null").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col("cnt") >= F.lit(share * total)).select(
        "column_name", "value", "is_null", F.col("cnt").cast("double").alias("approx_rows"))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct present values per column.

    Each row gives one (column, 64-bit hash of the value) cell per column and
    one sketch per column is built with a grouped aggregate: every partition
    keeps one small sketch per column and only those are shuffled.  Floats
    are normalized first so that -0.0 and 0.0 count once.
    """
    cells = []
    for i, f in enumerate(df.schema.fields):
        c = col(f.name)
        v = (c + F.lit(0.0)) if is_float(f.dataType) else c
        cells.append(F.struct(F.lit(i).alias("i"),
                              F.when(is_present(c, f.dataType), F.xxhash64(v)).alias("h")))
    names = F.array(*[F.lit(f.name) for f in df.schema.fields])
    counted = (df.select(F.inline(F.array(*cells)))
               .groupBy("i").agg(F.approx_count_distinct("h", rsd).alias("d")))
    return counted.select(F.element_at(names, F.col("i") + 1).alias("column_name"),
                          F.col("d").cast("double").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, columns: list[str], quantiles=QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Percentiles of present values; rank error at most n / accuracy."""
    agg, structs = [], []
    qs = F.array(*[F.lit(q) for q in quantiles])
    for i, name in enumerate(columns):
        dt = df.schema[name].dataType
        v = F.when(is_present(col(name), dt), col(name).cast("double"))
        agg.append(F.percentile_approx(v, list(quantiles), accuracy).alias(f"q{i}"))
        structs.append(F.struct(F.lit(name).alias("column_name"), F.col(f"q{i}").alias("vals")))
    rows = df.agg(*agg).select(F.inline(F.array(*structs)))
    return rows.select(
        "column_name",
        F.inline(F.arrays_zip(qs.alias("quantile"),
                              F.coalesce(F.col("vals"),
                                         F.array_repeat(F.lit(None).cast("double"), len(quantiles)))
                              .alias("value"))))


def approx_duplicate_rate(df: DataFrame, key: str, rsd: float = 0.005) -> DataFrame:
    """Present keys, estimated distinct keys, and the surplus copies."""
    dt = df.schema[key].dataType
    present = F.when(is_present(col(key), dt), col(key))
    row = df.agg(F.count(present).alias("present_rows"),
                 F.approx_count_distinct(present, rsd).cast("double").alias("approx_distinct"))
    return row.withColumn("approx_surplus", F.col("present_rows") - F.col("approx_distinct"))
