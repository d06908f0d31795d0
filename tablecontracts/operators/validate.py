"""Evaluate a suite of rules on a DataFrame.

All row-level and volume rules of a suite become expressions of one
aggregate, so the table is scanned once for them.  Each uniqueness rule adds
one grouped count on its column: partial counts are combined before the
shuffle, so a hot value (a placeholder key on a third of the rows) moves one
row per input partition, not one per occurrence.  The per-rule results are
the one aggregate row spread out with ``inline`` plus one row per uniqueness
rule, unioned; nothing is collected.

With ``group_by`` the same suite is judged separately within each group (for
example per source file), in the same passes.

Expressions are written as SQL text (one call into Spark per expression),
which keeps planning fast for wide suites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions import sqltext as S
from tablecontracts.functions.salting import SALT, for_each_salt, with_salt
from tablecontracts.functions.columns import col, is_float, is_present, is_string
from tablecontracts.operators.rules import (
    BETWEEN,
    COLUMN_EXISTS,
    DIGITS,
    IN_SET,
    LENGTH_EQUALS,
    NOT_NULL,
    OF_TYPE,
    ROW_COUNT_BETWEEN,
    UNIQUE,
    Binding,
    Suite,
    bind,
    expected_type,
)

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_pos", T.IntegerType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("observed_value", T.StringType()),
    T.StructField("error", T.StringType()),
])
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

VALUE_CHECKS = (NOT_NULL, LENGTH_EQUALS, DIGITS, BETWEEN, IN_SET)


def bind_suite(suite: Suite, schema: T.StructType) -> list[Binding]:
    return [bind(r, schema) for r in suite.rules]


def missing_sql(column: str, dtype: T.DataType) -> str:
    c = S.ident(column)
    return f"({c} IS NULL OR isnan({c}))" if is_float(dtype) else f"({c} IS NULL)"


def present_sql(column: str, dtype: T.DataType) -> str:
    return f"(NOT {missing_sql(column, dtype)})"


def breaks_sql(b: Binding) -> str | None:
    """SQL predicate: the row breaks this bound row-level rule.

    Uniqueness is not a per-row predicate and gives None, as do rules that
    cannot run.  Missing values break only ``not_null``.
    """
    r, dt = b.rule, b.dtype
    if b.error is not None or r.check_type not in VALUE_CHECKS:
        return None
    if r.check_type == NOT_NULL:
        return missing_sql(b.column, dt)
    c = S.ident(b.column)
    present = present_sql(b.column, dt)
    text = c if is_string(dt) else f"CAST({c} AS STRING)"
    if r.check_type == LENGTH_EQUALS:
        return f"({present} AND length({text}) <> {int(r.length)})"
    if r.check_type == DIGITS:
        pattern = "^[0-9]{%d}\\z" % int(r.length)
        return f"({present} AND NOT ({text} RLIKE {S.string(pattern)}))"
    if r.check_type == BETWEEN:
        sides = []
        if r.min_value is not None:
            sides.append(f"{c} < {S.double(r.min_value)}")
        if r.max_value is not None:
            sides.append(f"{c} > {S.double(r.max_value)}")
        return f"({present} AND ({' OR '.join(sides)}))"
    members = r.allowed_values
    if not members:
        return present
    return f"({present} AND NOT ({c} IN ({S.string_list(members)})))"


def breaks(b: Binding) -> Column | None:
    """:func:`breaks_sql` as a Column."""
    sql = breaks_sql(b)
    return None if sql is None else F.expr(sql)


def percent_sql(unexpected: str, denominator: str) -> str:
    return (f"CASE WHEN ({denominator}) > 0 THEN CAST({unexpected} AS DOUBLE) * 100.0D "
            f"/ CAST({denominator} AS DOUBLE) END")


def result_sql(rule, success: str, element: str = "NULL", missing: str = "NULL",
               unexpected: str = "NULL", percent: str = "NULL", observed: str = "NULL",
               error: str = "NULL") -> str:
    """A result row as a SQL struct; arguments other than ``rule`` are SQL."""
    return ("named_struct("
            f"'rule_pos', {S.integer(rule.rule_pos)}, "
            f"'dimension', {S.string(rule.dimension)}, "
            f"'check_type', {S.string(rule.check_type)}, "
            f"'column_name', {S.string(rule.target)}, "
            f"'success', CAST({success} AS BOOLEAN), "
            f"'element_count', CAST({element} AS BIGINT), "
            f"'missing_count', CAST({missing} AS BIGINT), "
            f"'unexpected_count', CAST({unexpected} AS BIGINT), "
            f"'unexpected_percent', CAST({percent} AS DOUBLE), "
            f"'observed_value', CAST({observed} AS STRING), "
            f"'error', CAST({error} AS STRING))")


def literal_result_sql(b: Binding) -> str | None:
    """Results that need no data: schema and type rules, and unbindable rules."""
    r = b.rule
    if r.check_type == COLUMN_EXISTS:
        return result_sql(r, S.boolean(b.error is None))
    if b.error is not None:
        return result_sql(r, "FALSE", error=S.string(b.error))
    if r.check_type == OF_TYPE:
        return result_sql(r, S.boolean(b.column_type == expected_type(r)),
                          observed=S.string(b.column_type))
    return None


class _Metrics:
    """Aggregate expressions shared between rules (one missing count per column)."""

    def __init__(self):
        self.names: dict[str, str] = {}
        self.exprs: list[str] = []

    def add(self, sql: str) -> str:
        if sql not in self.names:
            self.names[sql] = f"m{len(self.names)}"
            self.exprs.append(f"{sql} AS {self.names[sql]}")
        return self.names[sql]


def count_if_sql(cond: str) -> str:
    return f"count(CASE WHEN {cond} THEN 1 END)"


def evaluate(df: DataFrame, suite: Suite, group_by: list[str] | tuple = ()) -> DataFrame:
    """One result row per rule (per group when ``group_by`` is given)."""
    group_by = list(group_by)
    bindings = bind_suite(suite, df.schema)
    metrics = _Metrics()
    n = metrics.add("count(1)")
    structs: list[str] = []
    unique_parts: list[DataFrame] = []
    unique_cache: dict[str, DataFrame] = {}
    keys = [S.ident(g) for g in group_by]

    for b in bindings:
        lit_res = literal_result_sql(b)
        if lit_res is not None:
            structs.append(lit_res)
            continue
        r = b.rule
        if r.check_type == ROW_COUNT_BETWEEN:
            ok = ["TRUE"]
            if r.min_value is not None:
                ok.append(f"{n} >= {S.double(r.min_value)}")
            if r.max_value is not None:
                ok.append(f"{n} <= {S.double(r.max_value)}")
            structs.append(result_sql(r, " AND ".join(ok), element=n, observed=n))
            continue
        if r.check_type == UNIQUE:
            stats = unique_cache.get(b.column)
            if stats is None:
                stats = unique_stats(df, b.column, b.dtype, group_by)
                unique_cache[b.column] = stats
            unique_parts.append(stats.selectExpr(*keys, result_sql(
                r, "u = 0", element="e", missing="m", unexpected="u",
                percent=percent_sql("u", "e - m")) + " AS r"))
            continue
        miss = metrics.add(count_if_sql(missing_sql(b.column, b.dtype)))
        if r.check_type == NOT_NULL:
            structs.append(result_sql(r, f"{miss} = 0", element=n, missing=miss, unexpected=miss,
                                      percent=percent_sql(miss, n)))
            continue
        bad = metrics.add(count_if_sql(breaks_sql(b)))
        structs.append(result_sql(r, f"{bad} = 0", element=n, missing=miss, unexpected=bad,
                                  percent=percent_sql(bad, f"{n} - {miss}")))

    grouped = df.groupBy(*[col(g) for g in group_by]) if group_by else df.groupBy()
    main = grouped.agg(*[F.expr(e) for e in metrics.exprs])
    parts = []
    if structs:
        parts.append(main.selectExpr(*keys, f"inline(array({', '.join(structs)}))"))
    parts += [p.selectExpr(*keys, "r.*") for p in unique_parts]
    if not parts:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    out = reduce(lambda a, b2: a.unionByName(b2), parts)
    return out.select(*[col(g) for g in group_by], *RESULT_COLUMNS)


def evaluate_suites(df: DataFrame, suites: list[Suite]) -> DataFrame:
    """Several suites on the same table in the same passes, keyed by suite.

    The rules of all suites become one combined suite (positions renumbered),
    so the table is scanned once for all of them and metrics the suites share
    are computed once; results are mapped back to (suite_name, rule_pos).
    """
    from dataclasses import replace

    combined, names, positions = [], [], []
    for suite in suites:
        for r in suite.rules:
            combined.append(replace(r, rule_pos=len(combined)))
            names.append(suite.name)
            positions.append(r.rule_pos)
    res = evaluate(df, Suite("combined", None, tuple(combined)))
    name_arr = f"array({S.string_list(names)})" if names else "array()"
    pos_arr = f"array({', '.join(str(int(p)) for p in positions)})" if positions else "array()"
    rest = [c for c in RESULT_COLUMNS if c != "rule_pos"]
    return res.selectExpr(f"element_at({name_arr}, rule_pos + 1) AS suite_name",
                          f"CAST(element_at({pos_arr}, rule_pos + 1) AS INT) AS rule_pos", *rest)


def unique_stats(df: DataFrame, column: str, dtype: T.DataType, group_by: list[str]) -> DataFrame:
    """Rows, missing rows and rows whose present value repeats, per group.

    Grouping by the value first lets Spark combine partial counts on each
    input partition before the shuffle, so a value held by a third of the
    rows does not land on one task as raw rows.
    """
    per_value = (df.select(*[col(g) for g in group_by], col(column).alias("v"))
                 .groupBy(*group_by, "v").agg(F.count(F.lit(1)).alias("cnt")))
    missing = missing_sql("v", dtype)
    agg = [
        F.expr("coalesce(sum(cnt), 0) AS e"),
        F.expr(f"coalesce(sum(CASE WHEN {missing} THEN cnt END), 0) AS m"),
        F.expr(f"coalesce(sum(CASE WHEN NOT {missing} AND cnt > 1 THEN cnt END), 0) AS u"),
    ]
    if group_by:
        return per_value.groupBy(*group_by).agg(*agg)
    return per_value.agg(*agg)


def with_breaks(df: DataFrame, suite: Suite, column: str = "broken_rules",
                group_by: list[str] | tuple = ()) -> DataFrame:
    """Add the sorted positions of the row-level rules each row breaks.

    Uniqueness is judged against the whole table (or within each group of
    ``group_by``): a row breaks it when its present value occurs on two or
    more rows.  The repeated values come from a grouped count that Spark
    combines per partition; they are joined back on the value and a salt, so
    the rows of one common value are spread over many tasks.
    """
    group_by = list(group_by)
    bindings = bind_suite(suite, df.schema)
    flags: list[str] = []
    out = df
    for i, b in enumerate(bindings):
        if b.error is not None:
            continue
        if b.rule.check_type == UNIQUE:
            key, hit = f"__dup{i}", f"__dup{i}_hit"
            gkeys = [f"__dup{i}_g{j}" for j in range(len(group_by))]
            dups = (df.select(*[col(g).alias(k) for g, k in zip(group_by, gkeys)],
                              col(b.column).alias(key))
                    .where(is_present(F.col(key), b.dtype))
                    .groupBy(*gkeys, key).agg(F.count(F.lit(1)).alias("__n"))
                    .where(F.col("__n") > 1)
                    .select(*gkeys, key, F.lit(True).alias(hit)))
            out = with_salt(out)
            dups = for_each_salt(dups, f"{key}_salt")
            cond = (col(b.column) == F.col(key)) & (F.col(SALT) == F.col(f"{key}_salt"))
            for g, k in zip(group_by, gkeys):
                cond = cond & (col(g) == F.col(k))
            out = out.join(dups, cond, "left").drop(key, *gkeys, f"{key}_salt", SALT)
            flags.append(f"CASE WHEN {hit} THEN {int(b.rule.rule_pos)} END")
            continue
        cond = breaks_sql(b)
        if cond is not None:
            flags.append(f"CASE WHEN {cond} THEN {int(b.rule.rule_pos)} END")
    if flags:
        arr = F.expr(f"CAST(array_sort(array_compact(array({', '.join(flags)}))) AS ARRAY<INT>)")
    else:
        arr = F.expr("CAST(array() AS ARRAY<INT>)")
    hits = [c for c in out.columns if c.startswith("__dup") and c.endswith("_hit")]
    return out.withColumn(column, arr).drop(*hits)
