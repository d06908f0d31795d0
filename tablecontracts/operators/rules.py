"""Rules, suites and how a rule binds to a table's schema.

A rule is one row of a rule catalog: a check type with its arguments, aimed
at a column (or at the whole table for volume rules).  Suites are tuples of
rules.  Catalogs are small declarations that do not grow with the data, so
they are read once on the driver and turned into Spark expressions.

Binding follows one resolver for every check: a rule's column binds to the
column with exactly its name; failing that, to the single column whose
normalized name equals the rule's normalized name.  No match is
``missing_column``, several are ``ambiguous_column``.  The rule then checks
that the bound column has a type it can judge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecontracts.functions.columns import (
    is_integer,
    is_numeric,
    is_string,
    normalize_name,
    type_name,
)

COLUMN_EXISTS = "column_exists"
NOT_NULL = "not_null"
OF_TYPE = "of_type"
LENGTH_EQUALS = "length_equals"
DIGITS = "digits"
BETWEEN = "between"
IN_SET = "in_set"
ROW_COUNT_BETWEEN = "row_count_between"
UNIQUE = "unique"

CHECK_TYPES = (
    COLUMN_EXISTS,
    NOT_NULL,
    OF_TYPE,
    LENGTH_EQUALS,
    DIGITS,
    BETWEEN,
    IN_SET,
    ROW_COUNT_BETWEEN,
    UNIQUE,
)

# Checks judged row by row; a row "breaks" them.
ROW_LEVEL_CHECKS = (NOT_NULL, LENGTH_EQUALS, DIGITS, BETWEEN, IN_SET, UNIQUE)

MISSING_COLUMN = "missing_column"
AMBIGUOUS_COLUMN = "ambiguous_column"
INCOMPATIBLE_TYPE = "incompatible_type"
INVALID_RULE = "invalid_rule"

TABLE_TARGET = "TABLE"

# Type names a type rule may ask for, and the Spark type each one means.
TYPE_NAMES = {"int64": "bigint", "float64": "double", "str": "string"}


def _clean_bound(v):
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


@dataclass(frozen=True)
class Rule:
    """One declared rule."""

    rule_pos: int
    check_type: str
    column_name: str | None = None
    dimension: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    length: int | None = None
    type_name: str | None = None
    value_set: tuple | None = None
    suite_name: str | None = None
    target_table: str | None = None

    @property
    def target(self) -> str:
        """Column as the rule spells it, or ``TABLE`` for table rules."""
        if self.check_type == ROW_COUNT_BETWEEN:
            return TABLE_TARGET
        return self.column_name

    @property
    def allowed_values(self) -> tuple:
        """Non-null members, in declared order, without repeats."""
        seen = []
        for v in self.value_set or ():
            if v is not None and v not in seen:
                seen.append(v)
        return tuple(seen)


@dataclass(frozen=True)
class Suite:
    name: str
    target_table: str | None
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def only(self, *check_types: str) -> "Suite":
        return Suite(self.name, self.target_table,
                     tuple(r for r in self.rules if r.check_type in check_types))

    def with_row_count_bounds(self, min_value, max_value) -> "Suite":
        """The same suite with every volume rule's bounds replaced."""
        rules = []
        for r in self.rules:
            if r.check_type == ROW_COUNT_BETWEEN:
                r = Rule(**{**r.__dict__, "min_value": _clean_bound(min_value),
                            "max_value": _clean_bound(max_value)})
            rules.append(r)
        return Suite(self.name, self.target_table, tuple(rules))


def rule_from_row(row) -> Rule:
    d = row.asDict()
    vs = d.get("value_set")
    return Rule(
        rule_pos=int(d["rule_pos"]),
        check_type=d["check_type"],
        column_name=d.get("column_name"),
        dimension=d.get("dimension"),
        min_value=_clean_bound(d.get("min_value")),
        max_value=_clean_bound(d.get("max_value")),
        length=None if d.get("length") is None else int(d["length"]),
        type_name=d.get("type_name"),
        value_set=None if vs is None else tuple(vs),
        suite_name=d.get("suite_name"),
        target_table=d.get("target_table"),
    )


def load_suites(catalog: DataFrame, suite_name: str | None = None) -> list[Suite]:
    """Read a rule catalog into suites, in suite-name order.

    The catalog is a declaration (tens of rows), so it is collected to the
    driver; the data it judges never is.  A (suite, position) pair declared
    more than once keeps one copy.
    """
    if suite_name is not None:
        catalog = catalog.where(F.col("suite_name") == suite_name)
    by_suite: dict[str, dict[int, Rule]] = {}
    for row in catalog.collect():
        r = rule_from_row(row)
        by_suite.setdefault(r.suite_name, {}).setdefault(r.rule_pos, r)
    suites = []
    for name in sorted(by_suite):
        rules = tuple(sorted(by_suite[name].values(), key=lambda r: r.rule_pos))
        targets = {r.target_table for r in rules}
        suites.append(Suite(name, targets.pop() if len(targets) == 1 else None, rules))
    return suites


def load_suite(catalog: DataFrame, suite_name: str) -> Suite:
    suites = load_suites(catalog, suite_name)
    if not suites:
        raise ValueError(f"no rules declared for suite {suite_name!r}")
    return suites[0]


@dataclass(frozen=True)
class Binding:
    """Where a rule lands in a schema, or why it cannot run."""

    rule: Rule
    column: str | None
    dtype: T.DataType | None
    error: str | None

    @property
    def column_type(self) -> str | None:
        return None if self.dtype is None else type_name(self.dtype)


def resolve_column(name: str | None, schema: T.StructType):
    """Return (field, error) for a column as a rule spells it."""
    if name is None:
        return None, MISSING_COLUMN
    exact = [f for f in schema.fields if f.name == name]
    if len(exact) == 1:
        return exact[0], None
    if len(exact) > 1:
        return None, AMBIGUOUS_COLUMN
    want = normalize_name(name)
    loose = [f for f in schema.fields if normalize_name(f.name) == want]
    if len(loose) == 1:
        return loose[0], None
    if len(loose) > 1:
        return None, AMBIGUOUS_COLUMN
    return None, MISSING_COLUMN


def type_error(rule: Rule, dtype: T.DataType) -> str | None:
    """``incompatible_type`` when the check cannot judge values of this type."""
    ct = rule.check_type
    if ct in (LENGTH_EQUALS, DIGITS) and not (is_string(dtype) or is_integer(dtype)):
        return INCOMPATIBLE_TYPE
    if ct == BETWEEN and not is_numeric(dtype):
        return INCOMPATIBLE_TYPE
    if ct == IN_SET and not is_string(dtype):
        return INCOMPATIBLE_TYPE
    return None


def bind(rule: Rule, schema: T.StructType) -> Binding:
    if rule.check_type == ROW_COUNT_BETWEEN:
        return Binding(rule, None, None, None)
    if rule.check_type not in CHECK_TYPES:
        return Binding(rule, None, None, INVALID_RULE)
    fld, err = resolve_column(rule.column_name, schema)
    if err is not None:
        return Binding(rule, None, None, err)
    if rule.check_type == BETWEEN and rule.min_value is None and rule.max_value is None:
        return Binding(rule, fld.name, fld.dataType, INVALID_RULE)
    if rule.check_type in (LENGTH_EQUALS, DIGITS) and rule.length is None:
        return Binding(rule, fld.name, fld.dataType, INVALID_RULE)
    return Binding(rule, fld.name, fld.dataType, type_error(rule, fld.dataType))


def expected_type(rule: Rule) -> str | None:
    """Spark type name a type rule asks for."""
    if rule.type_name is None:
        return None
    return TYPE_NAMES.get(rule.type_name, rule.type_name.lower())
