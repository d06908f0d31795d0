"""Line fates, proposed rules, repairs and first violations. All rows are made up or come from the test tables."""

import random
import re
from collections import defaultdict

import pytest

from tablecontracts.operators import proposals, repairs
from tablecontracts.operators.line_fates import line_fates
from tablecontracts.operators.rules import Rule, Suite, load_suite

SUITE = Suite("s", None, (
    Rule(3, "not_null", "Tot_Benes"), Rule(4, "between", "tot_srvcs", min_value=0.0), Rule(5, "unique", "Rndrng_NPI"),
    Rule(6, "in_set", "Rndrng_Prvdr_City", value_set=("A", "B")), Rule(7, "of_type", "Tot_Srvcs", type_name="str")))


def test_each_line_has_one_fate(spark):
    a = ["Rndrng_NPI,Tot_Benes,Tot_Srvcs,Rndrng_Prvdr_City", "1,5,1.5,A", "", "2,x,1,A", "3,NA,-1,C", "4,1,1,A", "4,zz,1,A", '5,1,"1', "1,2"]
    b = ["Rndrng_NPI,Tot_Srvcs", "1,1", "7,-2"]
    rows = [(name, k, line) for name, lines in (("a", a), ("b", b)) for k, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r.file_name, r.line_no): (r.fate, r.reason, r.broken_rules) for r in line_fates(lines, SUITE).collect()}
    assert len(got) == len(rows)
    assert got == {
        ("a", 1): ("header", None, []), ("a", 2): ("loaded", None, []), ("a", 3): ("malformed", "blank", []),
        ("a", 4): ("unparseable", "tot_benes", []), ("a", 5): ("rejected", "rules 3, 4, 6", [3, 4, 6]),
        # The NPI stands on two lines, though the other one has no fit number.
        ("a", 6): ("rejected", "rules 5", [5]), ("a", 7): ("unparseable", "tot_benes", []),
        ("a", 8): ("malformed", "unclosed_quote", []), ("a", 9): ("malformed", "field_count", []),
        ("b", 1): ("header", None, []), ("b", 2): ("loaded", None, []), ("b", 3): ("rejected", "rules 4", [4])}


def test_proposals_for_odd_columns(spark):
    nan = float("nan")
    rows = [(1, "b", nan, None, "x"), (2, "a", 0.0, None, "y"), (3, "a", -0.0, None, "é")]
    df = spark.createDataFrame(rows, "id int, `a text` string, n double, none string, u string")
    got = defaultdict(dict)
    for r in proposals.propose_rules(df, most_values=2).collect():
        got[r.column_name][r.check_type] = (r.type_name, r.min_value, r.max_value, r.value_set)
    nothing = (None, None, None, None)
    assert got["id"] == {"column_exists": nothing, "of_type": ("int", None, None, None), "not_null": nothing,
                         "between": (None, 1.0, 3.0, None), "unique": nothing}
    assert got["a text"] == {"column_exists": nothing, "of_type": ("str", None, None, None), "not_null": nothing, "in_set": (None, None, None, ["a", "b"])}
    assert got["n"] == {"column_exists": nothing, "of_type": ("float64", None, None, None), "between": (None, 0.0, 0.0, None)}
    assert set(got["none"]) == {"column_exists", "of_type"}
    assert set(got["u"]) == {"column_exists", "of_type", "not_null", "unique"}


def test_repairs_are_certain_and_final(spark):
    rows = [(" a ", "ca", "123", 1), ("  ", " tx", "0123", 2), ("b", "Calif", "12", 3), (None, None, None, 4), ("c\t", "CA", "12345", 5), ("d", "ca", "٣٤٥", 6)]
    df = spark.createDataFrame(rows, "name string, state string, zip string, n int")
    args = (["name", "state", "zip"], "state", ("CA", "TX"), "zip")
    fixed, log = repairs.repaired_rows(df, *args)
    assert [tuple(r) for r in fixed.orderBy("n").collect()] == [
        ("a", "CA", "00123", 1, ["name", "state", "zip"]), (None, "TX", "00123", 2, ["name", "state", "zip"]), ("b", "Calif", "12", 3, []),
        (None, None, None, 4, []), ("c\t", "CA", "12345", 5, []), ("d", "CA", "٣٤٥", 6, ["state"])]
    assert {tuple(r) for r in log.where("column_name = 'state'").collect()} == {("state", "ca", "CA", 2), ("state", " tx", "TX", 1)}
    assert repairs.repaired_rows(fixed.drop("repaired"), *args)[1].isEmpty()
