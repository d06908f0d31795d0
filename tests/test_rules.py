"""Rule semantics on small made-up rows, including odd values."""

import math

import pytest
from pyspark.sql import functions as F

from tablecontracts.operators.rules import Rule, Suite, bind
from tablecontracts.operators.validate import evaluate, with_breaks

STATES = ("CA", "ZZ", "NY", "PR", "TX")

# Made-up rows: identifiers, states and amounts chosen to hit each edge.
ROWS = [
    (1, "1000000001", "CA", "1", "0"),
    (2, "1000000002", "ZZ", "25.5", "10.25"),
    (3, "1000000002", "NY", "3", "5"),
    (4, "123456789", "XX", "0.5", "-0.01"),
    (5, None, None, None, None),
    (6, None, "ca", "0", "NaN"),
    (7, "0123456789", "PR", "2", "1"),
    (8, "12345ABCDE", " TX", "2", "1"),
    (9, "10000000011", "", "2", "1"),
]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(ROWS, "row_id int, npi string, state string, services string, payment string")
    return df.select("row_id", "npi", "state", F.col("services").cast("double").alias("services"),
                     F.col("payment").cast("double").alias("payment"))


def offending(df, rule):
    flagged = with_breaks(df, Suite("t", None, (rule,)))
    return sorted(r.row_id for r in flagged.where(F.size("broken_rules") > 0).collect())


@pytest.mark.parametrize("rule, rows", [
    (Rule(1, "not_null", "npi"), [5, 6]),
    (Rule(2, "not_null", "state"), [5]),
    (Rule(3, "not_null", "payment"), [5, 6]),
    (Rule(4, "length_equals", "npi", length=10), [4, 9]),
    (Rule(5, "digits", "npi", length=10), [4, 8, 9]),
    (Rule(6, "between", "services", min_value=1.0), [4, 6]),
    (Rule(7, "between", "payment", min_value=0.0, max_value=5.0), [2, 4]),
    (Rule(8, "in_set", "state", value_set=STATES + (None, "CA")), [4, 6, 8, 9]),
    (Rule(9, "unique", "npi"), [2, 3]),
])
def test_offending_rows(edge, rule, rows):
    assert offending(edge, rule) == rows
    res = evaluate(edge, Suite("t", None, (rule,))).first()
    assert res.unexpected_count == len(rows)
    assert res.success is (len(rows) == 0)


def test_counts_and_percent(edge):
    suite = Suite("t", None, (Rule(1, "between", "payment", min_value=0.0, max_value=5.0),
                              Rule(2, "not_null", "payment")))
    rows = {r.rule_pos: r for r in evaluate(edge, suite).collect()}
    assert rows[1].element_count == 9 and rows[1].missing_count == 2
    assert math.isclose(rows[1].unexpected_percent, 100 * 2 / 7)
    assert math.isclose(rows[2].unexpected_percent, 100 * 2 / 9)


def test_errors_do_not_stop_other_rules(edge):
    suite = Suite("t", None, (
        Rule(1, "column_exists", "missing_col"),
        Rule(2, "between", "missing_col", min_value=0.0),
        Rule(3, "between", "state", min_value=0.0),
        Rule(4, "between", "payment"),
        Rule(5, "of_type", "payment", type_name="float64"),
        Rule(6, "of_type", "row_id", type_name="int64"),
        Rule(7, "row_count_between", min_value=1.0, max_value=9.0),
        Rule(8, "not_null", " NPI "),
    ))
    rows = {r.rule_pos: r for r in evaluate(edge, suite).collect()}
    assert (rows[1].success, rows[1].error) == (False, None)
    assert rows[2].error == "missing_column" and rows[2].element_count is None
    assert rows[3].error == "incompatible_type"
    assert rows[4].error == "invalid_rule"
    assert rows[5].success and rows[5].observed_value == "double"
    assert not rows[6].success and rows[6].observed_value == "int"
    assert rows[7].success and rows[7].observed_value == "9" and rows[7].column_name == "TABLE"
    assert rows[8].unexpected_count == 2


def test_ambiguous_binding(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, a_b int")
    assert bind(Rule(1, "not_null", "a b"), df.schema).error == "ambiguous_column"
    assert bind(Rule(1, "not_null", "A b"), df.schema).column == "A b"


def test_empty_table(spark):
    df = spark.createDataFrame([], "x double, s string")
    suite = Suite("t", None, (Rule(1, "not_null", "x"), Rule(2, "in_set", "s", value_set=("a",)),
                              Rule(3, "unique", "s"), Rule(4, "row_count_between", min_value=1.0)))
    rows = {r.rule_pos: r for r in evaluate(df, suite).collect()}
    assert rows[1].success and rows[1].unexpected_percent is None
    assert rows[2].success and rows[3].success and rows[3].element_count == 0
    assert not rows[4].success and rows[4].observed_value == "0"


def test_suite_equals_rules_run_singly(edge):
    rules = (Rule(1, "not_null", "npi"), Rule(2, "length_equals", "npi", length=10),
             Rule(3, "unique", "npi"), Rule(4, "in_set", "state", value_set=STATES),
             Rule(5, "between", "payment", min_value=0.0))
    together = sorted(tuple(r) for r in evaluate(edge, Suite("t", None, rules)).collect())
    alone = sorted(tuple(evaluate(edge, Suite("t", None, (r,))).first()) for r in rules)
    assert together == alone


def test_results_do_not_depend_on_partitioning(edge):
    rules = (Rule(1, "unique", "npi"), Rule(2, "digits", "npi", length=10))
    a = sorted(tuple(r) for r in evaluate(edge, Suite("t", None, rules)).collect())
    b = sorted(tuple(r) for r in evaluate(edge.repartition(5), Suite("t", None, rules)).collect())
    assert a == b


def test_grouped_evaluation_judges_each_group_alone(spark):
    df = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 1), ("f2", 1)], "f string, k int")
    res = evaluate(df, Suite("t", None, (Rule(1, "unique", "k"),)), group_by=["f"])
    got = {r.f: r.unexpected_count for r in res.collect()}
    assert got == {"f1": 0, "f2": 2}
