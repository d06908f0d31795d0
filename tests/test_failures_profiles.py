"""Failure detail and profiles against brute-force pandas on the sf0.01 tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecontracts.operators import duplicates, failures, profiles
from tablecontracts.operators.reports import rule_drift
from tablecontracts.operators.rules import load_suite
from tablecontracts.operators.validate import evaluate
from tablecontracts.plans import jobs

STATES = set("AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH "
             "NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR VI GU MP AS ZZ".split())


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def records(spark, folder):
    return spark.read.parquet(f"{folder}/provider_records.parquet")


@pytest.fixture(scope="module")
def suite(spark, folder):
    return load_suite(spark.read.parquet(f"{folder}/rule_catalog.parquet"), "provider_file")


@pytest.fixture(scope="module")
def pdf(folder):
    return pd.read_parquet(f"{folder}/provider_records.parquet")


def brute_breaks(pdf):
    """Rule positions each row breaks, computed row by row in pandas."""
    npi = pdf["Rndrng_NPI"]
    counts = npi.value_counts()
    out = []
    for _, r in pdf.iterrows():
        b = []
        miss = lambda v: v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA
        if miss(r.Rndrng_NPI): b.append(13)
        if miss(r.Rndrng_Prvdr_Type): b.append(14)
        if miss(r.Rndrng_Prvdr_State_Abrvtn): b.append(15)
        if miss(r.Tot_Srvcs): b.append(16)
        if miss(r.Tot_Mdcr_Pymt_Amt): b.append(17)
        if not miss(r.Rndrng_NPI) and len(str(int(r.Rndrng_NPI))) != 10: b.append(20)
        for pos, c, lo in [(21, "Tot_Sbmtd_Chrg", 0), (22, "Tot_Mdcr_Alowd_Amt", 0),
                           (23, "Tot_Mdcr_Pymt_Amt", 0), (24, "Tot_Mdcr_Stdzd_Amt", 0),
                           (25, "Tot_Srvcs", 1), (26, "Tot_Benes", 1)]:
            if not miss(r[c]) and r[c] < lo: b.append(pos)
        if not miss(r.Rndrng_Prvdr_State_Abrvtn) and r.Rndrng_Prvdr_State_Abrvtn not in STATES:
            b.append(27)
        if not miss(r.Rndrng_NPI) and counts[r.Rndrng_NPI] > 1: b.append(29)
        out.append(sorted(b))
    return out


@pytest.fixture(scope="module")
def breaks_by_row(pdf):
    return brute_breaks(pdf)


def test_unexpected_rows_match_brute_force(records, suite, breaks_by_row):
    got = sorted(tuple(r.broken_rules) for r in failures.unexpected_rows(records, suite).collect())
    want = sorted(tuple(b) for b in breaks_by_row if b)
    assert got == want


def test_unexpected_values_sum_to_counts(records, suite):
    vals = failures.unexpected_values(records, suite).groupBy("rule_pos").agg(F.sum("row_count").alias("s"))
    sums = {r.rule_pos: r.s for r in vals.collect()}
    for r in evaluate(records, suite).collect():
        if r.unexpected_count:
            assert sums[r.rule_pos] == r.unexpected_count


def test_failure_cooccurrence_matches_brute_force(records, suite, breaks_by_row):
    pairs, singles = {}, {}
    for b in breaks_by_row:
        for x in b:
            singles[x] = singles.get(x, 0) + 1
        for i, a in enumerate(b):
            for c in b[i + 1:]:
                pairs[(a, c)] = pairs.get((a, c), 0) + 1
    got = {(r.rule_a, r.rule_b): (r.row_count, r.rule_a_rows, r.rule_b_rows)
           for r in failures.failure_cooccurrence(records, suite).collect()}
    assert got == {k: (v, singles[k[0]], singles[k[1]]) for k, v in pairs.items()}


def test_quarantine_keeps_every_row_once(spark, folder, pdf):
    out = jobs.quarantine_bad_rows(spark, folder)
    assert out.count() == len(pdf)
    assert out.where("quarantined").count() == out.where(F.size("broken_rules") > 0).count()


def test_top_offending_values_rank_order(records, suite):
    top = failures.top_offending_values(records, suite, k=3).collect()
    by_rule = {}
    for r in top:
        by_rule.setdefault(r.rule_pos, []).append(r)
    for rows in by_rule.values():
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
        counts = [r.row_count for r in sorted(rows, key=lambda r: r.rank)]
        assert counts == sorted(counts, reverse=True)


def test_approx_distinct_within_five_percent(records, pdf):
    got = {r.column_name: r.approx_distinct for r in profiles.approx_distinct_profile(records).collect()}
    for c in pdf.columns:
        s = pdf[c]
        if s.dtype.kind == "f":
            s = s[~np.isnan(s)]
        exact = s.dropna().nunique()
        assert abs(got[c] - exact) <= 0.05 * max(exact, 1), c


def test_quantiles_within_rank_bound(records, pdf):
    cols = ["Tot_Benes", "Tot_Mdcr_Pymt_Amt"]
    for r in profiles.approx_quantiles(records, cols).collect():
        v = pdf[r.column_name].dropna().astype(float)
        v = np.sort(v[~np.isnan(v)])
        n = len(v)
        lo, hi = np.searchsorted(v, r.value, "left"), np.searchsorted(v, r.value, "right")
        target = r.quantile * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact_above_share(records, pdf):
    got = {(r.column_name, r.value): r.approx_rows
           for r in profiles.heavy_hitters(records, ["Rndrng_Prvdr_State_Abrvtn"], 0.01).collect()}
    counts = pdf["Rndrng_Prvdr_State_Abrvtn"].value_counts(dropna=False)
    want = {("Rndrng_Prvdr_State_Abrvtn", None if pd.isna(k) else k): float(v)
            for k, v in counts.items() if v >= 0.01 * len(pdf)}
    assert got == want


def test_latest_record_per_key(records, pdf):
    got = {r.Rndrng_NPI: (r.landed_at, r.src_file, r.versions)
           for r in duplicates.latest_per_key(records, "Rndrng_NPI", "landed_at", "src_file").collect()}
    p = pdf.dropna(subset=["Rndrng_NPI"])
    assert len(got) == p["Rndrng_NPI"].nunique()
    best = p.sort_values(["landed_at", "src_file"]).groupby("Rndrng_NPI").tail(1).set_index("Rndrng_NPI")
    sizes = p.groupby("Rndrng_NPI").size()
    for k, (t, f, n) in list(got.items())[:500]:
        assert f == best.loc[k, "src_file"] and n == sizes[k]


def test_profile_columns_counts(records, pdf):
    got = {r.column_name: r.missing_count for r in profiles.profile_columns(records).collect()}
    for c in pdf.columns:
        s = pdf[c]
        miss = s.isna().sum()
        assert got[c] == miss, c


def test_robust_outliers_find_planted_rates(spark, scratch):
    from tablecontracts.operators.outliers import robust_outliers

    # Made-up rows: two types with steady rates and three planted outliers.
    rows = [(i, "A", 10.0 + (i % 7) * 0.1, 1.0) for i in range(300)]
    rows += [(1000 + i, "B", 50.0 + (i % 5), 2.0) for i in range(300)]
    rows += [(9001, "A", 500.0, 1.0), (9002, "B", 4.0, 2.0), (9003, "A", float("nan"), 1.0),
             (9004, "A", 100.0, 0.0)]
    # Rows without a type, and a type whose rates are all equal but one.
    rows += [(2000 + i, None, 10.0 + (i % 7) * 0.1, 1.0) for i in range(50)] + [(9005, None, 500.0, 1.0)]
    rows += [(3000 + i, "C", 7.0, 1.0) for i in range(50)] + [(9006, "C", 8.0, 1.0)]
    df = spark.createDataFrame(rows, "npi long, t string, pay double, n double")
    got = sorted(r.npi for r in robust_outliers(df, "t", "pay", "n", ["npi"], scratch, 5.0).collect())
    assert got == [9001, 9002, 9005, 9006]


def test_rule_drift_matches_per_file_brute_force(records, suite, pdf):
    jump = 0.1
    got = {(r["src_file"], r["rule_pos"]): r for r in
           rule_drift(records, suite, "src_file", "landed_at", jump).collect()}
    order = (pdf[["src_file", "landed_at"]].drop_duplicates()
             .sort_values(["landed_at", "src_file"])["src_file"].tolist())
    columns = {13: "Rndrng_NPI", 14: "Rndrng_Prvdr_Type", 15: "Rndrng_Prvdr_State_Abrvtn",
               16: "Tot_Srvcs", 17: "Tot_Mdcr_Pymt_Amt"}
    previous = {}
    for f in order:
        part = pdf[pdf["src_file"] == f]
        want = {pos: 100.0 * part[c].isna().sum() / len(part) for pos, c in columns.items()}
        npi = part["Rndrng_NPI"].dropna()
        counts = npi.map(npi.value_counts())
        want[29] = 100.0 * (counts > 1).sum() / len(npi) if len(npi) else None
        for pos, pct in want.items():
            row = got[(f, pos)]
            assert row["unexpected_percent"] == pytest.approx(pct)
            prev = previous.get(pos)
            if prev is None:
                assert row["previous_percent"] is None and row["jumped"] is None
            else:
                assert row["previous_percent"] == pytest.approx(prev)
                assert row["change"] == pytest.approx(pct - prev)
                assert row["jumped"] == (abs(pct - prev) > jump)
        previous = want
    assert len(got) == len(order) * 14
