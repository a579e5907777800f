"""Statistics without an exact SQL statement, checked against brute force or
their stated error bounds, and the attrition model's invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import builders
from staffline import jobs
from staffline.operators import distributions
from staffline.plans import risk, scenarios, stats


def test_bootstrap_interval_bounds(spark, sf_mid):
    roster = jobs.roster(spark, sf_mid)
    got = stats.satisfaction_trend_bootstrap(roster).collect()
    exact = {r["y"]: r for r in roster.where(F.col("EmpSatisfaction").isNotNull() & F.col("DateofHire").isNotNull())
             .groupBy(F.year("DateofHire").alias("y"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("EmpSatisfaction").alias("m"),
                  F.stddev_samp("EmpSatisfaction").alias("s"),
                  F.min("EmpSatisfaction").alias("lo"), F.max("EmpSatisfaction").alias("hi")).collect()}
    assert {r["hire_year"] for r in got} == set(exact)
    for r in got:
        e = exact[r["hire_year"]]
        assert r["n"] == e["n"] and r["mean_satisfaction"] == pytest.approx(e["m"])
        assert r["ci_low"] <= r["ci_high"]
        if e["n"] >= 30:
            half = 1.96 * e["s"] / math.sqrt(e["n"])
            assert abs(r["ci_low"] - (e["m"] - half)) <= 0.25 * half
            assert abs(r["ci_high"] - (e["m"] + half)) <= 0.25 * half
        else:
            assert e["lo"] <= r["ci_low"] and r["ci_high"] <= e["hi"]


def test_approx_quantiles_rank_error(spark, odd_dir):
    roster = jobs.roster(spark, odd_dir)
    got = {r["department"]: r for r in stats.approx_salary_quantiles(roster).collect()}
    values = {}
    for r in roster.where(F.col("Salary").isNotNull() & F.trim("Department").isNotNull()) \
                   .select(F.trim("Department").alias("d"), F.col("Salary").cast("double").alias("s")).collect():
        values.setdefault(r["d"], []).append(r["s"])
    assert set(got) == set(values)
    for dept, vals in values.items():
        v = np.sort(np.array(vals))
        n = len(v)
        row = got[dept]
        assert row["n"] == n
        qs = [float(row[c]) for c in ("q_25", "q_50", "q_75", "q_90")]
        assert qs == sorted(qs)
        for p, q in zip((0.25, 0.5, 0.75, 0.9), qs):
            assert q in set(v.tolist())
            below, at_or_below = int((v < q).sum()), int((v <= q).sum())
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_histogram_counts_and_density_shape(spark, odd_dir):
    roster = jobs.roster(spark, odd_dir)
    hist = stats.salary_histogram(roster).collect()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == roster.where(F.col("Salary").isNotNull()).count()
    dens = stats.salary_density(roster).collect()
    assert len(dens) == 200 and all(r["density"] >= 0 for r in dens)
    xs = [r["x"] for r in dens]
    area = sum((xs[i + 1] - xs[i]) * dens[i]["density"] for i in range(len(xs) - 1))
    assert 0.8 < area <= 1.05        # most of the kernel mass lies inside [min, max]


def test_constant_histogram(spark):
    r = builders.roster(spark, *[{"EmpID": i, "Salary": 10} for i in range(1, 4)])
    hist = distributions.equal_width_histogram(r, "Salary", 5).collect()
    assert [h["count"] for h in hist] == [3, 0, 0, 0, 0]


def _rounded(row):
    """Row values with floats to 9 significant digits (summation order may differ)."""
    return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)


def test_results_survive_repartitioning(spark, odd_dir):
    roster = jobs.roster(spark, odd_dir)
    for build in (stats.describe_columns, stats.correlation_matrix, stats.department_status_crosstab):
        a = sorted(map(str, map(_rounded, build(roster).collect())))
        b = sorted(map(str, map(_rounded, build(roster.repartition(13, "EmpID")).collect())))
        assert a == b


SMALL = risk.ModelSettings(trees=20)


def test_model_invariants(spark, sf_small):
    roster = jobs.roster(spark, sf_small)
    feats = risk.risk_features(roster, keep=("EmploymentStatus", "Department"))
    model = risk.train(feats, SMALL)
    scored = risk.with_tier(risk.score(model, feats)).collect()
    assert all(0 <= r["RiskScore"] <= 100 for r in scored)
    assert all((r["RiskLabel"] is None) == (r["RiskScore"] == 0) for r in scored)
    again = risk.score(risk.train(feats, SMALL), feats).collect()
    assert [r["RiskScore"] for r in again] == [r["RiskScore"] for r in scored]
    imp = risk.feature_importance(model, spark).collect()
    assert len(imp) == 13 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    unchanged = scenarios.rescore_scenario(model, feats, pct=0.0).collect()
    assert all(r["RiskDelta"] == 0 for r in unchanged)
    one_dept = scenarios.rescore_scenario(model, feats, pct=20.0, dept="Sales").collect()
    assert all(r["RiskDelta"] == 0 for r in one_dept if not r["in_target"])


def test_unseen_categories_score(spark, sf_small):
    roster = jobs.roster(spark, sf_small)
    view_codes = risk.category_codes(risk.cohorts.dashboard_view(roster))
    model = risk.train(risk.risk_features(roster, view_codes), SMALL)
    # A made-up employee from a department and with a rating the model never saw.
    new = builders.roster(spark, {"EmpID": 777, "Department": "Research Lab", "PerformanceScore": "Stellar"})
    f = risk.risk_features(new, view_codes).first()
    assert f["Department_enc"] == 0.0 and f["PerfOrdinal"] == 1.0
    assert 0 <= risk.score(model, risk.risk_features(new, view_codes)).first()["RiskScore"] <= 100


def test_full_model_discriminates(spark, sf_small):
    """The default model (200 trees) separates leavers from stayers."""
    roster = jobs.roster(spark, sf_small)
    feats = risk.risk_features(roster)
    scored = risk.score(risk.train(feats), feats)
    assert risk.roc_auc(scored) >= 0.75


def test_held_out_auc(spark, sf_small):
    auc = risk.cross_validated_auc(risk.risk_features(jobs.roster(spark, sf_small)), SMALL, folds=5)
    assert 0.70 <= auc <= 1.0


@pytest.mark.parametrize("slices", [1, 7, 50, None])
def test_exact_quantiles_match_brute_force(spark, slices):
    """Groups within one slice and over many, heavy ties and unique values."""
    import random
    rng = random.Random(7)
    sizes = {"one": 1, "four": 4, "six": 6, "t49": 49, "t50": 50, "t51": 51, "t120": 120, "t999": 999}
    rows = []
    for g, n in sizes.items():
        spread = rng.choice([3, 30, 10 ** 9])
        rows += [(g, float(rng.randint(0, spread))) for _ in range(n)]
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in distributions.exact_quantiles(df, "g", "v", probs, slices=slices).collect()}
    for g in sizes:
        values = np.array([v for gg, v in rows if gg == g])
        assert got[g]["n"] == len(values)
        expected = np.quantile(values, probs)
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(expected), rel=1e-12, abs=1e-9)


def test_high_risk_counts_sixty(spark):
    scored = spark.createDataFrame(
        [(1, "Active", "A", s) for s in (0.0, 0.1, 30.0, 60.0, 100.0)] + [(2, "Voluntarily Terminated", "A", 90.0)],
        "EmpID long, EmploymentStatus string, Department string, RiskScore double")
    scored = risk.with_tier(scored)
    s = risk.risk_summary(scored).first()
    assert (s["active_count"], s["high_risk_count"]) == (5, 2)
    tiers = {r["tier"]: r["employees"] for r in risk.risk_tier_distribution(scored).collect()}
    assert tiers == {"Low": 2, "Medium": 1, "High": 1}      # 0 has no tier; 60 is Medium


def test_zero_raise_and_unknown_department(spark, sf_small):
    roster = jobs.roster(spark, sf_small)
    feats = risk.risk_features(roster, keep=("EmploymentStatus", "Department"))
    model = risk.train(feats, SMALL)
    # Made-up scenarios: no raise for everyone, and a raise for a department nobody works in.
    plans = spark.createDataFrame([(1, None, 0.0, "none"), (2, "Research Lab", 10.0, "nobody")],
                                  "scenario_id long, department string, raise_pct double, scenario_name string")
    got = {r["scenario_id"]: r for r in scenarios.score_scenarios(model, feats, plans).collect()}
    zero = got[1]
    assert zero["target_headcount"] == feats.where(F.col("EmploymentStatus") == "Active").count()
    assert zero["risk_reduction"] == 0 and zero["avoided_exits"] == 0
    assert zero["raise_cost"] == 0 and zero["replacement_savings"] == 0 and zero["net_value"] == 0
    nobody = got[2]
    assert nobody["target_headcount"] == 0 and nobody["raise_cost"] == 0 and nobody["replacement_savings"] == 0
    assert nobody["avg_risk_before"] is None


def test_risk_by_manager(spark):
    scored = spark.createDataFrame(
        [(1, "Active", 7, 10.0), (2, "Active", 7, 70.0), (3, "Active", 8, 60.0),
         (4, "Voluntarily Terminated", 8, 99.0), (5, "Active", None, 50.0)],
        "EmpID long, EmploymentStatus string, ManagerID long, RiskScore double")
    got = [tuple(r) for r in risk.risk_by_manager(scored).collect()]
    assert got == [(8, 1, 60.0, 1), (7, 2, 40.0, 1)]
