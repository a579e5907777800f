"""Explanations, raise budgets and the fairness audit against plain calculations."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline import jobs
from staffline.plans import drivers, forecast, risk, scenarios


@pytest.fixture(scope="module")
def features(spark, sf_small):
    roster = jobs.roster(spark, sf_small)
    return risk.risk_features(roster, keep=("EmploymentStatus",)).checkpoint()


def test_drivers_are_the_change_from_a_typical_value(features):
    model = risk.train(features, risk.ModelSettings(trees=10))
    active = scenarios.active_only(features)
    for rows in (active, active.orderBy("EmpID").limit(active.count() - 1)):  # odd and even counts
        data, typical = rows.collect(), drivers.typical_values(rows)
        for name in risk.FEATURES:
            values = [r[name] for r in data]
            counts = Counter(values)
            assert typical[name] == (min(counts, key=lambda v: (-counts[v], v)) if name in drivers.CODES
                                     else statistics.median_low(values))
    found = drivers.risk_drivers(model, rows).collect()
    assert len(found) == 13 * len(data) and {r["driver_rank"] for r in found} == set(range(1, 14))
    assert all(r["risk_effect"] == 0 for r in found if r["value"] == r["typical_value"])
    assert any(r["risk_effect"] > 0 for r in found) and any(r["risk_effect"] < 0 for r in found)

    def chances(table):
        return {r["EmpID"]: r["p"] for r in model.transform(table).select("EmpID", risk.probability_of_leaving(table).alias("p")).collect()}

    once = {i for i, n in Counter(r["EmpID"] for r in data).items() if n == 1}
    own, changed = chances(rows), chances(rows.withColumn("Salary", F.lit(typical["Salary"])))
    effects = {r["EmpID"]: r["risk_effect"] for r in found if r["feature"] == "Salary"}
    assert all(effects[i] == pytest.approx(100 * (own[i] - changed[i]), abs=0.0501) for i in once)
    by_person = [[r for r in found if r["EmpID"] == i] for i in sorted(once)[:50]]
    for rows_of_one in by_person:
        ranked = sorted(rows_of_one, key=lambda r: (-r["risk_effect"], r["feature"]))
        assert [r["driver_rank"] for r in ranked] == list(range(1, 14))


def test_budget_goes_to_the_best_offers_first(spark):
    draw = random.Random(9)
    rows = [(draw.randint(1, 250), draw.choice(["IT", "Sales", None]), Decimal(draw.randint(0, 90) * 1000), draw.randint(-90, 20) / 10)
            for _ in range(300)]
    rescored = spark.createDataFrame(rows, "EmpID long, Department string, SalaryAmount decimal(10,2), RiskDelta double").repartition(7)
    offers = sorted((round(d, 1) / (float(s) / 10), i, s, dept or "", float(s) / 10) for i, dept, s, d in rows if s > 0 and d < 0)
    sizes = []
    for budget in (0, 3000.0, 40_000.0, 1e9):
        expected, seen, total = [], set(), 0.0
        for _, i, _, _, cost in offers:
            if i in seen:
                continue
            if total + cost > budget:
                break
            seen.add(i)
            total += cost
            expected.append((len(expected) + 1, i, pytest.approx(total)))
        plan = scenarios.raise_budget_plan(rescored, 10.0, budget).orderBy("plan_rank").collect()
        assert [(r["plan_rank"], r["EmpID"], r["total_cost"]) for r in plan] == expected
        sizes.append(len(plan))
    assert sizes[0] == 0 < sizes[1] < sizes[2] < sizes[3]
    assert scenarios.raise_budget_plan(rescored, 0.0, 1e9).count() == 0


def test_fairness_by_comparing_every_leaver_with_every_stayer(spark):
    draw = random.Random(2)
    rows = [(draw.randint(0, 20) / 2, int(draw.random() < 0.3), draw.choice(["F", "M", None]), draw.choice(["a", "b"])) for _ in range(200)]
    rows.append((5.0, 1, "X", "a"))
    scored = spark.createDataFrame(rows, "RiskScore double, LeftWithinYear int, group_Sex string, group_AgeBand string")
    found = {(r["attribute"], r["group_value"]): r for r in forecast.fairness_audit(scored).collect()}
    assert set(found) == {("Sex", v) for v in ("F", "M", None, "X")} | {("AgeBand", v) for v in "ab"}
    for (attribute, value), r in found.items():
        group = [(s, left) for s, left, *values in rows if values[attribute == "AgeBand"] == value]
        gone, stayed = ([s for s, left in group if left == flag] for flag in (1, 0))
        assert (r["scored_rows"], r["leavers"]) == (len(group), len(gone))
        assert r["score_gap"] == pytest.approx(statistics.mean(s for s, _ in group) - 100 * len(gone) / len(group))
        wins = [(a > b) + (a == b) / 2 for a in gone for b in stayed]
        assert r["roc_auc"] == (pytest.approx(statistics.mean(wins)) if wins else None)


def test_age_is_in_full_years(spark):
    born = [dt.date(1977, 12, 31), dt.date(1978, 1, 1), None]
    people = spark.createDataFrame([(b, " F\t", "x", "y") for b in born], "DOB date, Sex string, RaceDesc string, MaritalDesc string")
    groups = people.select(*forecast.personal_groups(dt.date(2017, 12, 31))).collect()
    assert [r["group_AgeBand"] for r in groups] == ["40 and over", "under 40", None] and groups[0]["group_Sex"] == "F"
