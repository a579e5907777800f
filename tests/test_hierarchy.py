"""Totals over the management hierarchy against walking up from every employee."""

from __future__ import annotations

import random

import pytest

from staffline.plans.hierarchy import org_chart_rollup

SCHEMA = "EmpID long, ManagerID long, EmploymentStatus string"


def walked(rows):
    ids = {e for e, _, _ in rows}
    manager = {}
    for e, m, _ in rows:
        if m in ids and m != e:
            manager[e] = min(m, manager.get(e, m))
    active = {e for e, _, s in rows if s and s.lower() == "active"}
    found = {}
    for e in ids:
        at, steps, seen = e, 0, {e}
        while at in manager and manager[at] not in seen:
            at, steps = manager[at], steps + 1
            seen.add(at)
            total = found.setdefault(at, [0, 0, 0, 0])
            total[0] += steps == 1
            total[1] += 1
            total[2] += e in active
            total[3] = max(total[3], steps)
    return sorted((e, *t) for e, t in found.items())


def check(spark, rows):
    assert sorted(map(tuple, org_chart_rollup(spark.createDataFrame(rows, SCHEMA)).collect())) == walked(rows)


@pytest.mark.parametrize("seed", range(3))
def test_random_lines_with_circles(spark, seed):
    rnd = random.Random(seed)
    count = [40, 300, 300][seed]
    rows = [(i, rnd.choice([None, i, 9999, *[rnd.randrange(count)] * 40]), rnd.choice(["Active", "ACTIVE", None, "Left"]))
            for i in [*range(count), *range(5)]]
    check(spark, rows)


def test_long_chain_above_a_long_circle(spark):
    circle = [(i, (i + 1) % 37, "Active") for i in range(37)]
    chain = [(i, i - 1 if i > 37 else 5, "Active") for i in range(37, 140)]
    check(spark, circle + chain + [(500, 501, "Left"), (501, None, "Active")])


def test_nobody_reports(spark):
    check(spark, [(1, None, "Active"), (2, 2, "Active"), (3, 77, None)])
    assert org_chart_rollup(spark.createDataFrame([], SCHEMA)).count() == 0
