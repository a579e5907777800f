"""People with several ids are found, and nobody can be singled out in the shared copy."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from builders import roster
from staffline.operators.linked import linked_groups
from staffline.plans import identity, sharing


def people(spark, *rows):
    found = identity.duplicate_people(roster(spark, *rows).repartition(3)).collect()
    return {r["EmpID"]: (r["person_id"], r["id_count"], r["active_ids"]) for r in found}


def test_spellings_of_one_name(spark):
    names = ["Zoë Marsh", "MARSH ZOE", " zoe marsh", "Zoe Marsch", "Zoe Marschs", "Zeo Marsh", None, "--", "Zoe Mursh"]
    rows = [{"EmpID": i, "Employee_Name": n} for i, n in enumerate(names, 1)]
    rows[2]["EmploymentStatus"] = "Terminated for Cause"
    rows += [{"EmpID": 20, "Employee_Name": "Zoe Marsh", "DOB": dt.date(1980, 1, 2)},
             {"EmpID": 21, "Employee_Name": "Zoe Marsh", "DOB": None}, {"EmpID": 22, "Employee_Name": "Zoe Marsh", "DOB": None}]
    # 5 is linked through 4; swapped letters are two changes; 2 has its names in another order.
    assert people(spark, *rows, *rows[:3]) == {i: (1, 5, 4) for i in (1, 3, 4, 5, 9)}


def test_status_of_all_employees_is_not_sent_around_whole(spark, tmp_path):
    roster(spark, {"EmpID": 1}, {"EmpID": 2}).write.parquet(f"{tmp_path}/roster")
    found = identity.duplicate_people(spark.read.parquet(f"{tmp_path}/roster"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 2


def test_random_names_against_every_pair(spark):
    draw = random.Random(4)
    names = {i: "".join(draw.choice("ab") for _ in range(draw.randint(1, 9))) for i in range(1, 50)}

    def alike(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(a[:i] + a[i + 1:] == b for i in range(len(a)))

    born = {i: dt.date(1980, 1, 1 + i % 4) for i in names}
    expected = {(a, b) for a in names for b in names if born[a] == born[b] and alike(names[a], names[b])}
    group = {i: i for i in names}
    for _ in names:
        for a, b in expected:
            group[a] = group[b] = min(group[a], group[b])
    members = defaultdict(list)
    for i, g in group.items():
        members[g].append(i)
    rows = [{"EmpID": i, "Employee_Name": n, "DOB": born[i]} for i, n in names.items()]
    assert people(spark, *rows) == {i: (g, len(members[g]), len(members[g])) for i, g in group.items() if len(members[g]) > 1}


def test_long_chain_is_one_group(spark):
    order = list(range(1, 301))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7)], "a long, b long")
    groups = {r["id"]: r["group"] for r in linked_groups(links, "a", "b").collect()}
    assert groups == {**{i: 1 for i in order}, 500: 500, 501: 500}
    assert linked_groups(links.limit(0), "a", "b").count() == 0


@pytest.mark.parametrize("k", [2, 5])
def test_shared_rows_stem_from_k_employees(spark, sf_small, k):
    from staffline import jobs

    rows = sharing._described(jobs.roster(spark, sf_small))
    rounds = {tuple(r[:-1]): r["hidden"] for r in sharing.release_rounds(rows, k).collect()}
    ids = defaultdict(set)
    for r in rows.collect():
        description = tuple(r[c] for c in sharing.DESCRIPTION)
        if description in rounds:
            hidden = sharing.HIDDEN_IN_ORDER[:rounds[description]]
            ids[rounds[description], tuple(None if c in hidden else r[c] for c in sharing.DESCRIPTION)].add(r["EmpID"])
    assert len({hidden for hidden, _ in ids}) > 2 and min(map(len, ids.values())) >= k


def test_repeated_rows_of_one_employee_are_not_a_crowd(spark):
    rare = [{"EmpID": 1, "Department": "Legal"}] * 9
    common = [{"EmpID": i, "RaceDesc": None, "EngagementSurvey": float("nan")} for i in range(2, 8)]
    shared = sharing.shareable_roster(roster(spark, *rare, *common, common[0])).collect()
    assert [(r["hidden"], r["department"], r["race"], r["engagement_score"]) for r in shared] == [(0, "Production", None, None)] * 7
