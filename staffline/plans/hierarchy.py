"""Totals over the management hierarchy: everyone below a manager, however deep.

Managers are few, so employees without reports are added up first. Then every manager
passes its totals to the manager 1, 2, 4, 8 ... steps above. Each round doubles how far
down the totals reach, so a chain of a million managers takes twenty rounds, and no
manager is ever paired with all its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import shared_dir


def reporting_lines(roster: DataFrame) -> DataFrame:
    """(EmpID, manager, active) per employee: the smallest ManagerID that is another
    employee's id, and 1 if any of the rows is active, else 0."""
    ids = roster.select("EmpID").distinct()
    active = F.max(F.when(F.lower("EmploymentStatus") == "active", 1).otherwise(0))
    managers = (roster.where("ManagerID <> EmpID").select("EmpID", "ManagerID").distinct()
                .join(ids.withColumnRenamed("EmpID", "ManagerID"), "ManagerID").groupBy("EmpID").agg(F.min("ManagerID").alias("manager")))
    return roster.groupBy("EmpID").agg(active.alias("active")).join(managers, "EmpID", "left").select("EmpID", "manager", "active")


def _passed_up(nodes: DataFrame, distance: int) -> DataFrame:
    """``nodes`` with the totals of those who are ``distance`` steps below."""
    below = nodes.where("up is not null").groupBy(F.col("up").alias("id")).agg(
        F.sum("people").alias("_people"), F.sum("at_work").alias("_at_work"), F.max("depth").alias("_depth"))
    return nodes.join(below, "id", "left").select(
        *[c for c in nodes.columns if c not in ("people", "at_work", "depth")],
        (F.col("people") + F.coalesce("_people", F.lit(0))).alias("people"),
        (F.col("at_work") + F.coalesce("_at_work", F.lit(0))).alias("at_work"),
        F.greatest("depth", F.col("_depth") + distance).alias("depth"))


def _above(nodes: DataFrame, *more) -> DataFrame:
    """``nodes`` with ``up`` moved on to where it is twice as far."""
    targets = nodes.select(F.col("id").alias("_id"), F.col("up").alias("_up"), *more)
    return nodes.join(targets, F.col("up") == F.col("_id"), "left")


def _circles(nodes: DataFrame) -> DataFrame:
    """Totals of managers who report to each other in a circle.

    ``nodes`` are the members, ``up`` the next one, with the totals of the people below
    them outside the circle. Each is given its steps to the smallest member.
    """
    state = nodes.select("id", "up", F.struct("id", F.lit(0).alias("steps")).alias("least")).checkpoint()
    distance, before, total = 1, None, None
    while total is None or total != before:
        further = F.struct(F.col("_least.id").alias("id"), (F.col("_least.steps") + distance).alias("steps"))
        state = _above(state, F.col("least").alias("_least")).select(
            "id", F.col("_up").alias("up"), F.least("least", further).alias("least")).checkpoint()
        distance, before, total = 2 * distance, total, state.agg(F.sum(F.col("least.id").cast("decimal(38,0)"))).first()[0]
    placed = nodes.join(state.select("id", F.col("least.id").alias("circle"), F.col("least.steps").alias("steps")), "id")
    circle = Window.partitionBy("circle")
    in_order = circle.orderBy("steps")
    reach = F.max(F.col("depth") + F.col("steps"))
    length = F.count("*").over(circle)
    depth = F.greatest("depth",
                       reach.over(in_order.rowsBetween(1, Window.unboundedFollowing)) - F.col("steps"),
                       reach.over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + length - F.col("steps"))
    return placed.select("id", F.sum("people").over(circle).alias("people"), F.sum("at_work").over(circle).alias("at_work"),
                         depth.alias("depth"))


def org_chart_rollup(roster: DataFrame) -> DataFrame:
    """Per employee with reports: how many report directly and in all, how many of all
    are active, and the levels below.

    An employee is a distinct EmpID whose manager is the smallest of its valid
    ManagerIDs; leavers count. Members of a circle are reports of each other, never of
    themselves.
    """
    shared_dir(roster.sparkSession)
    lines = reporting_lines(roster).checkpoint()
    direct = lines.where("manager is not null").groupBy(F.col("manager").alias("id")).agg(F.count("*").alias("direct")).checkpoint()
    people = lines.withColumnRenamed("EmpID", "id")
    staff = (people.join(direct, "id", "left_anti").where("manager is not null").groupBy(F.col("manager").alias("id"))
             .agg(F.count("*").alias("staff"), F.sum("active").alias("staff_active")))
    managers = (direct.join(people, "id").join(staff, "id", "left")
                .select("id", "manager", "direct", "active",
                        (1 + F.coalesce("staff", F.lit(0))).alias("people"),
                        (F.col("active") + F.coalesce("staff_active", F.lit(0))).alias("at_work"),
                        F.when(F.col("staff") > 0, 1).otherwise(0).alias("depth"))).checkpoint()
    # ``up`` is 2^round steps above. Where it is in a circle, it stays in it for good.
    state, distance, tops = managers.withColumn("up", F.col("manager")), 1, None
    while True:
        found = state.where("up is not null").select("up").distinct().count()
        if not found or found == tops:
            break
        tops = found
        summed = _passed_up(state, distance)
        state = _above(summed).withColumn("up", F.col("_up")).drop("_id", "_up").checkpoint()
        distance *= 2
    if found:
        members = state.where("up is not null").select(F.col("up").alias("id")).distinct()
        outside = state.join(members, "id", "left_anti").select("id", "manager", "direct", "active", "people", "at_work", "depth")
        # Members start anew with what is below them outside the circle.
        anew = managers.join(members, "id").select(outside.columns).withColumn("up", F.lit(None).cast("long"))
        inside = _passed_up(anew.unionByName(outside.withColumn("up", F.col("manager"))), 1).join(members, "id")
        totals = _circles(inside.withColumn("up", F.col("manager")).checkpoint())
        state = outside.drop("manager").unionByName(managers.select("id", "direct", "active").join(totals, "id"))
    return state.select(F.col("id").alias("EmpID"), F.col("direct").alias("direct_reports"), (F.col("people") - 1).alias("all_reports"),
                        (F.col("at_work") - F.col("active")).alias("active_reports"), F.col("depth").cast("int").alias("levels"))
