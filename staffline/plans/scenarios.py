"""Pay-raise scenarios: apply a raise, re-score with the same model, and
summarise the change in attrition risk and its cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import labels
from staffline.operators.boosting import BoostedTrees
from staffline.plans import risk
from staffline.session import shared_dir

REPLACEMENT_COST = 15000.0
HISTOGRAM_BINS = 25
HISTOGRAM_WIDTH = 4.0


def active_only(df: DataFrame) -> DataFrame:
    """Rows whose stripped status is exactly 'Active'."""
    return df.where(F.col("EmploymentStatus") == "Active")


def in_target(dept: str | None):
    return F.lit(True) if dept is None else F.coalesce(F.col("Department") == F.lit(dept), F.lit(False))


def apply_raise(view: DataFrame, pct: float = 10.0, dept: str | None = None) -> DataFrame:
    """Active rows with ``in_target`` and ``new_salary``: Salary x (1 + pct/100)
    inside the target (one stripped department, or all), unchanged elsewhere."""
    target = in_target(dept)
    salary = F.col("Salary").cast("double")
    return active_only(view).select(
        "EmpID", "Department", "Salary", target.alias("in_target"),
        F.when(target, salary * F.lit(1 + pct / 100.0)).otherwise(salary).alias("new_salary"))


def rescore(model: BoostedTrees, features: DataFrame, new_salary) -> DataFrame:
    """Score rows as they are (BaselineRisk) and with ``new_salary`` in place
    of Salary (SimulatedRisk), on the same rows with no join in between."""
    base = risk.score(model, features, "BaselineRisk")
    sim_input = base.withColumn("_orig_salary", F.col("Salary")).withColumn("Salary", new_salary)
    sim = risk.score(model, sim_input, "SimulatedRisk")
    return (sim.withColumn("Salary", F.col("_orig_salary")).drop("_orig_salary")
            .withColumn("RiskDelta", F.col("SimulatedRisk") - F.col("BaselineRisk")))


def rescore_scenario(model: BoostedTrees, features: DataFrame, pct: float = 10.0,
                     dept: str | None = None) -> DataFrame:
    """Baseline and simulated risk of every active row under one raise.

    ``features`` must carry the stripped EmploymentStatus and Department
    next to the model features.
    """
    active = active_only(features).withColumn("in_target", in_target(dept))
    new_salary = F.when(F.col("in_target"), F.col("Salary") * F.lit(1 + pct / 100.0)) \
        .otherwise(F.col("Salary"))
    return rescore(model, active, new_salary)


def scenario_histogram(rescored: DataFrame) -> DataFrame:
    """Baseline and simulated risk in 25 fixed bins [4i, 4i + 4), 100 in the
    last bin, for every active row; empty bins included."""
    series = rescored.select(F.explode(F.array(
        F.struct(F.lit("baseline").alias("series"), F.col("BaselineRisk").alias("r")),
        F.struct(F.lit("simulated").alias("series"), F.col("SimulatedRisk").alias("r")),
    )).alias("s")).select("s.*").where(F.col("r").isNotNull())
    binned = series.select("series", F.least(F.floor(F.col("r") / HISTOGRAM_WIDTH),
                                             F.lit(HISTOGRAM_BINS - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rescored.sparkSession.range(2 * HISTOGRAM_BINS).select(
        F.when(F.col("id") < HISTOGRAM_BINS, F.lit("baseline")).otherwise(F.lit("simulated")).alias("series"),
        F.pmod(F.col("id"), F.lit(HISTOGRAM_BINS)).cast("int").alias("bin"))
    return (grid.join(counts, ["series", "bin"], "left")
            .select("series", "bin", (F.col("bin") * HISTOGRAM_WIDTH).alias("bin_lo"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("series", "bin"))


def scenario_by_department(rescored: DataFrame) -> DataFrame:
    """Mean baseline and simulated risk of actives per non-NULL department."""
    return (rescored.where(F.col("Department").isNotNull())
            .groupBy(F.col("Department").alias("department"))
            .agg(F.count(F.lit(1)).alias("active_count"),
                 F.avg("BaselineRisk").alias("baseline_avg"),
                 F.avg("SimulatedRisk").alias("simulated_avg"))
            .orderBy(F.col("baseline_avg").desc(), "department"))


def scenario_top_improved(rescored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` target rows whose risk falls most."""
    return (rescored.where(F.col("in_target"))
            .orderBy(F.col("RiskDelta").asc(), F.col("EmpID").asc())
            .limit(k)
            .select("EmpID", "Employee_Name", "Department", "Position", "Salary",
                    "BaselineRisk", "SimulatedRisk", "RiskDelta"))


def score_scenarios(model: BoostedTrees, features: DataFrame, scenarios: DataFrame,
                    replacement_cost: float = REPLACEMENT_COST) -> DataFrame:
    """Score every listed scenario in one job.

    Active rows are scored once as they are. Each scenario is expanded to
    the departments it targets (all departments seen, NULL included, for a
    scenario naming none), and the active rows meet that small expansion in
    an equi-join on department, so each row is re-scored only for the
    scenarios that target it. One aggregation then summarises every
    scenario; scenarios that target nobody keep their row with zero
    headcount, cost and savings.
    """
    active = active_only(features).select("EmpID", "Department", *risk.FEATURES)
    base = risk.score(model, active, "BaselineRisk")
    # Every department seen among actives, NULL included (a struct keeps it).
    seen = active.agg(F.collect_set(F.struct("Department")).alias("d")).scalar()
    targets = scenarios.select(
        "scenario_id", "raise_pct",
        F.explode(F.when(F.col("department").isNull(), seen)
                  .otherwise(F.array(F.struct(F.col("department").alias("Department"))))).alias("_t")
    ).select("scenario_id", "raise_pct", F.col("_t.Department").alias("_tdept"))
    pairs = base.join(targets, base["Department"].eqNullSafe(targets["_tdept"]), "inner")
    raised = F.col("Salary") * (F.lit(1.0) + F.col("raise_pct") / F.lit(100.0))
    sim = risk.score(model, pairs.withColumn("_salary", F.col("Salary")).withColumn("Salary", raised),
                     "SimulatedRisk")
    high = labels.HIGH_RISK_THRESHOLD
    agg = sim.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("target_headcount"),
        F.avg("BaselineRisk").alias("avg_risk_before"),
        F.avg("SimulatedRisk").alias("avg_risk_after"),
        F.count_if(F.col("BaselineRisk") >= high).alias("high_risk_before"),
        F.count_if(F.col("SimulatedRisk") >= high).alias("high_risk_after"),
        F.sum(F.col("_salary") * F.col("raise_pct") / F.lit(100.0)).alias("raise_cost"))
    out = scenarios.select("scenario_id", "scenario_name").join(agg, "scenario_id", "left")
    avoided = F.coalesce(F.col("high_risk_before"), F.lit(0)) - F.coalesce(F.col("high_risk_after"), F.lit(0))
    cost = F.coalesce(F.col("raise_cost"), F.lit(0.0))
    savings = avoided.cast("double") * F.lit(replacement_cost)
    return out.select(
        "scenario_id", "scenario_name",
        F.coalesce(F.col("target_headcount"), F.lit(0)).cast("bigint").alias("target_headcount"),
        "avg_risk_before", "avg_risk_after",
        (F.col("avg_risk_before") - F.col("avg_risk_after")).alias("risk_reduction"),
        F.coalesce(F.col("high_risk_before"), F.lit(0)).cast("bigint").alias("high_risk_before"),
        F.coalesce(F.col("high_risk_after"), F.lit(0)).cast("bigint").alias("high_risk_after"),
        avoided.cast("bigint").alias("avoided_exits"),
        cost.alias("raise_cost"),
        savings.alias("replacement_savings"),
        (savings - cost).alias("net_value"))


def raise_budget_plan(rescored: DataFrame, pct: float, budget: float) -> DataFrame:
    """Raises of ``pct`` percent for those whose risk falls most per dollar, until the
    next one would exceed ``budget``.

    ``rescored`` comes from ``rescore_scenario`` with the same raise and carries
    ``SalaryAmount``. Candidates are sorted over all tasks. Each task adds up its own part of
    the order, starting from what the parts before it cost.
    """
    shared_dir(rescored.sparkSession)
    salary = F.col("SalaryAmount").cast("double")
    cut = F.round(-F.col("RiskDelta"), 1)
    offers = (rescored.where((salary > 0) & (cut > 0)).withColumn("raise_cost", salary * pct / 100).where("raise_cost > 0")
              .groupBy("EmpID").agg(F.min(F.struct(
                  (-cut / F.col("raise_cost")).alias("order"), F.col("SalaryAmount").alias("Salary"), "Department",
                  "raise_cost", cut.alias("risk_reduction"))).alias("offer")).select("EmpID", "offer.*"))
    order = ["order", "EmpID"]
    placed = offers.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("part").agg(F.sum("raise_cost").alias("cost"), F.count("*").alias("raises"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("cost", "raises")])
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(parts.where(F.col("cost_before") <= budget), "part")
            .withColumn("total_cost", F.col("cost_before") + F.sum("raise_cost").over(inside))
            .withColumn("plan_rank", F.col("raises_before") + F.count("*").over(inside))
            .where(F.col("total_cost") <= budget)
            .select("plan_rank", "EmpID", "Department", "Salary", "raise_cost", "risk_reduction", "total_cost"))
