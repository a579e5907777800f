"""What raises or lowers an employee's attrition risk against a typical colleague."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.boosting import BoostedTrees
from staffline.operators.distributions import exact_quantiles
from staffline.plans import risk

# Features without an order, whose typical value is the most frequent one.
CODES = ["Department_enc", "Sex_enc", "MaritalDesc_enc", "RecruitmentSource_enc", "FromDiversityJobFairID"]


def typical_values(features: DataFrame) -> dict[str, float]:
    """The most frequent value of each code (the smallest of several) and the median of the
    other features, the lower middle value of an even count."""
    counts = (features.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in risk.FEATURES])).alias("f"))
        .groupBy("f.feature", "f.value").agg(F.count("*").alias("rows")).checkpoint())
    codes = F.col("feature").isin(CODES)
    usual = counts.where(codes).groupBy("feature").agg(
        F.min(F.struct((-F.col("rows")).alias("order"), "value"))["value"].alias("value"))
    # One more of the smallest value makes the lower middle of an even count the middle.
    numbers = counts.where(~codes)
    smallest = numbers.groupBy("feature").agg(F.min("value").alias("value"), F.pmod(F.sum("rows") + 1, F.lit(2)).alias("rows"))
    medians = exact_quantiles(numbers.union(smallest), "feature", "value", [0.5], weight="rows").select("feature", "q0")
    return {name: value + 0.0 for name, value in usual.union(medians).collect()}


def risk_drivers(model: BoostedTrees, features: DataFrame) -> DataFrame:
    """Thirteen rows for each row of ``features``, one per model feature: its ``value``,
    the ``typical_value`` over all rows, and ``risk_effect``, by how many points the risk
    would fall if only this feature were typical. ``driver_rank`` 1 raises the risk most.

    All variants of a row are scored side by side, so no row is ever shuffled.
    """
    features = features.select("EmpID", *risk.FEATURES)
    typical = typical_values(features)

    scored = model.transform_changed(features, typical, "p")
    effects = F.array(*[F.struct(
        (-F.bround(100 * (F.col("p.probability") - F.col(f"p.{name}")), 1) + 0.0).alias("order"), F.lit(name).alias("feature"),
        F.col(name).alias("value"), F.lit(typical[name]).alias("typical_value")) for name in risk.FEATURES])
    return scored.select("EmpID", F.posexplode(F.array_sort(effects)).alias("place", "effect")).select(
        "EmpID", "effect.feature", "effect.value", "effect.typical_value",
        (0.0 - F.col("effect.order")).alias("risk_effect"), (F.col("place") + 1).alias("driver_rank"))
