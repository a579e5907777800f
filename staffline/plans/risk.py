"""Attrition-risk model: features, training, scoring, tiers and summaries.

Features are plain columns of the dashboard view, category codes are small
lookup tables, and the model is made of gradient-boosted trees
(``operators.boosting``), so training and scoring run on the cluster and
only model parameters and category code lists ever reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions import dates, formatting, labels
from staffline.operators import boosting
from staffline.operators import cohort as cohorts
from staffline.operators.boosting import BoostedTrees
from staffline.session import shared_dir

# Model inputs in the order the model sees them.
FEATURES = [
    "Salary", "TenureYears", "EngagementSurvey", "EmpSatisfaction", "Absences",
    "DaysLateLast30", "SpecialProjectsCount", "Department_enc", "Sex_enc", "PerfOrdinal",
    "MaritalDesc_enc", "RecruitmentSource_enc", "FromDiversityJobFairID",
]
# Category columns coded 0..n-1 in sorted label order (NULL takes part as 'nan').
ENCODED = ["Department", "Sex", "MaritalDesc", "RecruitmentSource"]
NULL_LABEL = "nan"
LABEL = "IsTerminated"
# Code lists longer than this are joined rather than inlined as a literal map.
MAX_INLINE_CODES = 10000


# Changing the way features are made or trees are fitted changes the model.
FEATURES_VERSION = 4


@dataclass(frozen=True)
class ModelSettings:
    """Gradient-boosted trees: 200 trees, rate 0.05, depth 4, 80% row samples."""

    trees: int = 200
    learning_rate: float = 0.05
    depth: int = 4
    subsample: float = 0.8
    seed: int = 42

    def fit(self, features: DataFrame, **folds) -> list[BoostedTrees]:
        return boosting.fit(features, FEATURES, LABEL, self.trees, self.learning_rate, self.depth,
                            self.subsample, self.seed, **folds)


def _label_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_LABEL))


def category_codes(view: DataFrame) -> DataFrame:
    """(column, value, code) for every encoded column: the 0-based position
    of each distinct value in code-point order.

    Values are made distinct before ranking, so the window only ever sees
    one row per distinct label, never one per employee.
    """
    labels_df = view.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _label_text(c).alias("value")) for c in ENCODED
    ])).alias("l")).select("l.*").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return labels_df.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def _code_lookup(codes: DataFrame, column: str):
    """Literal map of one column's codes when the list is small, else None."""
    rows = codes.where(F.col("column") == column).select("value", "code").limit(MAX_INLINE_CODES + 1).collect()
    if len(rows) > MAX_INLINE_CODES:
        return None
    if not rows:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for r in rows for x in (F.lit(r["value"]), F.lit(int(r["code"])))])


def encode_categories(view: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``<column>_enc`` for each encoded column; unseen labels get 0.

    Short code lists are inlined as literal maps (no join, no shuffle);
    a long list falls back to a join that adaptive execution sizes at run time.
    """
    out = view
    for column in ENCODED:
        lookup = _code_lookup(codes, column)
        if lookup is not None:
            out = out.withColumn(f"{column}_enc",
                                 F.coalesce(F.try_element_at(lookup, _label_text(column)), F.lit(0)))
        else:
            table = (codes.where(F.col("column") == column)
                     .select(F.col("value").alias(f"_{column}_v"), F.col("code").alias(f"_{column}_c")))
            out = (out.join(table, _label_text(column) == F.col(f"_{column}_v"), "left")
                   .withColumn(f"{column}_enc", F.coalesce(F.col(f"_{column}_c"), F.lit(0)))
                   .drop(f"_{column}_v", f"_{column}_c"))
    return out


def _zero_fill(c: Column) -> Column:
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def risk_features(roster: DataFrame, codes: DataFrame | None = None,
                  as_of=dates.DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """EmpID, the 13 model features (NULL and NaN as 0) and the leaver label.

    ``codes`` defaults to the codes of ``roster`` itself; pass saved codes
    to score new rows exactly as the model was trained. ``keep`` carries
    extra dashboard-view columns through for reporting.
    """
    view = cohorts.dashboard_view(roster, as_of)
    if codes is None:
        codes = category_codes(view)
    enc = encode_categories(view, codes)
    tenure = dates.tenure_years("DateofHire", "DateofTermination", as_of)
    feats = {
        "Salary": F.col("Salary"),
        "TenureYears": tenure,
        "EngagementSurvey": F.col("EngagementSurvey"),
        "EmpSatisfaction": F.col("EmpSatisfaction"),
        "Absences": F.col("Absences"),
        "DaysLateLast30": F.col("DaysLateLast30"),
        "SpecialProjectsCount": F.col("SpecialProjectsCount"),
        "Department_enc": F.col("Department_enc"),
        "Sex_enc": F.col("Sex_enc"),
        "PerfOrdinal": labels.rating_ordinal("PerformanceScore"),
        "MaritalDesc_enc": F.col("MaritalDesc_enc"),
        "RecruitmentSource_enc": F.col("RecruitmentSource_enc"),
        "FromDiversityJobFairID": F.col("FromDiversityJobFairID"),
    }
    label = F.when(F.col("EmploymentStatus") == "Active", F.lit(0)).otherwise(F.lit(1))
    return enc.select(F.col("EmpID").cast("bigint").alias("EmpID"),
                      *[_zero_fill(feats[name]).alias(name) for name in FEATURES],
                      label.alias(LABEL), *keep)


def train(features: DataFrame, settings: ModelSettings = ModelSettings()) -> BoostedTrees:
    """Fit the boosted trees on every feature row."""
    shared_dir(features.sparkSession)
    return settings.fit(features.select("EmpID", *FEATURES, LABEL))[0]


def probability_of_leaving(scored: DataFrame) -> Column:
    return F.col("probability")


def risk_score(p: Column) -> Column:
    """100 x probability, rounded to one place (half to even), within [0, 100]."""
    return F.least(F.greatest(F.bround(p * F.lit(100.0), 1), F.lit(0.0)), F.lit(100.0))


def score(model: BoostedTrees, features: DataFrame, out: str = "RiskScore") -> DataFrame:
    """Append ``out`` (0-100 risk) to ``features``; the model's own output
    column is dropped so the same rows can be scored again."""
    scored = model.transform(features)
    return (scored.withColumn(out, risk_score(probability_of_leaving(scored)))
            .drop("probability"))


def with_tier(scored: DataFrame, score_col: str = "RiskScore", out: str = "RiskLabel") -> DataFrame:
    return scored.withColumn(out, labels.risk_tier(score_col))


def roc_auc(scored: DataFrame, score_col: str = "RiskScore", label: str = LABEL) -> float:
    """Area under the ROC curve of a score against the label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                            F.col(label).cast("double").alias(label)))


def stratified_folds(features: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Assign each row a fold from a seeded hash of its content.

    The hash is independent of the label, so within each class every fold
    receives about a fifth of the rows; no window or shuffle is needed and
    identical rows always share a fold, so repeated rows never straddle the
    train/test split.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ["EmpID", *FEATURES, LABEL]])
    return features.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


def cross_validated_auc(features: DataFrame, settings: ModelSettings = ModelSettings(),
                        folds: int = 5) -> float:
    """Mean held-out ROC-AUC over the folds.

    The fold assignment is checkpointed to the shared folder once. The models of all
    folds are fitted side by side in the same passes over the rows, then tested
    concurrently from driver threads.
    """
    assigned = stratified_folds(features, folds, settings.seed).select("EmpID", *FEATURES, LABEL, "fold").checkpoint()
    models = settings.fit(assigned, fold="fold", folds=folds)

    def one(k: int) -> float:
        held = models[k].transform(assigned.where(F.col("fold") == k))
        return roc_auc(held, "probability")

    with ThreadPoolExecutor(max_workers=folds) as pool:
        aucs = list(pool.map(one, range(folds)))
    return sum(aucs) / len(aucs)


def feature_importance(model: BoostedTrees, spark: SparkSession) -> DataFrame:
    """Each feature's share of the trees' total impurity reduction."""
    return (spark.createDataFrame(list(zip(FEATURES, model.importances)), "feature string, importance double")
            .orderBy(F.col("importance").desc(), F.col("feature")))


# ---------------------------------------------------------------- summaries of scored rows
# ``scored`` rows carry the stripped EmploymentStatus and Department next to
# RiskScore and RiskLabel.

def _active_scored(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("EmploymentStatus") == "Active")


def risk_summary(scored: DataFrame, high: float = labels.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Actives: count, mean risk, and count and share at or above ``high``."""
    agg = _active_scored(scored).agg(
        F.count(F.lit(1)).alias("active_count"),
        F.avg("RiskScore").alias("avg_risk"),
        F.count_if(F.col("RiskScore") >= F.lit(high)).alias("high_risk_count"))
    return agg.select("active_count", "avg_risk", "high_risk_count",
                      F.try_divide(F.col("high_risk_count") * F.lit(100.0), F.col("active_count"))
                      .alias("high_risk_pct"))


def risk_by_department(scored: DataFrame) -> DataFrame:
    """Mean risk of actives per non-NULL department, highest first."""
    return (_active_scored(scored).where(F.col("Department").isNotNull())
            .groupBy(F.col("Department").alias("department"))
            .agg(F.count(F.lit(1)).alias("active_count"), F.avg("RiskScore").alias("avg_risk"))
            .orderBy(F.col("avg_risk").desc(), "department"))


def risk_by_manager(scored: DataFrame, high: float = labels.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Per manager id: active reports, their mean risk and how many are at
    or above ``high``; highest mean risk first. One partial aggregation, so
    a manager with a large share of all rows is one row per task."""
    return (_active_scored(scored).where(F.col("ManagerID").isNotNull())
            .groupBy(F.col("ManagerID").cast("bigint").alias("ManagerID"))
            .agg(F.count(F.lit(1)).alias("active_reports"),
                 F.avg("RiskScore").alias("avg_risk"),
                 F.count_if(F.col("RiskScore") >= F.lit(high)).alias("high_risk_reports"))
            .orderBy(F.col("avg_risk").desc(), "ManagerID"))


def risk_tier_distribution(scored: DataFrame) -> DataFrame:
    """Actives per tier (Low, Medium, High), empty tiers with 0, and shares
    of the three counts; a score of 0 falls in no tier."""
    tiers = [t for t, _, _ in labels.RISK_TIERS]
    agg = _active_scored(scored).agg(*[F.count_if(F.col("RiskLabel") == t).alias(t) for t in tiers])
    total = sum((F.col(t) for t in tiers[1:]), F.col(tiers[0]))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("tier"), F.col(t).cast("bigint").alias("employees"),
                 F.try_divide(F.col(t) * F.lit(100.0), total).alias("share_pct"))
        for t in tiers])).alias("t")).select("t.*")


def top_risk_employees(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-risk actives (ties by EmpID) with their profile."""
    return (_active_scored(scored)
            .orderBy(F.col("RiskScore").desc(), F.col("EmpID").asc())
            .limit(k)
            .select("EmpID", "Employee_Name", "Department", "Position", F.col("SalaryAmount").alias("Salary"),
                    "PerformanceScore", F.col("AbsenceDays").alias("Absences"),
                    F.round("TenureRaw", 1).alias("TenureYears"), "RiskScore", "RiskLabel"))


def formatted_top_risk(top: DataFrame) -> DataFrame:
    """Display copy of a top-risk list: rank, money, tenure and percent as text.

    The window numbering runs over the already-limited list only.
    """
    w = Window.orderBy(F.col("RiskScore").desc(), F.col("EmpID").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "Employee_Name", "Department", "Position", "PerformanceScore",
        formatting.dollars("Salary").alias("salary_text"),
        F.col("Absences").cast("int").alias("absences"),
        formatting.one_decimal("TenureYears").alias("tenure_text"),
        formatting.percent_text("RiskScore").alias("risk_text"),
        "RiskLabel")
