"""Runnable jobs: each takes a session and the folder holding the input tables
(``employee_roster.parquet``, ``employee_extract.parquet``,
``load_manifest.parquet``, ``pay_scenarios.parquet``) and returns a DataFrame.

These are thin: they read the inputs, call the library function that does
the work, and publish results where the job's purpose is to write a table.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import cohort as cohorts

from staffline.functions import dates as date_fns
from staffline.operators.boosting import BoostedTrees
from staffline.plans import (drivers, forecast, hierarchy, history, identity, ingest, marts, metrics, quality, refresh,
                             reports, risk, scenarios as scen, sharing, staging, stats)
from staffline.schema import ROSTER_COLUMNS
from staffline.session import apply_job_settings, shared_dir
from staffline.sources import csv_io, tables
from staffline.streaming import extract_stream

ROSTER = "employee_roster"
EXTRACT = "employee_extract"
MANIFEST = "load_manifest"
SCENARIOS = "pay_scenarios"


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_roster(spark, tables.table_path(folder, ROSTER))


def extract(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_settings(spark)
    return tables.read_extract(spark, tables.table_path(folder, EXTRACT))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_manifest(spark, tables.table_path(folder, MANIFEST))


def scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_scenarios(spark, tables.table_path(folder, SCENARIOS))


# ---------------------------------------------------------------- staging, marts

def staged_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Staging layer over the roster, as of 2019-07-01."""
    return staging.stage_employees(roster(spark, folder))


def attrition_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Department attrition mart, written as a table and read back."""
    mart = marts.attrition_mart(staged_employees(spark, folder))
    stored = tables.Workspace(spark).publish(mart, "rpt_attrition")
    return stored.orderBy(stored["attrition_rate_pct"].desc_nulls_last(),
                          stored["department"].asc_nulls_last())


def compensation_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Compensation mart, written as a table and read back."""
    mart = marts.compensation_mart(staged_employees(spark, folder))
    return tables.Workspace(spark).publish(mart, "rpt_compensation")


# ---------------------------------------------------------------- quality checks

def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded against the expected count (distinct EmpIDs by default)."""
    return quality.check_row_count(roster(spark, folder))


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicate_keys(roster(spark, folder))


def critical_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_nulls(roster(spark, folder))


def date_order_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_order(roster(spark, folder))


def future_hire_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_future_hires(roster(spark, folder))


def salary_outlier_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.salary_outliers(roster(spark, folder))


def orphan_manager_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_managers(roster(spark, folder))


def status_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_status_consistency(roster(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconciliation_summary(roster(spark, folder))


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(roster(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Eight verdicts over the roster; the verdicts are written with the run time."""
    gate = quality.quality_gate(roster(spark, folder))
    stored = tables.Workspace(spark).publish(
        gate.withColumn("run_at", F.current_timestamp()), "quality_verdicts")
    return stored.select("check_name", "failing_rows", "verdict")


# ---------------------------------------------------------------- reports

def avg_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_department(roster(spark, folder))


def diversity_hire_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.diversity_hire_count(roster(spark, folder))


def hired_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hired_in_year(roster(spark, folder))


def headcount_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headcount_breakdowns(roster(spark, folder))


def low_performers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_performers(roster(spark, folder))


def top_absent_low_performers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_absent_low_performers(roster(spark, folder))


def top_earners_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_earners(roster(spark, folder))


def termination_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.termination_breakdown(roster(spark, folder))


def gross_pay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gross_pay_summary(roster(spark, folder))


def absence_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.absence_cost_summary(roster(spark, folder))


def offboarding_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offboarding_list(roster(spark, folder))


def performance_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return reports.performance_watchlist(roster(spark, folder))


def pay_equity_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pay_equity_by_department(roster(spark, folder))


def pay_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pay_by_gender(roster(spark, folder))


def gender_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gender_pay_gap(roster(spark, folder))


def workforce_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.workforce_snapshot(roster(spark, folder))


def department_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_share(roster(spark, folder))


def tenure_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each hire-year cohort still employed at 1, 2 and 5 years."""
    return reports.tenure_cohort_retention(roster(spark, folder))


def attrition_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Attrition and preventable exits per manager, most preventable exits first."""
    return reports.attrition_by_manager(staged_employees(spark, folder))


def absence_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    return reports.absence_by_manager(roster(spark, folder))


def controlled_pay_equity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.controlled_pay_equity(roster(spark, folder))


def monthly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_headcount(roster(spark, folder))


def org_chart_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and indirect reports of every manager."""
    return hierarchy.org_chart_rollup(roster(spark, folder))


# ---------------------------------------------------------------- dashboard

def dashboard(spark: SparkSession, folder: str, cohort: cohorts.Cohort | None = None) -> DataFrame:
    """Dashboard view of the roster, narrowed to ``cohort`` (all rows by default)."""
    return cohorts.select_cohort(cohorts.dashboard_view(roster(spark, folder)), cohort)


def cohort_domains(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cohort_domains(dashboard(spark, folder))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.headline_kpis(dashboard(spark, folder))


def attrition_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.attrition_by_department(dashboard(spark, folder))


def exit_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.exit_reasons(dashboard(spark, folder))


def hires_and_exits_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hires_and_exits_by_year(dashboard(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.status_breakdown(dashboard(spark, folder))


def active_pay_by_department_gender(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.active_pay_by_department_gender(dashboard(spark, folder))


def active_absence_cost(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.active_absence_cost(dashboard(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_distribution(dashboard(spark, folder))


def engagement_satisfaction_points(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.engagement_satisfaction_points(dashboard(spark, folder))


def salary_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.salary_by_rating(dashboard(spark, folder))


def absences_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.absences_by_rating(dashboard(spark, folder))


def hires_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hires_by_source(dashboard(spark, folder))


def exceeds_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.exceeds_rate_by_source(dashboard(spark, folder))


def diversity_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.diversity_by_rating(dashboard(spark, folder))


def tenure_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.tenure_by_source(dashboard(spark, folder))


# ---------------------------------------------------------------- ingestion

def typed_and_quarantined(spark: SparkSession, folder: str, impute: bool = True):
    """Parse the extract once and return (typed lines, quarantined lines).

    The parsed lines are written as a table, so both outputs are cut from one
    stored copy: the raw text is parsed once, a lost executor reads the table again,
    and compressed columns take a small part of the space that a checkpoint's rows do.
    """
    parsed = ingest.parse_lines(ingest.distinct_lines(extract(spark, folder)))
    parsed = spark.read.schema(parsed.schema).parquet(tables.Workspace(spark).write(parsed, "extract_parsed"))
    clean = parsed.where(F.size("bad_columns") == 0).drop("bad_columns")
    quarantine = parsed.where(F.size("bad_columns") > 0).select(
        "source_file", "line_number", "bad_columns")
    if impute:
        clean = ingest.impute_manager_ids(clean)
    return clean, quarantine


def extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed canonical extract lines, written with their quarantine table."""
    typed, quarantine = typed_and_quarantined(spark, folder)
    ws = tables.Workspace(spark)
    ws.publish(quarantine, "extract_quarantine")
    return ws.publish(typed, "employee_extract_typed")


def extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines that cannot be typed, with the failing columns."""
    return ingest.type_extract(extract(spark, folder), impute=False)[1]


def roster_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The roster with every re-sent or new employee replaced by their latest
    extracted record, written as the new version of the roster table."""
    typed, _ = typed_and_quarantined(spark, folder)
    merged = ingest.upsert_roster(roster(spark, folder), typed)
    return tables.Workspace(spark).publish(merged, "employee_roster")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.load_reconciliation(manifest(spark, folder), extract(spark, folder))


def resend_request(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of extract lines that were lost or can't be typed, with their sender."""
    raw = extract(spark, folder)
    return ingest.resend_request(manifest(spark, folder), raw, ingest.type_extract(raw, impute=False)[1])


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.column_profile(extract(spark, folder))


def missing_manager_inspection(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.missing_manager_lines(extract(spark, folder))


def duplicate_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_lines(extract(spark, folder))


def canonical_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows written as a header CSV folder and read back as text."""
    typed, _ = typed_and_quarantined(spark, folder)
    target = tables.Workspace(spark).path("exports", "employees_csv", tables.Workspace(spark).new_version())
    csv_io.write_csv(typed.select(*ROSTER_COLUMNS), target)
    return csv_io.read_csv_text(spark, target, ROSTER_COLUMNS)


def employee_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Employees from the header CSV files in ``path``, written as a typed table. Records
    that don't fit are written to ``employees_set_aside`` with their text."""
    records = csv_io.read_csv_records(spark, path, ROSTER_COLUMNS)
    typed, set_aside = ingest.type_csv_records(records)
    ws = tables.Workspace(spark)
    ws.publish(set_aside, "employees_set_aside")
    return ws.publish(typed, "employees_loaded")


def employee_job_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's dated history of department, position, salary and status, written as a table."""
    typed, _ = typed_and_quarantined(spark, folder, impute=False)
    return tables.Workspace(spark).publish(history.employee_job_history(typed), "employee_job_history")


# ---------------------------------------------------------------- people and privacy

def duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids of people who hold several."""
    shared_dir(spark)
    return identity.duplicate_people(roster(spark, folder))


def shareable_roster(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The roster without anyone who could be singled out, written as a table. How many
    rows were withheld is written to ``shareable_roster_withheld``."""
    data, ws = roster(spark, folder), tables.Workspace(spark)
    shared = ws.publish(sharing.shareable_roster(data, k), "shareable_roster")
    ws.publish(spark.createDataFrame([(k, data.count() - shared.count())], "k int, withheld_rows long"), "shareable_roster_withheld")
    return shared


# ---------------------------------------------------------------- statistics

def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe_columns(roster(spark, folder))


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.salary_histogram(roster(spark, folder))


def tenure_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.tenure_histogram(roster(spark, folder))


def salary_density(spark: SparkSession, folder: str) -> DataFrame:
    return stats.salary_density(roster(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.salary_box_stats(roster(spark, folder))


def department_status_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return stats.department_status_crosstab(roster(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(roster(spark, folder))


def satisfaction_trend_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return stats.satisfaction_trend_bootstrap(roster(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_salary_quantiles(roster(spark, folder))


# ---------------------------------------------------------------- attrition risk

def _report_columns() -> tuple:
    """Dashboard-view columns carried next to the model features for reporting."""
    return ("EmploymentStatus", "Department", "Employee_Name", "Position", "PerformanceScore", "ManagerID",
            F.col("Salary").alias("SalaryAmount"), F.col("Absences").alias("AbsenceDays"),
            date_fns.tenure_years("DateofHire", "DateofTermination").alias("TenureRaw"))


_FITTED: dict[str, BoostedTrees] = {}


def _saved_model(spark: SparkSession, folder: str, name: str, settings: risk.ModelSettings, learning_rows):
    """The model fitted on ``learning_rows(roster, codes)``, its category codes and its folder.

    Model and codes are saved under the workspace, keyed by the roster's files and the
    settings, so only the first job on new data fits and the others read no roster to find
    them. The codes are written last: where they are complete, so is the model. A saved
    model that can't be read is an error, not a reason to fit anew.
    """
    version, _ = tables.data_version(spark, tables.table_path(folder, ROSTER))
    key = "-".join(map(str, [version, *dataclasses.astuple(settings), date_fns.DEFAULT_AS_OF, risk.FEATURES_VERSION]))
    place = tables.Workspace(spark).path("models", name, key)
    if not tables.exists(spark, f"{place}/codes/_SUCCESS"):
        shared_dir(spark)
        data = roster(spark, folder)
        codes = risk.category_codes(cohorts.dashboard_view(data)).checkpoint()
        rows = tables.Workspace(spark).write(learning_rows(data, codes), f"{name}_learning_rows")
        model = risk.train(spark.read.parquet(rows), settings)
        model.save(spark, f"{place}/model")
        codes.write.mode("overwrite").parquet(f"{place}/codes")
    if place not in _FITTED:
        _FITTED[place] = BoostedTrees.load(spark, f"{place}/model")
    return _FITTED[place], spark.read.parquet(f"{place}/codes"), place


def risk_model(spark: SparkSession, folder: str, settings: risk.ModelSettings = risk.ModelSettings()):
    """The attrition model of this roster, its category codes and its folder."""
    return _saved_model(spark, folder, "attrition_risk", settings, risk.risk_features)


def _leave_forecast(spark: SparkSession, folder: str, cutoff, keep: tuple = ()):
    """The forecast for everyone employed on ``cutoff``, and the folder of its model."""
    model, codes, place = _saved_model(spark, folder, f"leave_forecast_{cutoff}", risk.ModelSettings(),
                                       lambda data, codes: forecast.learning_rows(data, codes, cutoff))
    return forecast.forecast(model, roster(spark, folder), codes, cutoff, keep), place


def attrition_forecast_backtest(spark: SparkSession, folder: str, cutoff=forecast.CUTOFF) -> DataFrame:
    """Everyone employed on ``cutoff`` with the forecast of leaving within a year, and
    whether they did. The tested year's ROC-AUC is written to ``leave_forecast_auc``."""
    found, place = _leave_forecast(spark, folder, cutoff)
    ws = tables.Workspace(spark)
    scored = ws.publish(found, "leave_forecast")
    auc = risk.roc_auc(scored, label="LeftWithinYear")
    ws.publish(spark.createDataFrame([(str(cutoff), float(auc), place)], "cutoff string, roc_auc double, model string"), "leave_forecast_auc")
    return scored


def forecast_fairness_audit(spark: SparkSession, folder: str, cutoff=forecast.CUTOFF) -> DataFrame:
    """Whether the leave forecast is as good, and as high, for every sex, race, marital status and age."""
    return forecast.fairness_audit(_leave_forecast(spark, folder, cutoff, forecast.personal_groups(cutoff))[0])


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features and label for every roster row, codes from the roster."""
    return risk.risk_features(roster(spark, folder)).select("EmpID", *risk.FEATURES, risk.LABEL)


def scored_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row scored by the fitted model, with report columns."""
    model, codes, _ = risk_model(spark, folder)
    feats = risk.risk_features(roster(spark, folder), codes, keep=_report_columns())
    return risk.with_tier(risk.score(model, feats))


def attrition_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score and tier per roster row, written as a table."""
    scored = scored_roster(spark, folder).select("EmpID", "RiskScore", "RiskLabel")
    return tables.Workspace(spark).publish(scored, "attrition_risk_scores")


def cross_validated_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Mean held-out ROC-AUC over five folds, as one row."""
    shared_dir(spark)
    auc = risk.cross_validated_auc(risk.risk_features(roster(spark, folder)), folds=5)
    return spark.createDataFrame([(5, float(auc))], "folds int, mean_auc double")


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_summary(scored_roster(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    model, _, _ = risk_model(spark, folder)
    return risk.feature_importance(model, spark)


def risk_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_by_department(scored_roster(spark, folder))


def risk_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attrition risk of each manager's active reports."""
    return risk.risk_by_manager(scored_roster(spark, folder))


def risk_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_tier_distribution(scored_roster(spark, folder))


def top_risk_employees(spark: SparkSession, folder: str) -> DataFrame:
    return risk.top_risk_employees(scored_roster(spark, folder))


def formatted_top_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return risk.formatted_top_risk(risk.top_risk_employees(scored_roster(spark, folder)))


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Latest extracted record per EmpID scored by the saved model and codes."""
    _, _, model_dir = risk_model(spark, folder)
    model = BoostedTrees.load(spark, f"{model_dir}/model")
    codes = spark.read.parquet(f"{model_dir}/codes")
    typed, _ = typed_and_quarantined(spark, folder)
    latest = ingest.latest_records(typed)
    scored = risk.with_tier(risk.score(model, risk.risk_features(latest, codes)))
    return tables.Workspace(spark).publish(scored.select("EmpID", "RiskScore", "RiskLabel"),
                                           "extract_risk_scores")


# ---------------------------------------------------------------- pay scenarios

def apply_raise(spark: SparkSession, folder: str) -> DataFrame:
    return scen.apply_raise(cohorts.dashboard_view(roster(spark, folder)))


def _rescored(spark: SparkSession, folder: str, pct: float = 10.0, dept: str | None = None) -> DataFrame:
    model, codes, _ = risk_model(spark, folder)
    feats = risk.risk_features(roster(spark, folder), codes, keep=_report_columns())
    return scen.rescore_scenario(model, feats, pct, dept)


def rescore_scenario(spark: SparkSession, folder: str) -> DataFrame:
    return _rescored(spark, folder).select("EmpID", "Department", "in_target", "BaselineRisk",
                                           "SimulatedRisk", "RiskDelta")


def raise_budget_plan(spark: SparkSession, folder: str, pct: float = 10.0, budget: float | None = None) -> DataFrame:
    """The raises that lower attrition risk most per dollar within ``budget``, 1% of the
    active payroll by default; written as a table."""
    model, codes, _ = risk_model(spark, folder)
    feats = scen.active_only(risk.risk_features(roster(spark, folder), codes, keep=_report_columns()))
    if budget is None:
        budget = float(feats.agg(F.sum("SalaryAmount")).first()[0] or 0) / 100
    plan = scen.raise_budget_plan(scen.rescore_scenario(model, feats, pct), pct, budget)
    return tables.Workspace(spark).publish(plan, "raise_budget_plan")


def risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much each model feature raises or lowers every active employee's risk."""
    model, codes, _ = risk_model(spark, folder)
    feats = risk.risk_features(roster(spark, folder), codes, keep=("EmploymentStatus",))
    return drivers.risk_drivers(model, scen.active_only(feats))


def pay_scenario_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed scenario scored in one job; one result row each, written."""
    model, codes, _ = risk_model(spark, folder)
    feats = risk.risk_features(roster(spark, folder), codes, keep=("EmploymentStatus", "Department"))
    result = scen.score_scenarios(model, feats, scenarios(spark, folder))
    return tables.Workspace(spark).publish(result, "pay_scenario_results")


def scenario_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return scen.scenario_histogram(_rescored(spark, folder))


def scenario_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return scen.scenario_by_department(_rescored(spark, folder))


def scenario_top_improved(spark: SparkSession, folder: str) -> DataFrame:
    rescored = _rescored(spark, folder).withColumn("Salary", F.col("SalaryAmount"))
    return scen.scenario_top_improved(rescored)


# ---------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, name: str, folder: str) -> extract_stream.StreamPaths:
    """Where a stream over ``folder`` keeps its progress and output.

    The place is the same on every call while the folder's first file is, so a
    later call resumes; a folder that was filled anew starts afresh.
    """
    ws = tables.Workspace(spark)
    landed = extract(spark, folder).select("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size")
    first = landed.agg(F.min(F.struct("*")).alias("f")).select(F.sha1(F.to_json(F.struct(F.lit(folder), "f")))).first()[0]
    run = first[:16]
    return extract_stream.StreamPaths(checkpoint=ws.path("streams", name, run, "checkpoint"),
                                      output=ws.path("streams", name, run, "output"))


def extract_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every landed extract file through typing until none is left,
    and return the canonical rows appended."""
    paths = _stream_paths(spark, "extract_ingest", folder)
    stream = extract_stream.read_landed_extract(spark, folder)
    extract_stream.start_extract_ingest(stream, paths).awaitTermination()
    return extract_stream.read_typed(spark, paths)


def streaming_roster_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every landed extract file into the roster and return the merged roster."""
    paths = _stream_paths(spark, "roster_upsert", folder)
    stream = extract_stream.read_landed_extract(spark, folder)
    extract_stream.start_roster_upsert(stream, paths).awaitTermination()
    merged = extract_stream.merged_roster(spark, roster(spark, folder), paths)
    return tables.Workspace(spark).publish(merged, "employee_roster_streamed")


# ---------------------------------------------------------------- refresh runs

def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging and both marts; one row count per published relation."""
    return refresh.refresh_marts(tables.Workspace(spark), roster(spark, folder))


def refresh_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """The attrition mart per department before and after merging the landed extract."""
    return refresh.compare_marts(tables.Workspace(spark), roster(spark, folder), roster_upsert(spark, folder))


def workforce_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run over the landed extract, the roster and the manifest."""
    shared_dir(spark)
    return refresh.workforce_refresh(tables.Workspace(spark), extract(spark, folder),
                                     roster(spark, folder), manifest(spark, folder))


def cohort_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard table for each saved cohort, written; returns the index."""
    shared_dir(spark)
    return refresh.refresh_dashboard(tables.Workspace(spark), roster(spark, folder))


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """All exploratory statistics in one run, written; returns the index."""
    return refresh.eda_report(tables.Workspace(spark), roster(spark, folder))
