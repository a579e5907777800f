"""Refreshing the reporting layer and the nightly end-to-end run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.operators import cohort as cohorts
from staffline.plans import ingest, marts, metrics, quality, staging, stats
from staffline.sources.tables import Workspace

# Published names of the reporting layer, in publishing order.
STAGING_VIEW = "v_stg_employees"
ATTRITION_VIEW = "v_rpt_attrition"
COMPENSATION_VIEW = "v_rpt_compensation"
REPORTING_VIEWS = [STAGING_VIEW, ATTRITION_VIEW, COMPENSATION_VIEW]


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(view_name, row_count) of published tables, counted by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_marts(ws: Workspace, roster: DataFrame, as_of=dates.DEFAULT_AS_OF, ready: bool | None = None) -> DataFrame:
    """Rebuild staging, then the two marts from the stored staging rows, and publish all
    three if no data check fails; return each relation's row count and whether it was published.

    ``ready`` says whether the checks have passed, if they have been run already. Every
    relation is written as a new version first, so readers switch from a complete one to
    the next. If a check fails, all names keep showing what they did.
    """
    if ready is None:
        ready = quality.quality_gate(roster, as_of=as_of).where("verdict = 'FAIL'").isEmpty()
    read = ws.spark.read.parquet
    paths = {STAGING_VIEW: ws.write(staging.stage_employees(roster, as_of), STAGING_VIEW)}
    paths[ATTRITION_VIEW] = ws.write(marts.attrition_mart(read(paths[STAGING_VIEW])), ATTRITION_VIEW)
    paths[COMPENSATION_VIEW] = ws.write(marts.compensation_mart(read(paths[STAGING_VIEW])), COMPENSATION_VIEW)
    if ready:
        for name, path in paths.items():
            ws.expose(path, name)
    return _row_counts(ws.spark, {name: read(path) for name, path in paths.items()}).withColumn("published", F.lit(ready))


def compare_marts(ws: Workspace, before: DataFrame, after: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """The attrition mart per department of two rosters, and the change between them.

    Both marts are published under names of their own. A second session, which knows
    nothing but these names, makes the comparison.
    """
    reader = ws.spark.newSession()
    marts_read = []
    for side, roster in (("before", before), ("after", after)):
        name = f"attrition_{side}_merge"
        ws.publish(marts.attrition_mart(staging.stage_employees(roster, as_of)), name)
        marts_read.append(reader.table(name).select(
            F.col("department").alias(f"department_{side}"), F.col("total_headcount").alias(f"headcount_{side}"),
            F.col("total_terminations").alias(f"terminations_{side}"), F.col("attrition_rate_pct").alias(f"attrition_pct_{side}")))
    old, new = marts_read
    joined = old.join(new, old["department_before"].eqNullSafe(new["department_after"]), "full_outer")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("headcount_before", "headcount_after", "terminations_before", "terminations_after")]
    change = F.round(F.col("attrition_pct_after") - F.col("attrition_pct_before"), 1)
    report = joined.select(F.coalesce("department_before", "department_after").alias("department"), *counts,
                           "attrition_pct_before", "attrition_pct_after", change.alias("attrition_change_points"))
    path = Workspace(reader, ws.root).write(report, "refresh_change_report")
    return ws.spark.read.parquet(path)


def workforce_refresh(ws: Workspace, raw_extract: DataFrame, roster: DataFrame,
                      manifest: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """Nightly run: reconcile, type, merge, gate, and publish only if every check
    passes and every file has all the lines that its sender announced.

    Every intermediate result is written as its own table version before
    the next stage reads it, so a run that fails midway can simply be run
    again: nothing is published until the gate has passed, and a rerun on
    the same inputs produces the same tables. Returns one row per stage.
    """
    spark = ws.spark
    recon = ws.publish(ingest.load_reconciliation(manifest, raw_extract), "load_reconciliation")
    parsed = ws.publish(ingest.parse_lines(ingest.distinct_lines(raw_extract)), "extract_parsed")
    typed = ws.publish(ingest.impute_manager_ids(
        parsed.where(F.size("bad_columns") == 0).drop("bad_columns")), "employee_extract_typed")
    quarantine = ws.publish(parsed.where(F.size("bad_columns") > 0)
                            .select("source_file", "line_number", "bad_columns"), "extract_quarantine")
    merged = ws.publish(ingest.upsert_roster(roster, typed), "employee_roster")
    gate = ws.publish(quality.quality_gate(merged, as_of=as_of)
                      .withColumn("run_at", F.current_timestamp()), "quality_verdicts")
    counts = (recon.agg(F.count_if(F.col("status") == "FAIL").alias("files_failing_reconciliation"))
              .first()["files_failing_reconciliation"],
              typed.count(), quarantine.count(), merged.count(),
              gate.where(F.col("verdict") == "FAIL").count())
    files_failing, typed_n, quarantined_n, roster_n, failed = counts
    published = failed == 0 and files_failing == 0
    mart_counts = {name: 0 for name in REPORTING_VIEWS}
    if published:
        for row in refresh_marts(ws, merged, as_of, ready=True).collect():
            mart_counts[row["view_name"]] = row["row_count"]
    rows = [("typed_lines", typed_n), ("quarantined_lines", quarantined_n),
            ("files_failing_reconciliation", files_failing), ("roster_rows", roster_n),
            ("failed_checks", failed)] + [(name, mart_counts[name]) for name in REPORTING_VIEWS]
    return spark.createDataFrame([(s, int(n), published) for s, n in rows],
                                 "stage string, row_count bigint, published boolean")


# Cohorts refreshed by default: everyone, actives, low performers, and each
# of the two largest functions.
DEFAULT_COHORTS = (
    cohorts.Cohort("all"),
    cohorts.Cohort("active", statuses=["Active"]),
    cohorts.Cohort("low_performers", ratings=["Needs Improvement", "PIP"]),
    cohorts.Cohort("production", departments=["Production"]),
    cohorts.Cohort("it_is", departments=["IT/IS"]),
)


def refresh_dashboard(ws: Workspace, roster: DataFrame,
                      saved: Sequence[cohorts.Cohort] = DEFAULT_COHORTS,
                      tables: dict[str, Callable[..., DataFrame]] | None = None) -> DataFrame:
    """Write every dashboard table for all saved cohorts and return an index
    of (cohort, table_name, row_count).

    Each row of the dashboard view is tagged once with every cohort it
    belongs to, so each dashboard table is one aggregation over the tagged
    rows grouped by cohort: one job per table, whatever the number of
    cohorts. The tagged view is checkpointed to the shared folder first.
    """
    tables = tables or metrics.DASHBOARD_TABLES
    view = cohorts.dashboard_view(roster)
    tags = F.array(*[F.when(c.predicate(), F.lit(c.name)) for c in saved])
    tagged = (view.withColumn("cohort", F.explode(F.filter(tags, lambda x: x.isNotNull())))
              .checkpoint())
    index = []
    for name, build in tables.items():
        stored = ws.publish(build(tagged, by=("cohort",)), f"dashboard_{name}")
        index.append(stored.groupBy("cohort").agg(F.count(F.lit(1)).alias("row_count"))
                     .select("cohort", F.lit(name).alias("table_name"), "row_count"))
    out = index[0]
    for part in index[1:]:
        out = out.unionByName(part)
    return out


def eda_report(ws: Workspace, roster: DataFrame) -> DataFrame:
    """Run the exploratory statistics in one go, write each result table,
    and return (section, row_count) per section."""
    sections = {
        "describe": stats.describe_columns(roster),
        "salary_histogram": stats.salary_histogram(roster),
        "tenure_histogram": stats.tenure_histogram(roster),
        "salary_density": stats.salary_density(roster),
        "salary_box_stats": stats.salary_box_stats(roster),
        "department_status_crosstab": stats.department_status_crosstab(roster),
        "correlation_matrix": stats.correlation_matrix(roster),
        "satisfaction_trend": stats.satisfaction_trend_bootstrap(roster),
    }
    parts = []
    for name, df in sections.items():
        stored = ws.publish(df, f"eda_{name}")
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("section"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
