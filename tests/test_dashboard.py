"""Dashboard tables computed for many cohorts in one pass equal the tables
computed cohort by cohort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staffline import jobs
from staffline.operators import cohort as cohorts
from staffline.plans import metrics, refresh


def _rows(df, drop=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for k in drop:
            d.pop(k, None)
        out.append(tuple(sorted((k, round(v, 9) if isinstance(v, float) else v) for k, v in d.items())))
    return sorted(out, key=str)


@pytest.mark.parametrize("table", sorted(metrics.DASHBOARD_TABLES))
def test_tagged_cohorts_match_one_by_one(spark, odd_dir, table):
    view = cohorts.dashboard_view(jobs.roster(spark, odd_dir))
    saved = refresh.DEFAULT_COHORTS
    tags = F.array(*[F.when(c.predicate(), F.lit(c.name)) for c in saved])
    tagged = view.withColumn("cohort", F.explode(F.filter(tags, lambda x: x.isNotNull())))
    build = metrics.DASHBOARD_TABLES[table]
    together = build(tagged, by=("cohort",))
    for c in saved:
        alone = build(cohorts.select_cohort(view, c))
        mine = together.where(F.col("cohort") == c.name).drop("cohort")
        if table == "headline_kpis" and alone.first()["employees"] == 0:
            continue
        assert _rows(mine) == _rows(alone), (table, c.name)
