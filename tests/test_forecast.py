"""The leave forecast knows nothing of the year it is tested on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline import jobs
from staffline.plans import forecast, risk
from staffline.sources import tables

SMALL = risk.ModelSettings(trees=10)


@pytest.fixture(scope="module")
def parts(spark, sf_small):
    roster = jobs.roster(spark, sf_small)
    codes = risk.category_codes(risk.cohorts.dashboard_view(roster)).checkpoint()
    return roster, codes


def test_rows_and_labels(parts):
    roster, codes = parts
    scored = forecast.forecast(risk.train(forecast.learning_rows(roster, codes), SMALL), roster, codes)
    employed = [r for r in roster.collect() if r["DateofHire"] and r["DateofHire"] <= dt.date(2017, 12, 31)
                and not (r["DateofTermination"] and r["DateofTermination"] <= dt.date(2017, 12, 31))]
    expected = sorted((r["EmpID"], int(bool(r["DateofTermination"] and r["DateofTermination"] <= dt.date(2018, 12, 31)))) for r in employed)
    rows = scored.collect()
    assert sorted((r["EmpID"], r["LeftWithinYear"]) for r in rows) == expected
    assert all(0 <= r["RiskScore"] <= 100 for r in rows)


def test_later_exits_change_no_score(parts):
    roster, codes = parts
    later = F.col("DateofTermination") > F.lit(dt.date(2017, 12, 31))
    moved = roster.withColumn("DateofTermination", F.when(later & (F.col("EmpID") % 2 == 0), F.lit(dt.date(2019, 5, 5)))
                              .when(~later, F.col("DateofTermination")))
    scores = [sorted(map(tuple, forecast.forecast(risk.train(forecast.learning_rows(data, codes), SMALL), data, codes)
                         .select("EmpID", "RiskScore").collect())) for data in (roster, moved)]
    assert scores[0] == scores[1]


def test_model_is_found_by_the_files_it_was_made_from(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t"))
    version = tables.data_version(spark, str(tmp_path / "t"))
    assert version == tables.data_version(spark, str(tmp_path / "t")) and version[1] > 0
    spark.range(5).write.mode("append").parquet(str(tmp_path / "t"))
    assert tables.data_version(spark, str(tmp_path / "t")) != version
    assert tables.exists(spark, str(tmp_path / "t")) and not tables.exists(spark, str(tmp_path / "u"))
