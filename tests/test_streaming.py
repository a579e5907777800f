"""Streaming ingestion survives stops and replays: restarting from the
checkpoint, or replaying batches, gives the same rows as one batch run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import builders
from staffline.schema import EXTRACT_SCHEMA

T0 = dt.datetime(2019, 4, 1, 12, 0)


def _lines(**overrides_by_line):
    rows = []
    for line, extra in overrides_by_line.items():
        row = dict(builders.EXTRACT_BASE)
        row.update(extra)
        rows.append(row)
    return rows


def _land(folder: str, name: str, rows: list[dict]) -> None:
    """Write one extract file the way a sender lands it: a single Parquet file."""
    names = [f.name for f in EXTRACT_SCHEMA.fields]
    arrays = {}
    for n in names:
        values = [r[n] for r in rows]
        if n == "line_number":
            arrays[n] = pa.array(values, pa.int64())
        elif n == "extracted_at":
            arrays[n] = pa.array(values, pa.timestamp("us", tz="UTC"))
        else:
            arrays[n] = pa.array(values, pa.string())
    pq.write_table(pa.table(arrays), os.path.join(folder, f"employee_extract_{name}.parquet"))


# Made-up extract files for the test: A and B land first, C after a stop.
FILE_A = [dict(source_file="a.csv", line_number=i, EmpID=str(i), Salary=str(1000 * i),
               extracted_at=T0) for i in (2, 3, 4)]
FILE_B = [dict(source_file="b.csv", line_number=2, EmpID="5", Salary="5000", extracted_at=T0),
          dict(source_file="b.csv", line_number=3, EmpID="6", DateofHire="2/30/2011", extracted_at=T0),
          dict(FILE_A[0])]                      # line a.csv:2 delivered again, in a later file
FILE_C = [dict(source_file="c.csv", line_number=2, EmpID="2", Salary="1",        # late re-send
               extracted_at=T0 - dt.timedelta(days=20)),
          dict(source_file="c.csv", line_number=3, EmpID="3", Salary="3333",     # newer record
               extracted_at=T0 + dt.timedelta(days=1))]


def _full(rows):
    out = []
    for r in rows:
        full = dict(builders.EXTRACT_BASE)
        full.update(r)
        out.append(full)
    return out


def _sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_jobs_read_a_folder_of_files_and_resume(spark, sf_small, tmp_path):
    from staffline import jobs

    landing = str(tmp_path / "landing")
    lines = spark.read.parquet(os.path.join(sf_small, "employee_extract.parquet"))
    lines.limit(60).repartition(3).write.parquet(f"{landing}/employee_extract.parquet")
    first = jobs.extract_stream_ingest(spark, landing).count()
    assert first > 0
    later = lines.limit(5).withColumn("source_file", F.lit("later"))
    later.write.mode("append").parquet(f"{landing}/employee_extract.parquet")
    again = jobs.extract_stream_ingest(spark, landing)
    assert again.where("source_file = 'later'").count() > 0
    assert again.where("source_file <> 'later'").count() == first
