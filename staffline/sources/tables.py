"""Reading the input tables and publishing result tables."""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from staffline.schema import (EXTRACT_SCHEMA, MANIFEST_SCHEMA, ROSTER_SCHEMA,
                              SCENARIO_SCHEMA)
from staffline.session import workspace_root


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage Spark can read."""
    system, place = _file_system(spark, path)
    return system.exists(place)


def data_version(spark: SparkSession, path: str) -> tuple[str, int]:
    """A key that changes when the files of a table do, and their size in bytes. Reads no data."""
    system, place = _file_system(spark, path)
    files, found = system.listFiles(place, True), []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16], sum(size for _, size, _ in found)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The canonical employee roster (29 typed columns)."""
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Raw extract lines with the declared all-text payload schema."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One announced row count per extract file."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Pay-raise scenarios to score in batch."""
    return spark.read.schema(SCENARIO_SCHEMA).parquet(path)


class Workspace:
    """Versioned tables under one shared root folder.

    Every publish writes a new version folder, so a reader of the previous
    version is never disturbed and a failed write leaves no half table
    behind: the relation name only moves to the new version once Spark has
    committed it. Names are views in the catalog, so every session on it finds
    them; with a metastore that several applications share, these too. Old
    versions are kept; cleaning them up is an operations decision, not the job's.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or workspace_root(spark)).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_version(self) -> str:
        return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]

    def write(self, df: DataFrame, name: str, version: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of table ``name``; return its path."""
        target = self.path("tables", name, f"version={version or self.new_version()}")
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def expose(self, path: str, name: str) -> None:
        """Let relation ``name`` show the complete version at ``path`` from now on."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")

    def publish(self, df: DataFrame, name: str, view: str | None = None) -> DataFrame:
        """Write ``df`` and expose the written copy as relation ``view``.

        Returns the written table read back, so later steps start from the
        stored rows rather than recomputing the plan.
        """
        target = self.write(df, name)
        self.expose(target, view or name)
        return self.spark.read.parquet(target)
