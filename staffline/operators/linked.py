"""Groups of ids that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import shared_dir


def linked_groups(links: DataFrame, first: str, second: str) -> DataFrame:
    """``id`` and ``group`` (the smallest id reachable) for every id in ``links``.

    In each round every group joins the smallest one that a member has a link to, and the
    one which that joined. Groups merge whole, so long chains take few rounds. Every
    round is checkpointed.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.col(first).alias("id"), F.col(second).alias("other")).where("id <> other")
    pairs = pairs.union(pairs.select("other", "id")).distinct().checkpoint()
    groups = pairs.groupBy("id").agg(F.least("id", F.min("other")).alias("group")).checkpoint()
    before, total = None, _total(groups)
    while total != before:
        near = pairs.join(groups.select(F.col("id").alias("other"), F.col("group").alias("near")), "other")
        joined = (near.join(groups, "id").groupBy("group").agg(F.least("group", F.min("near")).alias("next"))).checkpoint()
        further = joined.select(F.col("group").alias("next"), F.col("next").alias("last"))
        groups = groups.join(joined.join(further, "next"), "group").select("id", F.col("last").alias("group")).checkpoint()
        before, total = total, _total(groups)
    return groups


def _total(groups: DataFrame):
    """The sum of all groups' ids, which falls in every round that changes one."""
    return groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
