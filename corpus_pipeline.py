"""Turns raw documents into packed training sequences.

Toxic documents, exact copies, near copies and documents with benchmark passages
go, in this order; what is left is tokenised and packed. Every stage is a function of
the session, the documents the stage before it kept, and the folder of the other
tables. Its result is written before the next stage reads it.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import decontamination, exact_dedup, jaccard_join, packing, toxicity
from staffline.llm.common import stored
from staffline.llm.jobs import table

REJECT_SCORE = 0.7


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``.

    Rows without an id stay, and so do all rows that repeat one that stays.
    """
    return docs.join(rejected.select("doc_id").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.7, learnt from the table ``labels``."""
    model = toxicity.fit(toxicity.labelled_documents(docs, table(spark, folder, "labels")))
    return _without(docs, toxicity.score(docs, model).where(f"score >= {REJECT_SCORE}"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the smallest id."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    similarity = jaccard_join.Similarity(width=5, percent=80)
    return _without(docs, jaccard_join.near_duplicates(docs, similarity=similarity).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return _without(docs, decontamination.contaminated_passages(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
