from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with a few cases for every stage."""
    root = str(tmp_path_factory.mktemp("corpus"))
    clean = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(60)]
    rows = list(enumerate(clean))
    rows += [(100 + i, f"{clean[i]} blorf blorf") for i in range(60)]
    rows += [(200, clean[3]), (201, clean[4].upper()), (202, clean[5] + " tail"), (203, "start " + " ".join(f"q{j}" for j in range(30)))]
    rows += [(204, None), (205, ""), (None, "no id here")]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, 1, int(i >= 100)) for i, _ in rows if i is not None and i < 200]
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"q{j}" for j in range(30)))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = corpus_pipeline.stored(docs, "test")
        left.append({r[0] for r in docs.select("doc_id").collect()})
    kept = set(range(60)) | {None}
    assert left == [kept | {200, 201, 202, 203, 204, 205}, kept | {202, 203, 204}, kept | {203, 204}, kept | {204}]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == left[-1]


def test_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
        docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
