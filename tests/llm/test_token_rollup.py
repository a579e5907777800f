from __future__ import annotations

import os

from staffline.llm.jobs import token_totals
from staffline.llm.token_rollup import TokenRollup, count_tokens

SCHEMA = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"


def totals(rollup):
    return {(r["source"], r["lang"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in rollup.totals().collect()}


def test_changes_add_up_and_repeats_do_not(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "de", "v1", None, 7),
                                   ("b", None, "v1", None, 0)], SCHEMA)
    second = spark.createDataFrame([("a", "en", "v1", 10, None), ("a", "en", "v1", 5, 6), ("a", "en", "v2", None, 9),
                                    (None, "de", "v1", 7, None)], SCHEMA)
    rollup.commit("1", first)
    assert totals(rollup) == {("a", "en", "v1"): (2, 15), (None, "de", "v1"): (1, 7), ("b", None, "v1"): (1, 0)}
    for _ in range(2):
        rollup.commit("2", second)
        rollup.commit("1", first)
    assert totals(rollup) == {("a", "en", "v1"): (1, 6), ("a", "en", "v2"): (1, 9), ("b", None, "v1"): (1, 0)}
    rollup.commit("3", spark.createDataFrame([], SCHEMA))
    assert len(totals(rollup)) == 3


def test_counts(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = count_tokens(documents([(1, "the cat."), (2, None), (None, "the")]), path).collect()
    assert {r["doc_id"]: r["tokens"] for r in rows} == {1: 3, 2: 0, None: 1}


def test_totals_are_those_of_all_documents(spark, documents, tmp_path):
    docs = documents([(1, "the cat."), (2, None), (None, "the"), (4, "the cat. the cat.")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (4, 0), (2, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = sum(r["tokens"] for r in count_tokens(docs, path).collect())
    assert [(r["documents"], r["tokens"]) for r in token_totals(spark, str(tmp_path)).collect()] == [(4, tokens)]
