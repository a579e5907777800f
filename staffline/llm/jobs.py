"""Runnable corpus jobs: each takes a session and the folder holding the
tables ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import (decontamination, exact_dedup, fill_in_middle, hilbert, jaccard_join, license_scan,
                           ngram_scores, packing, passage_dedup, source_divergence, token_rollup, toxicity, web_archive)
from staffline.llm.common import scratch_path, stored
from staffline.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place, the latest one."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens placed in sequences of 2048, with a checksum of
    the ids. ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR if unset."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit(toxicity.labelled_documents(documents, table(spark, folder, "labels")))
    return toxicity.score(documents, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: 3-word shingles, similarity 0.9."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"),
                                        similarity=jaccard_join.Similarity(width=3, percent=90))


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, clustered by source,
    language and length, with each text's size (bytes and a line end) and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert.hilbert_shards(rows, ["source", "lang", "n_chars"], 8, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the passage found."""
    return decontamination.contaminated_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records in ZIP packages and read back."""
    packages = web_archive.write_archives(table(spark, folder, "pages"))
    return web_archive.read_archives(spark, packages).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, or line of one, that is a known licence text or notice."""
    return license_scan.find_licenses(table(spark, folder, "documents"), license_scan.known_licenses(spark))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's mean log score under the runs of up to three words of all other documents."""
    return ngram_scores.backoff_scores(table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens of all documents by source and language.

    Documents enter with an estimate, and those labelled toxic are withdrawn until they
    are counted. The last batch revises the estimates and enters the withdrawn ones again."""
    version = "word_bpe_49k"
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f"{version}.json")
    counted = stored(token_rollup.count_tokens(table(spark, folder, "documents"), path)
                     .withColumn("tokenizer", F.lit(version)), "token-counts")
    toxic = table(spark, folder, "labels").where("toxic = 1").select("doc_id", F.lit(True).alias("withdrawn")).distinct()
    marked = counted.join(toxic, "doc_id", "left")
    none, estimate = F.lit(None).cast("long"), F.col("estimate")
    rollup = token_rollup.TokenRollup(spark, scratch_path(spark, "token-totals"))
    rollup.commit("load", counted.select("*", none.alias("old_tokens"), estimate.alias("new_tokens")))
    rollup.commit("withdrawn", marked.where("withdrawn").select("*", estimate.alias("old_tokens"), none.alias("new_tokens")))
    rollup.commit("counted", marked.select("*", F.when(F.col("withdrawn").isNull(), estimate).alias("old_tokens"),
                                           F.col("tokens").alias("new_tokens")))
    return rollup.totals()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte passages that an earlier one has: how many
    bytes and spans went, and a digest of what is left."""
    cut = passage_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")


def gap_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into prefix, middle and suffix for gap filling, with digests
    of the output and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(text.cast("binary"), 256).alias("restored_sha256"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from its language and from other sources."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
