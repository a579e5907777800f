"""Token totals by source, language and tokenizer version, kept up to date by changes.

Documents are never counted again: a batch of changes carries signed counts (an insert
adds, a delete subtracts, a revision subtracts the old count and adds the new one), and
the totals are sums over batches. A batch is one folder named for it, written whole, so
committing it again changes nothing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tokens import WordTokens

KEYS = ["source", "lang", "tokenizer"]
BATCH_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``source``, ``lang``, ``estimate`` (a token for four bytes) and number of
    ``tokens`` of every row; null texts have none."""
    def run(batches):
        words = WordTokens(tokenizer_path)
        for batch in batches:
            sizes = []
            for low in range(0, batch.num_rows, 256):
                texts = [t or "" for t in batch.column("text").slice(low, 256).to_pylist()]
                sizes += [len(ids) // 4 for ids in words.texts(texts)]
            columns = [batch.column(c) for c in ("id", "source", "lang", "estimate")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64())], ["id", "source", "lang", "estimate", "tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), "source", "lang", F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col) / 4, F.lit(0)).cast("long").alias("estimate"))
    return rows.mapInArrow(run, "id long, source string, lang string, estimate long, tokens long").withColumnRenamed("id", id_col)


class TokenRollup:
    """Additive totals in a folder of committed batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of ``changes``: the keys, ``old_tokens`` (null for an insert) and
        ``new_tokens`` (null for a delete). A batch that is committed again replaces itself.
        Null keys are keys of their own."""
        documents = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
        tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
        (changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))
         .write.mode("overwrite").parquet(f"{self.folder}/batch={batch}"))

    def totals(self) -> DataFrame:
        """Documents and tokens for each key that has any."""
        batches = self.spark.read.schema(BATCH_SCHEMA).parquet(self.folder)
        return (batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
