"""Finds how the vocabulary of each source differs from that of its language.

A term's contribution to the difference depends only on how often it occurs in the source
and in the language. So terms are grouped into cells by these two counts, the difference
is computed once for each cell, and cells are ranked by how many terms stand before them.
Only the cells that reach the report are turned back into terms. Sources are compared
with each other in the same way.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.common import stored

FLUSH_BYTES = 32 << 20  # text whose terms a task counts before it passes the counts on
SCALE = 1_000_000_000
# A-Z become small letters, all other ASCII characters but letters become spaces.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _term_counts(batches):
    """How often terms occur in a group, and in how many documents, for some texts each time."""
    def counted(found):
        for (lang, source), (uses, docs) in found.items():
            terms = list(uses)
            for low in range(0, len(terms), 100_000):
                part = terms[low:low + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), pa.array([source] * len(part)), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([uses[t] for t in part]), pa.array([docs[t] for t in part])],
                    ["lang", "source", "term", "uses", "docs"])

    found, size = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            text = text.as_py()
            terms = text.translate(TO_TERMS).split()
            uses, docs = found[lang, source]
            uses.update(terms)
            docs.update(set(terms))
            size += len(text)
            if size >= FLUSH_BYTES:
                yield from counted(found)
                found.clear()
                size = 0
    yield from counted(found)


def _share(uses: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, exact; null without terms."""
    return F.expr(f"1 + (cast({uses} + 2 as decimal(20, 0)) * {SCALE}) div nullif(cast({total} + 2 * {terms} as decimal(20, 0)), 0)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` lists the language's other sources by how much their vocabulary differs,
    part ``term`` the ``top`` terms that the source uses more than its language does.
    Ranks count from 1, largest value first, ties in UTF-8 order of the items.

    Terms are runs of letters A-Z, lower-cased, and of characters beyond ASCII. Only those in
    ``least_docs`` documents of the language or more count. With shares p and q in billionths,
    each with 2 added to the term's count, the value of a term is (p - q)² / (p + q), rounded
    down; that of a pair is the sum over all terms. Null texts, languages and sources are
    empty. A source without terms has pairs, but no terms of its own. No rows give no rows.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in [(lang_col, "lang"), (source_col, "source")]],
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = (rows.mapInArrow(_term_counts, "lang string, source string, term string, uses long, docs long")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"),
        F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("sources")).where(f"docs >= {least_docs}"), "terms")

    terms = kept.select("lang", "term", "lang_uses", F.inline("sources"))
    cells = stored(terms.groupBy("lang", "source", "uses", "lang_uses").agg(F.count("*").alias("terms")), "cells")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_uses").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum(F.col("uses") * F.col("terms")).alias("total"))
    groups = stored(rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["kept", "lang_total", "total"]).withColumn("zero", _share("0", "total", "kept")), "groups")
    return _top_terms(terms, cells, groups, top).unionByName(_pairs(kept, cells, groups))


def _top_terms(terms: DataFrame, cells: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    valued = (cells.join(groups, ["lang", "source"]).withColumn("p", _share("uses", "total", "kept"))
              .withColumn("q", _share("lang_uses", "lang_total", "kept")).where("p > q").withColumn("value", _difference("p", "q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # No more than ``top`` values can reach the report: each has a term.
    last = (valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
            .withColumn("place", F.row_number().over(by_value)).where(f"place <= {top}")
            .withColumn("before", F.sum("terms").over(by_value) - F.col("terms")).where(f"before < {top}")
            .groupBy("lang", "source").agg(F.min("value").alias("last")))
    reached = valued.join(last, ["lang", "source"]).where("value >= last").select("lang", "source", "uses", "lang_uses", "value")
    found = terms.join(reached, ["lang", "source", "uses", "lang_uses"]).withColumnRenamed("term", "item")
    return _ranked(found).where(f"rank <= {top}").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def _pairs(kept: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language with the sum of their terms' differences.

    All terms start as if neither source had them. Terms of one source correct that, and
    terms of both correct it again, so that only these are ever looked at in pairs.
    """
    a, b = (groups.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "total", "zero")], *more)
            for side, more in (("a", ["kept"]), ("b", [])))
    pairs = a.join(b, "lang").where("source_a <> source_b")
    neither = pairs.where("source_a < source_b").select(
        "lang", "source_a", "source_b", (F.col("kept") * _difference("zero_a", "zero_b")).alias("value"))
    single = cells.groupBy("lang", F.col("source").alias("source_a"), "uses").agg(F.sum("terms").alias("terms"))
    single = single.join(pairs, ["lang", "source_a"]).withColumn("p", _share("uses", "total_a", "kept")).select(
        "lang", F.least("source_a", "source_b").alias("source_a"), F.greatest("source_a", "source_b").alias("source_b"),
        (F.col("terms") * (_difference("p", "zero_b") - _difference("zero_a", "zero_b"))).alias("value"))
    both = (kept.where("size(sources) > 1").select("lang", "sources", F.inline("sources"))
            .select("lang", F.col("source").alias("source_a"), F.col("uses").alias("uses_a"),
                    F.explode(F.filter("sources", lambda s: s["source"] > F.col("source"))).alias("other"))
            .groupBy("lang", "source_a", F.col("other.source").alias("source_b"), "uses_a", F.col("other.uses").alias("uses_b"))
            .agg(F.count("*").alias("terms")).join(pairs, ["lang", "source_a", "source_b"])
            .withColumn("p", _share("uses_a", "total_a", "kept")).withColumn("q", _share("uses_b", "total_b", "kept"))
            .select("lang", "source_a", "source_b",
                    (F.col("terms") * (_difference("p", "q") - _difference("p", "zero_b") - _difference("zero_a", "q")
                                       + _difference("zero_a", "zero_b"))).alias("value")))
    sums = (neither.union(single).union(both).groupBy("lang", "source_a", "source_b")
            .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value")))
    ways = [F.struct(F.col(one).alias("source"), F.col(other).alias("item"))
            for one, other in (("source_a", "source_b"), ("source_b", "source_a"))]
    mirrored = sums.select("lang", "value", F.inline(F.array(*ways)))
    return _ranked(mirrored).select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
