"""Passage de-duplication against a comparison of all passages."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staffline.llm.passage_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string"


def by_comparison(rows, length):
    """(id, bytes, removed spans, kept bytes) of every row, passage by passage."""
    texts = [(float("inf") if i is None else i, i, (t or "").encode()) for i, t in rows]
    first = {}
    for order, _, text in texts:
        for at in range(len(text) - length + 1):
            passage = text[at:at + length]
            first[passage] = min(order, first.get(passage, order))
    found = []
    for order, number, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < order:
                gone[at:at + length] = b"\1" * length
        spans = sum(1 for at, mark in enumerate(gone) if mark and not (at and gone[at - 1]))
        found.append((number, len(text), spans, bytes(b for b, mark in zip(text, gone) if not mark)))
    return sorted(found, key=repr)


def result(df):
    return sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in df.collect()), key=repr)


def passages(seed, count=60):
    """Texts made up for the test: random letters, shared passages and copies."""
    rnd = random.Random(seed)
    letters = "ab é\n" if seed % 2 else "abcdefghijklmnopqrstuvwxyz ß漢"
    shared = ["".join(rnd.choices(letters, k=rnd.randint(20, 160))) for _ in range(8)]
    texts = []
    for _ in range(count):
        parts = [rnd.choice(shared) if rnd.random() < 0.4 else "".join(rnd.choices(letters, k=rnd.randint(0, 90)))
                 for _ in range(rnd.randint(0, 6))]
        texts.append(rnd.choice(texts) if texts and rnd.random() < 0.2 else "".join(parts))
    ids = rnd.sample(range(-1000, 1000), count)
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, length, unit", [(1, 50, 16 << 20), (2, 50, 16 << 20), (3, 24, 4000), (4, 33, 1000)])
def test_equals_comparison_of_all_passages(spark, seed, length, unit):
    rows = passages(seed) + [(5000, None), (5001, ""), (5002, "a" * 300), (5003, "a" * 100), (None, "a" * 60), (None, "x" * 70)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert result(remove_repeated_passages(docs, length=length, unit_bytes=unit)) == by_comparison(rows, length)


def test_frequent_passages_are_compared_in_turns(spark):
    """Dashed lines of many lengths meet in one unit, which is much too large for them."""
    rows = [(i, f"{i} " + "-" * (50 + i * 7 % 400)) for i in range(400)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7), unit_bytes=2000)
    assert result(found) == by_comparison(rows, 50)


def test_long_text_and_repeated_ids(spark):
    rnd = random.Random(7)
    long = "".join(rnd.choices("abcdefgh ", k=5_000_000))
    rows = [(1, long), (2, "x" + long[4_194_200:4_194_400] + "y" + long[4_999_900:]), (2, long[:80]), (2, "new " * 30), (2, "new " * 30)]
    found = {hashlib.sha256(bytes(r.kept)).hexdigest(): r.n_bytes for r in remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = [(long, 5_000_000), ("xy", 302), ("", 80), ("new " * 30, 120)]
    assert found == {hashlib.sha256(t.encode()).hexdigest(): n for t, n in expected}


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a" * 60)], SCHEMA).withColumn("id", F.lit("x")).withColumn("spans", F.lit(1))
    assert result(remove_repeated_passages(docs)) == [(1, 60, 0, b"a" * 60)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
