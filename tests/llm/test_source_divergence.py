"""Vocabulary differences against SQL that compares every term of every source."""

import random
from importlib import resources

import duckdb
import pytest

from staffline.llm.source_divergence import source_divergence

SQL = resources.files("staffline.llm").joinpath("source_divergence.sql").read_text()
SCHEMA = "doc_id long, text string, lang string, source string, value long, item string, terms int"


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA)
    with duckdb.connect() as db:
        db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
        if rows:
            db.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
        expected = db.execute(SQL).fetchall()
    found = [tuple(r) for r in source_divergence(docs.repartition(3)).collect()]
    assert sorted(found) == sorted(expected)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_every_term(spark, seed):
    rnd = random.Random(seed)
    words = ["Alpha", "beta", "bETA", "é", "É", "漢字", "gamma9delta", "x_y", "don't", "\x7f", "z" * 3000, *(f"{a}{b}" for a in "abcde" for b in "klm")]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 40))), rnd.choice(["en", "de", None, "", "fr"]), rnd.choice(["web", "b", None, "Z", "é"]))
            for i in range(160)]
    rows += [(1, None, "en", "silent"), (None, "", "xx", "alone"), (2, "few words", "yy", "a"), (2, "few words", "yy", "b"), *rows[:9]]
    found = check(spark, rows)
    assert {(r[2], r[5]) for r in found} >= {("pair", 1), ("term", 1), ("term", 10)}


def test_empty_table(spark):
    assert check(spark, []) == []
