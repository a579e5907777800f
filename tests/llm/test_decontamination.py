from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from staffline.llm.decontamination import contaminated_passages, fingerprint, grid_step


def similarity(a, b):
    """Weighted Jaccard over five-word shingles of two word lists."""
    one, two = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    return sum((one & two).values()) / sum((one | two).values())


def test_finds_planted_passages_and_leaves_the_rest(spark, documents):
    draw = random.Random(8)
    def fresh(n):
        return [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    items = [fresh(draw.randint(12, 60)) for _ in range(30)] + [["echo"] * 20, fresh(6)]
    texts, expected = [], {}
    for doc in range(200):
        words, planted = fresh(draw.randint(0, 300)), None
        if doc % 2:
            planted = draw.randrange(len(items))
            passage = list(items[planted])
            if doc % 4 == 1 and planted < 30:
                passage[draw.randrange(len(passage))] = "changed"
            at = draw.randint(0, len(words))
            words[at:at] = passage
            share = similarity(passage, items[planted])
            if share >= 0.8:
                expected[doc, planted] = share
        texts.append((doc, " ".join(words).upper().replace(" W1", ", w1")))
    bench = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate(items)], "item_id long, text string, source string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contaminated_passages(documents(texts), bench).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] >= expected[k] - 1e-9 for k in expected)


def test_odd_rows(spark, documents):
    passage = "one two three four five six seven eight"
    bench = spark.createDataFrame([(1, passage), (2, None), (3, "..."), (None, passage)], "item_id long, text string")
    rows = [(1, None), (2, ""), (3, passage), (3, passage), (None, passage), (4, "noise " * 100_000 + passage)]
    got = contaminated_passages(documents(rows), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in got) == [(3, 1, 0), (4, 1, 100_000)]
    assert contaminated_passages(documents([]), bench).count() == 0
    assert contaminated_passages(documents(rows), bench.limit(0)).count() == 0


def test_fingerprint_bits(spark):
    one = spark.range(1).select(fingerprint(F.array(F.lit(-7).cast("long"))).alias("f")).first()[0] & (2 ** 64 - 1)
    assert one == int(f"{-7 & (2 ** 64 - 1):064b}"[::-1], 2)


def test_grid_keeps_a_shared_run():
    assert grid_step([4, 20, 60], 80) >= 4 and grid_step([1], 80) == 1 and grid_step([], 80) == 8
