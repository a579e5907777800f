from __future__ import annotations

import random

from staffline.llm import toxicity

SETTINGS = toxicity.Settings(bits=14, min_chi_square=4.0, epochs=30)


def invented(count, seed):
    """Made-up texts: toxic only where the invented insult meets the invented group."""
    draw, rows = random.Random(seed), []
    for i in range(count):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.randint(3, 40))]
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words += ["Blorf!"] * insult + ["zintar"] * group
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_learns_pairs_of_terms(spark):
    columns = "doc_id long, text string, label int"
    model = toxicity.fit(spark.createDataFrame(invented(2500, 1), columns), settings=SETTINGS)
    fresh = invented(600, 2)
    docs = spark.createDataFrame(fresh, columns)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model, settings=SETTINGS).collect()}
    right = sum((scores[i] >= 0.5) == bool(label) for i, _, label in fresh)
    assert right >= 0.95 * len(fresh)


def test_odd_rows_are_scored(spark, documents):
    labelled = spark.createDataFrame([(t, y) for _, t, y in invented(300, 3)] + [(None, 0), ("x", None)],
                                     "text string, label int")
    model = toxicity.fit(labelled, settings=SETTINGS)
    rows = [(1, None), (2, ""), (None, "zintar"), (4, "blorf " * 100_000), (5, "a"), (5, "a")]
    got = toxicity.score(documents(rows), model, settings=SETTINGS).collect()
    assert len(got) == 6 and all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score(documents([]), model, settings=SETTINGS).count() == 0


def test_without_labels_nothing_is_toxic(spark, documents):
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"), settings=SETTINGS)
    assert toxicity.score(documents([(1, "a")]), model, settings=SETTINGS).first()["score"] < 0.01


def test_held_out_rows_are_not_learnt(spark):
    ids = spark.range(300).withColumnRenamed("id", "doc_id")
    docs, labels = ids.selectExpr("doc_id", "'t' text"), ids.selectExpr("doc_id", "1 toxic")
    kept = toxicity.labelled_documents(docs, labels).count()
    assert kept == ids.where(~toxicity.held_out()).count() and 150 < kept < 250


def test_sample_is_bounded_for_copies_and_missing_texts(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(toxicity, "_fit", lambda labels, lists, settings: sizes.append(len(labels)))
    settings = toxicity.Settings(max_rows=400)
    for text in ("'the same text'", "if(id % 2 = 0, null, 'the same text')", "if(id % 2 = 0, null, concat('text ', id))"):
        toxicity.fit(spark.range(4000).selectExpr("id doc_id", f"{text} text", "int(id % 3 = 0) label"), settings=settings)
    assert all(300 < size < 500 for size in sizes) and len(sizes) == 3
