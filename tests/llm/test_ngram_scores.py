from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from staffline.llm import ngram_scores
from staffline.llm.ngram_scores import BACKOFF, UNSEEN, backoff_scores


def brute_force(rows, order):
    texts = {i: (t or "").lower().split() for i, t in rows}

    def grams(words):
        return Counter(tuple(words[at:at + n]) for n in range(1, order + 1) for at in range(len(words) - n + 1))

    own = {i: grams(t) for i, t in texts.items()}
    everywhere = sum(own.values(), Counter())
    size = sum(map(len, texts.values()))
    scores = {}
    for i, t in texts.items():
        def elsewhere(gram):
            return everywhere[gram] - own[i][gram]

        logs = []
        for at in range(1, len(t)):
            gram, weight = tuple(t[max(0, at + 1 - order):at + 1]), 1
            while len(gram) > 1 and not elsewhere(gram):
                gram, weight = gram[1:], weight * BACKOFF
            share = elsewhere(gram) / elsewhere(gram[:-1]) if len(gram) > 1 else max(elsewhere(gram), UNSEEN) / size
            logs.append(math.log(weight * share))
        scores[i] = (len(logs), sum(logs) / len(logs) if logs else None)
    return scores


@pytest.mark.parametrize("order", [2, 3, 4])
def test_matches_brute_force(spark, documents, monkeypatch, order):
    monkeypatch.setattr(ngram_scores, "UNIT_BYTES", 50_000)
    draw = random.Random(6)
    rows = [(i, " ".join(f"w{int(draw.expovariate(0.3))}" for _ in range(draw.randint(0, 60)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "one"), (103, "lone pair"), (104, "a b " * 30_000)]
    found = backoff_scores(documents(rows).repartition(4), order=order)
    got = {r["doc_id"]: (r["n_pairs"], r["log_score"]) for r in found.collect()}
    expected = brute_force(rows, order)
    assert got.keys() == expected.keys()
    for i, (count, score) in expected.items():
        assert got[i][0] == count and got[i][1] == (score if score is None else pytest.approx(score))


def test_usual_pairs_in_an_unusual_order_score_lower(spark, documents):
    # Made-up texts: both pairs of "r b q" occur elsewhere, its run of three words doesn't.
    table = documents([(i, "a b q" if i % 2 else "r b c") for i in range(6)] + [(10, "r b c"), (11, "r b q")])
    scores = {order: {r["doc_id"]: r["log_score"] for r in backoff_scores(table, order=order).collect()} for order in (2, 3)}
    assert scores[2][11] == pytest.approx(scores[2][10])
    assert scores[3][11] < scores[3][10]


def test_odd_tables(spark, documents):
    assert backoff_scores(documents([])).count() == 0
    assert [r["n_pairs"] for r in backoff_scores(documents([(1, "a b c"), (1, "a b c"), (None, "a b")])).collect()] == [4]
