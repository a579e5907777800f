from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from staffline.llm.common import WordHashes
from staffline.llm.components import connected_components
from staffline.llm.jaccard_join import Similarity, candidate_groups, fragment_keys, near_duplicates, overlaps, shingle_set


def brute_force(rows, width, percent):
    """Set sizes, components and links by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"x{draw.randint(0, 10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("width,percent,block", [(3, 90, 1000), (5, 80, 7)])
def test_matches_brute_force(spark, documents, width, percent, block):
    draw = random.Random(width)
    texts = [None, "", " \t", "One", "one", "one two", "ONE two", "one  two three", "a a a a a a a"]
    for size in (4, 9, 14, 25, 60, 150, 400):
        base = [f"w{draw.randint(0, 5000)}" for _ in range(size)]
        texts += [edited(draw, base, draw.randint(0, max(1, size // 15))) for _ in range(14)]
        texts += [" ".join(base[:size - k]) for k in (1, size // 12, size // 8)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    got = near_duplicates(documents(rows).repartition(4), similarity=Similarity(width, percent), block=block)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_force(rows, width, percent)


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_similar_sets_share_enough_fragments(similarity):
    draw = np.random.default_rng(1)
    for _ in range(3000):
        size = int(draw.integers(1, draw.choice([30, 300, 3000])))
        pool = draw.integers(0, 2 ** 64, 2 * size, dtype=np.uint64)
        one = np.unique(pool[:size])
        spare = size - similarity.needed(2 * size)
        two = np.unique(np.concatenate([one[draw.permutation(len(one))[spare:]], pool[size:size + spare]]))
        common = len(np.intersect1d(one, two))
        if 100 * common >= similarity.percent * (len(one) + len(two) - common) and common:
            (keys, least), (others, least_too) = fragment_keys(one, similarity), fragment_keys(two, similarity)
            assert np.intersect1d(keys, others).size >= max(least, least_too) >= 1


def test_sets_that_only_quote_a_passage_are_no_candidates():
    draw, similarity = np.random.default_rng(2), Similarity(5, 80)
    for size in (150, 400, 3000, 40_000):
        for _ in range(20):
            pool = draw.integers(0, 2 ** 64, 2 * size, dtype=np.uint64)
            one, two = np.unique(pool[:size]), np.unique(pool[size - size // 5:2 * size - size // 5])
            (keys, least), (others, _) = fragment_keys(one, similarity), fragment_keys(two, similarity)
            assert np.intersect1d(keys, others).size < least


def test_a_common_passage_does_not_tie_copies_into_one_group(spark):
    draw, similarity = np.random.default_rng(5), Similarity(5, 80)
    passage, keys, least = draw.integers(0, 2 ** 64, 40, dtype=np.uint64), [], []
    for pair in range(12):
        text = np.concatenate([passage, draw.integers(0, 2 ** 64, 360, dtype=np.uint64)])
        for copy in range(2):
            found, agreed = fragment_keys(np.unique(text[:400 - copy]), similarity)
            keys += [(int(key), 2 * pair + copy) for key in found]
            least.append((2 * pair + copy, agreed))
    groups = candidate_groups(spark.createDataFrame(keys, "key long, node long"), spark.createDataFrame(least, "node long, agreed int"))
    assert {r["node"]: r["component"] for r in groups.collect()} == {node: node - node % 2 for node in range(24)}


def test_overlaps_sum_over_fragments():
    draw = random.Random(4)
    sets = [np.unique(np.array(draw.sample(range(300), 80), np.uint64)) for _ in range(12)]
    counts = overlaps(sets, fragment=16)
    for i, j in combinations(range(12), 2):
        assert counts[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {200: 200, 300: 200}


def test_odd_tables(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    rows = near_duplicates(documents([(None, "a b c"), (3, "A b c"), (3, "A b c"), (None, "z"), (None, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 0), (0, 3), (3, 3), (3, 3)]


def test_long_text_is_read_whole():
    words = [f"w{i}" for i in range(150_000)]
    assert len(shingle_set(" ".join(words).encode(), 3, WordHashes(1000))) == len(words) - 2
