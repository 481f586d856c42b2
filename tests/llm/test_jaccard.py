"""Test the Jaccard similarity join and near-duplicate classes against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyweave.graph.components import min_reachable_labels
from tallyweave.llm import jaccard
from tests.llm.corpora import (
    row_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_words,
    split,
)


def shingles(text: str | None) -> frozenset:
    words = tuple(split(text))
    return frozenset(words[i : i + 5] for i in range(max(len(words) - 4, bool(words))))


def links(shingle_sets: dict[int, frozenset], percent: int) -> list[tuple]:
    pairs = combinations(sorted(shingle_sets.items()), 2)
    overlaps = ((a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in pairs)
    return [
        (a, b, n)
        for a, b, n, total in overlaps
        if n and 100 * n >= percent * (total - n)
    ]


def connected_components(ids, edges) -> dict[int, int]:
    labels = {vertex: vertex for vertex in ids}
    while unmerged := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate near-duplicate clusters, templated texts and pairs at the similarity threshold."""
    rng, texts = random.Random(5), []
    for size in (30, 60, 150, 400):
        variants = [random_words(rng, size)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, size // 30)
                )
            )
        texts += variants
    template = random_words(rng, 80)
    texts += [template + random_words(rng, rng.randint(1, 30)) for _ in range(40)]
    for size in (4, 40, 100):
        at_threshold = random_words(rng, size * 5 // 4 + 4, "bb")
        below_threshold = random_words(rng, size * 5 // 4 + 5, "cc")
        texts += [
            at_threshold,
            at_threshold[: size + 4],
            below_threshold,
            below_threshold[: size + 4],
        ]
    texts += [["Ab", "c"], ["aB\tc"], ["É"], ["é"], ["la"] * 5, ["la"] * 50, ["la"] * 4]
    rng.shuffle(texts)
    return [(3 * i - 50, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(("percent", "tile_sets"), [(80, jaccard.TILE_SETS), (65, 3)])
def test_classes_match_brute_force(spark, corpus, percent, tile_sets):
    rows = corpus + edge_case_rows(1000)
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    labels = connected_components(shingle_sets, links(shingle_sets, percent))
    classes_df = jaccard.near_duplicate_classes(
        documents(spark, rows), 5, percent, tile_sets
    )
    assert row_multiset(classes_df) == Counter(
        (i, len(shingles(text)), labels.get(i)) for i, text in rows
    )
    assert 20 < len(set(labels.values())) < len(labels) - 50


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(corpus)}
    pairs_df, members_df = jaccard.similar_pairs(documents(spark, corpus), tile_sets=7)
    expected = links(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 80
    )
    assert row_multiset(pairs_df.drop("jaccard")) == Counter(expected)
    assert row_multiset(members_df.drop("n_shingles")) == Counter(
        (i, canonical_ids[shingles(t)]) for i, t in corpus
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark):
    prefix = " ".join(random_words(random.Random(6), 100))
    docs_df = documents(spark, [(n, f"{prefix} own{n}") for n in range(1500)])
    join = jaccard.TiledJoin(docs_df, 5, 80, jaccard.TILE_SETS)
    best_links = join.best_links(join.blocks.selectExpr("*", "id AS label"))
    assert best_links.count < 2 * 1500
    edges_df = best_links.rows.selectExpr("left AS source", "right AS target")
    assert row_multiset(min_reachable_labels(edges_df).select("label")) == {(0,): 1500}


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (2, "A b"),
        (7, "c"),
        (7, "c"),
        (8, None),
        (9, None),
        (None, "c"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard.deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        documents(spark, [rows[1], *rows[3:]])
    )


def test_empty_input_returns_no_classes(spark):
    assert jaccard.near_duplicate_classes(documents(spark, [])).collect() == []
