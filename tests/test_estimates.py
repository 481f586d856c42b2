"""Check approximate queries against their tolerances on stored and edge-case tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.catalog import all_queries
from tallyweave.graph.model import Graph
from tallyweave.models.logistic import LogisticModel
from tallyweave.plans.music import (
    downloads,
    genre_model,
    link_model,
    network,
    structure,
)
from tallyweave.plans.music.downloads_sql import ITEMS
from tallyweave.plans.music.network_sql import (
    ARTIST_DEGREES,
    ARTIST_VERTICES,
    EDGE_LIST_EXPORT,
)
from tallyweave.plans.music.structure_sql import ARTIST_BETWEENNESS
from tallyweave.plans.music.tracks_sql import COLLABORATION_EDGES
from tallyweave.plans.workplace import models
from tallyweave.plans.workplace.association_sql import RESPONDENTS
from tallyweave.plans.workplace.attrition_sql import LEAVERS
from tests import brute_force
from tests.comparison import (
    connect,
    read_csv_rows,
    executed_plan,
    rows,
    get_reference_sql,
)
from tests.tables import edge_case_tables, write_tables


@pytest.fixture(params=["stored_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def hip_hop_graph(data_dir: str) -> brute_force.Neighbours:
    vertices = [row[0] for row in fetch(data_dir, ARTIST_DEGREES)]
    return brute_force.build_adjacency(
        sorted(fetch(data_dir, EDGE_LIST_EXPORT)), sorted(vertices)
    )


@pytest.mark.parametrize(
    "name", [n for n, q in all_queries().items() if not get_reference_sql(q)]
)
def test_empty_tables_produce_no_estimates(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).dropna().isEmpty()


def test_coverage_is_within_five_percent(spark, data_dir):
    sql = f"""WITH {ITEMS}, good AS (FROM page_items WHERE error_text IS NULL)
        SELECT fetched_at, 'playlists', '#' || playlist_id FROM fetched WHERE error_text IS NULL
        UNION SELECT fetched_at, 'tracks', track_id FROM good
        UNION SELECT fetched_at, 'artists', unnest([a.id FOR a IN artists]) FROM good"""
    seen = [
        (ts.date().replace(day=1), kind, id_)
        for ts, kind, id_ in fetch(data_dir, sql)
        if id_
    ]
    actual = downloads.approx_crawl_coverage(spark, data_dir).collect()
    months = {month for month, _, _ in seen}
    assert sorted(row[:2] for row in actual) == sorted(
        product(months, ["month", "to date"])
    )
    for row in actual:
        start = row.month_start if row.scope == "month" else min(months)
        ids = {
            (kind, id_)
            for month, kind, id_ in seen
            if start <= month <= row.month_start
        }
        for kind, exact in Counter(kind for kind, _ in ids).items():
            assert row[kind] == pytest.approx(exact, rel=0.05, abs=3)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            models.resignation_odds_model,
            f"WITH {LEAVERS} SELECT resigned, 1, stress, satisfaction FROM leavers",
        ),
        (
            models.low_stress_odds_model,
            f"""WITH {RESPONDENTS} SELECT positive, 1, exposed = 'Access', support, balance
            FROM respondents WHERE support BETWEEN 1 AND 5 AND balance BETWEEN 1 AND 5""",
        ),
    ],
    ids=["resignation", "low stress"],
)
def test_odds_ratios_maximise_likelihood(spark, data_dir, query, sql):
    examples = np.array(fetch(data_dir, sql), dtype=float)
    labels, features = examples[:, 0], examples[:, 1:]
    _, odds_ratios, counts = zip(*query(spark, data_dir).collect())
    probabilities = 1 / (1 + np.exp(-features @ np.log(odds_ratios)))
    assert features.T @ (labels - probabilities) / len(examples) == pytest.approx(
        0, abs=1e-6
    )
    assert set(counts) == {len(examples)}


def test_clusters_converge_and_are_no_worse_than_quadrant_baseline(spark, data_dir):
    sql = f"WITH {LEAVERS} SELECT stress, satisfaction FROM leavers"
    points = np.array(fetch(data_dir, sql))
    clusters = rows(models.leaver_clusters(spark, data_dir))
    centroids = [row[1:3] for row in clusters]
    assert [row[0] for row in clusters] == [0, 1, 2, 3] and centroids == sorted(
        centroids
    )
    distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for cluster_id, *centroid, size in clusters:
        members = points[distances.argmin(axis=1) == cluster_id]
        assert (
            len(members) == size and math.dist(members.mean(axis=0), centroid) <= 0.02
        )
    quadrants = (points >= (5, 3)) @ (1, 2)
    baseline = [points[quadrants == quadrant] for quadrant in range(4)]
    assert distances.min(axis=1).sum() <= sum(
        c.var(axis=0).sum() * len(c) for c in baseline
    )


def test_estimated_betweenness(spark, data_dir):
    exact = dict(fetch(data_dir, ARTIST_BETWEENNESS))
    estimates = dict(structure.approx_betweenness(spark, data_dir).collect())
    assert estimates == pytest.approx(exact, rel=0.1, abs=0.01)


def test_pagerank_and_core_numbers(spark, data_dir):
    graph = hip_hop_graph(data_dir)
    ranks = dict(structure.artist_pagerank(spark, data_dir).collect())
    assert ranks == pytest.approx(brute_force.pagerank(graph), rel=1e-3)
    cores = [
        (v, len(graph[v]), core) for v, core in brute_force.core_numbers(graph).items()
    ]
    assert rows(structure.artist_core_numbers(spark, data_dir)) == sorted(cores)


def test_path_lengths(spark, data_dir):
    graph = hip_hop_graph(data_dir)
    lengths = Counter(
        d for v in graph for d, _ in brute_force.search(graph, v).values() if d
    )
    distances, estimates = zip(*rows(structure.approx_path_lengths(spark, data_dir)))
    exact = list(accumulate(lengths[distance] for distance in distances))
    assert list(estimates) == pytest.approx(exact, rel=0.1)
    assert exact[-1] >= 0.99 * lengths.total()


def test_communities(spark, data_dir):
    graph = hip_hop_graph(data_dir)
    labels = {
        row[0]: row[1] for row in rows(structure.artist_communities(spark, data_dir))
    }
    assert (
        brute_force.modularity(graph, labels)
        >= brute_force.louvain_modularity(graph) - 0.15
    )


def test_genre_model_auc_is_comparable_to_neighbour_vote_baseline(
    spark, stored_dir, tmp_path
):
    artists = fetch(stored_dir, ARTIST_VERTICES)
    labels = {
        artist: is_hip_hop for artist, _, genres, is_hip_hop, _, _ in artists if genres
    }
    training = {
        artist: label for artist, label in labels.items() if not artist[-1].isdigit()
    }
    graph = brute_force.build_adjacency(fetch(stored_dir, COLLABORATION_EDGES), labels)

    def vote(artist: str) -> float:
        return np.mean(
            [training[other] for other in graph[artist] if other in training] or 0.5
        )

    scored = rows(
        genre_model.untagged_artist_genre_model(spark, stored_dir, str(tmp_path))
    )
    assert [row[0] for row in scored] == sorted(
        {row[0] for row in artists} - training.keys()
    )
    assert all(
        (role == "held out") == (a in labels) and 0 <= s <= 1 for a, role, s in scored
    )
    held_out = {artist: score for artist, _, score in scored if artist in labels}
    auc = brute_force.area_under_curve([(held_out[a], labels[a]) for a in held_out])
    assert (
        auc
        >= brute_force.area_under_curve([(vote(a), labels[a]) for a in held_out]) - 0.05
    )
    metrics = read_csv_rows(tmp_path / "held_out_quality")[0]
    assert float(metrics["auc"]) == pytest.approx(auc, abs=1e-12)


def test_held_out_genres_do_not_leak_into_scores(spark, odd_dir):
    graph = network.read_graph(spark, odd_dir, network.ALL_GENRES).staged()

    def score_with_held_out_genre(genre: str) -> list[tuple]:
        genres = F.expr(f"if(id RLIKE '[0-9]$', array('{genre}'), genres)")
        retagged = replace(graph, vertices=graph.vertices.withColumn("genres", genres))
        return rows(genre_model.score_unknown_genres(retagged).select("id", "score"))

    assert score_with_held_out_genre("rap") == score_with_held_out_genre("folk")


def test_link_model_predicts_held_out_edges(spark, stored_dir):
    full_graph = network.read_graph(spark, stored_dir, network.ALL_GENRES).staged()
    edges = rows(full_graph.edges)
    random.Random(1).shuffle(edges)
    held_out_edges = edges[:200]
    train_neighbours = brute_force.build_adjacency(edges[200:])
    train_graph = replace(
        full_graph, edges=brute_force.as_graph(spark, train_neighbours).edges
    )

    model, metrics_df = link_model.fit_link_model(train_graph)
    suggestions = rows(link_model.suggest_partners(train_graph, model))
    pairs = {(artist, partner) for artist, _, partner, _ in suggestions}
    assert not any(a == b or b in train_neighbours.get(a, ()) for a, b in pairs)
    assert suggestions == sorted(suggestions, key=lambda row: (row[0], -row[3], row[1]))
    recall = np.mean([(a, b) in pairs or (b, a) in pairs for a, b, _ in held_out_edges])
    random_recall = 2 * link_model.SUGGESTIONS / full_graph.vertices.count()
    assert recall > 10 * random_recall
    assert metrics_df.first().auc > 0.75


def test_suggestions_match_brute_force_top_k(spark, odd_dir):
    graph = network.read_graph(spark, odd_dir, network.ALL_GENRES).staged()
    artists = graph.vertices.collect()
    tags = {
        row.id: [g.strip().lower() for g in row.genres if g.strip()] for row in artists
    }
    adj = brute_force.build_adjacency(graph.edges.collect(), tags)

    def score_candidates(artist: str) -> dict[str, float]:
        scores = {}
        for other in tags.keys() - adj[artist].keys() - {artist}:
            adamic_adar = sum(
                1 / math.log(len(adj[c])) for c in adj[artist] if c in adj[other]
            )
            shared_genres = len(set(tags[artist]) & set(tags[other]))
            popularity = math.log1p(len(adj[artist])) + math.log1p(len(adj[other]))
            scores[other] = 1 / (
                1 + math.exp(3 - 2 * adamic_adar - shared_genres - popularity / 2)
            )
        return scores

    model = LogisticModel(link_model.FEATURES, (-3.0, 2.0, 1.0, 0.5), n=0)
    suggestions = rows(link_model.suggest_partners(graph, model, k=4))
    for artist in tags:
        expected = score_candidates(artist)
        actual = {partner: score for a, _, partner, score in suggestions if a == artist}
        top_scores = sorted(expected.values(), reverse=True)[:4]
        assert list(actual.values()) == pytest.approx(top_scores, abs=1e-5)
        assert [expected[partner] for partner in actual] == pytest.approx(
            top_scores, abs=1e-5
        )


def test_suggestions_cover_all_artists_and_ignore_genre_order(spark, odd_dir, tmp_path):
    suggestions = rows(
        link_model.collaboration_link_model(spark, odd_dir, str(tmp_path / "out"))
    )
    artists = [row[0] for row in fetch(odd_dir, ARTIST_VERTICES)]
    adj = brute_force.build_adjacency(fetch(odd_dir, COLLABORATION_EDGES), artists)
    expected_counts = {
        artist: min(len(adj) - 1 - len(adj[artist]), 10) for artist in adj
    }
    assert Counter(row[0] for row in suggestions) == Counter(expected_counts)
    (metrics,) = read_csv_rows(tmp_path / "out" / "held_out_quality")
    assert 0 <= float(metrics["recall"]) <= 1

    tables = edge_case_tables(seed=1)
    entries = {
        id(e): e
        for batch in tables["artist_batches"]
        for e in batch["artists"] or []
        if e
    }
    for entry in entries.values():
        entry["genres"] = entry["genres"] and entry["genres"][::-1]
    reordered_dir = write_tables(tmp_path / "reordered", **tables)
    assert (
        rows(link_model.collaboration_link_model(spark, reordered_dir)) == suggestions
    )


def test_suggest_partners_does_not_broadcast_artist_tables(spark):
    def vertex_id_sql(expr: str) -> str:
        return f"lpad(string({expr}), 200, '0')"

    # Zero-padded IDs compress well on disk but are large in memory.
    range_df = spark.range(3000)
    genres_expr = "array(string(id div 4)) AS genres"
    cols = (
        f"{vertex_id_sql('id')} AS source",
        f"{vertex_id_sql('id + 1')} AS target",
        "1L AS weight",
    )
    graph = Graph(
        range_df.selectExpr(f"{vertex_id_sql('id')} AS id", genres_expr),
        range_df.filter("id % 3 < 2").selectExpr(*cols),
    )
    model = LogisticModel(link_model.FEATURES, (-3.0, 2.0, 1.0, 0.5), n=0)
    plan = executed_plan(link_model.suggest_partners(graph.staged(), model, k=2))
    assert not [
        line
        for line in plan.splitlines()
        if "BroadcastMode" in line and "string" in line
    ]
