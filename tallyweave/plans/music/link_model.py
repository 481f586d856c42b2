"""Recommend collaborators to artists using a link prediction model.

Artists belong to *groups*: the neighbours of a given artist, or the artists in a given genre.
The model is additive in a pair's shared groups and in the log-degrees of the two artists. This
lets ``top_partners`` compute the exact top-k suggestions for every artist without scoring all
pairs around a hub or within a large genre.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.functions.arrays import non_empty_values
from tallyweave.functions.text import normalize_text
from tallyweave.graph.model import Graph
from tallyweave.models.logistic import LogisticModel, fit_logistic
from tallyweave.models.quality import evaluate_scores
from tallyweave.operators.joins import lookup, with_totals
from tallyweave.operators.partners import top_partners
from tallyweave.plans.music.network import ALL_GENRES, read_graph
from tallyweave.sources.csv_files import export_csv
from tallyweave.workspace import (
    run_with_metrics,
    new_staging_path,
    run_concurrently,
    stage,
    without_estimated_broadcasts,
)

log = logging.getLogger(__name__)

SUGGESTIONS = 10
FEATURES = ("shared_collaborators", "shared_genres", "popularity")

_IS_HIDDEN_EDGE = "(pmod(xxhash64(source, target), 5) = 0)"
_IS_TEST_PAIR = "(pmod(xxhash64(target, source), 4) = 0)"
_ARTISTS_PER_BUCKET = 64
# Scores are fixed-point log-odds (integer millionths), so sums and ties don't depend on task order.
_FIXED_POINT_SCALE = 1_000_000


def fit_link_model(graph: Graph) -> tuple[LogisticModel, DataFrame]:
    """Fit a classifier of collaborations versus negative samples; return it and its test metrics.

    20% of edges are hidden to simulate future collaborations, so their features come from the
    remaining graph. 25% of all examples are held out as a test set. While any coefficient is
    negative, the feature with the lowest one is dropped and the model is refitted.
    """
    graph = _with_shuffle_join_hints(graph)
    observed_graph = _drop_hidden_edges(graph)
    artists, metrics = run_with_metrics(
        stage, _build_artist_profiles(observed_graph), count=F.count("*")
    )
    positives = graph.edges.filter(_IS_HIDDEN_EDGE).selectExpr(
        "source", "target", "true AS linked"
    )
    sampled_pairs = _sample_negative_pairs(artists, metrics["count"])
    negatives = sampled_pairs.join(graph.edges, ["source", "target"], "left_anti")
    pairs = positives.union(negatives.withColumn("linked", F.lit(False)))
    examples = stage(_pair_features(pairs, observed_graph, artists))

    features = list(FEATURES)
    while True:
        model = fit_logistic(
            examples.filter(f"NOT {_IS_TEST_PAIR}"), features, "linked", ridge=1.0
        )
        coefs = _feature_coefficients(model)
        if min(coefs.values()) >= 0:
            break
        features.remove(min(coefs, key=coefs.get))
    test_scores = examples.filter(_IS_TEST_PAIR).withColumn(
        "score", model.probability()
    )
    return model, evaluate_scores(test_scores, "score", "linked")


def suggest_partners(
    graph: Graph, model: LogisticModel, k: int = SUGGESTIONS
) -> DataFrame:
    """Return each artist's top ``k`` new partners as ``artist_id, position, partner_id, score``.

    ``score`` is the predicted probability that the pair is a collaboration rather than a negative
    sample. All artists are candidates, so one who shares no groups gets the highest-degree
    artists. A model fitted without usable training data scores every pair 0.5.
    """
    coefs = _feature_coefficients(model)
    if min(coefs.values()) < 0:
        raise ValueError(
            "partners can be ranked only by a model without negative coefficients"
        )
    graph = _with_shuffle_join_hints(graph)
    intercept = model.coefficients[0] if model.coefficients else 0.0
    collaborator_coef, genre_coef, popularity_coef = (
        coefs[name] * _FIXED_POINT_SCALE for name in FEATURES
    )
    prior_expr = f"bigint({popularity_coef}D * log1p(degree)) AS prior"
    artists = stage(_build_artist_profiles(graph).selectExpr("*", prior_expr))
    priors = artists.select("id", "prior")

    arcs = lookup(graph.arcs(), artists.select("id", "degree"), ["id"]).filter(
        "degree > 1"
    )
    neighbour_groups = lookup(arcs, priors, {"neighbour": "id"}).selectExpr(
        "'artist ' || id AS group",
        "neighbour AS member",
        f"bigint({collaborator_coef}D / ln(degree)) AS weight",
        "prior",
    )
    # Add a singleton group per artist so that artists with no other group are still included.
    groups_expr = "explode(array_append(transform(genres, genre -> 'genre ' || genre), 'alone ' || id))"
    genre_groups = artists.selectExpr(
        groups_expr, "id", f"bigint({genre_coef}D)", "prior"
    )
    existing_pairs = graph.arcs().selectExpr("id AS member", "neighbour AS partner")
    suggestions = top_partners(
        neighbour_groups.union(genre_groups), k, exclude=existing_pairs, strangers=True
    )
    return lookup(suggestions, priors, {"member": "id"}).selectExpr(
        "member AS artist_id",
        "position",
        "partner AS partner_id",
        f"1 / (1 + exp(-(score + prior) / {_FIXED_POINT_SCALE} - {intercept}D)) AS score",
    )


def held_out_recall(
    graph: Graph, model: LogisticModel, k: int = SUGGESTIONS
) -> DataFrame:
    """Compute ``recall`` at ``k``: the fraction of held-out collaborators that are suggested."""
    graph = _with_shuffle_join_hints(graph)
    test_arcs = replace(
        graph, edges=graph.edges.filter(f"{_IS_HIDDEN_EDGE} AND {_IS_TEST_PAIR}")
    ).arcs()
    suggestions = suggest_partners(_drop_hidden_edges(graph), model, k)
    joined = lookup(
        test_arcs, suggestions, {"id": "artist_id", "neighbour": "partner_id"}
    )
    return joined.selectExpr("avg(double(position IS NOT NULL)) AS recall")


def collaboration_link_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the ten most likely new collaborators for each artist."""
    graph = read_graph(spark, data_dir, ALL_GENRES).staged()
    model, evaluation = fit_link_model(graph)
    path = f"{output_dir or new_staging_path(spark, 'link-model')}/held_out_quality"
    suggestions, metrics = run_concurrently(
        spark,
        lambda: stage(suggest_partners(graph, model)),
        lambda: export_csv(
            with_totals(evaluation, held_out_recall(graph, model)), path
        ).first(),
    )
    log.info("link model on held-out pairs: %s", metrics)
    return suggestions


def _with_shuffle_join_hints(graph: Graph) -> Graph:
    """Avoid broadcasting through the driver, as nearly every table scales with the artist count."""
    return Graph(
        *map(without_estimated_broadcasts, (graph.vertices, graph.edges)), graph.by
    )


def _drop_hidden_edges(graph: Graph) -> Graph:
    return replace(graph, edges=graph.edges.filter(f"NOT {_IS_HIDDEN_EDGE}"))


def _feature_coefficients(model: LogisticModel) -> dict[str, float]:
    """Map each of ``FEATURES`` to its coefficient, or to 0 if the model does not use it."""
    return dict.fromkeys(FEATURES, 0.0) | dict(
        zip(model.features, (model.coefficients or ())[1:])
    )


def _build_artist_profiles(graph: Graph) -> DataFrame:
    """Return each artist's degree and distinct genres, normalized for case and whitespace."""
    genres = non_empty_values(
        F.transform("genres", lambda genre: normalize_text(genre))
    )
    vertices = graph.with_degrees().vertices
    return vertices.select("id", "degree", F.array_distinct(genres).alias("genres"))


def _sample_negative_pairs(artists: DataFrame, artist_count: int) -> DataFrame:
    """Sample about one pair per artist by pairing consecutive rows within small hash buckets."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(artist_count // _ARTISTS_PER_BUCKET + 1))
    next_id = F.lead("id").over(Window.partitionBy(bucket).orderBy(F.hash("id"), "id"))
    pairs = artists.select("id", next_id.alias("other")).dropna()
    return pairs.selectExpr(
        "least(id, other) AS source", "greatest(id, other) AS target"
    )


def _pair_features(pairs: DataFrame, graph: Graph, artists: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for the given pairs.

    Common neighbours are weighted by inverse log-degree (Adamic and Adar 2003). They are found by
    expanding from the lower-degree endpoint of each pair.
    """
    for endpoint in ("source", "target"):
        pairs = lookup(
            pairs,
            artists.toDF("id", f"{endpoint}_degree", f"{endpoint}_genres"),
            {endpoint: "id"},
        )
    oriented_pairs = pairs.selectExpr(
        "source",
        "target",
        "if(source_degree <= target_degree, source, target) AS id",
        "if(source_degree <= target_degree, target, source) AS far",
    )
    arcs = graph.arcs().drop("weight")
    common_neighbours = oriented_pairs.join(arcs, "id").join(
        arcs.toDF("far", "neighbour"), ["far", "neighbour"]
    )
    adamic_adar = (
        lookup(common_neighbours, artists, {"neighbour": "id"})
        .groupBy("source", "target")
        .agg(
            F.expr(
                f"sum(bigint({_FIXED_POINT_SCALE} / ln(degree))) / {_FIXED_POINT_SCALE} AS shared"
            )
        )
    )
    return pairs.join(adamic_adar, ["source", "target"], "left").selectExpr(
        "source",
        "target",
        "linked",
        "coalesce(shared, 0) AS shared_collaborators",
        "double(size(array_intersect(source_genres, target_genres))) AS shared_genres",
        "log1p(source_degree) + log1p(target_degree) AS popularity",
    )
