"""Predict from the collaboration graph whether an artist without genre tags is hip-hop."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import join_tags
from tallyweave.graph.model import Graph
from tallyweave.models.logistic import fit_logistic
from tallyweave.models.quality import evaluate_scores
from tallyweave.operators.joins import lookup
from tallyweave.plans.music.artists import is_hip_hop
from tallyweave.plans.music.network import ALL_GENRES, read_graph
from tallyweave.sources.csv_files import export_csv
from tallyweave.workspace import new_staging_path, stage

log = logging.getLogger(__name__)

# ``yes`` and ``no`` count the hip-hop and non-hip-hop neighbours in the training set.
_FEATURES = {
    "share": "coalesce(try_divide(yes, yes + no), 0.5D)",
    "odds": "ln((yes + 1) / (no + 1))",
    "track_odds": "ln((yes_tracks + 1) / (no_tracks + 1))",
    "second_hand_odds": "ln((second_yes + 0.5D) / (second_no + 0.5D))",
}


def score_unknown_genres(graph: Graph) -> DataFrame:
    """Return ``id, role, hip_hop, score`` for the non-training artists of an unfiltered graph.

    Tagged artists whose id ends in a digit are "held out": they are scored like the "untagged"
    ones, and their labels never leak into any score. A logistic regression is trained on the
    remaining tagged artists, using the labels of one- and two-hop neighbours as features.
    """
    role = (
        F.when(join_tags("genres") == "", "untagged")
        .when(F.col("id").rlike(r"[0-9]\z"), "held out")
        .otherwise("training")
    )
    artists = graph.vertices.select(
        "id", role.alias("role"), is_hip_hop().alias("hip_hop")
    )
    labels = artists.selectExpr("id", "if(role = 'training', hip_hop, NULL) AS label")
    label_counts = artists.join(
        _count_neighbour_labels(graph, labels), "id", "left"
    ).fillna(0)
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    features = stage(label_counts.selectExpr("id", "role", "hip_hop", *feature_exprs))
    model = fit_logistic(
        features.filter("role = 'training'"), list(_FEATURES), "hip_hop", ridge=1.0
    )
    scoring_set = features.filter("role != 'training'")
    return scoring_set.select(
        "id", "role", "hip_hop", model.probability().alias("score")
    )


def untagged_artist_genre_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each untagged artist's hip-hop probability and evaluate on held-out artists."""
    scores = score_unknown_genres(read_graph(spark, data_dir, ALL_GENRES).staged())
    evaluation = evaluate_scores(scores.filter("role = 'held out'"), "score", "hip_hop")
    path = f"{output_dir or new_staging_path(spark, 'genre-model')}/held_out_quality"
    metrics = export_csv(evaluation, path).first()
    log.info("genre model on held-out artists: %s", metrics)
    return scores.selectExpr("id AS artist_id", "role", "score")


def _count_neighbour_labels(graph: Graph, labels: DataFrame) -> DataFrame:
    """Aggregate the known labels one and two hops from each artist, excluding their own label.

    The second hop reuses each neighbour's counts to avoid enumerating paths through hubs.
    """
    arcs = lookup(graph.arcs(), labels, {"neighbour": "id"})
    one_hop = arcs.groupBy("id").agg(
        F.expr("count_if(label) AS yes"),
        F.expr("count_if(NOT label) AS no"),
        F.expr("sum(if(label, weight, 0)) AS yes_tracks"),
        F.expr("sum(if(NOT label, weight, 0)) AS no_tracks"),
    )
    two_hop = lookup(arcs, one_hop, ["id"]).selectExpr(
        "neighbour AS id",
        "yes - int(label IS TRUE) AS yes",
        "no - int(label IS FALSE) AS no",
    )
    two_hop_aggs = [
        F.expr(
            f"double(sum(CAST({label} / (yes + no + 1) AS DECIMAL(8, 6)))) AS second_{label}"
        )
        for label in ("yes", "no")
    ]
    return one_hop.join(two_hop.groupBy("id").agg(*two_hop_aggs), "id")
