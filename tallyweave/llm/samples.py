"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import select_id_and_text
from tallyweave.llm.scratch import materialize

# Oversample by this factor so that the hash filter rarely returns too few rows.
OVERSAMPLE_FACTOR = 1.25


def draw(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def presample_by_hash(
    df: DataFrame, key: str, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample somewhat more than ``max_rows`` rows by the hash of ``key``, added as ``draw``."""
    total_rows = df.count() if total_rows is None else total_rows
    fraction = OVERSAMPLE_FACTOR * max_rows / max(total_rows, 1)
    return df.withColumn("draw", draw(key)).filter(F.col("draw") < fraction)


def bottom_k_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest ``draw``, in ascending order."""
    return df.distinct().orderBy("draw").limit(max_rows)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``weight`` for at most ``max_per_label`` documents per label.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other labels and null ids are ignored, and
    a document with both labels is an example of each. The weight is the number of labelled
    documents that an example represents. If an id has several texts, the maximum is used.
    The sampled ids are bounded, so they can safely be broadcast to avoid shuffling the corpus.
    """
    distinct_labels = (
        labels.select("doc_id", F.col("label").cast("int")).dropna().distinct()
    )
    label_counts = {
        f"label_{label}": F.count_if(F.col("label") == label) for label in (0, 1)
    }
    table = materialize(distinct_labels, **label_counts)

    def sample_ids(label: int) -> DataFrame:
        weight = max(table.found[f"label_{label}"] / max_per_label, 1.0)
        ordered = table.rows.filter(F.col("label") == label).orderBy(
            draw("doc_id"), "doc_id"
        )
        return ordered.limit(max_per_label).withColumn("weight", F.lit(weight))

    examples = select_id_and_text(docs).join(
        F.broadcast(sample_ids(0).union(sample_ids(1))), "doc_id"
    )
    deduplicated = examples.groupBy("doc_id", "label", "weight").agg(
        F.max("text").alias("text")
    )
    return deduplicated.drop("doc_id")
