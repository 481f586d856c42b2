"""Pipeline that turns raw documents into a training-ready token store.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return document rows unmodified, preserving the input schema. Handling of null,
empty and duplicate rows depends on the underlying operators and is documented per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm.decontamination import without_leaks
from tallyweave.llm.jaccard import deduplicate_documents
from tallyweave.llm.language import filter_identified, train_dictionaries
from tallyweave.llm.mixing import mix
from tallyweave.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    store_and_list_tokens,
)
from tallyweave.llm.scratch import with_small_arrow_batches, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    Dictionaries are trained on the input's ``lang`` labels; without any, the result is empty.
    """
    docs = with_small_arrow_batches(docs)
    return filter_identified(docs, train_dictionaries(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and one row per non-null id."""
    return deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Documents with null or empty text never match and are kept.
    """
    return without_leaks(
        with_small_arrow_batches(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Documents with null or empty text have zero weight and are kept exactly once.
    """
    return mix(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to a token store in the shared directory and return its listing.

    Duplicates are preserved. Null or empty text is stored as just the end-of-document token id.
    """
    return store_and_list_tokens(with_small_arrow_batches(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
