"""Queries over a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Models exclude one fold of the documents from training, marked ``held_out``, so that their
accuracy can be measured on the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.backoff import backoff_scores
from tallyweave.llm.decontamination import with_leaks
from tallyweave.llm.hard_negatives import mine_hard_negatives
from tallyweave.llm.jaccard import near_duplicate_classes
from tallyweave.llm.language import train_dictionaries, with_language
from tallyweave.llm.manifest import build_manifest
from tallyweave.llm.mixing import with_copies, word_count
from tallyweave.llm.quality import MAX_EXAMPLES, train_quality_model, with_quality
from tallyweave.llm.samples import labelled_sample
from tallyweave.llm.scratch import materialize
from tallyweave.llm.suffix_index import remove_repeated_strings
from tallyweave.llm.token_store import write_token_store
from tallyweave.llm.tokenizing import Encoder
from tallyweave.llm.toxicity import train_toxicity_model, with_toxicity
from tallyweave.llm.winnowing import with_fingerprints
from tallyweave.sources.tables import table_path
from tallyweave.workspace import new_staging_path

DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
ANCHOR_INTERVAL = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic, after deobfuscating its words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("label"))
    )
    return _select_predictions(with_toxicity(docs["doc_id", "text"], model), held_out)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints: positions and hashes for copy detection."""
    return with_fingerprints(read_corpus_table(spark, data_dir, "documents"))[
        "doc_id", "marks"
    ]


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from corpus-wide counts."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive and unlabelled examples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    sample = labelled_sample(
        docs, positive_labels.select("doc_id", F.lit(1).alias("label")), MAX_EXAMPLES
    )
    positives = materialize(sample)
    model = train_quality_model(positives.rows, docs.filter(~held_out))
    positives.discard()
    return _select_predictions(with_quality(docs["doc_id", "text"], model), held_out)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document when sources are weighted 1, 2 and 3 in turn."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mix = with_copies(sizes.rows, SOURCE_WEIGHTS)
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    docs = read_corpus_table(spark, data_dir, "documents")["doc_id", "text"]
    annotated = with_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return annotated.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and list what is read back from it."""
    return store_and_list_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from the dictionary that compresses it best."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    scored = with_language(
        docs["doc_id", "text"], train_dictionaries(docs.filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of the five positives of every hundredth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return removal statistics per document."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the corpus and an inclusion proof for each document."""
    manifest = build_manifest(read_corpus_table(spark, data_dir, "documents"))
    proofs = manifest.proofs().selectExpr("id AS doc_id", "leaf", "subroot", "proof")
    return proofs.withColumn("root", F.lit(manifest.root).cast("string"))


def store_and_list_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The store is written to ``path`` or a new staging directory. The vocabulary is loaded from
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = path or new_staging_path(spark, "tokens")
    store = write_token_store(docs, Encoder(vocab_path, END_ID), path)
    return store.read(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
