"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenisation.

Each stage takes the session, the previous stage's output, and the input directory. Every stage
except the last preserves its input columns, regardless of their names. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, size, struct

from reconkit.llm import bpe, exact_dedup, mixing, quality, simhash
from reconkit.llm.tables import read_vocabulary, table, read_training_labels
from reconkit.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts."""
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    return model.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by tempered weights and drop excess rows. Null is its own source."""
    return mixing.mix(docs, mixing.compute_tempered_weights(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, mixture ``position`` and token ``ids`` (empty for null text).

    ``n_tokens`` is the token count, and ``n_bytes`` is the decoded length in bytes.
    """
    vocabulary = read_vocabulary(spark)
    ids = col("ids")
    texts = mixing.with_stored_position(docs.select("doc_id", "text"))
    texts = texts.select(struct("doc_id", "position").alias("place"), "text")
    return bpe.encode(texts, vocabulary, id_col="place").select(
        "place.*",
        ids,
        size(ids).cast("long").alias("n_tokens"),
        octet_length(bpe.decode_token_ids(ids, vocabulary))
        .cast("long")
        .alias("n_bytes"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage.

    When a stage finishes, its temporary files and the previous stage's output are deleted.
    """
    docs = table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        if previous_dir is not None:
            previous_dir.delete()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs
