"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from reconkit.llm import (
    bpe,
    exact_dedup,
    hamming_search,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from reconkit.llm.columns import text_or_empty
from reconkit.llm.page_labels import is_junk_page
from reconkit.llm.tables import (
    is_held_out,
    read_vocabulary,
    table,
    read_training_labels,
)
from reconkit.llm.url_filter import Rule, classify_urls
from reconkit.scratch import materialize

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(model.score(docs), "quality", quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the spans of its offending sentences."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    spans = transform(
        "offending", lambda span: concat_ws("-", span["start"], span["end"])
    )
    scored = model.score(docs).withColumn("offending_spans", array_join(spans, ","))
    return _select_predictions(scored, "toxic", toxicity.THRESHOLD, "offending_spans")


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    text = text_or_empty("text")
    records = table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        materialize(records), shards, col("size"), "text_hash"
    )
    return assigned.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_stride``.

    Neighbours are ranked by the Hamming distance between sign bits.
    """
    vectors = table(spark, data_dir, "embeddings")
    num_bits = max(1, vectors.agg(F.max(size("embedding"))).first()[0] or 0)
    items = vectors.withColumn(
        "code", hamming_search.encode_sign_bits(col("embedding"), num_bits)
    )
    queries = items.filter(col("vec_id") % query_stride == 0)
    return hamming_search.find_nearest_neighbours(
        items, queries, num_bits, k, id_col="vec_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and remaining-text digest."""
    docs = table(spark, data_dir, "documents")
    deduped = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights large sources."""
    docs = table(spark, data_dir, "documents")
    return mixing.schedule_mixture(docs, mixing.compute_tempered_weights(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to the junk rate of its URL template."""
    return classify_urls(
        table(spark, data_dir, "pages"), is_junk_page(col("html")), URL_RULES
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(spark, tokenizer_dir)
    ids = col("ids")
    return bpe.encode(table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(bpe.decode_token_ids(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained copy and the number of exact copies for each document."""
    duplicates = exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for a query that can be expressed in SQL.

    The SQL expects views named after the input tables.
    """
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _select_predictions(
    scored: DataFrame, label: str, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(label).alias("held_out"), "score", predicted, *extra_cols
    )
