import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reconkit.llm import quality, queries
from reconkit.llm.slabs import SpanHasher
from reconkit.llm.training import sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_prose
from tests.support import row_multiset, make_df, collect_rows

pytestmark = pytest.mark.concurrent

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic spam passage that makes an otherwise good document low quality.
JUNK = " BUY!! NOW$$$" * 45 + " "


def low_quality_text(seed: int) -> str:
    return generate_prose(seed, 190) + JUNK + generate_prose(-seed, 60)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, low_quality_text(n) if n % 3 == 0 else generate_prose(n, 20 + 3 * n))
        for n in range(120)
    ]
    labels = make_df(spark, [(n, int(n % 3 > 0)) for n in range(120)], LABEL_SCHEMA)
    return quality.fit_quality_model(documents(spark, rows), labels, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = quality.Bags(np.array([3, 1, 4]), rng.normal(size=(8, 5)))
    labels = np.array([1, 0, 1])
    initial_weights = quality.train(bags, labels, steps=0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    weights["spread"] = initial_weights["spread"]

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = quality.GatedAttention(
            {**weights, name: weights[name] + delta}, bags
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        quality.GatedAttention(weights, bags).gradients(labels).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        )


def test_passage_features_cover_every_word_and_are_batch_independent():
    texts = [
        generate_prose(1, 640),
        *EDGE_CASE_TEXTS[:6],
        EDGE_CASE_TEXTS[-1],
        generate_prose(2, 70),
    ]
    bags = quality.extract_passage_features(pa.array(texts), SpanHasher())
    word_counts = bags.sum(np.round(bags.measures[:, 0] ** 2 * quality.PASSAGE_WORDS))
    assert word_counts.tolist() == [
        len((text or "").encode().split()) for text in texts
    ]
    unbatched = [
        quality.extract_passage_features(pa.array([text], "string"), SpanHasher())
        for text in texts
    ]
    assert np.array_equal(
        bags.measures, np.concatenate([bag.measures for bag in unbatched])
    )


def test_attention_identifies_low_quality_passage_in_unseen_document(spark, model):
    docs = documents(spark, [(1, low_quality_text(500)), (2, generate_prose(501, 340))])
    low_quality, high_quality = model.score(docs).orderBy("doc_id").collect()
    assert low_quality.score < quality.THRESHOLD < high_quality.score
    assert len(low_quality.attention) == 6 and sum(
        low_quality.attention
    ) == pytest.approx(1)
    assert sum(low_quality.attention[3:5]) > 0.8


def test_scores_edge_case_rows_and_rejects_blank_text(spark, model):
    docs = documents(spark, edge_case_rows())
    scored = collect_rows(model.score(docs).select("text", "score"))
    assert len(scored) == len(edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scored)
    assert all(score == 0 for text, score in scored if not (text or "").strip())
    filtered_df = model.keep_good(docs)
    assert filtered_df.schema == docs.schema
    assert row_multiset(filtered_df.select("text")) == row_multiset(
        [(text,) for text, score in scored if score >= 0.3]
    )


def test_model_without_training_data_scores_one_half(spark):
    untrained_model = quality.fit_quality_model(
        documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        untrained_model.score(documents(spark, [(1, generate_prose(1))])).first().score
        == 0.5
    )
    assert untrained_model.score(documents(spark, [])).collect() == []


def test_training_sample_respects_limits_and_skips_unusable_rows(spark):
    docs = documents(
        spark, [*((n, "ten bytes.") for n in range(40)), (0, "ten bytes."), (40, " ")]
    )
    rows = [*((n, 0) for n in range(1, 41)), (0, None), (1, 1), (None, 1), (99, 1)]
    labels = make_df(spark, rows, LABEL_SCHEMA)
    full_sample_df = sample_labelled_documents(docs, labels, "quality", 100, 1000)
    assert tuple(full_sample_df.agg(count("*"), F.sum("label")).first()) == (39, 1)
    assert 0 < sample_labelled_documents(docs, labels, "quality", 7, 1000).count() <= 7
    assert sample_labelled_documents(docs, labels, "quality", 100, 55).count() == 5


def test_held_out_accuracy_meets_threshold(spark, data_dirs):
    labels = spark.read.parquet(f"{data_dirs['small']}/labels.parquet")
    scored_df = queries.quality_scores(spark, data_dirs["small"]).filter("held_out")
    is_correct = (col("predicted") == col("quality")).cast("int")
    assert scored_df.join(labels, "doc_id").agg(avg(is_correct)).first()[0] >= 0.97
