import zlib

import numpy as np
import pytest

from reconkit.llm import queries, toxicity
from reconkit.llm.tables import read_training_labels
from reconkit.llm.training import sigmoid
from tests.llm.corpus import documents, edge_case_rows, generate_prose
from tests.support import row_multiset, make_df, collect_rows, sorted_column_values

pytestmark = pytest.mark.concurrent

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["zorgle", "quaxwit", "émblix"]


def toxic_text(seed: int) -> str:
    return f"{generate_prose(seed, 60)} Ba {INSULTS[seed % 3]} ce. {generate_prose(-seed, 60)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, toxic_text(n) if n % 5 == 0 else generate_prose(n)) for n in range(300)]
    labels = make_df(spark, [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA)
    return toxicity.fit_toxicity_model(
        documents(spark, rows + edge_case_rows()), labels
    )


def test_noisy_or_returns_probability_of_any_positive_instance():
    logits = np.log(np.array([0.5, 0.2, 0.9]) / np.array([0.5, 0.8, 0.1]))
    assert toxicity.noisy_or(logits, np.array([0, 0, 2]), 3) == pytest.approx(
        [0.6, 0, 0.9]
    )


def test_toxic_sentence_offsets_are_in_code_points(spark, model):
    text = f"Né 😀 ba. You “ÉMBLIX”, di!\n{generate_prose(900)} Such a zorgle"
    result = model.score(documents(spark, [(1, text)])).first()
    assert [span.text for span in result.offending] == [
        "You “ÉMBLIX”, di!",
        "Such a zorgle",
    ]
    assert all(text[span.start : span.end] == span.text for span in result.offending)
    non_toxic_probability = np.prod([1 - span.score for span in result.offending])
    assert result.score == pytest.approx(1 - non_toxic_probability, abs=1e-4)


def test_long_documents_cause_no_false_negatives_or_false_positives(spark, model):
    clean_text = generate_prose(901, 60_000)
    docs = documents(spark, [(1, clean_text), (2, f"{clean_text} A quaxwit.")])
    non_toxic, toxic = model.score(docs).orderBy("doc_id").collect()
    assert non_toxic.score < 0.01 and non_toxic.offending == []
    assert toxic.score > 0.9 and [span.start for span in toxic.offending] == [
        len(clean_text) + 1
    ]


def test_rare_co_occurring_term_scores_as_toxic_in_isolation():
    # Term 0 occurs in 50 toxic documents. Term 1 occurs in the first of those and three times in an extra one.
    terms = np.array([0] * 50 + [1] * 4)
    bags = np.array([*range(50), 0, 50, 50, 50])
    weights = toxicity.train(terms, np.arange(54), bags, np.ones(51), 2, steps=400)
    assert (sigmoid(toxicity.BASE_LOGIT + weights) > 0.98).all()


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored = collect_rows(
        model.score(documents(spark, edge_case_rows())).select("text", "score")
    )
    assert len(scored) == len(edge_case_rows())
    assert all(0 <= score < toxicity.THRESHOLD for _, score in scored)
    assert all(score == 0 for text, score in scored if not (text or "").strip())
    assert model.score(documents(spark, [(1, None)])).first().score == 0
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_model_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, toxic_text(1))])
    untrained_model = toxicity.fit_toxicity_model(
        docs, make_df(spark, labels, LABEL_SCHEMA)
    )
    assert untrained_model.score(docs).first().score < 0.001


@pytest.mark.parametrize(
    ("label", "folds", "held_out"), [("quality", 5, 0), ("toxic", 4, 2)]
)
def test_held_out_labels_are_excluded_from_training(
    spark, data_dirs, label, folds, held_out
):
    doc_ids = sorted_column_values(
        read_training_labels(spark, data_dirs["small"], label), "doc_id"
    )
    assert {zlib.crc32(b"%d" % doc_id) % folds for doc_id in doc_ids} == set(
        range(folds)
    ) - {held_out}


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dirs):
    labels = spark.read.parquet(f"{data_dirs['medium']}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, data_dirs["medium"]).filter("held_out")
    confusion_matrix = row_multiset(
        scored_df.join(labels, "doc_id").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
