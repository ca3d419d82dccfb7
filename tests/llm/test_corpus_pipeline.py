import pytest
from pyspark.sql.functions import octet_length

import corpus_pipeline
from reconkit.llm import mixing
from reconkit.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows
from tests.support import row_multiset, losing_shuffle_output

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, data_dirs) -> list:
    """Run the stages in sequence and return the input documents followed by each stage's output."""
    dfs = [spark.read.parquet(f"{data_dirs['small']}/documents.parquet")]
    for stage in STAGES.values():
        dfs.append(materialize(stage(spark, dfs[-1], data_dirs["small"])))
    return dfs


def test_filter_stages_drop_some_rows_without_modifying_any(results):
    for before, after in zip(results, results[1:-1]):
        assert after.dtypes == before.dtypes and not row_multiset(after) - row_multiset(
            before
        )
        assert 0.75 * before.count() < after.count() < before.count()


def test_first_stage_filters_out_low_quality_documents(spark, data_dirs, results):
    labels = spark.read.parquet(f"{data_dirs['small']}/labels.parquet")
    before, after = (
        row_multiset(docs.join(labels, "doc_id").select("quality"))
        for docs in results[:2]
    )
    assert after[(1,)] >= 0.99 * before[(1,)] and after[(0,)] <= 0.05 * before[(0,)]


def test_last_stage_encodes_all_mixed_documents(results):
    sizes = results[-2].select("doc_id", octet_length("text"))
    assert row_multiset(results[-1].select("doc_id", "n_bytes")) == row_multiset(sizes)


def test_tokenization_preserves_mixture_order(results):
    mixed = mixing.mix(results[-3], mixing.compute_tempered_weights(results[-3]))
    expected = list(enumerate(row.doc_id for row in mixed.collect()))
    assert row_multiset(results[-1].select("position", "doc_id")) == row_multiset(
        expected
    )


def test_result_is_unchanged_by_repeated_shuffle_output_loss(spark, data_dirs, results):
    with losing_shuffle_output(spark):
        actual = corpus_pipeline.run(spark, data_dirs["small"])
    assert row_multiset(actual.drop("ids")) == row_multiset(results[-1].drop("ids"))


@pytest.mark.concurrent
@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dirs, name, is_empty):
    rows = [(*row, [None, "a"][i % 2]) for i, row in enumerate(edge_case_rows())]
    docs = documents(
        spark, [] if is_empty else rows, "doc_id long, text string, source string"
    )
    result = STAGES[name](spark, docs, data_dirs["small"]).toArrow()
    assert (result.num_rows == 0) == is_empty
    if STAGES[name] is not corpus_pipeline.tokenise:
        assert result.schema.names == docs.columns and not row_multiset(
            result
        ) - row_multiset(docs)
