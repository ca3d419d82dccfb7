"""Test every query on empty tables and on tables with nulls, duplicates and column name collisions."""

import pytest

from reconkit.llm import queries
from reconkit.llm.__main__ import main
from tests.llm.corpus import documents, edge_case_rows

pytestmark = pytest.mark.concurrent

DOCUMENTS = [(*row, [None, "a"][n % 2]) for n, row in enumerate(edge_case_rows())]
LABELS = [(n, n % 2, n % 3 // 2) for n in range(9000, 9009)]
LABELS += [(None, 1, 1), (9100, None, None)] * 2
# Synthetic test data.
PAGES = [(1, "https://a.test/b", "<p>text")] * 2
PAGES += [(None, None, None), (2, "", ""), (3, "://", "<")]
VECTORS = [(0, [1.0, None])] * 2 + [
    (100, None),
    (200, []),
    (None, [1.0]),
    (7, [-1.0] * 70),
]

TABLES = {
    "documents": (DOCUMENTS, "doc_id long, text string, source string"),
    "labels": (LABELS, "doc_id long, quality int, toxic int"),
    "pages": (PAGES, "page_id long, url string, html string"),
    "embeddings": (VECTORS, "vec_id long, embedding array<float>"),
}
ROW_COUNTS = {
    "quality_scores": len(DOCUMENTS),
    "toxicity_scores": len(DOCUMENTS),
    "shard_assignments": len(DOCUMENTS),
    "deduplicated_lines": len(DOCUMENTS),
    "source_mixture": len(DOCUMENTS),
    "near_duplicates": len(DOCUMENTS),
    "token_round_trip": len(DOCUMENTS),
    "exact_copies": len(DOCUMENTS),
    "url_verdicts": len(PAGES),
    "nearest_embeddings": 2,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in TABLES.items():
        documents(spark, rows, schema).write.parquet(
            str(root / "odd" / f"{name}.parquet")
        )
        documents(spark, [], schema).write.parquet(
            str(root / "empty" / f"{name}.parquet")
        )
    return root


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("name", ROW_COUNTS)
def test_query_returns_expected_row_count(spark, folders, name, kind):
    result = getattr(queries, name)(spark, str(folders / kind)).toArrow()
    assert result.num_rows == (ROW_COUNTS[name] if kind == "odd" else 0)


def test_cli_writes_query_result(spark, folders):
    main(["exact_copies", str(folders / "odd"), str(folders / "copies")])
    assert spark.read.parquet(str(folders / "copies")).count() == len(DOCUMENTS)
