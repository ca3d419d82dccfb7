from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from reconkit.llm import exact_dedup, queries
from tests.llm.corpus import (
    LOWER_CASE,
    assert_matches_sql,
    documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import LARGE_TABLE_SETTINGS, row_multiset, session_with

pytestmark = pytest.mark.concurrent

ROWS = [
    *(
        (doc_id, generate_prose(doc_id % 40) if doc_id % 3 else "The Hot text")
        for doc_id in range(300)
    ),
    (300, "the hot TEXT"),
    (301, "the hot text "),
    (302, "É"),
    (303, "é"),
    *edge_case_rows(),
]


def duplicate_groups(rows: list[tuple]) -> list[list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER_CASE)].append(doc_id)
    return [
        sorted(ids, key=lambda x: -1 if x is None else x) for ids in groups.values()
    ]


@pytest.mark.parametrize(
    "digest",
    [exact_dedup.sha256, lambda text: length(text) % 3],
    ids=["sound", "colliding"],
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    docs = documents(session_with(spark, LARGE_TABLE_SETTINGS), ROWS)
    actual = exact_dedup.find_exact_duplicates(
        docs, copies_per_salt=10, digest=digest
    ).drop("digest")
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in duplicate_groups(ROWS)
        for doc_id in ids
    ]
    assert row_multiset(actual) == row_multiset(expected)


def test_dedup_keeps_one_unmodified_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped = exact_dedup.drop_exact_duplicates(docs, copies_per_salt=10)
    assert deduped.columns == docs.columns and not row_multiset(deduped) - row_multiset(
        docs
    )
    assert row_multiset(deduped.select("doc_id")) == row_multiset(
        [(ids[-1],) for ids in duplicate_groups(ROWS)]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_sql(queries.exact_copies, spark, data_root / "sf0.01")
