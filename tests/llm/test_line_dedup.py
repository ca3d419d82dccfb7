import math
import re

import pytest

from reconkit.llm import line_dedup, queries
from tests.llm.corpus import (
    LOWER_CASE,
    assert_matches_sql,
    documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import LARGE_TABLE_SETTINGS, row_multiset, collect_rows, session_with

pytestmark = pytest.mark.concurrent

FOOTER = "All rights reserved"


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalise(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(LOWER_CASE)

    ranked = [
        (math.inf if n is None else n, n, (text or "").split("\n")) for n, text in rows
    ]
    min_rank = {}
    for rank, _, lines in ranked:
        min_rank.update(
            {
                normalise(line): min(rank, min_rank.get(normalise(line), rank))
                for line in lines
            }
        )
    results = []
    for rank, doc_id, lines in ranked:
        kept_lines = [
            line
            for line in lines
            if len(normalise(line)) < 10 or min_rank[normalise(line)] == rank
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def test_bitmaps_are_run_length_encoded_starting_with_kept_lines(spark):
    rows = [
        (1, f"{FOOTER}\nshort\n{FOOTER}"),
        (2, f"\t{FOOTER.upper()}\r\n{FOOTER}\nshort\n\nits own long line"),
        (3, f"😀😀😀😀😀😀😀😀😀\n{FOOTER}"),
        (4, "😀😀😀😀😀😀😀😀😀"),
        (5, FOOTER),
    ]
    bitmaps = line_dedup.build_keep_bitmaps(documents(spark, rows)).orderBy("doc_id")
    assert collect_rows(bitmaps.select("n_lines", "n_dropped", "keep_runs")) == [
        (3, 0, [3]),
        (5, 2, [0, 2, 3]),
        (2, 1, [1, 1]),
        (1, 0, [1]),
        (1, 1, [0, 1]),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_SETTINGS], ids=["plain", "hot lines in pieces"]
)
def test_deduplicated_text_matches_brute_force(spark, settings):
    rows = [
        (n, f"{generate_prose(n % 25)}\n{FOOTER}\n{generate_prose(n)}\n")
        for n in range(80, 0, -1)
    ]
    rows += [*edge_case_rows(), (9999, f"{FOOTER}\nx\n" * 20_000)]
    docs = documents(session_with(spark, settings), rows)
    result_df = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    assert row_multiset(result_df.drop("keep_runs")) == row_multiset(brute_force(rows))


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_SETTINGS], ids=["plain", "hot lines in pieces"]
)
def test_plan_range_partitions_line_hashes_and_has_no_python_udfs(spark, settings):
    docs = documents(session_with(spark, settings), [(n, FOOTER) for n in range(20)])
    plan = (
        line_dedup.build_keep_bitmaps(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "rangepartitioning(line_hash" in plan
    assert not re.search(r"hashpartitioning\(line_hash|Python|Arrow", plan)


def test_empty_input_has_no_bitmaps_and_missing_bitmap_preserves_text(spark):
    bitmaps = line_dedup.build_keep_bitmaps(documents(spark, []))
    assert bitmaps.collect() == []
    assert (
        line_dedup.apply_bitmaps(documents(spark, [(1, "a\nb")]), bitmaps).first().text
        == "a\nb"
    )


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_sql(queries.deduplicated_lines, spark, data_root / "sf0.01")
