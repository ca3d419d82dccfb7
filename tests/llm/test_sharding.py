import zlib
from collections import defaultdict

import pytest

from reconkit.llm import queries, sharding
from tests.llm.corpus import documents, edge_case_rows, generate_prose
from tests.support import row_multiset, collect_rows

pytestmark = pytest.mark.concurrent


def record_size(text: str | None) -> int:
    return len((text or "").encode()) + 8


def assert_even_and_gapless(
    assignments: list[tuple[int, int, int]], num_shards: int
) -> None:
    """Assert that the (size, shard, slot) assignments give balanced shards with contiguous slots."""
    mean_size = sum(size for size, _, _ in assignments) / num_shards
    tolerance = max(
        sharding.TOLERANCE * mean_size, *(size for size, _, _ in assignments)
    )
    assert {shard for _, shard, _ in assignments} <= set(range(num_shards))
    for shard_id in range(num_shards):
        shard_records = [
            (size, slot) for size, shard, slot in assignments if shard == shard_id
        ]
        assert abs(sum(size for size, _ in shard_records) - mean_size) <= tolerance
        assert sorted(slot for _, slot in shard_records) == list(
            range(len(shard_records))
        )


@pytest.mark.parametrize("shards", [1, 7])
def test_only_oversized_groups_are_split_across_shards(spark, shards):
    rows = [
        (
            n,
            (
                generate_prose(n % 1000, 10 + n % 1000 % 90)
                if n % 3
                else generate_prose(0)
            ),
        )
        for n in range(6000)
    ]
    sharded_df = sharding.assign_shards(documents(spark, rows), shards)
    assignments = collect_rows(sharded_df.select("text", "shard", "slot"))
    assert_even_and_gapless(
        [(record_size(text), *shard_and_slot) for text, *shard_and_slot in assignments],
        shards,
    )
    shards_by_text = defaultdict(set)
    for text, shard, _ in assignments:
        shards_by_text[text].add(shard)
    assert {
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    } <= {generate_prose(0)}


def test_edge_case_rows_are_preserved_and_assigned_slots(spark):
    docs = documents(spark, edge_case_rows())
    sharded_df = sharding.assign_shards(docs, 24)
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(
        docs.drop("shard", "slot")
    )
    assert_even_and_gapless(
        collect_rows(sharded_df.select(sharding.text_size(), "shard", "slot")), 24
    )


def test_records_are_shuffled_once(spark):
    sharded_df = sharding.assign_shards(
        spark.range(99).selectExpr("id AS doc_id", "id AS text"), 3
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []


def test_shards_are_written_as_partition_directories(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus") / "shards"
    docs = documents(spark, [(n, generate_prose(n)) for n in range(90)])
    sharding.write_shards(docs, str(output_dir), 3)
    assert len(list(output_dir.glob("shard=*"))) == 3
    written_df = spark.read.parquet(str(output_dir))
    assert row_multiset(written_df.select("doc_id", "text")) == row_multiset(
        docs.select("doc_id", "text")
    )


def test_query_returns_size_checksum_and_shard_for_every_document(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['small']}/documents.parquet").select(
        "doc_id", "text"
    )
    actual = queries.shard_assignments(spark, data_dirs["small"]).toArrow()
    expected = [
        (n, record_size(text), zlib.crc32(text.encode()))
        for n, text in collect_rows(docs)
    ]
    assert row_multiset(
        actual.select(["doc_id", "size", "text_crc32"])
    ) == row_multiset(expected)
    assert_even_and_gapless(collect_rows(actual.select(["size", "shard", "slot"])), 24)
