import random

import pytest
from pyspark.sql.functions import col

from reconkit.llm import queries
from reconkit.llm.hamming_search import (
    SegmentLayout,
    find_nearest_neighbours,
    encode_sign_bits,
)
from tests.llm.corpus import assert_matches_sql, documents
from tests.support import row_multiset, make_df, collect_rows

pytestmark = pytest.mark.concurrent


def make_codes_df(spark, rows: list[tuple], bits: int):
    def to_int64_words(code: int) -> list[int]:
        raw = code.to_bytes(8 * -(-bits // 64), "little")
        return memoryview(raw).cast("q").tolist()

    packed_rows = [
        (vec_id, None if code is None else to_int64_words(code))
        for vec_id, code in rows
    ]
    return documents(spark, packed_rows, "vec_id long, code array<long>")


def brute_force(items: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    items, query_rows = (
        {row for row in rows if None not in row} for rows in (items, query_rows)
    )
    return [
        (query_id, rank, vec_id, distance)
        for query_id, query_code in query_rows
        for rank, (distance, vec_id) in enumerate(
            sorted(((query_code ^ code).bit_count(), vec_id) for vec_id, code in items)[
                :k
            ],
            1,
        )
    ]


@pytest.mark.parametrize(
    ("bits", "rows", "k"), [(64, 900, 5), (65, 200, 3), (6, 4, 10)]
)
def test_matches_brute_force_with_ties_duplicates_and_skewed_cells(
    spark, bits, rows, k
):
    rng = random.Random(bits)
    hot_code = rng.getrandbits(bits)
    codes = (hot_code ^ rng.getrandbits(rng.choice([0, 6, bits])) for _ in range(rows))
    items = [
        *enumerate(codes),
        (None, hot_code),
        (-1, None),
        (-2, hot_code),
        (-2, hot_code),
    ]
    query_rows = [*items[::25], *items[-4:], (5000, rng.getrandbits(bits))]
    tables = make_codes_df(spark, items, bits), make_codes_df(spark, query_rows, bits)
    actual = find_nearest_neighbours(*tables, bits, k, id_col="vec_id", cell_rows=40)
    assert row_multiset(actual) == row_multiset(brute_force(items, query_rows, k))


@pytest.mark.parametrize(("items", "asked"), [([], [(1, 3)]), ([(1, 3)], [])])
def test_empty_items_or_queries_return_no_rows(spark, items, asked):
    actual = find_nearest_neighbours(
        make_codes_df(spark, items, 64),
        make_codes_df(spark, asked, 64),
        64,
        id_col="vec_id",
    )
    assert actual.collect() == []


def test_segments_cover_every_bit_once_and_widen_with_row_count():
    for bits, num_rows, num_segments in [
        (64, 50_000, 4),
        (64, 4 * 10**9, 2),
        (100, 1000, 10),
    ]:
        layout = SegmentLayout.fitted(bits, num_rows, 1 << 17)
        covered = [
            start + offset
            for start, width in layout.segments
            for offset in range(width)
        ]
        assert covered == list(range(bits)) and len(layout.segments) == num_segments


def test_encode_sign_bits(spark):
    vectors = [[1.0, -1.0, None, float("nan"), 0.0, 2.0], [1.0] * 66, [], None]
    df = make_df(spark, [(vector,) for vector in vectors], "vector array<float>")
    codes = collect_rows(df.select(encode_sign_bits(col("vector"), 66)))
    assert codes == [([0b100001, 0],), ([-1, 3],), (None,), (None,)]


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_sql(queries.nearest_embeddings, spark, data_root / "sf0.1")
