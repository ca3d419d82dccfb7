import random
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reconkit.llm import bpe, queries
from reconkit.llm.tables import read_vocabulary
from reconkit.llm.vocabulary import SPLIT_PATTERN, PreTokenEncoder
from tests.llm.corpus import documents, edge_case_rows, generate_prose
from tests.support import row_multiset, make_df, collect_rows

FRAGMENTS = [
    "a",
    "s",
    "ll",
    "'",
    " ",
    "   ",
    "\n",
    "7",
    "2024",
    "é",
    "😀",
    "!",
    "wordswords",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=60).map("".join)


def pretokenize_in_chunks(
    text: str, size: int, overlap: int, splitter, rescanner
) -> list[str]:
    windows = [
        (start, text[start : start + size + overlap])
        for start in range(0, len(text), size)
    ]
    chunks = [
        (start, part, list(map(len, splitter.findall(part)))) for start, part in windows
    ]
    merged_text, lengths = bpe.merge_chunks(chunks, rescanner)
    return [
        merged_text[start:end]
        for start, end in pairwise(accumulate(lengths, initial=0))
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("same ranks", **options).encode_ordinary


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"(?s).{1,3}"], ids=["usual", "out of step"]
)
@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXTS, size=st.integers(1, 20), overlap=st.integers(0, 16))
def test_chunked_pretokenization_matches_unchunked(pattern, text, size, overlap):
    splitter = regex.compile(pattern)
    assert pretokenize_in_chunks(
        text, size, overlap, splitter, splitter
    ) == splitter.findall(text)


def test_typical_chunk_boundaries_need_no_rescan():
    text = generate_prose(1, 500)
    splitter = regex.compile(SPLIT_PATTERN)
    assert pretokenize_in_chunks(
        text, 100, 30, splitter, rescanner=None
    ) == splitter.findall(text)


def test_batch_encoding_matches_per_pretoken_merge(vocabulary):
    rng = random.Random(0)
    tokens = [*filter(None, vocabulary.ranks), *[b"a", b" "] * 9000]
    pretokens = [
        b"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(20_000)
    ]
    actual = PreTokenEncoder(vocabulary).encode(pa.array(pretokens))
    assert actual.to_pylist() == list(map(vocabulary.merge, pretokens))


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("size", "overlap"), [(97, 16), (bpe.CHUNK_CHARS, bpe.OVERLAP_CHARS)]
)
def test_edge_cases_match_tiktoken_and_round_trip(
    spark, vocabulary, library_ids, size, overlap
):
    rows = [
        *edge_case_rows(),
        (1, "<|endoftext|> they'll  go \n\n" * 50),
        (2, " " * 500 + "x"),
    ]
    encoded = bpe.encode(documents(spark, rows), vocabulary, size, overlap)
    actual = collect_rows(
        encoded.withColumn("bytes", bpe.decode_token_ids(col("ids"), vocabulary))
    )
    expected = [
        (doc_id, tuple(library_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert row_multiset(
        [(doc_id, tuple(ids), raw) for doc_id, ids, raw in actual]
    ) == row_multiset(expected)


@pytest.mark.concurrent
def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks["é".encode()[:1]]
    sequences = [[lead_byte_id], [], None, [lead_byte_id, None], [-1], [10**6]]
    df = make_df(spark, [(ids,) for ids in sequences], "ids array<int>")
    actual = collect_rows(df.select(bpe.decode_token_ids(col("ids"), vocabulary)))
    assert actual == [(b"\xc3",), (b"",), *[(None,)] * 4]


@pytest.mark.concurrent
def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


@pytest.mark.concurrent
def test_query_matches_tiktoken(spark, data_dirs, library_ids):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library_ids(text)
        contents = (",".join(map(str, ids)), text)
        return len(ids), *(sha256(content.encode()).hexdigest() for content in contents)

    docs = spark.read.parquet(f"{data_dirs['small']}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in collect_rows(docs)
    ]
    assert row_multiset(
        queries.token_round_trip(spark, data_dirs["small"])
    ) == row_multiset(expected)


@pytest.mark.concurrent
def test_invalid_utf8_bytes_are_replaced(spark, vocabulary, library_ids):
    # Synthetic input: a string column containing an unexpected UTF-8 continuation byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'618062' AS STRING) AS text")
    assert bpe.encode(docs, vocabulary).first().ids == library_ids("a\ufffdb")
