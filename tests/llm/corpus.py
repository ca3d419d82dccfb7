"""Small synthetic test corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import string
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

from reconkit.llm.queries import get_reference_sql
from tests.support import row_multiset, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "id key row record rank score digest salt lane slot shard range bucket draw label size "
    "position fingerprint ids host template piece count code pos col held_out predicted law"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "\n\n",
    "one",
    "ÉCOLE İstanbul ß \u00a0 \u2028 \x00 \x1c 𝒳 😀 it's 12'll",
    "x" * 300_000,
    "é😀" * 60_000,
    "a very long text.\n" * 20_000,
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()

    def generate_sentence(length: int) -> str:
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(
        generate_sentence(10) for _ in range(max(1, num_words // 10))
    ).strip()


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering edge-case texts, duplicates, an id with two texts, and null ids."""
    duplicate_id = first_id + 100
    conflicting_id = first_id + 101
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(duplicate_id, generate_prose(-1001))] * 3,
        (conflicting_id, generate_prose(-1002)),
        (conflicting_id, generate_prose(-1003)),
        (None, generate_prose(-1004)),
        (None, generate_prose(-1001)),
    ]


def documents(spark, rows: list[tuple], schema: str = DOCUMENT_SCHEMA):
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, rows, schema)
    extra_columns = {
        name: lit(name) for name in CLASHING_NAMES if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def assert_matches_sql(query, spark, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(get_reference_sql(query.__name__)).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)
