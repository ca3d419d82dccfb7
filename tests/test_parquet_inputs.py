"""Tests that declared schemas are enforced on Parquet inputs regardless of file layout."""

from decimal import Decimal

import pytest

from reconkit.errors import DataCheckError
from reconkit.schemas import SCHEMAS
from reconkit.sources.inputs import Inputs
from reconkit.streaming.amendments import stream_trade_churn
from tests.support import make_df, collect_rows

NARROW_TYPES = """
    status string, note string, trade_id int, trade_ref string, amount decimal(6,1),
    updated_at timestamp_ntz
"""


@pytest.fixture
def versions(spark):
    return make_df(
        spark, [("NEW", "by phone", 1, "T1", Decimal("2.5"), None)], NARROW_TYPES
    )


def test_partitioned_table_conforms_to_declared_schema(spark, versions, tmp_path):
    versions.write.partitionBy("status").parquet(str(tmp_path / "trade_history"))
    df = Inputs(spark, tmp_path).table("trade_history")
    assert df.schema == SCHEMAS["trade_history"]
    assert collect_rows(df) == [(1, "T1", Decimal("2.50"), "NEW", None)]


def test_partitioned_table_can_be_streamed(spark, versions, tmp_path, output_dir):
    versions.write.partitionBy("status").parquet(str(tmp_path / "trade_history"))
    alerts_df = stream_trade_churn(spark, str(tmp_path), output_dir, threshold=0)
    assert collect_rows(alerts_df.select("trade_id", "amount", "status")) == [
        (1, Decimal("2.50"), "NEW")
    ]


def test_missing_column_raises_error(spark, versions, tmp_path):
    versions.drop("amount").write.parquet(str(tmp_path / "trade_history"))
    with pytest.raises(DataCheckError, match="lacks the columns amount"):
        Inputs(spark, tmp_path).table("trade_history")


def test_missing_column_in_later_partition_raises_error(spark, versions, tmp_path):
    versions.write.parquet(str(tmp_path / "trade_history" / "day=1"))
    versions.drop("amount").write.parquet(str(tmp_path / "trade_history" / "day=2 b"))
    with pytest.raises(DataCheckError, match="lacks the columns amount"):
        Inputs(spark, tmp_path).table("trade_history")


def test_directory_without_data_files_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "trade_history").mkdir()
    (tmp_path / "trade_history" / "placeholder").touch()
    df = Inputs(spark, tmp_path).table("trade_history")
    assert df.schema == SCHEMAS["trade_history"] and df.isEmpty()
