"""Test that output writes are atomic and scratch files are cleaned up after use."""

import random
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, isnull

from reconkit.background import background_actions
from reconkit.errors import DataCheckError
from reconkit.operators.dedupe import require_unique
from reconkit.operators.skew import LARGE_GROUP_SETTING
from reconkit.scratch import materialize, scratch_scope, get_scratch_root
from reconkit.sources.outputs import Outputs
from reconkit.sources.upsert_table import LAYERS_PER_MERGE, UpsertTable
from tests.support import row_multiset, make_df, session_with, sorted_column_values


@pytest.fixture
def outputs(spark, output_dir) -> Outputs:
    return Outputs(spark, output_dir)


def test_partial_write_is_not_visible(spark, outputs):
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        outputs.write_csv("ids", failing_df)
    with pytest.raises(FileNotFoundError):
        outputs.read("ids")

    outputs.write_csv("ids", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        outputs.write_csv("ids", failing_df)
    assert sorted_column_values(outputs.read("ids"), "id") == [0, 1]


def test_output_that_fails_validation_is_not_published(spark, outputs):
    outputs.write_csv("ids", spark.range(2))
    duplicates_df = spark.range(3).union(spark.range(1))
    with pytest.raises(DataCheckError):
        outputs.write_csv(
            "ids", duplicates_df, check=lambda df: require_unique(df, ["id"], "ids")
        )
    assert sorted_column_values(outputs.read("ids"), "id") == [0, 1]


def test_external_readers_see_only_current_rows_at_stable_path(
    spark, outputs, output_dir
):
    outputs.write_csv("ids", spark.range(5))
    outputs.write_csv("ids", spark.range(5, 7), prefix=col("id"))
    for path in (f"{output_dir}/ids", output_dir):
        result_df = spark.read.csv(path, header=True, recursiveFileLookup=True)
        assert sorted_column_values(result_df, "id") == ["5", "6"]
    assert outputs.row_count("ids") == 2
    assert sorted_column_values(outputs.read_csv("ids", prefix="6"), "id") == [6]


def test_unmanaged_directory_is_not_overwritten(spark, outputs, output_dir):
    unmanaged_file = Path(output_dir, "ids", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(DataCheckError, match="is in the way"):
        outputs.write_csv("ids", spark.range(1))
    assert unmanaged_file.exists()


def test_table_set_is_published_atomically(spark, outputs, output_dir, stopper):
    def publish(num_rows: int) -> None:
        outputs.write_csv_set(
            "set", {"one": spark.range(num_rows), "other": spark.range(num_rows)}
        )

    publish(1)
    for stop_after in (1, 5, 6):
        finished = stopper.finishes(lambda: publish(2), output_dir, stop_after)
        assert (
            outputs.read("set/one").count()
            == outputs.read("set/other").count()
            == 1 + finished
        )
    assert finished


def test_table_supports_self_overwrite_and_lists_superseded_folders(spark, outputs):
    table = outputs.table("ids")
    table.replace(spark.range(2))
    initial_folders = table.folders
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert sorted_column_values(outputs.read("ids"), "id") == [10, 11]
    assert outputs.table("ids").superseded_folders() == initial_folders
    assert Path(initial_folders[0]).exists()


def test_replace_preserves_retained_segments(spark, outputs):
    table = outputs.table("ids")
    parity = col("id") % 2
    table.replace(spark.range(4), divide_by=parity)
    even_segment = table.segments[0]
    odd_folder = table.folders[1]
    table.replace(spark.range(10, 12), divide_by=parity, keep=[even_segment])
    assert sorted_column_values(outputs.read("ids"), "id") == [0, 2, 10, 11]
    assert outputs.read("ids").columns == ["id"]
    assert outputs.table("ids").superseded_folders() == [odd_folder]


def test_upserts_and_deletes_match_dict_semantics_across_compactions(spark, outputs):
    rng = random.Random(0)
    expected = {}
    schema = "key int, value int"
    for batch_id in range(2 * LAYERS_PER_MERGE + 2):
        keys = rng.sample([None, *range(9)], rng.randint(0, 4))
        changes = [(key, rng.choice([None, batch_id, batch_id])) for key in keys]
        table = UpsertTable(outputs.table("state"), schema, ["key"])
        table.write(make_df(spark, changes, schema), batch_id, deleted=isnull("value"))
        table.write(make_df(spark, [(1, -1)], schema), batch_id)
        expected.update(changes)
        active_rows = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        assert row_multiset(outputs.read("state")) == row_multiset(active_rows)
    assert len(outputs.table("state").folders) == 4


def test_lookup_of_hot_and_recent_keys_skips_most_files(spark, output_dir):
    session = session_with(
        spark, {LARGE_GROUP_SETTING: "50", "spark.sql.shuffle.partitions": "16"}
    )
    table = UpsertTable(
        Outputs(session, output_dir).table("state"), "id long, v int", ["id"], "id"
    )
    for batch_id in range(LAYERS_PER_MERGE + 1):
        ids = [None, -1, *range(100 * batch_id, 100 * batch_id + 100)]
        table.write(
            make_df(session, [(n, batch_id) for n in ids], "id long, v int").coalesce(
                1
            ),
            batch_id,
        )
    result_df = table.read(
        among=make_df(session, [(None,), (-1,), (333,), (850,), (9999,)], "id long")
    )
    assert row_multiset(result_df) == row_multiset(
        [(None, 8), (-1, 8), (333, 3), (850, 8)]
    )
    stored_files = set(table.stored.read().inputFiles())
    assert (
        len(stored_files) == 17
        and len(stored_files.intersection(result_df.inputFiles())) == 3
    )
    assert table.read(among=session.range(-1, 900)).count() == 901


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(), background_actions(spark) as submit:
        materialize(spark.range(3))
        submit(materialize, spark.range(3)).result()
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_scope_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_background_actions_run_concurrently_and_inherit_job_tags(spark):
    barrier = Barrier(2, timeout=30)
    context = spark.sparkContext
    context.addJobTag("nightly")
    try:
        with background_actions(spark) as submit:
            submit(barrier.wait)
            barrier.wait()
            tags_future = submit(context.getJobTags)
    finally:
        context.removeJobTag("nightly")
    assert "nightly" in tags_future.result()


def test_background_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), background_actions(spark) as submit:
        submit(divmod, 1, 0)
