from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import read_data_files, values
from tickweir.files import Folder, input_paths
from tickweir.sinks.snapshots import RETAINED_VERSIONS, SnapshotStore
from tickweir.sinks.table import BatchId, Table
from tickweir.workspace import get_shared_dir, side_by_side, materialize


@pytest.fixture
def table(spark, work):
    partition_exprs = {"shard": F.pmod(F.zeroifnull("id"), 3).cast("int")}
    table = Table(
        spark, f"{work}/a table", "id bigint, note string, shard int", partition_exprs
    )
    table.create()
    return table


def rows(spark, ids, note="old"):
    return spark.createDataFrame(
        [(row_id, note) for row_id in ids], "id bigint, note string"
    )


def test_append_is_idempotent_per_query_and_batch(spark, table):
    for _ in range(2):
        table.append_once(rows(spark, [1, 2]), BatchId("a", 0))
    table.append_once(rows(spark, [2, 3]), BatchId("b", 0))
    table.append_once(rows(spark, [4]), BatchId("a", 1))
    assert values(table.read(), "id") == [1, 2, 2, 3, 4]


@pytest.mark.parametrize("note", ["begun", "done"])
def test_retry_completes_interrupted_batch(spark, table, fail_once, note):
    fail_once(Folder, "write_note", lambda _, name, line: note in name)
    with pytest.raises(OSError, match="outage"):
        table.append_once(rows(spark, range(9)), BatchId("a", 0))
    table.append_once(rows(spark, range(9)).repartition(2), BatchId("a", 0))
    assert values(table.read(), "id") == list(range(9))


@pytest.mark.parametrize(
    ("keys", "ids"), [(["id"], range(9)), ([], [1, 1, 1, 1, 2, 2, 2, 2])]
)
def test_retry_after_partial_commit_adds_only_missing_rows(
    spark, table, crash_in_commit, keys, ids
):
    table.keys = keys
    table.append_once(rows(spark, ids), BatchId("a", 0))
    crash_in_commit(table.path, "*/part-00001*")
    with pytest.raises(RuntimeError, match="crash"):
        table.append_once(rows(spark, ids).repartition(3), BatchId("a", 1))
    committed_files = read_data_files(table.path)
    with pytest.raises(ValueError, match="unfinished batch"):
        table.replace_partitions(rows(spark, []), "shard", [1])
    table.append_once(rows(spark, ids).repartition(2), BatchId("a", 1))
    assert values(table.read(), "id") == sorted([*ids, *ids])
    assert committed_files.items() <= read_data_files(table.path).items()


def test_temporary_files_from_crashed_writer_are_not_committed(spark, table):
    rows(spark, [3]).write.parquet(
        f"{table.path}/_temporary/0/task_0_0000_m_000000/shard=0"
    )
    table.append_once(rows(spark, [1]), BatchId("a", 0))
    assert values(table.read(), "id") == [1]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.overwrite(rows(spark, [None, 1, 2, 3]))
    files_before = read_data_files(f"{table.path}/shard=2")
    table.upsert(rows(spark, [None, 1, 4], "new"), ["id"])
    notes = table.read().orderBy("id").select("id", "note").collect()
    assert notes == [(None, "new"), (1, "new"), (2, "old"), (3, "old"), (4, "new")]
    assert read_data_files(f"{table.path}/shard=2") == files_before


def test_failed_partition_overwrite_preserves_existing_rows_and_later_appends(
    spark, table
):
    table.overwrite(rows(spark, [1, 2]))
    failing_col = F.when(F.col("id") == 2, F.raise_error("made up")).otherwise("new")
    with pytest.raises(SparkRuntimeException, match="made up"):
        table.replace_partitions(
            table.read().withColumn("note", failing_col), "shard", [1, 2]
        )
    table.append_once(rows(spark, [7]), BatchId("a", 0))
    assert values(table.read(), "id") == [1, 2, 7]
    table.replace_partitions(table.read().filter("id = 7"), "shard", [1, 2])
    assert values(table.read(), "id") == [7]


def test_snapshot_readers_see_only_committed_versions(spark, work, fail_once):
    snapshots = SnapshotStore(spark, work, "id bigint")
    assert snapshots.read().collect() == []
    for version in range(RETAINED_VERSIONS):
        snapshots.publish(spark.range(version + 1), BatchId("a", version))
    old_snapshot = snapshots.read()

    fail_once(Folder, "write_note")
    with pytest.raises(OSError, match="outage"):
        snapshots.publish(spark.range(99), BatchId("a", 99))
    assert snapshots.read().count() == RETAINED_VERSIONS
    for row_count in (99, 5):
        assert snapshots.publish(spark.range(row_count), BatchId("a", 99)).count() == 99
    assert (snapshots.read().count(), old_snapshot.count()) == (99, RETAINED_VERSIONS)


def test_overwrite_rejects_own_input_and_directory_with_unrelated_files(spark, table):
    table.overwrite(rows(spark, [1]))
    with pytest.raises(ValueError, match="is the input"):
        table.overwrite(table.read())
    Path(table.path, "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="something other"):
        table.overwrite(rows(spark, [2]))
    with pytest.raises(ValueError, match="something other"):
        table.replace_partitions(rows(spark, [2]), "shard", [2])
    assert len(read_data_files(table.path)) == 1


def test_batch_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="letters"):
        BatchId("../..", 0)


def test_materialize_writes_to_shared_dir(spark):
    (path,) = input_paths(materialize(spark.range(3), "numbers"))
    assert Folder(spark, get_shared_dir(spark)).contains(path)


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_action_failure_is_raised_after_all_actions_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        submit(completed.append, "other")
    assert completed == ["other"]
