import time

from tickweir.llm.staging import materialize, materialize_sequentially


def shuffle_files(spark):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    return {
        name
        for name in disk_manager.getAllBlocks().mkString(" ").split()
        if "shuffle" in name
    }


def test_materialize_cleans_up_only_its_own_shuffle_files(spark):
    unrelated_df = spark.range(1000).repartition(3)
    unrelated_df.collect()
    conf_before = spark.conf.getAll
    files_before = shuffle_files(spark)
    latest_file = max(files_before, key=lambda name: int(name.split("_")[1]))

    materialized_df = materialize(spark.range(1000).repartition(3), "numbers")
    deadline = time.monotonic() + 10
    while shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)

    assert latest_file in shuffle_files(spark) <= files_before
    assert spark.conf.getAll == conf_before
    assert sorted(materialized_df.collect()) == sorted(unrelated_df.collect())


def test_materialize_sequentially_returns_union_of_inputs(spark):
    result_df = materialize_sequentially(
        spark, (spark.range(size) for size in (2, 0, 3)), "ids"
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 0, 1, 1, 2]
