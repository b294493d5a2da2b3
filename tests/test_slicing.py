from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import timestamp_at
from tickweir.functions.columns import with_rank
from tickweir.operators.slicing import MAX_SLICES, Slices, last_rows, with_row_number

SORT_COLUMNS = ["at", "price", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame where most rows share one symbol, mostly at one timestamp."""
    rng = Random(1)
    data = [
        (
            rng.choice(["HOT"] * 12 + ["", 'q"\\', "é", None]),
            rng.choice([timestamp_at(0)] * 3 + [timestamp_at(rng.random() * 9), None]),
            rng.choice([None, -0.0, 0.0, 0.1, 1e-320, -1e308]),
            row_id,
            rng.choice([None, rng.randrange(1000)]),
        )
        for row_id in range(12_000)
    ]
    schema = "symbol string, at timestamp, price double, id bigint, value bigint"
    return spark.createDataFrame(data, schema).cache()


def test_skewed_timestamp_is_split_evenly_across_slices(rows):
    sliced = Slices(rows, ["symbol"], SORT_COLUMNS).with_lookback(rows)
    sizes = [
        row["count"] for row in sliced.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) >= 11
    assert max(sizes) < 1300


def test_slices_are_returned_in_global_sort_order(rows):
    slices = Slices(rows, ["symbol"], SORT_COLUMNS).one_by_one(rows)
    actual = [
        row for df in slices for row in df.orderBy("symbol", *SORT_COLUMNS).collect()
    ]
    assert actual == rows.orderBy("symbol", *SORT_COLUMNS).collect()


def test_exceeding_max_slices_raises_instead_of_resizing(rows):
    with pytest.raises(ValueError, match="sliceRows to at least 1001"):
        Slices(rows, ["symbol"], SORT_COLUMNS, row_count=1000 * MAX_SLICES + 1)


@pytest.mark.parametrize("by", [["symbol"], []])
def test_running_aggregates_and_lag_match_unsliced_window(rows, by):
    slices = Slices(rows, by, SORT_COLUMNS)
    window = Window.partitionBy(*by).orderBy(*SORT_COLUMNS)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    for sliced, expected_col in [
        (
            slices.with_sum_before(rows, "value", "x"),
            F.zeroifnull(F.sum("value").over(preceding)),
        ),
        (slices.with_max_before(rows, "value", "x"), F.max("value").over(preceding)),
        (slices.with_previous(rows, {"x": "value"}), F.lag("value").over(window)),
    ]:
        assert_same_rows(sliced, rows.withColumn("x", expected_col))


@pytest.mark.parametrize("row_count", [0, 3000, 1_000_000])
def test_inaccurate_row_count_does_not_affect_results(rows, row_count):
    sliced = Slices(rows, ["symbol"], SORT_COLUMNS, row_count=row_count).with_previous(
        rows, {"x": "id"}
    )
    window = Window.partitionBy("symbol").orderBy(*SORT_COLUMNS)
    assert_same_rows(sliced, rows.withColumn("x", F.lag("id").over(window)))


def test_slice_boundaries_handle_extreme_timestamps(spark):
    df = spark.range(-3000, 3000).withColumn(
        "at", F.timestamp_micros(F.col("id") * 10**14 + 1)
    )
    ranked = Slices(df, [], ["at"]).with_sum_before(df, F.lit(1), "rank")
    assert ranked.filter("rank = id + 3000").count() == 6000


def test_row_numbering_distributes_duplicates_across_tasks(rows):
    duplicates = rows.select("symbol", "at")
    result = with_row_number(duplicates, ["symbol"], ["at"], "no")
    expected_col = (
        F.row_number().over(Window.partitionBy("symbol").orderBy("at")).cast("bigint")
    )
    assert_same_rows(result, duplicates.withColumn("no", expected_col))
    partition_sizes = result.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("no") > 0)
    )
    assert max(size for _, size in partition_sizes.collect()) < 1500


def test_last_rows_returns_last_n_per_key(spark):
    df = spark.range(100).withColumn("symbol", F.col("id") < 2)
    result = last_rows(df, ["symbol"], ["id"], 3)
    assert sorted(row.id for row in result.collect()) == [0, 1, 97, 98, 99]


def test_last_rows_salts_hot_key_with_long_lookback(spark, capsys):
    df = spark.range(40_000).withColumn("symbol", F.col("id") < 2)
    result = last_rows(df, ["symbol"], ["id"], 1500)
    result.explain()
    assert "pmod(xxhash64(id" in capsys.readouterr().out
    assert sorted(row.id for row in result.collect()) == [0, 1, *range(38_500, 40_000)]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_binary_search_counts_smaller_elements(spark, size):
    bounds = [2 * i + 1 for i in range(size)]
    ranked = with_rank(
        spark.range(20), "rank", F.col("id"), F.lit(bounds).cast("array<int>"), size
    )
    assert ranked.collect() == [
        (n, sum(bound < n for bound in bounds)) for n in range(20)
    ]
