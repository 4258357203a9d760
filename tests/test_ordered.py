"""Verify that large groups are split into balanced slices without changing window function results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickloom.operators import ordered
from tickloom.operators.ordered import OrderedGroups
from tickloom.session import scoped_conf


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with long runs of null values and two thirds of its rows on one key and instant."""
    row_id = F.col("id")
    return spark.range(n_rows).select(
        row_id,
        F.when(row_id % 3 > 0, -1).otherwise(row_id % 50).alias("key"),
        F.when(row_id % 3 > 0, 0).otherwise(-row_id).alias("instant"),
        F.when((row_id % 7 == 0) & ~row_id.between(100, 400), row_id * 37 % 101).alias(
            "value"
        ),
    )


@pytest.mark.parametrize("rows_per_slice", [1, 30, 10_000])
def test_sliced_results_match_native_window_functions(spark, rows_per_slice):
    df = make_skewed_df(spark, 900)
    value = F.col("value")
    with scoped_conf(spark, {ordered.SLICE_ROWS_SETTING: rows_per_slice}):
        groups = OrderedGroups.of(df, ["key"], F.struct("instant", "id"))
    actual = groups.with_columns(
        a=ordered.previous(value),
        b=ordered.following(F.col("id")),
        c=ordered.sum_before(value),
        d=ordered.max_before(value),
        e=ordered.group_aggregate(F.sum, value),
    )
    window = Window.partitionBy("key").orderBy("instant", "id")
    preceding_window = window.rowsBetween(*ordered.EARLIER_ROWS)
    expected = df.select(
        "id",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.lead("id").over(window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.sum(value).over(window.rowsBetween(*ordered.ALL_ROWS)),
    )
    assert_same_rows(actual.rows.select("id", *"abcde"), expected)
    assert_same_rows(
        groups.with_neighbours("near", "id", 3).rows.select(
            "id", F.array_compact("near")
        ),
        df.select("id", F.collect_list("id").over(window.rowsBetween(-3, 3))),
    )


def slice_sizes(groups):
    return [
        row["count"]
        for row in groups.split_rows.groupBy(groups.slice_keys).count().collect()
    ]


def test_only_hot_key_is_split_and_its_slices_are_balanced(spark):
    with scoped_conf(spark, {ordered.SLICE_ROWS_SETTING: 2_000}):
        sizes = slice_sizes(
            OrderedGroups.of(
                make_skewed_df(spark, 90_000), ["key"], F.struct("instant", "id")
            )
        )
    assert sum(sizes) == 60_000 and max(sizes) < 4_000


def test_slice_size_grows_to_respect_max_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICES", 20)
    with scoped_conf(spark, {ordered.SLICE_ROWS_SETTING: 10}):
        sizes = slice_sizes(
            OrderedGroups.of(
                make_skewed_df(spark, 90_000), ["key"], F.struct("instant", "id")
            )
        )
    assert sum(sizes) == 60_000 and 5 < len(sizes) <= 20
