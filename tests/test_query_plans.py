"""Tests for physical query plans: scans, shuffles, JSON parsing and Python UDF usage."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import JOBS, data_dir
from tickloom.operators.ordered import OrderedGroups, get_rows_per_slice

WINDOW_JOBS = [
    "bad_print_detection",
    "bar_freshness_report",
    "equal_volume_bars",
    "feed_connection_health",
    "lateness_allowance_audit",
    "market_breadth_per_minute",
    "moving_avg_crossovers",
    "moving_vwap_spans",
    "order_flow_per_minute",
    "price_chart_per_second",
    "trade_markouts",
    "trading_phase_runs",
    "volume_at_price",
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain_job(name, folder=awkward_dir):
        JOBS[name](spark, folder).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tick_decode", 0),
        ("vwap_bars_1s", 1),
        ("partial_bars_per_trigger", 1),
        ("tick_dedup", 1),
        ("bad_print_detection", 1),
        ("moving_avg_5s", 2),
        ("moving_avg_crossovers", 2),
        ("realized_volatility", 2),
    ],
)
def test_plan_has_single_scan_and_minimal_shuffles(plan_of, name, shuffles):
    operators = extract_operators(plan_of(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("running_day_vwap")
    assert (
        "ReadSchema: struct<symbol:string,price:double,trade_size:bigint,trade_time:timestamp>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(price,0.0\).*GreaterThan\(trade_size,0\)", plan
    )


@pytest.mark.parametrize(
    "name", ["tick_decode", "partial_bars_per_trigger", "subscription_coverage"]
)
def test_filters_do_not_duplicate_json_parsing(plan_of, name):
    assert plan_of(name).count("from_json(StructField(items") == 1


def test_restarted_stream_reuses_codegen_cache(spark, awkward_dir):
    compilations = (
        spark.sparkContext._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    JOBS["raw_topic_to_bar_topic"](spark, awkward_dir).collect()
    count_after_first_run = compilations.getCount()
    JOBS["raw_topic_to_bar_topic"](spark, awkward_dir).collect()
    assert compilations.getCount() - count_after_first_run < 15


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_movers_per_minute"))


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_windows_are_partitioned_and_avoid_python_udfs_and_nested_loop_joins(
    strained, plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(extract_operators(plan))
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize("name", ["order_flow_per_minute", "trading_phase_runs"])
def test_chained_calculations_on_split_groups_sort_materialized_rows_once(
    strained, plan_of, name
):
    plan = plan_of(name)
    operators = extract_operators(plan)
    assert "ticks.parquet" not in plan
    assert (
        operators.count("Scan"),
        operators.count("BroadcastExchange"),
        operators.count("Exchange"),
    ) == (3, 2, 2)


@pytest.mark.parametrize("name", ["moving_vwap_spans", "trade_markouts"])
def test_as_of_lookups_split_hot_symbol_blocks_into_slices(
    strained, awkward_dir, monkeypatch, name
):
    captured_groups = []
    original_with_columns = OrderedGroups.with_columns

    def with_columns_spy(groups, **columns):
        captured_groups.append(groups)
        return original_with_columns(groups, **columns)

    monkeypatch.setattr(OrderedGroups, "with_columns", with_columns_spy)
    JOBS[name](strained, awkward_dir)
    (groups,) = captured_groups
    count_dfs = [
        groups.rows.groupBy(keys).count() for keys in (groups.keys, groups.slice_keys)
    ]
    max_sizes = [df.agg(F.max("count")).first()[0] for df in count_dfs]
    assert max_sizes[0] > 5 * get_rows_per_slice(strained) and max_sizes[
        1
    ] < 2.5 * get_rows_per_slice(strained)


def test_streaming_job_restores_session_conf_and_stops_its_queries(spark):
    original_conf = spark.conf.getAll
    JOBS["stream_trading_bursts"](spark, data_dir("sf0.001"))
    assert spark.conf.getAll == original_conf and not spark.streams.active
