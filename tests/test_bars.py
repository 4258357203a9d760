"""Tests for bars and moving averages against hand-computed results."""

import pytest

from tests import worked_example
from tests.made_up import micros_at, table, make_tick
from tests.support import assert_same_rows, collect_rows
from tickloom.operators.averages import (
    compute_vwap_moving_average,
    compute_trailing_vwaps,
)
from tickloom.operators.bars import (
    bar_start,
    aggregate_ticks,
    build_partial_bars_per_trigger,
    rollup_bars,
    vwap_bars,
)
from tickloom.operators.market import compute_market_breadth


@pytest.mark.parametrize("step", [1, -1])
def test_complete_bars_are_independent_of_row_order(spark, step):
    assert_same_rows(
        vwap_bars(table(spark, "ticks", worked_example.TICKS[::step])),
        worked_example.COMPLETE_BARS,
    )


def test_vwap_bars_with_custom_width(spark):
    bars = vwap_bars(table(spark, "ticks", worked_example.TICKS), width=3_600).filter(
        "symbol = '2330'"
    )
    assert_same_rows(
        bars,
        [
            (
                "2330",
                micros_at(0),
                micros_at(3_600),
                1_430 / 14,
                14,
                1012,
                micros_at(5),
                True,
            )
        ],
    )


def test_partial_bars_follow_arrival_order(spark):
    records = table(
        spark, "raw_records", worked_example.RECORDS[1] + worked_example.RECORDS[0]
    )
    expected = [
        (micros_at(6 + batch_id), *bar)
        for batch_id, partial_bars in enumerate(worked_example.PARTIAL_BARS)
        for bar in partial_bars
    ]
    assert_same_rows(build_partial_bars_per_trigger(records), expected)


@pytest.mark.parametrize(
    ("serials", "last"),
    [
        (["10", "9"], 0),
        (["1", "R-12", None], 0),
        ([None, "R-12"], 1),
        (["7", "007"], 1),
        (["-5", "9" * 20], 0),
    ],
)
def test_serial_breaks_trade_time_ties(spark, serials, last):
    ticks = [
        make_tick(0, serial=serial, volume=index)
        for index, serial in enumerate(serials)
    ]
    assert vwap_bars(table(spark, "ticks", ticks)).first().volume_till_now == last


def test_moving_average_uses_time_based_window(spark):
    assert_same_rows(
        compute_vwap_moving_average(table(spark, "ticks", worked_example.TICKS)),
        worked_example.PRICE_LINE,
    )


def test_moving_average_window_spans_midnight(spark):
    averages = compute_vwap_moving_average(
        table(
            spark,
            "ticks",
            [
                make_tick(-5, 1.0),
                make_tick(-4, 2.0),
                make_tick(0, 6.0),
                make_tick(1, 8.0),
            ],
        )
    )
    assert [row[3] for row in sorted(collect_rows(averages))] == [1.0, 1.5, 4.0, 7.0]


def test_trailing_vwap_retains_precision_after_outlier_trade(spark):
    ticks = [
        make_tick(0.5, 1e25, 5 * 10**9),
        make_tick(1, 0.1, 1),
        make_tick(5.5, 0.3, 1),
    ]
    last_row = (
        compute_trailing_vwaps(table(spark, "ticks", ticks), spans=[5])
        .filter(f"tick_id = {ticks[-1]['tick_id']}")
        .first()
    )
    assert (last_row.vwap_5s, last_row.size_5s) == (pytest.approx(0.2, rel=1e-12), 2)


def test_market_index_retains_precision_after_outlier_price(spark):
    breadth = compute_market_breadth(
        table(
            spark,
            "ticks",
            [make_tick(0, 3.0), make_tick(60, 1e14), make_tick(120, 3.1)],
        )
    )
    assert max(collect_rows(breadth))[-1] == pytest.approx(310 / 3, rel=1e-12)


def test_rollup_rejects_widths_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiple"):
        rollup_bars(table(spark, "ticks", []), widths=[2, 5])


def test_rollups_match_direct_aggregation_without_exploding_rows(spark, capsys):
    rows = [
        make_tick(
            n * 0.7,
            10.0 + n % 9,
            1 + n % 4,
            symbol=["A", None][n % 2],
            volume=n % 3 or None,
        )
        for n in range(200)
    ]
    ticks = table(spark, "ticks", rows)
    widths = [15, 5, 60, 10]
    rollups = rollup_bars(aggregate_ticks(ticks, bar_start(5), "symbol"), widths)
    rollups.explain()
    assert "Generate" not in capsys.readouterr().out
    columns = [
        "symbol",
        "bar_start",
        "size_per_sec",
        "vwap_price_per_sec",
        "last_data_time",
        "volume_till_now",
    ]
    expected = [
        (width, *bar)
        for width in widths
        for bar in collect_rows(vwap_bars(ticks, width).select(columns))
    ]
    assert_same_rows(rollups.drop("n_ticks", "is_continuous"), expected)
