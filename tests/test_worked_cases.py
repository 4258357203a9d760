"""Tests that run jobs on small tick datasets and compare against hand-computed results."""

from tests.made_up import (
    micros_at,
    iso_time,
    record,
    make_report,
    make_tick,
    write_tables,
)
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
)
from tickloom.session import scoped_conf
from tickloom.streaming.replay import DELIVERY_ROWS_SETTING

DAY = 86_400
FIRST_DAY = 19_723


def test_detects_missing_ranges_before_between_and_after_received_serials(
    spark, tmp_path
):
    tick_in_1970 = make_tick(30, serial="8") | {"trade_time": micros_at(30) // 1_000}
    ticks = [
        make_tick(10, serial="5"),
        make_tick(20, serial="6"),
        make_tick(None, serial="7"),
        tick_in_1970,
        make_tick(40, serial="11"),
    ]
    ticks += [
        make_tick(41, serial="11"),
        make_tick(42, serial="R-12"),
        make_tick(DAY, serial="1"),
        make_tick(DAY + 1, serial="3"),
    ]
    reports = [
        make_report(50, 12),
        make_report(60, 14),
        make_report(DAY, 1),
        make_report(60, 2, "SILENT"),
        make_report(60, 0, "IDLE"),
    ]
    assert_same_rows(
        JOBS["missing_trade_ranges"](
            spark, write_tables(tmp_path, ticks=ticks, serial_reports=reports)
        ),
        [
            ("A", FIRST_DAY, 1, 4, 4, None, micros_at(10)),
            ("A", FIRST_DAY, 9, 10, 2, None, micros_at(40)),
            ("A", FIRST_DAY, 12, 14, 3, micros_at(41), None),
            ("A", FIRST_DAY + 1, 2, 2, 1, micros_at(DAY), micros_at(DAY + 1)),
            ("SILENT", FIRST_DAY, 1, 2, 2, None, None),
        ],
    )


def test_bar_is_emitted_immediately_and_revised_for_each_late_tick(spark, tmp_path):
    arrivals = [(0.1, 10.0, 0.1), (0.2, 20.0, 5), (0.3, 60.0, 30), (0.4, 99.0, 61)]
    ticks = [
        make_tick(event_time, price, received_at=micros_at(arrival_time))
        for event_time, price, arrival_time in arrivals
    ]
    with scoped_conf(spark, {DELIVERY_ROWS_SETTING: 1}):
        revisions = JOBS["stream_revised_bars"](
            spark, write_tables(tmp_path, ticks=ticks)
        )
    assert_same_rows(
        revisions.select(
            "bar_start", "revision", "is_latest", "vwap_price_per_sec", "size_per_sec"
        ),
        [
            (micros_at(0), 0, False, 10.0, 1),
            (micros_at(0), 1, False, 15.0, 2),
            (micros_at(0), 2, True, 30.0, 3),
        ],
    )


def test_latest_revisions_match_final_bars(spark):
    folder = data_dir("sf0.01")
    latest_revisions = (
        JOBS["stream_revised_bars"](spark, folder)
        .filter("is_latest")
        .drop("revision", "is_latest")
    )
    assert_matches_sql(latest_revisions, SQL_STATEMENTS["stream_final_bars"], folder)


def test_latest_revisions_match_final_bars_on_edge_case_data(strained, awkward_dir):
    latest_revisions = JOBS["stream_revised_bars"](strained, awkward_dir).filter(
        "is_latest"
    )
    assert latest_revisions.filter("revision > 0").count() > 0
    assert_matches_sql(
        latest_revisions.drop("revision", "is_latest"),
        SQL_STATEMENTS["stream_final_bars"],
        awkward_dir,
    )


def test_settled_bars_apply_corrections_and_exclude_duplicates_and_bad_prints(
    spark, tmp_path
):
    ticks = [
        make_tick(i / 10, price, serial=str(i))
        for i, price in enumerate([100.0, 100.0, 150.0, 100.0, 100.0, 90.0])
    ]
    ticks += [make_tick(0.1, 100.0, serial="1"), make_tick(0.5, 101.0, 4, serial="5")]
    bars = JOBS["settled_vwap_bars"](spark, write_tables(tmp_path, ticks=ticks))
    assert_same_rows(
        bars.select("bar_start", "vwap_price_per_sec", "size_per_sec"),
        [(micros_at(0), 100.5, 8)],
    )


def test_backtest_fills_at_later_quotes_and_closes_position_at_last_quote(
    spark, tmp_path
):
    prices = [10.0, 9.0, 12.0, 13.0, 8.0, 7.0, 20.0, 21.0, 30.0]
    ticks = [
        make_tick(second, price, bid=price - 1, ask=price + 1)
        for second, price in enumerate(prices)
    ]
    assert_same_rows(
        JOBS["moving_avg_backtest"](
            spark,
            write_tables(
                tmp_path, ticks=[*ticks, make_tick(9, 1.0), make_tick(10, 99.0)]
            ),
        ),
        [
            ("A", micros_at(2), micros_at(3), 14.0, micros_at(5), 6.0, 6 / 14, 6 / 14),
            (
                "A",
                micros_at(6),
                micros_at(7),
                22.0,
                micros_at(8),
                29.0,
                29 / 22,
                6 / 14 * 29 / 22,
            ),
        ],
    )


def test_reconciliation_reports_first_mismatch(spark, tmp_path):
    def make_partial_bar(second, price=10.0, size=1, volume=7):
        bar = {
            "vwap_price_per_sec": price,
            "size_per_sec": size,
            "volume_till_now": volume,
        }
        return record({"symbol": "A", "start": iso_time(second), **bar})

    partial_bars = [
        make_partial_bar(1),
        make_partial_bar(2, 11.0, size=2),
        make_partial_bar(3, 10.0001),
        make_partial_bar(4, volume=None),
        make_partial_bar(5),
        make_partial_bar(5),
    ]
    ticks = [make_tick(second, volume=7) for second in (0, 2, 3, 4, 5)]
    result = JOBS["bar_reconciliation"](
        spark, write_tables(tmp_path, bar_records=partial_bars, bar_day_ticks=ticks)
    )
    statuses = [
        "archive_only",
        "live_only",
        "size_differs",
        "price_differs",
        "volume_differs",
        "match",
    ]
    assert_same_rows(
        result.select("bar_start", "status"),
        [(micros_at(second), status) for second, status in enumerate(statuses)],
    )
