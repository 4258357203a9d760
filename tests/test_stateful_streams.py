"""Step-by-step tests of stateful jobs. Every step restarts the job, so all state must come from its checkpoint."""

import pytest

from tests import worked_example
from tests.made_up import micros_at, land_file, record, make_tick
from tests.support import assert_same_rows, collect_rows
from tickloom.sources.feed import build_watchlist
from tickloom.sources.tables import SCHEMAS, stream_parquet
from tickloom.streaming import activity, alerts, final_bars
from tickloom.streaming.runtime import UNTIL_CAUGHT_UP, start_stream, stream_conf


class MicroBatchRunner:
    def __init__(self, spark, folder, start, table):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.table = table
        self.state_rows = None

    def __call__(self, *rows):
        """Write `rows` to the input directory, run the job until caught up, and return the emitted rows."""
        emitted = []
        input_dir = land_file(self.folder / "inbox", self.table, rows)
        stream = stream_parquet(self.spark, input_dir, SCHEMAS[self.table])
        checkpoint = str(self.folder / "checkpoint")
        with stream_conf(self.spark, tasks=2):
            query = self.start(
                stream,
                lambda batch, _: emitted.extend(collect_rows(batch)),
                checkpoint,
                UNTIL_CAUGHT_UP,
            )
            query.awaitTermination()
        self.state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return emitted


@pytest.fixture
def stepper(spark, tmp_path):
    def make_runner(job=None, start=None, table="ticks"):
        return MicroBatchRunner(
            spark,
            tmp_path,
            start or (lambda df, *args: start_stream(job(df), *args)),
            table,
        )

    return make_runner


def make_heartbeat(seconds):
    """Build a row that only advances the arrival time."""
    return {"tick_id": 0, "received_at": micros_at(seconds)}


def test_final_bars_are_emitted_once_when_window_closes(stepper):
    step = stepper(final_bars.final_bars)
    assert step(*worked_example.BATCHES[0]) == step(*worked_example.BATCHES[1]) == []
    assert_same_rows(step(make_heartbeat(63.5)), worked_example.COMPLETE_BARS[:3])
    assert step.state_rows == 2
    too_late_tick = make_tick(5.5, symbol="2330", received_at=micros_at(65.500001))
    assert_same_rows(
        step(too_late_tick, make_heartbeat(70)), worked_example.COMPLETE_BARS[3:]
    )
    assert step.state_rows == 0


def test_future_dated_tick_does_not_close_windows(stepper):
    step = stepper(final_bars.final_bars)
    assert step(make_tick(0.1, 10.0), make_tick(86_400, received_at=micros_at(1))) == []
    assert step(make_tick(0.2, 20.0, received_at=micros_at(60.2))) == []
    assert_same_rows(
        step(make_heartbeat(100)),
        [worked_example.make_bar("A", 0, 15.0, 2, None, 0.2, None)],
    )


def test_deduplication_keeps_first_delivery_of_trade(stepper):
    step = stepper(final_bars.deduplicated_bars)
    step(
        make_tick(0, 99.0, serial="1", received_at=micros_at(2)),
        make_tick(0, 10.0, serial="1", received_at=micros_at(1)),
        make_tick(0, 40.0),
    )
    step(
        make_tick(0, 77.0, serial="1", received_at=micros_at(60)),
        make_tick(0, 40.0, received_at=micros_at(60)),
    )
    assert_same_rows(step(make_heartbeat(100)), [("A", micros_at(0), 3, 3, 30.0)])
    assert step.state_rows == 0


def test_price_line_is_correct_across_restarts(stepper):
    step = stepper(final_bars.price_line, table="raw_records")
    assert step(*worked_example.RECORDS[0]) == step(*worked_example.RECORDS[1]) == []
    assert_same_rows(step(record(None, 63.5)), worked_example.PRICE_LINE[:3])
    assert_same_rows(step(record(None, 80)), worked_example.PRICE_LINE[3:])
    assert step.state_rows == 0


def test_late_trade_merges_two_bursts(stepper):
    step = stepper(start=activity.start_bursts)
    assert (
        step(make_tick(0), make_tick(10), make_tick(15.000001))
        == step(make_tick(5, received_at=micros_at(65)))
        == []
    )
    bursts = [
        ("A", micros_at(0), micros_at(10), 3, 3, 10.0),
        ("A", micros_at(15.000001), micros_at(15.000001), 1, 1, 10.0),
    ]
    assert_same_rows(step(make_heartbeat(100)), bursts)
    assert step.state_rows == 0


def test_price_jump_is_evaluated_as_soon_as_previous_minute_is_final(stepper):
    step = stepper(alerts.price_jumps)
    jump_tick = make_tick(61, 100.0)
    assert (
        step(make_tick(30, 100.0), jump_tick, make_tick(62, 110.0))
        == step(make_tick(59, 120.0, received_at=micros_at(119)))
        == []
    )
    assert_same_rows(
        step(make_heartbeat(122)),
        [(jump_tick["tick_id"], "A", micros_at(61), 100.0, 110.0, 100 / 110)],
    )
    late_tick = make_tick(119.999999, 55.0, received_at=micros_at(179.999999))
    assert step(make_heartbeat(179.999999)) == []
    assert_same_rows(
        step(late_tick),
        [(late_tick["tick_id"], "A", late_tick["trade_time"], 55.0, 110.0, 0.5)],
    )
    assert step(make_heartbeat(400)) == step(make_heartbeat(500)) == []
    assert step.state_rows == 0


def test_each_window_is_ranked_once(stepper):
    step = stepper(
        start=lambda *args: activity.start_volume_leaders(*args, places=2, width=120)
    )
    assert (
        step(
            make_tick(0, size=5, symbol="C"),
            make_tick(1, size=5, symbol="B"),
            make_tick(2),
            make_tick(60, size=9),
        )
        == []
    )
    assert_same_rows(
        step(make_heartbeat(122)),
        [(micros_at(-60), 1, "B", 5, 10.0), (micros_at(-60), 2, "C", 5, 10.0)],
    )
    later_rankings = [
        (micros_at(0), 1, "A", 10, 10.0),
        (micros_at(0), 2, "B", 5, 10.0),
        (micros_at(60), 1, "A", 9, 10.0),
    ]
    assert_same_rows(step(make_heartbeat(300)), later_rankings)
    assert step.state_rows == 0


def test_silence_alert_is_raised_during_gap_and_closed_when_it_ends(spark, stepper):
    step = stepper(
        lambda ticks: alerts.detect_silences(
            ticks, build_watchlist(spark, ["A", "A", "MUTE"])
        )
    )
    assert step(make_tick(0), make_tick(60, symbol="OTHER")) == []
    assert step(make_tick(61, channel="books")) == [
        ("A", "raised", micros_at(0), None, 61_000_000)
    ]
    assert step(make_heartbeat(70)) == []
    assert step(make_tick(80)) == [
        ("A", "resumed", micros_at(0), micros_at(80), 80_000_000)
    ]
    assert step(make_heartbeat(200)) == [
        ("A", "raised", micros_at(80), None, 120_000_000)
    ]
    first_day_state_rows = step.state_rows
    assert step(make_heartbeat(210), make_heartbeat(90_000)) == [
        ("A", "day_ended", micros_at(80), None, 130_000_000)
    ]
    assert step.state_rows == first_day_state_rows


def test_out_of_order_row_does_not_rewind_arrival_time(spark, stepper):
    step = stepper(
        lambda ticks: alerts.detect_silences(ticks, build_watchlist(spark, ["A"]))
    )
    assert step(make_tick(0), make_heartbeat(60.2)) == [
        ("A", "raised", micros_at(0), None, 60_200_000)
    ]
    assert step(make_heartbeat(59.9)) == step(make_heartbeat(61)) == []
