"""Tests that writes to stored tables are idempotent and rewrite only the affected partitions."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.made_up import (
    micros_at,
    make_frame,
    iso_time,
    land_file,
    make_payload,
    record,
    table,
    make_tick,
)
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    crashing_move,
    data_dir,
    collect_rows,
)
from tickloom.functions.clock import utc_date
from tickloom.operators import bar_store
from tickloom.operators.quality import split_valid
from tickloom.operators.sketches import estimate_distinct_counts, store_daily_sketches
from tickloom.sources.storage import (
    Storage,
    materialize,
    scratch_tables,
    get_shared_dir,
)
from tickloom.sources.tables import RECORD_SCHEMA, SCHEMAS, read_table, stream_parquet
from tickloom.streaming.runtime import process_available_input
from tickloom.streaming.stores import PriceBoard, TickArchive, start_bar_table

DAY = 86_400


def list_files(folder):
    files = sorted(folder.rglob("*.parquet"))
    assert files
    return files


def delete_last_commit(checkpoint):
    """Delete the checkpoint's last commit to simulate a crash just after a batch's output was written."""
    last_commit = max((checkpoint / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def backfill(*ticks):
        frames = [make_frame(make_payload(tick)) for tick in ticks]
        return bar_store.backfill_bars(
            table(spark, "feed_frames", frames * 2), str(tmp_path)
        )

    backfill(make_tick(0, 10.0), make_tick(DAY, 20.0), make_tick(DAY + 1, 30.0))
    first_day_files = list_files(tmp_path / "trade_date=2024-01-01")
    bars = backfill(make_tick(DAY, 25.0))
    expected = [(micros_at(0), 10.0, 1), (micros_at(DAY), 25.0, 1)]
    assert_same_rows(
        bars.select("bar_start", "vwap_price_per_sec", "size_per_sec"), expected
    )
    assert list_files(tmp_path / "trade_date=2024-01-01") == first_day_files


def test_rollups_are_partitioned_by_width_and_date(spark, tmp_path):
    bar_store.store_rollups(
        table(spark, "ticks", [make_tick(0), make_tick(7), make_tick(DAY)]),
        str(tmp_path),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/current/width_seconds=60/trade_date=2024-01-01")
        .first()
        .n_ticks
        == 2
    )


def test_incremental_daily_loads_keep_every_tick_in_rollups_and_sketches(
    spark, tmp_path
):
    folder = data_dir("sf0.01")
    arrival_date = utc_date("received_at")
    ticks = read_table(spark, folder, "ticks")
    days = sorted(day for (day,) in ticks.select(arrival_date).distinct().collect())
    assert (
        ticks.filter(utc_date("trade_time") == F.date_sub(arrival_date, 1)).count() > 0
    )
    for day in [*days, days[1]]:
        rollups = bar_store.store_rollups(
            ticks.filter(arrival_date == day), str(tmp_path / "rollups")
        )
        sketches = store_daily_sketches(
            ticks.filter(arrival_date == day), str(tmp_path / "sketches")
        )
    assert_matches_sql(
        rollups.drop("trade_date"), SQL_STATEMENTS["bar_rollups"], folder
    )
    full_load = {
        day: counts
        for day, *counts in collect_rows(JOBS["approx_distinct_trades"](spark, folder))
    }
    incremental = {
        day: counts for day, *counts in collect_rows(estimate_distinct_counts(sketches))
    }
    assert {day: counts[0] for day, counts in incremental.items()} == {
        day: counts[0] for day, counts in full_load.items()
    }
    assert incremental[None] == pytest.approx(full_load[None], rel=0.02)


def test_backfill_ignores_frames_outside_requested_days(spark, tmp_path):
    def make_frames(*ticks):
        return table(
            spark, "feed_frames", [make_frame(make_payload(tick)) for tick in ticks]
        )

    bar_store.backfill_bars(make_frames(make_tick(0), make_tick(1)), str(tmp_path))
    bars = bar_store.backfill_bars(
        make_frames(make_tick(2), make_tick(DAY)),
        str(tmp_path),
        days=[date(2024, 1, 2)],
    )
    assert_same_rows(
        bars.select("bar_start"), [(micros_at(0),), (micros_at(1),), (micros_at(DAY),)]
    )


def test_load_merges_late_ticks_into_earlier_bars_and_is_idempotent(spark, tmp_path):
    late_tick = make_tick(0.2, 20.0, volume=1, received_at=micros_at(2 * DAY))
    ticks = table(
        spark,
        "ticks",
        [make_tick(0.5, 10.0, volume=2), make_tick(DAY, 30.0), late_tick],
    )
    bar_table = bar_store.get_loaded_bar_table(str(tmp_path))
    for day in (1, 2):
        bar_store.apply_load(bar_table, ticks, date(2024, 1, day))
    second_day_files = list_files(tmp_path / "current" / "trade_date=2024-01-02")
    for day in (3, 3, 1, 9):
        bar_store.apply_load(bar_table, ticks, date(2024, 1, day))
    assert_same_rows(
        bar_table.read(spark).select(
            "bar_start", "vwap_price_per_sec", "volume_till_now", "n_loads", "last_load"
        ),
        [(micros_at(0), 15.0, 2, 2, 19_725), (micros_at(DAY), 30.0, None, 1, 19_724)],
    )
    assert (
        list_files(tmp_path / "current" / "trade_date=2024-01-02") == second_day_files
    )


def test_bar_table_merges_partial_bars_and_ignores_replays_across_restarts(
    spark, tmp_path
):
    def make_partial_bar(second, price, size, published_at):
        fields = {
            "symbol": "A",
            "start": iso_time(second),
            "current_time": iso_time(published_at),
        }
        return record(
            {
                **fields,
                "vwap_price_per_sec": price,
                "size_per_sec": size,
                "volume_till_now": size,
            },
            published_at,
        )

    def run_stream(*records):
        stream = stream_parquet(
            spark, land_file(tmp_path / "topic", "bar_records", records), RECORD_SCHEMA
        )
        process_available_input(
            spark, lambda trigger: start_bar_table(stream, bar_table, trigger)
        )
        return bar_table.read(spark).select(
            "bar_start", "n_pieces", "vwap_price_per_sec", "volume_till_now"
        )

    bar_table = bar_store.PublishedBarTable(str(tmp_path / "bars"))
    assert_same_rows(
        run_stream(make_partial_bar(0, 10.0, 1, 1)), [(micros_at(0), 1, 10.0, 1)]
    )
    expected = [(micros_at(0), 2, 17.5, 3), (micros_at(1), 1, 5.0, 2)]
    assert_same_rows(
        run_stream(
            make_partial_bar(0, 20.0, 3, 2),
            make_partial_bar(0, 10.0, 1, 3),
            make_partial_bar(1, 5.0, 2, 3),
        ),
        expected,
    )
    delete_last_commit(tmp_path / "bars" / "checkpoint")
    assert_same_rows(run_stream(), expected)
    assert len(list_files(tmp_path / "bars" / "pieces")) == 1


def test_archive_stores_records_exactly_once_and_quarantines_malformed_bytes(
    spark, tmp_path
):
    archive = TickArchive(str(tmp_path / "archive"))
    # The second record is intentionally malformed.
    for records in (
        [record(make_payload(make_tick(0))), record(b"\xff{")],
        [record(make_payload(make_tick(1))), record({"size": 4})],
    ):
        stream = stream_parquet(
            spark, land_file(tmp_path / "topic", "raw_records", records), RECORD_SCHEMA
        )
        process_available_input(spark, lambda trigger: archive.start(stream, trigger))
        delete_last_commit(tmp_path / "archive" / "checkpoint")
    outcome_totals = archive.tally(spark).select("outcome", "n_records", "total_size")
    assert_same_rows(
        outcome_totals, [("stored", 2, 2), ("not_json", 1, None), ("no_symbol", 1, 4)]
    )
    quarantine = spark.read.parquet(archive.quarantine_path)
    assert_same_rows(
        quarantine.select("record_value"), [(b"\xff{",), (b'{"size": 4}',)]
    )
    assert {"partition_id", "log_offset", "channel"} <= set(
        spark.read.parquet(archive.ticks_path).columns
    )


def test_price_board_upserts_changed_symbols_and_counts_each_tick_once(spark, tmp_path):
    def run_stream(*ticks):
        stream = stream_parquet(
            spark, land_file(tmp_path / "inbox", "ticks", ticks), SCHEMAS["ticks"]
        )
        process_available_input(
            spark,
            lambda trigger: board.start(stream, str(tmp_path / "checkpoint"), trigger),
        )
        return board.read(spark).select("symbol", "price", "bid", "n_ticks")

    board = PriceBoard(str(tmp_path / "board"), buckets=2)
    unchanged_rows = [(symbol, 10.0, None, 1) for symbol in "BCDEFG"]
    assert_same_rows(
        run_stream(
            make_tick(5, 50.0), *[make_tick(0, symbol=row[0]) for row in unchanged_rows]
        ),
        [("A", 50.0, None, 1), *unchanged_rows],
    )
    files_before = list_files(tmp_path / "board")
    assert_same_rows(
        run_stream(make_tick(1, 11.0, bid=9.0)), [("A", 50.0, 9.0, 2), *unchanged_rows]
    )
    assert len(set(files_before) & set(list_files(tmp_path / "board"))) == 1
    delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(run_stream(), [("A", 50.0, 9.0, 2), *unchanged_rows])


@pytest.mark.parametrize("moves_before_crash", [0, 1, 2])
def test_crash_during_price_board_write_loses_no_symbols(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    def run_stream(*ticks):
        stream = stream_parquet(
            spark, land_file(tmp_path / "inbox", "ticks", ticks), SCHEMAS["ticks"]
        )
        process_available_input(
            spark,
            lambda trigger: open_board().start(
                stream, str(tmp_path / "checkpoint"), trigger
            ),
        )

    def open_board():
        return PriceBoard(str(tmp_path / "board"), buckets=2)

    run_stream(*[make_tick(0, symbol=symbol) for symbol in "ABCDEFGHIJ"])
    with crashing_move(monkeypatch, moves_before_crash), pytest.raises(
        StreamingQueryException
    ):
        run_stream(*[make_tick(1, symbol=symbol) for symbol in "ABCDEF"])
    assert_same_rows(
        open_board().read(spark).select("symbol"),
        [(symbol,) for symbol in "ABCDEFGHIJ"],
    )
    run_stream()
    assert_same_rows(
        open_board().read(spark).select("symbol", "n_ticks"),
        zip("ABCDEFGHIJ", [2] * 6 + [1] * 4),
    )


def test_corrected_tick_is_removed_from_quarantine(spark, tmp_path):
    paths = (str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    other_day_tick = make_tick(DAY, -1.0)
    split_valid(
        table(spark, "ticks", [make_tick(0, -1.0, tick_id=-1), other_day_tick]), *paths
    )
    quarantine = split_valid(table(spark, "ticks", [make_tick(0, tick_id=-1)]), *paths)
    for df in (quarantine, spark.read.parquet(paths[1])):
        assert_same_rows(df.select("tick_id"), [(other_day_tick["tick_id"],)])
    assert_same_rows(spark.read.parquet(paths[0]).select("tick_id"), [(-1,)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        files = scratch_df.inputFiles()
        materialized_df = materialize(scratch_df)
    assert (
        files
        and not any(map(Storage(spark).exists, files))
        and materialized_df.count() == 3
    )


def test_validation_puts_every_tick_in_exactly_one_table(spark, tmp_path):
    valid_tick = make_tick(0)
    invalid_tick = make_tick(None, -1.0, symbol="a")
    quarantine = split_valid(
        table(spark, "ticks", [valid_tick, invalid_tick]),
        str(tmp_path / "clean"),
        str(tmp_path / "quarantine"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean")).select("tick_id"),
        [(valid_tick["tick_id"],)],
    )
    expected = [(invalid_tick["tick_id"], ["bad_symbol", "no_time", "bad_price"])]
    assert_same_rows(quarantine.select("tick_id", "broken_rules"), expected)


def test_shared_dir_must_be_configured_unless_session_is_local():
    def make_session_stub(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_dir(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_dir(make_session_stub("local[2]", {})).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_stub("yarn", {}))
