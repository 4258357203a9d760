"""End-to-end tests for the CLI."""

import json

import pytest

from tests.made_up import land_file, make_payload, record, make_tick
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
)
from tests.worked_example import BAR_COLUMNS, BATCHES, PARTIAL_BARS, RECORDS
from tickloom.cli import main
from tickloom.streaming.views import VIEWS


def test_jobs_command_lists_names_and_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 4 for line in lines)


def test_run_command_writes_job_output(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "candles")
    main(["run", "ohlc_candles_1m", "--data", input_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), SQL_STATEMENTS["ohlc_candles_1m"], input_dir
    )


def test_run_command_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])


def test_run_command_with_store_loads_incrementally(spark, tmp_path):
    for batch_id, records in enumerate(RECORDS):
        land_file(tmp_path / "raw_records.parquet", "raw_records", records)
        output_dir = str(tmp_path / f"tally-{batch_id}")
        main(
            [
                "run",
                "tick_archive_load",
                f"--data={tmp_path}",
                f"--store={tmp_path}/store",
                f"--output={output_dir}",
            ]
        )
    assert sum(row.n_records for row in spark.read.parquet(output_dir).collect()) == 9
    stored_df = spark.read.parquet(f"{tmp_path}/store/archive/table/area=ticks")
    assert_same_rows(stored_df.groupBy("batch_id").count(), [(0, 4), (1, 4)])


@pytest.mark.parametrize("feed_format", ["json", "text"])
def test_live_command_ingests_line_delimited_frames(spark, tmp_path, feed_format):
    lines = [
        json.dumps({"event": "data", "data": make_payload(row)})
        for row in [*BATCHES[1], make_tick(0, symbol="0050")]
    ]
    if feed_format == "json":
        lines = [
            json.dumps({"frame_id": frame_id, "frame_text": text})
            for frame_id, text in enumerate(lines)
        ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "frames").write_text("\n".join(lines) + "\n")
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("feed", "raw-topic", "bar-topic", "checkpoints", "output")
    ]
    main(
        [
            "live",
            *path_args,
            "--feed-format",
            feed_format,
            "--symbols",
            "2330",
            "--once",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output")).select(BAR_COLUMNS),
        PARTIAL_BARS[1],
    )


def test_bars_and_read_commands_run_standalone(spark, tmp_path, capsys):
    common_args = [f"--bar-topic={tmp_path}/bars", "--start=earliest", "--once"]
    for records, partial_bars in zip(RECORDS, PARTIAL_BARS):
        raw_topic = land_file(tmp_path / "raw", "raw_records", records)
        main(
            [
                "bars",
                f"--raw-topic={raw_topic}",
                f"--checkpoint={tmp_path}/builder",
                *common_args,
            ]
        )
        main(["read", f"--checkpoint={tmp_path}/reader", *common_args])
        printed_bars = [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]
        expected = [
            (partial_bar[0], partial_bar[BAR_COLUMNS.index("size_per_sec")])
            for partial_bar in partial_bars
        ]
        assert_same_rows(
            [(bar.get("symbol"), bar.get("size_per_sec")) for bar in printed_bars],
            expected,
        )
    main(
        [
            "read",
            f"--checkpoint={tmp_path}/to-text",
            f"--output={tmp_path}/text",
            *common_args,
        ]
    )
    assert spark.read.text(f"{tmp_path}/text").count() == len(
        PARTIAL_BARS[0] + PARTIAL_BARS[1]
    )


@pytest.mark.parametrize("view", VIEWS)
def test_follow_command_materializes_view_from_raw_topic(spark, tmp_path, view):
    later_records = [
        record(make_payload(make_tick(second, 500.0, symbol="2330")), second)
        for second in (70, 900)
    ]
    topic = land_file(
        tmp_path / "raw", "raw_records", [*RECORDS[0], *RECORDS[1], *later_records]
    )
    main(
        [
            "follow",
            view,
            f"--raw-topic={topic}",
            f"--folder={tmp_path}/view",
            "--start=earliest",
            "--once",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/view/table").count() > 0
