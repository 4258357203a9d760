"""Tests for the live streaming stages: micro-batch output, startup, shutdown and recovery."""

import json
import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.made_up import (
    micros_at,
    make_frame,
    land_file,
    make_payload,
    record,
    table,
    make_tick,
    write_tables,
)
from tests.support import JOBS, assert_same_rows, data_dir, collect_rows
from tests.worked_example import BAR_COLUMNS, BATCHES, PARTIAL_BARS, RECORDS, make_bar
from tickloom.operators.bars import vwap_bars
from tickloom.operators.codec import BAR, KEYED_SCHEMA, TICK
from tickloom.operators.published_bars import merge_partial_bars, read_bars
from tickloom.session import scoped_conf
from tickloom.sources.feed import stream_frames, with_frame_ids
from tickloom.sources.storage import STORE_SETTING
from tickloom.sources.stored import BatchDirectorySink
from tickloom.sources.tables import table_path
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import live
from tickloom.streaming.final_bars import price_line
from tickloom.streaming.live import (
    LiveSettings,
    start_bar_job,
    start_live,
    start_read_back,
)
from tickloom.streaming.runtime import Stages, process_available_input, start_stream


class BarJobHarness:
    """Test harness that runs the bar job on demand between two folder-backed topics."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.checkpoint = str(folder / "checkpoint")
        self.raw_topic = FolderTopic(str(folder / "raw"))
        self.bar_topic = FolderTopic(str(folder / "bars"))
        self.raw_topic.create(spark)

    def receive(self, records):
        land_file(self.folder / "raw", "raw_records", records)

    def publisher(self):
        return self.bar_topic.writer(self.spark, self.checkpoint)

    def run(self, start="earliest", output=None):
        output = output or self.publisher()
        process_available_input(
            self.spark,
            lambda trigger: start_bar_job(
                self.spark, self.raw_topic, output, self.checkpoint, trigger, start
            ),
        )

    def pieces(self):
        return read_bars(self.bar_topic.read(self.spark))


@pytest.fixture
def job(spark, tmp_path):
    return BarJobHarness(spark, tmp_path)


def crash_after(write_batch):
    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    return write_and_crash


def list_parquet_files(folder):
    return sorted(folder.rglob("*.parquet"))


def test_each_batch_publishes_its_partial_bars_once(job):
    for records in RECORDS:
        job.receive(records)
        job.run()
    assert_same_rows(
        job.pieces().select(BAR_COLUMNS), PARTIAL_BARS[0] + PARTIAL_BARS[1]
    )
    assert job.pieces().filter("record_key <> symbol").isEmpty()


def test_bar_payloads_include_publish_timestamp_and_omit_nulls(job):
    job.receive(RECORDS[0])
    job.run()
    payloads = {
        row.record_key: json.loads(row.record_value)
        for row in job.bar_topic.read(job.spark).collect()
    }
    assert list(payloads[b"2330"]) == [field.name for field in BAR.fields]
    assert "vwap_price_per_sec" not in payloads[b"0050"]
    assert payloads[b"0050"]["last_data_time"] == "2024-01-01T00:00:00.200000Z"
    assert job.pieces().select(F.unix_seconds("published_at")).first()[
        0
    ] == pytest.approx(time.time(), abs=120)


def test_batches_without_bars_and_idle_restarts_write_nothing(job, tmp_path):
    job.receive(RECORDS[0])
    job.run()
    files_before = list_parquet_files(tmp_path / "bars")
    job.run()
    for records in ([], [record("not a document"), record({"symbol": "A"})]):
        job.receive(records)
        job.run()
    assert list_parquet_files(tmp_path / "bars") == files_before


def test_batch_retry_after_crash_does_not_publish_duplicates(job):
    job.receive(RECORDS[0])
    with pytest.raises(StreamingQueryException):
        job.run(output=crash_after(job.publisher()))
    job.receive(RECORDS[1])
    job.run()
    assert_same_rows(
        job.pieces().select(BAR_COLUMNS), PARTIAL_BARS[0] + PARTIAL_BARS[1]
    )


def test_batch_retry_after_crash_overwrites_its_output_folder(job, tmp_path):
    sink = BatchDirectorySink(str(tmp_path / "output"))
    job.receive(RECORDS[0])
    with pytest.raises(StreamingQueryException):
        job.run(output=crash_after(sink.write))
    first_attempt_files = list_parquet_files(tmp_path / "output")
    job.run(output=sink.write)
    assert first_attempt_files and not set(first_attempt_files) & set(
        list_parquet_files(tmp_path / "output")
    )
    assert_same_rows(
        read_bars(sink.read(job.spark, KEYED_SCHEMA)).select(BAR_COLUMNS),
        PARTIAL_BARS[0],
    )


def test_latest_skips_existing_records_and_checkpoint_overrides_starting_offsets(job):
    job.receive(RECORDS[0])
    job.run("latest")
    job.receive(RECORDS[1])
    job.run("latest")
    job.run("earliest")
    assert_same_rows(job.pieces().select(BAR_COLUMNS), PARTIAL_BARS[1])


def test_partitions_without_explicit_offsets_start_at_latest(job):
    job.receive([*RECORDS[0], {**RECORDS[1][0], "partition_id": 1}])
    job.run({0: RECORDS[0][2]["log_offset"]})
    job.receive([{**RECORDS[1][3], "partition_id": 1}])
    job.run()
    assert_same_rows(
        job.pieces().select(BAR_COLUMNS),
        [PARTIAL_BARS[0][0], PARTIAL_BARS[0][2], PARTIAL_BARS[1][2]],
    )


def test_partial_bar_with_zero_net_size_contributes_to_merged_bar(job):
    for ticks in (
        [make_tick(0, 12.0, 5), make_tick(0, 10.0, -5)],
        [make_tick(0, 20.0, 2)],
    ):
        job.receive([record(make_payload(row)) for row in ticks])
        job.run()
    assert_same_rows(
        merge_partial_bars(job.pieces(), F.col("log_offset")),
        [make_bar("A", 0, 25.0, 2, None, 0, None)],
    )


def test_read_back_prints_each_bar_to_console_once(job, tmp_path, capsys):
    console_outputs = []
    checkpoint = str(tmp_path / "reader")
    for records in RECORDS:
        job.receive(records)
        job.run()
        process_available_input(
            job.spark,
            lambda trigger: start_read_back(
                job.spark, job.bar_topic, None, checkpoint, trigger, "earliest"
            ),
        )
        console_outputs.append(capsys.readouterr().out)
    assert [(":110.0" in text, ":130.0" in text) for text in console_outputs] == [
        (True, False),
        (False, True),
    ]


def test_console_sink_prints_every_row_of_large_batch_in_order(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(live, "_PRINTED_AT_ONCE", 700)
    topic = FolderTopic(table_path(data_dir("sf0.01"), "bar_records"))
    process_available_input(
        spark,
        lambda trigger: start_read_back(
            spark, topic, None, str(tmp_path), trigger, "earliest"
        ),
    )
    printed_rows = [
        json.loads(line) for line in capsys.readouterr().out.split("\n")[:-1]
    ]
    bars = read_bars(topic.read(spark)).orderBy(
        "appended_at", "partition_id", "log_offset"
    )
    expected = collect_rows(bars.select("partition_id", "log_offset"))
    assert (
        len(expected) > 3_000
        and [(row["partition_id"], row["log_offset"]) for row in printed_rows]
        == expected
    )


def test_default_trigger_interval_is_one_second(job):
    with Stages(
        [start_bar_job(job.spark, job.raw_topic, job.publisher(), job.checkpoint)]
    ) as stages:
        assert stages.queries[0]._jsq.streamingQuery().trigger().intervalMs() == 1_000


def test_rate_limit_does_not_change_merged_bars(job, tmp_path):
    spark = job.spark
    rows = [make_tick(n // 50, symbol=f"S{n % 5}", volume=n) for n in range(200)]
    ticks = table(spark, "ticks", rows).drop("received_at").repartition(4)
    with scoped_conf(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5}
    ):
        job.raw_topic.writer(spark)(TICK.encode(ticks, position=F.col("tick_id")), 0)
    job.raw_topic = replace(job.raw_topic, options={"maxFilesPerTrigger": "1"})
    job.run()
    assert job.pieces().select("log_offset").distinct().count() == 5
    assert_same_rows(
        merge_partial_bars(job.pieces(), F.col("log_offset")), vwap_bars(ticks)
    )


def test_text_file_lines_get_unique_ids_in_arrival_order(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    frames_with_ids = []
    mtime = time.time()
    feed_dir.mkdir()

    def collect_batch(batch_df, batch_id):
        frames_with_ids.extend(collect_rows(with_frame_ids(batch_df, batch_id)))

    for file_names in ("ba", "c"):
        for name in file_names:
            (feed_dir / name).write_text(
                "".join(f"{name}{line:03}\n" for line in range(300))
            )
            os.utime(feed_dir / name, (mtime, mtime))
        with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": 400}):
            frames = stream_frames(spark, str(feed_dir), "text")
            process_available_input(
                spark,
                lambda trigger: start_stream(
                    frames, collect_batch, str(tmp_path / "checkpoint"), trigger
                ),
            )
    assert len(dict(frames_with_ids)) == 900
    assert [text for _, text in sorted(frames_with_ids)] == sorted(
        text for _, text in frames_with_ids
    )


def test_republishing_history_does_not_duplicate_ticks_in_live_views(spark, tmp_path):
    rows = [make_tick(0, 10.0), make_tick(1, 20.0), make_tick(200, 30.0)]
    folder = write_tables(
        tmp_path / "data",
        ticks=rows,
        subscriptions=[{"symbol": "A", "channel": "trades"}],
    )
    with scoped_conf(spark, {STORE_SETTING: str(tmp_path)}):
        assert [
            JOBS["watchlist_replay_to_raw_topic"](spark, folder).count()
            for _ in range(2)
        ] == [3, 3]
    topic = FolderTopic(f"{tmp_path}/republish/raw_data")
    checkpoint = str(tmp_path / "checkpoint")
    price_stream = price_line(topic.stream(spark, checkpoint, "earliest"))
    process_available_input(
        spark,
        lambda trigger: start_stream(
            price_stream, str(tmp_path / "line"), checkpoint, trigger
        ),
    )
    expected = [("A", micros_at(0), 10.0, 10.0, 1), ("A", micros_at(1), 20.0, 15.0, 2)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "line")), expected)


@pytest.fixture
def settings(tmp_path):
    topics = FolderTopic(str(tmp_path / "raw")), FolderTopic(str(tmp_path / "bars"))
    return LiveSettings(
        str(tmp_path / "feed"),
        *topics,
        str(tmp_path / "checkpoints"),
        output=str(tmp_path / "out"),
    )


def test_pipeline_runs_all_stages_concurrently_and_resumes_from_checkpoints(
    spark, settings, tmp_path
):
    (tmp_path / "feed").mkdir()
    for ticks in BATCHES:
        with start_live(spark, settings) as stages:
            assert len(spark.streams.active) == 3
            frames = [
                make_frame(make_payload(row))
                for row in [*ticks, make_tick(0, symbol="UNWATCHED")]
            ]
            land_file(tmp_path / "feed", "feed_frames", frames)
            stages.drain()
            stages.wait(should_stop=lambda: True)
        assert not spark.streams.active
    assert_same_rows(
        spark.read.parquet(settings.output).select(BAR_COLUMNS),
        PARTIAL_BARS[0] + PARTIAL_BARS[1],
    )


def test_new_checkpoints_on_existing_topics_read_only_new_records(
    spark, settings, tmp_path
):
    for run, ticks in zip(("old", "new"), BATCHES):
        frames = [
            make_frame(make_payload(row), frame_id=frame_id)
            for frame_id, row in enumerate(ticks)
        ]
        paths = {name: str(tmp_path / run / name) for name in ("checkpoints", "output")}
        run_settings = replace(
            settings,
            feed_path=land_file(tmp_path / run / "feed", "feed_frames", frames),
            **paths,
        )
        with start_live(spark, run_settings) as stages:
            stages.drain()
    assert_same_rows(
        spark.read.parquet(run_settings.output).select(BAR_COLUMNS), PARTIAL_BARS[1]
    )


def test_stage_failure_stops_all_stages(spark, settings, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "damaged.parquet").write_text("made up to be no Parquet file")
    with pytest.raises(StreamingQueryException), start_live(spark, settings) as stages:
        stages.wait()
    assert not spark.streams.active


def test_stage_startup_failure_leaves_no_active_queries(spark, settings):
    with pytest.raises(AnalysisException):
        start_live(spark, settings)
    assert not spark.streams.active
