"""Verify that a replay emits every row exactly once in arrival order, regardless of table order."""

import math
from itertools import pairwise

from tests.made_up import table, make_tick
from tests.support import assert_same_rows, collect_rows
from tickloom.session import scoped_conf
from tickloom.sources.storage import Storage, materialize
from tickloom.sources.tables import read_table
from tickloom.streaming import alerts, runtime
from tickloom.streaming.arrival_clock import END_OF_INPUT_MICROS
from tickloom.streaming.replay import Replay
from tickloom.streaming.runtime import start_stream


def collect_batches(replay):
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(sorted(collect_rows(batch_df)))

    replay.play(
        lambda trigger: start_stream(
            replay.stream(), collect_batch, replay.checkpoint, trigger
        )
    )
    return batches


def test_batches_are_balanced_and_in_arrival_order(strained, awkward_dir):
    ticks = read_table(strained, awkward_dir, "ticks").select("received_at", "tick_id")
    batches = collect_batches(Replay(ticks, "received_at"))
    assert_same_rows([row for batch in batches for row in batch], ticks)
    assert (
        len(batches) == math.ceil(ticks.count() / 900)
        and max(map(len, batches)) < 1_400
    )
    assert all(
        batch[-1][0] < next_batch[0][0] for batch, next_batch in pairwise(batches)
    )


def test_closing_replay_emits_end_of_input_markers(spark, awkward_dir):
    ticks = read_table(spark, awkward_dir, "ticks").select("received_at", "tick_id")
    *_, last_data_batch, marker_batch = collect_batches(
        Replay(ticks, "received_at", closing=True)
    )
    assert [last_data_batch[-1]] == marker_batch == [(END_OF_INPUT_MICROS, None)]


def test_file_count_depends_on_batches_not_input_partitions(strained, awkward_dir):
    ticks = read_table(strained, awkward_dir, "ticks").select("received_at", "tick_id")
    replay = Replay(materialize(ticks.repartition(16)), "received_at")
    assert len(
        Storage(strained).find(f"{replay.folder}/waiting/*/*.parquet")
    ) == math.ceil(ticks.count() / 900)


def test_batches_stay_balanced_when_sparse_histogram_spans_many_partitions(strained):
    frames = strained.range(4_500).selectExpr("id * id * id - 1000000 AS frame_id")
    with scoped_conf(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        replay = Replay(frames, "frame_id")
    batches = collect_batches(replay)
    assert [row for batch in batches for row in batch] == sorted(collect_rows(frames))
    assert len(batches) == 5 and all(840 <= len(batch) <= 960 for batch in batches)


def test_larger_table_increases_batch_count_not_batch_size_on_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "is_local", lambda _: False)
    monkeypatch.setattr("tickloom.streaming.replay._DELIVERY_ROWS_PER_TASK", 250)
    monkeypatch.setattr("tickloom.streaming.replay._MIN_TASK_ROWS", 15)
    cores = spark.sparkContext.defaultParallelism
    batch_stats = []

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append(
            (
                batch_df.count(),
                int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
        )

    with scoped_conf(spark, {"spark.sql.shuffle.partitions": 25 * cores}):
        replay = Replay(
            spark.range(1_000 * cores).selectExpr("id * 100 AS frame_id"), "frame_id"
        )
        replay.play(
            lambda trigger: start_stream(
                replay.stream(), record_batch_stats, replay.checkpoint, trigger
            )
        )
    sizes, partition_counts = zip(*batch_stats)
    assert partition_counts == (cores,) * 4
    assert sum(sizes) == 1_000 * cores and max(sizes) < 300 * cores


def test_state_on_mounted_disk_uses_filesystem_checkpoint_manager_on_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "is_local", lambda _: False)
    jump_tick = make_tick(61, 20.0)
    manager_classes = set()
    alert_rows = []

    def collect_batch(batch_df, batch_id):
        manager_classes.add(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.checkpointFileManagerClass", ""
            )
        )
        alert_rows.extend(collect_rows(batch_df.select("tick_id", "price_ratio")))

    replay = Replay(
        table(spark, "ticks", [make_tick(0), jump_tick, make_tick(62)]),
        "received_at",
        closing=True,
    )
    replay.play(
        lambda trigger: start_stream(
            alerts.price_jumps(replay.stream()),
            collect_batch,
            replay.checkpoint,
            trigger,
        )
    )
    assert [name.rpartition(".")[2] for name in manager_classes] == [
        "FileSystemBasedCheckpointFileManager"
    ]
    assert alert_rows == [(jump_tick["tick_id"], 2.0)]
