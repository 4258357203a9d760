"""Tests that compaction rewrites the archive's files without changing its data."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.made_up import table, make_tick
from tests.support import (
    JOBS,
    assert_same_rows,
    crashing_move,
    data_dir,
    collect_rows,
    run_sql,
)
from tickloom.operators import compaction
from tickloom.operators.compaction import FILE_BYTES_SETTING, DailyArchive
from tickloom.operators.ordered import SLICE_ROWS_SETTING
from tickloom.plans import sql
from tickloom.session import scoped_conf
from tickloom.sources.storage import STORE_SETTING
from tickloom.sources.tables import read_table

SUMMARY_SQL = f"""SELECT {sql.day_of("trade_time")}, symbol, count(*), count(DISTINCT epoch_us(received_at) // 3600000000),
    {sql.TOTAL_SIZE}, min(tick_id), max(tick_id) FROM ticks GROUP BY ALL"""


def list_active_files(root):
    return sorted(root.rglob("version=*/*.parquet"))


@pytest.fixture
def hourly_ticks(spark):
    return table(
        spark,
        "ticks",
        [
            make_tick(3_600 * hour, symbol=symbol)
            for hour in range(3)
            for symbol in "BA"
        ],
    )


def test_compaction_writes_one_file_per_day_and_is_idempotent(
    strained, awkward_dir, tmp_path
):
    with scoped_conf(strained, {STORE_SETTING: str(tmp_path)}):
        summary_df = JOBS["tick_archive_compaction"](strained, awkward_dir)
        assert_same_rows(
            summary_df.drop("files_before", "files_after"),
            run_sql(SUMMARY_SQL, awkward_dir),
        )
        max_files_before, max_files_after = summary_df.agg(
            F.max("files_before"), F.max("files_after")
        ).first()
        assert max_files_before > max_files_after == 1
        files = list_active_files(tmp_path)
        JOBS["tick_archive_compaction"](strained, awkward_dir)
    assert list_active_files(tmp_path) == files
    stored_df = strained.read.parquet(f"{tmp_path}/daily-archive").drop(
        "trade_date", "version"
    )
    assert_same_rows(stored_df, read_table(strained, awkward_dir, "ticks"))


def test_large_partitions_compact_to_sorted_files_near_target_size(spark, tmp_path):
    ticks = read_table(spark, data_dir("sf0.1"), "ticks").filter(
        "trade_time >= '2024-03-12'"
    )
    ticks = ticks.withColumn(
        "received_at", F.timestamp_seconds(F.pmod(F.hash("tick_id"), F.lit(30)) * 3_600)
    )
    with scoped_conf(spark, {FILE_BYTES_SETTING: 300_000}):
        archive = DailyArchive(spark, str(tmp_path))
    archive.load(ticks)
    archive.compact()
    files = list_active_files(tmp_path)
    assert 1 < len(files) < 10 and all(
        75_000 < file.stat().st_size < 450_000 for file in files
    )
    for file in files:
        rows = pq.ParquetFile(file).read(["symbol", "trade_time"]).drop_null()
        assert rows == rows.sort_by(
            [("symbol", "ascending"), ("trade_time", "ascending")]
        )
    assert_same_rows(archive.read().drop("trade_date"), ticks)


@pytest.mark.parametrize(
    ("file_bytes", "is_one_file"), [(2**20, True), (130_000, False)]
)
def test_rows_sorted_per_task_are_bounded(
    spark, tmp_path, monkeypatch, file_bytes, is_one_file
):
    symbols = ["A", "A", "A", "B", "C", None]
    # Random channel IDs keep the daily partition from compressing into a single small file.
    rows = [
        make_tick(
            n * 7_919 % 100 * 720, symbol=symbols[n % 6], channel_id=uuid.uuid4().hex
        )
        for n in range(6_000)
    ]
    ticks = table(spark, "ticks", rows)
    with scoped_conf(spark, {FILE_BYTES_SETTING: file_bytes}):
        archive = DailyArchive(spark, str(tmp_path))
    archive.load(ticks)
    original_write = DataFrameWriter.parquet
    sorted_row_counts = []

    def write_and_record_counts(writer, path):
        original_write(writer, path)
        if "Sort" in writer._df._jdf.queryExecution().executedPlan().toString():
            sorted_row_counts.extend(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_counts)
    with scoped_conf(spark, {SLICE_ROWS_SETTING: 500}):
        archive.compact()
    assert max(sorted_row_counts) < 1_000
    files = list_active_files(tmp_path)
    sort_columns = ["symbol", "trade_time", "tick_id"]
    assert (len(files) == 1) == is_one_file and sorted(
        tmp_path.rglob("*.parquet")
    ) == files
    for file in files:
        keys = [
            (symbol or "", *rest)
            for symbol, *rest in collect_rows(pq.ParquetFile(file).read(sort_columns))
        ]
        assert keys == sorted(keys)
    assert_same_rows(archive.read().drop("trade_date"), ticks)


@pytest.mark.parametrize("moves_before_crash", [1, 3, 4])
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, hourly_ticks, tmp_path, monkeypatch, moves_before_crash
):
    def load_and_compact():
        DailyArchive(spark, str(tmp_path)).load(hourly_ticks)
        DailyArchive(spark, str(tmp_path)).compact()

    with crashing_move(monkeypatch, moves_before_crash), pytest.raises(OSError):
        load_and_compact()
    assert DailyArchive(spark, str(tmp_path)).read().count() == 2 * min(
        moves_before_crash, 3
    )
    load_and_compact()
    assert_same_rows(
        DailyArchive(spark, str(tmp_path)).read().drop("trade_date"), hourly_ticks
    )


def test_compacted_partition_is_not_committed_on_fingerprint_mismatch(
    spark, hourly_ticks, tmp_path, monkeypatch
):
    archive = DailyArchive(spark, str(tmp_path))
    archive.load(hourly_ticks)
    files = list_active_files(tmp_path)
    monkeypatch.setattr(compaction, "_fingerprint", lambda df: df.inputFiles())
    with pytest.raises(OSError, match="same ticks"):
        archive.compact()
    assert sorted(tmp_path.rglob("*.parquet")) == files and len(files) == 3
