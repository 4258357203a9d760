"""Persisted bar tables: backfills, rollups, and incremental merges of late ticks and partial bars."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, SECOND, second_of_day, utc_date
from tickloom.operators.bars import (
    BAR_INPUT,
    ROLLUP_WIDTHS,
    bar_start,
    finalize_bars,
    merge_partial_aggregates,
    aggregate_ticks,
    rollup_bars,
    vwap_bars,
)
from tickloom.operators.codec import TICK
from tickloom.operators.feed import parse_tick_frames
from tickloom.operators.published_bars import (
    decode_partial_bars,
    build_complete_bars,
    deduplicate_partial_bars,
)
from tickloom.sources.stored import (
    MergedTable,
    VersionedTable,
    cached,
    cluster_by_partition,
    read_stored,
    overwrite_partitions,
)

_BACKFILL_INPUT = TICK.only(*BAR_INPUT.columns, "serial")

_LOADED_BAR_SCHEMA = """symbol string, bar_start timestamp, bar_end timestamp, vwap_price_per_sec double,
    size_per_sec bigint, volume_till_now bigint, last_data_time timestamp, is_continuous boolean,
    n_loads bigint, last_load date, trade_date date"""

_ROLLUP_SCHEMA = """width_seconds int, symbol string, bar_start timestamp, n_ticks bigint, total_size bigint, vwap double,
    last_data_time timestamp, volume_till_now bigint, is_continuous boolean, trade_date date"""

_PUBLISHED_BAR_SCHEMA = """symbol string, bar_start timestamp, n_pieces bigint, size_per_sec bigint,
    vwap_price_per_sec double, last_data_time timestamp, volume_till_now bigint, is_continuous boolean"""

_PARTIAL_BAR_SCHEMA = """symbol string, bar_start timestamp, bar_end timestamp, vwap_price_per_sec double, size_per_sec bigint,
    volume_till_now bigint, last_data_time timestamp, is_continuous boolean,
    arrival struct<appended_at: timestamp, partition_id: bigint, log_offset: bigint>, trade_date date, trade_hour int"""

_HOUR_PARTITION_COLUMNS = ("trade_date", "trade_hour")


def backfill_bars(
    frames: DataFrame, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Rebuild date partitions of the bar table at `path` from landed frames, and return the table.

    Pass the `days` that the frames fully cover. By default, every date in the input is overwritten, even if it has only one frame.
    """
    ticks = parse_tick_frames(frames, _BACKFILL_INPUT).select(
        "frame_id", *_BACKFILL_INPUT.columns
    )
    if days is not None:
        ticks = ticks.filter(utc_date("trade_time").isin(*days))
    bars = vwap_bars(ticks.distinct(), tie_breaker="frame_id").select(
        utc_date("bar_start").alias("trade_date"), "*"
    )
    overwrite_partitions(cluster_by_partition(bars, "trade_date"), path, "trade_date")
    return read_stored(frames.sparkSession, path, bars.schema)


def store_rollups(ticks: DataFrame, path: str) -> DataFrame:
    """Merge complete daily loads into the rollup table, partitioned by width and date, and return the table."""
    table = MergedTable(
        path,
        _ROLLUP_SCHEMA,
        lambda parts: _with_date_partition(rollup_bars(parts)),
        ["width_seconds", "trade_date"],
    )
    apply_loads(table, ticks, min(ROLLUP_WIDTHS))
    return table.read(ticks.sparkSession)


def get_loaded_bar_table(path: str) -> MergedTable:
    """Return the date-partitioned table of one-second bars that `apply_loads` maintains."""
    return MergedTable(path, _LOADED_BAR_SCHEMA, _merge_loads)


def apply_loads(table: MergedTable, ticks: DataFrame, width: int = SECOND) -> None:
    """Merge ticks into their bars, regardless of trade date. A load is the set of ticks received on one UTC date.

    The ticks are read once and each affected date partition is written once, regardless of the number of loads.
    """
    load_date = utc_date("received_at").alias("load_date")
    table.apply(
        _with_date_partition(
            aggregate_ticks(ticks, bar_start(width), "symbol", load_date)
        )
    )


def apply_load(table: MergedTable, ticks: DataFrame, load_date: date) -> None:
    """Merge only the ticks received on `load_date`."""
    day_start = datetime.combine(load_date, time(), UTC)
    received_at = F.col("received_at")
    apply_loads(
        table,
        ticks.filter(
            (received_at >= day_start) & (received_at < day_start + timedelta(days=1))
        ),
    )


class PublishedBarTable:
    """Complete bars at `<path>/current`, merged from the bar topic's partial bars and partitioned by hour to keep updates small.

    Each hour's deduplicated partial bars are stored as one compacted version, so batch cost does not grow with batch count.
    """

    def __init__(self, path: str):
        self.path = path
        self._pieces = VersionedTable(
            f"{path}/pieces", _PARTIAL_BAR_SCHEMA, _HOUR_PARTITION_COLUMNS
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Merge one batch of bar topic records into their bars. Idempotent: duplicate partial bars are ignored."""
        spark = records.sparkSession
        with cached(_with_hour_partition(decode_partial_bars(records))) as incoming:
            if not (affected_hours := self._pieces.partitions_of(incoming)):
                return
            partial_bars = deduplicate_partial_bars(
                self._pieces.read(spark, affected_hours).unionByName(incoming)
            )
            self._pieces.replace(
                cluster_by_partition(
                    _with_hour_partition(partial_bars), *_HOUR_PARTITION_COLUMNS
                )
            )
        bars = _with_hour_partition(
            build_complete_bars(self._pieces.read(spark, affected_hours))
        )
        overwrite_partitions(
            cluster_by_partition(bars, *_HOUR_PARTITION_COLUMNS),
            f"{self.path}/current",
            *_HOUR_PARTITION_COLUMNS,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_stored(spark, f"{self.path}/current", _PUBLISHED_BAR_SCHEMA)


def _merge_loads(parts: DataFrame) -> DataFrame:
    load_stats = [F.count("*").alias("n_loads"), F.max("load_date").alias("last_load")]
    merged = merge_partial_aggregates(parts, "bar_start", "symbol", also=load_stats)
    return _with_date_partition(finalize_bars(merged, keep=["n_loads", "last_load"]))


def _with_date_partition(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", utc_date("bar_start"))


def _with_hour_partition(bars: DataFrame) -> DataFrame:
    return _with_date_partition(bars).withColumn(
        "trade_hour", (second_of_day("bar_start") / HOUR).cast("int")
    )
