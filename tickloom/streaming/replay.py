"""Replay a stored table to streaming jobs in its original arrival order.

A table's files are unordered, and a stateful job cannot hold the full history at once. The table is
therefore split into *deliveries*, contiguous arrival ranges chosen from a histogram, and copied once
so that each delivery occupies a few files. Deliveries are then moved one at a time into the jobs'
source directory, where each becomes one micro-batch.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from tickloom.operators.ordered import ALL_ROWS
from tickloom.session import scoped_conf, count_task_slots
from tickloom.sources.storage import Storage, new_run_dir
from tickloom.sources.stored import cluster_by_partition
from tickloom.sources.tables import stream_parquet
from tickloom.streaming.arrival_clock import end_of_input
from tickloom.streaming.runtime import (
    WITHOUT_PAUSE,
    Stages,
    Trigger,
    process_available_input,
    stream_conf,
    get_stream_parallelism,
)

DELIVERY_ROWS_SETTING = "spark.tickloom.deliveryRows"
_DELIVERY_ROWS_PER_TASK = 250_000
_MIN_DELIVERIES = 2

# Width of a histogram bin (cell) for timestamp and numeric columns. A bin is never split across deliveries.
_CELL_MICROS = 100_000
_CELL_NUMBERS = 100
# Approximate minimum number of bin ranges per delivery, which determines how evenly deliveries are sized.
_RUNS = 16

# Each task adds file overhead to every batch, so small replays use fewer tasks.
_MIN_TASK_ROWS = 15_000


class Replay:
    """A single replay of `rows` ordered by `arrival_col`, a timestamp or numeric column.

    If `closing` is True, the stream ends with `end_of_input` sentinel rows that close all open windows.
    """

    def __init__(self, rows: DataFrame, arrival_col: str, closing: bool = False):
        self.spark = rows.sparkSession
        self.folder = new_run_dir(self.spark, "replay")
        self.inbox = f"{self.folder}/inbox"
        self.checkpoint = f"{self.folder}/checkpoint"
        self._waiting = f"{self.folder}/waiting"
        self._schema = rows.schema
        self._storage = Storage(self.spark)

        delivery_df, n_rows, n_deliveries = _with_delivery(rows, arrival_col)
        self._tasks = min(
            _max_tasks(self.spark), 2 + n_rows // n_deliveries // _MIN_TASK_ROWS
        )

        if closing:
            # The first sentinel advances the watermark. The second triggers a batch that emits the closed windows.
            sentinels = self.spark.range(
                n_deliveries - 1, n_deliveries + 1, numPartitions=1
            )
            sentinels = sentinels.select(
                F.col("id").alias("delivery"), end_of_input().alias(arrival_col)
            )
            delivery_df = delivery_df.unionByName(sentinels, allowMissingColumns=True)
        # Write about one file per reader task for each delivery.
        rows_per_file = max(_MIN_TASK_ROWS, n_rows // n_deliveries // self._tasks)
        writer = cluster_by_partition(delivery_df, "delivery").write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("delivery").parquet(self._waiting)
        self._storage.make_folder(self.inbox)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.inbox, self._schema)

    def play(self, start: Callable[[Trigger], StreamingQuery | Stages]) -> None:
        """Start the jobs, process each delivery through every stage, then stop them."""
        skip_empty_batches_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": False
        }
        with stream_conf(self.spark, self._tasks, self.checkpoint), scoped_conf(
            self.spark, skip_empty_batches_conf
        ):
            job = start(WITHOUT_PAUSE)
            with job if isinstance(job, Stages) else Stages([job]) as stages:
                for _ in self._deliveries():
                    stages.drain()

    def play_with_restarts(self, start: Callable[[Trigger], StreamingQuery]) -> None:
        """Add each delivery while the job is stopped, then restart the job to process it."""
        for _ in self._deliveries():
            process_available_input(self.spark, start)

    def _deliveries(self) -> Iterator[int]:
        """Move the next delivery into the source directory on each iteration and yield its ID."""
        delivery_dirs = self._storage.find(f"{self._waiting}/delivery=*")
        for delivery_id in sorted(
            int(path.rpartition("=")[2]) for path in delivery_dirs
        ):
            self._storage.move(
                f"{self._waiting}/delivery={delivery_id}", f"{self.inbox}/{delivery_id}"
            )
            yield delivery_id


def _max_tasks(spark: SparkSession) -> int:
    """Return the task limit that keeps a micro-batch to one wave, so larger tables only add more batches.

    Each stateful task reports metrics for all state partitions, so that overhead is quadratic in the partition count.
    """
    return min(get_stream_parallelism(spark), count_task_slots(spark))


def _get_rows_per_delivery(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            DELIVERY_ROWS_SETTING, str(_max_tasks(spark) * _DELIVERY_ROWS_PER_TASK)
        )
    )


def _with_delivery(rows: DataFrame, arrival_col: str) -> tuple[DataFrame, int, int]:
    """Add a `delivery` column and return the DataFrame, the row count and the delivery count."""
    is_timestamp = rows.schema[arrival_col].dataType == TimestampType()
    bin_index = F.floor(
        F.unix_micros(arrival_col) / _CELL_MICROS
        if is_timestamp
        else F.col(arrival_col) / _CELL_NUMBERS
    )
    binned_df = rows.withColumn("_cell", bin_index.cast("double"))
    bin_ranges = _build_cell_histogram(
        binned_df, _get_rows_per_delivery(rows.sparkSession)
    )
    # Recompute the target size, since executors may have been added while building the histogram.
    rows_per_delivery = _get_rows_per_delivery(rows.sparkSession)
    *row_offsets, n_rows = accumulate(
        (bin_range.size for bin_range in bin_ranges), initial=0
    )
    target_deliveries = max(math.ceil(n_rows / rows_per_delivery), _MIN_DELIVERIES)
    start_bins = {}
    for bin_range, row_offset in zip(bin_ranges, row_offsets):
        start_bins.setdefault(row_offset * target_deliveries // n_rows, bin_range.first)

    split_points = list(start_bins.values())[1:] or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *split_points, math.inf],
        inputCol="_cell",
        outputCol="delivery",
    )
    delivery_df = bucketizer.transform(binned_df).select(
        *rows.columns, F.col("delivery").cast("long")
    )
    return delivery_df, n_rows, len(split_points) + 1


def _build_cell_histogram(binned_df: DataFrame, rows_per_delivery: int) -> list[Row]:
    """Return a sorted histogram of `_cell`, with consecutive bins merged into (`first`, `size`) ranges.

    Each task merges one span of bins, so at most `_RUNS` ranges are collected per shuffle partition and per delivery.
    """
    bin_counts = (
        binned_df.groupBy("_cell")
        .count()
        .repartitionByRange("_cell")
        .withColumn("span", F.spark_partition_id())
    )
    window = Window.partitionBy("span").orderBy("_cell")
    count = F.col("count")
    rows_per_range = (
        F.least(
            F.sum(count).over(window.rowsBetween(*ALL_ROWS)), F.lit(rows_per_delivery)
        )
        / _RUNS
    )
    bin_ranges = bin_counts.withColumn(
        "run", F.floor((F.sum(count).over(window) - count) / rows_per_range)
    ).groupBy("span", "run")
    return sorted(
        bin_ranges.agg(F.min("_cell").alias("first"), F.sum(count).alias("size"))
        .select("first", "size")
        .collect()
    )
