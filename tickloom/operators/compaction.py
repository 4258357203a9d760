"""A date-partitioned tick archive that ingests hourly loads as small files and compacts them into larger ones."""

import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, floor_time, utc_date
from tickloom.operators.ordered import get_rows_per_slice
from tickloom.session import scoped_conf
from tickloom.sources.storage import Storage
from tickloom.sources.stored import VersionedTable, cluster_by_partition
from tickloom.sources.tables import TICK_SCHEMA

FILE_BYTES_SETTING = "spark.tickloom.archiveFileBytes"
_DEFAULT_FILE_BYTES = 256 * 2**20
_FILE_ORDER = ("symbol", "trade_time", "tick_id")
_DAYS_AT_ONCE = 8
_WRITE_AS_LAID_OUT = {
    # With a single writer, Spark would sort each file's rows by date, which is constant within the file.
    "spark.sql.maxConcurrentOutputFileWriters": 2,
    # Otherwise a union of single-partition DataFrames collapses into one partition, producing a single file.
    "spark.sql.unionOutputPartitioning": False,
}


class DailyArchive:
    """Ticks partitioned by `trade_date`, with a partition for null dates. Each file is sorted by symbol and time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._storage = spark, Storage(spark)
        self._table = VersionedTable(
            path, f"{TICK_SCHEMA}, trade_date date", ["trade_date"]
        )
        self._file_bytes = int(
            spark.conf.get(FILE_BYTES_SETTING, str(_DEFAULT_FILE_BYTES))
        )

    def read(self) -> DataFrame:
        return self._table.read(self.spark)

    def load(self, ticks: DataFrame) -> None:
        """Append ticks that are not already in their date partition, writing separate files per arrival hour.

        Loads are idempotent: rerunning one or retrying after a crash creates no duplicates.
        """
        ticks = ticks.withColumn("trade_date", utc_date("trade_time"))
        existing = self._table.read(self.spark, self._table.partitions_of(ticks))
        new_ticks = cluster_by_partition(
            ticks.join(existing, "tick_id", "left_anti").withColumn("load", _load()),
            "trade_date",
            "load",
        )
        with self._storage.own_folder(self._table.path, "_load") as staging_dir:
            sorted_ticks = new_ticks.sortWithinPartitions(
                "trade_date", "load", *_FILE_ORDER
            )
            sorted_ticks.write.partitionBy("trade_date", "load").parquet(
                f"{staging_dir}/rows"
            )
            partition_by_file = {
                file: file.split("/")[-3]
                for file in self._storage.find(f"{staging_dir}/rows/*/*/part-*")
            }
            partition_dirs = self._table.open_partitions(
                self.spark, set(partition_by_file.values())
            )
            for file, partition in partition_by_file.items():
                self._storage.move(
                    file, f"{partition_dirs[partition]}/part-{uuid.uuid4().hex}.parquet"
                )

    def compact(self) -> None:
        """Compact partitions with small files. Each is replaced atomically once its new files pass validation."""
        # Sorted ticks compress better, so a rewritten partition may need another pass into even fewer files.
        while pending := {
            partition: sizes
            for partition, sizes in self._file_sizes().items()
            if not self._is_compact(sizes)
        }:
            with scoped_conf(self.spark, _WRITE_AS_LAID_OUT), ThreadPoolExecutor(
                _DAYS_AT_ONCE
            ) as pool:
                list(pool.map(self._rewrite, pending, map(sum, pending.values())))

    def file_counts(self, name: str) -> DataFrame:
        """Return the current file count per `trade_date` in the column `name`."""
        counts = [
            (partition.partition("=")[2], len(sizes))
            for partition, sizes in self._file_sizes().items()
        ]
        counts_df = self.spark.createDataFrame(
            counts, f"trade_date string, {name} bigint"
        )
        return counts_df.withColumn("trade_date", F.col("trade_date").try_cast("date"))

    def tally(self) -> DataFrame:
        """Return the tick count, load count, total size and tick ID range per date and symbol."""
        return (
            self.read()
            .groupBy("trade_date", "symbol")
            .agg(
                F.count("*").alias("n_ticks"),
                F.count_distinct(_load()).alias("n_loads"),
                F.sum("trade_size").alias("total_size"),
                F.min("tick_id").alias("first_tick_id"),
                F.max("tick_id").alias("last_tick_id"),
            )
        )

    def _file_sizes(self) -> dict[str, list[int]]:
        return {
            partition: self._storage.sizes(f"{folder}/part-*")
            for partition, folder in self._table.folders(self.spark).items()
        }

    def _is_compact(self, sizes: Sequence[int]) -> bool:
        """Return whether there is at most one file, or the average file size exceeds half the target."""
        return len(sizes) <= 1 or 2 * sum(sizes) > len(sizes) * self._file_bytes

    def _rewrite(self, partition: str, n_bytes: int) -> None:
        """Sort a partition in slices and concatenate them into files, since a whole file is much larger in memory."""
        original = self._table.read(self.spark, [partition])

        def validate_rewrite(rewritten: DataFrame) -> None:
            if _fingerprint(rewritten) != _fingerprint(original):
                raise OSError(
                    f"the rewritten {partition} does not hold the same ticks, and was not put in place"
                )

        n_files = math.ceil(n_bytes / self._file_bytes)
        slices_per_file = max(
            1, math.ceil(original.count() / n_files / get_rows_per_slice(self.spark))
        )
        rows = original.repartitionByRange(
            n_files * slices_per_file, *_FILE_ORDER
        ).sortWithinPartitions(*_FILE_ORDER)
        with self._storage.own_folder(self._table.path, "_slices") as staging_dir:
            if slices_per_file > 1:
                rows = self._chained(rows, slices_per_file, f"{staging_dir}/rows")
            self._table.replace(rows, check=validate_rewrite)

    def _chained(self, rows: DataFrame, length: int, path: str) -> DataFrame:
        """Write `rows` to `path` and read it back, concatenating every `length` consecutive partitions into one."""
        rows.write.parquet(path)
        files = sorted(
            self._storage.find(f"{path}/part-*"), key=lambda name: (len(name), name)
        )
        # Read each file separately, because a multi-file scan would reorder them by size.
        slices = [
            self.spark.read.schema(self._table.schema).parquet(file) for file in files
        ]
        slice_groups = [
            reduce(DataFrame.union, slices[start : start + length])
            for start in range(0, len(slices), length)
        ]
        return reduce(DataFrame.union, [group.coalesce(1) for group in slice_groups])


def _load() -> Column:
    return F.unix_seconds(floor_time("received_at", HOUR))


def _fingerprint(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    ).first()
