"""Idempotent Parquet outputs: a job can retry after a crash without duplicating or losing rows."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.storage import Storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the `schema` columns of the table at `path`, or return an empty DataFrame if it does not exist yet."""
    return _read_dirs(
        spark, path, [path] if Storage(spark).exists(path) else [], schema
    )


def _read_dirs(
    spark: SparkSession, base_path: str, dirs: list[str], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not dirs:
        return spark.range(0).select(
            [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
    return (
        spark.read.schema(schema.toDDL())
        .option("basePath", base_path)
        .parquet(*dirs)
        .select(schema.names)
    )


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def cluster_by_partition(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while still splitting large partitions."""
    return rows.hint("rebalance", *partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class BatchDirectorySink:
    """A streaming sink with one subdirectory per micro-batch; a retried batch overwrites its earlier output."""

    path: str
    sort_by: Sequence[str] = ()

    def folder_of(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. An empty batch creates no directory."""
        rows = rows.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(
            "batch_id", *self.sort_by
        )
        overwrite_partitions(rows, self.path, "batch_id")

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return read_stored(spark, self.path, schema)

    def latest(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        """Return the latest row for each key from an update-mode stream's output."""
        latest_values = [
            F.max_by(name, "batch_id").alias(name)
            for name in schema.names
            if name not in keys
        ]
        return (
            self._versions(spark, schema)
            .groupBy(*keys)
            .agg(*latest_values)
            .select(schema.names)
        )

    def revisions(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        """Return all row versions from update-mode output, with a zero-based `revision` and an `is_latest` flag."""
        key_window = Window.partitionBy(*keys).orderBy("batch_id")
        revision_cols = {
            "revision": F.row_number().over(key_window) - 1,
            "is_latest": F.lead("batch_id").over(key_window).isNull(),
        }
        return self._versions(spark, schema).withColumns(revision_cols).drop("batch_id")

    def _versions(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.read(spark, f"{schema.toDDL()}, batch_id bigint")


@dataclass(frozen=True)
class VersionedTable:
    """A table that replaces each partition atomically, so a crash cannot lose or duplicate its rows.

    New rows are staged, then renamed to `<partition>/version=<n>`; `read` uses each partition's highest version.
    Only after the rename is the old version deleted (if this instance created it) or archived as `_superseded-<n>`,
    which Parquet readers ignore. Partitions are identified by directory, e.g. `bucket=3`; their values must be
    numbers or dates.
    """

    path: str
    schema: str
    partition_by: Sequence[str]
    _made: set[str] = field(default_factory=set, compare=False, repr=False)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        partition_values = (
            rows.select([F.col(name).cast("string") for name in self.partition_by])
            .distinct()
            .collect()
        )
        return [
            "/".join(
                f"{name}={row[name] or _NULL_PARTITION}" for name in self.partition_by
            )
            for row in partition_values
        ]

    def folders(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> dict[str, str]:
        """Map each of `partitions` (default: all) to its latest version directory. Accepts glob patterns."""
        versions_by_partition = self._versions(
            Storage(spark), [self._any_partition] if partitions is None else partitions
        )
        return {
            partition: self._folder(partition, max(versions))
            for partition, versions in versions_by_partition.items()
        }

    def open_partitions(
        self, spark: SparkSession, partitions: Collection[str]
    ) -> dict[str, str]:
        """Like `folders`, but create missing partitions as empty directories so files can be appended."""
        version_dirs = {
            partition: self._folder(partition, 0) for partition in partitions
        } | self.folders(spark, partitions)
        storage = Storage(spark)
        for version_dir in version_dirs.values():
            if not storage.exists(version_dir):
                storage.make_folder(version_dir)
                self._made.add(version_dir)
        return version_dirs

    def read(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        return _read_dirs(
            spark,
            self.path,
            list(self.folders(spark, partitions).values()),
            self.schema,
        )

    def replace(
        self,
        rows: DataFrame,
        also: Iterable[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> list[str]:
        """Replace the partitions present in `rows`, truncate any others in `also`, and return the names of both.

        `check` validates the staged rows and can raise an error to abort, leaving the table unchanged.
        """
        storage = Storage(rows.sparkSession)
        with storage.own_folder(self.path, "_draft") as temp_dir:
            staging_dir = f"{temp_dir}/rows"
            rows.write.partitionBy(*self.partition_by).parquet(staging_dir)
            if check:
                check(read_stored(rows.sparkSession, staging_dir, self.schema))
            partitions = sorted(
                {
                    *also,
                    *map(
                        self._partition_at,
                        storage.find(f"{staging_dir}/{self._any_partition}"),
                    ),
                }
            )
            existing_versions = self._versions(storage, partitions)
            for partition in partitions:
                self._publish(
                    storage,
                    f"{staging_dir}/{partition}",
                    partition,
                    existing_versions.get(partition, []),
                )
        return partitions

    def _publish(
        self,
        storage: Storage,
        staging_dir: str,
        partition: str,
        old_versions: list[int],
    ) -> None:
        new_dir = self._folder(partition, max(old_versions, default=-1) + 1)
        storage.make_folder(staging_dir)
        storage.make_folder(f"{self.path}/{partition}")
        storage.move(staging_dir, new_dir)
        self._made.add(new_dir)
        for version in old_versions:
            old_dir = self._folder(partition, version)
            if old_dir in self._made:
                self._made.remove(old_dir)
                storage.remove(old_dir)
            else:
                storage.move(old_dir, f"{self.path}/{partition}/_superseded-{version}")

    def _versions(
        self, storage: Storage, partitions: Iterable[str]
    ) -> dict[str, list[int]]:
        versions_by_partition = defaultdict(list)
        for pattern in partitions:
            for version_dir in storage.find(self._folder(pattern, "*")):
                partition_dir, _, version = version_dir.rpartition("/version=")
                versions_by_partition[self._partition_at(partition_dir)].append(
                    int(version)
                )
        return versions_by_partition

    def _folder(self, partition: str, version: int | str) -> str:
        return f"{self.path}/{partition}/version={version}"

    def _partition_at(self, partition_dir: str) -> str:
        return "/".join(partition_dir.split("/")[-len(self.partition_by) :])

    @property
    def _any_partition(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)


@dataclass(frozen=True)
class MergedTable:
    """A table at `<path>/current` that is updated incrementally by merging daily loads.

    Partial aggregates are stored per `trade_date` and `load_date`. Each trade date affected by a load is recomputed
    from all its partials, so late ticks count toward their trade date and loads are idempotent, even after a crash.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ("trade_date",)

    def apply(self, partials: DataFrame) -> None:
        """Overwrite the partial aggregates of one or more complete loads and recompute the affected trade dates."""
        partials_table = VersionedTable(
            f"{self.path}/parts",
            partials.schema.toNullable().toDDL(),
            ["trade_date", "load_date"],
        )
        affected_days = {
            partition.partition("/")[0]
            for partition in partials_table.replace(
                cluster_by_partition(partials, *partials_table.partition_by)
            )
        }
        if affected_days:
            merged = self.merge(
                partials_table.read(
                    partials.sparkSession,
                    [f"{day}/load_date=*" for day in affected_days],
                )
            )
            overwrite_partitions(
                cluster_by_partition(merged, *self.partition_by),
                f"{self.path}/current",
                *self.partition_by,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_stored(spark, f"{self.path}/current", self.schema)
