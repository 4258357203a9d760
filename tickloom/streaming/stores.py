"""Streams that keep stored tables current: the tick archive, the bar table and the price board."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.functions.trades import event_order, with_sort_key
from tickloom.operators.bar_store import PublishedBarTable
from tickloom.operators.codec import TICK
from tickloom.sources.stored import (
    VersionedTable,
    cached,
    read_stored,
    overwrite_partitions,
)
from tickloom.streaming.runtime import (
    DEFAULT_FAN_OUT,
    EVERY_MINUTE,
    EVERY_SECOND,
    Trigger,
    start_stream,
)

_TALLY_INPUT_SCHEMA = "outcome string, trade_date date, symbol string, trade_size bigint, trade_time timestamp"

_BOARD_VALUE_COLUMNS = ("price", "bid", "ask", "volume", "is_continuous")
_BOARD_SCHEMA = """symbol string, price double, bid double, ask double, volume bigint, is_continuous boolean,
    last_data_time timestamp, n_ticks bigint, bucket int"""


def start_bar_table(
    records: DataFrame, table: PublishedBarTable, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Merge partial bars from the bar topic into `table` as they arrive, checkpointing under the table path."""
    return start_stream(records, table.apply, f"{table.path}/checkpoint", trigger)


@dataclass(frozen=True)
class TickArchive:
    """Archives the raw topic as typed ticks partitioned by date and quarantines invalid records.

    Both tables are partitions of a single write, so each record is parsed once. Each micro-batch writes
    its own subdirectories and overwrites them on retry. Batch IDs come from the archive's checkpoint,
    so the checkpoint is stored under the archive path.
    """

    path: str

    @property
    def ticks_path(self) -> str:
        return f"{self.path}/table/area=ticks"

    @property
    def quarantine_path(self) -> str:
        """Path to invalid records, which retain their raw key and value with the rejection reason in `outcome`."""
        return f"{self.path}/table/area=quarantine"

    def start(
        self, records: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        outcome = (
            F.when(~F.col("is_document"), "not_json")
            .when(F.col("symbol").isNull(), "no_symbol")
            .when(F.col("trade_time").isNull(), "no_time")
            .otherwise("stored")
        )
        is_valid = F.col("outcome") == "stored"
        classified_df = (
            TICK.decode(records)
            .withColumns({"outcome": outcome, "trade_date": utc_date("trade_time")})
            .withColumns(
                {
                    name: F.when(~is_valid, F.col(name))
                    for name in ("record_key", "record_value")
                }
            )
            .withColumn("area", F.when(is_valid, "ticks").otherwise("quarantine"))
            .drop("is_document")
        )
        return start_stream(
            classified_df, self._store, f"{self.path}/checkpoint", trigger
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(
            batch_df, f"{self.path}/table", "area", "trade_date", "batch_id"
        )

    def tally(self, spark: SparkSession) -> DataFrame:
        """Summarize all archived and quarantined records by outcome, trade date and symbol."""
        return (
            read_stored(spark, self.ticks_path, _TALLY_INPUT_SCHEMA)
            .unionByName(read_stored(spark, self.quarantine_path, _TALLY_INPUT_SCHEMA))
            .groupBy("outcome", "trade_date", "symbol")
            .agg(
                F.count("*").alias("n_records"),
                F.sum("trade_size").alias("total_size"),
                F.min("trade_time").alias("first_time"),
                F.max("trade_time").alias("last_time"),
            )
        )


class PriceBoard:
    """A stored table of each symbol's latest values in event order. Late ticks never overwrite newer values.

    Aggregates are kept in streaming state and only copied to the table, so a retried batch does not
    double-count. Symbols are hashed into `buckets`, and each batch writes new versions of the changed buckets.
    """

    def __init__(self, path: str, buckets: int = DEFAULT_FAN_OUT):
        self.buckets = buckets
        self._table = VersionedTable(path, _BOARD_SCHEMA, ["bucket"])

    def start(
        self, ticks: DataFrame, checkpoint: str, trigger: Trigger = EVERY_SECOND
    ) -> StreamingQuery:
        latest_df = (
            ticks.dropna(subset=["symbol", "trade_time"])
            .withColumn("order", event_order())
            .groupBy("symbol")
            .agg(
                *[
                    F.max(with_sort_key(name, F.col("order")))["value"].alias(name)
                    for name in _BOARD_VALUE_COLUMNS
                ],
                F.max("trade_time").alias("last_data_time"),
                F.count("*").alias("n_ticks"),
            )
            .withColumn("bucket", F.pmod(F.hash("symbol"), F.lit(self.buckets)))
        )
        return start_stream(latest_df, self._upsert, checkpoint, trigger, mode="update")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).drop("bucket")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df.repartition("bucket")) as updates_df:
            existing_df = self._table.read(
                updates_df.sparkSession, self._table.partitions_of(updates_df)
            )
            self._table.replace(
                existing_df.join(updates_df, "symbol", "left_anti")
                .unionByName(updates_df)
                .repartition("bucket")
            )
