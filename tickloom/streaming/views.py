"""Registry of named streaming views that can consume the raw topic alongside the bar job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.codec import decode_topic_ticks
from tickloom.sources.stored import BatchDirectorySink
from tickloom.sources.topics import StartingOffsets, Topic
from tickloom.streaming import activity, alerts, final_bars, monitors
from tickloom.streaming.runtime import Trigger, fan_out, start_stream
from tickloom.streaming.stores import PriceBoard, TickArchive


@dataclass(frozen=True)
class ViewSettings:
    """Configuration for a view: its inputs and the base `folder` for its table and checkpoint."""

    spark: SparkSession
    raw_topic: Topic
    watchlist: DataFrame
    folder: str
    trigger: Trigger
    start: StartingOffsets = "latest"

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def fan_out(self) -> int:
        return fan_out(self.spark, self.checkpoint)

    def records(self) -> DataFrame:
        return self.raw_topic.stream(self.spark, self.checkpoint, self.start)

    def ticks(self) -> DataFrame:
        return decode_topic_ticks(self.records())

    def append(self, df: DataFrame) -> StreamingQuery:
        """Start a stream that appends finalized rows to the table."""
        return start_stream(df, self.table, self.checkpoint, self.trigger)

    def log_updates(self, df: DataFrame) -> StreamingQuery:
        """Start an update-mode stream that writes every row version to the table under its `batch_id`."""
        return start_stream(
            df,
            BatchDirectorySink(self.table).write,
            self.checkpoint,
            self.trigger,
            mode="update",
        )


VIEWS: dict[str, Callable[[ViewSettings], StreamingQuery]] = {
    "price_line": lambda s: s.append(final_bars.price_line(s.records())),
    "final_bars": lambda s: s.append(final_bars.final_bars(s.ticks())),
    "revised_bars": lambda s: s.log_updates(final_bars.final_bars(s.ticks())),
    "deduplicated_bars": lambda s: s.append(final_bars.deduplicated_bars(s.ticks())),
    "price_board": lambda s: PriceBoard(s.table, s.fan_out).start(
        s.ticks(), s.checkpoint, s.trigger
    ),
    "bursts": lambda s: activity.start_bursts(
        s.ticks(), s.table, s.checkpoint, s.trigger
    ),
    "leaders": lambda s: activity.start_volume_leaders(
        s.ticks(), BatchDirectorySink(s.table).write, s.checkpoint, s.trigger
    ),
    "price_jumps": lambda s: s.append(alerts.price_jumps(s.ticks(), salts=s.fan_out)),
    "silences": lambda s: s.append(
        alerts.detect_silences(s.ticks(), s.watchlist, n_groups=s.fan_out)
    ),
    "feed_delays": lambda s: s.append(monitors.delay_quantiles(s.ticks())),
    "hot_keys": lambda s: s.log_updates(monitors.find_frequent_keys(s.records())),
    "archive": lambda s: TickArchive(s.folder).start(s.records(), s.trigger),
}
