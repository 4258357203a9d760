"""Parse market feed frames and match ticks against the watchlist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.functions.clock import DAY, floor_time, micros_between
from tickloom.functions.documents import with_document
from tickloom.operators.codec import TICK, DocumentFormat, to_keyed_records

SUBSCRIPTION_KEYS = ["channel", "symbol"]

_EVENT_FIELD = StructField("event", StringType())
_EVENT_COUNT_COLUMNS = {
    "data": "n_data",
    "heartbeat": "n_heartbeats",
    "error": "n_errors",
}

# Gaps are first computed within time buckets of these sizes (in seconds) to limit the rows sorted per task.
_SILENCE_STEPS = (10, DAY)


def parse_tick_frames(
    frames: DataFrame, tick_format: DocumentFormat = TICK
) -> DataFrame:
    """Return frames with a `data` event and an object payload, adding the payload fields as columns."""
    parsed = with_document(
        frames,
        "frame_text",
        StructType([_EVENT_FIELD]).add("data", tick_format.wire_schema),
    )
    payload = F.col("document.data")
    return parsed.filter(
        (F.col("document.event") == "data") & payload.isNotNull()
    ).select(*frames.columns, *tick_format.read(payload))


def filter_subscribed(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose channel and symbol are on the watchlist. Spark broadcasts the watchlist if it is small."""
    return rows.join(
        watchlist.select(SUBSCRIPTION_KEYS), SUBSCRIPTION_KEYS, "left_semi"
    )


def to_tick_records(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Convert each subscribed tick frame's full payload, including unknown fields, to a record keyed by symbol."""
    payload = F.from_json("frame_text", "data string")["data"]
    return to_keyed_records(
        filter_subscribed(
            parse_tick_frames(frames, TICK.only(*SUBSCRIPTION_KEYS)), watchlist
        ),
        payload,
        F.col("frame_id"),
    )


def compute_watchlist_coverage(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Classify each subscribed or delivered (channel, symbol) pair as `live`, `silent` or `unsubscribed`."""
    delivered = (
        parse_tick_frames(frames, TICK.only(*SUBSCRIPTION_KEYS))
        .select("frame_id", *SUBSCRIPTION_KEYS, "received_at")
        .distinct()
    )
    coverage = (
        delivered.unionByName(
            watchlist.select(*SUBSCRIPTION_KEYS, F.lit(True).alias("wanted")),
            allowMissingColumns=True,
        )
        .groupBy(SUBSCRIPTION_KEYS)
        .agg(
            F.max("wanted").alias("wanted"),
            F.count("frame_id").alias("n_frames"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    status = (
        F.when(F.col("wanted").isNull(), "unsubscribed")
        .when(F.col("n_frames") > 0, "live")
        .otherwise("silent")
    )
    return coverage.select(
        *SUBSCRIPTION_KEYS, status.alias("status"), "n_frames", "first_at", "last_at"
    )


def compute_connection_health(frames: DataFrame) -> DataFrame:
    """Return each connection's frame counts by type, first and last arrival times, and longest gap between frames."""
    count_columns = ["n_unreadable", *_EVENT_COUNT_COLUMNS.values(), "n_other"]
    category = F.when(F.col("document").isNull(), "n_unreadable")
    for event, name in _EVENT_COUNT_COLUMNS.items():
        category = category.when(F.col("document.event") == event, name)
    spans = (
        with_document(frames, "frame_text", StructType([_EVENT_FIELD]))
        .select(
            "frame_id",
            "connection_id",
            "received_at",
            category.otherwise("n_other").alias("counter"),
        )
        .distinct()
        .groupBy("connection_id", F.col("received_at").alias("first_at"))
        .agg(
            F.count("*").alias("n_frames"),
            *[
                F.count_if(F.col("counter") == name).alias(name)
                for name in count_columns
            ],
        )
        .withColumns(
            {
                "last_at": F.col("first_at"),
                "longest_silence_us": F.when(F.col("n_frames") > 1, 0),
            }
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n_frames", *count_columns)]
    for seconds in _SILENCE_STEPS:
        spans = _merge_spans(
            spans.withColumn("step", floor_time("first_at", seconds)),
            totals,
            "step",
            "connection_id",
        )
    return _merge_spans(spans, totals, "connection_id")


def _merge_spans(spans: DataFrame, totals: list[Column], *keys: str) -> DataFrame:
    """Merge frame spans into one row per `keys`, counting gaps between spans towards `longest_silence_us`."""
    previous_end = F.lag("last_at").over(Window.partitionBy(*keys).orderBy("first_at"))
    return (
        spans.withColumn("gap", micros_between(previous_end, "first_at"))
        .groupBy(*keys)
        .agg(
            *totals,
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max(F.greatest("gap", "longest_silence_us")).alias("longest_silence_us"),
        )
    )
