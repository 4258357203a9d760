"""Jobs that run the streaming pipeline over stored tables: ingestion, the bar job, read-back and restarts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, floor_time
from tickloom.functions.documents import zoned_time
from tickloom.operators.bars import build_partial_bars_per_trigger
from tickloom.operators.codec import KEYED_SCHEMA, TICK, decode_record_key
from tickloom.operators.feed import filter_subscribed
from tickloom.operators.published_bars import merge_partial_bars, read_bars
from tickloom.operators.topic_audits import get_consumer_offsets
from tickloom.plans import sql
from tickloom.sources.storage import get_job_dir, new_run_dir
from tickloom.sources.stored import BatchDirectorySink, read_stored
from tickloom.sources.tables import (
    batch_limit_options,
    read_table,
    stream_table,
    table_path,
)
from tickloom.sources.topics import BAR_TOPIC, RAW_TOPIC, FolderTopic, StartingOffsets
from tickloom.streaming.live import (
    LiveSettings,
    start_bar_job,
    start_bar_publisher,
    start_ingestion,
    start_live,
    start_read_back,
)
from tickloom.streaming.replay import Replay
from tickloom.streaming.runtime import process_available_input, start_stream

BAR_JOB_GROUP = "bar_builder"


def feed_to_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed frames for subscribed (channel, symbol) pairs into a raw topic and return the records written."""
    job_dir = get_job_dir(spark, "ingestion")
    topic = FolderTopic(f"{job_dir}/{RAW_TOPIC}")
    frames = stream_table(spark, data_dir, "feed_frames").drop("connection_id")
    watchlist = read_table(spark, data_dir, "subscriptions")
    process_available_input(
        spark,
        lambda trigger: start_ingestion(
            frames, watchlist, topic, f"{job_dir}/checkpoint", trigger
        ),
    )
    payload = F.col("record_value").cast("string")
    return topic.read(spark).select(
        F.col("log_offset").alias("frame_id"),
        decode_record_key(),
        payload.alias("payload"),
        F.size(F.array_distinct(F.json_object_keys(payload))).alias("n_fields"),
    )


FEED_TO_RAW_TOPIC_SQL = f"""
WITH {sql.FRAMES}
SELECT frame_id, symbol AS record_key, CAST(doc AS VARCHAR) AS payload,
       CAST(len(list_distinct(json_keys(doc))) AS INTEGER) AS n_fields
FROM frame_ticks SEMI JOIN subscriptions USING (channel, symbol)
"""


def raw_topic_to_bar_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic through the bar job and merge the published partial bars into complete one-second bars."""
    return _replay_published_bars(
        Replay(read_table(spark, data_dir, "raw_records"), "appended_at"), "earliest"
    )


def _replay_published_bars(replay: Replay, start: StartingOffsets) -> DataFrame:
    spark = replay.spark
    raw_topic = FolderTopic(replay.inbox)
    bar_topic = FolderTopic(f"{replay.folder}/{BAR_TOPIC}")
    replay.play(
        lambda trigger: start_bar_publisher(
            spark, raw_topic, bar_topic, replay.checkpoint, trigger, start
        )
    )
    return merge_partial_bars(read_bars(bar_topic.read(spark)), F.col("log_offset"))


def _merged_bars_sql(ticks: str) -> str:
    return f"""
SELECT * REPLACE (nullif(vwap_price_per_sec, 0) AS vwap_price_per_sec)
FROM (SELECT {sql.BAR} FROM {ticks} WHERE trade_time IS NOT NULL GROUP BY symbol, bar_start)
"""


RAW_TOPIC_TO_BAR_TOPIC_SQL = f"WITH {sql.RAW_TICKS} {_merged_bars_sql('raw_ticks')}"


def bar_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the bar job between input batches and return the merged bars, which match an uninterrupted run."""
    replay = Replay(read_table(spark, data_dir, "raw_records"), "appended_at")
    sink = BatchDirectorySink(f"{replay.folder}/bars")
    start_job = partial(
        start_bar_job,
        spark,
        FolderTopic(replay.inbox),
        sink.write,
        replay.checkpoint,
        start="earliest",
    )
    replay.play_with_restarts(start_job)
    return merge_partial_bars(
        read_bars(sink.read(spark, KEYED_SCHEMA)), F.col("position")
    )


BAR_JOB_RESTART_SQL = RAW_TOPIC_TO_BAR_TOPIC_SQL


def bar_job_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the bar job from its consumer group's committed offsets and merge the partial bars it publishes."""
    raw_topic = FolderTopic(table_path(data_dir, "raw_records"))
    starting_offsets = get_consumer_offsets(
        read_table(spark, data_dir, "saved_offsets"), BAR_JOB_GROUP, RAW_TOPIC
    )
    # The backlog is replayed in ordered batches, but a partition with no committed offset starts after all of them.
    replay = Replay(raw_topic.read(spark), "appended_at")
    raw_topic.fix_start(spark, replay.checkpoint, starting_offsets)
    return _replay_published_bars(replay, starting_offsets)


BAR_JOB_FROM_SAVED_OFFSETS_SQL = f"""
WITH {sql.RAW_TICKS},
saved AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset FROM saved_offsets
    WHERE group_name = 'bar_builder' AND topic_name = 'raw_data' GROUP BY partition_id),
unread AS (SELECT * FROM raw_ticks JOIN saved USING (partition_id) WHERE log_offset >= next_offset)
{_merged_bars_sql("unread")}
"""


def bar_topic_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the bar topic from the earliest offset and return every bar document as a typed row."""
    job_dir = get_job_dir(spark, "read-back")
    topic = FolderTopic(
        table_path(data_dir, "bar_records"), options=batch_limit_options(spark)
    )
    output_path = f"{job_dir}/bars"
    process_available_input(
        spark,
        lambda trigger: start_read_back(
            spark, topic, output_path, f"{job_dir}/checkpoint", trigger, "earliest"
        ),
    )
    return read_stored(spark, output_path, _READ_BACK_SCHEMA)


_READ_BACK_SCHEMA = """partition_id bigint, log_offset bigint, record_key string, symbol string, bar_start timestamp,
    bar_end timestamp, vwap_price_per_sec double, size_per_sec bigint, volume_till_now bigint,
    last_data_time timestamp, is_continuous boolean, published_at timestamp"""

BAR_TOPIC_READ_BACK_SQL = f"""
WITH {sql.PUBLISHED}
SELECT partition_id, log_offset, try(decode(record_key)) AS record_key, symbol, bar_start, bar_end,
       vwap_price_per_sec, size_per_sec, volume_till_now, last_data_time, is_continuous, published_at
FROM published WHERE doc IS NOT NULL
"""


def standalone_bars_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar job and then the reader on existing topics, as `bars` and `read` do, and summarize the output."""
    run_dir = new_run_dir(spark, "standalone")
    read_options = batch_limit_options(spark)
    raw_topic = FolderTopic(table_path(data_dir, "raw_records"), options=read_options)
    # The input is read-only, so append the new bars to a copy of the bar topic.
    bar_topic = FolderTopic(f"{run_dir}/{BAR_TOPIC}", options=read_options)
    output_path = f"{run_dir}/printed"
    read_table(spark, data_dir, "bar_records").write.parquet(
        f"{bar_topic.path}/earlier"
    )
    process_available_input(
        spark,
        partial(
            start_bar_publisher,
            spark,
            raw_topic,
            bar_topic,
            f"{run_dir}/bars",
            start="earliest",
        ),
    )
    start_reader = partial(
        start_read_back, spark, bar_topic, output_path, f"{run_dir}/read"
    )
    process_available_input(
        spark, partial(start_reader, start="earliest", output_format="text")
    )

    bar = F.from_json("value", "symbol string, bar_start string, size_per_sec bigint")
    return (
        spark.read.text(output_path)
        .select(F.inline(F.array(bar)))
        .withColumn("bar_start", zoned_time(F.col("bar_start")))
        .groupBy("symbol", floor_time("bar_start", MINUTE).alias("minute_start"))
        .agg(
            F.count_distinct("bar_start").alias("n_seconds"),
            F.sum("size_per_sec").alias("total_size"),
        )
    )


STANDALONE_BARS_TO_CONSOLE_SQL = f"""
WITH {sql.RAW_TICKS}, {sql.PUBLISHED}
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, bar_start) AS minute_start, count(DISTINCT bar_start) AS n_seconds,
       {sql.TOTAL_SIZE} AS total_size
FROM (SELECT symbol, bar_start, trade_size FROM raw_ticks WHERE trade_time IS NOT NULL
      UNION ALL SELECT symbol, bar_start, size_per_sec FROM published WHERE doc IS NOT NULL)
GROUP BY ALL
"""


def feed_to_bars_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landed frames through the end-to-end streaming application and merge the bars its reader received."""
    replay = Replay(
        read_table(spark, data_dir, "feed_frames").select("frame_id", "frame_text"),
        "frame_id",
    )
    settings = LiveSettings(
        feed_path=replay.inbox,
        raw_topic=FolderTopic(f"{replay.folder}/{RAW_TOPIC}"),
        bar_topic=FolderTopic(f"{replay.folder}/{BAR_TOPIC}"),
        checkpoints=replay.checkpoint,
        watchlist=read_table(spark, data_dir, "subscriptions"),
        output=f"{replay.folder}/received",
    )
    replay.play(lambda trigger: start_live(spark, replace(settings, trigger=trigger)))
    partial_bars = read_stored(
        spark, settings.output, f"{_READ_BACK_SCHEMA}, unmatched_value double"
    )
    return merge_partial_bars(partial_bars, F.col("log_offset"))


FEED_TO_BARS_APP_SQL = f"""
WITH {sql.FRAMES},
wanted AS (SELECT *, frame_id AS seq FROM frame_ticks SEMI JOIN subscriptions USING (channel, symbol))
{_merged_bars_sql("wanted")}
"""


def partial_bars_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial bars the streaming job publishes when it reads the raw topic in one-second micro-batches."""
    return build_partial_bars_per_trigger(read_table(spark, data_dir, "raw_records"))


PARTIAL_BARS_PER_TRIGGER_SQL = f"""
WITH {sql.RAW_TICKS}
SELECT time_bucket(INTERVAL 1 SECOND, appended_at) AS batch_time, {sql.BAR}
FROM raw_ticks WHERE trade_time IS NOT NULL GROUP BY batch_time, symbol, bar_start
"""


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw topic record into a typed tick, with nulls for fields that cannot be parsed."""
    ticks = TICK.decode(read_table(spark, data_dir, "raw_records"))
    return ticks.select("partition_id", "log_offset", *TICK.columns)


TICK_DECODE_SQL = f"WITH {sql.RAW_TICKS} SELECT partition_id, log_offset, {', '.join(TICK.columns)} FROM raw_ticks"


def watchlist_replay_to_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived ticks for subscribed (channel, symbol) pairs to a raw topic and decode the records written."""
    job_dir = get_job_dir(spark, "republish")
    topic = FolderTopic(f"{job_dir}/{RAW_TOPIC}")
    checkpoint = f"{job_dir}/checkpoint"
    ticks = filter_subscribed(
        stream_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "subscriptions"),
    )
    records = TICK.encode(ticks, position=F.col("tick_id"))
    write_batch = topic.writer(spark, checkpoint)
    process_available_input(
        spark, lambda trigger: start_stream(records, write_batch, checkpoint, trigger)
    )
    return TICK.decode(topic.read(spark)).select(decode_record_key(), *TICK.columns)


WATCHLIST_REPLAY_TO_RAW_TOPIC_SQL = """
SELECT symbol AS record_key, * EXCLUDE (tick_id, received_at) REPLACE (
    CASE WHEN epoch_us(trade_time) BETWEEN 0 AND 253402300799999999 THEN trade_time END AS trade_time)
FROM ticks SEMI JOIN subscriptions USING (channel, symbol)
"""
