"""Schemas and readers for the market data Parquet tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.storage import Storage

RECORD_SCHEMA = "log_offset bigint, partition_id bigint, appended_at timestamp, record_key binary, record_value binary"

TICK_SCHEMA = """tick_id bigint, symbol string, security_type string, exchange_code string, market string,
    price double, trade_size bigint, bid double, ask double, volume bigint, is_continuous boolean,
    trade_time timestamp, serial string, channel_id string, channel string, received_at timestamp"""

SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "bar_day_ticks": TICK_SCHEMA,
    "serial_reports": "report_id bigint, symbol string, counted_at timestamp, latest_serial bigint",
    "feed_frames": "frame_id bigint, connection_id bigint, received_at timestamp, frame_text string",
    "raw_records": RECORD_SCHEMA,
    "bar_records": RECORD_SCHEMA,
    "subscriptions": "symbol string, channel string",
    "saved_offsets": """commit_id bigint, group_name string, topic_name string, partition_id bigint,
        next_offset bigint, committed_at timestamp""",
}

BATCH_BYTES_PER_TASK = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, for jobs whose result does not depend on row order."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], **batch_limit_options(spark)
    )


def batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return source options that split a large backlog into micro-batches, limiting the work lost on failure."""
    return {
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    }


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from `path`, which may be a directory or a single file."""
    if Storage(spark).file_size(path) is not None:
        # File stream sources require a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(path)
    )
