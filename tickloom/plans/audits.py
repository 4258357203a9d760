"""Data quality jobs: tick archiving and audits of the feed, topics and bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import feed, published_bars, quality, topic_audits
from tickloom.operators.compaction import DailyArchive
from tickloom.plans import sql
from tickloom.sources.storage import get_job_dir
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import BAR_TOPIC, RAW_TOPIC
from tickloom.streaming.runtime import process_available_input
from tickloom.streaming.stores import TickArchive


def tick_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic as typed ticks by date, quarantine invalid records, and return counts by outcome."""
    archive = TickArchive(get_job_dir(spark, "archive"))
    process_available_input(
        spark,
        lambda trigger: archive.start(
            stream_table(spark, data_dir, "raw_records"), trigger
        ),
    )
    return archive.tally(spark)


TICK_ARCHIVE_LOAD_SQL = f"""
WITH {sql.RAW_TICKS}
SELECT CASE WHEN doc IS NULL THEN 'not_json' WHEN symbol IS NULL THEN 'no_symbol'
            WHEN trade_time IS NULL THEN 'no_time' ELSE 'stored' END AS outcome,
       {sql.day_of("trade_time")} AS trade_date, symbol, count(*) AS n_records, {sql.TOTAL_SIZE} AS total_size,
       min(trade_time) AS first_time, max(trade_time) AS last_time
FROM raw_ticks GROUP BY ALL
"""


def tick_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ticks in hourly loads, compact each day into a few sorted files, and summarize the archive."""
    archive = DailyArchive(spark, get_job_dir(spark, "daily-archive"))
    archive.load(read_table(spark, data_dir, "ticks"))
    files_before = archive.file_counts("files_before")
    archive.compact()
    summary = archive.tally()
    for counts in (files_before, archive.file_counts("files_after")):
        summary = summary.join(
            F.broadcast(counts), summary.trade_date.eqNullSafe(counts.trade_date)
        ).drop(counts.trade_date)
    return summary


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks, keeping the latest delivery of each trade."""
    ticks = read_table(spark, data_dir, "ticks")
    return quality.deduplicate_trades(
        ticks.select("tick_id", "symbol", "trade_time", "serial", "price", "trade_size")
    )


TICK_DEDUP_SQL = f"""
SELECT tick_id, symbol, trade_time, serial, price, trade_size, count(*) OVER trade AS n_deliveries,
       count(DISTINCT price) OVER trade > 1 OR count(DISTINCT trade_size) OVER trade > 1 AS conflicting
FROM ticks
WINDOW trade AS (PARTITION BY symbol, {sql.day_of("trade_time")}, serial,
                 CASE WHEN symbol IS NULL OR trade_time IS NULL OR serial IS NULL THEN tick_id END)
QUALIFY tick_id = max(tick_id) OVER trade
"""


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ticks into clean and quarantine tables, and return one row per rule violation."""
    job_dir = get_job_dir(spark, "validation")
    quarantine = quality.split_valid(
        read_table(spark, data_dir, "ticks"),
        f"{job_dir}/clean",
        f"{job_dir}/quarantine",
    )
    return quarantine.select(
        "tick_id", F.explode("broken_rules").alias("rule_name"), "symbol"
    )


TICK_VALIDATION_SQL = """
SELECT * FROM (
    SELECT tick_id, unnest([
        if(symbol IS NULL OR NOT regexp_full_match(symbol, '[0-9A-Z]+'), 'bad_symbol', NULL),
        if(trade_time IS NULL, 'no_time', NULL),
        if(trade_time > received_at, 'future_time', NULL),
        if(epoch_us(received_at) - epoch_us(trade_time) > 86400000000, 'stale_time', NULL),
        if(price > 0, NULL, 'bad_price'),
        if(trade_size > 0, NULL, 'bad_size'),
        if(bid > ask, 'crossed_quote', NULL),
        if(volume < trade_size, 'volume_below_size', NULL)]) AS rule_name, symbol
    FROM ticks)
WHERE rule_name IS NOT NULL
"""


def bad_print_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades more than 2% from the centred rolling median price, which would show as spikes on a chart."""
    return quality.detect_bad_prints(read_table(spark, data_dir, "ticks"))


BAD_PRINT_DETECTION_SQL = f"""
WITH {sql.TICKS}
SELECT tick_id, symbol, trade_time, price, median(price) OVER near AS median_price, price / median_price AS price_ratio
FROM trades WINDOW near AS ({sql.SYMBOL_DAY} ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER near >= 5 AND round(price_ratio, 9) NOT BETWEEN 0.98 AND 1.02
"""


def volume_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropped trades by finding ticks whose cumulative volume delta differs from their trade size."""
    return quality.detect_volume_gaps(read_table(spark, data_dir, "ticks"))


VOLUME_GAP_AUDIT_SQL = f"""
WITH {sql.TICKS},
once AS (
    SELECT * FROM timed WHERE symbol IS NOT NULL AND trade_size IS NOT NULL AND volume IS NOT NULL
    QUALIFY tick_id = min(tick_id) OVER (PARTITION BY symbol, trade_time, trade_size, volume, serial))
SELECT tick_id, symbol, trade_time, volume, lag(volume) OVER ({sql.SYMBOL_DAY} ORDER BY seq) AS prev_volume,
       volume - prev_volume - trade_size AS missing_size
FROM once QUALIFY missing_size <> 0
"""


def missing_trade_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trade serial numbers to request from the feed for retransmission."""
    return quality.find_missing_serials(
        read_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "serial_reports"),
    )


MISSING_TRADE_RANGES_SQL = f"""
WITH placed AS (
    SELECT *, CASE WHEN abs(floor(epoch(received_at)) - floor(epoch(trade_time))) <= 604800 THEN trade_time END AS time
    FROM ticks WHERE symbol IS NOT NULL),
serials AS (
    SELECT symbol, {sql.day_of("coalesce(time, received_at)")} AS trade_date, {sql.SERIAL_NUMBER} AS n,
           min(time) AS first_time, max(time) AS last_time
    FROM placed WHERE n >= 1 GROUP BY ALL),
counts AS (
    SELECT symbol, {sql.day_of("counted_at")} AS trade_date, max(latest_serial) AS latest FROM serial_reports
    WHERE symbol IS NOT NULL AND counted_at IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT symbol, trade_date, lag(n, 1, 0) OVER by_serial AS arrived, n - 1 AS last_serial,
           lag(last_time) OVER by_serial AS after_time, first_time AS before_time
    FROM serials WINDOW by_serial AS ({sql.SYMBOL_DAY} ORDER BY n)
    UNION ALL
    SELECT symbol, trade_date, coalesce(max(n), 0), latest, arg_max_null(last_time, n), NULL
    FROM counts LEFT JOIN serials USING (symbol, trade_date) GROUP BY symbol, trade_date, latest)
SELECT symbol, trade_date, arrived + 1 AS first_serial, last_serial, last_serial - arrived AS n_missing,
       after_time, before_time
FROM gaps WHERE last_serial > arrived
"""


def lateness_allowance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped ticks and affected bars for each candidate watermark delay."""
    return quality.compute_watermark_drops(read_table(spark, data_dir, "ticks"))


LATENESS_ALLOWANCE_AUDIT_SQL = f"""
WITH {sql.TICKS},
fronts AS (
    SELECT *, max(trade_time) OVER (ORDER BY received_at, tick_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS front
    FROM timed)
SELECT allowance_seconds, (SELECT count(*) FROM timed) AS n_ticks, count(tick_id) AS n_lost,
       coalesce({sql.TOTAL_SIZE}, 0) AS lost_size,
       count(DISTINCT (symbol, bar_start)) FILTER (tick_id IS NOT NULL) AS n_bars_hit
FROM unnest([0, 1, 5, 30, 60, 300]) AS choices(allowance_seconds)
LEFT JOIN fronts ON epoch_us(front) - epoch_us(bar_start) >= (allowance_seconds + 1) * 1000000
GROUP BY allowance_seconds
"""


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, errors, malformed frames and the longest idle gap for each feed connection."""
    return feed.compute_connection_health(read_table(spark, data_dir, "feed_frames"))


FEED_CONNECTION_HEALTH_SQL = f"""
WITH {sql.FRAMES},
spaced AS (
    SELECT *, CASE WHEN envelope IS NOT NULL THEN coalesce(envelope ->> 'event', '') END AS kind,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER by_time AS gap
    FROM (SELECT DISTINCT ON (frame_id) * FROM frames)
    WINDOW by_time AS (PARTITION BY connection_id ORDER BY received_at))
SELECT connection_id, count(*) AS n_frames, count(*) FILTER (kind IS NULL) AS n_unreadable,
       count(*) FILTER (kind = 'data') AS n_data, count(*) FILTER (kind = 'heartbeat') AS n_heartbeats,
       count(*) FILTER (kind = 'error') AS n_errors,
       count(*) FILTER (kind NOT IN ('data', 'heartbeat', 'error')) AS n_other,
       min(received_at) AS first_at, max(received_at) AS last_at, max(gap) AS longest_silence_us
FROM spaced GROUP BY connection_id
"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watchlist with the feed, labelling each (channel, symbol) pair live, silent or unsubscribed."""
    frames = read_table(spark, data_dir, "feed_frames")
    watchlist = read_table(spark, data_dir, "subscriptions")
    return feed.compute_watchlist_coverage(frames, watchlist)


SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {sql.FRAMES},
delivered AS (
    SELECT channel, symbol, count(DISTINCT frame_id) AS n, min(received_at) AS first_at, max(received_at) AS last_at
    FROM frame_ticks GROUP BY ALL)
SELECT channel, symbol,
       CASE WHEN wanted IS NULL THEN 'unsubscribed' WHEN n IS NULL THEN 'silent' ELSE 'live' END AS status,
       coalesce(n, 0) AS n_frames, first_at, last_at
FROM delivered FULL JOIN (SELECT DISTINCT channel, symbol, true AS wanted FROM subscriptions) USING (channel, symbol)
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in feed payloads, flagging fields outside the fixed tick schema."""
    return topic_audits.detect_schema_drift(read_table(spark, data_dir, "raw_records"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {sql.RAW_TICKS},
used AS (
    SELECT doc, appended_at, {sql.day_of("appended_at")} AS append_date,
           count(*) OVER (PARTITION BY append_date) AS day_records
    FROM raw_ticks WHERE doc IS NOT NULL)
SELECT append_date, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(field.value, '-?[0-9]+') THEN 'integer'
            WHEN field.type = 'DOUBLE' THEN 'fraction' ELSE lower(field.type) END AS json_type,
       count(*) AS n_records, count(*) / max(day_records) AS record_share,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field.key IN ('symbol', 'type', 'exchange', 'market', 'price', 'size', 'bid', 'ask', 'volume', 'isContinuous',
                     'time', 'serial', 'id', 'channel') AS in_schema
FROM used, LATERAL json_each(doc) AS field GROUP BY ALL
"""


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw topic partition for records not keyed by symbol, out-of-order records and key skew."""
    return topic_audits.audit_keys(read_table(spark, data_dir, "raw_records"))


TOPIC_KEY_AUDIT_SQL = f"""
WITH {sql.RAW_TICKS},
placed AS (
    SELECT *, count(record_key) OVER (PARTITION BY partition_id, record_key) AS key_records,
           max(trade_time) OVER (PARTITION BY partition_id, symbol ORDER BY log_offset) AS latest
    FROM raw_ticks)
SELECT partition_id, count(*) AS n_records, count(*) FILTER (record_key IS NULL) AS n_keyless,
       count(DISTINCT record_key) AS n_keys, max(key_records) AS top_key_records,
       count(record_key) FILTER (record_key IS DISTINCT FROM encode(symbol)) AS n_mismatched,
       count(symbol) FILTER (trade_time < latest) AS n_out_of_order
FROM placed GROUP BY partition_id
"""


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition: the backlog it would process after a restart."""
    table_by_topic = {RAW_TOPIC: "raw_records", BAR_TOPIC: "bar_records"}
    records_by_topic = {
        topic: read_table(spark, data_dir, table)
        for topic, table in table_by_topic.items()
    }
    return topic_audits.compute_consumer_lag(
        read_table(spark, data_dir, "saved_offsets"), records_by_topic
    )


CONSUMER_LAG_BY_PARTITION_SQL = """
WITH records AS (
    SELECT 'raw_data' AS topic_name, * FROM raw_records UNION ALL SELECT 'processed_data', * FROM bar_records),
saved AS (
    SELECT group_name, topic_name, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM saved_offsets GROUP BY ALL)
SELECT group_name, topic_name, partition_id, next_offset, count(*) AS n_records,
       count(*) FILTER (log_offset >= next_offset) AS n_waiting,
       CAST(coalesce(sum(octet_length(record_value)) FILTER (log_offset >= next_offset), 0) AS BIGINT) AS bytes_waiting,
       min(appended_at) FILTER (log_offset >= next_offset) AS oldest_waiting
FROM records JOIN (SELECT DISTINCT group_name, topic_name FROM saved) USING (topic_name)
LEFT JOIN saved USING (group_name, topic_name, partition_id)
GROUP BY ALL
"""


def partial_bar_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from charting only the last partial bar published for each second."""
    return published_bars.compute_last_partial_bar_errors(
        read_table(spark, data_dir, "bar_records")
    )


PARTIAL_BAR_ERROR_AUDIT_SQL = f"""
WITH {sql.PARTIAL_BARS},
seconds AS (
    SELECT symbol, bar_start, count(*) AS n_pieces, sum(n_copies - 1) AS n_replays, {sql.VWAP} AS whole,
           arg_max(price, seq) AS shown, sum(trade_size) - arg_max(trade_size, seq) AS hidden_size
    FROM pieces WHERE symbol IS NOT NULL AND price > 0 AND trade_size > 0 GROUP BY ALL)
SELECT symbol, {sql.day_of("bar_start")} AS trade_date, count(*) AS n_seconds,
       count(*) FILTER (n_pieces > 1) AS n_split, CAST(sum(n_replays) AS BIGINT) AS n_replays,
       CAST(sum(hidden_size) AS BIGINT) AS hidden_size, max(greatest(shown / whole, whole / shown)) AS worst_ratio
FROM seconds GROUP BY ALL
"""


def bar_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish latency per minute, measured from the end of each bar."""
    return published_bars.compute_publish_latency(
        read_table(spark, data_dir, "bar_records")
    )


BAR_FRESHNESS_REPORT_SQL = f"""
WITH {sql.PUBLISHED},
bars AS (
    SELECT symbol, bar_start, min(delay) AS first_delay, max(delay) AS worst
    FROM (SELECT *, epoch_us(published_at) - epoch_us(bar_end) AS delay FROM published)
    WHERE bar_start IS NOT NULL AND delay IS NOT NULL GROUP BY ALL)
SELECT time_bucket(INTERVAL 1 MINUTE, bar_start) AS minute_start, count(*) AS n_bars,
       count(*) FILTER (first_delay <= 1000000) AS n_fresh,
       list_sort(list(first_delay))[(count(*) * 50 + 99) // 100] AS median_us,
       list_sort(list(first_delay))[(count(*) * 99 + 99) // 100] AS p99_us, max(worst) AS worst_us
FROM bars GROUP BY minute_start
"""


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bars published live against bars rebuilt from the archive, flagging mismatches."""
    records, ticks = (
        read_table(spark, data_dir, name) for name in ("bar_records", "bar_day_ticks")
    )
    return published_bars.reconcile(records, ticks)


BAR_RECONCILIATION_SQL = f"""
WITH {sql.PARTIAL_BARS},
live AS (
    SELECT symbol, time_bucket(INTERVAL 1 SECOND, bar_start) AS start, count(*) AS n, {sql.TOTAL_SIZE} AS live_size,
           {sql.VWAP} AS live_vwap, max(volume_till_now) AS live_volume
    FROM pieces GROUP BY ALL),
archive AS (
    SELECT symbol, time_bucket(INTERVAL 1 SECOND, trade_time) AS start, count(*) AS n, {sql.TOTAL_SIZE} AS archive_size,
           {sql.VWAP} AS archive_vwap, max(volume) AS archive_volume
    FROM bar_day_ticks WHERE trade_time IS NOT NULL GROUP BY ALL)
SELECT coalesce(live.symbol, archive.symbol) AS symbol, coalesce(live.start, archive.start) AS bar_start,
       CASE WHEN live.n IS NULL THEN 'archive_only' WHEN archive.n IS NULL THEN 'live_only'
            WHEN live_size IS DISTINCT FROM archive_size THEN 'size_differs'
            WHEN (live_vwap IS NULL) <> (archive_vwap IS NULL) THEN 'price_differs'
            WHEN abs(live_vwap - archive_vwap) > 1e-9 * greatest(abs(live_vwap), abs(archive_vwap)) THEN 'price_differs'
            WHEN live_volume IS DISTINCT FROM archive_volume THEN 'volume_differs' ELSE 'match' END AS status,
       coalesce(live.n, 0) AS n_pieces, coalesce(archive.n, 0) AS n_ticks,
       live_size, archive_size, live_vwap, archive_vwap, live_volume, archive_volume
FROM live FULL JOIN archive ON live.symbol IS NOT DISTINCT FROM archive.symbol AND live.start = archive.start
"""
