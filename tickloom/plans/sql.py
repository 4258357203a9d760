"""Shared SQL fragments for the DuckDB reference queries defined alongside the jobs.

Each `*_SQL` constant defines a job's expected result, favoring simplicity over scalability. The tests
validate the Spark jobs against these queries; the jobs themselves never run them.
"""


def day_of(timestamp_expr: str) -> str:
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"


def json_object(text_expr: str) -> str:
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN CAST({text_expr} AS JSON) END END"


def _typed_field(field: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') IN ({json_types}) THEN TRY_CAST(doc ->> '{field}' AS {sql_type}) END"


def _double_field(field: str) -> str:
    return _typed_field(field, "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")


def _integer_field(field: str) -> str:
    return _typed_field(field, "'BIGINT', 'UBIGINT'", "BIGINT")


def _boolean_field(field: str) -> str:
    return _typed_field(field, "'BOOLEAN'", "BOOLEAN")


def _timestamp_field(field: str) -> str:
    text_expr = f"(doc ->> '{field}')"
    return f"CASE WHEN regexp_matches({text_expr}, 'T.*(Z|[+-][0-9:]+)$') THEN TRY_CAST({text_expr} AS TIMESTAMPTZ) END"


VWAP = "sum(price * trade_size) / nullif(sum(trade_size), 0)"
TOTAL_SIZE = "CAST(sum(trade_size) AS BIGINT)"
SPAN_TOTALS = f"""min(trade_time) AS first_time, max(trade_time) AS last_time, count(*) AS n_trades,
    {TOTAL_SIZE} AS total_size, {VWAP} AS vwap"""

SERIAL_NUMBER = "CASE WHEN regexp_full_match(serial, '[+-]?[0-9]+') THEN TRY_CAST(serial AS BIGINT) END"
WITHIN_ALLOWED_LATENESS = "epoch_us(received_at) - epoch_us(trade_time) <= 60000000"
QUOTE_SIDE = "CASE WHEN bid > 0 AND ask > bid THEN CASE WHEN price >= ask THEN 1 WHEN price <= bid THEN -1 END END"
SYMBOL_DAY = "PARTITION BY symbol, trade_date"

# Select list for a bar aggregation. Input rows need a `seq` column that defines their order.
BAR = f"""symbol, bar_start, bar_start + INTERVAL 1 SECOND AS bar_end, {VWAP} AS vwap_price_per_sec,
    {TOTAL_SIZE} AS size_per_sec, arg_max(volume, seq) AS volume_till_now,
    arg_max(trade_time, seq) AS last_data_time, arg_max(is_continuous, seq) AS is_continuous"""

# CTEs `timed` and `trades`, numbered by `seq` in event-time order.
TICKS = f"""timed AS (
    SELECT *, {day_of("trade_time")} AS trade_date,
           time_bucket(INTERVAL 1 SECOND, trade_time) AS bar_start,
           time_bucket(INTERVAL 1 MINUTE, trade_time) AS minute_start,
           row_number() OVER (ORDER BY trade_time, {SERIAL_NUMBER} NULLS FIRST, tick_id) AS seq
    FROM ticks WHERE trade_time IS NOT NULL),
trades AS (SELECT * FROM timed WHERE symbol IS NOT NULL AND price > 0 AND trade_size > 0)"""

_TICK_FIELDS = f"""doc ->> 'symbol' AS symbol, doc ->> 'type' AS security_type, doc ->> 'exchange' AS exchange_code,
    doc ->> 'market' AS market, {_double_field("price")} AS price, {_integer_field("size")} AS trade_size,
    {_double_field("bid")} AS bid, {_double_field("ask")} AS ask, {_integer_field("volume")} AS volume,
    {_boolean_field("isContinuous")} AS is_continuous,
    CASE WHEN regexp_full_match(doc ->> 'time', '[0-9]+') AND TRY_CAST(doc ->> 'time' AS BIGINT) < 253402300800000000
         THEN make_timestamptz(CAST(doc ->> 'time' AS BIGINT)) END AS trade_time,
    doc ->> 'serial' AS serial, doc ->> 'id' AS channel_id, doc ->> 'channel' AS channel,
    time_bucket(INTERVAL 1 SECOND, trade_time) AS bar_start"""


def _documents_subquery(topic: str) -> str:
    return f"""(
    SELECT *, {json_object("try(decode(record_value))")} AS doc,
           row_number() OVER (ORDER BY appended_at, partition_id, log_offset) AS seq
    FROM {topic})"""


# CTEs `raw_ticks` and `published`: all records of a topic, decoded and numbered by `seq` in arrival order.
RAW_TICKS = (
    f"raw_ticks AS (SELECT *, {_TICK_FIELDS} FROM {_documents_subquery('raw_records')})"
)
PUBLISHED = f"""published AS (
    SELECT *, doc ->> 'symbol' AS symbol, {_timestamp_field("start")} AS bar_start, {_timestamp_field("end")} AS bar_end,
           {_double_field("vwap_price_per_sec")} AS vwap_price_per_sec, {_integer_field("size_per_sec")} AS size_per_sec,
           {_integer_field("volume_till_now")} AS volume_till_now, {_timestamp_field("last_data_time")} AS last_data_time,
           {_boolean_field("isContinuous")} AS is_continuous, {_timestamp_field("current_time")} AS published_at
    FROM {_documents_subquery("bar_records")})"""

# CTE `pieces`: deduplicated published bars, each with the `seq` of its first arrival.
PARTIAL_BARS = f"""{PUBLISHED},
pieces AS (
    SELECT symbol, bar_start, bar_end, vwap_price_per_sec AS price, size_per_sec AS trade_size, volume_till_now,
           last_data_time, is_continuous, min(seq) AS seq, count(*) AS n_copies
    FROM published WHERE bar_start IS NOT NULL GROUP BY ALL)"""

# CTEs `frames` (feed frames with their parsed `envelope`) and `frame_ticks` (decoded payloads of `data` events).
FRAMES = f"""frames AS (SELECT *, {json_object("frame_text")} AS envelope FROM feed_frames),
frame_ticks AS (
    SELECT *, {_TICK_FIELDS}
    FROM (SELECT frame_id, received_at, envelope -> 'data' AS doc FROM frames
          WHERE (envelope ->> 'event') = 'data' AND json_type(envelope, '$.data') = 'OBJECT'))"""


def moving_average(ticks_table: str) -> str:
    return f"""
SELECT *, avg(vwap_price_per_sec) OVER recent AS moving_avg, count(vwap_price_per_sec) OVER recent AS n_bars
FROM (SELECT symbol, bar_start, {VWAP} AS vwap_price_per_sec FROM {ticks_table} GROUP BY ALL)
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(bar_start) RANGE 4000000 PRECEDING)
"""
