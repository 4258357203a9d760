"""Test data builders. All symbols, prices and malformed messages are synthetic."""

import json
import random
import uuid
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.codec import TICK
from tickloom.sources.tables import SCHEMAS, table_path

# 2024-01-01T00:00:00Z.
MIDNIGHT = 1_704_067_200_000_000

_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_ids = count(1)


def micros_at(seconds: float | None) -> int | None:
    """Convert an offset in seconds from `MIDNIGHT` to epoch microseconds."""
    return None if seconds is None else MIDNIGHT + round(seconds * 1_000_000)


def make_tick(
    seconds: float | None, price: float | None = 10.0, size: int | None = 1, **others
) -> dict:
    """Build a tick with an increasing `tick_id`, defaulting to symbol A and no arrival delay."""
    defaults = {
        "tick_id": next(_ids),
        "symbol": "A",
        "channel": "trades",
        "received_at": micros_at(seconds or 0),
    }
    return {
        **defaults,
        "trade_time": micros_at(seconds),
        "price": price,
        "trade_size": size,
        **others,
    }


def make_payload(row: dict) -> dict:
    """Convert a tick row to a feed payload, omitting null fields."""
    return {
        field.name: row[field.column]
        for field in TICK.fields
        if row.get(field.column) is not None
    }


def record(value: dict | bytes | str | None, seconds: float = 0, **others) -> dict:
    """Build a topic record with an increasing offset, defaulting to partition 0."""
    key = value.get("symbol") if isinstance(value, dict) else None
    return {
        "log_offset": next(_ids),
        "partition_id": 0,
        "appended_at": micros_at(seconds),
        "record_key": None if key is None else str(key),
        "record_value": json.dumps(value) if isinstance(value, dict) else value,
        **others,
    }


def make_frame(
    data: object, event: str | None = "data", seconds: float = 0, **others
) -> dict:
    text = json.dumps({"event": event, "data": data})
    return {
        "frame_id": next(_ids),
        "connection_id": 1,
        "received_at": micros_at(seconds),
        "frame_text": text,
        **others,
    }


def make_report(
    seconds: float | None, latest_serial: int | None, symbol: str | None = "A"
) -> dict:
    return {
        "report_id": next(_ids),
        "symbol": symbol,
        "counted_at": micros_at(seconds),
        "latest_serial": latest_serial,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _TYPES[sql_type]) for column, sql_type in columns]),
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def land_file(folder: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Atomically write `rows` to a new Parquet file in `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), temp_file)
    temp_file.rename(folder / temp_file.name[1:])
    return str(folder)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each market data table with its rows shuffled across three files. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = random.Random(name).sample(
            tables.get(name, []), len(tables.get(name, []))
        )
        for part in range(3):
            land_file(Path(table_path(str(folder), name)), name, rows[part::3])
    return str(folder)


MALFORMED_VALUES = [
    None,
    "",
    "null",
    "[1, 2]",
    "plain text",
    '{"symbol": "A", "price": 1',
    '{"symbol": "A"} trailing',
]


def generate_edge_case_market(seed: int = 7) -> dict[str, list[dict]]:
    """Generate market tables with sessions spanning midnight, symbol skew, heavy duplication and invalid data."""
    rng = random.Random(seed)
    ticks = _generate_edge_case_ticks(rng)
    subscriptions = [
        ("HOT", "trades"),
        ("HOT", "trades"),
        ("0050", "trades"),
        ("050", "books"),
        ("MUTE", "trades"),
    ]
    subscriptions += [("７Ｘ", "trades"), *[(f"S{i}", "trades") for i in range(40)]]
    raw_records = _generate_raw_records(rng, ticks)
    bar_records = _generate_bar_records(rng)
    return {
        "ticks": ticks,
        "bar_day_ticks": ticks,
        "feed_frames": _generate_frames(rng, ticks),
        "raw_records": raw_records,
        "bar_records": bar_records,
        "subscriptions": [
            {"symbol": symbol, "channel": channel} for symbol, channel in subscriptions
        ],
        "saved_offsets": _generate_commits(
            rng,
            {
                "raw_data": raw_records,
                "processed_data": bar_records,
                "other": bar_records,
            },
        ),
        "serial_reports": [
            make_report(
                rng.choice([-60, 60, 2 * 86_400, None]),
                rng.choice([0, 5, 2_000, 2**63 - 1, None]),
                symbol=symbol,
            )
            for symbol in ["HOT", "HOT ", "0050", "MUTE", "S1", None] * 4
        ],
    }


def _generate_edge_case_ticks(rng: random.Random) -> list[dict]:
    symbols = ["HOT"] * 6 + [
        "0050",
        "0050",
        "050",
        "hot",
        "HOT ",
        "７Ｘ",
        "\U0001f701",
        "",
        None,
    ]
    price_cents = {symbol: rng.randrange(3_000, 20_000, 5) for symbol in symbols}
    volumes, rows = dict.fromkeys(symbols, 0), []
    for session_start in (-600, 2 * 86_400 - 300):
        now, is_continuous = float(session_start), True
        for serial in range(1_400):
            now += (
                rng.choice([0, 0, 0.000001, 0.25, 0.5, 0.5, 1, 1])
                if rng.random() < 0.99
                else rng.choice([5, 61])
            )
            is_continuous ^= rng.random() < 0.02
            symbol, size = rng.choice(symbols), (
                rng.choice([1, 1, 2, 5, 40]) if rng.random() < 0.99 else 5 * 10**9
            )
            price_cents[symbol] += rng.choice([-15, -5, 0, 0, 0, 5, 15])
            volumes[symbol] += size + (rng.random() < 0.05)
            bid_cents = price_cents[symbol] - rng.choice([0, 5, 10])
            row = make_tick(
                now,
                price_cents[symbol] / 100,
                size,
                symbol=symbol,
                bid=bid_cents / 100,
                ask=(bid_cents + 10) / 100,
            )
            row |= {
                "volume": volumes[symbol],
                "is_continuous": is_continuous,
                "serial": str(serial),
            }
            row["channel_id"] = 'a"\\\n'
            row |= {
                "exchange_code": rng.choice("XY"),
                "market": rng.choice(["M", "m", ""]),
                "security_type": "EQUITY",
            }
            row["received_at"] = micros_at(
                now + rng.choice([0.05] * 25 + [-0.05, 3, 59, 60, 60.000001, 90_000])
            )
            rows.append(_maybe_corrupt_row(rng, row))
            if rng.random() < 0.03:
                rows.append(
                    {
                        **rows[-1],
                        "price": rng.choice([row["price"], 55.5]),
                        "received_at": micros_at(now + 2),
                    }
                )
    duplicate_tick = make_tick(
        30.5, 101.0, 3, symbol="HOT", serial="9", volume=7, bid=100.0, ask=102.0
    )
    rows += [
        {**duplicate_tick, "price": rng.choice([101.0, 101.0, 102.0])}
        for _ in range(400)
    ]
    rows += [_maybe_corrupt_row(rng, row) for row in _generate_boundary_ticks(rng)]
    rows.sort(key=lambda row: row["received_at"])
    return [{**row, "tick_id": 10 * i - 50} for i, row in enumerate(rows)]


def _generate_boundary_ticks(rng: random.Random) -> Iterator[dict]:
    """Yield a few ticks for each of many symbols, with times and prices at or near boundary values."""
    boundary_times = [
        -300,
        -60,
        -5,
        -4,
        -0.000001,
        0,
        0.999999,
        1,
        5,
        5.000001,
        59.999999,
        60,
        65,
        120,
        300,
        86_400,
    ]
    for i in range(150):
        symbol_times = rng.sample(boundary_times, rng.randint(1, 5))
        for _ in range(rng.choice([1, 2, 3, 5, 12])):
            now = rng.choice(symbol_times)
            price = rng.choice([98.0, 99.0, 99.5, 100.0, 100.0, 100.5, 101.0, 102.0])
            yield make_tick(now, price, rng.randint(1, 2), symbol=f"S{i}") | {
                "bid": rng.choice([99.0, 100.0]),
                "ask": rng.choice([100.0, 101.0]),
                "volume": rng.randrange(4),
                "serial": rng.choice([None, "1", "2", "10"]),
                "is_continuous": rng.choice([None, True, False]),
                "received_at": micros_at(now + rng.choice([0, 0, 1, 60, 86_400])),
            }


def _maybe_corrupt_row(rng: random.Random, row: dict) -> dict:
    corruptions = [
        *[{column: None} for column in TICK.columns],
        *[{"serial": serial} for serial in ("R-12", "-3", "007", " 5", "9" * 20)],
        *[
            {"price": price}
            for price in (0.0, -1.0, row["price"] * 10, row["price"] * 1.03)
        ],
        *[{"trade_size": size} for size in (0, -1)],
        *[
            {"trade_time": time}
            for time in (
                row["trade_time"] // 1_000,
                -1_500_000,
                row["trade_time"] + 4_000 * 10**6,
            )
        ],
        {"bid": row["ask"] + 1},
        {"bid": -0.0},
        {"channel": "books"},
    ]
    return {**row, **rng.choice(corruptions)} if rng.random() < 0.15 else row


def _make_dirty_payload(rng: random.Random, row: dict) -> dict:
    corruptions = [
        {"price": "1.5"},
        {"size": 2.0},
        {"size": 2**63},
        {"isContinuous": 1},
        {"symbol": 50},
        {"time": "12:00"},
    ]
    corruptions += [
        {"time": str(row["trade_time"])},
        {"volume": None},
        {"Symbol": "X"},
        {"route": {"price": [1]}, "bids": []},
    ]
    return {
        **make_payload(row),
        **(rng.choice(corruptions) if rng.random() < 0.1 else {}),
    }


def _generate_raw_records(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = []
    for row in ticks:
        partition = len(row["symbol"]) if row["symbol"] else rng.randrange(5)
        metadata = {
            "partition_id": partition,
            "appended_at": row["received_at"] // 700_000 * 700_000,
        }
        rows.append(record(_make_dirty_payload(rng, row), **metadata))
        if rng.random() < 0.02:
            value = rng.choice([*MALFORMED_VALUES, b'{"symbol": "\xff"}', "{}"])
            rows.append(
                record(
                    value, record_key=rng.choice([None, "None", b"\xff"]), **metadata
                )
            )
    return rows


def _generate_frames(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = [
        make_frame(
            {},
            "heartbeat",
            rng.choice([-10, 0, 0, 9]),
            connection_id=rng.randrange(3, 40),
        )
        for _ in range(70)
    ]
    for row in ticks:
        metadata = {
            "connection_id": rng.choice([1, 1, 1, 2]),
            "received_at": row["received_at"],
        }
        data = _make_dirty_payload(rng, row)
        rows.append(make_frame(data, **metadata))
        if rng.random() < 0.08:
            noise_frames = [
                make_frame(data, event, **metadata)
                for event in ("heartbeat", "error", "Data", None)
            ]
            noise_frames += [
                make_frame(invalid_data, **metadata)
                for invalid_data in (None, json.dumps(data), [data], {})
            ]
            noise_frames += [
                make_frame(None, frame_text=text, **metadata)
                for text in MALFORMED_VALUES
            ]
            rows.append(rng.choice([rows[-1], rows[-1], *noise_frames]))
    return rows


def _generate_bar_records(rng: random.Random) -> list[dict]:
    rows = []
    for step in range(900):
        second = step // 3 - 150 + rng.choice([0, 0, 0, -1, -40]) + 100 * (step > 700)
        bar = {
            "symbol": rng.choice(
                ["HOT", "HOT", "HOT", "0050", "", None, f"S{rng.randrange(20)}"]
            ),
            "vwap_price_per_sec": rng.choice(
                [None, 0.0, "1.5", *[rng.uniform(90, 110) for _ in range(9)]]
            ),
            "size_per_sec": rng.choice([None, 0, 1, 2, 3, 10, 5 * 10**9]),
            "volume_till_now": rng.choice([None, step]),
            "isContinuous": rng.choice([None, True, False]),
        }
        times = {"start": second + 0.5 * (rng.random() < 0.03), "end": second + 1}
        times["last_data_time"] = second + rng.choice([0.1, 0.9])
        if rng.random() < 0.05:
            del times[rng.choice(list(times))]
        for replay in range(1 + (rng.random() < 0.1)):
            times["current_time"] = step / 3 - 149 + 20 * replay
            document = {
                **bar,
                **{
                    name: iso_time(time, rng.choice([0, 8]))
                    for name, time in times.items()
                },
            }
            rows.append(record(document, step // 3, partition_id=rng.randrange(2)))
    return rows + [record(value, 400) for value in MALFORMED_VALUES]


def iso_time(seconds: float, utc_offset_hours: int = 0) -> str:
    return (
        pa.scalar(micros_at(seconds), pa.timestamp("us", f"+{utc_offset_hours:02}:00"))
        .as_py()
        .isoformat()
        .replace("+00:00", "Z")
    )


def _generate_commits(
    rng: random.Random, records_by_topic: dict[str, list[dict]]
) -> list[dict]:
    consumers = [
        ("bar_builder", "raw_data"),
        ("tick_archiver", "raw_data"),
        ("bar_builder", "processed_data"),
    ]
    return [
        {
            "commit_id": next(_ids),
            "group_name": group,
            "topic_name": topic,
            "partition_id": partition,
            "next_offset": rng.choice(records_by_topic[topic])["log_offset"],
            "committed_at": MIDNIGHT,
        }
        for group, topic in [*consumers, ("stranger", "other")]
        for partition in (0, 3, 3, 4, 17)
    ]
