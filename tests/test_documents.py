"""Tests for JSON encoding and decoding. All malformed inputs are synthetic."""

import json
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import micros_at, make_frame, record, table, make_tick
from tests.support import assert_same_rows, collect_rows
from tickloom.operators.codec import BAR, TICK, decode_record_key
from tickloom.operators.feed import to_tick_records
from tickloom.operators.topic_audits import detect_schema_drift
from tickloom.sources.feed import build_watchlist

INVALID_DOCUMENTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"symbol": "A"}]',
    '{"symbol": "A", "price": 1',
    '{"symbol": "A", "price": "mistyped", "size":',
    '{"symbol": "A"} trailing',
    '{"symbol": "A"}{"symbol": "B"}',
    '{"symbol": "A"},{"symbol": "B"}',
    '{"symbol": "A"}]}',
    '{"symbol": "A"},{"_end_of_document_": true}]}',
    '{"symbol": "A"},{"_end_of_document_": 0}]}',
    '{"symbol": "A",}',
    "{'symbol': 'A'}",
    '{"symbol": "A", "price": NaN}',
    b'{"symbol": "A\xff"}',
]

TICK_DOCUMENTS = {
    "{}": {},
    ' {"symbol": "0050"}\n': {"symbol": "0050"},
    '{"symbol": 50, "serial": true, "market": {"a": [1]}}': {
        "symbol": "50",
        "serial": "true",
        "market": '{"a":[1]}',
    },
    '{"Symbol": "A", "route": {"symbol": "B"}, "price": 2}': {"price": 2.0},
    '{"price": "1.5", "size": 1.5, "isContinuous": "true", "bid": 1e1}': {"bid": 10.0},
    '{"price": "NaN", "size": 2.0, "isContinuous": 1, "ask": {"bid": 3}}': {},
    '{"size": 9223372036854775808, "volume": 9223372036854775807}': {
        "volume": 2**63 - 1
    },
    '{"price": 1, "price": 2, "size": 1, "size": "2", "bid": "x", "bid": 3, "id": "a", "id": null}': {
        "price": 2.0,
        "bid": 3.0,
    },
    '{"serial": 1e3, "id": 2.50, "symbol": "1.0", "market": -0, "type": 1E999, "bid": 2.50}': {
        **{"serial": "1e3", "channel_id": "2.50", "symbol": "1.0"},
        **{"market": "-0", "security_type": "1E999", "bid": 2.5},
    },
    '{"time": 1704067200000001}': {"trade_time": micros_at(0.000001)},
    '{"time": "0001704067200000001"}': {"trade_time": micros_at(0.000001)},
    '{"time": 253402300799999999}': {"trade_time": 253402300799999999},
    **{
        f'{{"time": {number}}}': {}
        for number in ("253402300800000000", "-1", "-0", "1.5", "1e3", "9" * 30)
    },
    **{json.dumps({"time": text}): {} for text in ("", "1 ", "1\n", "+1")},
}


def decode_values(spark, codec, values):
    """Decode each value and return its `is_document` flag and non-null fields."""
    records = table(spark, "raw_records", [record(value) for value in values])
    columns = ["log_offset", "is_document", *codec.columns]
    rows = sorted(collect_rows(codec.decode(records).select(columns)))
    return [
        (row[1], {c: v for c, v in zip(codec.columns, row[2:]) if v is not None})
        for row in rows
    ]


def test_invalid_documents_decode_to_nulls(spark):
    assert decode_values(spark, TICK, INVALID_DOCUMENTS) == [(False, {})] * len(
        INVALID_DOCUMENTS
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    assert decode_values(spark, TICK, TICK_DOCUMENTS) == [
        (True, fields) for fields in TICK_DOCUMENTS.values()
    ]


def test_bar_timestamps_require_timezone(strained):
    valid_times = [
        "2024-01-01T00:00:01.5Z",
        "2024-01-01T08:00:01.500+08:00",
        "2023-12-31T18:30:01.500000-05:30",
    ]
    invalid_times = [
        "2024-01-01T00:00:01",
        "2024-01-01",
        "2024-02-30T00:00:00Z",
        "now",
        1704067201,
    ]
    expected = [(True, {"bar_start": micros_at(1.5)})] * len(valid_times) + [
        (True, {})
    ] * len(invalid_times)
    assert (
        decode_values(
            strained, BAR, [{"start": time} for time in valid_times + invalid_times]
        )
        == expected
    )


def test_invalid_utf8_keys_decode_with_replacement_characters(spark):
    records = table(
        spark, "raw_records", [record(None, record_key=key) for key in (b"A\xff", None)]
    )
    assert_same_rows(records.select(decode_record_key()), [("A�",), (None,)])


VALUE_STRATEGIES = {
    "text": st.text(),
    "number": st.floats(allow_nan=False, allow_infinity=False),
    "integer": st.integers(-(2**63), 2**63 - 1),
    "flag": st.booleans(),
    "epoch_time": st.integers(0, 253402300799999999),
}
TICK_STRATEGY = st.fixed_dictionaries(
    {field.column: st.none() | VALUE_STRATEGIES[field.kind] for field in TICK.fields}
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(TICK_STRATEGY, min_size=5, max_size=12))
def test_tick_encode_decode_round_trip(spark, rows):
    ticks = table(spark, "ticks", [*rows, make_tick(0, -0.0)]).select(TICK.columns)
    decoded_df = TICK.decode(TICK.encode(ticks, position=F.lit(0))).select(TICK.columns)
    assert sorted(map(repr, collect_rows(decoded_df))) == sorted(
        map(repr, collect_rows(ticks))
    )


def test_only_data_events_matching_watchlist_become_records(spark):
    payload = {
        "symbol": "0050",
        "channel": "trades",
        "price": "mistyped",
        "unknown": [1, {"a": None}],
        "size": 2.0,
    }
    frames = [
        make_frame(payload),
        *[make_frame(payload, event) for event in ("Data", "snapshot", None)],
        *[make_frame(data) for data in (None, json.dumps(payload), [payload], {})],
        *[
            make_frame({**payload, **overrides})
            for overrides in (
                {"symbol": "50"},
                {"symbol": "0050 "},
                {"channel": "books"},
            )
        ],
        *[
            make_frame(None, frame_text=text)
            for text in (None, "plain text", make_frame(payload)["frame_text"][:-1])
        ],
    ]
    (tick_record,) = to_tick_records(
        table(spark, "feed_frames", frames), build_watchlist(spark)
    ).collect()
    assert (tick_record.record_key, tick_record.position) == (
        b"0050",
        frames[0]["frame_id"],
    )
    assert repr(json.loads(tick_record.record_value)) == repr(payload)


def test_schema_drift_reports_raw_json_type_of_each_field(spark):
    fields = r'"a": 1, "b": 1.0, "c": 1e2, "d": "1", "e": null, "f": {"x": 1}, "g": [], "h": false, "i": "\"{"'
    text = f'{{{fields}, "j": {"9" * 40}, "k": 1, "k": "last", "": 0, "l": {json.dumps(chr(92) * 100_000)}}}'
    drift = detect_schema_drift(
        table(spark, "raw_records", [record(text), record("{}"), record("[]")])
    )
    json_types = "integer fraction fraction string null object array boolean string integer string string integer".split()
    expected = [
        (name, json_type, 0.5)
        for name, json_type in zip([*"abcdefghijkl", ""], json_types)
    ]
    assert_same_rows(drift.select("field_name", "json_type", "record_share"), expected)


def generate_random_documents(n):
    """Yield `n` random JSON objects as text, fuzzing about half by inserting, deleting or replacing a character."""
    rng = random.Random(11)
    names = [
        '"price"',
        '"size"',
        '"symbol"',
        '"isContinuous"',
        '"pr\\u0069ce"',
        '"k20"',
        '"a\\":\\"b"',
        '""',
    ]
    values = [
        "0",
        "-12",
        "305",
        "2.50",
        "1E-7",
        "9" * 25,
        "true",
        "null",
        '""',
        '"15"',
        '"\\\\"',
        '"\\u00e9\\"}"',
    ]
    values += ["[]", '["x", 20]', '{"size": 4, "size": "x"}']
    for _ in range(n):
        text = (
            "{"
            + ", ".join(
                f"{rng.choice(names)} : {rng.choice(values)}"
                for _ in range(rng.randrange(6))
            )
            + "}"
        )
        index = rng.randrange(len(text))
        yield rng.choice(
            [
                text,
                text[:index]
                + rng.choice(["", "", *'"\\{}[],:0 \t'])
                + text[index + rng.randrange(2) :],
            ]
        )


def python_reading(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_decoding_matches_python_json_parser(spark):
    def get_expected_fields(document):
        price, size, is_continuous = (
            document.get(name) for name in ("price", "size", "isContinuous")
        )
        fields = {"price": float(price)} if type(price) in (int, float) else {}
        fields |= (
            {"trade_size": size} if type(size) is int and abs(size) < 2**63 else {}
        )
        return fields | (
            {"is_continuous": is_continuous} if type(is_continuous) is bool else {}
        )

    texts = list(generate_random_documents(20_000))
    decoded = decode_values(
        spark, TICK.only("price", "trade_size", "is_continuous"), texts
    )
    for text, document, result in zip(texts, map(python_reading, texts), decoded):
        assert result == (
            document is not None,
            get_expected_fields(document or {}),
        ), text


def test_schema_drift_matches_python_json_parser(spark):
    json_types = {
        int: "integer",
        float: "fraction",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    texts = list(generate_random_documents(20_000))
    counts = Counter(
        (k, json_types.get(type(v), "null"))
        for text in texts
        for k, v in (python_reading(text) or {}).items()
    )
    drift = detect_schema_drift(table(spark, "raw_records", map(record, texts)))
    assert_same_rows(
        drift.select("field_name", "json_type", "n_records"),
        [(*key, n) for key, n in counts.items()],
    )
