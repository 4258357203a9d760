"""Nine synthetic ticks in two micro-batches, with hand-computed expected bars."""

from tests.made_up import micros_at, make_payload, record, make_tick


def _make_tick(symbol, serial, seconds, price, size, volume, is_continuous):
    return make_tick(
        seconds,
        price,
        size,
        symbol=symbol,
        serial=serial,
        volume=volume,
        is_continuous=is_continuous,
    )


def make_bar(symbol, second, vwap, size, volume, last_second, is_continuous):
    return (
        symbol,
        micros_at(second),
        micros_at(second + 1),
        vwap,
        size,
        volume,
        micros_at(last_second),
        is_continuous,
    )


BATCHES = [
    [
        _make_tick("2330", "1", 0.1, 100.0, 2, 1002, True),
        _make_tick("2330", "3", 0.999999, 104.0, 1, 1006, None),
        _make_tick("2330", "4", 1.0, 110.0, 4, 1010, True),
        _make_tick("0050", "1", 0.2, 50.0, 0, 500, True),
    ],
    [
        _make_tick("2330", "2", 0.5, 102.0, 3, 1005, False),
        _make_tick("2330", "6", 3.7, 120.0, 1, 1012, True),
        _make_tick("2330", "5", 3.2, None, 1, 1011, True),
        _make_tick("2330", "7", 5.0, 130.0, 2, None, None),
        _make_tick("2330", "8", None, 999.0, 9, 9999, True),
    ],
]
TICKS = BATCHES[0] + BATCHES[1]
RECORDS = [
    [record(make_payload(tick), 6 + batch_id) for tick in batch]
    for batch_id, batch in enumerate(BATCHES)
]

COMPLETE_BARS = [
    make_bar("0050", 0, None, 0, 500, 0.2, True),
    make_bar("2330", 0, 610 / 6, 6, 1006, 0.999999, False),
    make_bar("2330", 1, 110.0, 4, 1010, 1.0, True),
    make_bar("2330", 3, 60.0, 2, 1012, 3.7, True),
    make_bar("2330", 5, 130.0, 2, None, 5.0, None),
]

PARTIAL_BARS = [
    [
        make_bar("0050", 0, None, 0, 500, 0.2, True),
        make_bar("2330", 0, 304 / 3, 3, 1006, 0.999999, True),
        make_bar("2330", 1, 110.0, 4, 1010, 1.0, True),
    ],
    [
        make_bar("2330", 0, 102.0, 3, 1005, 0.5, False),
        make_bar("2330", 3, 60.0, 2, 1011, 3.2, True),
        make_bar("2330", 5, 130.0, 2, None, 5.0, None),
    ],
]

PRICE_LINE = [
    ("0050", micros_at(0), None, None, 0),
    ("2330", micros_at(0), 610 / 6, 610 / 6, 1),
    ("2330", micros_at(1), 110.0, (610 / 6 + 110) / 2, 2),
    ("2330", micros_at(3), 60.0, (610 / 6 + 110 + 60) / 3, 3),
    ("2330", micros_at(5), 130.0, 100.0, 3),
]

BAR_COLUMNS = [
    "symbol",
    "bar_start",
    "bar_end",
    "vwap_price_per_sec",
    "size_per_sec",
    "volume_till_now",
    "last_data_time",
    "is_continuous",
]
