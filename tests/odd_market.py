"""Generate a small capture of edge cases. All data, including the corrupt text, is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import (
    NOW_MS,
    time_at,
    payload_element,
    envelope_json,
    record,
    tick,
    write_capture,
)

HOUR, DAY = 3600, 86400
SYMBOLS = ["BTCUSDT"] * 5 + [
    "btcusdt",
    " BTCUSDT",
    "",
    "ÑANDÚ",
    "霧",
    "😀",
    "～",
    "AAA",
    None,
]
NUMBERS = ["0", "-4.5", " 7.25 ", "1.5e2", "+3", ".5", "5.", "1e999"]
NUMBERS += ["NaN", "1d", "0x1p3", "", None]
EVENT_TIMES = [None, "", "soon", "1.5", "253402300800000", "9223372036854775808"]
# Ages in milliseconds at and around the lookback window boundaries.
BOUNDARY_OFFSETS_MS = [
    0,
    -1,
    1,
    300_000,
    599_999,
    600_000,
    600_001,
    1_800_000,
    1_800_001,
    7_200_000,
]
MALFORMED_LINES = [
    "",
    "  ",
    "hello",
    "42",
    '"text"',
    "[]",
    "{'t_ms': 1}",
    '{"t_ms": 1, "pay',
    "{} {}",
]


def ticks(rng: random.Random) -> list[tuple]:
    rows = []
    market_returns = [rng.gauss(0, 0.02) for _ in range(60)]
    for symbol, beta in {
        "AAA": 1,
        "BBB": 1,
        "😀": 1,
        "～": -1,
        "": -1,
        "ccc": 0,
    }.items():
        price = 50.0
        for hour, market_return in enumerate(market_returns):
            price *= 1 + beta * market_return + rng.gauss(0, 0.005)
            if rng.random() < 0.9:
                rows.append(tick(symbol, (hour - 59) * HOUR, price, rng.uniform(1, 9)))
    rows += [tick("PEGGED", -hour * HOUR, 1.0, 0.0) for hour in range(30)]
    for _ in range(300):
        seconds = rng.choice(
            [None, -2 * DAY, *range(-1800, 121, 60), *range(-620, -580)]
        )
        close = rng.choice([0, -99, 130, 100, *(rng.gauss(100, 1) for _ in range(12))])
        volume = rng.choice(
            [None, 0.0, *(float(rng.randrange(1, 99)) for _ in range(9))]
        )
        symbol = rng.choice(["BTCUSDT"] * 4 + ["BTCUSDT ", "AAA"])
        rows.append(tick(symbol, seconds, close, volume, rng.choice([None, 1.0, 2.0])))
    rows += [tick("ONCE", -5, 3), tick("UNTIMED", None, 3)]
    rows += [tick("ZERO", -9, 0), tick("ZERO", -8, 1)]
    rows += [
        tick("EDGE", seconds, 5) for seconds in (-2400, -1800, -1199.999, -599.999)
    ]
    return rows + rng.sample(rows, 40)


def envelopes(rng: random.Random) -> list[tuple]:
    def random_number() -> str | None:
        return (
            rng.choice(NUMBERS) if rng.random() < 0.15 else f"{rng.gauss(100, 2):.3f}"
        )

    def random_tick(t_ms: int) -> dict:
        event_ms = t_ms - rng.choice([0, 40, 40, 900, -300, 5 * HOUR * 1000])
        event_ms = rng.choice(EVENT_TIMES) if rng.random() < 0.1 else event_ms
        raw = {
            name: random_number()
            for name in ("open", "high", "low", "volume", "quantity")
        }
        return payload_element(
            rng.choice(SYMBOLS), random_number(), event_ms, event_time="ticker", **raw
        )

    ages = (
        BOUNDARY_OFFSETS_MS * 2
        + [rng.randrange(2 * HOUR * 1000) for _ in range(50)]
        + [3 * DAY * 1000] * 3
    )
    rows = [
        (NOW_MS - age, [random_tick(NOW_MS - age) for _ in range(5)]) for age in ages
    ]
    rows += [
        (None, [random_tick(NOW_MS), payload_element("BTCUSDT", 1)]),
        (None, None),
        (None, None),
    ]
    rows += [
        (NOW_MS + 9000, []),
        (NOW_MS + 9000, []),
        (NOW_MS + 9000, None),
        (NOW_MS - 7, [None]),
    ]
    return rows + rows[:5]


def generate_lines(rng: random.Random) -> list[str]:
    lines = [
        json.dumps({"t_ms": t_ms, "payload": items}) for t_ms, items in envelopes(rng)
    ]
    numeric_tick = {
        "symbol": "BARE",
        "close": 1.25,
        "raw": {"e": NOW_MS, "volume": 7, "more": {"a": [1]}},
    }
    return [
        *lines,
        *MALFORMED_LINES,
        "{}",
        envelope_json(NOW_MS - 3, {"raw": '<html>"closed"\n</html>'}),
        envelope_json(NOW_MS - 2, numeric_tick, 7, "text", [numeric_tick]),
        envelope_json(str(NOW_MS), numeric_tick),
        json.dumps({"payload": numeric_tick, "t_ms": NOW_MS}),
    ]


def frames(rng: random.Random) -> list[tuple]:
    def to_wire_format(item: dict) -> dict:
        symbol, close, raw = item.values()
        return {"e": "ticker", "E": raw["e"], "s": symbol, "c": close, "q": raw["low"]}

    rows = [
        (
            json.dumps([to_wire_format(item) for item in items]),
            time_at((t_ms - NOW_MS) / 1000 + 0.0009),
        )
        for t_ms, items in envelopes(rng)[:60]
    ]
    edge_cases = [
        None,
        "{}",
        '""',
        " [ ] ",
        "null",
        "[null]",
        '[{"s":"A"},2]',
        '{"s":"A"}',
        "[{}]",
    ]
    edge_cases.append(
        '[{"s":"A","c":"1","c":null,"X":7,"x":8.5,"S":true,"Open":"1","o":"2","É":[1]}]'
    )
    return rows + [(text, time_at(-30)) for text in edge_cases + MALFORMED_LINES]


def lake_lines(rng: random.Random) -> list[tuple]:
    paths = [
        "raw/2024/12/31/23/40/a.json",
        "raw/2024/12/31/23/45/a b+c.json",
        "raw/year=2024/month=12/day=31/hour=23/minute=45/a.json",
        "raw/2025/01/01/00/40/a.json",
        "raw/2025/01/01/00/45/a.json",
        "raw/year=2025/month=01/day=01/hour=00/minute=50/a.json",
        "raw/2025/01/01/00/40/a.json.tmp",
        "raw/2025/13/01/00/40/a.json",
        "raw/2025/01/01/00/40/deeper/a.json",
        "raw/note.txt",
        "raw/loose.json",
        "raw/2025/01/01/00/40/_b.json",
        "raw/2025/01/01/00/40/.c.json",
        "raw/_old/12:30.json",
    ]
    lines = generate_lines(rng)
    rng.shuffle(lines)
    return [
        (paths[i % len(paths)], i // len(paths) + 1, text)
        for i, text in enumerate(lines)
    ]


def records(rng: random.Random) -> list[tuple]:
    indented = json.dumps(
        {"t_ms": NOW_MS, "payload": [payload_element("AAA", 2, NOW_MS)]}, indent=1
    )
    values = [*generate_lines(rng), indented, None, b'{"t_ms": 1, "note": "\xff"}']
    offsets = sorted(rng.sample(range(130), len(values)))
    return [
        record(
            offset // 2, value, offset % 2, time_at(0) - timedelta(minutes=offset % 7)
        )
        for offset, value in zip(offsets, values)
    ]


def _inject_faults(lines: list[tuple]) -> list[tuple]:
    """Drop some lake lines and duplicate others to simulate data loss and redelivery."""
    return lines[9:] + [
        (path, line_no + 100, text) for path, line_no, text in lines[::5]
    ]


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    return write_capture(
        data_dir,
        market_ticks=ticks(rng),
        tick_envelopes=envelopes(rng),
        feed_frames=frames(rng),
        lake_lines=lake_lines(rng),
        topic_records=records(rng),
        run_topic_records=records(random.Random(8))[3:],
        run_lake_lines=_inject_faults(lake_lines(random.Random(8))),
        run_envelopes=envelopes(random.Random(8))[::2] * 2,
    )
