"""Generate a small dataset of edge cases. All data, including the corrupted messages, is synthetic.

The data is skewed: one code has over a third of the ticks. Others trade in fixed lots that hit the thresholds
exactly, are halted, or keep a frozen baseline for hundreds of ticks. Ids are clustered, with very large gaps.
"""

import json
import math
import random
import re
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickwarden.sources.tables import SCHEMAS, table_path

START_EPOCH_MS = 1_740_690_000_000
CODE_WEIGHTS = {
    "KRW-BUSY": 40,
    "KRW-LOTS": 12,
    "KRW-HALT": 9,
    "KRW-FROZEN": 14,
    "원화-코인": 12,
    " krw-odd ": 8,
    "": 4,
    "😀": 1,
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "{}",
    "17",
    "null",
    '"text"',
    "plain text",
    '{"code": "KRW-BUSY", "trade_pr',
]

_EXTREME_TIMES = [
    -(2**63),
    -(2**63) + 70_000,
    -(10**15),
    0,
    10**17,
    2**63 - 70_000,
    2**63 - 1,
]
_EXTREME_NUMBERS = [-1.7e308, -5e-324, 5e-324, 1e-200, 1e200, 1.7e308]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(output_dir: Path, name: str, rows: list[dict]) -> None:
    """Write rows to the named Parquet table, filling missing columns with nulls."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
    )


def write_all_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    trades = list(_generate_trades(rng, 2_000))
    tables = {
        "markets": _build_markets(),
        "tick_history": [
            _maybe_corrupt_row(
                rng,
                trade
                | {"tick_ts": from_epoch_ms(trade["raw_timestamp"] // 1000 * 1000)},
            )
            | {"seq": seq}
            for seq, trade in zip(_generate_ids(rng), _generate_trades(rng, 4_000))
        ],
        "feed_frames": [
            {
                "frame_id": frame_id,
                "session_id": rng.choice([1, 1, 2**40]),
                "received_at": from_epoch_ms(START_EPOCH_MS + index),
                "payload": payload,
            }
            for index, (frame_id, payload) in enumerate(
                zip(
                    _generate_ids(rng),
                    [_build_feed_payload(rng, trade) for trade in trades],
                )
            )
        ],
        "raw_topic": _build_topic_records(
            rng,
            ["raw_tickers"],
            [(trade, _build_feed_payload(rng, trade)) for trade in trades[1_200:]],
        ),
        "narrow_topic": _build_topic_records(
            rng,
            ["anomaly_tickers"],
            [(trade, _build_narrow_payload(rng, trade)) for trade in trades],
        ),
        "alert_topics": _build_topic_records(
            rng,
            ["kafka_anomaly", "spark_anomaly"] * 8 + ["other"],
            list(_generate_alert_payloads(rng)),
        ),
        "landed_lines": [
            {
                "file_name": _generate_file_name(rng, index),
                "line_text": (_build_feed_payload(rng, trade) or "").replace(
                    "\n", "\r"
                ),
            }
            for index, trade in enumerate(_generate_trades(random.Random(seed), 1_500))
        ],
        "alert_history": _add_duplicates(rng, list(_generate_stored_alerts(rng))),
        "delivery_reports": _add_duplicates(rng, list(_reports(rng))),
    }
    tables["tick_history"] += [
        trade | {"seq": -index} for index, trade in enumerate(trades[:40], start=2**41)
    ]
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))


def write_with_extremes(source_dir: str, output_dir: Path) -> None:
    """Copy a dataset, injecting extreme numbers and timestamps into some rows and their JSON payloads."""
    rng = random.Random(13)

    def inject_json_extremes(payload: bytes) -> bytes:
        payload = re.sub(
            rb'(stamp": )-?\d+',
            lambda match: b"%b%d" % (match[1], rng.choice(_EXTREME_TIMES)),
            payload,
        )
        return re.sub(
            rb'(": )-?\d+\.\d+',
            lambda match: b"%b%r" % (match[1], rng.choice(_EXTREME_NUMBERS)),
            payload,
        )

    def maybe_inject_extreme(column: str, value: object) -> object:
        if value is None or rng.random() > 0.03:
            return value
        if column in ("payload", "line_text", "record_value"):
            return (
                inject_json_extremes(value)
                if isinstance(value, bytes)
                else inject_json_extremes(value.encode()).decode()
            )
        if column == "raw_timestamp" or isinstance(value, datetime):
            return rng.choice(_EXTREME_TIMES) // (
                2 if isinstance(value, datetime) else 1
            )
        return rng.choice(_EXTREME_NUMBERS) if isinstance(value, float) else value

    for name in SCHEMAS:
        rows = pq.read_table(table_path(source_dir, name)).to_pylist()
        write_table(
            output_dir,
            name,
            [
                {
                    column: maybe_inject_extreme(column, value)
                    for column, value in row.items()
                }
                for row in rows
            ],
        )


def from_epoch_ms(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def _generate_ids(rng: random.Random) -> Iterator[int]:
    current_id = -300
    while True:
        current_id += 2**54 if rng.random() < 0.001 else rng.choice([1, 1, 1, 2])
        yield current_id


def _build_markets() -> list[dict]:
    return [
        {
            "code": "KRW-BUSY",
            "partition_no": 0,
            "buffer_size": 201,
            "z_limit": math.nan,
            "ratio_limit": 3.0,
        },
        {
            "code": "KRW-LOTS",
            "partition_no": 1,
            "buffer_size": 0,
            "z_limit": -1.0,
            "pct_limit": math.inf,
        },
        {"code": "KRW-HALT", "partition_no": 2, "buffer_size": 1},
        {
            "code": "원화-코인",
            "partition_no": 3,
            "buffer_size": 7,
            "z_limit": 2.0,
            "ratio_limit": 0.5,
            "pct_limit": 0.2,
        },
        {"code": "", "partition_no": 3, "buffer_size": 2**31 - 1},
        {"code": "KRW-NEVER", "partition_no": 1},
    ]


def _generate_trades(rng: random.Random, count: int) -> Iterator[dict]:
    clock_ms = START_EPOCH_MS
    prices = dict.fromkeys(CODE_WEIGHTS, 1000.0)
    tick_counts = dict.fromkeys(CODE_WEIGHTS, 0)
    history = []
    for code in rng.choices(list(CODE_WEIGHTS), list(CODE_WEIGHTS.values()), k=count):
        clock_ms += rng.choices(
            [0, 1, 10_000, 60_000, 600_000, 1_800_001], [300, 10, 560, 120, 8, 2]
        )[0]
        prices[code] = round(
            prices[code]
            * math.exp(rng.gauss(0, rng.choices([0.001, 0.02], [30, 1])[0])),
            2,
        )
        tick_counts[code] += 1
        price = prices[code]
        volume = round(
            rng.lognormvariate(0, 0.6) * rng.choices([1, 12, 80], [60, 1, 1])[0], 6
        )
        if code == "KRW-LOTS":
            price = 0.07
            volume = rng.choices([0.01, 0.1], [70, 1])[0]
        elif code == "KRW-HALT" and 70 < tick_counts[code] < 250:
            price, volume = 0.0, rng.choice([0.0, -0.0])
        elif code == "KRW-FROZEN" and tick_counts[code] > 60:
            volume = -1000.0 - rng.random()
        timestamps = [
            clock_ms,
            clock_ms - 60_000,
            clock_ms - 60_001,
            clock_ms - 7_200_000,
            clock_ms // 1000,
            -1,
        ]
        timestamp = rng.choices(timestamps, [300, 6, 6, 3, 1, 1])[0]
        history.append(
            {
                "code": code,
                "trade_price": price,
                "trade_volume": volume,
                "raw_timestamp": timestamp,
            }
        )
        yield rng.choice(history[-300:]) if rng.random() < 0.02 else history[-1]


def _maybe_corrupt_row(rng: random.Random, row: dict) -> dict:
    column = rng.choice(list(row))
    invalid_values = (
        [None, math.nan, math.inf, -math.inf]
        if isinstance(row[column], float)
        else [None]
    )
    return row | {column: rng.choice(invalid_values)} if rng.random() < 0.05 else row


def _maybe_corrupt_json(rng: random.Random, fields: dict) -> str | None:
    random_value = rng.random()
    field_name = rng.choice(list(fields))
    if random_value < 0.03:
        return rng.choice(MALFORMED_PAYLOADS)
    if random_value < 0.05:
        fields = {key: value for key, value in fields.items() if key != field_name}
    elif random_value < 0.10:
        fields = fields | {
            field_name: rng.choice(
                [None, "12.5", "n/a", "NaN", True, 12.0, 12, [1], {"a": 1}]
            )
        }
    payload = json.dumps(
        fields, ensure_ascii=rng.random() < 0.7, indent=rng.choice([None] * 9 + [1])
    )
    return payload + rng.choice(["", "", " "])


def _build_feed_payload(rng: random.Random, trade: dict) -> str | None:
    fields = {name: trade[name] for name in ("code", "trade_price", "trade_volume")} | {
        "timestamp": trade["raw_timestamp"],
        "stream_type": rng.choices(["REALTIME", "SNAPSHOT"], [30, 1])[0],
        "market_state": rng.choice(["OPEN", "HALTED", None]),
    }
    extra_fields = {
        "notice": '점검 😀 "soon"\n\\u00e9 ',
        "book": {"depth": 15, "crossed": False},
        "flags": [],
        "Code": 1,
    }
    return _maybe_corrupt_json(
        rng, fields | extra_fields if rng.random() < 0.05 else fields
    )


def _build_narrow_payload(rng: random.Random, trade: dict) -> str | None:
    return _maybe_corrupt_json(
        rng, trade | {"timestamp": trade["raw_timestamp"] // 1000}
    )


def _build_topic_records(
    rng: random.Random, topics: list[str], trade_payloads: list[tuple[dict, str | None]]
) -> list[dict]:
    offsets = {}
    records = []
    clock_ms = START_EPOCH_MS
    for trade, payload in trade_payloads:
        default_partition = list(CODE_WEIGHTS).index(trade["code"]) % 4
        topic_partition = (
            rng.choice(topics),
            rng.choices([default_partition, rng.randrange(4)], [50, 1])[0],
        )
        offsets[topic_partition] = offsets.get(topic_partition, 2**53) + rng.choice(
            [1, 1, 3]
        )
        clock_ms = max(clock_ms, trade["raw_timestamp"])
        value = None if payload is None else payload.encode()
        records.append(
            {
                "topic": topic_partition[0],
                "partition_no": topic_partition[1],
                "record_offset": offsets[topic_partition],
                "record_ts": from_epoch_ms(
                    clock_ms + rng.choice([0, 0, 40, 0.25, -2_000])
                ),
                "ts_type": 0,
                "record_key": rng.choices(
                    [trade["code"].encode(), None, b"\xff"], [50, 1, 1]
                )[0],
                "record_value": (
                    value.replace(b"KRW", b"\xc3\x28")
                    if value and rng.random() < 0.01
                    else value
                ),
            }
        )
    return records


def _generate_alert_payloads(rng: random.Random) -> Iterator[tuple[dict, str | None]]:
    for trade in _generate_trades(rng, 900):
        seconds = trade["raw_timestamp"] // 1000
        rate = rng.uniform(-9, 9)
        alert_type = rng.choices(["price", "volume", "Price"], [20, 3, 1])[0]
        for _ in range(rng.choice([1, 2, 3])):
            iso_timestamp = (
                f"{from_epoch_ms(seconds * 1000):%Y-%m-%dT%H:%M:%S}"
                + rng.choice([".000Z", "+09:00", ""])
            )
            timestamp = rng.choice([seconds, iso_timestamp])
            perturbed_rate = rate * rng.choice([1, 1, 1 + 1e-12, 1.001])
            yield trade, _maybe_corrupt_json(
                rng,
                trade
                | {
                    "alert_type": alert_type,
                    "rate": perturbed_rate,
                    "timestamp": timestamp,
                },
            )


def _generate_file_name(rng: random.Random, index: int) -> str:
    invalid_names = [
        "20250230_000000_a.json",
        "20250225_240000_b.json",
        "20250225_000060_c.json",
        "notes.json",
        "",
    ]
    valid_name = (
        f"{from_epoch_ms(START_EPOCH_MS + index // 40 * 61_000):%Y%m%d_%H%M%S}_f.json"
    )
    return rng.choice(invalid_names) if rng.random() < 0.02 else valid_name


def _generate_stored_alerts(rng: random.Random) -> Iterator[dict]:
    for alert_id, trade in zip(_generate_ids(rng), _generate_trades(rng, 1_500)):
        rate = rng.choices(
            [rng.uniform(-9, 9), 2.0, -2.0, 5e-05, 1.5e16, 2e23, 0.0],
            [40, 2, 2, 1, 1, 1, 1],
        )[0]
        alert = trade | {
            "code": f"KRW-{rng.randrange(60)}" if rng.random() < 0.2 else trade["code"],
            "alert_type": rng.choices(["price", "volume", "Price"], [12, 8, 1])[0],
            "rate": rate,
            "tick_ts": from_epoch_ms(trade["raw_timestamp"] + rng.choice([0, 0.999])),
            "useful": rng.choice([None, abs(rate) > rng.uniform(3, 6)]),
        }
        yield _maybe_corrupt_row(rng, alert) | {"alert_id": alert_id}


def _reports(rng: random.Random) -> Iterator[dict]:
    for index, report_id in zip(range(3_500), _generate_ids(rng)):
        yield {
            "report_id": report_id,
            "run_id": rng.choices([1, 2**40], [9, 1])[0],
            "topic": rng.choices(["raw_tickers", ""], [9, 1])[0],
            "code": rng.choice([None, *CODE_WEIGHTS]),
            "sent_at": (
                from_epoch_ms(START_EPOCH_MS + index * 20_000 - index * 37 % 1_700 + 50)
                if index % 11
                else None
            ),
            "reported_at": from_epoch_ms(START_EPOCH_MS + index * 20_000),
            "error_text": rng.choices(
                [None, "", "timed out", "Ω", "😀"], [80, 1, 1, 1, 1]
            )[0],
        }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 20) + rows[:1] * 200
