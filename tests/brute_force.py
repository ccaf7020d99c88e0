"""Brute-force reference implementations of the plans that cannot be expressed in SQL.

They process data row by row and use exact fractions for means. Each function named after a plan takes a data
directory and returns that plan's expected rows.
"""

import functools
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate, product
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq

from tickwarden.sources.tables import table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TICK_DEDUP_KEY = itemgetter("code", "raw_timestamp", "trade_price", "trade_volume")
INVALID_JSON = object()

_ALERT_NUMERIC_COLUMNS = ("trade_price", "trade_volume", "rate")
_ARRIVAL_SORT_KEYS = {
    "tick_history": itemgetter("seq"),
    "alert_history": itemgetter("alert_id"),
    "feed_frames": itemgetter("frame_id"),
    "narrow_topic": itemgetter("record_offset", "partition_no"),
}


def evaluate_ticks(
    ticks: list[dict], buffer_size=50, z_limit=5.0, ratio_limit=10.0, pct_limit=1.5
) -> list[dict]:
    """Annotate one code's ticks with `rates` by alert type and, for volume spikes, `spike` statistics."""
    prefix_sums = {
        name: [0, *accumulate(Fraction(tick[name]) for tick in ticks)]
        for name in ("trade_price", "trade_volume")
    }
    evaluated_ticks, baseline_volumes = [], []
    for index, tick in enumerate(ticks):
        rates, spike = {}, None
        if index >= buffer_size:
            window_start = index - buffer_size
            means = {
                name: float((sums[index] - sums[window_start]) / buffer_size)
                for name, sums in prefix_sums.items()
            }
            if tick["trade_volume"] >= ratio_limit * means["trade_volume"]:
                median, mad = median_and_mad(baseline_volumes[-buffer_size:])
                z_score = 0.6745 * (tick["trade_volume"] - median) / mad if mad else 0.0
                spike = {
                    "mean_volume": means["trade_volume"],
                    "baseline_median": median,
                    "baseline_mad": mad,
                }
                rates["volume"] = spike["z"] = z_score
            if means["trade_price"]:
                rates["price"] = (
                    (tick["trade_price"] - means["trade_price"])
                    / means["trade_price"]
                    * 100
                )
        limits = {"volume": z_limit, "price": pct_limit}
        alert_rates = {
            alert_type: rate
            for alert_type, rate in rates.items()
            if abs(rate) >= limits[alert_type]
        }
        evaluated_ticks.append(tick | {"spike": spike, "rates": alert_rates})
        if "volume" not in evaluated_ticks[-1]["rates"]:
            baseline_volumes.append(tick["trade_volume"])
    return evaluated_ticks


def median_and_mad(values: Iterable[float]) -> tuple[float, float]:
    median = np.median(values)
    return float(median), float(np.median(np.abs(np.asarray(values) - median)))


def group_rows(
    rows: Iterable[dict], key: Callable = itemgetter("code")
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def evaluate_ticks_by_code(ticks: Iterable[dict], **limits) -> list[dict]:
    return [
        tick
        for series in group_rows(ticks).values()
        for tick in evaluate_ticks(series, **limits)
    ]


def extract_alerts(evaluated_ticks: Iterable[dict], columns: str) -> list[dict]:
    return [
        select_columns(tick, columns) | {"alert_type": alert_type, "rate": rate}
        for tick in evaluated_ticks
        for alert_type, rate in tick["rates"].items()
    ]


def select_columns(row: dict, columns: str) -> dict:
    return {name: row[name] for name in columns.split()}


def parse(payload: bytes | str | None) -> object:
    """Parse a JSON payload, returning `INVALID_JSON` on failure."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            payload.decode() if isinstance(payload, bytes) else payload,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def canonicalize_json(text: str) -> str:
    """Normalise the key order, whitespace and number formatting of a JSON string."""
    return json.dumps(
        json.loads(
            text, parse_int=float, parse_float=lambda literal: float(literal) + 0.0
        ),
        sort_keys=True,
    )


def get_typed_field(document: object, name: str, kind: type) -> object:
    value = document.get(name) if isinstance(document, dict) else None
    if kind is float:
        return float(value) if type(value) in (int, float) else None
    return (
        value
        if type(value) is kind and (kind is not int or -(2**63) <= value < 2**63)
        else None
    )


def extract_trade(document: object, timestamp_field: str) -> dict:
    return {
        "code": get_typed_field(document, "code", str),
        "trade_price": get_typed_field(document, "trade_price", float),
        "trade_volume": get_typed_field(document, "trade_volume", float),
        "raw_timestamp": get_typed_field(document, timestamp_field, int),
    }


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_tick(row: dict) -> bool:
    return (
        row["code"] is not None
        and is_finite(row["trade_price"])
        and is_finite(row["trade_volume"])
    )


def seconds_to_datetime(seconds: int | None) -> datetime | None:
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def day_of(row: dict) -> date | None:
    return (
        None
        if row["raw_timestamp"] is None
        else seconds_to_datetime(row["raw_timestamp"] // 1000).date()
    )


@functools.cache
def table(data_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(table_path(data_dir, name)).to_pylist()
    return (
        sorted(rows, key=_ARRIVAL_SORT_KEYS[name])
        if name in _ARRIVAL_SORT_KEYS
        else rows
    )


def _read_valid_ticks(data_dir: str) -> list[dict]:
    return [row for row in table(data_dir, "tick_history") if is_tick(row)]


def _filter_timestamped(ticks: Iterable[dict]) -> list[dict]:
    return [tick for tick in ticks if tick["raw_timestamp"] is not None]


def _listed(data_dir: str) -> dict[str, dict]:
    return {market["code"]: market for market in table(data_dir, "markets")}


def _read_stored_alerts(data_dir: str) -> list[dict]:
    return list(
        {
            alert["alert_id"]: alert for alert in table(data_dir, "alert_history")
        }.values()
    )


def _read_narrow_ticks(data_dir: str) -> Iterator[dict]:
    for record in table(data_dir, "narrow_topic"):
        document = parse(record["record_value"])
        if is_tick(trade := extract_trade(document, "raw_timestamp")):
            yield record | trade | {
                "tick_ts": seconds_to_datetime(
                    get_typed_field(document, "timestamp", int)
                )
            }


def _read_landed_ticks(data_dir: str) -> dict[tuple, list[dict]]:
    trades = (
        extract_trade(parse(line["line_text"]), "timestamp")
        for line in table(data_dir, "landed_lines")
    )
    return group_rows(_filter_timestamped(filter(is_tick, trades)), TICK_DEDUP_KEY)


def _count_alerts(evaluated_ticks: list[dict]) -> dict:
    counts = Counter(
        alert_type for tick in evaluated_ticks for alert_type in tick["rates"]
    )
    return {
        "ticks": len(evaluated_ticks),
        "price_alerts": counts["price"],
        "volume_alerts": counts["volume"],
    }


def _get_label_and_icon(alert: dict) -> tuple[str, str]:
    return (
        ("체결가", ":whale2:")
        if alert["alert_type"] == "price"
        else ("거래량", ":rotating_light:")
    )


def detector_alerts(data_dir: str) -> list[dict]:
    return extract_alerts(
        evaluate_ticks_by_code(_read_valid_ticks(data_dir)),
        "seq code trade_price trade_volume raw_timestamp tick_ts",
    )


def batch_detector_job(data_dir: str) -> list[dict]:
    return [
        alert | {"trade_date": day_of(alert)} for alert in detector_alerts(data_dir)
    ]


def detector_state_snapshot(data_dir: str) -> list[dict]:
    return [
        {
            "code": code,
            "last_seq": ticks[-1]["seq"],
            "prices": [tick["trade_price"] for tick in ticks[-50:]],
            "volume_history": [tick["trade_volume"] for tick in ticks[-50:]],
            "volume_baseline": [
                tick["trade_volume"] for tick in ticks if "volume" not in tick["rates"]
            ][-50:],
            "ready": len(ticks) >= 50,
        }
        for code, ticks in group_rows(
            evaluate_ticks_by_code(_read_valid_ticks(data_dir))
        ).items()
    ]


def incremental_detector_job(data_dir: str) -> list[dict]:
    evaluated_by_code = group_rows(evaluate_ticks_by_code(_read_valid_ticks(data_dir)))
    return [
        select_columns(state, "code last_seq")
        | _count_alerts(evaluated_by_code[state["code"]])
        | {
            "mean_price": float(np.mean(state["prices"])),
            "baseline_median": float(np.median(state["volume_baseline"])),
        }
        for state in detector_state_snapshot(data_dir)
    ]


def volume_spike_verdicts(data_dir: str) -> Iterator[dict]:
    for tick in evaluate_ticks_by_code(_read_valid_ticks(data_dir)):
        if spike := tick["spike"]:
            no_alert_reason = "low_score" if spike["baseline_mad"] else "flat_baseline"
            verdict = "alert" if "volume" in tick["rates"] else no_alert_reason
            yield select_columns(tick, "seq code trade_volume") | spike | {
                "verdict": verdict
            }


def volume_threshold_sweep(data_dir: str) -> Iterator[dict]:
    for (code, ticks), z_limit, ratio_limit in product(
        group_rows(_read_valid_ticks(data_dir)).items(),
        (5.0, 20.0, 50.0),
        (5.0, 10.0, 20.0),
    ):
        z_scores = [
            t["rates"]["volume"]
            for t in evaluate_ticks(ticks, z_limit=z_limit, ratio_limit=ratio_limit)
            if "volume" in t["rates"]
        ]
        metrics = {"alerts": len(z_scores), "max_z": max(z_scores, default=None)}
        yield {"code": code, "z_limit": z_limit, "ratio_limit": ratio_limit} | metrics


def per_code_settings_alerts(data_dir: str) -> Iterator[dict]:
    for code, ticks in group_rows(_read_valid_ticks(data_dir)).items():
        market = _listed(data_dir).get(code, {})
        overrides = {
            name: market.get(name)
            for name in ("buffer_size", "z_limit", "ratio_limit", "pct_limit")
        }
        overrides = {
            name: value
            for name, value in overrides.items()
            if is_finite(value) and value > 0
        }
        for alert in extract_alerts(evaluate_ticks(ticks, **overrides), "seq code"):
            yield alert | {"buffer_size": overrides.get("buffer_size", 50)}


def resend_alert_impact(data_dir: str) -> Iterator[dict]:
    ticks = _filter_timestamped(_read_valid_ticks(data_dir))
    deduped_ticks = [
        duplicates[0] for duplicates in group_rows(ticks, TICK_DEDUP_KEY).values()
    ]
    deduped_rates_by_seq = {
        tick["seq"]: tick["rates"] for tick in evaluate_ticks_by_code(deduped_ticks)
    }
    for tick in evaluate_ticks_by_code(ticks):
        deduped_rates = deduped_rates_by_seq.get(tick["seq"], {})
        for alert_type in tick["rates"] | deduped_rates:
            rates = {
                "rate_all": tick["rates"].get(alert_type),
                "rate_deduped": deduped_rates.get(alert_type),
            }
            yield select_columns(tick, "seq code") | {
                "alert_type": alert_type,
                "is_resend": tick["seq"] not in deduped_rates_by_seq,
            } | rates


def daily_alert_rates(data_dir: str) -> Iterator[dict]:
    for code, ticks in group_rows(
        evaluate_ticks_by_code(_read_valid_ticks(data_dir))
    ).items():
        scored_counts = Counter(map(day_of, ticks[50:]))
        for day, daily_ticks in group_rows(ticks, day_of).items():
            alerting_tick_count = sum(bool(tick["rates"]) for tick in daily_ticks)
            yield _count_alerts(daily_ticks) | {
                "code": code,
                "trade_date": day,
                "judged": scored_counts[day],
                "both_alerts": sum(len(tick["rates"]) == 2 for tick in daily_ticks),
                "alert_share": (
                    alerting_tick_count / scored_counts[day]
                    if scored_counts[day]
                    else None
                ),
            }


def minute_bar_alerts(data_dir: str) -> list[dict]:
    trades = [
        tick
        for tick in _filter_timestamped(_read_valid_ticks(data_dir))
        if min(tick["trade_price"], tick["trade_volume"]) > 0
    ]
    trades.sort(key=itemgetter("raw_timestamp"))
    minute_buckets = group_rows(
        trades, lambda tick: (tick["code"], tick["raw_timestamp"] // 60_000)
    )
    bars = []
    for (code, minute), ticks in minute_buckets.items():
        price = ticks[-1]["trade_price"]
        volume = math.fsum(tick["trade_volume"] for tick in ticks)
        bar = {
            "code": code,
            "minute_ms": minute * 60_000,
            "price": price,
            "volume": volume,
        }
        bars.append(bar | {"trade_price": price, "trade_volume": volume})
    return extract_alerts(evaluate_ticks_by_code(bars), "code minute_ms price volume")


def volume_alert_context(data_dir: str) -> Iterator[dict]:
    for ticks in group_rows(_filter_timestamped(_read_valid_ticks(data_dir))).values():
        for alert in extract_alerts(evaluate_ticks(ticks), "seq code raw_timestamp"):
            if alert["alert_type"] == "volume":
                window_ticks = [
                    tick
                    for tick in ticks
                    if abs(tick["raw_timestamp"] - alert["raw_timestamp"]) <= 60_000
                ]
                volumes_before = [
                    tick["trade_volume"]
                    for tick in window_ticks
                    if tick["raw_timestamp"] < alert["raw_timestamp"]
                ]
                volumes_after = [
                    tick["trade_volume"]
                    for tick in window_ticks
                    if tick["raw_timestamp"] > alert["raw_timestamp"]
                ]
                yield select_columns(alert, "seq code rate") | {
                    "ticks_before": len(volumes_before),
                    "volume_before": math.fsum(volumes_before),
                    "ticks_after": len(volumes_after),
                    "volume_after": math.fsum(volumes_after),
                    "low_price": min(tick["trade_price"] for tick in window_ticks),
                    "high_price": max(tick["trade_price"] for tick in window_ticks),
                }


def smoothed_price_alerts(data_dir: str) -> Iterator[dict]:
    for ticks in group_rows(
        tick for tick in _read_valid_ticks(data_dir) if tick["trade_price"] > 0
    ).values():
        prices = [tick["trade_price"] for tick in ticks]
        ema_values = list(
            accumulate(prices, lambda ema, price: ema + (price - ema) * 2 / 51)
        )
        for tick, ema in zip(ticks[50:], ema_values[49:]):
            if abs(rate := (tick["trade_price"] - ema) / ema * 100) >= 1.5:
                yield select_columns(tick, "seq code trade_price") | {
                    "smoothed_price": ema,
                    "rate": rate,
                }


def clipped_volume_baseline(data_dir: str) -> Iterator[dict]:
    for code, ticks in group_rows(_read_valid_ticks(data_dir)).items():
        yield {"code": code, "ticks": len(ticks)} | clip_outliers(
            np.array([tick["trade_volume"] for tick in ticks])
        )


def clip_outliers(volumes: np.ndarray, rounds: int = 0) -> dict:
    median, mad = median_and_mad(volumes)
    inliers = volumes[np.abs(0.6745 * (volumes - median) / mad) < 5] if mad else volumes
    if len(inliers) < len(volumes):
        return clip_outliers(inliers, rounds + 1)
    stats = {"median_volume": median, "mad_volume": mad, "max_kept": inliers.max()}
    return {"kept": len(inliers), "rounds": rounds} | stats


def landed_replay_job(data_dir: str) -> list[dict]:
    ticks = [
        duplicates[0] for _, duplicates in sorted(_read_landed_ticks(data_dir).items())
    ]
    return extract_alerts(
        evaluate_ticks_by_code(ticks), "code raw_timestamp trade_price trade_volume"
    )


def landed_compaction_job(data_dir: str) -> list[dict]:
    tick_groups = _read_landed_ticks(data_dir).values()
    return [
        duplicates[0] | {"trade_date": day_of(duplicates[0]), "copies": len(duplicates)}
        for duplicates in tick_groups
    ]


def alert_republish(data_dir: str) -> Iterator[dict]:
    for alert in _read_stored_alerts(data_dir):
        tick_ts = alert["tick_ts"]
        timestamps_by_topic = {
            "kafka_anomaly": tick_ts and (tick_ts - EPOCH) // timedelta(seconds=1),
            "spark_anomaly": tick_ts
            and tick_ts.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
        }
        numeric_fields = {
            name: alert[name] if is_finite(alert[name]) else None
            for name in _ALERT_NUMERIC_COLUMNS
        }
        for topic, wire_timestamp in (
            timestamps_by_topic.items() if alert["code"] is not None else ()
        ):
            value = (
                select_columns(alert, "code alert_type raw_timestamp")
                | numeric_fields
                | {"timestamp": wire_timestamp}
            )
            yield select_columns(alert | numeric_fields, "alert_id alert_type rate") | {
                "topic": topic,
                "record_key": alert["code"],
                "record_value": canonicalize_json(json.dumps(value)),
                "wire_timestamp": (
                    None if wire_timestamp is None else str(wire_timestamp)
                ),
            }


def alert_notifications(data_dir: str) -> Iterator[dict]:
    for alert in _read_stored_alerts(data_dir):
        numeric_values = [alert[name] for name in _ALERT_NUMERIC_COLUMNS]
        if (
            alert["code"] is not None
            and alert["tick_ts"]
            and all(map(is_finite, numeric_values))
        ):
            label, icon = _get_label_and_icon(alert)
            captions = [
                ":calendar: 거래 일시",
                ":dollar: 체결가",
                ":receipt: 거래량",
                f":bar_chart: {label} 변화율",
            ]
            details = zip(
                captions, [f"{alert['tick_ts']:%Y-%m-%d %H:%M:%S}", *numeric_values]
            )
            message = f"*{alert['code']} 종목 {label} 이상 감지*" + "".join(
                f"\n{'':8}- {c}: {v}" for c, v in details
            )
            yield {
                "alert_id": alert["alert_id"],
                "username": "Alert Bot",
                "icon_emoji": icon,
                "message": message,
            }


def notification_delivery(data_dir: str) -> list[dict]:
    alerts_by_id = {alert["alert_id"]: alert for alert in _read_stored_alerts(data_dir)}
    delivery_status = {"delivered": True, "attempts": 1, "error_text": None}
    return [
        select_columns(
            alerts_by_id[notification["alert_id"]] | notification,
            "alert_id code alert_type message",
        )
        | delivery_status
        for notification in alert_notifications(data_dir)
    ]


def _read_forwarded_frames(data_dir: str) -> Iterator[tuple[int, dict]]:
    for frame in table(data_dir, "feed_frames"):
        message = parse(frame["payload"])
        if (
            get_typed_field(message, "code", str) is not None
            and message.get("stream_type") != "SNAPSHOT"
        ):
            yield frame["frame_id"], message


def feed_fanout_job(data_dir: str) -> Iterator[dict]:
    markets = _listed(data_dir)
    for frame_id, message in _read_forwarded_frames(data_dir):
        records = [("raw_tickers", None, message)]
        timestamp = get_typed_field(message, "timestamp", int)
        if (
            message["code"] in markets
            and {"trade_price", "trade_volume"} <= message.keys()
            and timestamp is not None
        ):
            narrow_payload = select_columns(
                message, "code trade_price trade_volume"
            ) | {"raw_timestamp": timestamp, "timestamp": timestamp // 1000}
            records.append(
                (
                    "anomaly_tickers",
                    markets[message["code"]]["partition_no"],
                    narrow_payload,
                )
            )
        for topic, partition, value in records:
            yield select_columns(
                extract_trade(value, "timestamp"), "trade_price trade_volume"
            ) | {
                "frame_id": frame_id,
                "topic": topic,
                "partition_no": partition,
                "record_key": message["code"],
                "record_value": canonicalize_json(json.dumps(value)),
                "value_timestamp": get_typed_field(value, "timestamp", int),
            }


def feed_to_alerts_job(data_dir: str) -> list[dict]:
    markets = _listed(data_dir)
    frames = _read_forwarded_frames(data_dir)
    trades = _filter_timestamped(
        extract_trade(message, "timestamp") | {"frame_id": frame_id}
        for frame_id, message in frames
    )
    ticks = [
        trade | {"tick_ts": seconds_to_datetime(trade["raw_timestamp"] // 1000)}
        for trade in trades
        if is_tick(trade) and trade["code"] in markets
    ]
    return extract_alerts(
        evaluate_ticks_by_code(ticks),
        "frame_id code trade_price trade_volume raw_timestamp tick_ts",
    )


def live_run_report(data_dir: str) -> Iterator[dict]:
    markets = _listed(data_dir)
    frame_ids = defaultdict(list)

    def get_stage_statuses(message: object) -> dict[str, str]:
        if get_typed_field(message, "code", str) is None:
            return {"raw_tickers": "rejected"}
        if message.get("stream_type") == "SNAPSHOT":
            return {"raw_tickers": "skipped"}
        ingest_statuses = {"raw_tickers": "passed", "landing": "passed"}
        trade = extract_trade(message, "timestamp")
        is_complete = {"trade_price", "trade_volume"} <= message.keys() and trade[
            "raw_timestamp"
        ] is not None
        if trade["code"] not in markets or not is_complete:
            return ingest_statuses | {"anomaly_tickers": "rejected"}
        return ingest_statuses | {
            "anomaly_tickers": "passed",
            "detector": "passed" if is_tick(trade) else "rejected",
        }

    for frame in table(data_dir, "feed_frames"):
        for stage_status in get_stage_statuses(parse(frame["payload"])).items():
            frame_ids[stage_status].append(frame["frame_id"])
    for stage in ("raw_tickers", "anomaly_tickers", "landing", "detector"):
        counts = {
            status: len(frame_ids[stage, status])
            for status in ("passed", "skipped", "rejected")
        }
        last_ids = {
            f"last_{status}_id": max(frame_ids[stage, status], default=None)
            for status in ("passed", "rejected")
        }
        yield {"stage": stage, "received": sum(counts.values())} | counts | last_ids


def raw_landing_job(data_dir: str) -> Iterator[dict]:
    for record in table(data_dir, "raw_topic"):
        if (document := parse(record["record_value"])) is not INVALID_JSON:
            yield extract_trade(document, "timestamp") | {
                "line_text": canonicalize_json(json.dumps(document)),
                "notice": get_typed_field(document, "notice", str),
                "members": len(document) if isinstance(document, dict) else None,
            }


def stream_detector_job(data_dir: str) -> list[dict]:
    columns = (
        "partition_no record_offset code trade_price trade_volume raw_timestamp tick_ts"
    )
    return extract_alerts(evaluate_ticks_by_code(_read_narrow_ticks(data_dir)), columns)


def notifying_detector_job(data_dir: str) -> Iterator[dict]:
    markets = _listed(data_dir)
    ticks = [
        tick
        for tick in _read_narrow_ticks(data_dir)
        if tick["code"] in markets and tick["tick_ts"]
    ]
    for alert in extract_alerts(
        evaluate_ticks_by_code(ticks), "partition_no record_offset code tick_ts"
    ):
        label, icon = _get_label_and_icon(alert)
        traded_at = f"{alert.pop('tick_ts'):%Y-%m-%d %H:%M:%S}"
        yield alert | {
            "traded_at": traded_at,
            "headline": f"*{alert['code']} 종목 {label} 이상 감지*",
            "icon_emoji": icon,
        }


def stream_warm_start_detector(data_dir: str) -> list[dict]:
    evaluated_ticks = evaluate_ticks_by_code(
        [*_read_valid_ticks(data_dir), *_read_narrow_ticks(data_dir)]
    )
    return extract_alerts(
        (tick for tick in evaluated_ticks if "record_offset" in tick),
        "partition_no record_offset code",
    )


def _with_event_time_gap(ticks: list[dict]) -> Iterator[tuple[dict, int]]:
    """Pair each tick with its gap in ms from the maximum event time before it (negative for late ticks)."""
    timestamps = [tick["raw_timestamp"] for tick in ticks]
    return (
        (tick, tick["raw_timestamp"] - max_timestamp)
        for tick, max_timestamp in zip(
            ticks, accumulate([timestamps[0], *timestamps], max)
        )
    )


def stream_idle_reset_detector(data_dir: str) -> Iterator[dict]:
    for code, ticks in group_rows(
        _filter_timestamped(_read_valid_ticks(data_dir))
    ).items():
        sessions = [[]]
        for tick, gap_ms in _with_event_time_gap(ticks):
            if gap_ms > 1_800_000:
                sessions.append([])
            sessions[-1].append(tick)
        for session_ticks in sessions:
            session_bounds = {
                "code": code,
                "first_seq": session_ticks[0]["seq"],
                "last_seq": session_ticks[-1]["seq"],
            }
            yield session_bounds | _count_alerts(evaluate_ticks(session_ticks))


def stream_event_time_detector(data_dir: str) -> Iterator[dict]:
    for ticks in group_rows(_filter_timestamped(_read_valid_ticks(data_dir))).values():
        on_time_ticks = [
            tick for tick, gap_ms in _with_event_time_gap(ticks) if gap_ms >= -60_000
        ]
        yield from extract_alerts(
            evaluate_ticks(
                sorted(on_time_ticks, key=itemgetter("raw_timestamp", "seq"))
            ),
            "seq code raw_timestamp",
        )


def stream_alert_cooldown(data_dir: str) -> Iterator[dict]:
    alerts = [
        select_columns(alert, "alert_id code alert_type raw_timestamp")
        for alert in _read_stored_alerts(data_dir)
    ]
    for series in group_rows(
        (a for a in alerts if None not in a.values()), itemgetter("code", "alert_type")
    ).values():
        cooldown_end_ms, suppressed_count = -math.inf, 0
        for alert in series:
            if alert["raw_timestamp"] >= cooldown_end_ms:
                yield alert | {"held_before": suppressed_count}
                cooldown_end_ms = alert["raw_timestamp"] + 300_000
                suppressed_count = 0
            else:
                suppressed_count += 1
