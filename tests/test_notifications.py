"""Chat notification delivery through a sender. The alerts, errors and webhook URL are synthetic test data."""

import io
import json
import urllib.request
from pathlib import Path

from tests.awkward_tables import from_epoch_ms
from tests.support import collect_rows
from tickwarden.detector.records import build_alert_records
from tickwarden.settings import configured
from tickwarden.sources.alerts import decode_published_alerts
from tickwarden.sources.replay import replay
from tickwarden.sources.tables import SCHEMAS
from tickwarden.sources.topics import (
    EPOCH_ALERT_TOPIC,
    NARROW_TOPIC,
    RECORD_ORDER,
    FolderTopics,
)
from tickwarden.streaming.detection import notifying_detector_job
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.notifications import (
    Notifier,
    notifier_stage,
    read_deliveries,
    resend_failed,
    webhook_sender,
)


def make_file_courier(inbox_path: Path, refused_icon: str | None = None) -> Notifier:
    def send(payload):
        if payload["icon_emoji"] == refused_icon:
            raise ConnectionError("chat is down")
        with inbox_path.open("a") as file:
            file.write(json.dumps(payload) + "\n")

    return Notifier(send, max_attempts=2, pause_seconds=0)


def read_received_messages(inbox_path: Path) -> list[dict]:
    return [json.loads(line) for line in inbox_path.read_text().splitlines()]


def detect_and_notify(
    spark, base_dir: Path, notifier: Notifier, spike: float = 20
) -> FolderTopics:
    """Run the notifying detector on a listed and an unlisted code. The 51st tick of each triggers both rules."""
    trades = [(100, 1), (100, 1.5)] * 25 + [(102, spike)]
    ticks = [
        {
            "code": code,
            "trade_price": price,
            "trade_volume": volume,
            "raw_timestamp": 61_500,
            "timestamp": 61,
        }
        for price, volume in trades
        for code in ("KRW-LISTED", "KRW-OTHER")
    ]
    rows = [
        (offset, 0, NARROW_TOPIC, from_epoch_ms(0), 0, None, json.dumps(tick).encode())
        for offset, tick in enumerate(ticks)
    ]
    records = replay(
        spark.createDataFrame(rows, SCHEMAS["narrow_topic"]),
        RECORD_ORDER,
        f"{base_dir}/input",
    )
    markets = spark.createDataFrame(
        [{"code": "KRW-LISTED", "partition_no": 0}], SCHEMAS["markets"]
    )
    topics = FolderTopics(spark, f"{base_dir}/topics")
    notifying_detector_job(records, markets, topics, str(base_dir), notifier).catch_up(
        f"{base_dir}/progress"
    )
    return topics


def test_sends_volume_alert_first_and_quarantines_unlisted_codes(spark, tmp_path):
    topics = detect_and_notify(spark, tmp_path, make_file_courier(tmp_path / "inbox"))
    volume_message, price_message = read_received_messages(tmp_path / "inbox")
    assert (volume_message["icon_emoji"], price_message["icon_emoji"]) == (
        ":rotating_light:",
        ":whale2:",
    )
    assert price_message["username"] == "Alert Bot" and price_message[
        "text"
    ].startswith("*KRW-LISTED ")

    records = collect_rows(topics.read(EPOCH_ALERT_TOPIC))
    assert [record["record_key"] for record in records] == [b"KRW-LISTED"] * 2
    assert list(json.loads(records[1]["record_value"]).items()) == [
        ("code", "KRW-LISTED"),
        ("trade_price", 102),
        ("trade_volume", 20),
        ("alert_type", "price"),
        ("rate", 2),
        ("raw_timestamp", 61_500),
        ("timestamp", 61),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").groupBy(
        "reason"
    ).count().collect() == [("unlisted", 51)]


def test_failed_delivery_is_logged_without_stopping_job_and_can_be_retried(
    spark, tmp_path, caplog
):
    def read_outcomes():
        deliveries = collect_rows(read_deliveries(spark, str(tmp_path)))
        return {
            entry["alert_type"]: (entry["attempts"], entry["error_text"])
            for entry in deliveries
        }

    detect_and_notify(
        spark,
        tmp_path,
        make_file_courier(tmp_path / "inbox", refused_icon=":rotating_light:"),
    )
    assert read_outcomes() == {
        "volume": (2, "ConnectionError: chat is down"),
        "price": (1, None),
    }
    assert any(
        "1 messages were not delivered (ConnectionError" in message
        for message in caplog.messages
    )
    for _ in ("resending", "finding nothing to resend"):
        resend_failed(spark, str(tmp_path), make_file_courier(tmp_path / "inbox"))
        assert read_outcomes() == {"volume": (3, None), "price": (1, None)}
        assert len(read_received_messages(tmp_path / "inbox")) == 2


def test_alert_with_overflowing_rate_is_still_published_and_sent(spark, tmp_path):
    topics = detect_and_notify(
        spark, tmp_path, make_file_courier(tmp_path / "inbox"), spike=1.7e308
    )
    alerts = decode_published_alerts(topics.read(EPOCH_ALERT_TOPIC))
    assert dict(alerts.select("alert_type", "rate").collect()) == {
        "volume": None,
        "price": 2,
    }
    assert read_received_messages(tmp_path / "inbox")[0]["text"].endswith(": ±inf")


def test_large_backlog_for_one_code_is_sent_in_order(spark, tmp_path):
    # As on a real broker, each alert has its own offset. One tick's two alerts are at offsets 9,999 and 10,000.
    alerts = spark.range(1, 30_001).selectExpr(
        "0 AS partition_no",
        "id AS record_offset",
        "if(id % 1000 BETWEEN 101 AND 200, 'KRW-B', 'KRW-A') AS code",
        "double(id) AS trade_price",
        "1D AS trade_volume",
        "if(id % 2 = 1, 'volume', 'price') AS alert_type",
        "double(id) AS rate",
        "0L AS raw_timestamp",
        "timestamp_seconds(0) AS tick_ts",
    )
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        topics.publish(build_alert_records(alerts, [EPOCH_ALERT_TOPIC]), 0)
        stage = notifier_stage(
            topics.stream(EPOCH_ALERT_TOPIC),
            str(tmp_path),
            make_file_courier(tmp_path / "inbox"),
        )
        StreamJob(spark, [stage]).catch_up(f"{tmp_path}/progress")
    texts = [payload["text"] for payload in read_received_messages(tmp_path / "inbox")]
    sent_rates = [
        float(text.rpartition(" ")[2]) for text in texts if text.startswith("*KRW-A")
    ]
    assert len(texts) == 30_000 and sent_rates == sorted(sent_rates)


def test_webhook_sender_posts_payload_as_json(monkeypatch):
    requests = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: requests.append(request) or io.BytesIO(),
    )
    webhook_sender("https://chat.invalid/hook")({"text": "점검"})
    [request] = requests
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://chat.invalid/hook",
    )
    assert json.loads(request.data) == {"text": "점검"}
