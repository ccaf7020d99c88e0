"""Plans that run a streaming job over all available data in the stored tables and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    json_object_keys,
    regexp_extract,
)

from tickwarden.functions.json_values import INTEGER, NUMBER, STRING
from tickwarden.functions.times import format_utc_timestamp
from tickwarden.operators.json_payloads import with_json_fields
from tickwarden.settings import configure_json_parsing
from tickwarden.sources.alerts import ALERT_COLUMNS, decode_published_alerts
from tickwarden.sources.landed import read_landed
from tickwarden.sources.replay import ARRIVAL_ORDER, replay
from tickwarden.sources.tables import read_table, stream_table
from tickwarden.sources.ticks import decode_messages
from tickwarden.sources.topics import (
    EPOCH_ALERT_TOPIC,
    ISO_ALERT_TOPIC,
    NARROW_TOPIC,
    RAW_TOPIC,
    FolderTopics,
)
from tickwarden.storage.scratch import new_scratch_path
from tickwarden.streaming import (
    alert_store,
    backlog,
    breadth,
    confirmation,
    cooldown,
    dedup,
    detection,
    episodes,
    event_time,
    fanout,
    idle_reset,
    landing,
    market_tables,
    notifications,
    silence,
)

# Replaying historical data must not send real chat notifications.
_DRY_RUN_NOTIFIER = notifications.Notifier(notifications.dry_run_sender)


class _JobRun:
    """Input sources and fresh scratch directories for a single job run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_json_parsing(spark)
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "stream")
        self.output, self.progress = f"{self.folder}/output", f"{self.folder}/progress"
        self.topics = FolderTopics(spark, f"{self.folder}/topics")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def in_arrival_order(self, name: str) -> DataFrame:
        return replay(self.table(name), ARRIVAL_ORDER[name], f"{self.folder}/input")

    def in_any_order(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)


def feed_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the recorded feed to the raw and narrow topics and return their records."""
    run = _JobRun(spark, data_dir)
    frames = run.in_arrival_order("feed_frames")
    markets = run.table("markets")
    fanout.fanout_job(frames, markets, run.topics, run.output).catch_up(run.progress)
    json_fields = {"trade_price": NUMBER, "trade_volume": NUMBER, "timestamp": INTEGER}
    return with_json_fields(
        run.topics.read(RAW_TOPIC, NARROW_TOPIC), "record_value", json_fields
    ).select(
        col("record_offset").alias("frame_id"),
        "topic",
        "partition_no",
        col("record_key").cast("string"),
        col("record_value").cast("string"),
        "trade_price",
        "trade_volume",
        col("timestamp").alias("value_timestamp"),
    )


def raw_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw topic as JSON Lines files and return the decoded lines."""
    run = _JobRun(spark, data_dir)
    landing.landing_job(run.in_any_order("raw_topic"), run.output).catch_up(
        run.progress
    )
    lines = decode_messages(
        read_landed(spark, landing.landing_path(run.output)), "line_text", notice=STRING
    )
    field_count = array_size(array_distinct(json_object_keys("line_text"))).alias(
        "members"
    )
    return lines.select(
        "line_text",
        "code",
        "notice",
        "trade_price",
        "trade_volume",
        "raw_timestamp",
        field_count,
    )


def stream_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the narrow topic and return the published alerts."""
    run = _JobRun(spark, data_dir)
    detection.detector_job(
        run.in_arrival_order("narrow_topic"), run.topics, run.output
    ).catch_up(run.progress)
    return decode_published_alerts(run.topics.read(ISO_ALERT_TOPIC)).drop("topic")


def stream_warm_start_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts on the narrow topic with state buffers initialized from the tick archive."""
    run = _JobRun(spark, data_dir)
    records = run.in_arrival_order("narrow_topic")
    archive = run.table("tick_history")
    detection.detector_job(records, run.topics, run.output, archive=archive).catch_up(
        run.progress
    )
    alerts = decode_published_alerts(run.topics.read(ISO_ALERT_TOPIC))
    return alerts.select("partition_no", "record_offset", "code", "alert_type", "rate")


def notifying_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector on the narrow topic's subscribed codes and return the delivered notifications."""
    run = _JobRun(spark, data_dir)
    records = run.in_arrival_order("narrow_topic")
    markets = run.table("markets")
    detection.notifying_detector_job(
        records, markets, run.topics, run.output, _DRY_RUN_NOTIFIER
    ).catch_up(run.progress)
    delivered = notifications.read_deliveries(spark, run.output).filter(
        col("error_text").isNull()
    )
    return delivered.select(
        "partition_no",
        col("position").alias("record_offset"),
        "code",
        "alert_type",
        "rate",
        format_utc_timestamp("tick_ts").alias("traded_at"),
        regexp_extract("message", r"(?s)\A\*.*\*", 0).alias("headline"),
        "icon_emoji",
    )


def feed_to_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the recorded feed and return the published alerts."""
    alerts = decode_published_alerts(
        _run_pipeline(_JobRun(spark, data_dir)).read(EPOCH_ALERT_TOPIC)
    )
    return alerts.select(col("record_offset").alias("frame_id"), *ALERT_COLUMNS)


def live_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the recorded feed and report passed, skipped and rejected records per stage."""
    run = _JobRun(spark, data_dir)
    _run_pipeline(run)
    return detection.read_run_report(spark, run.output)


def _run_pipeline(run: _JobRun) -> FolderTopics:
    """Run every pipeline stage on the recorded feed and return the alert topics."""
    frames = run.in_arrival_order("feed_frames")
    alert_topics = FolderTopics(run.spark, f"{run.folder}/alert_topics")
    job = detection.feed_to_alerts_job(
        frames,
        run.table("markets"),
        run.topics,
        alert_topics,
        run.output,
        _DRY_RUN_NOTIFIER,
    )
    job.catch_up(run.progress)
    return alert_topics


def live_backlog_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detector's throughput and backlog per micro-batch and partition as it consumes the narrow topic."""
    run = _JobRun(spark, data_dir)
    monitor = backlog.BacklogMonitor(
        spark, run.output, backlog.FileBacklogGauge(lambda: run.table("narrow_topic"))
    )
    records = run.in_arrival_order("narrow_topic")
    backlog.monitored_detector_job(records, run.topics, run.output, monitor).catch_up(
        run.progress
    )
    return monitor.readings()


def notification_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run chat notifications for the stored alerts and return the delivery log."""
    run = _JobRun(spark, data_dir)
    notifications.delivery_job(
        run.in_arrival_order("alert_history"), run.output, _DRY_RUN_NOTIFIER
    ).catch_up(run.progress)
    log = notifications.read_deliveries(spark, run.output).withColumn(
        "delivered", col("error_text").isNull()
    )
    alert_id = col("position").alias("alert_id")
    return log.select(
        alert_id, "code", "alert_type", "message", "delivered", "attempts", "error_text"
    )


def stream_idle_reset_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each code's ticks with a 30-minute inactivity gap and report the alerts per session."""
    run = _JobRun(spark, data_dir)
    idle_reset.idle_reset_job(
        run.in_arrival_order("tick_history"), run.output
    ).catch_up(run.progress)
    return idle_reset.read_sessions(spark, run.output)


def stream_event_time_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts in event-time order, with one minute of allowed lateness."""
    run = _JobRun(spark, data_dir)
    detector = event_time.EventTimeDetector(spark, run.output)
    detector.job(run.in_arrival_order("tick_history")).catch_up(run.progress)
    return detector.alerts().select(
        "seq", "code", "raw_timestamp", "alert_type", "rate"
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a code had no ticks for more than ten minutes."""
    run = _JobRun(spark, data_dir)
    silence.silence_job(run.in_arrival_order("tick_history"), run.output).catch_up(
        run.progress
    )
    return silence.read_silences(spark, run.output, run.progress)


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the narrow topic's ticks."""
    run = _JobRun(spark, data_dir)
    dedup.dedup_job(run.in_arrival_order("narrow_topic"), run.output).catch_up(
        run.progress
    )
    return dedup.read_passed(spark, run.output)


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire narrow topic and return the one-minute candle table."""
    run = _JobRun(spark, data_dir)
    market_tables.candles_job(run.in_any_order("narrow_topic"), run.output).catch_up(
        run.progress
    )
    return market_tables.read_candles(spark, run.output)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire raw topic and return the table of latest quotes."""
    run = _JobRun(spark, data_dir)
    market_tables.quotes_job(run.in_any_order("raw_topic"), run.output).catch_up(
        run.progress
    )
    return market_tables.read_quotes(spark, run.output)


def stream_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both detectors' topics into the alert table and return it."""
    run = _JobRun(spark, data_dir)
    alert_store.alert_store_job(run.in_any_order("alert_topics"), run.output).catch_up(
        run.progress
    )
    return alert_store.read_alert_store(spark, run.output)


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the stored alerts with a five-minute cooldown per code and type."""
    run = _JobRun(spark, data_dir)
    cooldown.cooldown_job(run.in_arrival_order("alert_history"), run.output).catch_up(
        run.progress
    )
    return cooldown.read_sent(spark, run.output)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored alerts into incidents."""
    run = _JobRun(spark, data_dir)
    episodes.episodes_job(run.in_arrival_order("alert_history"), run.output).catch_up(
        run.progress
    )
    return episodes.read_episodes(spark, run.output)


def stream_alert_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes with alerts in each five-minute sliding window."""
    run = _JobRun(spark, data_dir)
    breadth.breadth_job(run.in_arrival_order("alert_history"), run.output).catch_up(
        run.progress
    )
    return breadth.read_breadth(spark, run.output)


def stream_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored price alerts to the volume alerts that confirm them."""
    run = _JobRun(spark, data_dir)
    confirmation.confirmation_job(
        run.in_arrival_order("alert_history"), run.output
    ).catch_up(run.progress)
    return confirmation.read_confirmations(spark, run.output)
