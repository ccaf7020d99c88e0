"""CLI commands that run streaming jobs."""

from pyspark.sql import DataFrame

from tickwarden.cli.options import (
    CHAT_OPTIONS,
    LIMIT_OPTIONS,
    MARKET_OPTIONS,
    OUTPUT_OPTIONS,
    STREAM_OPTIONS,
    TOPIC_OPTIONS,
    Invocation,
    optional_arg,
    required_arg,
)
from tickwarden.sources.topics import ALERT_TOPICS, NARROW_TOPIC, RAW_TOPIC, KafkaTopics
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
    ledger,
    market_tables,
    notifications,
    silence,
)


def run_all(call: Invocation) -> None:
    """Run the full pipeline: feed ingestion, raw landing, detection and notifications."""
    tick_topics = call.topics(call.args.topics)
    alert_topics = call.topics(call.args.alert_topics)
    frames = call.stream("feed_frames")
    markets = call.markets()
    output_dir = call.args.output
    call.run(
        detection.feed_to_alerts_job(
            frames,
            markets,
            tick_topics,
            alert_topics,
            output_dir,
            call.courier(),
            call.limits(),
        )
    )
    report_run(call)


def report_run(call: Invocation) -> None:
    """Show the passed, skipped and rejected counts so far for each stage of `run-all`."""
    detection.read_run_report(call.spark, call.args.output).show(truncate=False)


def fan_out(call: Invocation) -> None:
    """Publish feed frames to the raw and narrow topics."""
    frames = call.stream("feed_frames")
    topics = call.topics(call.args.topics)
    call.run(fanout.fanout_job(frames, call.markets(), topics, call.args.output))
    ledger.read_totals(call.spark, call.args.output, RAW_TOPIC, NARROW_TOPIC).show(
        truncate=False
    )


def land(call: Invocation) -> None:
    """Land the raw topic as JSON Lines files."""
    call.run(landing.landing_job(call.stream("raw_topic", RAW_TOPIC), call.args.output))


def detect(call: Invocation) -> None:
    """Detect and publish alerts for every code in the narrow topic."""
    records = call.stream("narrow_topic", NARROW_TOPIC)
    topics = call.topics(call.args.topics)
    archive = (
        call.table(call.args.warm_start, "tick_history")
        if call.args.warm_start
        else None
    )
    call.run(
        detection.detector_job(
            records, topics, call.args.output, call.limits(), archive
        )
    )


def detect_and_notify(call: Invocation) -> None:
    """Detect and publish alerts for the subscribed codes, sending a chat notification for each alert."""
    records = call.stream("narrow_topic", NARROW_TOPIC)
    topics = call.topics(call.args.topics)
    markets = call.markets()
    output_dir = call.args.output
    call.run(
        detection.notifying_detector_job(
            records, markets, topics, output_dir, call.courier(), call.limits()
        )
    )


def detect_and_monitor(call: Invocation) -> None:
    """Run the detector, recording throughput and backlog per partition and warning on consumer lag."""
    source = call.args.source
    output_dir = call.args.output

    def read_source_records() -> DataFrame:
        return (
            call.table(source, "narrow_topic")
            if call.args.replay
            else call.topics(source).read(NARROW_TOPIC)
        )

    if isinstance(source_topics := call.topics(source), KafkaTopics):
        gauge = backlog.KafkaBacklogGauge(
            lambda: source_topics.newest_offsets(NARROW_TOPIC)
        )
    else:
        gauge = backlog.FileBacklogGauge(read_source_records)
    monitor = backlog.BacklogMonitor(call.spark, output_dir, gauge)
    records = call.stream("narrow_topic", NARROW_TOPIC)
    topics = call.topics(call.args.topics)
    call.run(
        backlog.monitored_detector_job(
            records, topics, output_dir, monitor, call.limits()
        )
    )


def detect_in_trade_order(call: Invocation) -> None:
    """Run the detector on a stream of archived ticks in event-time order, allowing for late arrivals."""
    detector = event_time.EventTimeDetector(
        call.spark, call.args.output, call.limits(), call.args.wait_ms
    )
    call.run(detector.job(call.stream("tick_history")))


def detect_with_idle_reset(call: Invocation) -> None:
    """Run the detector on a stream of archived ticks, resetting a code's buffers after an idle timeout."""
    call.run(
        idle_reset.idle_reset_job(
            call.stream("tick_history"),
            call.args.output,
            call.limits(),
            call.args.idle_ms,
        )
    )


def watch_silence(call: Invocation) -> None:
    """Record when a code becomes inactive in a stream of archived ticks."""
    call.run(
        silence.silence_job(
            call.stream("tick_history"), call.args.output, call.args.silence_ms
        )
    )


def drop_resends(call: Invocation) -> None:
    """Deduplicate ticks from the narrow topic."""
    call.run(
        dedup.dedup_job(call.stream("narrow_topic", NARROW_TOPIC), call.args.output)
    )


def keep_candles(call: Invocation) -> None:
    """Maintain a table of one-minute candles from the narrow topic."""
    call.run(
        market_tables.candles_job(
            call.stream("narrow_topic", NARROW_TOPIC), call.args.output
        )
    )


def keep_quotes(call: Invocation) -> None:
    """Maintain a table of the latest quote per code from the raw topic."""
    call.run(
        market_tables.quotes_job(call.stream("raw_topic", RAW_TOPIC), call.args.output)
    )


def store_alerts(call: Invocation) -> None:
    """Merge both alert topics into a deduplicated alert table."""
    call.run(
        alert_store.alert_store_job(
            call.stream("alert_topics", *ALERT_TOPICS), call.args.output
        )
    )


def cool_down(call: Invocation) -> None:
    """Throttle a stream of stored alerts to at most one per code and alert type in each cooldown period."""
    call.run(
        cooldown.cooldown_job(
            call.stream("alert_history"), call.args.output, call.args.pause_ms
        )
    )


def group_episodes(call: Invocation) -> None:
    """Group a stream of stored alerts into incidents."""
    call.run(episodes.episodes_job(call.stream("alert_history"), call.args.output))


def track_breadth(call: Invocation) -> None:
    """Track how many codes in a stream of stored alerts are alerting at once."""
    call.run(breadth.breadth_job(call.stream("alert_history"), call.args.output))


def confirm_alerts(call: Invocation) -> None:
    """Flag price alerts that are confirmed by a volume alert in a stream of stored alerts."""
    call.run(
        confirmation.confirmation_job(call.stream("alert_history"), call.args.output)
    )


def deliver(call: Invocation) -> None:
    """Send chat notifications for a stream of stored alerts, logging each delivery outcome."""
    call.run(
        notifications.delivery_job(
            call.stream("alert_history"), call.args.output, call.courier()
        )
    )


_DETECTOR_OPTIONS = STREAM_OPTIONS | TOPIC_OPTIONS | LIMIT_OPTIONS

COMMANDS = {
    run_all: _DETECTOR_OPTIONS
    | MARKET_OPTIONS
    | CHAT_OPTIONS
    | required_arg("--alert-topics", "like --topics, for the alerts"),
    report_run: OUTPUT_OPTIONS,
    fan_out: STREAM_OPTIONS | TOPIC_OPTIONS | MARKET_OPTIONS,
    land: STREAM_OPTIONS,
    detect: _DETECTOR_OPTIONS
    | optional_arg(
        "--warm-start", "tick archive from which to build the starting buffers"
    ),
    detect_and_notify: _DETECTOR_OPTIONS | MARKET_OPTIONS | CHAT_OPTIONS,
    detect_and_monitor: _DETECTOR_OPTIONS,
    detect_in_trade_order: STREAM_OPTIONS
    | LIMIT_OPTIONS
    | optional_arg(
        "--wait-ms", "how late a tick may be", event_time.ALLOWED_LATENESS_MS
    ),
    detect_with_idle_reset: STREAM_OPTIONS
    | LIMIT_OPTIONS
    | optional_arg(
        "--idle-ms", "silence that resets a code", idle_reset.IDLE_TIMEOUT_MS
    ),
    watch_silence: STREAM_OPTIONS
    | optional_arg(
        "--silence-ms", "longest pause that is no silence", silence.SILENCE_THRESHOLD_MS
    ),
    drop_resends: STREAM_OPTIONS,
    keep_candles: STREAM_OPTIONS,
    keep_quotes: STREAM_OPTIONS,
    store_alerts: STREAM_OPTIONS,
    cool_down: STREAM_OPTIONS
    | optional_arg("--pause-ms", "pause after an alert", cooldown.COOLDOWN_MS),
    group_episodes: STREAM_OPTIONS,
    track_breadth: STREAM_OPTIONS,
    confirm_alerts: STREAM_OPTIONS,
    deliver: STREAM_OPTIONS | CHAT_OPTIONS,
}
