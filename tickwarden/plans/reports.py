"""Reports, backtests and models over the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.analytics import (
    alert_reports,
    archive_health,
    backtests,
    co_alerts,
    delivery,
    feed_health,
    market,
    price_rule,
    profiles,
    sketches,
    volume_rule,
)
from tickwarden.detector.batch import detect_alerts, compute_final_buffers
from tickwarden.functions.times import from_epoch_seconds, to_second_timestamp
from tickwarden.models import clusters, forecast, joint_outliers, regimes, triage
from tickwarden.plans.inputs import read_payloads
from tickwarden.sources.alerts import ALERT_COLUMNS, decode_alerts
from tickwarden.sources.tables import read_table
from tickwarden.sources.ticks import filter_accepted, decode_narrow
from tickwarden.storage.scratch import new_scratch_path

_TRADE_COLUMNS = ("code", "trade_price", "trade_volume", "raw_timestamp")


def detector_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all price and volume alerts in the tick archive without writing a table."""
    return detect_alerts(read_table(spark, data_dir, "tick_history")).select(
        "seq", *ALERT_COLUMNS
    )


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded feed's realtime ticks for subscribed codes, projected to the detector's five fields."""
    frames = read_payloads(spark, data_dir, "feed_frames")
    markets = read_table(spark, data_dir, "markets")
    ticks = feed_health.classify_frames(frames, markets).filter(
        col("frame_class") == "ticks"
    )
    return ticks.select(
        "frame_id",
        *_TRADE_COLUMNS,
        to_second_timestamp("raw_timestamp").alias("tick_ts")
    )


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the narrow topic's valid records into typed ticks."""
    ticks = filter_accepted(
        decode_narrow(read_payloads(spark, data_dir, "narrow_topic"))
    )
    tick_ts = from_epoch_seconds("timestamp").alias("tick_ts")
    return ticks.select(
        "partition_no", "record_offset", "record_ts", *_TRADE_COLUMNS, tick_ts
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall volume quantiles per code from persisted daily sketches."""
    archive = read_table(spark, data_dir, "tick_history")
    return sketches.estimate_volume_quantiles(
        sketches.store_volume_sketches(archive, new_scratch_path(spark, "sketches"))
    )


def detector_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's three state buffers after the last archived tick."""
    return compute_final_buffers(read_table(spark, data_dir, "tick_history"))


def alert_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both detectors' alert topics into one typed table."""
    return decode_alerts(read_payloads(spark, data_dir, "alert_topics"))


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick archive without the duplicates caused by producer retries."""
    return archive_health.deduplicate_ticks(read_table(spark, data_dir, "tick_history"))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far arrival order deviates from event-time order, per code."""
    return archive_health.compute_lateness(read_table(spark, data_dir, "tick_history"))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality issues in the archive that would break or distort detection."""
    archive = read_table(spark, data_dir, "tick_history")
    markets = read_table(spark, data_dir, "markets")
    return archive_health.compute_daily_quality(archive, markets)


def warmup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which codes have enough ticks to be evaluated and how long their warm-up took."""
    archive = read_table(spark, data_dir, "tick_history")
    markets = read_table(spark, data_dir, "markets")
    return archive_health.summarize_warm_up(archive, markets)


def code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price and volume summary statistics per code."""
    return profiles.build_code_profiles(read_table(spark, data_dir, "tick_history"))


def global_volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's volume z-score against its code's full history."""
    return profiles.compute_full_history_scores(
        read_table(spark, data_dir, "tick_history")
    )


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's baseline volume after robust outlier removal."""
    return profiles.compute_clipped_baselines(
        read_table(spark, data_dir, "tick_history")
    )


def approx_volume_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each code's median volume and median absolute deviation."""
    return sketches.estimate_volume_spread(read_table(spark, data_dir, "tick_history"))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prices and volumes per code."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "tick_history")
    )


def approx_dominant_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent lot sizes per code."""
    return sketches.find_frequent_lots(read_table(spark, data_dir, "tick_history"))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's deviation from the mean of the preceding 50 prices."""
    return price_rule.compute_price_deviations(
        read_table(spark, data_dir, "tick_history")
    )


def price_alert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive price alerts from the same price move into runs."""
    return price_rule.find_alert_runs(read_table(spark, data_dir, "tick_history"))


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the price held or reverted five minutes after each price alert."""
    return price_rule.compute_follow_through(
        read_table(spark, data_dir, "tick_history")
    )


def time_window_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price rule over a trailing five-minute window instead of the last 50 ticks."""
    return price_rule.detect_time_window_alerts(
        read_table(spark, data_dir, "tick_history")
    )


def smoothed_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price rule against an exponentially weighted moving average (EWMA)."""
    return price_rule.detect_ewma_alerts(read_table(spark, data_dir, "tick_history"))


def volume_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each volume to the mean of the preceding 50 volumes."""
    return volume_rule.compute_mean_ratios(read_table(spark, data_dir, "tick_history"))


def volume_zscore_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volume's robust z-score against the preceding 50 unfiltered volumes."""
    return volume_rule.compute_trailing_scores(
        read_table(spark, data_dir, "tick_history")
    )


def volume_spike_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each volume spike by why it did or did not trigger an alert."""
    return volume_rule.classify_volume_spikes(
        read_table(spark, data_dir, "tick_history")
    )


def volume_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading in the minute before and after each volume alert."""
    return volume_rule.compute_alert_context(
        read_table(spark, data_dir, "tick_history")
    )


def price_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the price rule over a grid of buffer sizes and thresholds."""
    return backtests.sweep_price_limits(read_table(spark, data_dir, "tick_history"))


def volume_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume rule over a grid of thresholds."""
    return backtests.sweep_volume_limits(read_table(spark, data_dir, "tick_history"))


def price_limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each code's price threshold to a 1% alert rate."""
    return backtests.calibrate_price_limit(read_table(spark, data_dir, "tick_history"))


def per_code_settings_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts using each code's configured buffer size and thresholds."""
    archive = read_table(spark, data_dir, "tick_history")
    markets = read_table(spark, data_dir, "markets")
    return backtests.detect_with_market_settings(archive, markets)


def resend_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alerts that duplicate ticks trigger, suppress or rescore."""
    return backtests.compute_resend_impact(read_table(spark, data_dir, "tick_history"))


def daily_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluated tick count and alert rate per code and day."""
    return backtests.compute_daily_alert_rates(
        read_table(spark, data_dir, "tick_history")
    )


def minute_bar_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price and volume alerts on one-minute bars."""
    return backtests.detect_bar_alerts(read_table(spark, data_dir, "tick_history"))


def tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into minute, hour and day candles."""
    return market.build_candles(read_table(spark, data_dir, "tick_history"))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank codes by daily price change."""
    return market.rank_daily_movers(read_table(spark, data_dir, "tick_history"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's daily realized volatility from tick returns."""
    return market.compute_daily_volatility(read_table(spark, data_dir, "tick_history"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the codes' hourly returns."""
    return market.compute_return_correlations(
        read_table(spark, data_dir, "tick_history")
    )


def feed_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all frames received in each feed session."""
    frames = read_payloads(spark, data_dir, "feed_frames")
    markets = read_table(spark, data_dir, "markets")
    return feed_health.audit_sessions(frames, markets)


def feed_reconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gap or overlap between feed sessions at each reconnect."""
    return feed_health.compute_reconnect_gaps(
        read_table(spark, data_dir, "feed_frames")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in which no record reached the detector."""
    return feed_health.find_outages(read_table(spark, data_dir, "narrow_topic"))


def landing_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw topic's records, bytes and keys per minute."""
    return feed_health.aggregate_by_minute(read_table(spark, data_dir, "raw_topic"))


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of the landed files."""
    return feed_health.build_file_inventory(
        read_payloads(spark, data_dir, "landed_lines")
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields of raw messages: their types and when they occur."""
    return feed_health.profile_json_fields(read_payloads(spark, data_dir, "raw_topic"))


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and narrow topics to find ticks that the fan-out dropped or duplicated."""
    raw = read_payloads(spark, data_dir, "raw_topic")
    narrow = read_payloads(spark, data_dir, "narrow_topic")
    return feed_health.reconcile_topics(raw, narrow)


def partition_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether narrow-topic records have the expected key and partition for their code."""
    narrow = read_payloads(spark, data_dir, "narrow_topic")
    markets = read_table(spark, data_dir, "markets")
    return feed_health.audit_partition_assignment(narrow, markets)


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report progress per producer run and topic at every 1,000 delivered records."""
    return delivery.build_progress_reports(
        read_table(spark, data_dir, "delivery_reports")
    )


def delivery_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery failures by hour and cause."""
    return delivery.compute_hourly_failures(
        read_table(spark, data_dir, "delivery_reports")
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare broker acknowledgement latency with the producer timeout."""
    return delivery.compute_ack_latency(read_table(spark, data_dir, "delivery_reports"))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored alerts by day, code and type, with subtotals."""
    return alert_reports.digest(read_table(spark, data_dir, "alert_history"))


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest alerts per day and type."""
    return alert_reports.rank_top_alerts(read_table(spark, data_dir, "alert_history"))


def detector_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches and mismatches between the two detectors' alert topics."""
    return alert_reports.check_detector_parity(
        read_payloads(spark, data_dir, "alert_topics")
    )


def detector_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's latency percentiles from trade to published alert."""
    return alert_reports.compute_latency_percentiles(
        read_payloads(spark, data_dir, "alert_topics")
    )


def co_alert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of codes that tend to alert in the same minute."""
    return co_alerts.find_similar_pairs(read_table(spark, data_dir, "alert_history"))


def co_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked directly or transitively by co-occurring alerts."""
    return co_alerts.find_partner_groups(read_table(spark, data_dir, "alert_history"))


def alert_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each stored alert is useful, using a model trained on earlier labels."""
    return triage.score_alerts(read_table(spark, data_dir, "alert_history"))


def market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes into four clusters by trading behavior."""
    return clusters.cluster_markets(read_table(spark, data_dir, "tick_history"))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each code's volume for the next hour."""
    return forecast.forecast_hourly_volume(read_table(spark, data_dir, "tick_history"))


def joint_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that are multivariate outliers in price change and volume."""
    return joint_outliers.find_joint_outliers(
        read_table(spark, data_dir, "tick_history")
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each code's hours into low- and high-volatility regimes, with a price threshold for each."""
    return regimes.find_regimes(read_table(spark, data_dir, "tick_history"))
