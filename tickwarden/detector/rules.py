"""NumPy implementation of the two alert rules, applied to consecutive ticks of a single code.

Price rule: the price deviates by at least `pct_limit` percent from the mean of the previous prices.
Volume rule: the volume is a spike, at least `ratio_limit` times the mean of the previous volumes,
and its robust z-score against the baseline reaches `z_limit`. The baseline holds the latest volumes
that did not alert, so each result depends on earlier results, which a window function cannot express.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickwarden.functions.exact_mean import split_high_low, mean_from_split_sums
from tickwarden.functions.numbers import ROBUST_SCALE

# Spikes are classified in groups whose baselines hold about this many values in total.
_VALUES_PER_GROUP = 16_384


@dataclass(frozen=True)
class Limits:
    """The lookback window size in ticks and the alert thresholds (all inclusive)."""

    buffer_size: int = 50
    z_limit: float = 5.0
    ratio_limit: float = 10.0
    pct_limit: float = 1.5

    def __post_init__(self):
        for name, value in asdict(self).items():
            if not 0 < value < math.inf:
                raise ValueError(f"{name} must be positive and finite, not {value}")

    @property
    def run_up(self) -> int:
        """The burn-in length in ticks, after which the buffers usually no longer depend on their initial state."""
        return 3 * self.buffer_size


class Buffers(NamedTuple):
    """Detector state for one code. Each buffer holds up to `buffer_size` values, oldest first."""

    prices: Sequence[float] = ()
    volume_history: Sequence[float] = ()
    volume_baseline: Sequence[float] = ()


class Spikes(NamedTuple):
    """Indices, baseline statistics, scores and alert flags of the volume spikes in a tick sequence."""

    positions: np.ndarray
    median: np.ndarray
    mad: np.ndarray
    score: np.ndarray
    is_alert: np.ndarray


def latest(history: Sequence[float], values: np.ndarray, size: int) -> np.ndarray:
    """Return the last `size` elements of `history` followed by `values`."""
    return np.concatenate([history, values[-size:]])[-size:]


def compute_trailing_means(
    history: Sequence[float], values: np.ndarray, size: int
) -> np.ndarray:
    """Return the mean of the `size` values preceding each value, or NaN where there are fewer."""
    means = np.full(len(values), np.nan)
    series = np.concatenate([history, values])[:-1]
    if len(series) >= size:
        high_sums, low_sums = (
            np.convolve(part, np.ones(size), "valid") for part in split_high_low(series)
        )
        means[-len(high_sums) :] = mean_from_split_sums(high_sums, low_sums, size)[
            -len(values) :
        ]
    return means


def compute_percent_deviations(prices: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return each price's percent deviation from its mean, or NaN where the mean is 0 or missing."""
    return (
        np.divide(
            prices - means, means, out=np.full(len(means), np.nan), where=means != 0
        )
        * 100
    )


def compute_robust_scores(
    baselines: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the median, median absolute deviation and modified z-score for each value and its row of `baselines`."""
    median = _compute_row_medians(baselines)
    mad = _compute_row_medians(np.abs(baselines - median[:, None]))
    return (
        median,
        mad,
        np.divide(
            ROBUST_SCALE * (values - median),
            mad,
            out=np.zeros(len(mad)),
            where=mad != 0,
        ),
    )


def _compute_row_medians(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    width = rows.shape[1]
    return sorted_rows[:, (width - 1) // 2] / 2 + sorted_rows[:, width // 2] / 2


def find_spike_indices(
    volumes: np.ndarray, means: np.ndarray, limits: Limits
) -> np.ndarray:
    """Return the indices of volume spikes. Only these ticks need scoring or can be excluded from the baseline."""
    return np.flatnonzero(volumes >= limits.ratio_limit * means)


def classify_spikes(
    baseline: Sequence[float], volumes: np.ndarray, means: np.ndarray, limits: Limits
) -> tuple[np.ndarray, Spikes]:
    """Determine which spikes trigger an alert, and return the updated baseline and the spikes.

    Uses fixed-point iteration: each group of spikes is scored with assumed alert flags, then rescored with the
    resulting flags until they converge. A flag depends only on earlier ones, so each pass resolves at least one more.
    """
    size = limits.buffer_size
    spike_indices = find_spike_indices(volumes, means, limits)
    statistics = np.empty((3, len(spike_indices)))
    is_alert = np.ones(len(spike_indices), dtype=bool)
    group_size = max(1, _VALUES_PER_GROUP // size)
    num_processed = 0
    for group_start in range(0, len(spike_indices), group_size):
        group = slice(group_start, group_start + group_size)
        offsets = spike_indices[group] - num_processed
        group_volumes = volumes[num_processed : num_processed + offsets[-1] + 1]
        while True:
            assumed_alerts = is_alert[group].copy()
            inliers = np.concatenate(
                [baseline, np.delete(group_volumes, offsets[assumed_alerts])]
            )
            window_ends = (
                len(baseline) + offsets - (np.cumsum(assumed_alerts) - assumed_alerts)
            )
            statistics[:, group] = compute_robust_scores(
                sliding_window_view(inliers, size)[window_ends - size],
                group_volumes[offsets],
            )
            is_alert[group] = np.abs(statistics[2, group]) >= limits.z_limit
            if np.array_equal(assumed_alerts, is_alert[group]):
                break
        baseline = inliers[-size:]
        num_processed = num_processed + len(group_volumes)
    return latest(baseline, volumes[num_processed:], size), Spikes(
        spike_indices, *statistics, is_alert
    )


def apply_rules(
    buffers: Buffers, prices: np.ndarray, volumes: np.ndarray, limits: Limits
) -> tuple[Buffers, np.ndarray]:
    """Apply both rules. Return the updated buffers and a (volume rate, price rate) row per tick, with NaN for no alert."""
    size = limits.buffer_size
    mean_volumes = compute_trailing_means(buffers.volume_history, volumes, size)
    baseline, spikes = classify_spikes(
        buffers.volume_baseline, volumes, mean_volumes, limits
    )
    volume_rates = np.full(len(volumes), np.nan)
    volume_rates[spikes.positions[spikes.is_alert]] = spikes.score[spikes.is_alert]

    deviations = compute_percent_deviations(
        prices, compute_trailing_means(buffers.prices, prices, size)
    )
    price_rates = np.where(np.abs(deviations) >= limits.pct_limit, deviations, np.nan)

    updated_buffers = Buffers(
        latest(buffers.prices, prices, size),
        latest(buffers.volume_history, volumes, size),
        baseline,
    )
    return updated_buffers, np.column_stack([volume_rates, price_rates])


def has_alert(rates: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the evaluated ticks that triggered at least one alert."""
    return ~np.isnan(rates).all(axis=1)
