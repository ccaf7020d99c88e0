"""Models fitted to ticks and alerts, used to tune the detector and rank its output."""
