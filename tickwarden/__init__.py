"""Batch and streaming detection of volume spikes and price deviations in market ticks."""

import sys

from pyspark import cloudpickle

from tickwarden.detector.batch import detect_alerts
from tickwarden.detector.rules import Limits
from tickwarden.detector.stream import detect_in_stream

__all__ = ["Limits", "detect_alerts", "detect_in_stream"]

# Pickle task functions by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
