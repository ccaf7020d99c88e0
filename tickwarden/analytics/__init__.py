"""Reports and backtests, implemented as DataFrame transformations."""
