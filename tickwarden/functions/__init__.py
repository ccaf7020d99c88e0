"""Column expressions for numbers, UTC timestamps, JSON values and chat messages."""
