"""Structured Streaming jobs that resume from their checkpoint directory on restart."""
