"""Readers and decoders for tables, topics, landed files and replays."""
