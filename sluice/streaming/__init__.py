"""Structured Streaming pieces: per-key state functions, state tables, runners."""
